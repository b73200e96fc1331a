"""Tests for aggregating a model's row count and data quality check failures."""

import pytest

from searchtrail.quality.checks import (
    AcceptedValues,
    NotNull,
    Unique,
    aggregate_check_failures,
)
from searchtrail.storage.scratch import materialize
from tests.helpers import create_df, plan_text

ROWS = [
    ("a", "x"),
    ("a", "x"),
    ("b", None),
    ("", "y"),
    ("", "y"),
    (None, "z"),
    (None, None),
]
NOT_NULL = [NotNull("id"), NotNull("kind")]
UNIQUE = Unique("id")
ACCEPTED = AcceptedValues("kind", ("x",))


@pytest.mark.parametrize(
    "data", [ROWS, ROWS[-1:] * 2, []], ids=["odd", "nulls", "empty"]
)
@pytest.mark.parametrize("on_values", [[], [UNIQUE], [ACCEPTED], [UNIQUE, ACCEPTED]])
def test_aggregated_counts_match_failing_rows(spark, data, on_values):
    df = create_df(spark, data, "id string, kind string")
    checks = [*on_values, *NOT_NULL]
    failure_counts = [check.failing_rows(df).count() for check in checks]
    assert list(aggregate_check_failures(df, checks).first()) == [
        len(data),
        *failure_counts,
    ]


@pytest.mark.parametrize("check", [UNIQUE, ACCEPTED])
def test_value_check_and_null_checks_share_one_scan(spark, check):
    df = materialize(create_df(spark, ROWS, "id string, kind string"))
    assert (
        plan_text(aggregate_check_failures(df, [*NOT_NULL, check])).count("FileScan")
        == 1
    )
