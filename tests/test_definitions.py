"""Tests that each job with a SQL definition exactly matches that query's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from searchtrail.definitions import get_definition_names, load_sql_definition
from searchtrail.jobs import REPORTS
from searchtrail.plans import single_models
from searchtrail.plans.refresh import refresh_models
from searchtrail.plans.registry import MODELS
from tests.helpers import FORCE_SKEW_SETTINGS, assert_matches_sql, session_settings

JOBS = {
    **{name: getattr(single_models, name) for name in MODELS},
    "refresh_models": refresh_models,
    **{name: job for name, job in REPORTS.items() if name in get_definition_names()},
}
CASES = {
    "sample": ("medium_data", {}),
    "odd": ("odd_data", {}),
    "odd-as-if-huge": ("odd_data", FORCE_SKEW_SETTINGS),
    "empty": ("empty_data", {}),
}


@pytest.fixture(scope="module", params=CASES)
def comparisons(request, spark):
    """Run all comparisons for one dataset concurrently to save time; return futures by job name."""
    fixture_name, settings = CASES[request.param]
    dataset = request.getfixturevalue(fixture_name)

    def compare(name: str) -> None:
        assert_matches_sql(
            JOBS[name](spark, dataset), dataset, load_sql_definition(name)
        )

    with session_settings(spark, settings), ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare, name) for name in JOBS}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_definition(comparisons, name):
    comparisons[name].result()
