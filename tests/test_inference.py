"""Test type and datetime inference. The malformed values are synthetic."""

from datetime import datetime

import pytest

from searchtrail.sources.loader import scan_folder
from tests import csv_model
from tests.helpers import session_settings, write_files

DATE, NOTE = "2019-10-01", "ask again"
SAMPLE_DATE = datetime(2019, 10, 1)
SAMPLE_TIMESTAMP = datetime(2019, 10, 1, 4, 0, 17)
ROWS = 400

# Column name -> (leading raw values, expected type, expected leading parsed values).
# The last raw value is repeated for the remaining rows.
COLUMN_CASES = {
    "integers": (["007", "+5", "-9223372036854775808"], "bigint", [7, 5, -(2**63)]),
    "integers_with_gap": (["1", "NA", "3"], "double", [1.0, None, 3.0]),
    "too_large": (["9223372036854775808", "1"], "string", ["9223372036854775808", "1"]),
    "decimals": (
        ["1e3", ".5", "2.", "9223372036854775808"],
        "double",
        [1e3, 0.5, 2.0, 2.0**63],
    ),
    "padded": ([" 1", "2"], "string", [" 1", "2"]),
    "number_and_line_break": (["1\n", "2"], "string", ["1\n", "2"]),
    "late_stray": (["1"] * 399 + ["one"], "string", ["1"]),
    "booleans": (["True", "FALSE", "true"], "boolean", [True, False, True]),
    "booleans_with_gap": (["True", "", "false"], "string", ["True", None, "false"]),
    "flags": (["t", "f"], "string", ["t", "f"]),
    "all_missing": (["", "null"], "double", [None, None]),
    "fraction_first": (
        [f"{DATE} 04:00:17.7979999999", f"{DATE} 04:00:17", f"{DATE} 04:00:17.5"],
        "timestamp_ntz",
        [
            SAMPLE_TIMESTAMP.replace(microsecond=797_000),
            None,
            SAMPLE_TIMESTAMP.replace(microsecond=500_000),
        ],
    ),
    "date_first": ([DATE, f"{DATE} 04:00:17"], "timestamp_ntz", [SAMPLE_DATE, None]),
    "month_first": (["10/01/2019", "13/05/2019"], "timestamp_ntz", [SAMPLE_DATE, None]),
    "day_first": (
        ["13/05/2019", "01/10/2019"],
        "timestamp_ntz",
        [datetime(2019, 5, 13), SAMPLE_DATE],
    ),
    "impossible": (
        [
            f"{DATE} 04:00:17",
            "2019-02-29 04:00:17",
            f"{DATE} 24:00:00",
            f"{DATE} 04:00:60",
        ],
        "timestamp_ntz",
        [SAMPLE_TIMESTAMP, None, None, None],
    ),
    "no_valid_first": (
        [f"{DATE} xx", "01/10/2019T04:00:17", "13/10/2019", DATE],
        "timestamp_ntz",
        [
            None,
            SAMPLE_TIMESTAMP.replace(month=1, day=10),
            SAMPLE_DATE.replace(day=13),
            SAMPLE_DATE,
        ],
    ),
    "none_valid": ([f"{DATE} xx", f"{DATE} 09:30"], "timestamp_ntz", [None, None]),
    "one_zone": (
        [f"{DATE}T04:00:17+02:00", f"{DATE}T04:00:17"],
        "timestamp_ntz",
        [SAMPLE_TIMESTAMP, None],
    ),
    "utc_twice": (
        [f"{DATE}T04:00:17Z", f"{DATE}T04:00:17+00:00"],
        "timestamp_ntz",
        [SAMPLE_TIMESTAMP, SAMPLE_TIMESTAMP],
    ),
    "two_zones": (
        [f"{DATE}T04:00:17Z"] * 399 + [f"{DATE}T04:00:17+02:00"],
        "string",
        [],
    ),
    "slashes_without_time": (["2019/10/01"], "string", []),
    "dates_80": ([DATE] * 80 + [NOTE] * 20 + [DATE], "string", []),
    "dates_81": ([DATE] * 81 + [NOTE], "timestamp_ntz", [SAMPLE_DATE]),
    "dates_after_gap": ([""] * 250 + [DATE] * 81 + [NOTE], "timestamp_ntz", [None]),
    "two_shapes": ([DATE, "10/01/2019"] * 50, "string", []),
}


@pytest.fixture(scope="module")
def text() -> str:
    rows = [
        {
            name: values[min(index, len(values) - 1)]
            for name, (values, _, _) in COLUMN_CASES.items()
        }
        for index in range(ROWS)
    ]
    return csv_model.to_csv(
        ["row", *COLUMN_CASES], [row | {"row": n} for n, row in enumerate(rows)]
    )


@pytest.fixture(scope="module")
def scan(spark, tmp_path_factory, text):
    folder = write_files(tmp_path_factory.mktemp("inference"), {"cases.csv": text})
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        return scan_folder(spark, folder)


@pytest.fixture(scope="module")
def table(scan):
    return scan.typed_rows(scan.files[0]).orderBy("row").toArrow()


@pytest.mark.parametrize("name", COLUMN_CASES)
def test_infers_column_type_and_parses_values(scan, table, text, name):
    _, expected_type, expected_values = COLUMN_CASES[name]
    assert {column.name: column.type for column in scan.files[0].columns}[
        name
    ] == expected_type
    assert table[name].to_pylist()[: len(expected_values)] == expected_values
    assert table[name].to_pylist() == csv_model.cast_column(
        dict(csv_model.parse_columns(text))[name]
    )


def test_datetime_detection_reports_sample_counts(scan):
    actual = {
        row.column_name: tuple(row)[3:] for row in scan.datetime_columns().collect()
    }
    assert actual["dates_80"] == (100, 80, False)
    assert actual["dates_after_gap"] == (100, 81, True)
    assert actual["two_zones"] == (100, 100, True)
    assert actual["all_missing"] == (0, 0, False)


def test_datetime_parse_failures_are_counted_per_column(scan):
    failures = {
        row.position: (row.cells, row.lost_cells)
        for row in scan.datetime_losses().collect()
    }
    assert failures[2 + list(COLUMN_CASES).index("dates_after_gap")] == (150, 69)
