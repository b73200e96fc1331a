"""Helpers for building test inputs and comparing results."""

import io
import math
from collections.abc import Iterable, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from searchtrail.operators.skew import MIN_BYTES_SETTING, MIN_ROWS_SETTING
from searchtrail.schemas import DATASET_NAMES, RAW_SCHEMAS
from searchtrail.sources.raw import RawTables

MONDAY = datetime(2024, 3, 4)

# Force the large-input code paths on small inputs: disable broadcast joins and split hot keys.
FORCE_SKEW_SETTINGS = {
    MIN_BYTES_SETTING: "0",
    MIN_ROWS_SETTING: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from midnight on a fixed Monday."""
    return MONDAY + timedelta(**offset)


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def create_df(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with a raw table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(RAW_SCHEMAS[table_name]))


def create_raw_tables(spark: SparkSession, **tables: Iterable[dict]) -> RawTables:
    return RawTables.of(
        **{
            name: spark.createDataFrame(
                create_arrow_table(name, rows), RAW_SCHEMAS[name]
            )
            for name, rows in tables.items()
        }
    )


def write_dataset(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all five raw tables as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, dataset in DATASET_NAMES.items():
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            folder / f"{dataset}.parquet",
        )
    return str(folder)


def make_daily_usage(days: Iterable[int]) -> dict[str, list[dict]]:
    """Build raw rows for one user with one visit, search and click on each given day."""
    visits = [
        {
            "search_id": f"s{day}",
            "datetime": at(days=day, hours=9),
            "visit_id": f"v{day}",
        }
        | {"user_id": "u", "username": "Ann", "visitor_id": "d"}
        for day in days
    ]
    return {
        "searches": [{"id": visit["search_id"], **visit} for visit in visits],
        "clicks": [
            {"click_id": f"c-{visit['search_id']}", **visit} for visit in visits
        ],
        "keywords": [{"keyword": "word", **visit} for visit in visits],
    }


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    for relative_path, text in files.items():
        (folder / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (folder / relative_path).write_bytes(text.encode())
    return str(folder)


def sql_relation(dataset_dir: str, query: str):
    connection = duckdb.connect()
    for file in Path(dataset_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
    return connection.sql(query)


def sql_rows(dataset_dir: str, query: str) -> list[tuple]:
    return sql_relation(dataset_dir, query).fetchall()


def plan_text(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan, which is the final adaptive plan once ``df`` has been collected."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue().split("== Initial Plan ==")[0]


def plan_metrics(df: DataFrame, metric: str) -> list[int]:
    """Return ``metric`` from every plan node that reports it. Collect ``df`` first."""
    values = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.metrics().contains(metric):
            values.append(node.metrics().apply(metric).value())
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += map(node.children().apply, range(node.children().size()))
    return values


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def to_sorted_tuples(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as plain tuples in a deterministic order."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted((tuple(row) for row in rows), key=_sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


_SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def assert_matches_sql(result_df: DataFrame, dataset_dir: str, query: str) -> None:
    """Assert that column names, types and rows match DuckDB's result for ``query``."""
    expected = sql_relation(dataset_dir, query)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, types)), (
        result_df.dtypes,
        types,
    )
    assert_same_rows(result_df, expected.fetchall())
