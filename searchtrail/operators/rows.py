"""Common DataFrame helpers."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in ``columns``. Unlike ``dropna``, this is pushed down to Parquet."""
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def collect_scalar(df: DataFrame, agg_expr: Column):
    """Compute one aggregate over all rows and return it as a Python value."""
    return df.agg(agg_expr).collect()[0][0]


def collect_distinct_values(df: DataFrame, expression: str) -> set:
    """Collect the distinct values of a low-cardinality SQL expression, such as a date."""
    return {value for (value,) in df.selectExpr(expression).distinct().collect()}


def get_max_datetime(df: DataFrame) -> datetime | None:
    """Return the maximum of the ``datetime`` column, or None if it has no non-null values."""
    return collect_scalar(df, F.max("datetime"))


def join_summaries(
    left: DataFrame, right: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Left-join two summaries with one row per group, using null-safe ``group_cols`` matching."""
    keyed = [side.withColumn("_group", struct(*group_cols)) for side in (left, right)]
    return keyed[0].join(keyed[1].drop(*group_cols), "_group", "left").drop("_group")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a job report, from local rows without a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows_json = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows], default=str
    )
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(schema)))
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return create_local_df(spark, [], schema).limit(0)
