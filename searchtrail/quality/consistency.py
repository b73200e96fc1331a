"""Freshness and cross-table consistency checks for the raw tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnull,
    lit,
    struct,
    to_date,
    zeroifnull,
)

from searchtrail.functions.clock import (
    MILLISECOND,
    millis_between,
    timestamp_ntz_literal,
)
from searchtrail.operators.joins import lookup_join
from searchtrail.operators.rows import create_local_df, union_by_name
from searchtrail.schemas import DATASET_NAMES
from searchtrail.sources.raw import Source, open_raw


def source_freshness(
    spark: SparkSession,
    source: Source,
    as_of: datetime | None = None,
    tolerance: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Report each raw table's time range, number of missing days and lag.

    Tables are loaded independently, so a missed load makes the marts undercount silently.
    Lag is measured against ``as_of`` (default: the latest timestamp across all tables). A table is
    stale if its lag exceeds ``tolerance`` or it has no timestamped rows.
    """
    raw = open_raw(spark, source)
    daily_stats = (
        union_by_name(
            raw[table].select(lit(dataset).alias("table_name"), "datetime")
            for table, dataset in DATASET_NAMES.items()
        )
        .groupBy("table_name", to_date("datetime").alias("date"))
        .agg(
            count("*").alias("row_count"),
            F.min("datetime").alias("first_time"),
            F.max("datetime").alias("last_time"),
        )
    )
    table_names = create_local_df(
        spark, [(name,) for name in DATASET_NAMES.values()], "table_name string"
    )
    table_stats = (
        union_by_name([daily_stats, table_names])
        .groupBy("table_name")
        .agg(
            zeroifnull(F.sum("row_count")).alias("row_count"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            (datediff(F.max("date"), F.min("date")) + 1 - count("date")).alias(
                "missing_days"
            ),
        )
    )
    reference_time = (
        timestamp_ntz_literal(as_of)
        if as_of
        else F.max("last_time").over(Window.partitionBy())
    )
    return table_stats.withColumn(
        "lag_ms", millis_between("last_time", reference_time)
    ).withColumn(
        "is_stale", isnull("lag_ms") | (col("lag_ms") > tolerance // MILLISECOND)
    )


def check_click_context(spark: SparkSession, source: Source) -> DataFrame:
    """Count clicks whose time, visit, device or user conflicts with their search, by search date.

    The marts attribute a click to its search's date and user, while the timeline uses the click's
    own visit and time. This measures how far the two can diverge. Searches are deduplicated by ID,
    keeping the earliest row. A null on either side does not count as a mismatch.
    """
    raw = open_raw(spark, source)
    context_cols = ("datetime", "visit_id", "visitor_id", "user_id")
    searches = (
        raw.valid("searches")
        .groupBy(col("id").alias("search_id"))
        .agg(F.min(struct(*context_cols)).alias("search"))
    )
    mismatch_conditions = {
        "before_search": "datetime < search.datetime",
        "other_date": "date(datetime) <> date(search.datetime)",
        "other_visit": "visit_id <> search.visit_id",
        "other_visitor": "visitor_id <> search.visitor_id",
        "other_user": "user_id <> search.user_id",
    }
    counts = [
        count_if(F.expr(expr)).alias(name) for name, expr in mismatch_conditions.items()
    ]
    return (
        lookup_join(
            raw.valid("clicks").select("search_id", *context_cols),
            searches,
            "search_id",
            "inner",
        )
        .groupBy(to_date("search.datetime").alias("search_date"))
        .agg(count("*").alias("clicks"), *counts)
    )
