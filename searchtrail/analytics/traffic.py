"""Search volume, click rates and response times over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    hour,
    lag,
    lit,
    median,
    sqrt,
    struct,
    to_date,
    try_divide,
    weekday,
    when,
)

from searchtrail.functions.clock import DAY, HOUR, hour_start, week_start
from searchtrail.functions.text import is_non_empty, is_set
from searchtrail.models.clicked import mark_clicked
from searchtrail.operators.joins import lookup_join
from searchtrail.operators.percentiles import nearest_rank, get_values_at_ranks
from searchtrail.operators.rows import join_summaries, filter_not_null, union_by_name
from searchtrail.operators.series import fill_gaps
from searchtrail.operators.skew import NO_HOT_KEYS
from searchtrail.sources.raw import Source, open_raw
from searchtrail.storage.scratch import materialize
from searchtrail.storage.warehouse import Target, open_warehouse


def click_flag_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the searches' ``with_clicks`` flag with the click log, per day.

    This explains why the two click rates differ. Each id counts once, on the date it first occurs.
    """
    raw = open_raw(spark, source)
    searches = (
        raw.valid("searches")
        .groupBy(col("id").alias("search_id"))
        .agg(
            to_date(F.min("datetime")).alias("search_date"),
            bool_or(is_set("with_clicks")).alias("flagged"),
        )
    )
    flagged = col("flagged")
    logged = col("clicked")
    return (
        mark_clicked(searches, filter_not_null(raw.clicks, "click_id"), NO_HOT_KEYS)
        .groupBy("search_date")
        .agg(
            count_if(flagged & logged).alias("flagged_and_logged"),
            count_if(flagged & ~logged).alias("flagged_only"),
            count_if(~flagged & logged).alias("logged_only"),
            count_if(~flagged & ~logged).alias("neither"),
            (count_if(flagged != logged) / count("*")).alias("disagreement_rate"),
        )
    )


def rolling_click_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the rolling 7-day ``with_clicks`` rate for each date and for one week earlier."""
    daily_counts = (
        filter_not_null(open_raw(spark, source).searches, "datetime")
        .groupBy(to_date("datetime").alias("search_date"))
        .agg(
            count("*").alias("total_searches"),
            count_if(is_set("with_clicks")).alias("searches_with_clicks"),
        )
    )
    date_window = Window.orderBy("search_date")
    rolling_window = date_window.rowsBetween(-6, 0)
    clicked = F.sum("searches_with_clicks")
    total = F.sum("total_searches")
    rate = try_divide(clicked.over(rolling_window), total.over(rolling_window))
    return (
        fill_gaps(daily_counts, "search_date", DAY)
        .withColumn("rate_7d", rate)
        .withColumn("previous_rate_7d", lag("rate_7d", 7).over(date_window))
    )


def hourly_volume(searches: DataFrame) -> DataFrame:
    """Count distinct searches per hour, filling gaps between the first and last hour."""
    hourly_counts = searches.groupBy(hour_start("datetime").alias("hour_start")).agg(
        count_distinct("id").alias("searches")
    )
    return fill_gaps(hourly_counts, "hour_start", HOUR)


def hourly_traffic_anomalies(
    spark: SparkSession, source: Source, min_score: float = 4, min_factor: float = 2
) -> DataFrame:
    """Flag outages and spikes by comparing hourly volume with the median for that weekday and hour.

    ``score`` is the distance in Poisson standard deviations. On its own it would flag minor
    fluctuations on a busy site, so an anomaly must also deviate by a factor above ``min_factor``.
    """
    hour_of_week_window = Window.partitionBy(weekday("hour_start"), hour("hour_start"))
    searches = col("searches")
    expected = col("expected")
    exceeds_min_factor = (searches > expected * min_factor) | (
        searches < expected / min_factor
    )
    return (
        hourly_volume(open_raw(spark, source).valid("searches"))
        .withColumn("expected", median("searches").over(hour_of_week_window))
        .withColumn("score", (searches - expected) / sqrt(expected + 1))
        .withColumn("is_anomaly", (F.abs("score") > min_score) & exceeds_min_factor)
    )


def response_time_percentiles(
    spark: SparkSession, source: Source, slow_ms: int = 1000
) -> DataFrame:
    """Compute exact response time percentiles and slow search counts per day and query pipeline."""
    group_keys = ["search_date", "query_pipeline"]
    timed_searches = (
        open_raw(spark, source)
        .valid("searches")
        .filter("response_time_ms >= 0")
        .withColumn("search_date", to_date("datetime"))
    )
    ranks = {f"p{percent}_ms": nearest_rank(percent) for percent in (50, 95, 99)}
    totals = timed_searches.groupBy(*group_keys).agg(
        count("*").alias("searches"),
        count_if(col("response_time_ms") > slow_ms).alias("slow_searches"),
    )
    percentiles = get_values_at_ranks(
        timed_searches, group_keys, "response_time_ms", ranks
    )
    joined = join_summaries(totals, percentiles, group_keys)
    return joined.select(*group_keys, "searches", *ranks, "slow_searches")


def traffic_cube(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Build a cube of exact search, clicked search and user counts by week, country and device.

    ``rolled_up`` is a bitmask (4, 2, 1) of the rolled-up dimensions. The cube overwrites the table
    ``dashboards/traffic_cube``. Nearly all search ids fall in a single cell, so their counts are
    pre-aggregated and summed; only the others need a distinct count in all eight grouping sets.
    """
    raw = open_raw(spark, source)
    dimensions = ["week_start", "country", "device_category"]
    searches = raw.valid("searches").withColumns(
        {"week_start": week_start("datetime"), "search_id": col("id")}
    )
    cell = struct(*dimensions)
    cell_bounds = searches.groupBy("search_id").agg(
        F.min(cell).alias("cell"), F.max(cell).alias("last_cell")
    )
    multi_cell_id = when(col("cell") != col("last_cell"), col("search_id"))
    cell_counts = materialize(
        mark_clicked(cell_bounds, raw.clicks, NO_HOT_KEYS)
        .groupBy("cell", "clicked", multi_cell_id.alias("search_id"))
        .agg(count("*").alias("ids"))
    )
    multi_cell_searches = filter_not_null(cell_counts, "search_id").select(
        "search_id", "clicked"
    )
    cube_input = union_by_name(
        [
            cell_counts.filter("search_id IS NULL").select("cell.*", "clicked", "ids"),
            lookup_join(
                searches.select(*dimensions, "search_id"),
                multi_cell_searches,
                "search_id",
                "inner",
            ),
            searches.filter(is_non_empty("user_id")).select(*dimensions, "user_id"),
        ]
    ).distinct()
    clicked = col("clicked")
    single_cell_count = coalesce("ids", lit(0))
    cube = cube_input.cube(*dimensions).agg(
        grouping_id().alias("rolled_up"),
        (F.sum(single_cell_count) + count_distinct("search_id")).alias("searches"),
        (
            F.sum(when(clicked, single_cell_count).otherwise(0))
            + count_distinct(when(clicked, col("search_id")))
        ).alias("clicked_searches"),
        count_distinct("user_id").alias("users"),
    )
    result = cube.select(
        "rolled_up", *dimensions, "searches", "clicked_searches", "users"
    )
    return open_warehouse(spark, target).replace("dashboards", "traffic_cube", result)
