"""Approximate metrics from mergeable sketches, whose shuffle size doesn't grow with row count."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    to_date,
    when,
    xxhash64,
)

from searchtrail.functions.text import is_non_empty
from searchtrail.models.clicked import get_clicked_documents
from searchtrail.models.events import valid_events
from searchtrail.models.marts import TRAFFIC_MEASURES
from searchtrail.models.terms import extract_queries
from searchtrail.operators.joins import deduplicated_skew_join
from searchtrail.operators.rows import filter_not_null
from searchtrail.operators.sequence import add_global_row_number
from searchtrail.operators.similarity import find_similar_sets
from searchtrail.sources.raw import Source, open_raw
from searchtrail.storage.scratch import materialize
from searchtrail.storage.warehouse import Target, open_warehouse

# 2^14 registers or samples per sketch: a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14


def approx_daily_traffic(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the daily traffic mart's four distinct counts to within a few percent.

    Ids are hashed to 64 bits before the single join, which makes its shuffle several times
    smaller than the exact mart's.
    """
    raw = open_raw(spark, source)

    def hash_column(column: str, alias: str | None = None) -> Column:
        return when(isnotnull(column), xxhash64(column)).alias(alias or column)

    searches = raw.valid("searches").select(
        to_date("datetime").alias("date"),
        hash_column("id", "search_id"),
        hash_column("user_id"),
    )
    clicks = raw.valid("clicks").select(
        *map(hash_column, ("search_id", "click_id", "visitor_id"))
    )
    estimates = [
        hll_sketch_estimate(hll_sketch_agg(column, _HLL_LG_CONFIG_K)).alias(name)
        for name, column in TRAFFIC_MEASURES.items()
    ]
    return (
        deduplicated_skew_join(searches, clicks, "search_id", "left")
        .groupBy("date")
        .agg(*estimates)
    )


def approx_visitor_rollups(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write one visitor sketch per day to ``dashboards/daily_visitors`` and return the rollups."""
    daily_sketches = (
        valid_events(open_raw(spark, source), "visitor_id")
        .filter(is_non_empty("visitor_id"))
        .groupBy(to_date("datetime").alias("date"))
        .agg(
            count("*").alias("events"),
            hll_sketch_agg("visitor_id", _HLL_LG_CONFIG_K).alias("visitors"),
        )
    )
    stored_sketches = open_warehouse(spark, target).replace(
        "dashboards", "daily_visitors", daily_sketches
    )
    return roll_up_visitors(stored_sketches)


def roll_up_visitors(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches to events and estimated visitors per day, week, month and overall."""
    periods_sql = "'day', date, 'week', trunc(date, 'week'), 'month', trunc(date, 'month'), 'all', NULL"
    return (
        daily_sketches.selectExpr("*", f"stack(4, {periods_sql}) AS (grain, period)")
        .groupBy("grain", "period")
        .agg(
            coalesce("period", F.min("date")).alias("period_start"),
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("visitors")).alias("visitors"),
        )
        .drop("period")
    )


def approx_response_percentiles(
    spark: SparkSession, source: Source, percents: tuple[int, ...] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate response time percentiles per query pipeline and overall, within 0.1% rank error."""
    percentiles = lit(list(percents)).cast("array<bigint>")
    quantiles = percentile_approx(
        "response_time_ms", [p / 100 for p in percents], accuracy=1000
    )
    return (
        open_raw(spark, source)
        .valid("searches")
        .filter("response_time_ms >= 0")
        .rollup("query_pipeline")
        .agg(
            when(grouping_id() == 0, "route").otherwise("all").alias("scope"),
            count("*").alias("searches"),
            map_from_arrays(percentiles, quantiles).alias("found"),
        )
        .select("*", explode("found").alias("percentile", "response_ms"))
        .select("scope", "query_pipeline", "percentile", "searches", "response_ms")
    )


def approx_heavy_keywords(
    spark: SparkSession, source: Source, share: float = 0.004
) -> DataFrame:
    """Find heavy hitters: keywords estimated to make up at least ``share`` of all occurrences.

    Uses a single frequent-items sketch. Regardless of row order, the error in each count is less
    than ``share / 8`` of the total row count.
    """
    top_k = int(2 / share)
    max_items_tracked = int(32 / share)
    return (
        filter_not_null(open_raw(spark, source).keywords, "keyword")
        .agg(
            expr(f"approx_top_k(keyword, {top_k}, {max_items_tracked})").alias(
                "leaders"
            ),
            count("*").alias("total_rows"),
        )
        .select(inline("leaders").alias("keyword", "occurrences"), "total_rows")
        .filter(col("occurrences") >= share * col("total_rows"))
    )


def approx_source_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the visitor union and intersection sizes for each pair of content sources.

    Clicks are aggregated to one theta sketch per source, so only the sketches are joined.
    """
    sketches = materialize(
        open_raw(spark, source)
        .clicks.filter(is_non_empty("source_name") & is_non_empty("visitor_id"))
        .groupBy("source_name")
        .agg(theta_sketch_agg("visitor_id", _HLL_LG_CONFIG_K).alias("audience"))
    )
    numbered_sketches = add_global_row_number(sketches, ["source_name"], "place")
    left_df = numbered_sketches.selectExpr(
        "source_name AS source_a", "audience AS audience_a", "place"
    )
    right_df = numbered_sketches.filter("place > 1").selectExpr(
        "source_name AS source_b",
        "audience AS audience_b",
        "explode(sequence(1, place - 1)) AS place",
    )
    union_size = theta_sketch_estimate(
        theta_union("audience_a", "audience_b", _HLL_LG_CONFIG_K)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("audience_a", "audience_b")
    )
    return left_df.join(right_df, "place").select(
        "source_a",
        "source_b",
        union_size.alias("either_visitors"),
        least(intersection_size, union_size).alias("shared_visitors"),
    )


def approx_similar_queries(spark: SparkSession, source: Source) -> DataFrame:
    """Find synonym candidates: query pairs whose clicked documents have Jaccard similarity >= 0.5.

    Only queries with at least three documents are considered. The reported metrics are exact, but
    about one pair in a thousand may be missed.
    """
    raw = open_raw(spark, source)
    clicked_documents = get_clicked_documents(extract_queries(raw.searches), raw.clicks)
    query_documents = clicked_documents.selectExpr(
        "query AS name", "document_url AS item"
    ).distinct()
    return find_similar_sets(query_documents).toDF(
        "query_a", "query_b", "shared_documents", "jaccard"
    )
