"""Search relevance metrics per query, query pipeline and split test."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    first,
    hypot,
    row_number,
    sqrt,
    stddev,
    struct,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from searchtrail.functions.clock import millis_between
from searchtrail.functions.columns import most_frequent
from searchtrail.functions.text import null_if_empty, is_non_empty
from searchtrail.models.clicked import get_clicked_documents, mark_clicked
from searchtrail.models.terms import extract_queries
from searchtrail.operators.joins import skew_join
from searchtrail.operators.percentiles import median_by_group
from searchtrail.operators.rows import join_summaries, filter_not_null
from searchtrail.operators.skew import NO_HOT_KEYS
from searchtrail.sources.raw import Source, open_raw
from searchtrail.storage.scratch import materialize


def query_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each query's search volume, zero-result count, click rate and most clicked document.

    Frequent queries with few results or clicks point to missing content.
    """
    raw = open_raw(spark, source)
    searches = extract_queries(raw.valid("searches"))
    distinct_searches = searches.groupBy("query", "search_id").agg(
        bool_or(col("number_of_results") == 0).alias("found_nothing")
    )
    search_counts = (
        mark_clicked(distinct_searches, raw.clicks, heavy=searches)
        .groupBy("query")
        .agg(
            count("*").alias("searches"),
            count_if("found_nothing").alias("zero_result_searches"),
            count_if("clicked").alias("clicked_searches"),
        )
    )
    visitor_counts = searches.groupBy("query").agg(
        count_distinct(null_if_empty("visitor_id")).alias("visitors")
    )
    top_documents = (
        get_clicked_documents(searches, raw.clicks)
        .groupBy("query", "document_url")
        .agg(count("*").alias("picks"))
        .groupBy("query")
        .agg(most_frequent("document_url", "picks").alias("top_document"))
    )
    return (
        search_counts.join(visitor_counts, "query")
        .join(top_documents, "query", "left")
        .select(
            "query",
            "searches",
            "visitors",
            "zero_result_searches",
            "clicked_searches",
            (col("clicked_searches") / col("searches")).alias("click_rate"),
            "top_document",
        )
    )


def search_quality_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Compute mean reciprocal rank and median time to first click per day and query pipeline.

    Clicks dated before their search are ignored, and a search without a ranked click scores 0.
    """
    raw = open_raw(spark, source)
    group_cols = ["search_date", "query_pipeline"]
    searches = (
        raw.valid("searches")
        .withColumns({"search_date": to_date("datetime"), "search_id": col("id")})
        .groupBy(*group_cols, "search_id")
        .agg(F.min("datetime").alias("searched_at"))
    )
    clicks = filter_not_null(raw.clicks, "datetime").select(
        "search_id", "datetime", "click_rank"
    )
    best_rank = F.min(when(col("click_rank") >= 1, col("click_rank")))
    clicked_searches = materialize(
        skew_join(searches, clicks, "search_id", left_heavy=NO_HOT_KEYS)
        .filter("datetime >= searched_at")
        .groupBy(*group_cols, "search_id")
        .agg(
            millis_between(F.min("searched_at"), F.min("datetime")).alias("delay_ms"),
            (1 / best_rank).alias("reciprocal_rank"),
        )
        .drop("search_id")
    )
    search_counts = searches.groupBy(*group_cols).agg(count("*").alias("searches"))
    click_stats = clicked_searches.groupBy(*group_cols).agg(
        count("*").alias("clicked_searches"),
        F.sum("reciprocal_rank").alias("reciprocal_ranks"),
    )
    median_delays = median_by_group(
        clicked_searches, group_cols, "delay_ms", "median_first_click_ms"
    )
    return join_summaries(
        join_summaries(search_counts, click_stats, group_cols),
        median_delays,
        group_cols,
    ).select(
        *group_cols,
        "searches",
        zeroifnull("clicked_searches").alias("clicked_searches"),
        (zeroifnull("reciprocal_ranks") / col("searches")).alias(
            "mean_reciprocal_rank"
        ),
        "median_first_click_ms",
    )


def split_test_results(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each split test version's mean per-visitor click rate and Welch's t vs. the control.

    Visitors are the unit of analysis because versions are assigned per visitor. A visitor exposed
    to several versions of a run is excluded from it. The control is the version that sorts first.
    """
    raw = open_raw(spark, source)
    exposures = (
        raw.valid("searches")
        .selectExpr(
            "split_test_run_name AS run_name",
            "split_test_run_version AS version",
            "visitor_id",
            "id AS search_id",
        )
        .filter(
            is_non_empty("run_name")
            & is_non_empty("version")
            & is_non_empty("visitor_id")
        )
    )
    visitor_rates = (
        mark_clicked(exposures, raw.clicks)
        .distinct()
        .groupBy("run_name", "visitor_id", "version")
        .agg((count_if("clicked") / count("*")).alias("rate"))
        .groupBy("run_name", "visitor_id")
        .agg(
            F.min(struct("version", "rate")).alias("seen"), count("*").alias("versions")
        )
        .filter("versions = 1")
        .select("run_name", "seen.*")
    )
    # Equal rates must give a stddev of exactly 0; merging partial variances doesn't guarantee that.
    rate_stddev = stddev("rate") * (F.min("rate") < F.max("rate")).cast("int")
    version_stats = visitor_rates.groupBy("run_name", "version").agg(
        count("*").alias("visitors"),
        avg("rate").alias("mean_rate"),
        (rate_stddev / sqrt(count("*"))).alias("std_error"),
    )
    run_window = Window.partitionBy("run_name").orderBy("version")
    t_score = try_divide(
        col("mean_rate") - first("mean_rate").over(run_window),
        hypot("std_error", first("std_error").over(run_window)),
    )
    return version_stats.withColumn(
        "t_score", when(row_number().over(run_window) > 1, t_score)
    )
