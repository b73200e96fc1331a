"""Marts: the activity fact table and the summaries per user, day and keyword."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, to_date

from searchtrail.models.intermediate import user_profiles
from searchtrail.operators.joins import (
    fan_out_join,
    lookup_join,
    deduplicated_skew_join,
)

_SEARCH_CONTEXT_COLUMNS = (
    "city",
    "country",
    "language",
    "browser",
    "device_category",
    "query_pipeline",
    "number_of_results",
    "response_time_ms",
)
_CLICK_COLUMNS = (
    "click_id",
    "document_title",
    "click_rank",
    "click_cause",
    "visitor_id",
)

# Columns selected from each staging table for the activity fact table.
ACTIVITY_INPUTS = {
    "searches": ("id AS search_id", "datetime", "user_id", *_SEARCH_CONTEXT_COLUMNS),
    "keywords": ("search_id", "keyword"),
    "groups": ("search_id", "group_name"),
    "clicks": ("search_id", *_CLICK_COLUMNS),
}
ACTIVITY_COLUMNS = (
    "search_id",
    "datetime",
    "user_id",
    "username",
    *_SEARCH_CONTEXT_COLUMNS,
    "keyword",
    "group_name",
    *_CLICK_COLUMNS,
)


def join_activity(
    searches: DataFrame,
    usernames: DataFrame,
    detail_dfs: Sequence[DataFrame],
    sparse: bool = False,
) -> DataFrame:
    """Look up each search's ``username``, then join one-to-many to each of ``detail_dfs``."""
    with_username = lookup_join(
        searches, usernames.select("user_id", "username"), "user_id"
    )
    return fan_out_join(
        with_username, detail_dfs, "search_id", heavy=searches, sparse=sparse
    )


def search_activity(
    sessions: DataFrame, clicks: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return one row per search, keyword, user group and click, with the username.

    ``visitor_id`` comes from the click, so it is null for searches without clicks.
    """
    clicks = clicks.selectExpr(*ACTIVITY_INPUTS["clicks"])
    activity = join_activity(
        sessions.drop("visitor_id"), profiles, [clicks], sparse=True
    )
    return activity.select(*ACTIVITY_COLUMNS)


def activity_from_staging(*staged: DataFrame) -> DataFrame:
    """Build ``search_activity`` from the ``ACTIVITY_INPUTS`` tables, storing no intermediates."""
    inputs = zip(staged, ACTIVITY_INPUTS.values(), strict=True)
    searches, *detail_dfs = (df.selectExpr(*columns) for df, columns in inputs)
    return join_activity(searches, user_profiles(staged[0]), detail_dfs).select(
        *ACTIVITY_COLUMNS
    )


def build_narrow_activity(searches: DataFrame, clicks: DataFrame) -> DataFrame:
    """Build only the ``search_activity`` columns the summaries need, skipping keywords and groups.

    Those joins only duplicate rows, and the summaries count distinct values, so results are equal.
    """
    return deduplicated_skew_join(
        searches.select(col("id").alias("search_id"), "datetime", "user_id"),
        clicks.select("search_id", "click_id", "visitor_id"),
        "search_id",
        "left",
    )


def collapse_fan_out(activity: DataFrame) -> DataFrame:
    """Deduplicate the fact table's summary columns, so distinct counts don't expand duplicates."""
    return activity.select(
        "search_id", "datetime", "user_id", "click_id", "visitor_id"
    ).distinct()


def user_engagement(activity: DataFrame) -> DataFrame:
    """Aggregate searches, clicks and first and last search time per user (null if anonymous)."""
    return activity.groupBy("user_id").agg(
        count_distinct("search_id").alias("total_searches"),
        count_distinct("click_id").alias("total_clicks"),
        F.min("datetime").alias("first_activity"),
        F.max("datetime").alias("last_activity"),
    )


# Maps each daily traffic measure to the activity column whose distinct values it counts.
TRAFFIC_MEASURES = {
    "daily_active_users": "user_id",
    "total_searches": "search_id",
    "total_clicks": "click_id",
    "unique_visitors": "visitor_id",
}


def daily_traffic(activity: DataFrame) -> DataFrame:
    """Return exact counts of users, searches, clicks and clicking visitors per search date."""
    counts = [
        count_distinct(column).alias(name) for name, column in TRAFFIC_MEASURES.items()
    ]
    return (
        activity.groupBy(to_date("datetime").alias("date")).agg(*counts).orderBy("date")
    )


def keywords_summary(keywords: DataFrame) -> DataFrame:
    """Return the occurrence count and first and last timestamp of each unnormalized keyword."""
    return keywords.groupBy("keyword").agg(
        count("*").alias("total_occurrences"),
        F.min("datetime").alias("first_seen"),
        F.max("datetime").alias("last_seen"),
    )
