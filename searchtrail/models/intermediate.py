"""Intermediate models: searches joined to keywords and groups, and one profile per user."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from searchtrail.operators.joins import fan_out_join
from searchtrail.operators.rows import filter_not_null

# Search columns included in the search sessions model.
SESSION_COLUMNS = (
    "datetime",
    "user_id",
    "visitor_id",
    "city",
    "country",
    "language",
    "browser",
    "operating_system_with_version",
    "device_category",
    "origin_level1",
    "origin_level2",
    "query_pipeline",
    "number_of_results",
    "response_time_ms",
)

# Per-device grouping keys. They include username and country because min() on strings forces a sort.
_DEVICE_COLUMNS = ("user_id", "visitor_id", "username", "country")


def search_sessions(
    searches: DataFrame, keywords: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return one row per search, keyword and user group; a missing keyword or group is null."""
    return fan_out_join(
        searches.selectExpr("id AS search_id", *SESSION_COLUMNS),
        [
            keywords.select("search_id", "keyword"),
            groups.select("search_id", "group_name"),
        ],
        "search_id",
    )


def user_profiles(searches: DataFrame) -> DataFrame:
    """Return one profile per user, taking the minimum username and country for determinism."""
    device_totals = (
        filter_not_null(searches, "user_id")
        .groupBy(*_DEVICE_COLUMNS)
        .agg(count("*").alias("searches"), F.sum("number_of_results").alias("results"))
    )
    return device_totals.groupBy("user_id").agg(
        F.min("username").alias("username"),
        F.min("country").alias("country"),
        count_distinct("visitor_id").alias("unique_visitors"),
        F.sum("searches").alias("total_searches"),
        F.sum("results").alias("total_results_shown"),
    )
