"""The most active users and the most clicked items. Tied rows share a rank and are all included."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, bool_or, col, count, desc

from searchtrail.functions.numbers import round_to_two_decimals
from searchtrail.functions.text import is_non_empty
from searchtrail.models.clicked import mark_clicked
from searchtrail.operators.ranking import filter_top_ranks
from searchtrail.operators.rows import filter_not_null
from searchtrail.sources.raw import Source, open_raw
from searchtrail.storage.scratch import materialize

ITEM_COLUMNS = ("document_url", "document_title", "source_name")


def insight_top_confluence_users(
    spark: SparkSession,
    source: Source,
    source_prefix: str = "Confluence",
    ranks: int = 10,
) -> DataFrame:
    """Return the top users by search count, among those with a click in a matching content source."""
    raw = open_raw(spark, source)
    searches = raw.searches.filter(is_non_empty("user_id")).select(
        "user_id", col("id").alias("search_id")
    )
    source_clicks = raw.clicks.filter(col("source_name").startswith(source_prefix))
    users = (
        mark_clicked(filter_not_null(searches, "search_id"), source_clicks)
        .distinct()
        .groupBy("user_id")
        .agg(count("*").alias("total_searches"), bool_or("clicked").alias("qualifies"))
        .filter("qualifies")
        .drop("qualifies")
    )
    return filter_top_ranks(users, "total_searches", ranks).orderBy(
        desc("total_searches"), "user_id"
    )


def aggregate_item_clicks(clicks: DataFrame) -> DataFrame:
    """Return the click count and mean click rank per item, excluding clicks with no URL or rank."""
    return (
        filter_not_null(clicks, "document_url", "click_rank")
        .groupBy(*ITEM_COLUMNS)
        .agg(
            count("*").alias("total_clicks"),
            round_to_two_decimals(avg("click_rank")).alias("average_click_rank"),
        )
    )


def build_item_leaderboard(totals: DataFrame, ranks: int) -> DataFrame:
    """Return the top-ranked rows from ``aggregate_item_clicks``, most clicked first."""
    return filter_top_ranks(totals, "total_clicks", ranks).orderBy(
        desc("total_clicks"), *ITEM_COLUMNS
    )


def insight_top_items(
    spark: SparkSession, source: Source, ranks: int = 10
) -> DataFrame:
    """Return the most clicked items, with their average rank in the search results."""
    # Materialize the totals: ranking reads them twice, which would otherwise scan the clicks twice.
    return build_item_leaderboard(
        materialize(aggregate_item_clicks(open_raw(spark, source).clicks)), ranks
    )
