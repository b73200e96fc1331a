"""Click-through rates of recent searches, based on the search's click flag or the click log."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, to_date

from searchtrail.functions.clock import interval_literal, timestamp_ntz_literal
from searchtrail.functions.numbers import percentage
from searchtrail.functions.text import is_set
from searchtrail.models.clicked import mark_clicked
from searchtrail.operators.rows import filter_not_null, get_max_datetime
from searchtrail.sources.raw import Source, open_raw


def insight_click_rate_flag(
    spark: SparkSession, source: Source, as_of: datetime | None = None, days: int = 7
) -> DataFrame:
    """Return the daily and overall percentage of recent search rows with ``with_clicks`` set.

    The lookback window is ``days`` * 24 hours up to ``as_of``, which defaults to the latest search.
    """
    recent_searches = _filter_recent_searches(
        open_raw(spark, source).searches, as_of, days
    )
    return _compute_daily_rates(recent_searches, is_set("with_clicks"))


def insight_click_rate_join(
    spark: SparkSession, source: Source, as_of: datetime | None = None, days: int = 7
) -> DataFrame:
    """Return the daily and overall percentage of recent searches with a logged click.

    Searches are deduplicated by id and timestamp, so a row delivered twice counts once.
    """
    raw = open_raw(spark, source)
    recent_searches = _filter_recent_searches(raw.searches, as_of, days).selectExpr(
        "id AS search_id", "datetime"
    )
    flagged_searches = mark_clicked(
        recent_searches.distinct(),
        filter_not_null(raw.clicks, "click_id"),
        heavy=recent_searches,
    )
    return _compute_daily_rates(flagged_searches, col("clicked"))


def _filter_recent_searches(
    searches: DataFrame, as_of: datetime | None, days: int
) -> DataFrame:
    end = timestamp_ntz_literal(as_of or get_max_datetime(searches))
    return searches.filter(
        col("datetime").between(end - interval_literal(timedelta(days=days)), end)
    )


def _compute_daily_rates(searches: DataFrame, is_clicked: Column) -> DataFrame:
    """Compute click rates, aggregating by day first so the global window covers only a few rows."""
    daily_counts = searches.groupBy(to_date("datetime").alias("search_date")).agg(
        count("*").alias("total_searches"),
        count_if(is_clicked).alias("searches_with_clicks"),
    )
    global_window = Window.partitionBy()
    return daily_counts.withColumns(
        {
            "percentage_with_clicks": percentage(
                "searches_with_clicks", "total_searches"
            ),
            "overall_percentage_with_clicks": percentage(
                F.sum("searches_with_clicks").over(global_window),
                F.sum("total_searches").over(global_window),
            ),
        }
    ).orderBy("search_date")
