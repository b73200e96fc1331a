"""Visit reports: visits with a click, and per-visit event timelines."""

from pyspark.sql import DataFrame, SparkSession

from searchtrail.functions.text import is_non_empty
from searchtrail.models.timeline import add_event_sequence, visit_events
from searchtrail.sources.raw import Source, open_raw


def insight_visits_with_click(spark: SparkSession, source: Source) -> DataFrame:
    """Return all visits with at least one click."""
    clicks = open_raw(spark, source).clicks
    return (
        clicks.filter(is_non_empty("visit_id"))
        .select("visit_id")
        .distinct()
        .orderBy("visit_id")
    )


def insight_visit_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Return each visit's raw events in order, including those that staging would drop."""
    raw = open_raw(spark, source)
    return add_event_sequence(
        visit_events(raw.searches, raw.clicks, raw.custom_events), ordered=True
    )
