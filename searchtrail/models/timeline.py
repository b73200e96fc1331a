"""The visit timeline: searches, clicks and custom events in one numbered sequence per visit."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, isnull, lit, when

from searchtrail.functions.clock import millis_between
from searchtrail.operators.rows import filter_not_null, union_by_name
from searchtrail.operators.sequence import add_sequence_columns
from searchtrail.schemas import EVENT_IDS

# Maps each event table to its event type.
EVENT_TYPES = {"searches": "search", "clicks": "click", "custom_events": "custom_event"}

# Break timestamp ties on the remaining columns so that sequence numbers are deterministic.
EVENT_ORDER = ("datetime", "event_type", "event_id", "event_details")


def visit_events(
    searches: DataFrame, clicks: DataFrame, custom_events: DataFrame
) -> DataFrame:
    """Union events that have a ``visit_id`` into one schema with a readable ``event_details``."""
    document = coalesce("document_title", "document_url")
    event_value = coalesce("event_value", lit(""))
    sources = {
        "searches": (searches, col("query_expression")),
        "clicks": (clicks, concat(lit("Clicked: "), document)),
        "custom_events": (custom_events, concat("event_type", lit(": "), event_value)),
    }
    return union_by_name(
        filter_not_null(df, "visit_id").select(
            "visit_id",
            "datetime",
            lit(EVENT_TYPES[table]).alias("event_type"),
            col(EVENT_IDS[table]).alias("event_id"),
            details.alias("event_details"),
        )
        for table, (df, details) in sources.items()
    )


def add_event_sequence(events: DataFrame, ordered: bool = False) -> DataFrame:
    """Add each event's sequence number in its visit and the milliseconds since the previous event.

    The gap is 0 if there is no previous timestamp. Null timestamps sort last within a visit.
    With ``ordered``, the result is sorted by visit and sequence number.
    """
    sequenced = add_sequence_columns(
        events,
        "visit_id",
        EVENT_ORDER,
        previous={"earlier": "datetime"},
        ordered=ordered,
    )
    gap_ms = when(isnull("earlier"), 0).otherwise(millis_between("earlier", "datetime"))
    return sequenced.select(
        "visit_id", "sequence_number", *EVENT_ORDER, gap_ms.alias("time_diff_ms")
    )


def visit_timeline(
    searches: DataFrame, clicks: DataFrame, custom_events: DataFrame
) -> DataFrame:
    """Build the numbered event timeline of every visit."""
    return add_event_sequence(visit_events(searches, clicks, custom_events))


def in_visit_order(timeline: DataFrame) -> DataFrame:
    """Sort by visit and sequence number to enable data skipping when reading a single visit."""
    return timeline.orderBy("visit_id", "sequence_number")
