"""Union of searches, clicks and custom events on their shared context columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit

from searchtrail.models.timeline import EVENT_TYPES
from searchtrail.operators.rows import union_by_name
from searchtrail.schemas import EVENT_IDS
from searchtrail.sources.raw import RawTables


def valid_events(raw: RawTables, *columns: str) -> DataFrame:
    """Return ``event_type``, ``event_id``, ``datetime`` and ``columns`` for rows staging keeps."""
    return union_by_name(
        raw.valid(table).select(
            lit(EVENT_TYPES[table]).alias("event_type"),
            col(id_col).alias("event_id"),
            "datetime",
            *columns,
        )
        for table, id_col in EVENT_IDS.items()
    )


def counts_by_type() -> list[Column]:
    """Return aggregate expressions that count ``searches``, ``clicks`` and ``custom_events``."""
    return [
        count_if(col("event_type") == event_type).alias(table)
        for table, event_type in EVENT_TYPES.items()
    ]
