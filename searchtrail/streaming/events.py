"""Jobs over multiple event streams: deduplication, sessionization and search-to-click joins."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    explode,
    lit,
    sequence,
    struct,
)

from searchtrail.functions.clock import (
    DAY,
    interval_literal,
    millis_between,
    time_bucket_index,
    week_number_sql,
)
from searchtrail.functions.columns import is_in_numbers
from searchtrail.functions.text import is_non_empty
from searchtrail.models.events import counts_by_type, valid_events
from searchtrail.operators.joins import skew_join
from searchtrail.operators.rows import (
    collect_distinct_values,
    filter_not_null,
    union_by_name,
)
from searchtrail.schemas import EVENT_IDS
from searchtrail.sources.raw import RawTables
from searchtrail.storage.scratch import materialize
from searchtrail.storage.table import with_deletions
from searchtrail.storage.warehouse import Warehouse
from searchtrail.streaming.runner import (
    LAYER,
    STATE_LAYER,
    LiveTable,
    start_foreach_batch,
    stream_to_table,
)

_CROSS_WEEK_PARTITION = -1


def keep_distinct_events(
    streams: RawTables, warehouse: Warehouse, every: str | None = None
) -> LiveTable:
    """Deduplicate events, appending each ID once regardless of how late its duplicates arrive.

    ``dropDuplicates`` would shuffle all duplicates of an ID to one task, while an aggregation
    combines them map-side. An ID is new exactly when all its rows so far share one batch time.
    """
    new_events_df = (
        valid_events(streams, "visit_id", "user_id")
        .withColumn("batch_time", current_timestamp())
        .groupBy("event_type", "event_id")
        .agg(
            F.min(struct("datetime", "visit_id", "user_id")).alias("earliest"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .select("event_type", "event_id", "earliest.*")
    )
    table = warehouse.table(LAYER, "distinct_events")
    return LiveTable(stream_to_table(new_events_df, table, None, every), table.read)


def keep_visitor_sessions(
    streams: RawTables,
    warehouse: Warehouse,
    every: str | None = None,
    idle: timedelta = timedelta(minutes=30),
) -> LiveTable:
    """Sessionize events by visitor, starting a new session after a gap longer than ``idle``.

    Each batch is pre-aggregated by visitor and time bucket of length ``idle``, which cannot contain
    a session gap. The resulting spans are merged with stored sessions within ``idle`` of them, so a
    late event can merge two sessions. Sessions are partitioned by week, with a separate partition
    for the few that cross a week boundary, so a batch reads only the weeks around its events and
    rewrites only the sessions that change.
    """
    start_week = week_number_sql("started_at")
    end_week = week_number_sql("ended_at")
    partition_expr = (
        f"IF({start_week} = {end_week}, {start_week}, {_CROSS_WEEK_PARTITION})"
    )
    sessions = warehouse.table(LAYER, "visitor_sessions", partition_expr)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        spans_df = batch_df.groupBy(
            "visitor_id", time_bucket_index("datetime", idle).alias("slot")
        ).agg(
            F.min("datetime").alias("started_at"),
            F.max("datetime").alias("ended_at"),
            *counts_by_type(),
        )
        spans_df = materialize(spans_df.drop("slot").withColumn("is_new", lit(True)))
        if sessions.exists():
            padded_spans_df = spans_df.select(
                (col("started_at") - interval_literal(idle)).alias("started_at"),
                (col("ended_at") + interval_literal(idle)).alias("ended_at"),
            )
            weeks = collect_distinct_values(
                padded_spans_df, f"explode(sequence({start_week}, {end_week}))"
            )
            visitors_df = spans_df.select("visitor_id").distinct()
            existing_df = sessions.read({*weeks, _CROSS_WEEK_PARTITION}).join(
                visitors_df, "visitor_id", "left_semi"
            )
            spans_df = union_by_name(
                [spans_df, existing_df.withColumn("is_new", lit(False))]
            )
        sessions.upsert(
            _compute_session_changes(spans_df, idle),
            ["visitor_id", "started_at"],
            batch_id,
        )

    events_df = (
        valid_events(streams, "visitor_id")
        .filter(is_non_empty("visitor_id"))
        .drop("event_id")
    )
    return LiveTable(
        start_foreach_batch(events_df, sessions, merge_batch, every), sessions.read
    )


def _compute_session_changes(spans_df: DataFrame, idle: timedelta) -> DataFrame:
    """Return upserts for sessions with a new span and tombstones for the sessions they replace."""
    visitor_window = Window.partitionBy("visitor_id").orderBy("started_at")
    active_until = F.max("ended_at").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    changed_df = materialize(
        spans_df.withColumn(
            "after_pause", col("started_at") - active_until > interval_literal(idle)
        )
        .withColumn("session", count_if("after_pause").over(visitor_window))
        .withColumn(
            "grows", F.max("is_new").over(Window.partitionBy("visitor_id", "session"))
        )
        .filter("grows")
    )
    merged_df = (
        changed_df.groupBy("visitor_id", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *[F.sum(count_col).alias(count_col) for count_col in EVENT_IDS],
        )
        .drop("session")
    )
    return with_deletions(
        merged_df, changed_df.filter("NOT is_new").select(merged_df.columns)
    )


def keep_search_click_matches(
    streams: RawTables,
    warehouse: Warehouse,
    every: str | None = None,
    within: timedelta = timedelta(minutes=30),
) -> LiveTable:
    """Join each search to its clicks up to ``within`` later, regardless of arrival order.

    Both streams are appended to an event log, which replaces join state that could never be
    evicted. Each batch is joined only against the log's time buckets that can contain a match. A
    search stays in ``searches_without_click`` until its first click arrives.
    """
    bucket_size = 4 * within
    buckets_per_week = math.ceil(7 * DAY / bucket_size)
    event_log = warehouse.table(
        STATE_LAYER, "searches_and_clicks", f"floor(slot / {buckets_per_week})"
    )
    matches_table = warehouse.table(LAYER, "search_click_matches")
    unmatched_table = warehouse.table(LAYER, "searches_without_click")

    def update_matches(batch_df: DataFrame, batch_id: int) -> None:
        buckets = collect_distinct_values(
            batch_df, "explode(array(slot - 1, slot, slot + 1))"
        )
        weeks = {bucket // buckets_per_week for bucket in buckets}
        bucket_filter = is_in_numbers("slot", buckets)
        candidates_df = event_log.read(weeks).filter(bucket_filter)
        match_dfs = [
            _join_searches_to_clicks(batch_df, candidates_df, within, bucket_size),
            _join_searches_to_clicks(
                event_log.written_earlier(weeks).filter(bucket_filter),
                batch_df,
                within,
                bucket_size,
            ),
        ]
        matches_table.append(union_by_name(match_dfs), batch_id)

        key = ["search_id", "searched_at"]
        matched_keys_df = matches_table.last_written().select(*key).distinct()
        unmatched_df = skew_join(
            filter_not_null(batch_df, "searched_at"), matched_keys_df, key, "left_anti"
        )
        with_duplicates_df = skew_join(
            candidates_df.select(*key), unmatched_df, key, "left_semi"
        )
        unmatched_table.upsert(
            with_deletions(with_duplicates_df, matched_keys_df), key, batch_id
        )

    bucket_col = time_bucket_index("datetime", bucket_size).alias("slot")
    event_time = col("datetime")
    events_df = union_by_name(
        [
            streams.valid("searches").select(
                col("id").alias("search_id"),
                bucket_col,
                event_time.alias("searched_at"),
            ),
            filter_not_null(streams.valid("clicks"), "search_id").select(
                "search_id",
                bucket_col,
                "click_id",
                event_time.alias("clicked_at"),
                "document_url",
            ),
        ]
    )
    query = stream_to_table(events_df, event_log, None, every, update_matches)
    return LiveTable(
        query, lambda: union_by_name([matches_table.read(), unmatched_table.read()])
    )


def _join_searches_to_clicks(
    search_log_df: DataFrame,
    click_log_df: DataFrame,
    within: timedelta,
    bucket_size: timedelta,
) -> DataFrame:
    """Join on search ID and time bucket, so rows with a reused ID pair up only if close in time."""
    window_end = col("searched_at") + interval_literal(within)
    candidate_buckets = sequence("slot", time_bucket_index(window_end, bucket_size))
    searches_df = filter_not_null(search_log_df, "searched_at").select(
        "search_id", explode(candidate_buckets).alias("slot"), "searched_at"
    )
    clicks_df = filter_not_null(click_log_df, "clicked_at").drop("searched_at")
    return (
        skew_join(searches_df, clicks_df, ["search_id", "slot"])
        .filter(col("clicked_at").between(col("searched_at"), window_end))
        .withColumn("delay_ms", millis_between("searched_at", "clicked_at"))
        .drop("slot")
    )
