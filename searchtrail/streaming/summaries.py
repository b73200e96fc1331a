"""Single-stream aggregations by hour, keyword, user and item.

All use partial aggregation before the shuffle, so a hot key sends one row per task to the state
store.
"""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from searchtrail.functions.clock import (
    DAY,
    hour_start,
    time_bucket_index,
    time_bucket_start,
)
from searchtrail.functions.columns import is_in_numbers
from searchtrail.functions.text import is_set
from searchtrail.insights.leaders import (
    ITEM_COLUMNS,
    build_item_leaderboard,
    aggregate_item_clicks,
)
from searchtrail.models.marts import keywords_summary
from searchtrail.models.terms import extract_words
from searchtrail.operators.ranking import top_n_per_group
from searchtrail.operators.rows import (
    collect_distinct_values,
    filter_not_null,
    collect_scalar,
    union_by_name,
)
from searchtrail.sources.raw import RawTables
from searchtrail.storage.warehouse import Warehouse
from searchtrail.streaming.runner import LAYER, STATE_LAYER, LiveTable, stream_to_table

_NUM_BUCKETS = 64


def keep_hourly_searches(
    streams: RawTables, warehouse: Warehouse, every: str | None = None
) -> LiveTable:
    """Aggregate search volume, empty results, flagged clicks and response time by hour and site."""
    valid_response_ms = when(col("response_time_ms") >= 0, col("response_time_ms"))
    hourly_df = (
        streams.valid("searches")
        .groupBy(hour_start("datetime").alias("hour_start"), "origin_level1")
        .agg(
            count("*").alias("searches"),
            count_if(col("number_of_results") == 0).alias("zero_results"),
            count_if(is_set("with_clicks")).alias("flagged_clicked"),
            avg(valid_response_ms).alias("mean_response_ms"),
            F.max(valid_response_ms).alias("max_response_ms"),
        )
    )
    table = warehouse.table(LAYER, "hourly_searches")
    return LiveTable(
        stream_to_table(hourly_df, table, ["hour_start", "origin_level1"], every),
        table.read,
    )


def keep_keywords_summary(
    streams: RawTables, warehouse: Warehouse, every: str | None = None
) -> LiveTable:
    """Incrementally maintain the keyword summary mart."""
    table = warehouse.table(LAYER, "keywords_summary")
    query = stream_to_table(
        keywords_summary(streams.keywords), table, ["keyword"], every
    )
    return LiveTable(query, table.read)


def keep_user_profiles(
    streams: RawTables, warehouse: Warehouse, every: str | None = None
) -> LiveTable:
    """Maintain user profiles with an exact distinct visitor count.

    A batch only updates state for the users it contains. Searches are unioned with one row per
    newly seen (user, visitor) pair. The pairs are deduplicated on a salted key first, so traffic
    from a monitoring account doesn't all go to one task.
    """
    searches_df = filter_not_null(streams.valid("searches"), "user_id")
    distinct_visitors_df = (
        filter_not_null(searches_df, "visitor_id")
        .withColumn("lane", pmod(xxhash64("id", "datetime"), lit(_NUM_BUCKETS)))
        .select("user_id", "visitor_id", "lane")
        .dropDuplicates()
        .dropDuplicates(["user_id", "visitor_id"])
    )
    user_searches_df = searches_df.select(
        "user_id", "id", "username", "country", "number_of_results"
    )
    profiles_df = (
        union_by_name([user_searches_df, distinct_visitors_df])
        .groupBy("user_id")
        .agg(
            F.min("username").alias("username"),
            F.min("country").alias("country"),
            count("visitor_id").alias("unique_visitors"),
            count("id").alias("total_searches"),
            F.sum("number_of_results").alias("total_results_shown"),
        )
    )
    table = warehouse.table(LAYER, "user_profiles")
    return LiveTable(
        stream_to_table(profiles_df, table, ["user_id"], every), table.read
    )


def keep_top_items(
    streams: RawTables, warehouse: Warehouse, every: str | None = None, ranks: int = 10
) -> LiveTable:
    """Maintain the leaderboard of most clicked items.

    All items are counted, so an item entering the leaderboard has its full count. Totals are
    partitioned by bit length and only ever increase. A refresh reads from the lowest partition on
    the current leaderboard upwards, and scans lower ones only if ties leave too few ranks.
    """
    totals_table = warehouse.table(
        STATE_LAYER, "item_totals", "length(bin(total_clicks))"
    )
    leaderboard = warehouse.table(LAYER, "top_items")

    def refresh_leaderboard(updated_df: DataFrame, batch_id: int) -> None:
        min_clicks = (
            leaderboard.exists()
            and collect_scalar(leaderboard.read(), F.min("total_clicks"))
            or 1
        )
        for min_bits in range(min_clicks.bit_length(), 0, -1):
            candidates_df = totals_table.read(range(min_bits, 64))
            if (
                min_bits == 1
                or collect_scalar(candidates_df, count_distinct("total_clicks"))
                >= ranks
            ):
                break
        leaderboard.replace(build_item_leaderboard(candidates_df, ranks), batch_id)

    query = stream_to_table(
        aggregate_item_clicks(streams.clicks),
        totals_table,
        ITEM_COLUMNS,
        every,
        refresh_leaderboard,
    )
    return LiveTable(query, leaderboard.read)


def keep_sliding_keywords(
    streams: RawTables,
    warehouse: Warehouse,
    every: str | None = None,
    window: timedelta = timedelta(hours=24),
    slide: timedelta = timedelta(hours=6),
    top: int = 10,
) -> LiveTable:
    """Maintain the most frequent words in each sliding window.

    Words are counted once per pane of length ``slide``, not once per overlapping window. Only
    windows that contain an updated pane are re-ranked.
    """
    if window % slide:
        raise ValueError("The window must be a whole number of slides.")
    panes_per_window = window // slide
    panes_per_week = math.ceil(7 * DAY / slide)
    counts_table = warehouse.table(
        STATE_LAYER, "word_panes", f"floor(pane / {panes_per_week})"
    )
    rankings_table = warehouse.table(LAYER, "sliding_keywords")

    def update_rankings(updated_df: DataFrame, batch_id: int) -> None:
        # These sets are bounded by the date range. As literals, they let the scan prune other panes.
        windows = {
            pane - offset
            for pane in collect_distinct_values(updated_df, "pane")
            for offset in range(panes_per_window)
        }
        panes = {
            first_pane + offset
            for first_pane in windows
            for offset in range(panes_per_window)
        }
        window_counts_df = (
            counts_table.read({pane // panes_per_week for pane in panes})
            .filter(is_in_numbers("pane", panes))
            .withColumn(
                "first",
                explode(sequence(col("pane") - (panes_per_window - 1), col("pane"))),
            )
            .filter(is_in_numbers("first", windows))
            .groupBy(time_bucket_start("first", slide).alias("window_start"), "word")
            .agg(F.sum("occurrences").alias("occurrences"))
        )
        top_words_df = top_n_per_group(
            window_counts_df, "window_start", [desc("occurrences"), "word"], top
        )
        rankings_table.upsert(
            top_words_df.select("window_start", "place", "word", "occurrences"),
            ["window_start"],
            batch_id,
        )

    pane_counts_df = (
        extract_words(filter_not_null(streams.keywords, "datetime"))
        .groupBy(time_bucket_index("datetime", slide).alias("pane"), "word")
        .agg(count("*").alias("occurrences"))
    )
    query = stream_to_table(
        pane_counts_df, counts_table, ["pane", "word"], every, update_rankings
    )
    return LiveTable(query, rankings_table.read)
