"""Incremental updates for three marts from numbered batches (deliveries) of raw rows.

Each function processes one batch and leaves its mart equal to a full rebuild over all batches so
far, including late-arriving rows. It recomputes and writes only the affected rows. Batches must be
applied in ascending order of their numbers. Updates are idempotent, so a fully or partially applied
batch can be rerun.

History is partitioned by week, and a narrow index maps each id to its week partitions. An update
reads that index and the matching partitions, and prunes the rest of the history.
"""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit, to_date, xxhash64

from searchtrail.functions.clock import week_number_sql
from searchtrail.models.marts import (
    ACTIVITY_COLUMNS,
    ACTIVITY_INPUTS,
    daily_traffic,
    join_activity,
    build_narrow_activity,
)
from searchtrail.models.timeline import add_event_sequence, visit_events
from searchtrail.operators.joins import skew_join
from searchtrail.operators.rows import (
    collect_distinct_values,
    filter_not_null,
    union_by_name,
)
from searchtrail.operators.sizes import will_be_broadcast
from searchtrail.parallel import run_in_parallel
from searchtrail.schemas import EVENT_IDS
from searchtrail.sources.raw import RawTables
from searchtrail.storage.scratch import materialize, scratch_scope
from searchtrail.storage.table import Table
from searchtrail.storage.warehouse import Warehouse

LAYER = "incremental"

_WEEK_SQL = week_number_sql("datetime")


class _WeekIndex:
    """Index from key hash to week partitions. A hash collision only causes extra partition reads."""

    def __init__(self, warehouse: Warehouse, name: str, key: str):
        self._table = warehouse.table("history", f"{name}_weeks")
        self._key = key

    def add(self, df: DataFrame, number: int, unique: bool = False) -> None:
        """Index ``df``. Set ``unique`` to skip deduplication if it has one row per key and week."""
        entries = self._hashed(df).select("key_hash", "week")
        self._table.append(entries if unique else entries.distinct(), number)

    def weeks_of(self, keys: DataFrame) -> set[int]:
        hashes = self._hashed(keys).select("key_hash").distinct()
        entries = self._table.read().join(hashes, "key_hash", "left_semi")
        return collect_distinct_values(entries, "week")

    def _hashed(self, df: DataFrame) -> DataFrame:
        return filter_not_null(df, self._key).withColumn(
            "key_hash", xxhash64(self._key)
        )


class _MartInputHistory:
    """History tables for one mart's inputs. Each has ``search_id`` and ``week`` columns."""

    def __init__(
        self, warehouse: Warehouse, mart_name: str, table_names: Iterable[str]
    ):
        self.tables = {
            name: warehouse.table("history", f"{mart_name}_{name}", "week")
            for name in table_names
        }
        self.index = _WeekIndex(warehouse, mart_name, "search_id")

    def add(self, batch: Mapping[str, DataFrame], number: int) -> DataFrame:
        """Append a batch and return the written ids and weeks, which the caller must index."""
        run_in_parallel(
            lambda name: self.tables[name].append(batch[name], number), batch
        )
        written_dfs = (self.tables[name].last_written() for name in batch)
        return union_by_name(df.select("search_id", "week") for df in written_dfs)

    def rows(self) -> list[DataFrame]:
        return [table.read() for table in self.tables.values()]

    def rows_of(
        self, search_ids: DataFrame, joined_later: Collection[str] = ()
    ) -> list[DataFrame]:
        """Return each table's rows that match the materialized ``search_ids`` on ``search_id``.

        The tables in ``joined_later`` are filtered by the caller's own join. They are prefiltered
        here only if a broadcast join is possible, which avoids shuffling the unmatched rows.
        """
        weeks = self.index.weeks_of(search_ids)
        pruned_dfs = {name: table.read(weeks) for name, table in self.tables.items()}
        unfiltered_tables = () if will_be_broadcast(search_ids) else joined_later
        return [
            (
                df
                if name in unfiltered_tables
                else skew_join(df, search_ids, "search_id", "left_semi")
            )
            for name, df in pruned_dfs.items()
        ]


def _materialize_search_ids(df: DataFrame) -> DataFrame:
    return materialize(df.select("search_id").distinct())


def _select_with_week(delivery: RawTables, table: str, *columns: str) -> DataFrame:
    return delivery.valid(table).selectExpr(
        *columns, f"coalesce({_WEEK_SQL}, -1) AS week"
    )


@scratch_scope()
def update_daily_traffic(
    warehouse: Warehouse, delivery: RawTables, number: int
) -> Table:
    """Recompute the counts for dates that have new searches, or whose searches have new clicks.

    ``changed_in`` is the last batch that inserted a row or changed one of its counts.
    """
    mart = warehouse.table(LAYER, "daily_traffic")
    if mart.includes(number):
        return mart
    batch = {
        "searches": _select_with_week(
            delivery, "searches", "id AS search_id", "datetime", "user_id"
        ),
        "clicks": _select_with_week(
            delivery, "clicks", "search_id", "click_id", "visitor_id"
        ),
    }
    history = _MartInputHistory(warehouse, "daily_traffic", batch)
    new_keys = history.add(batch, number)
    history.index.add(new_keys, number)

    if mart.exists():
        affected_searches = union_by_name(
            [
                batch["searches"],
                history.rows_of(_materialize_search_ids(batch["clicks"]))[0],
            ]
        )
        affected_days = collect_distinct_values(
            affected_searches, "struct(week, DATE(datetime) AS date)"
        )
        searches = history.tables["searches"].read({day.week for day in affected_days})
        searches = searches.filter(
            to_date("datetime").isin([day.date for day in affected_days])
        )
        _, clicks = history.rows_of(_materialize_search_ids(searches))
    else:
        searches, clicks = history.rows()
    counts = daily_traffic(
        build_narrow_activity(searches.withColumnRenamed("search_id", "id"), clicks)
    )
    if mart.exists():
        counts = counts.join(mart.read(), counts.columns, "left_anti")
    mart.upsert(
        counts.withColumn("changed_in", lit(number).cast("bigint")), ["date"], number
    )
    return mart


@scratch_scope()
def update_visit_timeline(
    warehouse: Warehouse, delivery: RawTables, number: int
) -> Table:
    """Resequence the visits that have new events. The mart also serves as its own history table.

    ``visit_changed_in`` is the last batch that contained an event for the visit.
    """
    mart = warehouse.table(LAYER, "visit_timeline", _WEEK_SQL)
    if mart.includes(number):
        return mart
    events = visit_events(*map(delivery.valid, EVENT_IDS))
    index = _WeekIndex(warehouse, "visit_timeline", "visit_id")
    index.add(events.withColumn("week", expr(_WEEK_SQL)), number)
    if mart.exists():
        stored_events = mart.read(index.weeks_of(events)).select(events.columns)
        affected_events = skew_join(stored_events, events, "visit_id", "left_semi")
        events = materialize(union_by_name([events, affected_events]))
    timeline = add_event_sequence(events).withColumn(
        "visit_changed_in", lit(number).cast("bigint")
    )
    mart.upsert(timeline, ["visit_id"], number)
    return mart


@scratch_scope()
def update_search_activity(
    warehouse: Warehouse, delivery: RawTables, number: int
) -> Table:
    """Rebuild the fact rows for searches that have a new row in any input table.

    Keywords, groups and clicks are buffered in the history until their search arrives. ``added_in``
    is the latest batch among the raw rows that form a fact row.
    """
    mart = warehouse.table(LAYER, "search_activity")
    if mart.includes(number):
        return mart
    delivery_columns = {table: f"{table}_delivery" for table in ACTIVITY_INPUTS}
    batch = {
        table: _select_with_week(
            delivery, table, *columns, f"{number}L AS {delivery_columns[table]}"
        )
        for table, columns in ACTIVITY_INPUTS.items()
    }
    history = _MartInputHistory(warehouse, "search_activity", batch)
    new_keys = history.add(batch, number)
    users = _select_with_week(delivery, "searches", "user_id", "username")
    users = materialize(filter_not_null(users, "user_id").distinct())
    username_table = _update_user_names(warehouse, users, number)
    missing_username_index = _WeekIndex(
        warehouse, "search_activity_nameless", "user_id"
    )

    if mart.exists():
        new_usernames = username_table.last_written()
        backfill_candidates = history.tables["searches"].read(
            missing_username_index.weeks_of(new_usernames)
        )
        backfill_searches = skew_join(
            backfill_candidates, new_usernames, "user_id", "left_semi"
        )
        # Searches that need a username backfill are already indexed, so omit their week.
        affected_keys = materialize(
            union_by_name([new_keys, backfill_searches.select("search_id")]).distinct()
        )
        history.index.add(filter_not_null(affected_keys, "week"), number, unique=True)
        search_ids = affected_keys.select("search_id")
        searches, *details = history.rows_of(
            search_ids, joined_later=batch.keys() - {"searches"}
        )
    else:
        history.index.add(new_keys, number)
        searches, *details = history.rows()
    missing_username_index.add(users.filter("username IS NULL"), number, unique=True)
    # Salting a skewed search_id references all joined columns by name, so names must be unique.
    details = [df.drop("week") for df in details]
    activity = join_activity(searches, username_table.read(), details).select(
        *ACTIVITY_COLUMNS, greatest(*delivery_columns.values()).alias("added_in")
    )
    mart.upsert(activity, ["search_id"], number)
    return mart


def _update_user_names(warehouse: Warehouse, searches: DataFrame, number: int) -> Table:
    """Store the first username seen per user, so their earlier rows are backfilled at most once."""
    username_table = warehouse.table("history", "search_activity_user_names")
    new_usernames = (
        filter_not_null(searches, "user_id", "username")
        .groupBy("user_id")
        .agg(F.min("username").alias("username"))
    )
    if username_table.exists():
        new_usernames = new_usernames.join(
            username_table.read(), "user_id", "left_anti"
        )
    username_table.append(new_usernames, number)
    return username_table
