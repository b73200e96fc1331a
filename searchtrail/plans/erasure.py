"""Delete the data of users who have been inactive beyond a retention period."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from searchtrail.functions.clock import DAY, interval_literal, timestamp_ntz_literal
from searchtrail.functions.text import is_non_empty
from searchtrail.operators.joins import skew_join
from searchtrail.operators.rows import get_max_datetime, union_by_name
from searchtrail.operators.skew import NO_HOT_KEYS
from searchtrail.parallel import run_in_parallel
from searchtrail.plans.project import Project
from searchtrail.plans.refresh import refresh
from searchtrail.schemas import EVENT_IDS, SEARCH_REFERENCES
from searchtrail.sources.raw import open_raw
from searchtrail.storage.scratch import materialize, scratch_scope
from searchtrail.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


@scratch_scope()
def erase_dormant_users(
    warehouse: Warehouse, as_of: datetime | None = None, days: int = 28
) -> dict[str, int]:
    """Erase users with no events since ``days`` before ``as_of`` (default: the latest search time).

    Deletes their rows from the raw tables, along with anonymous rows that reference their searches,
    then rebuilds all models and removes the replaced data. Directories written by another process
    are never removed, only logged as a warning. The searches table is replaced last, so an
    interrupted run is safe to retry. Returns the number of erased rows per table.
    """
    raw = open_raw(warehouse.spark, warehouse.root)
    cutoff = timestamp_ntz_literal(
        as_of or get_max_datetime(raw.searches)
    ) - interval_literal(days * DAY)
    events = union_by_name(
        raw[table].select("user_id", "datetime") for table in EVENT_IDS
    )
    dormant_users = materialize(
        events.filter(is_non_empty("user_id") & cutoff.isNotNull())
        .groupBy("user_id")
        .agg(count_if(col("datetime") > cutoff).alias("recent"))
        .filter("recent = 0")
    )
    dormant_searches = skew_join(
        raw.searches, dormant_users, "user_id", "left_semi", unique=True
    )
    dormant_searches = materialize(dormant_searches.select("id").distinct())

    def erase_from_table(table: str) -> int:
        observation = Observation()
        retained_df = _drop_erased_rows(
            raw[table], table, dormant_users, dormant_searches, observation
        )
        warehouse.replace("raw", table, retained_df)
        erased_count = observation.get["erased"]
        log.info("Erased %d rows from %s", erased_count, table)
        return erased_count

    counts = dict(
        zip(SEARCH_REFERENCES, run_in_parallel(erase_from_table, SEARCH_REFERENCES))
    )
    counts["searches"] = erase_from_table("searches")
    refresh(Project(warehouse.spark, warehouse.root, warehouse)).raise_on_failure()
    warehouse.free_replaced()
    for table in warehouse.tables().values():
        for folder in table.unused_folders():
            log.warning("%s may still hold erased rows and should be removed", folder)
    return counts


def _drop_erased_rows(
    df: DataFrame,
    table: str,
    users: DataFrame,
    searches: DataFrame,
    observation: Observation,
) -> DataFrame:
    """Drop erased rows from a raw table and record their count in ``observation`` as ``erased``.

    The metric is observed after the last shuffle, so task retries are not double-counted.
    """
    flagged_df = _flag_rows_for_erasure(df, table, users, searches)
    observed_df = flagged_df.observe(observation, count("_erased").alias("erased"))
    return observed_df.filter("_erased IS NULL").select(*df.columns)


def _flag_rows_for_erasure(
    df: DataFrame, table: str, users: DataFrame, searches: DataFrame
) -> DataFrame:
    """Set ``_erased`` on rows to delete. Each row is joined once: on user ID, or else search ID."""

    def flag_matches(
        subset_df: DataFrame, keys_df: DataFrame, join_key: str
    ) -> DataFrame:
        flags_df = keys_df.select(join_key, lit(True).alias("_erased"))
        return skew_join(
            subset_df, flags_df, join_key, "left", right_heavy=NO_HOT_KEYS, sparse=True
        )

    if table not in SEARCH_REFERENCES:
        return flag_matches(df, users, "user_id")
    foreign_key = SEARCH_REFERENCES[table]
    searches = searches.withColumnRenamed("id", foreign_key)
    if table not in EVENT_IDS:
        return flag_matches(df, searches, foreign_key)
    has_user = coalesce(is_non_empty("user_id"), lit(False))
    identified = df.filter(has_user)
    anonymous = df.filter(~has_user)
    return union_by_name(
        [
            flag_matches(identified, users, "user_id"),
            flag_matches(anonymous, searches, foreign_key),
        ]
    )
