"""SCD Type 2 history of usernames and countries, for point-in-time reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, struct

from searchtrail.operators.asof import asof_join
from searchtrail.operators.rows import filter_not_null
from searchtrail.operators.sequence import SEQUENCE_COLUMN, add_sequence_columns
from searchtrail.sources.raw import Source, open_raw
from searchtrail.storage.scratch import materialize
from searchtrail.storage.warehouse import Target, open_warehouse

_TRACKED_COLUMNS = ("username", "country")


def user_profile_history(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Build one row per user and profile version, valid until the next version starts.

    A new version starts whenever the username or country changes. Nulls are forward-filled, and
    conflicting values at the same timestamp resolve to the minimum. ``searches`` counts the
    distinct searches made during the version. The result overwrites ``marts/user_profile_history``.
    """
    searches = filter_not_null(open_raw(spark, source).valid("searches"), "user_id")
    searches = searches.select("id", "user_id", "datetime", *_TRACKED_COLUMNS)

    def sequence_by_user(df: DataFrame, **column_specs: dict[str, str]) -> DataFrame:
        return add_sequence_columns(
            df, "user_id", ["datetime"], heavy=searches, **column_specs
        )

    min_value_aggs = [F.min(name).alias(f"given_{name}") for name in _TRACKED_COLUMNS]
    observations = searches.groupBy("user_id", "datetime").agg(*min_value_aggs)
    forward_filled_df = sequence_by_user(
        observations, latest={name: f"given_{name}" for name in _TRACKED_COLUMNS}
    )
    profiles = forward_filled_df.select(
        "user_id", "datetime", struct(*_TRACKED_COLUMNS).alias("profile")
    )
    changes = sequence_by_user(profiles, previous={"before": "profile"}).filter(
        "NOT profile <=> before"
    )
    versions = sequence_by_user(
        changes.drop(SEQUENCE_COLUMN), following={"valid_to": "datetime"}
    )
    versions = materialize(versions.withColumnRenamed(SEQUENCE_COLUMN, "version"))

    version_starts = versions.select("user_id", "datetime", "version")
    search_counts = (
        asof_join(searches, version_starts, "user_id", "datetime", heavy=searches)
        .groupBy("user_id", col("match.version").alias("version"))
        .agg(count_distinct("id").alias("searches"))
    )
    history = versions.join(search_counts, ["user_id", "version"]).selectExpr(
        "user_id",
        "version",
        "profile.*",
        "datetime AS valid_from",
        "valid_to",
        "searches",
    )
    return open_warehouse(spark, target).replace(
        "marts", "user_profile_history", history
    )
