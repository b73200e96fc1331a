"""Audience reports: active users, retention, user groups, bot detection and identity resolution."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    isnull,
    lag,
    lead,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    to_date,
    try_divide,
    try_element_at,
    zeroifnull,
)

from searchtrail.functions.clock import (
    DAY,
    HOUR,
    MILLISECOND,
    time_bucket_index,
    week_start,
)
from searchtrail.functions.columns import most_frequent
from searchtrail.functions.text import null_if_empty, is_non_empty
from searchtrail.models.clicked import mark_clicked
from searchtrail.operators.graph import connected_components
from searchtrail.operators.joins import lookup_join, deduplicated_skew_join
from searchtrail.operators.rows import filter_not_null, union_by_name
from searchtrail.operators.series import fill_gaps
from searchtrail.schemas import EVENT_IDS
from searchtrail.sources.raw import RawTables, Source, open_raw
from searchtrail.storage.scratch import materialize


def get_known_user_searches(raw: RawTables) -> DataFrame:
    """Return the staged searches with a non-empty ``user_id``."""
    return raw.valid("searches").filter(is_non_empty("user_id"))


def rolling_active_users(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active user counts and new users for each date.

    A user enters a window's count on their first active day, or on returning after a gap at least
    as long as the window, and leaves when their last active day falls out of it. Cumulative sums
    of these deltas avoid exploding each active day into 28 rows.
    """
    window_days = {"users_7d": 7, "users_28d": 28}
    user_window = Window.partitionBy("user_id").orderBy("date")
    active_days = (
        get_known_user_searches(open_raw(spark, source))
        .select("user_id", to_date("datetime").alias("date"))
        .distinct()
        .withColumn("pause_before", datediff("date", lag("date").over(user_window)))
        .withColumn("pause_after", datediff(lead("date").over(user_window), "date"))
    )

    def count_gaps(column: str, min_days: int) -> Column:
        return count_if(isnull(column) | (col(column) >= min_days))

    daily_counts = active_days.groupBy("date").agg(
        count("*").alias("users_1d"),
        count_if(isnull("pause_before")).alias("new_users"),
        *[
            count_gaps("pause_before", days).alias(f"entering_{days}")
            for days in window_days.values()
        ],
        *[
            count_gaps("pause_after", days).alias(f"leaving_{days}")
            for days in window_days.values()
        ],
    )

    def cumulative_sum(column: str, lag_days: int) -> Column:
        window = Window.orderBy("date").rowsBetween(
            Window.unboundedPreceding, -lag_days
        )
        return coalesce(F.sum(column).over(window), lit(0))

    rolling_counts = [
        (
            cumulative_sum(f"entering_{days}", 0)
            - cumulative_sum(f"leaving_{days}", days)
        ).alias(name)
        for name, days in window_days.items()
    ]
    return (
        fill_gaps(daily_counts, "date", DAY)
        .select("date", "users_1d", *rolling_counts, "new_users")
        .withColumn("stickiness", try_divide("users_1d", "users_28d"))
    )


def retention_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute weekly retention for each cohort of new users, including weeks with no activity."""
    weekly_counts = (
        get_known_user_searches(open_raw(spark, source))
        .select("user_id", week_start("datetime").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", "week")
        .agg(count("*").alias("users"))
    )
    # The data is small from here on: one row per cohort week, with one map entry per active week.
    cohorts = (
        weekly_counts.groupBy("cohort_week")
        .agg(
            map_from_entries(collect_list(struct("week", "users"))).alias("users"),
            F.max("week").alias("last_week"),
        )
        .withColumn("last_week", F.max("last_week").over(Window.partitionBy()))
    )
    day_offsets = sequence(lit(0), datediff("last_week", "cohort_week"), lit(7))
    cohort_size = try_element_at("users", "cohort_week")
    active_users = zeroifnull(try_element_at("users", date_add("cohort_week", "days")))
    return cohorts.select(
        "*", posexplode(day_offsets).alias("weeks_since", "days")
    ).select(
        "cohort_week",
        col("weeks_since").cast("bigint"),
        cohort_size.alias("cohort_users"),
        active_users.alias("active_users"),
        (active_users / cohort_size).alias("retention"),
    )


def group_engagement(spark: SparkSession, source: Source) -> DataFrame:
    """Return distinct search, clicked search and user counts and the top keyword per user group."""
    raw = open_raw(spark, source)
    searches = raw.valid("searches").select(
        col("id").alias("search_id"), null_if_empty("user_id").alias("user_id")
    )
    memberships = filter_not_null(raw.groups, "group_name").select(
        "search_id", "group_name"
    )
    group_searches = materialize(
        deduplicated_skew_join(memberships, searches, "search_id")
    )
    flagged_searches = mark_clicked(
        group_searches.drop("user_id"), raw.clicks
    ).distinct()
    search_counts = flagged_searches.groupBy("group_name").agg(
        count("*").alias("searches"), count_if("clicked").alias("clicked_searches")
    )
    user_counts = group_searches.groupBy("group_name").agg(
        count_distinct("user_id").alias("users")
    )
    keywords = filter_not_null(raw.keywords, "keyword").select("search_id", "keyword")
    top_keywords = (
        deduplicated_skew_join(
            group_searches.select("search_id", "group_name"), keywords, "search_id"
        )
        .groupBy("group_name", "keyword")
        .agg(count_distinct("search_id").alias("uses"))
        .groupBy("group_name")
        .agg(most_frequent("keyword", "uses").alias("top_keyword"))
    )
    return search_counts.join(user_counts, "group_name").join(
        top_keywords, "group_name", "left"
    )


def robot_visitors(
    spark: SparkSession, source: Source, per_minute: int = 20, hours_per_day: int = 20
) -> DataFrame:
    """Return likely bots: visitors whose search rate or active hours per day reach a threshold.

    ``peak_per_minute`` uses a sliding 60-second window, not clock minutes. Each search opens a
    one-minute interval, and the peak is the maximum running count of open intervals. The count is
    partitioned by hour, carrying over intervals that are still open, so a monitoring bot's
    searches are spread over one task per hour.
    """
    minute_ms = timedelta(minutes=1) // MILLISECOND
    hour_ms = HOUR // MILLISECOND
    intervals = (
        open_raw(spark, source)
        .valid("searches")
        .filter(is_non_empty("visitor_id"))
        .groupBy("visitor_id", "datetime")
        .agg(count_distinct("id").alias("searches"))
        .withColumn("opens", time_bucket_index("datetime", MILLISECOND))
        .withColumn("closes", col("opens") + minute_ms)
    )
    deltas = (
        intervals.selectExpr(
            "*", f"explode(sequence(opens div {hour_ms}, closes div {hour_ms})) AS hour"
        )
        .withColumn("sign", explode(lit([1, -1])))
        .selectExpr(
            "visitor_id",
            "hour",
            "IF(sign = 1, opens, closes) AS instant",
            "sign * searches AS change",
            f"IF(sign = 1 AND hour = opens div {hour_ms}, searches, 0) AS searches",
        )
    )
    hour_window = Window.partitionBy("visitor_id", "hour").orderBy("instant")
    agg_exprs = (
        F.sum("searches").alias("searches"),
        F.max("peak_per_minute").alias("peak_per_minute"),
    )
    return (
        deltas.withColumn("peak_per_minute", F.sum("change").over(hour_window))
        .groupBy("visitor_id", "hour")
        .agg(*agg_exprs)
        .groupBy("visitor_id", expr("hour div 24"))
        .agg(*agg_exprs, count_if(col("searches") > 0).alias("hours"))
        .groupBy("visitor_id")
        .agg(*agg_exprs, F.max("hours").alias("peak_hours_per_day"))
        .filter(
            f"peak_per_minute >= {per_minute} OR peak_hours_per_day >= {hours_per_day}"
        )
    )


def identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve identities as connected components of the user (login) and visitor (device) graph.

    A node is ``user:<id>`` or ``visitor:<id>``, and ``cluster_id`` is the cluster's smallest node.
    """
    raw = open_raw(spark, source)
    edges = materialize(
        union_by_name(raw[table].select("user_id", "visitor_id") for table in EVENT_IDS)
        .distinct()
        .select(
            concat(lit("user:"), null_if_empty("user_id")).alias("src"),
            concat(lit("visitor:"), null_if_empty("visitor_id")).alias("dst"),
        )
    )
    nodes = filter_not_null(
        edges.select(explode(array("src", "dst")).alias("node")), "node"
    ).distinct()
    node_components = materialize(
        nodes.join(
            connected_components(filter_not_null(edges, "src", "dst")), "node", "left"
        ).select("node", coalesce("component", "node").alias("component"))
    )
    is_user = col("node").startswith("user:")
    clusters = node_components.groupBy("component").agg(
        F.min("node").alias("cluster_id"),
        count_if(is_user).alias("cluster_users"),
        count_if(~is_user).alias("cluster_visitors"),
    )
    return lookup_join(node_components, clusters, "component").drop("component")
