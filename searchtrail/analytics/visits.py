"""Visit analytics: summaries, funnels, paths, attribution and goal probabilities."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    to_date,
    when,
    xxhash64,
    zeroifnull,
)

from searchtrail.functions.clock import MILLISECOND, millis_between
from searchtrail.functions.text import digest, is_non_empty
from searchtrail.models.events import counts_by_type
from searchtrail.models.timeline import EVENT_ORDER, add_event_sequence, visit_events
from searchtrail.operators.asof import asof_join
from searchtrail.operators.graph import propagate
from searchtrail.operators.joins import lookup_join
from searchtrail.operators.rows import filter_not_null, union_by_name
from searchtrail.operators.sequence import add_sequence_columns
from searchtrail.parallel import run_in_parallel
from searchtrail.schemas import EVENT_IDS
from searchtrail.sources.raw import RawTables, Source, open_raw
from searchtrail.storage.scratch import materialize
from searchtrail.storage.warehouse import Target, open_warehouse


def get_known_visit_events(raw: RawTables) -> DataFrame:
    """Return the timeline events that have a non-empty visit id."""
    return visit_events(*map(raw.valid, EVENT_IDS)).filter(is_non_empty("visit_id"))


def visit_summary(
    spark: SparkSession, source: Source, idle: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Return one row per visit with its time range, event counts, first query and exit event type.

    ``active_ms`` sums the gaps between events, excluding those longer than ``idle``.
    """
    gap_ms = col("time_diff_ms")
    is_query = (col("event_type") == "search") & is_non_empty("event_details")
    query_sequence_number = when(is_query, col("sequence_number"))
    return (
        add_event_sequence(get_known_visit_events(open_raw(spark, source)))
        .groupBy("visit_id")
        .agg(
            F.min("datetime").alias("started_at"),
            F.max("datetime").alias("ended_at"),
            *counts_by_type(),
            F.max(gap_ms).alias("longest_gap_ms"),
            F.sum(when(gap_ms <= idle // MILLISECOND, gap_ms)).alias("active_ms"),
            min_by("event_details", query_sequence_number).alias("first_query"),
            max_by("event_type", "sequence_number").alias("exit_type"),
        )
    )


def visit_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count visits at each funnel step (search, click, custom event) by date of first search."""
    events = get_known_visit_events(open_raw(spark, source))

    def get_event_time(event_type: str):
        return when(col("event_type") == event_type, col("datetime"))

    visits = events.groupBy("visit_id").agg(
        F.min(get_event_time("search")).alias("entered_at"),
        F.min(get_event_time("click")).alias("first_click"),
        F.max(get_event_time("click")).alias("last_click"),
        F.max(get_event_time("custom_event")).alias("last_action"),
    )
    clicked = col("last_click") >= col("entered_at")
    # Min/max timestamps suffice unless a visit has clicks both before and after its first search.
    is_ambiguous = clicked & (col("first_click") < col("entered_at"))
    funnel_counts = materialize(
        filter_not_null(visits, "entered_at")
        .groupBy(
            to_date("entered_at").alias("entry_date"),
            when(is_ambiguous, struct("visit_id", "entered_at", "last_action")).alias(
                "open"
            ),
        )
        .agg(
            count("*").alias("visits_searched"),
            count_if(clicked).alias("visits_clicked"),
            expr(
                "count_if(first_click BETWEEN entered_at AND last_action) AS visits_acted"
            ),
        )
    )
    clicks = events.filter("event_type = 'click'").select("visit_id", "datetime")
    additional_conversions = (
        lookup_join(
            clicks,
            filter_not_null(funnel_counts, "open").select("entry_date", "open.*"),
            "visit_id",
            "inner",
        )
        .filter("datetime BETWEEN entered_at AND last_action")
        .groupBy("entry_date")
        .agg(count_distinct("visit_id").alias("visits_acted"))
    )
    steps = ("visits_searched", "visits_clicked", "visits_acted")
    return (
        union_by_name([funnel_counts, additional_conversions])
        .groupBy("entry_date")
        .agg(*[F.sum(step).alias(step) for step in steps])
    )


def event_path_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count three-step visit paths, with the probability of the third step given the first two.

    A custom event's step is its type and value; ``(start)`` and ``(end)`` mark visit boundaries.
    """
    is_custom = col("event_type") == "custom_event"
    step = coalesce(when(is_custom, col("event_details")), "event_type")
    paths = materialize(
        add_sequence_columns(
            get_known_visit_events(open_raw(spark, source)).withColumn("step_2", step),
            "visit_id",
            EVENT_ORDER,
            previous={"step_1": "step_2"},
            following={"step_3": "step_2"},
        )
        .fillna({"step_1": "(start)", "step_3": "(end)"})
        .groupBy("step_1", "step_2", "step_3")
        .agg(
            count("*").alias("occurrences"), count_distinct("visit_id").alias("visits")
        )
    )
    prefix_counts = paths.groupBy("step_1", "step_2").agg(
        F.sum("occurrences").alias("continuations")
    )
    return lookup_join(paths, prefix_counts, ["step_1", "step_2"]).select(
        *paths.columns, (col("occurrences") / col("continuations")).alias("probability")
    )


def custom_event_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute each custom event to the latest search at or before it in the same visit.

    ``agrees`` indicates whether that search matches the event's ``last_search_id``.
    """
    raw = open_raw(spark, source)
    events = raw.valid("custom_events").select(
        "visit_id", "custom_event_id", "datetime", "event_type", "last_search_id"
    )
    searches = raw.valid("searches").select("visit_id", "datetime", "id")
    return asof_join(
        events, searches.filter(is_non_empty("visit_id")), "visit_id", "datetime"
    ).select(
        "custom_event_id",
        "datetime",
        "event_type",
        col("match.id").alias("search_id"),
        millis_between("match.datetime", "datetime").alias("lag_ms"),
        (col("match.id") == col("last_search_id")).alias("agrees"),
    )


def goal_probability_by_state(
    spark: SparkSession,
    source: Source,
    goal_type: str = "caseCreation",
    moves: int = 10,
) -> DataFrame:
    """Compute each state's probability of reaching a goal event within ``moves`` transitions.

    Visits are modeled as a Markov chain whose states are the distinct pairs of event type and
    details. Probabilities propagate backwards from the goal states along the observed transitions.
    """
    state_columns = ["event_type", "event_details"]
    next_state_columns = {f"next_{column}": column for column in state_columns}
    events = get_known_visit_events(open_raw(spark, source))
    transitions = materialize(
        add_sequence_columns(
            events, "visit_id", EVENT_ORDER, following=next_state_columns
        )
        .groupBy(*state_columns, *next_state_columns)
        .agg(count("*").alias("moves"))
        # Event details can be long strings, so the iteration uses hashes as node ids.
        .select(
            *state_columns,
            digest(*state_columns).alias("node"),
            when(isnotnull("next_event_type"), digest(*next_state_columns)).alias(
                "src"
            ),
            "moves",
        )
    )
    is_goal = (col("event_type") == "custom_event") & col("event_details").startswith(
        f"{goal_type}:"
    )
    states = materialize(
        transitions.groupBy("node", *state_columns)
        .agg(F.sum("moves").alias("events"))
        .withColumn("is_goal", is_goal.eqNullSafe(True))
    )
    goal_states = states.filter("is_goal")
    non_goal_transitions = lookup_join(
        filter_not_null(transitions, "src").select("node", "src", "moves"),
        states.filter("NOT is_goal").select("node", "events"),
        "node",
        "inner",
    )
    edges = union_by_name(
        [
            non_goal_transitions.selectExpr(
                "src", "node AS dst", "moves / events AS weight"
            ),
            goal_states.selectExpr("node AS src", "node AS dst", "1D AS weight"),
        ]
    )
    probabilities = propagate(
        materialize(edges), goal_states.selectExpr("node", "1D AS value"), moves
    )
    return states.join(probabilities, "node", "left").select(
        *state_columns, "events", zeroifnull("value").alias("goal_probability")
    )


def sample_visits(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    share: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write all rows of a ``share`` of visits to the ``sample`` layer and return counts per visit.

    Sampling uses a hash of the visit id, so a visit's inclusion is stable across reruns and new data.
    """
    raw = open_raw(spark, source)
    warehouse = open_warehouse(spark, target)
    normalized_hash = pmod(xxhash64("visit_id", lit(seed)), lit(2**32)) / 2**32

    def write_sample(table: str) -> DataFrame:
        sampled = raw[table].filter(
            is_non_empty("visit_id") & (normalized_hash < share)
        )
        stored = warehouse.replace("sample", table, sampled)
        return stored.select("visit_id", lit(table).alias("kind"))

    counts = [count_if(col("kind") == table).alias(table) for table in EVENT_IDS]
    return (
        union_by_name(run_in_parallel(write_sample, EVENT_IDS))
        .groupBy("visit_id")
        .agg(*counts)
    )
