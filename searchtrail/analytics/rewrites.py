"""Query reformulation reports: rewrites within a visit and shortest paths to clicked queries."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_distinct, count_if, struct

from searchtrail.functions.clock import interval_literal
from searchtrail.functions.text import is_non_empty
from searchtrail.models.clicked import mark_clicked
from searchtrail.models.terms import extract_queries
from searchtrail.operators.graph import find_nearest_targets
from searchtrail.operators.sequence import add_sequence_columns
from searchtrail.sources.raw import RawTables, Source, open_raw
from searchtrail.storage.scratch import materialize

REWRITE_WINDOW = timedelta(minutes=5)


def _get_visit_queries(raw: RawTables) -> DataFrame:
    queries = extract_queries(raw.valid("searches")).filter(is_non_empty("visit_id"))
    return queries.select("visit_id", "datetime", "search_id", "query")


def find_query_rewrites(
    raw: RawTables, queries: DataFrame, within: timedelta
) -> DataFrame:
    """Return searches whose ``query`` differs from the previous search in the same visit.

    The previous search must be at most ``within`` older and is added as the struct ``earlier``.
    Duplicate rows are adjacent when sorted and share a query, so no deduplication is needed.
    """
    sequenced_df = add_sequence_columns(
        queries.withColumn(
            "this", struct(*queries.drop("visit_id", "search_id").columns)
        ),
        "visit_id",
        ["datetime", "search_id", "query"],
        previous={"earlier": "this"},
        heavy=raw.searches,
    )
    is_within_window = col("datetime") - col("earlier.datetime") <= interval_literal(
        within
    )
    return sequenced_df.filter(
        is_within_window & (col("query") != col("earlier.query"))
    ).drop("this")


def query_reformulations(
    spark: SparkSession, source: Source, within: timedelta = REWRITE_WINDOW
) -> DataFrame:
    """Count rewrites per query pair, and how often only the rewritten query received a click."""
    raw = open_raw(spark, source)
    return (
        find_query_rewrites(
            raw, mark_clicked(_get_visit_queries(raw), raw.clicks), within
        )
        .groupBy(
            col("earlier.query").alias("from_query"), col("query").alias("to_query")
        )
        .agg(
            count("*").alias("reformulations"),
            count_distinct("visit_id").alias("visits"),
            count_if(col("clicked") & ~col("earlier.clicked")).alias("rescued"),
        )
    )


def query_rescue_paths(
    spark: SparkSession, source: Source, within: timedelta = REWRITE_WINDOW
) -> DataFrame:
    """Find each never-clicked query's nearest clicked query in the rewrite graph of all visits.

    ``hops`` and ``target_query`` are null if no clicked query is reachable.
    """
    raw = open_raw(spark, source)
    searches = _get_visit_queries(raw)
    nodes = materialize(
        mark_clicked(searches, raw.clicks)
        .groupBy(col("query").alias("node"))
        .agg(bool_or("clicked").alias("successful"))
    )
    edges = find_query_rewrites(raw, searches, within).selectExpr(
        "earlier.query AS src", "query AS dst"
    )
    nearest_targets = find_nearest_targets(
        edges, nodes.filter("successful").select("node")
    )
    return (
        nodes.filter("NOT successful")
        .join(nearest_targets, "node", "left")
        .selectExpr("node AS query", "hops", "target AS target_query")
    )
