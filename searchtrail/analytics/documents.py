"""Click-based document reports: dwell time, related documents and centrality."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from searchtrail.analytics.visits import get_known_visit_events
from searchtrail.functions.clock import MILLISECOND, millis_between
from searchtrail.functions.text import is_non_empty
from searchtrail.operators.asof import asof_join
from searchtrail.operators.cooccurrence import find_top_cooccurrences
from searchtrail.operators.graph import pagerank
from searchtrail.operators.percentiles import median_by_group
from searchtrail.operators.rows import filter_not_null, union_by_name
from searchtrail.operators.sequence import add_sequence_columns
from searchtrail.sources.raw import RawTables, Source, open_raw
from searchtrail.storage.scratch import materialize


def _get_document_views(raw: RawTables) -> DataFrame:
    visit_clicks = filter_not_null(raw.valid("clicks"), "document_url").filter(
        is_non_empty("visit_id")
    )
    return visit_clicks.select("visit_id", "datetime", "click_id", "document_url")


def document_dwell_time(
    spark: SparkSession,
    source: Source,
    longest: timedelta = timedelta(minutes=30),
    short: timedelta = timedelta(seconds=30),
) -> DataFrame:
    """Compute each document's median dwell time (time to the visit's next event) and bounce count.

    Dwell time is null for a view with no subsequent event within ``longest``.
    """
    raw = open_raw(spark, source)
    event_times = get_known_visit_events(raw).select("visit_id", "datetime")
    views_with_next_event = asof_join(
        _get_document_views(raw).distinct().drop("click_id"),
        event_times,
        "visit_id",
        "datetime",
        forward=True,
        strict=True,
        heavy=event_times,
    )
    dwell_ms = millis_between("datetime", "match.datetime")
    views = materialize(
        views_with_next_event.select(
            "document_url",
            when(dwell_ms <= longest // MILLISECOND, dwell_ms).alias("dwell"),
        )
    )
    view_counts = views.groupBy("document_url").agg(
        count("*").alias("views"),
        count("dwell").alias("timed_views"),
        count_if(col("dwell") < short // MILLISECOND).alias("short_views"),
    )
    return view_counts.join(
        median_by_group(views, ["document_url"], "dwell", "median_dwell_ms"),
        "document_url",
        "left",
    )


def co_clicked_documents(
    spark: SparkSession, source: Source, top: int = 5
) -> DataFrame:
    """Return each document's top co-clicked documents, requiring at least two shared visits."""
    clicks = open_raw(spark, source).clicks.filter(
        is_non_empty("visit_id") & is_non_empty("document_url")
    )
    baskets = clicks.selectExpr("visit_id AS basket", "document_url AS item").distinct()
    return find_top_cooccurrences(baskets, top).toDF(
        "document_url", "place", "related_url", "shared_visits", "jaccard"
    )


def document_pagerank(
    spark: SparkSession, source: Source, steps: int = 20
) -> DataFrame:
    """Compute document PageRank over the transitions between consecutive clicks in a visit."""
    # Duplicate rows are adjacent when sorted and share a document, so they add no transitions.
    transitions = materialize(
        add_sequence_columns(
            _get_document_views(open_raw(spark, source)).withColumnRenamed(
                "document_url", "dst"
            ),
            "visit_id",
            ["datetime", "click_id", "dst"],
            previous={"src": "dst"},
        )
        .groupBy("src", "dst")
        .agg(count_if(col("src") != col("dst")).alias("weight"))
    )
    edges = transitions.filter("weight > 0")
    endpoint_weights = [
        transitions.selectExpr(
            "dst AS node", "weight AS weight_in", "0L AS weight_out"
        ),
        edges.selectExpr("src AS node", "0L AS weight_in", "weight AS weight_out"),
    ]
    nodes = materialize(
        union_by_name(endpoint_weights)
        .groupBy("node")
        .agg(
            F.sum("weight_in").alias("weight_in"),
            F.sum("weight_out").alias("weight_out"),
        )
    )
    return pagerank(nodes, edges, steps).toDF(
        "document_url", "moves_in", "moves_out", "score"
    )
