"""Iterative graph algorithms on edge tables with the columns ``src`` and ``dst``.

Each iteration is a join and an aggregation. Skew-aware joins handle high-degree nodes, and
intermediate results are materialized to shared storage, so losing an executor costs at most a few
iterations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from searchtrail.operators.joins import skew_join, lookup_join, repeated_lookup
from searchtrail.operators.rows import create_local_df, union_by_name
from searchtrail.storage.scratch import materialize

_STEPS_PER_PLAN = 5

# Exceeds the node count of any graph, so only a path with a cycle can reach this length.
_INFINITE_DISTANCE = 2**50


def propagate(edges: DataFrame, values: DataFrame, steps: int) -> DataFrame:
    """Set each node's ``value`` to the weighted sum of its in-neighbours' values, ``steps`` times.

    ``edges`` should be materialized. Nodes that receive no value are omitted.
    """
    with repeated_lookup(edges, "src") as join_edges:
        for step in range(1, steps + 1):
            values = (
                join_edges(values.withColumnRenamed("node", "src"))
                .groupBy(col("dst").alias("node"))
                .agg(F.sum(col("weight") * col("value")).alias("value"))
            )
            if step % _STEPS_PER_PLAN == 0 or step == steps:
                values = materialize(values)
    return values


def pagerank(
    nodes: DataFrame, edges: DataFrame, steps: int, damping: float = 0.85
) -> DataFrame:
    """Add each node's PageRank ``score`` after ``steps`` iterations from a uniform distribution.

    ``nodes`` should be materialized, with a string ``node`` and ``weight_out``, the total
    ``weight`` of its outgoing edges. Dangling nodes distribute their score over all nodes.

    Each score is the inflow along edges plus a uniform teleport term. That term is modelled as a
    virtual node, so iterations don't need to collect a global sum.
    """
    num_nodes = nodes.count()
    teleport_node = "*"

    def add_prefix(column: str) -> Column:
        return concat(lit("+"), column)

    link_edges = lookup_join(
        edges, nodes.selectExpr("node AS src", "weight_out"), "src"
    ).select(
        add_prefix("src").alias("src"),
        add_prefix("dst").alias("dst"),
        (damping * col("weight") / col("weight_out")).alias("weight"),
    )
    teleport_edges = nodes.select(
        add_prefix("node").alias("src"),
        lit(teleport_node).alias("dst"),
        (when(col("weight_out") > 0, 1 - damping).otherwise(1.0) / num_nodes).alias(
            "weight"
        ),
    )
    transitions = (
        union_by_name([link_edges, teleport_edges])
        .withColumn("src", explode(array("src", lit(teleport_node))))
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )
    initial_values = create_local_df(
        nodes.sparkSession,
        [(teleport_node, 1 / max(num_nodes, 1))],
        "node string, value double",
    )
    values = propagate(materialize(transitions), initial_values, steps)
    teleport_score = (
        values.filter(col("node") == teleport_node).select("value").scalar()
    )
    inflows = values.selectExpr("node AS labelled", "value AS inflow")
    return nodes.join(inflows, add_prefix("node") == col("labelled"), "left").select(
        *nodes.columns, (zeroifnull("inflow") + teleport_score).alias("score")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by one of its members.

    Each iteration maps every node to the minimum of itself and its neighbours under a new random
    ordering, then contracts the graph to those representatives. This shrinks it by a constant
    factor, so any chain takes a logarithmic number of iterations (Bögeholz, Brand and Todor, 2020).
    The first iteration uses the natural node order, which collapses stars whose centres sort first.
    """
    mappings = []
    edges = materialize(_normalize_edges(edges))
    while not edges.isEmpty():
        mapping = materialize(_find_min_neighbours(edges, seed=len(mappings)))
        mappings.append(mapping)
        contracted = edges
        for endpoint in ("src", "dst"):
            renamed = mapping.withColumnRenamed("node", endpoint)
            contracted = lookup_join(
                contracted, renamed, endpoint, "inner", heavy=edges
            )
            contracted = contracted.drop(endpoint).withColumnRenamed(
                "component", endpoint
            )
        edges = materialize(_normalize_edges(contracted))

    if not mappings:
        return edges.toDF("node", "component")
    labels = mappings.pop()
    for mapping in reversed(mappings):
        merged = lookup_join(
            mapping, labels.toDF("component", "merged_into"), "component"
        )
        labels = merged.select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = ("src", "dst")
    ordered = edges.select(
        least(*endpoints).alias("src"), greatest(*endpoints).alias("dst")
    )
    return ordered.filter("src <> dst").distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(endpoint: str) -> Column:
        rank = xxhash64(endpoint, lit(seed)) if seed else lit(0)
        return struct(rank.alias("rank"), col(endpoint).alias("node"))

    min_endpoint = least(build_sort_key("src"), build_sort_key("dst"))
    return (
        edges.select(
            explode(array("src", "dst")).alias("node"), min_endpoint.alias("first")
        )
        .groupBy("node")
        .agg(F.min("first")["node"].alias("component"))
    )


def find_nearest_targets(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the nearest ``target`` and its ``hops`` for each non-target ``node`` that reaches one.

    Ties go to the smallest target. Shortest paths propagate backwards from all targets until
    convergence. After each iteration, path compression bypasses nodes with out-degree 1, so a long
    chain takes a logarithmic number of iterations.
    """
    edges = materialize(edges.distinct().withColumn("hops", lit(1).cast("bigint")))
    edges = materialize(skew_join(edges, targets.toDF("src"), "src", "left_anti"))
    routes = targets.selectExpr("node", "struct(0L AS hops, node AS target) AS route")
    while True:
        candidates = lookup_join(
            edges, routes.toDF("dst", "route"), "dst", "inner"
        ).selectExpr(
            "src AS node",
            "struct(hops + route.hops AS hops, route.target AS target) AS offer",
        )
        merged = materialize(
            union_by_name([routes, candidates])
            .groupBy("node")
            .agg(F.min("route").alias("route"), F.min("offer").alias("offer"))
        )
        routes = merged.select("node", least("route", "offer").alias("route"))
        if merged.filter("route IS NULL OR offer < route").isEmpty():
            return routes.select("node", "route.*").filter("hops > 0")
        edges = materialize(_compress_paths(edges))


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Extend each edge past its destination if that node has out-degree 1, preserving distances."""
    single_successors = (
        edges.groupBy("src")
        .agg(count("*").alias("ways"), F.min(struct("dst", "hops")).alias("onward"))
        .filter("ways = 1")
        .selectExpr("src AS dst", "onward")
    )
    return (
        lookup_join(edges, single_successors, "dst")
        .groupBy("src", coalesce("onward.dst", "dst").alias("dst"))
        .agg(F.min(col("hops") + zeroifnull("onward.hops")).alias("hops"))
        .filter(f"src <> dst AND hops < {_INFINITE_DISTANCE}")
    )
