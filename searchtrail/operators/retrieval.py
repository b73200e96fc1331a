"""Exact top-k retrieval without scoring every query-item pair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from searchtrail.operators.joins import skew_join, lookup_join
from searchtrail.operators.ranking import top_n_per_group
from searchtrail.operators.rows import union_by_name
from searchtrail.operators.sequence import SEQUENCE_COLUMN, add_sequence_columns
from searchtrail.operators.skew import repartition_for_fan_out
from searchtrail.storage.scratch import materialize

_PREFIX_GROWTH_FACTOR = 8


def top_k_by_total_score(
    query_keys: DataFrame, postings: DataFrame, direct_scores: DataFrame, top: int
) -> DataFrame:
    """Return the ``top`` items per ``query`` by total ``score``, with their rank in ``place``.

    ``query_keys`` maps queries to keys, ``postings`` lists items with positive scores per ``key``,
    and ``direct_scores`` adds query-specific scores. Posting lists are scanned by descending score,
    as in Fagin's threshold algorithm. A query is complete once its lowest-ranked result scores at
    least the upper bound for unseen items; only pending queries are scanned deeper.
    """
    ranked = materialize(
        add_sequence_columns(materialize(postings), "key", [desc("score"), "item"])
    )
    query_keys, direct_scores, depth, results = (
        materialize(query_keys),
        materialize(direct_scores),
        _PREFIX_GROWTH_FACTOR * top,
        [],
    )
    while True:
        next_scores = ranked.filter(col(SEQUENCE_COLUMN) == depth + 1).selectExpr(
            "key", "score AS unread"
        )
        upper_bounds = lookup_join(query_keys, next_scores, "key", "inner")
        prefix_scores = lookup_join(
            repartition_for_fan_out(query_keys, depth),
            ranked.filter(col(SEQUENCE_COLUMN) <= depth),
            "key",
            "inner",
        )
        candidates = materialize(_sum_scores([prefix_scores, direct_scores]))
        remaining_scores = skew_join(
            candidates.drop("score"), upper_bounds, "query"
        ).join(ranked.filter(col(SEQUENCE_COLUMN) > depth), ["key", "item"])
        top_items = top_n_per_group(
            _sum_scores([candidates, remaining_scores]),
            "query",
            [desc("score"), "item"],
            top,
        )
        top_items = materialize(top_items)

        pending_queries = materialize(
            upper_bounds.groupBy("query")
            .agg(F.round(F.sum("unread"), 12).alias("unread"))
            .join(top_items.filter(col("place") == top), "query")
            .filter("score < unread")
            .select("query")
        )
        if pending_queries.isEmpty():
            return union_by_name([*results, top_items])
        results.append(top_items.join(pending_queries, "query", "left_anti"))
        query_keys, direct_scores = (
            df.join(pending_queries, "query", "left_semi")
            for df in (query_keys, direct_scores)
        )
        depth *= _PREFIX_GROWTH_FACTOR


def _sum_scores(dfs: list[DataFrame]) -> DataFrame:
    """Sum scores per query and item, rounding so that summation order cannot affect ties."""
    scores = union_by_name(df.select("query", "item", "score") for df in dfs)
    return scores.groupBy("query", "item").agg(
        F.round(F.sum("score"), 12).alias("score")
    )
