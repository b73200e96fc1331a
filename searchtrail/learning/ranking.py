"""Click-based document recommendations for users and document rankings for queries."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    log1p,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    struct,
    xxhash64,
)

from searchtrail.functions.text import is_non_empty
from searchtrail.learning.holdout import HOLDOUT_PERIOD, get_cutoff_time
from searchtrail.models.clicked import get_clicked_documents
from searchtrail.models.terms import extract_queries
from searchtrail.operators.joins import lookup_join
from searchtrail.operators.ranking import top_n_per_group
from searchtrail.operators.retrieval import top_k_by_total_score
from searchtrail.operators.rows import filter_not_null, union_by_name
from searchtrail.operators.sequence import SEQUENCE_COLUMN, add_sequence_columns
from searchtrail.parallel import run_in_parallel
from searchtrail.sources.raw import Source, open_raw
from searchtrail.storage.scratch import materialize

# Smoothing term that shrinks the click shares in interest clusters with few clicks.
_INTEREST_PRIOR_CLICKS = 20

# Weight of one query word, measured in clicks for the exact query.
_WORD_WEIGHT = 4.0
# Smoothing term that shrinks the scores of words with few clicks.
_WORD_PRIOR_CLICKS = 5


def recommend_documents(
    spark: SparkSession,
    source: Source,
    top: int = 10,
    holdout: timedelta = HOLDOUT_PERIOD,
    steps: int = 2,
) -> DataFrame:
    """Recommend the ``top`` documents each user hasn't clicked, based on clicks before the holdout.

    Documents clicked by the same users form an interest cluster. A document's score is its share of
    the cluster's clicks, times the number of documents the user clicked in that cluster. Short lists
    fall back to popular documents. Full histories are used without comparing document pairs or
    scoring users against every document, so the cost scales linearly with the number of clicks.
    """
    clicks = filter_not_null(
        open_raw(spark, source).clicks, "datetime", "document_url"
    ).filter(is_non_empty("user_id"))
    training_clicks = clicks.filter(col("datetime") <= get_cutoff_time(clicks, holdout))
    interactions = materialize(
        training_clicks.select("user_id", "document_url").distinct()
    )
    documents = _cluster_documents_by_interest(interactions, steps)

    cluster_totals = documents.groupBy("interest").agg(F.sum("clicks").alias("total"))
    click_shares = lookup_join(documents, cluster_totals, "interest").withColumn(
        "share", col("clicks") / (col("total") + _INTEREST_PRIOR_CLICKS)
    )
    popularity_fallback = documents.withColumns(
        {"interest": lit(0), "share": 1e-9 * log1p("clicks")}
    )
    scores = (
        union_by_name(
            run_in_parallel(
                lambda df: _generate_candidates(interactions, df, top),
                [click_shares, popularity_fallback],
            )
        )
        .groupBy("user_id", "document_url")
        .agg(F.max("score").alias("score"))
        .join(interactions, ["user_id", "document_url"], "left_anti")
    )
    recommendations = top_n_per_group(
        scores, "user_id", [desc("score"), "document_url"], top
    )
    return recommendations.select("user_id", "place", "document_url", "score")


def _cluster_documents_by_interest(interactions: DataFrame, steps: int) -> DataFrame:
    """Return each document's ``clicks`` and ``interest`` cluster, using label propagation.

    Users and documents are alternately assigned to the cluster with the highest bipartite modularity
    gain (observed minus expected edges). Users start in the cluster of their most popular document.
    """
    total_clicks = interactions.count()

    def propagate_labels(
        source_nodes: DataFrame, source_key: str, target_key: str, gain: Column
    ) -> DataFrame:
        cluster_sizes = source_nodes.groupBy("interest").agg(
            F.sum("clicks").alias("size")
        )
        target_degrees = interactions.groupBy(target_key).agg(
            count("*").alias("clicks")
        )
        labeled_edges = lookup_join(
            interactions, source_nodes.drop("clicks"), source_key
        )
        edge_counts = materialize(labeled_edges.groupBy(target_key, "interest").count())
        return materialize(
            lookup_join(
                lookup_join(edge_counts, cluster_sizes, "interest"),
                target_degrees,
                target_key,
                heavy=edge_counts,
            )
            .groupBy(target_key, "clicks")
            .agg(F.max(struct(gain, "interest"))["interest"].alias("interest"))
        )

    modularity_gain = col("count") - col("size") / total_clicks * col("clicks")
    documents = materialize(
        interactions.groupBy("document_url").agg(
            count("*").alias("clicks"), xxhash64("document_url").alias("interest")
        )
    )
    for step in range(steps):
        gain = modularity_gain if step else col("size")
        users = propagate_labels(documents, "document_url", "user_id", gain)
        documents = propagate_labels(users, "user_id", "document_url", modularity_gain)
    return documents


def _generate_candidates(
    interactions: DataFrame, documents: DataFrame, top: int
) -> DataFrame:
    """Return the ``top`` documents per user and interest, plus one for each already clicked there."""
    ranked_documents = materialize(
        add_sequence_columns(documents, "interest", [desc("share"), "document_url"])
    )
    clicked_documents = lookup_join(
        interactions,
        ranked_documents.select("document_url", "interest"),
        "document_url",
    )
    ranks = explode(sequence(lit(1), col("count") + top))
    candidate_ranks = materialize(
        clicked_documents.groupBy("user_id", "interest").count()
    ).withColumn(SEQUENCE_COLUMN, ranks)
    return lookup_join(
        candidate_ranks, ranked_documents, ["interest", SEQUENCE_COLUMN], "inner"
    ).selectExpr("user_id", "document_url", "count * share AS score")


def rank_documents_for_query(
    spark: SparkSession,
    source: Source,
    top: int = 10,
    holdout: timedelta = HOLDOUT_PERIOD,
) -> DataFrame:
    """Return the ``top`` documents for each holdout query, based on clicks before the holdout.

    A document's score combines its clicks for the exact query and for each of the query's words,
    so unseen queries can also be ranked. Short lists fall back to the most popular documents.
    """
    raw = open_raw(spark, source)
    is_training = col("datetime") <= get_cutoff_time(raw.searches, holdout)
    searches = extract_queries(raw.searches)
    query_clicks = get_clicked_documents(
        searches.filter(is_training), raw.clicks.filter(is_training)
    )
    query_clicks = materialize(query_clicks.groupBy("query", "document_url").count())
    # A query can be a long pasted text, so its many candidate rows use a surrogate key instead.
    holdout_queries = searches.filter(~is_training).select("query").distinct()
    holdout_queries = materialize(
        holdout_queries.withColumn("query_no", monotonically_increasing_id())
    )

    words = explode(array_distinct(regexp_extract_all("query", lit(r"(?U)(\S+)"))))
    word_clicks = query_clicks.withColumn("word", words).groupBy("word", "document_url")
    word_clicks = materialize(word_clicks.agg(F.sum("count").alias("count")))
    word_totals = word_clicks.groupBy("word").agg(F.sum("count").alias("total"))
    word_score = _WORD_WEIGHT * col("count") / (col("total") + _WORD_PRIOR_CLICKS)
    inverted_index = lookup_join(word_clicks, word_totals, "word").select(
        "word", "document_url", word_score
    )
    popular_documents = (
        query_clicks.groupBy("document_url")
        .agg(F.sum("count").alias("count"))
        .orderBy(desc("count"), "document_url")
        .limit(top)
        .agg(
            collect_list(struct("document_url", (1e-6 * log1p("count")).alias("score")))
        )
    )
    exact_match_clicks = lookup_join(
        query_clicks, holdout_queries, "query", "inner"
    ).select("query_no", "document_url", "count")
    popularity_fallback = holdout_queries.withColumn(
        "best", popular_documents.scalar()
    ).select("query_no", inline("best"))
    top_documents = top_k_by_total_score(
        holdout_queries.select("query_no", words).toDF("query", "key"),
        inverted_index.toDF("key", "item", "score"),
        exact_match_clicks.union(popularity_fallback).toDF("query", "item", "score"),
        top,
    ).selectExpr("query AS query_no", "place", "item AS document_url")
    return top_documents.join(holdout_queries, "query_no").select(
        "query", "place", "document_url"
    )
