"""Topic clustering and synonym mining for search keywords."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_distinct,
    desc,
    expr,
    levenshtein,
    lit,
    pmod,
    sqrt,
    struct,
    xxhash64,
)

from searchtrail.functions.clock import interval_literal
from searchtrail.functions.text import is_non_empty
from searchtrail.models.terms import get_distinct_search_words
from searchtrail.operators.joins import skew_join, lookup_join, repeated_lookup
from searchtrail.operators.ranking import top_n_per_group
from searchtrail.operators.rows import collect_scalar
from searchtrail.operators.sequence import add_sequence_columns
from searchtrail.sources.raw import Source, open_raw
from searchtrail.storage.scratch import materialize

# Update only some words per iteration; otherwise two linked words would swap topics forever.
_UPDATE_PERCENT = 70

# Additive smoothing: assume every word has this many extra substitutions with unseen words.
_PRIOR_SWAPS = 3


def keyword_topics(
    spark: SparkSession,
    source: Source,
    topics: int = 12,
    min_searches: int = 5,
    steps: int = 6,
) -> DataFrame:
    """Cluster frequently searched words into topics by co-occurrence.

    Uses modularity-based label propagation: each iteration assigns a word to the topic where its
    edge count most exceeds the count expected for that topic's size. Edges are counted from the
    per-topic totals of each word set, which avoids generating word pairs.
    """
    word_sets = materialize(
        _build_word_sets(open_raw(spark, source).keywords, min_searches)
    )

    def agg_per_topic(sql_template: str) -> Column:
        return expr(f"array({', '.join(map(sql_template.format, range(topics)))})")

    topic_counts = agg_per_topic("count_if(topic = {})").alias("mix")
    cooccurrences = agg_per_topic("sum(searches * mix[{}])").alias("company")
    topic_degrees = agg_per_topic("coalesce(sum(ends) FILTER (WHERE topic = {}), 0D)")

    with repeated_lookup(word_sets, "word") as join_on_word, repeated_lookup(
        word_sets, "words"
    ) as join_on_set:
        assignments = (
            word_sets.groupBy("word")
            .agg(
                F.sum("searches").alias("searches"),
                expr("sum(searches * (size - 1D)) AS ends"),
            )
            .withColumn("topic", pmod(xxhash64("word"), lit(topics)))
        )
        for step in range(steps):
            assignments = materialize(assignments)
            set_counts = (
                join_on_word(assignments.select("word", "topic"))
                .groupBy("words")
                .agg(topic_counts)
            )
            should_update = (
                f"ends > 0 AND pmod(xxhash64(word, {step}), 100) < {_UPDATE_PERCENT}"
            )
            best_topic = _best_topic_sql(collect_scalar(assignments, topic_degrees))
            assignments = (
                assignments.join(
                    join_on_set(set_counts).groupBy("word").agg(cooccurrences), "word"
                )
                .withColumn("topic", expr(f"IF({should_update}, {best_topic}, topic)"))
                .drop("company")
            )
        return materialize(assignments.select("word", "searches", "topic"))


def _build_word_sets(keywords: DataFrame, min_searches: int) -> DataFrame:
    """Return a row per ``word`` of each distinct frequent-word set, with ``size`` and ``searches``.

    The hash ``words`` identifies a set. Popular queries repeat, so there are far fewer sets than
    searches to iterate over.
    """
    search_words = materialize(get_distinct_search_words(keywords))
    frequent_words = (
        search_words.groupBy("word").count().filter(col("count") >= min_searches)
    )
    search_words = skew_join(
        search_words, materialize(frequent_words), "word", "left_semi"
    )
    word_sets = search_words.groupBy("search_id").agg(
        bit_xor(xxhash64("word")).alias("words"), count("*").alias("size")
    )
    return (
        lookup_join(search_words, word_sets, "search_id", "inner")
        .groupBy("words", "size", "word")
        .agg(count("*").alias("searches"))
    )


def _best_topic_sql(topic_degrees: list[float]) -> str:
    """Build SQL that picks the topic with the best modularity gain, excluding the word itself."""
    gains = []
    for topic_id, degree in enumerate(topic_degrees):
        observed = f"company[{topic_id}] - IF(topic = {topic_id}, searches, 0)"
        expected = f"ends * ({degree}D - IF(topic = {topic_id}, ends, 0)) / {max(sum(topic_degrees), 1)}D"
        gains.append(f"struct({observed} - {expected} AS gain, {topic_id} AS topic)")
    return f"array_max(array({', '.join(gains)})).topic"


def learn_keyword_synonyms(
    spark: SparkSession,
    source: Source,
    top: int = 5,
    min_visits: int = 2,
    within: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Mine synonym candidates from query reformulations that substitute a single word.

    ``visits`` counts the visits with the substitution in either direction. ``similarity`` divides
    that count by the geometric mean of both words' total substitutions, which penalises words that
    replace many others, and is smoothed to discount pairs with few visits. At least one other word
    must stay unchanged, since consecutive single-word queries are just a change of topic. Typos at
    edit distance 1 are excluded, as are spellings that differ only in accents or Unicode form. The
    unchanged words are compared as a single hash and never collected into an array.
    """
    raw = open_raw(spark, source)
    search_words = materialize(
        get_distinct_search_words(raw.keywords).withColumn(
            "word_hash", xxhash64("word")
        )
    )
    searches = (
        raw.valid("searches")
        .filter(is_non_empty("visit_id"))
        .groupBy(col("id").alias("search_id"))
        .agg(F.min(struct("datetime", "visit_id")).alias("earliest"))
        .join(
            search_words.groupBy("search_id").agg(
                bit_xor("word_hash").alias("all_words")
            ),
            "search_id",
        )
    )
    context_hash = col("all_words").bitwiseXOR(col("word_hash"))
    word_contexts = materialize(
        lookup_join(search_words, searches, "search_id", "inner")
        .filter(context_hash != 0)
        .select(
            struct("earliest.visit_id", context_hash.alias("other_words")).alias(
                "blank"
            ),
            "earliest.datetime",
            "word",
        )
    )
    lag_columns = {"synonym": "word", "since": "datetime"}
    substitutions = materialize(
        add_sequence_columns(
            word_contexts, "blank", ["datetime", "word"], previous=lag_columns
        )
        .filter(col("datetime") - col("since") <= interval_literal(within))
        .filter(levenshtein("word", "synonym", threshold=1) == -1)
        .filter("word COLLATE UNICODE_CI_AI <> synonym COLLATE UNICODE_CI_AI")
        .selectExpr(
            "blank.visit_id",
            "stack(2, word, synonym, synonym, word) AS (word, synonym)",
        )
        .groupBy("word", "synonym")
        .agg(count_distinct("visit_id").alias("visits"))
    )

    pairs = substitutions.filter(col("visits") >= min_visits)
    for join_key in ("word", "synonym"):
        totals = substitutions.groupBy(join_key).agg(
            F.sum("visits").cast("double").alias(f"{join_key}_swaps")
        )
        pairs = lookup_join(pairs, totals, join_key, heavy=substitutions)
    denominator = sqrt(col("word_swaps") * col("synonym_swaps")) + _PRIOR_SWAPS
    scored = pairs.withColumn("similarity", col("visits") / denominator)
    return top_n_per_group(scored, "word", [desc("similarity"), "synonym"], top).select(
        "word", "place", "synonym", "visits", "similarity"
    )
