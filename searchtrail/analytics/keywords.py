"""Keyword reports: trends, spelling suggestions and frequent itemsets."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    desc,
    get,
    unix_date,
    when,
    zeroifnull,
)

from searchtrail.functions.clock import week_start
from searchtrail.functions.columns import most_frequent
from searchtrail.models.terms import get_distinct_search_words, extract_words
from searchtrail.operators.itemsets import frequent_itemsets
from searchtrail.operators.joins import lookup_join
from searchtrail.operators.ranking import top_n_per_group
from searchtrail.operators.rows import filter_not_null
from searchtrail.operators.skew import repartition_for_fan_out
from searchtrail.sources.raw import Source, open_raw
from searchtrail.storage.scratch import materialize

# Words up to this length get one deletion variant per character; longer words get one per block.
_BLOCKS_PER_WORD = 40


def keyword_trends(spark: SparkSession, source: Source, top: int = 10) -> DataFrame:
    """Return each week's top trending words by week-over-week growth in distinct searches."""
    weekly_counts = (
        extract_words(
            filter_not_null(open_raw(spark, source).keywords, "search_id", "datetime")
        )
        .groupBy(week_start("datetime").alias("week_start"), "word")
        .agg(count_distinct("search_id").alias("searches"))
    )
    prev_week_window = (
        Window.partitionBy("word").orderBy(unix_date("week_start")).rangeBetween(-7, -7)
    )
    trending_words = (
        weekly_counts.withColumn(
            "previous_searches", zeroifnull(F.sum("searches").over(prev_week_window))
        )
        .withColumn("growth", col("searches") - col("previous_searches"))
        .filter("growth > 0")
    )
    # All words have positive growth in the earliest week, so the small top-N result identifies it.
    return (
        top_n_per_group(trending_words, "week_start", [desc("growth"), "word"], top)
        .withColumn("earliest_week", F.min("week_start").over(Window.partitionBy()))
        .filter("week_start > earliest_week")
        .select(
            "week_start", "place", "word", "searches", "previous_searches", "growth"
        )
    )


def spelling_suggestions(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest corrections for words that only appear in zero-result searches.

    The suggestion is the word at edit distance 1 with the most searches that returned results.
    Known words are indexed by deletion variant, keeping the best one per variant, and zero-result
    words are joined to that index, which avoids an all-pairs comparison.
    """
    raw = open_raw(spark, source)
    result_count = col("number_of_results")
    outcomes = raw.searches.groupBy(col("id").alias("search_id")).agg(
        bool_or(result_count > 0).alias("found"),
        bool_or(result_count == 0).alias("failed"),
    )
    search_words = extract_words(raw.keywords).select("search_id", "word")
    word_stats = materialize(
        lookup_join(search_words, outcomes, "search_id", "inner")
        .distinct()
        .groupBy("word")
        .agg(count_if("found").alias("support"), count_if("failed").alias("failures"))
    )
    known_words = word_stats.filter("support > 0")
    zero_result_words = word_stats.filter("support = 0 AND failures > 0")

    best_suggestion_aggs = [
        most_frequent("suggestion", "suggestion_support").alias("suggestion"),
        F.max("suggestion_support").alias("suggestion_support"),
    ]
    join_keys = ["edit", "longer", "position", "variant"]
    # A multi-character block can contain several edits, so keep it for the Levenshtein check.
    known_block = when(col("width") > 1, col("block")).alias("known_block")
    variant_index = (
        _generate_edit_join_keys(known_words, is_known=True)
        .withColumnsRenamed({"word": "suggestion", "support": "suggestion_support"})
        .groupBy(*join_keys, known_block)
        .agg(*best_suggestion_aggs)
    )
    return (
        _generate_edit_join_keys(zero_result_words, is_known=False)
        .join(variant_index, join_keys)
        .filter("width = 1 OR levenshtein(block, known_block, 1) = 1")
        .groupBy("word", "failures")
        .agg(*best_suggestion_aggs)
    )


def _generate_edit_join_keys(words: DataFrame, is_known: bool) -> DataFrame:
    """Generate join keys that match known and zero-result words at edit distance 1.

    ``edit`` is the known word's length minus the zero-result word's. The block at ``position``
    containing the edit is deleted from both, and is one character narrower in the shorter word.
    """
    return (
        repartition_for_fan_out(words, growth=30)
        .selectExpr("*", "explode(array(-1, 0, 1)) AS surplus")
        .selectExpr("*", "length(word) - least(surplus, 0) AS longer")
        .selectExpr("*", f"int(ceil(longer / {_BLOCKS_PER_WORD})) AS width")
        .selectExpr("*", "explode(sequence(1, longer, width)) AS position")
        .selectExpr(
            "*",
            "surplus AS edit" if is_known else "-surplus AS edit",
            "substr(word, position, width + least(surplus, 0)) AS block",
            "overlay(word, '', position, length(block)) AS variant",
        )
    )


def frequent_keyword_sets(
    spark: SparkSession,
    source: Source,
    min_support: int = 3,
    min_share: Fraction = Fraction(1, 2000),
    max_words: int = 4,
) -> DataFrame:
    """Return frequent itemsets of search words, with their support and lift."""
    baskets = get_distinct_search_words(open_raw(spark, source).keywords).toDF(
        "basket", "item"
    )
    word_cols = [
        get("items", index).alias(f"word_{index + 1}") for index in range(max_words)
    ]
    itemsets = frequent_itemsets(baskets, min_support, min_share, max_words)
    return itemsets.select(*word_cols, "support", "lift")
