"""Distinguish short boilerplate lines from short lines that repeat across documents by chance.

A fixed document-frequency threshold doesn't work, since a line like "Yes." can appear arbitrarily
often in a large corpus. Instead, a line's document frequency is compared with its expected
frequency if all short lines of that length were sampled from a unigram model of the corpus.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    exp,
    explode,
    log,
    size,
)

from searchtrail.llm.documents import (
    Batches,
    join_group_summary,
    map_batches,
    slice_text_batches,
    sanitized_text,
)
from searchtrail.llm.words import find_normalized_words, word_hashes
from searchtrail.storage.scratch import materialize

# Multiplier on the expected count, since words of the same language or topic are correlated.
CHANCE_MARGIN = 10

# Maximum probability of any false positive among the lines of a given length.
SIGNIFICANCE = 0.01


def find_repeated_boilerplate(docs: DataFrame, short_lines: DataFrame) -> DataFrame:
    """Return the boilerplate in materialized ``short_lines``, except in each line's first document.

    Each short line has its document's ``key``, a ``hash``, and its normalized ``words`` as hashes.
    A line is boilerplate if it appears in more than two documents, and in significantly more than
    expected by chance. Punctuation-only lines have no normalized words and are never flagged.
    """
    line_stats = materialize(
        short_lines.groupBy("hash", "words")
        .agg(F.min("key").alias("earlier"), count_distinct("key").alias("holders"))
        .withColumn("length", size("words"))
    )
    totals_by_length = line_stats.groupBy("length").agg(F.sum("holders").alias("peers"))
    line_words = (
        line_stats.filter("holders > 2")
        .withColumn("word", explode("words"))
        .drop("words")
    )
    boilerplate = (
        join_group_summary(line_words, _compute_word_log_frequencies(docs), "word")
        .groupBy("hash", "earlier", "holders", "length")
        .agg(F.sum("log_share").alias("log_share"))
        .join(broadcast(totals_by_length), "length")
        .filter(_is_significant(col("holders") - 1, col("peers"), col("log_share")))
    )
    matches = join_group_summary(
        short_lines.drop("words"), boilerplate.select("hash", "earlier"), "hash"
    )
    return matches.filter("key <> earlier").drop("earlier")


def _is_significant(repeats: Column, num_lines: Column, log_prob: Column) -> Column:
    """Test ``repeats`` with a Poisson Chernoff bound, Bonferroni-corrected for ``num_lines``."""
    log_expected = log(num_lines * CHANCE_MARGIN) + log_prob
    expected = exp(log_expected)
    log_tail_bound = repeats * (1 + log_expected - log(repeats)) - expected
    return (repeats > expected) & (
        log_tail_bound + log(num_lines) < math.log(SIGNIFICANCE)
    )


def _compute_word_log_frequencies(docs: DataFrame) -> DataFrame:
    """Return the log relative frequency of each normalized word in the corpus."""
    texts = docs.select(sanitized_text().alias("text"))
    partial_counts = map_batches(texts, _count_words, "word long, uses long")
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    )
    total = counts.agg(F.sum("uses").alias("total"))
    return counts.crossJoin(broadcast(total)).selectExpr(
        "word", "ln(uses / total) AS log_share"
    )


def _count_words(batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        words, counts = np.unique(
            word_hashes(find_normalized_words(batch["text"])), return_counts=True
        )
        yield pa.record_batch({"word": words.view(np.int64), "uses": counts})
