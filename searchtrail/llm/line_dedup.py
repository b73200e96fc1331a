"""Line deduplication by pairwise alignment.

Documents that share a line are candidates. Each is paired only with the earliest document
containing that line, so the pair count is linear rather than quadratic in the number of lines. A
pair's line hashes are aligned by patience diff, and the common blocks are removed from the later
document.

Alignment preserves line order, so it misses moved blocks. Duplicate passages are therefore also
removed from all but the earliest document containing them. A passage is the shortest run of lines
with enough words that starts or ends at a given line; together, passages cover every longer run.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from searchtrail.llm import patience, ragged
from searchtrail.llm.boilerplate import find_repeated_boilerplate
from searchtrail.llm.documents import (
    join_group_summary,
    pack_row_struct,
    document_key,
    map_batches,
    map_texts,
    evaluate_once,
    sanitized_text,
)
from searchtrail.llm.words import (
    VISIBLE,
    Words,
    find_words,
    find_normalized_words,
    word_hashes,
    word_strings,
)
from searchtrail.operators.joins import lookup_join
from searchtrail.operators.skew import get_salt_bucket_count
from searchtrail.storage.scratch import materialize

MIN_WORDS = 5
RARE_HOLDERS = 100

# Record layout for a line containing at least one word.
_LINE_DTYPE = np.dtype([("hash", "<i8"), ("number", "<i4"), ("words", "<i4")])


def deduplicate_lines(
    docs: DataFrame, min_words: int = MIN_WORDS, rare_holders: int = RARE_HOLDERS
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text`` and zero-based ``removed_lines`` for each row.

    Lines are split on line feeds and compared by their words. Aligned lines are removed if they
    total at least ``min_words`` words. Any run of whole lines with that many words is removed if
    an earlier document contains it, even if it was moved. An isolated short line is kept unless it
    appears in more documents than expected by chance (see ``boilerplate``). Pairs for a line with
    over ``rare_holders`` occurrences are salted across tasks, which does not affect the result.

    Documents are ordered by ascending id, nulls last, with ties broken by text hash. Rows with the
    same id and text count as one document and get the same result. Duplicates within a document
    are kept, as are null and empty texts. Long texts are not truncated. Other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    return _with_deduplicated_text(docs, min_words, rare_holders).select(
        col("row.doc_id").cast("long").alias("doc_id"),
        "text",
        coalesce("removed", array().cast("array<int>")).alias("removed_lines"),
    )


def strip_duplicate_lines(
    docs: DataFrame, min_words: int = MIN_WORDS, rare_holders: int = RARE_HOLDERS
) -> DataFrame:
    """Replace each text with its ``deduplicate_lines`` result, dropping rows that become blank."""
    deduplicated = _with_deduplicated_text(docs, min_words, rare_holders)
    retained = deduplicated.filter(col("removed").isNull() | col("text").rlike(r"\S"))
    return retained.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _with_deduplicated_text(
    docs: DataFrame, min_words: int, rare_holders: int
) -> DataFrame:
    def concat_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), "removed")
        return array_join(transform(line_numbers, lambda number: lines[number]), "\n")

    text = col("row.text")
    deduplicated_text = when(col("removed").isNull(), text).otherwise(
        evaluate_once(split(text, "\n"), concat_remaining_lines)
    )
    return (
        pack_row_struct(docs, document_key().alias("key"))
        .join(_find_duplicate_lines(docs, min_words, rare_holders), "key", "left")
        .withColumn("text", deduplicated_text)
    )


def _find_duplicate_lines(
    docs: DataFrame, min_words: int, rare_holders: int
) -> DataFrame:
    """Return the ``key`` and ``removed`` line numbers of each document with duplicate lines."""
    features = map_texts(
        docs.select(document_key().alias("key"), sanitized_text().alias("text")),
        partial(_extract_line_features, min_words=min_words),
        "lines binary, anchors array<struct<hash: long, first: int, last: int>>, "
        "short_lines array<struct<hash: long, number: int, words: array<long>>>",
    )
    features = materialize(features.dropDuplicates(["key"]))
    anchors = features.select("key", inline("anchors"))
    duplicate_hashes = (
        anchors.groupBy("hash")
        .agg(F.min("key").alias("earlier"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    duplicates = materialize(
        join_group_summary(anchors, duplicate_hashes, "hash").filter("key <> earlier")
    )

    # The earliest document containing a frequent line is a hot join key, so salt its pairs.
    num_salts = least(
        ceil(F.max("holders") / rare_holders),
        lit(get_salt_bucket_count(docs.sparkSession)),
    )
    pairs = materialize(
        duplicates.groupBy("key", "earlier").agg(
            pmod(xxhash64("key"), num_salts).alias("slice")
        )
    )
    join_keys = ["earlier", "slice"]
    later = pairs.join(features.select("key", "lines"), "key")
    earlier = features.selectExpr("key AS earlier", "lines AS earlier_lines")
    earlier = pairs.select(*join_keys).distinct().join(earlier, "earlier")
    aligned = map_batches(
        lookup_join(later, earlier, join_keys, "inner", heavy=pairs),
        lambda batches: _align_pairs(batches, min_words),
        f"key {dict(features.dtypes)['key']}, numbers array<int>",
    )
    passages = duplicates.filter(col("last") >= 0)
    boilerplate = find_repeated_boilerplate(
        docs, features.select("key", inline("short_lines"))
    )
    return (
        aligned.union(passages.select("key", sequence("first", "last")))
        .select("key", explode("numbers").alias("number"))
        .union(boilerplate.select("key", "number"))
        .groupBy("key")
        .agg(sort_array(collect_set("number")).alias("removed"))
    )


def _extract_line_features(texts: pa.Array, min_words: int) -> list[pa.Array]:
    """Return each text's packed lines, anchors (all passages and short lines) and short lines.

    An anchor spans the line numbers ``first`` to ``last``; for a short line, ``last`` is -1.
    """
    words = find_words(texts, VISIBLE)
    newlines = np.flatnonzero(words.data == ord("\n"))
    newlines_before_word = np.searchsorted(newlines, words.starts)
    word_offsets = ragged.run_offsets(
        newlines_before_word, ragged.sequence_indices(words.offsets)
    )
    line_offsets = np.searchsorted(word_offsets, words.offsets)
    text_idx = ragged.sequence_indices(line_offsets)
    line_idx = np.arange(line_offsets[-1])

    lines = np.zeros(len(line_idx), _LINE_DTYPE)
    hashes = ragged.sequence_hashes(word_hashes(words), word_offsets)
    newlines_before_text = np.searchsorted(newlines, ragged.from_binary(texts)[1])
    lines["hash"], lines["words"] = hashes.view(np.int64), np.diff(word_offsets)
    lines["number"] = (
        newlines_before_word[word_offsets[:-1]] - newlines_before_text[text_idx]
    )

    ends = np.searchsorted(word_offsets, word_offsets[:-1] + min_words)
    starts = np.searchsorted(word_offsets, word_offsets[1:] - min_words, "right") - 1
    is_passage_start = ends <= line_offsets[text_idx + 1]
    # Most passages that end at a line duplicate the passage starting at their first line.
    is_passage_end = (starts >= line_offsets[text_idx]) & (ends[starts] != line_idx + 1)
    is_short = lines["words"] < min_words
    anchor_line, anchor_type = np.nonzero(
        np.column_stack([is_passage_start, is_passage_end, is_short])
    )
    first_idx = np.choose(anchor_type, [anchor_line, starts[anchor_line], anchor_line])
    lengths = (
        np.choose(anchor_type, [ends[anchor_line], anchor_line + 1, anchor_line + 1])
        - first_idx
    )
    anchor_line_hashes = hashes[ragged.concat_ranges(first_idx, lengths)]
    last_number = lines["number"][first_idx + lengths - 1]
    anchors = pa.StructArray.from_arrays(
        [
            ragged.sequence_hashes(
                anchor_line_hashes, ragged.lengths_to_offsets(lengths)
            ).view(np.int64),
            lines["number"][first_idx],
            np.choose(anchor_type, [last_number, last_number, np.int32(-1)]),
        ],
        ["hash", "first", "last"],
    )

    short_idx = np.flatnonzero(is_short)
    byte_bounds = (
        words.starts[word_offsets[short_idx]],
        words.ends[word_offsets[short_idx + 1] - 1],
    )
    return [
        ragged.as_binary(lines, line_offsets),
        ragged.as_lists(anchors, anchor_line.searchsorted(line_offsets)),
        _with_plain_words(
            lines[short_idx],
            Words(words.data, *byte_bounds, short_idx.searchsorted(line_offsets)),
        ),
    ]


def _with_plain_words(lines: np.ndarray, spans: Words) -> pa.Array:
    """Return each text's ``lines`` with the hashes of the normalized words in their ``spans``."""
    normalized = find_normalized_words(word_strings(spans))
    hashed_words = ragged.as_lists(
        word_hashes(normalized).view(np.int64), normalized.offsets
    )
    line_structs = pa.StructArray.from_arrays(
        [lines["hash"], lines["number"], hashed_words], ["hash", "number", "words"]
    )
    return ragged.as_lists(line_structs, spans.offsets)


def _align_pairs(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    def unpack_lines(column: pa.Array) -> Iterator[np.ndarray]:
        return (np.frombuffer(value.as_buffer(), _LINE_DTYPE) for value in column)

    for batch in batches:
        pairs = zip(unpack_lines(batch["earlier_lines"]), unpack_lines(batch["lines"]))
        line_numbers = [
            _find_common_lines(earlier, later, min_words) for earlier, later in pairs
        ]
        yield pa.record_batch(
            {
                "key": batch["key"],
                "numbers": pa.array(line_numbers, pa.list_(pa.int32())),
            }
        )


def _find_common_lines(
    earlier: np.ndarray, later: np.ndarray, min_words: int
) -> list[int]:
    """Return the later text's line numbers in common blocks, including interior blank lines."""
    hashes, line_numbers, word_counts = (
        later[field].tolist() for field in _LINE_DTYPE.names
    )
    matches = set(patience.align(earlier["hash"].tolist(), hashes))
    common_lines = set()
    if sum(word_counts[later_idx] for _, later_idx in matches) >= min_words:
        for earlier_idx, later_idx in matches:
            continues_block = (earlier_idx - 1, later_idx - 1) in matches
            common_lines.update(
                range(
                    line_numbers[later_idx - continues_block],
                    line_numbers[later_idx] + 1,
                )
            )
    return list(common_lines)
