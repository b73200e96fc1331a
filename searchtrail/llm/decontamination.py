"""Detect short benchmark items in long documents using size-partitioned MinHash containment.

Jaccard similarity can't detect a 20-word item in a 10,000-word text, so the metric is containment:
the fraction of the item's shingles that appear in the document. The number of shingles allowed to
be missing depends on item size, so items are partitioned by size, as in LSH Ensemble (Zhu et al.,
2016), and each partition is tuned for its largest item.

An item's sketch is its k smallest shingle hashes, where k is the number allowed to be missing plus
one. Any document that contains the item must have at least one of them, so there are no false
negatives. A document probes a partition with its hashes up to the partition's largest sketch hash,
and every candidate is verified against the 64-bit hashes of all its shingles.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    inline,
    length,
    pmod,
    sort_array,
    xxhash64,
    zeroifnull,
)

from searchtrail.llm import ragged
from searchtrail.llm.documents import (
    pack_row_struct,
    document_key,
    map_texts,
    sanitized_text,
)
from searchtrail.llm.words import shingle_hashes
from searchtrail.operators.rows import collect_scalar, union_by_name
from searchtrail.storage.scratch import materialize

CONTAINMENT_THRESHOLD = 0.8
SHINGLE_WORDS = 5

# The index is shipped to every task and uses about 12 bytes per shingle.
INDEX_SHINGLES = 4_000_000


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = CONTAINMENT_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    index_shingles: int = INDEX_SHINGLES,
) -> DataFrame:
    """Return ``key``, ``item_id`` and ``containment`` for each benchmark item found in a document.

    ``benchmark`` has an integer ``item_id`` and a ``text``. Case and ASCII punctuation are ignored.
    Items and documents shorter than one shingle never match, and items are deduplicated. Benchmarks
    larger than ``index_shingles`` are split into blocks of about that size, with one scan per block.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The containment threshold must be above 0 and at most 1.")
    items = map_texts(
        benchmark.select(
            col("item_id").cast("long"), sanitized_text().alias("text")
        ).distinct(),
        lambda texts: [ragged.as_binary(*_build_shingle_sets(texts, shingle_words))],
        "shingles binary",
    )
    items = materialize(items.filter("length(shingles) > 0"))
    total_shingles = collect_scalar(items, F.sum(length("shingles") / 8)) or 1
    num_blocks = math.ceil(total_shingles / index_shingles)

    def search_block(block_id: int) -> DataFrame:
        block_items = items.filter(
            pmod(xxhash64("item_id", "shingles"), num_blocks) == block_id
        )
        matches = map_texts(
            docs.select(document_key().alias("key"), sanitized_text().alias("text")),
            partial(
                _ItemIndex(block_items.toArrow(), threshold).search,
                shingle_words=shingle_words,
            ),
            "leaks array<struct<item_id: long, containment: double>>",
        )
        return materialize(matches.select("key", inline("leaks")))

    return union_by_name(map(search_block, range(num_blocks)))


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, **search_options
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, matched ``item_ids`` and max ``containment`` per row.

    See ``find_leaks`` for matching rules and options. Clean texts, including null and empty ones,
    have no items and a containment of 0. Each row is evaluated on its own full text, even if its id
    is null or duplicated. Items with a null id count as contamination but aren't listed. Other
    columns are ignored; empty input gives empty output, and an empty benchmark flags nothing.
    """
    leaks = find_leaks(docs, benchmark, **search_options).groupBy("key")
    leak_summary = leaks.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("containment").alias("containment"),
    )
    doc_keys = docs.select(col("doc_id").cast("long"), document_key().alias("key"))
    return doc_keys.join(leak_summary, "key", "left").select(
        "doc_id",
        col("containment").isNotNull().alias("contaminated"),
        coalesce("item_ids", array().cast("array<long>")).alias("item_ids"),
        zeroifnull("containment").alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **search_options
) -> DataFrame:
    """Return the rows with no benchmark item, unchanged. Duplicates are all kept or all dropped."""
    leak_keys = find_leaks(docs, benchmark, **search_options).select("key").distinct()
    return (
        pack_row_struct(docs, document_key().alias("key"))
        .join(leak_keys, "key", "left_anti")
        .select("row.*")
    )


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, sorted so that any prefix is a MinHash sketch."""
    hashes, _, offsets = ragged.unique_with_counts(
        *shingle_hashes(texts, shingle_words)
    )
    return hashes, offsets


def _isin_sorted(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, queries), mode="clip")
        == queries
    )


class _SketchPartition:
    """MinHash sketches for items of similar size, sorted by hash."""

    def __init__(
        self,
        item_indices: np.ndarray,
        hashes: np.ndarray,
        offsets: np.ndarray,
        share: float,
    ):
        sizes = np.diff(offsets)[item_indices]
        max_missing = math.ceil(sizes.max() * (1 - share))
        lengths = np.minimum(sizes, max_missing + 1)
        sketches = hashes[ragged.concat_ranges(offsets[item_indices], lengths)]
        order = np.argsort(sketches)
        self._sketches = sketches[order]
        self._items = np.repeat(item_indices, lengths)[order]

    def hits(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that appear in any sketch."""
        in_range = np.flatnonzero(hashes <= self._sketches[-1])
        return in_range[_isin_sorted(self._sketches, hashes[in_range])]

    def items_with(self, hashes: np.ndarray) -> np.ndarray:
        starts, ends = (
            np.searchsorted(self._sketches, hashes, side) for side in ("left", "right")
        )
        return self._items[ragged.concat_ranges(starts, ends - starts)]


class _ItemIndex:
    """An index of benchmark items, partitioned by size into power-of-two buckets."""

    def __init__(self, items: pa.Table, threshold: float):
        self._threshold = threshold
        self._ids = items["item_id"].to_pylist()
        self._hashes, self._offsets = ragged.from_binary(
            items["shingles"].combine_chunks(), "<u8"
        )
        self._sizes = np.diff(self._offsets)
        buckets = np.frexp(self._sizes)[1]
        self._partitions = [
            _SketchPartition(
                np.flatnonzero(buckets == bucket),
                self._hashes,
                self._offsets,
                threshold,
            )
            for bucket in np.unique(buckets)
        ]

    def search(self, texts: pa.Array, shingle_words: int) -> list[list]:
        hashes, offsets = _build_shingle_sets(texts, shingle_words)
        is_hit = np.zeros(len(hashes), bool)
        for partition in self._partitions:
            is_hit[partition.hits(hashes)] = True

        leaks = [[] for _ in range(len(texts))]
        for doc_idx in np.flatnonzero(ragged.sum_sequences(is_hit, offsets)):
            span = slice(offsets[doc_idx], offsets[doc_idx + 1])
            candidates = [
                part.items_with(hashes[span][is_hit[span]]) for part in self._partitions
            ]
            leaks[doc_idx] = self._verify(
                np.unique(np.concatenate(candidates)), hashes[span]
            )
        return [leaks]

    def _verify(
        self, candidates: np.ndarray, doc_hashes: np.ndarray
    ) -> list[tuple[int, float]]:
        sizes = self._sizes[candidates]
        in_doc = _isin_sorted(
            doc_hashes,
            self._hashes[ragged.concat_ranges(self._offsets[candidates], sizes)],
        )
        containment = (
            ragged.sum_sequences(in_doc, ragged.lengths_to_offsets(sizes)) / sizes
        )
        is_match = containment >= self._threshold
        return [
            (self._ids[idx], score)
            for idx, score in zip(candidates[is_match], containment[is_match])
        ]
