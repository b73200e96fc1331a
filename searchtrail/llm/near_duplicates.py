"""Near-duplicate clustering by weighted Jaccard similarity: BagMinHash, LSH and exact verification.

Exact duplicates are collapsed first, and the remaining texts that share an LSH band are candidates.
Buckets are never expanded into pairs, yet no connection within a bucket is missed:

1. Compare each bucket's texts with its leader, the text that shares the most bands with others.
   This resolves a group of near duplicates of any size in linear time.
2. If a leader's texts still span several clusters, prune those that share too few shingles with
   other clusters. This resolves texts that only have a passage in common.
3. Compare the remaining unresolved texts with the rest of their bucket, in tiles of bounded size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from searchtrail.llm import bag_minhash, ragged
from searchtrail.llm.documents import (
    join_group_summary,
    pack_row_struct,
    early_shuffle_cleanup,
    select_id_and_text,
    map_texts,
    position,
    sanitized_text,
)
from searchtrail.llm.words import shingle_hashes
from searchtrail.operators.graph import connected_components
from searchtrail.operators.joins import lookup_join
from searchtrail.storage.scratch import materialize

# Approximate limits on the number of shingles and texts on each side of a tile.
TILE_SHINGLES = 1 << 19
TILE_TEXTS = 512

_KEY_COLUMN_NAMES = ["position", "digest"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    A pair of similarity s shares no band with probability (1 - s^band_size)^bands. By default that
    is 6 in 100,000 at the threshold, and 3 in 10 million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6

    def buckets(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's LSH band keys (empty if it has no words) and shingle count."""
        shingles, counts, offsets = self._tally(texts)
        signatures = bag_minhash.compute_signatures(
            shingles, counts, offsets, self.bands * self.band_size
        )
        has_shingles = np.diff(offsets) > 0
        band_keys = bag_minhash.compute_band_keys(
            signatures[has_shingles], self.bands
        ).ravel()
        buckets = ragged.as_lists(
            band_keys, ragged.lengths_to_offsets(has_shingles * self.bands)
        )
        return [buckets, ragged.sum_sequences(counts, offsets)]

    def bags(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's shingles salted by occurrence, so set overlap is multiset overlap."""
        shingles, counts, offsets = self._tally(texts)
        repeat_offsets = ragged.lengths_to_offsets(counts)
        salted_hashes = ragged.hash_with_salt(
            np.repeat(shingles, counts), ragged.positions_in_sequence(repeat_offsets)
        )
        return [ragged.as_lists(salted_hashes.view(np.int64), repeat_offsets[offsets])]

    def _tally(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return ragged.unique_with_counts(
            *shingle_hashes(texts, self.shingle_words, keep_short=True)
        )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and a ``kept`` flag for each document.

    A cluster is a connected component of identical or similar texts. Its ``class_id`` is its
    smallest ``doc_id``, and that document is kept. Case and ASCII punctuation are ignored. A text
    shorter than a shingle matches texts with the same words, and a text without words matches only
    exact duplicates. Rows with the same id and text count as one document. Null ids sort last, and
    ties between equal ids are broken by text hash. Null texts are treated as empty, and long texts
    are not truncated. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    members = _assign_cluster_labels(docs, similarity)
    clusters = members.groupBy("label").agg(
        F.min("doc_id").alias("class_id"),
        count("*").alias("class_size"),
        F.min(struct(*_KEY_COLUMN_NAMES)).alias("first"),
    )
    return join_group_summary(members, clusters, "label").select(
        "doc_id",
        "class_id",
        "class_size",
        (struct(*_KEY_COLUMN_NAMES) == col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one unchanged row per ``group_near_duplicates`` cluster, even with duplicate rows."""
    clusters = _assign_cluster_labels(docs, similarity).groupBy("label")
    representatives = clusters.agg(
        F.min(struct(*_KEY_COLUMN_NAMES)).alias("first")
    ).select("first.*")
    distinct_docs = pack_row_struct(docs, *_key_columns()).dropDuplicates(
        _KEY_COLUMN_NAMES
    )
    return distinct_docs.join(representatives, _KEY_COLUMN_NAMES).select("row.*")


def _key_columns() -> list[Column]:
    """Return the document's position and a text digest long enough to make collisions negligible."""
    digest = unhex(substring(sha2(sanitized_text(), 256), 1, 32))
    return [position().alias("position"), digest.alias("digest")]


@early_shuffle_cleanup()
def _assign_cluster_labels(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each document's ``doc_id``, key columns and cluster ``label``."""
    keyed_docs = select_id_and_text(docs, *_key_columns())
    sketches = map_texts(
        keyed_docs, similarity.buckets, "buckets array<long>, weight long"
    )
    sketches = materialize(sketches.withColumn("node", monotonically_increasing_id()))
    distinct_texts = materialize(sketches.dropDuplicates(["digest"]))
    star_edges = _build_star_edges(
        distinct_texts.select("node", "weight", explode("buckets").alias("bucket"))
    )

    # Recompute shingles only for candidates, and only once per distinct text.
    candidates = distinct_texts.join(star_edges, "node", "left_semi").select(
        *_KEY_COLUMN_NAMES, "node"
    )
    candidate_texts = (
        keyed_docs.dropDuplicates(_KEY_COLUMN_NAMES)
        .join(candidates, _KEY_COLUMN_NAMES)
        .select("node", "text")
    )
    bags = materialize(map_texts(candidate_texts, similarity.bags, "bag array<long>"))

    components = _cluster_candidates(star_edges, bags, similarity.threshold)
    digest_labels = _relabel(
        distinct_texts.select("digest", col("node").alias("label")), components
    )
    members = join_group_summary(
        sketches.select("doc_id", *_KEY_COLUMN_NAMES), digest_labels, "digest"
    )
    # Packing rows into a struct forces a reshuffle, so duplicates of a text needn't share a task.
    return materialize(pack_row_struct(members).distinct().select("row.*"))


def _build_star_edges(entries: DataFrame) -> DataFrame:
    """Pair each bucket leader (``lead``) with every ``node`` in its buckets, including itself."""
    shared_buckets = (
        entries.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    candidates = join_group_summary(entries, shared_buckets, "bucket")
    candidates = materialize(
        candidates.withColumn("bands", count("*").over(Window.partitionBy("node")))
    )
    leaders = candidates.groupBy("bucket").agg(
        F.max(struct("bands", "node"))["node"].alias("lead")
    )
    return materialize(
        join_group_summary(candidates, leaders, "bucket")
        .select("lead", "node", "weight")
        .distinct()
    )


def _cluster_candidates(
    star_edges: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    """Return the connected ``component`` of each candidate ``node``."""
    initial_members = star_edges.selectExpr(
        "*", "node AS label", "node = lead AS probes"
    )
    initial_components = connected_components(
        _compare_members(initial_members, bags, threshold)
    )
    members = materialize(_relabel(initial_members.drop("probes"), initial_components))

    merged_components = connected_components(
        _compare_members(*_find_unresolved_members(members, bags, threshold), threshold)
    )
    return _relabel(
        members.select("node", "label").distinct(), merged_components
    ).select("node", col("label").alias("component"))


def _relabel(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup_join(df, components.withColumnRenamed("node", "label"), "label")
    return joined.withColumn("label", coalesce("component", "label")).drop("component")


def _find_unresolved_members(
    members: DataFrame, bags: DataFrame, threshold: float
) -> list[DataFrame]:
    """Return members that may still match another cluster with the same leader, and their bags.

    Two clusters can only overlap in shingles that occur in several clusters (``contested``). A
    text's other shingles (``private``) only add to its union with a text from another cluster.
    All members outside their leader's largest cluster are flagged as ``probes``.
    """
    spans_clusters = F.min("label") != F.max("label")
    unresolved_leaders = (
        members.groupBy("lead")
        .agg((spans_clusters & (count("*") > 2)).alias("open"))
        .filter("open")
    )
    members = materialize(
        join_group_summary(members, unresolved_leaders.select("lead"), "lead")
    )

    labeled_bags = materialize(
        bags.join(members.select("node", "label").distinct(), "node")
    )
    shingles = labeled_bags.select("node", "label", explode("bag").alias("shingle"))
    shared_shingles = (
        shingles.groupBy("shingle").agg(spans_clusters.alias("mixed")).filter("mixed")
    )
    shared_counts = (
        join_group_summary(
            shingles.drop("label"), shared_shingles.select("shingle"), "shingle"
        )
        .groupBy("node")
        .agg(count("*").alias("contested"))
    )
    members = materialize(
        members.join(shared_counts, "node").filter(
            f"contested / weight >= {threshold}D"
        )
    )
    leader_stats = (
        members.groupBy("lead", "label")
        .agg(count("*").alias("size"), expr("min(weight - contested) AS private"))
        .groupBy("lead")
        .agg(
            F.max(struct("size", "label")).alias("largest"),
            F.min("private").alias("private"),
        )
    )
    unresolved_members = (
        join_group_summary(members, leader_stats, "lead")
        .filter(f"contested / (weight + private) >= {threshold}D")
        .selectExpr(
            "lead", "node", "label", "weight", "label <> largest.label AS probes"
        )
    )
    return [materialize(unresolved_members), labeled_bags]


def _compare_members(
    members: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    """Compare each probe with all members that share its leader and return edges between labels."""
    tile_fraction = greatest(col("weight") / TILE_SHINGLES, lit(1 / TILE_TEXTS))
    grids = members.groupBy("lead").agg(
        ceil(F.sum(when(col("probes"), tile_fraction))).alias("rows"),
        ceil(F.sum(tile_fraction)).alias("columns"),
    )

    # Replicate each member down one grid column as a target, and each probe across one grid row.
    row, column = (
        pmod(xxhash64("node"), dimension) for dimension in ("rows", "columns")
    )
    width = col("columns")
    target_tiles = sequence(column, (col("rows") - 1) * width + column, width)
    probe_tiles = sequence(row * width, (row + 1) * width - 1)
    tiled_members = join_group_summary(
        members, grids.filter("rows > 0"), "lead"
    ).select(
        "*",
        when(col("probes"), array_union(target_tiles, probe_tiles))
        .otherwise(target_tiles)
        .alias("tiles"),
    )
    tile = col("tile")
    return (
        tiled_members.join(bags.select("node", "bag"), "node")
        .withColumn("tile", explode("tiles"))
        .select(
            *("lead", "tile", "label", "bag"),
            (col("probes") & (floor(tile / width) == row)).alias("probe"),
            (tile % width == column).alias("target"),
        )
        .groupBy("lead", "tile")
        .applyInArrow(lambda table: _link_tile(table, threshold), "src long, dst long")
    )


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Merge the labels of similar texts, and return an edge for each label that changed."""
    bags = tile["bag"].combine_chunks()
    weights = bags.value_lengths().to_numpy()
    labels = tile["label"].to_numpy()
    offsets = ragged.lengths_to_offsets(weights)
    distinct_shingles, shingle_ids = np.unique(
        bags.flatten().to_numpy(), return_inverse=True
    )
    in_probe = np.zeros(len(distinct_shingles), bool)
    is_target = tile["target"].to_numpy()

    new_labels = labels.copy()
    for probe in np.flatnonzero(tile["probe"].to_numpy()):
        is_candidate = is_target & (new_labels != new_labels[probe])
        if not is_candidate.any():
            continue
        probe_shingles = shingle_ids[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_shingles] = True
        overlap = np.add.reduceat(in_probe[shingle_ids], offsets[:-1])
        in_probe[probe_shingles] = False
        is_similar = is_candidate & (
            overlap / (weights + weights[probe] - overlap) >= threshold
        )
        labels_to_merge = np.append(new_labels[is_similar], new_labels[probe])
        new_labels[np.isin(new_labels, labels_to_merge)] = labels_to_merge.min()
    return pa.table(
        {"src": labels[new_labels != labels], "dst": new_labels[new_labels != labels]}
    )
