"""Set similarity search (Jaccard >= 0.5) using locality-sensitive hashing (LSH)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, greatest, least, xxhash64

from searchtrail.functions.columns import set_hash
from searchtrail.operators.joins import lookup_join, tiled_join
from searchtrail.storage.scratch import materialize

MIN_SET_SIZE = 3

# Two sets at the similarity threshold collide in a band with probability at least 0.145, so 40
# bands give 99.8% recall even in the worst case.
_BANDS = 40


def find_similar_sets(members: DataFrame) -> DataFrame:
    """Find set pairs (``first`` < ``second``) with Jaccard >= 0.5, with exact overlap metrics.

    ``members`` holds distinct (set ``name``, ``item``) pairs. Identical sets are always found, and
    are deduplicated before search and verification. Sets are never collected: signatures use plain
    ``min`` aggregates, and candidates are verified by joining their members.
    """
    members = materialize(members)
    signatures = materialize(_compute_signatures(members))
    distinct_sets = materialize(signatures.dropDuplicates(["content"]))
    items = lookup_join(
        members, distinct_sets.select("name", "content"), "name", "inner"
    ).drop("name")
    similar_pairs = _verify_candidate_pairs(
        materialize(_find_candidate_pairs(distinct_sets)), materialize(items)
    )
    identical_pairs = distinct_sets.selectExpr(
        "content", "content AS other", "size AS shared", "1D AS jaccard"
    )

    names = signatures.select("content", "name")
    pairs = materialize(similar_pairs.unionByName(identical_pairs))
    pairs_with_name = materialize(tiled_join(pairs, names, "content").drop("content"))
    return (
        tiled_join(pairs_with_name, names.toDF("other", "other_name"), "other")
        .filter("jaccard < 1 OR name < other_name")
        .select(
            least("name", "other_name").alias("first"),
            greatest("name", "other_name").alias("second"),
            "shared",
            "jaccard",
        )
    )


def _find_candidate_pairs(signatures: DataFrame) -> DataFrame:
    """Pair distinct sets of similar size, emitting each pair only for its first colliding band."""
    band_keys = signatures.selectExpr("content", "posexplode(keys) AS (band, key)")
    colliding_keys = band_keys.groupBy("key").count().filter("count > 1").select("key")
    entries = materialize(
        lookup_join(band_keys, colliding_keys, "key", "inner")
        .join(signatures, "content")
        .selectExpr("key", "content", "size", "slice(keys, 1, band) AS earlier")
    )
    return (
        tiled_join(
            entries, entries.toDF("key", "other", "other_size", "other_earlier"), "key"
        )
        .filter("content < other AND size BETWEEN other_size / 2 AND other_size * 2")
        .filter("NOT arrays_overlap(earlier, other_earlier)")
        .select("content", "other", (col("size") + col("other_size")).alias("sizes"))
    )


def _verify_candidate_pairs(candidates: DataFrame, items: DataFrame) -> DataFrame:
    return (
        tiled_join(candidates, items, "content")
        .join(items.withColumnRenamed("content", "other"), ["other", "item"])
        .groupBy("content", "other", "sizes")
        .count()
        .selectExpr(
            "content", "other", "count AS shared", "count / (sizes - count) AS jaccard"
        )
        .filter("jaccard >= 0.5")
    )


def _compute_signatures(members: DataFrame) -> DataFrame:
    """Compute each set's size, 128-bit ``content`` hash and up to one LSH key per band.

    Each band splits the items into two random halves and combines the minimum hash of each. Unlike
    two independent MinHashes, these always come from different items, so one frequent item (say, in
    a third of all sets) cannot put all of those sets in the same bucket.
    """
    hash_exprs = [f"xxhash64(item_hash, {band})" for band in range(_BANDS)]
    band_exprs = [
        f"min(IF({h} % 2 = 0, {h}, NULL)) ^ min(IF({h} % 2 = 0, NULL, {h}))"
        for h in hash_exprs
    ]
    return (
        members.withColumn("item_hash", xxhash64("item"))
        .groupBy("name")
        .agg(
            count("*").alias("size"),
            set_hash("item").alias("content"),
            expr(f"array_compact(array({', '.join(band_exprs)}))").alias("keys"),
        )
        .filter(col("size") >= MIN_SET_SIZE)
    )
