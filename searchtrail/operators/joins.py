"""Skew-resistant equi-joins that avoid straggler tasks on hot keys.

Adaptive Query Execution (AQE) handles skew only when both join inputs come directly from a shuffle,
and never on the nullable side of an outer join, so these joins salt hot keys explicitly. Without
hot keys they fall back to regular joins.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from searchtrail.operators.rows import filter_not_null, union_by_name
from searchtrail.operators.sizes import is_plain_scan, will_be_broadcast
from searchtrail.operators.skew import (
    NO_HOT_KEYS,
    NULL_KEY_HASH,
    HotKeys,
    SkewHint,
    replicate_across_salts,
    add_salt,
    detect_hot_keys,
    is_hot_key,
    is_small,
    get_shuffle_partitions,
    repartition_for_fan_out,
)
from searchtrail.parallel import run_in_parallel

# Target number of rows per side in each ``tiled_join`` tile.
TILE_SIZE = 256

# Maximum 64-bit words (one per row) in a broadcast Bloom filter. Does not affect results.
_BLOOM_FILTER_WORDS = 1 << 19


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    left_heavy: SkewHint = None,
    right_heavy: SkewHint = None,
    may_broadcast: bool = True,
    sparse: bool = False,
    unique: bool = False,
) -> DataFrame:
    """Run ``left.join(right, on, how)``, salting hot keys on either side across all tasks.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Each side is sampled for hot
    keys, so pass a hint for a side that is expensive to recompute. ``may_broadcast=False`` shuffles
    the right side regardless of its estimated size. Set ``sparse`` when most left rows have no
    match; a left or anti join then reads them twice instead of shuffling them. Set ``unique`` when
    the right keys are unique, so a semi or anti join can skip deduplication.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"Unsupported join type: {how}")
    key = [on] if isinstance(on, str) else list(on)
    right = filter_not_null(right, *key)
    if how in ("inner", "left_semi"):
        left = filter_not_null(left, *key)
    if how in ("left_semi", "left_anti"):
        right = right.select(*key)
        right_heavy = NO_HOT_KEYS
        right = right if unique else right.distinct()

    right_heavy = detect_hot_keys(right, *key, hint=right_heavy)
    if not right_heavy and not may_broadcast:
        right = right.hint("merge")
    # A broadcast join doesn't shuffle the left side, so left-side skew doesn't matter.
    if not right_heavy and (
        is_small(left) or (may_broadcast and will_be_broadcast(right))
    ):
        return left.join(right, key, how)
    left_heavy = detect_hot_keys(left, *key, hint=left_heavy)
    if (
        sparse
        and how in ("left", "left_anti")
        and left[key].dtypes == right[key].dtypes
    ):
        candidates, unmatched = _split_by_bloom_filter(left, right, key)
        joined = _salted_join(
            candidates, right, key, how, left_heavy - {NULL_KEY_HASH}, right_heavy
        )
        return union_by_name([joined, unmatched])
    if (
        NULL_KEY_HASH in left_heavy
        and how in ("left", "left_anti")
        and is_plain_scan(left)
    ):
        # Rows with a null join key never match, so they bypass the join.
        non_null_left = filter_not_null(left, *key)
        joined = _salted_join(
            non_null_left, right, key, how, left_heavy - {NULL_KEY_HASH}, right_heavy
        )
        return union_by_name(
            [joined, left.filter(" OR ".join(f"{name} IS NULL" for name in key))]
        )
    return _salted_join(left, right, key, how, left_heavy, right_heavy)


def _split_by_bloom_filter(
    left: DataFrame, right: DataFrame, key: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``left`` into possible matches and definite non-matches using a Bloom filter.

    A null key gets a null word index and so fails the probe. Filtering on the key instead would be
    pushed down to only one branch's scan, preventing the two from reusing upstream shuffles.
    """
    key_hash = f"xxhash64({', '.join(key)})"
    key_not_null = expr(" AND ".join(f"{name} IS NOT NULL" for name in key))
    word_index = when(key_not_null, expr(f"pmod({key_hash}, {_BLOOM_FILTER_WORDS})"))
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(({key_hash} >> {shift}) & 63))" for shift in (32, 40)
        )
    )
    bloom_filter = right.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_match = coalesce("_bits", lit(0)).bitwiseAND(bitmask) == bitmask
    probed = left.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    return probed.filter(might_match).drop("_word", "_bits"), probed.filter(
        ~might_match
    ).drop("_word", "_bits")


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    key: list[str],
    how: str,
    left_heavy: HotKeys,
    right_heavy: HotKeys,
) -> DataFrame:
    """Join by salting hot keys and replicating the other side's matches to every salt bucket."""
    salt_cols = []
    drop_unmatched_replicas = bool(right_heavy) and how == "left"
    if drop_unmatched_replicas:
        # Replicate only left rows known to have a match, so a replica with no match in its salt
        # bucket can safely be dropped. The broadcast holds one row per hot key.
        matched_keys = (
            right.filter(is_hot_key(key, right_heavy)).select(*key).distinct()
        )
        left = left.join(
            broadcast(matched_keys.withColumn("_copied", lit(True))), key, "left"
        )
        right = right.withColumn("_found", lit(True))
    if left_heavy:
        left = add_salt(left, "_left_slice", is_hot_key(key, left_heavy))
        salt_cols.append("_left_slice")
    if right_heavy:
        is_hot = is_hot_key(key, right_heavy)
        right = add_salt(right, "_right_slice", is_hot)
        left = replicate_across_salts(
            left, "_right_slice", col("_copied") if drop_unmatched_replicas else is_hot
        )
        salt_cols.append("_right_slice")
    if left_heavy:
        right = replicate_across_salts(
            right, "_left_slice", is_hot_key(key, left_heavy)
        )

    # Broadcasting a skewed right side would make one task write all matches for a hot key.
    joined = left.join(
        right.hint("merge") if right_heavy else right, key + salt_cols, how
    )
    if drop_unmatched_replicas:
        joined = joined.filter("_copied IS NULL OR _found")
    return joined.drop(*salt_cols, "_copied", "_found")


def _detect_skewed_keys_per_table(
    tables: Sequence[DataFrame], key: str
) -> list[HotKeys]:
    if all(map(is_small, tables)):
        return [NO_HOT_KEYS] * len(tables)
    return run_in_parallel(lambda rows: detect_hot_keys(rows, key), tables)


def deduplicated_skew_join(
    left: DataFrame, right: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Run ``skew_join`` for callers that don't need duplicate rows preserved.

    Rows with hot keys are deduplicated on both sides first to avoid a join explosion.
    """
    sides = [
        filter_not_null(left, on) if how == "inner" else left,
        filter_not_null(right, on),
    ]
    left_hot_keys, right_hot_keys = _detect_skewed_keys_per_table(sides, on)
    if left_hot_keys or right_hot_keys:
        is_hot = is_hot_key([on], left_hot_keys | right_hot_keys)
        sides = [
            side.filter(~is_hot).union(side.filter(is_hot).distinct()) for side in sides
        ]
    return skew_join(
        *sides, on, how, left_heavy=left_hot_keys, right_heavy=right_hot_keys
    )


def fan_out_join(
    rows: DataFrame,
    detail_tables: Sequence[DataFrame],
    on: str,
    *,
    heavy: DataFrame | None = None,
    sparse: bool = False,
) -> DataFrame:
    """Left-join several one-to-many tables on one key, returning every combination of matches.

    Hot keys are detected on the inputs only, never on a join result. Pass ``heavy`` to sample it
    instead of ``rows``. See ``skew_join`` for ``sparse``.
    """
    detail_tables = [filter_not_null(table, on) for table in detail_tables]
    left_hot_keys, *detail_hot_keys = _detect_skewed_keys_per_table(
        [rows if heavy is None else heavy, *detail_tables], on
    )
    rows = repartition_for_fan_out(rows, growth=4)
    for table, right_hot_keys in zip(detail_tables, detail_hot_keys, strict=True):
        rows = skew_join(
            rows,
            table,
            on,
            "left",
            left_heavy=left_hot_keys,
            right_heavy=right_hot_keys,
            sparse=sparse,
        )
        left_hot_keys |= right_hot_keys
    return rows


def tiled_join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Inner-join materialized inputs when the many-to-many output dominates the cost.

    A key with 50,000 rows per side is below the ``skew_join`` threshold but produces billions of
    pairs. Each key's pairs are split into a grid of equal-sized tiles distributed across all tasks.
    """

    def count_blocks(rows: DataFrame, axis: str) -> DataFrame:
        return rows.groupBy(on).agg(ceil(count("*") / TILE_SIZE).alias(f"{axis}s"))

    def partition_by_tile(
        rows: DataFrame, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        return (
            lookup_join(rows, grid_sizes, on, "inner")
            .withColumn(hash_axis, pmod(xxhash64(*rows.columns), f"{hash_axis}s"))
            .withColumn(
                replicate_axis, explode(sequence(lit(0), col(f"{replicate_axis}s") - 1))
            )
            .drop("_rows", "_columns")
            # An explicit partition count stops AQE from coalescing partitions with small input.
            .repartition(get_shuffle_partitions(rows.sparkSession), *tile_cols)
        )

    tile_cols = [on, "_row", "_column"]
    grid_sizes = count_blocks(left, "_row").join(count_blocks(right, "_column"), on)
    tiled_right = partition_by_tile(right, "_column", "_row").hint("merge")
    return (
        partition_by_tile(left, "_row", "_column")
        .join(tiled_right, tile_cols)
        .drop("_row", "_column")
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    heavy: SkewHint = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Run ``skew_join`` against a lookup table with only one or a few rows per key."""
    hints = {"left_heavy": heavy, "right_heavy": NO_HOT_KEYS}
    return skew_join(rows, lookup_df, on, how, may_broadcast=may_broadcast, **hints)


@contextmanager
def repeated_lookup(
    rows: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins ``rows`` to a lookup table, for reuse across iterations.

    ``rows`` is salted, partitioned and cached once, so each iteration shuffles only the lookup
    table. Materialize ``rows`` first so that a lost cached partition is cheap to recompute.
    """
    hot_keys = detect_hot_keys(rows, key)
    join_cols = [key, "_slice"] if hot_keys else [key]
    if hot_keys:
        rows = add_salt(rows, "_slice", is_hot_key([key], hot_keys))
    cached = rows.repartition(*join_cols).sortWithinPartitions(*join_cols).persist()

    def join(lookup_df: DataFrame) -> DataFrame:
        if hot_keys:
            lookup_df = replicate_across_salts(
                lookup_df, "_slice", is_hot_key([key], hot_keys)
            )
        return cached.join(lookup_df, join_cols).drop("_slice")

    try:
        yield join
    finally:
        cached.unpersist()
