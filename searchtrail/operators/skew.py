"""Hot key detection and salting for skewed data.

Service accounts, monitoring bots and anonymous traffic concentrate many rows under a single user,
visit or null key. Two session settings tune the detection; neither affects results.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    desc,
    explode,
    expr,
    lit,
    sequence,
    when,
    xxhash64,
)

from searchtrail.functions.columns import is_in_numbers, quoted
from searchtrail.operators.sizes import (
    estimate_input_bytes,
    count_input_scans,
    is_plain_scan,
    estimate_scan_tasks,
)

MIN_ROWS_SETTING = "spark.searchtrail.skew.minKeyRows"
MIN_BYTES_SETTING = "spark.searchtrail.skew.minInputBytes"
DEFAULT_MIN_ROWS = 100_000
DEFAULT_MIN_BYTES = 16 << 20

# Expected number of sampled rows for a key right at the hot key threshold.
_EXPECTED_SAMPLE_HITS = 200

# Minimum amount of Parquet data that justifies a separate task.
_TASK_BYTES = 2 << 20

_MAX_INPUTS_TO_SPLIT = 3

HotKeys = frozenset[int]
"""64-bit hashes of hot keys. A collision only causes a normal key to be salted as well."""

NO_HOT_KEYS: HotKeys = frozenset()

# ``xxhash64`` skips nulls, so a null key hashes to the seed.
NULL_KEY_HASH = 42

SkewHint = HotKeys | DataFrame | None
"""Precomputed hot keys, or a DataFrame with the same keys that is cheaper to sample."""


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_salt_bucket_count(spark: SparkSession) -> int:
    """Return the number of salt buckets per hot key, enough to hash evenly across all tasks."""
    return 4 * get_shuffle_partitions(spark)


def is_small(rows: DataFrame) -> bool:
    """Return whether the input of ``rows`` is too small for skew to matter."""
    min_bytes = rows.sparkSession.conf.get(MIN_BYTES_SETTING, str(DEFAULT_MIN_BYTES))
    return estimate_input_bytes(rows) < int(min_bytes)


def repartition_for_fan_out(rows: DataFrame, growth: int) -> DataFrame:
    """Repartition before a ``growth``-fold fan-out if the scan would leave most cores idle."""
    spark = rows.sparkSession
    target_partitions = min(
        estimate_input_bytes(rows) * growth // _TASK_BYTES,
        spark.sparkContext.defaultParallelism,
    )
    return (
        rows.repartition(target_partitions)
        if target_partitions >= 2 * estimate_scan_tasks(rows)
        else rows
    )


def detect_hot_keys(rows: DataFrame, *key_cols: str, hint: SkewHint = None) -> HotKeys:
    """Return the hashes of keys with more rows than an average shuffle partition.

    The result size is bounded by the number of shuffle partitions. The estimate uses a small
    sample of the key columns and is cached. Small inputs are not sampled at all.
    """
    if hint is not None:
        return detect_hot_keys(hint, *key_cols) if isinstance(hint, DataFrame) else hint
    if is_small(rows):
        return NO_HOT_KEYS
    spark = rows.sparkSession
    hashes = rows.select(xxhash64(*key_cols).alias("key"))
    min_rows = int(spark.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))
    hash_plan = _KeyHashPlan(hashes, hashes.semanticHash(), estimate_input_bytes(rows))
    return _sample_hot_keys(hash_plan, min_rows, get_shuffle_partitions(spark))


@dataclass(frozen=True)
class _KeyHashPlan:
    """Cache key for a DataFrame of key hashes, compared by query plan and input size."""

    hashes: DataFrame = field(compare=False)
    plan: int
    input_bytes: int


@lru_cache(maxsize=64)
def _sample_hot_keys(keys: _KeyHashPlan, min_rows: int, partitions: int) -> HotKeys:
    fraction = min(1.0, _EXPECTED_SAMPLE_HITS / min_rows)
    top_counts = (
        keys.hashes.sample(fraction, seed=1)
        .rollup("key")
        .agg(count("*").alias("hits"))
        .orderBy(desc("hits"), "key")
        .take(partitions + 1)
    )
    if not top_counts:
        return NO_HOT_KEYS
    total, *candidates = top_counts
    threshold = max(min_rows * fraction, total.hits / partitions)
    return frozenset(row.key for row in candidates if row.hits > threshold)


def is_hot_key(key_cols: Sequence[str], hot_keys: Collection[int]) -> Column:
    """Return a boolean column that is true when the key hash is in ``hot_keys``. Never null."""
    return is_in_numbers(f"xxhash64({', '.join(key_cols)})", hot_keys)


def add_salt(rows: DataFrame, salt_col: str, condition: Column) -> DataFrame:
    """Add a salt column that spreads rows matching ``condition`` evenly; other rows get salt 0.

    Salting by position also separates exact duplicates, which a content hash would not. Salts must
    be deterministic when a task is retried after executor loss. File scans have a stable order;
    after a shuffle, matching rows are split off and sorted within partitions to get one. Chains of
    joins are sorted without splitting, since each split would double the query plan.
    """
    num_buckets = get_salt_bucket_count(rows.sparkSession)
    salt = when(
        condition,
        expr(f"int(pmod(xxhash64(monotonically_increasing_id()), {num_buckets}))"),
    )
    if is_plain_scan(rows):
        return rows.withColumn(salt_col, salt.otherwise(0))
    # Hashing skips nulls, so include null flags to distinguish all rows.
    hash_args = ", ".join(
        f"{column}, isnull({column})" for column in map(quoted, rows.columns)
    )
    sort_key = when(condition, expr(f"xxhash64({hash_args})"))
    if count_input_scans(rows) > _MAX_INPUTS_TO_SPLIT:
        return rows.sortWithinPartitions(sort_key).withColumn(
            salt_col, salt.otherwise(0)
        )
    salted = (
        rows.filter(condition).sortWithinPartitions(sort_key).withColumn(salt_col, salt)
    )
    return salted.union(rows.filter(~condition).withColumn(salt_col, lit(0)))


def replicate_across_salts(
    rows: DataFrame, salt_col: str, condition: Column
) -> DataFrame:
    """Replicate rows matching ``condition`` once per salt bucket, to join with the salted side."""
    max_salt = when(condition, get_salt_bucket_count(rows.sparkSession) - 1).otherwise(
        0
    )
    return rows.withColumn(salt_col, explode(sequence(lit(0), max_salt)))
