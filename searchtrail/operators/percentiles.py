"""Exact percentiles per group in bounded memory.

Spark's ``percentile`` keeps every distinct value of a group in one task's heap. This module counts
the values first, then bins them into narrow buckets. Only bucket totals are sorted per group, and
only buckets containing a target rank are searched.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    exists,
    floor,
    lit,
    log2,
    signum,
    struct,
    when,
)

# Buckets per doubling of the value: each is 0.3% wide, and a group has at most 32,768 of them.
_BANDS_PER_OCTAVE = 256

Position = Callable[[Column], Column]
"""Maps a group's value count to a 1-based rank in ascending order."""


def nearest_rank(percent: int) -> Position:
    """Return a function giving the smallest rank that covers ``percent`` of the values."""
    return lambda size: call_function("div", size * percent + 99, lit(100))


def _upper_median_position(size: Column) -> Column:
    return call_function("div", size, lit(2)) + 1


def get_values_at_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    positions: Mapping[str, Position],
) -> DataFrame:
    """Return the value at each named rank, with one row per group that has non-null values."""
    bucket = floor(
        signum(value_col) * log2(F.abs(col(value_col) * 1.0) + 1) * _BANDS_PER_OCTAVE
    )
    histogram = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(count("*").alias("_times"))
        .select(
            struct(*group_cols).alias("_group"),
            bucket.alias("_band"),
            value_col,
            "_times",
        )
    )

    group_window = Window.partitionBy("_group")
    buckets = (
        histogram.groupBy("_group", "_band")
        .agg(F.sum("_times").alias("_in_band"))
        .withColumn("_through", F.sum("_in_band").over(group_window.orderBy("_band")))
        .withColumn("_size", F.sum("_in_band").over(group_window))
        .withColumn("_before", col("_through") - col("_in_band"))
    )
    target_ranks = {
        name: position(col("_size")) for name, position in positions.items()
    }
    contains_target_rank = exists(
        array(*target_ranks.values()),
        lambda rank: rank.between(col("_before") + 1, col("_through")),
    )

    bucket_window = Window.partitionBy("_group", "_band").orderBy(value_col)
    candidates = histogram.join(
        buckets.filter(contains_target_rank), ["_group", "_band"]
    ).withColumn("_reached", col("_before") + F.sum("_times").over(bucket_window))
    agg_exprs = [
        F.min(when(col("_reached") >= rank, col(value_col))).alias(name)
        for name, rank in target_ranks.items()
    ]
    return candidates.groupBy("_group").agg(*agg_exprs).select("_group.*", *positions)


def median_by_group(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median per group, averaging the two middle values for an even count."""
    middle_values = get_values_at_ranks(
        df,
        group_cols,
        value_col,
        {"_low": nearest_rank(50), "_high": _upper_median_position},
    )
    return middle_values.select(
        *group_cols, (col("_low") / 2 + col("_high") / 2).alias(output_col)
    )
