"""Operations on time series with one row per period."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    lead,
    least,
    lit,
    sequence,
    when,
)

from searchtrail.functions.clock import interval_literal
from searchtrail.operators.skew import get_shuffle_partitions

_PERIODS_PER_ARRAY = 10_000


def fill_gaps(df: DataFrame, period_col: str, step: timedelta) -> DataFrame:
    """Add missing periods between the first and last, filling all other columns with 0.

    ``df`` is already aggregated to one row per period, so its size is bounded by the date range and
    a single-partition sort is safe. The missing periods are generated in parallel.
    """
    start = col(period_col).cast("timestamp_ntz")
    gap = lead(start).over(Window.orderBy(period_col)) - start
    missing_count = coalesce(
        call_function("div", gap, interval_literal(step)) - 1, lit(0)
    )
    # Explode in two stages so an outlier date centuries away can't overload one array or task.
    block_starts = sequence(lit(0), col("_missing"), lit(_PERIODS_PER_ARRAY))
    block_end = least(col("_block") + _PERIODS_PER_ARRAY - 1, col("_missing"))
    filled_period = (start + interval_literal(step) * col("_steps")).cast(
        df.schema[period_col].dataType
    )
    filled_values = [
        when(col("_steps") == 0, col(name)).otherwise(0).alias(name)
        for name in df.columns
        if name != period_col
    ]
    return (
        df.withColumn("_missing", missing_count)
        .withColumn("_block", explode(block_starts))
        .repartition(get_shuffle_partitions(df.sparkSession), period_col, "_block")
        .withColumn("_steps", explode(sequence("_block", block_end)))
        .select(filled_period.alias(period_col), *filled_values)
    )
