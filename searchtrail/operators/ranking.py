"""Top-k selections that never sort a whole table in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc


def filter_top_ranks(df: DataFrame, metric_col: str, ranks: int) -> DataFrame:
    """Add a dense rank ``rnk`` by descending ``metric_col`` and keep rows ranked up to ``ranks``.

    Only the top ``ranks`` distinct values are ranked and broadcast, so tied rows are not shuffled,
    regardless of how many there are.
    """
    top_values = df.select(metric_col).distinct().orderBy(desc(metric_col)).limit(ranks)
    rank = F.row_number().over(Window.orderBy(desc(metric_col))).cast("bigint")
    ranked = df.join(broadcast(top_values.withColumn("rnk", rank)), metric_col)
    return ranked.select(*df.columns, "rnk")


def top_n_per_group(
    df: DataFrame,
    group_cols: str | Sequence[str],
    order_by: Sequence[Column | str],
    n: int = 1,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``n`` rows even
    for a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(group_cols).orderBy(*order_by))
    top_rows = df.withColumn("place", row_number).filter(col("place") <= n)
    return top_rows.withColumn("place", col("place").cast("bigint"))
