"""Row numbers, lag, lead and forward fill over ordered groups of any size.

A window processes each group in one task, which fails for huge groups such as a monitoring bot's
long-running visit. Normal groups use a regular window. Skewed groups are split into consecutive
equal-sized chunks, windowed separately, and combined using one summary row per chunk.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from searchtrail.operators.skew import (
    SkewHint,
    add_salt,
    detect_hot_keys,
    is_hot_key,
    get_shuffle_partitions,
)
from searchtrail.storage.scratch import materialize

SEQUENCE_COLUMN = "sequence_number"


def add_sequence_columns(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    *,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    latest: Mapping[str, str] | None = None,
    heavy: SkewHint = None,
    ordered: bool = False,
) -> DataFrame:
    """Add a 1-based ``sequence_number`` per key, plus optional lag, lead and forward-fill columns.

    Column names in ``order_by`` sort ascending with nulls last. The three mappings go from output
    column to source column: ``previous`` reads the previous row, ``following`` the next row, and
    ``latest`` the last non-null value up to and including the current row. If ``ordered`` is set,
    the result is sorted by key and sequence number.
    """
    order_by = [
        asc_nulls_last(column) if isinstance(column, str) else column
        for column in order_by
    ]
    window_cols = _WindowColumns(previous or {}, following or {}, latest or {})
    window_exprs = window_cols.over(Window.partitionBy(key).orderBy(*order_by))
    if hot_keys := detect_hot_keys(df, key, hint=heavy):
        is_hot = is_hot_key([key], hot_keys)
        non_skewed = df.filter(~is_hot).withColumns(window_exprs)
        sequenced = non_skewed.unionByName(
            _apply_chunked_window(df.filter(is_hot), key, order_by, window_cols)
        )
    else:
        # Range partitioning lets the window and the final sort share one shuffle.
        sequenced = (df.repartitionByRange(key) if ordered else df).withColumns(
            window_exprs
        )
    return sequenced.orderBy(key, SEQUENCE_COLUMN) if ordered else sequenced


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number without moving all rows to a single partition."""
    sequenced = add_sequence_columns(df.withColumn("_all", lit(0)), "_all", order_by)
    return sequenced.withColumnRenamed(SEQUENCE_COLUMN, output_col).drop("_all")


class _WindowColumns:
    """Builds the expressions that compute the requested columns and combine them across chunks."""

    def __init__(self, previous: Mapping, following: Mapping, latest: Mapping):
        self.previous = previous
        self.following = following
        self.latest = latest

    def over(self, window: WindowSpec) -> dict[str, Column]:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {
            SEQUENCE_COLUMN: row_number().over(window).cast("bigint"),
            **{
                name: lag(source).over(window) for name, source in self.previous.items()
            },
            **{
                name: lead(source).over(window)
                for name, source in self.following.items()
            },
            **{
                name: last(source, True).over(running_window)
                for name, source in self.latest.items()
            },
        }

    def piece_edges(self) -> list[Column]:
        """Return aggregate expressions for a chunk's row count and boundary values."""
        position = col("_place")
        agg_exprs = {
            SEQUENCE_COLUMN: count("*"),
            **{
                name: max_by(source, position) for name, source in self.previous.items()
            },
            **{
                name: min_by(source, position)
                for name, source in self.following.items()
            },
            **{
                name: max_by(source, when(col(source).isNotNull(), position))
                for name, source in self.latest.items()
            },
        }
        return [expr.alias(name) for name, expr in agg_exprs.items()]

    def handed_over(self, summary_window: WindowSpec) -> list[Column]:
        """Return each chunk's row offset and carry-over values from its group's chunk summaries."""
        preceding_window = summary_window.rowsBetween(Window.unboundedPreceding, -1)
        carry_over = {
            SEQUENCE_COLUMN: coalesce(
                F.sum(SEQUENCE_COLUMN).over(preceding_window), lit(0)
            ),
            **{name: lag(name).over(summary_window) for name in self.previous},
            **{name: lead(name).over(summary_window) for name in self.following},
            **{name: last(name, True).over(preceding_window) for name in self.latest},
        }
        return [expr.alias(name) for name, expr in carry_over.items()]

    def stitched(
        self, chunk_window: WindowSpec, carry_over: Column
    ) -> dict[str, Column]:
        """Return the final columns, combining per-chunk window results with carry-over values."""
        local_exprs = self.over(chunk_window)
        is_first = lag("_place").over(chunk_window).isNull()
        is_last = lead("_place").over(chunk_window).isNull()
        return {
            SEQUENCE_COLUMN: local_exprs[SEQUENCE_COLUMN] + carry_over[SEQUENCE_COLUMN],
            **{
                name: when(is_first, carry_over[name]).otherwise(local_exprs[name])
                for name in self.previous
            },
            **{
                name: when(is_last, carry_over[name]).otherwise(local_exprs[name])
                for name in self.following
            },
            **{
                name: coalesce(local_exprs[name], carry_over[name])
                for name in self.latest
            },
        }


def _apply_chunked_window(
    df: DataFrame, key: str, order_by: list[Column], window_cols: _WindowColumns
) -> DataFrame:
    num_partitions = get_shuffle_partitions(df.sparkSession)
    # Range boundaries are resampled on every evaluation, so materialize the chunks before use.
    chunks = materialize(
        add_salt(df, "_tie", lit(True))
        .repartitionByRange(num_partitions, key, *order_by, "_tie")
        .sortWithinPartitions(key, *order_by)
        .withColumns(
            {"_piece": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
        .drop("_tie")
    )
    summary_window = Window.partitionBy(key).orderBy("_piece")
    # One row per chunk and hot key, so the size is bounded by the number of shuffle partitions.
    carry_over = (
        chunks.groupBy(key, "_piece")
        .agg(*window_cols.piece_edges())
        .select(
            struct(key, "_piece").alias("_at"),
            struct(*window_cols.handed_over(summary_window)).alias("_received"),
        )
    )
    chunk_window = Window.partitionBy(key, "_piece").orderBy("_place")
    return (
        chunks.repartitionById(num_partitions, "_piece")
        .join(broadcast(carry_over), struct(key, "_piece") == col("_at"))
        .withColumns(window_cols.stitched(chunk_window, col("_received")))
        .drop("_piece", "_place", "_at", "_received")
    )
