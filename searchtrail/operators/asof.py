"""As-of join: attach to each row the nearest earlier or later row of another table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    desc_nulls_first,
    struct,
)

from searchtrail.operators.rows import filter_not_null, union_by_name
from searchtrail.operators.sequence import add_sequence_columns
from searchtrail.operators.skew import SkewHint


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_col: str,
    *,
    forward: bool = False,
    strict: bool = False,
    heavy: SkewHint = None,
) -> DataFrame:
    """Add a ``match`` struct holding the nearest ``right`` row with the same join key, or null.

    The match is the latest right row at or before the left row's timestamp, or with ``forward``
    the earliest at or after it. ``strict`` excludes equal timestamps. Ties resolve to the greatest
    right row, compared on its remaining columns. Both tables are unioned and ordered per key, so
    the join costs a sort rather than a per-key Cartesian product.
    """
    value_cols = [name for name in right.columns if name != key]
    candidates = filter_not_null(right, key, time_col).select(
        key, time_col, struct(*value_cols).alias("_offer")
    )
    order_by = [
        desc_nulls_first(time_col) if forward else asc_nulls_first(time_col),
        asc_nulls_first("_offer") if strict else asc_nulls_last("_offer"),
    ]
    merged = add_sequence_columns(
        union_by_name([left, candidates]),
        key,
        order_by,
        latest={"match": "_offer"},
        heavy=heavy,
    )
    return merged.filter(col("_offer").isNull()).select(*left.columns, "match")
