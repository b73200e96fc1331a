"""Helpers for column references, SQL quoting, filtering and aggregation."""

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, expr, lit, struct, when, xxhash64

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Escape ``text`` as a SQL string literal, preventing Spark ``${variable}`` substitution."""
    return "'" + re.sub(r"([\\'{])", r"\\\1", text) + "'"


def is_in_numbers(expression: str, numbers: Collection[int]) -> Column:
    """Check whether a SQL expression is in ``numbers``. Faster than ``isin`` for long lists."""
    in_list = ", ".join(f"{number}L" for number in sorted(numbers))
    return expr(f"{expression} IN ({in_list})" if in_list else "false")


def most_frequent(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Aggregate to the non-null ``value`` with the highest ``count``, taking the lowest on ties."""
    value, count = as_column(value), as_column(count)
    sort_key = struct((-count).alias("rank"), value.alias("value"))
    return F.min(when(value.isNotNull(), sort_key))["value"]


def set_hash(*columns: str) -> Column:
    """Aggregate a group of distinct rows into an order-independent 128-bit hash."""
    salts = ("low", "high")
    return struct(
        *[bit_xor(xxhash64(lit(salt), *columns)).alias(salt) for salt in salts]
    )
