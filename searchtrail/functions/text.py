"""Predicates, normalization and hashing for string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lower, trim, when

from searchtrail.functions.columns import ColumnOrName, as_column


def is_non_empty(column: ColumnOrName) -> Column:
    """Return a filter condition for strings that are neither null nor empty."""
    return as_column(column) != ""


def null_if_empty(column: ColumnOrName) -> Column:
    """Replace empty strings with null so that counts skip them."""
    return when(is_non_empty(column), as_column(column))


def is_set(flag: ColumnOrName) -> Column:
    """Check whether a flag column equals ``t``. The result is never null."""
    return as_column(flag).eqNullSafe("t")


def normalize_search_term(column: ColumnOrName) -> Column:
    """Trim and lowercase a query or keyword for comparison in reports."""
    return lower(trim(column))


def digest(*columns: str) -> Column:
    """Compute a 32-byte SHA-256 row hash that distinguishes null from the empty string."""
    # The separator and the null sentinel are bytes that never occur in valid UTF-8.
    values = ", ".join(
        f"coalesce(string({column}), string(X'FE'))" for column in columns
    )
    return expr(f"unhex(sha2(concat_ws(string(X'FF'), {values}), 256))")
