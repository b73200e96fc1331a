"""Rounding and percentage helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, rint

from searchtrail.functions.columns import ColumnOrName, as_column


def round_to_two_decimals(value: Column) -> Column:
    """Round ``value`` to two decimal places using half-even rounding.

    This rounds the binary double. ``bround`` rounds its decimal representation and differs for
    values such as 4.475.
    """
    return rint(value * 100) / 100


def percentage(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, rounded to two decimal places."""
    return round_to_two_decimals(
        lit(100.0) * as_column(numerator) / as_column(denominator)
    )
