"""Time-based train/holdout split, so that models are evaluated on unseen data."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame

from searchtrail.functions.clock import interval_literal, timestamp_ntz_literal
from searchtrail.operators.rows import get_max_datetime

HOLDOUT_PERIOD = timedelta(days=14)


def get_cutoff_time(df: DataFrame, holdout: timedelta) -> Column:
    """Return the latest ``datetime`` minus ``holdout`` as a literal, or null if ``df`` is empty."""
    return timestamp_ntz_literal(get_max_datetime(df)) - interval_literal(holdout)
