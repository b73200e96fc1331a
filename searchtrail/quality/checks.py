"""Declarative data quality checks. Each selects its failing rows and passes if there are none."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from searchtrail.operators.rows import filter_not_null


@dataclass(frozen=True)
class NotNull:
    """Reports one failure per row where the column is null."""

    column: str
    name: ClassVar[str] = "not_null"

    def failing_rows(self, df: DataFrame) -> DataFrame:
        return df.filter(isnull(self.column))


@dataclass(frozen=True)
class Unique:
    """Reports one failure per distinct non-null value that has duplicates."""

    column: str
    name: ClassVar[str] = "unique"

    def rejects_value(self) -> Column:
        return col("row_count") > 1

    def failing_rows(self, df: DataFrame) -> DataFrame:
        return _value_counts(df, self.column).filter(self.rejects_value())


@dataclass(frozen=True)
class AcceptedValues:
    """Reports one failure per distinct non-null value that is not in ``values``."""

    column: str
    values: tuple[str, ...]
    name: ClassVar[str] = "accepted_values"

    def rejects_value(self) -> Column:
        return ~col(self.column).isin(*self.values)

    def failing_rows(self, df: DataFrame) -> DataFrame:
        return _value_counts(df.filter(self.rejects_value()), self.column)


Check = NotNull | Unique | AcceptedValues


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return (
        filter_not_null(df, column).groupBy(column).agg(count("*").alias("row_count"))
    )


def failure_count(df: DataFrame, check: Check) -> Column:
    """Return a failure count expression for ``df.agg``, where all null checks share one scan."""
    if isinstance(check, NotNull):
        return count_if(isnull(check.column))
    return check.failing_rows(df).agg(count("*")).scalar()


def aggregate_check_failures(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return a single row with the row count of ``df``, followed by each check's failure count.

    If all ``Unique`` and ``AcceptedValues`` checks target the same column, one scan grouped by
    that column computes every count.
    """
    columns = {check.column for check in checks if not isinstance(check, NotNull)}
    if len(columns) != 1:
        return df.agg(count("*"), *(failure_count(df, check) for check in checks))
    (column,) = columns
    group_aggs = [count("*").alias("row_count")]
    total_aggs = [F.sum("row_count")]
    for i, check in enumerate(checks):
        if check.column != column:
            group_aggs.append(failure_count(df, check).alias(f"_failures_{i}"))
            total_aggs.append(F.sum(f"_failures_{i}"))
        elif isinstance(check, NotNull):
            total_aggs.append(F.sum(when(isnull(column), col("row_count"))))
        else:
            total_aggs.append(count_if(isnotnull(column) & check.rejects_value()))
    counts_by_value = df.groupBy(column).agg(*group_aggs)
    return counts_by_value.agg(*(coalesce(total, lit(0)) for total in total_aggs))


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its ``column_name``, ``check_name`` and ``failures`` count."""
    results = [
        struct(
            lit(check.column).alias("column_name"),
            lit(check.name).alias("check_name"),
            failure_count(df, check).alias("failures"),
        )
        for check in checks
    ]
    return df.agg(array(*results).alias("results")).select(inline("results"))
