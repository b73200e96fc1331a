"""Audit the raw tables for data quality issues that the models would not surface."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from searchtrail.functions.text import digest
from searchtrail.operators.rows import filter_not_null, union_by_name
from searchtrail.parallel import run_in_parallel
from searchtrail.schemas import DATASET_NAMES, EVENT_IDS, SEARCH_REFERENCES
from searchtrail.sources.raw import Source, open_raw
from searchtrail.storage.warehouse import Target, open_warehouse

# Expected unique key columns of each raw table.
KEYS = {
    **{table: (id_column,) for table, id_column in EVENT_IDS.items()},
    "keywords": ("search_id", "keyword"),
    "groups": ("search_id", "group_name"),
}

_CONTEXT_FLAGS = ("is_internal", "anonymous", "mobile")
FLAGS = {
    "searches": (
        *_CONTEXT_FLAGS,
        "search_is_contextual",
        "with_results",
        "with_clicks",
    ),
    "clicks": _CONTEXT_FLAGS,
    "custom_events": _CONTEXT_FLAGS,
}


def _table_name_column(table: str) -> Column:
    return lit(DATASET_NAMES[table]).alias("table_name")


def staging_rejects(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Count the event rows included in the timeline and those rejected, by reason.

    Rejected rows are written in full, with their ``outcome``, to ``quarantine/<table>_rejects``.
    """
    raw = open_raw(spark, source)
    warehouse = open_warehouse(spark, target)

    def classify_and_quarantine(table: str) -> DataFrame:
        reasons = {
            EVENT_IDS[table]: "no_id",
            "datetime": "no_datetime",
            "visit_id": "no_visit",
        }
        outcomes = [when(isnull(column), reason) for column, reason in reasons.items()]
        classified_df = raw[table].withColumn(
            "outcome", coalesce(*outcomes, lit("kept"))
        )
        rejected_df = classified_df.filter(
            " OR ".join(f"{column} IS NULL" for column in reasons)
        )
        warehouse.replace("quarantine", f"{table}_rejects", rejected_df)
        return classified_df.select(_table_name_column(table), "outcome")

    counts = (
        union_by_name(run_in_parallel(classify_and_quarantine, EVENT_IDS))
        .groupBy("table_name", "outcome")
        .agg(count("*").alias("row_count"))
    )
    table_row_count = F.sum("row_count").over(Window.partitionBy("table_name"))
    return counts.withColumn("share", col("row_count") / table_row_count)


def check_unique_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate keys. ``versions`` is 1 if a key's rows are exact duplicates.

    Rows are compared by their SHA-256 digest, so only keys and 32 bytes per row are shuffled.
    """
    raw = open_raw(spark, source)

    def find_duplicate_keys(table: str, key: tuple[str, ...]) -> DataFrame:
        value_cols = [name for name in raw[table].columns if name not in key]
        return (
            filter_not_null(raw[table], *key)
            .groupBy(
                *key,
                (
                    digest(*value_cols) if len(value_cols) > 1 else col(value_cols[0])
                ).alias("content"),
            )
            .agg(count("*").alias("copies"))
            .groupBy(*key)
            .agg(F.sum("copies").alias("row_count"), count("*").alias("versions"))
            .filter("row_count > 1")
            .toDF(*[f"key_{i + 1}" for i in range(len(key))], "row_count", "versions")
            .select(_table_name_column(table), "*")
        )

    duplicates = union_by_name(
        find_duplicate_keys(table, key) for table, key in KEYS.items()
    )
    return duplicates.select("table_name", "key_1", "key_2", "row_count", "versions")


def check_accepted_values(spark: SparkSession, source: Source) -> DataFrame:
    """Count flag values other than ``t`` and ``f``, which reports would treat as false."""
    raw = open_raw(spark, source)
    flags = union_by_name(
        raw[table]
        .select(_table_name_column(table), *columns)
        .unpivot("table_name", None, "column_name", "value")
        for table, columns in FLAGS.items()
    )
    return (
        flags.filter(~col("value").isin("t", "f"))
        .groupBy("table_name", "column_name", "value")
        .agg(count("*").alias("row_count"))
    )


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows in each table whose foreign key to searches is null or orphaned.

    All five tables are counted by search ID in a single aggregation, which avoids four joins.
    """
    raw = open_raw(spark, source)
    key_columns = {"searches": "id", **SEARCH_REFERENCES}
    search_ids = union_by_name(
        raw[table].select(col(column).alias("search_id"), lit(table).alias("found_in"))
        for table, column in key_columns.items()
    )
    counts_by_id = search_ids.groupBy("search_id").agg(
        *[count_if(col("found_in") == table).alias(table) for table in key_columns]
    )
    is_null = isnull("search_id")
    is_orphan = ~is_null & (col("searches") == 0)

    def count_rows(table: str, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col(table))), lit(0))

    totals = [
        struct(
            _table_name_column(table),
            count_rows(table, lit(True)).alias("row_count"),
            count_rows(table, is_null).alias("null_rows"),
            count_rows(table, is_orphan).alias("orphan_rows"),
            count_if(is_orphan & (col(table) > 0)).alias("orphan_keys"),
        )
        for table in SEARCH_REFERENCES
    ]
    return counts_by_id.agg(array(*totals).alias("totals")).select(inline("totals"))
