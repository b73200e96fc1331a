"""Upsert an export into a stored event table by id, instead of overwriting the table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, bool_or, col, desc, lit, when

from searchtrail.operators.joins import lookup_join
from searchtrail.operators.ranking import top_n_per_group
from searchtrail.operators.rows import create_empty_df
from searchtrail.schemas import EVENT_IDS, RAW_SCHEMAS
from searchtrail.sources.declared import read_export
from searchtrail.sources.raw import RawTables
from searchtrail.storage.table import Table
from searchtrail.storage.warehouse import Target, open_warehouse


def merge_export(
    spark: SparkSession, path: str, target: Target, table_name: str = "searches"
) -> DataFrame:
    """Upsert the file's last valid record per id as that id's only row in ``raw/<table_name>``.

    Invalid records go to ``quarantine/<table_name>``. Only the export's rows are written, and they
    are committed atomically, so an interrupted merge can be rerun. Returns the merged table with
    each row's ``action``: ``inserted``, ``replaced`` or ``kept``.
    """
    warehouse = open_warehouse(spark, target)
    key = EVENT_IDS[table_name]
    raw_table = warehouse.table("raw", table_name)
    export = read_export(spark, path, table_name, strict_integers=False)
    existing_df = _with_declared_schema(raw_table, table_name)
    warehouse.replace("quarantine", table_name, export.rejected)
    latest_df = top_n_per_group(export.accepted, key, [desc("record_no")])
    raw_table.upsert(latest_df.drop("record_no", "place"), [key])
    warehouse.register("raw", table_name, raw_table, RAW_SCHEMAS[table_name])

    actions = (
        existing_df.select(key, lit(False).alias("sent"))
        .unionByName(export.accepted.select(key, lit(True).alias("sent")))
        .groupBy(key)
        .agg(bool_or("sent").alias("sent"), bool_and("sent").alias("is_new"))
        .filter("sent")
        .select(
            key, when(col("is_new"), "inserted").otherwise("replaced").alias("action")
        )
    )
    merged_df = lookup_join(raw_table.read(), actions, key, heavy=existing_df)
    return merged_df.fillna({"action": "kept"})


def _with_declared_schema(raw_table: Table, table_name: str) -> DataFrame:
    """Read the table, running a one-time migration if it was loaded with an inferred schema."""
    if not raw_table.exists():
        return create_empty_df(raw_table.spark, RAW_SCHEMAS[table_name])
    raw = RawTables.of(**{table_name: raw_table.read()})
    if raw[table_name].dtypes != raw.as_stored(table_name).dtypes:
        raw_table.replace(raw[table_name])
    return raw_table.read()
