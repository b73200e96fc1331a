"""Read CSV exports and validate them against the declared raw table schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import LongType, StructField, TimestampNTZType

from searchtrail.functions.columns import sql_text
from searchtrail.operators.rows import collect_scalar, union_by_name
from searchtrail.parallel import run_in_parallel
from searchtrail.schemas import EVENT_IDS, RAW_SCHEMAS
from searchtrail.sources.datetimes import EXPORT_FORMAT
from searchtrail.sources.inference import INTEGER
from searchtrail.sources.listing import find_csv_file, ensure_readable
from searchtrail.sources.raw import to_snake_case
from searchtrail.sources.records import read_records, parse_cells
from searchtrail.storage.scratch import materialize
from searchtrail.storage.warehouse import Target, open_warehouse


class HeaderError(ValueError):
    """Raised when a file's header doesn't match the declared columns."""


@dataclass(frozen=True)
class ValidatedExport:
    """An export's records, split into disjoint accepted and rejected sets."""

    accepted: DataFrame
    """Valid records cast to the declared schema, plus ``record_no`` for their order in the file."""
    rejected: DataFrame
    """Invalid records: ``file``, ``record_no``, ``first_field``, ``verdict`` and ``record_text``."""


def validate_records(
    records_df: DataFrame, table: str, strict_integers: bool
) -> ValidatedExport:
    """Cast valid records to a raw table's schema and tag the rest with a rejection reason.

    ``verdict`` is the first failed check among ``field_count``, ``missing_key`` (null ID or
    datetime), ``bad_datetime`` and ``bad_integer``. If ``strict_integers`` is false, unparseable
    integers become null instead. Raises ``HeaderError`` if a header differs from the declared columns.
    """
    schema = RAW_SCHEMAS[table]
    cell_exprs = {
        name: f"get(cells, {index})" for index, name in enumerate(schema.names)
    }
    cast_exprs = {
        field.name: _cast_cell_sql(cell_exprs[field.name], field)
        for field in schema
        if field.dataType in (LongType(), TimestampNTZType())
    }
    id_sql = cell_exprs[EVENT_IDS.get(table, "search_id")]
    rejection_rules = {
        "field_count": f"size(cells) <> {len(schema)} OR NOT is_closed",
        "missing_key": f"{id_sql} IS NULL OR {cell_exprs['datetime']} IS NULL",
        "bad_datetime": "datetime IS NULL",
    }
    if strict_integers:
        cast_failures = [
            f"({cell_exprs[name]} IS NOT NULL AND {name} IS NULL)"
            for name in cast_exprs
        ]
        rejection_rules["bad_integer"] = " OR ".join(cast_failures)
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in rejection_rules.items()
    )

    # Materialize once, since accepted and rejected records are written by separate jobs.
    validated_df = materialize(
        parse_cells(records_df)
        .selectExpr("*", *[f"{expr} AS {name}" for name, expr in cast_exprs.items()])
        .selectExpr(
            "*",
            f"CASE WHEN is_header THEN NULL {when_clauses} ELSE 'ok' END AS verdict",
        )
        .selectExpr(
            "file",
            "record_no",
            "verdict",
            *[
                name if name in cast_exprs else f"{expr} AS {name}"
                for name, expr in cell_exprs.items()
            ],
            "IF(verdict <> 'ok', text, NULL) AS record_text",
            "IF(is_header, cells, NULL) AS header",
        )
    )
    for header in collect_scalar(validated_df, collect_set("header")):
        if [to_snake_case(name) for name in header] != schema.names:
            raise HeaderError(
                f"An export of {table} has the columns {header}, not {schema.names}"
            )
    first_field = col(schema.names[0]).alias("first_field")
    return ValidatedExport(
        validated_df.filter("verdict = 'ok'").select(*schema.names, "record_no"),
        validated_df.filter("verdict <> 'ok'").select(
            "file", "record_no", first_field, "verdict", "record_text"
        ),
    )


def _cast_cell_sql(cell_sql: str, field: StructField) -> str:
    if field.dataType == TimestampNTZType():
        return EXPORT_FORMAT.parse(cell_sql)
    return f"IF({cell_sql} RLIKE {sql_text(INTEGER)}, try_cast({cell_sql} AS BIGINT), NULL)"


def read_export(
    spark: SparkSession, path: str, table: str, strict_integers: bool
) -> ValidatedExport:
    """Read and validate the CSV file at ``path``. A missing or empty file yields no records."""
    files = [ensure_readable(file) for file in find_csv_file(spark, path)]
    return validate_records(read_records(spark, files), table, strict_integers)


def load_export(
    spark: SparkSession, path: str, table: str, target: Target = None
) -> DataFrame:
    """Overwrite a raw table with an export's valid records and its quarantine table with the rest.

    Returns all stored records with their ``verdict``; rejected records include only their first field.
    """
    warehouse = open_warehouse(spark, target)
    export = read_export(spark, path, table, strict_integers=True)
    layer_dfs = {
        "raw": export.accepted.drop("record_no"),
        "quarantine": export.rejected,
    }
    accepted_df, rejected_df = run_in_parallel(
        lambda layer: warehouse.replace(layer, table, layer_dfs[layer]), layer_dfs
    )
    return union_by_name(
        [
            rejected_df.select(
                col("first_field").alias(accepted_df.columns[0]), "verdict"
            ),
            accepted_df.withColumn("verdict", lit("ok")),
        ]
    )
