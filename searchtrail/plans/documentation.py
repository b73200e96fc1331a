"""Generate the data dictionary, with a description and null count for every model column."""

from pyspark.sql import DataFrame, SparkSession

from searchtrail.models.glossary import get_column_descriptions
from searchtrail.operators.rows import create_local_df, union_by_name
from searchtrail.plans.project import Project
from searchtrail.plans.refresh import read_or_build_models
from searchtrail.plans.registry import Model
from searchtrail.sources.raw import Source
from searchtrail.storage.warehouse import Target

_COLUMN_METADATA_SCHEMA = (
    "model string, column_name string, position bigint, data_type string, description string, "
    "checks string, layer string, built_from string"
)


def model_documentation(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Overwrite ``docs/columns`` with each column's description, checks, lineage and null count.

    Models missing from the target are built first.
    """
    project = Project(spark, source, target)
    metadata_rows, null_stats = [], []
    for name, df in read_or_build_models(project).items():
        metadata_rows += _get_column_metadata(project.models[name], df)
        null_counts_sql = ", ".join(
            f"'{column}', count(*) - count({column})" for column in df.columns
        )
        null_stats.append(
            df.selectExpr(
                "count(*) AS row_count", f"map({null_counts_sql}) AS nulls"
            ).selectExpr(
                f"'{name}' AS model",
                "row_count",
                "explode(nulls) AS (column_name, null_rows)",
            )
        )
    metadata_df = create_local_df(spark, metadata_rows, _COLUMN_METADATA_SCHEMA)
    data_dictionary = metadata_df.join(
        union_by_name(null_stats), ["model", "column_name"]
    )
    return project.warehouse.replace("docs", "columns", data_dictionary)


def _get_column_metadata(model: Model, df: DataFrame) -> list[tuple]:
    descriptions = get_column_descriptions(model.name)
    built_from = ", ".join(model.parents or [f"raw.{model.build.table}"])
    return [
        (
            model.name,
            column,
            position,
            data_type,
            descriptions.get(column),
            ", ".join(check.name for check in model.checks if check.column == column)
            or None,
            model.layer,
            built_from,
        )
        for position, (column, data_type) in enumerate(df.dtypes, start=1)
    ]
