"""Run the declared data quality checks without materializing any models."""

from collections.abc import Callable, Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from searchtrail.models.marts import ACTIVITY_INPUTS, activity_from_staging
from searchtrail.models.timeline import visit_events
from searchtrail.operators.rows import union_by_name
from searchtrail.parallel import run_in_parallel
from searchtrail.plans.registry import STANDALONE_MODELS, Model, Models
from searchtrail.quality.checks import run_checks
from searchtrail.schemas import EVENT_IDS
from searchtrail.sources.raw import RawTables, Source, open_raw


def _override_with_staging_build(
    name: str, build: Callable, tables: Iterable[str]
) -> Models:
    parents = tuple(f"stg_{table}" for table in tables)
    return {name: replace(STANDALONE_MODELS[name], build=build, parents=parents)}


# Skip sequencing the timeline, since no check reads the sequence numbers or gaps.
_MODELS: Models = {
    **STANDALONE_MODELS,
    **_override_with_staging_build(
        "mart_search_activity", activity_from_staging, ACTIVITY_INPUTS
    ),
    **_override_with_staging_build("mart_all_events", visit_events, EVENT_IDS),
}


def _build_lazy_model(raw_tables: RawTables, name: str) -> DataFrame:
    """Build a model lazily so that Spark can prune the columns a check doesn't read."""
    model = _MODELS[name]
    if model.materialization == "view":
        return model.build(raw_tables[model.build.table])
    return model.build(
        *[_build_lazy_model(raw_tables, parent) for parent in model.parents]
    )


def check_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per declared check with its failure count, including checks that pass."""
    raw_tables = open_raw(spark, source)

    def run_model_checks(model: Model) -> DataFrame:
        results = run_checks(_build_lazy_model(raw_tables, model.name), model.checks)
        return results.select(lit(model.name).alias("model"), "*")

    models_with_checks = [model for model in _MODELS.values() if model.checks]
    return union_by_name(
        run_in_parallel(run_model_checks, models_with_checks)
    ).withColumn("passed", col("failures") == 0)


def failing_rows(
    spark: SparkSession, source: Source, model: str, column_name: str, check_name: str
) -> DataFrame:
    """Return the rows that fail a single check from ``check_report``."""
    for check in _MODELS[model].checks:
        if (check.column, check.name) == (column_name, check_name):
            return check.failing_rows(_build_lazy_model(open_raw(spark, source), model))
    raise ValueError(f"{model} declares no {check_name} check on {column_name}.")
