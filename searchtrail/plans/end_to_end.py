"""End-to-end pipeline from a folder of CSV exports to validated marts."""

from pyspark.sql import SparkSession

from searchtrail.plans.project import Project
from searchtrail.plans.refresh import RefreshOptions, RefreshReport, refresh
from searchtrail.schemas import RAW_SCHEMAS
from searchtrail.sources.listing import list_csv_files
from searchtrail.sources.loader import load_folder
from searchtrail.sources.raw import is_declared_text
from searchtrail.storage.warehouse import Target, open_warehouse


class LoadError(RuntimeError):
    """Raised when any of the five exports is missing or fails to load."""


def build_marts_from_files(
    spark: SparkSession,
    folder: str,
    target: Target = None,
    prefix: str = "",
    options: RefreshOptions = RefreshOptions(),
) -> RefreshReport:
    """Overwrite the five raw tables from their exports, then rebuild and validate all models.

    Models are rebuilt only if all five load, so the marts never mix old and new exports.
    """
    warehouse = open_warehouse(spark, target)
    export_keys = [
        f.key
        for f in list_csv_files(spark, folder, prefix)
        if f.table_name in RAW_SCHEMAS
    ]
    results = load_folder(
        spark, folder, warehouse, prefix, keys=export_keys, stays_text=is_declared_text
    )
    statuses = dict.fromkeys(RAW_SCHEMAS, "absent") | {
        r.table_name: r.status for r in results
    }
    failed_tables = [
        f"{table} ({status})"
        for table, status in statuses.items()
        if status != "loaded"
    ]
    if failed_tables:
        raise LoadError(f"These exports did not load: {', '.join(failed_tables)}")
    report = refresh(Project(spark, warehouse.root, warehouse), options=options)
    report.raise_on_failure()
    return report
