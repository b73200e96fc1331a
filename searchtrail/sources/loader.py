"""Load a folder of CSV files into one raw table per file."""

import logging
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from searchtrail.functions.columns import quoted
from searchtrail.operators.rows import create_local_df
from searchtrail.parallel import run_in_parallel
from searchtrail.sources.inference import CsvScan, FileProfile, TextRule, no_text_rule
from searchtrail.sources.listing import CsvFile, list_csv_files
from searchtrail.sources.records import MISSING_TOKENS
from searchtrail.storage.scratch import scratch_scope
from searchtrail.storage.warehouse import Target, Warehouse, open_warehouse

log = logging.getLogger(__name__)


class LoadResult(NamedTuple):
    """The outcome of loading one file. Counts are read back from its table, or null if not loaded."""

    object_key: str
    table_name: str
    status: str
    """``loaded``; ``clash`` if another file has the same table name; ``empty``; ``malformed``; or
    ``failed`` if reading or writing raised an error."""
    row_count: int | None = None
    column_count: int | None = None
    null_cells: int | None = None


def build_load_report(spark: SparkSession, results: Sequence[LoadResult]) -> DataFrame:
    """Return the load results as a DataFrame."""
    return create_local_df(
        spark,
        results,
        "object_key string, table_name string, status string, "
        "row_count bigint, column_count bigint, null_cells bigint",
    )


def scan_folder(spark: SparkSession, folder: str, prefix: str = "") -> CsvScan:
    """Profile the CSV files in a folder without loading them."""
    return CsvScan(spark, list_csv_files(spark, folder, prefix))


def load_folder(
    spark: SparkSession,
    folder: str,
    target: Target,
    prefix: str = "",
    *,
    keys: Collection[str] | None = None,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    stays_text: TextRule = no_text_rule,
    threads: int = 8,
    on_loaded: Callable[[LoadResult], None] = lambda result: None,
) -> list[LoadResult]:
    """Overwrite one raw table per CSV file under ``folder``, using an inferred schema.

    ``prefix`` and ``keys`` filter the files. A file that fails to load leaves its table unchanged
    and doesn't affect other files. Tables are replaced atomically, so an interrupted load is safe
    to rerun. ``stays_text`` exempts columns from inference, which would read the ID ``007`` as 7.
    """
    warehouse = open_warehouse(spark, target)
    files = [
        f
        for f in list_csv_files(spark, folder, prefix)
        if keys is None or f.key in keys
    ]
    files_per_table = Counter(file.table_name for file in files)
    loadable_files = [file for file in files if files_per_table[file.table_name] == 1]

    def load_file(file: CsvFile) -> LoadResult:
        if file in scans_by_file:
            result = _replace_table(warehouse, *scans_by_file[file], stays_text)
        else:
            status = "clash" if files_per_table[file.table_name] > 1 else "failed"
            result = LoadResult(file.key, file.table_name, status)
        if result.status == "loaded":
            log.info(
                "Loaded %d rows from %s into %s",
                result.row_count,
                file.key,
                file.table_name,
            )
            on_loaded(result)
        else:
            log.warning("%s was not loaded: %s", file.key, result.status)
        return result

    with scratch_scope():
        scans = _scan_readable_files(spark, loadable_files, missing_tokens)
        scans_by_file = {
            profile.file: (scan, profile) for scan in scans for profile in scan.files
        }
        largest_first = sorted(files, key=lambda file: -file.size)
        return sorted(run_in_parallel(load_file, largest_first, threads))


def _scan_readable_files(
    spark: SparkSession, files: list[CsvFile], missing_tokens: Sequence[str]
) -> list[CsvScan]:
    """Scan all files in one batch. On failure, bisect the list to isolate and skip unreadable files."""
    try:
        return [CsvScan(spark, files, missing_tokens)] if files else []
    except Exception:
        if len(files) == 1:
            log.exception("%s could not be read", files[0].key)
            return []
    mid = len(files) // 2
    return _scan_readable_files(
        spark, files[:mid], missing_tokens
    ) + _scan_readable_files(spark, files[mid:], missing_tokens)


def _replace_table(
    warehouse: Warehouse, scan: CsvScan, profile: FileProfile, stays_text: TextRule
) -> LoadResult:
    file = profile.file
    if profile.problem:
        return LoadResult(file.key, file.table_name, profile.problem)
    try:
        typed_df = scan.typed_rows(profile, stays_text)
        stored_df = warehouse.replace("raw", file.table_name, typed_df, file.key)
    except Exception:
        log.exception("Table %s could not be written", file.table_name)
        return LoadResult(file.key, file.table_name, "failed")

    count_exprs = [f"count({quoted(name)})" for name in stored_df.columns]
    row_count, *non_null_counts = stored_df.selectExpr(
        "count(*)", *count_exprs
    ).collect()[0]
    for column, non_null_count in zip(profile.columns, non_null_counts, strict=True):
        if parse_failures := row_count - column.missing - non_null_count:
            log.warning(
                "%s: %d values of %s are no readable time",
                file.key,
                parse_failures,
                column.name,
            )
    null_cells = row_count * len(non_null_counts) - sum(non_null_counts)
    return LoadResult(
        file.key, file.table_name, "loaded", row_count, len(non_null_counts), null_cells
    )
