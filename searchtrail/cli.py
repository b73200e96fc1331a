"""Load site-search exports, build the models, run reports and keep tables current."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from searchtrail.incremental.upsert import merge_export
from searchtrail.jobs import INCREMENTAL_MARTS, REPORTS, STREAMS
from searchtrail.plans.end_to_end import LoadError, build_marts_from_files
from searchtrail.plans.erasure import erase_dormant_users
from searchtrail.plans.project import Project
from searchtrail.plans.refresh import (
    RefreshError,
    RefreshOptions,
    RefreshReport,
    refresh,
)
from searchtrail.plans.registry import MODELS
from searchtrail.quality.drift import export_drift
from searchtrail.schemas import EVENT_IDS, RAW_SCHEMAS
from searchtrail.session import build_session
from searchtrail.sources.declared import HeaderError, load_export
from searchtrail.sources.loader import load_folder, build_load_report, scan_folder
from searchtrail.sources.raw import MissingColumnsError, is_declared_text, open_raw
from searchtrail.sources.records import MISSING_TOKENS
from searchtrail.storage.table import Table
from searchtrail.storage.warehouse import Warehouse
from searchtrail.streaming.landing import stream_staged_exports
from searchtrail.streaming.runner import DEFAULT_FILES_PER_BATCH, read_raw_streams

log = logging.getLogger(__name__)

_SOURCE_HELP = "a folder of Parquet datasets, or a warehouse with loaded raw tables"


class UsageError(ValueError):
    """Raised when the arguments are invalid for the selected job."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code: 0 on success, 1 for data or usage errors."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("searchtrail").setLevel(logging.INFO)
    try:
        options.run(
            build_session(f"searchtrail {options.command}", options.master), options
        )
    except (
        FileNotFoundError,
        HeaderError,
        LoadError,
        MissingColumnsError,
        RefreshError,
        UsageError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="searchtrail", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, warehouse: bool | None = True
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        sub.add_argument(
            "--master", help="where Spark runs; spark-submit sets this itself"
        )
        sub.add_argument(
            "--show", type=int, default=50, metavar="ROWS", help="rows to print"
        )
        if warehouse is not None:
            sub.add_argument(
                "-w", "--warehouse", required=warehouse, help="the tables' folder"
            )
            sub.add_argument(
                "--catalog-prefix", default="", help="put before each layer's name"
            )
        return sub

    def add_folder_arguments(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
        sub.add_argument("folder", help="the folder or bucket with the CSV files")
        sub.add_argument("--prefix", default="", help="only files whose key starts so")
        return sub

    add_folder_arguments(add_command("inspect", _inspect, warehouse=None))
    add_folder_arguments(add_command("drift", _drift))
    sub = add_folder_arguments(add_command("load", _load))
    sub.add_argument(
        "--missing", nargs="*", default=MISSING_TOKENS, help="fields that mean null"
    )
    _add_refresh_arguments(add_folder_arguments(add_command("build", _build)))

    sub = _add_refresh_arguments(add_command("refresh", _refresh))
    sub.add_argument(
        "--source", help=f"{_SOURCE_HELP}; by default the warehouse itself"
    )
    sub.add_argument(
        "--select", nargs="+", metavar="NAME", help="models or layers; by default all"
    )
    sub.add_argument(
        "--with-parents", action="store_true", help="also build what they depend on"
    )
    sub.add_argument(
        "--resume", action="store_true", help="keep what the last run finished"
    )

    for name, handler, tables in (
        ("import", _import, RAW_SCHEMAS),
        ("merge", _merge, EVENT_IDS),
    ):
        sub = add_command(name, handler)
        sub.add_argument("table", choices=list(tables))
        sub.add_argument("file", help="the CSV export")

    sub = add_command("report", _report, warehouse=False)
    sub.add_argument(
        "name", choices=list(REPORTS), metavar="name", help=", ".join(REPORTS)
    )
    sub.add_argument("source", help=_SOURCE_HELP)
    sub.add_argument("--output", help="store the result as a table in this folder")
    sub.add_argument(
        "--set",
        nargs="+",
        default=[],
        metavar="NAME=VALUE",
        help="the report's parameters; times in ISO form, durations in seconds",
    )

    sub = add_command("deliver", _deliver)
    sub.add_argument("source", help=f"the delivery: {_SOURCE_HELP}")
    sub.add_argument("number", type=int, help="rises from one delivery to the next")
    marts = list(INCREMENTAL_MARTS)
    sub.add_argument("--marts", nargs="+", choices=marts, default=marts)

    sub = add_command("stream", _stream)
    sub.add_argument(
        "name", choices=[*STREAMS, *(f"stg_{table}" for table in RAW_SCHEMAS)]
    )
    sub.add_argument(
        "folder", help="CSV files for a stg_ table, else a Parquet folder per table"
    )
    sub.add_argument(
        "--every", help="such as '1 minute'; without it, stop when caught up"
    )
    sub.add_argument("--files-per-batch", type=int, default=DEFAULT_FILES_PER_BATCH)
    sub.add_argument(
        "--tidy", action="store_true", help="free the data that this run replaces"
    )

    sub = add_command("sql", _sql)
    sub.add_argument(
        "query", help="Spark SQL over tables such as marts.mart_daily_traffic"
    )
    sub.add_argument("--output", help="store the result as a table in this folder")

    sub = add_command("erase", _erase)
    sub.add_argument(
        "--days", type=int, required=True, help="how long a user may be inactive"
    )
    sub.add_argument(
        "--as-of", type=datetime.fromisoformat, help="by default the latest search"
    )

    add_command("unused", _unused)
    return parser


def _add_refresh_arguments(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
    sub.add_argument(
        "--gated", action="store_true", help="let no data past a failing check"
    )
    sub.add_argument(
        "--store-failures", action="store_true", help="keep the failing rows"
    )
    sub.add_argument("--retries", type=int, default=1)
    sub.add_argument("--retry-delay", type=float, metavar="SECONDS")
    sub.add_argument(
        "--timeout", type=float, metavar="SECONDS", help="per attempt at a model"
    )
    sub.add_argument("--threads", type=int, default=4, help="models built at once")
    sub.set_defaults(
        resume=False,
        with_parents=False,
        retry_delay=RefreshOptions.retry_delay_seconds,
        timeout=RefreshOptions.timeout_seconds,
    )
    return sub


def _build_refresh_options(options: argparse.Namespace) -> RefreshOptions:
    return RefreshOptions(
        gated=options.gated,
        resume=options.resume,
        build_parents=options.with_parents,
        store_failures=options.store_failures,
        retries=options.retries,
        retry_delay_seconds=options.retry_delay,
        timeout_seconds=options.timeout,
        threads=options.threads,
    )


def _create_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    cleanup_enabled = getattr(options, "tidy", False)
    return Warehouse(spark, options.warehouse, options.catalog_prefix, cleanup_enabled)


def _show(df: DataFrame, options: argparse.Namespace) -> None:
    if getattr(options, "output", None):
        table = Table(df.sparkSession, options.output)
        table.replace(df)
        log.info("The result is in %s", table.locations()[0])
        df = table.read()
    df.show(options.show, truncate=80)


def _show_refresh(report: RefreshReport, options: argparse.Namespace) -> None:
    _show(report.gates() if options.gated else report.models(), options)
    _show(report.checks(), options)
    report.raise_on_failure()


def _inspect(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the column types that loading would infer, and the times that it would lose."""
    scan = scan_folder(spark, options.folder, options.prefix)
    _show(scan.column_types(), options)
    _show(scan.datetime_columns().filter("matched > 0"), options)
    _show(scan.datetime_losses(), options)


def _drift(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compare the exports with the stored raw tables, the most changed columns first."""
    drift = export_drift(spark, options.warehouse, options.folder, options.prefix)
    _show(drift.orderBy(drift.change == "same", drift.distance.desc()), options)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace one raw table per CSV file, with inferred types. Declared text stays text."""
    results = load_folder(
        spark,
        options.folder,
        _create_warehouse(spark, options),
        options.prefix,
        missing_tokens=options.missing,
        stays_text=is_declared_text,
    )
    _show(build_load_report(spark, results), options)
    if unloaded_keys := [
        result.object_key for result in results if result.status != "loaded"
    ]:
        raise LoadError(f"These files did not load: {', '.join(unloaded_keys)}")


def _build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the five exports, then rebuild and check all models."""
    report = build_marts_from_files(
        spark,
        options.folder,
        _create_warehouse(spark, options),
        options.prefix,
        _build_refresh_options(options),
    )
    _show_refresh(report, options)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild and check all models, some layers or some models."""
    project = Project(
        spark, options.source or options.warehouse, _create_warehouse(spark, options)
    )
    _show_refresh(
        refresh(project, options.select, _build_refresh_options(options)), options
    )


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace a raw table from one export with its declared schema, quarantining bad records."""
    records = load_export(
        spark, options.file, options.table, _create_warehouse(spark, options)
    )
    _show(records.groupBy("verdict").count(), options)


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge one export into its raw table by id."""
    merge_result = merge_export(
        spark, options.file, _create_warehouse(spark, options), options.table
    )
    _show(merge_result.groupBy("action").count(), options)


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run an insight, audit, report or learned model."""
    job = REPORTS[options.name]
    signature = inspect.signature(job)
    try:
        raw_kwargs = dict(setting.split("=", 1) for setting in options.set)
        signature.bind(spark, options.source, **raw_kwargs)
        job_kwargs = {
            name: _parsed(raw_value, signature.parameters[name].annotation)
            for name, raw_value in raw_kwargs.items()
        }
    except (TypeError, ValueError) as error:
        accepted_params = ", ".join(list(signature.parameters)[2:]) or "no parameters"
        raise UsageError(f"{options.name} takes {accepted_params}: {error}") from error
    if options.warehouse and "target" in signature.parameters:
        job_kwargs["target"] = _create_warehouse(spark, options)
    _show(job(spark, options.source, **job_kwargs), options)


def _parsed(raw_value: str, annotation):
    value_type = next(iter(typing.get_args(annotation)), annotation)
    if typing.get_origin(annotation) is tuple:
        return tuple(map(value_type, raw_value.split(",")))
    if value_type is timedelta:
        return timedelta(seconds=float(raw_value))
    return (
        datetime.fromisoformat(raw_value)
        if value_type is datetime
        else value_type(raw_value)
    )


def _deliver(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply one delivery of raw rows to the incremental marts."""
    delivery = open_raw(spark, options.source)
    warehouse = _create_warehouse(spark, options)
    for name in options.marts:
        table = INCREMENTAL_MARTS[name](warehouse, delivery, options.number)
        log.info("%s includes delivery %d", table.path, options.number)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a table current from the files that land in a folder."""
    warehouse = _create_warehouse(spark, options)
    if options.name in STREAMS:
        streams = read_raw_streams(spark, options.folder, options.files_per_batch)
        streaming_job = STREAMS[options.name](streams, warehouse, options.every)
    else:
        build_staging = MODELS[options.name].build
        streaming_job = stream_staged_exports(
            options.folder,
            warehouse,
            options.every,
            build_staging,
            options.files_per_batch,
        )
    _show(streaming_job.finish(), options)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Query the warehouse's tables and staging views."""
    project = Project(spark, options.warehouse, _create_warehouse(spark, options))
    project.warehouse.register_all()
    for table in RAW_SCHEMAS:
        if project.warehouse.table("raw", table).exists():
            project.register(f"stg_{table}")
    _show(spark.sql(options.query), options)


def _erase(spark: SparkSession, options: argparse.Namespace) -> None:
    """Erase dormant users from the raw tables and rebuild all models without them."""
    erase_dormant_users(_create_warehouse(spark, options), options.as_of, options.days)


def _unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the superseded and half-written folders of all tables. Nothing is removed."""
    for table in _create_warehouse(spark, options).tables().values():
        for folder in table.unused_folders():
            print(folder)
