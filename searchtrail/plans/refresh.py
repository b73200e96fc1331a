"""Rebuild models in dependency order, with data quality checks, retries and resume support."""

import logging
import time
from collections.abc import Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtrail.operators.rows import create_local_df
from searchtrail.parallel import run_in_parallel, submit
from searchtrail.plans.project import Project
from searchtrail.plans.registry import Model, select_models, with_ancestors
from searchtrail.plans.run_log import CheckOutcome, ModelOutcome, RunLog
from searchtrail.plans.time_limit import time_limit
from searchtrail.quality.checks import aggregate_check_failures
from searchtrail.sources.raw import Source
from searchtrail.storage.warehouse import Target

log = logging.getLogger(__name__)


class RefreshError(RuntimeError):
    """Raised when a model fails to build or a check fails in a gated refresh."""


@dataclass(frozen=True)
class RefreshOptions:
    gated: bool = False
    """Skip models downstream of a failed check and mark the run as failed."""
    resume: bool = False
    """Reuse models completed by the previous run and build only the rest."""
    build_parents: bool = False
    """Also build the selected models' upstream dependencies, without running their checks."""
    store_failures: bool = False
    """Write each check's failing rows to a table in the ``audit`` layer."""
    retries: int = 1
    retry_delay_seconds: float = 300
    timeout_seconds: float | None = 3600
    """Timeout for each attempt to build a model, or None for no timeout."""
    own_timeouts: Mapping[tuple[str, int], float] = field(default_factory=dict)
    """Timeout overrides, keyed by model name and 1-based attempt number."""
    threads: int = 4
    """Maximum number of independent models submitted to Spark concurrently."""


@dataclass(frozen=True)
class RefreshReport:
    """Per-model outcomes of a refresh."""

    project: Project
    outcomes: dict[str, ModelOutcome]
    gated: bool

    @property
    def problems(self) -> list[str]:
        """Error messages for failed builds and, in a gated run, failed checks."""
        outcomes = self.outcomes.values()
        build_errors = [
            f"{o.model} broke: {o.error}" for o in outcomes if o.status == "failed"
        ]
        check_errors = [
            f"{o.model}.{check.column_name} fails {check.check_name} {check.failures} times"
            for o in outcomes
            for check in o.failed_checks
        ]
        return build_errors + check_errors if self.gated else build_errors

    def raise_on_failure(self) -> None:
        if self.problems:
            raise RefreshError("; ".join(self.problems))

    def models(self) -> DataFrame:
        """Return each model's layer, materialization and row count."""
        models = self.project.models
        rows = [
            (name, models[name].layer, models[name].materialization, outcome.row_count)
            for name, outcome in self.outcomes.items()
        ]
        schema = "model string, layer string, materialization string, row_count bigint"
        return create_local_df(self.project.spark, rows, schema)

    def gates(self) -> DataFrame:
        """Return each model's status: passed, failed, or skipped due to an upstream failure."""
        rows = []
        for name, outcome in self.outcomes.items():
            if outcome.is_stored:
                num_failed = len(outcome.failed_checks)
                rows.append(
                    (
                        name,
                        "failed" if num_failed else "passed",
                        num_failed,
                        outcome.row_count,
                    )
                )
            else:
                rows.append((name, outcome.status, None, None))
        schema = "model string, status string, failed_checks bigint, row_count bigint"
        return create_local_df(self.project.spark, rows, schema)

    def checks(self) -> DataFrame:
        """Return every executed check with its failure count."""
        rows = [
            (
                name,
                check.column_name,
                check.check_name,
                check.failures,
                not check.failures,
            )
            for name, outcome in self.outcomes.items()
            for check in outcome.checks
        ]
        schema = "model string, column_name string, check_name string, failures bigint, passed boolean"
        return create_local_df(self.project.spark, rows, schema)


def refresh(
    project: Project,
    selection: Iterable[str] | None = None,
    options: RefreshOptions = RefreshOptions(),
) -> RefreshReport:
    """Build the selected models and layers (default: all) from their stored parents.

    Failed builds are retried. Once retries are exhausted, downstream models are skipped and keep
    their existing tables, while independent branches continue. Raises before building anything if
    a raw table is missing or lacks a declared column.
    """
    selected = select_models(project.models, selection)
    names = (
        with_ancestors(project.models, selected) if options.build_parents else selected
    )
    models = [model for model in project.models.values() if model.name in names]
    required_names = names.union(*(model.parents for model in models))
    views = [
        name
        for name in required_names
        if project.models[name].materialization == "view"
    ]
    run_in_parallel(project.read, views, options.threads)

    run = _RefreshRun(project, options, selected)
    with ThreadPoolExecutor(options.threads) as pool:
        # Submit parents first so that models waiting on them cannot deadlock the pool.
        futures: dict[str, Future[ModelOutcome]] = {}
        for model in models:
            parent_futures = [
                futures[name] for name in model.parents if name in futures
            ]
            futures[model.name] = submit(pool, run.settle, model, parent_futures)
        outcomes = {name: future.result() for name, future in futures.items()}

    report = RefreshReport(project, outcomes, options.gated)
    if report.problems:
        log.error("The refresh failed: %s", "; ".join(report.problems))
    return report


class _RefreshRun:
    """Executes the per-model steps of a refresh."""

    def __init__(
        self, project: Project, options: RefreshOptions, models_to_check: set[str]
    ):
        self.project = project
        self.options = options
        self.checked = models_to_check
        self.log = RunLog(project.warehouse, options.resume)

    def settle(
        self, model: Model, parent_futures: list[Future[ModelOutcome]]
    ) -> ModelOutcome:
        parents = [future.result() for future in parent_futures]
        if not all(self._is_usable(parent) for parent in parents):
            outcome = ModelOutcome(model.name, "skipped")
        elif self._is_finished(model) and all(
            parent.status == "kept" for parent in parents
        ):
            self.project.register(model.name)
            outcome = replace(self.log.earlier[model.name], status="kept", attempts=0)
        else:
            outcome = self._build_with_retries(model)
        self.log.record(outcome)
        return outcome

    def _is_usable(self, parent: ModelOutcome) -> bool:
        return parent.is_stored and not (self.options.gated and parent.failed_checks)

    def _is_finished(self, model: Model) -> bool:
        previous_outcome = self.log.earlier.get(model.name)
        return (
            previous_outcome is not None
            and previous_outcome.is_stored
            and previous_outcome.table_version == self.project.table_version(model.name)
            and (
                previous_outcome.row_count is not None or model.name not in self.checked
            )
        )

    def _build_with_retries(self, model: Model) -> ModelOutcome:
        options = self.options
        max_attempts, timeouts = options.retries + 1, 0
        for attempt in range(1, max_attempts + 1):
            timeout_seconds = options.own_timeouts.get(
                (model.name, attempt), options.timeout_seconds
            )
            try:
                with time_limit(self.project.spark, timeout_seconds):
                    return replace(self._build(model, attempt), timeouts=timeouts)
            except Exception as error:
                timeouts += isinstance(error, TimeoutError)
                error_msg = f"{type(error).__name__}: {error}"
                log.warning(
                    "Attempt %d at %s failed: %s", attempt, model.name, error_msg
                )
            if attempt < max_attempts:
                time.sleep(options.retry_delay_seconds)
        return ModelOutcome(
            model.name, "failed", max_attempts, error=error_msg, timeouts=timeouts
        )

    def _build(self, model: Model, attempt: int) -> ModelOutcome:
        df = self.project.build(model.name)
        version = self.project.table_version(model.name)
        outcome = ModelOutcome(model.name, "built", attempt, table_version=version)
        if model.name in self.checked:
            row_count, checks = self._count_and_check(model, df)
            outcome = replace(outcome, row_count=row_count, checks=checks)
            log.info("Built %s with %d rows", model.name, outcome.row_count)
        for check in outcome.failed_checks:
            log.warning(
                "%s.%s fails %s %d times",
                model.name,
                check.column_name,
                check.check_name,
                check.failures,
            )
        return outcome

    def _count_and_check(
        self, model: Model, df: DataFrame
    ) -> tuple[int, list[CheckOutcome]]:
        if self.options.store_failures:
            for check in model.checks:
                audit_table = f"{model.name}_{check.column}_{check.name}"
                self.project.warehouse.replace(
                    "audit", audit_table, check.failing_rows(df)
                )
        row_count, *failure_counts = aggregate_check_failures(
            df, model.checks
        ).collect()[0]
        return row_count, [
            CheckOutcome(check.column, check.name, count)
            for check, count in zip(model.checks, failure_counts, strict=True)
        ]


def read_or_build_models(
    project: Project, selection: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Read the selected models (default: all), building any missing tables first."""
    names = sorted(select_models(project.models, selection))
    tables = [name for name in names if project.models[name].materialization == "table"]
    if missing := [name for name in tables if project.table_version(name) is None]:
        refresh(project, missing, RefreshOptions(build_parents=True)).raise_on_failure()
    return {name: project.read(name) for name in names}


def refresh_models(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    selection: Iterable[str] | None = None,
) -> DataFrame:
    """Rebuild the models and return their row counts. Failed checks only log warnings."""
    report = refresh(Project(spark, source, target), selection)
    report.raise_on_failure()
    return report.models()


def refresh_models_gated(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Rebuild the models, skipping any downstream of a failed check, and return their statuses."""
    return refresh(
        Project(spark, source, target), options=RefreshOptions(gated=True)
    ).gates()
