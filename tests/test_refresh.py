"""Tests for model refresh: selection, quality gates, retries, resuming and end-to-end builds."""

import time
from dataclasses import replace

import pytest

from searchtrail.definitions import load_sql_definition
from searchtrail.plans.check_report import failing_rows
from searchtrail.plans.end_to_end import LoadError, build_marts_from_files
from searchtrail.plans.project import Project
from searchtrail.plans.refresh import (
    RefreshError,
    RefreshOptions,
    refresh,
    refresh_models_gated,
)
from searchtrail.plans.registry import MODELS
from searchtrail.schemas import RAW_SCHEMAS
from searchtrail.sources.raw import MissingColumnsError, RawTables
from tests.csv_model import to_csv
from tests.helpers import (
    assert_matches_sql,
    at,
    create_df,
    to_sorted_tuples,
    write_dataset,
    write_files,
)

CONTEXT = {"datetime": at(), "user_id": "u", "visitor_id": "d", "visit_id": "v"}
VALID_TABLES = {
    "searches": [{"id": "s", **CONTEXT}],
    "clicks": [{"click_id": "c", "search_id": "s", **CONTEXT}],
    "keywords": [{"search_id": "s", "keyword": "k", "datetime": at()}],
    "groups": [{"search_id": "s", "group_name": "g", "datetime": at()}],
    "custom_events": [{"custom_event_id": "e", **CONTEXT}],
}
PROFILE_DEPENDENTS = {
    "mart_search_activity",
    "mart_user_engagement",
    "mart_daily_traffic",
}
NO_RETRY_DELAY = RefreshOptions(retry_delay_seconds=0)


@pytest.fixture(scope="module")
def clean_data(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("clean"), **VALID_TABLES)


def override_model_build(name: str, build_fn):
    return {**MODELS, name: replace(MODELS[name], build=build_fn)}


def models_with_status(report, status: str) -> set[str]:
    return {
        name for name, outcome in report.outcomes.items() if outcome.status == status
    }


def test_full_refresh_populates_catalog_and_runs_all_checks(spark, odd_data, warehouse):
    report = refresh(Project(spark, odd_data, warehouse))
    assert not report.problems
    for name, model in MODELS.items():
        model_df = spark.table(f"test_{model.layer}.{name}")
        assert_matches_sql(model_df, odd_data, load_sql_definition(name))
    assert_matches_sql(report.checks(), odd_data, load_sql_definition("check_report"))
    assert spark.catalog.getTable("test_staging.stg_clicks").tableType == "VIEW"


def test_selected_models_are_built_from_stored_upstream_tables(
    spark, clean_data, warehouse
):
    def run_refresh(*selection):
        return refresh(Project(spark, clean_data, warehouse), selection, NO_RETRY_DELAY)

    assert "No finished table" in run_refresh("mart_all_events").problems[0]
    assert len(models_with_status(run_refresh("intermediate"), "built")) == 3
    assert models_with_status(run_refresh("mart_all_events"), "built") == {
        "mart_all_events"
    }
    with pytest.raises(ValueError, match="neither a model nor a layer"):
        run_refresh("mart_of_nothing")


def test_missing_column_is_reported_before_any_model_is_built(spark, warehouse):
    raw = RawTables.of(
        keywords=create_df(spark, [], "search_id string, datetime timestamp_ntz")
    )
    with pytest.raises(
        MissingColumnsError, match="'keywords' lacks the columns: keyword"
    ):
        refresh(Project(spark, raw, warehouse))
    assert not warehouse.files.exists("intermediate")


def test_failed_quality_gate_skips_downstream_models(
    spark, clean_data, tmp_path, warehouse
):
    options = RefreshOptions(gated=True)
    assert not refresh(Project(spark, clean_data, warehouse), options=options).problems

    duplicate_data = write_dataset(
        tmp_path / "doubled", **VALID_TABLES | {"clicks": VALID_TABLES["clicks"] * 2}
    )
    options = replace(options, store_failures=True)
    report = refresh(Project(spark, duplicate_data, warehouse), options=options)
    gate_results = {row.model: tuple(row)[1:] for row in report.gates().collect()}
    assert gate_results["stg_clicks"] == ("failed", 1, 2)
    assert gate_results["mart_keywords_summary"] == ("passed", 0, 1)
    assert gate_results["mart_all_events"] == ("skipped", None, None)
    timeline_models = {"int_all_events_union", "mart_all_events"}
    assert models_with_status(report, "skipped") == PROFILE_DEPENDENTS | timeline_models
    assert report.project.read("mart_search_activity").count() == 1
    assert to_sorted_tuples(spark.table("test_audit.stg_clicks_click_id_unique")) == [
        ("c", 2)
    ]
    assert to_sorted_tuples(
        failing_rows(spark, duplicate_data, "stg_clicks", "click_id", "unique")
    ) == [("c", 2)]
    with pytest.raises(RefreshError, match="click_id fails unique"):
        report.raise_on_failure()


def test_resume_builds_only_missing_models(spark, clean_data, warehouse):
    def fail_on_write(searches):
        return searches.selectExpr("string(raise_error('made-up fault')) AS user_id")

    faulty_models = override_model_build("int_user_profiles", fail_on_write)
    first_report = refresh(
        Project(spark, clean_data, warehouse, faulty_models), options=NO_RETRY_DELAY
    )
    assert models_with_status(first_report, "failed") == {"int_user_profiles"}
    assert models_with_status(first_report, "skipped") == PROFILE_DEPENDENTS
    assert first_report.outcomes["int_user_profiles"].attempts == 2

    def resume_refresh():
        return refresh(
            Project(spark, clean_data, warehouse), options=RefreshOptions(resume=True)
        )

    resumed_report = resume_refresh()
    assert models_with_status(resumed_report, "built") == PROFILE_DEPENDENTS | {
        "int_user_profiles"
    }
    assert {outcome.table_version for outcome in resumed_report.outcomes.values()} == {
        None,
        1,
    }
    assert models_with_status(resume_refresh(), "kept") == set(MODELS)


def test_resume_rebuilds_stale_table_from_before_failed_run(
    spark, clean_data, warehouse
):
    name = "mart_keywords_summary"
    refresh(Project(spark, clean_data, warehouse), [name])
    faulty_models = override_model_build(name, lambda df: 1 / 0)
    refresh(
        Project(spark, clean_data, warehouse, faulty_models), [name], NO_RETRY_DELAY
    )
    report = refresh(
        Project(spark, clean_data, warehouse), [name], RefreshOptions(resume=True)
    )
    assert report.outcomes[name].status == "built"


def test_timed_out_attempt_is_cancelled_and_retried(spark, clean_data, warehouse):
    name = "mart_keywords_summary"
    slow_df = spark.range(10**15).selectExpr("max(xxhash64(id)) AS keyword")
    build_fns = iter([lambda df: slow_df, MODELS[name].build])
    models = override_model_build(name, lambda df: next(build_fns)(df))
    start_time = time.monotonic()
    options = RefreshOptions(timeout_seconds=8, retry_delay_seconds=1)
    outcome = refresh(
        Project(spark, clean_data, warehouse, models), [name], options
    ).outcomes[name]
    assert (outcome.status, outcome.attempts, outcome.timeouts) == ("built", 2, 1)
    assert 9 < time.monotonic() - start_time < 60


def test_gated_refresh_reports_status_per_model(spark, tmp_path):
    anonymous_data = write_dataset(
        tmp_path, **VALID_TABLES | {"searches": [{"id": "s", "datetime": at()}]}
    )
    statuses = {
        row.model: row.status
        for row in refresh_models_gated(spark, anonymous_data).collect()
    }
    expected = dict.fromkeys(MODELS, "passed") | dict.fromkeys(
        PROFILE_DEPENDENTS, "skipped"
    )
    assert statuses == expected | {"mart_search_activity": "failed"}


def test_marts_are_built_only_if_all_exports_load(spark, tmp_path, warehouse):
    files = {
        f"{name}.csv": to_csv(RAW_SCHEMAS[name].names, rows)
        for name, rows in VALID_TABLES.items()
    }
    folder = write_files(tmp_path / "in", files | {"groups.csv": ""})
    with pytest.raises(LoadError, match=r"groups \(empty\)"):
        build_marts_from_files(spark, folder, warehouse)
    assert not warehouse.files.exists("marts")

    report = build_marts_from_files(
        spark, write_files(tmp_path / "in", files), warehouse
    )
    assert to_sorted_tuples(report.project.read("mart_daily_traffic")) == [
        (at().date(), 1, 1, 1, 1)
    ]
    assert [row.passed for row in report.checks().collect()] == [True] * 17
