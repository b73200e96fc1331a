"""Tests for dormant user erasure: which rows are deleted and how deletions are counted."""

import pytest

from searchtrail.plans.erasure import erase_dormant_users
from searchtrail.schemas import RAW_SCHEMAS
from searchtrail.sources.raw import open_raw
from tests.helpers import (
    FORCE_SKEW_SETTINGS,
    assert_same_rows,
    at,
    plan_text,
    session_settings,
    write_dataset,
)

SEARCHES = [
    {"id": "kept", "user_id": "active", "datetime": at(days=40)},
    {"id": "shared", "user_id": "active", "datetime": None},
    {"id": "shared", "user_id": None, "datetime": at()},
    {"id": "unowned", "user_id": "", "datetime": at()},
    *[{"id": "shared", "user_id": "dormant", "datetime": at()}] * 3,
    {"id": None, "user_id": "dormant", "datetime": None},
]
REFERENCING_ROWS = [
    {"search_id": search_id, "last_search_id": search_id, "user_id": user_id}
    for search_id in ("kept", "shared", "shared", None)
    for user_id in ("active", "dormant", "", None)
]


def store_raw_tables(spark, warehouse, dataset: str) -> None:
    raw = open_raw(spark, dataset)
    for table in RAW_SCHEMAS:
        warehouse.replace("raw", table, raw[table])


@pytest.mark.parametrize("settings", [{}, FORCE_SKEW_SETTINGS], ids=["small", "huge"])
def test_erases_and_counts_rows_with_null_or_duplicate_keys(
    spark, tmp_path, warehouse, settings
):
    child_tables = dict.fromkeys(
        ["clicks", "keywords", "custom_events"], REFERENCING_ROWS
    )
    store_raw_tables(
        spark,
        warehouse,
        write_dataset(tmp_path / "raw", searches=SEARCHES, **child_tables),
    )
    with session_settings(spark, settings):
        counts = erase_dormant_users(warehouse)
    assert counts == {
        "searches": 4,
        "clicks": 8,
        "keywords": 8,
        "groups": 0,
        "custom_events": 8,
    }

    remaining = open_raw(spark, warehouse.root)
    assert [remaining[table].count() for table in RAW_SCHEMAS] == [4, 8, 8, 0, 8]
    assert all(
        remaining.as_stored(table).columns == RAW_SCHEMAS[table].names
        for table in RAW_SCHEMAS
    )
    unaffected_rows = [
        (search_id, user_id)
        for search_id in ("kept", None)
        for user_id in ("active", "", None)
    ]
    expected = unaffected_rows + [("shared", "active")] * 2
    assert_same_rows(remaining.clicks.select("search_id", "user_id"), expected)


def test_counting_does_not_scan_rewritten_tables(
    spark, empty_data, warehouse, monkeypatch
):
    store_raw_tables(spark, warehouse, empty_data)
    dataframe_cls = type(spark.range(0))
    scanned_files = []
    original_count = dataframe_cls.count

    def spy_count(df):
        scanned_files.extend(df.inputFiles())
        return original_count(df)

    monkeypatch.setattr(dataframe_cls, "count", spy_count)
    assert erase_dormant_users(warehouse) == dict.fromkeys(RAW_SCHEMAS, 0)
    rewritten = open_raw(spark, warehouse.root)
    assert all(
        set(scanned_files).isdisjoint(rewritten[table].inputFiles())
        for table in RAW_SCHEMAS
    )


def test_erased_keys_are_not_deduplicated_for_each_table(
    spark, tmp_path, warehouse, monkeypatch
):
    store_raw_tables(
        spark, warehouse, write_dataset(tmp_path / "raw", searches=SEARCHES)
    )
    plans, original_replace = [], warehouse.replace

    def spy_replace(layer, table, df):
        plans.append(plan_text(df))
        return original_replace(layer, table, df)

    monkeypatch.setattr(warehouse, "replace", spy_replace)
    erase_dormant_users(warehouse)
    assert len(plans) == 5 and not any("Aggregate" in plan for plan in plans)


def test_counting_does_not_rescan_original_tables(
    spark, tmp_path, warehouse, monkeypatch
):
    store_raw_tables(
        spark,
        warehouse,
        write_dataset(tmp_path / "raw", searches=SEARCHES, keywords=REFERENCING_ROWS),
    )
    monkeypatch.setattr(
        type(spark.range(0)), "count", lambda df: pytest.fail("A counting scan")
    )
    expected_counts = {"searches": 4, "keywords": 8}
    assert (
        erase_dormant_users(warehouse)
        == dict.fromkeys(RAW_SCHEMAS, 0) | expected_counts
    )


def test_reports_count_when_all_rows_are_erased(spark, tmp_path, warehouse, as_if_huge):
    keywords = [{"search_id": "shared"}] * 50
    store_raw_tables(
        spark,
        warehouse,
        write_dataset(tmp_path / "raw", searches=SEARCHES, keywords=keywords),
    )
    assert erase_dormant_users(warehouse)["keywords"] == 50
    assert open_raw(spark, warehouse.root).keywords.isEmpty()
