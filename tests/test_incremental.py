"""Test that each incremental mart matches a full rebuild after every batch."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from searchtrail.definitions import load_sql_definition
from searchtrail.incremental import marts
from searchtrail.jobs import INCREMENTAL_MARTS
from searchtrail.parallel import run_in_parallel
from searchtrail.sources.raw import open_raw
from searchtrail.storage.table import Table
from tests.helpers import (
    FORCE_SKEW_SETTINGS,
    assert_matches_sql,
    assert_same_rows,
    at,
    make_daily_usage,
    plan_text,
    create_raw_tables,
    session_settings,
    to_sorted_tuples,
    write_dataset,
)
from tests.odd_data import generate_edge_case_tables


def stop(*arguments):
    raise InterruptedError


@pytest.mark.parametrize(
    ("update", "statement", "left_out"),
    [
        (
            marts.update_daily_traffic,
            load_sql_definition("mart_daily_traffic"),
            ["changed_in"],
        ),
        (
            marts.update_visit_timeline,
            load_sql_definition("mart_all_events"),
            ["visit_changed_in"],
        ),
        (
            marts.update_search_activity,
            f"SELECT * EXCLUDE (username) FROM ({load_sql_definition('mart_search_activity')})",
            ["added_in", "username"],
        ),
    ],
    ids=["traffic", "timeline", "activity"],
)
def test_updates_are_idempotent_and_recover_from_interruption(
    spark, tmp_path, warehouse, monkeypatch, update, statement, left_out
):
    tables = generate_edge_case_tables(seed=2, size=120)
    for batch_id in range(3):
        batch = create_raw_tables(
            spark, **{name: rows[batch_id::3] for name, rows in tables.items()}
        )
        if batch_id == 1:
            with monkeypatch.context() as patch, pytest.raises(InterruptedError):
                patch.setattr(Table, "upsert", stop)
                update(warehouse, batch, batch_id)
        update(warehouse, batch, batch_id)
        mart = update(warehouse, batch, batch_id)
        cumulative_tables = {
            name: [row for index, row in enumerate(rows) if index % 3 <= batch_id]
            for name, rows in tables.items()
        }
        dataset = write_dataset(tmp_path / f"after-{batch_id}", **cumulative_tables)
        assert_matches_sql(mart.read().drop(*left_out), dataset, statement)
    assert mart.version().number == 3


def test_only_dates_whose_counts_change_are_written(spark, warehouse):
    searches = [{"id": f"s{day}", "datetime": at(days=day)} for day in range(3)]
    late_click = {"click_id": "c", "search_id": "s0", "datetime": at(days=9)}
    marts.update_daily_traffic(
        warehouse, create_raw_tables(spark, searches=searches), 1
    )
    second_batch = create_raw_tables(spark, searches=searches[1:2], clicks=[late_click])
    mart = marts.update_daily_traffic(warehouse, second_batch, 2)
    assert to_sorted_tuples(mart.last_written()) == [(at().date(), 0, 1, 1, 0, 2)]
    assert sorted(row.changed_in for row in mart.read().collect()) == [1, 1, 2]


def test_late_arriving_event_renumbers_only_its_visit(spark, warehouse):
    def make_search(visit_id: str, second: int) -> dict:
        return {
            "id": f"{visit_id}{second}",
            "visit_id": visit_id,
            "datetime": at(seconds=second),
        }

    initial_searches = [make_search("a", 0), make_search("a", 10), make_search("b", 0)]
    marts.update_visit_timeline(
        warehouse, create_raw_tables(spark, searches=initial_searches), 1
    )
    mart = marts.update_visit_timeline(
        warehouse, create_raw_tables(spark, searches=[make_search("a", 4)]), 2
    )
    assert to_sorted_tuples(
        mart.last_written().select("sequence_number", "event_id", "time_diff_ms")
    ) == [
        (1, "a0", 0),
        (2, "a4", 4000),
        (3, "a10", 6000),
    ]


def test_late_arriving_username_backfills_earlier_rows(spark, warehouse):
    for batch_id, username in enumerate([None, "Zoe", "Abe"]):
        search = {
            "id": f"s{batch_id}",
            "datetime": at(),
            "user_id": "u",
            "username": username,
        }
        mart = marts.update_search_activity(
            warehouse, create_raw_tables(spark, searches=[search]), batch_id
        )
    assert len(mart.read().columns) == 20
    assert to_sorted_tuples(mart.read().select("username", "added_in")) == [
        ("Zoe", n) for n in range(3)
    ]
    assert mart.last_written().count() == 1


def test_update_reads_only_affected_week_partitions(spark, warehouse, partitions_read):
    latest_usage = make_daily_usage([100])
    latest_usage["clicks"].append(
        {**latest_usage["clicks"][0], "search_id": "s3", "visit_id": "v3"}
    )
    for batch_id, tables in enumerate([make_daily_usage(range(100)), latest_usage]):
        partitions_read.clear()
        batch = create_raw_tables(spark, **tables)
        run_in_parallel(
            lambda update: update(warehouse, batch, batch_id),
            INCREMENTAL_MARTS.values(),
        )
    assert max(map(len, partitions_read.values())) == 2


def test_batch_is_not_rescanned_for_each_step(spark, tmp_path, warehouse, monkeypatch):
    marts.update_search_activity(
        warehouse, create_raw_tables(spark, **make_daily_usage([0])), 1
    )
    batch = open_raw(
        spark, write_dataset(tmp_path / "delivery", **make_daily_usage([1]))
    )
    input_files = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *arguments, **options):
        input_files.extend(writer._df.inputFiles())
        original_parquet(writer, *arguments, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    marts.update_search_activity(warehouse, batch, 2)
    scans = Counter(
        file.stem for file in map(Path, input_files) if file.parent.name == "delivery"
    )
    assert scans == {
        "searches": 2,
        "search_keywords": 1,
        "search_groups": 1,
        "search_clicks": 1,
    }


@pytest.mark.parametrize(("broadcast_limit", "filters"), [("10m", 4), ("-1", 1)])
def test_detail_tables_are_prefiltered_only_with_broadcast_semi_join(
    spark, warehouse, monkeypatch, broadcast_limit, filters
):
    usage = make_daily_usage([0]) | {"groups": [{"search_id": "s0", "datetime": at()}]}
    marts.update_search_activity(warehouse, create_raw_tables(spark, **usage), 1)
    plans = []
    monkeypatch.setattr(
        Table, "upsert", lambda table, df, *_: plans.append(plan_text(df))
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        marts.update_search_activity(
            warehouse, create_raw_tables(spark, **make_daily_usage([1])), 2
        )
    assert [plan.count("LeftSemi") for plan in plans] == [filters]


@pytest.mark.parametrize("settings", [{}, FORCE_SKEW_SETTINGS], ids=["small", "huge"])
def test_retry_preserves_nulls_duplicates_and_late_usernames(
    spark, warehouse, monkeypatch, settings
):
    def make_search(
        search_id: str | None,
        user_id: str | None,
        username: str | None = None,
        day: int = 0,
    ):
        return {
            "id": search_id,
            "user_id": user_id,
            "username": username,
            "datetime": at(days=day),
        }

    first_batch = create_raw_tables(
        spark,
        searches=[
            make_search("a", "u"),
            make_search("b", None),
            make_search("idle", ""),
            make_search(None, "u", "X"),
        ],
        keywords=[
            {"search_id": search_id, "keyword": "k"} for search_id in ("idle", None)
        ]
        * 5,
        clicks=[{"search_id": "c", "click_id": "early", "datetime": at()}] * 3,
    )
    second_batch = create_raw_tables(
        spark,
        searches=[make_search("c", "u", "Zoe", 30), make_search("c", "u", None, 40)],
        keywords=[
            {"search_id": search_id, "keyword": "late"}
            for search_id in ("b", "b", None)
        ],
    )
    with session_settings(spark, settings):
        marts.update_search_activity(warehouse, first_batch, 1)
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Table, "upsert", stop)
            marts.update_search_activity(warehouse, second_batch, 2)
        mart = marts.update_search_activity(warehouse, second_batch, 2)
        assert {row.search_id for row in mart.last_written().collect()} == {
            "a",
            "b",
            "c",
        }
        mart = marts.update_search_activity(
            warehouse, create_raw_tables(spark, searches=[]), 3
        )
    assert mart.last_written().isEmpty()
    assert_same_rows(
        mart.read().select("search_id", "username", "keyword", "click_id", "added_in"),
        [("a", "Zoe", None, None, 1)]
        + [("b", None, "late", None, 2)] * 2
        + [("c", "Zoe", None, "early", 2)] * 6
        + [("idle", None, "k", None, 1)] * 5,
    )
