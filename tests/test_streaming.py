"""Tests that streaming results match their batch definitions despite out-of-order data and crashes."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from searchtrail.definitions import load_sql_definition
from searchtrail.jobs import STREAMS
from searchtrail.parallel import run_in_parallel
from searchtrail.schemas import CLICKS
from searchtrail.storage.table import Table
from searchtrail.storage.warehouse import Warehouse
from searchtrail.streaming.landing import stream_staged_exports
from searchtrail.streaming.runner import read_raw_streams
from tests.csv_model import to_csv
from tests.helpers import (
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    at,
    make_daily_usage,
    sql_rows,
    to_sorted_tuples,
    write_files,
)
from tests.odd_data import generate_edge_case_tables

BATCH_EQUIVALENTS = {
    "keywords_summary": "mart_keywords_summary",
    "top_items": "insight_top_items",
    "user_profiles": "int_user_profiles",
}


class CrashingTable(Table):
    """Table that raises after writing batch 1, before the stream commits it to the checkpoint."""

    def _write(self, df, retained_folders, key, batch_id):
        super()._write(df, retained_folders, key, batch_id)
        if batch_id == 1:
            raise InterruptedError("made-up crash")


class CrashingWarehouse(Warehouse):
    def table(self, layer, name, partition_by=None):
        return CrashingTable(self.spark, super().table(layer, name).path, partition_by)


def write_landing_files(folder: Path, file_index: int, **tables: list[dict]) -> None:
    tables = tables or {
        table: rows[file_index::3]
        for table, rows in generate_edge_case_tables().items()
    }
    for table, rows in tables.items():
        (folder / table).mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(table, rows), folder / table / f"{file_index}.parquet"
        )


@pytest.fixture(scope="module")
def comparisons(spark, tmp_path_factory, odd_data):
    """Run all jobs concurrently, crashing each in its second batch, then restart and verify it."""
    root = tmp_path_factory.mktemp("streams")

    def verify_recovery(name: str) -> None:
        landing_path = root / name / "landing"
        warehouse_path = str(root / name / "warehouse")
        write_landing_files(landing_path, 0)
        write_landing_files(landing_path, 1)
        crashing_warehouse = CrashingWarehouse(spark, warehouse_path)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            STREAMS[name](
                read_raw_streams(spark, str(landing_path), 1), crashing_warehouse
            ).finish()
        write_landing_files(landing_path, 2)
        df = STREAMS[name](
            read_raw_streams(spark, str(landing_path), 1),
            Warehouse(spark, warehouse_path),
        ).finish()
        if name == "distinct_events":
            valid_events_sql = f"SELECT {', '.join(df.columns)} FROM ({load_sql_definition('valid_events')})"
            assert set(to_sorted_tuples(df)) <= set(
                sql_rows(odd_data, valid_events_sql)
            )
            df = df.select("event_type", "event_id")
        assert_matches_sql(
            df, odd_data, load_sql_definition(BATCH_EQUIVALENTS.get(name, name))
        )

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(verify_recovery, name) for name in STREAMS}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_definition_after_crash_recovery(comparisons, name):
    comparisons[name].result()


def test_csv_records_are_staged_exactly_once_after_crash_recovery(
    spark, tmp_path, warehouse
):
    def make_csv_export(file_index: int) -> str:
        click = {"click_id": f"c{file_index}", "datetime": at(), "click_rank": "first"}
        click |= {
            "document_title": 'two\n"lines"',
            "custom_datas": '{"c_author": "Ann"}',
        }
        return to_csv(CLICKS.names, [click, click, {"click_id": "timeless"}])

    folder = write_files(
        tmp_path / "in", {f"{i}.csv": make_csv_export(i) for i in range(3)}
    )
    crashing_warehouse = CrashingWarehouse(spark, warehouse.root)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        stream_staged_exports(folder, crashing_warehouse, files_per_batch=1).finish()
    staged_df = stream_staged_exports(folder, warehouse, files_per_batch=1).finish()
    assert len(staged_df.columns) == 43
    assert_same_rows(
        staged_df.select("click_id", "click_rank", "document_title", "c_author"),
        [(f"c{i}", None, 'two\n"lines"', "Ann") for i in range(3)] * 2,
    )
    assert warehouse.table("quarantine", "streamed_clicks").read().count() == 3


def test_header_mismatch_fails_stream(tmp_path, warehouse):
    folder = write_files(tmp_path / "in", {"other.csv": "a,b\n1,2\n"})
    with pytest.raises(StreamingQueryException, match="HeaderError"):
        stream_staged_exports(folder, warehouse).finish()


def test_empty_landing_folder_produces_empty_tables(spark, tmp_path, warehouse):
    streams = read_raw_streams(spark, str(tmp_path / "in"))
    counts = run_in_parallel(
        lambda job: job(streams, warehouse).finish().count(), STREAMS.values()
    )
    assert counts == [0] * len(STREAMS)


def test_unmatched_searches_are_stored_while_the_stream_runs(
    spark, tmp_path, warehouse
):
    usage = make_daily_usage([1, 2])
    stream = STREAMS["search_click_matches"](
        read_raw_streams(spark, str(tmp_path)), warehouse, "1 second"
    )
    unmatched_table = warehouse.table("live", "searches_without_click")
    try:
        write_landing_files(
            tmp_path / "next", 0, searches=usage["searches"], clicks=usage["clicks"][:1]
        )
        for table, expected_ids in (("searches", ["s1", "s2"]), ("clicks", ["s2"])):
            (tmp_path / "next" / table).rename(tmp_path / table / "landed")
            stream.query.processAllAvailable()
            assert (
                sorted(row.search_id for row in unmatched_table.read().collect())
                == expected_ids
            )
    finally:
        stream.query.stop()


def test_batch_reads_only_affected_weekly_partitions(
    spark, tmp_path, warehouse, partitions_read
):
    stream_names = ["visitor_sessions", "search_click_matches", "sliding_keywords"]
    for file_index, days in enumerate([range(100), [100]]):
        partitions_read.clear()
        write_landing_files(tmp_path, file_index, **make_daily_usage(days))
        streams = read_raw_streams(spark, str(tmp_path))
        run_in_parallel(
            lambda name: STREAMS[name](streams, warehouse).query.awaitTermination(),
            stream_names,
        )
    assert max(map(len, partitions_read.values())) == 1


def test_leaderboard_reads_lower_count_partitions_only_after_tie(
    spark, tmp_path, warehouse, partitions_read
):
    leaderboards, lowest_partitions_read = [], []
    for file_index, urls in enumerate(["a" * 10 + "b" * 8 + "ccd", "b", "b"]):
        write_landing_files(
            tmp_path,
            file_index,
            clicks=[{"document_url": url, "click_rank": 1} for url in urls],
        )
        partitions_read.clear()
        leaderboard_df = STREAMS["top_items"](
            read_raw_streams(spark, str(tmp_path)), warehouse, ranks=2
        ).finish()
        leaderboards.append(
            "".join(sorted(row.document_url for row in leaderboard_df.collect()))
        )
        lowest_partitions_read.append(min(set().union(*partitions_read.values())))
    assert (leaderboards, lowest_partitions_read) == (
        ["ab", "ab", "abc"],
        ["1", "4", "2"],
    )
