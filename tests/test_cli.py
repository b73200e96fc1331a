"""End-to-end CLI tests, from CSV ingestion to SQL queries."""

import re

from searchtrail.cli import _build_parser, _build_refresh_options, main
from searchtrail.plans.erasure import erase_dormant_users
from searchtrail.schemas import RAW_SCHEMAS
from searchtrail.storage.table import Table
from tests.csv_model import to_csv
from tests.helpers import (
    at,
    make_daily_usage,
    create_raw_tables,
    write_dataset,
    write_files,
)


def test_load_refresh_merge_and_query(spark, tmp_path, capsys):
    def make_csv(table: str, *ids: str) -> str:
        return to_csv(
            RAW_SCHEMAS[table].names, [{"id": key, "datetime": at()} for key in ids]
        )

    files = {f"first/{table}.csv": make_csv(table, "a") for table in RAW_SCHEMAS}
    input_dir = write_files(
        tmp_path / "in", files | {"next.csv": make_csv("searches", "a", "b")}
    )
    warehouse_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--catalog-prefix",
        "cli_",
    ]
    assert main(["load", input_dir, "--prefix", "first/", *warehouse_args]) == 0
    assert main(["merge", "searches", f"{input_dir}/next.csv", *warehouse_args]) == 0
    assert (
        main(
            [
                "refresh",
                "--select",
                "mart_daily_traffic",
                "--with-parents",
                *warehouse_args,
            ]
        )
        == 0
    )
    assert main(["refresh", "--select", "staging", "--gated", *warehouse_args]) == 1
    capsys.readouterr()
    query = "SELECT 'searches: ' || total_searches FROM cli_marts.mart_daily_traffic"
    assert main(["sql", query, *warehouse_args]) == 0
    assert "searches: 2" in capsys.readouterr().out


def test_inspect_reports_inferred_types_and_unparseable_timestamps(
    spark, tmp_path, capsys
):
    input_dir = write_files(tmp_path, {"a.csv": "n,due\n1,2024-01-31\n2,2024-02-31\n"})
    assert main(["inspect", input_dir]) == 0
    output = capsys.readouterr().out.replace(" ", "")
    assert "|a.csv|2|due|timestamp_ntz|0|" in output and "|a.csv|2|2|1|" in output


def test_deliver_and_stream_populate_target_tables(spark, tmp_path, warehouse):
    batch_dir = write_dataset(
        tmp_path / "delivery", searches=[{"id": "s", "datetime": at()}]
    )
    groups_csv = to_csv(
        RAW_SCHEMAS["groups"].names, [{"search_id": "s", "datetime": at()}]
    )
    landing_dir = write_files(tmp_path / "landing", {"first.csv": groups_csv})
    assert (
        main(
            [
                "deliver",
                batch_dir,
                "1",
                "--marts",
                "daily_traffic",
                "-w",
                warehouse.root,
            ]
        )
        == 0
    )
    assert main(["stream", "stg_groups", landing_dir, "-w", warehouse.root]) == 0
    assert warehouse.table("incremental", "daily_traffic").read().count() == 1
    assert warehouse.table("live", "stg_groups").read().count() == 1


def test_unused_lists_only_superseded_directories(spark, warehouse, capsys):
    table = warehouse.table("marts", "numbers")
    table.replace(spark.range(1))
    superseded_dirs = table.locations()
    table.replace(spark.range(2))
    assert main(["unused", "--warehouse", warehouse.root]) == 0
    assert capsys.readouterr().out.splitlines() == superseded_dirs


def test_report_accepts_parameters_and_writes_output(spark, small_data, tmp_path):
    report_args = [
        "report",
        "insight_click_rate_flag",
        small_data,
        "--output",
        str(tmp_path),
    ]
    assert main([*report_args, "--set", "days=2", "as_of=2024-02-14T23:00"]) == 0
    days = {row.search_date.day for row in Table(spark, str(tmp_path)).read().collect()}
    assert days and days <= {12, 13, 14}
    assert main([*report_args, "--set", "weeks=2"]) == 1


def test_missing_source_logs_error(spark, tmp_path, caplog):
    assert main(["report", "insight_top_items", str(tmp_path)]) == 1
    assert "holds neither search_clicks.parquet nor raw/clicks" in caplog.text


def test_refresh_has_default_timeout_and_retry_delay():
    options = _build_refresh_options(
        _build_parser().parse_args(["refresh", "-w", "anywhere"])
    )
    assert (options.timeout_seconds, options.retry_delay_seconds) == (3600, 300)


def test_drift_reports_schema_changes(spark, tmp_path, capsys):
    baseline_dir = write_dataset(
        tmp_path / "stored", groups=[{"search_id": "s", "group_name": "g"}]
    )
    input_dir = write_files(tmp_path / "in", {"groups.csv": "search_id,team\n7,g\n"})
    assert main(["drift", input_dir, "-w", baseline_dir, "--show", "200"]) == 0
    changes = re.findall(
        r"search_groups\| *(\w+)\|.*?\|.*?\| *(\w+)\|", capsys.readouterr().out
    )
    dropped = dict.fromkeys(["group_name", "datetime"], "dropped")
    assert dict(changes) == {"search_id": "retyped", "team": "added", **dropped}


def test_erase_removes_dormant_users_from_all_tables(spark, warehouse):
    usage = make_daily_usage([0, 40])
    for rows in usage.values():
        rows[0]["user_id"] = "dormant"
    usage["clicks"].append({"click_id": "anonymous", "search_id": "s0", "user_id": ""})
    raw = create_raw_tables(spark, **usage)
    for table in RAW_SCHEMAS:
        warehouse.replace("raw", table, raw[table])
    assert (
        main(
            ["erase", "-w", warehouse.root, "--catalog-prefix", "test_", "--days", "28"]
        )
        == 0
    )
    row_counts = {
        name: table.rows_on_storage() for (_, name), table in warehouse.tables().items()
    }
    assert [row_counts[name] for name in (*usage, "mart_user_engagement")] == [
        1,
        1,
        1,
        1,
    ]
    assert not any(erase_dormant_users(warehouse).values())
