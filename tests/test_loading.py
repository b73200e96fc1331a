"""Tests for loading, importing and merging CSV files. The malformed files are synthetic."""

import re

import pytest

from searchtrail.incremental.upsert import merge_export
from searchtrail.schemas import CUSTOM_EVENTS, SEARCHES
from searchtrail.sources.declared import HeaderError, load_export
from searchtrail.sources.listing import list_csv_files, ensure_readable
from searchtrail.sources.loader import load_folder
from searchtrail.sources.raw import is_declared_text, open_raw
from searchtrail.sources.records import read_records
from searchtrail.storage.files import Files
from searchtrail.storage.scratch import shared_folder
from tests.csv_model import to_csv
from tests.helpers import (
    assert_same_rows,
    at,
    create_raw_tables,
    session_settings,
    to_sorted_tuples,
    write_files,
)


def test_reports_status_per_file_and_loads_only_valid_files(spark, tmp_path, warehouse):
    files = {
        "a/Words.csv": "w\nx\n",
        "b/words.csv": "",
        "empty.csv": "",
        "good.csv.csv": "n,N,,when\n1,NA,x,2024-01-02\n\n1\n2,b,y,2024-02-30\n",
        "header-only.csv": "a,b\n",
        "parts.csv/part-0": "n\n1\n",
        "parts.csv/part-1": "n\n2\n",
        "parts_differ.csv/part-0": "n\n1\n",
        "parts_differ.csv/part-1": "m\n2\n",
        "skipped.CSV": "a\n1\n",
        "unclosed.csv": 'a,b\n1,"never closed\n2,x\n',
        "wide.csv": "a,b\n1,2\n1,2,\n",
    }
    warehouse.replace("raw", "wide", spark.range(7))
    assert load_folder(spark, write_files(tmp_path / "in", files), warehouse) == [
        ("a/Words.csv", "words", "clash", None, None, None),
        ("b/words.csv", "words", "clash", None, None, None),
        ("empty.csv", "empty", "empty", None, None, None),
        ("good.csv.csv", "good", "loaded", 3, 4, 5),
        ("header-only.csv", "header-only", "loaded", 0, 2, 0),
        ("parts.csv", "parts", "loaded", 2, 1, 0),
        ("parts_differ.csv", "parts_differ", "malformed", None, None, None),
        ("unclosed.csv", "unclosed", "malformed", None, None, None),
        ("wide.csv", "wide", "malformed", None, None, None),
    ]
    assert spark.table("test_raw.good").columns == ["n", "N_2", "column_3", "when"]
    assert warehouse.table("raw", "wide").read().count() == 7
    assert not warehouse.table("raw", "words").exists()


def test_unreadable_file_does_not_block_other_files(spark, tmp_path, warehouse):
    files = {"bad.csv/part-0.gz": "not compressed", "good.csv": "n\n1\n"}
    results = load_folder(spark, write_files(tmp_path / "in", files), warehouse)
    assert [result.status for result in results] == ["failed", "loaded"]


def test_interrupted_load_can_be_rerun(spark, tmp_path, warehouse):
    folder = write_files(
        tmp_path / "in", {"a.csv": "id\n10\n10\n", "b.csv": "id\n20\n"}
    )
    for name in "ab":
        warehouse.replace("raw", name, spark.range(1))

    def interrupt_load(result):
        raise InterruptedError

    def read_tables():
        return [to_sorted_tuples(warehouse.table("raw", name).read()) for name in "ab"]

    with pytest.raises(InterruptedError):
        load_folder(spark, folder, warehouse, threads=1, on_loaded=interrupt_load)
    assert read_tables() == [[(10,), (10,)], [(0,)]]
    load_folder(spark, folder, warehouse)
    assert read_tables() == [[(10,), (10,)], [(20,)]]


def test_camel_case_headers_and_inferred_types_conform_to_schema(
    spark, tmp_path, warehouse
):
    rows = [
        {"id": "7", "datetime": at(), "user_id": "12", "number_of_results": 3},
        {"id": "8"},
    ]
    header, records = to_csv(SEARCHES.names, rows).split("\n", 1)
    camel_case = re.sub(r"(?<!\bc)_(\w)", lambda match: match[1].upper(), header)
    folder = write_files(tmp_path / "in", {"searches.csv": f"{camel_case}\n{records}"})
    load_folder(spark, folder, warehouse)
    raw = open_raw(spark, warehouse.root)
    assert_same_rows(raw.searches, create_raw_tables(spark, searches=rows).searches)


def test_each_record_is_loaded_or_quarantined(spark, tmp_path, warehouse):
    time = "2024-03-04 00:00:00"
    rows = [
        {
            "custom_event_id": "good",
            "datetime": f"{time}.0019",
            "c_loading_time": "+07",
        },
        {"custom_event_id": "NULL", "datetime": time},
        {"custom_event_id": "timeless", "c_loading_time": "x"},
        {
            "custom_event_id": "iso",
            "datetime": time.replace(" ", "T"),
            "c_loading_time": "x",
        },
        {"custom_event_id": "fraction", "datetime": time, "c_loading_time": "1.0"},
        {"custom_event_id": "huge", "datetime": time, "c_browser_time": 2**63},
    ]
    folder = write_files(
        tmp_path, {"e.csv": to_csv(CUSTOM_EVENTS.names, rows) + "\nshort,1\n"}
    )
    result_df = load_export(spark, f"{folder}/e.csv", "custom_events", warehouse)
    assert_same_rows(
        result_df.select("custom_event_id", "verdict", "datetime", "c_loading_time"),
        [
            ("good", "ok", at(milliseconds=1), 7),
            (None, "missing_key", None, None),
            ("timeless", "missing_key", None, None),
            ("iso", "bad_datetime", None, None),
            ("fraction", "bad_integer", None, None),
            ("huge", "bad_integer", None, None),
            ("short", "field_count", None, None),
        ],
    )
    assert warehouse.table("raw", "custom_events").read().schema == CUSTOM_EVENTS
    quarantine_df = spark.table("test_quarantine.custom_events")
    assert ("short,1",) in to_sorted_tuples(quarantine_df.select("record_text"))


def test_header_mismatch_fails_before_writing(spark, tmp_path, warehouse):
    folder = write_files(tmp_path, {"e.csv": to_csv(CUSTOM_EVENTS.names[::-1], [])})
    with pytest.raises(HeaderError, match="custom_events"):
        load_export(spark, f"{folder}/e.csv", "custom_events", warehouse)
    assert not warehouse.table("raw", "custom_events").exists()


def test_upsert_keeps_last_valid_record_and_is_idempotent(spark, tmp_path, warehouse):
    existing = [
        {"id": key, "city": "old"} for key in ("same", "same", "other", "other", None)
    ]
    warehouse.replace(
        "raw", "searches", create_raw_tables(spark, searches=existing).searches
    )
    incoming = [
        {"id": "same", "datetime": at(days=5), "city": "first"},
        {"id": "same", "datetime": at(), "number_of_results": "many"},
        {"id": "same", "datetime": "soon", "city": "unusable"},
        {"id": "new", "datetime": at(), "city": "new", "number_of_results": 4},
    ]
    folder = write_files(
        tmp_path, {"s.csv": to_csv(SEARCHES.names, incoming), "empty.csv": ""}
    )
    merged_df = merge_export(spark, f"{folder}/s.csv", warehouse)
    assert_same_rows(
        merged_df.select("id", "city", "number_of_results", "action"),
        [("same", None, None, "replaced"), ("new", "new", 4, "inserted")]
        + [(key, "old", None, "kept") for key in ("other", "other", None)],
    )
    assert spark.table("test_quarantine.searches").count() == 1
    for name in ("s.csv", "empty.csv", "absent.csv"):
        merge_export(spark, f"{folder}/{name}", warehouse)
        assert_same_rows(spark.table("test_raw.searches"), merged_df.drop("action"))


def test_loads_files_with_names_spark_would_skip(spark, tmp_path, warehouse):
    names = ["u/.hidden.csv", "u/_audit.csv", "u/dump 09:30.csv"]
    folder = write_files(tmp_path / "in", dict.fromkeys(names, "a\n1\n2\n"))
    results = load_folder(spark, folder, warehouse)
    assert [(r.object_key, r.status, r.row_count) for r in results] == [
        (name, "loaded", 2) for name in names
    ]


@pytest.mark.parametrize(
    "name", ["_a [1], 5%.csv", ".b.csv", "c 09:30.csv", "d.csv/part-09:30"]
)
def test_files_with_special_names_are_read_in_splits_without_copying(
    spark, tmp_path, name
):
    records = ["n,note", *(f'{n},"two\nlines"' for n in range(200))]
    folder = write_files(
        tmp_path / "in", dict.fromkeys([name, "plain.csv"], "\n".join(records))
    )
    scratch = Files(spark, shared_folder(spark))
    names_before = scratch.names()
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        files = [ensure_readable(file) for file in list_csv_files(spark, folder)]
        expected = [(file.uri, record) for file in files for record in records]
        assert_same_rows(read_records(spark, files).select("file", "text"), expected)
    assert len(files) == 2 and scratch.names() == names_before


def test_declared_string_columns_are_loaded_verbatim(spark, tmp_path, warehouse):
    text = "searchId,keyword,datetime\n9007199254740993,TRUE,\n007,false,\n1.50,True,\n"
    folder = write_files(tmp_path / "in", {"keywords.csv": text})
    load_folder(spark, folder, warehouse, stays_text=is_declared_text)
    assert to_sorted_tuples(open_raw(spark, warehouse.root).keywords) == [
        ("007", "false", None),
        ("1.50", "True", None),
        ("9007199254740993", "TRUE", None),
    ]
