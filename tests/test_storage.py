"""Tests for atomic table writes, the warehouse catalog and scratch space."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from searchtrail.parallel import run_in_parallel
from searchtrail.storage import table as table_module
from searchtrail.storage.scratch import (
    materialize,
    scratch_folder,
    scratch_scope,
    shared_folder,
)
from searchtrail.storage.table import Table, with_deletions
from searchtrail.storage.warehouse import Warehouse
from tests.helpers import assert_same_rows, create_df, to_sorted_tuples

SCHEMA = "key string, value int"


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(3))
    failing_df = spark.range(100).filter(assert_true(col("id") < 99).isNull())
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert to_sorted_tuples(Table(spark, str(tmp_path)).read()) == [(0,), (1,), (2,)]


def test_table_does_not_exist_without_committed_version(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "data-1-stopped"))
    table = Table(spark, str(tmp_path))
    assert not table.exists()
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "data-1-stopped"
    ]
    with pytest.raises(FileNotFoundError):
        table.read()


def test_existing_reads_keep_snapshot_and_new_reads_see_latest_version(spark, tmp_path):
    writer = Table(spark, str(tmp_path))
    reader = Table(spark, str(tmp_path))
    writer.replace(spark.range(1))
    snapshot_df = reader.read()
    writer.replace(spark.range(2))
    assert (snapshot_df.count(), reader.read().count()) == (1, 2)


def test_upsert_replaces_all_rows_for_key_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_FOLDERS", 3)
    table, expected = Table(spark, str(tmp_path)), []
    batches = [["a", "a", None, ""], ["a"], [None, None], [], ["", "b"], ["a"]]
    for batch_id, keys in enumerate(batches):
        rows = [(key, batch_id) for key in keys]
        expected = [row for row in expected if row[0] not in keys] + rows
        table.upsert(create_df(spark, rows, SCHEMA), ["key"], batch_id)
        assert_same_rows(table.read(), expected)
        assert_same_rows(spark.sql(table.sql()), expected)
        assert_same_rows(table.last_written(), rows)
        assert len(table.locations()) <= 3


def test_small_appends_are_compacted_without_rewriting_base_data(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_FOLDERS", 3)
    table = Table(spark, str(tmp_path))
    table.append(spark.range(100_000))
    (base_location,) = table.locations()
    for _ in range(4):
        table.append(spark.range(1))
    assert len(table.locations()) == 3 and table.locations()[0] == base_location
    assert (table.written_earlier().count(), table.last_written().count()) == (
        100_003,
        1,
    )


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    for batch_id in (0, 0, 1, 0, 1):
        Table(spark, str(tmp_path)).append(
            create_df(spark, [("a", batch_id)], SCHEMA), batch_id
        )
    assert to_sorted_tuples(Table(spark, str(tmp_path)).read()) == [("a", 0), ("a", 1)]


def test_append_rejects_schema_mismatch(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(create_df(spark, [("a", 1)], SCHEMA))
    with pytest.raises(ValueError, match="holds"):
        table.append(create_df(spark, [("a", "1")], "key string, value string"))


def test_register_all_discovers_replaced_and_upserted_tables(spark, warehouse):
    warehouse.replace("raw", "odd name.v2", create_df(spark, [("a", 1)], SCHEMA))
    for value in (1, 2):
        warehouse.table("live", "counts").upsert(
            create_df(spark, [(None, value)], SCHEMA), ["key"]
        )
    Warehouse(spark, warehouse.root, prefix="again_").register_all()
    assert to_sorted_tuples(spark.table("again_raw.odd_x20_name_x2e_v2")) == [("a", 1)]
    assert to_sorted_tuples(spark.table("again_live.counts")) == [(None, 2)]


def test_replace_does_not_drop_managed_table(spark, tmp_path):
    spark.sql(f"CREATE DATABASE owned_raw LOCATION '{tmp_path}/owned'")
    spark.range(5).write.saveAsTable("owned_raw.numbers")
    with pytest.raises(ValueError, match="managed"):
        Warehouse(spark, str(tmp_path / "new"), "owned_").replace(
            "raw", "numbers", spark.range(1)
        )
    assert spark.table("owned_raw.numbers").count() == 5


def test_materialize_writes_to_shared_folder(spark):
    folder = shared_folder(spark).removeprefix("file:")
    assert all(folder in file for file in materialize(spark.range(3)).inputFiles())


def test_scratch_scope_removes_only_its_own_folders(spark):
    def create_folder(label: str) -> Path:
        return Path(scratch_folder(spark, label).removeprefix("file:"))

    existing_folder = create_folder("earlier")
    with scratch_scope():
        scoped_folders = [
            create_folder("inside"),
            *run_in_parallel(create_folder, ["thread"]),
        ]
        assert all(folder.exists() for folder in scoped_folders)
    assert existing_folder.exists() and not any(
        folder.exists() for folder in scoped_folders
    )


def test_partitioned_table_supports_pruning_and_deletes_by_key(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by="value div 10")
    initial_rows = [("a", 1), ("b", 2), ("c", 11)]
    changes = [([], []), (initial_rows, []), ([("a", 21)], [("a", 1), ("c", 11)])]
    for upserts, deletes in changes:
        table.upsert(
            with_deletions(
                *(create_df(spark, rows, SCHEMA) for rows in (upserts, deletes))
            ),
            ["key"],
        )
    assert (
        to_sorted_tuples(table.read())
        == to_sorted_tuples(spark.sql(table.sql()))
        == [("a", 21), ("b", 2)]
    )
    assert (
        to_sorted_tuples(table.read([0])) == [("b", 2)]
        and to_sorted_tuples(table.read([1, 7])) == []
    )
    assert all("partition_no=0" in file for file in table.read([0]).inputFiles())


def test_cleanup_deletes_only_folders_replaced_by_current_process(spark, warehouse):
    table = warehouse.table("raw", "numbers")
    spark.range(1).write.parquet(f"{table.path}/data-0-foreign")
    for row_count in (1, 2, 3):
        table.replace(spark.range(row_count))
    assert (warehouse.free_replaced(), warehouse.free_replaced()) == (2, 0)
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "data-0-foreign"
    ]
    assert table.read().count() == 3


def test_auto_cleanup_retains_one_previous_version(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path), tidy=True).table("live", "board")
    for row_count in range(4):
        table.replace(spark.range(row_count))
    assert (len(table.unused_folders()), table.rows_on_storage()) == (1, 2 + 3)
