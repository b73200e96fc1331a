"""Tests for physical plan properties that only matter at scale."""

import re

import pytest
from pyspark.sql.functions import broadcast, isnull, lit

from searchtrail.analytics.rewrites import query_reformulations
from searchtrail.insights.click_rates import insight_click_rate_flag
from searchtrail.insights.leaders import insight_top_confluence_users
from searchtrail.insights.visits import insight_visit_timeline
from searchtrail.models.intermediate import search_sessions, user_profiles
from searchtrail.models.marts import search_activity
from searchtrail.models.timeline import visit_timeline
from searchtrail.operators.joins import lookup_join
from searchtrail.operators.sizes import estimate_input_bytes
from searchtrail.operators.skew import MIN_BYTES_SETTING, add_salt
from searchtrail.plans.erasure import erase_dormant_users
from searchtrail.plans.single_models import stg_clicks, stg_searches
from searchtrail.schemas import RAW_SCHEMAS
from searchtrail.sources.raw import open_raw
from searchtrail.storage.scratch import materialize
from tests.helpers import (
    assert_same_rows,
    at,
    create_df,
    plan_metrics,
    plan_text,
    session_settings,
    write_dataset,
)

NO_BROADCASTS = {MIN_BYTES_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}


def columns_read(plan: str) -> list[set[str]]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def test_click_rate_date_filter_is_pushed_down(spark, small_data):
    plan = plan_text(insight_click_rate_flag(spark, small_data), "formatted")
    assert "GreaterThanOrEqual(datetime," in plan
    assert columns_read(plan) == [{"datetime", "with_clicks"}]


def test_source_prefix_filter_is_pushed_down(spark, small_data):
    plan = plan_text(insight_top_confluence_users(spark, small_data), "formatted")
    assert "StringStartsWith(source_name,Confluence)" in plan


def test_staging_skips_json_parsing_for_pruned_columns(spark, small_data):
    plan = plan_text(user_profiles(stg_searches(spark, small_data)), "formatted")
    assert [len(columns) for columns in columns_read(plan)] == [7]
    assert "RLIKE" not in plan


def test_json_is_validated_once_for_all_extracted_fields(spark, small_data):
    assert plan_text(stg_clicks(spark, small_data), "formatted").count("RLIKE") == 1


def test_sorted_timeline_uses_one_shuffle(spark, small_data):
    assert plan_text(insight_visit_timeline(spark, small_data)).count("Exchange") == 1


def test_search_sessions_shuffle_each_table_once(spark, small_data):
    raw = open_raw(spark, small_data)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_text(search_sessions(raw.searches, raw.keywords, raw.groups))
    assert plan.count("Exchange") == 3


def test_salting_adds_no_extra_shuffle_of_join_inputs(spark, small_data, as_if_huge):
    raw = open_raw(spark, small_data)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = lookup_join(
            raw.searches, raw.clicks.select("user_id", "click_id"), "user_id"
        )
    plan = plan_text(joined_df)
    assert "_left_slice" in plan and "Filter isnull(user_id" in plan
    assert (plan.count("Exchange"), plan.count("Sort [")) == (2, 2)
    assert (
        plan_text(search_sessions(raw.searches, raw.keywords, raw.groups)).count(
            "Exchange"
        )
        == 3
    )


def test_only_hot_key_rows_are_sorted_before_salting(spark, small_data):
    shuffled_df = (
        open_raw(spark, small_data).searches.select("id", "user_id").distinct()
    )
    hot_plan, cold_plan, _ = plan_text(
        add_salt(shuffled_df, "slice", isnull("user_id"))
    ).split("FileScan")
    assert (
        "Sort [" in hot_plan
        and "Filter isnull(user_id" in hot_plan
        and "Sort [" not in cold_plan
    )


def test_skewed_visit_adds_few_shuffles_to_timeline(spark, small_data, as_if_huge):
    raw = open_raw(spark, small_data)
    skewed_df = raw.searches.withColumn("visit_id", lit("monitor"))
    plan = plan_text(visit_timeline(skewed_df, raw.clicks, raw.custom_events))
    # One shuffle for non-skewed visits, one for the hot visit's chunks, two on one row per chunk.
    assert len(re.findall(r"\bExchange", plan)) == 4


def test_ids_from_large_click_table_are_not_broadcast(spark, tmp_path):
    searches = [
        {
            "id": f"s{n}",
            "visit_id": "v",
            "datetime": at(seconds=n),
            "query_expression": query,
        }
        for n, query in enumerate("abc")
    ]
    clicks = [{"search_id": f"s{n}"} for n in range(2, 500)]
    data_path = write_dataset(tmp_path, searches=searches, clicks=clicks)
    threshold = str(estimate_input_bytes(open_raw(spark, data_path).clicks) // 4)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": threshold,
        MIN_BYTES_SETTING: threshold,
    }
    with session_settings(spark, settings):
        actual = query_reformulations(spark, data_path)
        assert_same_rows(actual, [("a", "b", 1, 1, 0), ("b", "c", 1, 1, 1)])
    assert "Broadcast" not in plan_text(actual)
    assert "Broadcast" in plan_text(query_reformulations(spark, data_path))


def rows_shuffled(df) -> int:
    df.collect()
    return sum(plan_metrics(df, "shuffleRecordsWritten"))


def test_erasure_does_not_shuffle_retained_rows(
    spark, tmp_path, warehouse, monkeypatch
):
    def make_event(index, user_id, day):
        id_cols = ("id", "search_id", "last_search_id", "click_id", "custom_event_id")
        return dict.fromkeys(id_cols, f"e{index}") | {
            "user_id": user_id,
            "datetime": at(days=day),
        }

    retained = [make_event(n, [f"u{n}", None, ""][n % 3], 100) for n in range(1, 301)]
    tables = dict.fromkeys(
        RAW_SCHEMAS, [make_event(0, "gone", 0), make_event(0, None, 0), *retained]
    )
    raw = open_raw(spark, write_dataset(tmp_path / "raw", **tables))
    for table in tables:
        warehouse.replace("raw", table, raw[table])
    shuffled_row_counts = {}
    original_replace = warehouse.replace

    def spy_replace(layer, table, df):
        shuffled_row_counts[table] = rows_shuffled(df)
        return original_replace(layer, table, df)

    monkeypatch.setattr(warehouse, "replace", spy_replace)
    with session_settings(spark, NO_BROADCASTS):
        assert erase_dormant_users(warehouse) == dict.fromkeys(tables, 2) | {
            "searches": 1
        }
    assert (
        shuffled_row_counts.keys() == tables.keys()
        and max(shuffled_row_counts.values()) < 20
    )


def test_click_join_does_not_shuffle_sessions_without_clicks(spark, tmp_path):
    searches = [{"id": f"s{n}", "user_id": "u", "username": "Ann"} for n in range(300)]
    clicks = [
        {"click_id": "c", "search_id": search} for search in ("s1", "s1", "other", None)
    ]
    raw = open_raw(
        spark, write_dataset(tmp_path, searches=[*searches, {}], clicks=clicks)
    )
    sessions_df = materialize(search_sessions(raw.searches, raw.keywords, raw.groups))
    upstream_dfs = (
        sessions_df,
        raw.clicks,
        broadcast(materialize(user_profiles(raw.searches))),
    )
    with session_settings(spark, NO_BROADCASTS):
        activity_df = search_activity(*upstream_dfs)
        assert rows_shuffled(activity_df) < 20
    assert_same_rows(activity_df, search_activity(*upstream_dfs))
    assert len(activity_df.collect()) == 302


def test_user_profile_join_scans_sessions_once(spark, tmp_path):
    searches = [
        {"id": f"s{n}", "user_id": f"u{n}", "username": "Ann"} for n in range(30)
    ]
    clicks = [{"click_id": "c", "search_id": "s1"}]
    raw = open_raw(spark, write_dataset(tmp_path, searches=searches, clicks=clicks))
    sessions_df = materialize(search_sessions(raw.searches, raw.keywords, raw.groups))
    with session_settings(spark, NO_BROADCASTS):
        activity_df = search_activity(
            sessions_df, raw.clicks, materialize(user_profiles(raw.searches))
        )
        assert len(activity_df.collect()) == 30
    assert (
        len(re.findall(r"FileScan parquet \[\S*keyword#", plan_text(activity_df))) == 1
    )


@pytest.mark.parametrize("codec", [None, "snappy"])
def test_tables_use_zstd_unless_codec_is_configured(spark, warehouse, codec):
    with session_settings(
        spark, {"spark.sql.parquet.compression.codec": codec} if codec else {}
    ):
        (file,) = warehouse.replace(
            "raw", "ids", spark.range(3, numPartitions=1)
        ).inputFiles()
    assert file.endswith(f".{codec or 'zstd'}.parquet")
