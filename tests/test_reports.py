"""Tests for report parameters and edge cases that sample data rarely covers."""

import random
from datetime import timedelta

from searchtrail.analytics.audience import robot_visitors
from searchtrail.analytics.keywords import spelling_suggestions
from searchtrail.analytics.relevance import split_test_results
from searchtrail.analytics.visits import visit_funnel
from searchtrail.definitions import load_sql_definition
from searchtrail.insights.click_rates import insight_click_rate_flag
from searchtrail.insights.leaders import insight_top_confluence_users
from searchtrail.insights.visits import insight_visit_timeline
from searchtrail.schemas import EVENT_IDS
from tests.helpers import (
    assert_matches_sql,
    at,
    create_raw_tables,
    to_sorted_tuples,
    write_dataset,
)


def test_timeline_is_sorted_with_tied_and_null_timestamps(spark):
    common_fields = {"visit_id": "v", "datetime": at()}
    raw = create_raw_tables(
        spark,
        searches=[
            {"id": "s", **common_fields},
            {"id": "x", "visit_id": "v"},
            {"visit_id": "v"},
        ],
        clicks=[{"click_id": "c", "document_url": "url", **common_fields}],
        custom_events=[
            {"custom_event_id": "e", "event_type": "share", **common_fields}
        ],
    )
    rows = insight_visit_timeline(spark, raw).collect()
    assert [(row.event_id, row.event_details, row.time_diff_ms) for row in rows] == [
        ("c", "Clicked: url", 0),
        ("e", "share: ", 0),
        ("s", None, 0),
        ("x", None, None),
        (None, None, 0),
    ]


def test_click_rate_period_bounds_are_inclusive(spark):
    end = at(days=5, hours=12)
    start = end - timedelta(days=2)
    timestamps = [start - timedelta(milliseconds=1), start, end, end, at(days=9)]
    searches = [
        {"datetime": ts, "with_clicks": flag} for ts, flag in zip(timestamps, "tttTt")
    ]
    rates_df = insight_click_rate_flag(
        spark, create_raw_tables(spark, searches=searches), as_of=end, days=2
    )
    assert [row[1:] for row in rates_df.collect()] == [
        (1, 1, 100.0, 66.67),
        (2, 1, 50.0, 66.67),
    ]


def test_top_users_applies_source_prefix_and_rank_limit(spark):
    searches = [
        {"id": f"{user}{i}", "user_id": user} for i, user in enumerate("aabbcddd")
    ]
    clicks = [
        {"search_id": search_id, "source_name": "Wiki_1"}
        for search_id in ("b2", "a0", "c4")
    ]
    clicks.append({"search_id": "d5", "source_name": "Wikis"})
    raw = create_raw_tables(spark, searches=searches, clicks=clicks)
    top_users_df = insight_top_confluence_users(
        spark, raw, source_prefix="Wiki_", ranks=1
    )
    assert [tuple(row) for row in top_users_df.collect()] == [("a", 2, 1), ("b", 2, 1)]


def test_burst_window_spans_hour_boundary_and_excludes_exactly_one_minute(spark):
    def make_burst(visitor_id: str, last_offset_ms: int) -> list[dict]:
        offsets = [*range(0, 57_000, 3000), last_offset_ms]
        timestamps = [
            at(minutes=59, seconds=30, milliseconds=offset) for offset in offsets
        ]
        return [
            {"id": str(ts), "visitor_id": visitor_id, "datetime": ts}
            for ts in timestamps
        ]

    hourly_searches = [
        {"id": "m", "visitor_id": "monitor", "datetime": at(hours=h)}
        for h in range(4, 30)
    ]
    searches = (
        make_burst("fast", 59_999) + make_burst("just-slower", 60_000) + hourly_searches
    ) * 2
    robots_df = robot_visitors(spark, create_raw_tables(spark, searches=searches))
    assert to_sorted_tuples(robots_df) == [("fast", 20, 20, 2), ("monitor", 26, 1, 20)]


def test_funnel_ignores_clicks_before_the_first_search(spark):
    tables = {"searches": [], "clicks": [], "custom_events": []}
    for day, steps in enumerate(["csca", "csac", "csa", "sca", "ca"]):
        for minute, step in enumerate(steps):
            table = {"s": "searches", "c": "clicks", "a": "custom_events"}[step]
            event_time = at(days=day, minutes=minute)
            row = {EVENT_IDS[table]: "x", "visit_id": steps, "datetime": event_time}
            tables[table].append(row)
    funnel = to_sorted_tuples(visit_funnel(spark, create_raw_tables(spark, **tables)))
    assert [row[1:] for row in funnel] == [(1, 1, 1), (1, 1, 0), (1, 0, 0), (1, 1, 1)]


def test_spelling_edit_distance_uses_code_points_and_excludes_transpositions(spark):
    words = {
        "found": ["vpn", "a", "x🔍y"],
        "failed": ["vnp", "vp", "vpnn", "b", "xy", "xéy"],
    }
    raw = create_raw_tables(
        spark,
        searches=[
            {"id": search_id, "number_of_results": int(search_id == "found")}
            for search_id in words
        ],
        keywords=[
            {"search_id": search_id, "keyword": word}
            for search_id in words
            for word in words[search_id]
        ],
    )
    actual = {
        row.word: row.suggestion for row in spelling_suggestions(spark, raw).collect()
    }
    assert actual == {"vp": "vpn", "vpnn": "vpn", "b": "a", "xy": "x🔍y", "xéy": "x🔍y"}


def make_keyword_searches(
    hit_words: list[str], zero_result_words: list[str]
) -> dict[str, list[dict]]:
    outcomes = list(
        enumerate(
            [(word, 1) for word in hit_words]
            + [(word, 0) for word in zero_result_words]
        )
    )
    return {
        "searches": [
            {"id": str(i), "number_of_results": result_count}
            for i, (_, result_count) in outcomes
        ],
        "keywords": [
            {"search_id": str(i), "keyword": word} for i, (word, _) in outcomes
        ],
    }


def test_spelling_matches_sql_definition_across_word_lengths(spark, tmp_path):
    rng = random.Random(2)

    def add_typo(word: str) -> str:
        """Apply at most one random character insertion, deletion or substitution."""
        pos = rng.randrange(len(word) + 1)
        return (
            word[:pos]
            + rng.choice(["", "a", "b", "c"])
            + word[pos + rng.randrange(2) :]
        )

    words = [
        "".join(rng.choices("ab", k=length))
        for length in (1, 2, 39, 40, 41, 80, 81, 130)
    ]
    hit_words = words + [add_typo(word) for word in words * 30]
    zero_result_words = [add_typo(word) for word in words * 30 + hit_words]
    dataset = write_dataset(
        tmp_path, **make_keyword_searches(hit_words, zero_result_words)
    )
    suggestions_df = spelling_suggestions(spark, dataset)
    assert_matches_sql(
        suggestions_df, dataset, load_sql_definition("spelling_suggestions")
    )


def test_spelling_handles_very_long_keywords(spark):
    long_word = "".join(random.Random(3).choices("abc", k=200_000))
    raw = create_raw_tables(
        spark,
        **make_keyword_searches([long_word], [long_word[:-1], f"{long_word[:-2]}xx"]),
    )
    assert [len(row.word) for row in spelling_suggestions(spark, raw).collect()] == [
        199_999
    ]


def test_split_test_without_variance_has_no_t_score(spark):
    searches = [
        {
            "id": f"{version}{visitor}-{i}",
            "datetime": at(),
            "visitor_id": f"{version}{visitor}",
            "split_test_run_name": "run",
            "split_test_run_version": version,
        }
        for version, search_count in (("A", 3), ("B", 7))
        for visitor in range(30)
        for i in range(search_count)
    ]
    clicks = [{"search_id": row["id"]} for row in searches if row["id"].endswith("-0")]
    results_df = split_test_results(
        spark, create_raw_tables(spark, searches=searches, clicks=clicks)
    )
    scores_df = results_df.select("version", "std_error", "t_score")
    assert to_sorted_tuples(scores_df) == [("A", 0, None), ("B", 0, None)]
