"""Test that sketches and samples stay within their error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from searchtrail.analytics import estimates
from searchtrail.analytics.visits import sample_visits
from searchtrail.definitions import expand_sql_template, load_sql_definition
from searchtrail.sources.raw import RawTables, open_raw
from tests.helpers import sql_rows, to_sorted_tuples


@pytest.fixture(params=["large_data", "odd_data", "empty_data"])
def dataset(request) -> str:
    return request.getfixturevalue(request.param)


def is_near(estimate: int, exact: int, scale: int | None = None) -> bool:
    return abs(estimate - exact) <= max(3, 0.05 * (scale or exact))


def test_daily_traffic(spark, dataset):
    exact = {
        row[0]: row[1:]
        for row in sql_rows(dataset, load_sql_definition("mart_daily_traffic"))
    }
    approx = {
        row[0]: row[1:]
        for row in estimates.approx_daily_traffic(spark, dataset).collect()
    }
    assert approx.keys() == exact.keys()
    assert all(all(map(is_near, approx[day], exact[day])) for day in exact)


def test_visitor_rollups(spark, dataset):
    statement = (
        "SELECT datetime::DATE, visitor_id FROM {{valid_events}} WHERE visitor_id <> ''"
    )
    events = sql_rows(dataset, expand_sql_template(statement))
    visitors_by_period = defaultdict(list)
    first_day = min((day for day, _ in events), default=None)
    for day, visitor in events:
        monday = day - timedelta(days=day.weekday())
        period_starts = {
            "day": day,
            "week": monday,
            "month": day.replace(day=1),
            "all": first_day,
        }
        for period in period_starts.items():
            visitors_by_period[period].append(visitor)
    approx = estimates.approx_visitor_rollups(spark, dataset).collect()
    assert sorted(row[:3] for row in approx) == sorted(
        (*p, len(v)) for p, v in visitors_by_period.items()
    )
    assert all(
        is_near(row.visitors, len(set(visitors_by_period[tuple(row)[:2]])))
        for row in approx
    )


def test_response_percentiles(spark, dataset):
    statement = "SELECT query_pipeline, response_time_ms ms FROM {{valid_searches}} WHERE ms >= 0"
    times_by_group = defaultdict(list)
    for route, response_ms in sql_rows(
        dataset, expand_sql_template(f"{statement} ORDER BY ms")
    ):
        times_by_group["route", route].append(response_ms)
        times_by_group["all", None].append(response_ms)
    approx = estimates.approx_response_percentiles(spark, dataset).collect()
    assert len(approx) == 4 * len(times_by_group)
    for scope, route, percentile, search_count, value in approx:
        times = times_by_group[scope, route]
        assert search_count == len(times) and value in times
        assert bisect_left(times, value) <= (percentile + 0.5) / 100 * search_count + 1
        assert bisect_right(times, value) >= (percentile - 0.5) / 100 * search_count - 1


def test_heavy_keywords(spark, dataset):
    statement = "SELECT keyword, count(*) FROM search_keywords WHERE keyword IS NOT NULL GROUP BY 1"
    counts = Counter(dict(sql_rows(dataset, statement)))
    total = counts.total()
    approx = estimates.approx_heavy_keywords(spark, dataset).collect()
    assert {word for word in counts if counts[word] >= 0.005 * total} <= {
        row.keyword for row in approx
    }
    for keyword, occurrences, total_rows in approx:
        assert total_rows == total and counts[keyword] >= 0.003 * total
        assert abs(occurrences - counts[keyword]) <= math.ceil(0.001 * total)


def test_source_overlap(spark, dataset):
    visitors_by_source = defaultdict(set)
    for source, visitor in sql_rows(
        dataset, "SELECT source_name, visitor_id FROM search_clicks"
    ):
        if source and visitor:
            visitors_by_source[source].add(visitor)
    approx = estimates.approx_source_overlap(spark, dataset).collect()
    assert sorted(tuple(row)[:2] for row in approx) == list(
        combinations(sorted(visitors_by_source), 2)
    )
    for first, second, union_size, intersection_size in approx:
        exact = len(visitors_by_source[first] | visitors_by_source[second])
        assert is_near(union_size, exact) and 0 <= intersection_size <= union_size
        assert is_near(
            intersection_size,
            len(visitors_by_source[first] & visitors_by_source[second]),
            exact,
        )


def test_similar_queries(spark, dataset):
    exact = set(sql_rows(dataset, load_sql_definition("similar_queries")))
    approx = to_sorted_tuples(estimates.approx_similar_queries(spark, dataset))
    assert len(approx) == len(set(approx)) >= 0.97 * len(exact)
    assert {pair for pair in exact if pair[3] == 1} <= set(approx) <= exact


def test_sampling_keeps_complete_visits_and_depends_only_on_visit_id(spark, dataset):
    event_types = ("search", "click", "custom_event")
    counts = ", ".join(
        f"count(*) FILTER (event_type = '{event_type}')" for event_type in event_types
    )
    statement = f"SELECT visit_id, {counts} FROM {{{{raw_events}}}} WHERE visit_id <> '' GROUP BY 1"
    visits = set(sql_rows(dataset, expand_sql_template(statement)))
    sample = set(to_sorted_tuples(sample_visits(spark, dataset)))
    assert sample <= visits
    assert abs(len(sample) - len(visits) / 10) <= 1.5 * math.sqrt(len(visits))
    clicks_sample_df = sample_visits(
        spark, RawTables.of(clicks=open_raw(spark, dataset).clicks)
    )
    assert {row.visit_id for row in clicks_sample_df.collect()} == {
        row[0] for row in sample if row[2]
    }
