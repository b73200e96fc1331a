"""Tests for generated dashboard chart data."""

from collections import defaultdict

from searchtrail.analytics.dashboards import auto_dashboards, build_chart_data
from tests.helpers import at, create_df


def test_selects_charts_by_column_type_and_cardinality(spark):
    rows = [("Phone", -15, at(hours=9)), ("Desktop", 1999, at(days=1, hours=10))]
    rows += [(None, None, None)] + [("Desktop", 7, at(hours=9))] * 997
    df = create_df(
        spark,
        [(f"id-{index}", *row) for index, row in enumerate(rows)],
        "id string, device string, results bigint, time timestamp_ntz",
    )
    charts = defaultdict(list)
    for row in build_chart_data({"t": df}).orderBy("place").collect():
        charts[row.column_name, row.chart].append((row.label, row.row_count))
    assert charts == {
        (None, "total"): [("rows", 1000)],
        ("id", "completeness"): [("filled", 1000)],
        ("device", "by_value"): [("Desktop", 998), ("Phone", 1), (None, 1)],
        ("results", "histogram"): [("-10", 1), ("7", 997), ("1000", 1), (None, 1)],
        ("time", "by_day"): [("2024-03-04", 998), ("2024-03-05", 1), (None, 1)],
        ("time", "by_weekday"): [("1", 998), ("2", 1), (None, 1)],
        ("time", "by_hour"): [("9", 998), ("10", 1), (None, 1)],
    }


def test_groups_rare_values_as_other_and_reports_total_for_empty_table(spark):
    words_df = create_df(
        spark, [(word,) for word in [*"aaabbcde", None]], "word string"
    )
    charts = build_chart_data({"words": words_df, "empty": words_df.limit(0)}, bars=3)
    bars = (
        charts.orderBy("table_name", "chart", "place")
        .select("label", "row_count")
        .collect()
    )
    assert bars == [
        ("rows", 0),
        ("a", 3),
        ("b", 2),
        (None, 1),
        ("(other)", 3),
        ("rows", 9),
    ]


def test_chart_totals_match_table_row_count(spark, odd_data):
    chart_data = auto_dashboards(spark, odd_data).toPandas()
    totals = chart_data.groupby(
        ["table_name", "column_name", "chart"], dropna=False
    ).row_count.sum()
    assert totals.groupby("table_name").nunique().tolist() == [1] * 10
