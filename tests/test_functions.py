"""Edge case tests for the column helper functions."""

from datetime import date, datetime

from pyspark.sql.functions import col

from searchtrail.functions.clock import hour_start, millis_between, week_start
from searchtrail.functions.columns import sql_text
from searchtrail.functions.numbers import round_to_two_decimals
from searchtrail.functions.text import digest, normalize_search_term
from searchtrail.models.staging import stage_clicks
from tests.helpers import at, create_df, create_raw_tables


def test_json_members_are_parsed_strictly(spark):
    expected = {
        '{"c_author": "x"}': "x",
        ' {"c_author": " a\\u00e9\\n\\"q\\" "}\n': ' aé\n"q" ',
        '{"c_\\u0061uthor": "escaped name"}': "escaped name",
        '{"c_author": "' + "long " * 20_000 + '"}': "long " * 20_000,
        '{"c_author":"plain"}': "plain",
        '{"x":"c_author","c_author":" é:,{} ","y":""}': " é:,{} ",
        '{"x":"c_author","my_c_author":"x"}': "",
        '{"x":"\\"c_author\\":\\"x\\""}': "",
        '{"x":{"c_author":"x"}}': "",
        '{"c_author":"x",}': "",
        '{"c_author":"x"}{}': "",
        '{"c_author":"raw\ttab"}': "",
        "{}": "",
        '{"c_author": 5}': "",
        '{"c_author": null}': "",
        '{"c_author": {"c_author": "x"}}': "",
        '{"C_AUTHOR": "x"}': "",
        '{"c_author": "x",}': "",
        '{"c_author": "x", "n": NaN}': "",
        '{"c_author": "x"} and more': "",
        '{"c_author": "x"}]': "",
        '{"c_author": "raw\ttab"}': "",
        '[{"c_author": "x"}]': "",
        "{'c_author': 'x'}": "",
        '{"c_author": "cut': "",
        "": "",
        None: None,
    }
    payloads = list(expected)
    clicks = [
        {"click_id": str(index), "datetime": at(), "custom_datas": payload}
        for index, payload in enumerate(payloads)
    ]
    staged_df = stage_clicks(create_raw_tables(spark, clicks=clicks).clicks)
    assert {
        payloads[int(row.click_id)]: row.c_author for row in staged_df.collect()
    } == expected


def test_rounds_half_to_even_on_binary_value(spark):
    df = create_df(spark, [(3.125,), (3.375,), (2.675,), (4.475,)], "x double")
    assert [row[0] for row in df.select(round_to_two_decimals(col("x"))).collect()] == [
        3.12,
        3.38,
        2.68,
        4.47,
    ]


def test_millis_between_counts_boundaries_before_and_after_epoch(spark):
    pairs = [
        (datetime(year, 1, 1, 0, 0, 0, 900), datetime(year, 1, 1, 0, 0, 0, 1100))
        for year in (1, 1969, 2024, 9999)
    ]
    df = create_df(spark, pairs, "a timestamp_ntz, b timestamp_ntz")
    assert {row[0] for row in df.select(millis_between("a", "b")).collect()} == {1}


def test_time_functions_ignore_dst_transition(spark):
    in_dst_gap = datetime(2024, 3, 10, 2, 30)
    after_dst_gap = datetime(2024, 3, 10, 3, 30)
    df = create_df(
        spark, [(in_dst_gap, after_dst_gap)], "a timestamp_ntz, b timestamp_ntz"
    )
    actual = df.select(
        hour_start("a"), week_start("a"), millis_between("a", "b")
    ).first()
    assert tuple(actual) == (datetime(2024, 3, 10, 2), date(2024, 3, 4), 3_600_000)


def test_normalize_search_term_only_lowercases_and_trims_ascii_spaces(spark):
    df = create_df(spark, [("  VPN  Login ",), ("\tÉa\u00a0",)], "word string")
    assert [row[0] for row in df.select(normalize_search_term("word")).collect()] == [
        "vpn  login",
        "\téa\u00a0",
    ]


def test_digest_distinguishes_nulls_empty_strings_and_column_positions(spark):
    rows = [(None, "a"), ("a", None), ("", "a"), ("a", ""), ("a", "")]
    assert (
        create_df(spark, rows, "x string, y string")
        .select(digest("x", "y"))
        .distinct()
        .count()
        == 4
    )


def test_sql_literals_round_trip_special_characters(spark):
    texts = ["it's", "back\\slash\\", "${spark.app.name}", "\\u0041", "two\nlines"]
    assert list(spark.range(1).selectExpr(*map(sql_text, texts)).first()) == texts
