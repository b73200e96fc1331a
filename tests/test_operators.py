"""Tests comparing the skew-safe operators with plain Spark or brute-force equivalents."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    desc,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    xxhash64,
)

from searchtrail.functions.clock import DAY
from searchtrail.operators.asof import asof_join
from searchtrail.operators.cooccurrence import find_top_cooccurrences
from searchtrail.operators.itemsets import frequent_itemsets
from searchtrail.operators.joins import (
    skew_join,
    fan_out_join,
    lookup_join,
    deduplicated_skew_join,
    tiled_join,
)
from searchtrail.operators.percentiles import (
    median_by_group,
    nearest_rank,
    get_values_at_ranks,
)
from searchtrail.operators.ranking import filter_top_ranks
from searchtrail.operators.retrieval import top_k_by_total_score
from searchtrail.operators.sequence import add_sequence_columns, add_global_row_number
from searchtrail.operators.series import fill_gaps
from searchtrail.operators.similarity import _find_candidate_pairs, find_similar_sets
from searchtrail.operators.skew import detect_hot_keys
from tests.helpers import (
    assert_same_rows,
    create_df,
    plan_text,
    session_settings,
    to_sorted_tuples,
)


def skewed_rows(seed: int, count: int, hot_keys: list) -> list[tuple]:
    rng = random.Random(seed)
    keys = hot_keys * 12 + list("abcdefgh") + [None, f"only-{seed}"]
    return [(rng.choice(keys), rng.choice([None, *range(40)])) for _ in range(count)]


def test_hot_key_detection_skips_small_inputs(spark):
    assert not detect_hot_keys(create_df(spark, [("hot",)] * 100, "key string"), "key")


def test_detects_only_keys_above_skew_threshold(spark, as_if_huge):
    df = create_df(spark, skewed_rows(1, 600, ["hot", None]), "key string, x int")
    hashes_df = create_df(spark, [("hot",), (None,)], "key string").select(
        xxhash64("key")
    )
    assert detect_hot_keys(df, "key") == {row[0] for row in hashes_df.collect()}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark, as_if_huge, how):
    left = create_df(
        spark,
        skewed_rows(1, 150, ["a", "both", "unmatched", None]),
        "key string, x int",
    )
    right = create_df(
        spark, skewed_rows(2, 150, ["b", "both", "unasked", None]), "key string, y int"
    )
    assert_same_rows(skew_join(left, right, "key", how), left.join(right, "key", how))


@pytest.mark.parametrize("how", ["left", "left_anti"])
@pytest.mark.parametrize("key", [["key"], ["key", "x"]])
def test_sparse_join_preserves_null_keys_and_duplicates(spark, as_if_huge, how, key):
    left = create_df(
        spark, skewed_rows(1, 40, ["a", "", None]) * 2, "key string, x int"
    )
    right = create_df(
        spark, skewed_rows(1, 8, ["a", "", None]) * 2, "key string, x int"
    )
    right = right.select(*key, lit(1).alias("y"))
    for right_variant in (right, right.limit(0)):
        joined_df = skew_join(left, right_variant, key, how, sparse=True)
        assert_same_rows(joined_df, left.join(right_variant, key, how))


def test_incorrect_hot_key_hints_do_not_change_left_join_result(spark, as_if_huge):
    left = create_df(spark, [("a", 1), ("b", 2), (None, 3)], "key string, x int")
    right = create_df(spark, [("a", 4)], "key string, y int")
    key_hashes = frozenset(row[0] for row in left.select(xxhash64("key")).collect())
    joined_df = skew_join(
        left, right, "key", "left", left_heavy=key_hashes, right_heavy=key_hashes
    )
    assert_same_rows(joined_df, left.join(right, "key", "left"))


@pytest.mark.parametrize("heavy_side", [0, 1])
def test_skew_join_spreads_duplicate_rows_across_partitions(
    spark, as_if_huge, heavy_side
):
    sides = [create_df(spark, [("hot", 0)], "key string, y int")]
    sides.insert(heavy_side, create_df(spark, [("hot", 1)] * 4000, "key string, x int"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = skew_join(*sides, "key", "left")
        partition_sizes = Counter(
            row[0] for row in joined_df.select(spark_partition_id()).collect()
        )
    assert partition_sizes.total() == 4000 and max(partition_sizes.values()) < 1300


def test_fan_out_join_matches_chained_left_joins(spark, as_if_huge):
    base_df = create_df(spark, skewed_rows(1, 60, ["a", None]), "key string, x int")
    first_df = create_df(spark, skewed_rows(2, 60, ["a", "b"]), "key string, y int")
    second_df = create_df(
        spark, skewed_rows(3, 60, ["c", "unasked"]), "key string, z int"
    )
    expected = base_df.join(first_df, "key", "left").join(second_df, "key", "left")
    assert_same_rows(fan_out_join(base_df, [first_df, second_df], "key"), expected)


def test_deduplicated_skew_join_removes_duplicates_on_both_sides(spark, as_if_huge):
    left = create_df(spark, [("hot", 1)] * 3000 + [("lonely", 2)], "key string, x int")
    right = create_df(spark, [("hot", 3), ("hot", 4)] * 1500, "key string, y int")
    expected = [("hot", 1, 3), ("hot", 1, 4), ("lonely", 2, None)]
    assert_same_rows(deduplicated_skew_join(left, right, "key", "left"), expected)


def test_broadcast_lookup_join_is_not_salted(spark, as_if_huge):
    df = create_df(spark, skewed_rows(1, 150, ["a"]), "key string, x int")
    lookup_df = create_df(spark, [("a", 1)], "key string, y int")
    assert "_left_slice" in plan_text(lookup_join(df, lookup_df, "key"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1MB"}):
        plan = plan_text(lookup_join(df, lookup_df, "key"))
    assert "BroadcastHashJoin" in plan and "_left_slice" not in plan


def test_hot_key_rows_are_numbered_across_partitions(spark, as_if_huge):
    df = create_df(spark, [("hot", 1)] * 4000, "key string, x int")
    sequenced_df = add_sequence_columns(df, "key", ["x"]).withColumn(
        "task", spark_partition_id()
    )
    rows = sequenced_df.collect()
    assert sorted(row.sequence_number for row in rows) == list(range(1, 4001))
    assert max(Counter(row.task for row in rows).values()) < 1000


@pytest.mark.parametrize("heavy", [None, frozenset()], ids=["measured", "none"])
def test_ordered_output_is_sorted_by_key_and_sequence_number(spark, as_if_huge, heavy):
    df = create_df(spark, skewed_rows(3, 300, ["hot"]), "key string, x int")
    rows = add_sequence_columns(df, "key", ["x"], heavy=heavy, ordered=True).collect()
    sort_keys = [(row.key or "", row.sequence_number) for row in rows]
    assert len(set(sort_keys)) == 300 and sort_keys == sorted(sort_keys)


def test_sequence_columns_with_hot_keys_match_plain_window(spark, as_if_huge):
    rng = random.Random(3)
    rows = [
        (key, x, 7 if x == 3 else None) for key, x in skewed_rows(3, 500, ["hot", None])
    ]
    rows += [("copies", 5, None)] * 200
    rng.shuffle(rows)
    df = create_df(spark, rows, "key string, x int, rare int")
    window = Window.partitionBy("key").orderBy(asc_nulls_last("x"))
    expected = df.select(
        "*",
        row_number().over(window),
        lag("x").over(window),
        lead("x").over(window),
        F.last("rare", True).over(window),
    )
    sequenced_df = add_sequence_columns(
        df,
        "key",
        ["x"],
        previous={"p": "x"},
        following={"f": "x"},
        latest={"l": "rare"},
    )
    assert len(detect_hot_keys(df, "key")) == 3
    assert_same_rows(sequenced_df, expected)


def test_global_row_numbers_have_no_gaps(spark, as_if_huge):
    ranked_df = add_global_row_number(spark.range(300), [desc("id")], "place")
    assert_same_rows(ranked_df, [(value, 300 - value) for value in range(300)])


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("strict", [False, True])
def test_asof_join_matches_brute_force(spark, as_if_huge, forward, strict):
    left_rows = skewed_rows(4, 120, ["hot"])
    right_rows = [
        (key, time, n) for n, (key, time) in enumerate(skewed_rows(5, 80, ["hot"]))
    ]
    direction = -1 if forward else 1

    def find_nearest(key, time):
        if key is None or time is None:
            return None
        candidates = [
            (t * direction, n)
            for k, t, n in right_rows
            if k == key and t is not None and (time - t) * direction >= strict
        ]
        return max(candidates)[1] if candidates else None

    joined_df = asof_join(
        create_df(spark, left_rows, "key string, time int"),
        create_df(spark, right_rows, "key string, time int, n int"),
        "key",
        "time",
        forward=forward,
        strict=strict,
    )
    assert_same_rows(
        joined_df.select("key", "time", "match.n"),
        [(*r, find_nearest(*r)) for r in left_rows],
    )


def test_top_ranks_keep_all_ties(spark):
    scores_df = create_df(spark, enumerate([9, 9, 7, 7, 7, 5, 1]), "id int, score int")
    assert to_sorted_tuples(
        filter_top_ranks(scores_df, "score", 2).select("id", "rnk")
    ) == [
        (0, 1),
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 2),
    ]


def test_percentiles_are_exact_over_any_range(spark):
    rng = random.Random(6)
    groups = {
        "wide": [rng.randrange(-(2**62), 2**62) for _ in range(200)],
        "one band": [10**12 + rng.randrange(50) for _ in range(101)],
        None: [rng.randrange(-3, 4) for _ in range(100)],
        "single": [7],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = create_df(spark, [*rows, ("no values", None)], "name string, value bigint")
    actual = get_values_at_ranks(
        df, ["name"], "value", {f"p{p}": nearest_rank(p) for p in (1, 95, 100)}
    )
    assert_same_rows(
        actual,
        [
            (
                name,
                *[sorted(values)[-(-p * len(values) // 100) - 1] for p in (1, 95, 100)],
            )
            for name, values in groups.items()
        ],
    )
    assert_same_rows(
        median_by_group(df, ["name"], "value", "median"),
        [(name, float(statistics.median(values))) for name, values in groups.items()],
    )


def test_fills_gaps_spanning_decades(spark):
    first, last = date(1970, 1, 1), date(2024, 3, 1)
    filled_df = fill_gaps(
        create_df(spark, [(first, 2), (last, 3)], "day date, n bigint"), "day", DAY
    )
    num_days = (last - first).days + 1
    totals = filled_df.selectExpr("count(*)", "count(DISTINCT day)", "sum(n)").first()
    assert tuple(totals) == (num_days, num_days, 5)


def test_gap_spanning_centuries_is_filled_across_partitions(spark):
    df = create_df(
        spark, [(date(1, 1, 1), 1), (date(2024, 3, 1), 1)], "day date, n bigint"
    )
    counts_df = fill_gaps(df, "day", DAY).groupBy(spark_partition_id()).count()
    partition_sizes = [row["count"] for row in counts_df.collect()]
    assert sum(partition_sizes) == date(2024, 3, 1).toordinal()
    assert max(partition_sizes) < sum(partition_sizes) / 3


@pytest.mark.parametrize("large_size", [0, 12, 100])
def test_cooccurrences_are_independent_of_large_basket_threshold(spark, large_size):
    rng = random.Random(7)
    items = [f"item-{i:02d}" for i in range(60)]
    sizes = [55, 40, 30, 30, 14] + [rng.randrange(1, 6) for _ in range(90)]
    baskets = [rng.sample(items, size) for size in sizes]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    item_counts = Counter(item for basket in baskets for item in basket)
    expected = []
    for item in items:
        ranked = sorted(
            (-n, b) for (a, b), n in pair_counts.items() if a == item and n >= 2
        )
        for rank, (neg_count, other) in enumerate(ranked[:5], start=1):
            jaccard = -neg_count / (item_counts[item] + item_counts[other] + neg_count)
            expected.append((item, rank, other, -neg_count, jaccard))
    rows = [(str(i), item) for i, basket in enumerate(baskets) for item in basket]
    actual = find_top_cooccurrences(
        create_df(spark, rows, "basket string, item string"), 5, large_size
    )
    assert_same_rows(actual, expected)


def test_itemsets_respect_max_size_for_large_duplicate_baskets(spark):
    rows = [(basket, f"word-{item:02d}") for basket in range(3) for item in range(35)]
    df = create_df(spark, rows, "basket int, item string")
    grouped = frequent_itemsets(df, 3, Fraction(1, 2000), 4).groupBy(
        F.size("items"), "support"
    )
    assert to_sorted_tuples(grouped.count()) == [
        (2, 3, 595),
        (3, 3, 6545),
        (4, 3, 52360),
    ]


def test_similar_sets_have_high_recall_and_no_false_positives(spark):
    rng = random.Random(8)
    sets = defaultdict(set)
    for i in range(400):
        sets[f"set-{i:03d}"] = {0, *rng.sample(range(1, 30), rng.randrange(1, 5))}
    true_pairs = {
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(
            sorted(name for name in sets if len(sets[name]) >= 3), 2
        )
        if 2 * len(sets[a] & sets[b]) >= len(sets[a] | sets[b])
    }
    rows = [(name, item) for name, items in sets.items() for item in items]
    actual = to_sorted_tuples(
        find_similar_sets(create_df(spark, rows, "name string, item int"))
    )
    assert len(actual) == len(set(actual)) >= 0.98 * len(true_pairs)
    assert {pair for pair in true_pairs if pair[3] == 1} <= set(actual) <= true_pairs


def test_cooccurrence_counts_are_exact_for_many_large_overlapping_baskets(spark):
    membership = np.random.default_rng(1).random((200, 2000)) < 0.95
    pair_counts = membership.T.astype(float) @ membership
    np.fill_diagonal(pair_counts, 0)
    expected = [
        (item, rank, other, int(pair_counts[item, other]))
        for item, top_items in enumerate(
            np.argsort(-pair_counts, kind="stable")[:, :5].tolist()
        )
        for rank, other in enumerate(top_items, start=1)
    ]
    df = create_df(spark, np.argwhere(membership).tolist(), "basket int, item int")
    assert_same_rows(find_top_cooccurrences(df, 5).drop("jaccard"), expected)


def test_tiled_join_spreads_hot_key_pairs_across_all_partitions(spark):
    df = spark.range(3010).selectExpr("greatest(id, 2999) AS key", "id")
    pairs_df = tiled_join(df, df.toDF("key", "other"), "key")
    partition_sizes = [
        n for _, n in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3000**2 + 10
    assert len(partition_sizes) == 8 and max(partition_sizes) < 0.25 * sum(
        partition_sizes
    )


def test_top_k_by_total_score_matches_brute_force(spark):
    rng = random.Random(3)
    postings = [
        (key, item, rng.random())
        for key in range(6)
        for item in range(key, 300, key + 1)
    ]
    query_keys = [
        (query, key)
        for query in range(20)
        for key in rng.sample(range(7), 1 + query % 4)
    ]
    direct_scores = [(query, 299, 0.5) for query in range(21)]
    totals = defaultdict(Counter)
    for query, item, score in direct_scores + [
        (q, i, s) for q, k in query_keys for j, i, s in postings if j == k
    ]:
        totals[query][item] += score
    actual = top_k_by_total_score(
        create_df(spark, query_keys, "query int, key int"),
        create_df(spark, postings, "key int, item int, score double"),
        create_df(spark, direct_scores, "query int, item int, score double"),
        top=2,
    )
    expected = [
        (query, *hit) for query in totals for hit in totals[query].most_common(2)
    ]
    assert_same_rows(actual.select("query", "item", "score"), expected)


def test_large_bucket_candidate_pairs_are_unique_and_span_all_partitions(spark):
    df = spark.range(2000).selectExpr(
        "id AS content", "3 AS size", "array(7L, 8L) AS keys"
    )
    partition_sizes = dict(
        to_sorted_tuples(
            _find_candidate_pairs(df).groupBy(spark_partition_id()).count()
        )
    )
    assert (
        sum(partition_sizes.values()) == 2000 * 1999 // 2 and len(partition_sizes) == 8
    )


def test_single_huge_basket_is_not_expanded_into_pairs(spark):
    huge_basket_df = spark.range(300_000).selectExpr("0 AS basket", "id AS item")
    df = huge_basket_df.union(
        create_df(spark, [(1, 5), (1, 9)], "basket int, item long")
    )
    assert to_sorted_tuples(find_top_cooccurrences(df, 5)) == [
        (5, 1, 9, 2, 1.0),
        (9, 1, 5, 2, 1.0),
    ]
