"""Tests for BagMinHash estimates and near-duplicate clusters, checked against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from searchtrail.llm import near_duplicates, ragged
from searchtrail.llm.bag_minhash import compute_signatures
from searchtrail.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from searchtrail.llm.queries import near_duplicate_classes
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    generate_text,
    read_sample_rows,
    shingles,
)


def weighted_jaccard(first: Counter, second: Counter) -> float:
    overlap = sum(
        min(first[item], second[item]) for item in first.keys() & second.keys()
    )
    return overlap and overlap / (first.total() + second.total() - overlap)


def brute_force_clusters(rows):
    bags = {doc_id: Counter(shingles(text, keep_short=True)) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in bags}
    for (a, a_text), (b, b_text) in combinations(rows, 2):
        if a_text == b_text or weighted_jaccard(bags[a], bags[b]) >= 0.8:
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    return [
        (i, min(members), len(members), i == min(members))
        for i, members in clusters.items()
    ]


def sign(bags: list[Counter], num_components: int) -> np.ndarray:
    elements = ragged.mix64(np.array([item for bag in bags for item in bag], np.uint64))
    weights = np.array([weight for bag in bags for weight in bag.values()], np.int64)
    return compute_signatures(
        elements,
        weights,
        ragged.lengths_to_offsets(list(map(len, bags))),
        num_components,
    )


@pytest.mark.parametrize(
    "first, second",
    [
        ({1: 1}, {1: 3}),
        ({1: 1000, 2: 7}, {1: 700, 2: 90, 3: 5}),
        ({1: 1_000_000}, {1: 900_000}),
        ({1: 5}, {2: 5}),
        (dict.fromkeys(range(9000), 1), dict.fromkeys(range(1000, 10_000), 1)),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(first, second):
    bags = [Counter(first), Counter(second)]
    num_components = 20_000
    signatures = sign(bags, num_components)
    similarity = weighted_jaccard(*bags)
    std_error = (similarity * (1 - similarity) / num_components) ** 0.5
    assert abs((signatures[0] == signatures[1]).mean() - similarity) <= 4 * std_error


def test_signature_is_independent_of_other_bags_in_batch():
    bag = Counter({1: 2, 2: 9, 3: 1})
    other_bags = [Counter(range(5000)), Counter()]
    signatures = sign([*other_bags, bag], 64)
    assert (signatures[2] == sign([bag], 64)[0]).all() and np.isinf(signatures[1]).all()


def test_clusters_match_brute_force_with_skewed_buckets(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_TEXTS", 16)
    rng = random.Random(1)
    base_text = generate_text(1, 120)
    texts = [
        replace_random_words(base_text, seed, rng.randint(1, 5)) for seed in range(120)
    ]
    chain = [generate_text(2, 200)]
    for seed in range(25):
        chain.append(replace_random_words(chain[-1], seed, 4))
    texts += chain + [generate_text(3, 40)] * 100
    texts += [
        f"{generate_text(4, 100)} {generate_text(100 + seed, 20)}" for seed in range(40)
    ]
    texts += ["la " * count for count in range(5, 200, 4)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert_same_rows(
        group_near_duplicates(create_documents_df(spark, rows)),
        brute_force_clusters(rows),
    )


def test_handles_edge_case_rows(spark):
    at_threshold = [
        (20, generate_text(20, 104)),
        (21, " ".join(generate_text(20, 104).split()[:84])),
    ]
    below_threshold = [
        (22, generate_text(22, 104)),
        (23, " ".join(generate_text(22, 104).split()[:83])),
    ]
    rows = [*EDGE_CASE_ROWS, (14, "WORD!"), *at_threshold, *below_threshold]
    singletons = [(i, i, 1, True) for i in (3, 5, 6, 7, 8, 9, 9, None, -12, 13, 22, 23)]
    empty_docs = [(1, 1, 3, True), (2, 1, 3, False), (None, 1, 3, False)]
    pairs = [(4, 4, 2, True), (14, 4, 2, False), (20, 20, 2, True), (21, 20, 2, False)]
    assert_same_rows(
        group_near_duplicates(create_documents_df(spark, rows)),
        singletons + empty_docs + pairs,
    )


def test_keeps_one_complete_row_per_cluster(spark):
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated_df, docs.distinct().filter("doc_id = 1 OR text <> ''")
    )


def test_handles_empty_input(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_sample_corpus_clusters_match_brute_force(spark, small_data):
    expected = brute_force_clusters(read_sample_rows(small_data))
    assert_same_rows(near_duplicate_classes(spark, small_data), expected)
