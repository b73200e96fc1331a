"""Test the containment search against a brute-force comparison of all item-document pairs."""

import random

import pytest

from searchtrail.llm.decontamination import drop_contaminated, flag_contamination
from searchtrail.llm.queries import benchmark_contamination
from tests.helpers import assert_same_rows, create_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    generate_text,
    read_sample_rows,
    shingles,
)


def create_benchmark_df(spark, items):
    return create_df(spark, items, "item_id long, text string")


def brute_force_contamination(rows, items, threshold=0.8):
    shingled_items = [(item_id, set(shingles(text))) for item_id, text in items]
    for doc_id, text in rows:
        doc_shingles = set(shingles(text))
        scores = [
            (item_id, len(item_shingles & doc_shingles) / len(item_shingles))
            for item_id, item_shingles in shingled_items
            if item_shingles
        ]
        matches = [
            (item_id, containment)
            for item_id, containment in scores
            if containment >= threshold
        ]
        item_ids = sorted({item_id for item_id, _ in matches} - {None})
        yield doc_id, bool(matches), item_ids, max(
            (containment for _, containment in matches), default=0.0
        )


@pytest.mark.parametrize(
    "threshold, index_shingles", [(0.8, 10**6), (0.5, 1500), (1.0, 10**6)]
)
def test_detects_items_of_all_sizes_near_threshold(spark, threshold, index_shingles):
    rng = random.Random(1)
    items = [
        (i, generate_text(i, rng.choice([5, 6, 9, 14, 20, 40, 64, 300])))
        for i in range(60)
    ]
    leaked_texts = [
        replace_random_words(rng.choice(items)[1], seed, rng.randint(0, 3))
        for seed in range(400)
    ]
    rows = [
        (i, f"{generate_text(1000 + i, 300)}.\n{text.upper()}, end")
        for i, text in enumerate(leaked_texts)
    ]
    options = {"threshold": threshold, "index_shingles": index_shingles}
    flagged_df = flag_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, items), **options
    )
    assert_same_rows(flagged_df, brute_force_contamination(rows, items, threshold))


def test_edge_case_documents_and_items(spark):
    items = [
        (1, None),
        (2, ""),
        (3, "word"),
        (4, generate_text(9, 20)),
        (4, generate_text(9, 20)),
    ]
    items += [
        (None, generate_text(11, 30)),
        (5, generate_text(2499, 60)),
        (5, "la " * 50),
    ]
    documents_df = create_documents_df(spark, EDGE_CASE_ROWS)
    benchmark_df = create_benchmark_df(spark, items)
    expected = list(brute_force_contamination(EDGE_CASE_ROWS, items))
    assert_same_rows(flag_contamination(documents_df, benchmark_df), expected)
    clean_rows = [row for row, result in zip(EDGE_CASE_ROWS, expected) if not result[1]]
    assert len(clean_rows) == len(EDGE_CASE_ROWS) - 5
    assert_same_rows(
        drop_contaminated(documents_df, benchmark_df),
        create_documents_df(spark, clean_rows),
    )


@pytest.mark.parametrize(
    "rows, items", [([], [(1, generate_text(1, 9))]), ([(1, generate_text(1, 9))], [])]
)
def test_empty_tables(spark, rows, items):
    flagged_df = flag_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    assert_same_rows(flagged_df, brute_force_contamination(rows, items))


def test_sample_corpus(spark, medium_data):
    expected = list(
        brute_force_contamination(
            read_sample_rows(medium_data), read_sample_rows(medium_data, "benchmark")
        )
    )
    assert any(row[1] for row in expected)
    formatted_rows = [
        (i, is_contaminated, ",".join(map(str, item_ids)), max_score)
        for i, is_contaminated, item_ids, max_score in expected
    ]
    assert_same_rows(benchmark_contamination(spark, medium_data), formatted_rows)
