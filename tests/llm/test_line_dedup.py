"""Tests for patience diff and line deduplication, checked against all earlier documents."""

from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from searchtrail.llm.line_dedup import deduplicate_lines, strip_duplicate_lines
from searchtrail.llm.patience import align
from searchtrail.llm.queries import deduplicated_lines, read_dataset
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_sample_rows,
)

A, B, C, D, E = (generate_text(seed, 12) for seed in range(5))


def text(*lines):
    return "\n".join(lines)


@settings(max_examples=500, deadline=None)
@given(st.text("abcdef", max_size=12), st.text("abcdef", max_size=12))
def test_alignment_is_a_common_subsequence(first, second):
    matches = align(first, second)
    assert all(first[i] == second[j] for i, j in matches)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(matches))
    assert len(align(first, first)) == len(first)


def test_alignment_prefers_unique_items_and_fills_gaps():
    assert align("}}}u", "u}}}") == [(3, 0)]
    assert align("1a}b}2", "3a}b}4") == [(1, 1), (2, 2), (3, 3), (4, 4)]
    assert align("xabc", "abcx") == [(1, 0), (2, 1), (3, 2)]


def test_removes_duplicate_blocks_from_later_documents(spark):
    rows = [
        (1, text(A, "}", B, "x = 1", "middle", "y = 2")),
        (2, text(C, f"  {A}\r", "", "}", B, "", "end")),
        (3, text(B, D, A)),
        (4, text(E, "}")),
        (5, text("x = 1", "changed", "y = 2")),
    ]
    assert_same_rows(
        deduplicate_lines(create_documents_df(spark, rows)),
        [
            (*rows[0], []),
            (2, text(C, "", "end"), [1, 2, 3, 4]),
            (3, D, [0, 2]),
            (*rows[3], []),
            (5, "changed", [0, 2]),
        ],
    )


@pytest.mark.parametrize("rare_holders", [3, 1000])
def test_keeps_only_first_occurrence_of_frequent_passage(
    spark, as_if_huge, rare_holders
):
    passage = text(A, "home page", "about us", "contact form", "log in")
    rows = [(i, text(generate_text(100 + i, 9), passage)) for i in range(200)]
    result = deduplicate_lines(
        create_documents_df(spark, rows), rare_holders=rare_holders
    )
    expected = [rows[0], *[(i, generate_text(100 + i, 9)) for i in range(1, 200)]]
    assert_same_rows(result.select("doc_id", "text"), expected)


@pytest.mark.parametrize("rare_holders", [3, 1000])
def test_removes_entire_duplicate_blocks_at_any_frequency(
    spark, as_if_huge, rare_holders
):
    rows, expected = [], []
    for i in range(200):
        unique_a = generate_text(100 + i, 9)
        unique_b = generate_text(300 + i, 9)
        texts = [
            text(A, "", B, "Bye."),
            text(unique_a, C, "Thanks."),
            text("x = 1", unique_b, "y = 2"),
        ]
        rows += enumerate(texts, 3 * i)
        expected += enumerate(["", unique_a, unique_b] if i else texts, 3 * i)
    result = deduplicate_lines(
        create_documents_df(spark, rows), rare_holders=rare_holders
    )
    assert_same_rows(result.select("doc_id", "text"), expected)


def test_removes_short_trailing_line_missed_by_alignment(spark):
    first_seen_separately = [A, "Bye.", text(A, "Bye."), text(B, A, "Bye.")]
    reordered = [text(C, "Thanks.", D, "one", E), text(D, "one", E, C, "Thanks.")]
    result = deduplicate_lines(
        create_documents_df(spark, list(enumerate(first_seen_separately + reordered)))
    )
    expected = [A, "Bye.", "Bye.", B, reordered[0], ""]
    assert_same_rows(result.select("doc_id", "text"), list(enumerate(expected)))


def test_deduplicates_short_boilerplate_but_keeps_coincidental_matches(
    spark, as_if_huge
):
    def make_body(i):
        return " and ".join(generate_text(100 + i, 30).split())

    endings = ["All rights reserved."] * 20 + ["Advertisement"] * 20
    endings += ["And."] * 25 + ["}"] * 25 + [text(*["Sing along"] * 30), "Sing along"]
    rows = [(i, text(make_body(i), ending)) for i, ending in enumerate(endings)]
    expected = [
        (i, make_body(i) if i < 40 and i % 20 else full_text) for i, full_text in rows
    ]
    assert_same_rows(
        deduplicate_lines(create_documents_df(spark, rows)).select("doc_id", "text"),
        expected,
    )


def test_handles_edge_case_rows(spark):
    longest_text = max((body or "" for _, body in EDGE_CASE_ROWS), key=len)
    reversed_text = text(*reversed(longest_text.split("\n")))
    docs = create_documents_df(
        spark,
        [*EDGE_CASE_ROWS, (20, text(reversed_text, A)), (None, generate_text(9, 80))],
    )
    deduplicated_df = strip_duplicate_lines(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated_df, create_documents_df(spark, [*EDGE_CASE_ROWS, (20, A)])
    )
    assert deduplicate_lines(create_documents_df(spark, [])).collect() == []


def test_keeps_shared_line_once_for_duplicate_doc_ids(spark):
    result = deduplicate_lines(
        create_documents_df(spark, [(1, text(A, B)), (1, text(A, C))])
    )
    assert sorted(row.removed_lines for row in result.collect()) == [[], [0]]


def test_removes_only_duplicate_lines_from_sample_corpus(spark, medium_data):
    result = deduplicate_lines(
        read_dataset(spark, medium_data), rare_holders=20
    ).collect()
    removed = {row.doc_id: set(row.removed_lines) for row in result}
    seen = {()}
    for doc_id, body in sorted(read_sample_rows(medium_data)):
        lines = [tuple(line.split()) for line in body.split("\n")]
        duplicates = {index for index, line in enumerate(lines) if line in seen}
        assert (
            {index for index in duplicates if len(lines[index]) >= 5}
            <= removed[doc_id]
            <= duplicates
        )
        seen.update(lines)
    assert deduplicated_lines(spark, medium_data).count() == len(removed)
