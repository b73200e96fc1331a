"""Test pre-tokenization, BPE merges and the distinct-word shuffle against tiktoken."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from searchtrail.llm import bpe
from searchtrail.llm.bpe import (
    decode_documents,
    encode_documents,
    merge_word,
    read_ranks,
)
from searchtrail.llm.documents import map_batches, spool_batches
from searchtrail.llm.pretokens import SPLIT_PATTERN, split_pretokens
from searchtrail.llm.queries import bpe_round_trip, get_vocabulary_path
from tests.helpers import assert_same_rows, create_df, plan_text, session_settings
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, read_sample_rows


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(get_vocabulary_path("byte_bpe_50k.tiktoken"))


def reference_encoding(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.text("  \n\t  \x1c'''stremvldé東7٣!🙂", max_size=12), max_size=5))
def test_pretokens_match_split_pattern(texts):
    pretokens = split_pretokens(pa.array(texts, pa.string())).to_pylist()
    assert pretokens == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_recent_and_unassigned_code_points_split_like_tiktoken(ranks):
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    # The contraction is a separate token after a letter or number, but not after a symbol.
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    words = split_pretokens(pa.array([text])).values.to_pylist()
    encode_word = reference_encoding(ranks, r"[\s\S]+").encode_ordinary
    ids = [token for word in words for token in encode_word(word)]
    assert np.array_equal(ids, reference_encoding(ranks).encode_ordinary(text))


def test_merge_tie_breaking_matches_tiktoken(ranks):
    word_encoding = reference_encoding(ranks, r"[\s\S]+")

    @settings(max_examples=500, deadline=None)
    @given(st.text("aaabethö= 0", min_size=1, max_size=40))
    def assert_merge_matches(word):
        assert merge_word(word.encode(), ranks) == word_encoding.encode_ordinary(word)

    assert_merge_matches()


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_cases_match_tiktoken_and_round_trip(spark, name):
    ranks = read_ranks(get_vocabulary_path(name))
    encoded_df = encode_documents(
        create_documents_df(spark, EDGE_CASE_ROWS).coalesce(2), ranks, block_bytes=100
    )
    encode = reference_encoding(ranks).encode_ordinary
    assert_same_rows(
        decode_documents(encoded_df, ranks).selectExpr(
            "doc_id", "ids", "string(decoded)"
        ),
        [(doc_id, encode(text or ""), text or "") for doc_id, text in EDGE_CASE_ROWS],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_tables_without_words(spark, ranks, rows):
    assert_same_rows(
        encode_documents(create_documents_df(spark, rows), ranks),
        [(i, []) for i, _ in rows],
    )


def test_only_words_and_their_ids_are_shuffled(spark, ranks):
    plan = plan_text(
        encode_documents(create_documents_df(spark, EDGE_CASE_ROWS[:6]), ranks)
    )
    assert plan.count("Exchange") == 2


def test_unknown_ids_decode_to_null(spark, ranks):
    rows = [(1, None), (2, [64, 99_999]), (3, [64, None]), (4, []), (5, [64, 65])]
    encoded_df = create_df(spark, rows, "doc_id int, ids array<int>").coalesce(1)
    decoded_df = decode_documents(
        encoded_df.selectExpr("*", "0 AS id", "0 AS token", "0 AS length"), ranks
    )
    assert_same_rows(decoded_df.drop("decoded"), rows)
    assert_same_rows(
        decoded_df.selectExpr("doc_id", "string(decoded)"),
        [(1, None), (2, None), (3, None), (4, ""), (5, "ab")],
    )


@pytest.mark.parametrize("batch_rows", [1, 3, 1000])
def test_decodes_without_shuffle_for_any_batch_size(
    spark, as_if_huge, ranks, batch_rows
):
    rows = [(7, [64 + i for i in range(size)]) for size in (0, 3, 3, 0, 0, 10, 1, 2, 0)]
    encoded_df = create_df(spark, rows, "doc_id long, ids array<int>").coalesce(1)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        decoded_df = decode_documents(encoded_df, ranks).selectExpr(
            "doc_id", "ids", "string(decoded)"
        )
        plan = plan_text(decoded_df)
        assert_same_rows(
            decoded_df,
            [(*row, reference_encoding(ranks).decode(row[1])) for row in rows],
        )
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 1
    assert decode_documents(encoded_df.limit(0), ranks).collect() == []


def test_workers_consume_all_input_before_yielding_output(spark, ranks, monkeypatch):
    def checked_map_batches(df, func, schema):
        def checked_func(batches):
            input_exhausted = []

            def iter_input():
                yield from batches
                input_exhausted.append(True)

            for batch in func(iter_input()):
                if not input_exhausted:
                    raise RuntimeError("Output began before the input had ended.")
                yield batch

        return map_batches(df, checked_func, schema)

    monkeypatch.setattr(bpe, "map_batches", checked_map_batches)
    rows = [(i, f"word {i}") for i in range(6)]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        encoded_df = encode_documents(
            create_documents_df(spark, rows).coalesce(1), ranks, block_bytes=1
        )
        decoded_df = decode_documents(encoded_df, ranks)
        assert_same_rows(decoded_df.selectExpr("doc_id", "string(decoded)"), rows)


@pytest.mark.parametrize("memory_bytes", [1, 1 << 20])
@pytest.mark.parametrize("count", [0, 1, 3])
def test_spooling_preserves_batches_in_memory_and_on_disk(memory_bytes, count):
    batches = [pa.record_batch({"ids": [[i, None], None, []]}) for i in range(count)]
    assert list(spool_batches(iter(batches), memory_bytes)) == batches


def test_vocabulary_must_cover_all_bytes(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        encode_documents(create_documents_df(spark, []), {b"a": 0})


def test_round_trip_digests(spark, small_data, ranks):
    encode = reference_encoding(ranks).encode_ordinary

    def build_expected_row(doc_id, text):
        ids = encode(text)
        parts = " ".join(map(str, ids)), text
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(part.encode()).hexdigest() for part in parts),
        )

    rows = read_sample_rows(small_data)
    assert_same_rows(
        bpe_round_trip(spark, small_data), [build_expected_row(*row) for row in rows]
    )
