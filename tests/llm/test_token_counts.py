"""Tests for Viterbi token counts against the Hugging Face and SentencePiece unigram tokenizers."""

from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from searchtrail.llm.queries import unigram_token_counts, get_vocabulary_path
from searchtrail.llm.token_counts import PieceCounter, count_tokens, get_piece_scores
from tests.helpers import assert_same_rows, plan_text
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, read_sample_rows

MODEL = "piece_bpe_32k.model"

# A protobuf fragment that sets a SentencePiece model's type to unigram.
UNIGRAM_TYPE_OVERRIDE = b"\x12\x02\x18\x01"


def reference_model(scores, byte_fallback):
    # Give byte pieces the minimum score so they don't change the score of unknown characters.
    min_score = min(scores.values())
    fallback_pieces = ["\0unknown", *(f"<0x{byte:02X}>" for byte in range(256))]
    return Unigram(
        [*((piece, min_score) for piece in fallback_pieces), *scores.items()],
        0,
        byte_fallback,
    )


def reference_counts(rows):
    model = SentencePieceProcessor(model_file=get_vocabulary_path(MODEL))
    unigram = reference_model(get_piece_scores(model), True)
    return [
        (doc_id, len(unigram.tokenize(model.normalize(text or ""))))
        for doc_id, text in rows
    ]


@settings(max_examples=800, deadline=None)
@given(
    st.dictionaries(
        st.text("abcé", min_size=1, max_size=3),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    st.text("aabbcéx", max_size=14),
    st.booleans(),
)
def test_ties_and_unknown_characters_match_reference_tokenizer(
    scores, word, byte_fallback
):
    expected = len(reference_model(scores, byte_fallback).tokenize(word))
    assert PieceCounter(scores, byte_fallback).count(word) == expected


def test_breaks_ties_by_longest_final_piece():
    assert PieceCounter({"a": -1, "b": -1, "ab": -2}, False).count("ab") == 1
    assert (
        PieceCounter({"a": -1, "b": -1, "abc": -3, "d": -1, "cd": -2}, False).count(
            "abcd"
        )
        == 3
    )


def test_handles_edge_case_rows(spark):
    counts = count_tokens(
        create_documents_df(spark, EDGE_CASE_ROWS), get_vocabulary_path(MODEL)
    )
    assert_same_rows(counts, reference_counts(EDGE_CASE_ROWS))
    assert (
        count_tokens(
            create_documents_df(spark, []), get_vocabulary_path(MODEL)
        ).collect()
        == []
    )


def test_token_counts_match_sentencepiece(spark):
    proto = Path(get_vocabulary_path(MODEL)).read_bytes() + UNIGRAM_TYPE_OVERRIDE
    unigram = SentencePieceProcessor(model_proto=proto)
    texts = ["The quick brown fox.", "Größe und Übermut", "unbelievably, it's raining"]
    counts = count_tokens(
        create_documents_df(spark, enumerate(texts)), get_vocabulary_path(MODEL)
    )
    assert_same_rows(counts, enumerate(len(unigram.encode(text)) for text in texts))


def test_counts_sample_corpus_without_shuffle(spark, small_data):
    counts = unigram_token_counts(spark, small_data)
    assert_same_rows(counts, reference_counts(read_sample_rows(small_data)))
    assert "Exchange" not in plan_text(counts)
