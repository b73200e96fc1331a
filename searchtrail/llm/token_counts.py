"""Token counting with a unigram vocabulary (Kudo, 2018), without materializing the tokens.

An Aho-Corasick automaton finds the pieces that end at each character. The Viterbi pass stores only
the best score and its piece count at each position, so it needs no lattice or backtracking. Each
distinct word in a block of text is processed once, and no shuffle is required.
"""

import math
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from searchtrail.llm import ragged
from searchtrail.llm.documents import select_id_and_text, map_batches
from searchtrail.llm.pretokens import split_texts, iter_words, iter_word_blocks

# SentencePiece's space marker, and the unknown-character penalty subtracted from the lowest score.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens``, the piece count of the best segmentation, for each row.

    Pieces, scores and normalization rules come from a SentencePiece model file, which is treated
    as a unigram model regardless of how it was trained.

    BOS and EOS tokens are not counted, so null or empty texts have 0 tokens. Long texts are not
    truncated. Rows are counted independently, including those with null or duplicate ids. Other
    columns are ignored. Empty input produces empty output.
    """
    count_partition = partial(_count_batches, proto=Path(model_path).read_bytes())
    return map_batches(
        select_id_and_text(docs), count_partition, "doc_id long, n_tokens long"
    )


class PieceCounter:
    """Counts pieces using the unigram tokenizer's segmentation rules.

    Scores are accumulated in double precision. A path is replaced only by one with a strictly
    higher score, so ties favor the longest final piece. With ``byte_fallback``, an unknown
    character counts as one token per byte; otherwise, a run of unknown characters counts as one.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        self._characters = {piece for piece in scores if len(piece) == 1}

    def count(self, word: str) -> int:
        best_scores = [0.0] + [-math.inf] * len(word)
        piece_counts = [0] * len(best_scores)
        unknown_run_end = -1
        # Matches are ordered by end position, then by descending length.
        for last_pos, (length, score, n_pieces) in self._matches(word):
            end = last_pos + 1
            start = end - length
            if (path_score := best_scores[start] + score) > best_scores[end]:
                if n_pieces is None:
                    n_pieces = start != unknown_run_end
                    unknown_run_end = end
                best_scores[end], piece_counts[end] = (
                    path_score,
                    piece_counts[start] + n_pieces,
                )
        return piece_counts[-1]

    def _matches(self, word: str):
        matches = self._automaton.iter(word)
        if self._characters.issuperset(word):
            return matches
        unknown_matches = [
            (
                pos,
                (
                    1,
                    self._unknown_score,
                    len(char.encode()) if self._byte_fallback else None,
                ),
            )
            for pos, char in enumerate(word)
            if char not in self._characters
        ]
        return sorted([*matches, *unknown_matches], key=lambda match: match[0])


def get_piece_scores(model: SentencePieceProcessor) -> dict[str, float]:
    """Return the score of each piece, excluding control, unknown, unused and byte pieces."""
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    return {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(check(piece_id) for check in special_checks)
    }


def _count_batches(
    batches: Iterator[pa.RecordBatch], proto: bytes
) -> Iterator[pa.RecordBatch]:
    model = SentencePieceProcessor(model_proto=proto)
    scores = get_piece_scores(model)
    counter = PieceCounter(
        scores, byte_fallback=model.is_byte(model.piece_to_id("<0x00>"))
    )
    # Words can be segmented independently as long as no piece crosses a word boundary.
    can_split_words = SPACE_MARK in scores and not any(
        SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in scores
    )

    def pretokenize(texts: pa.Array) -> pa.ListArray:
        normalized = pa.array(map(model.normalize, texts.to_pylist()), pa.string())
        if can_split_words:
            return _split_words(normalized)
        return ragged.as_lists(normalized, np.arange(len(normalized) + 1))

    for block in iter_word_blocks(batches, pretokenize):
        counts = np.fromiter(map(counter.count, iter_words(block.words)), np.int32)
        for part in block.parts():
            totals = ragged.sum_sequences(counts[part.slots], part.offsets)
            yield pa.record_batch({"doc_id": part.doc_ids, "n_tokens": totals})


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Split texts before each run of space markers."""
    data, text_offsets = ragged.from_binary(texts)
    byte0, byte1, byte2 = SPACE_MARK.encode()
    marker_positions = np.flatnonzero(
        (data[:-2] == byte0) & (data[1:-1] == byte1) & (data[2:] == byte2)
    )
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[marker_positions] = True
    is_word_start[marker_positions + 3] = False
    is_word_start[text_offsets] = True
    return split_texts(data, text_offsets, is_word_start)
