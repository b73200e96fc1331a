"""Vectorized tokenization, word hashing and shingle hashing over UTF-8 byte buffers."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from searchtrail.llm import ragged


def _build_byte_table(pattern: bytes) -> bytes:
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


# Lookup tables for word bytes: any non-whitespace byte, or letters, digits and non-ASCII bytes.
VISIBLE = _build_byte_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _build_byte_table(rb"[0-9A-Za-z\x80-\xFF]")

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and ``offsets`` groups the words by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def find_words(texts: pa.Array, byte_table: bytes) -> Words:
    """Tokenize each text into maximal runs of the bytes allowed by ``byte_table``."""
    data, text_offsets = ragged.from_binary(texts)
    in_word = np.frombuffer(b"\0" + data.tobytes().translate(byte_table) + b"\0", bool)
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    boundaries = prev_in_word != next_in_word
    boundaries[text_offsets] = True
    starts = np.flatnonzero(boundaries & next_in_word)
    ends = np.flatnonzero(boundaries & prev_in_word)
    return Words(data, starts, ends, np.searchsorted(starts, text_offsets))


def find_normalized_words(texts: pa.Array) -> Words:
    """Tokenize each text into lowercase words, dropping ASCII punctuation."""
    return find_words(pc.utf8_lower(texts), ALPHANUMERIC)


def word_strings(words: Words) -> pa.StringArray:
    boundaries = np.column_stack([words.starts, words.ends]).ravel()
    with_separators = ragged.as_binary(
        words.data, np.append(boundaries, len(words.data))
    )
    return with_separators.take(np.arange(0, len(with_separators), 2)).view(pa.string())


def word_hashes(words: Words) -> np.ndarray:
    """Return a 64-bit hash of each word, reading its bytes in 8-byte chunks."""
    padded = np.append(words.data, np.zeros(8, np.uint8))
    chunks = np.ndarray(len(words.data) + 1, "<u8", padded, strides=(1,))
    lengths = words.ends - words.starts
    hashes = chunks[words.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    long_indices = np.flatnonzero(lengths > 8)
    tail_offsets = ragged.lengths_to_offsets((lengths[long_indices] - 1) // 8)
    word_indices = long_indices[ragged.sequence_indices(tail_offsets)]
    starts = words.starts[word_indices] + 8 * (
        ragged.positions_in_sequence(tail_offsets) + 1
    )
    tail_chunks = (
        chunks[starts]
        & _LOW_BYTE_MASKS[np.minimum(words.ends[word_indices] - starts, 8)]
    )
    hashes[long_indices] += ragged.sequence_hashes(tail_chunks, tail_offsets)
    return ragged.hash_with_salt(hashes, lengths)


def shingle_hashes(
    texts: pa.Array, width: int, keep_short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash per shingle of ``width`` normalized words, and each text's hash offsets.

    A shorter text yields no shingles or, with ``keep_short``, one shingle of all its words.
    """
    words = find_normalized_words(texts)
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - width + 1, (word_counts > 0) & keep_short)
    # Zero-pad each text so that a short text's window does not overlap the next text.
    padded_starts = words.offsets[:-1] + width * np.arange(len(word_counts))
    padded = np.zeros(len(words.starts) + width * (len(word_counts) + 1), np.uint64)
    padded[ragged.concat_ranges(padded_starts, word_counts)] = word_hashes(words)
    windows = padded[:-width].copy()
    for shift in range(1, width):
        windows *= ragged.GOLDEN_GAMMA
        windows += padded[shift : shift - width]
    return ragged.mix64(
        windows[ragged.concat_ranges(padded_starts, shingle_counts)]
    ), ragged.lengths_to_offsets(shingle_counts)
