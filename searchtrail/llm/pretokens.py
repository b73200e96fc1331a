"""Pre-tokenization: split texts into independently tokenized words and dictionary-encode them.

Words repeat so often that the distinct words in a block of text are a small fraction of the total.
The tokenization operators therefore run their expensive steps on the distinct words only.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from searchtrail.llm import ragged
from searchtrail.llm.documents import release_memory, slice_text_batches

# The split pattern of byte-level BPE vocabularies, which ``split_pretokens`` implements.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# One representative of each character class in the pattern: letter, number, other and whitespace.
_CLASS_REPRESENTATIVES = "a1!\n"
_WHITESPACE_CLASS = _CLASS_REPRESENTATIVES.index("\n")
_code_point_class_cache: dict[int, int] = {}

# A task uses about four times this much memory per block.
BLOCK_BYTES = 32 << 20
_WORDS_PER_PART = 1 << 16
_WORD_BATCH_SIZE = 1024


class Block(NamedTuple):
    """A dictionary-encoded batch of documents, with their distinct ``words`` as the dictionary."""

    doc_ids: pa.Array
    words: pa.Array
    slots: np.ndarray
    """The index into ``words`` for each word position."""
    offsets: np.ndarray
    """The start offset of each document in ``slots``."""

    def parts(self) -> Iterator["Block"]:
        """Yield the documents in smaller blocks that share the same ``words`` dictionary."""
        for start, end in ragged.iter_chunk_ranges(self.offsets, _WORDS_PER_PART):
            offsets = self.offsets[start : end + 1]
            word_indices = self.slots[offsets[0] : offsets[-1]]
            yield Block(
                self.doc_ids[start:end], self.words, word_indices, offsets - offsets[0]
            )


def split_pretokens(texts: pa.Array) -> pa.ListArray:
    """Return the matches of ``SPLIT_PATTERN`` in each text, vectorized over all texts."""
    data, text_offsets = ragged.from_binary(texts)
    size, classes = len(data), _classify_bytes(data)
    is_text_start = np.zeros(size + 1, bool)
    is_text_start[text_offsets] = True
    is_start = is_text_start.copy()
    is_start[1:size] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word; if it is a space, it prefixes the word.
    is_whitespace = classes == _WHITESPACE_CLASS
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:size]
    )
    is_start[last_whitespace + 1] = data[last_whitespace] != ord(" ")
    while (is_continuation := data[last_whitespace] >> 6 == 0b10).any():
        last_whitespace -= is_continuation
    is_start[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:size])
    for suffix in _CONTRACTIONS:
        ends = apostrophes + 1
        for letter in suffix:
            ends = ends[~is_text_start[ends]]
            ends = ends[data[ends] == letter] + 1
        is_start[ends - len(suffix)] = False
        is_start[ends] = True
    return split_texts(data, text_offsets, is_start)


def split_texts(
    data: np.ndarray, text_offsets: np.ndarray, is_start: np.ndarray
) -> pa.ListArray:
    """Split each text into words, given a mask of the bytes that start a word or a text."""
    word_offsets = np.flatnonzero(is_start)
    words = ragged.as_binary(data, word_offsets).view(pa.string())
    return ragged.as_lists(words, np.searchsorted(word_offsets, text_offsets))


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return each byte's character class as an index into ``_CLASS_REPRESENTATIVES``."""
    ascii_table = _classify_code_points(range(0x80)).tobytes() + bytes(0x80)
    classes = np.frombuffer(bytearray(data).translate(ascii_table), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    classes[non_ascii] = _classify_code_points(distinct.tolist())[inverse][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return classes


def _classify_code_points(code_points: Sequence[int]) -> np.ndarray:
    """Classify each code point by the class representative that ``tokenizers`` groups it with.

    Other regex engines use other Unicode versions and would split newly added letters differently.
    """
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for code_point in set(code_points).difference(_code_point_class_cache):
        _code_point_class_cache[code_point] = [
            len(pre_tokenize(char + chr(code_point))) for char in _CLASS_REPRESENTATIVES
        ].index(1)
    return np.array(
        [_code_point_class_cache[code_point] for code_point in code_points], np.uint8
    )


def iter_word_blocks(
    batches: Iterable[pa.RecordBatch],
    pre_tokenize: Callable[[pa.Array], pa.ListArray],
    block_bytes: int = BLOCK_BYTES,
) -> Iterator[Block]:
    """Group ``doc_id`` and ``text`` rows into blocks of about ``block_bytes``, preserving order."""
    buffer, buffered_bytes = [], 0
    for batch in slice_text_batches(batches):
        buffer.append((batch["doc_id"], pre_tokenize(batch["text"])))
        buffered_bytes += batch.nbytes
        if buffered_bytes >= block_bytes:
            yield _flush_block(buffer)
            buffered_bytes = 0
    if buffer:
        yield _flush_block(buffer)


def _flush_block(buffer: list[tuple[pa.Array, pa.ListArray]]) -> Block:
    """Build a block from the buffer, clearing the buffer as early as possible to free memory."""
    doc_ids = pa.concat_arrays([ids for ids, _ in buffer])
    lengths = np.concatenate([texts.value_lengths() for _, texts in buffer])
    encoded = (
        pa.chunked_array([texts.values for _, texts in buffer])
        .dictionary_encode()
        .chunks
    )
    encoded = encoded or [pa.array([], pa.string()).dictionary_encode()]
    buffer.clear()
    release_memory()
    words = encoded[0].dictionary
    word_indices = np.concatenate([chunk.indices for chunk in encoded])
    encoded.clear()
    release_memory()
    return Block(doc_ids, words, word_indices, ragged.lengths_to_offsets(lengths))


def iter_words(words: pa.Array) -> Iterator[str]:
    """Yield each word, converting to Python strings in small batches to limit memory use."""
    for start in range(0, len(words), _WORD_BATCH_SIZE):
        yield from words[start : start + _WORD_BATCH_SIZE].to_numpy(
            zero_copy_only=False
        )


def assemble(block: Block) -> pa.RecordBatch:
    """Build ``doc_id`` and ``ids`` rows from a block whose words were replaced by token id lists."""
    ids_by_position = block.words.take(block.slots)
    token_ids = ragged.as_lists(
        ids_by_position.values, ids_by_position.offsets.to_numpy()[block.offsets]
    )
    return pa.record_batch({"doc_id": block.doc_ids, "ids": token_ids})
