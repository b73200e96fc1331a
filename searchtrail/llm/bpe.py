"""Byte-level BPE that encodes each distinct word in the corpus exactly once.

1. Texts are split into pre-tokens. Each block of documents is dictionary-encoded as its distinct
   words plus an index (slot) per position, so a word takes one row per block at any frequency.
2. The words are exploded and repartitioned by word, and each distinct word is encoded to token ids.
3. The token ids are joined back to their blocks and reassembled in document order.

Blocks are stored bucketed, so only words and their token ids are shuffled, never the texts.
Decoding mirrors this without a shuffle: the distinct ids in each page of documents are joined with
the token table, and the token bytes are reassembled in document order.
"""

import base64
import heapq
import uuid
from collections.abc import Iterable, Mapping
from functools import lru_cache, partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    posexplode,
    shiftleft,
    spark_partition_id,
)

from searchtrail.llm import ragged
from searchtrail.llm.documents import (
    Batches,
    select_id_and_text,
    map_batches,
    spool_batches,
    release_memory,
)
from searchtrail.llm.pretokens import (
    BLOCK_BYTES,
    Block,
    assemble,
    split_pretokens,
    iter_word_blocks,
)
from searchtrail.operators.skew import get_shuffle_partitions
from searchtrail.storage.scratch import scratch_folder

Ranks = Mapping[bytes, int]
"""Maps each token to its id, which is also its merge rank. Must include all 256 single bytes."""

_BATCHES_PER_REPLY = 16
_WORDS_PER_PAGE = 1 << 13
_IDS_PER_PAGE = 1 << 19
_ENCODED_SCHEMA = pa.schema({"doc_id": pa.int64(), "ids": pa.list_(pa.int32())})


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def encode_documents(
    docs: DataFrame, ranks: Ranks, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` for each row, without special tokens.

    Null or empty text produces no ids, and long text is not truncated. Rows with a null or
    duplicate id are encoded normally. Other columns are ignored; empty input gives empty output.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )
    id_dtype = np.min_scalar_type(max(ranks.values()))
    pages = map_batches(
        select_id_and_text(docs),
        lambda batches: _paginate_blocks(
            iter_word_blocks(spool_batches(batches), split_pretokens, block_bytes)
        ),
        "block long, first_slot int, words array<string>, "
        "doc_ids array<long>, lengths binary, slots binary",
    )
    global_block_id = shiftleft(spark_partition_id().cast("long"), 32) + col("block")
    pages = _write_bucketed(pages.withColumn("block", global_block_id), "block")
    block_words = pages.select("*", posexplode("words")).selectExpr(
        "block", "first_slot + pos AS slot", "col AS word"
    )
    encoded_words = map_batches(
        block_words.repartition("word").sortWithinPartitions("word"),
        lambda batches: _encode_words(batches, ranks, id_dtype),
        "block long, slots binary, lengths binary, ids binary",
    )
    layouts = pages.filter("slots IS NOT NULL").drop("first_slot", "words")
    cogrouped = layouts.groupBy("block").cogroup(encoded_words.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda layout, encoded: _reassemble_documents(layout, encoded, id_dtype),
        "doc_id long, ids array<int>",
    )


def build_token_table(spark: SparkSession, ranks: Ranks) -> DataFrame:
    """Build a lookup table from each vocabulary ``id`` to its ``token`` bytes."""
    ids = pa.array(ranks.values(), pa.int32())
    tokens = pa.array(ranks.keys(), pa.binary())
    return spark.createDataFrame(pa.table({"id": ids, "token": tokens}))


def decode_documents(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Return ``doc_id``, the token ``ids`` and their ``decoded`` bytes for each row.

    An empty list decodes to empty bytes. The result is null if the list is null or contains a null
    or unknown id, and a truncated list may decode to invalid UTF-8. Each row is decoded separately
    and in full, even if its ``doc_id`` is null or duplicated. Other columns are ignored; empty
    input gives empty output.
    """
    id_lists = encoded.select(col("doc_id").cast("long"), col("ids").cast("array<int>"))
    ids_and_pages = map_batches(id_lists, _emit_ids_and_pages, "id int, page binary")
    # The table is bounded by the vocabulary size. A broadcast join preserves row order, so each
    # page still directly follows its ids.
    joined = ids_and_pages.join(
        broadcast(build_token_table(encoded.sparkSession, ranks)), "id", "left"
    )
    return map_batches(
        joined, _decode_pages, "doc_id long, ids array<int>, decoded binary"
    )


def merge_word(word: bytes, ranks: Ranks) -> list[int]:
    """Apply BPE merges to ``word`` in O(n log n), lowest rank first and leftmost on ties."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # Parts form a linked list indexed by start offset. An end of 0 marks a part removed by a merge.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    pairs = [
        (ranks.get(word[start : start + 2]), start, start + 2)
        for start in range(size - 1)
    ]
    pairs = [pair for pair in pairs if pair[0] is not None]
    heapq.heapify(pairs)
    while pairs:
        _, start, end = heapq.heappop(pairs)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        for left, right in ((prev_starts[start], end), (start, ends[end])):
            if (
                left >= 0
                and right <= size
                and (rank := ranks.get(word[left:right])) is not None
            ):
                heapq.heappush(pairs, (rank, left, right))
    return [ranks[word[start : ends[start]]] for start in range(size) if ends[start]]


def _paginate_blocks(blocks: Iterable[Block]) -> Batches:
    """Split each block into small rows (pages), each holding a chunk of its words or documents.

    Words are indexed by frequency and slots are split into byte planes to improve compression.
    """
    fields = {
        "block": pa.int64(),
        "first_slot": pa.int32(),
        "words": pa.list_(pa.string()),
    }
    fields |= {
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.binary(),
        "slots": pa.binary(),
    }

    def build_page(**columns) -> pa.RecordBatch:
        return pa.record_batch(
            [columns.get(name, [None]) for name in fields], pa.schema(fields)
        )

    for block_id, block in enumerate(blocks):
        word_counts = pa.table(
            {"word": block.words, "uses": pc.value_counts(block.slots).field("counts")}
        )
        order = pc.sort_indices(
            word_counts, [("uses", "descending"), ("word", "ascending")]
        )
        for start in range(0, len(order), _WORDS_PER_PAGE):
            words = block.words.take(order[start : start + _WORDS_PER_PAGE])
            yield build_page(
                block=[block_id], first_slot=[start], words=_as_single_list(words)
            )
        slot_mapping = np.argsort(order).astype("<u4")
        for part in block.parts():
            byte_planes = slot_mapping[part.slots].view(np.uint8).reshape(-1, 4).T
            yield build_page(
                block=[block_id],
                doc_ids=_as_single_list(part.doc_ids),
                lengths=[np.diff(part.offsets).tobytes()],
                slots=[byte_planes.tobytes()],
            )


def _as_single_list(values: pa.Array) -> pa.ListArray:
    return ragged.as_lists(values, [0, len(values)])


def _write_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Write ``df`` to scratch space bucketed by ``key``, so joins on that key don't shuffle it."""
    spark = df.sparkSession
    table_name = f"searchtrail_blocks_{uuid.uuid4().hex}"
    df.write.bucketBy(get_shuffle_partitions(spark), key).saveAsTable(
        table_name,
        "parquet",
        path=f"{scratch_folder(spark, 'blocks')}/rows",
        compression="zstd",
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _encode_words(batches: Batches, ranks: Ranks, id_dtype: np.dtype) -> Batches:
    """Encode rows sorted by word, packing each batch group's token ids into one row per block."""
    # Cache the last word, since a run of identical words can span a batch boundary.
    encode = lru_cache(maxsize=1)(partial(merge_word, ranks=ranks))
    for batch_group in batched(batches, _BATCHES_PER_REPLY):
        block_words = pa.concat_batches(batch_group)
        words = block_words["word"].cast(pa.binary()).dictionary_encode()
        ids_per_word = pa.array(
            map(encode, words.dictionary.to_pylist()),
            pa.list_(pa.from_numpy_dtype(id_dtype)),
        )
        block_ids = block_words["block"].to_numpy()
        slots = block_words["slot"].to_numpy()
        order = np.argsort(block_ids, kind="stable")
        ids = ids_per_word.take(words.indices.take(order))
        block_offsets = ragged.run_offsets(block_ids[order])
        yield pa.record_batch(
            {
                "block": block_ids[order[block_offsets[:-1]]],
                "slots": ragged.as_binary(slots[order], block_offsets),
                "lengths": ragged.as_binary(
                    ids.value_lengths().to_numpy(), block_offsets
                ),
                "ids": ragged.as_binary(
                    ids.values.to_numpy(), ids.offsets.to_numpy()[block_offsets]
                ),
            }
        )


def _reassemble_documents(
    layout: pa.Table, encoded_words: pa.Table, id_dtype: np.dtype
) -> pa.Table:
    def unpack_column(column: str, dtype) -> np.ndarray:
        return ragged.from_binary(encoded_words[column].combine_chunks(), dtype)[0]

    offsets = ragged.lengths_to_offsets(unpack_column("lengths", np.int32))
    ids = ragged.as_lists(unpack_column("ids", id_dtype).astype(np.int32), offsets)
    ids = ids.take(np.argsort(unpack_column("slots", np.int32)))
    release_memory()

    def assemble_page(
        doc_ids: pa.Scalar, lengths: pa.Scalar, byte_planes: pa.Scalar
    ) -> pa.RecordBatch:
        slots = (
            np.frombuffer(byte_planes.as_buffer(), np.uint8)
            .reshape(4, -1)
            .T.ravel()
            .view("<u4")
        )
        doc_offsets = ragged.lengths_to_offsets(
            np.frombuffer(lengths.as_buffer(), np.int64)
        )
        return assemble(Block(doc_ids.values, ids, slots, doc_offsets))

    return pa.Table.from_batches(
        map(assemble_page, layout["doc_ids"], layout["lengths"], layout["slots"])
    )


def _emit_ids_and_pages(batches: Batches) -> Batches:
    """For each page of documents, yield a row per distinct id, then the serialized page as a row."""
    for batch in spool_batches(batches):
        offsets = ragged.lengths_to_offsets(
            batch["ids"].value_lengths().fill_null(0).to_numpy()
        )
        for start, end in ragged.iter_chunk_ranges(offsets, _IDS_PER_PAGE):
            page = batch[start:end].cast(_ENCODED_SCHEMA)
            ids = page["ids"].flatten().unique()
            yield pa.record_batch({"id": ids, "page": pa.nulls(len(ids), pa.binary())})
            serialized = page.serialize().to_pybytes()
            yield pa.record_batch({"id": pa.nulls(1, pa.int32()), "page": [serialized]})


def _decode_pages(batches: Batches) -> Batches:
    """Decode each page using the token rows buffered since the previous page."""
    token_batches = []
    for batch in spool_batches(batches):
        start = 0
        for end in pc.indices_nonzero(batch["page"].is_valid()).to_pylist():
            page = pa.ipc.read_record_batch(batch["page"][end].as_py(), _ENCODED_SCHEMA)
            yield _decode_page(
                page, pa.concat_batches([*token_batches, batch[start:end]])
            )
            token_batches, start = [], end + 1
        token_batches.append(batch[start:])


def _decode_page(page: pa.RecordBatch, token_lookup: pa.RecordBatch) -> pa.RecordBatch:
    id_lists = page["ids"]
    slots = pc.index_in(id_lists.flatten(), token_lookup["id"])
    if slots.null_count:
        raise RuntimeError("The join with the token table parted a page from its ids.")
    tokens = token_lookup["token"].take(slots)
    offsets = ragged.lengths_to_offsets(
        id_lists.value_lengths().fill_null(0).to_numpy()
    )
    has_unknown_id = ragged.sum_sequences(np.asarray(tokens.is_null()), offsets) > 0
    token_bytes, token_offsets = ragged.from_binary(tokens.fill_null(b""))
    texts = ragged.as_binary(token_bytes, token_offsets[offsets])
    return page.append_column(
        "decoded", pc.if_else(pc.or_(id_lists.is_null(), has_unknown_id), None, texts)
    )
