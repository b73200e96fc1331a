"""Storage of token ids in Parquet list columns, optimized for selective reads.

A token store is a folder with two tables. ``shards`` has one file per ``doc_id`` range, with small
row groups and pages. The Parquet page index narrows a ``doc_id`` filter to a few pages, and column
pruning skips the ids when only lengths and offsets are read. ``manifest`` has one row per shard
and is written last, so any store that can be opened is complete.
"""

import json
from array import array
from dataclasses import dataclass
from itertools import count
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, spark_partition_id, zeroifnull
from tokenizers import Tokenizer

from searchtrail.llm import ragged
from searchtrail.llm.documents import (
    Batches,
    document_key,
    select_id_and_text,
    map_batches,
    slice_text_batches,
)
from searchtrail.llm.pretokens import (
    assemble,
    iter_words,
    split_pretokens,
    iter_word_blocks,
)
from searchtrail.storage.files import escape_glob

# About 35 MB per worker.
_WORD_CACHE_SIZE = 1 << 20

_IDS_TYPE = pa.list_(pa.int32())


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet encoding and layout settings for token files."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    """Dictionary encoding uses only the bit width needed for a row group's distinct ids."""
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 128
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int | bool]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"Unknown encoding: {self.encoding}")
        return {
            "compression": self.compression,
            # The v2 writer delta-encodes integer columns that are not dictionary-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            # Readers prune pages by doc_id, so min/max statistics on token ids are not useful.
            "parquet.column.statistics.enabled#ids.list.element": False,
            "parquet.size.statistics.enabled": False,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


def write_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Encode every text, append ``end_id`` and write a new token store in ``doc_id`` order.

    ``tokenizer_path`` points to a Hugging Face ``tokenizers`` JSON file. The tokenizer adds no
    special tokens, and special token strings in the input are encoded as ordinary text.

    A null or empty text is stored as just ``end_id``, and a long text as a single list. All rows
    are stored: null ids sort last, and rows with duplicate ids are ordered by text hash. Other
    columns are ignored. Empty input produces an empty store. An existing store is never
    overwritten.
    """
    spark = docs.sparkSession
    options = layout.writer_options()
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    can_split_words = _is_plain_byte_bpe(json.loads(tokenizer_json))
    # Each worker loads a broadcast once, so its tasks share the tokenizer and word cache.
    encoder_broadcast = spark.sparkContext.broadcast(
        (Tokenizer.from_str(tokenizer_json), {})
    )

    def encode(batches: Batches) -> Batches:
        tokenizer, cache = encoder_broadcast.value
        if can_split_words:
            return _encode_by_word(batches, tokenizer, cache)
        return _encode_by_text(batches, tokenizer)

    # Sort before tokenizing: text is smaller to shuffle than its token ids, and sampling for range
    # partitioning would otherwise run the tokenizer twice.
    sorted_df = (
        select_id_and_text(docs, document_key().alias("key")).orderBy("key").drop("key")
    )
    shards_df = map_batches(
        sorted_df,
        lambda batches: _append_end_ids(encode(batches), end_id),
        "doc_id long, shard_offset long, n_tokens long, ids array<int>",
    ).withColumn("shard", spark_partition_id())
    shards_df.write.options(**options).parquet(f"{folder}/shards")

    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    manifest_df = (
        _table(spark, folder, "shards")
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            F.count("*").alias("n_documents"),
            F.sum("n_tokens").alias("n_tokens"),
        )
        .withColumn("shard_start", zeroifnull(F.sum("n_tokens").over(preceding_shards)))
    )
    manifest_df.write.parquet(f"{folder}/manifest")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` per document."""
    # Safe to broadcast: the manifest has one row per write task, regardless of corpus size.
    shard_starts_df = broadcast(
        _table(spark, folder, "manifest").select("shard", "shard_start")
    )
    return (
        _table(spark, folder, "shards")
        .join(shard_starts_df, "shard")
        .selectExpr("doc_id", "shard_start + shard_offset AS start", "n_tokens", "ids")
    )


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{folder}/{name}"))


def _is_plain_byte_bpe(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, which encodes words independently."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not model.get("dropout")
        and all(token["special"] for token in config["added_tokens"])
    )


def _encode_by_word(
    batches: Batches, tokenizer: Tokenizer, cache: dict[str, pa.Array]
) -> Batches:
    """Yield batches of ``doc_id`` and ``ids``, tokenizing only words missing from the LRU cache."""
    for block in iter_word_blocks(batches, split_pretokens):
        cached_words = cache.get("words", block.words[:0])
        cached_ids = cache.get("ids", pa.array([], _IDS_TYPE))
        block_indices = pc.index_in(cached_words, block.words)
        hit_indices = block_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(block.words)), hit_indices)
        new_ids = _tokenize_words(block.words.take(miss_indices), tokenizer)
        ids = pa.concat_arrays([cached_ids.filter(block_indices.is_valid()), new_ids])
        ids = ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

        for name, current, cached in (
            ("words", block.words, cached_words),
            ("ids", ids, cached_ids),
        ):
            cache[name] = pa.concat_arrays(
                [current, cached.filter(block_indices.is_null())]
            )[:_WORD_CACHE_SIZE]
        yield from map(assemble, block._replace(words=ids).parts())


def _tokenize_words(words: pa.Array, tokenizer: Tokenizer) -> pa.ListArray:
    # Byte-level BPE maps visible bytes to Latin-1 and all others to code points starting at U+0100.
    substitute_chars = map(chr, count(0x100))
    latin1_chars = map(chr, range(256))
    alphabet = pa.array(
        [
            c if c.isprintable() and c != " " else next(substitute_chars)
            for c in latin1_chars
        ]
    )
    data, offsets = ragged.from_binary(words)
    char_bytes, char_offsets = ragged.from_binary(alphabet.take(data))
    mapped_words = ragged.as_binary(char_bytes, char_offsets[offsets]).view(pa.string())

    ids, id_offsets = array("i"), array("i", [0])
    for tokens in map(tokenizer.model.tokenize, iter_words(mapped_words)):
        for token in tokens:
            ids.append(token.id)
        id_offsets.append(len(ids))
    return ragged.as_lists(np.asarray(ids), np.asarray(id_offsets))


def _encode_by_text(batches: Batches, tokenizer: Tokenizer) -> Batches:
    """Yield batches of ``doc_id`` and ``ids`` by encoding whole texts. Supports any tokenizer."""
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    for batch in slice_text_batches(batches):
        encodings = tokenizer.encode_batch_fast(
            batch["text"].to_pylist(), add_special_tokens=False
        )
        ids = pa.array([encoding.ids for encoding in encodings], _IDS_TYPE)
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})


def _append_end_ids(batches: Batches, end_id: int) -> Batches:
    """Append ``end_id`` to each document and record its offset within the task's shard."""
    tokens_written = 0
    for batch in batches:
        lengths = batch["ids"].value_lengths().to_numpy()
        ids = np.insert(batch["ids"].flatten().to_numpy(), np.cumsum(lengths), end_id)
        offsets = ragged.lengths_to_offsets(lengths + 1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shard_offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": ragged.as_lists(ids, offsets),
            }
        )
        tokens_written += len(ids)
