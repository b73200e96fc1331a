"""Tests for token files: token IDs against the tokenizers library, and the Parquet layout."""

import struct
import zlib
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from searchtrail.llm.queries import (
    read_dataset,
    stored_token_checksums,
    get_vocabulary_path,
)
from searchtrail.llm.token_files import TokenFileLayout, read_tokens, write_tokens
from tests.helpers import assert_same_rows, plan_text, session_settings
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, read_sample_rows

BYTE_LEVEL = "byte_bpe_50k.json"


def reference_encoder(vocabulary_name):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(vocabulary_name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BYTE_LEVEL, "word_bpe_49k.json"])
def test_writes_edge_case_rows_in_order_across_shards(spark, tmp_path, name):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_tokens(
            create_documents_df(spark, EDGE_CASE_ROWS),
            get_vocabulary_path(name),
            str(tmp_path),
            end_id=7,
        )
    stored_rows = read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    encode = reference_encoder(name)
    assert_same_rows(
        [(row.doc_id, row.ids) for row in stored_rows],
        [(doc_id, [*encode(text), 7]) for doc_id, text in EDGE_CASE_ROWS],
    )
    assert [row.doc_id for row in stored_rows] == [
        *sorted(i for i, _ in EDGE_CASE_ROWS if i),
        None,
        None,
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(len(row.ids) for row in stored_rows[:-1]),
    ]
    assert len(list(tmp_path.glob("shards/*.parquet"))) > 1


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_writes_empty_or_null_input_and_rejects_overwrite(spark, tmp_path, rows):
    write_tokens(
        create_documents_df(spark, rows),
        get_vocabulary_path(BYTE_LEVEL),
        str(tmp_path),
        end_id=0,
    )
    assert_same_rows(read_tokens(spark, str(tmp_path)), [(1, 0, 1, [0])] * len(rows))
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(
            create_documents_df(spark, rows),
            get_vocabulary_path(BYTE_LEVEL),
            str(tmp_path),
            end_id=0,
        )


@pytest.mark.parametrize(
    "encoding, on_disk",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_layout_supports_predicate_pushdown_and_column_pruning(
    spark, small_data, tmp_path, encoding, on_disk
):
    layout = TokenFileLayout(
        encoding, row_group_bytes=64 << 10, page_bytes=16 << 10, page_rows=8
    )
    docs = read_dataset(spark, small_data)
    write_tokens(docs, get_vocabulary_path(BYTE_LEVEL), str(tmp_path), 0, layout)
    footer = pq.read_metadata(next(tmp_path.glob("shards/*.parquet")))
    row_group = footer.row_group(0)
    chunks = {
        chunk.path_in_schema: chunk
        for chunk in map(row_group.column, range(row_group.num_columns))
    }
    assert footer.num_row_groups > 2
    assert on_disk in chunks["ids.list.element"].encodings
    assert (
        chunks["doc_id"].has_column_index
        and chunks["ids.list.element"].has_offset_index
    )

    filtered_df = read_tokens(spark, str(tmp_path)).filter("doc_id = 77")
    plan = plan_text(filtered_df.select("start", "n_tokens"), "formatted")
    assert "EqualTo(doc_id,77)" in plan and "ids:array" not in plan
    assert filtered_df.first().ids == [
        *reference_encoder(BYTE_LEVEL)(dict(read_sample_rows(small_data))[77]),
        0,
    ]


def test_byte_level_encoding_matches_reference_tokenizer(spark, tmp_path):
    text = "".join(map(chr, [*range(0x800), *range(0xE000, 0x110000, 0x1000)]))
    write_tokens(
        create_documents_df(spark, [(1, text)]),
        get_vocabulary_path(BYTE_LEVEL),
        str(tmp_path),
        0,
    )
    assert read_tokens(spark, str(tmp_path)).first().ids == [
        *reference_encoder(BYTE_LEVEL)(text),
        0,
    ]


def test_splitting_of_newer_unicode_letters_matches_reference_tokenizer(
    spark, tmp_path
):
    text = "\u088f's \u0c5c'll \U00011de0't \U000323b0'd"
    write_tokens(
        create_documents_df(spark, [(1, text)]),
        get_vocabulary_path(BYTE_LEVEL),
        str(tmp_path),
        0,
    )
    assert read_tokens(spark, str(tmp_path)).first().ids == [
        *reference_encoder(BYTE_LEVEL)(text),
        0,
    ]


def test_stored_token_checksums_match_reference(spark, small_data):
    encode = reference_encoder(BYTE_LEVEL)
    expected = []
    offset = 0
    for doc_id, text in sorted(read_sample_rows(small_data)):
        ids = [*encode(text), 0]
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    assert_same_rows(stored_token_checksums(spark, small_data), expected)
