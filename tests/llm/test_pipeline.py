"""Tests for the corpus pipeline on injected test cases, edge-case rows and empty input."""

import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, raise_error

import corpus_pipeline
from searchtrail.storage.scratch import materialize
from tests.helpers import write_files
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    generate_text,
    write_documents,
)

ITEM = generate_text(50, 20)
PASSAGE = generate_text(51, 60)
INJECTED_ROWS = [
    (100, f"{generate_text(100, 200)}\n{PASSAGE}"),
    (101, f"{generate_text(100, 200)}\n{PASSAGE}"),
    (102, f"{PASSAGE}\n{generate_text(102, 200)}"),
    (103, replace_random_words(generate_text(102, 200), 1, 2)),
    (104, f"{generate_text(104, 100)} {ITEM} {generate_text(105, 100)}"),
]


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), tmp_path / "benchmark.parquet"
    )
    return tmp_path


def test_each_stage_produces_expected_output(spark, folder):
    docs = create_documents_df(spark, EDGE_CASE_ROWS + INJECTED_ROWS).withColumn(
        "n_chars", lit(None).cast("long")
    )
    input_dtypes, doc_ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        cleaned_df, docs = docs, materialize(stage(spark, docs, str(folder)))
        doc_ids_by_stage.append(
            sorted(row.doc_id or 0 for row in docs.select("doc_id").collect())
        )
    assert doc_ids_by_stage == [
        [-12, 0, 9, 9, 9, 100, 101, 102, 103, 104],
        [-12, 0, 9, 9, 9, 100, 102, 103, 104],
        [-12, 0, 9, 9, 100, 102, 104],
        [-12, 0, 9, 9, 100, 102],
        [-12, 0, 9, 9, 100, 102],
    ]
    expected_text = generate_text(102, 200)
    assert cleaned_df.filter("doc_id = 102").first().n_chars == len(expected_text)
    digest = docs.filter("doc_id = 102").first().decoded_sha256
    assert digest == hashlib.sha256(expected_text.encode()).hexdigest()


def test_interrupted_run_resumes_from_incomplete_stage(
    spark, folder, monkeypatch, capsys
):
    started_stages = []

    def clean(spark, docs, source):
        started_stages.append("clean")
        return corpus_pipeline.apply_quality_rules(spark, docs, source)

    def encode(spark, docs, source):
        started_stages.append("encode")
        if started_stages.count("encode") == 1:
            return docs.filter(raise_error("stopped").cast("boolean"))
        return corpus_pipeline.encode(spark, docs, source)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("clean", clean), ("encode", encode)]
    )
    paths = [
        write_documents(folder, [*INJECTED_ROWS, (1, "short")]),
        str(folder / "stages"),
    ]
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, *paths)
    corpus_pipeline.main(paths)
    stage_counts = [
        line.split("\t")[:2] for line in capsys.readouterr().out.splitlines()
    ]
    assert stage_counts == [["clean", "5"], ["encode", "5"]]
    assert corpus_pipeline.run(spark, *paths).filter("n_tokens > 0").count() == len(
        INJECTED_ROWS
    )
    assert started_stages == ["clean", "encode", "encode"]


def test_stage_checkpoints_are_plain_parquet_with_success_marker(
    spark, folder, monkeypatch
):
    stages = [
        (name, corpus_pipeline.apply_quality_rules)
        for name in ("first", "second", "third")
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    source = write_documents(folder, INJECTED_ROWS)
    target = folder / "stages"
    checkpoint_df = create_documents_df(spark, INJECTED_ROWS[:2])
    for name in ("first", "third"):
        checkpoint_df.write.parquet(str(target / name / "data-1"))
    # Simulate a file truncated by an interrupted write.
    write_files(target, {"second/data-1/part-0.parquet": "PAR1"})

    assert corpus_pipeline.run(spark, source, str(target)).count() == 2
    assert [
        sorted(path.name for path in (target / name).iterdir()) for name, _ in stages
    ] == [
        ["data-1"],
        ["data-1", "data-2"],
        ["data-1", "data-2"],
    ]


def test_handles_empty_input(spark, folder):
    assert corpus_pipeline.run(spark, write_documents(folder, [])).collect() == []
