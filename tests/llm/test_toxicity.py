"""Tests for the label model on simulated votes, and toxicity scores on held-out labels."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from searchtrail.llm.label_model import fit_label_model
from searchtrail.llm.queries import toxicity_scores
from searchtrail.llm.toxicity import fit_toxicity
from tests.helpers import create_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_sample_rows,
    write_documents,
)


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    is_toxic = rng.random(200_000) < 0.2
    vote_rates = np.array([[0.05, 0.02, 0.2, 0.1, 0.7], [0.7, 0.5, 0.6, 0.8, 0.1]])
    votes = rng.random((len(is_toxic), 5)) < vote_rates[is_toxic.astype(int)]
    correlated_votes = votes[:, 2] ^ (rng.random(len(is_toxic)) < 0.02)
    votes, polarities = np.column_stack([votes, correlated_votes]).astype(
        int
    ), np.array([1, 1, 1, 1, 0, 1])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan), polarities)

    true_accuracies = [
        (is_toxic[votes[:, i] == 1] == polarity).mean()
        for i, polarity in enumerate(polarities)
    ]
    assert model.accuracies(polarities) == pytest.approx(true_accuracies, abs=0.05)
    assert model.correlations()[2, 5] > 0.9 and abs(model.correlations()[0, 1]) < 0.1
    correlated_pattern = np.array([[0, 0, 1, 0, 0, 1]])
    observed_rate = is_toxic[(votes == correlated_pattern).all(axis=1)].mean()
    assert model.posterior(correlated_pattern)[0] == pytest.approx(
        observed_rate, abs=0.05
    )


def test_classifier_learns_new_words_from_weak_supervision(spark):
    # Synthetic toxic text in which an unlisted word co-occurs with words from the lexicon.
    toxic_rows = [
        (i, f"{generate_text(i, 10)} you stupid idiot, zorblat")
        for i in range(100, 200)
    ]
    polite_rows = [(i, f"{generate_text(i, 10)} thank you") for i in range(200, 400)]
    neutral_rows = [(i, generate_text(i, 12)) for i in range(400, 600)]
    model = fit_toxicity(
        create_documents_df(spark, toxic_rows + polite_rows + neutral_rows)
    )
    test_df = create_documents_df(
        spark, enumerate(["what a stupid idiot", "zorblat", "tavexo", "thank you"])
    )
    listed, unlisted, neutral, polite = (
        row.score for row in sorted(model.score(test_df).collect())
    )
    assert listed > 0.9 and unlisted > 2 * neutral and polite < 0.05
    assert model.accuracies()["name_calling"] > 0.9


def test_handles_edge_case_rows_and_labels(spark):
    labels = [(1, 1), (4, None), (None, 1), (9, 0), (9, 1), (9, 1), (-12, 0), (99, 1)]
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    model = fit_toxicity(
        docs, create_df(spark, labels, "doc_id long, toxic int"), max_examples=8
    )
    scores = model.score(docs).collect()
    assert [row.doc_id for row in scores] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert all(0 <= row.score <= 1 for row in scores)
    assert scores[0].score == scores[1].score and scores[8] == scores[9]


def test_model_trained_on_empty_input_scores_zero(spark):
    model = fit_toxicity(create_documents_df(spark, []))
    assert model.score(create_documents_df(spark, [])).collect() == []
    assert model.score(create_documents_df(spark, [(1, "word")])).first().score == 0


def test_held_out_precision_and_recall(spark, large_data):
    labels = pq.read_table(f"{large_data}/labels.parquet").to_pandas()
    held_out = (
        toxicity_scores(spark, large_data).where("held_out").toPandas().merge(labels)
    )
    true_positives = (held_out.predicted & held_out.toxic).sum()
    assert (
        true_positives >= 0.9 * held_out.toxic.sum()
        and true_positives >= 0.9 * held_out.predicted.sum()
    )


def test_held_out_labels_do_not_leak_into_scores(spark, small_data, tmp_path):
    labels = pq.read_table(f"{small_data}/labels.parquet").to_pandas()
    labels["toxic"] ^= labels.doc_id.map(lambda i: zlib.crc32(str(i).encode()) % 4 == 2)
    labels.to_parquet(tmp_path / "labels.parquet")
    before, after = (
        {row.doc_id: row.score for row in toxicity_scores(spark, data_dir).collect()}
        for data_dir in (
            small_data,
            write_documents(tmp_path, read_sample_rows(small_data)),
        )
    )
    assert after == pytest.approx(before, abs=1e-6)
