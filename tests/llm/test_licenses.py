"""Test the filtered similarity join against a brute-force comparison of all block-template pairs."""

import random
import re
from itertools import pairwise

import pytest

from searchtrail.llm.licenses import PHRASES, TEMPLATES, scan_licenses
from searchtrail.llm.queries import license_findings
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    generate_text,
    read_sample_rows,
    write_documents,
)


def split_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def brute_force_matches(rows, threshold):
    stride = max(len(split_words(text)) for _, text in TEMPLATES)
    templates = [(label, set(pairwise(split_words(text)))) for label, text in TEMPLATES]
    for doc_id, text in rows:
        words = split_words(text)
        for start in range(0, len(words), stride):
            block_bigrams = set(pairwise(words[start : start + 2 * stride + 1]))
            for label, template_bigrams in templates:
                if (
                    containment := len(template_bigrams & block_bigrams)
                    / len(template_bigrams)
                ) >= threshold:
                    yield doc_id, start, label, containment


def reference_result(doc_id, text):
    words = split_words(text)
    matches = [
        (start, label)
        for label, phrase in PHRASES
        for start, word in enumerate(words)
        if phrase.startswith(word)
        and words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    start_bounds = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(matches), *start_bounds, ",".join(labels)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(1)

    def generate_notice(seed):
        text = rng.choice(TEMPLATES)[1]
        return replace_random_words(text, seed, rng.randint(0, text.count(" ") // 5))

    rows = [
        (i, f"{generate_text(i, i % 70)}\n# {generate_notice(i)} {generate_notice(-i)}")
        for i in range(100, 400)
    ]
    result_df = scan_licenses(
        create_documents_df(spark, rows + EDGE_CASE_ROWS), threshold=threshold
    )
    assert_same_rows(
        result_df.selectExpr("doc_id", "inline(matches)"),
        brute_force_matches(rows, threshold),
    )


def test_phrases_match_reference_on_edge_cases_and_random_text(
    spark, small_data, tmp_path
):
    rng = random.Random(1)
    parts = "CC by-BY MIT_License Apache license, GNU general.public mıt cc é".split()
    random_rows = [
        (i, " ".join(rng.choices(parts, k=i % 20))) for i in range(1000, 1500)
    ]
    rows = EDGE_CASE_ROWS + random_rows + read_sample_rows(small_data)
    result_df = license_findings(spark, write_documents(tmp_path, rows))
    assert_same_rows(
        result_df.select(result_df.columns[:6]),
        [reference_result(*row) for row in rows],
    )


def test_labels_and_scores(spark, tmp_path):
    rows = [
        (1, "Licensed under CC BY-NC 4.0."),
        (
            2,
            " * This is free and\n * unencumbered software released into the public realm.",
        ),
        (3, "All of the rights are reserved."),
        (4, None),
    ]
    assert_same_rows(
        license_findings(spark, write_documents(tmp_path, rows)).select(
            "labels", "score"
        ),
        [("cc-by,cc-by-nc", 1.0), ("unlicense", 0.9), ("", 0.0), ("", 0.0)],
    )


def test_empty_table_and_invalid_templates(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="2 words"):
        scan_licenses(create_documents_df(spark, []), templates=[("short", "word")])
