"""Tests for quality metrics against a Python reference, and filter results against labels."""

import random
import re
from collections import Counter

from searchtrail.llm.quality import QualityRule, evaluate_quality, filter_by_quality
from searchtrail.llm.queries import quality_verdicts, read_dataset
from tests.helpers import assert_same_rows, plan_text
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_sample_rows,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_counts(doc_id, text):
    word_pattern, text = r"[^\x20\x09-\x0D]+", text or ""
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    random_rows = [
        (i, "".join(rng.choices("ab1#é  \n\x0b", k=i % 70))) for i in range(100, 500)
    ]
    rows = EDGE_CASE_ROWS + random_rows
    quality_df = evaluate_quality(create_documents_df(spark, rows))
    assert_same_rows(
        quality_df.select(*COUNT_COLUMNS), [reference_counts(*row) for row in rows]
    )


def test_each_rule_flags_matching_low_quality_text(spark):
    clean_text = generate_text(1, 100)
    lines = [generate_text(seed, 12) for seed in range(10)]
    # Synthetic text, deliberately corrupted to violate each rule.
    bad_text_by_rule = {
        "too_short": generate_text(1, 49),
        "repeated_phrases": f"{clean_text} {clean_text}",
        "word_length": " the ".join(
            generate_text(seed, 6).replace(" ", "") for seed in range(40)
        ),
        "symbols": clean_text.replace(" ", " | "),
        "few_letters": re.sub("[aeiu]", "77", clean_text),
        "capitals": clean_text.upper(),
        "few_stop_words": re.sub("the|of|and", "zap", clean_text),
        "repeated_lines": clean_text + "\nhome" * 4,
        "bullet_lines": "\n".join(f" - {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}... " for line in lines),
    }
    quality_df = evaluate_quality(
        create_documents_df(
            spark, enumerate([generate_text(1, 50), *bad_text_by_rule.values()])
        )
    )
    passed, *failed = quality_df.orderBy("doc_id").collect()
    assert passed.kept and passed.broken_rules == []
    for rule_name, row in zip(bad_text_by_rule, failed, strict=True):
        assert rule_name in row.broken_rules and not row.kept


def test_custom_rules_override_defaults(spark):
    docs = create_documents_df(spark, [(1, "a # b"), (2, "a b c"), (3, None)])
    rules = [QualityRule("symbols", "n_symbols", "n_words", at_most=0.2)]
    assert_same_rows(filter_by_quality(docs, rules).select("doc_id"), [(2,), (3,)])
    assert filter_by_quality(docs, []).count() == 3


def test_filter_returns_passing_rows_unchanged(spark):
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    filtered_df = filter_by_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert_same_rows(
        filtered_df, docs.where("length(text) > 300 AND text NOT LIKE 'abab%'")
    )
    assert filter_by_quality(create_documents_df(spark, [])).collect() == []


def test_plan_has_no_shuffle_or_python_udfs(spark, small_data):
    plan = plan_text(filter_by_quality(read_dataset(spark, small_data)))
    assert not re.search("Exchange|Python|Arrow|Pandas", plan)
    assert plan.count("regexp_extract_all") == 1


def test_filter_results_match_quality_labels(spark, medium_data):
    results = {
        row.doc_id: row for row in quality_verdicts(spark, medium_data).collect()
    }
    for row in results.values():
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    labels = read_sample_rows(medium_data, "labels")
    correct = [
        results[i].kept == label for i, label in labels if not results[i].base_failed
    ]
    assert sum(correct) >= 0.98 * len(correct)
