"""Test secret scanning against a plain regex reference. All credentials here are fake."""

import hashlib
import random
import re

from searchtrail.llm.credentials import scan_secrets
from searchtrail.llm.queries import secret_findings
from tests.helpers import assert_same_rows, create_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    read_sample_rows,
    write_documents,
)

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
BASE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 6),
    "access": ("AKIA[A-Z0-9]+", 20),
    "hex": ("[0-9a-f]+", 24),
}
OWNERSHIP_SCHEMA = "doc_id long, text string, team string, repo string"


def make_fake_secret(seed: int, length: int = 36) -> str:
    alphabet = "GHJKLMNPQRSTUVWZghjkmnpqrstuvwz23456789"
    return "".join(random.Random(seed).sample(alphabet, length))


def reference_result(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, min_length)) in enumerate(BASE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if len(match[match.re.groups]) >= min_length
    )
    counts = [
        sum(span[1] == rule_index for span in spans)
        for rule_index in range(len(BASE_RULES))
    ]
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


def test_base_spans_match_reference_on_edge_cases_and_random_text(
    spark, small_data, tmp_path
):
    rng = random.Random(1)
    parts = [
        "Token",
        "API_KEY",
        "apikey",
        "ſecret",
        "toKen",
        "AKIA",
        "0123456789ab",
        "ABCDEFGH",
    ]
    parts += ["=", "=", " : ", '"', "🙂", "\n", "abc", "0123456789012345"]
    random_rows = [(i, "".join(rng.choices(parts, k=30))) for i in range(1000, 1500)]
    rows = EDGE_CASE_ROWS + random_rows + read_sample_rows(small_data)
    result_df = secret_findings(spark, write_documents(tmp_path, rows))
    assert_same_rows(
        result_df.select(result_df.columns[:5]),
        [reference_result(*row) for row in rows],
    )


def test_ownership_separates_examples_from_live_credentials(spark, as_if_huge):
    shared_token, single_team_token, forked_token = (
        f"token = {make_fake_secret(seed)}" for seed in range(3)
    )
    rows = [(1, shared_token, f"team{i % 7}", f"repo{i}") for i in range(70)]
    rows += [(2, single_team_token, "team0", f"repo{i % 20}") for i in range(40)]
    rows += [(3, forked_token, f"team{i % 2}", f"repo{i}") for i in range(10)]
    rows += [
        (4, "password: changeme", None, None),
        (5, "secret=aaaaaaaa", "team0", None),
    ]
    result_df = scan_secrets(create_df(spark, rows, OWNERSHIP_SCHEMA), "team", "repo")
    findings_df = result_df.selectExpr("doc_id", "inline(findings)").drop(
        "kind", "start", "end"
    )
    assert_same_rows(
        findings_df,
        [(1, 7, 70, "example")] * 70
        + [(2, 1, 20, "live")] * 40
        + [(3, 2, 10, "example")] * 10
        + [(4, 1, 1, "placeholder"), (5, 1, 1, "placeholder")],
    )


def test_additional_secret_types_are_reported_only_when_classified_live(
    spark, tmp_path
):
    texts = {
        "vendor": f"é ghp_{make_fake_secret(1)}",
        "jwt": f"é eyJ{make_fake_secret(2)}.{make_fake_secret(3)}.{make_fake_secret(4)}",
        "url": f"db://me:{make_fake_secret(5, 12)}@",
        "bearer": f"é Bearer {make_fake_secret(6)}",
        "private_key": f"é -----BEGIN TEST PRIVATE KEY-----\n{make_fake_secret(7)}",
        "random": f"é {make_fake_secret(8)}",
    }
    rows = [
        *enumerate(texts.values()),
        *[(10 + i, f"ghp_{make_fake_secret(9)}") for i in range(3)],
    ]
    assert_same_rows(
        secret_findings(spark, write_documents(tmp_path, rows)).select(
            "spans", "n_example"
        ),
        [(f"{kind}:2:{len(text)}", 0) for kind, text in texts.items()] + [("", 1)] * 3,
    )


def test_conflicting_column_names_and_empty_table(spark):
    rows = [(1, "token=abcdef"), (None, None)]
    result_df = scan_secrets(create_documents_df(spark, rows), "row", "owner")
    assert_same_rows(
        result_df.select("doc_id", "findings.kind"), [(1, ["assign"]), (None, [])]
    )
    assert scan_secrets(create_documents_df(spark, []), "row", "owner").collect() == []
