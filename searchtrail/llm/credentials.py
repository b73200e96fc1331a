"""Secret scanning that uses owner counts to distinguish leaked credentials from examples.

A value shared by many unrelated owners is assumed to come from documentation. A high-entropy value
with a single owner is probably live, however many repositories contain it. Texts are scanned once,
and the scanning task emits only offsets and hashes, never the secret itself.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
)

from searchtrail.llm.documents import join_group_summary, select_id_and_text, map_texts
from searchtrail.storage.scratch import materialize


def entropy(value: str) -> float:
    """Return the Shannon entropy of ``value`` in bits per character."""
    probabilities = [count / len(value) for count in Counter(value).values()]
    return -sum(p * math.log2(p) for p in probabilities)


def _looks_generated(value: str) -> bool:
    return entropy(value) >= 4.2 and all(
        re.search(x, value) for x in ("[a-z]", "[A-Z]", "[0-9]")
    )


@dataclass(frozen=True)
class Detector:
    """A rule for one kind of secret. The value is the last capture group, or else the full match."""

    kind: str
    pattern: str
    accepts: Callable[[str], bool] = bool
    hint: str | None = None
    """RE2 prefilter for a ``pattern`` RE2 can't run. Must match every text ``pattern`` matches."""


# Always reported. Each detector independently yields its leftmost, non-overlapping matches.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda value: len(value) >= 6,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", r"[0-9a-f]{24,}"),
)
BASE_KINDS = [detector.kind for detector in BASE_DETECTORS]

# Known token formats and generic patterns. Reported only if earlier findings don't cover the value.
EXTRA_DETECTORS = (
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s([A-Za-z0-9+/=\s]{32,})",
    ),
    Detector(
        "vendor",
        r"\b(?:gh[opsu]_|glpat-|xox[abp]-|[rs]k_live_|AIza|hf_|npm_)[\w-]{16,}",
    ),
    Detector("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}", hint="eyJ"),
    Detector("url", r"://[^\s:/@]+:([^\s/@]{6,})@"),
    Detector("bearer", r"(?i)\bbearer ([\w.~+/=-]{16,})"),
    Detector("random", r"[\w+/-]{32,}={0,2}", _looks_generated),
)

_PLACEHOLDER = re.compile(
    r"(?i)example|sample|dummy|changeme|password|your|x{4}|123456|[<{$]"
)
_MIN_LIVE_ENTROPY = 3.0
_FINDING_SCHEMA = "struct<start: long, rank: int, kind: string, end: long, hash: binary, lively: boolean>"


def scan_secrets(
    docs: DataFrame,
    owner_col: str,
    repository_col: str,
    min_example_owners: int = 3,
    min_example_repos: int = 10,
) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for each row, ordered by start offset, then by detector.

    ``owner_col`` and ``repository_col`` name columns of ``docs``. Each finding has a ``kind``, the
    ``start`` and ``end`` of its match in code points, corpus-wide counts of the distinct ``owners``
    and ``repositories`` with that value, and a ``verdict``:

    * ``example``: has ``min_example_owners`` owners, or two and ``min_example_repos`` repositories.
    * ``live``: specific to its owner and looks random.
    * ``placeholder``: specific to its owner but has low entropy or matches a placeholder pattern.

    Null counts as one distinct owner or repository. Duplicate rows don't inflate the counts, and
    each gets its own output row. Null or empty text has no findings, and long text is scanned in
    full. Other columns are ignored; empty input gives empty output.
    """
    source_cols = [
        col(owner_col).alias("owner"),
        col(repository_col).alias("repository"),
    ]
    scanned = map_texts(
        select_id_and_text(docs, *source_cols),
        _scan,
        f"findings array<{_FINDING_SCHEMA}>",
    )
    scanned = materialize(scanned.withColumn("row", monotonically_increasing_id()))
    findings = scanned.select("row", "owner", "repository", inline("findings"))

    ownership_counts = (
        findings.select("hash", "owner", "repository")
        .distinct()
        .groupBy("hash", "owner")
        .count()
        .groupBy("hash")
        .agg(F.count("*").alias("owners"), F.sum("count").alias("repositories"))
    )
    num_owners = col("owners")
    num_repos = col("repositories")
    is_example = (num_owners >= min_example_owners) | (num_owners > 1) & (
        num_repos >= min_example_repos
    )
    verdict = (
        when(is_example, "example").when(col("lively"), "live").otherwise("placeholder")
    )
    span_cols = ["start", "rank", "kind", "end"]
    finding_struct = struct(*span_cols, num_owners, num_repos, verdict.alias("verdict"))
    enriched = join_group_summary(
        findings.drop("owner", "repository"), ownership_counts, "hash"
    )
    return (
        scanned.select("row", "doc_id")
        .join(enriched.select("row", finding_struct.alias("finding")), "row", "left")
        .groupBy("row", "doc_id")
        .agg(sort_array(collect_list("finding")).alias("findings"))
        .select(
            "doc_id",
            transform("findings", lambda f: f.dropFields("rank")).alias("findings"),
        )
    )


def _scan(texts: pa.Array) -> list[list]:
    """Prefilter texts with RE2 for each detector, then extract match spans from the candidates."""
    findings = [[] for _ in range(len(texts))]
    covered_by_row: dict[int, np.ndarray] = {}
    for rank, detector in enumerate(BASE_DETECTORS + EXTRA_DETECTORS):
        is_candidate = pc.match_substring_regex(
            texts, detector.hint or detector.pattern
        )
        for row in pc.indices_nonzero(is_candidate).to_pylist():
            text = texts[row].as_py()
            covered = covered_by_row.setdefault(row, np.zeros(len(text), bool))
            for match in re.finditer(detector.pattern, text, re.ASCII):
                value, (start, end) = match[match.re.groups], match.span()
                is_new = not covered[slice(*match.span(match.re.groups))].all()
                if detector.accepts(value) and (is_new or detector.kind in BASE_KINDS):
                    covered[start:end] = True
                    digest = hashlib.sha256(value.encode()).digest()[:16]
                    looks_live = entropy(
                        value
                    ) >= _MIN_LIVE_ENTROPY and not _PLACEHOLDER.search(value)
                    findings[row].append(
                        (start, rank, detector.kind, end, digest, looks_live)
                    )
    return [findings]
