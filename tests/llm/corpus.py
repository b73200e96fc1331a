"""Synthetic text and edge-case rows for the corpus tests."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import create_df

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu".split()

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row key text_key kept ids n_words n_tokens block word shard score class_id removed owner "
    "spans labels toxic votes items"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate one line of synthetic words and stop words. Different seeds share no word 5-gram."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(["the", "of", "and"])
            if i % 5 == 1
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for i in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in ``text``."""
    words = text.split(" ")
    for i in random.Random(seed).sample(range(len(words)), num_replacements):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def shingles(text: str | None, keep_short: bool = False) -> list[tuple[str, ...]]:
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    ngrams = list(zip(*(words[offset:] for offset in range(5))))
    return ngrams or ([tuple(words)] if words and keep_short else [])


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t\r\n "),
    (4, "word"),
    (5, "It's 12:30, isn't it?  We'll   see… ''s 're\n\n  indented\r\nline\n"),
    (6, "Größe, naïve café, 東京タワー, 🙂🙂 and a no-break  space\x00\x1c\x85."),
    (7, "<|endoftext|> <s> <0x41> ▁marked"),
    (8, "la la la la la la\nla la la la la la"),
    (9, generate_text(9, 80)),
    (9, generate_text(9, 80)),
    (9, generate_text(10, 80)),
    (None, generate_text(11, 80)),
    (None, None),
    (-12, "\n".join(generate_text(1000 + line, 60) for line in range(1500))),
    (13, "ab" * 10_000),
]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ``doc_id``/``text`` DataFrame with extra columns that have conflicting or dotted names."""
    extra_columns = [lit("extra").alias(name) for name in [*CONFLICTING_COLUMNS, "a.b"]]
    return create_df(spark, rows, "doc_id long, text string").select(
        "*", *extra_columns
    )


def write_documents(folder: Path, rows: list[tuple]) -> str:
    """Write ``documents.parquet``, with a source of its own for every row."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    records = [
        dict(zip(schema.names, (*row, f"source{i}"))) for i, row in enumerate(rows)
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), folder / "documents.parquet")
    return str(folder)


def read_sample_rows(folder: str, name: str = "documents") -> list[tuple]:
    """Read the first two columns of a sample dataset as tuples."""
    table = pq.read_table(f"{folder}/{name}.parquet")
    return list(zip(table[0].to_pylist(), table[1].to_pylist()))
