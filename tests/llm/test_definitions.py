"""Test that corpus jobs with a SQL definition match that definition's results in DuckDB."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from searchtrail.definitions import load_sql_definition
from searchtrail.llm.queries import benchmark_contamination, quality_verdicts
from tests.helpers import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, write_documents


@pytest.fixture(params=["sample", "odd"])
def dataset(request, tmp_path):
    if request.param == "sample":
        return request.getfixturevalue("medium_data")
    items = {
        "item_id": [1, 2, 3, 10],
        "text": [None, "la " * 9, generate_text(9, 20), generate_text(9, 90)],
    }
    pq.write_table(pa.table(items), tmp_path / "benchmark.parquet")
    return write_documents(
        tmp_path, [(doc_id, text) for doc_id, (_, text) in enumerate(EDGE_CASE_ROWS)]
    )


def test_quality_counts(spark, dataset):
    counts_df = quality_verdicts(spark, dataset).drop("kept", "broken_rules")
    assert_matches_sql(counts_df, dataset, load_sql_definition("quality_counts"))


def test_contamination(spark, dataset):
    flagged_df = benchmark_contamination(spark, dataset)
    assert_matches_sql(
        flagged_df, dataset, load_sql_definition("benchmark_contamination")
    )
