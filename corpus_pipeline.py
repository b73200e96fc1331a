"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

``sf_dir`` is a directory containing ``documents.parquet`` and ``benchmark.parquet``. Each stage
reads the full output of the previous stage, and all but the last preserve the input columns.

All stages process texts without truncation, treat null text as empty, and return empty output for
empty input. Other columns may be nullable and have any name. Ties are broken by ascending id,
nulls last. Duplicate rows are treated identically until near-deduplication keeps one of them.
"""

import argparse
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from searchtrail.llm.decontamination import drop_contaminated
from searchtrail.llm.line_dedup import strip_duplicate_lines
from searchtrail.llm.near_duplicates import drop_near_duplicates
from searchtrail.llm.quality import filter_by_quality
from searchtrail.llm.queries import encode_with_digests, read_dataset
from searchtrail.session import build_session
from searchtrail.storage.files import Files, escape_glob
from searchtrail.storage.scratch import scratch_folder, scratch_scope

_SUCCESS_MARKER_CONFIG = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_by_quality(docs)


def remove_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines seen in earlier documents, drop documents left empty and update ``n_chars``."""
    deduped_df = strip_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact or near duplicates, choosing the smallest ``doc_id``."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, read_dataset(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count, and digests of the ids and the decoded bytes."""
    return encode_with_digests(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_copied_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages, writing each output as plain Parquet and reading it back for the next.

    Output goes to ``target``, or to the shared scratch directory by default. A stage is complete
    once Spark has written its ``_SUCCESS`` marker, so a rerun with the same ``target`` resumes at
    the first incomplete stage. A target must therefore not be reused for a different input.
    """
    target = target or scratch_folder(spark, "pipeline")
    docs = read_dataset(spark, sf_dir)
    is_complete = True
    for name, stage in STAGES:
        stage_files = Files(spark, f"{target}/{name}")
        attempt_number, attempt_dir = _get_latest_attempt(stage_files)
        is_complete = (
            is_complete
            and attempt_number > 0
            and stage_files.exists(f"{attempt_dir}/_SUCCESS")
        )
        if not is_complete:
            attempt_dir = f"data-{attempt_number + 1}"
            with scratch_scope():
                output_df = stage(spark, docs, sf_dir)
                output_df.write.option(_SUCCESS_MARKER_CONFIG, True).parquet(
                    f"{stage_files.root}/{attempt_dir}"
                )
        docs = spark.read.parquet(escape_glob(f"{stage_files.root}/{attempt_dir}"))
    return docs


def _get_latest_attempt(stage_files: Files) -> tuple[int, str]:
    """Return the latest attempt's number and directory name, or ``(0, "")`` if there is none.

    Each attempt writes to its own directory, so nothing is overwritten.
    """
    matches = (re.match(r"data-(\d+)", name) for name in stage_files.names())
    return max(
        ((int(match[1]), match.string) for match in matches if match), default=(0, "")
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's row count and output directory."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "source", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="folder for the stages' tables")
    args = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    run(spark, args.source, args.target)
    for name, _ in STAGES:
        stage_files = Files(spark, f"{args.target}/{name}")
        output_dir = f"{stage_files.root}/{_get_latest_attempt(stage_files)[1]}"
        print(
            name,
            spark.read.parquet(escape_glob(output_dir)).count(),
            output_dir,
            sep="\t",
        )


if __name__ == "__main__":
    main()
