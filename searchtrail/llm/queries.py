"""Queries that run each operator with production settings on a folder of Parquet datasets.

The folder contains ``documents.parquet`` and, for jobs that need them, ``benchmark.parquet`` and
``labels.parquet``. Vocabulary files are read from ``tokenizer_dir`` (default ``$TOKENIZER_DIR``).
Large outputs are reported as digests that can be compared across runs.
"""

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    arrow_udf,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import LongType

from searchtrail.llm import (
    bpe,
    credentials,
    decontamination,
    licenses,
    line_dedup,
    near_duplicates,
    quality,
    token_counts,
    token_files,
    toxicity,
)
from searchtrail.storage.files import escape_glob
from searchtrail.storage.scratch import scratch_folder


def read_dataset(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{folder}/{name}.parquet"))


def get_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, whether it is too short or repetitive, and if it is kept."""
    base_rules = lit([rule.name for rule in quality.BASE_RULES])
    return quality.evaluate_quality(read_dataset(spark, folder)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        arrays_overlap("broken_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    return encode_with_digests(read_dataset(spark, folder), tokenizer_dir).drop("ids")


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode documents with the 50k vocabulary and add digests of the ids and decoded bytes."""
    ranks = bpe.read_ranks(get_vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    ids = col("ids")
    return bpe.decode_documents(bpe.encode_documents(docs, ranks), ranks).select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        sha2(array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        ids,
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching item ids."""
    benchmark_df = read_dataset(spark, folder, "benchmark")
    flagged_df = decontamination.flag_contamination(
        read_dataset(spark, folder), benchmark_df
    )
    return flagged_df.withColumn("item_ids", concat_ws(",", "item_ids"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report the secrets in each document that are of a base kind or classified as live.

    Each source is treated as an owner, and each of its documents as a repository.
    """

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def count_findings(field: str, value: str) -> Column:
        return size(filter_findings(field, value)).cast("long").alias(f"n_{value}")

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(spans, ",")

    base_kinds = credentials.BASE_KINDS
    reported_findings = F.filter(
        "findings", lambda x: x["kind"].isin(base_kinds) | (x["verdict"] == "live")
    )
    return credentials.scan_secrets(
        read_dataset(spark, folder), "source", "doc_id"
    ).select(
        "doc_id",
        *[count_findings("kind", kind) for kind in base_kinds],
        sha2(format_spans(filter_findings("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(reported_findings).alias("spans"),
        *[count_findings("verdict", verdict) for verdict in ("live", "example")],
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels and score.

    The score is 1 if a license is mentioned by name, otherwise the highest containment.
    """

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    max_containment = zeroifnull(array_max("matches.containment"))
    return licenses.scan_licenses(read_dataset(spark, folder)).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.start").alias("first_word"),
        array_max("mentions.start").alias("last_word"),
        format_labels(col("mentions.label")).alias("base_labels"),
        format_labels(concat("mentions.label", "matches.label")).alias("labels"),
        when(size("mentions") > 0, 1.0).otherwise(max_containment).alias("score"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove the lines of each document that also appear in earlier documents."""
    deduplicated_df = line_dedup.deduplicate_lines(read_dataset(spark, folder))
    return deduplicated_df.selectExpr(
        "doc_id", "bigint(size(removed_lines)) AS n_removed_lines", "text"
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a minimum similarity of 0.8."""
    return near_duplicates.group_near_duplicates(read_dataset(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a fixed 25% of the labels for evaluation."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_dataset(spark, folder)
    model = toxicity.fit_toxicity(
        docs, read_dataset(spark, folder, "labels").filter(~is_held_out)
    )
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.3).cast("int").alias("predicted"),
    )


def unigram_token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document using unigram segmentation and the 32k SentencePiece vocabulary."""
    model_path = get_vocabulary_path("piece_bpe_32k.model", tokenizer_dir)
    return token_counts.count_tokens(read_dataset(spark, folder), model_path)


def stored_token_checksums(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write a token store, then read it back and return each document's offset, length and CRC-32.

    ``output_dir`` defaults to a scratch folder.
    """
    output_dir = output_dir or scratch_folder(spark, "tokens")
    tokenizer_path = get_vocabulary_path("byte_bpe_50k.json", tokenizer_dir)
    token_files.write_tokens(
        read_dataset(spark, folder), tokenizer_path, output_dir, end_id=0
    )
    tokens_df = token_files.read_tokens(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", _crc32_of_ids("ids").alias("ids_crc32")
    )


@arrow_udf(LongType())
def _crc32_of_ids(lists: pa.Array) -> pa.Array:
    return pa.array(
        [zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in lists], pa.int64()
    )
