"""Parallel CSV reader that supports line breaks in quoted fields.

With ``multiLine``, Spark's CSV reader uses one task per file, regardless of size. This module reads
files as lines in regular input splits instead. Each split computes its record boundaries for both
possible start states: inside and outside a quoted field. A pass over one summary row per split then
resolves the actual state, and only the lines of multi-line records are shuffled and reassembled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    bool_or,
    broadcast,
    col,
    expr,
    regexp_replace,
    xxhash64,
)

from searchtrail.functions.columns import sql_text
from searchtrail.operators.rows import create_empty_df, union_by_name
from searchtrail.sources.listing import PART_SUFFIX, CsvFile
from searchtrail.sources.quotes import track_quote_state
from searchtrail.storage.files import escape_glob

# Field values parsed as null, whether quoted or not. Matches the pandas defaults.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Only a leading quote opens a field. Possessive quantifiers avoid stack overflows on long fields.
_QUOTED_TEXT = '[^"]*+(?:""[^"]*+)*+'
_FIELD = f'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'
_BALANCED_QUOTES = rf'[^"]*+(?:(?:(?<=[^,])"|"{_QUOTED_TEXT}")[^"]*+)*+\z'

_SPLIT_COUNT_SETTING = "spark.sql.files.minPartitionNum"
_SPLIT_KEY = ["part", "split_start"]
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_FILE_WINDOW = "PARTITION BY file ORDER BY part, split_start"
_RECORD_SCHEMA = (
    "file string, record_no bigint, is_header boolean, is_closed boolean, text string"
)


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return the lines of a batch or streaming text source with file path and split offset."""
    return text_df.selectExpr(
        "_metadata.file_path AS part",
        "_metadata.file_block_start AS split_start",
        "value AS text",
    )


def read_records(spark: SparkSession, files: Sequence[CsvFile]) -> DataFrame:
    """Read the CSV records in ``files``. See ``assemble_records`` for the output format."""
    plain_files = [file for file in files if file.size and not file.options]
    linked_files = [file for file in files if file.size and file.options]
    if not plain_files and not linked_files:
        return create_empty_df(spark, _RECORD_SCHEMA)
    # Every pass must see the same splits, even if executors are added or removed in between.
    if spark.conf.get(_SPLIT_COUNT_SETTING, None) is None:
        spark.conf.set(_SPLIT_COUNT_SETTING, spark.sparkContext.defaultParallelism)
    return assemble_records(
        union_by_name(
            _read_lines(spark, group) for group in (plain_files, linked_files) if group
        )
    )


def _read_lines(spark: SparkSession, files: Sequence[CsvFile]) -> DataFrame:
    paths = [
        escape_glob(part.path) for file in files for part in file.parts if part.size
    ]
    options = dict(option for file in files for option in file.options)
    return with_file_metadata(spark.read.options(**options).text(paths, lineSep="\n"))


def assemble_records(lines_df: DataFrame) -> DataFrame:
    """Assemble lines into one row per header or non-empty record.

    Returns ``file``, ``record_no``, ``is_header``, ``is_closed`` and ``text``, where ``record_no``
    is the record's starting line number in the file. After an unterminated quote, lines are
    returned individually with ``is_closed`` false. If a file's first line ends in CRLF, all its
    records are assumed to; otherwise carriage returns are treated as data.
    """
    outside_pattern = sql_text(rf"\A{_BALANCED_QUOTES}")
    inside_pattern = sql_text(rf'\A{_QUOTED_TEXT}"{_BALANCED_QUOTES}')
    quote_state = track_quote_state(
        xxhash64(*_SPLIT_KEY),
        opens=expr(f"""contains(text, '"') AND text NOT RLIKE {outside_pattern}"""),
        stays_open=expr(
            f"""NOT contains(text, '"') OR text NOT RLIKE {inside_pattern}"""
        ),
    )
    quote_state_df = lines_df.withColumns(
        {"trace": quote_state, "has_return": col("text").endswith("\r")}
    )

    # Safe to broadcast: one row per split, so the size scales with the scan's task and file counts.
    resolved_df = quote_state_df.join(
        broadcast(_compute_split_start_states(quote_state_df)), _SPLIT_KEY
    ).selectExpr(
        "*",
        "first_line + trace.index AS line_no",
        "split_start = 0 AND trace.index = 0 AS is_header",
        "IF(entered_record IS NULL, trace.outside, trace.inside) AS state",
        "IF(state.record_start < 0, entered_record, first_line + state.record_start) AS record_no",
        "coalesce(line_no < unclosed_from, true) AS is_closed",
        "is_closed AND (record_no < line_no OR state.ends_open) AS is_piece",
        "crlf AND has_return AND NOT state.ends_open AS ends_in_return",
        "IF(ends_in_return, left(text, length(text) - 1), text) AS line",
    )
    single_line_df = resolved_df.where(
        "NOT is_piece AND (is_header OR line <> '')"
    ).selectExpr(
        "file", "line_no AS record_no", "is_header", "is_closed", "line AS text"
    )
    sorted_lines_sql = "sort_array(collect_list(struct(line_no, line))).line"
    multi_line_df = (
        resolved_df.where("is_piece")
        .groupBy("file", "record_no", "is_closed")
        .agg(
            bool_or("is_header").alias("is_header"),
            array_join(expr(sorted_lines_sql), "\n").alias("text"),
        )
    )
    return single_line_df.unionByName(multi_line_df)


def _compute_split_start_states(quote_state_df: DataFrame) -> DataFrame:
    """Compute each split's first line number and the record it continues, if any.

    Like a single line, a split either preserves, inverts or overwrites the quote state.
    """
    agg_exprs = (
        "count(*) AS lines",
        "min_by(has_return, trace.index) AS has_return",
        "max_by(trace.outside.ends_open, trace.index) AS opens",
        # Reset the state for each part file so an unterminated quote can't affect the next part.
        "max_by(IF(split_start > 0, trace.inside, trace.outside).ends_open, trace.index) AS stays",
        "max(trace.outside.record_start) AS start_if_outside",
        "nullif(max(trace.inside.record_start), -1) AS start_if_inside",
    )
    over_preceding = f"OVER ({_FILE_WINDOW} {_PRECEDING_ROWS_FRAME})"
    over_part = "OVER (PARTITION BY file, part)"
    base_state = f"coalesce(last(IF(opens = stays, opens != flipped, NULL), true) {over_preceding}, false)"
    last_start = "max(first_line + IF(enters_open, start_if_inside, start_if_outside))"
    part_ends_open = f"max_by(IF(enters_open, stays, opens), split_start) {over_part}"
    return (
        quote_state_df.groupBy(*_SPLIT_KEY)
        .agg(*map(expr, agg_exprs))
        .withColumn("file", regexp_replace("part", PART_SUFFIX, ""))
        .selectExpr(
            "*", f"count_if(opens AND NOT stays) {over_preceding} % 2 = 1 AS flipped"
        )
        .selectExpr(
            "*",
            f"split_start > 0 AND {base_state} != flipped AS enters_open",
            f"coalesce(sum(lines) {over_preceding}, 0) + 1 AS first_line",
        )
        .selectExpr(
            *_SPLIT_KEY,
            "file",
            "first_line",
            f"IF(enters_open, {last_start} {over_preceding}, NULL) AS entered_record",
            f"IF({part_ends_open}, {last_start} {over_part}, NULL) AS unclosed_from",
            f"first(has_return) OVER ({_FILE_WINDOW}) AS crlf",
        )
    )


def parse_cells(
    records_df: DataFrame, missing_tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Add a ``cells`` array of unquoted field values, with null for missing values."""
    field_pattern = sql_text(rf"\G({_FIELD}),")
    quoted_pattern = sql_text(rf'\A"({_QUOTED_TEXT})"')
    unquoted = f"""
        replace(regexp_extract(field, {quoted_pattern}), '""', '"')
        || regexp_replace(field, {quoted_pattern}, '')
    """
    values = f"""
        CASE WHEN contains(text, '"') THEN transform(
            regexp_extract_all(text || ',', {field_pattern}),
            field -> IF(startswith(field, '"'), {unquoted}, field)
        ) ELSE split(text, ',') END
    """
    tokens = ", ".join(map(sql_text, missing_tokens)) or "NULL"
    cells = f"transform({values}, value -> IF(value IN ({tokens}) AND NOT is_header, NULL, value))"
    return records_df.withColumn("cells", expr(cells))
