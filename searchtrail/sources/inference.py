"""Schema inference for CSV files.

All files are parsed once and their cells materialized. Cells are then classified on the executors;
the driver collects only per-column counts and each column's first value to infer its type.
"""

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import compress

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    expr,
    greatest,
    isnull,
    length,
    lit,
    min_by,
    posexplode,
    size,
    when,
)

from searchtrail.functions.columns import is_in_numbers, quoted
from searchtrail.operators.ranking import top_n_per_group
from searchtrail.operators.rows import create_local_df
from searchtrail.parallel import run_in_parallel
from searchtrail.sources.datetimes import (
    DATE_SHAPES,
    DatetimeFormat,
    infer_datetime_format,
    extract_zone_offset,
)
from searchtrail.sources.listing import CsvFile, ensure_readable
from searchtrail.sources.records import MISSING_TOKENS, read_records, parse_cells
from searchtrail.storage.scratch import materialize

log = logging.getLogger(__name__)

# A column is inferred as datetime if more than DETECTION_PERCENT of its first SAMPLE_SIZE non-null
# values match the same date pattern.
SAMPLE_SIZE = 100
DETECTION_PERCENT = 80

INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
# Recognised boolean literals; t and f remain strings.
_BOOLEANS = ("True", "TRUE", "true", "False", "FALSE", "false")
_VALUE_TYPES = ("integer", "huge integer", "decimal", "boolean", "text")

TextRule = Callable[[str, str], bool]
"""Predicate on (table name, column name): true keeps the column a string regardless of its values."""


def no_text_rule(table: str, column: str) -> bool:
    return False


@dataclass
class ColumnProfile:
    """Statistics and inferred type for one column of a CSV file."""

    position: int
    name: str
    kinds: Counter = field(default_factory=Counter)
    """Value counts by type: integer, huge integer (overflows bigint), decimal, boolean or text."""
    missing: int = 0
    sampled: int = 0
    matched: int = 0
    layout: DatetimeFormat | None = None
    """The datetime format, if the column is parsed as datetimes."""

    @property
    def is_datetime(self) -> bool:
        return 100 * self.matched > DETECTION_PERCENT * self.sampled

    @property
    def type(self) -> str:
        """The narrowest type for all values. Nulls widen integers to double and booleans to string."""
        value_types = set(self.kinds)
        if self.layout:
            return "timestamp_ntz"
        if not value_types:
            return "double" if self.missing else "string"
        if value_types == {"integer"}:
            return "double" if self.missing else "bigint"
        if "decimal" in value_types and value_types <= {
            "integer",
            "huge integer",
            "decimal",
        }:
            return "double"
        return (
            "boolean" if value_types == {"boolean"} and not self.missing else "string"
        )

    def typed(self, as_text: bool = False) -> str:
        """Return SQL that extracts this column from ``cells`` and casts it unless ``as_text`` is set."""
        cell_sql = f"get(cells, {self.position - 1})"
        if as_text:
            return cell_sql
        return (
            self.layout.parse(cell_sql)
            if self.layout
            else f"CAST({cell_sql} AS {self.type})"
        )


@dataclass
class FileProfile:
    """Profiling results for one file. ``columns`` is empty if ``problem`` is set."""

    number: int
    file: CsvFile
    problem: str | None
    rows: int = 0
    columns: list[ColumnProfile] = field(default_factory=list)


class CsvScan:
    """Read and profile CSV files once, for reporting or for loading into typed tables."""

    def __init__(
        self,
        spark: SparkSession,
        files: Sequence[CsvFile],
        missing_tokens: Sequence[str] = MISSING_TOKENS,
    ):
        self.spark = spark
        # The initial error status remains if no header is found in the file.
        self.files = [
            FileProfile(file_no, file, "failed" if file.size else "empty")
            for file_no, file in enumerate(files)
        ]
        files = [ensure_readable(file) for file in files]
        file_numbers_df = create_local_df(
            spark, enumerate(f.uri for f in files), "file_no int, file string"
        )
        records_df = read_records(spark, files).join(broadcast(file_numbers_df), "file")
        parsed_df = parse_cells(records_df, missing_tokens).drop("file", "text")
        self._records = materialize(parsed_df, "file_no")
        file_stats, type_counts = run_in_parallel(
            lambda job: job(), [self._shapes, self._kinds]
        )
        self._read_headers(file_stats)
        self._detect_datetimes(self._classify_cells(type_counts))
        self._zones_checked: set[int] = set()

    def typed_rows(
        self, profile: FileProfile, stays_text: TextRule = no_text_rule
    ) -> DataFrame:
        """Return a file's rows cast to the inferred types, except columns matching ``stays_text``."""
        self._check_zones(profile)
        names = _deduplicate_column_names([column.name for column in profile.columns])
        df = self._rows_of(profile)
        exprs = [
            c.typed(stays_text(profile.file.table_name, c.name))
            for c in profile.columns
        ]
        return df.selectExpr(*map("{} AS {}".format, exprs, map(quoted, names)))

    def datetime_columns(self) -> DataFrame:
        """Return the sample size, match count and datetime detection result per file and column."""
        return create_local_df(
            self.spark,
            [
                (p.file.key, c.position, c.name, c.sampled, c.matched, c.is_datetime)
                for p, c in self._columns()
            ],
            "object_key string, position bigint, column_name string, "
            "sampled bigint, matched bigint, is_datetime boolean",
        )

    def column_types(self) -> DataFrame:
        """Return the inferred type and missing value count per file and column."""
        run_in_parallel(self._check_zones, self.files)
        return create_local_df(
            self.spark,
            [
                (p.file.key, c.position, c.name, c.type, c.missing)
                for p, c in self._columns()
            ],
            "object_key string, position bigint, column_name string, "
            "column_type string, missing_cells bigint",
        )

    def parsed_datetimes(self) -> DataFrame:
        """Return each datetime column's distinct strings and their timestamps (null if unparseable)."""
        run_in_parallel(self._check_zones, self.files)
        columns = [(p, c) for p, c in self._columns() if c.layout]
        value_counts_df = (
            self._cells_of(columns)
            .groupBy("object_key", "position", "layout_no", "cell")
            .agg(F.count("*").alias("cells"))
        )
        return value_counts_df.select(
            "object_key",
            col("position").cast("bigint"),
            col("cell").alias("cell_text"),
            self._parsed_cell().alias("parsed"),
            "cells",
        )

    def datetime_losses(self) -> DataFrame:
        """Count the non-null values and parse failures in each datetime column."""
        failure_count = when(isnull("parsed"), col("cells")).otherwise(0)
        return (
            self.parsed_datetimes()
            .groupBy("object_key", "position")
            .agg(
                F.sum("cells").alias("cells"), F.sum(failure_count).alias("lost_cells")
            )
        )

    def _columns(self) -> list[tuple[FileProfile, ColumnProfile]]:
        return [
            (profile, column) for profile in self.files for column in profile.columns
        ]

    def _column_at(self, row) -> ColumnProfile:
        return self.files[row.file_no].columns[row.position - 1]

    def _layouts(self) -> list[DatetimeFormat]:
        return list(
            dict.fromkeys(
                column.layout for _, column in self._columns() if column.layout
            )
        )

    def _parsed_cell(self) -> Column:
        parse_exprs = [
            when(col("layout_no") == index, expr(datetime_format.parse("cell")))
            for index, datetime_format in enumerate(self._layouts())
        ]
        return coalesce(*parse_exprs, lit(None).cast("timestamp_ntz"))

    def _values(self, file_numbers: set[int], condition: str = "true") -> DataFrame:
        """Explode the data records of the given files into one row per non-null cell."""
        return (
            self._records.filter(is_in_numbers("file_no", file_numbers))
            .filter(f"NOT is_header AND {condition}")
            .select(
                "file_no", "record_no", posexplode("cells").alias("position", "cell")
            )
            .filter("cell IS NOT NULL")
            .withColumn("position", col("position") + 1)
        )

    def _cells_of(self, columns: list[tuple[FileProfile, ColumnProfile]]) -> DataFrame:
        """Return the non-null cells of the given datetime columns, with their format index."""
        formats = self._layouts()
        columns_df = create_local_df(
            self.spark,
            [
                (p.number, c.position, p.file.key, formats.index(c.layout))
                for p, c in columns
            ],
            "file_no int, position int, object_key string, layout_no int",
        )
        values_df = self._values({p.number for p, _ in columns})
        return values_df.join(broadcast(columns_df), ["file_no", "position"])

    def _shapes(self) -> list[Row]:
        file_stats_df = self._records.groupBy("file_no").agg(
            collect_set(when(col("is_header"), col("cells"))).alias("headers"),
            F.max(size("cells")).alias("width"),
            bool_and("is_closed").alias("is_closed"),
            count_if(~col("is_header")).alias("rows"),
        )
        return file_stats_df.collect()

    def _read_headers(self, file_stats: list[Row]) -> None:
        """Create column profiles from each file's header and flag malformed files.

        A file is malformed if a record has more fields than the header, a quote is unclosed or its
        part files have different headers.
        """
        for stats in file_stats:
            profile = self.files[stats.file_no]
            header, *other_headers = stats.headers
            if other_headers or stats.width > len(header) or not stats.is_closed:
                profile.problem = "malformed"
                continue
            profile.problem, profile.rows = None, stats.rows
            profile.columns = [
                ColumnProfile(position, name, missing=stats.rows)
                for position, name in enumerate(header, start=1)
            ]

    def _kinds(self) -> list[Row]:
        """Count values by type, returning one row per column.

        Bucketing record numbers by powers of two also gives an upper bound for each column's
        sample. This avoids sorting whole files, even for a column with many leading nulls.
        """
        cell = col("cell")
        integer_type = when(cell.try_cast("bigint").isNull(), "huge integer").otherwise(
            "integer"
        )
        value_type = (
            when(
                cell.rlike(_DECIMAL),
                when(cell.rlike(INTEGER), integer_type).otherwise("decimal"),
            )
            .when(cell.isin(*_BOOLEANS), "boolean")
            .otherwise("text")
        )
        running_count = F.sum("cells").over(
            Window.partitionBy("file_no", "position").orderBy("bits")
        )
        count_exprs = [
            F.sum(when(col("kind") == name, col("cells"))) for name in _VALUE_TYPES
        ]
        type_counts_df = (
            self._values({profile.number for profile in self.files})
            .withColumns({"kind": value_type, "bits": length(F.bin("record_no"))})
            .groupBy("file_no", "position", "kind", "bits")
            .agg(F.count("*").alias("cells"))
            .withColumn("enough_bits", when(running_count >= SAMPLE_SIZE, col("bits")))
            .groupBy("file_no", "position")
            .agg(
                array(*count_exprs).alias("cells"),
                coalesce(F.min("enough_bits"), F.max("bits")).alias("sample_bits"),
            )
        )
        return type_counts_df.collect()

    def _classify_cells(self, type_counts: list[Row]) -> dict[tuple[int, int], int]:
        """Update the column profiles' counts and return each sample's exclusive ``record_no`` bound."""
        valid_rows = [row for row in type_counts if not self.files[row.file_no].problem]
        for row in valid_rows:
            column = self._column_at(row)
            column.kinds.update(
                {
                    value_type: count
                    for value_type, count in zip(_VALUE_TYPES, row.cells)
                    if count
                }
            )
            column.missing -= column.kinds.total()
            column.sampled = min(SAMPLE_SIZE, column.kinds.total())
        return {(row.file_no, row.position): 2**row.sample_bits for row in valid_rows}

    def _detect_datetimes(self, sample_bounds: dict[tuple[int, int], int]) -> None:
        """Detect datetime columns by matching each text column's first values against date patterns."""
        bounds = [
            (p.number, c.position, sample_bounds[p.number, c.position])
            for p, c in self._columns()
            if "text" in c.kinds
        ]
        if not bounds:
            return
        max_bound = max(bound for _, _, bound in bounds)
        bounds_df = create_local_df(
            self.spark, bounds, "file_no int, position int, sample_end bigint"
        )
        candidates_df = (
            self._values(
                {file_no for file_no, _, _ in bounds}, f"record_no < {max_bound}"
            )
            .join(broadcast(bounds_df), ["file_no", "position"])
            .filter("record_no < sample_end")
        )
        match_counts = [
            count_if(col("cell").rlike(rf"\A{pattern}")) for pattern in DATE_SHAPES
        ]
        sample_stats_df = (
            top_n_per_group(
                candidates_df, ["file_no", "position"], ["record_no"], SAMPLE_SIZE
            )
            .groupBy("file_no", "position")
            .agg(
                greatest(*match_counts).alias("matched"),
                min_by("cell", "place").alias("example"),
            )
        )
        for row in sample_stats_df.filter("matched > 0").collect():
            column = self._column_at(row)
            column.matched = row.matched
            column.layout = (
                infer_datetime_format(row.example) if column.is_datetime else None
            )

    def _check_zones(self, profile: FileProfile) -> None:
        """Fall back to string for datetime columns whose parseable values have mixed zone offsets.

        The check runs lazily and per file, so it doesn't block other files from loading.
        """
        zoned_columns = [
            c for c in profile.columns if c.layout and c.layout.allows_zone
        ]
        if not zoned_columns or profile.number in self._zones_checked:
            return
        offsets = [
            when(
                expr(f"{c.typed()} IS NOT NULL"),
                extract_zone_offset(expr(c.typed(as_text=True))),
            )
            for c in zoned_columns
        ]
        mixed_offsets_df = self._rows_of(profile).select(
            [F.min(offset) != F.max(offset) for offset in offsets]
        )
        for column in compress(zoned_columns, mixed_offsets_df.collect()[0]):
            log.warning("%s: the times in %s stay text", profile.file.key, column.name)
            column.layout = None
        self._zones_checked.add(profile.number)

    def _rows_of(self, profile: FileProfile) -> DataFrame:
        return self._records.filter(f"file_no = {profile.number} AND NOT is_header")


def _deduplicate_column_names(header: list[str]) -> list[str]:
    """Return column names that are non-empty and unique, ignoring case."""
    names, seen = [], set()
    for position, name in enumerate(header, start=1):
        name = name or f"column_{position}"
        while name.lower() in seen:
            name = f"{name}_{position}"
        names.append(name)
        seen.add(name.lower())
    return names
