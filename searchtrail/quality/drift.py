"""Detect schema and data drift between new CSV exports and stored raw tables before a reload."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, posexplode

from searchtrail.operators.rows import create_local_df, union_by_name
from searchtrail.parallel import run_in_parallel
from searchtrail.schemas import DATASET_NAMES
from searchtrail.sources.inference import CsvScan
from searchtrail.sources.listing import list_csv_files
from searchtrail.sources.raw import Source, open_raw
from searchtrail.storage.scratch import scratch_scope


class _ColumnStats(NamedTuple):
    type: str | None = None
    null_share: float | None = None


class _DriftDataset:
    """A table or export. Columns are aliased by position because names may differ only in case."""

    def __init__(self, df: DataFrame, column_names: list[str]):
        self._slots = {
            name: f"column_{position}" for position, name in enumerate(column_names)
        }
        self._rows = df.toDF(*map("column_{}".format, range(len(column_names))))
        self.size, *non_null_counts = self._rows.select(
            *map(F.count, ["*", *self._slots.values()])
        ).first()
        types = dict(self._rows.dtypes)
        self.columns = {
            name: _ColumnStats(
                types[alias], (self.size - count) / self.size if self.size else None
            )
            for (name, alias), count in zip(
                self._slots.items(), non_null_counts, strict=True
            )
        }
        self.texts = {
            name for name, stats in self.columns.items() if stats.type == "string"
        }

    def values(self, column_names: list[str]) -> DataFrame:
        """Unpivot the given string columns, hashing long values to reduce shuffle size."""
        unpivoted_df = self._rows.select(
            posexplode(array(*map(self._slots.get, column_names)))
        )
        return unpivoted_df.selectExpr(
            "pos", "IF(length(col) < 64, col, sha2(col, 256)) AS value"
        )


@scratch_scope()
def export_drift(
    spark: SparkSession, source: Source, folder: str, prefix: str = ""
) -> DataFrame:
    """Compare each raw column's stored type and null rate with what a reload would produce.

    ``change`` is ``added``, ``dropped``, ``retyped`` or ``same``. For columns that are strings on
    both sides, ``distance`` is the total variation distance: the fraction of rows that would have
    to change for the distributions to match. A missing or unreadable export is treated as having
    no columns. Nothing is written.
    """
    raw = open_raw(spark, source)
    files = [
        f
        for f in list_csv_files(spark, folder, prefix)
        if f.table_name in DATASET_NAMES
    ]
    scan = CsvScan(spark, files)
    profiles = {
        profile.file.table_name: profile for profile in scan.files if profile.columns
    }

    def compare_table(table: str) -> list[tuple]:
        stored = _DriftDataset(raw.as_stored(table), raw.as_stored(table).columns)
        export_stats, distances = {}, {}
        if profile := profiles.get(table):
            export = _DriftDataset(
                scan.typed_rows(profile), [column.name for column in profile.columns]
            )
            export_stats = export.columns
            distances = _total_variation_distances(stored, export)
        rows = []
        for name in stored.columns | export_stats:
            old = stored.columns.get(name, _ColumnStats())
            new = export_stats.get(name, _ColumnStats())
            types, null_rates = zip(old, new)
            key = DATASET_NAMES[table], name
            rows.append(
                (
                    *key,
                    *types,
                    _classify_column_change(*types),
                    *null_rates,
                    distances.get(name),
                )
            )
        return rows

    return create_local_df(
        spark,
        [row for rows in run_in_parallel(compare_table, DATASET_NAMES) for row in rows],
        "table_name string, column_name string, stored_type string, export_type string, "
        "change string, stored_null_share double, export_null_share double, distance double",
    )


def _classify_column_change(stored_type: str | None, export_type: str | None) -> str:
    if stored_type and export_type:
        return "same" if stored_type == export_type else "retyped"
    return "dropped" if stored_type else "added"


def _total_variation_distances(
    stored: _DriftDataset, export: _DriftDataset
) -> dict[str, float]:
    """Compute the total variation distance for each column that is a string in both datasets."""
    string_cols = sorted(stored.texts & export.texts)
    if not (string_cols and stored.size and export.size):
        return {}
    values_df = union_by_name(
        dataset.values(string_cols).withColumn("is_stored", lit(dataset is stored))
        for dataset in (stored, export)
    )
    freq_diff = (
        count_if("is_stored") / stored.size - count_if(~col("is_stored")) / export.size
    )
    diffs = values_df.groupBy("pos", "value").agg(F.abs(freq_diff).alias("gap"))
    return {
        string_cols[pos]: total / 2
        for pos, total in diffs.groupBy("pos").sum("gap").collect()
    }
