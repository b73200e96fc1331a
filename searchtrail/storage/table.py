"""A versioned Parquet table with atomic commits.

Spark's overwrite mode deletes before it writes, so a failure in between loses the table. Here each
write goes to a new directory and is committed by a numbered JSON manifest that lists the table's
data directories. Uncommitted directories are never read. Assumes a single writer at a time.
"""

import json
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from searchtrail.functions.columns import quoted
from searchtrail.operators.joins import lookup_join
from searchtrail.operators.rows import create_empty_df, union_by_name
from searchtrail.storage.files import Files, escape_glob

# Beyond this many data directories, the most recent ones are compacted to keep reads cheap.
MAX_FOLDERS = 16

_PARTITION = "partition_no"
_DELETED = "_deleted"
_CODEC_SETTING = "spark.sql.parquet.compression.codec"

Partitions = Collection[int] | None
"""The partitions to read, or None for all."""


def with_deletions(upserts_df: DataFrame, deletes_df: DataFrame) -> DataFrame:
    """Combine upserts with tombstones for the stored rows in ``deletes_df``.

    Upserting the result deletes the keys that appear only in ``deletes_df``.
    """
    return union_by_name(
        df.withColumn(_DELETED, lit(df is deletes_df))
        for df in (upserts_df, deletes_df)
    )


@dataclass(frozen=True)
class Version:
    """The manifest of a committed table version."""

    number: int
    schema: dict
    folders: list[str]
    key: list[str]
    """Upsert key columns, if any. A key's rows in later directories supersede its earlier rows."""
    batch: int | None
    """The ID of the latest delivery or micro-batch committed to the table."""
    partition_by: str | None = None


class Table:
    """A table at ``path`` that supports overwrite, append and upsert.

    Writes with a ``batch_id`` are idempotent: already committed IDs are skipped, so a delivery or
    micro-batch can safely be retried after a failure.

    A new table is partitioned by ``partition_by``, an integer SQL expression, which enables
    partition pruning. For pruned reads to be correct, an upsert of a key must write to every
    partition that is read and contains the key. With ``tidy``, ``free_replaced`` runs before each
    write, so readers of the previous version must finish before the next write starts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        tidy: bool = False,
    ):
        self.spark = spark
        self._partition_by = partition_by
        self._tidy = tidy
        self._files = Files(spark, path)
        self.path = self._files.root
        self._known: Version | None = None

    def version(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        if self._known is None or self._files.exists(
            self._version_file(self._known.number + 1)
        ):
            manifests = [
                name
                for name in self._files.names("_versions")
                if name.endswith(".json")
            ]
            if manifests:
                manifest_json = self._files.read_text(f"_versions/{manifests[-1]}")
                self._known = Version(**json.loads(manifest_json))
        return self._known

    def exists(self) -> bool:
        return self.version() is not None

    def includes(self, batch_id: int | None) -> bool:
        """Return whether the given delivery or micro-batch has already been committed."""
        version = self.version()
        if batch_id is None or version is None or version.batch is None:
            return False
        return batch_id <= version.batch

    def locations(self) -> list[str]:
        """Return the current version's data directories, oldest first."""
        return [f"{self.path}/{folder}" for folder in self._current().folders]

    def is_one_plain_folder(self) -> bool:
        """Return whether the first location, read as plain Parquet, is exactly the current data."""
        version = self._current()
        is_plain = (
            not version.partition_by and _DELETED not in _parse_schema(version).names
        )
        return is_plain and len(version.folders) == 1

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read a snapshot of the current version, unaffected by later writes."""
        version = self._current()
        return _drop_tombstones(self._merge(version, version.folders, partitions))

    def sql(self) -> str:
        """Build a SQL query over the current version, for use in a view definition."""
        columns = _parse_schema(self._current()).names
        subqueries = [
            f"(SELECT {', '.join(map(quoted, columns))} FROM parquet.{quoted(escape_glob(folder))})"
            for folder in self.locations()
        ]
        key = [quoted(name) for name in self._current().key]
        join_condition = " AND ".join(f"newer.{name} <=> older.{name}" for name in key)
        query = f"SELECT * FROM {subqueries[0]}"
        for subquery in subqueries[1:]:
            if key:
                query = f"SELECT * FROM ({query}) older ANTI JOIN {subquery} newer ON {join_condition}"
            query += f" UNION ALL SELECT * FROM {subquery}"
        if _DELETED in columns:
            return f"SELECT * EXCEPT ({_DELETED}) FROM ({query}) WHERE NOT {_DELETED}"
        return query

    def last_written(self) -> DataFrame:
        """Return the rows of the latest write, for incremental updates of downstream tables."""
        version = self._current()
        return _drop_tombstones(self._scan(version, version.folders[-1:]))

    def written_earlier(self, partitions: Partitions = None) -> DataFrame:
        """Return the table's rows as they were before the latest append or upsert."""
        version = self._current()
        if len(version.folders) == 1:
            return self.read().limit(0)
        return _drop_tombstones(self._merge(version, version.folders[:-1], partitions))

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table's data and schema with ``df``."""
        if self._begin(batch_id):
            self._write(df, [], [], batch_id)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append ``df`` to the table."""
        self._add(df, [], batch_id)

    def upsert(
        self, df: DataFrame, key: Sequence[str], batch_id: int | None = None
    ) -> None:
        """Replace all rows for each key in ``df`` (null-safe), writing only ``df`` to storage."""
        self._add(df, list(key), batch_id)

    def compact(self) -> None:
        """Rewrite the current rows into a single directory."""
        version = self._current()
        self._write(self._merge(version, version.folders), [], [], version.batch)

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted directories, for a retention job to delete later."""
        version = self.version()
        active_folders = version.folders if version else []
        return [
            f"{self.path}/{name}"
            for name in self._files.names()
            if name.startswith("data-") and name not in active_folders
        ]

    def free_replaced(self) -> int:
        """Delete the unused directories written by this process and return the number deleted.

        This invalidates DataFrames of earlier versions. Must not run during a write.
        """
        names = [path.rpartition("/")[2] for path in self.unused_folders()]
        return sum(map(self._files.remove_own, names))

    def rows_on_storage(self) -> int:
        """Count the rows in all data files, including those outside the current version."""
        folders = [name for name in self._files.names() if name.startswith("data-")]
        return self._scan(self._current(), folders).count()

    def _begin(self, batch_id: int | None) -> bool:
        """Run cleanup if enabled and return whether the batch still needs to be written."""
        if self._tidy:
            self.free_replaced()
        return not self.includes(batch_id)

    def _add(self, df: DataFrame, key: list[str], batch_id: int | None) -> None:
        if not self._begin(batch_id):
            return
        version = self.version()
        if version is None:
            self._write(df, [], key, batch_id)
            return
        if len(version.folders) > 1 and version.key != key:
            raise ValueError(
                f"{self.path} is keyed by {version.key}; compact it to use {key}."
            )
        expected_schema = _parse_schema(version)
        if dict(df.dtypes) != {
            field.name: field.dataType.simpleString() for field in expected_schema
        }:
            raise ValueError(
                f"{self.path} holds {expected_schema.simpleString()}, not {df.dtypes}."
            )
        if len(version.folders) >= MAX_FOLDERS:
            version = self._merge_recent(version)
        if df.columns != expected_schema.names:
            df = df.select(*expected_schema.names)
        self._write(
            df, version.folders, key, version.batch if batch_id is None else batch_id
        )

    def _merge_recent(self, version: Version) -> Version:
        """Compact recent directories, skipping leading ones larger than all later ones combined."""
        sizes = [self._files.size(folder) for folder in version.folders]
        num_retained = 0
        while num_retained < len(sizes) - 2 and sizes[num_retained] > sum(
            sizes[num_retained + 1 :]
        ):
            num_retained += 1
        merged_df = self._merge(version, version.folders[num_retained:])
        self._write(
            merged_df, version.folders[:num_retained], version.key, version.batch
        )
        return self._current()

    def _write(
        self,
        df: DataFrame,
        retained_folders: list[str],
        key: list[str],
        batch_id: int | None,
    ) -> None:
        previous = self.version()
        number = previous.number + 1 if previous else 1
        partition_by = previous.partition_by if previous else self._partition_by
        folder = self._files.new_folder(f"data-{number}")
        if partition_by:
            self._write_partitions(df, folder, partition_by)
        else:
            _create_writer(df).parquet(f"{self.path}/{folder}")
        schema = df.schema.jsonValue()
        version = Version(
            number, schema, [*retained_folders, folder], key, batch_id, partition_by
        )
        self._files.create_text(self._version_file(number), json.dumps(asdict(version)))
        self._known = version

    def _write_partitions(self, df: DataFrame, folder: str, partition_by: str) -> None:
        output_df = df.withColumn(_PARTITION, expr(partition_by))
        _create_writer(output_df.hint("rebalance", _PARTITION)).parquet(
            f"{self.path}/{folder}", partitionBy=_PARTITION
        )
        if not any(name.startswith(_PARTITION) for name in self._files.names(folder)):
            # Spark writes no partitions for empty input, but SQL readers need a file for the schema.
            create_empty_df(self.spark, df.schema).write.parquet(
                f"{self.path}/{folder}", "append"
            )

    def _current(self) -> Version:
        version = self.version()
        if version is None:
            raise FileNotFoundError(f"No finished table at {self.path}")
        return version

    def _merge(
        self, version: Version, folders: list[str], partitions: Partitions = None
    ) -> DataFrame:
        if not version.key or len(folders) == 1:
            return self._scan(version, folders, partitions)
        key_expr = f"struct({', '.join(map(quoted, version.key))}) AS _key"
        commit_dfs = [
            self._scan(version, [folder], partitions).selectExpr(
                "*", key_expr, f"{index} AS _write"
            )
            for index, folder in enumerate(folders)
        ]
        latest_commit_df = (
            union_by_name(commit_dfs[1:])
            .groupBy("_key")
            .agg(F.max("_write").alias("_latest"))
        )
        retained_df = lookup_join(
            union_by_name(commit_dfs[:-1]), latest_commit_df, "_key"
        ).filter("_write >= coalesce(_latest, 0)")
        return (
            commit_dfs[-1]
            .unionByName(retained_df.drop("_latest"))
            .drop("_key", "_write")
        )

    def _scan(
        self, version: Version, folders: list[str], partitions: Partitions = None
    ) -> DataFrame:
        if version.partition_by and partitions is not None:
            partition_paths = (
                f"{folder}/{_PARTITION}={number}"
                for folder in folders
                for number in partitions
            )
            folders = list(filter(self._files.exists, partition_paths))
        if not folders:
            return create_empty_df(self.spark, _parse_schema(version))
        paths = [escape_glob(f"{self.path}/{folder}") for folder in folders]
        return self.spark.read.schema(_parse_schema(version)).parquet(
            *paths, recursiveFileLookup=True
        )

    @staticmethod
    def _version_file(number: int) -> str:
        return f"_versions/{number:010d}.json"


def _create_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer with the session's codec, or zstd: Snappy barely compresses random hex IDs."""
    codec = df.sparkSession.conf.get(_CODEC_SETTING, None) or "zstd"
    return df.write.option("compression", codec)


def _parse_schema(version: Version) -> StructType:
    return StructType.fromJson(version.schema)


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(f"NOT {_DELETED}").drop(_DELETED) if _DELETED in df.columns else df
