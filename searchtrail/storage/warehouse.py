"""A directory of tables organized into layers and registered in Spark's catalog for SQL clients."""

import re
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from searchtrail.functions.columns import quoted, sql_text
from searchtrail.storage.files import Files
from searchtrail.storage.scratch import scratch_folder
from searchtrail.storage.table import Table

# Replacing a catalog entry takes several statements, which concurrent builds must not interleave.
CATALOG_LOCK = threading.RLock()


def _escape_identifier(name: str) -> str:
    """Escape a table name for use in paths and the catalog: ``a-b`` becomes ``a_x2d_b``."""
    return (
        re.sub(r"\W", lambda match: f"_x{ord(match[0]):x}_", name, flags=re.ASCII)
        or "_x_"
    )


class Warehouse:
    """Tables at ``root/<layer>/<name>``, registered in the catalog as ``<prefix><layer>.<name>``.

    Storage is the source of truth: a new process with an empty catalog can rediscover every table.
    With ``tidy``, a long-running job deletes its superseded data before each write.
    """

    def __init__(
        self, spark: SparkSession, root: str, prefix: str = "", tidy: bool = False
    ):
        self.spark = spark
        self.files = Files(spark, str(root))
        self.root = self.files.root
        self.prefix = prefix
        self._tidy = tidy

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse under ``adhoc_<layer>`` for the application's lifetime."""
        return cls(spark, scratch_folder(spark, "warehouse"), prefix="adhoc_")

    def table(self, layer: str, name: str, partition_by: str | None = None) -> Table:
        path = f"{self.root}/{layer}/{_escape_identifier(name)}"
        return Table(self.spark, path, partition_by, self._tidy)

    def replace(
        self, layer: str, name: str, df: DataFrame, description: str = ""
    ) -> DataFrame:
        """Overwrite a table, register it in the catalog and return its stored rows."""
        table = self.table(layer, name)
        table.replace(df)
        self.register(layer, name, table, df.schema, description)
        return table.read()

    def register(
        self,
        layer: str,
        name: str,
        source: Table | str,
        schema: StructType,
        description: str = "",
    ) -> str:
        """Register a table's current version or a Parquet path and return its catalog name."""
        location = source.locations()[0] if isinstance(source, Table) else source
        with CATALOG_LOCK:
            if isinstance(source, Table) and not source.is_one_plain_folder():
                return self.create_view(layer, name, source.sql(), description)
            full_name = self._vacant_name(layer, name)
            self.spark.catalog.createTable(
                full_name, location, "parquet", schema, description
            )
            return full_name

    def tables(self) -> dict[tuple[str, str], Table]:
        """Return all committed tables, keyed by layer and name."""
        layers = filter(str.isidentifier, self.files.names())
        table_ids = [
            (layer, name) for layer in layers for name in self.files.names(layer)
        ]
        return {
            table_id: table
            for table_id in table_ids
            if (table := self.table(*table_id)).exists()
        }

    def free_replaced(self) -> int:
        """Run ``Table.free_replaced`` on all tables and return the number of deleted directories."""
        return sum(table.free_replaced() for table in self.tables().values())

    def register_all(self) -> None:
        """Register the current version of every stored table in the catalog."""
        for (layer, name), table in self.tables().items():
            self.register(layer, name, table, table.read().schema)

    def create_view(
        self, layer: str, name: str, query: str, description: str = ""
    ) -> str:
        """Create or replace a view and return its name."""
        with CATALOG_LOCK:
            full_name = self._vacant_name(layer, name)
            self.spark.sql(
                f"CREATE VIEW {full_name} COMMENT {sql_text(description)} AS {query}"
            )
            return full_name

    def _vacant_name(self, layer: str, name: str) -> str:
        """Create the namespace, drop any existing entry and return the qualified name.

        Raises ``ValueError`` for a managed table, since dropping it would delete its data.
        """
        catalog = self.spark.catalog
        namespace = quoted(self.prefix + layer)
        full_name = f"{namespace}.{quoted(_escape_identifier(name))}"
        if not catalog.databaseExists(namespace):
            location = sql_text(f"{self.root}/{layer}")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {location}"
            )
        elif catalog.tableExists(full_name):
            object_type = {"EXTERNAL": "TABLE", "VIEW": "VIEW"}.get(
                catalog.getTable(full_name).tableType
            )
            if object_type is None:
                raise ValueError(
                    f"{full_name} is a managed table; choose another catalog prefix."
                )
            self.spark.sql(f"DROP {object_type} {full_name}")
        return full_name


Target = str | Warehouse | None
"""A warehouse or its root directory. If None, a job stores its tables in scratch space."""


def open_warehouse(spark: SparkSession, target: Target) -> Warehouse:
    """Open the warehouse of a ``Target``."""
    if target is None:
        return Warehouse.scratch(spark)
    return target if isinstance(target, Warehouse) else Warehouse(spark, target)
