"""Access to the five raw input tables shared by all jobs, independent of storage location."""

import re
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from searchtrail.functions.columns import quoted
from searchtrail.operators.rows import filter_not_null, create_empty_df
from searchtrail.schemas import DATASET_NAMES, EVENT_IDS, RAW_SCHEMAS
from searchtrail.storage.files import Files, escape_glob
from searchtrail.storage.table import Table


class MissingColumnsError(ValueError):
    """Raised when a raw table is missing columns required by the models."""


def to_snake_case(name: str) -> str:
    """Convert to snake_case, e.g. ``originLevel1`` to ``origin_level1``. Exports use both forms."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower()


def is_declared_text(table: str, column: str) -> bool:
    """Return whether an export column is declared as a string in the raw table's schema."""
    schema = RAW_SCHEMAS.get(table, StructType())
    name = to_snake_case(column)
    return name in schema.names and schema[name].dataType == StringType()


def build_schema_projection(schema: StructType, table: str) -> list[str]:
    """Build SQL expressions that rename and cast ``schema`` to a raw table's declared schema."""
    source_fields = {to_snake_case(field.name): field for field in schema}
    missing = [name for name in RAW_SCHEMAS[table].names if name not in source_fields]
    if missing:
        raise MissingColumnsError(
            f"Raw table '{table}' lacks the columns: {', '.join(missing)}"
        )
    return [
        _cast_column_sql(source_fields[field.name], field)
        for field in RAW_SCHEMAS[table]
    ]


def _cast_column_sql(source_field: StructField, target_field: StructField) -> str:
    value = quoted(source_field.name)
    if source_field.dataType != target_field.dataType:
        as_string = f"CAST({value} AS STRING)"
        if source_field.dataType == DoubleType():
            # Integer columns with nulls are inferred as doubles; the ID 7 must not become "7.0".
            as_bigint = f"TRY_CAST({value} AS BIGINT)"
            as_string = (
                f"IF({as_bigint} = {value}, CAST({as_bigint} AS STRING), {as_string})"
            )
        value = f"TRY_CAST({as_string} AS {target_field.dataType.simpleString()})"
    return f"{value} AS {target_field.name}"


def _conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    if df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in RAW_SCHEMAS[table]
    ]:
        return df
    return df.selectExpr(*build_schema_projection(df.schema, table))


class RawTables:
    """Searches, clicks, keywords, groups and custom events, conformed to their declared schemas.

    Tables are loaded lazily. ``as_stored`` returns a table before any renaming or casting, and
    ``location`` returns its backing table or Parquet path, or None if it is not stored.
    """

    def __init__(
        self,
        read: Callable[[str], DataFrame],
        location: Callable[[str], Table | str | None] = lambda name: None,
    ):
        self.as_stored = cache(read)
        self.location = location
        self._declared = cache(
            lambda name: _conform_to_schema(self.as_stored(name), name)
        )

    @classmethod
    def of(cls, **dfs: DataFrame) -> "RawTables":
        """Create raw tables from DataFrames. Omitted tables are empty."""
        if not dfs or dfs.keys() - RAW_SCHEMAS.keys():
            raise ValueError(f"Expected some of {list(RAW_SCHEMAS)}, got {list(dfs)}")
        spark = next(iter(dfs.values())).sparkSession
        return cls(
            lambda name: (
                dfs[name] if name in dfs else create_empty_df(spark, RAW_SCHEMAS[name])
            )
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._declared(name)

    @property
    def searches(self) -> DataFrame:
        return self["searches"]

    @property
    def clicks(self) -> DataFrame:
        return self["clicks"]

    @property
    def keywords(self) -> DataFrame:
        return self["keywords"]

    @property
    def groups(self) -> DataFrame:
        return self["groups"]

    @property
    def custom_events(self) -> DataFrame:
        return self["custom_events"]

    def valid(self, name: str) -> DataFrame:
        """Return the rows valid for staging. Events require a non-null event ID and timestamp."""
        return (
            filter_not_null(self[name], EVENT_IDS[name], "datetime")
            if name in EVENT_IDS
            else self[name]
        )


Source = str | RawTables
"""A directory of Parquet datasets, a warehouse loaded from CSV files, or ``RawTables``."""


def open_raw(spark: SparkSession, source: Source) -> RawTables:
    """Open the raw tables of a ``Source``."""
    if isinstance(source, RawTables):
        return source
    files = Files(spark, str(source))

    @cache
    def resolve_location(name: str) -> Table | str:
        dataset = f"{DATASET_NAMES[name]}.parquet"
        if files.exists(dataset):
            return f"{files.root}/{dataset}"
        table = Table(spark, f"{files.root}/raw/{name}")
        if not table.exists():
            raise FileNotFoundError(
                f"{files.root} holds neither {dataset} nor raw/{name}"
            )
        return table

    def read_table(name: str) -> DataFrame:
        location = resolve_location(name)
        return (
            location.read()
            if isinstance(location, Table)
            else spark.read.parquet(escape_glob(location))
        )

    return RawTables(read_table, resolve_location)
