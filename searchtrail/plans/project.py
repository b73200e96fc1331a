"""Bind the models to their raw source tables and target warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from searchtrail.models.glossary import get_column_descriptions
from searchtrail.plans.registry import MODELS, Model, Models
from searchtrail.sources.raw import Source, build_schema_projection, open_raw
from searchtrail.storage.scratch import scratch_folder
from searchtrail.storage.warehouse import CATALOG_LOCK, Target, open_warehouse


class Project:
    """Reads and builds individual models. ``refresh`` handles selection and build order."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        target: Target = None,
        models: Models = MODELS,
    ):
        self.spark = spark
        self.raw = open_raw(spark, source)
        self.warehouse = open_warehouse(spark, target)
        self.models = models
        self._views: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        """Read a model from its view or materialized table."""
        model = self.models[name]
        if model.materialization == "table":
            return self.warehouse.table(model.layer, name).read()
        if name not in self._views:
            self._views[name] = self._create_view(model)
        return self._views[name]

    def build(self, name: str) -> DataFrame:
        """Create a model's view, or rebuild its table from stored parents. Return its DataFrame."""
        model = self.models[name]
        if model.materialization == "view":
            return self.read(name)
        df = model.build(*map(self.read, model.parents))
        self.warehouse.table(model.layer, name).replace(df)
        return self.register(name)

    def table_version(self, name: str) -> int | None:
        """Return a model's latest committed table version, or None for a view or missing table."""
        version = self.warehouse.table(self.models[name].layer, name).version()
        return version and version.number

    def register(self, name: str) -> DataFrame:
        """Register a built model and its comments in the session catalog. Return its DataFrame."""
        model = self.models[name]
        if model.materialization == "view":
            return self.read(name)
        table = self.warehouse.table(model.layer, name)
        descriptions = get_column_descriptions(name)
        df, schema = table.read(), StructType()
        for field in df.schema:
            metadata = {"comment": descriptions.get(field.name, "")}
            schema.add(field.name, field.dataType, metadata=metadata)
        self.warehouse.register(model.layer, name, table, schema, model.description)
        return df

    def _create_view(self, model: Model) -> DataFrame:
        table = model.build.table
        raw_df = self.raw.as_stored(table)
        projection = ", ".join(build_schema_projection(raw_df.schema, table))
        location = self.raw.location(table)
        if location is None:
            # A catalog view can only reference data that has been written to storage.
            location = f"{scratch_folder(self.spark, 'raw')}/{table}"
            raw_df.write.parquet(location)
        with CATALOG_LOCK:
            source = self.warehouse.register("raw", table, location, raw_df.schema)
            query = model.build.sql(f"(SELECT {projection} FROM {source})")
            view = self.warehouse.create_view(
                model.layer, model.name, query, model.description
            )
            return self.spark.table(view)
