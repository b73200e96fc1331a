"""Chart data for dashboards generated from table schemas (column names and types)."""

import re
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    row_number,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
)

from searchtrail.functions.columns import quoted
from searchtrail.operators.ranking import top_n_per_group
from searchtrail.operators.rows import create_local_df, union_by_name
from searchtrail.plans.project import Project
from searchtrail.plans.refresh import read_or_build_models
from searchtrail.schemas import DATASET_NAMES
from searchtrail.sources.raw import Source
from searchtrail.storage.warehouse import Target

# String columns whose values aren't meaningful as chart labels: ids, hashes and JSON.
_OPAQUE_COLUMN_PATTERN = re.compile(r"(^|_)(id|hash|custom_datas?)$")

# SQL for the value to group by, per column kind. Dates and timestamps become hours since the epoch.
_VALUE_SQL_BY_KIND = {
    "category": "string({0})",
    "table": "1D",
    "opaque": "IF({0} IS NULL, NULL, 1D)",
    "number": "double({0})",
    "date": "unix_date({0}) * 24D",
    "time": "unix_date(date({0})) * 24D + hour({0})",
}

_DAY_SQL = "date_from_unix_date(int(floor(value / 24)))"
_BIN_WIDTH_SQL = "power(10, floor(log10(greatest(abs(value), 1))))"
_BIN_SQL = (
    f"try_cast(try_cast(value / {_BIN_WIDTH_SQL} AS INT) * {_BIN_WIDTH_SQL} AS BIGINT)"
)
_DATE_LABELS_SQL = (
    f"'by_day', string({_DAY_SQL}), 'by_weekday', string(weekday({_DAY_SQL}) + 1)"
)

# For each non-categorical kind, a SQL map from chart name to the label for ``value``.
_CHART_LABELS = {
    "table": "map('total', 'rows')",
    "opaque": "map('completeness', IF(value IS NULL, NULL, 'filled'))",
    "number": f"map('histogram', string({_BIN_SQL}))",
    "date": f"map({_DATE_LABELS_SQL})",
    "time": f"map({_DATE_LABELS_SQL}, 'by_hour', string(int(pmod(value, 24))))",
}


def auto_dashboards(
    spark: SparkSession, source: Source, target: Target = None, bars: int = 20
) -> DataFrame:
    """Overwrite ``dashboards/charts`` with chart data for the five raw tables and five marts.

    Marts missing from the target are built first.
    """
    project = Project(spark, source, target)
    tables = {dataset: project.raw[table] for table, dataset in DATASET_NAMES.items()}
    tables |= read_or_build_models(project, ["marts"])
    return project.warehouse.replace(
        "dashboards", "charts", build_chart_data(tables, bars)
    )


def build_chart_data(tables: Mapping[str, DataFrame], bars: int = 20) -> DataFrame:
    """Return one row per ``chart`` data point, with its ``place``, ``label`` and ``row_count``.

    Every table gets a ``total`` row count. Timestamps are counted ``by_day``, ``by_weekday`` and
    ``by_hour``, numbers in a ``histogram`` labelled by each bin's edge nearest to zero, ids and
    JSON by ``completeness``, and other strings ``by_value``, with values beyond the top ``bars``
    grouped as ``(other)``. Nulls are counted under a null label, so each chart sums to the total.
    """
    points = union_by_name([_build_histograms(tables), _get_top_values(tables, bars)])

    # The data is small from here on: one row per bar.
    chart_window = Window.partitionBy("table_name", "column_name", "chart")
    row_count = col("row_count")
    is_by_value = col("chart") == "by_value"
    axis_window = chart_window.orderBy(
        isnull("label"),
        when(is_by_value, -row_count),
        col("label").try_cast("double"),
        "label",
    )
    total_rows = F.max(when(col("chart") == "total", row_count)).over(
        Window.partitionBy("table_name")
    )
    ranked_points = points.withColumns(
        {
            "place": row_number().over(axis_window).cast("bigint"),
            "last_place": count("*").over(chart_window),
            "remainder": total_rows - F.sum(row_count).over(chart_window),
        }
    )
    other_bucket_sql = "last_place + 1, '(other)', IF(place = 1, remainder, 0)"
    return ranked_points.selectExpr(
        "table_name",
        "column_name",
        "chart",
        f"stack(2, place, label, row_count, {other_bucket_sql}) AS (place, label, row_count)",
    ).filter("row_count > 0 OR place = 1")


def _get_top_values(tables: Mapping[str, DataFrame], bars: int) -> DataFrame:
    counts = _count_values(tables, ["category"])
    sort_order = [isnotnull("value"), desc("row_count"), "value"]
    return top_n_per_group(counts, "column_no", sort_order, bars).selectExpr(
        "table_name",
        "column_name",
        "'by_value' AS chart",
        "string(value) AS label",
        "row_count",
    )


def _build_histograms(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per label for the non-categorical charts.

    Labels are computed after aggregation, once per distinct value rather than once per row.
    """
    when_clauses = " ".join(
        f"WHEN '{kind}' THEN {labels}" for kind, labels in _CHART_LABELS.items()
    )
    labelled_counts = _count_values(tables, _CHART_LABELS).selectExpr(
        "*", f"explode(CASE kind {when_clauses} END) AS (chart, label)"
    )
    default_totals = create_local_df(
        labelled_counts.sparkSession,
        [(table, "total", "rows", 0) for table in tables],
        "table_name string, chart string, label string, row_count bigint",
    )
    return (
        union_by_name([labelled_counts, default_totals])
        .groupBy("table_name", "column_name", "chart", "label")
        .agg(F.sum("row_count").alias("row_count"))
    )


def _count_values(tables: Mapping[str, DataFrame], kinds: Collection[str]) -> DataFrame:
    """Count rows per column and ``value`` for columns of the given kinds, in one scan per table."""
    column_metadata, unpivoted_dfs = [], []
    for table, df in tables.items():
        column_kinds = [
            (None, "table"),
            *[(field.name, _classify_column(field)) for field in df.schema],
        ]
        selected_cols = [(name, kind) for name, kind in column_kinds if kind in kinds]
        values_sql = ", ".join(
            _VALUE_SQL_BY_KIND[kind].format(name and quoted(name))
            for name, kind in selected_cols
        )
        exploded_df = df.selectExpr(
            f"posexplode(array({values_sql})) AS (offset, value)"
        )
        unpivoted_dfs.append(
            exploded_df.selectExpr(
                f"offset + {len(column_metadata)} AS column_no", "value"
            )
        )
        column_metadata += [
            (len(column_metadata) + offset, table, *item)
            for offset, item in enumerate(selected_cols)
        ]
    counts = (
        union_by_name(unpivoted_dfs)
        .groupBy("column_no", "value")
        .agg(count("*").alias("row_count"))
    )
    schema = "column_no int, table_name string, column_name string, kind string"
    return counts.join(
        broadcast(create_local_df(counts.sparkSession, column_metadata, schema)),
        "column_no",
    )


def _classify_column(field: StructField) -> str:
    match field.dataType:
        case NumericType():
            return "number"
        case DateType():
            return "date"
        case TimestampNTZType():
            return "time"
        case StringType() | BooleanType() if not _OPAQUE_COLUMN_PATTERN.search(
            field.name
        ):
            return "category"
    return "opaque"
