"""Column profiling reports for exploring the data before extraction or visualisation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode_outer,
    expr,
    inline,
    isnull,
    length,
    lit,
    size,
    when,
    zeroifnull,
)

from searchtrail.functions.columns import most_frequent
from searchtrail.functions.json_text import (
    json_members_sql,
    json_shape_sql,
    json_type_sql,
    parse_json_sql,
)
from searchtrail.models.marts import ACTIVITY_INPUTS
from searchtrail.operators.joins import lookup_join
from searchtrail.operators.rows import create_local_df, union_by_name
from searchtrail.schemas import DATASET_NAMES
from searchtrail.sources.raw import Source, open_raw

JSON_COLUMNS = {
    "searches": ("custom_datas", "search_custom_data"),
    "clicks": ("custom_datas", "click_custom_data"),
    "custom_events": ("custom_datas", "custom_event_custom_data"),
}


def json_member_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count the occurrences of each top-level member in each JSON column, by value type.

    Values without members are counted under a null member name as ``no_text``, ``no_object`` or
    ``no_members``. JSON documents that differ only in their string values are parsed once.
    """
    raw = open_raw(spark, source)
    json_df = union_by_name(
        raw[table].select(
            lit(DATASET_NAMES[table]).alias("table_name"),
            lit(column).alias("column_name"),
            expr(json_shape_sql(column)).alias("text"),
        )
        for table, columns in JSON_COLUMNS.items()
        for column in columns
    )
    no_members_reason = (
        when(isnull("text"), "no_text")
        .when(isnull("members"), "no_object")
        .when(size("members") == 0, "no_members")
    )
    return (
        json_df.groupBy("table_name", "column_name", "text")
        .count()
        .withColumn("parsed", expr(parse_json_sql("text")))
        .withColumn("members", expr(json_members_sql("parsed")))
        .withColumn("lack", no_members_reason)
        .select("*", explode_outer("members").alias("member_name", "value"))
        .withColumn("value_type", coalesce("lack", expr(json_type_sql("value"))))
        .groupBy("table_name", "column_name", "member_name", "value_type")
        .agg(F.sum("count").alias("row_count"))
    )


def mart_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the activity mart's string columns: nulls, cardinality, maximum length and mode.

    The free-text ``username`` column is excluded. To avoid the cost of the join fan-out, the mart
    is never built: each input row is weighted by the number of mart rows it would contribute to.
    """
    raw = open_raw(spark, source)
    input_dfs, column_names = [], []
    for table, columns in ACTIVITY_INPUTS.items():
        df = raw.valid(table).selectExpr(*columns)
        string_columns = [
            name
            for name, dtype in df.dtypes
            if dtype == "string" and name not in column_names
        ]
        structs_sql = ", ".join(
            f"struct('{name}' AS column_name, {name} AS value)"
            for name in string_columns
        )
        input_dfs.append(
            df.selectExpr("search_id", f"'{table}' kind", f"array({structs_sql}) cells")
        )
        column_names += string_columns
    value_counts_df = (
        _with_fan_out(union_by_name(input_dfs))
        .select(inline("cells"), "fan_out")
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(F.sum("fan_out").alias("value_rows"))
    )

    all_columns_df = create_local_df(
        spark, [(name,) for name in column_names], "column_name string"
    )
    value, count = col("value"), col("value_rows")
    profile_df = (
        union_by_name([value_counts_df, all_columns_df])
        .groupBy("column_name")
        .agg(
            zeroifnull(F.sum(count)).alias("filled_rows"),
            F.sum(when(value == "", count).otherwise(0)).alias("empty_rows"),
            F.count(value).alias("distinct_values"),
            F.max(length(value)).cast("bigint").alias("max_length"),
            most_frequent(value, count).alias("top_value"),
            F.max(count).alias("top_rows"),
        )
    )
    # The unpartitioned window sees only one row per column. ``search_id`` is never null in the
    # mart, so the largest non-null count is the mart's row count.
    row_count = F.max("filled_rows").over(Window.partitionBy())
    return profile_df.select(
        "column_name",
        row_count.alias("row_count"),
        (row_count - col("filled_rows")).alias("null_rows"),
        *profile_df.columns[2:],
    )


def _with_fan_out(df: DataFrame) -> DataFrame:
    """Keep rows with a matching search and add ``fan_out``, the number of mart rows each joins into."""
    counts_df = df.groupBy("search_id").agg(
        *[count_if(col("kind") == table).alias(table) for table in ACTIVITY_INPUTS]
    )
    factors = [
        f"IF(kind = '{table}', 1, greatest({table}, 1))" for table in ACTIVITY_INPUTS
    ]
    joined_df = lookup_join(df, counts_df.filter("searches > 0"), "search_id", "inner")
    return joined_df.withColumn("fan_out", expr(" * ".join(factors)))
