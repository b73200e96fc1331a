"""Forecasting hourly search volume for capacity planning."""

from datetime import datetime, time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_distinct,
    datediff,
    explode,
    least,
    lit,
    percentile,
    sequence,
    sqrt,
    to_date,
    try_divide,
    weekday,
    when,
)

from searchtrail.functions.clock import (
    DAY,
    HOUR,
    hour_start,
    interval_literal,
    timestamp_ntz_literal,
)
from searchtrail.operators.rows import (
    get_max_datetime,
    create_empty_df,
    create_local_df,
    union_by_name,
)
from searchtrail.sources.raw import Source, open_raw


def forecast_hourly_searches(
    spark: SparkSession, source: Source, halving_weeks: int = 8
) -> DataFrame:
    """Forecast the last seven full days from all prior history, and return forecasts and actuals.

    An hour's forecast is the typical volume of its weekday times that hour's typical share of a
    working day or a weekend day. Medians and capped counts make both robust to outages and spikes.
    A week's weight decays with age, reaching half after ``halving_weeks``. Weeks without any
    searches are treated as missing data rather than zero volume.
    """
    searches = open_raw(spark, source).valid("searches")
    latest = get_max_datetime(searches)
    if latest is None:
        return create_empty_df(
            spark, "hour_start timestamp_ntz, actual bigint, forecast double"
        )
    end = datetime.combine(latest.date(), time())
    start = end - 7 * DAY

    # Add a null-id placeholder for the forecast week's first hour, in case the data begins later.
    first_hour = create_local_df(
        spark, [(start.isoformat(),)], "hour_start timestamp_ntz"
    )
    hourly_counts = (
        union_by_name(
            [
                searches.select(hour_start("datetime").alias("hour_start"), "id"),
                first_hour,
            ]
        )
        .groupBy("hour_start")
        .agg(count_distinct("id").alias("actual"))
    )

    # Fill gaps so that every week with a search has one row per hour.
    hour = col("hour_start")
    age_weeks = ceil(datediff(lit(start.date()), hour.cast("date")) / 7)
    week_start = timestamp_ntz_literal(start) - interval_literal(7 * DAY) * col("age")
    hourly_series = (
        hourly_counts.groupBy(age_weeks.alias("age"))
        .agg(F.min(hour).alias("first_hour"))
        .filter("age >= 0")
        .withColumn("first_hour", F.min("first_hour").over(Window.partitionBy()))
        .withColumn("number", explode(sequence(lit(0), lit(7 * 24 - 1))))
        .withColumn("hour_start", week_start + interval_literal(HOUR) * col("number"))
        .filter("hour_start >= first_hour")
        .join(hourly_counts, "hour_start", "left")
        .fillna(0, "actual")
        .withColumn("weight", ceil(1e6 / (1 + (col("age") / halving_weeks) ** 2)))
    )

    def weighted_median(column: str, *partition_by: Column) -> Column:
        return percentile(column, 0.5, col("weight")).over(
            Window.partitionBy(*partition_by)
        )

    def weighted_mean(*partition_by: Column) -> Column:
        weight = when(is_history, col("weight") * 1.0)
        window = Window.partitionBy(*partition_by)
        return F.sum(weight * col("capped")).over(window) / F.sum(weight).over(window)

    is_history = col("age") > 0
    is_weekend = weekday(hour) >= 5
    baseline = weighted_median("seen", is_weekend, F.hour(hour))
    seasonal_factor = try_divide(
        weighted_mean(is_weekend, F.hour(hour)), weighted_mean(is_weekend)
    )
    level = weighted_median("day_mean", weekday(hour))
    return (
        hourly_series.withColumn("seen", when(is_history, col("actual")))
        .withColumn(
            "capped", when(is_history, least("seen", baseline + 3 * sqrt(baseline + 1)))
        )
        .withColumn("day_mean", weighted_mean(to_date(hour)))
        .withColumn(
            "forecast",
            coalesce(level * seasonal_factor, level, weighted_mean(), lit(0.0)),
        )
        .filter("age = 0")
        .select("hour_start", "actual", "forecast")
    )
