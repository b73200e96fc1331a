"""Click-through and user retention prediction."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lit,
    log1p,
    log2,
    regexp_count,
    sqrt,
    struct,
    when,
)

from searchtrail.analytics.audience import get_known_user_searches
from searchtrail.functions.clock import DAY, interval_literal
from searchtrail.learning.classifier import fit_weights, with_probability
from searchtrail.learning.holdout import HOLDOUT_PERIOD, get_cutoff_time
from searchtrail.models.clicked import mark_clicked
from searchtrail.operators.skew import NO_HOT_KEYS
from searchtrail.sources.raw import Source, open_raw
from searchtrail.storage.scratch import materialize
from searchtrail.storage.warehouse import Target, open_warehouse


def _log_bucket(value: Column) -> Column:
    """Bin a count into categorical log2 buckets: 0, 1-2, 3-6 and so on."""
    return floor(log2(value.cast("double") + 1)).cast("string")


def build_click_features() -> dict[str, Column]:
    """Return the click model's features, using only data available when a result page is served."""
    query_text = coalesce("query_expression", lit(""))
    context_columns = (
        "action_cause",
        "query_pipeline",
        "device_category",
        "split_test_run_version",
    )
    return {
        **{name: col(name) for name in context_columns},
        "results": _log_bucket(col("number_of_results")),
        "slowness": _log_bucket(col("response_time_ms")),
        "words": _log_bucket(regexp_count(query_text, lit(r"\S+"))),
    }


def predict_search_click(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    holdout: timedelta = HOLDOUT_PERIOD,
) -> DataFrame:
    """Train and save a click probability model, then score the latest searches.

    Searches in the final ``holdout`` period are scored but not trained on; ``clicked`` is the
    actual label. The model overwrites the table ``learned/search_click``.
    """
    raw = open_raw(spark, source)
    warehouse = open_warehouse(spark, target)
    features = build_click_features()
    earliest_rows = (
        raw.valid("searches")
        .withColumns(features)
        .groupBy(col("id").alias("search_id"))
        .agg(F.min(struct("datetime", *features)).alias("earliest"))
        .select("search_id", "earliest.*")
    )
    searches = materialize(mark_clicked(earliest_rows, raw.clicks, NO_HOT_KEYS))
    is_training = col("datetime") <= get_cutoff_time(raw.valid("searches"), holdout)
    weights = fit_weights(searches.filter(is_training), list(features), "clicked")
    stored_weights = warehouse.replace("learned", "search_click", weights)
    scored_df = with_probability(searches.filter(~is_training), stored_weights)
    return scored_df.select("search_id", "clicked", "probability")


def predict_user_return(
    spark: SparkSession, source: Source, horizon: timedelta = HOLDOUT_PERIOD
) -> DataFrame:
    """Predict the probability that each user known at the cutoff searches again within ``horizon``.

    The cutoff is ``horizon`` before the data ends, and the model sees no later data. It is trained
    on snapshots taken 1 and 1.5 horizons earlier, whose labels were known at the cutoff.
    """
    searches = get_known_user_searches(open_raw(spark, source))
    age = get_cutoff_time(searches, horizon) - col("datetime")
    is_training = age >= interval_literal(timedelta(0))
    days_ago = when(
        is_training, call_function("div", age, interval_literal(DAY))
    ).otherwise(-1)
    active_days = materialize(
        searches.select("user_id", days_ago.alias("days_ago")).distinct()
    )

    feature_columns = [
        "active_days",
        "recent_days",
        "days_since_last",
        "days_since_first",
    ]
    training_df = _build_retention_features(
        active_days, [horizon.days, horizon.days * 3 // 2], horizon.days
    )
    weights = fit_weights(training_df, feature_columns, "returned")
    search_counts = (
        searches.filter(is_training)
        .groupBy("user_id")
        .agg(count_distinct("id").alias("past_searches"))
    )
    return (
        with_probability(
            _build_retention_features(active_days, [0], horizon.days), weights
        )
        .join(search_counts, "user_id")
        .select("user_id", "past_searches", "returned", "probability")
    )


def _build_retention_features(
    active_days: DataFrame, snapshot_offsets: list[int], horizon_days: int
) -> DataFrame:
    """Build user activity features and ``returned`` labels as of each offset (days before cutoff)."""
    age = col("days_ago") - col("viewpoint")
    past_age = when(age >= 0, age)
    return (
        active_days.withColumn("viewpoint", explode(lit(snapshot_offsets)))
        .groupBy("user_id", "viewpoint")
        .agg(
            log1p(count(past_age)).alias("active_days"),
            log1p(count_if(past_age < horizon_days)).alias("recent_days"),
            sqrt(F.min(past_age)).alias("days_since_last"),
            log1p(F.max(past_age)).alias("days_since_first"),
            bool_or(age.between(-horizon_days, -1)).alias("returned"),
        )
        .filter("active_days > 0")
    )
