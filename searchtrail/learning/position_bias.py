"""Position-based click model that separates position bias from document attractiveness.

An impression is clicked with probability ``propensity(rank) * attractiveness(document)``. The
exports don't include impressions, so they are inferred: once a document is clicked at some rank for
a query, it is assumed to appear at that rank in the query's later searches. Only these later
searches count as impressions, because including the first click would bias attractiveness upward.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    exp,
    expr,
    floor,
    lit,
    log2,
)

from searchtrail.models.terms import extract_queries
from searchtrail.operators.joins import deduplicated_skew_join
from searchtrail.operators.rows import filter_not_null
from searchtrail.operators.sequence import add_sequence_columns
from searchtrail.sources.raw import Source, open_raw
from searchtrail.storage.scratch import materialize
from searchtrail.storage.warehouse import Target, open_warehouse

# Pseudocount that smooths each document's attractiveness toward the average.
_PRIOR_CLICKS = 2.0

# Log click rate is a penalized spline in log rank, with two knots per doubling up to the maximum
# integer. Where clicks are sparse, the click rate falls back to a prior proportional to 1 / rank.
_NUM_KNOTS = 128
_PRIOR_SLOPE = -math.log(2) / 2
_SLOPE_STIFFNESS, _BEND_STIFFNESS = 2.0, 10.0

# Counts are collected to the driver in this many bins per knot, regardless of the number of ranks.
_BINS_PER_KNOT = 8


def click_position_bias(
    spark: SparkSession, source: Source, target: Target = None, steps: int = 4
) -> DataFrame:
    """Return each document's clicks and average click rank, both observed and position-debiased.

    ``corrected_clicks`` estimates the document's clicks at the top position, and ``corrected_rank``
    its average impression rank. ``appeal`` is its attractiveness: its click rate relative to the
    average document at the same rank. Overwrites ``learned/rank_pull`` with position propensities.
    """
    raw = open_raw(spark, source)
    clicks = (
        filter_not_null(raw.clicks, "document_url")
        .filter("click_rank >= 1")
        .withColumn("position", col("click_rank"))
    )
    impressions = materialize(
        _infer_impressions(extract_queries(raw.valid("searches")), clicks)
    )
    curve = _fit_click_rates(impressions, steps)
    propensity = _interpolate_click_rate(curve - curve[0])
    propensities = clicks.select("position").distinct().withColumn("pull", propensity)
    open_warehouse(spark, target).replace("learned", "rank_pull", propensities)

    inverse_propensity = 1 / propensity
    documents = clicks.groupBy("document_url").agg(
        count("*").alias("clicks"),
        avg("click_rank").alias("average_click_rank"),
        F.sum(inverse_propensity).alias("corrected_clicks"),
        (
            F.sum(inverse_propensity * col("click_rank")) / F.sum(inverse_propensity)
        ).alias("corrected_rank"),
    )
    attractiveness_df = impressions.groupBy("document_url").agg(
        _estimate_attractiveness(
            F.sum("clicks"), F.sum(col("showings") * _interpolate_click_rate(curve))
        ).alias("appeal")
    )
    return documents.join(attractiveness_df, "document_url", "left").fillna(
        {"appeal": 1.0}
    )


def _knot_coordinate() -> Column:
    return 2 * log2("position")


def _interpolate_click_rate(curve: np.ndarray) -> Column:
    log_rates = expr(f"array({', '.join(f'{value}D' for value in curve)})")
    left_knot = floor(_knot_coordinate()).cast("int")
    return exp(
        log_rates[left_knot]
        + (_knot_coordinate() - left_knot)
        * (log_rates[left_knot + 1] - log_rates[left_knot])
    )


def _estimate_attractiveness(clicks: Column, expected_clicks: Column) -> Column:
    return (clicks + _PRIOR_CLICKS) / (expected_clicks + _PRIOR_CLICKS)


def _infer_impressions(searches: DataFrame, clicks: DataFrame) -> DataFrame:
    """Return inferred impressions (``showings``) and their ``clicks`` per document and position."""
    unique_searches = searches.groupBy("query", "search_id").agg(
        F.min("datetime").alias("datetime")
    )
    ranked_searches = add_sequence_columns(
        materialize(unique_searches), "query", [desc("datetime"), "search_id"]
    )
    later_search_counts = materialize(
        ranked_searches.selectExpr(
            "query", "search_id", "sequence_number - 1 AS later_searches"
        )
    )
    return (
        deduplicated_skew_join(
            later_search_counts,
            clicks.select("search_id", "document_url", "position"),
            "search_id",
        )
        .groupBy("query", "document_url", "position")
        .agg(
            F.max("later_searches").alias("showings"),
            (count_distinct("later_searches") - 1).alias("clicks"),
        )
        .groupBy("document_url", "position")
        .agg(F.sum("showings").alias("showings"), F.sum("clicks").alias("clicks"))
    )


def _fit_click_rates(impressions: DataFrame, steps: int) -> np.ndarray:
    """Fit an average document's log click rate per knot, alternating with attractiveness updates."""
    document_window = Window.partitionBy("document_url")
    attractiveness = lit(1.0)
    for _ in range(steps):
        bins = (
            impressions.withColumn("chances", col("showings") * attractiveness)
            .groupBy(F.round(_knot_coordinate() * _BINS_PER_KNOT) / _BINS_PER_KNOT)
            .agg(F.sum("clicks"), F.sum("chances"))
        )
        curve = _fit_curve(*np.array(sorted(bins.collect())).reshape(-1, 3).T)
        expected_clicks = F.sum(col("showings") * _interpolate_click_rate(curve)).over(
            document_window
        )
        attractiveness = _estimate_attractiveness(
            F.sum("clicks").over(document_window), expected_clicks
        )
    return curve


def _fit_curve(
    knots: np.ndarray, clicks: np.ndarray, exposure: np.ndarray
) -> np.ndarray:
    """Fit a penalized Poisson regression using Newton's method with a capped step size."""
    # A pseudo-observation (one click, two impressions, rank 1) keeps the fit defined without data.
    knots = np.append(knots, 0)
    clicks = np.append(clicks, 1)
    exposure = np.append(exposure, 2)
    basis = np.maximum(1 - abs(knots[:, None] - np.arange(_NUM_KNOTS)), 0)
    first_diff, second_diff = (
        np.diff(np.eye(_NUM_KNOTS), order, axis=0) for order in (1, 2)
    )
    penalty = (
        _SLOPE_STIFFNESS * first_diff.T @ first_diff
        + _BEND_STIFFNESS * second_diff.T @ second_diff
    )
    curve = prior = _PRIOR_SLOPE * np.arange(_NUM_KNOTS)
    for _ in range(100):
        expected_clicks = exposure * np.exp(basis @ curve)
        gradient = basis.T @ (clicks - expected_clicks) - penalty @ (curve - prior)
        step = np.linalg.solve((basis.T * expected_clicks) @ basis + penalty, gradient)
        curve = curve + step / max(abs(step).max(), 1)
        if abs(step).max() < 1e-8:
            break
    return curve
