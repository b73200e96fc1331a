"""Logistic regression over named features, fitted with MLlib and represented as a weights table.

The table has one row per numeric feature, one per value of each categorical feature, and one with a
null ``input`` for the intercept. It is human-readable and can be stored like any other table.
Scoring joins it to the input rows, so categorical features can have any cardinality.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    isnull,
    lit,
    unwrap_udt,
    when,
    zeroifnull,
)

from searchtrail.operators.joins import lookup_join
from searchtrail.operators.rows import filter_not_null, create_local_df, union_by_name
from searchtrail.storage.scratch import materialize

# Size of the hashed feature vector. The few features that collide share a weight.
_NUM_HASH_FEATURES = 1 << 16

_FEATURE_SCHEMA = "input string, category string"


def fit_weights(
    training_df: DataFrame, feature_columns: Sequence[str], label_column: str
) -> DataFrame:
    """Fit a logistic regression on the boolean ``label_column`` and return its weights table.

    Identical examples are first aggregated into one weighted row, so with low-cardinality features
    the optimizer iterates over a table that barely grows with the data.
    """
    spark = training_df.sparkSession
    categorical_columns = [
        name
        for name, dtype in training_df.dtypes
        if name in feature_columns and dtype == "string"
    ]
    numeric_columns = [
        name for name in feature_columns if name not in categorical_columns
    ]
    weighted_examples = training_df.groupBy(
        *feature_columns, col(label_column).cast("double").alias("label")
    ).count()
    # One all-null example per class keeps the model defined for empty or single-class data.
    dummy_examples = create_local_df(
        spark, [(0, 1), (1, 1)], "label double, count bigint"
    )
    weighted_examples = materialize(union_by_name([weighted_examples, dummy_examples]))
    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES,
        inputCols=list(feature_columns),
        outputCol="features",
    )
    regression = LogisticRegression(
        weightCol="count", regParam=0.002, maxIter=30, tol=1e-4
    )
    model = regression.fit(hasher.transform(weighted_examples))

    features = create_local_df(
        spark, [(name, None) for name in numeric_columns], _FEATURE_SCHEMA
    )
    if categorical_columns:
        categories = weighted_examples.unpivot(
            [], categorical_columns, "input", "category"
        )
        features = features.union(filter_not_null(categories, "category").distinct())
    # Hash one feature per row to find each feature's index in the coefficient vector.
    single_feature_exprs = {
        name: when(
            col("input") == name,
            col("category") if name in categorical_columns else lit(1.0),
        )
        for name in feature_columns
    }
    feature_indices = hasher.transform(
        features.withColumns(single_feature_exprs)
    ).select("input", "category", unwrap_udt("features")["indices"][0].alias("slot"))
    nonzero_weights = [
        (index, weight)
        for index, weight in enumerate(model.coefficients.toArray())
        if weight
    ]
    weights = feature_indices.join(
        broadcast(create_local_df(spark, nonzero_weights, "slot int, weight double")),
        "slot",
    )
    return union_by_name(
        [
            weights.drop("slot"),
            create_local_df(spark, [(model.intercept,)], "weight double"),
        ]
    )


def with_probability(df: DataFrame, weights: DataFrame) -> DataFrame:
    """Add the positive-class ``probability``. Null and unseen values don't affect the log-odds."""
    feature_weights = weights.groupBy("input").agg(
        F.max(when(isnull("category"), col("weight")))
    )
    scored_df, log_odds = df, lit(0.0)
    for name, weight in sorted(feature_weights.collect(), key=str):
        if weight is not None:
            log_odds += weight * (zeroifnull(name) if name else 1)
            continue
        category_weights = weights.filter(col("input") == name).select(
            "category", "weight"
        )
        scored_df = lookup_join(
            scored_df, category_weights.toDF(name, f"_weight_of_{name}"), name, heavy=df
        )
        log_odds += zeroifnull(f"_weight_of_{name}")
    return scored_df.select(
        *df.columns, (1 / (1 + exp(-log_odds))).alias("probability")
    )
