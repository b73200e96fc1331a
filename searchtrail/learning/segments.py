"""User segmentation by search activity and search success."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    count,
    count_distinct,
    count_if,
    lit,
    log,
    stddev_pop,
    to_date,
    when,
)

from searchtrail.analytics.audience import get_known_user_searches
from searchtrail.models.clicked import mark_clicked
from searchtrail.parallel import run_in_parallel
from searchtrail.sources.raw import RawTables, Source, open_raw
from searchtrail.storage.scratch import materialize

# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def _build_user_features(raw: RawTables) -> DataFrame:
    searches = get_known_user_searches(raw).withColumnRenamed("id", "search_id")
    per_search = searches.groupBy("user_id", "search_id").agg(
        bool_or(F.col("number_of_results") == 0).alias("found_nothing")
    )
    search_metrics = (
        mark_clicked(per_search, raw.clicks, heavy=searches)
        .groupBy("user_id")
        .agg(
            count("*").alias("searches"),
            (count_if("clicked") / count("*")).alias("click_share"),
            (count_if("found_nothing") / count("*")).alias("zero_share"),
        )
    )
    active_days = searches.groupBy("user_id").agg(
        count_distinct(to_date("datetime")).alias("active_days")
    )
    return search_metrics.join(active_days, "user_id").select(
        "user_id", "searches", "active_days", "click_share", "zero_share"
    )


def segment_users(spark: SparkSession, source: Source, segments: int = 5) -> DataFrame:
    """Return each user's search features and k-means segment, numbered from least to most active.

    The four features are standardised, after log-transforming the two counts. Many users have
    identical features, so the model is fitted on distinct points weighted by user count.
    """
    feature_cols = [
        log("searches"),
        log("active_days"),
        F.col("click_share"),
        F.col("zero_share"),
    ]
    users = materialize(_build_user_features(open_raw(spark, source)))
    means, stddevs = users.agg(
        array(*map(avg, feature_cols)),
        array(
            *[when(F.min(col) < F.max(col), stddev_pop(col)) for col in feature_cols]
        ),
    ).first()
    feature_stats = zip(feature_cols, means, stddevs, strict=True)
    standardised = [
        (col - mean) / stddev for col, mean, stddev in feature_stats if stddev
    ]
    if not standardised:
        return users.withColumn("segment", lit(0).cast("bigint"))

    features = array_to_vector(array(*standardised))
    points = materialize(users.groupBy(users.columns[1:]).count()).withColumn(
        "features", features
    )
    estimators = [
        KMeans(k=segments, weightCol="count", maxIter=50, tol=0.005, seed=seed)
        for seed in _SEEDS
    ]
    models = run_in_parallel(lambda estimator: estimator.fit(points), estimators)
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return best_model.transform(users.withColumn("features", features)).select(
        *users.columns, segment_ids[F.col("prediction")].cast("bigint").alias("segment")
    )
