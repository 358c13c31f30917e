"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import from_cents
from tillroll.models.holdout import epoch_day
from tillroll.operators.spend import payments
from tillroll.session import materialize

FEATURES = ("orders", "spend", "idle_days")

_USERS_PER_PARTITION = 50_000
_SEEDS = (1, 2, 3, 4)


def customer_segments(orders: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each paying user with their FEATURES and a k-means `segment`, numbered by ascending spend."""
    per_user = materialize(
        payments(orders)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("orders"),
            from_cents(F.sum("cents")).alias("spend"),
            F.max(epoch_day()).alias("day"),
        )
    )
    num_users, last_day = per_user.select(F.count("*"), F.max("day")).first()
    customers = per_user.withColumn(
        "idle_days", F.lit(last_day or 0) - F.col("day")
    ).drop("day")
    if num_users == 0:
        return customers.withColumn("segment", F.lit(0))

    # K-means initialization depends on partitioning and row order, so derive both from the data alone.
    partitioned = _with_scaled_features(customers).repartition(
        num_users // _USERS_PER_PARTITION + 2, "user_id"
    )
    features = materialize(partitioned.sortWithinPartitions("user_id"))
    model = _fit_best_kmeans(features, num_segments)
    centroids = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)),
        key=lambda cluster: centroids[cluster][FEATURES.index("spend")],
    )
    segment = (
        F.array_position(F.lit(clusters_by_spend), F.col("prediction")).cast("int") - 1
    )
    return model.transform(features).select(
        "user_id", *FEATURES, segment.alias("segment")
    )


def _with_scaled_features(customers: DataFrame) -> DataFrame:
    """Add a `features` vector of standardized log1p values.

    Means and standard deviations are rounded to nine decimal places for reproducibility.
    """
    log_cols = [F.log1p(feature) for feature in FEATURES]
    stat_exprs = (
        F.array(F.round(F.avg(col), 9), F.round(F.stddev_pop(col), 9))
        for col in log_cols
    )
    stats = customers.select(*stat_exprs).first()
    scaled = [
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(log_cols, stats)
    ]
    return customers.withColumn("features", array_to_vector(F.array(*scaled)))


def _fit_best_kmeans(features: DataFrame, num_segments: int) -> KMeansModel:
    """Fit one model per seed in parallel and return the one with the lowest training cost."""
    with ThreadPoolExecutor() as pool:
        models = pool.map(
            lambda seed: KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit(
                features
            ),
            _SEEDS,
        )
        return min(models, key=lambda model: model.summary.trainingCost)
