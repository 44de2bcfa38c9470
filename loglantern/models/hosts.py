"""Cluster hosts by health using k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.functions.conditions import is_error, is_non_empty
from loglantern.plans.staging import stage

FEATURES = ("error_rate", "mean_log_latency")

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
MIN_STDDEV = 1e-12

# K-means can hit a poor local optimum, so retry if the unexplained variance ratio exceeds this.
GOOD_FIT_THRESHOLD = 0.4
MAX_FIT_ATTEMPTS = 4


def cluster_hosts(
    logs: DataFrame, num_clusters: int = 4, min_logs: int = 10
) -> DataFrame:
    """Cluster hosts with at least ``min_logs`` timed logs by standardized error rate and latency.

    Clusters are numbered from healthiest (0) to least healthy.
    """
    host_stats = stage(
        logs.filter(is_non_empty("host") & (F.col("latency_ms") >= 0))
        .groupBy("host")
        .agg(
            F.count("*").alias("logs"),
            (F.count_if(is_error()) / F.count("*")).alias("error_rate"),
            F.avg(F.log1p("latency_ms")).alias("mean_log_latency"),
        )
        .filter(F.col("logs") >= min_logs),
        **{name: F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES},
    )
    scaled_features = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in host_stats.measures.items()
        if stddev and stddev > MIN_STDDEV
    ]
    if not scaled_features:
        return host_stats.rows.select("host", *FEATURES, F.lit(0).alias("cluster"))
    points = host_stats.rows.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = _fit_best_kmeans(
        points, num_clusters, total_variance=host_stats.count * len(scaled_features)
    )
    return model.transform(points).select(
        "host", *FEATURES, _cluster_health_rank(model).alias("cluster")
    )


def _fit_best_kmeans(
    points: DataFrame, num_clusters: int, total_variance: float
) -> KMeansModel:
    models = []
    for seed in range(MAX_FIT_ATTEMPTS):
        models.append(KMeans(k=num_clusters, seed=seed, tol=0.01).fit(points))
        if models[-1].summary.trainingCost <= GOOD_FIT_THRESHOLD * total_variance:
            break
    return min(models, key=lambda model: model.summary.trainingCost)


def _cluster_health_rank(model: KMeansModel) -> Column:
    sort_keys = [
        (center.sum(), index) for index, center in enumerate(model.clusterCenters())
    ]
    ranks = [sorted(sort_keys).index(key) for key in sort_keys]
    return F.get(F.lit(ranks), F.col("prediction"))
