"""Grouping client addresses by behaviour, to tell gateways, scanners and visitors apart."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.functions.measures import record_count
from loglantern.functions.requests import is_error
from loglantern.plans.scratch import materialize, new_scratch_path, write_with_metrics

CLUSTERS = 6
RESTARTS = 6


def address_behaviour(logs: DataFrame) -> DataFrame:
    """Per address: its requests, its different users and endpoints, and the share that failed."""
    return (
        logs.filter(F.col("ip_address").isNotNull())
        .groupBy("ip_address")
        .agg(
            record_count(),
            F.count_distinct("user_name").alias("users"),
            F.count_distinct("endpoint").alias("endpoints"),
            (F.count_if(is_error()) / F.count("*")).alias("error_share"),
        )
    )


def _standardise_features(behaviour: DataFrame) -> Column:
    """An address's log-scaled counts and error share, in standard deviations from their means."""
    axes = [
        F.log1p("records"),
        F.log1p("users"),
        F.log1p("endpoints"),
        F.col("error_share"),
    ]
    statistics = behaviour.agg(
        *[F.struct(F.avg(axis), F.stddev_pop(axis)) for axis in axes]
    ).first()
    return F.array(
        *[
            (axis - mean) / deviation if deviation else F.lit(0.0)
            for axis, (mean, deviation) in zip(axes, statistics)
        ]
    )


def _fit_best_kmeans(points: DataFrame, clusters: int, restarts: int) -> KMeansModel:
    """The tightest of several k-means runs, which share the cluster and run side by side."""

    @inheritable_thread_target(points.sparkSession)
    def run(seed: int) -> KMeansModel:
        return KMeans(
            k=clusters, seed=seed, weightCol="count", maxIter=300, tol=1e-6
        ).fit(points)

    with ThreadPoolExecutor(restarts) as pool:
        return min(
            pool.map(run, range(restarts)), key=lambda model: model.summary.trainingCost
        )


def cluster_addresses(
    logs: DataFrame, clusters: int = CLUSTERS, restarts: int = RESTARTS
) -> DataFrame:
    """Each address's behaviour, with the number of the `cluster` of addresses that behave like it.

    Most addresses make a handful of requests and so share a point; k-means sees each point once,
    weighted by its addresses.
    """
    behaviour = materialize(address_behaviour(logs), "address-behaviour")
    located = behaviour.withColumn("point", _standardise_features(behaviour))
    points, seen = write_with_metrics(
        located.groupBy("point").count(), new_scratch_path(logs.sparkSession, "points")
    )
    if seen["rows"] < 2:
        return behaviour.withColumn("cluster", F.lit(0))
    features = {"features": array_to_vector(F.col("point"))}
    model = _fit_best_kmeans(
        points.withColumns(features), min(clusters, seen["rows"]), restarts
    )
    assigned = model.transform(located.withColumns(features))
    return assigned.select(*behaviour.columns, F.col("prediction").alias("cluster"))
