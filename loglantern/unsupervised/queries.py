"""Entry points that run the unsupervised analyses over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from loglantern.features.queries import text_settings
from loglantern.schema import ATTACK_FIELDS
from loglantern.sources.tables import request_logs
from loglantern.unsupervised.anomalies import anomaly_scores
from loglantern.unsupervised.clusters import cluster_addresses


def address_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group client IP addresses into at most six clusters by behaviour."""
    return cluster_addresses(request_logs(spark, data_dir))


def unlabelled_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all requests by anomaly score without using their labels or attack fields."""
    return anomaly_scores(
        request_logs(spark, data_dir), text_settings(spark, data_dir, ATTACK_FIELDS)
    )
