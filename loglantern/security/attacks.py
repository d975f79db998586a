"""Summaries of the attacks recorded in the logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglantern.functions.measures import record_count
from loglantern.functions.requests import is_suspicious
from loglantern.operators.graph import connected_components
from loglantern.operators.skew import join_lookup
from loglantern.plans.scratch import materialize
from loglantern.schema import SEVERITIES


def severity_summary(logs: DataFrame) -> DataFrame:
    """Aggregate severity counts, distinct sources and targets, and attack metrics per attack pattern."""
    severity = F.col("severity")
    return (
        logs.filter(F.col("suspicious_pattern").isNotNull())
        .groupBy("suspicious_pattern")
        .agg(
            record_count(),
            *[F.count_if(severity == level).alias(level) for level in SEVERITIES],
            F.count_if(severity.isNull() | ~severity.isin(*SEVERITIES)).alias(
                "unrated"
            ),
            F.count_distinct("ip_address").alias("addresses"),
            F.count_distinct("user_name").alias("users"),
            F.count_distinct("malicious_payload").alias("payloads"),
            F.avg("failed_attempts").alias("avg_failed_attempts"),
            F.max("requests_per_minute").alias("max_requests_per_minute"),
        )
    )


def attack_campaigns(logs: DataFrame) -> DataFrame:
    """Assign each attacking IP address to a campaign: a connected component of IPs with shared targets.

    A campaign is identified by its minimum IP. IPs that attack the same account are each linked to
    the minimum IP for that account, which yields the same components as linking every pair.
    """
    attacks = logs.filter(is_suspicious() & F.col("ip_address").isNotNull())
    pairs = materialize(
        attacks.groupBy("ip_address", "user_name").agg(record_count()), "attack-pairs"
    )
    user_ips = pairs.filter(F.col("user_name").isNotNull()).select(
        "user_name", F.col("ip_address").alias("a")
    )
    min_ips = user_ips.groupBy("user_name").agg(F.min("a").alias("b"))
    components = connected_components(
        join_lookup(user_ips, min_ips, ["user_name"], salt_from="a")
    )

    ip_components = components.withColumnRenamed("node", "ip_address")
    members = join_lookup(
        pairs, ip_components, ["ip_address"], salt_from="user_name", how="left"
    )
    members = materialize(
        members.withColumn("component", F.coalesce("component", "ip_address")),
        "campaign-members",
    )
    campaigns = members.groupBy("component").agg(
        F.min("ip_address").alias("campaign"),
        F.count_distinct("ip_address").alias("campaign_addresses"),
        F.count_distinct("user_name").alias("campaign_users"),
        F.sum("records").alias("campaign_records"),
    )
    addresses = members.select("ip_address", "component").distinct()
    return join_lookup(
        addresses, campaigns, ["component"], salt_from="ip_address"
    ).drop("component")
