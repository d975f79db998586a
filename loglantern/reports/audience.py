"""Traffic breakdowns by device, browser, referrer, region and department."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglantern.functions.measures import (
    error_count,
    record_count,
    sums,
    suspicious_count,
)
from loglantern.functions.requests import (
    agent_browser,
    agent_system,
    referrer_kind,
    referrer_source,
)
from loglantern.plans.sizing import broadcast_if_small


def device_browser_totals(logs: DataFrame) -> DataFrame:
    """Aggregate traffic, errors and latency by device and browser, with subtotals for each and a grand total.

    Logs are aggregated once by device and browser, and the subtotals are rolled up from that result.
    """
    latency = F.col("response_time")
    pair_totals = logs.groupBy("device", "browser").agg(
        record_count(),
        error_count(),
        F.sum(latency.cast("double")).alias("total_ms"),
        F.count(latency).alias("timed"),
    )
    measures = [
        *sums("records", "errors"),
        F.try_divide(F.sum("total_ms"), F.sum("timed")).alias("avg_ms"),
    ]
    level = F.concat_ws(
        "_", *[F.when(F.grouping(name) == 0, name) for name in ("device", "browser")]
    )
    subtotals = pair_totals.groupingSets(
        [["device", "browser"], ["device"], ["browser"]], "device", "browser"
    ).agg(level.alias("level"), *measures)
    grand_total = pair_totals.agg(F.lit("total").alias("level"), *measures)
    share = F.try_divide("records", logs.agg(F.count("*")).scalar())
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "level",
        "device",
        "browser",
        "records",
        share.alias("share"),
        "errors",
        "avg_ms",
    )


def user_agent_breakdown(logs: DataFrame) -> DataFrame:
    """Count requests by user agent OS and browser, along with mismatches against the logged browser."""
    return (
        logs.select(
            agent_system().alias("agent_system"),
            agent_browser().alias("agent_browser"),
            "browser",
        )
        .groupBy("agent_system", "agent_browser")
        .agg(
            record_count(),
            F.count_if(F.col("browser") != F.col("agent_browser")).alias("mismatches"),
        )
    )


def referrer_sources(logs: DataFrame) -> DataFrame:
    """Count requests, distinct IP addresses and suspicious requests per referrer host or tag."""
    referrer = F.col("referrer")
    return (
        logs.withColumn("referrer", F.lower(F.trim(referrer)))
        .groupBy(
            referrer_kind(referrer).alias("kind"),
            referrer_source(referrer).alias("source"),
        )
        .agg(
            record_count(),
            F.count_distinct("ip_address").alias("addresses"),
            suspicious_count(),
        )
    )


def traffic_by_region(logs: DataFrame, regions: DataFrame) -> DataFrame:
    """Aggregate traffic by region, mapping IP addresses to regions by longest prefix match.

    Each distinct address is truncated to every known prefix length and matched with an equi-join,
    which avoids comparing every address with every prefix.
    """
    totals = ("records", "errors", "suspicious", "bytes_sent")
    ip_totals = logs.groupBy("ip_address").agg(
        record_count(), error_count(), suspicious_count(), *sums("bytes_sent")
    )
    prefix_lengths = regions.agg(F.collect_set(F.length("ip_prefix"))).scalar()
    return (
        ip_totals.withColumn("lengths", prefix_lengths)
        .withColumn("length", F.explode_outer("lengths"))
        .withColumn("ip_prefix", F.left("ip_address", "length"))
        .join(broadcast_if_small(regions), "ip_prefix", "left")
        .groupBy("ip_address", *totals)
        .agg(
            F.max_by(
                "geo_region", F.when(F.col("geo_region").isNotNull(), F.col("length"))
            ).alias("geo_region")
        )
        .groupBy("geo_region")
        .agg(
            *sums("records"),
            F.count("ip_address").alias("addresses"),
            *sums(*totals[1:]),
        )
    )


def department_usage(logs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate API usage and idle accounts by each user's current department and role in the user directory.

    Logs are aggregated to one row per user before the join, so a high-volume account cannot skew it.
    """
    usage = logs.groupBy("user_name").agg(
        record_count(), suspicious_count(), *sums("bytes_sent", "bytes_received")
    )
    return (
        accounts.join(usage, "user_name", "left")
        .groupBy("department", "user_role")
        .agg(
            F.count("*").alias("accounts"),
            F.count_if(F.col("records").isNull()).alias("idle_accounts"),
            *sums("records", "suspicious", "bytes_sent", "bytes_received"),
        )
    )
