"""Activity and exposure reports for watchlisted IP addresses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.functions.requests import is_success, is_suspicious
from loglantern.operators.graph import find_nearest_origins
from loglantern.plans.sizing import broadcast_if_small


def deduplicate_watchlist(watchlist: DataFrame) -> DataFrame:
    """Return one row per IP address with its earliest `listed_at`."""
    return watchlist.groupBy("ip_address").agg(F.min("listed_at").alias("listed_at"))


def watchlist_hits(logs: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Count each watchlisted IP's requests before and since it was listed, and how many still succeeded."""
    listed_ips = deduplicate_watchlist(watchlist)
    since_listing = F.col("logged_at") >= F.col("listed_at")
    hits = (
        logs.join(broadcast_if_small(listed_ips), "ip_address")
        .groupBy("ip_address")
        .agg(
            F.count_if(~since_listing).alias("records_before"),
            F.count_if(since_listing).alias("records_since"),
            F.count_if(since_listing & is_success()).alias("served_since"),
            F.count_if(since_listing & is_suspicious()).alias("suspicious_since"),
            F.max("logged_at").alias("last_seen"),
        )
    )
    return listed_ips.join(hits, "ip_address", "left").fillna(0)


def _make_node_id(node_type: str, col_name: str) -> Column:
    """Build a graph node ID, prefixed by type so that an IP and a user with the same value do not collide."""
    return F.concat(F.lit(f"{node_type}:"), col_name)


def watchlist_exposure(logs: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return every user and IP reachable from a watchlisted IP, with the nearest such IP and its hop count.

    An IP and a user share an edge if they appear together in a successful request.
    """
    ip_user_pairs = (
        logs.filter(is_success()).select("ip_address", "user_name").dropna().distinct()
    )
    reachable_nodes = find_nearest_origins(
        ip_user_pairs.select(
            _make_node_id("address", "ip_address").alias("a"),
            _make_node_id("user", "user_name").alias("b"),
        ),
        watchlist.select(
            _make_node_id("address", "ip_address").alias("node"),
            F.col("ip_address").alias("origin"),
        ).distinct(),
    )
    parts = F.split("node", ":", 2)
    return reachable_nodes.select(
        parts[0].alias("kind"), parts[1].alias("entity"), "hops", "origin"
    )
