"""Approximate reports based on fixed-size sketches, for when exact aggregation is too expensive."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglantern.functions.measures import record_count, sums
from loglantern.functions.times import log_date
from loglantern.sources.keyed_table import KeyedTable

# 2^14 registers take 8 KB and have a standard error of 0.8%.
_SKETCH_BITS = 14
_CLIENT_FIELDS = {"addresses": "ip_address", "users": "user_name"}

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000

# A frequent-items sketch with this many counters has an error below 0.05% of the row count.
_TRACKED_ITEMS = 6_000
_SKETCH_MERGE_GROUPS = 512


def build_daily_client_summaries(logs: DataFrame) -> DataFrame:
    """Compute the exact request count and HyperLogLog sketches of IP addresses and users per date."""

    def build_sketch(field: str) -> Column:
        # Hash the values first because HLL sketches ignore empty strings.
        return F.hll_sketch_agg(
            F.when(F.col(field).isNotNull(), F.xxhash64(field)), _SKETCH_BITS
        )

    return (
        logs.filter(F.col("logged_at").isNotNull())
        .groupBy(log_date())
        .agg(
            record_count(),
            *[
                build_sketch(field).alias(name)
                for name, field in _CLIENT_FIELDS.items()
            ],
        )
    )


def open_client_summary_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the daily client summary table, keyed by `log_date`."""
    return KeyedTable(
        spark,
        path,
        "log_date date, records bigint, addresses binary, users binary",
        ("log_date",),
    )


def store_client_summaries(logs: DataFrame, path: str) -> DataFrame:
    """Upsert summaries for the dates in `logs` and return the full summary table."""
    table = open_client_summary_table(logs.sparkSession, path)
    table.upsert(table.next_version(), build_daily_client_summaries(logs))
    return table.read()


def _estimate_union_cardinality(sketches: Column | str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))


def estimate_clients_between(
    summaries: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Sum requests and estimate distinct IPs and users over an inclusive date range, using only the summaries."""
    return summaries.filter(F.col("log_date").between(start_date, end_date)).agg(
        *sums("records"),
        *[_estimate_union_cardinality(name).alias(name) for name in _CLIENT_FIELDS],
    )


def estimate_rolling_clients(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct IPs and users from the summaries, per date and over a trailing window of `days` days."""
    is_window_end = F.col("age") == 0
    return (
        summaries.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .withColumn("log_date", F.date_add("log_date", "age"))
        .groupBy("log_date")
        .agg(
            F.max(F.when(is_window_end, F.col("records"))).alias("records"),
            *[
                F.max(F.when(is_window_end, F.hll_sketch_estimate(name))).alias(name)
                for name in _CLIENT_FIELDS
            ],
            *[
                _estimate_union_cardinality(name).alias(f"{name}_{days}d")
                for name in _CLIENT_FIELDS
            ],
        )
        .filter(F.col("records").isNotNull())
    )


def estimate_latency_percentiles(logs: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 response times per date, plus an overall row with a null date."""
    estimates = F.percentile_approx(
        "response_time", [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY
    )
    return (
        logs.filter(F.col("logged_at").isNotNull() & F.col("response_time").isNotNull())
        .select(log_date(), "response_time")
        .rollup("log_date")
        .agg(
            record_count(),
            *[
                estimates[i].alias(name)
                for i, name in enumerate(["p50_ms", "p90_ms", "p99_ms"])
            ],
        )
    )


def find_heavy_hitters(
    logs: DataFrame,
    fields: tuple[str, ...] = ("ip_address", "endpoint", "referrer"),
    min_share: float = 0.005,
) -> DataFrame:
    """Find all values occurring in at least `min_share` of requests; values within 0.1% below it may also appear.

    Each task keeps a fixed number of counters per field, regardless of cardinality.
    Sketches are merged in two stages so that no single task receives every partition's sketch.
    """
    max_tracked = F.lit(_TRACKED_ITEMS)
    adjusted_min_share = min_share - 0.0005
    max_results = F.lit(min(_TRACKED_ITEMS, int(2 / min_share)))
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    return (
        logs.unpivot([], list(fields), "field", "item")
        .filter(F.col("item").isNotNull())
        .groupBy("field", F.spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("item"), max_tracked
            ).alias("sketch")
        )
        .groupBy("field")
        .agg(
            F.call_function("approx_top_k_estimate", merged_sketch, max_results).alias(
                "items"
            )
        )
        .select("field", F.inline("items").alias("item", "estimated_records"))
        .withColumn("total_logs", logs.agg(F.count("*")).scalar())
        .filter(F.col("estimated_records") >= F.col("total_logs") * adjusted_min_share)
    )
