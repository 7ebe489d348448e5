"""The four core tables: endpoint statistics, error timeline, service health and top users.

Each is a single aggregation with a map-side combine, so a hot endpoint or user shuffles only one
row per task. Sort ties are broken by the table's keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions import measures
from logtally.functions.measures import DEFAULT_ACCURACY, LATENCY_PERCENTILES
from logtally.operators.joins import join_on
from logtally.operators.percentiles import (
    limit_sketch_partitions,
    interpolated_percentiles,
)

DEFAULT_WINDOW = "1 minute"
DEFAULT_TOP_USERS = 1000

ENDPOINT_KEYS = ("endpoint", "method")
HEALTH_KEYS = ("service", "region")
TIMELINE_KEYS = ("window_start", "service")


def endpoint_stats(requests: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Compute requests, errors, latency and MiB served per endpoint and method, busiest first.

    Percentiles are approximate and exclude NaN latencies, which cannot be ranked. NaN still
    propagates to the group's mean, so that the bad data stays visible.
    """
    percentiles = measures.latency_percentiles(measures.non_nan_latency(), accuracy)
    stats = (
        limit_sketch_partitions(requests)
        .groupBy(*ENDPOINT_KEYS)
        .agg(
            *measures.request_counts(),
            measures.rounded_mean("latency_ms", 2).alias("mean_latency_ms"),
            *measures.split_percentiles(
                F.transform(percentiles, lambda ms: F.round(ms, 2))
            ),
            F.round(measures.mebibytes_served(), 1).alias("mb_served"),
        )
        .withColumn("error_rate_pct", measures.error_rate_pct(decimals=3))
    )
    return _sort_by_requests_desc(stats, ENDPOINT_KEYS)


def exact_endpoint_stats(requests: DataFrame) -> DataFrame:
    """Compute ``endpoint_stats`` with exact, interpolated percentiles of the finite latencies.

    Values are not rounded. The input is scanned more than once, so pass a materialized table.
    """
    totals = requests.groupBy(*ENDPOINT_KEYS).agg(
        *measures.request_counts(),
        F.avg(measures.finite_latency()).alias("mean_latency_ms"),
        measures.mebibytes_served().alias("mb_served"),
    )
    latency = interpolated_percentiles(
        requests, ENDPOINT_KEYS, "latency_ms", LATENCY_PERCENTILES
    )
    stats = join_on(totals, latency, ENDPOINT_KEYS, "left").select(
        *ENDPOINT_KEYS,
        "requests",
        "errors",
        "mean_latency_ms",
        *LATENCY_PERCENTILES,
        "mb_served",
        measures.percent(F.col("errors"), F.col("requests")).alias("error_rate_pct"),
    )
    return _sort_by_requests_desc(stats, ENDPOINT_KEYS)


def window_error_rates(requests: DataFrame, window: str = DEFAULT_WINDOW) -> DataFrame:
    """Compute requests, errors and error rate per service and tumbling window. Supports streaming.

    ``window`` is a Spark interval such as "90 seconds" or "1 hour". Empty windows are omitted.
    """
    counts = requests.groupBy(F.window("ts", window), "service").agg(
        *measures.request_counts()
    )
    return counts.select(
        F.col("window.start").alias("window_start"),
        "service",
        "requests",
        "errors",
        measures.error_rate_pct().alias("error_rate_pct"),
    )


def error_timeline(requests: DataFrame, window: str = DEFAULT_WINDOW) -> DataFrame:
    """Return ``window_error_rates`` sorted by descending error rate to highlight incidents."""
    return window_error_rates(requests, window).orderBy(
        F.desc("error_rate_pct"), *TIMELINE_KEYS
    )


def service_health(requests: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Compute requests, 4xx/5xx counts and approximate p95 per service and region, busiest first."""
    p95 = F.percentile_approx(measures.non_nan_latency(), 0.95, accuracy)
    grouped = limit_sketch_partitions(requests).groupBy(*HEALTH_KEYS)
    health = grouped.agg(*measures.health_counts(), F.round(p95, 2).alias("p95_ms"))
    return _sort_by_requests_desc(health, HEALTH_KEYS)


def exact_service_health(requests: DataFrame) -> DataFrame:
    """Compute ``service_health`` with an exact, interpolated, unrounded p95 of finite latencies."""
    totals = requests.groupBy(*HEALTH_KEYS).agg(*measures.health_counts())
    latency = interpolated_percentiles(
        requests, HEALTH_KEYS, "latency_ms", {"p95_ms": 95}
    )
    health = join_on(totals, latency.drop("samples"), HEALTH_KEYS, "left")
    return _sort_by_requests_desc(health, HEALTH_KEYS)


def user_totals(requests: DataFrame) -> DataFrame:
    """Sum requests, errors and MiB per user; anonymous users form one group. Supports streaming."""
    mib_served = measures.mebibytes_served().alias("mb")
    return requests.groupBy("user_id").agg(*measures.request_counts(), mib_served)


def rank_top_users(totals: DataFrame, limit: int = DEFAULT_TOP_USERS) -> DataFrame:
    """Return the top ``user_totals`` rows, rounded. Each task keeps only its local top N."""
    top_totals = totals.orderBy(F.desc("requests"), "user_id").limit(limit)
    return top_totals.withColumn("mb", F.round("mb", 2))


def top_users(requests: DataFrame, limit: int = DEFAULT_TOP_USERS) -> DataFrame:
    """Return the top ``limit`` users by descending request count."""
    return rank_top_users(user_totals(requests), limit)


def _sort_by_requests_desc(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    # A global sort reads its input twice, first to sample range boundaries. Shuffling the small
    # aggregated result beforehand avoids computing every percentile twice.
    return df.hint("rebalance", "requests", *keys).orderBy(F.desc("requests"), *keys)
