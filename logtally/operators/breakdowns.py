"""Traffic and error breakdowns by status, route, client and region."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions import clock, measures
from logtally.functions.text import parse_user_agent, route_template
from logtally.operators.joins import join_on
from logtally.operators.parsing import with_error_flags
from logtally.operators.percentiles import limit_sketch_partitions
from logtally.operators.sequences import top_n_per_group

# The levels of a cube over service and region, ordered by grouping id.
SUBTOTAL_LEVELS = ("service_region", "service", "region", "total")


def status_breakdown(requests: DataFrame) -> DataFrame:
    """Return each service's status code distribution, with error flags and mean finite latency."""
    counts = requests.groupBy("service", "status").agg(
        F.count("*").alias("requests"),
        F.avg(measures.finite_latency()).alias("mean_latency_ms"),
    )
    service_requests = F.sum("requests").over(Window.partitionBy("service"))
    return with_error_flags(counts).select(
        "service",
        "status",
        "is_error",
        "is_client_error",
        "requests",
        measures.percent(F.col("requests"), service_requests).alias("share_pct"),
        "mean_latency_ms",
    )


def service_health_subtotals(
    requests: DataFrame, accuracy: int = measures.DEFAULT_ACCURACY
) -> DataFrame:
    """Compute health metrics per service and region, per service, per region and overall.

    ``level`` distinguishes subtotal nulls from null keys in the data. Each level's p95 is computed
    directly from its own finite latencies.
    """
    p95 = F.percentile_approx(measures.finite_latency(), 0.95, accuracy)
    return (
        limit_sketch_partitions(requests)
        .cube("service", "region")
        .agg(
            F.lit(list(SUBTOTAL_LEVELS))[F.grouping_id()].alias("level"),
            *measures.health_counts(),
            p95.alias("p95_ms"),
        )
        .select(
            "level",
            "service",
            "region",
            "requests",
            "server_errors",
            "client_errors",
            "p95_ms",
        )
    )


def route_stats(requests: DataFrame) -> DataFrame:
    """Count requests and errors per route template, normalising each distinct path only once."""
    return (
        requests.groupBy("endpoint")
        .agg(*measures.request_counts())
        .groupBy(route_template(F.col("endpoint")).alias("route"))
        .agg(
            *measures.sum_columns("requests", "errors"),
            F.count("endpoint").alias("endpoints"),
        )
        .withColumn("error_rate_pct", measures.error_rate_pct(decimals=3))
    )


def client_stats(requests: DataFrame) -> DataFrame:
    """Count requests, errors and exact distinct users per client family and version."""
    return (
        requests.withColumns(parse_user_agent(F.col("user_agent")))
        .groupBy("family", "version")
        .agg(*measures.health_counts(), F.count_distinct("user_id").alias("users"))
    )


def top_failing_endpoints(requests: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top endpoints by error count per day and service, with their share of errors."""
    keys = ["event_day", "service"]
    dated = requests.withColumn("event_day", clock.utc_date("ts"))
    failing_endpoints = (
        dated.groupBy(*keys, "endpoint")
        .agg(*measures.request_counts())
        .filter(F.col("errors") > 0)
    )
    top_endpoints = top_n_per_group(
        failing_endpoints, keys, [F.desc("errors"), "endpoint"], limit
    )
    totals = (
        dated.filter(measures.is_error())
        .groupBy(*keys)
        .agg(F.count("*").alias("all_errors"))
    )
    return join_on(top_endpoints, totals, keys).select(
        *keys,
        "position",
        "endpoint",
        "requests",
        "errors",
        measures.percent(F.col("errors"), F.col("all_errors")).alias("error_share_pct"),
    )
