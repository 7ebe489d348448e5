"""Jobs that feed dashboards with error rates over time and by dimension."""

from pyspark.sql import DataFrame, SparkSession

from logtally.operators import breakdowns, timelines
from logtally.sources import tables
from logtally.sources.parquet import publish


def worst_error_windows(
    spark: SparkSession, data_dir: str, limit: int = 50
) -> DataFrame:
    """Return the top ``limit`` hourly service windows by error rate for incident review."""
    return timelines.worst_windows(tables.requests(spark, data_dir), limit=limit)


def timeline_levels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish 1-minute, 5-minute, hourly and daily timelines, partitioned by window size."""
    levels = timelines.timeline_levels(tables.requests(spark, data_dir))
    return publish(levels, "timeline_levels", output, partition_by="window_minutes")


def sliding_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5-minute sliding error rates every minute so window boundaries don't hide spikes."""
    return timelines.sliding_error_rate(tables.requests(spark, data_dir))


def dense_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in the per-minute timeline to distinguish zero traffic from zero errors."""
    return timelines.dense_timeline(tables.requests(spark, data_dir))


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's status code distribution and latency per status code."""
    return breakdowns.status_breakdown(tables.requests(spark, data_dir))


def service_health_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute health metrics with subtotals per service and per region, plus a grand total."""
    return breakdowns.service_health_subtotals(tables.requests(spark, data_dir))


def route_template_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and errors per route, normalizing IDs, query strings and spelling variants."""
    return breakdowns.route_stats(tables.requests(spark, data_dir))


def client_version_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, errors and users per client family and version to detect faulty releases."""
    return breakdowns.client_stats(tables.requests(spark, data_dir))


def top_failing_endpoints(
    spark: SparkSession, data_dir: str, limit: int = 3
) -> DataFrame:
    """Return the top ``limit`` endpoints by error count per service and day."""
    return breakdowns.top_failing_endpoints(
        tables.requests(spark, data_dir), limit=limit
    )
