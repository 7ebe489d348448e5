"""Request latency analysis jobs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from logtally.operators import latency, sketches
from logtally.sources import tables
from logtally.sources.parquet import publish_days


def latency_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute latency percentiles per service and 5-minute window to detect degradation early."""
    return latency.latency_timeline(tables.requests(spark, data_dir))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a latency histogram per service, with buckets that double in width."""
    return latency.latency_histogram(tables.requests(spark, data_dir))


def apdex_scores(
    spark: SparkSession, data_dir: str, target_ms: float = 250.0
) -> DataFrame:
    """Compute each service's daily Apdex score from request latency and success."""
    return latency.apdex_scores(tables.requests(spark, data_dir), target_ms)


def latency_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each endpoint's exact daily p95 with the previous day's to find regressions."""
    return latency.latency_day_over_day(tables.requests(spark, data_dir))


def slowest_requests(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the ``limit`` slowest requests per service and day for investigation."""
    return latency.slowest_requests(tables.requests(spark, data_dir), limit=limit)


def tail_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all requests slower than their endpoint's exact p99."""
    return latency.tail_requests(tables.requests(spark, data_dir))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent requests per service and hour for capacity planning."""
    return latency.peak_concurrency(tables.requests(spark, data_dir))


def percentile_accuracy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the percentile approximation used in published results with exact values."""
    return latency.percentile_accuracy_audit(tables.requests(spark, data_dir))


def merged_latency_percentiles(
    spark: SparkSession,
    data_dir: str,
    sketch_dir: str | None = None,
    days: Sequence[date] = (),
) -> DataFrame:
    """Compute month-to-date latency percentiles from one stored sketch per service and day.

    If ``days`` is given, only those days' requests are read; other days come from ``sketch_dir``.
    """
    summaries = sketches.daily_latency_summaries(tables.requests(spark, data_dir, days))
    stored_summaries = publish_days(summaries, "latency_summaries", sketch_dir, days)
    return sketches.month_to_date_percentiles(stored_summaries)
