"""Standalone jobs for each batch run output, plus exact-percentile variants of the core tables."""

from pyspark.sql import DataFrame, SparkSession

from logtally.operators import core, parsing
from logtally.plans.core.batch_run import SUMMARY_FILE, BatchRun
from logtally.sources import files, tables
from logtally.sources.parquet import publish
from logtally.sources.scratch import create_scratch_dir

_ACCOUNTING_SCHEMA = (
    "physical_lines bigint, rows_parsed bigint, rows_rejected bigint, skipped_by_reader bigint, "
    "unaccounted bigint, reject_rate_pct double"
)


def line_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each raw line: ok, blank, or its rejection reason."""
    return tables.read_classified_lines(spark, data_dir).select("line_id", "outcome")


def valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid raw lines into typed requests, with UTC event time and both error flags."""
    return tables.read_parsed_requests(spark, data_dir).drop("shard_id")


def quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish every rejected line in full, with its origin and rejection reason."""
    classified = tables.read_classified_lines(spark, data_dir)
    return publish(
        parsing.select_rejected_lines(classified, "line_id", "shard_id"),
        "quarantine",
        output,
    )


def endpoint_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish volume, errors, latency and data served per endpoint and method, from raw lines."""
    requests = tables.read_parsed_requests(spark, data_dir)
    return publish(core.endpoint_stats(requests), "endpoint_stats", output)


def error_timeline(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window: str = core.DEFAULT_WINDOW,
) -> DataFrame:
    """Publish the error rate per service and event-time window, highest first, from raw lines."""
    requests = tables.read_parsed_requests(spark, data_dir)
    return publish(core.error_timeline(requests, window), "error_timeline", output)


def service_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish requests, errors and p95 latency per service and region, from raw lines."""
    requests = tables.read_parsed_requests(spark, data_dir)
    return publish(core.service_health(requests), "service_health", output)


def top_users(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit: int = core.DEFAULT_TOP_USERS,
) -> DataFrame:
    """Publish the top users by request count, with errors and data volume, from raw lines."""
    requests = tables.read_parsed_requests(spark, data_dir)
    return publish(core.top_users(requests, limit), "top_users", output)


def run_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full batch on the stored raw lines and return the summary's line counts."""
    output = output or create_scratch_dir(spark, "batch_run")
    lines = parsing.ensure_min_parallelism(tables.log_lines(spark, data_dir))
    BatchRun(spark, output).run(lines, origin=["line_id", "shard_id"])
    return spark.read.schema(_ACCOUNTING_SCHEMA).json(
        files.join_path(output, SUMMARY_FILE)
    )


def endpoint_stats_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute endpoint statistics with exact, interpolated percentiles, from the typed records."""
    return core.exact_endpoint_stats(tables.requests(spark, data_dir))


def service_health_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute service health per region with an exact, interpolated p95, from the typed records."""
    return core.exact_service_health(tables.requests(spark, data_dir))
