"""Data quality monitoring and cleanup jobs for the feeds."""

from pyspark.sql import DataFrame, SparkSession

from logtally.operators import cleaning, deliveries, parsing, profiling, rejects
from logtally.plans.quality.replay import ParsedLogs
from logtally.session import use_small_tasks
from logtally.sources import tables
from logtally.sources.parquet import publish
from logtally.sources.scratch import create_scratch_dir


def shard_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per shard to find empty, corrupt or malformed deliveries."""
    classified = tables.read_classified_lines(spark, data_dir)
    return deliveries.shard_accounting(classified, tables.log_shards(spark, data_dir))


def collector_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure delivery lag per collector to determine when a day's data is complete."""
    requests = tables.read_parsed_requests(spark, data_dir)
    return deliveries.collector_freshness(requests, tables.log_shards(spark, data_dir))


def shard_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shards that duplicate another shard's lines, to detect undeclared redeliveries."""
    classified = tables.read_classified_lines(spark, data_dir)
    return deliveries.shard_overlap(classified, tables.log_shards(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile field names and JSON types in raw lines to detect new fields and type changes."""
    return profiling.schema_drift(
        parsing.ensure_min_parallelism(tables.log_lines(spark, data_dir))
    )


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, blank and distinct values per field and arrival day to detect feed faults."""
    return profiling.field_profile(tables.request_log(spark, data_dir))


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data loss per region at several lateness thresholds to help choose a watermark."""
    return profiling.arrival_lateness(tables.requests(spark, data_dir))


def key_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure key skew for the four core tables to help size a run."""
    return profiling.key_skew_profile(tables.requests(spark, data_dir))


def dedupe_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate requests that were sent or stored more than once, and publish the result."""
    deduplicated = cleaning.dedupe_requests(tables.requests(spark, data_dir))
    with use_small_tasks(spark, tables.request_log(spark, data_dir).count()):
        return publish(deduplicated, "unique_requests", output)


def quarantine_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair quarantined lines with quoted numbers and return the newly recovered requests.

    The request and quarantine tables are written first, unless they already exist in ``output``.
    """
    logs = ParsedLogs(spark, output or create_scratch_dir(spark, "parsed_logs"))
    if not logs.is_stored():
        logs.store(tables.read_classified_lines(spark, data_dir))
    return logs.replay()


def rejected_line_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring templates in rejected lines to trace which writers corrupt the logs."""
    classified = tables.read_classified_lines(spark, data_dir)
    return rejects.rejected_line_patterns(
        parsing.select_rejected_lines(classified, "line_id", "shard_id")
    )
