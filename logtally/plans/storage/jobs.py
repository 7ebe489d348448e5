"""Export, archival, sampling and incremental update jobs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions import clock, measures
from logtally.operators import cleaning, parsing
from logtally.operators.sequences import with_global_positions
from logtally.plans.storage.archive import Archive
from logtally.plans.storage.incremental import CorrectableTimeline, UserTotals
from logtally.schema import LOG_FIELDS
from logtally.session import use_small_tasks, use_aggregate_pushdown
from logtally.sources import jsonl, tables
from logtally.sources.scratch import create_scratch_dir


def export_jsonl_shards(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    shards: int = 8,
    gzip: bool = True,
) -> DataFrame:
    """Export all records in ID order as contiguous JSON-lines shards, and read them back."""
    output = output or create_scratch_dir(spark, "export")
    records = tables.request_log(spark, data_dir).select("record_id", *LOG_FIELDS)
    with use_aggregate_pushdown(spark):
        input_count = tables.request_log(spark, data_dir).count()
    with use_small_tasks(spark, input_count):
        numbered_records, record_count = with_global_positions(records, ["record_id"])
        lines = numbered_records.select(
            "position", jsonl.as_json_line().alias("raw_line")
        )
        folder = jsonl.write_shards(lines, output, record_count, shards, gzip)
    return parsing.classify_lines(jsonl.read_lines(spark, folder)).select(
        jsonl.extract_shard_id("source_file").cast("int").alias("shard"), *LOG_FIELDS
    )


def daily_archive(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: Sequence[date] = (),
) -> DataFrame:
    """Archive the valid requests of both feeds by event day; return totals per day and feed.

    If ``days`` is given, only those partitions are reloaded.
    """
    archive = Archive(spark, output or create_scratch_dir(spark, "archive"))
    records = tables.requests(spark, data_dir)
    lines = tables.read_parsed_requests(spark, data_dir)
    archive.load({"records": records, "lines": lines}, days)
    return (
        archive.read()
        .groupBy("event_day", "feed")
        .agg(
            *measures.sum_columns("requests", "errors"),
            F.sum("bytes").alias("total_bytes"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def archive_retention(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = date(2026, 5, 8),
) -> DataFrame:
    """Roll up archived days before ``cutoff`` into hourly totals; return counts per day and tier.

    Missing days are first loaded from the records feed. Existing days are never reloaded.
    """
    archive = Archive(spark, output or create_scratch_dir(spark, "archive"))
    archive.load_missing({"records": tables.requests(spark, data_dir)})
    archive.apply_retention(cutoff)
    return (
        archive.read()
        .groupBy("event_day", "tier")
        .agg(
            F.count("*").alias("stored_rows"),
            *measures.sum_columns("requests", "errors"),
        )
    )


def error_preserving_sample(
    spark: SparkSession, data_dir: str, one_in: int = 10
) -> DataFrame:
    """Keep all server errors and a weighted 1-in-``one_in`` sample of the rest to save storage."""
    return cleaning.error_preserving_sample(tables.requests(spark, data_dir), one_in)


def incremental_user_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_days: Sequence[date] = (date(2026, 5, 12),),
) -> DataFrame:
    """Update the stored per-user totals from newly delivered shards and return the totals.

    The backlog is processed in batches: one run for the shards delivered before each date in
    ``run_days``, then repeated runs over all shards until no new ones are found.
    """
    totals = UserTotals(spark, output or create_scratch_dir(spark, "user_totals"))
    lines = tables.log_lines(spark, data_dir)
    delivered_shards = tables.log_shards(spark, data_dir)
    for day in run_days:
        totals.update(
            lines,
            delivered_shards.filter(F.col("delivered_at") < clock.utc_midnight(day)),
        )
    found_new = True
    while found_new:
        shards = tables.read_all_shards(spark, data_dir)
        found_new = totals.update(tables.log_lines(spark, data_dir), shards)
    return totals.read()


def resent_shard_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the hourly timeline from the original shards, then backfill redelivered shards."""
    timeline = CorrectableTimeline(
        spark, output or create_scratch_dir(spark, "hourly_timeline")
    )
    lines = tables.log_lines(spark, data_dir)
    shards = tables.read_all_shards(spark, data_dir)
    timeline.update(lines, shards.filter(F.col("replaces_shard_id").isNull()))
    timeline.update(lines, shards)
    return timeline.read()
