"""Incrementally updated tables that count each input exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions import clock, measures
from logtally.operators import parsing
from logtally.operators.core import TIMELINE_KEYS
from logtally.operators.joins import join_lookup
from logtally.operators.timelines import window_counts, with_error_rate, with_event_day
from logtally.schema import TIMELINE_SCHEMA
from logtally.sources import files
from logtally.sources.layered_table import LayeredTable
from logtally.sources.merge_table import MergeTable


class IncrementalTimeline:
    """A per-minute timeline built from numbered loads, which may include late-arriving data."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = f"{TIMELINE_SCHEMA}, last_load int, event_day date"
        self._table = MergeTable(spark, folder, schema, "event_day")

    def read(self) -> DataFrame:
        """Read the timeline. ``last_load`` is the highest load ID that contributed to the row."""
        return self._table.read().drop("event_day")

    def merge_load(self, load_id: int, requests: DataFrame) -> bool:
        """Merge a load's counts into the affected days exactly once; return whether it was new."""
        counts = window_counts(requests, clock.MINUTE).withColumn(
            "last_load", F.lit(load_id)
        )
        return self._table.merge(f"load-{load_id}", with_event_day(counts), self._add)

    @staticmethod
    def _add(existing: DataFrame, counts: DataFrame) -> DataFrame:
        return with_error_rate(
            existing.drop("error_rate_pct")
            .unionByName(counts)
            .groupBy("event_day", *TIMELINE_KEYS)
            .agg(
                *measures.sum_columns("requests", "errors"),
                F.max("last_load").alias("last_load"),
            )
        )


class ShardLedger:
    """A record of the shards claimed by each run.

    A run's shard list is written up front, but is only treated as committed by runs with a higher
    ID. An interrupted run's shards therefore remain available to the retry, which reuses its ID.
    Submit a shard only after all of its lines are stored, because it is never reprocessed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._path = files.join_path(folder, "shards")

    def take_new(self, run_id: int, shards: DataFrame) -> DataFrame:
        """Record and return the shard IDs that no earlier run claimed. ``run_id`` starts at 1."""
        new_shards = shards.select("shard_id").distinct()
        if run_id > 1:
            new_shards = new_shards.join(
                self._listed().filter(F.col("run") < run_id), "shard_id", "anti"
            )
        new_shards.write.parquet(
            files.join_path(self._path, f"run={run_id}"), mode="overwrite"
        )
        return self._listed().filter(F.col("run") == run_id).drop("run")

    def _listed(self) -> DataFrame:
        return self._spark.read.schema("shard_id bigint, run int").parquet(self._path)


def parse_shard_requests(lines: DataFrame, shards: DataFrame) -> DataFrame:
    """Parse valid requests from ``shards``. The ID range filter lets the scan skip older data."""
    min_id, max_id = shards.agg(F.min("shard_id"), F.max("shard_id")).first()
    lines_in_range = parsing.ensure_min_parallelism(lines).filter(
        F.col("shard_id").between(min_id, max_id)
    )
    shard_lines = join_lookup(lines_in_range, shards, ["shard_id"], "semi")
    return parsing.valid_requests(parsing.classify_lines(shard_lines))


class UserTotals:
    """Running totals per user over all delivered shards. Each run writes only affected users."""

    _SCHEMA = (
        "user_id string, requests bigint, errors bigint, total_bytes bigint, "
        "first_ts timestamp, last_ts timestamp, last_run int"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = LayeredTable(
            spark, files.join_path(folder, "totals"), self._SCHEMA, self._add_up
        )
        self._ledger = ShardLedger(spark, folder)

    def read(self) -> DataFrame:
        """Read the totals. ``last_run`` is the latest run that added a request for the user."""
        return self._table.read()

    def update(self, lines: DataFrame, shards: DataFrame) -> bool:
        """Update the totals from unprocessed ``shards``; return whether any shard was new."""
        run_id = (self._table.last_change() or 0) + 1
        new_shards = self._ledger.take_new(run_id, shards)
        if new_shards.isEmpty():
            self._table.add(run_id, None)
            return False
        request_metrics = parse_shard_requests(lines, new_shards).withColumns(
            {
                "requests": F.lit(1),
                "errors": F.col("is_error"),
                "total_bytes": F.col("bytes"),
                "first_ts": F.col("ts"),
                "last_ts": F.col("ts"),
                "last_run": F.lit(run_id),
            }
        )
        self._table.add(run_id, self._add_up(request_metrics))
        return True

    @staticmethod
    def _add_up(totals: DataFrame) -> DataFrame:
        return totals.groupBy("user_id").agg(
            *measures.sum_columns("requests", "errors", "total_bytes"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.max("last_run").alias("last_run"),
        )


class CorrectableTimeline:
    """An hourly timeline in which a redelivered shard supersedes the original.

    A journal records each shard's counts so they can be retracted without rereading its lines.
    """

    _JOURNAL_SCHEMA = (
        "window_start timestamp, service string, shard_id bigint, requests bigint, "
        "errors bigint, run int"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._journal_path = files.join_path(folder, "journal")
        schema = f"{TIMELINE_SCHEMA}, requests_before bigint, event_day date"
        self._table = MergeTable(spark, folder, schema, "event_day")
        self._ledger = ShardLedger(spark, folder)

    def read(self) -> DataFrame:
        """Read the timeline. ``requests_before`` is the row's request count after the first run."""
        return self._table.read().drop("event_day")

    def update(self, lines: DataFrame, shards: DataFrame) -> bool:
        """Add new shards and retract replaced ones; return whether any shard was new.

        ``shards`` lists all deliveries so far, with ``shard_id`` and ``replaces_shard_id``.
        """
        run_id = len(self._table.applied_changes()) + 1
        new_shards = self._ledger.take_new(run_id, shards)
        if new_shards.isEmpty():
            self._table.skip(f"run-{run_id}")
            return False
        replaced_shards = shards.select(F.col("replaces_shard_id").alias("shard_id"))
        new_requests = parse_shard_requests(
            lines, new_shards.join(replaced_shards, "shard_id", "anti")
        )
        entries = window_counts(new_requests, clock.HOUR, "shard_id")
        if files.exists(self._spark, self._journal_path):
            entries = entries.unionByName(self._withdrawals(replaced_shards, run_id))
        entries.write.parquet(
            files.join_path(self._journal_path, f"run={run_id}"), mode="overwrite"
        )
        entries = self._journal().filter(F.col("run") == run_id).drop("shard_id", "run")
        entries = entries.withColumn(
            "requests_before", F.col("requests") if run_id == 1 else F.lit(0)
        )
        return self._table.merge(f"run-{run_id}", with_event_day(entries), self._add)

    def _journal(self) -> DataFrame:
        return self._spark.read.schema(self._JOURNAL_SCHEMA).parquet(self._journal_path)

    def _withdrawals(self, replaced_shards: DataFrame, run_id: int) -> DataFrame:
        """Build negative journal entries that retract the replaced shards' remaining counts."""
        return (
            self._journal()
            .filter(F.col("run") < run_id)
            .join(replaced_shards, "shard_id", "semi")
            .groupBy(*TIMELINE_KEYS, "shard_id")
            .agg(
                (-F.sum("requests")).alias("requests"),
                (-F.sum("errors")).alias("errors"),
            )
            .filter(F.col("requests") != 0)
        )

    @staticmethod
    def _add(existing: DataFrame, entries: DataFrame) -> DataFrame:
        return with_error_rate(
            existing.drop("error_rate_pct")
            .unionByName(entries)
            .groupBy("event_day", *TIMELINE_KEYS)
            .agg(*measures.sum_columns("requests", "errors", "requests_before"))
            .filter(F.col("requests") > 0)
        )
