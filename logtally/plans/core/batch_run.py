"""End-to-end batch run: parse the logs once, reconcile line counts and publish all tables."""

import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.measures import DEFAULT_ACCURACY
from logtally.operators import core, deliveries, parsing
from logtally.schema import LOG_FIELDS
from logtally.session import shuffle_partitions, use_small_splits
from logtally.sources import files, jsonl
from logtally.sources.parquet import publish
from logtally.sources.scratch import materialize, release

SUMMARY_FILE = "run_summary.json"
TABLES = (
    "endpoint_stats",
    "error_timeline",
    "service_health",
    "top_users",
    "quarantine",
)
# Also published for file-based input: per-file line counts and any file corruption.
FILES_TABLE = "files"

_AGGREGATED_FIELDS = [name for name in LOG_FIELDS if name != "user_agent"]
# One task parses a whole gzip file, so its output must be splittable for parallel aggregation.
_PARSED_ROW_GROUP_BYTES = 4 * 2**20


@dataclass(frozen=True)
class RunSettings:
    """Batch run configuration. ``exact`` uses exact percentiles instead of sketches."""

    window: str = core.DEFAULT_WINDOW
    top_users: int = core.DEFAULT_TOP_USERS
    accuracy: int = DEFAULT_ACCURACY
    exact: bool = False


def run_on_files(
    spark: SparkSession, source: str, output: str, settings: RunSettings = RunSettings()
) -> dict:
    """Process a directory or glob of plain and gzipped JSON Lines shards; return the summary."""
    batch_run = BatchRun(spark, output, settings)
    origin = [jsonl.extract_shard_id("source_file").alias("shard_id"), "source_file"]
    return batch_run.run(jsonl.read_lines(spark, source), origin)


class BatchRun:
    """A single batch run from raw lines to an output directory, timed from construction.

    Tables are overwritten individually, so the summary indicates whether they are consistent:
    its ``status`` is "running" from the start and "succeeded" only after the last table is
    written. To recover from an interrupted run, rerun it.
    """

    def __init__(
        self, spark: SparkSession, output: str, settings: RunSettings = RunSettings()
    ) -> None:
        self._spark = spark
        self._output = output
        self._settings = settings
        self._started = time.perf_counter()
        self._read_seconds = 0.0
        self._stage_seconds: dict[str, float] = {}

    def run(self, lines: DataFrame, origin: Sequence[Column | str]) -> dict:
        """Parse the lines, publish every table, then write and return the summary.

        Tables are written concurrently so that straggler tasks do not leave cores idle. Input
        splits are kept small because a task computing percentiles for many groups sorts all
        of its rows.
        """
        parsed = self.parse(lines, origin)
        table_names = (
            [*TABLES, FILES_TABLE] if "source_file" in parsed.columns else TABLES
        )
        truncated_count = F.count_if(F.col("outcome") == parsing.TRUNCATED).alias(
            "damaged_files"
        )
        steps = [partial(self.publish, parsed, name) for name in table_names]
        steps.append(parsing.reconcile_line_counts(parsed, truncated_count).first)
        with use_small_splits(self._spark), ThreadPoolExecutor(len(steps)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self._spark)(step))
                for step in steps
            ]
        release(parsed)
        *_, counts = [future.result() for future in futures]
        return self._finish(counts.asDict())

    def parse(self, lines: DataFrame, origin: Sequence[Column | str]) -> DataFrame:
        """Start the run and materialize the parsed lines as a compact table shared by all outputs.

        ``origin`` lists the lineage columns that identify the source of a quarantined line.
        """
        rejected_origin = F.when(parsing.is_rejected(), F.struct(*origin))
        file_columns = {"source_file"} & set(lines.columns)
        projected = parsing.clear_non_rejected_text(
            parsing.classify_lines(lines)
        ).select(
            *_AGGREGATED_FIELDS,
            *file_columns,
            "outcome",
            "raw_line",
            rejected_origin.alias("origin"),
        )
        self._check_settings(projected)
        self._write_summary({"status": "running", **asdict(self._settings)})
        parsed = materialize(
            projected, "parsed_lines", row_group_bytes=_PARSED_ROW_GROUP_BYTES
        )
        self._read_seconds = time.perf_counter() - self._started
        return parsed

    def publish(self, parsed: DataFrame, name: str) -> None:
        """Build one of ``TABLES`` from the result of ``parse`` and overwrite its output."""
        start_time = time.perf_counter()
        publish(self._table(parsed, name), name, self._output)
        self._stage_seconds[name] = round(time.perf_counter() - start_time, 2)

    def _check_settings(self, parsed: DataFrame) -> None:
        """Trigger Spark's plan analysis to fail fast on invalid settings."""
        core.window_error_rates(parsed, self._settings.window)
        core.service_health(parsed, self._settings.accuracy)
        core.top_users(parsed, self._settings.top_users)

    def _table(self, parsed: DataFrame, name: str) -> DataFrame:
        settings = self._settings
        requests = parsing.valid_requests(parsed)
        match name:
            case "endpoint_stats" if settings.exact:
                return core.exact_endpoint_stats(requests)
            case "endpoint_stats":
                return core.endpoint_stats(requests, settings.accuracy)
            case "error_timeline":
                return core.error_timeline(requests, settings.window)
            case "service_health" if settings.exact:
                return core.exact_service_health(requests)
            case "service_health":
                return core.service_health(requests, settings.accuracy)
            case "top_users":
                return core.top_users(requests, settings.top_users)
            case "quarantine":
                return parsing.select_rejected_lines(parsed, "origin.*")
            case "files":
                return deliveries.file_accounting(parsed)
        raise ValueError(f"{name} is not one of {TABLES}")

    def _finish(self, counts: dict) -> dict:
        elapsed = time.perf_counter() - self._started
        summary = {
            "status": "succeeded",
            **counts,
            "read_seconds": round(self._read_seconds, 2),
            "total_seconds": round(elapsed, 2),
            "stage_seconds": dict(sorted(self._stage_seconds.items())),
            "rows_per_second": int(counts["rows_parsed"] / elapsed),
            "shuffle_partitions": shuffle_partitions(self._spark),
            "cores": self._spark.sparkContext.defaultParallelism,
            **asdict(self._settings),
        }
        self._write_summary(summary)
        return summary

    def _write_summary(self, summary: dict) -> None:
        files.write_json(
            self._spark, files.join_path(self._output, SUMMARY_FILE), summary
        )
