"""Exactly-once streaming ingestion of logs into tables."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logtally.functions import clock, measures
from logtally.operators import cleaning, parsing
from logtally.schema import RECORD_SCHEMA, log_schema
from logtally.session import estimate_sort_partitions
from logtally.sources import files
from logtally.sources.parquet import replace_partitions
from logtally.streaming.live_job import StreamingJob


class LineIngest(StreamingJob):
    """Validates raw lines, routes them to ``requests`` or ``quarantine``, and counts blank lines.

    ``origin`` is the DDL schema of the stream's columns other than ``raw_line``. Its first column
    identifies the source file.
    """

    def __init__(
        self, spark: SparkSession, folder: str, origin: str = "source_file string"
    ) -> None:
        super().__init__(spark, folder)
        self._origin = origin
        self._origin_names = StructType.fromDDL(origin).names
        self._shard = self._origin_names[0]

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return parsing.clear_non_rejected_text(parsing.classify_lines(stream_df))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Stage the batch so lines are parsed only once; writing Parquet is faster than caching.
        batch_df.write.parquet(self.path("staged"), mode="overwrite")
        lines_df = self.spark.read.schema(batch_df.schema).parquet(self.path("staged"))
        blanks_by_shard = lines_df.filter(F.col("outcome") == parsing.BLANK).groupBy(
            self._shard
        )
        self.append(parsing.valid_requests(lines_df), "requests", batch_id)
        self.append(
            parsing.select_rejected_lines(lines_df, *self._origin_names),
            "quarantine",
            batch_id,
        )
        self.append(
            blanks_by_shard.agg(F.count("*").alias("line_count")),
            "blank_lines",
            batch_id,
        )

    def requests(self) -> DataFrame:
        """Read the stored valid requests."""
        request_schema = log_schema(is_error="int", is_client_error="int")
        return self.appended("requests", f"{self._origin}, {request_schema}")

    def quarantine(self) -> DataFrame:
        """Read the stored rejected lines."""
        return self.appended(
            "quarantine", f"{self._origin}, reason string, raw_line string"
        )

    def read(self) -> DataFrame:
        """Count lines by file and outcome across the three output tables."""
        blank_counts_df = self.appended(
            "blank_lines", f"{self._origin}, line_count bigint"
        )
        return (
            blank_counts_df.select(
                self._shard, F.lit(parsing.BLANK).alias("outcome"), "line_count"
            )
            .union(self.requests().select(self._shard, F.lit(parsing.OK), F.lit(1)))
            .union(self.quarantine().select(self._shard, "reason", F.lit(1)))
            .groupBy(self._shard, "outcome")
            .agg(*measures.sum_columns("line_count"))
        )


class RecordDeduplicator(StreamingJob):
    """Appends valid records to ``requests``, dropping duplicates however late they arrive.

    Streaming state would have to hold every ID ever seen, so batches are anti-joined against the
    output table instead. Duplicates share ``received_at``, so only stored IDs within the batch's
    time range need to be checked.
    """

    def transform(self, stream_df: DataFrame) -> DataFrame:
        valid_df = parsing.filter_valid_records(stream_df)
        return valid_df.withColumn("received_day", clock.utc_date("received_at"))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        received_micros = F.unix_micros("received_at")
        by_day = batch_df.groupBy("received_day")
        daily_stats = by_day.agg(
            F.count("*").alias("rows"), F.min(received_micros), F.max(received_micros)
        ).collect()
        existing_ids_df = self._known_ids(
            batch_df, batch_id, {day: bounds for day, _, *bounds in daily_stats}
        )
        row_count = sum(stats.rows for stats in daily_stats)
        # Repartition by ID first so that no task builds a hash table of every record it scans.
        num_partitions = estimate_sort_partitions(
            batch_df.sparkSession, row_count + existing_ids_df.count()
        )
        repartitioned_df = cleaning.dedupe_hot_keys(batch_df, row_count).repartition(
            num_partitions, "record_id"
        )
        new_df = repartitioned_df.distinct().join(existing_ids_df, "record_id", "anti")
        output_df = new_df.withColumn("batch", F.lit(batch_id))
        replace_partitions(output_df, self.path("requests"), ["received_day", "batch"])

    def read(self) -> DataFrame:
        return self.appended("requests", RECORD_SCHEMA).drop("received_day")

    def _known_ids(
        self,
        batch_df: DataFrame,
        batch_id: int,
        bounds_by_day: Mapping[date, Sequence[int]],
    ) -> DataFrame:
        """Return the record IDs written by earlier batches within this batch's time range.

        Partitions for other days are neither read nor listed.
        """
        bounds_by_path = {
            self.path("requests", f"received_day={day}"): bounds
            for day, bounds in bounds_by_day.items()
        }
        existing_paths = [
            path for path in bounds_by_path if files.exists(self.spark, path)
        ]
        if not existing_paths:
            return batch_df.select("record_id").limit(0)
        all_bounds = [
            bound for path in existing_paths for bound in bounds_by_path[path]
        ]
        earliest, latest = (
            F.timestamp_micros(F.lit(agg_fn(all_bounds))) for agg_fn in (min, max)
        )
        return (
            self.spark.read.schema(f"{RECORD_SCHEMA}, batch bigint")
            .option("basePath", self.path("requests"))
            .parquet(*existing_paths)
            .filter(
                (F.col("batch") < batch_id)
                & F.col("received_at").between(earliest, latest)
            )
            .select("record_id")
        )
