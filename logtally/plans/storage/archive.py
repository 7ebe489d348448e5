"""A columnar request archive partitioned by event day, with hourly rollups for older days."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions import clock, measures
from logtally.operators.joins import join_lookup
from logtally.schema import RECORD_SCHEMA
from logtally.sources import files, parquet
from logtally.sources.ordered_files import (
    FileLayout,
    describe_files,
    partition_range_aggregates,
)
from logtally.sources.scratch import materialize
from logtally.sources.staged_table import StagedTable

DETAIL = "detail"
HOURLY = "hourly"
MAX_ROWS_PER_FILE = 1_000_000

_SCHEMA = f"{RECORD_SCHEMA}, feed string, tier string, requests bigint, errors bigint, event_day date"


class Archive:
    """A Parquet table in ``<folder>/requests``, partitioned by ``event_day``.

    Each row is either one request (``tier`` "detail") or a rollup by feed, hour, service and region
    ("hourly"). Both tiers have ``requests`` and ``errors``, so these can be summed across tiers.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._table = StagedTable(
            spark, files.join_path(folder, "requests"), _SCHEMA, "event_day"
        )

    def read(self) -> DataFrame:
        """Read all rows from both tiers."""
        return self._table.read()

    def load(self, feeds: Mapping[str, DataFrame], days: Sequence[date] = ()) -> None:
        """Write the requests in ``feeds`` without a shuffle, optionally filtered to ``days``.

        Each partition that is listed in ``days`` or receives rows is fully overwritten, so pass
        every feed it should contain.
        """
        self._table.recover()
        detail = self._as_detail(feeds).filter(clock.is_on_dates("ts", days))
        parquet.replace_days(detail, self._table.path, days)

    def load_missing(self, feeds: Mapping[str, DataFrame]) -> None:
        """Write only the day partitions that are missing from the archive."""
        self._table.recover()
        archived_days = parquet.list_partition_values(
            self._spark, self._table.path, "event_day"
        )
        is_archived = F.col("event_day").cast("string").isin(archived_days)
        parquet.replace_days(
            self._as_detail(feeds).filter(~is_archived), self._table.path, ()
        )

    def append(self, feeds: Mapping[str, DataFrame]) -> None:
        """Append requests, e.g. late arrivals, to their partitions as new files. See ``compact``."""
        self._table.recover()
        parquet.append_partitions(self._as_detail(feeds), self._table.path, "event_day")

    def compact(self, file_rows: int = MAX_ROWS_PER_FILE) -> list[date]:
        """Compact fragmented partitions into files of consecutive time ranges; return their days.

        Row contents are unchanged, and partitions that are already compact are skipped. An
        interrupted run is safe to retry.
        """
        if file_rows < 1:
            raise ValueError(f"a file must be able to hold a row, not {file_rows}")
        self._table.recover()
        file_stats = self.files_per_day(file_rows, per_day=partition_range_aggregates())
        partition_ranges = self._spark.createDataFrame(
            file_stats.filter(~F.col("is_compact")).toArrow()
        )
        if days := _collect_event_days(partition_ranges):
            rows_to_compact = self.read().filter(F.col("event_day").isin(days))
            layout = FileLayout("ts", file_rows)
            self._table.replace_partitions(
                rows_to_compact,
                days,
                layout=layout,
                rebalance=False,
                spans=partition_ranges,
            )
            self._table.discard_staged()
        return days

    def files_per_day(
        self,
        file_rows: int = MAX_ROWS_PER_FILE,
        per_file: Sequence[Column] = (),
        per_day: Sequence[Column] = (),
    ) -> DataFrame:
        """Return ``files``, ``largest_file_rows`` and ``is_compact`` for each ``event_day``.

        ``per_file`` and ``per_day`` add aggregates to the same scan, as in ``describe_files``.
        """
        layout = FileLayout("ts", file_rows)
        return describe_files(self.read(), "event_day", layout, per_file, per_day)

    def erase(self, accounts: DataFrame) -> DataFrame:
        """Set ``user_id`` and ``user_agent`` to null in the given accounts' requests.

        ``accounts`` must contain distinct ``user_id`` values. Only affected partitions are
        rewritten. Returns ``erased_rows`` per ``feed`` and ``event_day``.
        """
        self._table.recover()
        accounts = accounts.select("user_id", F.lit(True).alias("goes"))
        matched_requests = join_lookup(self.read(), accounts, ["user_id"], "semi")
        counts = matched_requests.groupBy("feed", "event_day").agg(
            F.count("*").alias("erased_rows")
        )
        counts = materialize(counts, "erased_requests")
        if days := _collect_event_days(counts):
            rows_to_rewrite = self.read().filter(F.col("event_day").isin(days))
            redacted = join_lookup(
                rows_to_rewrite, accounts, ["user_id"], "left"
            ).withColumns(
                {
                    name: F.when(F.isnull("goes"), F.col(name))
                    for name in ("user_id", "user_agent")
                }
            )
            self._table.replace_partitions(redacted, days, rebalance=False)
        self._table.discard_staged()
        return counts

    def apply_retention(self, cutoff: date) -> list[date]:
        """Roll up detail rows before ``cutoff`` into hourly totals and return the affected days.

        The totals are written before any detail rows are removed, so an interrupted run is safe
        to retry. Partitions on or after the cutoff are not read.
        """
        self._table.recover()
        before_cutoff = self.read().filter(F.col("event_day") < cutoff)
        if days := _collect_event_days(before_cutoff.filter(F.col("tier") == DETAIL)):
            hour = clock.window_start("ts", clock.HOUR).alias("ts")
            totals = (
                before_cutoff.filter(F.col("event_day").isin(days))
                .groupBy("event_day", "feed", hour, "service", "region")
                .agg(*measures.sum_columns("requests", "errors"))
                .withColumn("tier", F.lit(HOURLY))
            )
            self._table.replace_partitions(totals.to(self._table.schema), days)
        return days

    def _as_detail(self, feeds: Mapping[str, DataFrame]) -> DataFrame:
        detail_columns = {
            "tier": F.lit(DETAIL),
            "requests": F.lit(1),
            "errors": measures.is_error().cast("int"),
            "event_day": clock.utc_date("ts"),
        }
        feed_dfs = [
            df.withColumns(detail_columns | {"feed": F.lit(name)})
            for name, df in feeds.items()
        ]
        return reduce(DataFrame.union, [df.to(self._table.schema) for df in feed_dfs])


def _collect_event_days(df: DataFrame) -> list[date]:
    return sorted(df.agg(F.collect_set("event_day")).first()[0])
