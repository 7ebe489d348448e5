"""Streaming timelines and alerts. Each batch writes only the windows it changes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions import clock, measures
from logtally.functions.clock import MINUTE
from logtally.operators import core, incidents, parsing
from logtally.operators.core import HEALTH_KEYS, TIMELINE_KEYS
from logtally.operators.timelines import window_counts
from logtally.schema import RECORD_SCHEMA, TIMELINE_SCHEMA, WINDOW_COUNTS_SCHEMA
from logtally.sources.layered_table import LayeredTable
from logtally.sources.scratch import cached
from logtally.streaming.live_job import StreamingJob, drain_batch


class WindowedJob(StreamingJob):
    """An event-time window aggregation that upserts changed rows into ``windows``.

    Spark keeps one state row per result row, so state grows with time rather than traffic.
    Setting ``watermark`` (e.g. "3 days") bounds the state but drops rows later than that.
    """

    output_mode = "update"
    schema: str
    keys: tuple[str, ...] = TIMELINE_KEYS

    def __init__(
        self, spark: SparkSession, folder: str, watermark: str | None = None
    ) -> None:
        super().__init__(spark, folder)
        self._watermark = watermark
        schema = f"{self.schema}, batch bigint"
        self._windows = LayeredTable(spark, self.path("windows"), schema, self._latest)

    def watermarked(self, requests_df: DataFrame) -> DataFrame:
        """Apply the job's watermark, if one is configured."""
        return (
            requests_df.withWatermark("ts", self._watermark)
            if self._watermark
            else requests_df
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._windows.has_applied(batch_id):
            drain_batch(batch_df)
        else:
            self._windows.add(batch_id, batch_df.withColumn("batch", F.lit(batch_id)))

    def read(self) -> DataFrame:
        return self._windows.read().drop("batch")

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct("*"), "batch").alias("newest")
        return versions_df.groupBy(*self.keys).agg(latest_row).select("newest.*")


class ErrorTimeline(WindowedJob):
    """Computes per-minute error rates from raw lines. Malformed lines never fail the query."""

    schema = TIMELINE_SCHEMA

    def transform(self, stream_df: DataFrame) -> DataFrame:
        requests_df = parsing.valid_requests(parsing.classify_lines(stream_df))
        return core.window_error_rates(self.watermarked(requests_df))


class ServiceHealth(WindowedJob):
    """Computes hourly health metrics per service and region from typed records.

    The p95 quantile sketch is kept in streaming state.
    """

    schema = (
        "window_start timestamp, service string, region string, requests bigint, "
        "server_errors bigint, client_errors bigint, p95_ms double"
    )
    keys = ("window_start", *HEALTH_KEYS)
    large_state = True

    def transform(self, stream_df: DataFrame) -> DataFrame:
        p95 = F.percentile_approx(
            measures.finite_latency(), 0.95, measures.DEFAULT_ACCURACY
        )
        return (
            self.watermarked(parsing.filter_valid_records(stream_df))
            .groupBy(F.window("ts", "1 hour"), *HEALTH_KEYS)
            .agg(*measures.health_counts(), p95.alias("p95_ms"))
            .withColumn("window_start", F.col("window.start"))
            .drop("window")
        )


class IncidentAlerts(WindowedJob):
    """Maintains ``alerts`` from typed records. Alerts open on a spike and close on recovery.

    Late data can shift, merge or cancel subsequent alerts, so any alert that had not closed before
    a batch's earliest window is recomputed from the stored 15-minute counts.
    """

    schema = WINDOW_COUNTS_SCHEMA
    _ALERT_SCHEMA = "service string, opened_at timestamp, closed_at timestamp, requests bigint, errors bigint"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._alerts = LayeredTable(spark, self.path("alerts"), self._ALERT_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return window_counts(
            parsing.filter_valid_records(stream_df), incidents.INCIDENT_WINDOW
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            min_window_start = _min_timestamp(batch_df, "window_start")
            super().write_batch(batch_df, batch_id)
        if min_window_start is not None and not self._alerts.has_applied(batch_id):
            self._revise(batch_id, min_window_start)

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _revise(self, batch_id: int, min_window_start: Column) -> None:
        is_unaffected = F.col("closed_at").isNotNull() & (
            F.col("closed_at") < min_window_start
        )
        min_opened_at = _min_timestamp(self.read().filter(~is_unaffected), "opened_at")
        recompute_from = (
            min_window_start
            if min_opened_at is None
            else F.least(min_window_start, min_opened_at)
        )
        recent_windows_df = self._windows.read(F.col("window_start") >= recompute_from)
        recomputed_df = incidents.incident_alerts(recent_windows_df).filter(
            ~is_unaffected
        )
        self._alerts.replace(
            batch_id, self.read().filter(is_unaffected).unionByName(recomputed_df)
        )


class LateRequests(StreamingJob):
    """Counts typed records in one-minute windows that close ``allowed_lateness`` after they end.

    Late records are counted separately and stored in full in ``late_requests``. Lateness is based
    on each record's ``received_at``; a watermark would depend on batching and silently drop rows.
    """

    _COUNTS = ("requests", "errors", "late_requests", "late_errors")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        allowed_lateness: timedelta = 10 * MINUTE,
    ) -> None:
        super().__init__(spark, folder)
        self._allowance = allowed_lateness
        schema = f"{WINDOW_COUNTS_SCHEMA}, late_requests bigint, late_errors bigint"
        self._windows = LayeredTable(spark, self.path("windows"), schema, self._add_up)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return parsing.filter_valid_records(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        window_start = clock.window_start("ts", MINUTE)
        is_late = F.col("received_at") >= clock.shift(
            window_start, MINUTE + self._allowance
        )
        self.append(batch_df.filter(is_late), "late_requests", batch_id)
        counts_df = batch_df.groupBy(window_start.alias("window_start"), "service").agg(
            F.count_if(~is_late).alias("requests"),
            F.count_if(~is_late & measures.is_error()).alias("errors"),
            F.count_if(is_late).alias("late_requests"),
            F.count_if(is_late & measures.is_error()).alias("late_errors"),
        )
        self._windows.add(batch_id, counts_df)

    def late_requests(self) -> DataFrame:
        """Read the records that arrived after their window closed."""
        return self.appended("late_requests", RECORD_SCHEMA)

    def read(self) -> DataFrame:
        return self._windows.read()

    def _add_up(self, counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(*TIMELINE_KEYS).agg(
            *measures.sum_columns(*self._COUNTS)
        )


def _min_timestamp(df: DataFrame, column: str) -> Column | None:
    """Return the minimum of a timestamp column as a literal, or None if there are no rows."""
    (min_micros,) = df.agg(F.unix_micros(F.min(column))).first()
    return None if min_micros is None else F.timestamp_micros(F.lit(min_micros))
