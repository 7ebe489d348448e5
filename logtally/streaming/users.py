"""Streaming user rankings and sessionization over typed records."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions import clock, measures
from logtally.operators import core, journeys, parsing
from logtally.sources.layered_table import LayeredTable
from logtally.sources.scratch import cached
from logtally.streaming.live_job import StreamingJob, drain_batch


class TopUsers(StreamingJob):
    """Maintains the all-time most active users in ``top_users``. Streaming state holds all totals.

    Totals only increase, so a user can enter the top N only in a batch that updates their total.
    The new ranking therefore needs only the stored top N and the largest updated totals.
    """

    output_mode = "update"
    large_state = True

    def __init__(
        self, spark: SparkSession, folder: str, limit: int = core.DEFAULT_TOP_USERS
    ) -> None:
        super().__init__(spark, folder)
        self._limit = limit
        schema = "user_id string, requests bigint, errors bigint, mb double"
        self._leaders = LayeredTable(spark, self.path("top_users"), schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return core.user_totals(parsing.filter_valid_records(stream_df))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._leaders.has_applied(batch_id):
            drain_batch(batch_df)
        else:
            self._leaders.replace(batch_id, self._rank(self._leaders.read(), batch_df))

    def read(self) -> DataFrame:
        return core.rank_top_users(self._leaders.read(), self._limit)

    def _rank(self, top_users_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        candidates_df = top_users_df.unionByName(
            core.rank_top_users(updates_df, self._limit)
        )
        latest_totals = [
            F.max_by(name, "requests").alias(name)
            for name in ("requests", "errors", "mb")
        ]
        return core.rank_top_users(
            candidates_df.groupBy("user_id").agg(*latest_totals), self._limit
        )


class UserSessions(StreamingJob):
    """Maintains ``sessions``, extending and merging sessions as new and late requests arrive.

    Spark's session windows emit a session only after the watermark closes it, and process each
    user in a single task, so the output table serves as the state instead. A batch reads only the
    time ranges it affects and writes only the changes: a row for each new session and a
    retraction for each superseded one.
    """

    # Store epoch microseconds so file skipping works with any Parquet timestamp format setting.
    _SCHEMA = (
        "user_id string, session_start bigint, session_end bigint, requests bigint, errors bigint, "
        "sign bigint"
    )
    _TIMES = ("session_start", "session_end")
    _MOST_STRETCHES = 32

    def __init__(
        self, spark: SparkSession, folder: str, pause: timedelta = journeys.SESSION_GAP
    ) -> None:
        super().__init__(spark, folder)
        self._pause = pause
        self._sessions = LayeredTable(
            spark,
            self.path("sessions"),
            self._SCHEMA,
            self._cancel,
            order="session_end",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return parsing.filter_valid_records(stream_df).select("user_id", "ts", "status")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._sessions.has_applied(batch_id):
            return
        with cached(
            journeys.build_partial_sessions(batch_df, self._pause)
        ) as partial_sessions_df:
            candidates_df = self._within_reach(partial_sessions_df)
            merged_df = journeys.merge_sessions(
                candidates_df.unionByName(partial_sessions_df), self._pause
            )
            changes_df = merged_df.withColumn("sign", F.lit(1)).unionByName(
                candidates_df.withColumn("sign", F.lit(-1))
            )
            micros_cols = {name: F.unix_micros(name) for name in self._TIMES}
            self._sessions.add(
                batch_id, self._cancel(changes_df).withColumns(micros_cols)
            )

    def read(self, predicate: Column | None = None) -> DataFrame:
        timestamp_cols = {name: F.timestamp_micros(name) for name in self._TIMES}
        return self._sessions.read(predicate).drop("sign").withColumns(timestamp_cols)

    def _within_reach(self, partial_sessions_df: DataFrame) -> DataFrame:
        """Return the stored sessions that may be within the session gap of the new requests.

        Each day with new requests gets its own range filter, so one late row does not trigger a
        scan of every day since. Neighbouring ranges are merged only when there are too many.
        """
        min_start = F.unix_micros(F.min("session_start"))
        max_end = F.unix_micros(F.max("session_end"))
        daily_ranges = sorted(
            partial_sessions_df.groupBy(clock.utc_date("session_start"))
            .agg(min_start, max_end)
            .collect()
        )
        gap_micros = clock.to_micros(self._pause)
        days_per_range = len(daily_ranges) // self._MOST_STRETCHES + 1
        is_candidate = F.lit(False)
        for offset in range(0, len(daily_ranges), days_per_range):
            _, starts, ends = zip(*daily_ranges[offset : offset + days_per_range])
            meets_lower_bound = F.col("session_end") >= min(starts) - gap_micros
            is_candidate |= meets_lower_bound & (
                F.col("session_start") <= max(ends) + gap_micros
            )
        return self.read(is_candidate).join(partial_sessions_df, "user_id", "semi")

    @staticmethod
    def _cancel(df: DataFrame) -> DataFrame:
        net_df = df.groupBy(*df.drop("sign").columns).agg(*measures.sum_columns("sign"))
        return net_df.filter(F.col("sign") != 0)
