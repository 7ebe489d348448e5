"""Test streaming jobs with late data, restarts and batch replays. Malformed lines are synthetic."""

import gzip
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from logtally.operators import core, incidents, journeys, parsing
from logtally.operators.timelines import window_counts
from logtally.schema import RECORD_SCHEMA
from logtally.streaming import ingest, inputs, monitoring, users
from tests import awkward_logs
from tests.support import (
    Crash,
    arrow_table,
    as_records,
    assert_same_rows,
    at,
    list_parquet_files,
    make_df,
    make_json_line,
    request,
    rows_written_since,
    collect_tuples,
)


class StreamingJobHarness:
    """Write files to an input directory and restart a streaming job for each one."""

    def __init__(self, spark, folder, job_type, **options):
        self._spark = spark
        self._inbox = folder / "inbox"
        self._numbers = count()
        self._inbox.mkdir()
        self.job = lambda: job_type(spark, str(folder / "job"), **options)

    def deliver_records(self, rows, crash=False):
        path = self._inbox / f"{next(self._numbers)}.parquet"
        pq.write_table(arrow_table(as_records(rows), RECORD_SCHEMA), path)
        return self._catch_up(
            inputs.read_parquet_stream(self._spark, str(self._inbox)), crash
        )

    def deliver_lines(self, lines, crash=False):
        path = self._inbox / f"{next(self._numbers)}.jsonl.gz"
        path.write_bytes(gzip.compress("".join(f"{line}\n" for line in lines).encode()))
        return self._catch_up(
            inputs.read_line_stream(self._spark, str(self._inbox)), crash
        )

    def _catch_up(self, stream_df, crash):
        """Process all available input and return the job's output.

        With ``crash``, first fail after writing the batch but before Spark commits it.
        """
        if crash:
            failing_job = self.job()

            def write_batch_and_crash(batch_df, batch_id):
                self.job().write_batch(batch_df, batch_id)
                raise Crash

            failing_job.write_batch = write_batch_and_crash
            with pytest.raises(StreamingQueryException, match="Crash"):
                failing_job.catch_up(stream_df)
        self.job().catch_up(stream_df)
        return self.job().read()


def test_ingest_writes_each_line_exactly_once(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, ingest.LineIngest)
    assert harness.job().read().collect() == []
    harness.deliver_lines([make_json_line(), make_json_line(), "", "{cut"])
    counts_df = harness.deliver_lines(
        [make_json_line(status=500), " ", "{}"], crash=True
    )

    assert_same_rows(
        counts_df.withColumn("source_file", F.substring_index("source_file", "/", -1)),
        [
            ("0.jsonl.gz", "ok", 2),
            ("0.jsonl.gz", "blank", 1),
            ("0.jsonl.gz", "corrupt", 1),
            ("1.jsonl.gz", "ok", 1),
            ("1.jsonl.gz", "blank", 1),
            ("1.jsonl.gz", "missing_ts", 1),
        ],
    )
    assert_same_rows(harness.job().requests().select("is_error"), [(0,), (0,), (1,)])
    assert_same_rows(
        harness.job().quarantine().select("raw_line"), [("{cut",), ("{}",)]
    )


def test_late_line_updates_its_event_time_window(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, monitoring.ErrorTimeline)
    harness.deliver_lines(
        [make_json_line(service=None), "not a request", make_json_line(ts=at(days=30))]
    )
    harness.deliver_lines([make_json_line(service=None, status=500)], crash=True)
    assert_same_rows(
        harness.deliver_lines([make_json_line(service=None)]),
        [(at(), None, 3, 1, 33.33), (at(days=30), "api", 1, 0, 0.0)],
    )


def test_watermark_closes_old_windows_but_retains_their_output(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, monitoring.ErrorTimeline, watermark="1 day"
    )
    harness.deliver_lines([make_json_line(), make_json_line(ts=at(days=30))])
    assert_same_rows(
        harness.deliver_lines(
            [make_json_line(), make_json_line(ts=at(days=30))]
        ).select("window_start", "requests"),
        [(at(), 1), (at(days=30), 2)],
    )


def test_requests_received_at_or_after_window_close_go_to_late_output(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, monitoring.LateRequests)
    ts = at(seconds=59)
    harness.deliver_records(
        [request(ts=ts, received_at=at(minutes=11), status=500)], crash=True
    )
    on_time_rows = [
        request(ts=ts, received_at=at(minutes=m, microseconds=-1)) for m in (0, 11)
    ]
    assert collect_tuples(harness.deliver_records(on_time_rows, crash=True)) == [
        (at(), "api", 2, 0, 1, 1)
    ]
    assert collect_tuples(harness.job().late_requests().select("received_at")) == [
        (at(minutes=11),)
    ]


def test_service_health_computes_percentile_across_batches(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, monitoring.ServiceHealth)
    harness.deliver_records(
        [request(latency_ms=float(ms), status=500) for ms in range(91, 101)]
    )
    second_batch = [request(latency_ms=float(ms)) for ms in [*range(1, 91), "nan"]]
    assert collect_tuples(harness.deliver_records(second_batch, crash=True)) == [
        (at(), "api", "north", 101, 10, 0, 95.0)
    ]


def test_top_users_ranks_by_total_requests_across_batches(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, users.TopUsers, limit=2)
    for batch_top_user in ("b", None, "a"):
        rows = [request(user_id=batch_top_user)] * 3 + [request(user_id="steady")] * 2
        top_users = collect_tuples(
            harness.deliver_records(rows).select("user_id", "requests")
        )
    assert top_users == [("steady", 6), (None, 3)]


def test_late_rows_update_and_retract_alerts(spark, tmp_path):
    def make_window_requests(window_index, num_errors, num_successes):
        start = at(minutes=15 * window_index)
        return [request(ts=start, status=500)] * num_errors + [
            request(ts=start)
        ] * num_successes

    harness = StreamingJobHarness(spark, tmp_path, monitoring.IncidentAlerts)
    open_alerts_df = harness.deliver_records(
        make_window_requests(1, 3, 0) + make_window_requests(2, 1, 19)
    )
    assert collect_tuples(open_alerts_df) == [("api", at(minutes=15), None, 23, 4)]
    closed_alerts_df = harness.deliver_records(make_window_requests(2, 0, 1))
    assert collect_tuples(closed_alerts_df) == [
        ("api", at(minutes=15), at(minutes=30), 3, 3)
    ]
    assert collect_tuples(harness.deliver_records(make_window_requests(1, 0, 28))) == []


def test_alerts_from_earlier_days_are_retained_or_extended(spark, tmp_path):
    def make_outage_requests(service, day):
        return [request(service=service, ts=at(days=day), status=500)] * 3

    harness = StreamingJobHarness(spark, tmp_path, monitoring.IncidentAlerts)
    resolved_outage_rows = [
        *make_outage_requests("web", 0),
        *make_outage_requests("web", 1),
        request(service="web", ts=at(days=2)),
    ]
    harness.deliver_records(resolved_outage_rows + make_outage_requests("api", 1))
    assert_same_rows(
        harness.deliver_records(make_outage_requests("api", 5)),
        [("web", at(), at(days=2), 6, 6), ("api", at(days=1), None, 6, 6)],
    )


def test_late_request_merges_two_sessions_across_midnight(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, users.UserSessions)
    separate_session_rows = [
        request(ts=at(minutes=-30)),
        request(ts=at(minutes=30)),
        request(ts=at(days=-9)),
    ]
    assert harness.deliver_records(separate_session_rows).count() == 3
    assert_same_rows(
        harness.deliver_records([request(status=500)]),
        [
            ("u1", at(minutes=-30), at(minutes=30), 3, 1),
            ("u1", at(days=-9), at(days=-9), 1, 0),
        ],
    )


def test_new_request_rewrites_only_the_affected_session(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, users.UserSessions)
    harness.deliver_records(request(user_id=f"u{n}") for n in range(100_000))
    files_before = list_parquet_files(tmp_path / "job")
    sessions_df = harness.deliver_records([request(ts=at(minutes=1))])
    assert rows_written_since(tmp_path / "job", files_before) == 2
    assert_same_rows(sessions_df.groupBy("requests").count(), [(1, 99_999), (2, 1)])


BATCH_EQUIVALENTS = {
    ingest.RecordDeduplicator: lambda requests_df: requests_df.distinct(),
    users.TopUsers: core.top_users,
    users.UserSessions: lambda requests_df: journeys.user_sessions(requests_df).drop(
        "entry_endpoint", "exit_endpoint"
    ),
    monitoring.IncidentAlerts: lambda requests_df: incidents.incident_alerts(
        window_counts(requests_df, incidents.INCIDENT_WINDOW)
    ),
}


@pytest.mark.parametrize("job_type", BATCH_EQUIVALENTS)
def test_out_of_order_stream_matches_batch_result(
    spark, as_if_huge, tmp_path, job_type
):
    unordered_rows = awkward_logs.request_log()
    harness = StreamingJobHarness(spark, tmp_path, job_type)
    harness.deliver_records(unordered_rows[:2000])
    harness.deliver_records(unordered_rows[2000:2010], crash=True)
    result_df = harness.deliver_records(unordered_rows[2010:])
    requests_df = parsing.filter_valid_records(
        make_df(spark, unordered_rows, RECORD_SCHEMA)
    )
    assert_same_rows(result_df, BATCH_EQUIVALENTS[job_type](requests_df))
