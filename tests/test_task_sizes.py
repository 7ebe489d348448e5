"""Test task memory usage, shuffle volume and I/O, which output checks alone cannot verify."""

from datetime import date

import pytest

from logtally import session
from logtally.plans.core import batch_run
from logtally.plans.core.jobs import quarantine
from logtally.plans.quality.jobs import dedupe_requests
from logtally.plans.storage import jobs as storage
from logtally.plans.storage.archive import Archive
from logtally.plans.storage.erasure import erase_accounts
from logtally.session import SORT_ROWS_SETTING
from logtally.sources import parquet, tables
from logtally.streaming.ingest import RecordDeduplicator
from logtally.streaming.inputs import read_parquet_stream
from logtally.streaming.monitoring import ServiceHealth
from logtally.streaming.users import TopUsers
from tests.support import (
    as_records,
    assert_same_rows,
    at,
    make_json_line,
    make_lines_df,
    capture_tasks,
    make_records_df,
    request,
    temporary_conf,
    write_tables,
)

DAYS = [date(2026, 5, 4), date(2026, 5, 5), date(2026, 5, 6)]
NUM_ROWS = 6000
SORT_ROWS = 500
HDFS_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write three interleaved days of data, each with 2,000 distinct records and one log line."""
    rows = [
        request(ts=at(days=n % 3, seconds=n), user_id=f"u{n % 5}")
        for n in range(NUM_ROWS)
    ]
    lines = [
        {"line_id": n, "shard_id": 1, "raw_line": make_json_line(ts=at(days=n))}
        for n in range(3)
    ]
    tables_dir = tmp_path_factory.mktemp("mixed_days")
    return write_tables(tables_dir, request_log=as_records(rows), log_lines=lines)


@pytest.fixture
def narrow_session(spark):
    """Configure the session with far too few shuffle partitions for the input."""
    conf_overrides = {
        SORT_ROWS_SETTING: SORT_ROWS,
        "spark.sql.shuffle.partitions": 2,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with temporary_conf(spark, conf_overrides):
        yield


def run_and_get_state_stores(job, input_dir):
    """Run a job on all available input and return the state store types used (disk or heap)."""
    query = job.start(read_parquet_stream(job.spark, str(input_dir)))
    query.awaitTermination()
    state_operators = [
        op for progress in query.recentProgress for op in progress.stateOperators
    ]
    return {
        "disk" if "rocksdbSstFileSize" in op.customMetrics else "heap"
        for op in state_operators
    }


def test_retention_backfills_missing_days_without_sorting(spark, data_dir):
    with capture_tasks(spark) as tasks:
        retention_df = storage.archive_retention(spark, data_dir, cutoff=DAYS[0])
    assert {task.peak_bytes for task in tasks if task.rows_written} == {0}
    assert_same_rows(retention_df, [(day, "detail", 2000, 2000, 0) for day in DAYS])


def test_both_feeds_and_late_rows_are_archived_without_sorting(
    spark, data_dir, tmp_path
):
    archive = Archive(spark, str(tmp_path))
    with capture_tasks(spark) as tasks:
        storage.daily_archive(spark, data_dir, str(tmp_path))
        archive.append({"late": tables.requests(spark, data_dir)})
    assert {task.peak_bytes for task in tasks if task.rows_written} == {0}
    feed_counts_df = archive.read().groupBy("feed").count()
    assert_same_rows(
        feed_counts_df, [("records", NUM_ROWS), ("lines", 3), ("late", NUM_ROWS)]
    )


def test_task_writes_all_date_partitions_beyond_open_file_limit(spark, tmp_path):
    num_days = parquet.MAX_OPEN_FILES + 5
    conf_before = spark.conf.getAll
    records_df = make_records_df(
        spark, [request(ts=at(days=n % num_days)) for n in range(2 * num_days)]
    )
    archive = Archive(spark, str(tmp_path))
    archive.load({"records": records_df.coalesce(1)})
    assert_same_rows(archive.read().select(records_df.columns), records_df)
    assert spark.conf.getAll == conf_before


def test_erasure_does_not_shuffle_rewritten_partitions(spark, data_dir, tmp_path):
    Archive(spark, str(tmp_path)).load({"records": tables.requests(spark, data_dir)})
    quarantine(spark, data_dir, str(tmp_path))
    with capture_tasks(spark) as tasks:
        report_df = erase_accounts(spark, str(tmp_path), ["u1"])
    assert sum(task.rows_sent for task in tasks) < NUM_ROWS / 20
    expected_erasures = [("records", day, 400, 2000, 4) for day in DAYS]
    assert_same_rows(report_df, [*expected_erasures, ("quarantine", None, 0, 0, None)])


def test_erasure_reads_back_only_one_staged_file_per_partition(
    spark, data_dir, tmp_path
):
    archive = Archive(spark, str(tmp_path))
    records_df = tables.requests(spark, data_dir)
    archive.load({"records": records_df.repartition(8)}, DAYS[:1])
    quarantine(spark, data_dir, str(tmp_path))
    with capture_tasks(spark) as tasks:
        report_df = erase_accounts(spark, str(tmp_path), ["u1"])
    assert sum(task.rows_read for task in tasks) < 2.3 * 2000
    assert sum(task.rows_written for task in tasks) < 1.3 * 2000
    assert_same_rows(
        report_df,
        [("records", DAYS[0], 400, 2000, 4), ("quarantine", None, 0, 0, None)],
    )


def test_deduplication_parallelism_scales_with_row_count(
    spark, data_dir, narrow_session
):
    with capture_tasks(spark) as tasks:
        deduplicated_df = dedupe_requests(spark, data_dir)
    assert max(task.rows_received for task in tasks) < 2 * SORT_ROWS
    assert_same_rows(
        deduplicated_df.drop("copies"), tables.request_log(spark, data_dir)
    )


def test_deduplication_parallelism_scales_with_micro_batch_size(
    spark, data_dir, narrow_session, tmp_path
):
    job = RecordDeduplicator(spark, str(tmp_path))
    with capture_tasks(spark) as tasks:
        job.catch_up(read_parquet_stream(spark, f"{data_dir}/request_log.parquet"))
    assert max(task.rows_received for task in tasks) < 2 * SORT_ROWS
    assert_same_rows(job.read(), tables.request_log(spark, data_dir))


def test_compaction_shuffles_rows_once_with_one_task_per_file(
    spark, data_dir, tmp_path
):
    archive = Archive(spark, str(tmp_path))
    records_df = tables.request_log(spark, data_dir)
    archive.append({"records": records_df})
    with capture_tasks(spark) as tasks:
        assert archive.compact(file_rows=1100) == DAYS
    assert sum(task.rows_sent for task in tasks) < 1.5 * NUM_ROWS
    assert max(task.rows_received for task in tasks if task.rows_written) == 1100
    assert_same_rows(
        archive.files_per_day(1100), [(day, 2, 1100, True) for day in DAYS]
    )
    assert_same_rows(archive.read().select(records_df.columns), records_df)


@pytest.mark.parametrize(("file_rows", "passes"), [(2000, 3.1), (1100, 5.1)])
def test_compaction_scans_only_large_partitions_for_split_points(
    spark, data_dir, tmp_path, file_rows, passes
):
    archive = Archive(spark, str(tmp_path))
    records_df = tables.request_log(spark, data_dir)
    for parity in range(2):
        archive.append({"records": records_df.filter(f"record_id % 2 = {parity}")})
    with capture_tasks(spark) as tasks:
        assert archive.compact(file_rows) == DAYS
    assert sum(task.rows_read for task in tasks) < passes * NUM_ROWS
    assert_same_rows(archive.read().select(records_df.columns), records_df)


def test_compaction_splits_identical_rows_at_file_row_limit(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.append(
        {"records": make_records_df(spark, [request(record_id=1)] * 25).coalesce(1)}
    )
    assert archive.compact(file_rows=10) == DAYS[:1]
    assert_same_rows(archive.files_per_day(10), [(DAYS[0], 3, 10, True)])
    assert archive.read().count() == 25


def test_export_parallelism_scales_with_row_count(spark, data_dir, narrow_session):
    with capture_tasks(spark) as tasks:
        exported_df = storage.export_jsonl_shards(spark, data_dir, shards=2)
    assert max(task.rows_received for task in tasks) < 2 * SORT_ROWS
    expected = [(n // 3000, at(days=n % 3, seconds=n)) for n in range(NUM_ROWS)]
    assert_same_rows(exported_df.select("shard", "ts"), expected)


def test_export_counts_rows_without_an_extra_scan(spark, data_dir):
    conf_before = spark.conf.getAll
    with capture_tasks(spark) as tasks:
        exported_df = storage.export_jsonl_shards(spark, data_dir)
    # Two scans for the sort, which first samples range boundaries, and one to write the lines.
    assert sum(task.rows_read for task in tasks) < 3.1 * NUM_ROWS
    assert_same_rows(
        exported_df.groupBy("shard").count(), [(shard, 750) for shard in range(8)]
    )
    assert spark.conf.getAll == conf_before


def test_latency_sketches_use_rocksdb_state_store(spark, data_dir, tmp_path):
    job = ServiceHealth(spark, str(tmp_path))
    conf_before = spark.conf.getAll
    assert run_and_get_state_stores(job, f"{data_dir}/request_log.parquet") == {"disk"}
    assert spark.conf.getAll == conf_before


def test_job_resumes_from_hdfs_state_store_checkpoint(spark, tmp_path):
    job = ServiceHealth(spark, str(tmp_path / "job"))
    input_dir = str(tmp_path / "inbox")
    make_records_df(spark, [request(latency_ms=20.0)]).write.parquet(input_dir)
    with temporary_conf(spark, HDFS_STATE_STORE_CONF):
        assert run_and_get_state_stores(job, input_dir) == {"heap"}
    make_records_df(spark, [request(status=500)]).write.parquet(
        input_dir, mode="append"
    )
    assert run_and_get_state_stores(job, input_dir) == {"heap"}
    assert_same_rows(job.read(), [(at(), "api", "north", 2, 1, 0, 20.0)])


def test_user_totals_use_rocksdb_state_store(spark, data_dir, tmp_path):
    job = TopUsers(spark, str(tmp_path), limit=2)
    assert run_and_get_state_stores(job, f"{data_dir}/request_log.parquet") == {"disk"}
    assert_same_rows(job.read(), [("u0", 1200, 0, 0.11), ("u1", 1200, 0, 0.11)])


def test_rows_parsed_by_one_task_are_aggregated_in_parallel(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(session, "_SMALL_SPLIT_BYTES", 8 * 2**10)
    monkeypatch.setattr(batch_run, "_PARSED_ROW_GROUP_BYTES", 2 * 2**10)
    lines_df = make_lines_df(
        spark, {1: [make_json_line(endpoint=f"/{n}") for n in range(NUM_ROWS)]}
    ).coalesce(1)
    conf_before = spark.conf.getAll
    with capture_tasks(spark) as tasks:
        batch_run.BatchRun(spark, str(tmp_path)).run(lines_df, origin=["line_id"])
    assert (
        max(task.rows_sent for task in tasks if not task.rows_received) < 2 * SORT_ROWS
    )
    stats_df = spark.read.parquet(str(tmp_path / "endpoint_stats"))
    assert_same_rows(
        stats_df.select("endpoint", "requests"), [(f"/{n}", 1) for n in range(NUM_ROWS)]
    )
    assert spark.conf.getAll == conf_before
