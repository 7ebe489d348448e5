"""Check that a heavily duplicated record is emitted once without causing task skew."""

from logtally.session import TASK_ROWS_SETTING
from logtally.sources import tables
from logtally.streaming.ingest import RecordDeduplicator
from logtally.streaming.inputs import read_parquet_stream
from tests.support import (
    as_records,
    assert_same_rows,
    capture_tasks,
    request,
    temporary_conf,
    write_tables,
)


def test_duplicate_heavy_batch_is_deduplicated_before_repartitioning(spark, tmp_path):
    records = as_records([request()] * 200)
    data_dir = write_tables(tmp_path, request_log=records * 2 + records[:1] * 5000)
    job = RecordDeduplicator(spark, str(tmp_path / "job"))
    with temporary_conf(spark, {TASK_ROWS_SETTING: 1000}), capture_tasks(
        spark
    ) as tasks:
        job.catch_up(read_parquet_stream(spark, f"{data_dir}/request_log.parquet"))
    assert max(task.rows_received for task in tasks) < 1000
    assert_same_rows(job.read(), tables.request_log(spark, data_dir).distinct())
