"""Tests for archive maintenance jobs: retention, compaction and erasure."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from logtally.plans.core.jobs import quarantine
from logtally.plans.storage.archive import Archive
from logtally.plans.storage.erasure import erase_accounts
from logtally.plans.storage.jobs import archive_retention, daily_archive
from logtally.sources import files, parquet
from tests.support import (
    Crash,
    as_records,
    assert_same_rows,
    at,
    inject_crash,
    list_parquet_files,
    make_json_line,
    make_records_df,
    request,
    temporary_conf,
    collect_tuples,
    write_tables,
)

DAY_1, DAY_2 = date(2026, 5, 4), date(2026, 5, 5)

# Synthetic malformed lines, mapped to whether each mentions account "u1" or "a.*b".
MENTIONS = {
    "u1": True,
    "u12 xu1é": True,
    "u12": False,
    "(a.*b)": True,
    "axxb U1": False,
}


@pytest.fixture
def data_dir(tmp_path):
    rows = [
        request(),
        request(),
        request(user_id=None),
        request(ts=at(days=1), user_id="u12"),
    ]
    raw_lines = [make_json_line(status=500), *MENTIONS]
    lines = [
        {"line_id": n, "shard_id": 1, "raw_line": line}
        for n, line in enumerate(raw_lines)
    ]
    return write_tables(tmp_path, request_log=as_records(rows), log_lines=lines)


@pytest.fixture
def store(spark, data_dir, tmp_path):
    daily_archive(spark, data_dir, str(tmp_path / "store"))
    return tmp_path / "store"


def test_retention_keeps_both_feeds_and_skips_newer_partitions(spark, data_dir, store):
    newer_files = list_parquet_files(store / "requests" / f"event_day={DAY_2}")
    for _ in range(2):
        report_df = archive_retention(spark, data_dir, str(store), cutoff=DAY_2)
        assert_same_rows(
            report_df, [(DAY_1, "hourly", 2, 4, 1), (DAY_2, "detail", 1, 1, 0)]
        )
    assert (
        newer_files
        and list_parquet_files(store / "requests" / f"event_day={DAY_2}") == newer_files
    )


@pytest.mark.parametrize("setting", ["maxPartitionNum", "maxRecordsPerFile"])
def test_interrupted_compaction_resumes_from_staged_files(spark, store, setting):
    archive = Archive(spark, str(store))
    late_requests = [
        request(ts=at(hours=hour), record_id=1, user_id=None)
        for hour in (5, 5, 3, 9, 1, 25)
    ]
    archive.append({"records": make_records_df(spark, late_requests)})
    expected_rows = collect_tuples(archive.read())

    with inject_crash(parquet, "replace_partitions"), pytest.raises(Crash):
        archive.compact(file_rows=4)
    parquet.truncate_partitions(
        archive.read(), str(store / "requests"), "event_day", [DAY_1]
    )
    with temporary_conf(spark, {f"spark.sql.files.{setting}": 1}):
        assert archive.compact(file_rows=4) == []

    assert_same_rows(archive.read(), expected_rows)
    assert_same_rows(
        archive.files_per_day(4), [(DAY_1, 3, 4, True), (DAY_2, 1, 2, True)]
    )
    paths = list_parquet_files(store / "requests")
    times_per_file = [pq.ParquetFile(path).read()["ts"].to_pylist() for path in paths]
    assert len(times_per_file) == 4 and all(
        times == sorted(times) for times in times_per_file
    )


def test_compaction_does_not_restore_stale_partition_from_earlier_rewrite(spark, store):
    archive = Archive(spark, str(store))
    archive.apply_retention(cutoff=DAY_2)
    archive.load({"records": make_records_df(spark, [request()])})
    archive.append({"records": make_records_df(spark, [request(ts=at(days=1))])})
    expected_rows = collect_tuples(archive.read())
    assert archive.compact() == [DAY_2]
    assert_same_rows(archive.read(), expected_rows)


def test_erasure_nulls_user_data_and_preserves_row_counts(spark, data_dir, store):
    quarantine(spark, data_dir, str(store))
    unaffected_files = list_parquet_files(store / "requests" / f"event_day={DAY_2}")
    accounts = ["u1", "a.*b", "u1", *(f"absent-{i}" for i in range(5000))]
    assert_same_rows(
        erase_accounts(spark, str(store), accounts),
        [
            ("records", DAY_1, 2, 3, 0),
            ("lines", DAY_1, 1, 1, 0),
            ("records", DAY_2, 0, 1, 1),
            ("quarantine", None, 3, 5, None),
        ],
    )
    assert (
        list_parquet_files(store / "requests" / f"event_day={DAY_2}")
        == unaffected_files
    )
    assert_accounts_erased(store)

    files_before = list_parquet_files(store)
    assert set(
        collect_tuples(
            erase_accounts(spark, str(store), accounts).select("erased_rows")
        )
    ) == {(0,)}
    assert {
        path for path in list_parquet_files(store) if pq.read_metadata(path).num_rows
    } <= set(files_before)


def test_erasure_interrupted_between_files_preserves_nulls_and_duplicates(
    spark, empty_dir, tmp_path
):
    archive = Archive(spark, str(tmp_path))
    batch_df = make_records_df(
        spark, [request(record_id=1, user_id=user) for user in ("u1", "", None)]
    )
    for _ in range(3):
        archive.append({"records": batch_df})
    quarantine(spark, empty_dir, str(tmp_path))

    with inject_crash(files, "move", after=1), pytest.raises(Crash):
        erase_accounts(spark, str(tmp_path), ["u1", None])
    report_df = erase_accounts(spark, str(tmp_path), ["u1", None])

    assert_same_rows(
        report_df, [("records", DAY_1, 0, 9, 1), ("quarantine", None, 0, 0, None)]
    )
    archived_df = archive.read().select("record_id", "user_id", "user_agent")
    assert_same_rows(
        archived_df, [(1, None, None), (1, "", "App/1.0"), (1, None, "App/1.0")] * 3
    )


def assert_accounts_erased(store):
    """Assert that no file in the store contains an erased value and all other values remain."""
    rows = [
        row
        for path in list_parquet_files(store)
        for row in pq.ParquetFile(path).read().to_pylist()
    ]
    expected_lines = [
        None if mentions_account else line
        for line, mentions_account in MENTIONS.items()
    ]
    assert_same_rows(
        [(row["raw_line"],) for row in rows if "raw_line" in row], zip(expected_lines)
    )
    assert_same_rows(
        [(row["user_id"], row["user_agent"]) for row in rows if "user_id" in row],
        [*[(None, None)] * 3, (None, "App/1.0"), ("u12", "App/1.0")],
    )
