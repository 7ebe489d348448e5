"""End-to-end tests of the batch run, from files to tables. The malformed lines are synthetic."""

import gzip
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from logtally.plans.core import batch_run
from logtally.plans.core.batch_run import TABLES, RunSettings, run_on_files
from tests.support import at, collect_dicts, make_json_line, collect_tuples

LINE_COUNT_KEYS = (
    "physical_lines",
    "rows_parsed",
    "rows_rejected",
    "skipped_by_reader",
    "unaccounted",
)


@pytest.fixture
def source(tmp_path):
    plain_lines = [
        make_json_line(),
        make_json_line(ts=at(minutes=1), status=500),
        "",
        "{cut",
        " \t",
        "one\rline",
    ]
    gzip_lines = [
        make_json_line(endpoint="/b", user_id="u2"),
        make_json_line(ts="soon"),
        make_json_line() + "\r",
    ]
    (tmp_path / "raw" / "shard_id=7").mkdir(parents=True)
    (tmp_path / "raw" / "first.jsonl").write_bytes(
        "\n".join(plain_lines).encode() + b"\n"
    )
    (tmp_path / "raw" / "empty.jsonl").touch()
    (tmp_path / "raw" / "shard_id=7" / "second.jsonl.gz").write_bytes(
        gzip.compress("\n".join(gzip_lines).encode())
    )
    return str(tmp_path / "raw")


def read_output_tables(output_dir):
    return {name: collect_tuples(pq.read_table(output_dir / name)) for name in TABLES}


def read_run_summary(output_dir):
    return json.loads((output_dir / "run_summary.json").read_text())


def test_reads_plain_and_gzipped_shards_as_one_input(spark, source, tmp_path):
    summary = run_on_files(spark, source, str(tmp_path / "out"))

    assert summary == read_run_summary(tmp_path / "out")
    assert [summary[name] for name in LINE_COUNT_KEYS] == [9, 4, 3, 2, 0]
    assert (summary["status"], summary["reject_rate_pct"]) == ("succeeded", 55.556)
    assert set(summary["stage_seconds"]) == {*TABLES, "files"}
    assert 0 < summary["read_seconds"] < summary["total_seconds"]

    tables = read_output_tables(tmp_path / "out")
    endpoints = [row[:4] for row in tables["endpoint_stats"]]
    assert endpoints == [("/a", "GET", 3, 1), ("/b", "GET", 1, 0)]
    assert tables["error_timeline"] == [
        (at(minutes=1), "api", 1, 1, 100.0),
        (at(), "api", 3, 0, 0.0),
    ]
    assert tables["service_health"] == [("api", "north", 4, 1, 0, 10.0)]
    assert tables["top_users"] == [("u1", 3, 1, 0.0), ("u2", 1, 0, 0.0)]
    assert {
        (shard, Path(path).name, *rest) for shard, path, *rest in tables["quarantine"]
    } == {
        (None, "first.jsonl", "corrupt", "{cut"),
        (None, "first.jsonl", "corrupt", "one\rline"),
        (7, "second.jsonl.gz", "bad_ts", make_json_line(ts="soon")),
    }


def test_failed_run_is_not_marked_succeeded_and_rerun_overwrites_output(
    spark, source, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    baseline_dir = tmp_path / "clean"
    run_on_files(spark, source, str(output_dir))
    real_publish = batch_run.publish

    def failing_publish(table, name, folder):
        if name == "service_health":
            raise OSError("disk full")
        return real_publish(table, name, folder)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(batch_run, "publish", failing_publish)
        run_on_files(spark, source, str(output_dir), RunSettings(window="10 seconds"))
    assert read_run_summary(output_dir)["status"] != "succeeded"

    hourly_settings = RunSettings(window="1 hour", top_users=1)
    run_on_files(spark, source, str(output_dir), hourly_settings)
    run_on_files(spark, source, str(baseline_dir), hourly_settings)
    assert read_output_tables(output_dir) == read_output_tables(baseline_dir)
    assert read_output_tables(output_dir)["error_timeline"] == [
        (at(), "api", 4, 1, 25.0)
    ]
    assert read_run_summary(output_dir)["window"] == "1 hour"


def test_invalid_setting_fails_before_writing_output(spark, source, tmp_path):
    with pytest.raises(PySparkException):
        run_on_files(spark, source, str(tmp_path / "out"), RunSettings(window="1min"))
    assert not (tmp_path / "out").exists()


def test_exact_run_publishes_interpolated_percentiles(spark, tmp_path):
    (tmp_path / "log.jsonl").write_text(
        "\n".join(make_json_line(latency_ms=ms) for ms in (10, 20, 30, 40))
    )
    run_on_files(
        spark, str(tmp_path / "*.jsonl"), str(tmp_path / "out"), RunSettings(exact=True)
    )
    assert (
        collect_dicts(pq.read_table(tmp_path / "out" / "endpoint_stats"))[0]["p50_ms"]
        == 25.0
    )


def test_empty_input_directory_produces_empty_tables(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    summary = run_on_files(spark, str(tmp_path / "raw"), str(tmp_path / "out"))
    assert [summary[name] for name in (*LINE_COUNT_KEYS, "reject_rate_pct")] == [0] * 6
    assert read_output_tables(tmp_path / "out") == dict.fromkeys(TABLES, [])
