"""Tests for file ingestion and recovery from corrupt files. The corruption is synthetic."""

import gzip
import io
import zlib

import pytest
from pyspark.sql import functions as F
from logtally.plans.core.batch_run import run_on_files
from logtally.plans.incidents.jobs import incident_impact
from logtally.plans.quality.jobs import quarantine_replay
from logtally.sources import gzip_lines, jsonl, parquet
from logtally.streaming import ingest, inputs
from tests.support import assert_same_rows, make_json_line


def broken_off(text: str) -> bytes:
    """Return a gzip stream that is truncated immediately after ``text``."""
    compressor = zlib.compressobj(wbits=31)
    return compressor.compress(text.encode()) + compressor.flush(zlib.Z_SYNC_FLUSH)


def file_name(df):
    return df.withColumn("source_file", F.substring_index("source_file", "/", -1))


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def test_gzip_reader_handles_truncation_at_any_byte(monkeypatch):
    monkeypatch.setattr(gzip_lines, "_READ_BYTES", 7)
    monkeypatch.setattr(gzip_lines, "_BLOCK_BYTES", 16)
    first_payload = b"one\n\n" + b"long" * 99
    second_payload = b"er\nlast\r\nunended"
    compressed = gzip.compress(first_payload) + gzip.compress(second_payload)
    for size in range(len(compressed) + 1):
        blocks = list(gzip_lines.iter_line_blocks(io.BytesIO(compressed[:size])))
        is_complete = size in (len(gzip.compress(first_payload)), len(compressed))
        assert [is_truncated for _, is_truncated in blocks] == [False] * (
            len(blocks) - 1
        ) + [not is_complete]
        decompressor = zlib.decompressobj(31)
        expected = decompressor.decompress(compressed[:size])
        expected += zlib.decompressobj(31).decompress(decompressor.unused_data)
        assert b"\n".join(line for lines, _ in blocks for line in lines) == expected


@pytest.mark.parametrize("whole_file_bytes", [0, 10**6])
def test_batch_run_recovers_readable_lines_and_reports_corrupt_files(
    spark, inbox, tmp_path, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(gzip_lines, "WHOLE_FILE_BYTES", whole_file_bytes)
    (inbox / "cut.gz").write_bytes(
        broken_off(f"{make_json_line()}\n\n{{bad\n{make_json_line()}")
    )
    (inbox / "sound.gz").write_bytes(
        gzip.compress(f"﻿{make_json_line()}\n{make_json_line()}".encode())
    )
    (inbox / "plain.jsonl").write_text(make_json_line())
    (inbox / "text.gz").write_text(make_json_line())
    (inbox / "void.gz").touch()

    summary = run_on_files(spark, str(inbox), str(tmp_path / "out"))
    counts = [
        summary[name] for name in ("damaged_files", "physical_lines", "unaccounted")
    ]
    assert (summary["status"], counts) == ("succeeded", [3, 6, 0])
    assert_same_rows(
        file_name(spark.read.parquet(str(tmp_path / "out" / "files"))),
        [
            ("cut.gz", True, 3, 1, 1, 1, make_json_line()),
            ("sound.gz", False, 2, 2, 0, 0, None),
            ("plain.jsonl", False, 1, 1, 0, 0, None),
            ("text.gz", True, 0, 0, 0, 0, None),
            ("void.gz", True, 0, 0, 0, 0, None),
        ],
    )
    quarantine_df = file_name(spark.read.parquet(str(tmp_path / "out" / "quarantine")))
    assert_same_rows(
        quarantine_df.filter("source_file = 'cut.gz'").select("reason", "raw_line"),
        [("corrupt", "{bad"), ("broken_off", make_json_line())],
    )
    assert spark.read.parquet(str(tmp_path / "out" / "top_users")).first().requests == 4


def test_stream_continues_after_corrupt_file(spark, inbox, tmp_path):
    job = ingest.LineIngest(spark, str(tmp_path / "job"))
    for name, content in (
        ("cut.gz", broken_off(f"{make_json_line()}\n{{")),
        ("next.jsonl", make_json_line().encode()),
    ):
        (inbox / name).write_bytes(content)
        job.catch_up(inputs.read_line_stream(spark, str(inbox)))
    assert_same_rows(
        file_name(job.read()),
        [("cut.gz", "ok", 1), ("cut.gz", "broken_off", 1), ("next.jsonl", "ok", 1)],
    )


def test_only_files_with_gz_extension_are_decompressed(spark, inbox):
    names = ["a.jsonl", "quiz", "a.tgz", "a.gz.txt", "z", "gz"]
    for name in names:
        (inbox / name).write_text(name)
    assert_same_rows(jsonl.read_lines(spark, str(inbox)).select("raw_line"), zip(names))
