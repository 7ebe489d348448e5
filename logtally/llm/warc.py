"""Read and write Zstandard-compressed WARC 1.1 archives with a dictionary and revisit records.

Each archive starts with a skippable frame containing the dictionary. Every record is a separate
frame, so it can be fetched by offset, and the dictionary recovers most of the compression that
small frames would lose. Executors access the files through ``pyarrow.fs``, so the folder must be a
shared path or a supported URI, such as ``s3://``, ``gs://`` or ``hdfs://``.
"""

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain, count
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from logtally.llm.batches import map_batches
from logtally.operators.joins import join_lookup
from logtally.sources import files
from logtally.sources.scratch import materialize, workspace

# Magic number and header layout of the skippable frame that contains the dictionary.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_FRAME_HEADER = struct.Struct("<II")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_SUFFIX = ".warc.zst"
_DOUBLE_CRLF = b"\r\n\r\n"

_BATCH_BYTES = 2**22
_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for archive naming, timestamps, file rollover and dictionary training.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated. The dictionary is trained
    on up to ``sample_records`` records, with payloads truncated to ``sample_record_bytes``; these
    limits affect only the compression ratio.
    """

    name: str = "pages"
    captured_at: datetime = datetime.fromtimestamp(0, timezone.utc)
    min_revisit_bytes: int = 0
    archive_bytes: int = 2**30
    level: int = 3
    dictionary_bytes: int = 112 * 2**10
    sample_records: int = 1000
    sample_record_bytes: int = 2**14


def write_archives(
    pages: DataFrame, folder: str, settings: ArchiveSettings = ArchiveSettings()
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new or empty folder.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Among identical payloads, the
    page with the largest ``page_id`` is written as the response and the rest as revisit records.
    A null URL defaults to the record id, and characters not allowed in a URI are percent-encoded.
    Rows with a null ``page_id`` are dropped, duplicate rows produce identical records, other
    columns are ignored, and an empty table produces no archives.

    Returns the index: ``page_id``, ``record_type``, ``archive``, ``offset`` and ``length``.
    """
    spark = pages.sparkSession
    if files.has_entries(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    fs, path = files.resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    captures = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    ).where(F.col("page_id").isNotNull())
    duplicates = (
        captures.where(F.length("payload") >= settings.min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where(F.col("copies") > 1)
    )
    write = partial(
        _write_partition,
        folder=files.as_uri(spark, folder),
        dictionary=_train_dictionary(captures, settings),
        settings=settings,
    )
    with workspace() as store:
        originals = store(duplicates.drop("copies"), "originals")
        records = join_lookup(captures, originals, ["content"], "left").drop("content")
        # Sort so that task retries are idempotent: they write the same files with the same names.
        records = records.sortWithinPartitions("page_id")
        return materialize(
            map_batches(records, write, from_arrow_schema(_INDEX_SCHEMA)), "warc_index"
        )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read response and revisit records from a folder, streaming each archive in a single task.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest`` (base32 SHA-1)
    and ``payload``, which is null for revisit records. A corrupt archive raises an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["file_path"].to_pylist())
        return _batched(chain.from_iterable(map(_read_archive, paths)), _RECORD_SCHEMA)

    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{_SUFFIX}")
        .load(folder)
    )
    return map_batches(
        listing.select("_metadata.file_path"), read, from_arrow_schema(_RECORD_SCHEMA)
    )


def _train_dictionary(captures: DataFrame, settings: ArchiveSettings) -> bytes:
    """Train a dictionary on records sampled by id hash; return empty bytes if there are none."""
    sample_key = F.pmod(F.xxhash64("page_id"), F.lit(2**40))
    fraction = 2 * settings.sample_records / max(captures.count(), 1)
    payload_prefix = F.substring("payload", 1, settings.sample_record_bytes).alias(
        "payload"
    )
    sampled = captures.where(sample_key < fraction * 2**40).select(
        "page_id", "url", payload_prefix
    )
    rows = (
        sampled.orderBy(sample_key).limit(settings.sample_records).toArrow().to_pylist()
    )
    if not rows:
        return b""
    # The trainer fails on too few samples, so repeat them if the sample is small.
    samples = [_format_record(row, settings)[1] for row in rows] * (1 + 32 // len(rows))
    size = min(settings.dictionary_bytes, sum(map(len, samples)) // 10)
    return zstandard.train_dictionary(
        size, samples, k=512, d=8, level=settings.level
    ).as_bytes()


def _format_record(row: dict, settings: ArchiveSettings) -> tuple[str, bytes]:
    """Serialize a page as a WARC record and return the record type and bytes."""

    def record_id(page: dict) -> str:
        return f"urn:page:{quote(settings.name, safe='')}:{page['page_id']}"

    def target_uri(page: dict) -> str:
        return quote(page["url"] or record_id(page), safe=_URL_PUNCTUATION)

    payload = row["payload"]
    original = row.get("original") or row
    is_response = original["page_id"] == row["page_id"]
    date = settings.captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        payload if is_response else b""
    )
    fields = {
        "WARC-Type": "response" if is_response else "revisit",
        "WARC-Record-ID": f"<{record_id(row)}>",
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(row),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if not is_response:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = f"<{record_id(original)}>"
        fields["WARC-Refers-To-Target-URI"] = target_uri(original)
        fields["WARC-Refers-To-Date"] = date
    return (
        fields["WARC-Type"],
        _format_header("WARC/1.1", fields) + block + _DOUBLE_CRLF,
    )


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _DOUBLE_CRLF


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    dictionary: bytes,
    settings: ArchiveSettings,
) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(
        settings.level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    fs, directory = files.resolve_arrow_path(folder)
    rows = (row for batch in batches for row in batch.to_pylist())

    def write_archive(file_index: int, first_row: dict) -> Iterator[dict]:
        name = f"{settings.name}-{TaskContext.get().partitionId():06d}-{file_index:04d}{_SUFFIX}"
        # Write to a temporary file and rename it, so a failed task leaves no partial archive.
        temp_path = f"{directory}/.{uuid.uuid4().hex}.open"
        with fs.open_output_stream(temp_path, compression=None) as archive:
            archive.write(
                _FRAME_HEADER.pack(DICTIONARY_FRAME_MAGIC, len(dictionary)) + dictionary
            )
            for row in chain([first_row], rows):
                record_type, record = _format_record(row, settings)
                offset, length = archive.tell(), archive.write(
                    compressor.compress(record)
                )
                yield dict(
                    zip(
                        _INDEX_SCHEMA.names,
                        (row["page_id"], record_type, name, offset, length),
                    )
                )
                if offset + length >= settings.archive_bytes:
                    break
        fs.move(temp_path, f"{directory}/{name}")

    return _batched(
        chain.from_iterable(map(write_archive, count(), rows)), _INDEX_SCHEMA
    )


def _read_archive(uri: str) -> Iterator[dict]:
    with files.open_uri(uri) as archive:
        magic, size = _FRAME_HEADER.unpack(archive.read(_FRAME_HEADER.size))
        if magic != DICTIONARY_FRAME_MAGIC:
            raise ValueError(f"{uri} does not open with a dictionary")
        dictionary = zstandard.ZstdCompressionDict(archive.read(size))
        for record in _iter_frames(
            archive, zstandard.ZstdDecompressor(dictionary), uri
        ):
            yield _parse_record(record, uri)


def _iter_frames(
    archive: BinaryIO, decompressor: zstandard.ZstdDecompressor, uri: str
) -> Iterator[bytes]:
    """Yield each decompressed frame. Unlike a stream reader, this detects truncated frames."""
    pending = b""
    while pending := pending or archive.read(2**13):
        frame = decompressor.decompressobj()
        parts = [frame.decompress(pending)]
        while not frame.eof:
            if not (chunk := archive.read(2**13)):
                raise ValueError(f"{uri} breaks off within a record")
            parts.append(frame.decompress(chunk))
        pending = frame.unused_data
        yield b"".join(parts)


def _parse_record(record: bytes, uri: str) -> dict:
    def parse_page_id(field: str) -> int | None:
        return (
            int(fields[field].strip("<>").rpartition(":")[2])
            if field in fields
            else None
        )

    header, _, body = record.partition(_DOUBLE_CRLF)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    payload = body[: int(fields["Content-Length"])].partition(_DOUBLE_CRLF)[2]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and digest != _digest(payload):
        raise ValueError(
            f"{uri}: the payload of {fields['WARC-Record-ID']} fails its digest"
        )
    return {
        "page_id": parse_page_id("WARC-Record-ID"),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": parse_page_id("WARC-Refers-To"),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _batched(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += 512 + len(row.get("payload") or b"")
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
