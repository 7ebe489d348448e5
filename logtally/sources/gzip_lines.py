"""Read lines from gzip files, including files truncated in transit.

Spark's built-in reader either fails on a truncated file or silently drops the remainder. This
module decompresses gzip block by block and returns the lines to Spark for further processing.
"""

import codecs
import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.session import configure_worker_pythonpath
from logtally.sources import files

# Spark reads files up to this size in full, from any Hadoop file system. Larger files are streamed
# through ``pyarrow.fs`` to bound memory usage.
WHOLE_FILE_BYTES = 128 * 2**20

_READ_BYTES = 2**16
_BLOCK_BYTES = 2**22
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLOCK_SCHEMA = (
    "source_file string, first bigint, lines array<binary>, broke_off boolean"
)


def unpack(binary_files_df: DataFrame) -> DataFrame:
    """Decompress gzip files from a batch or streaming ``binaryFile`` scan into one row per line.

    Returns ``source_file``, ``raw_line``, ``broke_off`` and ``place`` (the zero-based line number).
    A truncated or corrupt file ends with one row that has ``broke_off`` set and any text after the
    last line feed in ``raw_line``. A valid file does not need a trailing line feed.
    """
    configure_worker_pythonpath(binary_files_df.sparkSession)
    path = F.col("_metadata.file_path")
    is_small = F.col("length") <= WHOLE_FILE_BYTES
    small_files_df = binary_files_df.filter(is_small).select(path, "content")
    large_files_df = binary_files_df.filter(~is_small).select(
        path, F.lit(None).cast("binary")
    )
    return (
        small_files_df.union(large_files_df)
        .mapInArrow(_decompress_files, _BLOCK_SCHEMA)
        .select("source_file", "first", "broke_off", F.posexplode("lines"))
        .select(
            "source_file",
            F.col("col").cast("string").alias("raw_line"),
            "broke_off",
            (F.col("first") + F.col("pos")).alias("place"),
        )
    )


def iter_line_blocks(stream: BinaryIO) -> Iterator[tuple[list[bytes], bool]]:
    """Yield ``(lines, is_truncated)`` pairs, flagging only a damaged file's trailing fragment."""
    line_buffer = []
    try:
        for chunk in _inflate(stream):
            *lines, remainder = chunk.split(b"\n")
            if lines:
                lines[0], line_buffer = b"".join([*line_buffer, lines[0]]), []
                yield lines, False
            line_buffer.append(remainder)
    except (EOFError, zlib.error):
        yield [b"".join(line_buffer)], True
    else:
        if last_line := b"".join(line_buffer):
            yield [last_line], False


def _inflate(stream: BinaryIO) -> Iterator[bytes]:
    """Decompress every member of a gzip file, yielding readable data before raising any error."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    pending = b""
    while pending := pending or stream.read(_READ_BYTES):
        if decompressor.eof:
            if not (pending := pending.lstrip(b"\0")):
                continue
            decompressor = zlib.decompressobj(_GZIP_WBITS)
        yield decompressor.decompress(pending, _BLOCK_BYTES)
        pending = (
            decompressor.unused_data
            if decompressor.eof
            else decompressor.unconsumed_tail
        )
    if not decompressor.eof:
        yield decompressor.flush()
        raise EOFError


def _decompress_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri, content in zip(batch["file_path"].to_pylist(), batch["content"]):
            with (
                io.BytesIO(content.as_py()) if content.is_valid else files.open_uri(uri)
            ) as stream:
                line_offset = 0
                for lines, is_truncated in iter_line_blocks(stream):
                    if not line_offset:
                        lines[0] = lines[0].removeprefix(codecs.BOM_UTF8)
                    block = {
                        "first": [line_offset],
                        "lines": [lines],
                        "broke_off": [is_truncated],
                    }
                    yield pa.record_batch({"source_file": [uri]} | block)
                    line_offset += len(lines)
