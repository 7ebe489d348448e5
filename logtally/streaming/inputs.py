"""Streaming file sources. Files must be complete when they appear, so move them into place."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from logtally.schema import RECORD_SCHEMA
from logtally.sources import gzip_lines, jsonl

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_line_stream(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream lines from plain and gzip files, including corrupt ones, like ``jsonl.read_lines``.

    ``max_files`` is a per-trigger limit, applied separately to each of the two formats.
    """
    plain_df = (
        _stream_reader(spark, max_files).options(**jsonl.PLAIN_OPTIONS).text(folder)
    )
    gzip_df = _stream_reader(spark, max_files).load(
        folder, "binaryFile", _FILE_SCHEMA, **jsonl.GZIP_OPTIONS
    )
    return jsonl.to_line_columns(plain_df).union(
        gzip_lines.unpack(gzip_df).select(*jsonl.LINE_COLUMNS)
    )


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    max_files: int | None = None,
    schema: str = RECORD_SCHEMA,
) -> DataFrame:
    """Stream rows from Parquet files, using the log record schema by default."""
    return _stream_reader(spark, max_files).schema(schema).parquet(folder)


def _stream_reader(spark: SparkSession, max_files: int | None) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", "true")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader
