"""Read and write JSON Lines shards, plain or gzipped."""

import re
from collections.abc import Sequence
from functools import partial, reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.operators.joins import join_lookup
from logtally.schema import LOG_FIELDS
from logtally.sources import files, gzip_lines

# Split on line feeds only, so a stray carriage return cannot turn one record into two.
PLAIN_OPTIONS = {
    "lineSep": "\n",
    "recursiveFileLookup": "true",
    "pathGlobFilter": "{*[!z],*[!g]z,*[!.]gz,z,gz}",
}
GZIP_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.gz"}
LINE_COLUMNS = ("source_file", "raw_line", "broke_off")

# Approximate gzip compression ratio for log text.
GZIP_RATIO = 10

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "timeZone": "UTC",
}


def read_lines(
    spark: SparkSession, source: str | Sequence[str], small_gzip_bytes: int = 2**20
) -> DataFrame:
    """Read all physical lines, including blanks, as ``source_file``, ``raw_line``, ``broke_off``.

    ``source`` is a directory, file or glob, or a list of them. A truncated gzip file yields its
    complete lines, followed by one row with ``broke_off`` set and any remaining text.

    Gzip is not splittable, so a file much larger than one core's share of the input, and larger
    than ``small_gzip_bytes``, would cause a straggler task. Its lines are repartitioned right
    after decompression. No other file is shuffled.
    """
    return read_lines_with_offsets(spark, source, small_gzip_bytes).select(
        *LINE_COLUMNS
    )


def read_lines_with_offsets(
    spark: SparkSession, source: str | Sequence[str], small_gzip_bytes: int = 2**20
) -> DataFrame:
    """Like ``read_lines``, but add the file ``block`` and ``place``, a counter within the block."""
    paths = [source] if isinstance(source, str) else list(source)
    text_df = spark.read.options(**PLAIN_OPTIONS).text(paths)
    line_dfs = [
        to_line_columns(text_df).withColumns(
            {
                "place": F.monotonically_increasing_id(),
                "block": F.col("_metadata.file_block_start"),
            }
        )
    ]
    gzip_df = spark.read.format("binaryFile").options(**GZIP_OPTIONS).load(paths)
    if gzip_df.inputFiles():
        files_df = _describe_files(spark, paths)
        gzip_bytes = F.when(F.col("source_file").endswith(".gz"), F.col("bytes"))
        text_bytes, min_gzip_bytes, max_gzip_bytes = files_df.agg(
            F.sum(F.coalesce(gzip_bytes * GZIP_RATIO, "bytes")),
            F.min(gzip_bytes),
            F.max(gzip_bytes),
        ).first()
        bytes_per_core = text_bytes // spark.sparkContext.defaultParallelism
        size_threshold = max(2 * bytes_per_core // GZIP_RATIO, small_gzip_bytes)
        line_dfs.append(
            gzip_lines.unpack(gzip_df.filter(F.col("length") <= size_threshold))
        )
        if max_gzip_bytes > size_threshold:
            oversized_df = gzip_lines.unpack(
                gzip_df.filter(F.col("length") > size_threshold)
            )
            line_dfs.append(oversized_df.repartition("place"))
        if min_gzip_bytes == 0:
            # Scans skip zero-byte files, but a zero-byte gzip file must be reported as truncated.
            empty_files_df = files_df.filter(gzip_bytes == 0).select("source_file")
            line_dfs.append(
                empty_files_df.withColumns(
                    {"raw_line": F.lit(""), "broke_off": F.lit(True)}
                )
            )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), line_dfs)


def with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add a one-based, per-file ``line_number`` to materialized ``read_lines_with_offsets`` output.

    Only per-block aggregates are sorted, so a very large file is numbered in parallel.
    """
    keys = ["source_file", "block"]
    blocks_df = lines_df.groupBy(*keys).agg(
        F.count("*").alias("lines"), F.min("place").alias("first")
    )
    file_window = Window.partitionBy("source_file").orderBy("block")
    preceding_lines = F.sum("lines").over(file_window) - F.col("lines")
    offsets_df = blocks_df.select(
        *keys, (preceding_lines - F.col("first") + 1).alias("shift")
    )
    line_number = (F.col("place") + F.col("shift")).alias("line_number")
    return join_lookup(lines_df, offsets_df, keys).select(*LINE_COLUMNS, line_number)


def list_files(spark: SparkSession, source: str) -> DataFrame:
    """Return ``source_file``, ``bytes`` and ``modified_at`` for each file, including empty files.

    ``file_name`` is the path relative to ``source`` if it is a directory, otherwise the base name.
    """
    path = F.url_decode(F.replace("source_file", F.lit("+"), F.lit("%2B")))
    prefix = unquote(_normalize_uri(files.as_uri(spark, source))).rstrip("/") + "/"
    file_name = F.when(path.startswith(prefix), F.substr(path, F.lit(len(prefix) + 1)))
    file_name = file_name.otherwise(F.substring_index(path, "/", -1))
    return _describe_files(spark, [source]).withColumn("file_name", file_name)


def escape_glob_path(source_file: str) -> str:
    """URL-decode ``source_file`` and escape glob characters so it is read as a literal path."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(source_file))


def to_line_columns(text_df: DataFrame) -> DataFrame:
    """Project a batch or streaming text scan to the ``read_lines`` schema."""
    return text_df.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("value").alias("raw_line"),
        F.lit(False).alias("broke_off"),
    )


def extract_shard_id(source_file: Column | str) -> Column:
    """Extract N from a path's ``shard_id=N`` directory (see ``write_shards``); null if absent."""
    partition_value = F.substring_index(
        F.substring_index(source_file, "/shard_id=", -1), "/", 1
    )
    return partition_value.try_cast("bigint")


def as_json_line() -> Column:
    """Serialize the ten log fields as one JSON line that round-trips to the same values."""
    return F.to_json(F.struct(*LOG_FIELDS), _JSON_OPTIONS)


def contiguous_shard(position: Column, num_rows: int, num_shards: int) -> Column:
    """Map a zero-based position to a shard by equal ranges. The last shard gets the remainder."""
    if num_shards < 1:
        raise ValueError(f"at least one shard is needed, not {num_shards}")
    last_shard = F.lit(num_shards - 1).cast("bigint")
    if num_rows < num_shards:
        return last_shard
    return F.least(
        F.call_function("div", position, F.lit(num_rows // num_shards)), last_shard
    )


def write_shards(
    lines_df: DataFrame, output: str, num_rows: int, num_shards: int, gzip: bool
) -> str:
    """Write ``raw_line`` to ``output/shards``, overwriting existing shards, and return that path.

    Rows are sharded by ``position`` (0 to ``num_rows`` - 1). Each shard is a ``shard_id=N``
    directory rather than a single file, so the shard count limits neither write parallelism nor
    read parallelism for the gzipped part files.
    """
    shards_dir = files.join_path(output, "shards")
    (
        lines_df.withColumn(
            "shard_id", contiguous_shard(F.col("position"), num_rows, num_shards)
        )
        .sortWithinPartitions("shard_id", "position")
        .select("shard_id", "raw_line")
        .write.mode("overwrite")
        .options(
            compression="gzip" if gzip else "none", partitionOverwriteMode="static"
        )
        .partitionBy("shard_id")
        .text(shards_dir)
    )
    return shards_dir


def _describe_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return file metadata. Scans skip empty files, so their ``modified_at`` defaults to now."""
    scan_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(paths)
    )
    uris = pa.array(map(_normalize_uri, scan_df.inputFiles()), pa.string())
    metadata_df = scan_df.select(
        F.col("_metadata.file_path").alias("source_file"), "*"
    ).drop("content")
    return (
        spark.createDataFrame(pa.table({"source_file": uris}))
        .join(metadata_df, "source_file", "left")
        .select(
            "source_file",
            F.coalesce("length", F.lit(0)).alias("bytes"),
            F.coalesce("modificationTime", F.current_timestamp()).alias("modified_at"),
        )
    )


def _normalize_uri(uri: str) -> str:
    """Strip the slashes of an empty URI authority to match the paths that scans report."""
    return uri.replace(":///", ":/", 1)
