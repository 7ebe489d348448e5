"""Ingestion of delivered JSON-lines files into the jobs' input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally import schema
from logtally.operators import parsing
from logtally.operators.joins import join_lookup
from logtally.operators.sequences import with_global_positions
from logtally.sources import files, jsonl, parquet
from logtally.sources.scratch import workspace

# line_id = shard_id * LINES_PER_SHARD + the 1-based line number within the file.
LINES_PER_SHARD = 2**36

_SHARD_SCHEMA = f"{schema.SHARD_SCHEMA}, fragment string, load int"


def import_folder(spark: SparkSession, source: str, data_dir: str) -> int:
    """Import new files from ``source`` into the tables in ``data_dir``; return the file count.

    Each file, even an empty one, gets a row in ``log_shards`` with its path relative to ``source``
    and its modification time as the delivery time. Its lines are written to ``log_lines``, and
    valid lines also to ``request_log`` with the line ID as ``record_id``. For a truncated gzip
    file, complete lines are imported and the remainder is stored in ``fragment``, which is null
    for intact files.

    Each file is imported only once, so IDs are stable. Each import writes a ``load=N`` partition
    per table and is committed once that partition exists in ``log_shards``. An interrupted import
    is safe to retry.
    """

    def table_path(name: str) -> str:
        return files.join_path(data_dir, f"{name}.parquet")

    existing_shards = parquet.empty_dataframe(spark, _SHARD_SCHEMA)
    if files.exists(spark, table_path("log_shards")):
        existing_shards = spark.read.schema(_SHARD_SCHEMA).parquet(
            table_path("log_shards")
        )
    last_shard_id, last_load_id = (
        existing_shards.agg(F.max("shard_id"), F.max("load")).fillna(0).first()
    )

    def publish_load(df: DataFrame, name: str) -> DataFrame:
        return parquet.publish(df, f"load={last_load_id + 1}", table_path(name))

    pending_files = jsonl.list_files(spark, source).join(
        existing_shards, "file_name", "anti"
    )
    with workspace() as store:
        new_files, file_count = with_global_positions(
            pending_files, ["file_name"], store
        )
        if last_load_id and not file_count:
            return 0
        new_files = store(
            new_files.withColumn("shard_id", F.col("position") + last_shard_id + 1),
            "new_files",
        )
        paths = [
            jsonl.escape_glob_path(uri)
            for (uri,) in new_files.select("source_file").collect()
        ]
        numbered_lines = jsonl.with_line_numbers(
            store(jsonl.read_lines_with_offsets(spark, paths), "lines")
        )
        numbered_lines = join_lookup(
            numbered_lines, new_files.select("source_file", "shard_id"), ["source_file"]
        )
        line_id = (F.col("shard_id") * LINES_PER_SHARD + F.col("line_number")).alias(
            "line_id"
        )
        complete_lines = numbered_lines.filter(~F.col("broke_off")).select(
            line_id, "shard_id", "raw_line"
        )
        lines = publish_load(complete_lines, "log_lines")

        arrival_times = new_files.select(
            "shard_id", F.col("modified_at").alias("received_at")
        )
        requests = parsing.valid_requests(
            parsing.classify_lines(join_lookup(lines, arrival_times, ["shard_id"]))
        )
        record_id = F.col("line_id").alias("record_id")
        publish_load(
            requests.select(record_id, "received_at", *schema.LOG_FIELDS), "request_log"
        )
        if not files.exists(spark, table_path("incident_tickets")):
            parquet.empty_dataframe(spark, schema.TICKET_SCHEMA).write.parquet(
                table_path("incident_tickets")
            )

        fragments = numbered_lines.filter("broke_off").select("shard_id", "raw_line")
        shards = new_files.join(fragments, "shard_id", "left").select(
            "shard_id",
            "file_name",
            F.lit(None).cast("string").alias("collector"),
            F.col("modified_at").alias("delivered_at"),
            F.lit(None).cast("bigint").alias("replaces_shard_id"),
            F.col("raw_line").alias("fragment"),
        )
        # Write a single part file (one row per input file) so the load commits atomically.
        publish_load(shards.repartition(1), "log_shards")
    return file_count
