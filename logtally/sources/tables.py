"""Input table readers. Each table is a ``<name>.parquet`` file or directory in ``data_dir``."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logtally import schema
from logtally.functions import clock
from logtally.operators import parsing
from logtally.sources import files


def request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed records as the collectors wrote them, without validation or deduplication."""
    return _read_table(spark, data_dir, "request_log", schema.RECORD_SCHEMA)


def requests(
    spark: SparkSession, data_dir: str, event_dates: Sequence[date] = ()
) -> DataFrame:
    """Read the valid requests in ``request_log``, optionally filtered by event date."""
    return parsing.filter_valid_records(request_log(spark, data_dir)).filter(
        clock.is_on_dates("ts", event_dates)
    )


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per physical line of the delivered JSON Lines files."""
    return _read_table(spark, data_dir, "log_lines", schema.LINE_SCHEMA)


def read_classified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``log_lines`` and add each line's parsed fields and outcome."""
    return parsing.classify_lines(
        parsing.ensure_min_parallelism(log_lines(spark, data_dir))
    )


def read_parsed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``log_lines`` and return the valid requests."""
    return parsing.valid_requests(read_classified_lines(spark, data_dir))


def log_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per delivered file, including the earlier shard it replaces, if any."""
    return _read_table(spark, data_dir, "log_shards", schema.SHARD_SCHEMA)


def read_all_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``log_shards``, adding a row with null metadata for each shard only in ``log_lines``."""
    shard_ids_df = log_lines(spark, data_dir).select("shard_id").distinct()
    return log_shards(spark, data_dir).join(shard_ids_df, "shard_id", "full")


def incident_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read manually recorded incidents. Open incidents have no end time."""
    return _read_table(spark, data_dir, "incident_tickets", schema.TICKET_SCHEMA)


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema_ddl: str
) -> DataFrame:
    table_schema = StructType.fromDDL(schema_ddl)
    df = spark.read.schema(table_schema).parquet(
        files.join_path(data_dir, f"{name}.parquet")
    )
    return df.select(table_schema.names)
