"""Parquet table writers. Each sets the partition overwrite mode instead of using the session's."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logtally.session import override_conf
from logtally.sources import files
from logtally.sources.scratch import create_scratch_dir

# Maximum concurrent file writers per task in a partitioned write. Each one buffers a row group.
MAX_OPEN_FILES = 32
ROW_GROUP_BYTES = 8 * 2**20


def publish(
    table: DataFrame,
    name: str,
    output: str | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Overwrite ``output/name`` with ``table`` and return a DataFrame that reads it back.

    ``output`` defaults to a scratch directory. A partitioned table is rebalanced first, which
    coalesces small partitions into few files while splitting large ones across tasks.
    """
    spark = table.sparkSession
    path = files.join_path(output or create_scratch_dir(spark, name), name)
    rows = table.hint("rebalance", partition_by) if partition_by else table
    replace_table(rows, path, partition_by)
    return spark.read.schema(table.schema).parquet(path).select(table.columns)


def publish_days(
    table: DataFrame, name: str, output: str | None = None, days: Sequence[date] = ()
) -> DataFrame:
    """Like ``publish``, but partition by ``event_day`` and keep partitions absent from ``table``.

    Partitions listed in ``days`` are always overwritten, even if ``table`` has no rows for them.
    """
    spark = table.sparkSession
    path = files.join_path(output or create_scratch_dir(spark, name), name)
    replace_days(table.hint("rebalance", "event_day"), path, days)
    return spark.read.schema(table.schema).parquet(path).select(table.columns)


def replace_table(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Overwrite the entire table with ``rows``."""
    if partition_by:
        _write_partitioned(rows, path, partition_by, "overwrite", "static")
    else:
        rows.write.option("partitionOverwriteMode", "static").parquet(
            path, mode="overwrite"
        )


def replace_partitions(
    rows: DataFrame, path: str, partition_by: str | list[str]
) -> None:
    """Overwrite the partitions present in ``rows``, leaving all others unchanged."""
    _write_partitioned(rows, path, partition_by, "overwrite", "dynamic")


def append_partitions(
    rows: DataFrame,
    path: str,
    partition_by: str,
    row_group_bytes: int = ROW_GROUP_BYTES,
) -> None:
    """Append ``rows`` to their partitions as new files."""
    _write_partitioned(rows, path, partition_by, "append", "static", row_group_bytes)


def replace_days(rows: DataFrame, path: str, days: Sequence[date]) -> None:
    """Overwrite the ``event_day`` partitions in ``rows`` and truncate any other listed ``days``."""

    def list_day_files(day: date) -> list[str]:
        return files.list_names(
            rows.sparkSession, files.join_path(path, f"event_day={day}")
        )

    # Each write generates new file names, so an unchanged listing means the day received no rows.
    files_before = {day: list_day_files(day) for day in days}
    replace_partitions(rows, path, "event_day")
    truncate_partitions(
        rows,
        path,
        "event_day",
        [day for day in days if list_day_files(day) == files_before[day]],
    )


def truncate_partitions(
    template_df: DataFrame, path: str, column: str, values: Iterable[object]
) -> None:
    """Overwrite the given partitions, if they exist, with zero rows in ``template_df``'s schema."""
    spark = template_df.sparkSession
    for value in values:
        if files.exists(
            spark, partition_dir := files.join_path(path, f"{column}={value}")
        ):
            replace_table(
                empty_dataframe(spark, template_df.drop(column).schema), partition_dir
            )


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(1).select(null_columns).limit(0)


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """List the values of the top-level partition column as they appear in directory names."""
    names = files.list_names(spark, path)
    return [
        name.removeprefix(f"{column}=")
        for name in names
        if name.startswith(f"{column}=")
    ]


def _write_partitioned(
    rows: DataFrame,
    path: str,
    partition_by: str | list[str],
    mode: str,
    overwrite_mode: str,
    row_group_bytes: int = ROW_GROUP_BYTES,
) -> None:
    """Write partitions with concurrent file writers to avoid Spark's default per-task sort.

    A task that reaches ``MAX_OPEN_FILES`` partitions sorts its remaining rows, spilling if needed.
    """
    options = {
        "partitionOverwriteMode": overwrite_mode,
        "parquet.block.size": row_group_bytes,
    }
    with override_conf(
        rows.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": MAX_OPEN_FILES}
    ):
        rows.write.options(**options).parquet(path, mode, partition_by)
