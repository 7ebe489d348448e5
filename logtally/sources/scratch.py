"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from logtally.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Store = Callable[..., DataFrame]

_TABLE_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="logtally-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a unique directory under the checkpoint directory, deleted on application exit."""
    scratch_dir = files.join_path(
        get_checkpoint_dir(spark), f"{label}-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


def materialize(
    frame: DataFrame,
    label: str,
    compression: str | None = None,
    row_group_bytes: int | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Materialize a DataFrame as a scratch Parquet table and return that table.

    Unlike a cache, the table survives executor loss, truncates the lineage, and supports column
    pruning and row group skipping. A row group is never split across tasks.
    """
    spark = frame.sparkSession
    scratch_dir = create_scratch_dir(spark, label)
    path = files.join_path(scratch_dir, "rows")
    options = {"parquet.block.size": row_group_bytes} if row_group_bytes else {}
    frame.write.options(**options).parquet(
        path, partitionBy=partition_by, compression=compression
    )
    table = spark.read.schema(frame.schema).parquet(path)
    _TABLE_FOLDERS[table] = scratch_dir
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables from ``materialize`` that will not be read again. Ignore other DataFrames."""
    for table in tables:
        if scratch_dir := _TABLE_FOLDERS.pop(table, None):
            fs, hadoop_path = files.resolve_hadoop_path(table.sparkSession, scratch_dir)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def use_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Within the context, delete each query's shuffle files as soon as it finishes.

    Otherwise they remain until garbage collection, which may be infrequent in an idle application.
    """
    original_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, original_value)


@contextmanager
def workspace() -> Iterator[Store]:
    """Yield a ``materialize`` wrapper for intermediate tables, which are deleted on exit."""
    tables = []

    def materialize_temp(
        frame: DataFrame, label: str, partition_by: str | None = None
    ) -> DataFrame:
        tables.append(materialize(frame, label, partition_by=partition_by))
        return tables[-1]

    try:
        yield materialize_temp
    finally:
        release(*tables)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is preserved, so lost blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
