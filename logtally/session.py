"""Spark session defaults for the CLI, and the configuration settings the library reads."""

import math
import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

BROADCAST_BYTES_SETTING = "spark.logtally.broadcastBytes"
TASK_ROWS_SETTING = "spark.logtally.taskRows"
SKETCH_TASKS_SETTING = "spark.logtally.sketchTasks"
SORT_ROWS_SETTING = "spark.logtally.sortRows"

# In a sort or aggregation, log records use over ten times their Parquet size in memory.
_SMALL_SPLIT_BYTES = 16 * 2**20
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_UNSPLIT_PARTITION_BYTES = 2**40
_V1_FORMATS_SETTING = "spark.sql.sources.useV1SourceList"

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": False,
    # The default, INT96, has no min/max statistics, so readers cannot skip data by time range.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": False,
}
_LOCAL_MODE_DEFAULTS = {
    "spark.sql.shuffle.partitions": 8,
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
}


def build_session(
    app_name: str,
    local_cores: str | None = None,
    settings: Mapping[str, object] | None = None,
) -> SparkSession:
    """Get or create a session, locally on ``local_cores`` or on the ``spark-submit`` master."""
    defaults = _DEFAULTS
    if local_cores:
        defaults = (
            defaults | _LOCAL_MODE_DEFAULTS | {"spark.master": f"local[{local_cores}]"}
        )
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=defaults | dict(settings or {})).getOrCreate()


@contextmanager
def override_conf(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override session settings for actions run and streams started within the context."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces them."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(64 * 2**20)))


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the row count above which a skewed key is split across tasks."""
    return int(spark.conf.get(TASK_ROWS_SETTING, "1000000"))


def get_max_sketch_tasks(spark: SparkSession) -> int:
    """Return the task limit for approximate percentiles. The default scales with the cluster."""
    parallelism = max(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
    return int(spark.conf.get(SKETCH_TASKS_SETTING, str(4 * parallelism)))


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size setting such as "16m" in bytes."""
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(key)
    )


def estimate_sort_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate the shuffle partitions needed for each task's share of ``rows`` to fit in memory."""
    rows_per_task = int(spark.conf.get(SORT_ROWS_SETTING, "500000"))
    return max(shuffle_partitions(spark), math.ceil(rows / rows_per_task))


@contextmanager
def use_small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily read files in small splits, for tasks that buffer their entire input."""
    split_bytes = min(get_conf_bytes(spark, _SPLIT_SETTING), _SMALL_SPLIT_BYTES)
    with override_conf(spark, {_SPLIT_SETTING: split_bytes}):
        yield


@contextmanager
def use_whole_file_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily read one whole file per task and disable the record limit on output files."""
    settings = {
        _SPLIT_SETTING: _UNSPLIT_PARTITION_BYTES,
        "spark.sql.files.openCostInBytes": _UNSPLIT_PARTITION_BYTES,
        "spark.sql.files.maxPartitionNum": 2**31 - 1,
        "spark.sql.files.maxRecordsPerFile": 0,
    }
    with override_conf(spark, settings):
        yield


@contextmanager
def use_aggregate_pushdown(spark: SparkSession) -> Iterator[None]:
    """Push count, min and max down to the footers of Parquet tables loaded within the context.

    Only Spark's V2 reader supports this, for a whole table or grouped by partition columns. A
    table loaded before entering the context keeps its reader and still scans its rows.
    """
    v1_formats = set(spark.conf.get(_V1_FORMATS_SETTING).split(",")) - {"parquet"}
    settings = {
        _V1_FORMATS_SETTING: ",".join(sorted(v1_formats)),
        "spark.sql.parquet.aggregatePushdown": True,
    }
    with override_conf(spark, settings):
        yield


@contextmanager
def use_small_tasks(spark: SparkSession, rows: int = 0) -> Iterator[None]:
    """Temporarily scale the task count with the input size to bound per-task memory.

    Files are read in small splits, and the shuffle partition count is sized for ``rows`` rows.
    """
    num_partitions = estimate_sort_partitions(spark, rows)
    settings = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
    }
    with use_small_splits(spark), override_conf(spark, settings):
        yield


def configure_worker_pythonpath(spark: SparkSession) -> None:
    """Add the checkout root to ``PYTHONPATH`` so local Python workers can import this library.

    On a cluster the library is installed on the executors, or shipped with ``--py-files``.
    """
    sc = spark.sparkContext
    repo_root = str(Path(__file__).resolve().parents[1])
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and repo_root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, repo_root])
