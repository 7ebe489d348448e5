"""Order-dependent operators: top-N, run IDs, trailing aggregates and global row numbering."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from logtally.functions import clock
from logtally.session import override_conf, shuffle_partitions, use_aggregate_pushdown
from logtally.sources.scratch import Store, materialize

_LOOKBACKS_PER_BLOCK = 24

# On write, Spark sorts a task's rows by partition column unless the concurrent writer limit
# exceeds the number of files the task needs.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 2}


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``position`` column.

    Spark applies the limit in every task before the shuffle, so no group is shuffled in full.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def assign_run_ids(
    df: DataFrame, window_spec: WindowSpec, continues_run: Column
) -> DataFrame:
    """Add a 1-based ``run`` ID that increments at each row where ``continues_run`` is not true."""
    running_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    flagged = df.withColumn("run", F.when(continues_run, 0).otherwise(1))
    return flagged.withColumn("run", F.sum("run").over(running_window))


@dataclass(frozen=True)
class TrailingAggregate:
    """An aggregate over the range from ``since`` to ``until`` before the current row, inclusive."""

    aggregate: Column
    since: timedelta
    until: timedelta = timedelta(0)


def with_trailing_aggregates(
    timeline: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, TrailingAggregate],
) -> DataFrame:
    """Add time-based trailing aggregates to a table with one row per key and ``window_start``.

    Rows are partitioned into time blocks, each with a copy of the preceding lookback rows.
    This bounds the time range of a window partition regardless of how long a key's history is.
    """
    max_lookback = max(spec.since for spec in aggregates.values())
    block_duration = max(max_lookback * _LOOKBACKS_PER_BLOCK, clock.DAY)
    current_block = clock.window_index("window_start", block_duration)
    last_block = clock.window_index(
        clock.shift("window_start", max_lookback), block_duration
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy("_instant")
    trailing_cols = {
        name: spec.aggregate.over(
            block_window.rangeBetween(
                -clock.to_micros(spec.since), -clock.to_micros(spec.until)
            )
        )
        for name, spec in aggregates.items()
    }
    return (
        timeline.withColumn("_instant", F.unix_micros("window_start"))
        .withColumn("_block", F.explode(F.sequence(current_block, last_block)))
        .withColumns(trailing_cols)
        .filter(F.col("_block") == current_block)
        .drop("_block", "_instant")
    )


def sort_balanced(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort globally and add ``place``, an increasing ID with gaps between partitions.

    The source partition ID breaks ties, so even millions of duplicates of one row are spread
    across tasks. The partition count is fixed for the same reason: Spark would coalesce
    partitions by compressed size, and duplicates compress to almost nothing.
    """
    return (
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(shuffle_partitions(df.sparkSession), *order_by, "_source")
        .sortWithinPartitions(*order_by)
        .drop("_source")
        .withColumn("place", F.monotonically_increasing_id())
    )


def with_global_positions(
    df: DataFrame, order_by: Sequence[str], store: Store = materialize
) -> tuple[DataFrame, int]:
    """Return the rows with a 0-based global ``position`` by ``order_by``, and the row count.

    Rows are numbered within each sorted partition, then offset by the sizes of the preceding
    partitions. Only one row per shuffle partition is collected to the driver. The sizes come
    from the Parquet footers of the stored partitions, without scanning their rows.
    """
    spark = df.sparkSession
    sorted_df = sort_balanced(df, order_by).withColumn("_part", F.spark_partition_id())
    with use_aggregate_pushdown(spark), override_conf(spark, _CONCURRENT_WRITER_CONF):
        sorted_df = store(sorted_df, "sorted", partition_by="_part")
        aggregates = [F.count("*").alias("size"), F.min("place").alias("first")]
        partition_stats = (
            sorted_df.groupBy("_part").agg(*aggregates).toArrow().sort_by("_part")
        )
    sizes = partition_stats["size"].to_numpy()
    offsets = sizes.cumsum() - sizes - partition_stats["first"].to_numpy()
    offset_table = pa.table({"_part": partition_stats["_part"], "_offset": offsets})
    numbered_df = (
        sorted_df.join(F.broadcast(spark.createDataFrame(offset_table)), "_part")
        .withColumn("position", F.col("place") + F.col("_offset"))
        .drop("_part", "_offset", "place")
    )
    return numbered_df, int(sizes.sum())
