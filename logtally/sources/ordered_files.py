"""Write partitions as a few full files that cover consecutive ranges of a sort column."""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.operators.joins import join_lookup, join_on
from logtally.operators.sequences import with_global_positions
from logtally.session import use_small_tasks
from logtally.sources.scratch import Store, workspace

_BINS_PER_FILE = 128

# Writing a row costs several times as much as reading it, so materialize only small subsets.
_MATERIALIZE_THRESHOLD = 0.1


class FileLayout(NamedTuple):
    """The timestamp or numeric sort column, and the maximum number of rows per file."""

    order: str
    file_rows: int


def write_sorted(
    df: DataFrame,
    path: str,
    partition_by: str,
    layout: FileLayout,
    ranges_df: DataFrame | None = None,
) -> None:
    """Overwrite the partitions present in ``df``, filling all but the last file of each.

    Rows are shuffled to one task per output file. If ``ranges_df`` provides each partition's
    ``partition_range_aggregates``, only partitions that need multiple files are scanned in
    advance to find the file boundaries.
    """
    if ranges_df is None:
        ranges_df = df.groupBy(partition_by).agg(*_range_aggregates(layout))
    with workspace() as materialize, use_small_tasks(df.sparkSession):
        file_plan = _plan_files(ranges_df, partition_by, layout)
        file_counts = file_plan["_files"].to_numpy()
        large_partitions = file_plan[partition_by].filter(file_counts > 1).to_pylist()
        is_large = F.col(partition_by).isin(large_partitions)
        binned_df = _with_bins(df, file_plan, partition_by, layout)
        assigned_df = binned_df.filter(~is_large).select(
            *df.columns, F.col("_first_file").alias("_file")
        )
        if large_partitions:
            multi_file_df = _with_file_ids(
                binned_df.filter(is_large), partition_by, layout, materialize
            )
            assigned_df = assigned_df.union(multi_file_df.select(assigned_df.columns))
        (
            assigned_df.repartitionById(
                max(int(file_counts.sum()), 1), F.col("_file").cast("int")
            )
            .sortWithinPartitions(partition_by, layout.order)
            .select(df.columns)
            .write.options(
                partitionOverwriteMode="dynamic", maxRecordsPerFile=layout.file_rows
            )
            .parquet(path, mode="overwrite", partitionBy=partition_by)
        )


def describe_files(
    table_df: DataFrame,
    partition_by: str,
    layout: FileLayout,
    file_aggs: Sequence[Column] = (),
    partition_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return ``files``, ``largest_file_rows`` and ``is_compact`` for each partition.

    A partition is compact if no file is oversized, no file ranges overlap, and it has fewer than
    twice the minimum number of files. This tolerance prevents a small amount of late data from
    triggering a rewrite of a large partition.

    The same scan can compute extra metrics: ``partition_aggs`` aggregate the per-file statistics,
    which are ``rows``, ``first`` and ``last`` (the sort column's min and max), and ``file_aggs``.
    """
    range_window = Window.partitionBy(partition_by).orderBy("first", "last")
    min_files = F.ceil(F.sum("rows") / layout.file_rows)
    is_compact = (F.count("*") < 2 * min_files) & (F.max("rows") <= layout.file_rows)
    return (
        table_df.groupBy(partition_by, "_metadata.file_path")
        .agg(*_range_aggregates(layout), *file_aggs)
        .withColumn("overlaps", F.lag("last").over(range_window) > F.col("first"))
        .groupBy(partition_by)
        .agg(
            *partition_aggs,
            F.count("*").alias("files"),
            F.max("rows").alias("largest_file_rows"),
            (is_compact & (F.count_if("overlaps") == 0)).alias("is_compact"),
        )
    )


def partition_range_aggregates() -> list[Column]:
    """Return per-partition ``rows``, ``first`` and ``last`` aggregates for ``describe_files``."""
    return [
        F.sum("rows").alias("rows"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    ]


def _range_aggregates(layout: FileLayout) -> list[Column]:
    return [
        F.count("*").alias("rows"),
        F.min(layout.order).alias("first"),
        F.max(layout.order).alias("last"),
    ]


def _plan_files(
    ranges_df: DataFrame, partition_by: str, layout: FileLayout
) -> pa.Table:
    """Return each partition's value range, file count (``_files``) and ``_first_file`` ID."""
    file_plan = ranges_df.select(
        partition_by,
        F.col("first").cast("double").alias("_least"),
        F.col("last").cast("double").alias("_most"),
        F.ceil(F.col("rows") / layout.file_rows).alias("_files"),
    ).toArrow()
    file_counts = file_plan["_files"].to_numpy()
    return file_plan.append_column(
        "_first_file", pa.array(file_counts.cumsum() - file_counts)
    )


def _with_bins(
    df: DataFrame, file_plan: pa.Table, partition_by: str, layout: FileLayout
) -> DataFrame:
    """Add each row's ``_bin`` and its partition's ``_first_file``.

    Bins are equal-width and numbered in ascending order of the sort column.
    """
    sort_value = F.col(layout.order).cast("double")
    joined_df = join_on(
        df, F.broadcast(df.sparkSession.createDataFrame(file_plan)), [partition_by]
    )
    bin_id = F.width_bucket(
        sort_value, "_least", "_most", F.col("_files") * _BINS_PER_FILE
    )
    return joined_df.select(*df.columns, "_first_file", bin_id.alias("_bin"))


def _with_file_ids(
    binned_df: DataFrame, partition_by: str, layout: FileLayout, materialize: Store
) -> DataFrame:
    """Add each row's output file ID as ``_file``.

    A histogram of the sort column assigns most rows to a file without shuffling them. Rows in bins
    that cross a file boundary are numbered with a distributed sort, so a very large partition is
    written in parallel even if most of its rows share the same sort value.
    """
    keys = [partition_by, "_bin"]

    def get_file_id(row_index: Column) -> Column:
        return F.col("_first_file") + F.call_function(
            "div", row_index, F.lit(layout.file_rows)
        )

    histogram_df = binned_df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    bin_window = Window.partitionBy(partition_by).orderBy("_bin")
    bin_offset = F.sum("_rows").over(bin_window) - F.col("_rows")
    histogram_df = materialize(histogram_df.withColumn("_start", bin_offset), "bins")
    joined_df = join_lookup(binned_df, histogram_df, keys)
    spans_files = F.col("_start") % layout.file_rows + F.col("_rows") > layout.file_rows
    assigned_df = joined_df.filter(~spans_files).select(
        *binned_df.columns, get_file_id(F.col("_start")).alias("_file")
    )
    total_count, boundary_count = histogram_df.agg(
        F.sum("_rows"), F.sum(F.when(spans_files, F.col("_rows")))
    ).first()
    if not boundary_count:
        return assigned_df

    boundary_df = joined_df.filter(spans_files)
    if boundary_count <= total_count * _MATERIALIZE_THRESHOLD:
        # A sort reads its input twice and would scan whole partitions for these rows each time.
        boundary_df = materialize(boundary_df, "cut_bins")
    with use_small_tasks(binned_df.sparkSession, boundary_count):
        numbered_df, _ = with_global_positions(
            boundary_df, [*keys, layout.order], materialize
        )
    bin_starts_df = numbered_df.groupBy(*keys).agg(F.min("position").alias("_first"))
    row_index = F.col("_start") + F.col("position") - F.col("_first")
    return assigned_df.union(
        join_lookup(numbered_df, bin_starts_df, keys).select(
            *binned_df.columns, get_file_id(row_index)
        )
    )
