"""Per-group percentiles that scale to groups of any size.

Spark's built-in exact ``percentile`` holds all of a group's values in one task. This module
first uses a histogram to find the narrow value range, or *bracket*, containing each target rank.
Only rows inside a bracket are sorted, and oversized brackets are subdivided first.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.measures import is_finite
from logtally.operators.joins import make_lookup_joiner, estimate_size_bytes
from logtally.session import get_max_sketch_tasks, get_max_task_rows
from logtally.sources.scratch import materialize, release

_BINS_PER_LOG_UNIT = 64
_BINS_PER_BRACKET = 4096


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Limit the number of partial ``percentile_approx`` sketches merged by a group's final task.

    Spark cannot merge sketches in two stages, so a scan with far more partitions than cores is
    coalesced into fewer, longer tasks. This needs no shuffle and leaves smaller scans unchanged.
    """
    return df.coalesce(get_max_sketch_tasks(df.sparkSession))


def nearest_rank(percentile: Column | int) -> Column:
    """Return ceil(percentile * samples / 100), using integer math to avoid off-by-one errors."""
    return F.call_function("div", F.col("samples") * percentile + 99, F.lit(100))


def nearest_rank_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute ``samples`` and exact nearest-rank percentiles (observed values) per group."""
    ranks = {name: nearest_rank(percentile) for name, percentile in percentiles.items()}
    return values_at_ranks(df, keys, value_col, ranks)


def interpolated_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute ``samples`` and exact, linearly interpolated percentiles per group."""
    ranks, percentile_cols = {}, []
    for name, percentile in percentiles.items():
        scaled_index = (F.col("samples") - 1) * percentile
        ranks[f"{name}_below"] = F.call_function("div", scaled_index, F.lit(100)) + 1
        ranks[f"{name}_above"] = (
            F.call_function("div", scaled_index + 99, F.lit(100)) + 1
        )
        lower = F.col(f"{name}_below")
        upper = F.col(f"{name}_above")
        percentile_cols.append(
            (lower + (upper - lower) * (scaled_index % 100 / 100)).alias(name)
        )
    return values_at_ranks(df, keys, value_col, ranks).select(
        *keys, "samples", *percentile_cols
    )


def values_at_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, ranks: Mapping[str, Column]
) -> DataFrame:
    """Return each group's count of finite values (``samples``) and one value column per rank.

    Ranks are expressions over ``samples`` and are 1-based in ascending order. Groups with no
    finite values are omitted.
    """
    values = df.filter(is_finite(F.col(value_col))).select(
        *keys, F.col(value_col).alias("_value")
    )
    is_unresolved = F.col("_low") < F.col("_high")
    is_oversized = is_unresolved & (
        F.col("_count") > get_max_task_rows(df.sparkSession)
    )
    normalized_value = (F.col("_value") - F.col("_low")) / (
        F.col("_high") - F.col("_low")
    )

    brackets = materialize(_initial_brackets(values, keys, ranks), "brackets")
    # The number of unresolved brackets never grows, so choose the join strategy once.
    join_values = make_lookup_joiner(
        values, keys, estimate_size_bytes(brackets.filter(is_unresolved))
    )

    def subdivide(brackets: DataFrame, bin_expr: Column) -> DataFrame:
        candidates = join_values(brackets.filter(is_unresolved), "inner").filter(
            F.col("_value").between(F.col("_low"), F.col("_high"))
        )
        bins = _histogram(candidates, [*keys, "samples", "_target", "_rank"], bin_expr)
        return _select_rank_bins(bins).unionByName(brackets.filter(~is_unresolved))

    while not brackets.filter(is_oversized).isEmpty():
        refined = subdivide(brackets, F.floor(normalized_value * _BINS_PER_BRACKET))
        previous, brackets = brackets, materialize(refined, "brackets")
        release(previous)

    pivot_aggs = [
        F.max(F.when(F.col("_target") == name, F.col("_low"))).alias(name)
        for name in ranks
    ]
    return (
        subdivide(brackets, F.col("_value")).groupBy(*keys, "samples").agg(*pivot_aggs)
    )


def _initial_brackets(
    values: DataFrame, keys: Sequence[str], ranks: Mapping[str, Column]
) -> DataFrame:
    """Bracket each rank using log-scale bins. Fewer than 100,000 bins cover all doubles."""
    log_scale = F.signum("_value") * F.log1p(F.abs("_value"))
    targets = [
        F.struct(F.lit(name).alias("_target"), rank.cast("bigint").alias("_rank"))
        for name, rank in ranks.items()
    ]
    bins = (
        _histogram(values, keys, F.floor(log_scale * _BINS_PER_LOG_UNIT))
        .withColumn("samples", F.sum("_count").over(Window.partitionBy(*keys)))
        .select("*", F.inline(F.array(*targets)))
    )
    return _select_rank_bins(bins)


def _histogram(values: DataFrame, keys: Sequence[str], bin_expr: Column) -> DataFrame:
    """Compute each bin's count, minimum and maximum, and the total count of all preceding bins."""
    bins = values.groupBy(*keys, bin_expr.alias("_cell")).agg(
        F.count("*").alias("_count"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )
    running_total = F.sum("_count").over(Window.partitionBy(*keys).orderBy("_cell"))
    return bins.withColumn("_before", running_total - F.col("_count")).drop("_cell")


def _select_rank_bins(bins: DataFrame) -> DataFrame:
    """Select the bin containing each rank and make the rank relative to the start of that bin."""
    return (
        bins.withColumn("_rank", F.col("_rank") - F.col("_before"))
        .filter(F.col("_rank").between(1, F.col("_count")))
        .drop("_before")
    )
