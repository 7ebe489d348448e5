"""Null-safe and skew-aware joins."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from logtally.session import get_broadcast_threshold, get_max_task_rows
from logtally.sources.scratch import materialize

# Number of hash buckets for hot keys, which bounds the size of the broadcast salt count table.
# A collision may salt another key unnecessarily, but never leaves a hot key unsalted.
KEY_SLOTS = 2**21

# Approximate number of rows sampled per task's worth of data to estimate key frequencies.
_SAMPLES_PER_TASK = 400
_BYTES_PER_FIELD = 16


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys with null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_, [F.col(key).eqNullSafe(F.col(aliases[key])) for key in keys]
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large, skewed DataFrame to a lookup table with few rows per key, using ``join_on``.

    Estimating the lookup's size triggers an action, so it should be materialized rather than
    expensive to recompute. ``how`` may be inner, left, semi or anti.
    """
    return make_lookup_joiner(df, keys, estimate_size_bytes(lookup))(lookup, how)


def make_lookup_joiner(
    df: DataFrame, keys: Sequence[str], lookup_bytes: int
) -> Callable[[DataFrame, str], DataFrame]:
    """Choose a join strategy for lookups of a known size and return a reusable join function.

    A small lookup is broadcast to avoid shuffling ``df``. A large one uses a sort-merge join,
    with each hot key salted across as many tasks as its row count requires.
    """
    if lookup_bytes <= get_broadcast_threshold(df.sparkSession):
        return lambda lookup, how: join_on(df, F.broadcast(lookup), keys, how)

    # Equal values of different types hash differently, so cast both sides to df's key types.
    typed_keys = [F.col(key).cast(df.schema[key].dataType) for key in keys]
    bucket = F.pmod(F.xxhash64(*typed_keys), F.lit(KEY_SLOTS))
    salt_counts = _estimate_salt_counts(df, keys, bucket)
    num_salts = F.coalesce("_splits", F.lit(1))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.withColumn("_slot", bucket).join(salt_counts, "_slot", "left")
        return joined.withColumn("_salt", salt).drop("_slot", "_splits")

    # Hash the partition ID to spread identical rows across salts. Unlike a random number or a
    # row counter, it is deterministic across task retries.
    salted = with_salt(
        df, F.pmod(F.xxhash64(F.spark_partition_id(), *df.columns), num_salts)
    )

    def join_salted(lookup: DataFrame, how: str) -> DataFrame:
        replicated = with_salt(
            lookup, F.explode(F.sequence(F.lit(0).cast("bigint"), num_salts - 1))
        )
        return join_on(salted, replicated.hint("merge"), [*keys, "_salt"], how).drop(
            "_salt"
        )

    return join_salted


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits the broadcast threshold. Intended for unskewed joins."""
    is_small = estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)
    return F.broadcast(df) if is_small else df


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size in bytes, which can far exceed the compressed size on disk."""
    row_bytes = sum(
        _estimate_field_bytes(F.col(field.name), field.dataType) for field in df.schema
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _estimate_field_bytes(value: Column, kind: object) -> Column:
    if isinstance(kind, (ArrayType, MapType, StructType)):
        return _estimate_field_bytes(F.to_json(value), StringType())
    if isinstance(kind, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)) + _BYTES_PER_FIELD
    return F.lit(_BYTES_PER_FIELD)


def _estimate_salt_counts(
    df: DataFrame, keys: Sequence[str], bucket: Column
) -> DataFrame:
    """Estimate the number of salts for each hash bucket with a key too large for one task.

    Sampling avoids shuffling every key and is safe because the counts only affect partitioning.
    """
    max_task_rows = get_max_task_rows(df.sparkSession)
    fraction = min(_SAMPLES_PER_TASK / max_task_rows, 1.0)
    upper_bound = (
        F.col("count") + 5 * F.sqrt(F.col("count") * (1 - fraction))
    ) / fraction
    sample_counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    salt_counts = sample_counts.filter(upper_bound > max_task_rows).groupBy(
        bucket.alias("_slot")
    )
    salt_counts = salt_counts.agg(
        F.max(F.ceil(upper_bound / max_task_rows)).alias("_splits")
    )
    return F.broadcast(materialize(salt_counts, "frequent_keys"))
