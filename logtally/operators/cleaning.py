"""Log deduplication and sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.draws import KeyedRandom
from logtally.functions.measures import is_error
from logtally.schema import LOG_FIELDS
from logtally.session import get_max_task_rows

_SAMPLES_PER_TASK = 400


def dedupe_requests(records: DataFrame) -> DataFrame:
    """Deduplicate on the ten log fields, keeping the first received and counting ``copies``."""
    first_received = F.min(F.struct("received_at", "record_id"))
    return (
        records.groupBy(*LOG_FIELDS)
        .agg(first_received.alias("first"), F.count("*").alias("copies"))
        .select("first.record_id", "first.received_at", *LOG_FIELDS, "copies")
    )


def dedupe_hot_keys(records: DataFrame, row_count: int) -> DataFrame:
    """Deduplicate records whose copies exceed half the per-task row limit.

    ``row_count`` is the size of ``records``. The result can be shuffled by ``record_id`` without
    skew, but may still contain duplicates. Hot keys are detected from a sample, and there are at
    most about two per task-sized batch of rows.
    """
    max_task_rows = get_max_task_rows(records.sparkSession)
    if row_count <= max_task_rows:
        return records
    fraction = min(_SAMPLES_PER_TASK / max_task_rows, 1.0)
    key_counts = records.sample(fraction, seed=0).groupBy("record_id").count()
    if not (
        hot_keys := key_counts.filter(
            F.col("count") > fraction * max_task_rows / 2
        ).collect()
    ):
        return records
    is_hot_key = (
        F.col("record_id").isin([row.record_id for row in hot_keys]).eqNullSafe(True)
    )
    return records.filter(~is_hot_key).union(records.filter(is_hot_key).distinct())


def error_preserving_sample(
    records: DataFrame, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Keep all server errors, sample other records at a rate of ``1 / one_in``, and deduplicate.

    Sums of ``weight`` estimate the original counts. Sampling is keyed on ``record_id`` alone, so
    it is deterministic and runs before the deduplication shuffle.
    """
    is_sampled = KeyedRandom(F.col("record_id"), seed).uniform("sample") < 1 / one_in
    return (
        records.filter(is_error() | is_sampled)
        .select("record_id", *LOG_FIELDS)
        .distinct()
        .withColumn("weight", F.when(is_error(), 1).otherwise(one_in))
    )
