"""Helpers for running vectorized code over DataFrame partitions in size-bounded text batches."""

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from logtally.llm.kernels.arrays import batch_slices
from logtally.llm.kernels.worker_memory import enter_step
from logtally.session import configure_worker_pythonpath

# Intermediate arrays use tens of bytes per byte of text; this size keeps them in the CPU cache.
CHUNK_BYTES = 2**18
_ROW_OVERHEAD_BYTES = 256
# Each batch sent to Python is buffered several times, in JVM off-heap memory and in the worker.
ARROW_BATCH_BYTES = 2**21
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def select_id_and_text(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols`` to avoid column name collisions.

    Null texts become empty strings. Rows with a null ``doc_id`` are dropped.
    """
    doc_id = F.col("doc_id").cast("bigint")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    valid_df = documents.where(doc_id.isNotNull())
    return valid_df.select(doc_id.alias("doc_id"), text.alias("text"), *extra_cols)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches into chunks of about ``chunk_bytes`` of ``text``, never splitting a row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in batch_slices(
            sizes.astype(int) + _ROW_OVERHEAD_BYTES, chunk_bytes
        ):
            yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this package importable on Python workers."""
    step_id = uuid.uuid4()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        enter_step(step_id)
        return func(batches)

    _prepare_session(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Split each partition with ``iter_chunks`` and apply ``func`` to every chunk."""
    return map_batches(
        df, lambda batches: map(func, iter_chunks(batches, chunk_bytes)), schema
    )


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], Iterable], return_type: pa.DataType
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF. No other column is sent to Python."""
    step_id = uuid.uuid4()

    @F.arrow_udf(from_arrow_type(return_type))
    def text_udf(texts: pa.Array) -> pa.Array:
        enter_step(step_id)
        results = (
            func(chunk["text"])
            for chunk in iter_chunks([pa.record_batch({"text": texts})])
        )
        return pa.concat_arrays(
            [pa.array(result, return_type) for result in ([], *results)]
        )

    _prepare_session(spark)
    return text_udf(F.col("text").cast("string"))


def _prepare_session(spark: SparkSession) -> None:
    """Add this package to the worker path and cap Arrow batches at about ``ARROW_BATCH_BYTES``.

    Spark reads the limit at execution time, so it is left set. An existing lower limit is kept.
    """
    configure_worker_pythonpath(spark)
    if (
        spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()
        > ARROW_BATCH_BYTES
    ):
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(ARROW_BATCH_BYTES))
