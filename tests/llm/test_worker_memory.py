"""A worker caches one large object across a step's tasks and evicts it when the next step starts."""

import weakref

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from logtally.llm import super_kmers
from logtally.llm.batches import map_batches
from logtally.llm.kernels import parcels
from logtally.llm.kernels.texts import split_words
from logtally.llm.kernels.worker_memory import enter_step, get_or_build


def test_cached_object_is_reused_until_step_changes():
    enter_step("first")
    cached_ref = weakref.ref(get_or_build(np.zeros, 10))
    enter_step("first")
    assert get_or_build(np.zeros, 10) is cached_ref()
    enter_step("second")
    assert cached_ref() is None


def test_worker_caches_at_most_one_object():
    cached_ref = weakref.ref(get_or_build(np.zeros, 10))
    get_or_build(np.ones, 10)
    assert cached_ref() is None


def test_map_batches_limits_batch_size_without_splitting_texts(spark):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})

    length = F.when(F.col("id") == 0, 5_000_000).otherwise(10_000)
    texts_df = spark.range(2001, numPartitions=1).select(
        F.repeat(F.lit("x"), length).alias("text")
    )
    sizes = [
        size
        for (size,) in map_batches(
            texts_df, measure_batch_sizes, "size bigint"
        ).collect()
    ]
    assert sizes[0] == 5_000_000
    assert sum(sizes[1:]) == 20_000_000 and max(sizes[1:]) < 3_000_000


def test_parcel_batches_are_size_limited_and_cover_all_windows():
    words = np.random.default_rng(0).integers(10**7, size=(400, 1000)).astype(str)
    texts = {
        "doc_id": range(400),
        "text": list(map(" ".join, words)),
        "start": [0] * 400,
    }
    search = super_kmers.WindowSearch(split_words, 20, 4, True, None)
    output_batches = list(
        super_kmers._build_parcels([pa.record_batch(texts)], search, None, 100)
    )
    assert max(batch.nbytes for batch in output_batches) < 2**20
    rows = pa.Table.from_batches(output_batches).to_pylist()
    assert [row["bucket"] for row in rows] == list(range(100))
    unpacked = pa.Table.from_batches(parcels.unpack(rows, 2**20))
    assert unpacked["windows"].to_numpy().sum() == 400 * 981
