"""Check that row numbering and salting give the same results when map tasks are recomputed."""

import gzip

from pyspark.sql import functions as F

from logtally.operators.joins import join_lookup
from logtally.operators.sequences import sort_balanced
from logtally.sources import jsonl
from tests.support import make_df, shuffle_stages


def assert_survives_lost_shuffle_files(df):
    """Simulate executor loss by dropping alternate map outputs, then assert a rerun matches."""
    spark_env = df.sparkSession._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    expected = sorted(df.collect())
    shuffle_ids = {stage.mapStats().get().shuffleId() for stage in shuffle_stages(df)}
    output_counts = {
        shuffle_id: tracker.getNumAvailableOutputs(shuffle_id)
        for shuffle_id in shuffle_ids
    }
    for shuffle_id, count in output_counts.items():
        for map_index in range(0, count, 2):
            tracker.unregisterMapOutput(shuffle_id, map_index, shuffle_server_id)
        assert tracker.getNumAvailableOutputs(shuffle_id) < count

    assert sorted(df.collect()) == expected
    assert output_counts and output_counts == {
        sid: tracker.getNumAvailableOutputs(sid) for sid in shuffle_ids
    }


def make_skewed_df(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 50)
    return (
        spark.range(3000, numPartitions=6)
        .select(key.alias("key"), "id")
        .repartition(5, "id")
    )


def test_salted_join_survives_executor_loss(spark, as_if_huge):
    lookup_df = make_df(
        spark, [{"key": key, "n": -key} for key in range(50)], "key bigint, n int"
    )
    assert_survives_lost_shuffle_files(
        join_lookup(make_skewed_df(spark), lookup_df, ["key"])
    )


def test_sorted_row_numbering_survives_executor_loss(spark, as_if_huge):
    numbered_df = sort_balanced(make_skewed_df(spark).select("key"), ["key"])
    assert_survives_lost_shuffle_files(numbered_df.repartition("place"))


def test_gzip_repartitioning_survives_executor_loss(spark, as_if_huge, tmp_path):
    (tmp_path / "large.gz").write_bytes(
        gzip.compress("\n".join(map(str, range(999))).encode())
    )
    assert_survives_lost_shuffle_files(
        jsonl.read_lines(spark, str(tmp_path), small_gzip_bytes=0)
    )
