"""Test joins, ranking, sorting and connected components against Python reference implementations."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtally.functions.clock import HOUR
from logtally.operators import joins, percentiles, sequences
from logtally.operators.graph import connected_components
from logtally.operators.joins import join_lookup, estimate_size_bytes
from logtally.session import (
    BROADCAST_BYTES_SETTING,
    SKETCH_TASKS_SETTING,
    TASK_ROWS_SETTING,
)
from tests.support import assert_same_rows, at, make_df, temporary_conf, collect_tuples

_RNG = random.Random(3)
GROUPS = {
    "single": [4.0],
    "constant": [2.5] * 200,
    "signs": [_RNG.uniform(-50, 50) for _ in range(500)] + [0.0, -0.0] * 20,
    "crowded": [100 + _RNG.random() * 1e-9 for _ in range(600)] + [100.5],
    "extreme": [-1e300, -5e-324, 0.0, 5e-324, 1e-300, 1e300] * 3,
    None: [float(i // 3) for i in range(100)],
}
PERCENTS = {"lowest": 1, "middle": 50, "high": 95, "highest": 100}


@pytest.fixture
def grouped_values(spark):
    rows = [
        {"name": name, "value": value}
        for name, values in GROUPS.items()
        for value in values
    ]
    ignored_rows = [
        {"name": "signs", "value": value} for value in (None, math.nan, math.inf)
    ]
    return make_df(
        spark, [*rows, *ignored_rows, {"name": "void"}], "name string, value double"
    )


def nearest_rank(values, percent):
    return sorted(values)[-(-percent * len(values) // 100) - 1]


def test_nearest_rank_percentiles_are_exact(as_if_huge, grouped_values):
    result_df = percentiles.nearest_rank_percentiles(
        grouped_values, ["name"], "value", PERCENTS
    )
    assert set(collect_tuples(result_df)) == {
        (
            name,
            len(values),
            *[nearest_rank(values, percent) for percent in PERCENTS.values()],
        )
        for name, values in GROUPS.items()
    }


def test_interpolated_percentiles_match_numpy(grouped_values):
    assert_same_rows(
        percentiles.interpolated_percentiles(
            grouped_values, ["name"], "value", PERCENTS
        ),
        [
            (
                name,
                len(values),
                *map(float, np.percentile(values, list(PERCENTS.values()))),
            )
            for name, values in GROUPS.items()
        ],
    )


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_broadcast_and_salted_lookup_joins_return_same_rows(
    spark, as_if_huge, how, broadcast_limit
):
    keys = ["hot"] * 100 + [None] * 30 + ["", "rare", "unlisted"]
    entries = [("hot", 1), ("hot", 2), (None, 3), ("rare", 4), ("unused", 5)]
    matched = [
        (key, value)
        for key in keys
        for lookup_key, value in entries
        if lookup_key == key
    ]
    expected = {
        "inner": matched,
        "left": [*matched, ("", None), ("unlisted", None)],
        "semi": [(key,) for key in keys if key in dict(entries)],
        "anti": [("",), ("unlisted",)],
    }
    df = make_df(spark, [{"key": key} for key in keys], "key string")
    lookup_df = make_df(
        spark, [{"key": k, "value": v} for k, v in entries], "key string, value int"
    )
    with temporary_conf(spark, {BROADCAST_BYTES_SETTING: broadcast_limit}):
        assert_same_rows(join_lookup(df, lookup_df, ["key"], how), expected[how])


def test_salting_distributes_identical_rows_across_partitions(spark, as_if_huge):
    df = spark.range(3000, numPartitions=30).select((F.col("id") < 0).alias("key"))
    lookup_df = make_df(spark, [{"key": False}], "key boolean")
    partition_sizes = Counter(
        collect_tuples(
            join_lookup(df, lookup_df, ["key"]).select(F.spark_partition_id())
        )
    )
    assert len(partition_sizes) == 3 and partition_sizes.total() == 3000


def test_all_hot_keys_are_salted_even_with_few_key_slots(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(joins, "KEY_SLOTS", 4)
    df = spark.range(30_000).select((F.col("id") % 100).alias("key"), "id")
    lookup_df = spark.range(100).select(F.col("id").cast("int").alias("key"))
    key_partitions_df = join_lookup(df, lookup_df, ["key"]).select(
        "key", F.spark_partition_id()
    )
    assert (
        len(collect_tuples(key_partitions_df)) == 30_000
        and len(set(collect_tuples(key_partitions_df))) == 100 * 3
    )


def test_hot_keys_are_detected_by_sampling(spark, as_if_huge):
    df = spark.range(300_000).select(
        F.greatest("id", F.lit(150_000)).alias("key"), "id"
    )
    with temporary_conf(spark, {TASK_ROWS_SETTING: 10_000}):
        joined_df = join_lookup(df, spark.range(150_000, 150_002).toDF("key"), ["key"])
    assert (
        len(set(collect_tuples(joined_df.select("key", F.spark_partition_id()))))
        == 3 + 1
    )


def test_sketch_partition_limit_follows_cluster_config(spark):
    def count_partitions(input_partitions):
        return percentiles.limit_sketch_partitions(
            spark.range(9, numPartitions=input_partitions)
        ).rdd.getNumPartitions()

    assert (count_partitions(20), count_partitions(20_000)) == (20, 32)
    with temporary_conf(spark, {"spark.sql.shuffle.partitions": 4000}):
        assert count_partitions(20_000) == 16_000
    with temporary_conf(spark, {SKETCH_TASKS_SETTING: 5}):
        assert count_partitions(20) == 5


def test_size_estimate_uses_uncompressed_bytes(spark):
    df = spark.range(100).select(F.repeat(F.lit("x"), 10_000).alias("text"))
    assert 1_000_000 <= estimate_size_bytes(df) <= 1_100_000


def test_trailing_aggregates_span_blocks_and_skip_gaps(spark):
    hours = sorted(random.Random(4).sample(range(-100, 400), 300))
    rows = [{"key": None, "window_start": at(hours=hour), "n": hour} for hour in hours]
    timeline_df = make_df(spark, rows, "key string, window_start timestamp, n int")
    aggregates = {
        "earlier": sequences.TrailingAggregate(F.count("n"), since=5 * HOUR, until=HOUR)
    }
    assert_same_rows(
        sequences.with_trailing_aggregates(timeline_df, ["key"], aggregates).select(
            "n", "earlier"
        ),
        [
            (hour, sum(hour - 5 <= other_hour < hour for other_hour in hours))
            for hour in hours
        ],
    )


def test_sort_balances_skewed_keys_across_partitions(spark):
    key = F.when(F.col("id") % 3 > 0, 50_000).otherwise(F.col("id")).alias("key")
    sorted_df = sequences.sort_balanced(
        spark.range(90_000, numPartitions=20).select(key), ["key"]
    )
    _, keys, partition_ids = zip(
        *sorted(
            collect_tuples(sorted_df.select("place", "key", F.spark_partition_id()))
        )
    )
    assert list(keys) == sorted(keys) and len(keys) == 90_000
    assert max(Counter(partition_ids).values()) < 0.2 * len(keys)


def components_by_label_propagation(edges):
    labels = {node: node for edge in edges for node in edge}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return [(node, root) for node, root in labels.items() if node != root]


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    shuffled_nodes = rng.sample(range(1000, 1300), 300)
    edges = [
        *[(node, node + 1) for node in range(200)],
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *[(2500, leaf) for leaf in range(2400, 2600)],
        *[(rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(250)],
    ]
    edges_df = make_df(spark, [{"a": a, "b": b} for a, b in edges], "a int, b int")
    assert_same_rows(
        connected_components(edges_df), components_by_label_propagation(edges)
    )


@pytest.mark.parametrize("keys", [[], [None], [None] * 9 + [-1] + [4] * 30 + [5, 7]])
def test_global_positions_are_contiguous_with_nulls_and_duplicates(
    spark, as_if_huge, keys
):
    df = make_df(spark, [{"key": key} for key in reversed(keys)], "key bigint")
    with temporary_conf(spark, {"spark.sql.files.maxRecordsPerFile": 4}):
        numbered_df, row_count = sequences.with_global_positions(df, ["key"])
    assert row_count == len(keys)
    assert_same_rows(
        numbered_df, [(key, position) for position, key in enumerate(keys)]
    )
