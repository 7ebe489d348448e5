"""Check physical plans for performance regressions that would go unnoticed on small datasets."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logtally.operators import (
    breakdowns,
    core,
    incidents,
    journeys,
    latency,
    timelines,
    users,
)
from logtally.sources import tables
from tests.support import temporary_conf, shuffle_stages


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        with temporary_conf(
            df.sparkSession, {"spark.sql.maxMetadataStringLength": 1000}
        ):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def requests(spark, sample_dir):
    return tables.requests(spark, sample_dir)


@pytest.mark.parametrize(
    "table",
    [core.endpoint_stats, core.error_timeline, core.service_health, core.top_users],
)
def test_json_is_parsed_once_without_python_udfs(spark, sample_dir, plan_of, table):
    plan = plan_of(table(tables.read_parsed_requests(spark, sample_dir)))
    assert plan.count("from_json(") == plan.count("FileScan") == 1
    assert "Python" not in plan


def test_three_percentiles_share_one_sketch(requests, plan_of):
    assert (
        plan_of(core.endpoint_stats(requests)).count("partial_percentile_approx") == 1
    )


def test_top_users_avoids_global_sort(requests, plan_of):
    plan = plan_of(core.top_users(requests))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "ranking", [latency.slowest_requests, breakdowns.top_failing_endpoints]
)
def test_rankings_apply_window_group_limit_before_shuffle(requests, plan_of, ranking):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(ranking(requests)))


@pytest.mark.parametrize(
    "operator",
    [
        timelines.timeline_levels,
        timelines.sliding_error_rate,
        timelines.dense_timeline,
        incidents.incident_episodes,
        incidents.error_rate_anomalies,
        incidents.find_traffic_gaps,
    ],
)
def test_timelines_scan_once_with_column_pruning_and_predicate_pushdown(
    requests, plan_of, operator
):
    plan = plan_of(operator(requests))
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert read_schemas == ["ts:timestamp,service:string,status:int"]
    assert "PushedFilters: [IsNotNull(ts), IsNotNull(status)" in plan


@pytest.fixture
def skewed(spark):
    """Yield requests split evenly among one hot user, duplicates of one row and regular users."""
    row_id, bucket = F.col("id"), F.col("id") % 3
    with temporary_conf(spark, {"spark.sql.shuffle.partitions": 16}):
        yield spark.range(60_000).select(
            F.when(bucket == 1, 0).otherwise(row_id).alias("record_id"),
            F.timestamp_seconds("record_id").alias("ts"),
            F.when(bucket < 2, bucket)
            .otherwise(row_id % 9000)
            .cast("string")
            .alias("user_id"),
            *[F.lit("same").alias(name) for name in ("service", "endpoint", "method")],
            *[F.lit(503).alias(name) for name in ("status", "latency_ms", "bytes")],
        )


def largest_partition_share(df) -> float:
    """Run the query and return the byte ratio of its largest partition to its largest shuffle."""
    df.collect()
    stages = shuffle_stages(df)
    partition_sizes = [
        list(stage.mapStats().get().bytesByPartitionId()) for stage in stages
    ]
    return max(map(max, partition_sizes)) / max(map(sum, partition_sizes))


@pytest.mark.parametrize(
    "operator",
    [
        journeys.user_sessions,
        journeys.retry_chains,
        users.user_peak_rates,
        users.user_daily_usage,
        latency.peak_concurrency,
    ],
)
def test_hot_keys_and_duplicates_do_not_cause_partition_skew(skewed, operator):
    assert largest_partition_share(operator(skewed)) < 0.15


def test_naive_per_user_window_causes_partition_skew(skewed):
    previous_ts = F.lag("ts").over(Window.partitionBy("user_id").orderBy("ts"))
    assert largest_partition_share(skewed.select(previous_ts)) > 0.3
