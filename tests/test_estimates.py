"""Check approximate jobs against exact Python results, within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from logtally.operators import cleaning, core
from logtally.plans.latency.jobs import (
    merged_latency_percentiles,
    percentile_accuracy_audit,
)
from logtally.plans.storage.jobs import error_preserving_sample
from logtally.plans.timelines.jobs import service_health_subtotals
from logtally.sources import tables
from tests.support import assert_same_rows, collect_dicts, collect_tuples


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    return collect_dicts(tables.requests(spark, data_dir))


def group_rows_by(rows, key_fn):
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(row)
    return groups


def get_sorted_latencies(rows):
    values = [row["latency_ms"] for row in rows]
    return sorted(
        value for value in values if value is not None and math.isfinite(value)
    )


def users(rows):
    return {row["user_id"] for row in rows} - {None}


def get_percentile_rank(values, percentile):
    return -(-percentile * len(values) // 100)


def rank_error(values, percentile, estimate):
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    assert min_rank <= max_rank, f"{estimate} was never observed"
    return max(
        min_rank - get_percentile_rank(values, percentile),
        get_percentile_rank(values, percentile) - max_rank,
        0,
    )


def assert_close_count(estimate, exact):
    assert abs(estimate - exact) <= 2 + 0.05 * exact and (estimate == 0) == (exact == 0)


def test_published_percentiles_meet_rank_error_bound_in_large_groups(spark):
    skewed_key = F.floor(F.log2(F.col("id") % 1000 + 1)).cast("string")
    requests = spark.range(400_000, numPartitions=11).select(
        *[skewed_key.alias(name) for name in ("endpoint", "service")],
        *[
            (F.col("id") % 3).cast("string").alias(name)
            for name in ("method", "region")
        ],
        *[F.lit(200).alias(name) for name in ("status", "bytes")],
        F.round(F.exp(3 + F.randn(seed=1)), 2).alias("latency_ms"),
    )
    latency_df = requests.select(
        "endpoint", "method", "service", "region", "latency_ms"
    )
    sorted_pdf = latency_df.toArrow().to_pandas().sort_values("latency_ms")
    cases = [
        (core.endpoint_stats(requests), core.ENDPOINT_KEYS, (50, 95, 99)),
        (core.service_health(requests), core.HEALTH_KEYS, (95,)),
    ]
    for stats_df, keys, percentiles in cases:
        groups = sorted_pdf.groupby(list(keys)).latency_ms.agg(list)
        for row in collect_dicts(stats_df):
            values = groups[tuple(row[key] for key in keys)]
            for percentile in percentiles:
                assert (
                    rank_error(values, percentile, row[f"p{percentile}_ms"])
                    <= 1 + len(values) / 1e4
                )


def test_service_health_subtotals_match_reference(spark, data_dir, rows):
    groups = {
        **group_rows_by(
            rows, lambda row: ("service_region", row["service"], row["region"])
        ),
        **group_rows_by(rows, lambda row: ("service", row["service"], None)),
        **group_rows_by(rows, lambda row: ("region", None, row["region"])),
        ("total", None, None): rows,
    }
    result = collect_tuples(service_health_subtotals(spark, data_dir))
    assert len(result) == len(groups)
    for *key, requests, server_errors, client_errors, p95 in result:
        group_rows = groups[tuple(key)]
        status_counts = Counter(min(row["status"] // 100, 5) for row in group_rows)
        assert (requests, server_errors, client_errors) == (
            len(group_rows),
            status_counts[5],
            status_counts[4],
        )
        values = get_sorted_latencies(group_rows)
        assert (
            rank_error(values, 95, p95) <= 1 + len(values) / 10_000
            if values
            else p95 is None
        )


def test_accuracy_audit_reports_exact_percentiles_and_rank_error(spark, data_dir, rows):
    rows_by_service = group_rows_by(rows, lambda row: row["service"])
    result = collect_tuples(percentile_accuracy_audit(spark, data_dir))
    assert len(result) == 3 * len(rows_by_service)
    for service, percentile, sample_count, exact, estimate, error in result:
        values = get_sorted_latencies(rows_by_service[service])
        assert (sample_count, exact) == (
            len(values),
            values[get_percentile_rank(values, percentile) - 1],
        )
        assert (
            error
            == rank_error(values, percentile, estimate)
            <= 1 + sample_count / 10_000
        )


def test_month_to_date_percentiles(spark, data_dir, rows):
    daily_groups = group_rows_by(rows, lambda row: (row["ts"].date(), row["service"]))
    result = collect_tuples(merged_latency_percentiles(spark, data_dir))
    assert len(result) == sum(
        bool(get_sorted_latencies(group_rows)) for group_rows in daily_groups.values()
    )
    for day, service, sample_count, *estimates in result:
        month_to_date = [
            daily_groups.get((day - timedelta(offset), service), [])
            for offset in range(day.day)
        ]
        values = get_sorted_latencies(
            row for group_rows in month_to_date for row in group_rows
        )
        assert sample_count == len(values)
        for percentile, estimate in zip((50, 95, 99), estimates):
            assert rank_error(values, percentile, estimate) <= math.ceil(
                sample_count / 200
            )


def assert_heavy_hitter_estimates(result, counts, total):
    assert {user for user, _, _ in result} >= {
        u for u, n in counts.items() if 200 * n >= total
    }
    for user, estimate, reported_total in result:
        assert reported_total == total and 250 * counts[user] >= total
        assert 1000 * abs(estimate - counts[user]) <= total


def test_sample_keeps_all_server_errors_and_ten_percent_of_other_rows(
    spark, data_dir, rows
):
    records_by_id = {row["record_id"]: row for row in rows}
    sample_df = error_preserving_sample(spark, data_dir)
    weights = {row["record_id"]: row["weight"] for row in collect_dicts(sample_df)}
    assert_same_rows(
        sample_df.drop("weight"),
        [
            tuple(records_by_id[key][name] for name in sample_df.columns[:-1])
            for key in weights
        ],
    )
    assert all(
        weights[key] == 1 for key, row in records_by_id.items() if row["status"] >= 500
    )
    non_error_rows = [row for row in records_by_id.values() if row["status"] < 500]
    for key in (
        lambda row: 0,
        lambda row: row["service"],
        lambda row: row["ts"].date(),
    ):
        for group_rows in group_rows_by(non_error_rows, key).values():
            sampled_count = (
                sum(weights.get(row["record_id"], 0) for row in group_rows) / 10
            )
            assert (
                abs(sampled_count - len(group_rows) / 10)
                <= 1.5 * math.sqrt(len(group_rows)) + 3
            )


def test_sample_is_independent_of_partitioning(spark, data_dir):
    repartitioned_df = tables.requests(spark, data_dir).repartition(5, "user_id")
    assert_same_rows(
        cleaning.error_preserving_sample(repartitioned_df),
        error_preserving_sample(spark, data_dir),
    )
