"""Test the four core tables, including row order, against hand-computed results for six requests."""

import math

import pytest

from logtally.operators import core
from tests.support import at, collect_dicts, make_records_df, request, collect_tuples

_FIELDS = ("ts", "service", "endpoint", "status", "latency_ms", "bytes", "user_id")
_REQUEST_ROWS = [
    (at(seconds=0), "a", "/x", 399, 10.0, 1_048_576, "u1"),
    (at(seconds=30), "a", "/x", 400, 20.0, 1_048_576, "u1"),
    (at(seconds=59.999999), "a", "/x", 500, 30.0, 524_288, "u2"),
    (at(seconds=60), "a", "/x", 499, 40.0, 524_288, "u2"),
    (at(seconds=70), "b", "/y", 600, None, None, "u3"),
    (at(seconds=80), "b", None, 200, 5.0, 0, "u4"),
]


@pytest.fixture(scope="module")
def requests(spark):
    return make_records_df(
        spark, [request(**dict(zip(_FIELDS, row))) for row in _REQUEST_ROWS]
    )


def test_endpoint_stats(requests):
    assert collect_tuples(core.endpoint_stats(requests)) == [
        ("/x", "GET", 4, 1, 25.0, 20.0, 40.0, 40.0, 3.0, 25.0),
        (None, "GET", 1, 0, 5.0, 5.0, 5.0, 5.0, 0.0, 0.0),
        ("/y", "GET", 1, 1, None, None, None, None, None, 100.0),
    ]


def test_error_timeline(requests):
    assert collect_tuples(core.error_timeline(requests)) == [
        (at(minutes=1), "b", 2, 1, 50.0),
        (at(minutes=0), "a", 3, 1, 33.33),
        (at(minutes=1), "a", 1, 0, 0.0),
    ]


def test_windows_of_any_length_are_aligned_to_the_epoch(requests):
    window_starts = {
        row["window_start"]
        for row in collect_dicts(core.error_timeline(requests, "1 week"))
    }
    assert window_starts == {at(days=-4)}


def test_service_health(requests):
    assert collect_tuples(core.service_health(requests)) == [
        ("a", "north", 4, 1, 2, 40.0),
        ("b", "north", 2, 1, 0, 5.0),
    ]


def test_top_users_breaks_ties_by_user_id(requests):
    assert collect_tuples(core.top_users(requests, limit=3)) == [
        ("u1", 2, 0, 2.0),
        ("u2", 2, 1, 1.0),
        ("u3", 1, 1, None),
    ]


def test_exact_percentiles_interpolate(requests):
    top_endpoint = collect_dicts(core.exact_endpoint_stats(requests))[0]
    assert [top_endpoint[f"p{p}_ms"] for p in (50, 95, 99)] == pytest.approx(
        [25.0, 38.5, 39.7]
    )
    assert collect_dicts(core.exact_service_health(requests))[0][
        "p95_ms"
    ] == pytest.approx(38.5)


def test_metrics_round_half_up(spark):
    # 201 / 20,000 is 1.005%, which as a double falls just below the rounding midpoint.
    rows = [request(status=500, bytes=0)] * 201 + [request(bytes=0)] * 19_798
    df = make_records_df(spark, [*rows, request(bytes=131_072)])
    assert collect_dicts(core.error_timeline(df))[0]["error_rate_pct"] == 1.01
    assert collect_dicts(core.top_users(df))[0]["mb"] == 0.13


def test_nan_latency_propagates_to_mean_but_not_percentiles(spark):
    df = make_records_df(
        spark, [request(latency_ms=ms) for ms in (3.0, math.nan, 1.0, 2.0)]
    )
    (row,) = collect_dicts(core.endpoint_stats(df))
    assert math.isnan(row["mean_latency_ms"])
    assert (row["p50_ms"], row["p99_ms"]) == (2.0, 3.0)


def test_large_byte_totals_do_not_overflow(spark):
    df = make_records_df(spark, [request(bytes=2**62)] * 4)
    assert collect_dicts(core.endpoint_stats(df))[0]["mb_served"] == 2.0**44
