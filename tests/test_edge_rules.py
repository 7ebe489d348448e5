"""Test boundary conditions and non-default settings against hand-computed results."""

import pytest
from pyspark.sql import functions as F

from logtally.functions.clock import MINUTE, SECOND
from logtally.functions.text import parse_user_agent, route_template
from logtally.operators import budgets, incidents, journeys, latency, timelines, users
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    make_records_df,
    request,
    collect_tuples,
)

EXPECTED_ROUTES = {
    "/trips": "/trips",
    "/V2/Docks/17/bikes//?page=2/3": "/v2/docks/{id}/bikes",
    "1/2/3x": "{id}/{id}/3x",
    "/Éa/B ": "/Éa/b ",
    "///": "/",
    "?q": "",
    None: None,
}
EXPECTED_CLIENTS = {
    "  APP/7.4b/x (Phone)": ("app", "7.4b/x"),
    "ÜberApp 2/3": ("Überapp", None),
    "App/": ("app", None),
    "/3": (None, None),
    "-/3": (None, None),
    None: (None, None),
}


def test_route_templates(spark):
    paths_df = make_df(
        spark, [{"path": path} for path in EXPECTED_ROUTES], "path string"
    )
    assert (
        dict(collect_tuples(paths_df.select("path", route_template(F.col("path")))))
        == EXPECTED_ROUTES
    )


def test_parse_user_agent(spark):
    agents_df = make_df(
        spark, [{"agent": agent} for agent in EXPECTED_CLIENTS], "agent string"
    )
    parsed_df = agents_df.withColumns(parse_user_agent(F.col("agent"))).drop("agent")
    assert collect_tuples(parsed_df) == list(EXPECTED_CLIENTS.values())


def test_session_timeout_and_traffic_gap_thresholds_are_exclusive(spark):
    times = [at(), at(minutes=7), at(minutes=14, microseconds=1)]
    df = make_records_df(
        spark, [request(ts=ts, endpoint=f"/{n}") for n, ts in enumerate(times)]
    )
    assert_same_rows(
        journeys.user_sessions(df, pause=7 * MINUTE),
        [
            ("u1", *times[:2], 2, 0, "/0", "/1"),
            ("u1", times[2], times[2], 1, 0, "/2", "/2"),
        ],
    )
    assert collect_tuples(incidents.find_traffic_gaps(df, 7 * MINUTE)) == [
        ("api", *times[1:], 420.000001)
    ]


def test_retry_chain_spans_time_slices_and_ends_on_success(spark):
    failures = [request(ts=at(minutes=minute), status=429) for minute in range(30)]
    duplicate_attempt = request(ts=at(minutes=9))
    successes = [request(ts=at(minutes=30)), request(ts=at(minutes=30, seconds=1))]
    outside_retry_window = [
        request(ts=at(hours=1), status=500),
        request(ts=at(minutes=61, microseconds=1)),
    ]
    df = make_records_df(
        spark, [*failures, duplicate_attempt, *successes, *outside_retry_window]
    )
    assert collect_tuples(journeys.retry_chains(df)) == [
        ("u1", "/a", "GET", at(), at(minutes=30), 31, 200, True)
    ]


def test_peak_rate_window_end_is_exclusive(spark):
    df = make_records_df(
        spark, [request(ts=at(seconds=s)) for s in (-11, -1, -1, 8, 9, 9)]
    )
    assert collect_tuples(users.user_peak_rates(df, 10 * SECOND)) == [
        ("u1", 6, 3, at(seconds=-1))
    ]


def test_long_request_is_in_flight_until_its_exclusive_end_time(spark):
    long_running = request(latency_ms=3 * 3_600_000.0)
    df = make_records_df(
        spark, [long_running, *[request(ts=at(hours=h)) for h in (2, 2, 3)]]
    )
    assert_same_rows(
        latency.peak_concurrency(df).select("peak_at", "started", "peak_in_flight"),
        [(at(), 1, 1), (at(hours=2), 2, 3), (at(hours=3), 1, 1)],
    )


def test_sliding_windows_with_length_not_divisible_by_step(spark):
    df = make_records_df(
        spark, [request(ts=at(minutes=9)), request(ts=at(minutes=10), status=500)]
    )
    rates_df = timelines.sliding_error_rate(df, minutes=10, step_minutes=4)
    assert_same_rows(
        rates_df.select("window_start", "error_rate_pct"),
        [(at(), 0.0), (at(minutes=4), 50.0), (at(minutes=8), 50.0)],
    )


def test_exactly_exhausted_error_budget_meets_fractional_target(spark):
    df = make_records_df(spark, [request(status=500)] + [request()] * 999)
    budget_df = budgets.error_budget(df, target_pct=99.9)
    assert collect_tuples(budget_df.select("target_met", "budget_used_pct")) == [
        (True, 100.0)
    ]
    with pytest.raises(ValueError, match="target"):
        budgets.error_budget(df, target_pct=100)


def test_burn_rate_alert_threshold_is_inclusive(spark):
    def make_requests(service, num_successes):
        return [request(service=service, status=500)] * 18 + [
            request(service=service)
        ] * num_successes

    df = make_records_df(spark, make_requests("on", 107) + make_requests("under", 108))
    alerts_df = budgets.burn_rate_alerts(df)
    assert collect_tuples(alerts_df.select("service", "long_burn", "short_burn")) == [
        ("on", 14.4, 14.4)
    ]
