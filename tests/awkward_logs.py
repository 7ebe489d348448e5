"""Small input tables covering edge cases. All data, including malformed lines, is synthetic.

Covers nulls in every field, duplicates, ties, skew (one user has a third of the rows), timestamps
exactly on window boundaries and thresholds, a month boundary, pre-epoch dates, and unusual strings
and numbers.
"""

import json
import math
import random
from datetime import datetime, timedelta, timezone

from tests.support import at, make_json_line, request

_SERVICES = ["api", "api", "api", "web", "web", "Api", "api ", "", "züge", None]
_ENDPOINTS = [
    *["/a"] * 8,
    *[
        "/b",
        "/B/",
        "/b//",
        "/c/17",
        "/c/17/d/4?x=1/2",
        "/c/1e3",
        "/É",
        "/\U0001f6b2",
        "/￮",
    ],
    *["", "/", "///", "?q", "42", "/c/٣", "/a\n", '/"\\', None],
]
_AGENTS = [
    "App/1.0 (x)",
    "APP/1.0",
    "  App/2/b c",
    "App/",
    "App",
    "/3",
    "-",
    "-/1",
    "",
    " ",
    "Ü/1",
]
_STATUSES = [*[200] * 12, 0, 301, 399, 400, 404, 429, 499, 500, 503, 600, None]
_LATENCIES = [
    0.0,
    -0.0,
    -1.0,
    0.0004,
    0.001,
    0.5,
    1.0,
    2.0,
    4096.0,
    30_000.0,
    1e6,
    7.2e6,
    9e7,
]
_NOT_FINITE = [math.nan, math.inf, -math.inf, None]
_BURSTS = [
    datetime(1969, 12, 31, 23, 30, tzinfo=timezone.utc),
    at(days=-4, hours=23),
    *[at(days=day, hours=23) for day in range(7)],
    at(days=2, hours=9),
]


def request_log() -> list[dict]:
    rng = random.Random(1)
    rows = [_random_request(rng) for _ in range(3000)]
    rows += [_outage_request(rng) for _ in range(300)]
    rows += [request(ts=at(days=3, seconds=25 * i), status=503) for i in range(60)]
    rows += [
        request(endpoint=None, method=None, latency_ms=i // 2 - 9.0) for i in range(400)
    ]
    scanner_ids = rng.sample(range(40), 40)
    rows += [
        request(
            user_id=f"scan-{scanner_id}", endpoint=f"/gone/{i + offset}", status=404
        )
        for i, scanner_id in enumerate(scanner_ids)
        for offset in (0, 1)
        if i != 25
    ]
    rows += [request(user_id=None, endpoint=f"/gone/{i}", status=404) for i in (3, 30)]
    rows += rng.sample(rows, 100)

    delays = [-5, 0, 1, 10, 60, 600, 660, 3600, 86_400, 200_000]
    records = [
        row
        | {
            "record_id": record_id,
            "received_at": max(row["ts"] or at(), at())
            + timedelta(seconds=rng.choice(delays)),
        }
        for record_id, row in zip(rng.sample(range(-100, 10_000), len(rows)), rows)
    ]
    records += rng.choices(records, k=100) + [records[0]] * 50
    rng.shuffle(records)
    return records


def log_lines() -> list[dict]:
    rng = random.Random(2)
    edge_case_lines = [
        *[
            "",
            " \t",
            "plain text",
            "[]",
            "42",
            "null",
            "{}",
            make_json_line()[:40],
            make_json_line()[:30] + make_json_line(),
        ],
        *[
            make_json_line(status=value)
            for value in ("200", "-7", "2 00", "lost", 200.5, True, 2**31)
        ],
        *[
            make_json_line(ts=value)
            for value in ("", "soon", "2026-02-30T00:00:00Z", 1_777_000_000)
        ],
        make_json_line(status="503", latency_ms="12.50", bytes="7"),
        make_json_line(status="200", ts="soon"),
        make_json_line(bytes="-"),
        make_json_line(latency_ms="1e3"),
        make_json_line(user_id=77, upstream={"status": "x"}, tags=[1], cached=False),
    ]
    raw_lines = [
        _to_json_line(_random_request(rng)) for _ in range(1200)
    ] + edge_case_lines * 3
    rng.shuffle(raw_lines)
    shard_ids = [1, 1, 1, 2, 3, 4, 5, 6, 9]
    lines = [
        {"line_id": line_id, "shard_id": rng.choice(shard_ids), "raw_line": raw_line}
        for line_id, raw_line in enumerate(raw_lines)
    ]
    unique_date_line = {
        "line_id": -1,
        "shard_id": 2,
        "raw_line": make_json_line(ts=at(days=20)),
    }
    return [*lines, unique_date_line]


def log_shards() -> list[dict]:
    """Build shards: 2 is replaced by 3 then 4, 5 replaces an unknown ID, 7 is empty, 9 is unlisted."""
    replaced_by_shard = {1: None, 2: None, 3: 2, 4: 3, 5: 99, 6: None, 7: None}
    return [
        {
            "shard_id": shard_id,
            "file_name": f"{shard_id}.jsonl" + (".gz" if shard_id % 2 else ""),
            "collector": None,
            "delivered_at": at(days=4 + shard_id),
            "replaces_shard_id": replaced_id,
        }
        for shard_id, replaced_id in replaced_by_shard.items()
    ]


def incident_tickets() -> list[dict]:
    intervals = [
        ("api", at(hours=23), at(days=1, minutes=30)),
        ("api", at(hours=23, minutes=30), at(days=3)),
        ("web", at(days=2, hours=9), None),
        ("web", at(days=2, hours=10), at(days=2, hours=10, minutes=30)),
        ("", at(days=-30_000), at(days=30_000)),
        ("api", at(days=2), at(days=1)),
        ("api", None, at(days=5)),
        (None, at(), at(days=7)),
        ("unknown", at(), None),
    ]
    return [
        {
            "ticket_id": ticket_id,
            "service": service,
            "started_at": started_at,
            "ended_at": ended_at,
        }
        for ticket_id, (service, started_at, ended_at) in enumerate(intervals)
    ]


def _random_request(rng: random.Random) -> dict:
    step_seconds = rng.choice([1800, 60, 30, 1e-6])
    offset = timedelta(seconds=step_seconds * rng.randrange(int(7200 / step_seconds)))
    typical_latency = round(rng.lognormvariate(3, 1.5), 2)
    return {
        "ts": None if rng.random() < 0.02 else rng.choice(_BURSTS) + offset,
        "service": rng.choice(_SERVICES),
        "endpoint": rng.choice(_ENDPOINTS),
        "method": rng.choice(["GET", "GET", "GET", "GET", "get", None]),
        "status": rng.choice(_STATUSES),
        "latency_ms": rng.choice([typical_latency] * 30 + _LATENCIES + _NOT_FINITE),
        "bytes": rng.choice([0, 131_072, 5 * 2**30, rng.randrange(10**6), None]),
        "region": rng.choice(["north", "north", "south", "", " ", None]),
        "user_id": rng.choice(["bot", "bot", "", None, *[f"u{rng.randrange(60)}"] * 2]),
        "user_agent": rng.choice([*_AGENTS, None]),
    }


def _outage_request(rng: random.Random) -> dict:
    ts = at(days=2, hours=10, seconds=rng.randrange(1800))
    return _random_request(rng) | {"ts": ts, "service": "web", "status": 500}


def _to_json_line(fields: dict) -> str:
    latency = fields["latency_ms"]
    is_non_finite = latency is not None and not math.isfinite(latency)
    return make_json_line(
        **fields | {"latency_ms": json.dumps(latency) if is_non_finite else latency}
    )
