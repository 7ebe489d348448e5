"""Fuzz log parsing with randomly mutated synthetic lines, comparing to Python's JSON parser."""

import json
import random
import re
from collections import Counter
from datetime import datetime

import pytest

from logtally.operators import parsing, profiling
from tests.support import assert_same_rows, make_json_line, make_lines_df

JSON_TYPES = {
    str: "string",
    int: "integer",
    float: "float",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}
ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-](0\d|1[0-8])(:?[0-5]\d)?)?"
)


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(7)
    seed_lines = [
        make_json_line(
            ts="2026-05-04T09:10:11.120Z", endpoint='/é "q" \\', latency_ms=-105e-2
        ),
        make_json_line(
            ts="2026-02-28T23:59:59", user_id=None, extra={"a": [1, "}"], "b": True}
        ),
    ]
    mutated_lines = []
    for _ in range(6000):
        line = rng.choice(seed_lines)
        for _ in range(rng.choice([1, 1, 2])):
            offset = rng.randrange(len(line))
            inserted = rng.choice(["", *'{}[]":,\\.-e019 \tx'])
            line = line[:offset] + inserted + line[offset + rng.choice([0, 1, 1, 9]) :]
        mutated_lines.append(line)
    return mutated_lines


def parse_leading_json_object(line: str) -> dict | None:
    try:
        value, _ = json.JSONDecoder().raw_decode(line.lstrip())
    except json.JSONDecodeError:
        return None
    return value if isinstance(value, dict) else None


def is_valid_timestamp(value: object) -> bool:
    try:
        return bool(
            re.fullmatch(ISO_TIMESTAMP_PATTERN, str(value))
            and datetime.fromisoformat(value[:19])
        )
    except ValueError:
        return False


def outcome(line: str) -> str:
    fields = parse_leading_json_object(line)
    if fields is None or type(fields.get("latency_ms")) not in (int, float, type(None)):
        return "corrupt"
    for name, bits in (("status", 31), ("bytes", 63)):
        value = fields.get(name)
        if value is not None and not (
            type(value) is int and -(2**bits) <= value < 2**bits
        ):
            return "corrupt"
    for name in ("ts", "status"):
        if fields.get(name) is None:
            return f"missing_{name}"
    return "ok" if is_valid_timestamp(fields["ts"]) else "bad_ts"


def test_line_classification_matches_reference(spark, texts):
    classified_df = parsing.classify_lines(make_lines_df(spark, {1: texts}))
    expected = [(line, outcome(line)) for line in texts]
    assert {label for _, label in expected} == {parsing.OK, *parsing.REJECT_REASONS}
    assert_same_rows(classified_df.select("raw_line", "outcome"), expected)


def test_schema_drift_field_names_and_types_match_reference(spark, texts):
    expected = Counter(
        (name, JSON_TYPES[type(value)])
        for line in texts
        for name, value in (parse_leading_json_object(line) or {}).items()
    )
    drift_df = profiling.schema_drift(make_lines_df(spark, {1: texts}))
    assert_same_rows(
        drift_df.select("field_name", "json_type", "line_count"),
        [(*name_and_type, count) for name_and_type, count in expected.items()],
    )
