"""Helpers for building small inputs and comparing results."""

import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path
from tempfile import TemporaryDirectory
from typing import NamedTuple
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logtally import schema
from logtally.session import BROADCAST_BYTES_SETTING, TASK_ROWS_SETTING

START = datetime(2026, 5, 4, tzinfo=timezone.utc)

TABLE_SCHEMAS = {
    "request_log": schema.RECORD_SCHEMA,
    "log_lines": schema.LINE_SCHEMA,
    "log_shards": schema.SHARD_SCHEMA,
    "incident_tickets": schema.TICKET_SCHEMA,
}

# Force small inputs through the large-scale code paths, with a non-UTC session time zone.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES_SETTING: 0,
    TASK_ROWS_SETTING: 7,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


def at(**offset: float) -> datetime:
    """Return ``START`` plus an offset given as ``timedelta`` keyword arguments."""
    return START + timedelta(**offset)


def request(**overrides: object) -> dict:
    """Build a request with defaults for all ten log fields, applying any overrides."""
    return {
        "ts": START,
        "service": "api",
        "endpoint": "/a",
        "method": "GET",
        "status": 200,
        "latency_ms": 10.0,
        "bytes": 100,
        "region": "north",
        "user_id": "u1",
        "user_agent": "App/1.0",
    } | overrides


def make_json_line(**overrides: object) -> str:
    """Build a ``request`` and serialize it as a JSON line."""
    return json.dumps(request(**overrides), default=datetime.isoformat)


def as_records(requests: Iterable[dict]) -> list[dict]:
    """Add a default ``record_id`` and ``received_at`` to requests that lack them."""
    return [
        {"record_id": record_id, "received_at": row["ts"] or START} | row
        for record_id, row in enumerate(requests)
    ]


def arrow_table(rows: Iterable[dict], schema_ddl: str) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(schema_ddl))
    )


def make_df(spark: SparkSession, rows: Iterable[dict], schema_ddl: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema_ddl))


def make_records_df(spark: SparkSession, requests: Iterable[dict]) -> DataFrame:
    return make_df(spark, as_records(requests), schema.RECORD_SCHEMA)


def make_lines_df(
    spark: SparkSession, lines_by_shard: Mapping[int, Iterable[str]]
) -> DataFrame:
    """Build a DataFrame of each shard's raw lines, with line IDs from 0 in input order."""
    shard_lines = [
        (shard_id, line) for shard_id, lines in lines_by_shard.items() for line in lines
    ]
    rows = [
        {"line_id": line_id, "shard_id": shard_id, "raw_line": line}
        for line_id, (shard_id, line) in enumerate(shard_lines)
    ]
    return make_df(spark, rows, schema.LINE_SCHEMA)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write the four input tables as three Parquet files each. Omitted tables are empty."""
    for name, schema_ddl in TABLE_SCHEMAS.items():
        (folder / f"{name}.parquet").mkdir()
        for part in range(3):
            part_table = arrow_table(tables.get(name, [])[part::3], schema_ddl)
            pq.write_table(
                part_table, folder / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(folder)


def list_parquet_files(folder: Path) -> list[Path]:
    """Recursively list the Parquet files under a directory, sorted by path."""
    return sorted(path for path in folder.rglob("*.parquet") if path.is_file())


def rows_written_since(folder: Path, files_before: list[Path]) -> int:
    return sum(
        pq.read_metadata(path).num_rows
        for path in set(list_parquet_files(folder)) - set(files_before)
    )


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, preserving their order and casting timestamps to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    utc_type = pa.timestamp("us", "UTC")
    fields = [
        f.with_type(utc_type) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pylist()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    return [tuple(row.values()) for row in collect_dicts(result)]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match, ignoring row order and allowing for floating-point error."""
    actual, expected = (
        sorted(
            collect_tuples(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        matches = [
            _same_value(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ]
        assert all(matches), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(name)
        return conn.sql(query).to_arrow_table()


def assert_matches_sql(actual: pa.Table, query: str, data_dir: str) -> None:
    """Assert that a job's column names, types and rows match its reference SQL query."""
    expected = run_sql(query, data_dir)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))


@contextmanager
def temporary_conf(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Override Spark session config within a block and restore it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_stages(df: DataFrame) -> Iterator:
    """Yield the JVM shuffle stages of a DataFrame that has already been collected."""
    stack = [df._jdf.queryExecution().executedPlan().finalPhysicalPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "ShuffleQueryStage":
            yield node
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(i) for i in range(node.children().size())]


class Task(NamedTuple):
    """Metrics for one task: peak execution memory and shuffle, output and input row counts."""

    stage: int
    peak_bytes: int
    rows_received: int
    rows_sent: int
    rows_written: int
    rows_read: int


@contextmanager
def capture_tasks(spark: SparkSession) -> Iterator[list[Task]]:
    """Yield a list that is populated on exit with the block's task metrics from the event log."""
    tasks, jvm, sc = [], spark._jvm, spark._jsc.sc()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "tasks", jvm.scala.Option.empty(), log_uri, conf, sc.hadoopConfiguration()
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield tasks
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, Path(log_dir, "tasks").read_bytes().splitlines()):
            if metrics := event.get("Task Metrics"):
                tasks.append(
                    Task(
                        event["Stage ID"],
                        metrics["Peak Execution Memory"],
                        metrics["Shuffle Read Metrics"]["Total Records Read"],
                        metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
                        metrics["Output Metrics"]["Records Written"],
                        metrics["Input Metrics"]["Records Read"],
                    )
                )


class Crash(Exception):
    """Simulated process crash."""


@contextmanager
def inject_crash(owner: object, name: str, after: int = 0) -> Iterator[None]:
    """Patch a function to run normally ``after`` times, then raise ``Crash`` on the next call."""
    original_fn = getattr(owner, name)
    call_counter = count()

    def crashing_wrapper(*args, **kwargs):
        if next(call_counter) == after:
            raise Crash
        return original_fn(*args, **kwargs)

    with patch.object(owner, name, crashing_wrapper):
        yield


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    exact_key = [
        repr(v) if isinstance(v, str) else str(v) for v in row if not _is_measure(v)
    ]
    return exact_key, [
        f"{v + 0.0:.6g}" if isinstance(v, float) else str(v is None) for v in row
    ]


def _is_measure(value: object) -> bool:
    return value is None or isinstance(value, float)


def _same_value(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
