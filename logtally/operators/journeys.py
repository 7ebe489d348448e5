"""User journey analysis: sessions, endpoint transitions and retry chains.

A single service account can send a third of all requests. To avoid skew, no window partition
spans all of a user's raw requests: they are processed in chunks and merged at the boundaries.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from logtally.functions import clock, measures
from logtally.functions.clock import MINUTE
from logtally.operators.joins import join_lookup
from logtally.operators.sequences import assign_run_ids, sort_balanced
from logtally.operators.users import filter_signed_in
from logtally.session import get_max_task_rows
from logtally.sources.scratch import materialize

SESSION_GAP = 30 * MINUTE

_CALL_KEYS = ("user_id", "endpoint", "method")
_RETRY_DELAYS_PER_SLICE = 4
_BLOCKS_PER_TASK = 32


def build_partial_sessions(
    requests: DataFrame, pause: timedelta, *extra_aggs: Column
) -> DataFrame:
    """Aggregate requests per user and ``pause``-long time bucket, which cannot span sessions."""
    return (
        filter_signed_in(requests)
        .groupBy("user_id", clock.window_index("ts", pause).alias("slot"))
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            *measures.request_counts(),
            *extra_aggs,
        )
        .drop("slot")
    )


def merge_sessions(
    sessions: DataFrame, pause: timedelta, *extra_aggs: Column
) -> DataFrame:
    """Merge each user's full or partial sessions that overlap or are at most ``pause`` apart."""
    window_spec = Window.partitionBy("user_id").orderBy("session_start")
    prev_end = F.max("session_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        assign_run_ids(
            sessions,
            window_spec,
            F.col("session_start") <= clock.shift(prev_end, pause),
        )
        .groupBy("user_id", "run")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *measures.sum_columns("requests", "errors"),
            *extra_aggs,
        )
        .drop("run")
    )


def user_sessions(records: DataFrame, pause: timedelta = SESSION_GAP) -> DataFrame:
    """Return each user's sessions with their entry and exit endpoints.

    A session ends only after a gap longer than ``pause``. ``record_id`` breaks timestamp ties.
    """
    event = F.struct("ts", "record_id", "endpoint")
    partials = build_partial_sessions(
        records, pause, F.min(event).alias("entry"), F.max(event).alias("exit")
    )
    return merge_sessions(
        partials.withColumns(
            {"entry": F.col("entry.endpoint"), "exit": F.col("exit.endpoint")}
        ),
        pause,
        F.min_by("entry", "session_start").alias("entry_endpoint"),
        F.max_by("exit", "session_end").alias("exit_endpoint"),
    )


def endpoint_transitions(
    records: DataFrame, pause: timedelta = SESSION_GAP
) -> DataFrame:
    """Count total and failed transitions between each pair of endpoints within sessions.

    Requests are globally sorted and split into equal-sized blocks. Transitions within a block
    are counted directly, and each block's first and last rows are kept to find cross-block
    transitions. Duplicate records do not count as transitions.
    """
    calls = records.dropna(subset=["user_id", "endpoint"]).select(
        "user_id", "ts", "record_id", "endpoint", measures.is_error().alias("is_error")
    )
    block_size = max(get_max_task_rows(records.sparkSession) // _BLOCKS_PER_TASK, 3)
    block_id = F.call_function("div", F.col("place"), F.lit(block_size))
    block_window = Window.partitionBy("block").orderBy("place")
    is_boundary = F.col("opens_block") | F.col("closes_block")
    boundary_row = F.when(
        is_boundary, F.struct("place", "opens_block", *calls.columns)
    ).alias("end_row")
    count_aggs = [
        F.count("*").alias("transitions"),
        F.count_if("is_error").alias("failed"),
    ]
    within_block = materialize(
        sort_balanced(calls, ["user_id", "ts", "record_id"])
        .withColumn("block", block_id)
        .withColumns(
            {
                "from_endpoint": _previous_endpoint(block_window, pause),
                "opens_block": F.lag("place").over(block_window).isNull(),
                "closes_block": F.lead("place").over(block_window).isNull(),
            }
        )
        .groupBy("from_endpoint", "endpoint", boundary_row)
        .agg(*count_aggs),
        "transitions",
    )
    user_window = Window.partitionBy("user_id").orderBy("place")
    cross_block = (
        within_block.filter(F.col("end_row").isNotNull())
        .select("end_row.*")
        .withColumn("from_endpoint", _previous_endpoint(user_window, pause))
        .filter("opens_block")
        .groupBy("from_endpoint", "endpoint")
        .agg(*count_aggs)
    )
    transitions = (
        within_block.drop("end_row")
        .unionByName(cross_block)
        .dropna(subset=["from_endpoint"])
    )
    counts = transitions.groupBy(
        "from_endpoint", F.col("endpoint").alias("to_endpoint")
    ).agg(*measures.sum_columns("transitions", "failed"))
    outgoing_totals = transitions.groupBy("from_endpoint").agg(
        F.sum("transitions").alias("leaving")
    )
    return (
        join_lookup(counts, outgoing_totals, ["from_endpoint"])
        .withColumn("share", F.col("transitions") / F.col("leaving"))
        .drop("leaving")
    )


def retry_chains(requests: DataFrame, max_delay: timedelta = MINUTE) -> DataFrame:
    """Return chains of calls a user repeated within ``max_delay`` of a failed or throttled one.

    Calls with the same timestamp count as one attempt with the highest status. Chains are first
    built within short time slices, then merged where they may cross a slice boundary.
    """
    slice_length = max_delay * _RETRY_DELAYS_PER_SLICE
    attempts = (
        _calls_near_failures(requests, max_delay)
        .groupBy(*_CALL_KEYS, F.col("ts").alias("first_ts"))
        .agg(F.max("status").alias("final_status"))
        .withColumns({"last_ts": F.col("first_ts"), "attempts": F.lit(1)})
    )
    partials = _merge_retry_chains(
        attempts, clock.window_index("first_ts", slice_length), max_delay
    )

    near_start = clock.window_index(
        clock.shift("first_ts", -max_delay), slice_length
    ) < F.col("part")
    near_end = clock.window_index(
        clock.shift("last_ts", max_delay), slice_length
    ) > F.col("part")
    is_boundary = (near_start & (F.col("run") == 1)) | (
        near_end & measures.is_error_or_throttled(F.col("final_status"))
    )
    has_retries = F.col("attempts") > 1
    # At most two partial chains per slice are at a boundary. Each complete chain gets its own
    # window partition.
    chains = _merge_retry_chains(
        partials.filter(is_boundary | has_retries),
        F.when(~is_boundary, F.col("first_ts")),
        max_delay,
    )
    return (
        chains.filter(has_retries)
        .drop("part", "run")
        .withColumn("recovered", F.col("final_status") < 400)
    )


def _previous_endpoint(window_spec: WindowSpec, pause: timedelta) -> Column:
    """Return the previous row's endpoint if it is a different request in the same session."""
    is_same_session = (
        (F.lag("user_id").over(window_spec) == F.col("user_id"))
        & (F.lag("record_id").over(window_spec) != F.col("record_id"))
        & (F.col("ts") <= clock.shift(F.lag("ts").over(window_spec), pause))
    )
    return F.when(is_same_session, F.lag("endpoint").over(window_spec))


def _calls_near_failures(requests: DataFrame, max_delay: timedelta) -> DataFrame:
    """Filter to failed or throttled calls and their possible retries, so most calls skip the sort.

    Calls are matched on a hash of their key and time bucket. Collisions are harmless: they only
    let through calls that belong to no chain.
    """
    calls = requests.dropna(subset=list(_CALL_KEYS)).select(*_CALL_KEYS, "ts", "status")
    bucket = clock.window_index("ts", max_delay)
    current_hash, next_hash = (
        F.xxhash64(*_CALL_KEYS, bucket + offset) for offset in (0, 1)
    )
    failures = calls.filter(measures.is_error_or_throttled(F.col("status")))
    failure_hashes = failures.select(
        F.explode(F.array(current_hash, next_hash)).alias("slot")
    ).distinct()
    return join_lookup(
        calls.withColumn("slot", current_hash),
        materialize(failure_hashes, "troubled"),
        ["slot"],
        "semi",
    )


def _merge_retry_chains(
    chains: DataFrame, partition_key: Column, max_delay: timedelta
) -> DataFrame:
    """Merge each partial chain into the one it retries, per call key and ``partition_key``."""
    window_spec = Window.partitionBy(*_CALL_KEYS, "part").orderBy("first_ts")
    follows_failure = measures.is_error_or_throttled(
        F.lag("final_status").over(window_spec)
    )
    deadline = clock.shift(F.lag("last_ts").over(window_spec), max_delay)
    is_retry = follows_failure & (F.col("first_ts") <= deadline)
    return (
        assign_run_ids(chains.withColumn("part", partition_key), window_spec, is_retry)
        .groupBy(*_CALL_KEYS, "part", "run")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            *measures.sum_columns("attempts"),
            F.max_by("final_status", "last_ts").alias("final_status"),
        )
    )
