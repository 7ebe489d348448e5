"""Request latency metrics. NaN and infinite latencies are excluded throughout."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions import clock, measures
from logtally.functions.clock import DAY, HOUR, MINUTE, SECOND
from logtally.functions.measures import DEFAULT_ACCURACY, LATENCY_PERCENTILES
from logtally.operators.core import ENDPOINT_KEYS
from logtally.operators.joins import join_lookup, join_on
from logtally.operators.percentiles import (
    limit_sketch_partitions,
    nearest_rank,
    nearest_rank_percentiles,
)
from logtally.operators.sequences import top_n_per_group
from logtally.sources.scratch import materialize

_SWEEP_INTERVAL = 10 * SECOND


def timed(requests: DataFrame) -> DataFrame:
    """Return requests with a finite latency."""
    return requests.filter(measures.is_finite(F.col("latency_ms")))


def latency_timeline(
    requests: DataFrame,
    length: timedelta = 5 * MINUTE,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Compute approximate p50, p95 and p99 and exact maximum latency per service and window."""
    percentiles = measures.latency_percentiles("latency_ms", accuracy)
    return (
        timed(requests)
        .groupBy(clock.window_start("ts", length).alias("window_start"), "service")
        .agg(
            F.count("*").alias("samples"),
            *measures.split_percentiles(percentiles),
            F.max("latency_ms").alias("max_ms"),
        )
    )


def latency_histogram(requests: DataFrame, last_bucket_ms: int = 65_536) -> DataFrame:
    """Count each service's non-negative latencies in buckets starting at 0, 1, 2, 4, ... ms."""
    whole_ms = F.floor(F.least("latency_ms", F.lit(last_bucket_ms)))
    # Add 0.5 ms so floating-point error cannot put an exact power of two in the wrong bucket.
    exponent = F.floor(F.log2(whole_ms + 0.5))
    lower_ms = F.when(whole_ms == 0, 0).otherwise(F.pow(2, exponent)).cast("int")
    window_spec = Window.partitionBy("service")
    running_total = F.sum("requests").over(window_spec.orderBy("lower_ms"))
    return (
        timed(requests)
        .filter(F.col("latency_ms") >= 0)
        .groupBy("service", lower_ms.alias("lower_ms"))
        .agg(*measures.request_counts())
        .withColumn(
            "cumulative_pct",
            measures.percent(running_total, F.sum("requests").over(window_spec)),
        )
    )


def apdex_scores(requests: DataFrame, target_ms: float = 250.0) -> DataFrame:
    """Compute the Apdex score (0 to 1), which combines latency and errors, per service and day.

    A request scores 1 within ``target_ms`` and 0.5 within four times that. Slower requests and
    all server errors score 0. Other requests without a finite latency are excluded.
    """
    latency = measures.finite_latency()
    not_error = ~measures.is_error()
    return (
        requests.filter(measures.is_error() | latency.isNotNull())
        .groupBy(clock.utc_date("ts").alias("event_day"), "service")
        .agg(
            F.count("*").alias("rated"),
            F.count_if(not_error & (latency <= target_ms)).alias("satisfied"),
            F.count_if(
                not_error & (latency > target_ms) & (latency <= 4 * target_ms)
            ).alias("tolerating"),
        )
        .withColumn(
            "apdex", (F.col("satisfied") + F.col("tolerating") / 2) / F.col("rated")
        )
    )


def latency_day_over_day(requests: DataFrame) -> DataFrame:
    """Compare each endpoint's exact daily p95 of positive latencies with the prior calendar day."""
    dated = requests.filter(F.col("latency_ms") > 0).withColumn(
        "event_day", clock.utc_date("ts")
    )
    keys = ["event_day", *ENDPOINT_KEYS]
    window_spec = Window.partitionBy(*ENDPOINT_KEYS).orderBy("event_day")
    is_consecutive = F.datediff("event_day", F.lag("event_day").over(window_spec)) == 1
    return (
        nearest_rank_percentiles(dated, keys, "latency_ms", {"p95_ms": 95})
        .withColumn(
            "previous_p95_ms", F.when(is_consecutive, F.lag("p95_ms").over(window_spec))
        )
        .withColumn("ratio", F.col("p95_ms") / F.col("previous_p95_ms"))
    )


def slowest_requests(records: DataFrame, limit: int = 10) -> DataFrame:
    """Return the slowest requests per service and day, breaking ties by lowest ``record_id``."""
    keys = ["event_day", "service"]
    dated = timed(records).withColumn("event_day", clock.utc_date("ts"))
    return top_n_per_group(
        dated, keys, [F.desc("latency_ms"), "record_id"], limit
    ).select(*keys, "position", "record_id", "ts", "endpoint", "status", "latency_ms")


def tail_requests(records: DataFrame) -> DataFrame:
    """Return requests slower than the exact p99 for their endpoint and method."""
    p99 = nearest_rank_percentiles(records, ENDPOINT_KEYS, "latency_ms", {"p99_ms": 99})
    # Nothing can exceed a p99 that is also the maximum, so prune the many low-traffic endpoints.
    has_tail = nearest_rank(99) < F.col("samples")
    thresholds = materialize(p99.filter(has_tail).drop("samples"), "tail_thresholds")
    candidates = timed(records).select(
        "record_id", "ts", *ENDPOINT_KEYS, "region", "status", "latency_ms"
    )
    return join_lookup(candidates, thresholds, ENDPOINT_KEYS).filter(
        F.col("latency_ms") > F.col("p99_ms")
    )


def percentile_accuracy_audit(
    requests: DataFrame, accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """Return the exact value, approximate value and rank error per service and percentile."""
    latencies = timed(requests).select("service", "latency_ms")
    sketch = measures.latency_percentiles("latency_ms", accuracy)
    estimates = (
        limit_sketch_partitions(latencies)
        .groupBy("service")
        .agg(*measures.split_percentiles(sketch))
    )
    estimates = materialize(_unpivot_percentiles(estimates, "approx_ms"), "estimates")
    ranked = (
        join_lookup(latencies, estimates, ["service"])
        .groupBy("service", "percentile", "approx_ms")
        .agg(
            (F.count_if(F.col("latency_ms") < F.col("approx_ms")) + 1).alias(
                "first_rank"
            ),
            F.count_if(F.col("latency_ms") <= F.col("approx_ms")).alias("last_rank"),
        )
    )
    exact = nearest_rank_percentiles(
        latencies, ["service"], "latency_ms", LATENCY_PERCENTILES
    )
    target = nearest_rank(F.col("percentile"))
    rank_error = F.greatest(
        F.col("first_rank") - target, target - F.col("last_rank"), F.lit(0)
    )
    joined = join_on(
        _unpivot_percentiles(exact, "exact_ms"), ranked, ["service", "percentile"]
    )
    return joined.select(
        "service",
        "percentile",
        "samples",
        "exact_ms",
        "approx_ms",
        rank_error.alias("rank_error"),
    )


def peak_concurrency(requests: DataFrame) -> DataFrame:
    """Compute peak in-flight requests per service and hour, measured at request start times.

    Hours in which no request starts are omitted. Concurrency is a running sum of starts minus
    ends, computed within ten-second slices, then across each hour's slices, then across hours,
    so no task holds all of a service's rows. Latencies under a microsecond or over a day are
    excluded as clock errors.
    """
    deltas = _concurrency_deltas(requests).withColumns(
        {
            "peak_in_flight": F.when(F.col("started") > 0, F.col("change")),
            "peak_at": F.col("start"),
        }
    )
    hourly_spans = _merge_spans(_merge_spans(deltas, _SWEEP_INTERVAL), HOUR)
    return (
        _add_concurrency_offsets(hourly_spans, "service")
        .filter(F.col("started") > 0)
        .select(
            F.col("start").alias("window_start"),
            "service",
            "started",
            "peak_in_flight",
            "peak_at",
        )
    )


def _unpivot_percentiles(df: DataFrame, value_col: str) -> DataFrame:
    structs = [
        F.struct(F.lit(percentile).alias("percentile"), F.col(name).alias(value_col))
        for name, percentile in LATENCY_PERCENTILES.items()
    ]
    return df.select("*", F.inline(F.array(*structs))).drop(*LATENCY_PERCENTILES)


def _concurrency_deltas(requests: DataFrame) -> DataFrame:
    """Count request starts and the net change in concurrency per service and timestamp."""
    duration_micros = F.floor(F.col("latency_ms") * 1000 + 0.5)
    end_ts = F.timestamp_micros(F.unix_micros("ts") + duration_micros)
    events = F.array(
        F.struct(F.col("ts").alias("start"), F.lit(1).alias("change")),
        F.struct(end_ts.alias("start"), F.lit(-1).alias("change")),
    )
    return (
        requests.filter(
            F.col("latency_ms").between(0.001, DAY / timedelta(milliseconds=1))
        )
        .select("service", F.inline(events))
        .groupBy("service", "start")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("started"),
        )
    )


def _add_concurrency_offsets(spans: DataFrame, *keys: str) -> DataFrame:
    """Offset each span's peak by the requests still in flight from preceding spans."""
    offset = F.sum("change").over(Window.partitionBy(*keys).orderBy("start")) - F.col(
        "change"
    )
    return spans.withColumn("peak_in_flight", F.col("peak_in_flight") + offset)


def _merge_spans(spans: DataFrame, length: timedelta) -> DataFrame:
    """Roll spans up into longer ones. A span's peak is relative to the concurrency at its start."""
    bucketed = spans.withColumn("merged", clock.window_start("start", length))
    peak_sort_key = F.when(
        F.col("started") > 0,
        F.struct((-F.col("peak_in_flight")).alias("depth"), "peak_at"),
    )
    return (
        _add_concurrency_offsets(bucketed, "service", "merged")
        .groupBy("service", F.col("merged").alias("start"))
        .agg(
            *measures.sum_columns("change", "started"),
            F.max("peak_in_flight").alias("peak_in_flight"),
            F.min(peak_sort_key)["peak_at"].alias("peak_at"),
        )
    )
