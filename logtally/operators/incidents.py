"""Incident and anomaly detection over request time series.

Requests are first aggregated by service and time window. Later steps run on those aggregates,
so the row count per service depends on the time range rather than on traffic volume.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions import clock, measures
from logtally.functions.clock import DAY, HOUR, MINUTE, SECOND
from logtally.operators.sequences import (
    TrailingAggregate,
    assign_run_ids,
    with_trailing_aggregates,
)
from logtally.operators.timelines import window_counts
from logtally.sources.scratch import materialize

INCIDENT_WINDOW = 15 * MINUTE

# A window is bad once it reaches both BAD_WINDOW_* thresholds, and recovered when its error rate
# is below RECOVERED_WINDOW_PCT.
BAD_WINDOW_ERRORS = 3
BAD_WINDOW_PCT = 10
RECOVERED_WINDOW_PCT = 5

# Scales a median absolute deviation (MAD) to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826


def is_bad_window() -> Column:
    """Return whether a window reaches both the error count and error rate thresholds."""
    errors = F.col("errors")
    return (errors >= BAD_WINDOW_ERRORS) & (
        100 * errors >= BAD_WINDOW_PCT * F.col("requests")
    )


def incident_episodes(
    requests: DataFrame, length: timedelta = INCIDENT_WINDOW
) -> DataFrame:
    """Return one row per service and run of consecutive bad windows. An idle window ends a run."""
    window_spec = Window.partitionBy("service").orderBy("window_start")
    is_adjacent = clock.shift(F.lag("window_start").over(window_spec), length) == F.col(
        "window_start"
    )
    return (
        assign_run_ids(
            window_counts(requests, length).filter(is_bad_window()),
            window_spec,
            is_adjacent,
        )
        .groupBy("service", "run")
        .agg(
            F.min("window_start").alias("started_at"),
            clock.shift(F.max("window_start"), length).alias("ended_at"),
            *measures.sum_columns("requests", "errors"),
            F.max(measures.error_rate_pct()).alias("peak_rate_pct"),
        )
        .drop("run")
    )


def incident_alerts(counts: DataFrame) -> DataFrame:
    """Build alerts from ``window_counts`` that open on a bad window and close on a recovered one.

    Windows between the two thresholds keep the previous state (hysteresis) to prevent flapping.
    An alert's counts exclude its closing window, and ``closed_at`` is null while it is open.
    """
    window_spec = Window.partitionBy("service").orderBy("window_start")
    is_recovered = 100 * F.col("errors") < RECOVERED_WINDOW_PCT * F.col("requests")
    signal = F.when(is_bad_window(), True).when(is_recovered, False)
    is_open = F.col("is_open")
    was_open = F.col("was_open")
    states = (
        counts.withColumn("is_open", F.last(signal, ignorenulls=True).over(window_spec))
        .withColumn("was_open", F.lag("is_open").over(window_spec))
        .filter(is_open | was_open)
    )
    return (
        assign_run_ids(states, window_spec, was_open)
        .groupBy("service", "run")
        .agg(
            F.min("window_start").alias("opened_at"),
            F.max(F.when(~is_open, F.col("window_start"))).alias("closed_at"),
            F.sum(F.when(is_open, F.col("requests"))).alias("requests"),
            F.sum(F.when(is_open, F.col("errors"))).alias("errors"),
        )
        .drop("run")
    )


def error_rate_anomalies(
    requests: DataFrame,
    length: timedelta = INCIDENT_WINDOW,
    baseline: timedelta = DAY,
    min_baseline_requests: int = 100,
    z_threshold: float = 3.72,
) -> DataFrame:
    """Return windows with significantly more errors than the service's trailing rate predicts.

    The baseline rate is Laplace-smoothed. The default ``z_threshold`` corresponds to a one-sided
    p-value of 0.0001 under the normal approximation.
    """
    baseline_aggs = {
        "baseline_requests": TrailingAggregate(
            F.sum("requests"), since=baseline, until=length
        ),
        "baseline_errors": TrailingAggregate(
            F.sum("errors"), since=baseline, until=length
        ),
    }
    rate = (F.col("baseline_errors") + 1) / (F.col("baseline_requests") + 2)
    expected = F.col("requests") * rate
    return (
        with_trailing_aggregates(
            window_counts(requests, length), ["service"], baseline_aggs
        )
        .filter(F.col("baseline_requests") >= min_baseline_requests)
        .withColumn(
            "z_score", (F.col("errors") - expected) / F.sqrt(expected * (1 - rate))
        )
        .filter(F.col("z_score") > z_threshold)
    )


def latency_anomalies(
    requests: DataFrame,
    baseline: timedelta = DAY,
    min_ratio: float = 2.0,
    min_samples: int = 10,
) -> DataFrame:
    """Return windows where a service's latency is at least ``min_ratio`` times its baseline.

    Compares geometric means, which are robust to outliers, against the trailing ``baseline``
    period. Server errors are excluded because they are inherently slow and alerted on separately.
    """
    baseline_aggs = {
        f"baseline_{name}": TrailingAggregate(
            F.sum(name), since=baseline, until=INCIDENT_WINDOW
        )
        for name in ("samples", "logs")
    }
    window_stats = (
        requests.filter(measures.has_positive_latency() & ~measures.is_error())
        .groupBy(
            clock.window_start("ts", INCIDENT_WINDOW).alias("window_start"), "service"
        )
        .agg(F.count("*").alias("samples"), F.sum(F.log("latency_ms")).alias("logs"))
    )
    return (
        with_trailing_aggregates(window_stats, ["service"], baseline_aggs)
        .filter(F.least("samples", "baseline_samples") >= min_samples)
        .withColumn("typical_ms", F.exp(F.col("logs") / F.col("samples")))
        .withColumn(
            "baseline_ms", F.exp(F.col("baseline_logs") / F.col("baseline_samples"))
        )
        .withColumn("ratio", F.col("typical_ms") / F.col("baseline_ms"))
        .filter(F.col("ratio") >= min_ratio)
        .drop("logs", "baseline_logs")
    )


def hourly_traffic(requests: DataFrame) -> DataFrame:
    """Count requests per non-null service and hour, zero-filling every day with any traffic."""
    hour = clock.window_start("ts", HOUR).alias("window_start")
    counts = requests.groupBy(hour, "service").agg(F.count("*").alias("requests"))
    counts = materialize(counts, "hourly_traffic")
    active_days = counts.agg(
        F.collect_set(clock.window_index("window_start", DAY))
    ).scalar()
    first_hour = F.col("day") * 24
    time_spine = (
        counts.select("service")
        .dropna()
        .distinct()
        .withColumn("days", active_days)
        .select("service", F.explode("days").alias("day"))
        .select(
            "service", F.explode(F.sequence(first_hour, first_hour + 23)).alias("hour")
        )
        .select(
            clock.window_start_from_index(F.col("hour"), HOUR).alias("window_start"),
            "service",
        )
    )
    return time_spine.join(counts, ["window_start", "service"], "left").fillna(
        {"requests": 0}
    )


def traffic_baseline(requests: DataFrame) -> DataFrame:
    """Add ``usual``, ``mad`` and ``spread`` per service and ``hour`` of day to ``hourly_traffic``.

    The statistics are median-based, so they are robust to outliers. The spread is floored at the
    Poisson standard deviation so that small fluctuations in a stable service are not flagged.
    """
    window_spec = Window.partitionBy("service", "hour")
    return (
        hourly_traffic(requests)
        .withColumn("hour", clock.utc_hour("window_start"))
        .withColumn("usual", F.median("requests").over(window_spec))
        .withColumn(
            "mad", F.median(F.abs(F.col("requests") - F.col("usual"))).over(window_spec)
        )
        .withColumn(
            "spread",
            F.greatest(MAD_TO_SIGMA * F.col("mad"), F.sqrt("usual"), F.lit(1.0)),
        )
    )


def traffic_anomalies(requests: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Return outlier hours relative to the service's hour-of-day baseline, including idle hours."""
    return (
        traffic_baseline(requests)
        .withColumn("score", (F.col("requests") - F.col("usual")) / F.col("spread"))
        .filter(F.abs("score") > threshold)
        .drop("hour", "spread")
    )


def find_traffic_gaps(
    requests: DataFrame, longer_than: timedelta = 15 * MINUTE
) -> DataFrame:
    """Return gaps exceeding ``longer_than`` between consecutive requests per non-null service.

    Such a gap cannot fit inside a time bucket of length ``longer_than``, so only the first and
    last request of each bucket need to be sorted.
    """
    window_spec = Window.partitionBy("service").orderBy("next_seen")
    gap_micros = clock.micros_between("last_seen", "next_seen")
    return (
        requests.filter(F.col("service").isNotNull())
        .groupBy("service", clock.window_index("ts", longer_than))
        .agg(F.min("ts").alias("next_seen"), F.max("ts").alias("latest"))
        .select(
            "service", F.lag("latest").over(window_spec).alias("last_seen"), "next_seen"
        )
        .filter(gap_micros > clock.to_micros(longer_than))
        .withColumn("gap_seconds", gap_micros / clock.to_micros(SECOND))
    )


def service_error_correlation(requests: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of hourly error rates for each pair of non-null services.

    Only hours in which both services have traffic are used, and the correlation is null if either
    rate is constant. The self-join runs on hourly rates and is partially aggregated per pair
    before the shuffle, so its cost is quadratic in the number of services and independent of
    traffic volume.
    """
    hourly_counts = window_counts(requests.filter(F.col("service").isNotNull()), HOUR)

    def select_rates(suffix: str) -> DataFrame:
        rate = (F.col("errors") / F.col("requests")).alias(f"rate_{suffix}")
        return hourly_counts.select(
            "window_start", F.col("service").alias(f"service_{suffix}"), rate
        )

    both_vary = (F.min("rate_a") < F.max("rate_a")) & (
        F.min("rate_b") < F.max("rate_b")
    )
    pearson = F.try_divide(
        F.covar_pop("rate_a", "rate_b"), F.stddev_pop("rate_a") * F.stddev_pop("rate_b")
    )
    denoised_pearson = F.when(F.abs(pearson) <= 1e-9, 0.0).otherwise(pearson)
    return (
        select_rates("a")
        .join(select_rates("b"), "window_start")
        .filter(F.col("service_a") < F.col("service_b"))
        .groupBy("service_a", "service_b")
        .agg(
            F.count("*").alias("shared_hours"),
            F.when(both_vary, denoised_pearson).alias("correlation"),
        )
    )
