"""Incident classifier for service time windows, trained on historical tickets."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions import clock, measures
from logtally.functions.text import route_template
from logtally.models.logistic import fit_probability
from logtally.operators.core import TIMELINE_KEYS
from logtally.operators.incidents import INCIDENT_WINDOW
from logtally.operators.joins import join_lookup
from logtally.operators.sequences import TrailingAggregate, with_trailing_aggregates
from logtally.operators.tickets import join_active_tickets
from logtally.sources.scratch import materialize

# Each feature is aggregated over this many windows, ending with the one being scored.
LOOK_BACK_WINDOWS = (1, 2, 4)

# Pseudo-count of healthy requests used to smooth the features, so that one bad request in a
# low-traffic window does not look like an outage.
PRIOR_REQUESTS = 5

_SUM_COLUMNS = ("requests", "failures", "timed", "slowdown")


def score_incident_windows(
    requests: DataFrame, tickets: DataFrame, cutoff: date
) -> DataFrame:
    """Train on service windows before ``cutoff`` and return ``label`` and ``score`` for the rest.

    The label is 1 if a ticket was active at the window's start. The features are the rate of
    failed or throttled requests and the latency of non-error requests relative to their route's
    baseline, so a slowdown without errors is also detected.
    """
    is_training = F.col("window_start") < clock.utc_midnight(cutoff)
    windows = materialize(_build_window_features(requests, cutoff), "incident_windows")
    ticketed = join_active_tickets(
        windows.select(*TIMELINE_KEYS), tickets, time="window_start"
    )
    labels = ticketed.select(*TIMELINE_KEYS, F.lit(1).alias("label")).distinct()
    examples = windows.join(labels, list(TIMELINE_KEYS), "left").fillna({"label": 0})

    features = [
        F.col(f"{numerator}_{lookback}")
        / (F.col(f"{denominator}_{lookback}") + PRIOR_REQUESTS)
        for lookback in LOOK_BACK_WINDOWS
        for numerator, denominator in (("failures", "requests"), ("slowdown", "timed"))
    ]
    score = fit_probability(
        examples.filter(is_training), features, F.col("label"), F.lit(1), 0.05
    )
    return examples.filter(~is_training).select(
        *TIMELINE_KEYS, "label", score.alias("score")
    )


def _build_window_features(requests: DataFrame, cutoff: date) -> DataFrame:
    """Sum ``_SUM_COLUMNS`` over each lookback period, per non-null service and window."""
    is_latency_sample = measures.has_positive_latency() & ~measures.is_error()
    log_latency = F.when(is_latency_sample, F.log("latency_ms"))
    route_windows = materialize(
        requests.filter(F.col("service").isNotNull())
        .groupBy(
            clock.window_start("ts", INCIDENT_WINDOW).alias("window_start"),
            "service",
            route_template(F.col("endpoint")).alias("route"),
        )
        .agg(
            F.count("*").alias("requests"),
            F.count_if(measures.is_error_or_throttled(F.col("status"))).alias(
                "failures"
            ),
            F.count(log_latency).alias("timed"),
            F.sum(log_latency).alias("log_latency"),
        ),
        "route_windows",
    )
    baseline = (
        route_windows.filter(F.col("window_start") < clock.utc_midnight(cutoff))
        .groupBy("service", "route")
        .agg(F.try_divide(F.sum("log_latency"), F.sum("timed")).alias("usual"))
    )
    slowdown = F.coalesce(
        F.col("log_latency") - F.col("timed") * F.col("usual"), F.lit(0.0)
    )
    windows = (
        join_lookup(route_windows, baseline, ["service", "route"], "left")
        .withColumn("slowdown", slowdown)
        .groupBy(*TIMELINE_KEYS)
        .agg(*measures.sum_columns(*_SUM_COLUMNS))
    )
    trailing_sums = {
        f"{name}_{lookback}": TrailingAggregate(
            F.sum(name), since=(lookback - 1) * INCIDENT_WINDOW
        )
        for lookback in LOOK_BACK_WINDOWS
        for name in _SUM_COLUMNS
    }
    return with_trailing_aggregates(windows, ["service"], trailing_sums).drop(
        *_SUM_COLUMNS
    )
