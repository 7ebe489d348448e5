"""Variants of the error timeline, all derived from pre-aggregated per-window counts."""

from collections.abc import Sequence
from datetime import timedelta
from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions import clock, measures
from logtally.functions.clock import DAY, HOUR, MINUTE


def window_counts(requests: DataFrame, duration: timedelta, *keys: str) -> DataFrame:
    """Count ``requests`` and ``errors`` per ``window_start``, service and any additional keys."""
    start = clock.window_start("ts", duration).alias("window_start")
    return requests.groupBy(start, "service", *keys).agg(*measures.request_counts())


def with_error_rate(counts: DataFrame) -> DataFrame:
    """Add ``error_rate_pct``, computed from the row's own counts and never from other rates."""
    return counts.withColumn("error_rate_pct", measures.error_rate_pct())


def with_event_day(timeline: DataFrame) -> DataFrame:
    """Add ``event_day``, the UTC date of ``window_start``, used to partition stored timelines."""
    return timeline.withColumn("event_day", clock.utc_date("window_start"))


def worst_windows(
    requests: DataFrame,
    duration: timedelta = HOUR,
    limit: int = 50,
    min_requests: int = 10,
) -> DataFrame:
    """Return the top windows by error rate, among those with enough requests for a stable rate."""
    order_by = [F.desc("error_rate_pct"), F.desc("requests"), "window_start", "service"]
    counts = window_counts(requests, duration).filter(F.col("requests") >= min_requests)
    top_windows = with_error_rate(counts).orderBy(*order_by).limit(limit)
    return top_windows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def timeline_levels(
    requests: DataFrame, minutes: Sequence[int] = (1, 5, 60, 1440)
) -> DataFrame:
    """Roll up the timeline to several resolutions in a single pass over the requests."""
    resolutions = [
        F.struct(
            F.lit(window_minutes).alias("window_minutes"),
            clock.window_start("window_start", window_minutes * MINUTE).alias(
                "window_start"
            ),
        )
        for window_minutes in sorted(set(minutes))
    ]
    return with_error_rate(
        window_counts(requests, gcd(*minutes) * MINUTE)
        .select(F.inline(F.array(*resolutions)), "service", "requests", "errors")
        .groupBy("window_minutes", "window_start", "service")
        .agg(*measures.sum_columns("requests", "errors"))
    )


def sliding_error_rate(
    requests: DataFrame, minutes: int = 5, step_minutes: int = 1
) -> DataFrame:
    """Compute sliding-window error rates, pre-aggregating to avoid replicating request rows."""
    windows = F.window("window_start", f"{minutes} minutes", f"{step_minutes} minutes")
    return with_error_rate(
        window_counts(requests, gcd(minutes, step_minutes) * MINUTE)
        .groupBy(windows, "service")
        .agg(*measures.sum_columns("requests", "errors"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "service",
            "requests",
            "errors",
        )
    )


def dense_timeline(requests: DataFrame) -> DataFrame:
    """Gap-fill the per-minute timeline for each day on which a service had traffic.

    Idle minutes have a null error rate. Each active minute is exploded to cover the idle
    minutes that follow it, which avoids joining a calendar table.
    """
    minutes_per_day = DAY // MINUTE
    day_window = Window.partitionBy("service", "day").orderBy("minute")
    day_start = F.col("day") * minutes_per_day
    start = F.when(F.lag("minute").over(day_window).isNull(), day_start).otherwise(
        F.col("minute")
    )
    next_start = F.coalesce(
        F.lead("minute").over(day_window), day_start + minutes_per_day
    )
    has_traffic = F.col("emitted") == F.col("minute")
    return with_error_rate(
        window_counts(requests, MINUTE)
        .withColumn("minute", clock.window_index("window_start", MINUTE))
        .withColumn("day", clock.window_index("window_start", DAY))
        .withColumns({"first": start, "last": next_start - 1})
        .withColumn("emitted", F.explode(F.sequence("first", "last")))
        .select(
            clock.window_start_from_index(F.col("emitted"), MINUTE).alias(
                "window_start"
            ),
            "service",
            F.when(has_traffic, F.col("requests")).otherwise(0).alias("requests"),
            F.when(has_traffic, F.col("errors")).otherwise(0).alias("errors"),
        )
    )
