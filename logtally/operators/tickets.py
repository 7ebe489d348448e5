"""Correlate request logs with manually recorded incident tickets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions import clock, measures
from logtally.functions.clock import DAY, MINUTE
from logtally.operators.incidents import INCIDENT_WINDOW, is_bad_window
from logtally.operators.joins import join_lookup
from logtally.operators.sequences import top_n_per_group
from logtally.operators.timelines import window_counts
from logtally.sources.scratch import materialize

SUSPECT_DIMENSIONS = ("region", "endpoint", "user_agent")


def join_active_tickets(
    df: DataFrame, tickets: DataFrame, time: str = "ts"
) -> DataFrame:
    """Range-join each row to its service's tickets active at ``time``, adding ``ticket_id``.

    Tickets are exploded into daily bins, so a row is only compared with that day's tickets. All
    days after the last ticket's start share one bin, which bounds the expansion of open tickets.
    """
    is_open = F.col("ended_at").isNull()
    valid_tickets = _filter_valid_tickets(tickets)
    start_day = clock.window_index("started_at", DAY)
    bounds = valid_tickets.agg(F.min(start_day), F.max(start_day)).first()
    first_day, last_day = (F.lit(day or 0) for day in bounds)
    end_day = F.least(clock.window_index("ended_at", DAY), last_day)
    binned_tickets = valid_tickets.withColumn(
        "_day", F.explode(F.sequence(start_day, end_day))
    )
    binned_rows = df.filter(
        F.col(time) >= clock.window_start_from_index(first_day, DAY)
    ).withColumn("_day", F.least(clock.window_index(time, DAY), last_day))
    return (
        join_lookup(binned_rows, binned_tickets, ["service", "_day"])
        .filter(F.col(time) >= F.col("started_at"))
        .filter(is_open | (F.col(time) < F.col("ended_at")))
        .select("ticket_id", *df.columns)
    )


def incident_impact(requests: DataFrame, tickets: DataFrame) -> DataFrame:
    """Count total, failed and throttled requests and affected users for each ticket."""
    failed_at = F.when(measures.is_error(), F.col("ts"))
    impact = (
        join_active_tickets(
            requests.select("ts", "service", "status", "user_id"), tickets
        )
        .groupBy("ticket_id")
        .agg(
            *measures.request_counts(),
            F.count_if(F.col("status") == measures.THROTTLED_STATUS).alias("throttled"),
            F.count_distinct(F.when(measures.is_error(), F.col("user_id"))).alias(
                "affected_users"
            ),
            F.min(failed_at).alias("first_error_at"),
            F.max(failed_at).alias("last_error_at"),
        )
    )
    return (
        tickets.select("ticket_id", "service")
        .join(impact, "ticket_id", "left")
        .fillna(0, ["requests", "errors", "throttled", "affected_users"])
    )


def incident_suspects(
    requests: DataFrame,
    tickets: DataFrame,
    dimensions: Sequence[str] = SUSPECT_DIMENSIONS,
) -> DataFrame:
    """For each ticket with errors, return the value with the most excess errors per dimension.

    Excess errors are those above the number expected from the value's share of requests.
    """
    keys = ["ticket_id", "dimension"]
    value_counts = materialize(
        join_active_tickets(
            requests.select("ts", "service", "status", *dimensions), tickets
        )
        .unpivot(["ticket_id", "status"], list(dimensions), "dimension", "suspect")
        .groupBy(*keys, "suspect")
        .agg(*measures.request_counts()),
        "suspects",
    )
    # Use decimals: count products can overflow 64 bits, and doubles would break ties arbitrarily.
    totals = value_counts.groupBy(*keys).agg(
        F.sum("requests").cast("decimal(18, 0)").alias("all_requests"),
        F.sum("errors").cast("decimal(18, 0)").alias("all_errors"),
    )
    excess_score = F.col("errors") * F.col("all_requests") - F.col("requests") * F.col(
        "all_errors"
    )
    with_totals = join_lookup(
        value_counts, totals.filter(F.col("all_errors") > 0), keys
    )
    return top_n_per_group(
        with_totals, keys, [excess_score.desc(), "suspect"], 1
    ).select(
        *keys,
        "suspect",
        "requests",
        "errors",
        (excess_score.cast("double") / F.col("all_requests")).alias("excess_errors"),
    )


def detection_delays(requests: DataFrame, tickets: DataFrame) -> DataFrame:
    """Compute each ticket's time to detect, up to the end of its first overlapping bad window.

    That is the earliest an alert could fire. ``detected_at`` is null for tickets that error
    rates miss: slowdowns, traffic gaps and false alarms.
    """
    bad_windows = window_counts(requests, INCIDENT_WINDOW).filter(is_bad_window())
    # A window overlaps a ticket if its start is in [start of the ticket's first window, ended_at).
    first_window = clock.window_start("started_at", INCIDENT_WINDOW)
    aligned_tickets = _filter_valid_tickets(tickets).withColumn(
        "started_at", first_window
    )
    detected_at = clock.shift(F.min("window_start"), INCIDENT_WINDOW)
    detections = (
        join_active_tickets(bad_windows, aligned_tickets, "window_start")
        .groupBy("ticket_id")
        .agg(F.count("*").alias("bad_windows"), detected_at.alias("detected_at"))
    )
    delay_minutes = clock.micros_between("started_at", "detected_at") / clock.to_micros(
        MINUTE
    )
    return (
        tickets.select("ticket_id", "service", "started_at")
        .join(detections, "ticket_id", "left")
        .fillna({"bad_windows": 0})
        .withColumn("minutes_to_detect", delay_minutes)
    )


def _filter_valid_tickets(tickets: DataFrame) -> DataFrame:
    """Keep tickets that have a service and a non-empty, possibly open-ended, time interval."""
    has_valid_interval = F.col("ended_at").isNull() | (
        F.col("started_at") < F.col("ended_at")
    )
    return tickets.dropna(subset=["service", "started_at"]).filter(has_valid_interval)
