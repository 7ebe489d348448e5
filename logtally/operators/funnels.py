"""Session funnel analysis over an ordered list of endpoints."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions import clock, measures
from logtally.operators.joins import join_lookup
from logtally.operators.journeys import SESSION_GAP, build_partial_sessions
from logtally.operators.users import filter_signed_in
from logtally.sources.scratch import materialize, workspace

_SESSION_KEYS = ("user_id", "visit_start")
_COUNTS = ("tried", "reached", "lost_to_errors")


def journey_funnel(
    records: DataFrame, steps: Sequence[str], gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count sessions that tried, reached or were lost to errors at each step, by session start day.

    A request tries a step if it follows the request that reached the previous step, and reaches it
    with a status below 400. A session is lost to errors if it never reaches the step and an attempt
    returned a server error. Each step is one aggregation and one lookup join, so no task holds all
    requests of a long session.
    """
    if not steps:
        raise ValueError("a funnel needs at least one step")
    sort_key = F.struct("ts", "record_id")
    day = clock.utc_date("visit_start").alias("event_day")
    with workspace() as store:
        slots = store(_sessionise_slots(records, gap), "visit_slots")
        requests = filter_signed_in(
            records.filter(F.col("endpoint").isin(*steps))
        ).select(
            "user_id",
            clock.window_index("ts", gap).alias("slot"),
            "endpoint",
            "status",
            sort_key.alias("moment"),
        )
        requests = store(
            join_lookup(requests, slots, ["user_id", "slot"]), "funnel_calls"
        )

        step_numbers = F.explode(F.sequence(F.lit(1), F.lit(len(steps)))).alias("step")
        default_flags = [F.lit(False).alias(name) for name in _COUNTS]
        outcomes = [
            slots.select(day)
            .distinct()
            .select("event_day", step_numbers, *default_flags)
        ]
        prev_reached = None
        for step, endpoint in enumerate(steps, 1):
            sessions = store(
                _evaluate_step(
                    requests.filter(F.col("endpoint") == endpoint), prev_reached
                ),
                "step",
            )
            reached = F.col("reached_at").isNotNull()
            outcomes.append(
                sessions.select(
                    day, F.lit(step), F.lit(True), reached, ~reached & F.col("failed")
                )
            )
            prev_reached = sessions.filter(reached).drop("failed")
        funnel = (
            reduce(DataFrame.union, outcomes)
            .groupBy(
                "event_day",
                "step",
                F.lit(list(steps))[F.col("step") - 1].alias("endpoint"),
            )
            .agg(*[F.count_if(name).alias(name) for name in _COUNTS])
        )
        return materialize(funnel, "funnel")


def _sessionise_slots(records: DataFrame, gap: timedelta) -> DataFrame:
    """Map each user's time slots, each ``gap`` long, to the start time of their session."""
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    within_gap = F.col("session_start") <= clock.shift(
        F.lag("session_end").over(user_window), gap
    )
    return (
        build_partial_sessions(records, gap)
        .withColumn(
            "opening", F.when(within_gap, None).otherwise(F.col("session_start"))
        )
        .select(
            "user_id",
            clock.window_index("session_start", gap).alias("slot"),
            F.max("opening").over(user_window).alias("visit_start"),
        )
    )


def _evaluate_step(requests: DataFrame, prev_reached: DataFrame | None) -> DataFrame:
    """Return the first success, if any, and a server error flag per session that tried the step."""
    if prev_reached is not None:
        requests = join_lookup(requests, prev_reached, _SESSION_KEYS).filter(
            F.col("moment") > F.col("reached_at")
        )
    return requests.groupBy(*_SESSION_KEYS).agg(
        F.min(F.when(F.col("status") < 400, F.col("moment"))).alias("reached_at"),
        F.bool_or(measures.is_error()).alias("failed"),
    )
