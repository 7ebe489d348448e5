"""Per-user usage and request rate metrics. An empty string is a valid ``user_id``."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions import clock, measures
from logtally.functions.clock import MINUTE

RATE_LIMITS = (2, 5, 10, 30, 100, 1000)

_SPANS_PER_SLICE = 4


def filter_signed_in(requests: DataFrame) -> DataFrame:
    """Keep requests with a non-null ``user_id``."""
    return requests.filter(F.col("user_id").isNotNull())


def user_daily_usage(requests: DataFrame) -> DataFrame:
    """Aggregate daily usage per user for quotas and support. Anonymous requests form one group."""
    return requests.groupBy(clock.utc_date("ts").alias("event_day"), "user_id").agg(
        *measures.request_counts(),
        F.count_if(measures.is_client_error()).alias("client_errors"),
        F.sum("bytes").alias("total_bytes"),
        F.count_distinct("endpoint").alias("endpoints"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def daily_active_users(requests: DataFrame) -> DataFrame:
    """Compute exact daily counts of active, new and returning users, and users with errors.

    A returning user is one who was also active on the previous day.
    """
    previous_day = F.lag("event_day").over(
        Window.partitionBy("user_id").orderBy("event_day")
    )
    return (
        filter_signed_in(requests)
        .groupBy("user_id", clock.utc_date("ts").alias("event_day"))
        .agg(F.bool_or(measures.is_error()).alias("met_error"))
        .withColumn("days_away", F.datediff("event_day", previous_day))
        .groupBy("event_day")
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(F.col("days_away").isNull()).alias("new_users"),
            F.count_if(F.col("days_away") == 1).alias("returning_users"),
            F.count_if("met_error").alias("users_with_errors"),
        )
    )


def user_peak_rates(requests: DataFrame, span: timedelta = MINUTE) -> DataFrame:
    """Return each user's peak request count within a ``span``, and when it first occurred.

    A span may start at any request. To limit skew, each user's requests are partitioned into
    time slices, each with a copy of the following span. A span's count is the difference of two
    running sums, because a sliding frame would recompute every span, which is quadratic in the
    request rate.
    """
    slice_duration = span * _SPANS_PER_SLICE
    current_slice = clock.window_index("ts", slice_duration)
    first_slice = clock.window_index(clock.shift("ts", -span), slice_duration)
    slice_window = Window.partitionBy("user_id", "slice").orderBy("instant")
    before_start = slice_window.rangeBetween(Window.unboundedPreceding, -1)
    before_end = slice_window.rangeBetween(
        Window.unboundedPreceding, clock.to_micros(span) - 1
    )
    preceding_count = F.coalesce(F.sum("requests").over(before_start), F.lit(0))
    peak = F.min(F.struct((-F.col("in_span")).alias("depth"), "ts"))
    return (
        filter_signed_in(requests)
        .groupBy("user_id", "ts")
        .agg(F.count("*").alias("requests"))
        .withColumn("instant", F.unix_micros("ts"))
        .withColumn("slice", F.explode(F.sequence(first_slice, current_slice)))
        .withColumn("in_span", F.sum("requests").over(before_end) - preceding_count)
        .filter(F.col("slice") == current_slice)
        .groupBy("user_id")
        .agg(
            *measures.sum_columns("requests"),
            F.max("in_span").alias("peak_requests"),
            peak["ts"].alias("peak_start"),
        )
    )


def rate_limit_impact(
    requests: DataFrame, limits: Sequence[int] = RATE_LIMITS
) -> DataFrame:
    """Count the requests each candidate per-user limit would reject in fixed one-minute windows.

    Nearly all user-minutes are under every limit and are filtered out before the second shuffle.
    A limit that rejects nothing gets a row of zeros.
    """
    excess_requests = F.col("requests") - F.col("limit_per_minute")
    candidates = F.explode(F.lit(sorted(set(limits))).cast("array<int>")).alias(
        "limit_per_minute"
    )
    impact = (
        filter_signed_in(requests)
        .groupBy("user_id", clock.window_index("ts", MINUTE))
        .agg(F.count("*").alias("requests"))
        .select("user_id", "requests", candidates)
        .filter(excess_requests > 0)
        .groupBy("limit_per_minute")
        .agg(
            F.sum(excess_requests).alias("refused_requests"),
            F.count("*").alias("user_minutes"),
            F.count_distinct("user_id").alias("users"),
        )
    )
    all_limits = requests.sparkSession.range(1).select(candidates)
    return all_limits.join(impact, "limit_per_minute", "left").fillna(0)
