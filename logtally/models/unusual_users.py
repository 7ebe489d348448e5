"""Behavioural anomaly detection for bots and abuse that request volume alone would miss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions import clock, measures
from logtally.functions.clock import MINUTE
from logtally.functions.text import route_template
from logtally.models.scaling import standardise
from logtally.operators.joins import join_lookup
from logtally.operators.users import filter_signed_in
from logtally.sources.scratch import materialize

# Pseudo-count of normal requests used to smooth rates, so that a user with a single anomalous
# request does not rank first.
PRIOR_REQUESTS = 5


def score_anomalous_users(requests: DataFrame) -> DataFrame:
    """Return each user's anomaly ``score``, its signals, and the strongest as ``main_signal``.

    Each signal is a z-score across users:

    - ``bursts``: many requests within single minutes.
    - ``sleepless``: activity spread evenly over all hours of the day.
    - ``rare_paths``: calls to routes that few other users call.
    - ``client_errors`` and ``server_errors``: a high rate of 4xx or 5xx responses, respectively.

    The score is the L2 norm of the positive signals, so below-average signals do not contribute.
    """
    signed_in = filter_signed_in(requests)
    profile = materialize(
        _route_and_error_features(signed_in).join(
            _timing_features(signed_in), "user_id"
        ),
        "user_profile",
    )
    smoothed_count = F.col("requests") + PRIOR_REQUESTS
    signals = standardise(
        profile,
        {
            "bursts": F.log(F.col("crowding") / F.col("requests")),
            "sleepless": F.col("effective_hours"),
            "rare_paths": F.col("rarity") / smoothed_count,
            "client_errors": F.col("client_errors") / smoothed_count,
            "server_errors": F.col("server_errors") / smoothed_count,
        },
    )
    positive_signals = [F.greatest(name, F.lit(0.0)) for name in signals]
    top_signal = F.greatest(
        *[
            F.struct(F.col(name).alias("size"), F.lit(name).alias("name"))
            for name in signals
        ]
    )
    return profile.withColumns(signals).select(
        "user_id",
        "requests",
        F.sqrt(sum(signal * signal for signal in positive_signals)).alias("score"),
        F.when(top_signal["size"] > 0, top_signal["name"]).alias("main_signal"),
        *signals,
    )


def _timing_features(requests: DataFrame) -> DataFrame:
    """Compute each user's sum of squared per-minute request counts and hour-of-day perplexity."""
    minutes = F.col("minutes")
    entropy = F.log(F.sum(minutes)) - F.sum(minutes * F.log(minutes)) / F.sum(minutes)
    return (
        requests.groupBy("user_id", clock.window_start("ts", MINUTE).alias("minute"))
        .agg(F.pow(F.count("*"), 2).alias("crowding"))
        .groupBy("user_id", clock.utc_hour("minute"))
        .agg(F.count("*").alias("minutes"), *measures.sum_columns("crowding"))
        .groupBy("user_id")
        .agg(*measures.sum_columns("crowding"), F.exp(entropy).alias("effective_hours"))
    )


def _route_and_error_features(requests: DataFrame) -> DataFrame:
    """Compute request counts, error counts and total route rarity per user.

    Rarity is based on distinct users per route, so a bot's request volume cannot skew it.
    """
    user_routes = materialize(
        requests.groupBy(
            "user_id", route_template(F.col("endpoint")).alias("route")
        ).agg(*measures.health_counts()),
        "user_routes",
    )
    route_rarity = user_routes.groupBy("route").agg(
        (1 / F.sqrt(F.count("*"))).alias("rarity")
    )
    return (
        join_lookup(user_routes, route_rarity, ["route"])
        .groupBy("user_id")
        .agg(
            *measures.sum_columns("requests", "client_errors", "server_errors"),
            F.sum(F.col("requests") * F.col("rarity")).alias("rarity"),
        )
    )
