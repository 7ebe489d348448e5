"""Day-ahead hourly traffic forecast."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions import clock
from logtally.functions.clock import HOUR
from logtally.operators.incidents import traffic_baseline

# Historical hourly counts are clipped to within this multiple of ``spread`` of their baseline.
OUTLIER_SIGMAS = 2

# Request count at which a service's hourly average and the global profile get equal weight.
PRIOR_REQUESTS = 200


def forecast_traffic(requests: DataFrame, day: date) -> DataFrame:
    """Return hourly ``forecast`` and ``actual`` counts on ``day`` for each non-null service.

    The forecast uses only requests before that day. It is the service's average for the hour,
    with historical spikes and drops clipped. A low-traffic service's average is mostly noise, so
    it is blended with the hourly profile of all services, scaled to that service's volume.
    """
    day_start = clock.utc_midnight(day)
    margin = OUTLIER_SIGMAS * F.col("spread")
    clipped = F.least(
        F.greatest("requests", F.col("usual") - margin), F.col("usual") + margin
    )
    service_profile = (
        traffic_baseline(requests.filter(F.col("ts") < day_start))
        .groupBy("service", "hour")
        .agg(F.avg(clipped).alias("own"), F.count("*").alias("days"))
    )
    # Small enough to broadcast: one row per hour of the day.
    global_profile = F.broadcast(
        service_profile.groupBy("hour").agg(F.sum("own").alias("everyone"))
    )
    by_service = Window.partitionBy("service")
    traffic_share = F.try_divide(
        F.sum("own").over(by_service), F.sum("everyone").over(by_service)
    )
    expected_requests = F.col("shared") * F.col("days")
    weight = expected_requests / (expected_requests + PRIOR_REQUESTS)
    actual = (
        requests.filter(clock.is_on_dates("ts", [day]))
        .groupBy("service", clock.utc_hour("ts").alias("hour"))
        .agg(F.count("*").alias("actual"))
    )
    hour_start = clock.window_start_from_index(
        clock.window_index(day_start, HOUR) + F.col("hour"), HOUR
    )
    return (
        service_profile.join(global_profile, "hour")
        .withColumn("shared", F.coalesce(F.col("everyone") * traffic_share, F.lit(0.0)))
        .join(actual, ["service", "hour"], "left")
        .select(
            hour_start.alias("window_start"),
            "service",
            F.coalesce("actual", F.lit(0)).alias("actual"),
            (weight * F.col("own") + (1 - weight) * F.col("shared")).alias("forecast"),
        )
    )
