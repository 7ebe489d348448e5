"""Jobs that fit models to requests. Jobs with a cutoff return only held-out rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from logtally.models.change_points import error_rate_segments
from logtally.models.expected_latency import predict_latency
from logtally.models.failure_risk import predict_failure_risk
from logtally.models.incident_classifier import score_incident_windows
from logtally.models.latency_mixture import fit_latency_mixture
from logtally.models.traffic_forecast import forecast_traffic
from logtally.models.unusual_users import score_anomalous_users
from logtally.models.user_segments import segment_users
from logtally.sources import tables

DEFAULT_CUTOFF = date(2026, 5, 9)
DEFAULT_FORECAST_DAY = date(2026, 5, 10)


def error_rate_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each service's history at error-rate change points, without a fixed threshold."""
    return error_rate_segments(tables.requests(spark, data_dir))


def latency_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-normal mixture with a fast and a slow component to each service's latency."""
    return fit_latency_mixture(tables.requests(spark, data_dir))


def incident_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the incident probability for each service window on or after ``cutoff``."""
    tickets = tables.incident_tickets(spark, data_dir)
    return score_incident_windows(tables.requests(spark, data_dir), tickets, cutoff)


def traffic_forecast(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_FORECAST_DAY
) -> DataFrame:
    """Return forecast and actual hourly request counts per service for ``day``."""
    return forecast_traffic(tables.requests(spark, data_dir), day)


def expected_latency_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return predicted and actual latency for each request on or after ``cutoff``."""
    return predict_latency(tables.requests(spark, data_dir), cutoff)


def failure_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict server error probability from recent traffic for requests on or after ``cutoff``."""
    return predict_failure_risk(tables.requests(spark, data_dir), cutoff)


def user_segments(spark: SparkSession, data_dir: str, segments: int = 5) -> DataFrame:
    """Cluster users to distinguish casual, heavy, bulk and failing clients."""
    return segment_users(tables.requests(spark, data_dir), segments=segments)


def unusual_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per user from request timing, endpoints and errors."""
    return score_anomalous_users(tables.requests(spark, data_dir))
