"""Incident detection and root cause analysis jobs."""

from pyspark.sql import DataFrame, SparkSession

from logtally.operators import budgets, incidents, tickets
from logtally.sources import tables


def incident_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive unhealthy 15-minute windows into incidents with a start, end and size."""
    return incidents.incident_episodes(tables.requests(spark, data_dir))


def incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed requests, throttled requests and affected users per incident ticket."""
    incident_tickets = tables.incident_tickets(spark, data_dir)
    return tickets.incident_impact(tables.requests(spark, data_dir), incident_tickets)


def incident_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the region, endpoint and client with disproportionate failures per incident ticket."""
    incident_tickets = tables.incident_tickets(spark, data_dir)
    return tickets.incident_suspects(tables.requests(spark, data_dir), incident_tickets)


def incident_detection_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which ticketed incidents the error-rate rule would have detected, and the delay."""
    incident_tickets = tables.incident_tickets(spark, data_dir)
    return tickets.detection_delays(tables.requests(spark, data_dir), incident_tickets)


def error_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 15-minute windows with errors far above the service's trailing 24-hour baseline."""
    return incidents.error_rate_anomalies(tables.requests(spark, data_dir))


def latency_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 15-minute windows with latency at least twice the trailing 24-hour baseline.

    This detects incidents that produce no errors.
    """
    return incidents.latency_anomalies(tables.requests(spark, data_dir))


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a service's traffic was unusually high or low for the time of day."""
    return incidents.traffic_anomalies(tables.requests(spark, data_dir))


def service_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find traffic gaps longer than 15 minutes, which error rates cannot reveal."""
    return incidents.find_traffic_gaps(tables.requests(spark, data_dir))


def service_error_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate hourly error rates to find services that fail together."""
    return incidents.service_error_correlation(tables.requests(spark, data_dir))


def error_budget(
    spark: SparkSession, data_dir: str, target_pct: float = budgets.DEFAULT_TARGET_PCT
) -> DataFrame:
    """Compute daily availability and monthly error budget usage per service (default SLO: 99%)."""
    return budgets.error_budget(tables.requests(spark, data_dir), target_pct=target_pct)


def burn_rate_alerts(
    spark: SparkSession, data_dir: str, target_pct: float = budgets.DEFAULT_TARGET_PCT
) -> DataFrame:
    """Find minutes in which a service's 60-minute and 5-minute burn rates were both too high."""
    return budgets.burn_rate_alerts(
        tables.requests(spark, data_dir), target_pct=target_pct
    )
