"""Error budgets: the fraction of requests that an availability target allows to fail.

Thresholds are stored as fractions and compared using integer arithmetic, so floating-point
rounding never misclassifies a count that is exactly at the threshold.
"""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions import clock, measures
from logtally.functions.clock import HOUR, MINUTE
from logtally.operators.sequences import TrailingAggregate, with_trailing_aggregates
from logtally.operators.timelines import window_counts

DEFAULT_TARGET_PCT = 99


def error_budget(
    requests: DataFrame, target_pct: float = DEFAULT_TARGET_PCT
) -> DataFrame:
    """Compute daily availability and month-to-date error budget consumption per service."""
    budget = _allowed_error_rate(target_pct)
    total, errors = F.col("requests"), F.col("errors")
    mtd_window = Window.partitionBy("service", "month").orderBy("event_day")
    used_pct = _burn(
        100 * F.sum(errors).over(mtd_window), F.sum(total).over(mtd_window), budget
    )
    return (
        requests.groupBy(clock.utc_date("ts").alias("event_day"), "service")
        .agg(*measures.request_counts())
        .withColumn("month", F.trunc("event_day", "month"))
        .withColumns(
            {
                "availability_pct": measures.percent(total - errors, total),
                "target_met": errors * budget.denominator <= total * budget.numerator,
                "budget_used_pct": used_pct,
            }
        )
        .drop("month")
    )


def burn_rate_alerts(
    requests: DataFrame,
    target_pct: float = DEFAULT_TARGET_PCT,
    burn_threshold: float = 14.4,
    long_window: timedelta = HOUR,
    short_window: timedelta = 5 * MINUTE,
    min_long_requests: int = 10,
) -> DataFrame:
    """Return the minutes in which a service's burn rate reaches the threshold in both windows.

    The long window confirms that the burn is significant, and the short window that it is ongoing.
    At the default threshold, one hour consumes 2% of a 30-day budget.
    """
    budget = _allowed_error_rate(target_pct)
    alert_rate = budget * Fraction(str(burn_threshold))
    lookbacks = {"long": long_window, "short": short_window}
    trailing_sums = {
        f"{lookback}_{metric}": TrailingAggregate(
            F.sum(metric), since=duration - MINUTE
        )
        for lookback, duration in lookbacks.items()
        for metric in ("requests", "errors")
    }
    alerts = with_trailing_aggregates(
        window_counts(requests, MINUTE), ["service"], trailing_sums
    )
    for lookback in lookbacks:
        total = F.col(f"{lookback}_requests")
        errors = F.col(f"{lookback}_errors")
        alerts = alerts.filter(
            errors * alert_rate.denominator >= total * alert_rate.numerator
        )
        alerts = alerts.withColumn(f"{lookback}_burn", _burn(errors, total, budget))
    return alerts.filter(F.col("long_requests") >= min_long_requests).drop(
        "requests", "errors"
    )


def _allowed_error_rate(target_pct: float) -> Fraction:
    if not 0 <= target_pct < 100:
        raise ValueError(
            f"the availability target must be from 0 to below 100, not {target_pct}"
        )
    return 1 - Fraction(str(target_pct)) / 100


def _burn(errors: Column, requests: Column, budget: Fraction) -> Column:
    return errors * budget.denominator / (requests * budget.numerator)
