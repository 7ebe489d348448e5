"""Error predicates and metric expressions shared across tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTES_PER_MEBIBYTE = 1024 * 1024
THROTTLED_STATUS = 429
NOT_FOUND_STATUS = 404

# Reported latency percentiles, keyed by output column name.
LATENCY_PERCENTILES = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}

# An approximate percentile over n values has a rank error of at most n / accuracy.
DEFAULT_ACCURACY = 10_000

_STABLE_DECIMALS = 9


def is_error(status: Column | None = None) -> Column:
    """Check for a server error: any status of 500 or above, including nonstandard codes."""
    return (F.col("status") if status is None else status) >= 500


def is_error_or_throttled(status: Column) -> Column:
    """Check for a retryable service-side failure: a server error or throttling."""
    return is_error(status) | (status == THROTTLED_STATUS)


def is_client_error() -> Column:
    """Check for a client error: any 4xx status, including throttling."""
    return F.col("status").between(400, 499)


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_latency() -> Column:
    """Return the latency, or null if it is NaN or infinite."""
    return F.when(is_finite(F.col("latency_ms")), F.col("latency_ms"))


def non_nan_latency() -> Column:
    """Return the latency, or null if it is NaN and cannot be meaningfully ranked."""
    return F.when(~F.isnan("latency_ms"), F.col("latency_ms"))


def has_positive_latency() -> Column:
    """Check that the latency is positive and finite, so its logarithm is defined."""
    return (F.col("latency_ms") > 0) & is_finite(F.col("latency_ms"))


def request_counts() -> list[Column]:
    """Return the ``requests`` and ``errors`` count aggregates."""
    return [F.count("*").alias("requests"), F.count_if(is_error()).alias("errors")]


def health_counts() -> list[Column]:
    """Return the ``requests``, ``server_errors`` and ``client_errors`` count aggregates."""
    return [
        F.count("*").alias("requests"),
        F.count_if(is_error()).alias("server_errors"),
        F.count_if(is_client_error()).alias("client_errors"),
    ]


def sum_columns(*names: str) -> list[Column]:
    """Return sum aggregates that preserve column names, for rolling up finer-grained counts."""
    return [F.sum(name).alias(name) for name in names]


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(100 * part, total)


def error_rate_pct(decimals: int = 2) -> Column:
    """Return ``errors`` as a percentage of ``requests``, rounded half up."""
    return F.round(percent(F.col("errors"), F.col("requests")), decimals)


def rounded_mean(value: Column | str, decimals: int) -> Column:
    """Compute the mean, rounded half up independently of summation order.

    Floating-point error depends on that order and could otherwise flip the rounding of a tie.
    """
    return F.round(F.round(F.avg(value), _STABLE_DECIMALS), decimals)


def mebibytes_served() -> Column:
    """Sum ``bytes`` in MiB, casting to double to avoid overflow on extreme values."""
    return F.sum(F.col("bytes").cast("double")) / BYTES_PER_MEBIBYTE


def latency_percentiles(
    latency: Column | str, accuracy: int = DEFAULT_ACCURACY
) -> Column:
    """Approximate the reported percentiles from a single sketch, without interpolation."""
    quantiles = [percentile / 100 for percentile in LATENCY_PERCENTILES.values()]
    return F.percentile_approx(latency, quantiles, accuracy)


def split_percentiles(values: Column) -> list[Column]:
    """Split an array of the reported latency percentiles into named columns."""
    return [values[index].alias(name) for index, name in enumerate(LATENCY_PERCENTILES)]
