"""Latency mixture model with a fast and a slow component, such as cache hits and misses."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions import measures
from logtally.operators.joins import make_lookup_joiner, estimate_size_bytes
from logtally.sources.scratch import materialize, release

# Prevents a component from collapsing onto a single frequent value.
MIN_VARIANCE = 0.01

_COMPONENTS = (0, 1)
_POWERS = (0, 1, 2)
_PASSES_PER_CHECKPOINT = 5


def fit_latency_mixture(
    requests: DataFrame, num_iter: int = 20, min_samples: int = 30
) -> DataFrame:
    """Fit a two-component log-normal mixture to each service's positive latencies.

    Component 0 starts one standard deviation below the mean and component 1 above it. All
    services are fitted together by expectation-maximisation: each iteration joins the current
    models to the distinct latencies and aggregates each component's responsibilities.
    """
    latency_counts = materialize(
        requests.filter(measures.has_positive_latency())
        .groupBy("service", F.log("latency_ms").alias("x"))
        .agg(F.count("*").alias("n")),
        "log_latencies",
    )
    models = materialize(
        _initialise_model(latency_counts).filter(F.col("samples") >= min_samples),
        "mixtures",
    )
    join_latencies = make_lookup_joiner(
        latency_counts, ["service"], estimate_size_bytes(models)
    )
    coeffs = _log_odds_coefficients()
    e_step = _e_step()
    m_step = _m_step()
    checkpoint = models
    for iteration in range(1, num_iter + 1):
        weighted = join_latencies(
            models.select("service", *coeffs), "inner"
        ).withColumns(e_step)
        models = weighted.groupBy("service").agg(*m_step)
        if iteration % _PASSES_PER_CHECKPOINT == 0:
            models = materialize(models, "mixtures")
            release(checkpoint)
            checkpoint = models
    components = [
        F.struct(
            F.lit(k).alias("component"),
            "samples",
            F.col(f"weight_{k}").alias("weight"),
            F.exp(f"mean_{k}").alias("median_ms"),
            F.sqrt(f"variance_{k}").alias("sigma"),
        )
        for k in _COMPONENTS
    ]
    return models.select("service", F.inline(F.array(*components)))


def _component_params(
    k: int, weight: Column, mean: Column, variance: Column
) -> list[Column]:
    return [
        weight.alias(f"weight_{k}"),
        F.coalesce(mean, F.lit(0.0)).alias(f"mean_{k}"),
        F.greatest(variance, F.lit(MIN_VARIANCE)).alias(f"variance_{k}"),
    ]


def _weighted_moments(weight: Column) -> tuple[Column, Column]:
    """Return aggregates for the weighted mean and variance of ``x``; null if weights sum to 0."""
    x = F.col("x")
    mean = F.try_divide(F.sum(weight * x), F.sum(weight))
    return mean, F.try_divide(F.sum(weight * x * x), F.sum(weight)) - F.pow(mean, 2)


def _initialise_model(latency_counts: DataFrame) -> DataFrame:
    mean, variance = _weighted_moments(F.col("n"))
    variance = F.when(F.count("*") > 1, F.greatest(variance, F.lit(0.0))).otherwise(0.0)
    return latency_counts.groupBy("service").agg(
        F.sum("n").alias("samples"),
        *_component_params(0, F.lit(0.5), mean - F.sqrt(variance), variance),
        *_component_params(1, F.lit(0.5), mean + F.sqrt(variance), variance),
    )


def _log_odds_coefficients() -> list[Column]:
    """Return the log odds of component 1 versus 0 as coefficients of a quadratic in ``x``."""

    def log_density_terms(k: int) -> list[Column]:
        mean = F.col(f"mean_{k}")
        variance = F.col(f"variance_{k}")
        log_scale = F.coalesce(
            F.log(F.col(f"weight_{k}") / F.sqrt(variance)), F.lit(-math.inf)
        )
        return [
            log_scale - mean * mean / (2 * variance),
            mean / variance,
            -0.5 / variance,
        ]

    fast_terms, slow_terms = map(log_density_terms, _COMPONENTS)
    return [
        (slow_terms[power] - fast_terms[power]).alias(f"term_{power}")
        for power in _POWERS
    ]


def _e_step() -> dict[str, Column]:
    """Return each component's responsibility for a latency, weighted by its request count ``n``."""
    x, n = F.col("x"), F.col("n")
    log_odds = F.col("term_0") + x * (F.col("term_1") + x * F.col("term_2"))
    return {"share_0": n / (1 + F.exp(log_odds)), "share_1": n / (1 + F.exp(-log_odds))}


def _m_step() -> list[Column]:
    """Return aggregates that re-estimate the model parameters from the responsibilities."""
    estimates = [F.sum("n").alias("samples")]
    for k in _COMPONENTS:
        share = F.col(f"share_{k}")
        estimates += _component_params(
            k, F.sum(share) / F.sum("n"), *_weighted_moments(share)
        )
    return estimates
