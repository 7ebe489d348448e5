"""Predict request latency to distinguish real slowdowns from changes in traffic mix."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions import clock, measures
from logtally.functions.text import route_template
from logtally.operators.joins import join_lookup
from logtally.sources.scratch import materialize, workspace

# Factors are fitted in order, each on the residuals of the previous ones.
FACTOR_KEYS = (
    ("service",),
    ("route", "method"),
    ("status",),
    ("region",),
    ("route", "size"),
)

_MAX_LOG_LATENCY = 700.0


def predict_latency(
    records: DataFrame, cutoff: date, prior_requests: float = 10.0
) -> DataFrame:
    """Train on records before ``cutoff``; return ``latency_ms`` and ``expected_ms`` for the rest.

    Each request feature, such as route, status or size bucket, contributes a multiplicative factor.
    Factors are joined as lookup tables, so route cardinality is not limited. Each factor is shrunk
    toward 1 with a pseudocount of ``prior_requests``, and defaults to 1 for unseen values. Only
    records with a finite, positive latency are included.
    """
    features = {
        name: F.col(name) for name in ("service", "method", "region", "status")
    } | {
        "route": route_template(F.col("endpoint")),
        "size": F.floor(F.log2("bytes")),
    }

    def extract_features(time_filter: Column) -> DataFrame:
        valid = records.filter(time_filter & measures.has_positive_latency())
        return (
            valid.withColumns(features)
            .select("record_id", "latency_ms", *features)
            .distinct()
        )

    is_training = F.col("ts") < clock.utc_midnight(cutoff)
    aggs = F.count("*").alias("requests"), F.sum(F.log("latency_ms")).alias("logs")
    residual_sum = F.sum(F.col("logs") - F.col("requests") * F.col("expected_log"))
    effect = (residual_sum / (F.sum("requests") + prior_requests)).alias("effect")
    with workspace() as store:
        fitted = store(
            extract_features(is_training).groupBy(*features).agg(*aggs), "combinations"
        )
        intercept = F.lit(
            fitted.agg(F.sum("logs") / F.sum("requests")).first()[0] or 0.0
        )
        fitted = fitted.withColumn("expected_log", intercept)
        predictions = extract_features(~is_training).withColumn(
            "expected_log", intercept
        )
        for keys in FACTOR_KEYS:
            effects = materialize(fitted.groupBy(*keys).agg(effect), "latency_effects")
            predictions = _add_effects(predictions, effects, keys)
            if keys != FACTOR_KEYS[-1]:
                fitted = store(_add_effects(fitted, effects, keys), "combinations")
    limit = F.lit(_MAX_LOG_LATENCY)
    expected = F.exp(F.greatest(F.least("expected_log", limit), -limit))
    return predictions.select("record_id", "latency_ms", expected.alias("expected_ms"))


def _add_effects(
    df: DataFrame, effects: DataFrame, join_keys: tuple[str, ...]
) -> DataFrame:
    adjusted_log = F.col("expected_log") + F.coalesce("effect", F.lit(0.0))
    joined = join_lookup(df, effects, join_keys, "left")
    return joined.withColumn("expected_log", adjusted_log).drop("effect")
