"""Logistic regression with a fallback for empty or single-class training sets."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.sources.scratch import cached

_MAX_LOG_ODDS = 15.0


def fit_probability(
    training_df: DataFrame,
    features: Sequence[Column],
    positives: Column,
    trials: Column,
    reg_param: float = 0.001,
) -> Column:
    """Fit to rows of ``positives`` out of ``trials`` and return a predicted probability column.

    The probability is strictly between 0 and 1, and constant for empty or single-class input.
    Uses iteratively reweighted least squares, which needs a few iterations where gradient methods
    need dozens.
    """
    examples = training_df.select(
        array_to_vector(F.array(*features)).alias("features"),
        (positives / trials).alias("label"),
        trials.cast("double").alias("weight"),
    )
    with cached(examples):
        totals = examples.agg(
            F.sum(F.col("label") * F.col("weight")), F.sum("weight")
        ).first()
        total_positives, total_trials = (value or 0 for value in totals)
        if not 0 < total_positives < total_trials:
            return F.lit((total_positives + 1) / (total_trials + 2))
        model = GeneralizedLinearRegression(
            family="binomial", weightCol="weight", regParam=reg_param, tol=1e-3
        ).fit(examples)
    terms = [
        float(coeff) * feature for coeff, feature in zip(model.coefficients, features)
    ]
    log_odds = sum(terms, F.lit(model.intercept))
    clipped_log_odds = F.greatest(
        F.least(log_odds, F.lit(_MAX_LOG_ODDS)), F.lit(-_MAX_LOG_ODDS)
    )
    return 1 / (1 + F.exp(-clipped_log_odds))
