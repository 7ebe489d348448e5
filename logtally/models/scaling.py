"""Feature standardisation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def standardise(df: DataFrame, features: Mapping[str, Column]) -> dict[str, Column]:
    """Return each feature's z-score over ``df``, using 0 for null values and constant features."""
    stat_exprs = [
        F.struct(
            F.avg(feature), F.stddev_pop(feature), F.min(feature) < F.max(feature)
        ).alias(name)
        for name, feature in features.items()
    ]
    stats = df.agg(*stat_exprs).first()
    scaled = {}
    for name, feature in features.items():
        mean, std, has_variance = stats[name]
        scaled[name] = (
            F.coalesce((feature - mean) / std, F.lit(0.0))
            if has_variance
            else F.lit(0.0)
        )
    return scaled
