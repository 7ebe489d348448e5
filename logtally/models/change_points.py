"""Change point detection for service error rates."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions import clock, measures
from logtally.functions.clock import HOUR
from logtally.operators.timelines import with_error_rate

# Gains within this tolerance of the maximum count as ties, and the earliest split is chosen.
_TIE_TOLERANCE = 1e-6


def error_rate_segments(requests: DataFrame, min_gain: float = 5.0) -> DataFrame:
    """Split each service's history into segments of constant error rate by binary segmentation.

    A segment is split at the point that maximizes the binomial log-likelihood, provided the gain
    exceeds ``min_gain``. Requests are pre-aggregated in Spark, so each UDF call receives only one
    service's hourly counts: at most 8,760 rows per year regardless of traffic.
    """

    # Nested so that Spark serializes it by value and executors do not need this package installed.
    def label_segments(hourly: pd.DataFrame) -> pd.DataFrame:
        hourly = hourly.sort_values("hour")
        outcomes = np.column_stack(
            [hourly["errors"], hourly["requests"] - hourly["errors"]]
        )
        cumulative = np.vstack([np.zeros(2), outcomes.cumsum(axis=0)])

        def log_likelihood(counts: np.ndarray) -> np.ndarray:
            rates = counts / counts.sum(axis=-1, keepdims=True)
            return (counts * np.log(np.where(counts > 0, rates, 1))).sum(axis=-1)

        is_change_point = np.zeros(len(hourly), dtype=np.int64)
        pending = [(0, len(hourly))]
        while pending:
            start, end = pending.pop()
            total = cumulative[end] - cumulative[start]
            left = cumulative[start + 1 : end] - cumulative[start]
            gains = (
                log_likelihood(left)
                + log_likelihood(total - left)
                - log_likelihood(total)
            )
            if len(gains) and gains.max() > min_gain:
                split = (
                    start + 1 + int(np.argmax(gains >= gains.max() - _TIE_TOLERANCE))
                )
                is_change_point[split] = 1
                pending += [(start, split), (split, end)]
        return hourly.assign(segment=is_change_point.cumsum())

    output_schema = (
        "service string, hour bigint, requests bigint, errors bigint, segment bigint"
    )
    return with_error_rate(
        requests.groupBy("service", clock.window_index("ts", HOUR).alias("hour"))
        .agg(*measures.request_counts())
        .groupBy("service")
        .applyInPandas(label_segments, output_schema)
        .groupBy("service", "segment")
        .agg(
            clock.window_start_from_index(F.min("hour"), HOUR).alias("segment_start"),
            clock.window_start_from_index(F.max("hour") + 1, HOUR).alias("segment_end"),
            *measures.sum_columns("requests", "errors"),
        )
        .drop("segment")
    )
