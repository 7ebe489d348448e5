"""Predict a request's failure probability from the information available when it arrives."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions import clock, measures
from logtally.functions.clock import MINUTE
from logtally.functions.text import parse_user_agent, route_template
from logtally.models.logistic import fit_probability
from logtally.operators.joins import join_lookup
from logtally.session import shuffle_partitions
from logtally.sources.scratch import materialize

LOOK_BACK_MINUTES = (3, 15, 60)

# An incident may affect a whole service, or only a single value of one of these dimensions.
DIMENSIONS = ("region", "route", "client")

# To handle sparse traffic, service error rates are smoothed toward the baseline, and per-dimension
# rates toward the service rate, with a pseudocount of PRIOR_REQUESTS.
BASELINE_ERROR_RATE = 0.01
PRIOR_REQUESTS = 4

_BLOCK_MINUTES = 240
_CELL_KEYS = ("minute", "service", *DIMENSIONS)
_SERVICE_SCOPE = "all"


def predict_failure_risk(records: DataFrame, cutoff: date) -> DataFrame:
    """Train on records before ``cutoff``; return ``is_error`` and ``risk`` for the rest.

    Features are the error rates of similar requests over the preceding full minutes, excluding the
    current minute to prevent target leakage. Requests with the same minute, service and dimension
    values have identical features, so they are trained on and scored as one weighted cell.
    """
    requests = materialize(_prepare_requests(records), "calls")
    cells = requests.groupBy(*_CELL_KEYS).agg(*measures.request_counts())
    rolling_counts = materialize(_with_recent_counts(cells), "evidence")
    is_training = F.col("minute") < clock.window_index(
        clock.utc_midnight(cutoff), MINUTE
    )
    risk = fit_probability(
        rolling_counts.filter(is_training),
        _features(),
        F.col("errors"),
        F.col("requests"),
    )
    predictions = rolling_counts.filter(~is_training).select(
        *_CELL_KEYS, risk.alias("risk")
    )
    return join_lookup(requests.filter(~is_training), predictions, _CELL_KEYS).select(
        "record_id", measures.is_error().cast("int").alias("is_error"), "risk"
    )


def _prepare_requests(records: DataFrame) -> DataFrame:
    """Return deduplicated records with their status and cell keys."""
    key_columns = {
        "minute": clock.window_index("ts", MINUTE),
        "route": route_template(F.col("endpoint")),
        "client": F.concat_ws("/", *parse_user_agent(F.col("user_agent")).values()),
    }
    return (
        records.withColumns(key_columns)
        .select("record_id", "status", *_CELL_KEYS)
        .distinct()
    )


def _with_recent_counts(cells: DataFrame) -> DataFrame:
    """Add ``<scope>_requests_<minutes>`` and ``<scope>_errors_<minutes>`` to every cell.

    A single shuffle partitions by service and time block, replicating the lookback period into each
    block. Each scope then needs only an extra sort, and each count is a difference of running sums.
    """
    source_block = F.floor(F.col("minute") / _BLOCK_MINUTES)
    last_block = F.floor((F.col("minute") + max(LOOK_BACK_MINUTES)) / _BLOCK_MINUTES)

    def running_sum(metric: str, scope: str, minutes_ago: int) -> Column:
        keys = [] if scope == _SERVICE_SCOPE else [scope]
        window = Window.partitionBy("service", "block", *keys).orderBy("minute")
        total = F.sum(metric).over(
            window.rangeBetween(Window.unboundedPreceding, -minutes_ago)
        )
        return F.coalesce(total, F.lit(0))

    rolling_counts = {
        f"{scope}_{metric}_{minutes}": running_sum(metric, scope, 1)
        - running_sum(metric, scope, minutes + 1)
        for scope in (_SERVICE_SCOPE, *DIMENSIONS)
        for metric in ("requests", "errors")
        for minutes in LOOK_BACK_MINUTES
    }
    return (
        cells.withColumn("block", F.explode(F.sequence(source_block, last_block)))
        .repartition(shuffle_partitions(cells.sparkSession), "service", "block")
        .withColumns(rolling_counts)
        .filter(F.col("block") == source_block)
        .drop("block")
    )


def _features() -> list[Column]:
    def smoothed_rate(scope: str, minutes: int, prior: Column) -> Column:
        errors = F.col(f"{scope}_errors_{minutes}")
        requests = F.col(f"{scope}_requests_{minutes}")
        return (errors + PRIOR_REQUESTS * prior) / (requests + PRIOR_REQUESTS)

    features = []
    for minutes in LOOK_BACK_MINUTES:
        service_rate = smoothed_rate(
            _SERVICE_SCOPE, minutes, F.lit(BASELINE_ERROR_RATE)
        )
        rates = [
            service_rate,
            *[smoothed_rate(scope, minutes, service_rate) for scope in DIMENSIONS],
        ]
        features += [F.log(rate) for rate in rates]
    return features
