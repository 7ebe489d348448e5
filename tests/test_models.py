"""Test models against reference implementations, on held-out days and on degenerate inputs."""

import math
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from logtally.models.expected_latency import predict_latency
from logtally.models.failure_risk import predict_failure_risk
from logtally.models.incident_classifier import score_incident_windows
from logtally.models.latency_mixture import fit_latency_mixture
from logtally.models.traffic_forecast import forecast_traffic
from logtally.models.unusual_users import score_anomalous_users
from logtally.models.user_segments import segment_users
from logtally.plans.modelling import jobs
from logtally.sources import tables
from tests.support import assert_same_rows, at, collect_dicts, make_records_df, request

CUTOFF = at(days=5)
FORECAST_START = at(days=6)


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def group_by_service(requests: pd.DataFrame):
    for service, rows in requests.groupby("service", dropna=False):
        yield (None if pd.isna(service) else service), rows


def overwrite_fields_from(requests, start_ts, **overrides):
    """Return the requests with the given columns overwritten at or after ``start_ts``."""
    should_overwrite = F.col("ts") >= start_ts
    return requests.withColumns(
        {
            name: F.when(should_overwrite, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return tables.requests(spark, sample_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def split_recursively(hours: list[tuple]) -> list[list[tuple]]:
    def log_likelihood(segment):
        total = sum(row[1] for row in segment)
        errors = sum(row[2] for row in segment)
        return sum(
            count * math.log(count / total)
            for count in (errors, total - errors)
            if count
        )

    gains = [
        log_likelihood(hours[:split])
        + log_likelihood(hours[split:])
        - log_likelihood(hours)
        for split in range(1, len(hours))
    ]
    if max(gains, default=0) <= 5:
        return [hours]
    split = 1 + [gain >= max(gains) - 1e-6 for gain in gains].index(True)
    return split_recursively(hours[:split]) + split_recursively(hours[split:])


def test_change_points_match_reference_binary_segmentation(spark, data_dir):
    expected = []
    for service, rows in group_by_service(table(tables.requests(spark, data_dir))):
        hourly_counts = (
            (rows.status >= 500).groupby(rows.ts.dt.floor("h")).agg(["size", "sum"])
        )
        for segment in split_recursively(list(hourly_counts.itertuples())):
            total = sum(row[1] for row in segment)
            errors = sum(row[2] for row in segment)
            error_rate = (20_000 * errors + total) // (2 * total) / 100
            end = segment[-1][0] + pd.Timedelta(hours=1)
            expected.append((service, segment[0][0], end, total, errors, error_rate))
    assert_same_rows(jobs.error_rate_change_points(spark, data_dir), expected)


def fit_reference_mixture(service, latencies: np.ndarray) -> list[tuple]:
    x = np.log(latencies)[:, None]
    weights, means = np.full(2, 0.5), x.mean() + np.array([-1, 1]) * x.std()
    variances = np.full(2, max(x.var(), 0.01))
    for _ in range(20):
        log_probs = (
            np.log(weights) - np.log(variances) / 2 - (x - means) ** 2 / (2 * variances)
        )
        posteriors = np.exp(
            log_probs - np.logaddexp.reduce(log_probs, axis=1, keepdims=True)
        )
        weights, means = posteriors.mean(axis=0), (posteriors * x).sum(
            axis=0
        ) / posteriors.sum(axis=0)
        variances = np.maximum(
            (posteriors * (x - means) ** 2).sum(axis=0) / posteriors.sum(axis=0), 0.01
        )
    return [
        (
            service,
            k,
            len(x),
            float(weights[k]),
            math.exp(means[k]),
            math.sqrt(variances[k]),
        )
        for k in (0, 1)
    ]


def test_latency_mixture_matches_numpy_reference(spark, data_dir):
    requests = table(tables.requests(spark, data_dir))
    valid_requests = requests[
        np.isfinite(requests.latency_ms) & (requests.latency_ms > 0)
    ]
    latencies = {
        name: rows.latency_ms.values
        for name, rows in group_by_service(valid_requests)
        if len(rows) >= 30
    }
    assert_same_rows(
        jobs.latency_mixture(spark, data_dir),
        [
            component
            for name, values in latencies.items()
            for component in fit_reference_mixture(name, values)
        ],
    )


def test_latency_mixture_handles_constant_values_and_outliers(spark, as_if_huge):
    latencies = {
        "flat": [7.0] * 30,
        "outlier": [1.0, 1.01] * 500 + [1e200],
        "small": [1.0] * 29,
    }
    rows = [
        request(service=name, latency_ms=ms)
        for name in latencies
        for ms in latencies[name]
    ]
    assert_same_rows(
        fit_latency_mixture(make_records_df(spark, rows)),
        [
            component
            for name in ("flat", "outlier")
            for component in fit_reference_mixture(name, np.array(latencies[name]))
        ],
    )


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def test_incident_classifier_beats_error_rate_baseline(spark, sample_dir, sample):
    requests = table(sample)
    tickets = table(tables.incident_tickets(spark, sample_dir))
    holdout = requests[requests.ts >= CUTOFF].assign(
        window_start=lambda pdf: pdf.ts.dt.floor("15min")
    )
    error_rates = (
        (holdout.status >= 500).groupby([holdout.window_start, holdout.service]).mean()
    )
    scored = table(jobs.incident_classifier(spark, sample_dir))
    scored = scored.set_index(["window_start", "service"]).sort_index()

    assert scored.index.tolist() == error_rates.index.tolist()
    for (start, service), label in scored.label.items():
        is_active = (tickets.started_at <= start) & ~(tickets.ended_at <= start)
        assert label == (is_active & (tickets.service == service)).any()
    assert scored.score.between(0, 1).all()
    model_auc = roc_auc(scored.label, scored.score)
    assert model_auc >= 0.8 and model_auc > roc_auc(scored.label, error_rates)


def test_incident_scores_do_not_leak_future_tickets_or_requests(
    spark, sample_dir, sample
):
    tickets = tables.incident_tickets(spark, sample_dir)

    def score_first_holdout_day(requests, known_tickets):
        scored = score_incident_windows(requests, known_tickets, CUTOFF.date())
        return scored.where(F.col("window_start") < at(days=6)).drop("label")

    perturbed_df = overwrite_fields_from(sample, at(days=6), status=500, latency_ms=9.0)
    training_tickets = tickets.where(F.col("started_at") < CUTOFF)
    assert_same_rows(
        score_first_holdout_day(perturbed_df, training_tickets),
        score_first_holdout_day(sample, tickets),
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir, sample):
    requests = table(sample)
    hourly_counts = requests.groupby([requests.ts.dt.floor("h"), "service"]).size()
    result = table(jobs.traffic_forecast(spark, sample_dir))
    keys = list(zip(result.window_start, result.service))

    assert (
        len(set(keys)) == 24 * requests.service[requests.ts < FORECAST_START].nunique()
    )
    assert result.actual.tolist() == [hourly_counts.get(key, 0) for key in keys]
    baseline = [
        hourly_counts.get((hour - pd.Timedelta(days=1), service), 0)
        for hour, service in keys
    ]
    assert (result.forecast - result.actual).abs().mean() < (
        baseline - result.actual
    ).abs().mean()


def test_forecast_does_not_leak_target_day(sample):
    history_df = sample.where(F.col("ts") < FORECAST_START)
    assert_same_rows(
        forecast_traffic(history_df, FORECAST_START.date()).drop("actual"),
        forecast_traffic(sample, FORECAST_START.date()).drop("actual"),
    )


def test_expected_latency_beats_service_mean_baseline(spark, sample_dir, sample):
    records = table(sample).drop_duplicates("record_id").set_index("record_id")
    records = records[np.isfinite(records.latency_ms) & (records.latency_ms > 0)]
    log_latency = np.log(records.latency_ms)
    is_holdout = records.ts >= CUTOFF
    service_means = log_latency[~is_holdout].groupby(records.service).mean()
    baseline_residuals = (
        log_latency
        - records.service.map(service_means).fillna(log_latency[~is_holdout].mean())
    )[is_holdout]
    result = table(jobs.expected_latency_model(spark, sample_dir))

    assert sorted(result.record_id) == sorted(baseline_residuals.index)
    residuals = np.log(result.latency_ms / result.expected_ms)
    assert math.sqrt((residuals**2).mean()) <= 0.85 * math.sqrt(
        (baseline_residuals**2).mean()
    )


def test_rare_paths_do_not_degrade_predictions_for_frequent_routes(spark):
    frequent_rows = [
        request(endpoint="/slow", latency_ms=2000.0),
        request(endpoint="/fast", latency_ms=5.0),
    ]
    rare_rows = [
        request(endpoint=f"/probe{n}", status=404, latency_ms=1.0) for n in range(5000)
    ]
    holdout_rows = [row | {"ts": CUTOFF} for row in frequent_rows]
    result = table(
        predict_latency(
            make_records_df(spark, frequent_rows * 5000 + rare_rows + holdout_rows),
            CUTOFF.date(),
        )
    )
    assert sorted(result.expected_ms) == pytest.approx([5, 2000], rel=0.05)


def test_expected_latency_does_not_leak_holdout_latencies(sample):
    valid_df = sample.where(F.col("latency_ms").between(0.001, 1e9))
    perturbed_df = overwrite_fields_from(valid_df, CUTOFF, latency_ms=1.0)
    assert_same_rows(
        predict_latency(perturbed_df, CUTOFF.date()).drop("latency_ms"),
        predict_latency(valid_df, CUTOFF.date()).drop("latency_ms"),
    )


def log_loss(labels: pd.Series, probabilities) -> float:
    return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()


def test_failure_risk_beats_the_base_rate(spark, sample_dir, sample):
    records = (
        table(sample).drop_duplicates("record_id").set_index("record_id").sort_index()
    )
    labels = (records.status >= 500).astype(int)
    result = (
        table(jobs.failure_risk_model(spark, sample_dir))
        .set_index("record_id")
        .sort_index()
    )

    assert list(result.is_error.items()) == list(labels[records.ts >= CUTOFF].items())
    base_rate = labels[records.ts < CUTOFF].mean()
    assert log_loss(result.is_error, result.risk) <= 0.9 * log_loss(
        result.is_error, base_rate
    )


def test_failure_risk_does_not_leak_current_or_future_labels(sample):
    as_of_ts = collect_dicts(
        sample.where(F.col("ts") >= at(days=5, hours=9)).agg(F.min("ts"))
    )[0]["min(ts)"]
    observed_ids = sample.where(F.col("ts") <= as_of_ts).select("record_id")

    def predict_risks(requests):
        predictions = predict_failure_risk(requests, CUTOFF.date())
        return predictions.join(observed_ids, "record_id", "semi").drop("is_error")

    assert_same_rows(
        predict_risks(overwrite_fields_from(sample, as_of_ts, status=500)),
        predict_risks(sample),
    )


@pytest.mark.parametrize("cutoff", [date(1900, 1, 1), CUTOFF.date()])
def test_predictions_stay_in_range_on_edge_cases_and_without_training_data(
    spark, awkward_dir, cutoff
):
    requests = tables.requests(spark, awkward_dir)
    tickets = tables.incident_tickets(spark, awkward_dir)
    probabilities = [
        table(score_incident_windows(requests, tickets, cutoff)).score,
        table(score_incident_windows(requests, tickets.limit(0), cutoff)).score,
        table(predict_failure_risk(requests, cutoff)).risk,
    ]
    assert all(
        len(column) and column.between(0, 1, "neither").all()
        for column in probabilities
    )
    assert (
        table(predict_latency(requests, cutoff))
        .expected_ms.between(0, np.inf, "neither")
        .all()
    )
    assert (
        table(forecast_traffic(requests, cutoff))
        .forecast.between(0, np.inf, "left")
        .all()
    )


def test_user_segments_converge_to_compact_clusters(spark, sample_dir, sample):
    requests = table(sample)
    users = (
        table(jobs.user_segments(spark, sample_dir)).set_index("user_id").sort_index()
    )
    assert users.requests.equals(requests.groupby("user_id").size())
    assert users.endpoints.equals(requests.groupby("user_id").endpoint.nunique())
    assert users.failures.equals(
        (requests.status >= 400).groupby(requests.user_id).sum()
    )
    assert (
        users.total_bytes == requests["bytes"].clip(0).groupby(requests.user_id).sum()
    ).all()

    features = np.log1p(users[["requests", "endpoints", "total_bytes"]])
    features["failing"] = users.failures / users.requests
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(users.segment).mean()
    distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    assert (
        distances[np.arange(len(users)), users.segment].sum()
        <= (features.values**2).sum() / 2
    )
    assert (distances.argmin(axis=1) == users.segment).mean() >= 0.95


def test_identical_users_share_one_segment(spark):
    requests = make_records_df(
        spark, [request(user_id=user_id) for user_id in ("a", "b", "", None)]
    )
    assert table(segment_users(requests)).segment.tolist() == [0, 0, 0]


def test_injected_anomalies_score_above_normal_high_volume_user(spark):
    rng = random.Random(6)

    def make_user_request(user_id, **overrides):
        defaults = {
            "ts": at(days=rng.randrange(7), hours=rng.uniform(8, 14)),
            "endpoint": rng.choice(["/a", "/b", f"/c/{rng.randrange(999)}"]),
            "status": rng.choice([200] * 30 + [404, 500]),
        }
        return request(user_id=user_id, **defaults | overrides)

    rows = [
        make_user_request(f"u{user}")
        for user in range(200)
        for _ in range(rng.randrange(1, 40))
    ]
    rows += [make_user_request("merely busy") for _ in range(150)]
    for i in range(24):
        rows += [
            make_user_request("bursts", ts=at(hours=9, seconds=i)),
            make_user_request("sleepless", ts=at(hours=i)),
            make_user_request("rare_paths", endpoint=f"/hidden-{i}"),
            make_user_request("client_errors", status=401),
            make_user_request("server_errors", status=500),
        ]
    scored = table(score_anomalous_users(make_records_df(spark, rows)))
    assert len(scored) == 206 and np.isfinite(scored.score).all()
    top_anomalies = scored.nlargest(5, "score")
    assert top_anomalies.user_id.tolist() == top_anomalies.main_signal.tolist()
