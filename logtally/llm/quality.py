"""Document quality scoring with hierarchical empirical Bayes.

A logistic classifier scores each text on surface features. Its predictions, or labels where
available, are aggregated by path and by host. A host's rate of good documents is shrunk toward the
corpus rate, and a path's toward its host's, with the strength estimated from between-group
variance. The path's rate is then the prior, which is updated with the document's own evidence.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.batches import select_id_and_text, map_chunks
from logtally.llm.kernels import texts as text_arrays
from logtally.llm.kernels.arrays import segment_ids
from logtally.llm.kernels.similarity_sketch import distinct_elements
from logtally.operators.joins import join_lookup
from logtally.sources.scratch import materialize, workspace

# Maximum number of labelled rows used to fit the classifier, sampled by the hash of ``doc_id``.
TRAINING_ROWS = 200_000

_CHARACTER_CLASSES = (
    "space_share",
    "lower_share",
    "upper_share",
    "digit_share",
    "symbol_share",
)
_WORD_FEATURES = (
    "log_words",
    "log_word_length",
    "short_words",
    "new_words",
    "new_triples",
)
FEATURES = (*_CHARACTER_CLASSES, *_WORD_FEATURES)

_SITE_KEYS = ["host", "path"]
_MAX_LOG_ODDS = 15.0
_RIDGE = 1.0


@dataclass(frozen=True)
class _Classifier:
    """Logistic regression over ``FEATURES``; ``base_rate`` is the positive rate in training."""

    weights: np.ndarray
    intercept: float
    base_rate: float

    def log_odds(self) -> Column:
        terms = (
            F.col(name) * float(weight) for name, weight in zip(FEATURES, self.weights)
        )
        total = sum(terms, F.lit(self.intercept))
        return F.greatest(F.least(total, F.lit(_MAX_LOG_ODDS)), F.lit(-_MAX_LOG_ODDS))


def extract_site(url: Column | str) -> tuple[Column, Column]:
    """Return a URL's lowercased host and top-level directory. Both are null if parsing fails."""
    host, path = (F.try_parse_url(url, F.lit(part)) for part in ("HOST", "PATH"))
    return F.lower(host), F.regexp_extract(path, "^/([^/]*)/", 1)


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    max_training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """Estimate the probability that each document is good, from its text and others on its site.

    ``documents`` requires ``doc_id``, ``text`` and any columns that ``host`` and ``path`` reference.
    A null host or path is a valid grouping key, and null text is treated as empty. ``labels`` has
    ``doc_id`` and ``quality`` (0 or 1). Null labels are ignored and duplicates are averaged. With no
    labels, every probability is 0.5. A document's own label and prediction are excluded from its
    prior. Duplicate rows are each counted and get the same score; rows without ``doc_id`` are dropped.

    Returns, per document, ``doc_id``, ``host``, ``path``, ``text_score`` (classifier only),
    ``host_prior``, ``path_prior``, ``score`` and ``keep`` (has words and meets ``threshold``).
    """
    site_columns = [
        column.cast("string").alias(name)
        for column, name in zip((host, path), _SITE_KEYS)
    ]
    feature_schema = ", ".join(f"{name} double" for name in FEATURES)
    features = map_chunks(
        select_id_and_text(documents, *site_columns),
        _extract_features,
        f"doc_id bigint, host string, path string, {feature_schema}",
    )
    mean_labels = labels.groupBy("doc_id").agg(
        F.avg(F.col("quality").cast("double")).alias("label")
    )
    with workspace() as store:
        features = store(features.join(mean_labels, "doc_id", "left"), "features")
        classifier = _fit_classifier(
            features.filter(F.col("label").isNotNull()), max_training_rows
        )
        predictions = features.withColumn("log_odds", classifier.log_odds()).select(
            "doc_id",
            *_SITE_KEYS,
            "log_odds",
            (F.col("log_words") > 0).alias("has_words"),
            F.coalesce("label", _sigmoid(F.col("log_odds"))).alias("good"),
        )
        path_stats = predictions.groupBy(*_SITE_KEYS).agg(
            F.count("*").alias("path_n"), F.sum("good").alias("path_good")
        )
        path_stats = store(path_stats, "paths")
        host_stats = path_stats.groupBy("host").agg(
            F.sum("path_n").alias("host_n"), F.sum("path_good").alias("host_good")
        )
        host_stats = store(host_stats, "hosts")
        site_stats = store(join_lookup(path_stats, host_stats, ["host"]), "sites")
        host_prior, path_prior = _priors(host_stats, site_stats)

        log_likelihood_ratio = F.col("log_odds") - _logit(F.lit(classifier.base_rate))
        score = _sigmoid(log_likelihood_ratio + _logit(F.col("path_prior")))
        scored = (
            join_lookup(predictions, site_stats, _SITE_KEYS)
            .withColumns({"host_prior": host_prior, "path_prior": path_prior})
            .select(
                "doc_id",
                *_SITE_KEYS,
                _sigmoid(F.col("log_odds")).alias("text_score"),
                "host_prior",
                "path_prior",
                score.alias("score"),
                (F.col("has_words") & (score >= threshold)).alias("keep"),
            )
        )
        return materialize(scored, "quality")


def _priors(host_stats: DataFrame, site_stats: DataFrame) -> tuple[Column, Column]:
    """Return the leave-one-out posterior rates for a document's host and path."""
    totals = host_stats.agg(F.sum("host_n"), F.sum("host_good")).first()
    corpus_n, corpus_good = (total or 0 for total in totals)
    host_n = F.col("host_n")
    host_good = F.col("host_good")
    path_n = F.col("path_n")
    path_good = F.col("path_good")
    host_strength = _prior_strength(
        host_stats, host_n, host_good, F.lit(corpus_n), F.lit(corpus_good)
    )
    path_strength = _prior_strength(site_stats, path_n, path_good, host_n, host_good)

    def estimate_host_rate(excluded_n: Column | int, excluded_good: Column) -> Column:
        corpus_pseudocount = host_strength * (corpus_good + 1) / (corpus_n + 2)
        return (host_good - excluded_good + corpus_pseudocount) / (
            host_n - excluded_n + host_strength
        )

    # Shrink each path toward the rest of its host to avoid double-counting its documents. That rate
    # is itself uncertain, so it gets less weight when it is based on fewer documents.
    effective_host_n = host_n - path_n + host_strength
    weight = path_strength * effective_host_n / (path_strength + effective_host_n + 1)
    host_pseudocount = weight * estimate_host_rate(path_n, path_good)
    path_prior = (path_good - F.col("good") + host_pseudocount) / (path_n - 1 + weight)
    return estimate_host_rate(1, F.col("good")), path_prior


def _prior_strength(
    group_stats: DataFrame,
    n: Column,
    good: Column,
    parent_n: Column,
    parent_good: Column,
) -> float:
    """Estimate the prior's effective sample size using the beta-binomial method of moments.

    Group rates vary around the parent rate due to sampling noise and intraclass correlation. Higher
    correlation gives a weaker prior; with no correlation, groups are almost completely pooled.
    """
    parent_rate = F.try_divide(parent_good, parent_n)
    sampling_var = parent_rate * (1 - parent_rate) * (1 - F.try_divide(n, parent_n))
    sums = group_stats.agg(
        F.sum(n * (good / n - parent_rate) ** 2),
        F.sum(sampling_var),
        F.sum(sampling_var * (n - 1)),
    ).first()
    sum_squares, expected_sum_squares, denominator = (value or 0.0 for value in sums)
    correlation = (
        (sum_squares - expected_sum_squares) / denominator if denominator > 0 else 0.0
    )
    return 1 / min(max(correlation, 1e-4), 0.5) - 1


def _fit_classifier(labelled: DataFrame, max_rows: int) -> _Classifier:
    """Fit L2-regularized logistic regression with Newton's method on at most ``max_rows`` rows."""
    fraction = max_rows / max(labelled.count(), 1)
    sampled_df = labelled.filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) < fraction * 2**40
    )
    sample = (
        sampled_df.orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
        .select(*FEATURES, "label")
        .toArrow()
    )
    *feature_columns, labels = (column.to_numpy() for column in sample.columns)
    base_rate = float((labels.sum() + 1) / (len(labels) + 2))
    prior_log_odds = float(np.log(base_rate / (1 - base_rate)))
    if len(set(labels)) < 2:
        return _Classifier(np.zeros(len(FEATURES)), prior_log_odds, base_rate)

    features = np.column_stack(feature_columns)
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.01)
    design = np.column_stack([np.ones(len(features)), (features - mean) / scale])

    def loss(weights: np.ndarray) -> float:
        log_odds = prior_log_odds + design @ weights
        log_loss = np.logaddexp(0, log_odds) - labels * log_odds
        return log_loss.sum() + _RIDGE * weights @ weights / 2

    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probs = (1 + np.tanh((prior_log_odds + design @ weights) / 2)) / 2
        hessian = (design.T * probs * (1 - probs)) @ design + _RIDGE * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, design.T @ (labels - probs) - _RIDGE * weights)
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    coefs = weights[1:] / scale
    return _Classifier(
        coefs, float(prior_log_odds + weights[0] - coefs @ mean), base_rate
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _logit(probability: Column) -> Column:
    clipped = F.greatest(F.least(probability, F.lit(1 - 1e-9)), F.lit(1e-9))
    return F.log(clipped / (1 - clipped))


@cache
def _character_classes() -> np.ndarray:
    """Map each code point to its ``_CHARACTER_CLASSES`` index. Caseless letters count as lowercase."""
    characters = text_arrays.all_characters()
    strings = np.strings
    predicates = [strings.isspace, strings.isupper, strings.isalpha, strings.isdigit]
    return np.select(
        [predicate(characters) for predicate in predicates], [0, 2, 1, 3], 4
    ).astype(np.uint8)


def _extract_features(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Replace the ``text`` column with the language-agnostic ``FEATURES`` columns."""
    code_points = text_arrays.to_padded_code_points(
        text_arrays.decode_strings(chunk["text"])
    )
    classes = _character_classes().take(code_points.symbols)
    lengths = np.diff(code_points.offsets)
    n_classes = len(_CHARACTER_CLASSES)
    class_counts = np.bincount(
        segment_ids(lengths) * n_classes + classes, minlength=len(chunk) * n_classes
    )
    class_counts = class_counts.reshape(len(chunk), n_classes)

    words = text_arrays.split_words_by_mask(code_points, classes > 0)
    word_counts = np.diff(words.offsets)
    is_short = np.diff(words.spellings.offsets) <= 4
    features = [
        *(class_counts.T / lengths),
        np.log1p(word_counts),
        np.log1p((lengths - class_counts[:, 0]) / np.maximum(word_counts, 1)),
        np.bincount(segment_ids(word_counts), is_short, len(chunk))
        / np.maximum(word_counts, 1),
    ]
    for shingle_size in (1, 3):
        shingles, n_shingles = words.shingle_hashes(shingle_size)
        features.append(
            distinct_elements(shingles, n_shingles)[1] / np.maximum(n_shingles, 1)
        )
    metadata = chunk.drop_columns("text")
    return pa.record_batch(
        [*metadata.columns, *features], [*metadata.schema.names, *FEATURES]
    )
