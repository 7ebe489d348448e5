"""Tests for quality scoring: held-out accuracy and site-level priors estimated from labels."""

import pytest
from pyspark.sql import functions as F

from logtally.llm import tables
from logtally.llm.quality import score_quality, extract_site
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_text,
    stored,
    with_conflicting_columns,
)
from tests.support import collect_dicts, make_df, collect_tuples


def score_rows(spark, rows, labels, **options):
    """Score (url, text) rows given (doc_id, quality) labels, where doc_id is the 0-based index."""
    rows = [
        {"doc_id": n, "url": url, "text": text} for n, (url, text) in enumerate(rows)
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, url string, text string")
    )
    labels = [{"doc_id": doc_id, "quality": quality} for doc_id, quality in labels]
    labels = with_conflicting_columns(
        make_df(spark, labels, "doc_id bigint, quality int")
    )
    return collect_dicts(
        score_quality(pages_df, labels, *extract_site("url"), **options).orderBy(
            "doc_id"
        )
    )


@pytest.mark.parametrize("training_rows", [150, 10_000])
def test_held_out_accuracy(spark, sample_dir, training_rows):
    docs_df, labels_df = (
        tables.read(spark, sample_dir, name) for name in ("documents", "labels")
    )
    site_cols = F.col("source"), F.col("lang")
    scored_df = score_quality(
        docs_df, labels_df.filter("doc_id % 3 != 0"), *site_cols, 0.5, training_rows
    )
    predictions = dict(collect_tuples(scored_df.select("doc_id", "keep")))
    assert len(predictions) == docs_df.count()
    for quality, min_recall in ((1, 0.98), (0, 0.9)):
        ids = [
            row["doc_id"]
            for row in stored(sample_dir, "labels")
            if row["quality"] == quality
        ]
        correct = [predictions[doc_id] == quality for doc_id in ids if doc_id % 3 == 0]
        assert sum(correct) >= min_recall * len(correct) > 0


def test_site_priors_determine_scores_for_identical_text(spark, as_if_huge):
    # (host, path, number of documents labelled good, number labelled bad)
    sites = [
        ("good", "news", 58, 2),
        ("bad", "news", 2, 58),
        ("mixed", "news", 28, 2),
        ("mixed", "ads", 2, 28),
        ("sparse", "news", 0, 1),
        ("good", "unseen", 0, 0),
        ("unseen", "news", 0, 0),
    ]
    urls = [f"https://{host}.example/{path}/page" for host, path, _, _ in sites]
    labelled = [
        (url, q)
        for url, (*_, n_good, n_bad) in zip(urls, sites)
        for q in [1] * n_good + [0] * n_bad
    ]
    rows = [(url, "the same words") for url in [*urls, *(url for url, _ in labelled)]]
    scored = score_rows(
        spark, rows, [(n, q) for n, (_, q) in enumerate(labelled, len(urls))]
    )
    good, bad, news, ads, sparse, new_path, new_host = (
        row["score"] for row in scored[: len(urls)]
    )

    assert bad < 0.1 and ads < 0.25 and news > 0.75 and good > 0.9
    assert new_host == pytest.approx(0.5, abs=0.02)
    # Between-site variance is maximal here, so the global prior of 0.5 has a pseudo-count of 1/3.
    assert sparse == pytest.approx((0.5 / 3) / (1 + 1 / 3), abs=0.005)
    assert new_path > 0.85


def test_site_prior_excludes_own_label(spark):
    rows = [(f"http://host{n}.example/", "the same words") for n in range(20)]
    scored = score_rows(spark, rows, [(n, n % 2) for n in range(20)])
    assert [row["score"] for row in scored] == pytest.approx([0.5] * 20)


@pytest.mark.parametrize(
    "labels",
    [[], [(5, 1)], [(5, None), (6, 1), (6, 1), (6, 0), (9, 0), (99, 1), (None, 0)]],
)
def test_scores_edge_case_rows(spark, labels):
    texts = [*EDGE_CASE_TEXTS, random_text("long", 60_000)]
    scored = score_rows(
        spark, zip([None, "not a url", "HTTP://Example.org/a/b"] * 5, texts), labels
    )
    assert len(scored) == len(texts) and all(0 < row["score"] < 1 for row in scored)
    assert [(row["host"], row["path"]) for row in scored[1:3]] == [
        (None, None),
        ("example.org", "a"),
    ]
    assert not any(row["keep"] for row in scored[:5])
