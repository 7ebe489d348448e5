"""Tests for similarity sketches, and for near-duplicate grouping against an all-pairs reference."""

import numpy as np
import pytest

from logtally.llm import jobs, near_duplicates
from logtally.llm.kernels.hashing import mix
from logtally.llm.kernels.similarity_sketch import fast_sketches, parity_bitmaps
from logtally.llm.near_duplicates import (
    SimilarityConfig,
    find_near_duplicate_groups,
    dedupe_documents,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    replace_words,
    assign_doc_ids,
    random_text,
    read_document_texts,
    texts_with_duplicates,
)
from tests.support import assert_same_rows, collect_tuples


def assert_matches(spark, texts, percent):
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(percent)
    )
    assert_same_rows(groups_df, brute_force.near_duplicate_groups(texts, percent))


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_match_brute_force(spark, percent):
    assert_matches(spark, assign_doc_ids(texts_with_duplicates()), percent)


def test_grouping_is_transitive_and_threshold_is_inclusive(spark):
    words = random_text("chain", 400).split()
    chain = [" ".join(words[start : start + 104]) for start in range(0, 290, 7)]
    words = random_text("edge", 104).split()
    at_threshold = " ".join(words[:89])
    below_threshold = " ".join(words[-88:])
    texts = dict(
        enumerate([" ".join(words), at_threshold, below_threshold, *reversed(chain)])
    )
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(85)
    ).orderBy("doc_id")
    assert [row.component_id for row in groups_df.collect()] == [
        0,
        0,
        2,
        *[3] * len(chain),
    ]


def test_large_groups_near_threshold_and_shared_boilerplate(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TILE_DOCUMENTS", 16)
    monkeypatch.setattr(near_duplicates, "_FIRST_PROPOSALS", 2)
    base = random_text("family", 150)
    boilerplate = random_text("boilerplate", 90)
    texts = [
        replace_words(base, n_edits, (n_edits, n))
        for n_edits in (4, 3, 2, 1)
        for n in range(70)
    ]
    texts += [f"{boilerplate} {random_text(n, 5 + n % 30)}" for n in range(200)]
    assert_matches(
        spark, assign_doc_ids([*texts, *[random_text("copy", 30)] * 240]), 85
    )


@pytest.mark.parametrize("texts", [[], [None, None], ["alone"]])
def test_handles_input_without_candidate_pairs(spark, texts):
    assert_matches(spark, assign_doc_ids(texts), 80)


def test_dedupe_keeps_one_document_per_group_and_preserves_columns(spark):
    docs_df = documents(spark, {7: "a b", 3: "A\nB", 5: "a c", 8: None, 9: None})
    deduped_df = dedupe_documents(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(collect_tuples(deduped_df.select("doc_id", "kept"))) == [
        (n, "clash") for n in (3, 5, 8, 9)
    ]


@pytest.mark.parametrize("size", [1, 4, 40, 2000])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(size):
    elements = mix(np.arange(200 * 3 * size, dtype=np.uint64)).reshape(200, 3 * size)
    counts = np.full(200, 2 * size)
    left = fast_sketches(elements[:, : 2 * size].ravel(), counts, 160)
    right = fast_sketches(elements[:, size:].ravel(), counts, 160)
    assert left.max() < 2**64 - 1
    jaccard_estimates = (left == right).mean(axis=1)
    assert jaccard_estimates.mean() == pytest.approx(1 / 3, abs=0.01)
    assert jaccard_estimates.std() < 1.15 * (2 / 9 / 160) ** 0.5


def test_parity_bitmaps_never_overestimate_symmetric_difference():
    elements = mix(np.arange(9000, dtype=np.uint64))
    for shift in (0, 1, 30, 3000):
        concatenated_sets = np.concatenate(
            [elements[:6000], elements[shift : 6000 + shift]]
        )
        left, right = parity_bitmaps(concatenated_sets, np.array([6000, 6000]))
        assert min(shift, 500) <= np.bitwise_count(left ^ right).sum() <= 2 * shift


def test_job_on_sample_corpus(spark, sample_dir):
    expected = brute_force.near_duplicate_groups(read_document_texts(sample_dir), 85)
    assert_same_rows(jobs.near_duplicate_documents(spark, sample_dir), expected)
