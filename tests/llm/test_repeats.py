"""Tests for byte-level and passage-level deduplication against a brute-force reference."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logtally.llm import jobs, super_kmers
from logtally.llm.kernels.suffix_sort import sort_suffixes
from logtally.llm.substring_dedup import remove_repeated_passages, dedupe_passages
from logtally.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    assign_doc_ids,
    random_text,
    read_document_texts,
    texts_with_duplicates,
)
from tests.support import assert_same_rows, collect_dicts, collect_tuples


def assert_bytes_match(spark, texts, size):
    expected = brute_force.duplicate_byte_mask(texts, size)
    rows = collect_dicts(remove_repeated_bytes(documents(spark, texts), size))
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        mask = expected[row["doc_id"]]
        content = (texts[row["doc_id"]] or "").encode()
        assert (row["n_bytes"], row["spans"]) == (
            len(content),
            brute_force.mask_to_spans(mask),
        )
        assert row["kept"] == bytes(brute_force.drop_masked(content, mask))


def assert_words_match(spark, texts, size):
    expected = brute_force.duplicate_word_mask(texts, size)
    rows = collect_dicts(remove_repeated_passages(documents(spark, texts), size))
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        mask = expected[row["doc_id"]]
        words = brute_force.split_words(texts[row["doc_id"]])
        assert (row["n_words"], row["n_removed"]) == (len(words), sum(mask))
        assert row["spans"] == brute_force.mask_to_spans(mask)
        assert brute_force.split_words(row["text"]) == brute_force.drop_masked(
            words, mask
        )


PARAMETRIZE_BYTES_AND_WORDS = pytest.mark.parametrize(
    ("assert_matches", "size"), [(assert_bytes_match, 200), (assert_words_match, 20)]
)


@pytest.mark.parametrize("size", [200, 31])
def test_repeated_bytes_match_brute_force(spark, as_if_huge, size):
    assert_bytes_match(spark, assign_doc_ids(texts_with_duplicates()), size)


@pytest.mark.parametrize("size", [20, 50, 1])
def test_repeated_passages_match_brute_force(spark, as_if_huge, size):
    assert_words_match(spark, assign_doc_ids(texts_with_duplicates()), size)


@PARAMETRIZE_BYTES_AND_WORDS
def test_deduplicates_passage_shared_by_most_documents(spark, assert_matches, size):
    passage = random_text("everywhere", 60).split()
    texts = [
        f"{random_text(n, 8)} {' '.join(passage[n % 7 :])} {random_text(-n, 8)}"
        for n in range(4000)
    ]
    assert_matches(
        spark, assign_doc_ids([*texts, *[random_text("copy", 45)] * 2000]), size
    )


@PARAMETRIZE_BYTES_AND_WORDS
def test_handles_texts_with_only_common_seeds(spark, assert_matches, size):
    rng = random.Random(3)
    texts = [
        " ".join(rng.choices(["headsheads", "tailstails"], k=150)) for _ in range(400)
    ]
    assert_matches(spark, assign_doc_ids(texts), size)


@PARAMETRIZE_BYTES_AND_WORDS
@pytest.mark.parametrize(
    "pattern", [2**64 - 1, 0xFFFF_FFFF_FFFF_FFFE, 0x5555_5555_5555_5555]
)
def test_results_are_independent_of_common_seed_table(
    spark, monkeypatch, assert_matches, size, pattern
):
    seed_table = spark.sparkContext.broadcast(np.full(4, pattern, np.uint64))
    monkeypatch.setattr(super_kmers, "_common_seeds", lambda *_: seed_table)
    assert_matches(
        spark,
        assign_doc_ids(t for t in texts_with_duplicates() if len(t or "") < 10_000),
        size,
    )


@PARAMETRIZE_BYTES_AND_WORDS
def test_handles_very_long_repetitive_texts(spark, assert_matches, size):
    texts = [
        "a" * 600_000,
        f"{'x ' * 262_000}{random_text('far', 300)}",
        f"y {random_text('far', 300)}",
    ]
    assert_matches(spark, assign_doc_ids(reversed(texts)), size)


@PARAMETRIZE_BYTES_AND_WORDS
@pytest.mark.parametrize("texts", [[], [None], ["", "short"]])
def test_handles_input_shorter_than_window(spark, assert_matches, size, texts):
    assert_matches(spark, assign_doc_ids(texts), size)


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_duplicate_row_does_not_match_itself(spark, remove):
    docs_df = documents(spark, {1: random_text("once", 200)})
    assert (
        collect_tuples(remove(docs_df.union(docs_df)).select("doc_id", "spans"))
        == [(1, [])] * 2
    )


def test_no_match_below_min_length_or_spanning_document_boundaries(spark):
    shared = random_text("edge", 99).replace("é", "e")
    texts = [f"<{shared[:199]}>", f"[{shared[:199]}]", shared[200:300], shared[300:400]]
    texts += [shared[200:400], f"({shared[201:401]})", f"{{{shared[201:401]}}}"]
    deduped_df = remove_repeated_bytes(
        documents(spark, dict(enumerate(texts))).orderBy("doc_id")
    )
    modified_docs = {
        row["doc_id"]: row["kept"] for row in collect_dicts(deduped_df) if row["spans"]
    }
    assert modified_docs == {5: b"()", 6: b"{}"}


def test_dedupe_passages_preserves_columns_and_whitespace(spark):
    texts = {
        1: "a b c",
        2: " x\ta  b\nc\n\ny ",
        3: "a b c",
        4: None,
        5: "",
        6: "z a b c",
    }
    docs_df = documents(spark, texts)
    deduped_df = dedupe_passages(docs_df, 3)
    assert deduped_df.dtypes == docs_df.dtypes
    assert dict(collect_tuples(deduped_df.select("doc_id", "text"))) == {
        1: "a b c",
        2: " x\ty ",
        4: None,
        5: "",
        6: "z ",
    }
    assert set(collect_tuples(deduped_df.select("spans", "others"))) == {
        ("clash", "clash")
    }


@settings(deadline=None, max_examples=150, database=None)
@given(st.lists(st.sampled_from([0, 1, 200]), min_size=12, max_size=300), st.data())
def test_suffix_sort_orders_each_group(symbols, data):
    depth = data.draw(st.integers(1, 12))
    content = bytes(symbols)
    suffixes = data.draw(st.permutations(range(len(content) - depth + 1)))
    split = data.draw(st.integers(0, len(suffixes)))
    # Base 1 reduces the hash to a sum, causing frequent collisions that exercise verification.
    base = data.draw(st.sampled_from([1, 0x9E3779B97F4A7C15]))
    group_sizes = np.array([split, len(suffixes) - split])
    ordered, matches_next = sort_suffixes(
        np.array(symbols, np.uint8), np.array(suffixes), group_sizes, depth, base
    )

    def get_sort_keys(starts):
        return [
            (i >= split, content[start : start + depth])
            for i, start in enumerate(starts)
        ]

    assert sorted(ordered) == sorted(suffixes)
    assert get_sort_keys(ordered) == sorted(get_sort_keys(suffixes))
    assert list(matches_next) == [
        a == b for a, b in zip(get_sort_keys(ordered), get_sort_keys(ordered)[1:])
    ]


def test_byte_job_on_sample_corpus(spark, sample_dir):
    texts = read_document_texts(sample_dir)
    expected = []
    for doc_id, mask in brute_force.duplicate_byte_mask(texts, 200).items():
        digest = hashlib.sha256(
            bytes(brute_force.drop_masked(texts[doc_id].encode(), mask))
        )
        n_spans = len(brute_force.mask_to_spans(mask))
        expected.append((doc_id, len(mask), sum(mask), n_spans, digest.hexdigest()))
    assert_same_rows(jobs.repeated_bytes(spark, sample_dir), expected)


def test_passage_job_on_sample_corpus(spark, sample_dir):
    texts = read_document_texts(sample_dir)
    expected = []
    for doc_id, mask in brute_force.duplicate_word_mask(texts, 20).items():
        deduped_text = " ".join(
            brute_force.drop_masked(brute_force.split_words(texts[doc_id]), mask)
        )
        expected.append(
            (
                doc_id,
                len(mask),
                sum(mask),
                hashlib.sha256(deduped_text.encode()).hexdigest(),
            )
        )
    assert_same_rows(jobs.repeated_passages(spark, sample_dir), expected)
