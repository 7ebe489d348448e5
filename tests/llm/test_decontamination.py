"""Tests that decontamination detects injected benchmark items and preserves clean documents."""

import re

import numpy as np
import pytest

from logtally.llm import jobs
from logtally.llm.decontamination import (
    MatchConfig,
    find_contamination,
    drop_contaminated,
)
from logtally.llm.kernels.hashing import mix
from logtally.llm.kernels.simhash import HammingIndex, WindowFingerprints
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    random_text,
    stored,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support import collect_dicts, make_df


def benchmark(spark, items):
    rows = [{"item_id": item_id, "text": text} for item_id, text in items]
    return with_conflicting_columns(make_df(spark, rows, "item_id bigint, text string"))


def matched_item_ids(result_df):
    rows = collect_dicts(result_df)
    assert all(row["contaminated"] == bool(row["matches"]) for row in rows)
    return {
        row["doc_id"]: [match["item_id"] for match in row["matches"]] for row in rows
    }


@pytest.mark.parametrize("index_keys", [2**24, 400_000])
def test_detects_exact_copies_at_every_length_and_offset(spark, index_keys):
    items = {
        length: random_text(length, length).replace("a", "ß")
        for length in [*range(3, 70), 400]
    }
    texts = {
        1000 * length
        + offset: f"{random_text(-offset, offset)} «{item.upper()}» {random_text(0.5, offset % 3)}"
        for length, item in items.items()
        for offset in range(12)
    }
    result_df = find_contamination(
        documents(spark, texts),
        benchmark(spark, items.items()),
        MatchConfig(index_keys=index_keys),
    )
    assert matched_item_ids(result_df) == {doc_id: [doc_id // 1000] for doc_id in texts}
    assert {row["similarity"] for row in collect_dicts(result_df)} == {1.0}


def test_detects_near_duplicates_but_not_fragments(spark):
    items = {n: random_text(n, 32 + n % 40) for n in range(300)}
    texts = {
        n: f"{random_text(-n, n % 17)} {replace_words(item, 1, n)} {random_text('z', 9)}"
        for n, item in items.items()
    }
    for n, item in items.items():
        texts[-1 - n] = (
            f"{random_text(-n, 20)} {item[: len(item) * 6 // 10]} {random_text('z', 40)}"
        )
    matches = matched_item_ids(
        find_contamination(documents(spark, texts), benchmark(spark, items.items()))
    )
    assert not any(matches[-1 - n] for n in items if n)
    assert sum(matches[n] == [n] for n in items) >= 0.97 * len(items)


def test_shared_prompt_alone_is_not_flagged(spark):
    prompt = random_text("prompt", 50)
    benchmark_df = benchmark(
        spark, [(n, f"{prompt} {random_text(n, 8)}") for n in range(40)]
    )
    docs_df = documents(
        spark,
        {1: f"{prompt} {random_text('other', 8)}", 2: f"{prompt} {random_text(7, 8)}"},
    )
    assert matched_item_ids(find_contamination(docs_df, benchmark_df)) == {
        1: [],
        2: [7],
    }


@pytest.mark.parametrize(
    ("items", "flagged"),
    [
        ([], []),
        ([(1, None), (2, ""), (3, "?!")], []),
        ([(None, "Two, words"), (4, "two words"), (4, "two words"), (5, None)], [7]),
    ],
)
def test_handles_edge_case_documents_and_benchmark_items(spark, items, flagged):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, random_text("long", 60_000)]))
    docs_df = documents(spark, texts)
    items = benchmark(spark, items)
    matches = matched_item_ids(find_contamination(docs_df, items))
    assert matches == {
        doc_id: [None, 4] if doc_id in flagged else [] for doc_id in texts
    }
    clean_df = drop_contaminated(docs_df, items)
    assert clean_df.columns == docs_df.columns
    assert {row["doc_id"]: row["text"] for row in collect_dicts(clean_df)} == {
        doc_id: text for doc_id, text in texts.items() if doc_id not in flagged
    }


@pytest.mark.parametrize("width", [1, 8, 255, 300])
def test_simhash_fingerprints_match_bitwise_majority(width):
    hashes = np.append(
        mix(np.arange(900, dtype=np.uint64)), np.full(400, 2**64 - 1, np.uint64)
    )
    starts = np.arange(0, len(hashes) - width, 13)
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    majority_bits = [
        2 * bits[start : start + width].sum(axis=0) > width for start in starts
    ]
    expected = np.packbits(majority_bits).view(np.uint64)
    assert np.array_equal(WindowFingerprints(hashes, width).at(starts, width), expected)


@pytest.mark.parametrize("radius", [0, 4, 8])
def test_hamming_index_finds_all_neighbors_within_radius(radius):
    rng = np.random.default_rng(radius)
    entries = mix(np.arange(300, dtype=np.uint64))
    queries = np.repeat(entries, 20) ^ np.packbits(rng.random((6000, 64)) < 0.08).view(
        np.uint64
    )
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ entries) <= radius)
    assert (
        set(zip(*HammingIndex(entries, radius).near(queries)))
        == set(zip(*expected))
        != set()
    )


def test_job_on_sample_corpus(spark, sample_dir):
    def normalize_text(text):
        return " ".join(["", *re.findall(r"[^\W_]+", text.casefold()), ""])

    items = {
        row["item_id"]: normalize_text(row["text"])
        for row in stored(sample_dir, "benchmark")
    }
    texts = {
        doc_id: normalize_text(text)
        for doc_id, text in read_document_texts(sample_dir).items()
    }
    expected = {
        i: sorted(n for n, item in items.items() if item in t) for i, t in texts.items()
    }
    assert any(expected.values())
    assert matched_item_ids(jobs.benchmark_contamination(spark, sample_dir)) == expected
