"""Tests for rank-order language profiles: parity with a reference, and held-out accuracy."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logtally.llm import jobs, language_id
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    stored,
    with_conflicting_columns,
    write_tables,
)
from tests.support import assert_same_rows, collect_dicts, make_df

EXAMPLES = [
    ("en", "The weather is nice, and the children are playing in the garden."),
    ("en", "Nothing is worth more than this day."),
    ("de", "Das Wetter ist schön, und die Kinder spielen im Garten."),
    ("el", "Ο καιρός είναι ωραίος και τα παιδιά παίζουν στον κήπο."),
    ("twin", "Das Wetter ist schön, und die Kinder spielen im Garten."),
    ("digits", "12345"),
    ("none", None),
    (None, "unlabelled words"),
]


def make_labelled_df(spark, examples=EXAMPLES):
    rows = [{"lang": lang, "text": text} for lang, text in examples]
    return with_conflicting_columns(make_df(spark, rows, "lang string, text string"))


def top_ngrams(text, limit):
    words = "".join(c.lower()[0] if c.isalpha() else " " for c in text or "").split()
    counts = Counter(
        f" {word} "[start : start + n]
        for word in words
        for n in (1, 2, 3)
        for start in range(len(word) + 3 - n)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:limit]


def nearest_language(text, size):
    doc_profile = top_ngrams(text, min(size, language_id.DOCUMENT_PROFILE_SIZE))
    scores = {}
    for lang in ("de", "el", "en", "twin") if doc_profile else ():
        profile = top_ngrams(" ".join(t for name, t in EXAMPLES if name == lang), size)
        distance = sum(
            abs(profile.index(g) - r) if g in profile else size
            for r, g in enumerate(doc_profile)
        )
        scores[lang] = 1 - distance / (size * len(doc_profile))
    return max(scores.items(), key=lambda entry: entry[1], default=("und", 0.0))


@pytest.mark.parametrize("size", [25, 2000])
def test_distances_match_reference_implementation(spark, size):
    ideographs = "".join(map(chr, range(0x4E00, 0x5E00)))
    texts = [
        *EDGE_CASE_TEXTS,
        "DIE KINDER",
        "τα παιδιά",
        "the day",
        ideographs,
        random_text("long", 60_000),
    ]
    profiles = language_id.fit_profiles(make_labelled_df(spark), size)
    result_df = language_id.identify_languages(
        documents(spark, dict(enumerate(texts))), profiles
    )
    assert_same_rows(
        result_df, [(n, *nearest_language(text, size)) for n, text in enumerate(texts)]
    )


def test_language_is_undetermined_without_training_examples(spark):
    profiles = language_id.fit_profiles(make_labelled_df(spark, []))
    result_df = language_id.identify_languages(documents(spark, {1: "words"}), profiles)
    assert_same_rows(result_df, [(1, "und", 0.0)])


def test_fit_profiles_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 3)
    with pytest.raises(ValueError, match="at most 3"):
        language_id.fit_profiles(make_labelled_df(spark))


def test_filter_drops_documents_matching_no_language(spark):
    docs_df = documents(
        spark, {1: "the garden", 2: None, 3: "1 2 3", 4: "日本語のテキスト", 5: "die"}
    )
    filtered_df = language_id.filter_by_language_score(
        docs_df, language_id.fit_profiles(make_labelled_df(spark))
    )
    assert filtered_df.columns == docs_df.columns
    assert sorted(row["doc_id"] for row in collect_dicts(filtered_df)) == [1, 5]


def test_held_out_accuracy(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in stored(sample_dir, "documents")}
    rows = collect_dicts(jobs.document_languages(spark, sample_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(labels)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert sum(correct) >= 0.98 * len(correct)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        {
            "doc_id": n,
            "text": "same words",
            "lang": "xx" if zlib.crc32(b"%d" % n) % 5 else "leak",
        }
        for n in range(40)
    ]
    result_df = jobs.document_languages(spark, write_tables(tmp_path, documents=rows))
    assert result_df.filter(F.col("lang_pred") == "xx").count() == 40
