"""Per-stage and end-to-end tests for the corpus pipeline, plus empty-input tests for all jobs."""

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from logtally.llm import jobs, tables
from logtally.llm.packing import ID_TYPE
from logtally.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_words,
    random_text,
    with_conflicting_columns,
    write_tables,
)
from tests.support import collect_dicts

BASE = random_text("base", 200)
PASSAGE = random_text("passage", 60)
ITEM = random_text("item", 30)
TEXTS = {
    1: BASE,
    2: BASE,
    3: replace_words(BASE, 2, 0),
    4: f"{random_text(4, 90)}\n{PASSAGE}",
    5: f"{random_text(5, 90)}\n{PASSAGE} end",
    6: PASSAGE,
    7: f"{random_text(7, 90)} {ITEM}",
    8: "12 34 !!",
    9: None,
    10: "これは日本語です",
    11: "abc",
}


def corpus(folder, texts):
    rows = [
        {
            "doc_id": n,
            "text": text,
            "lang": None if n == 10 else "xx",
            "n_chars": len(text or ""),
        }
        for n, text in texts.items()
    ]
    return write_tables(
        folder, documents=rows, benchmark=[{"item_id": 1, "text": ITEM}]
    )


def test_each_stage_drops_expected_documents(spark, as_if_huge, tmp_path):
    data_dir = corpus(tmp_path, TEXTS)
    docs_df = with_conflicting_columns(tables.read(spark, data_dir, "documents"))
    input_dtypes = docs_df.dtypes
    remaining_ids = set(TEXTS)
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{8, 9, 10}, {2, 3}, {6}, {7}]
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        remaining_ids -= dropped_ids
        assert (
            docs_df.dtypes,
            sorted(row["doc_id"] for row in collect_dicts(docs_df)),
        ) == (input_dtypes, sorted(remaining_ids))
    assert all(row["n_chars"] == len(row["text"]) for row in collect_dicts(docs_df))


def test_packed_token_ids_decode_to_retained_texts(spark, tmp_path):
    tokens_by_doc = defaultdict(list)
    for piece in collect_dicts(
        corpus_pipeline.run(spark, corpus(tmp_path, TEXTS)).orderBy("start")
    ):
        tokens_by_doc[piece["doc_id"]] += np.frombuffer(piece["ids"], ID_TYPE).tolist()
    tokenizer = Tokenizer.from_file(jobs.default_tokenizer())
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    } == {
        1: BASE,
        4: TEXTS[4],
        5: f"{random_text(5, 90)}\nend",
        11: "abc",
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, stage):
    data_dir = corpus(
        tmp_path, dict(enumerate([*EDGE_CASE_TEXTS, random_text("long", 60_000)]))
    )
    docs_df = with_conflicting_columns(tables.read(spark, data_dir, "documents"))
    assert len(EDGE_CASE_TEXTS) in {
        row["doc_id"] for row in collect_dicts(stage(spark, docs_df, data_dir))
    }
    result_df = stage(spark, docs_df.union(docs_df), data_dir)
    assert len(EDGE_CASE_TEXTS) in {row["doc_id"] for row in collect_dicts(result_df)}


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        jobs.nearest_vectors,
        jobs.near_duplicate_documents,
        jobs.packed_pieces,
        jobs.benchmark_contamination,
        jobs.archived_pages,
        jobs.repeated_bytes,
        jobs.repeated_passages,
        jobs.document_languages,
        jobs.document_quality,
    ],
)
def test_jobs_return_no_rows_for_empty_tables(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).count() == 0
