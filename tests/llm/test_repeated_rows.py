"""Tests for how operators handle duplicate rows, non-unique IDs and null IDs."""

import pytest

from logtally.llm import jobs
from logtally.llm.decontamination import (
    MatchConfig,
    find_contamination,
    drop_contaminated,
)
from logtally.llm.top_k import top_inner_products
from tests.llm.corpora import random_text, with_conflicting_columns, write_tables
from tests.support import assert_same_rows, make_df, collect_tuples


def rows_to_dicts(column_names, rows):
    return [dict(zip(column_names.split(), row)) for row in rows]


@pytest.mark.parametrize("block_values", [4, 2**22])
def test_top_k_deduplicates_queries_and_candidates(spark, block_values):
    def make_vectors_df(rows):
        schema = "vec_id bigint, embedding array<bigint>"
        return make_df(spark, rows_to_dicts("vec_id embedding", rows), schema)

    queries_df = make_vectors_df([(0, [1]), (0, [1]), (None, [1])])
    self_matches = [(0, [value]) for value in range(20, 25)]
    candidates_df = make_vectors_df(
        [*self_matches, *[(1, [9])] * 5, (2, [8]), (2, [7]), (3, [6]), (None, [99])]
    )
    result_df = top_inner_products(
        queries_df, candidates_df, 3, block_values=block_values
    )
    assert_same_rows(result_df, [(0, 1, 1, 9), (0, 2, 2, 8), (0, 3, 2, 7)])


def test_each_page_row_is_listed_once_with_its_own_size(spark, tmp_path):
    pages = [
        (1, "same"),
        (2, "other text"),
        *[(9, "same")] * 2,
        (9, "other text"),
        (None, ""),
    ]
    data_dir = write_tables(tmp_path, pages=rows_to_dicts("page_id html", pages))
    assert_same_rows(
        jobs.archived_pages(spark, data_dir).drop("payload_digest"),
        [
            (1, 4, "revisit", 9),
            (2, 10, "revisit", 9),
            (9, 4, "response", None),
            (9, 4, "response", None),
            (9, 10, "response", None),
        ],
    )


@pytest.mark.parametrize("index_keys", [2**24, 12_000])
def test_contamination_is_checked_per_row_regardless_of_benchmark_sharding(
    spark, index_keys
):
    items = [(n, random_text(n, 20)) for n in range(8)]
    contaminated = " ".join(text for _, text in items)
    clean = random_text("clean", 50)
    rows = [
        (1, contaminated),
        (1, contaminated),
        (2, contaminated),
        (2, clean),
        (None, items[0][1]),
        (None, clean),
    ]
    rows += [(None, text) for _, text in items[1:]]
    docs_df = with_conflicting_columns(
        make_df(spark, rows_to_dicts("doc_id text", rows), "doc_id bigint, text string")
    )
    benchmark_df = make_df(
        spark, rows_to_dicts("item_id text", items), "item_id bigint, text string"
    )
    config = MatchConfig(index_keys=index_keys)
    all_item_ids = list(range(8))

    result_df = find_contamination(docs_df, benchmark_df, config).select(
        "doc_id", "matches.item_id"
    )
    assert_same_rows(
        result_df, [(1, all_item_ids), (1, all_item_ids), (2, all_item_ids), (2, [])]
    )
    clean_df = drop_contaminated(docs_df, benchmark_df, config)
    assert clean_df.dtypes == docs_df.dtypes
    assert_same_rows(clean_df.select("doc_id", "text"), [(2, clean), (None, clean)])


@pytest.mark.parametrize("job", [jobs.document_languages, jobs.document_quality])
def test_duplicate_documents_get_identical_scores(spark, tmp_path, job):
    duplicate = (1, random_text(1, 80), "xx", "site")
    rows = [
        duplicate,
        duplicate,
        (2, "$$$ ###", None, None),
        (None, random_text(3, 80), "xx", "site"),
    ]
    data_dir = write_tables(
        tmp_path,
        documents=rows_to_dicts("doc_id text lang source", rows),
        labels=rows_to_dicts("doc_id quality", [(1, 1), (2, 0)]),
    )
    first, second, other = collect_tuples(job(spark, data_dir).orderBy("doc_id"))
    assert first == second and (first[0], other[0]) == (1, 2)
