"""Tests for exact top-k search against a brute-force sort of all scores."""

import math
import random

import pytest

from logtally.llm import jobs
from logtally.llm.top_k import top_inner_products
from tests.llm.corpora import stored, with_conflicting_columns, write_tables
from tests.support import assert_same_rows, make_df, collect_tuples


def brute_force_top_k(queries, candidates, k, skip_own_id=True):
    rows = []
    for query_id, query in queries.items():
        eligible = {
            i: v for i, v in candidates.items() if i != query_id or not skip_own_id
        }
        ranked = sorted(
            (-sum(x * y for x, y in zip(query, v)), i) for i, v in eligible.items()
        )
        rows += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(ranked[:k], 1)
        ]
    return rows


def make_vectors_df(spark, vectors_by_id, element_type="bigint"):
    rows = [
        {"vec_id": vec_id, "embedding": vector}
        for vec_id, vector in vectors_by_id.items()
    ]
    return with_conflicting_columns(
        make_df(spark, rows, f"vec_id bigint, embedding array<{element_type}>")
    )


@pytest.mark.parametrize("skip_own_id", [True, False])
def test_matches_brute_force_with_many_tiles_deep_merge_tree_and_ties(
    spark, skip_own_id
):
    rng = random.Random(5)
    vectors = {
        i: [rng.randint(-2, 2) for _ in range(4)] if i % 3 else [2] * 4
        for i in range(-9, 300)
    }
    queries = {i: vector for i, vector in vectors.items() if i % 5 == 0}
    result_df = top_inner_products(
        make_vectors_df(spark, queries),
        make_vectors_df(spark, vectors),
        7,
        skip_own_id,
        block_values=200,
        fan_in=2,
    )
    assert_same_rows(result_df, brute_force_top_k(queries, vectors, 7, skip_own_id))


def test_integer_scores_are_exact_beyond_double_precision(spark):
    vectors = {
        0: [2**30, 1],
        1: [2**30, 0],
        2: [2**30, 1],
        3: [2**30, 2],
        4: [],
        5: [-1],
    }
    result_df = top_inner_products(
        make_vectors_df(spark, vectors), make_vectors_df(spark, vectors), 9
    )
    assert_same_rows(result_df, brute_force_top_k(vectors, vectors, 9))


def test_scores_are_clamped_on_overflow(spark):
    vectors_df = make_vectors_df(spark, {0: [2**62], 1: [2**62], 2: [-(2**62)]})
    result_df = top_inner_products(vectors_df.filter("vec_id = 0"), vectors_df, 2)
    assert sorted(collect_tuples(result_df)) == [
        (0, 1, 1, 2**63 - 1),
        (0, 2, 2, 1 - 2**63),
    ]


def test_double_embeddings_match_brute_force(spark):
    vectors = {i: [math.sin(i), math.cos(i * i)] for i in range(40)}
    result_df = top_inner_products(
        make_vectors_df(spark, vectors, "double"),
        make_vectors_df(spark, vectors, "double"),
        3,
    )
    assert_same_rows(result_df, brute_force_top_k(vectors, vectors, 3))


def test_job_quantizes_with_floor_and_drops_invalid_vectors(spark, tmp_path):
    rows = {
        0: [1, -0.001],
        1: [0.5, 0.5],
        2: None,
        50: [None, 1],
        100: [math.nan, 1],
        3: [math.inf],
    }
    rows = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows.items()]
    result_df = jobs.nearest_vectors(spark, write_tables(tmp_path, embeddings=rows))
    assert collect_tuples(result_df) == [(0, 1, 1, 256 * 128 - 128)]
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]


def test_job_on_sample_vectors(spark, sample_dir):
    vectors = {
        row["vec_id"]: [math.floor(256 * x) for x in row["embedding"]]
        for row in stored(sample_dir, "embeddings")
    }
    queries = {i: vector for i, vector in vectors.items() if i % 50 == 0}
    assert_same_rows(
        jobs.nearest_vectors(spark, sample_dir), brute_force_top_k(queries, vectors, 5)
    )
