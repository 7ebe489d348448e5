"""Exact top-k inner product search using tiled matrix multiplication.

Queries are hash-partitioned into blocks and candidates into shards. The hash covers both id and
vector, so duplicates of either do not cause skew. Each task multiplies one block by one shard,
tile by tile, and keeps the top ``k`` per query. The partial results are then merged by tree
aggregation. Nothing is broadcast, and task memory is independent of the size of either table.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from logtally.llm.kernels.arrays import segment_ids, concat_ranges
from logtally.session import configure_worker_pythonpath, shuffle_partitions

# Target number of vector components per block or shard, and of scores per tile.
BLOCK_VALUES = 2**22
TILE_SCORES = 2**20

_LONG = np.iinfo(np.int64)


def is_valid_vector(vector: Column | str) -> Column:
    """Return whether a vector is non-null and has only finite components."""
    all_finite = F.forall(vector, lambda value: F.abs(value.cast("double")) < math.inf)
    return F.coalesce(all_finite, F.lit(False))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_values: int = BLOCK_VALUES,
    fan_in: int = 32,
) -> DataFrame:
    """Return up to ``k`` candidates with the highest inner product for each query.

    Both tables must have ``vec_id`` and ``embedding`` columns; other columns are ignored. Rows
    with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors
    are zero-padded. If both tables have integer embeddings, scores are exact integers clamped to
    the 64-bit range; otherwise they are doubles.

    Duplicate rows count once. Different vectors with the same id are separate candidates, but as
    queries they share one result list.

    Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1, and fan_in at least 2")
    inputs = [
        df.filter(F.col("vec_id").isNotNull() & is_valid_vector("embedding")).select(
            F.col("vec_id").cast("bigint"), "embedding"
        )
        for df in (queries, candidates)
    ]
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in inputs
    )
    (n_queries, query_dim), (n_candidates, candidate_dim) = (
        df.agg(F.count("*"), F.max(F.size("embedding"))).first() for df in inputs
    )
    dim = max(query_dim or 1, candidate_dim or 1)
    rows_per_block = max(block_values // max(dim, k), 1)
    n_blocks = n_queries // rows_per_block + 1
    # More shards increase parallelism, but each adds a partial result per query to merge.
    target_shards = shuffle_partitions(queries.sparkSession) // n_blocks
    n_shards = max(
        n_candidates // rows_per_block + 1,
        min(target_shards, n_candidates // (100 * k)),
    )

    configure_worker_pythonpath(queries.sparkSession)
    replicated = _partition_and_replicate(
        inputs[0], "block", n_blocks, "shard", n_shards
    ).unionByName(
        _partition_and_replicate(inputs[1], "shard", n_shards, "block", n_blocks)
    )
    top_k = replicated.groupBy("block", "shard").applyInArrow(
        lambda vectors: _search_shard(vectors, dim, k, exclude_self, is_integral),
        f"query_id bigint, shard bigint, vec_id bigint, score {'bigint' if is_integral else 'double'}",
    )
    # Negate the score so that an ascending sort gives rank order, with ties broken by id.
    entry = F.struct((-F.col("score")).alias("loss"), "vec_id")
    top_k = top_k.select("query_id", "shard", F.array(entry).alias("best"))
    merged = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias(
        "best"
    )
    while True:
        parent = F.floor(F.col("shard") / fan_in).alias("shard")
        top_k = top_k.groupBy("query_id", parent).agg(merged)
        if (n_shards := math.ceil(n_shards / fan_in)) == 1:
            break
    return top_k.select("query_id", F.posexplode("best").alias("place", "hit")).select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        "hit.vec_id",
        (-F.col("hit.loss")).alias("score"),
    )


def _partition_and_replicate(
    vectors: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Hash-partition distinct vectors and replicate each to every partition of the other side."""
    return vectors.distinct().withColumns(
        {
            "is_query": F.lit(partition_col == "block"),
            partition_col: F.pmod(
                F.xxhash64("vec_id", "embedding"), F.lit(n_partitions)
            ),
            replica_col: F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))),
        }
    )


def _search_shard(
    vectors: pa.Table, dim: int, k: int, exclude_self: bool, is_integral: bool
) -> pa.Table:
    """Return the top ``k`` candidates in one shard for each query in one block."""
    dtype = np.int64 if is_integral else np.float64
    block = vectors.filter(pc.field("is_query"))
    shard = vectors.filter(~pc.field("is_query")).sort_by("vec_id")
    queries, candidates = _to_matrix(block, dim, dtype), _to_matrix(shard, dim, dtype)
    if is_integral:
        # Doubles represent integers exactly up to 2**53. Fall back to Python ints beyond that.
        max_abs = (
            np.abs(matrix.astype(np.float64)).max(initial=0)
            for matrix in (queries, candidates)
        )
        compute_dtype = np.float64 if math.prod(max_abs) * dim < 2**53 else object
        queries, candidates = queries.astype(compute_dtype), candidates.astype(
            compute_dtype
        )

    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    tile_results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, dtype))]
    tile_rows = max(TILE_SCORES // max(len(shard), 1), 1)
    for start in range(0, len(block) if len(shard) else 0, tile_rows):
        scores = queries[start : start + tile_rows] @ candidates.T
        if scores.dtype == object:
            scores = scores.clip(-_LONG.max, _LONG.max).astype(np.int64)
        if exclude_self:
            _mask_self_matches(
                scores, query_ids[start : start + tile_rows], candidate_ids
            )
        rows, columns = _select_top_k(scores, min(k, len(shard)))
        tile_results.append(
            (start + rows, columns, scores[rows, columns].astype(dtype))
        )
    rows, columns, scores = map(np.concatenate, zip(*tile_results))
    hits = pa.table(
        {
            "query_id": block["vec_id"].take(rows),
            "shard": block["shard"].take(rows),
            "vec_id": shard["vec_id"].take(columns),
            "score": scores,
        }
    )
    return (
        hits.filter(pc.field("query_id") != pc.field("vec_id"))
        if exclude_self
        else hits
    )


def _to_matrix(vectors: pa.Table, dim: int, dtype: type) -> np.ndarray:
    embeddings = vectors["embedding"].combine_chunks()
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dim), dtype)
    matrix[segment_ids(lengths), concat_ranges(0, lengths)] = (
        embeddings.flatten().to_numpy()
    )
    return matrix


def _mask_self_matches(
    scores: np.ndarray, query_ids: np.ndarray, sorted_ids: np.ndarray
) -> None:
    """Set scores to the minimum value, in place, where the candidate id equals the query id."""
    starts = np.searchsorted(sorted_ids, query_ids)
    counts = np.searchsorted(sorted_ids, query_ids, "right") - starts
    min_score = _LONG.min if scores.dtype == np.int64 else -np.inf
    scores[segment_ids(counts), concat_ranges(starts, counts)] = min_score


def _select_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of each row's top ``k`` scores without sorting; ties go to the leftmost."""
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > threshold
    is_tied = scores == threshold
    remaining = k - is_above.sum(axis=1, keepdims=True)
    overflow_rows = np.flatnonzero(is_tied.sum(axis=1, keepdims=True) > remaining)
    is_tied[overflow_rows] &= (
        is_tied[overflow_rows].cumsum(axis=1) <= remaining[overflow_rows]
    )
    return np.nonzero(is_above | is_tied)
