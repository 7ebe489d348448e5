"""Near-duplicate document detection using fast similarity sketches, LSH and exact verification.

1. Deduplicate documents with identical word sequences, keeping the smallest ``doc_id``.
2. Split each remaining sketch into LSH bands. Documents that match in a band share a bucket.
3. Verify each bucket member against the bucket's pivot, its most central member. For a cluster of
   near-duplicates this takes a few comparisons per document, regardless of cluster size.
4. In buckets that still span multiple components, compare members outside the main component with
   all other members in bounded tiles. A similarity bound with no false negatives selects the pairs
   to verify, so the components match those from verifying every candidate, but few are emitted.
"""

import hashlib
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.batches import select_id_and_text, map_chunks
from logtally.llm.kernels import similarity_sketch as sketching
from logtally.llm.kernels.arrays import segment_ids
from logtally.llm.kernels.texts import Words, split_words
from logtally.operators.graph import connected_components
from logtally.operators.joins import broadcast_if_small, join_lookup
from logtally.sources.scratch import Store, materialize, workspace

# Approximate number of documents on each side of a pairwise comparison tile.
TILE_DOCUMENTS = 256

_CANDIDATE_SCHEMA = "bucket bigint, node bigint, root bigint, other bigint, other_root bigint, has_more boolean"
_FIRST_PROPOSALS = 16
_SKETCH_CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold, shingle size and LSH banding parameters.

    With the default bands, the probability that a pair shares no bucket is 3e-6 at 80 percent
    similarity and 7e-9 at 85 percent. A much lower threshold needs fewer rows per band.
    """

    percent: int = 80
    shingle_words: int = 5
    bands: int = 32
    rows_per_band: int = 5

    def links(
        self, intersection_size: np.ndarray | int, union_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether the Jaccard similarity meets the threshold."""
        return 100 * intersection_size >= self.percent * union_size


def find_near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents into connected components by the Jaccard similarity of their word shingles.

    ``documents`` requires ``doc_id`` and ``text``; other columns are ignored. Duplicate rows count
    as one document and each get the same result. Text is split on ASCII whitespace, with A to Z
    lowercased. A text shorter than the shingle size yields one shingle. A text that is null or has
    no words yields none and never matches, not even another empty text.

    Returns, per document, ``doc_id``, ``n_shingles`` (distinct by 64-bit hash), ``component_id``
    (the smallest ``doc_id`` in its group) and ``kept`` (true only for that smallest ``doc_id``).
    """
    texts = select_id_and_text(documents)
    sketch_chunk = partial(_sketch, similarity=similarity)
    schema = "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>"
    with workspace() as store:
        sketches = store(
            map_chunks(texts, sketch_chunk, schema, _SKETCH_CHUNK_BYTES), "sketches"
        )
        unique_docs = store(
            sketches.filter(F.col("n_shingles") > 0)
            .groupBy("digest", "n_shingles")
            .agg(
                F.min("doc_id").alias("node"),
                F.first("buckets").alias("buckets"),
                F.count("*").alias("copies"),
            ),
            "originals",
        )
        roots = _link_originals(
            _find_colliding_buckets(unique_docs, store), texts, similarity, store
        )
        assignments = join_lookup(
            unique_docs.select("digest", "node", "copies"), roots, ["node"], "left"
        )
        assignments = store(
            assignments.filter((F.col("copies") > 1) | F.col("root").isNotNull()),
            "places",
        )
        groups = join_lookup(
            sketches.drop("buckets"), assignments, ["digest"], "left"
        ).select(
            "doc_id",
            "n_shingles",
            F.coalesce("root", "node", "doc_id").alias("component_id"),
        )
        groups = materialize(groups, "near_duplicates")
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def dedupe_documents(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the smallest ``doc_id`` in each near-duplicate group, preserving all columns."""
    duplicates = find_near_duplicate_groups(documents, similarity).filter(
        ~F.col("kept")
    )
    duplicates = broadcast_if_small(duplicates.select("doc_id"))
    return documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "anti"
    )


def _lowercase_words(texts: pa.Array) -> Words:
    return split_words(
        pa.array([text.lower() for text in _as_bytes(texts)], pa.large_binary())
    )


def _as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def _shingle_sets(
    words: Words, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    return sketching.distinct_elements(*words.shingle_hashes(similarity.shingle_words))


def _sketch(chunk: pa.RecordBatch, similarity: SimilarityConfig) -> pa.RecordBatch:
    words = _lowercase_words(chunk["text"])
    shingles, sizes = _shingle_sets(words, similarity)
    sketches = sketching.fast_sketches(
        shingles, sizes, similarity.bands * similarity.rows_per_band
    )
    normalized_texts = words.cut(words.offsets[:-1], words.offsets[1:])
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_shingles": sizes,
            "digest": [hashlib.sha256(text).digest() for text in normalized_texts],
            "buckets": list(sketching.band_keys(sketches, similarity.bands)),
        }
    )


def _find_colliding_buckets(unique_docs: DataFrame, store: Store) -> DataFrame:
    """Return the members of buckets that hold more than one document.

    ``company`` is a centrality score: the total size of a member's colliding buckets. A text from
    which many others were derived matches them in most bands, so it scores highest.
    """
    members = unique_docs.select(
        F.explode("buckets").alias("bucket"), "node", "n_shingles"
    )
    bucket_sizes = store(
        members.groupBy("bucket").count().filter(F.col("count") > 1), "bucket_sizes"
    )
    centrality = F.sum("count").over(Window.partitionBy("node"))
    members = join_lookup(members, bucket_sizes, ["bucket"]).withColumn(
        "company", centrality
    )
    return store(members.drop("count"), "members")


def _link_originals(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Return ``node`` and ``root`` for each unique document connected to one with a smaller ID."""
    candidate_nodes = broadcast_if_small(members.select("node").distinct())
    texts = store(
        texts.toDF("node", "text").join(candidate_nodes, "node", "semi"), "texts"
    )
    pivot = F.max(F.struct("company", "node"))["node"].alias("other")
    pivots = store(members.groupBy("bucket").agg(pivot), "pivots")
    members = join_lookup(members, pivots, ["bucket"]).filter(
        F.col("node") != F.col("other")
    )
    roots = connected_components(
        _verify_pairs(members.select("node", "other"), texts, similarity)
    )

    # Emit only the top candidates for each node outside the main component, since one verified edge
    # is enough to merge it. Reprocess truncated buckets with a higher limit until none remain.
    max_candidates = _FIRST_PROPOSALS
    while not (
        members := _find_unresolved_members(members, roots, texts, similarity, store)
    ).isEmpty():
        candidates = store(
            _generate_candidate_pairs(
                members, texts, similarity, max_candidates, store
            ),
            "proposals",
        )
        pairs = candidates.select("node", "other", "root", "other_root")
        edges = _verify_pairs(pairs, texts, similarity).select("root", "other_root")
        merges = connected_components(edges)
        remapped = join_lookup(roots, merges.toDF("root", "new_root"), ["root"], "left")
        roots = store(
            merges.union(remapped.select("node", F.coalesce("new_root", "root"))),
            "roots",
        )
        if (
            truncated_buckets := candidates.filter("has_more").select("bucket")
        ).isEmpty():
            break
        members = join_lookup(
            members, store(truncated_buckets.distinct(), "buckets"), ["bucket"], "semi"
        )
        max_candidates *= _FIRST_PROPOSALS
    return roots


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct pairs that meet the Jaccard threshold on full, unhashed shingle sets."""

    def verify_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        @lru_cache(maxsize=4)
        def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
            words = text.lower().split()
            size = min(similarity.shingle_words, len(words))
            return set(zip(*(words[start:] for start in range(size))))

        is_match = []
        for text_pair in zip(_as_bytes(chunk["text"]), _as_bytes(chunk["other_text"])):
            left, right = map(get_shingles, text_pair)
            overlap = len(left & right)
            is_match.append(similarity.links(overlap, len(left) + len(right) - overlap))
        return chunk.select(pair_columns).filter(pa.array(is_match))

    # One pivot can be ``other`` in most pairs; Spark splits such skewed partitions in a plain join.
    pair_columns = pairs.columns
    other_texts = texts.toDF("other", "other_text")
    pairs_with_texts = pairs.distinct().join(texts, "node").join(other_texts, "other")
    return map_chunks(pairs_with_texts, verify_chunk, pairs.schema)


def _find_unresolved_members(
    members: DataFrame,
    roots: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    store: Store,
) -> DataFrame:
    """Return members of multi-component buckets, pruning those proven to have no new match."""
    labelled = join_lookup(
        members.select("bucket", "node", "n_shingles"), roots, ["node"], "left"
    )
    members = _find_multi_component_buckets(
        labelled.withColumn("root", F.coalesce("root", "node")), store
    )
    is_hot_bucket = F.col("outsiders") > TILE_DOCUMENTS
    if members.filter(is_hot_bucket).isEmpty():
        return members
    hot_bucket_nodes = store(
        members.filter(is_hot_bucket).select("node", "root").distinct(), "crowd"
    )
    shared_counts = _count_shared_shingles(
        join_lookup(texts, hot_bucket_nodes, ["node"]), similarity, store
    )
    # Jaccard upper bound: the best possible match has all the shared shingles and minimal extras.
    min_unshared = F.greatest(F.col("smallest") - F.col("shared"), F.lit(0))
    may_match = similarity.links(F.col("shared"), F.col("n_shingles") + min_unshared)
    candidates = join_lookup(members, shared_counts, ["node"], "left").filter(
        ~is_hot_bucket | may_match
    )
    return _find_multi_component_buckets(candidates, store)


def _find_multi_component_buckets(members: DataFrame, store: Store) -> DataFrame:
    """Return members of buckets that span multiple components, with bucket statistics.

    ``main`` is the bucket's most common root, and ``outsiders`` counts members with any other root.
    """
    members = members.select("bucket", "node", "n_shingles", "root")
    bucket_stats = (
        members.groupBy("bucket", "root")
        .agg(F.count("*").alias("count"), F.min("n_shingles").alias("smallest"))
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            F.min("smallest").alias("smallest"),
            F.max_by("root", "count").alias("main"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
    )
    mixed_buckets = store(bucket_stats.filter(F.col("outsiders") > 0), "mixed_buckets")
    return store(join_lookup(members, mixed_buckets, ["bucket"]), "unsettled")


def _count_shared_shingles(
    hot_bucket_docs: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Count each node's shingles that also occur in any other component of ``hot_bucket_docs``.

    Unrelated documents with the same boilerplate create hot buckets. This count prunes them in
    linear time, whereas pairwise comparison would take quadratic time.
    """

    def explode_shingles(chunk: pa.RecordBatch) -> pa.RecordBatch:
        shingles, sizes = _shingle_sets(_lowercase_words(chunk["text"]), similarity)
        rows = chunk.select(["node", "root"]).take(segment_ids(sizes))
        return rows.append_column("shingle", pa.array(shingles.view(np.int64)))

    shingles = map_chunks(
        hot_bucket_docs, explode_shingles, "node bigint, root bigint, shingle bigint"
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("root") < F.max("root")).alias("is_shared")
    )
    shared_shingles = store(
        shingle_flags.filter("is_shared").select("shingle"), "shared_shingles"
    )
    counts = (
        join_lookup(shingles, shared_shingles, ["shingle"], "semi")
        .groupBy("node")
        .count()
    )
    return store(counts.toDF("node", "shared"), "shared_counts")


def _generate_candidate_pairs(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    max_candidates: int,
    store: Store,
) -> DataFrame:
    """Partition each bucket's comparison matrix into tiles and generate candidate pairs per tile.

    Rows are queries (members outside the main component) and columns are targets (all members).
    """

    def compute_parity_bitmaps(chunk: pa.RecordBatch) -> pa.RecordBatch:
        shingles, sizes = _shingle_sets(_lowercase_words(chunk["text"]), similarity)
        parities = [
            bitmap.tobytes() for bitmap in sketching.parity_bitmaps(shingles, sizes)
        ]
        return pa.record_batch({"node": chunk["node"], "parity": parities})

    def hash_to_tile_index(count_col: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.ceil(F.col(count_col) / TILE_DOCUMENTS))

    def explode_tile_indices(count_col: str) -> Column:
        return F.explode(
            F.sequence(F.lit(0), F.ceil(F.col(count_col) / TILE_DOCUMENTS) - 1)
        )

    bitmaps = store(
        map_chunks(texts, compute_parity_bitmaps, "node bigint, parity binary"),
        "outlines",
    )
    members = join_lookup(members, bitmaps, ["node"])
    queries = members.filter(F.col("root") != F.col("main")).withColumns(
        {
            "asks": F.lit(True),
            "row": hash_to_tile_index("outsiders"),
            "column": explode_tile_indices("size"),
        }
    )
    targets = members.withColumns(
        {
            "asks": F.lit(False),
            "row": explode_tile_indices("outsiders"),
            "column": hash_to_tile_index("size"),
        }
    )
    return (
        queries.unionByName(targets)
        .groupBy("bucket", "row", "column")
        .applyInArrow(
            lambda tile: _generate_tile_candidates(tile, similarity, max_candidates),
            _CANDIDATE_SCHEMA,
        )
    )


def _generate_tile_candidates(
    tile: pa.Table, similarity: SimilarityConfig, max_candidates: int
) -> pa.Table:
    """Return each query's top candidates in other components that pass the parity bitmap filter."""
    columns = ("node", "root", "n_shingles", "asks")
    nodes, roots, sizes, is_query = (tile[name].to_numpy() for name in columns)
    parities = np.frombuffer(b"".join(tile["parity"].to_pylist()), np.uint64).reshape(
        len(tile), -1
    )
    min_distance = np.bitwise_count(parities[is_query, None] ^ parities[~is_query]).sum(
        axis=2, dtype=np.int64
    )
    min_distance = np.maximum(
        min_distance, np.abs(sizes[is_query, None] - sizes[~is_query])
    )
    size_sum = sizes[is_query, None] + sizes[~is_query]
    may_match = similarity.links(size_sum - min_distance, size_sum + min_distance) & (
        roots[is_query, None] != roots[~is_query]
    )

    top_targets = np.argsort(
        np.where(may_match, min_distance / size_sum, np.inf), axis=1
    )[:, :max_candidates]
    query_idx, rank = np.nonzero(np.take_along_axis(may_match, top_targets, axis=1))
    endpoints = (
        np.flatnonzero(is_query)[query_idx],
        np.flatnonzero(~is_query)[top_targets[query_idx, rank]],
    )
    left, right = np.where(
        nodes[endpoints[0]] > nodes[endpoints[1]], endpoints, endpoints[::-1]
    )
    return pa.table(
        {
            "bucket": tile["bucket"].take(left),
            "node": nodes[left],
            "root": roots[left],
            "other": nodes[right],
            "other_root": roots[right],
            "has_more": may_match.sum(axis=1)[query_idx] > max_candidates,
        }
    )
