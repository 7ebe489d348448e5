"""Detect benchmark contamination in documents using SimHash over item-sized sliding windows.

Items are bucketed by length. For each bucket, a window of about that length slides over every
document, and its fingerprint is looked up in an index of the items' window fingerprints. Each hit
gives a candidate position, which is verified by weighted containment of word shingles. Exact
copies are always detected, since one of their windows has a Hamming distance of zero.

The benchmark is broadcast one size-bounded partition at a time, so memory use does not grow with
it. With one partition, the corpus is scanned once and never shuffled. Each additional partition
costs another scan that materializes only its matches, which are joined to the corpus at the end.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.batches import apply_text_udf, select_id_and_text, map_chunks
from logtally.llm.kernels import texts as text_arrays
from logtally.llm.kernels.arrays import concat_ranges
from logtally.llm.kernels.hashing import GOLDEN_GAMMA
from logtally.llm.kernels.simhash import HammingIndex, WindowFingerprints
from logtally.llm.kernels.worker_memory import get_or_build
from logtally.operators.joins import broadcast_if_small, join_on
from logtally.sources.scratch import Store, materialize, workspace

_MATCH_TYPE = pa.struct(
    {"item_id": pa.int64(), "similarity": pa.float64(), "start": pa.int64()}
)
# Join keys: the id avoids skew from duplicate texts; the digest separates texts that share an id.
_ROW_KEYS = ("doc_id", "digest")


@dataclass(frozen=True)
class MatchConfig:
    """Match threshold and candidate search settings.

    ``similarity`` is the minimum weighted fraction of an item's distinct shingles that must occur
    in one span of the document. ``radius`` is the maximum Hamming distance, out of 64 bits, for a
    candidate window. ``index_keys`` limits the keys per benchmark partition, at four bytes each.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    radius: int = 8
    index_keys: int = 2**24


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find the benchmark items contained in each document.

    ``documents`` requires ``doc_id`` and ``text``, and ``benchmark`` an integer ``item_id`` and
    ``text``; other columns are ignored. Words are case-folded alphanumeric runs. Shingles are
    weighted by inverse item frequency, so a shared prompt alone does not trigger a match. An item
    shorter than a shingle must appear in full. Texts that are null or have no words never match,
    and benchmark items are deduplicated. Each row is evaluated on its own text, even if its id is
    duplicated. Rows with a null ``doc_id`` are dropped.

    Returns one row per document with ``doc_id``, ``contaminated``, the highest ``similarity`` (0 if
    clean), and ``matches``: the id, similarity and starting word offset of each item's best match,
    with ties broken by earliest position.
    """
    return _with_matches(select_id_and_text(documents), benchmark, matching).select(
        "document.doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("similarity"),
        F.sort_array("matches").alias("matches"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows containing a benchmark item, even if their id is null. Preserves all columns."""
    annotated_df = _with_matches(documents, benchmark, matching)
    return annotated_df.filter(F.size("matches") == 0).select("document.*")


def _with_matches(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return each row as a ``document`` struct with an unordered ``matches`` array."""
    df = documents.select(
        F.struct("*").alias("document"), "doc_id", F.col("text").cast("string")
    )
    with workspace() as store:
        *earlier_parts, last_part = _partition_benchmark(benchmark, matching, store)
        prior_matches = F.array()
        if earlier_parts:
            df = df.withColumn("digest", F.unhex(F.sha2("text", 256)))
            df = join_on(
                df, _materialize_matches(df, earlier_parts, matching), _ROW_KEYS, "left"
            )
            prior_matches = F.coalesce("stored", prior_matches)
        matches = F.array_union(
            prior_matches,
            _match_column(df.sparkSession, _broadcast(last_part), matching),
        )
    return df.select("document", matches.alias("matches"))


def _materialize_matches(
    df: DataFrame, parts: list[DataFrame], matching: MatchConfig
) -> DataFrame:
    """Materialize matches as ``stored`` per matching row, holding one broadcast at a time."""
    match_dfs = []
    with workspace() as store:
        for part in map(_broadcast, parts):
            match = F.explode(_match_column(df.sparkSession, part, matching)).alias(
                "match"
            )
            match_dfs.append(store(df.select(*_ROW_KEYS, match), "part_matches"))
            part.destroy()
        grouped = reduce(DataFrame.union, match_dfs).groupBy(*_ROW_KEYS)
        stored_df = materialize(
            grouped.agg(F.collect_set("match").alias("stored")), "matches"
        )
    return broadcast_if_small(stored_df)


def _broadcast(part: DataFrame) -> Broadcast:
    return part.sparkSession.sparkContext.broadcast(part.toArrow())


def _match_column(
    spark: SparkSession, part: Broadcast, matching: MatchConfig
) -> Column:
    return apply_text_udf(
        spark, partial(_search_benchmark_part, part, matching), pa.list_(_MATCH_TYPE)
    )


def _search_benchmark_part(
    part: Broadcast, matching: MatchConfig, texts: pa.Array
) -> list[list[tuple]]:
    return get_or_build(_build_item_index, part, matching).search(texts)


def _partition_benchmark(
    benchmark: DataFrame, matching: MatchConfig, store: Store
) -> list[DataFrame]:
    """Return index-sized benchmark partitions of ``item_id``, ``text`` and shingle ``weights``."""

    def add_item_features(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = _normalise_words(chunk["text"])
        tokenized = [
            _decode_words(words, *span)
            for span in zip(words.offsets[:-1], words.offsets[1:])
        ]
        shingles = [list(_shingles(item, matching.shingle_words)) for item in tokenized]
        window_counts = [
            len(item) - _window_width_and_stride(len(item))[0] + 1 for item in tokenized
        ]
        chunk = chunk.append_column(
            "shingles", pa.array(shingles, pa.list_(pa.string()))
        )
        return chunk.append_column("windows", pa.array(window_counts, pa.int64()))

    distinct_df = benchmark.select(
        F.col("item_id").cast("bigint"), F.col("text").cast("string")
    ).distinct()
    schema = "item_id bigint, text string, shingles array<string>, windows bigint"
    items_df = map_chunks(distinct_df, add_item_features, schema).filter(
        F.size("shingles") > 0
    )
    items_df = store(
        items_df.withColumn("item", F.monotonically_increasing_id()), "items"
    )
    # Each byte of an item appears in several shingles, so count it as two keys.
    num_keys = F.col("windows") * HammingIndex.keys_per_entry(matching.radius)
    num_items, total_keys = items_df.agg(
        F.count("*"), F.sum(num_keys + 2 * F.octet_length("text"))
    ).first()
    num_parts = min((total_keys or 0) // matching.index_keys, num_items) + 1

    shingles_df = items_df.select("item", F.explode("shingles").alias("shingle"))
    idf_df = shingles_df.groupBy("shingle").agg(
        F.log1p(num_items / F.count("*")).alias("weight")
    )
    weight_map = F.map_from_entries(F.collect_list(F.struct("shingle", "weight")))
    weights_df = (
        shingles_df.join(idf_df, "shingle")
        .groupBy("item")
        .agg(weight_map.alias("weights"))
    )
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_parts)).alias("part")
    items_df = items_df.join(weights_df, "item").select(
        part, "item_id", "text", "weights"
    )
    items_df = store(items_df, "weighted_items")
    return [items_df.filter(F.col("part") == part) for part in range(num_parts)]


class _ItemIndex:
    """Index of window fingerprints for benchmark items, with the data to verify candidates."""

    def __init__(self, items: pa.Table, matching: MatchConfig):
        self._matching = matching
        self._ids = items["item_id"].to_pylist()
        self._weights_of = cache(lambda item: dict(items["weights"][item].as_py()))
        words = _normalise_words(items["text"].combine_chunks())
        self._lengths = np.diff(words.offsets)
        buckets = [
            _window_width_and_stride(length) for length in self._lengths.tolist()
        ]
        self._classes = sorted(set(buckets))
        widths = np.array([width for width, _ in buckets], np.int64)
        self._longest = int(widths.max(initial=1))

        window_counts = self._lengths - widths + 1
        self._entry_item = np.repeat(np.arange(len(items)), window_counts)
        self._entry_offset = concat_ranges(0, window_counts)
        starts = words.offsets[self._entry_item] + self._entry_offset
        windows = WindowFingerprints(words.values(), self._longest)
        fingerprints = np.zeros(len(starts), np.uint64)
        for width, _ in self._classes:
            in_bucket = widths[self._entry_item] == width
            fingerprints[in_bucket] = _fingerprints(windows, starts[in_bucket], width)
        self._index = HammingIndex(fingerprints, matching.radius)

    def search(self, texts: pa.Array) -> list[list[tuple[int, float, int]]]:
        """Return the id, similarity and start offset of every item found in each text."""
        words = _normalise_words(texts)
        best = [{} for _ in texts]
        for row, item, start in sorted(set(self._candidates(words))):
            similarity = self._similarity(words, row, item, start)
            if similarity >= self._matching.similarity:
                match = (self._ids[item], similarity, max(start, 0))
                best[row][item] = max(
                    best[row].get(item, match), match, key=lambda m: m[1]
                )
        return [list(matches.values()) for matches in best]

    def _candidates(self, words: text_arrays.Words) -> Iterator[tuple[int, int, int]]:
        """Yield the row, item and implied start word for each window pair within the radius."""
        windows = WindowFingerprints(words.values(), self._longest)
        lengths = np.diff(words.offsets)
        for width, stride in self._classes:
            window_counts = np.maximum((lengths - width) // stride + 1, 0)
            window_offsets = stride * concat_ranges(0, window_counts)
            starts = np.repeat(words.offsets[:-1], window_counts) + window_offsets
            window_idx, entry_idx = self._index.near(
                _fingerprints(windows, starts, width)
            )
            rows = np.searchsorted(words.offsets, starts[window_idx], "right") - 1
            item_starts = window_offsets[window_idx] - self._entry_offset[entry_idx]
            yield from zip(
                rows.tolist(),
                self._entry_item[entry_idx].tolist(),
                item_starts.tolist(),
            )

    def _similarity(
        self, words: text_arrays.Words, row: int, item: int, start: int
    ) -> float:
        """Compute weighted shingle containment at ``start``, with padding to allow insertions."""
        length, (doc_start, doc_end) = (
            int(self._lengths[item]),
            words.offsets[row : row + 2],
        )
        padding = length // 5
        span = max(doc_start + start - padding, doc_start), min(
            doc_start + start + length + padding, doc_end
        )
        span_shingles = _shingles(
            _decode_words(words, *span), min(self._matching.shingle_words, length)
        )
        weights = self._weights_of(item)
        matched_weight = math.fsum(
            weights[shingle] for shingle in weights.keys() & span_shingles
        )
        return round(matched_weight / math.fsum(weights.values()), 9)


def _build_item_index(part: Broadcast, matching: MatchConfig) -> _ItemIndex:
    return _ItemIndex(part.value, matching)


def _window_width_and_stride(num_words: int) -> tuple[int, int]:
    """Return the sliding window width and stride used to search for an item of this length.

    Length buckets are 40 percent apart. An item has at least ``stride`` windows of that width, so
    wherever it occurs in a document, one of the document's windows falls entirely inside it.
    """
    bucket_min = min(num_words, 9)
    while bucket_min >= 9 and math.ceil(bucket_min * 1.4) <= num_words:
        bucket_min = math.ceil(bucket_min * 1.4)
    stride = max(bucket_min // 6, 1)
    return bucket_min - stride + 1, stride


def _fingerprints(
    windows: WindowFingerprints, starts: np.ndarray, width: int
) -> np.ndarray:
    """Salt fingerprints by width to separate buckets while preserving distances within each."""
    return windows.at(starts, width) ^ np.uint64(width * GOLDEN_GAMMA % 2**64)


@cache
def _alphanumeric_table() -> np.ndarray:
    return np.strings.isalnum(text_arrays.all_characters())


def _normalise_words(texts: pa.Array) -> text_arrays.Words:
    padded = text_arrays.to_padded_code_points(
        [text.casefold() for text in text_arrays.decode_strings(texts)]
    )
    return text_arrays.split_words_by_mask(
        padded, _alphanumeric_table().take(padded.symbols)
    )


def _decode_words(words: text_arrays.Words, start: int, end: int) -> list[str]:
    offsets = words.spellings.offsets
    code_points = words.spellings.symbols[offsets[start] : offsets[end]]
    return code_points.tobytes().decode("utf-32-le").split()


def _shingles(words: list[str], size: int) -> set[str]:
    shifted = (words[start:] for start in range(min(size, len(words))))
    return set(map(" ".join, zip(*shifted)))
