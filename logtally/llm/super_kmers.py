"""Find duplicate windows in a corpus without shuffling one row per window.

A window is a fixed number of units (bytes or words), and a seed is a shorter run of units. The
minimiser of a window is its seed with the smallest hash, so equal windows have equal minimisers.
Consecutive windows that share a minimiser form a super-k-mer (a "piece"), which is shuffled as a
single string to the minimiser's bucket (Deorowicz et al., "KMC 2", 2015). Pieces total about three
times the input size, so those for the same bucket are compressed into one block (a "parcel").

Three techniques limit bucket skew when a passage is very frequent:

* Identical pieces are deduplicated before the shuffle, and again as each bucket is read.
* Common seeds rank after all others, so a window that extends beyond a common passage is
  partitioned by the rare text next to it.
* Pieces that contain only common seeds are partitioned by a hash of their full content. Each
  distinct one is then split into single windows, which are compared in a second, small shuffle.

The set of common seeds affects only partitioning, never the result.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.batches import iter_chunks, map_batches, map_chunks
from logtally.llm.kernels import arrays, parcels
from logtally.llm.kernels.hashing import PrefixHashes, mix
from logtally.llm.kernels.texts import Texts, Words
from logtally.session import shuffle_partitions
from logtally.sources.scratch import use_shuffle_cleanup, materialize, workspace

# Bytes of pieces that a task buffers while building parcels, and the target average bucket size.
BUCKET_BYTES = 16 * 2**20
# Seeds are sampled at a rate of 1 / SAMPLE_STRIDE; a seed is common at this many sampled hits.
SAMPLE_STRIDE = 512
COMMON_SEED_THRESHOLD = 4
# The common-seed bitmap is broadcast, so it is capped at 2**29 bits (64 MiB).
_MAX_TABLE_BITS = 29
_WINDOWS_PER_SEGMENT = 2**18
_SORT_BATCH_WINDOWS = 2**16
_PACK_BATCH_BYTES = 2**20

_SEARCH_RESULT_SCHEMA = "doc_id bigint, start int, end int, text binary"
# ``anchor`` is the minimiser's offset within the piece, or -1 if the minimiser is common. A piece
# without ``text`` is a known duplicate: all of its windows are repeated.
_PIECE_SCHEMA = pa.schema(
    {"bucket": pa.int32()}
    | {
        name: pa.from_numpy_dtype(dtype)
        for name, dtype in parcels.HEADER_FIELDS.items()
    }
    | {"text": pa.large_binary()}
)


@dataclass(frozen=True)
class WindowSearch:
    """Configuration for splitting text into windows and detecting duplicates within a bucket.

    ``repeated_windows`` takes distinct pieces sorted by minimiser, document and start, and returns
    a mask of the windows to remove. If ``keep_first`` is set, the first occurrence is kept.
    """

    split: Callable[[pa.Array], Texts | Words]
    window: int
    seed: int
    keep_first: bool
    repeated_windows: Callable[[pa.RecordBatch, int], np.ndarray]


def with_repeated_spans(texts: DataFrame, search: WindowSearch) -> DataFrame:
    """Add a ``spans`` column with the unit ranges covered by repeated windows, or null if none.

    ``texts`` must have ``doc_id`` and ``text`` columns. Spans are unordered and may overlap; use
    ``merged_spans`` to merge them.
    """
    if not 0 < search.seed <= search.window:
        raise ValueError(
            "a window needs at least one unit, and a seed that fits into it"
        )
    documents = texts.select("doc_id", "text", F.lit(0).alias("start"))
    size = _text_bytes(documents)
    common = _common_seeds(documents, size, search)
    with use_shuffle_cleanup(texts.sparkSession):
        results = materialize(
            _find_repeated_spans(documents, size, search, common), "repeats"
        )
    deferred = results.filter(F.col("text").isNotNull())
    spans = results.filter(F.col("text").isNull())
    if size := _text_bytes(deferred):
        spans = spans.union(
            _find_repeated_spans(
                deferred, size, replace(search, seed=search.window), None
            )
        )
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    return texts.join(spans_by_doc, "doc_id", "left")


def merged_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each row's ``spans`` and return the row index, start and end of each merged span."""
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    rows = arrays.segment_ids(spans.value_lengths().fill_null(0).to_numpy())
    return arrays.merge_spans(rows, starts, ends)


def to_span_lists(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_rows: int
) -> pa.Array:
    """Group spans into one list for each of ``n_rows`` rows. Spans must be sorted by row."""
    offsets = np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.ListArray.from_arrays(offsets, spans)


def remove_spans(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> Texts:
    """Remove spans of symbols. Spans must be sorted, disjoint and each within a single text."""
    keep_mask = np.ones(len(texts.symbols), bool)
    keep_mask[arrays.concat_ranges(starts, ends - starts)] = False
    removed_before = arrays.lengths_to_offsets(ends - starts)[
        np.searchsorted(starts, texts.offsets)
    ]
    return Texts(texts.symbols[keep_mask], texts.offsets - removed_before)


def _text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def _find_repeated_spans(
    texts: DataFrame, size: int, search: WindowSearch, common: Broadcast | None
) -> DataFrame:
    """Return repeated spans (null ``text``) and deferred pieces that have only common seeds."""
    windows_per_piece = (search.window - search.seed + 2) / 2
    piece_bytes = size * (1 + (search.window - 1) / windows_per_piece)
    partitions = shuffle_partitions(texts.sparkSession)
    buckets = max(int(piece_bytes / BUCKET_BYTES), partitions)
    build_parcels = partial(
        _build_parcels, search=search, common=common, buckets=buckets
    )
    packed = map_batches(texts, build_parcels, parcels.PARCEL_SCHEMA)
    # Pieces are several times the input size, so allow more partitions than the session default.
    shuffled = packed.repartitionById(min(buckets, 4 * partitions), "bucket")
    shuffled = shuffled.sortWithinPartitions("bucket")
    return map_batches(
        shuffled, partial(_search_parcels, search=search), _SEARCH_RESULT_SCHEMA
    )


def _common_seeds(
    texts: DataFrame, size: int, search: WindowSearch
) -> Broadcast | None:
    """Broadcast a bitmap of common seeds, indexed by low hash bits; None if no seed is common."""

    def sample_seeds(chunk: pa.RecordBatch) -> pa.RecordBatch:
        values = search.split(chunk["text"]).values()
        n_positions = max(len(values) - search.seed + 1, 0)
        rng = np.random.default_rng(chunk["doc_id"][0].as_py() % 2**64)
        starts = rng.integers(
            n_positions, size=rng.binomial(n_positions, 1 / SAMPLE_STRIDE)
        )
        seeds = mix(PrefixHashes(values).of(starts, starts + search.seed))
        return pa.record_batch({"seed": seeds.view(np.int64)})

    # Scale the threshold with corpus size so that at most 1/8 of the largest bitmap is set.
    threshold = max(
        COMMON_SEED_THRESHOLD, size // SAMPLE_STRIDE >> (_MAX_TABLE_BITS - 3)
    )
    seed_counts = map_chunks(texts, sample_seeds, "seed bigint").groupBy("seed").count()
    with workspace() as store:
        common = store(seed_counts.filter(F.col("count") >= threshold), "common_seeds")
        if not (n_common := common.count()):
            return None
        bits = min(n_common.bit_length() + 8, _MAX_TABLE_BITS)
        slots = common.select(F.pmod("seed", F.lit(2**bits)).cast("int").alias("slot"))
        words = (
            slots.groupBy(F.shiftright("slot", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, slot % 64)")).alias("bits"))
            .toArrow()
        )
    bitmap = np.zeros(2**bits // 64, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return texts.sparkSession.sparkContext.broadcast(bitmap.view(np.uint64))


def _split_into_pieces(
    chunk: pa.RecordBatch, search: WindowSearch, common: np.ndarray | None, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Split a chunk of texts into pieces, processing long texts in segments to bound memory."""
    units = search.split(chunk["text"])
    values = units.values()
    for base in range(0, len(values), _WINDOWS_PER_SEGMENT):
        hashes = PrefixHashes(
            values[base : base + _WINDOWS_PER_SEGMENT + search.window - 1]
        )
        seeds = mix(hashes.sliding(search.seed))
        offsets = units.offsets - base
        min_ranks = arrays.sliding_minimum(
            _rank_seeds(seeds, common), search.window - search.seed + 1
        )
        rows, starts, windows = _find_minimiser_runs(min_ranks, offsets, search.window)

        ends = starts + windows + search.window - 1
        anchors = min_ranks[starts].astype(np.uint32)
        is_common = min_ranks[starts] >> 63 == 1
        partition_keys = np.where(is_common, hashes.of(starts, ends), seeds[anchors])
        columns = [
            mix(partition_keys) % buckets,
            seeds[anchors].astype(np.uint32),
            np.where(is_common, -1, anchors - starts),
            chunk["doc_id"].take(rows),
            chunk["start"].to_numpy()[rows] + starts - offsets[rows],
            windows,
            units.cut(base + starts, base + ends),
        ]
        yield pa.record_batch(columns, schema=_PIECE_SCHEMA)


def _rank_seeds(seeds: np.ndarray, common: np.ndarray | None) -> np.ndarray:
    """Build sort keys from, high bits to low: common flag, 31 hash bits, position tie-breaker."""
    ranks = seeds >> 33 << 32 | np.arange(len(seeds), dtype=np.uint64)
    if common is not None:
        ranks |= (
            common[(seeds >> 6).view(np.int64) & (len(common) - 1)]
            >> (seeds & 63)
            << 63
        )
    return ranks


def _find_minimiser_runs(
    min_ranks: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start and length of each run of windows sharing a minimiser in one text."""
    is_boundary = np.append(arrays.is_run_start(min_ranks), True)
    is_boundary[np.append(offsets, offsets - window + 1).clip(0, len(min_ranks))] = True
    boundaries = np.flatnonzero(is_boundary)
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] + window <= offsets[rows + 1]
    return rows[in_bounds], boundaries[:-1][in_bounds], np.diff(boundaries)[in_bounds]


def _find_duplicate_pieces(
    pieces: pa.RecordBatch, keep_first: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of each distinct text's first occurrence, and of duplicates to remove."""
    content_ids = pieces["text"].dictionary_encode().indices.to_numpy()
    keys = (pieces["start"].to_numpy(), pieces["doc_id"].to_numpy(), content_ids)
    order = np.lexsort(keys)
    # Duplicate input rows count as one document, so that it does not match itself.
    order = order[np.any([arrays.is_run_start(key[order]) for key in keys], axis=0)]
    is_first = arrays.is_run_start(content_ids[order])
    is_duplicate = (
        ~is_first
        if keep_first
        else np.bincount(content_ids[order])[content_ids[order]] > 1
    )
    return order[is_first], order[is_duplicate]


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches into batches of about ``target_bytes``."""
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += batch.get_total_buffer_size()
        if size >= target_bytes:
            batch = pa.concat_batches(buffer)
            buffer = []
            size = 0
            yield batch
    if buffer:
        yield pa.concat_batches(buffer)


def _build_parcels(
    batches: Iterator[pa.RecordBatch],
    search: WindowSearch,
    common: Broadcast | None,
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    bitmap = common.value if common else None
    pieces = (
        _split_into_pieces(chunk, search, bitmap, buckets)
        for chunk in iter_chunks(batches)
    )
    pack = partial(_pack_pieces, search=search, buckets=buckets)
    coalesced = _coalesce_batches(
        filter(len, chain.from_iterable(pieces)), BUCKET_BYTES
    )
    return chain.from_iterable(map(pack, coalesced))


def _pack_pieces(
    pieces: pa.RecordBatch, search: WindowSearch, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pack distinct pieces, and known duplicates without their text, into one parcel per bucket.

    Buckets are packed and emitted a few at a time to avoid copying all pieces at once.
    """
    distinct, duplicates = _find_duplicate_pieces(pieces, search.keep_first)
    # Known duplicates need no further comparison, so any uniform bucket assignment works.
    duplicate_buckets = (
        mix(pieces["doc_id"].to_numpy()[duplicates].view(np.uint64)) % buckets
    )
    bucket_ids = np.append(
        pieces["bucket"].to_numpy()[distinct], duplicate_buckets.astype(np.int32)
    )
    order = np.argsort(bucket_ids, kind="stable")
    rows = np.append(distinct, duplicates)[order]
    bucket_ids = bucket_ids[order]
    is_duplicate = order >= len(distinct)
    offsets = arrays.run_offsets(bucket_ids)
    sizes = np.diff(
        arrays.lengths_to_offsets(pc.binary_length(pieces["text"]).to_numpy()[rows])[
            offsets
        ]
    )
    for start, end in arrays.batch_slices(sizes, _PACK_BATCH_BYTES):
        row_slice = slice(offsets[start], offsets[end])
        texts = pieces["text"].take(
            pa.array(rows[row_slice], mask=is_duplicate[row_slice])
        )
        batch = (
            pieces.drop_columns("text")
            .take(rows[row_slice])
            .append_column("text", texts)
        )
        yield parcels.pack(batch, bucket_ids[row_slice])


def _search_parcels(
    batches: Iterator[pa.RecordBatch], search: WindowSearch
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, bucket_rows in groupby(rows, key=itemgetter("bucket")):
        yield from _search_bucket(parcels.unpack(bucket_rows, BUCKET_BYTES), search)


def _search_bucket(
    batches: Iterator[pa.RecordBatch], search: WindowSearch
) -> Iterator[pa.RecordBatch]:
    distinct = pa.RecordBatch.from_pylist([], _PIECE_SCHEMA).drop_columns("bucket")
    for pieces in batches:
        has_text = pc.binary_length(pieces["text"]).to_numpy() > 0
        combined = pa.concat_batches([distinct, pieces.filter(has_text)])
        distinct, duplicates = map(
            combined.take, _find_duplicate_pieces(combined, search.keep_first)
        )
        duplicates = pa.concat_batches([duplicates, pieces.filter(~has_text)])
        yield _build_result_batch(
            *_piece_spans(duplicates, search), pa.nulls(len(duplicates))
        )

    is_common = distinct["anchor"].to_numpy() < 0
    deferred = distinct.filter(is_common)
    yield _build_result_batch(*_piece_spans(deferred, search), deferred["text"])

    # Windows in a piece differ in minimiser offset, so a single-piece group has no duplicates.
    keys = [distinct[name].to_numpy() for name in ("start", "doc_id", "minimiser")]
    order = np.lexsort(keys)
    order = order[~is_common[order]]
    sizes = np.diff(arrays.run_offsets(keys[-1][order]))
    candidates = distinct.take(order[np.repeat(sizes > 1, sizes)])
    offsets = arrays.lengths_to_offsets(sizes[sizes > 1])
    group_windows = np.diff(
        arrays.lengths_to_offsets(candidates["windows"].to_numpy())[offsets]
    )
    for start, end in arrays.batch_slices(group_windows, _SORT_BATCH_WINDOWS):
        pieces = candidates[offsets[start] : offsets[end]]
        windows = pieces["windows"].to_numpy()
        is_repeated = search.repeated_windows(pieces, search.window)
        starts = arrays.concat_ranges(pieces["start"].to_numpy(), windows)[is_repeated]
        rows = arrays.segment_ids(windows)[is_repeated]
        rows, starts, ends = arrays.merge_spans(rows, starts, starts + search.window)
        yield _build_result_batch(
            pieces["doc_id"].take(rows), starts, ends, pa.nulls(len(rows))
        )


def _piece_spans(
    pieces: pa.RecordBatch, search: WindowSearch
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    starts = pieces["start"].to_numpy()
    return (
        pieces["doc_id"],
        starts,
        starts + pieces["windows"].to_numpy() + search.window - 1,
    )


def _build_result_batch(
    doc_ids: pa.Array, starts: np.ndarray, ends: np.ndarray, texts: pa.Array
) -> pa.RecordBatch:
    columns = [
        doc_ids,
        starts.astype(np.int32),
        ends.astype(np.int32),
        texts.cast(pa.binary()),
    ]
    return pa.record_batch(columns, ["doc_id", "start", "end", "text"])
