"""Remove all occurrences of long repeated byte strings using a partitioned suffix array.

Two suffixes can share their first ``min_bytes`` only if those bytes have the same minimiser at the
same offset, so ``super_kmers`` partitions suffixes by minimiser and each bucket is merge-sorted
independently. Comparisons find the longest common prefix by binary search on prefix hashes, and the
final order is verified against the raw bytes. Duplicates are then adjacent in the suffix array.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logtally.llm import super_kmers
from logtally.llm.batches import select_id_and_text, map_chunks
from logtally.llm.kernels import arrays
from logtally.llm.kernels.suffix_sort import sort_suffixes
from logtally.llm.kernels.texts import as_binary, to_utf8

_SEED_BYTES = 24
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: int, end: int>>, kept binary"


def remove_repeated_bytes(documents: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    ``documents`` requires ``doc_id`` and ``text`` (read as UTF-8); other columns are ignored.
    Duplicate rows count as one document and each get the same result. All occurrences are removed,
    including the first. Matches may overlap or be in the same document, but never span documents.

    Returns, per document, ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as half-open byte
    offsets, and the remaining bytes as ``kept`` (binary, since removal may split a character). Null
    text is treated as empty, and text shorter than ``min_bytes`` is unchanged even if duplicated.
    """
    search = super_kmers.WindowSearch(
        split=to_utf8,
        window=min_bytes,
        seed=min(_SEED_BYTES, (min_bytes + 1) // 2),
        keep_first=False,
        repeated_windows=_flag_repeated_suffixes,
    )
    texts_with_spans = super_kmers.with_repeated_spans(
        select_id_and_text(documents), search
    )
    return map_chunks(texts_with_spans, _remove_byte_spans, _RESULT_SCHEMA)


def _flag_repeated_suffixes(pieces: pa.RecordBatch, depth: int) -> np.ndarray:
    """Return a mask of windows whose suffix shares its first ``depth`` bytes with another suffix."""
    texts = to_utf8(pieces["text"])
    window_counts = pieces["windows"].to_numpy()
    suffixes = arrays.concat_ranges(texts.offsets[:-1], window_counts)
    # Group by minimiser and its offset, which decreases by one with each successive suffix.
    minimisers = pieces["minimiser"].to_numpy().astype(np.int64)
    group_keys = arrays.concat_ranges(
        minimisers * depth - pieces["anchor"].to_numpy(), window_counts
    )
    order = np.argsort(group_keys)
    sizes = np.diff(arrays.run_offsets(group_keys[order]))
    candidates = suffixes[order[np.repeat(sizes > 1, sizes)]]

    suffix_array, same_as_next = sort_suffixes(
        texts.symbols, candidates, sizes[sizes > 1], depth
    )
    is_repeated = np.zeros(len(texts.symbols), bool)
    is_repeated[suffix_array[:-1][same_as_next]] = is_repeated[
        suffix_array[1:][same_as_next]
    ] = True
    return is_repeated[suffixes]


def _remove_byte_spans(chunk: pa.RecordBatch) -> pa.RecordBatch:
    texts = to_utf8(chunk["text"])
    rows, starts, ends = super_kmers.merged_spans(chunk["spans"])
    deduped_texts = super_kmers.remove_spans(
        texts, texts.offsets[rows] + starts, texts.offsets[rows] + ends
    )
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_bytes": np.diff(texts.offsets),
            "spans": super_kmers.to_span_lists(rows, starts, ends, len(chunk)),
            "kept": as_binary(deduped_texts).cast(pa.binary()),
        }
    )
