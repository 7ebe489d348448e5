"""Suffix merge sort with hash-based comparisons and byte-level verification of the result."""

from collections.abc import Callable
from functools import partial
from itertools import count

import numpy as np

from logtally.llm.kernels.arrays import lengths_to_offsets, segment_ids, concat_ranges
from logtally.llm.kernels.hashing import GOLDEN_GAMMA, PrefixHashes

_Comparator = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Each merge is split into chunks of this many output elements, all processed in lockstep.
_STRETCH = 16


def sort_suffixes(
    data: np.ndarray,
    suffixes: np.ndarray,
    group_sizes: np.ndarray,
    depth: int,
    base: int = GOLDEN_GAMMA,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each group of suffixes of ``data`` by their first ``depth`` bytes, which must exist.

    Returns the suffix array and a mask that marks, for each entry but the last, whether the next
    has the same group and ``depth``-byte prefix. Adjacent entries are verified byte by byte; if a
    hash collision left any out of order, the sort is retried with a different base.
    """
    prefixes = np.ndarray(len(data) - depth + 1, f"S{depth}", data, strides=1)
    group_ids = segment_ids(group_sizes)
    same_group = group_ids[:-1] == group_ids[1:]
    for attempt in count():
        hashes = PrefixHashes(data, (base + 2 * attempt * GOLDEN_GAMMA) % 2**64)
        suffix_array = _merge_sort(
            suffixes, group_sizes, partial(_precedes, data, hashes, depth)
        )
        sort_keys = prefixes[suffix_array]
        if not np.any(same_group & (sort_keys[:-1] > sort_keys[1:])):
            return suffix_array, same_group & (sort_keys[:-1] == sort_keys[1:])


def longest_common_extension(
    hashes: PrefixHashes, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    """Find the common prefix length of each suffix pair, up to ``limit``, by binary search."""
    lcp = np.zeros(len(left), np.int64)
    for bit in reversed(range(limit.bit_length())):
        candidate = np.minimum(lcp + (1 << bit), limit)
        is_match = hashes.of(left, left + candidate) == hashes.of(
            right, right + candidate
        )
        lcp = np.where(is_match, candidate, lcp)
    return lcp


def _precedes(
    data: np.ndarray,
    hashes: PrefixHashes,
    depth: int,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    lcp = longest_common_extension(hashes, left, right, depth - 1)
    return data[left + lcp] < data[right + lcp]


def _merge_sort(
    items: np.ndarray, group_sizes: np.ndarray, precedes: _Comparator
) -> np.ndarray:
    """Sort all groups at once with a bottom-up merge sort."""
    offsets = lengths_to_offsets(group_sizes)
    width = 1
    while width < group_sizes.max(initial=0):
        merge_counts = (group_sizes + width - 1) // (2 * width)
        group_ids = segment_ids(merge_counts)
        start = offsets[group_ids] + 2 * width * concat_ranges(0, merge_counts)
        end = np.minimum(start + 2 * width, offsets[group_ids + 1])
        items = _merge(items, start, start + width, end, precedes)
        width *= 2
    return items


def _merge(
    items: np.ndarray,
    start: np.ndarray,
    middle: np.ndarray,
    end: np.ndarray,
    precedes: _Comparator,
) -> np.ndarray:
    """Merge each pair of sorted runs ``items[start:middle]`` and ``items[middle:end]``."""
    chunk_counts = -((start - end) // _STRETCH)
    start, middle, end = (
        np.repeat(bound, chunk_counts) for bound in (start, middle, end)
    )
    chunk_starts = _STRETCH * concat_ranges(0, chunk_counts)

    # Merge path: binary search for how many outputs before each chunk come from the left run.
    low = np.maximum(chunk_starts - (end - middle), 0)
    high = np.minimum(chunk_starts, middle - start)
    while len(active := np.flatnonzero(low < high)):
        pivot = (low[active] + high[active]) // 2
        last_right = middle[active] + chunk_starts[active] - pivot - 1
        search_lower = precedes(items[last_right], items[start[active] + pivot])
        high[active[search_lower]] = pivot[search_lower]
        low[active[~search_lower]] = pivot[~search_lower] + 1

    merged = items.copy()
    left = start + low
    right = middle + chunk_starts - low
    out = start + chunk_starts
    for _ in range(min(_STRETCH, int((end - start).max()))):
        from_right = left == middle
        to_compare = np.flatnonzero(~from_right & (right < end))
        from_right[to_compare] = precedes(
            items[right[to_compare]], items[left[to_compare]]
        )
        merged[out] = items[np.where(from_right, right, left)]
        state = (left + ~from_right, right + from_right, out + 1, middle, end)
        unfinished = out + 1 < end
        left, right, out, middle, end = (values[unfinished] for values in state)
    return merged
