"""SimHash fingerprints of sliding windows, and an index for exact Hamming radius search."""

from itertools import combinations, pairwise

import numpy as np

from logtally.llm.kernels.arrays import lengths_to_offsets, segment_ids, concat_ranges

# Bit offsets at which the index splits a fingerprint into blocks.
_BLOCK_EDGES = (0, 22, 43, 64)
_BLOCKS = len(_BLOCK_EDGES) - 1


class WindowFingerprints:
    """Per-bit prefix sums over a sequence of hashes, for computing any window's SimHash in O(1).

    The 64 counters are packed into machine words and summed together. A counter may overflow into
    its neighbour, but differences over windows of at most ``max_width`` hashes are still exact.
    """

    def __init__(self, hashes: np.ndarray, max_width: int):
        self._counter = np.min_scalar_type(max_width)
        bits = np.unpackbits(np.append(np.uint64(0), hashes).view(np.uint8)).reshape(
            -1, 64
        )
        packed = bits.astype(self._counter, copy=False).view(np.uint64)
        self._sums = np.cumsum(packed, axis=0, out=packed)

    def at(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return each window's SimHash, the bitwise majority of its hashes."""
        counts = self._sums.take(starts + width, axis=0)
        counts -= self._sums.take(starts, axis=0)
        return np.packbits(counts.view(self._counter) > width // 2).view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over three blocks of bits.

    Fingerprints within ``radius`` of each other differ by at most ``radius // 3`` bits in some
    block. Each block's table indexes an entry under every key within that distance of its own,
    so three lookups find every match.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        for low, high in pairwise(_BLOCK_EDGES):
            masks = _bit_flip_masks(high - low, radius // _BLOCKS)
            keys = (_block(fingerprints, low, high)[:, None] ^ masks).ravel()
            offsets = lengths_to_offsets(
                np.bincount(keys, minlength=2 ** (high - low))
            ).astype(np.int32)
            entries = (np.argsort(keys) // len(masks)).astype(np.int32)
            self._tables.append((low, high, offsets, entries))

    @staticmethod
    def keys_per_entry(radius: int) -> int:
        """Return the number of keys stored per fingerprint across all tables."""
        return sum(
            len(_bit_flip_masks(high - low, radius // _BLOCKS))
            for low, high in pairwise(_BLOCK_EDGES)
        )

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, entry) index pairs within the radius, once per matching block."""
        matches = []
        for low, high, offsets, entries in self._tables:
            keys = _block(queries, low, high)
            starts = offsets[keys]
            counts = offsets[keys + 1] - starts
            hits = np.flatnonzero(counts > 0)
            query_ids = hits[segment_ids(counts[hits])]
            entry_ids = entries[concat_ranges(starts[hits], counts[hits])]
            in_radius = (
                np.bitwise_count(queries[query_ids] ^ self._fingerprints[entry_ids])
                <= self._radius
            )
            matches.append((query_ids[in_radius], entry_ids[in_radius]))
        query_ids, entry_ids = map(np.concatenate, zip(*matches))
        return query_ids, entry_ids


def _block(fingerprints: np.ndarray, low: int, high: int) -> np.ndarray:
    return (fingerprints >> low & (2 ** (high - low) - 1)).view(np.int64)


def _bit_flip_masks(num_bits: int, max_flips: int) -> np.ndarray:
    """Return all masks of width ``num_bits`` with at most ``max_flips`` bits set."""
    bit_masks = [1 << bit for bit in range(num_bits)]
    return np.array(
        [
            sum(subset)
            for size in range(max_flips + 1)
            for subset in combinations(bit_masks, size)
        ]
    )
