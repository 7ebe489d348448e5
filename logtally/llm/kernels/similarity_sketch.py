"""Similarity sketches and bitmap filters for finding and pruning candidate shingle set pairs."""

import numpy as np

from logtally.llm.kernels.arrays import is_run_start, segment_ids
from logtally.llm.kernels.hashing import mix

PARITY_BITS = 2048

_EMPTY = np.uint64(2**64 - 1)
_VALUE_BITS = 40


def fast_sketches(
    elements: np.ndarray, counts: np.ndarray, num_bins: int
) -> np.ndarray:
    """Sketch each set so that two sets match in a bin with probability equal to their Jaccard index.

    Implements "Fast Similarity Sketching" (Dahlgaard, Knudsen and Thorup, 2017). Each pass hashes
    every element to one bin, which keeps its minimum value; earlier passes take precedence. A set
    is done once all its bins are filled, so a large set needs only one hash per element. Each of
    the last ``num_bins`` passes assigns all elements to one fixed bin, so no bin stays empty.
    """
    sketches = np.full((len(counts), num_bins), _EMPTY)
    set_ids = segment_ids(counts)
    unfilled = np.flatnonzero(counts)
    for pass_index in range(2 * num_bins):
        if not len(unfilled):
            break
        hashes = mix(elements, pass_index)
        bins = ((hashes >> _VALUE_BITS) * num_bins >> (64 - _VALUE_BITS)).view(np.int64)
        values = hashes & (2**_VALUE_BITS - 1) | pass_index << _VALUE_BITS
        flat_indices = set_ids * num_bins + (
            bins if pass_index < num_bins else pass_index - num_bins
        )
        np.minimum.at(sketches.reshape(-1), flat_indices, values)
        unfilled = unfilled[sketches[unfilled].max(axis=1) == _EMPTY]
        is_active = np.zeros(len(counts), bool)
        is_active[unfilled] = True
        elements = elements[is_active[set_ids]]
        set_ids = set_ids[is_active[set_ids]]
    return sketches


def band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one signed hash per LSH band of each sketch, salted by position to separate bands."""
    salts = mix(np.arange(sketches.shape[1], dtype=np.uint64))
    return (
        mix(sketches ^ salts)
        .reshape(len(sketches), num_bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )


def distinct_elements(
    elements: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment of hashes, returning the flat values and new counts."""
    segments = np.split(elements, np.cumsum(counts)[:-1])
    sets = [values[is_run_start(values)] for values in map(np.sort, segments)]
    return np.concatenate(sets), np.array([len(values) for values in sets])


def parity_bitmaps(elements: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a bitmap for each set by flipping one hashed bit per element.

    Shared elements cancel, so the Hamming distance between two bitmaps is a lower bound on the
    size of their sets' symmetric difference (Sandes et al., "Bitmap Filter", 2020).
    """
    flat_indices = segment_ids(counts) * PARITY_BITS + (elements % PARITY_BITS).view(
        np.int64
    )
    flip_counts = np.bincount(flat_indices, minlength=len(counts) * PARITY_BITS)
    return np.packbits(flip_counts.astype(np.uint8) & 1).reshape(len(counts), -1)
