"""64-bit hashing of integers and array slices. All arithmetic is modulo 2**64."""

from functools import lru_cache

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_POWER_CACHE_SIZE = 2**20


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer to uint64 values. Each seed gives an unrelated hash."""
    mixed = values + np.uint64((seed + 1) * GOLDEN_GAMMA % 2**64)
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


class PrefixHashes:
    """Polynomial prefix hashes of an array, for hashing any slice in O(1).

    ``base`` must be odd. Only compare hashes of equal-length slices.
    """

    def __init__(self, values: np.ndarray, base: int = GOLDEN_GAMMA):
        if len(values) < _POWER_CACHE_SIZE:
            powers, self._inverse_powers = _cached_power_tables(base, _POWER_CACHE_SIZE)
        else:
            powers, self._inverse_powers = _power_tables(base, len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.multiply(values, powers[: len(values)], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of ``values[start:end]`` for each start and end."""
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]

    def sliding(self, width: int) -> np.ndarray:
        """Return the rolling hash of each window of ``width`` values."""
        hashes = self._sums[width:] - self._sums[:-width]
        hashes *= self._inverse_powers[: len(hashes)]
        return hashes


def _power_tables(base: int, size: int) -> np.ndarray:
    tables = np.empty((2, size), np.uint64)
    tables[0], tables[1], tables[:, 0] = base, pow(base, -1, 2**64), 1
    return np.cumprod(tables, axis=1, out=tables)


_cached_power_tables = lru_cache(maxsize=1)(_power_tables)
