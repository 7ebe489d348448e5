"""Deterministic pseudorandom values derived from a row's key.

``rand()`` depends on partitioning and row order, so its output varies with cluster size and
task retries. Hashing the key is reproducible in both cases.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KeyedRandom:
    """Independent random values for a key. The same ``name`` always yields the same value."""

    key: Column
    seed: int

    def uniform(self, name: str) -> Column:
        """Return a uniformly distributed double in [0, 1)."""
        key_hash = F.xxhash64(F.lit(f"{self.seed}/{name}"), F.xxhash64(self.key))
        return F.shiftrightunsigned(F.xxhash64(key_hash), 11) / float(2**53)

    def integer(self, name: str, low: int, high: int) -> Column:
        """Return a random integer from ``low`` to ``high``, inclusive."""
        return F.floor(self.uniform(name) * (high - low + 1)) + low

    def choice(self, name: str, values: Sequence[object]) -> Column:
        """Sample one element uniformly from ``values``."""
        return F.lit(list(values))[self.integer(name, 0, len(values) - 1).cast("int")]
