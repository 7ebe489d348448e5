"""Cache objects across tasks in a Python worker, and release memory between pipeline steps.

Spark reuses its workers for the lifetime of an executor. If a worker retained the tokenizer, index
and freed buffers of every step, peak memory would be the sum over all steps, not the maximum.
"""

import ctypes
import sys
from collections.abc import Callable, Hashable
from functools import lru_cache
from typing import TypeVar

import pyarrow as pa

Built = TypeVar("Built")


@lru_cache(maxsize=1)
def get_or_build(build: Callable[..., Built], *arguments: Hashable) -> Built:
    """Build a large object once and reuse it across this worker's consecutive tasks in a step."""
    return build(*arguments)


@lru_cache(maxsize=1)
def enter_step(step: Hashable) -> None:
    """Release the memory held by the worker's previous step. A no-op if ``step`` is unchanged."""
    get_or_build.cache_clear()
    pa.default_memory_pool().release_unused()
    # Arrow's default allocator retains freed memory, making it unavailable to numpy.
    pa.set_memory_pool(pa.system_memory_pool())
    # glibc only returns fragmented free heap memory to the OS on request.
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
