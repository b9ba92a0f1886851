"""Memory of Python workers between tasks.

A worker serves many tasks and keeps the memory it has freed, next to an executor's
JVM that wants it. Functions marked here hand it back when a task is done.
"""

from __future__ import annotations

import contextlib
import ctypes
import functools
import gc
from collections.abc import Callable

import pyarrow as pa


def returns_memory(work: Callable) -> Callable:
    """Marks a function over the batches of a task (a generator)."""
    @functools.wraps(work)
    def run(batches):
        try:
            yield from work(batches)
        finally:
            gc.collect()
            pa.default_memory_pool().release_unused()
            with contextlib.suppress(OSError, AttributeError):  # only glibc can trim
                ctypes.CDLL(None).malloc_trim(0)

    return run
