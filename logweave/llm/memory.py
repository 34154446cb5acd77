"""Giving memory back after a task.

Python workers live on between stages.  What a task has freed stays with their
allocators, where neither the JVM nor the next stage's workers can use it.
"""

import ctypes
from collections.abc import Callable
from functools import wraps

import pyarrow as pa


def release_memory() -> None:
    """Return freed memory to the operating system, as far as its allocator can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def releases_memory(function: Callable) -> Callable:
    """Make a function that yields batches release memory at its end."""

    @wraps(function)
    def run(*args):
        try:
            yield from function(*args)
        finally:
            release_memory()

    return run
