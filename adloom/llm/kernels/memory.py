"""Reduce the memory usage of long-lived Python workers, which counts toward executor memory outside the JVM heap."""

from __future__ import annotations

import ctypes
import sys

import pyarrow as pa


def release_unused_memory() -> None:
    """Return freed pages to the OS. The Arrow and glibc allocators would otherwise stay at peak memory usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))
