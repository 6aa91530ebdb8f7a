"""Memory management for long-lived Python workers."""

from __future__ import annotations

import ctypes
import sys

import pyarrow as pa


def release_freed_memory() -> None:
    """Return unused allocator pages to the OS so workers do not compete with the JVM for memory."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
