"""Keeps a Python worker, which outlives its task, from holding on to memory it no longer needs."""

import ctypes

import pyarrow as pa


def release_unused_memory() -> None:
    """Hand what Arrow and the C library have freed back to the system, where they allow it."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim(0)
