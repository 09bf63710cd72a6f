"""Memory management for Python workers."""

import ctypes
import platform

import pyarrow as pa


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks and would otherwise hold peak memory while idle."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
