"""Handing freed memory back to the system.

Spark keeps its Python workers between tasks.  What a task has freed stays with
its worker unless it is handed back, and is then missing in the stages that
follow, whether they use Python or not.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa

T = TypeVar("T")


def release_memory() -> None:
    """Hand back what this process has freed.  Outside glibc, only Arrow's share can be."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:
        trim(0)


def with_memory_released(work: Callable[..., T], *args) -> T:
    """What ``work`` returns for ``args``; its own variables are gone when memory is handed back."""
    try:
        return work(*args)
    finally:
        release_memory()
