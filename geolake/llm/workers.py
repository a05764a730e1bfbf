"""What a Python worker keeps from task to task, and what it gives back."""

from __future__ import annotations

import ctypes
import sys
import types

import pyarrow as pa


def worker_cache(name: str, job: str, make):
    """An object kept between the tasks of one Python worker, made anew for each job."""
    kept = sys.modules.setdefault("geolake_worker_cache", types.ModuleType("geolake_worker_cache")).__dict__
    if kept.get(name, (None,))[0] != job:
        kept[name] = (job, make())
    return kept[name][1]


def release_memory() -> None:
    """Give freed memory back to the system: workers outlive their tasks, and the executor shares its memory with them."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in glibc
    if trim:
        trim(0)
