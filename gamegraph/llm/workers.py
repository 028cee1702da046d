"""Limit the memory use of Python workers, which persist across tasks alongside the executor."""

from __future__ import annotations

import ctypes
import gc
import platform
from collections.abc import Callable, Hashable
from functools import wraps
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import SparkSession

from gamegraph.plans.shipping import ship_package

T = TypeVar("T")

_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22

_worker_cache: dict[Hashable, Any] = {}
_used_cache_keys: set[Hashable] = set()


def prepare_session(spark: SparkSession) -> None:
    """Ship the package to the workers and set a small Arrow batch size if none is configured."""
    ship_package(spark)
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, _BATCH_BYTES)


def kept_between_tasks(build: Callable[[Any], T]) -> Callable[[Any], T]:
    """Cache a function's results per worker. An entry is evicted once a task doesn't use it."""

    @wraps(build)
    def wrapper(source: Hashable) -> T:
        key = build, source
        if key not in _worker_cache:
            _worker_cache[key] = build(source)
        _used_cache_keys.add(key)
        return _worker_cache[key]

    return wrapper


def release_task_resources() -> None:
    """Evict cache entries that this task didn't use and return free memory to the OS."""
    if stale_keys := _worker_cache.keys() - _used_cache_keys:
        for key in stale_keys:
            del _worker_cache[key]
        gc.collect()
    _used_cache_keys.clear()
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
