"""Cache expensive objects in each Python worker for reuse across tasks."""

from __future__ import annotations

import gc
from collections.abc import Callable, Hashable
from typing import Any, TypeVar

Built = TypeVar("Built")

_worker_cache: dict[Hashable, Any] = {}


def get_or_create_cached(key: Hashable, factory: Callable[[], Built]) -> Built:
    """Return the cached object for ``key``, calling ``factory`` on a cache miss.

    Only the latest entry is kept, so objects from earlier jobs do not stay in memory.
    """
    if key not in _worker_cache:
        _worker_cache.clear()
        gc.collect()
        _worker_cache[key] = factory()
    return _worker_cache[key]
