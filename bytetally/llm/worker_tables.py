"""Tables that a Python worker keeps from one task to the next, those of one operator at a time.

Spark gives a worker the tasks of all operators in turn. If each left its tables
behind, an executor would need the memory of all of them together.
"""

from __future__ import annotations

import gc
from collections.abc import Callable
from functools import wraps

import pyarrow as pa

_kept: dict = {}


def release() -> None:
    """Let go of the kept tables, for work that needs none."""
    if _kept:
        _kept.clear()
        gc.collect()
        pa.default_memory_pool().release_unused()


def kept_in_worker(make: Callable) -> Callable:
    """Call ``make`` once and keep the result until other tables are asked for."""

    @wraps(make)
    def get(*args):
        key = (make, *args)
        if key not in _kept:
            release()
            _kept[key] = make(*args)
        return _kept[key]

    return get
