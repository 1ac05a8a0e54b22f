"""Per-worker memory of values that are costly to compute and often needed again."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterable

#: Entries that one table holds at most; words met again after a clean-up are computed again.
MAX_ENTRIES = 1_000_000
#: Characters of a key that is worth remembering; longer ones, such as text without blanks, seldom come again.
MAX_KEY = 40


def worker_table(name: str) -> dict:
    """A dictionary that lives as long as the Python worker, so later tasks of a job find it filled.

    Task code reaches workers by value and is built anew for each task; a module
    of the interpreter is not.
    """
    holder = sys.modules.setdefault("_voxframe_worker_tables", types.ModuleType("_voxframe_worker_tables"))
    return holder.__dict__.setdefault(name, {})


def learn(table: dict, keys: Iterable, compute: Callable[[list], Iterable[tuple]], max_entries: int = MAX_ENTRIES) -> list:
    """Make sure that a table has all keys; the least it keeps is those keys.

    ``compute`` gives pairs of key and value for the keys not met before.  Returns
    the long keys, which the caller gives to :func:`forget` once it has used them.
    """
    keys = set(keys)
    missing = list(keys - table.keys())
    if len(table) + len(missing) > max_entries:
        for key in table.keys() - keys:
            del table[key]
    table.update(compute(missing))
    return [key for key in missing if len(key) > MAX_KEY]


def forget(table: dict, keys: Iterable) -> None:
    """Take keys out of a table."""
    for key in keys:
        del table[key]
