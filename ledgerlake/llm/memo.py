"""A bounded memory for results that repeat within a worker."""

from __future__ import annotations

from collections.abc import Callable


class Memo(dict):
    """A dictionary that computes missing entries and is emptied when it holds ``entries``."""

    def __init__(self, compute: Callable, entries: int):
        super().__init__()
        self.compute, self.entries = compute, entries

    def __missing__(self, key):
        if len(self) >= self.entries:
            self.clear()
        value = self[key] = self.compute(key)
        return value
