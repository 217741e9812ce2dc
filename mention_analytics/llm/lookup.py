"""A read-only hash table from 64-bit keys to row numbers, searched for whole arrays at once."""

from __future__ import annotations

import numpy as np

from mention_analytics.llm.words import mix64


class Lookup:
    """Finds the places of keys in the array of distinct keys that it was made from."""

    def __init__(self, keys: np.ndarray) -> None:
        self.bits = max(4, int(2 * len(keys)).bit_length())
        self.keys = keys if len(keys) else np.zeros(1, np.uint64)
        self.rows = np.full(1 << self.bits, -1, np.int32)
        left, slots = np.arange(len(keys)), self._slots(keys)
        while len(left):
            free = self.rows[slots] < 0
            self.rows[slots[free]] = left[free]
            placed = self.rows[slots] == left
            left, slots = left[~placed], (slots[~placed] + 1) & ((1 << self.bits) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (mix64(keys) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row numbers of ``keys``; -1 where there is none."""
        slots = self._slots(keys)
        out = self.rows[slots]
        open_ = np.flatnonzero((out >= 0) & (self.keys[out] != keys))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & ((1 << self.bits) - 1)
            out[open_] = self.rows[slots[open_]]
            open_ = open_[(out[open_] >= 0) & (self.keys[out[open_]] != keys[open_])]
        return out
