"""A cuckoo filter over 64-bit keys, filled, asked and emptied for many keys at once with numpy."""

from __future__ import annotations

import numpy as np

_SLOTS = 4


class CuckooFilter:
    """Holds a 16-bit mark of each key in one of two buckets, which follow from key and mark.

    ``contains`` is true for every key that was added and for about one other key in eight thousand.  A
    key may be removed if it was added before, and should be added only once."""

    def __init__(self, slots: np.ndarray):
        self.slots = slots.reshape(-1, _SLOTS)

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter for these keys; in the rare case that one finds no room, a larger one is tried."""
        buckets = 1 << max(2, int(len(keys) / _SLOTS / 0.8)).bit_length()
        while True:
            made = cls(np.zeros((buckets, _SLOTS), "<u2"))
            if made._add(keys):
                return made
            buckets *= 2

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, "<u2").copy())

    def to_bytes(self) -> bytes:
        return self.slots.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = keys.astype(np.uint64)
        marks = (keys >> np.uint64(48)).astype("<u2")
        marks[marks == 0] = 1  # 0 means an empty slot
        first = (keys & np.uint64(len(self.slots) - 1)).astype(np.int64)
        return marks, first, self._other(first, marks)

    def _other(self, bucket: np.ndarray, marks: np.ndarray) -> np.ndarray:
        return bucket ^ (marks.astype(np.int64) * 0x5BD1E995 >> 7 & len(self.slots) - 1)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, a, b = self._places(keys)
        return ((self.slots[a] == marks[:, None]) | (self.slots[b] == marks[:, None])).any(axis=1)

    def _add(self, keys: np.ndarray) -> bool:
        marks, at, _ = self._places(keys)
        for turn in range(500):
            if not len(marks):
                return True
            order = np.argsort(at, kind="stable")  # one mark enters each bucket per turn
            first = np.r_[True, at[order][1:] != at[order][:-1]]
            enter, wait = order[first], order[~first]
            bucket, entering = at[enter], marks[enter]
            free = self.slots[bucket] == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), (bucket + turn) % _SLOTS)
            pushed = self.slots[bucket, slot]
            self.slots[bucket, slot] = entering
            out = pushed > 0  # a mark that had to give way tries its other bucket
            marks = np.r_[marks[wait], pushed[out]]
            at = np.r_[at[wait], self._other(bucket[out], pushed[out])]
        return False

    def remove(self, keys: np.ndarray) -> None:
        for mark, a, b in zip(*self._places(keys)):
            for bucket in (a, b):
                if len(hit := np.flatnonzero(self.slots[bucket] == mark)):
                    self.slots[bucket, hit[0]] = 0
                    break
