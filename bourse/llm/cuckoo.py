"""Cuckoo filters: sets of 64-bit hashes that also forget."""

from __future__ import annotations

import numpy as np

SLOTS = 4
KICKS = 200


def _spread(tag: np.ndarray | int, mask: int) -> np.ndarray | int:
    return (tag * 0x5BD1E995) & mask


class CuckooFilter:
    """Holds 16-bit tags of hashes, each in one of two buckets.

    Never misses a hash that was added and not removed; one that was not is
    found in about one of 8,000 cases. When a table is full, another of twice
    its size takes what follows. ``tables`` are the tables' bytes.
    """

    def __init__(self, tables: list[bytes] | None = None, buckets: int = 256) -> None:
        self.tables = [np.frombuffer(t, np.uint16).reshape(-1, SLOTS).copy() for t in tables or []]
        self.tables = self.tables or [np.zeros((buckets, SLOTS), np.uint16)]

    def to_bytes(self) -> list[bytes]:
        return [t.tobytes() for t in self.tables]

    def add(self, hashed: int) -> None:
        tag, table = (hashed >> 48) or 1, self.tables[-1]
        mask = len(table) - 1
        at = hashed & mask
        # Each step puts a tag into a free slot of its buckets, or pushes one out that then moves to its other bucket.
        moves = []
        for kick in range(KICKS):
            for bucket in (at, at ^ _spread(tag, mask)):
                for slot in range(SLOTS):
                    if not table[bucket, slot]:
                        table[bucket, slot] = tag
                        return
            slot = kick % SLOTS
            moves.append((bucket, slot, int(table[bucket, slot])))
            tag, table[bucket, slot] = moves[-1][2], tag
            at = bucket ^ _spread(tag, mask)
        for bucket, slot, before in reversed(moves):
            table[bucket, slot] = before
        self.tables.append(np.zeros((2 * len(table), SLOTS), np.uint16))
        self.add(hashed)

    def remove(self, hashed: int) -> None:
        """Forget one ``add`` of a hash. Only hashes that were added may be removed."""
        tag = (hashed >> 48) or 1
        for table in reversed(self.tables):
            mask = len(table) - 1
            for bucket in (hashed & mask, (hashed & mask) ^ _spread(tag, mask)):
                for slot in range(SLOTS):
                    if table[bucket, slot] == tag:
                        table[bucket, slot] = 0
                        return

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        found = np.zeros(len(hashes), bool)
        tags = np.maximum(hashes >> np.uint64(48), 1).astype(np.int64)
        for table in self.tables:
            mask = len(table) - 1
            at = (hashes & np.uint64(mask)).astype(np.int64)
            for bucket in (at, at ^ _spread(tags, mask)):
                found |= (table[bucket] == tags[:, None]).any(axis=1)
        return found
