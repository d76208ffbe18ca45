"""A cuckoo filter on numpy arrays: a compact set that also forgets."""

from __future__ import annotations

import numpy as np

BUCKETS = 1 << 13
WAYS = 4
# Residents moved in search of a free place before another table is added.
MAX_MOVES = 50


def other_bucket(bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """The second bucket where a fingerprint may stand; its own inverse."""
    return bucket ^ ((prints * 0x5BD1) & (BUCKETS - 1))


class CuckooFilter:
    """Fingerprints (1 to 65,535), each in one of two buckets.

    A filter holds about 30,000 fingerprints per table of 64 KB and grows by whole
    tables.  Each pair of bucket and fingerprint is held once, however often it is added.
    """

    def __init__(self, data: bytes = b""):
        self.tables = [table.copy() for table in np.frombuffer(data, dtype=np.uint16).reshape(-1, BUCKETS, WAYS)]

    def to_bytes(self) -> bytes:
        return b"".join(table.tobytes() for table in self.tables)

    def holds(self, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        found = np.zeros(len(bucket), dtype=bool)
        for table in self.tables:
            for place in (bucket, other_bucket(bucket, prints)):
                found |= (table[place] == prints[:, None]).any(axis=1)
        return found

    def meet(self, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        """Add all pairs; true where a pair was there before or stands earlier in the arrays."""
        pairs = np.minimum(bucket, other_bucket(bucket, prints)) << 16 | prints
        distinct, first = np.unique(pairs, return_index=True)
        known = np.ones(len(pairs), dtype=bool)
        known[first] = self.holds(distinct >> 16, distinct & 0xFFFF)
        new = distinct[~known[first]]
        self._place(new >> 16, new & 0xFFFF)
        return known

    def forget(self, bucket: np.ndarray, prints: np.ndarray) -> None:
        """Take out pairs that are held."""
        for table in self.tables:
            for place in (bucket, other_bucket(bucket, prints)):
                rows = table[place]
                hit = np.flatnonzero((rows == prints[:, None]).any(axis=1))
                table[place[hit], (rows[hit] == prints[hit, None]).argmax(axis=1)] = 0

    def _settle(self, table: np.ndarray, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        """Put fingerprints in free ways of their buckets; true for those without room."""
        order = np.argsort(bucket, kind="stable")
        place = bucket[order]
        turn = np.arange(len(place)) - np.searchsorted(place, place)
        free = table[place] == 0
        chosen = free & (np.cumsum(free, axis=1) - 1 == turn[:, None])
        row, way = np.nonzero(chosen)
        table[place[row], way] = prints[order[row]]
        left = np.ones(len(bucket), dtype=bool)
        left[order[row]] = False
        return left

    def _place(self, bucket: np.ndarray, prints: np.ndarray) -> None:
        if not self.tables:
            self.tables.append(np.zeros((BUCKETS, WAYS), dtype=np.uint16))
        while len(bucket):
            table = self.tables[-1]
            for move in range(MAX_MOVES):
                for _ in range(2):
                    left = self._settle(table, bucket, prints)
                    bucket, prints = other_bucket(bucket, prints)[left], prints[left]
                if not len(bucket):
                    return
                # One newcomer per full bucket takes the place of a resident, which moves on.
                place, taker = np.unique(bucket, return_index=True)
                resident = table[place, move % WAYS].astype(np.int64)
                table[place, move % WAYS] = prints[taker]
                bucket[taker], prints[taker] = other_bucket(place, resident), resident
            self.tables.append(np.zeros((BUCKETS, WAYS), dtype=np.uint16))
