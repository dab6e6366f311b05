"""A compact index of line hashes: minimal perfect hashing over plain numpy arrays."""

from __future__ import annotations

import io

import numpy as np

from tessera.llm.text import mix

_ODD = 0x9E3779B97F4A7C15


class LineIndex:
    """Maps each of n distinct 64-bit hashes to its own slot in 0..n-1, and holds two arrays by slot.

    Hashes are thrown into a bit array half as large again as their number. One
    that lands alone owns its place; the rest go on to the next, smaller array. A
    slot is the number of owned places before it. The fingerprint stored there tells
    a known hash from an unknown one.
    """

    def __init__(self, sizes: np.ndarray, owned: np.ndarray, prints: np.ndarray, owner: np.ndarray, docs: np.ndarray):
        self.sizes, self.owned, self.prints, self.owner, self.docs = sizes, owned, prints, owner, docs
        self.bits = np.unpackbits(owned)
        self.before = np.cumsum(self.bits, dtype=np.int64) - self.bits

    @classmethod
    def build(cls, hashes: np.ndarray, owner: np.ndarray, docs: np.ndarray) -> LineIndex:
        """``hashes`` must be distinct; ``owner`` and ``docs`` are their values."""
        left, sizes, levels = hashes.astype(np.uint64), [], []
        while len(left):
            size = -(-max(64, len(left) * 3 // 2) // 8) * 8
            place = cls._place(left, len(sizes), size)
            alone = np.bincount(place, minlength=size) == 1
            sizes.append(size)
            levels.append(np.packbits(alone))
            left = left[~alone[place]]
        index = cls(np.array(sizes, np.int64), np.concatenate([np.zeros(0, np.uint8), *levels]),
                    np.zeros(len(hashes), np.uint64), np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64))
        slot, _ = index._slots(hashes.astype(np.uint64))
        index.prints[slot], index.owner[slot], index.docs[slot] = hashes, owner, docs
        return index

    @staticmethod
    def _place(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(hashes + np.uint64(_ODD * (level + 1) % (1 << 64))) % np.uint64(size)).astype(np.int64)

    def _slots(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slot = np.zeros(len(hashes), np.int64)
        open_ = np.arange(len(hashes))
        offset = 0
        for level, size in enumerate(self.sizes.tolist()):
            place = offset + self._place(hashes[open_], level, size)
            own = self.bits[place] == 1
            slot[open_[own]] = self.before[place[own]]
            open_ = open_[~own]
            offset += size
        found = np.ones(len(hashes), bool)
        found[open_] = False
        return slot, found

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each hash is known, and its owner (0 if not)."""
        if not len(self.prints):
            return np.zeros(len(hashes), bool), np.zeros(len(hashes), np.int64)
        slot, found = self._slots(hashes)
        found &= self.prints[slot] == hashes
        return found, np.where(found, self.owner[slot], 0)

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, sizes=self.sizes, owned=self.owned, prints=self.prints, owner=self.owner, docs=self.docs)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> LineIndex:
        return cls(**np.load(io.BytesIO(data)))
