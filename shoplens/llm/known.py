"""Ids of words that were encoded before, so that each is encoded once.

Natural text never runs out of new words, most of which don't come back.  Finding and
adding words therefore costs next to nothing more when many are held, and a full store
drops those that came only once.
"""

from __future__ import annotations

import numpy as np

#: New words are sorted into a small table, which joins the large one at this share of it.
_SMALL = 1 / 8


def _put(held: np.ndarray, at: int, new: np.ndarray) -> np.ndarray:
    """``held`` with ``new`` from ``at`` on; it doubles when full."""
    if at + len(new) > len(held):
        held = np.concatenate([held[:at], np.empty(at + 2 * len(new), held.dtype)])
    held[at : at + len(new)] = new
    return held


class KnownIds:
    """The ids of each known word, by the word's hash.  Past ``most`` words, only those
    that came back since they were added, or since the last time, are kept."""

    def __init__(self, most: int, dtype: type):
        self.most = most
        self._clear(dtype)

    def _clear(self, dtype: type) -> None:
        self._tables = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))] * 2  # hashes and word numbers
        self._count = 0
        self._first = np.zeros(1, np.int64)  # word i has the ids from first[i] to first[i + 1]
        self._ids = np.zeros(0, dtype)
        self._again = np.zeros(0, bool)

    def __len__(self) -> int:
        return self._count

    def _numbers(self, hashes: np.ndarray) -> np.ndarray:
        out = np.full(len(hashes), -1, np.int64)
        for known, number in self._tables:
            if len(known):
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                same = known[at] == hashes
                out[same] = number[at[same]]
        return out

    def unknown(self, hashes: np.ndarray) -> np.ndarray:
        """Which of these distinct, sorted hashes are to be added before ``ids`` is asked for them."""
        if self._count > self.most:
            self._drop_rare()
        number = self._numbers(hashes)
        self._again[number[number >= 0]] = True
        return number < 0

    def _drop_rare(self) -> None:
        hashes, number = (np.concatenate(x) for x in zip(*self._tables))
        kept = self._again[number]
        if 2 * kept.sum() > self.most:
            kept[:] = False
        order = np.argsort(hashes[kept])
        hashes, number = hashes[kept][order], number[kept][order]
        ids, end = self._gather(number)
        self._clear(ids.dtype)
        self.add(hashes, ids, np.diff(end))

    def add(self, hashes: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Add words with sorted hashes; ``sizes`` tells how many of the ids each has."""
        end = self._first[self._count]
        self._ids = _put(self._ids, end, ids)
        self._first = _put(self._first, self._count + 1, end + np.cumsum(sizes, dtype=np.int64))
        self._again = _put(self._again, self._count, np.zeros(len(hashes), bool))
        large, small = self._tables
        small = self._joined(small, (hashes, self._count + np.arange(len(hashes))))
        if len(small[0]) > _SMALL * len(large[0]):
            large, small = self._joined(large, small), (hashes[:0], np.zeros(0, np.int64))
        self._tables = [large, small]
        self._count += len(hashes)

    @staticmethod
    def _joined(table: tuple[np.ndarray, np.ndarray], new: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(table[0], new[0])
        return np.insert(table[0], at, new[0]), np.insert(table[1], at, new[1])

    def _gather(self, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        begin = self._first[number]
        size = self._first[number + 1] - begin
        end = np.cumsum(size)
        take = np.arange(end[-1] if len(end) else 0) + np.repeat(begin - end + size, size)
        return self._ids[take], np.append(0, end)

    def ids(self, distinct: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words ``distinct[which]``, one after the other, and where each word's begin."""
        return self._gather(self._numbers(distinct)[which])
