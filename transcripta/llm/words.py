"""Hashes of words and of runs of words, for whole batches of texts at once.

Words are runs of bytes other than ASCII white space.  Both levels use a
polynomial rolling hash modulo 2**64: with prefix sums over all bytes (or all
words) of a batch, the hash of any run is the difference of two sums, brought
back to the run's start.  Two different runs share a hash about once in 2**64
pairs.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np

_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
#: Values whose runs are hashed together; the powers for them stay in memory.
BLOCK = 1 << 16


@functools.lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)])


def _scale(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse modulo 2**64, for at least ``size`` places."""
    size = 1 << max(16, (size - 1).bit_length())
    return _powers(base, size), _powers(pow(base, -1, 1 << 64), size)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def rolling(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _WORD_BASE) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair of bounds.

    Where a run lies does not change its hash, so long inputs are summed block by block.
    """
    found = np.zeros(len(starts), np.uint64)
    if (starts[1:] < starts[:-1]).any():
        order = np.argsort(starts)
        found[order] = rolling(values, starts[order], ends[order], base)
        return found
    cuts = np.searchsorted(starts, np.arange(0, len(values) + BLOCK, BLOCK)).tolist()
    for first, last in zip(cuts, [*cuts[1:], len(starts)]):
        if first == last:
            continue
        a, b = starts[first:last], ends[first:last]
        low, high = int(a[0]), int(b.max())
        up, down = _scale(base, high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[low:high] * up[:high - low], out=sums[1:])
        found[first:last] = mix((sums[b - low] - sums[a - low]) * down[a - low] + (b - a).astype(np.uint64))
    return found


@dataclass
class Words:
    """The words of several texts in a row; ``first[i]`` to ``first[i + 1]`` are those of text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1, dtype=np.int32), np.diff(self.first))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words within one text."""
        owner = self.text_of
        at = np.flatnonzero(owner[:len(owner) - size + 1] == owner[size - 1:]) if len(owner) >= size else np.zeros(0, np.int64)
        return at, rolling(self.hashes, at, at + size)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Text number and hash of each distinct run of ``size`` words, sorted by both.

        A shorter text counts as one run; a text without words has none.
        """
        at, found = self.windows(size)
        counts = np.diff(self.first)
        short = np.flatnonzero((counts > 0) & (counts < size))
        owner = np.r_[self.text_of[at], short].astype(np.int32)
        found = np.r_[found, rolling(self.hashes, self.first[short], self.first[short + 1])]
        order = np.lexsort((found, owner))
        owner, found = owner[order], found[order]
        new = np.r_[True, (owner[1:] != owner[:-1]) | (found[1:] != found[:-1])] if len(found) else np.zeros(0, bool)
        return owner[new], found[new]


def hash_words(texts: list[bytes | None], fold_case: bool = False, letters: bool = False) -> Words:
    """Find and hash the words of ``texts`` (None has none), with A-Z as a-z if ``fold_case``.

    With ``letters``, ASCII digits and signs separate words as white space does.
    """
    data = np.frombuffer(b"\n".join([b"", *[t or b"" for t in texts], b""]), np.uint8).copy()
    if fold_case:
        data[(data >= 65) & (data <= 90)] += 32
    if letters:
        visible = (data >= 128) | ((data | 32) - np.uint8(97) < 26)
    else:
        visible = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edges = np.flatnonzero(visible[1:] != visible[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    begins = np.cumsum([1, *[len(t or b"") + 1 for t in texts]])
    return Words(data, starts, ends, rolling(data, starts, ends, _BYTE_BASE),
                 np.searchsorted(starts, begins))
