"""Words and word shingles of many texts at once, as NumPy arrays of hashes.

A word is a run of characters other than ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return).  Texts are handled as UTF-8
bytes in chunks of bounded size, so a task never holds more than one chunk of
working arrays however long the partition is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
SHINGLE_WORDS = 5

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_RANDOM = np.random.Generator(np.random.PCG64(20240131))
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_PLACE = _RANDOM.integers(1, 2**63, SHINGLE_WORDS + 1, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Every word of a chunk: its hash, and the text (by position) it is in."""

    hashes: np.ndarray
    text: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that each output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def chunks(column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a column of texts (null as empty) into runs of at most ``most`` bytes, or of one longer text.

    Each run comes with the position of its first text.  Only one run at a time
    exists as Python objects.
    """

    def texts(start: int, stop: int) -> tuple[int, list[bytes]]:
        return start, column.slice(start, stop - start).cast(pa.large_binary()).fill_null(b"").to_pylist()

    first, size = 0, 0
    for i, length in enumerate(pc.fill_null(pc.binary_length(column), 0).to_pylist()):
        if i > first and size + length > most:
            yield texts(first, i)
            first, size = i, 0
        size += length + 1
    if first < len(column):
        yield texts(first, len(column))


_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        up, down = np.full(2 * n, _BASE, np.uint64), np.full(2 * n, pow(_BASE, -1, 2**64), np.uint64)
        up[0] = down[0] = 1
        _powers = np.cumprod(up), np.cumprod(down)
    return _powers[0][:n], _powers[1][:n]


def running_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What hashes of stretches are made of: ``(sums[end] - sums[start]) * down[start]``.

    Equal bytes have equal hashes wherever they are.
    """
    up, down = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[:-1], out=sums[1:])
    return sums, down


class Runs:
    """Runs of wanted bytes in the joined texts, with a hash of any prefix of every run."""

    def __init__(self, texts: list[bytes], wanted: np.ndarray, fold: bool = True):
        """``wanted`` tells for each byte value whether it belongs to a run; ``fold`` lower-cases A-Z."""
        data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
        self.data = _LOWER[data] if fold else data
        self._sums, self._down = running_sums(self.data)
        inside = wanted[self.data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        last = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
        self.text = np.searchsorted(last, self.starts, side="right")

    def hashes(self, which: np.ndarray | slice = slice(None), ends: np.ndarray | None = None) -> np.ndarray:
        """Hash the chosen runs from their start to ``ends``, the end of the run if not given."""
        starts = self.starts[which]
        ends = self.ends[which] if ends is None else ends
        return mix(self.between(starts, ends))

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash any stretches of the joined bytes."""
        return (self._sums[ends] - self._sums[starts]) * self._down[starts]


def words_of(texts: list[bytes]) -> Words:
    """Hash every word of the texts, with A-Z in lower case."""
    runs = Runs(texts, ~_SPACE)
    return Words(runs.hashes(), runs.text)


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's 5-word shingles.

    A text of one to four words has its whole word sequence as its only shingle;
    a text without words has none.
    """
    hashes, text = words_of(texts)
    counts = np.bincount(text, minlength=len(texts))
    firsts = np.cumsum(counts) - counts
    n = len(hashes)
    length = np.minimum(counts, SHINGLE_WORDS)[text]
    position = np.arange(n) - firsts[text]
    starts = np.flatnonzero(position + length <= counts[text])
    padded = np.concatenate([hashes, np.zeros(SHINGLE_WORDS, np.uint64)])
    total = length[starts].astype(np.uint64) * _PLACE[SHINGLE_WORDS]
    short = length[starts] < SHINGLE_WORDS
    for k in range(SHINGLE_WORDS):
        part = padded[starts + k] * _PLACE[k]
        part[short & (length[starts] <= k)] = 0
        total += part
    shingles = mix(total)
    sizes = np.where(counts > 0, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)
    return [np.unique(x) for x in np.split(shingles, np.cumsum(sizes)[:-1])] if len(texts) else []
