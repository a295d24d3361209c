"""Words of Arrow text columns as NumPy arrays, hashed without a Python loop per word.

A word's hash is a polynomial over its bytes in 64-bit arithmetic, taken from
running sums, so that a chunk of texts costs a few array operations whatever
the number of words. Hashes are the same in every process and on every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class Alphabet:
    """Which bytes separate words, and whether A-Z count as a-z."""

    separators: bytes
    fold_case: bool

    @property
    def is_word(self) -> np.ndarray:
        table = np.ones(256, bool)
        table[np.frombuffer(self.separators, np.uint8)] = False
        return table

    @property
    def values(self) -> np.ndarray:
        byte = np.arange(256, dtype=np.uint64)
        if self.fold_case:
            byte[65:91] += np.uint64(32)
        return mixed((byte + np.uint64(1)) * np.uint64(BASE))


WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
SPACED = Alphabet(WHITE_SPACE, fold_case=False)
SPACED_FOLDED = Alphabet(WHITE_SPACE, fold_case=True)
ALPHANUMERIC_FOLDED = Alphabet(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]).translate(None, bytes(range(65, 91))), fold_case=True)


@lru_cache(4)
def _tables(alphabet: Alphabet) -> tuple[np.ndarray, np.ndarray]:
    return alphabet.is_word, alphabet.values


_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least n of each."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        _powers[:] = [np.concatenate([np.ones(1, np.uint64), np.full(size, b, np.uint64).cumprod(dtype=np.uint64)]) for b in (BASE, INVERSE)]
    return _powers[0], _powers[1]


@dataclass(frozen=True)
class TextChunk:
    """Consecutive texts of a column: their UTF-8 bytes end to end, and where each begins."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def text_bytes(self, i: int) -> bytes:
        return self.data[self.bounds[i] : self.bounds[i + 1]].tobytes()

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of the flagged bytes each text has."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return np.diff(total[self.bounds])


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, TextChunk]]:
    """(first row, end row, texts) over a string column; a null counts as an empty text.

    A chunk holds whole texts of `limit` bytes together, or one longer text.
    """
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8) if n and column.buffers()[2] else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        end = min(end, n)
        yield at, end, TextChunk(data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end


@dataclass(frozen=True)
class Words:
    """Words of a chunk: hash, first and end byte of each; words first[i]:first[i+1] are text i's."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    sums: np.ndarray  # running sums that hashes are taken from

    def prefixes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Which words have `size` bytes or more, and the hash of that many of their first bytes."""
        which = np.flatnonzero(self.ends - self.starts >= size)
        begin = self.starts[which]
        return which, mixed((self.sums[begin + size] - self.sums[begin]) * _powers[1][begin] + np.uint64(size))

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.first[i] : self.first[i + 1]]


def words_of(chunk: TextChunk, alphabet: Alphabet) -> Words:
    """Find and hash the words of every text in the chunk."""
    is_word, values = _tables(alphabet)
    data, n = chunk.data, len(chunk.data)
    inside = np.zeros(n + 1, bool)
    inside[:n] = is_word[data]
    begins, stops = inside.copy(), np.zeros(n + 1, bool)
    begins[1:] &= ~inside[:-1]
    stops[1:] = inside[:-1] & ~inside[1:]
    edge = chunk.bounds[1:-1]  # a word ends where its text does
    edge = edge[(edge > 0) & (edge < n)]
    begins[edge] = inside[edge]
    stops[edge] = inside[edge - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    up, down = _power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values[data] * up[:n], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, chunk.bounds), sums)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of `size` words; for fewer words, one for the whole sequence."""
    if not len(words):
        return words
    n = min(size, len(words))
    out = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        out = out * np.uint64(BASE) + words[k : len(words) - n + 1 + k]
    return mixed(out)


def stretches(items: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of `size` items that begins at one of the places `first`."""
    up, down = _power_tables(len(items) + 1)
    sums = np.zeros(len(items) + 1, np.uint64)
    np.cumsum(items * up[: len(items)], out=sums[1:])
    return mixed((sums[first + size] - sums[first]) * down[first])
