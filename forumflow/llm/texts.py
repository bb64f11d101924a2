"""Texts of an Arrow column as numpy arrays: bytes, words, rolling hashes and shingles.

Every helper works on the texts of one slice of a batch at once. A slice holds at most
`SLICE_BYTES` bytes, or a single longer text, so memory follows the longest text and not the batch.
Hashes have 64 bits: among n different values about n^2 / 2^65 pairs are expected to collide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession, functions as F

from forumflow.session import ship_package

SLICE_BYTES = 1 << 18
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_PUNCTUATION = _SPACE.copy()
_PUNCTUATION[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    out = values ^ (values >> np.uint64(30))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """base^0 .. base^(count-1) modulo 2^64; the longest run asked for is kept."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        known = np.ones(max(count, SLICE_BYTES + 1), dtype=np.uint64)
        known[1:] = np.uint64(base)
        np.multiply.accumulate(known, out=known)
        _powers[base] = known
    return known[:count]


@dataclass
class Texts:
    """`data` holds the bytes of all texts in a row, text i from `offsets[i]` to `offsets[i + 1]`."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> Texts:
        """A-Z to a-z; other letters stay."""
        return Texts(self.first, _LOWER[self.data], self.offsets)

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()

    def rolling(self) -> np.ndarray:
        """Prefix sums from which `span_hashes` reads the hash of any byte span."""
        out = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * powers(_BASE, len(self.data)), out=out[1:])
        return out

    def words(self, punctuation: bool = False) -> Words:
        """Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and return.

        With `punctuation`, ASCII punctuation separates words too.
        """
        solid = np.zeros(len(self.data) + 2, dtype=bool)
        solid[1:-1] = ~(_PUNCTUATION if punctuation else _SPACE)[self.data]
        starts, ends = solid[1:-1] & ~solid[:-2], solid[1:-1] & ~solid[2:]
        inner = self.offsets[1:-1]
        inner = inner[(inner > 0) & (inner < len(self.data))]
        starts[inner] = solid[1:-1][inner]
        ends[inner - 1] = solid[1:-1][inner - 1]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        return Words(starts, ends, np.searchsorted(starts, self.offsets))


@dataclass
class Words:
    """Byte spans of words; the words of text i are `offsets[i]` to `offsets[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def texts(self) -> np.ndarray:
        """For each word the number of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def hashes(self, texts: Texts) -> np.ndarray:
        return span_hashes(texts.rolling(), self.starts, self.ends)


def span_hashes(rolling: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte span; equal bytes give equal hashes wherever they stand."""
    return mix((rolling[ends] - rolling[starts]) * powers(BASE_INVERSE, len(rolling))[starts])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` word hashes, also of runs that cross texts: see `inside`."""
    count = max(0, len(words) - size + 1)
    out = np.zeros(count, dtype=np.uint64)
    for j in range(size):
        out = out * np.uint64(0xD6E8FEB86659FD93) + words[j : j + count]
    return mix(out)


def inside(offsets: np.ndarray, size: int) -> np.ndarray:
    """For each run of `size` items whether it lies within one text, given the texts' item offsets."""
    out = np.ones(max(0, int(offsets[-1]) - size + 1), dtype=bool)
    for back in range(1, size):
        cut = offsets[1:-1] - back
        out[cut[(cut >= 0) & (cut < len(out))]] = False
    return out


def arrow_udf(returns: str):
    """Decorator for functions from Arrow columns to an Arrow column; workers get this package first."""
    ship_package(SparkSession.active())
    return F.arrow_udf(returns)


def slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column's texts in slices of bounded size; a null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + slice_bytes, "right")) - 1)
        yield Texts(at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to
