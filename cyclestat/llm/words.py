"""Vectorised words and text hashes over Arrow string columns.

Texts are read as UTF-8 bytes in chunks of bounded size. All separators used
here are ASCII, so splitting bytes gives the same words as splitting code
points. Hashes are the same in every process and every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the splitmix64 finaliser)."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _GOLDEN)
class _Powers:
    """Powers of the hash base and of its inverse modulo 2^64, grown as needed and never sent along with tasks."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def __reduce__(self):
        return _Powers, ()

    def grow(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, CHUNK_BYTES + 1)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                table = np.full(size, base, np.uint64)
                table[0] = 1
                setattr(self, name, np.multiply.accumulate(table))


_POWERS = _Powers()


#: True for the bytes of a word that ends at ASCII white space.
SPACED_WORD = np.ones(256, bool)
SPACED_WORD[[0x20, *range(0x09, 0x0E)]] = False

#: True for the bytes of a word of digits, lower-case letters and non-ASCII characters.
PLAIN_WORD = np.zeros(256, bool)
PLAIN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


class Chunk(NamedTuple):
    """Rows ``first`` to ``first + rows`` of a column: their bytes, and where each row's bytes start."""

    first: int
    rows: int
    data: np.ndarray
    offsets: np.ndarray

    def lower(self) -> Chunk:
        """The chunk with A-Z in lower case; other characters stay."""
        return self._replace(data=_LOWER[self.data])


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a string column into runs of whole rows of about ``limit`` bytes; a longer text is a chunk of its own."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, places, body = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield Chunk(row, end - row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


class Words(NamedTuple):
    """Where each word starts and ends in the chunk, and the first word of each row (one more entry than rows)."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def words(chunk: Chunk, kind: np.ndarray = SPACED_WORD) -> Words:
    """Find the maximal runs of bytes of ``kind`` in every row."""
    inside = kind[chunk.data]
    cuts = chunk.offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(inside))]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    begins[cuts] = inside[cuts]
    finishes[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, chunk.offsets))


class SpanHash:
    """Hashes of any spans of a chunk's bytes, each in constant time."""

    def __init__(self, data: np.ndarray):
        _POWERS.grow(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _POWERS.up[:len(data)], out=self.sums[1:])
        self.down = _POWERS.down

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


def combine(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every run of ``n`` consecutive values; the result is ``n - 1`` shorter."""
    size = max(0, len(hashes) - n + 1)
    total = np.zeros(size, np.uint64)
    for place in range(n):
        total = total * np.uint64(_BASE) + hashes[place:place + size]
    return mix(total)


def windows(found: Words, n: int) -> np.ndarray:
    """First words of all runs of ``n`` words that lie within one row."""
    last = np.repeat(found.rows[1:], np.diff(found.rows))
    places = np.arange(len(found.starts))
    return places[places + n <= last]
