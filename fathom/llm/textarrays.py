"""Whole texts as numpy arrays: words, word hashes and word shingles of Arrow batches.

Python tasks receive texts as Arrow batches. Working on their bytes directly keeps the
cost at a few nanoseconds a byte, without a Python object per word. A word is a maximal
run of bytes other than space and the control characters tab to carriage return; A-Z are
lower-cased before hashing, all other bytes count as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# All ASCII but letters and digits: for words without their punctuation.
PUNCTUATION = np.array([k < 128 and not chr(k).isalnum() for k in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BYTE_CODE = np.random.default_rng(20240229).integers(1, 1 << 63, 256).astype(np.uint64)
_FOLDED_CODE = _BYTE_CODE[LOWER]
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over their whole range (one-to-one)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the n+1 offsets into it. Null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_binary())
    _, at, data = texts.buffers()
    offsets = np.frombuffer(at, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text",
           most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds at most `most` text bytes, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(column(batch, text))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


@dataclass
class Words:
    """All words of a chunk in order; those of text i are at bounds[i]:bounds[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self, fold: bool = True) -> np.ndarray:
        """A 64-bit hash of every word; with A-Z lower-cased unless `fold` is false.

        The bytes of a word are the digits of a number in an odd base. Sums over all bytes so
        far, shifted back by the word's start, give that number without a loop over words.
        """
        h = np.empty(len(self.starts), np.uint64)
        codes = _FOLDED_CODE if fold else _BYTE_CODE
        first = 0
        while first < len(h):
            begin = self.starts[first]
            last = max(first + 1, int(np.searchsorted(self.ends, begin + CHUNK_BYTES, "right")))
            part = self.data[begin:self.ends[last - 1]]
            powers, inverse = _powers(len(part) + 1)
            total = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(codes[part] * powers[:-1], out=total[1:])
            start = self.starts[first:last] - begin
            h[first:last] = (total[self.ends[first:last] - begin] - total[start]) * inverse[start]
            first = last
        return mixed(h)


@lru_cache(maxsize=1)
def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the base and of its inverse modulo 2**64."""
    tables = []
    for base in (int(_BASE), pow(int(_BASE), -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        tables.append(np.cumprod(steps))
    return tables[0], tables[1]


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = _power_table(max(CHUNK_BYTES + 1, 1 << (size - 1).bit_length()))
    return up[:size], down[:size]


def words(texts: pa.Array, apart: np.ndarray = _SPACE) -> Words:
    """Words between the bytes that `apart` marks; by default white space."""
    data, offsets = text_bytes(texts)
    inside = ~apart[data]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    start[firsts] = inside[firsts]
    end = inside.copy()
    end[:-1] &= ~inside[1:]
    lasts = offsets[1:][offsets[1:] > 0] - 1
    end[lasts] = inside[lasts]
    starts = np.flatnonzero(start)
    return Words(data, starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets))


def shingles(w: Words, n: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of n words.

    A text of fewer words gives one hash of them all; one without words gives none.
    """
    h = w.hashes()
    every = runs(h, n)
    for first, last in zip(w.bounds[:-1].tolist(), w.bounds[1:].tolist()):
        if last - first >= n:
            own = every[first:last - n + 1]
            own.sort()
            fresh = np.empty(len(own), bool)
            fresh[0] = True
            np.not_equal(own[1:], own[:-1], out=fresh[1:])
            yield own[fresh]
        else:
            yield runs(h[first:last], last - first) if last > first else h[:0]


def runs(h: np.ndarray, n: int) -> np.ndarray:
    """The hash of the n words from each place on."""
    if len(h) < n:
        return h[:0]
    out = np.full(len(h) - n + 1, n, np.uint64)
    for k in range(n):
        out *= _BASE
        out += h[k:len(h) - n + 1 + k]
    return mixed(out)
