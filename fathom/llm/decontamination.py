"""Benchmark passages in documents, found with a bounded number of edits.

If a passage of m bytes occurs in a text with at most k edits, then at least m + 1 - q(k + 1)
of its q-grams occur too, all within k + 1 neighbouring diagonals (place in the text minus
place in the passage). So the steps for a text are: look up the q-grams at all its places,
count them by passage and band of diagonals, where bands overlap by half so that one of them
holds every match whole, and align the passage with the text of the bands that reach that
count. The benchmark is indexed in blocks of bounded size, each sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.llm import textarrays as ta

Q = 12
EDIT_SHARE = 0.05
PASSAGE_BYTES = 400
BLOCK_BYTES = 4 << 20
_EVEN = ta.LOWER.copy()
_EVEN[[9, 10, 11, 12, 13]] = 32


def _gram_codes(data: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the q-gram that starts at each place."""
    if len(data) < Q:
        return np.empty(0, np.uint32)
    pairs = data[:-1].astype(np.uint32) << np.uint32(8) | data[1:]
    fours = pairs[:-2] << np.uint32(16) | pairs[2:]
    n = len(data) - Q + 1
    code = fours[:n] * np.uint32(0x9E3779B1)
    code ^= code >> np.uint32(15)
    code += fours[4:n + 4]
    code *= np.uint32(0x85EBCA77)
    code ^= code >> np.uint32(13)
    code += fours[8:n + 8]
    code *= np.uint32(0xC2B2AE3D)
    return code ^ code >> np.uint32(16)


@dataclass
class PassageIndex:
    """The q-grams of a block of passages, sorted, with the passage and place of each."""

    ids: np.ndarray
    passages: list[np.ndarray]
    edits: np.ndarray
    least: np.ndarray
    codes: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    present: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[int, str]]) -> "PassageIndex":
        ids, passages = [], []
        for item_id, text in items:
            data = _EVEN[np.frombuffer(text.strip().encode(), np.uint8)]
            step = PASSAGE_BYTES // 2
            for first in range(0, max(1, len(data) - step), step):
                part = data[first:first + PASSAGE_BYTES]
                if len(part) >= Q:
                    ids.append(item_id)
                    passages.append(part)
        sizes = np.array([len(p) for p in passages], np.int64)
        edits = np.minimum((EDIT_SHARE * sizes).astype(np.int64), sizes // Q - 1)
        codes = [_gram_codes(p) for p in passages]
        owners = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
        places = np.concatenate([np.arange(len(c)) for c in codes] or [np.empty(0, np.int64)])
        flat = np.concatenate(codes or [np.empty(0, np.uint32)])
        order = np.argsort(flat, kind="stable")
        bits = min(26, max(16, (64 * len(flat)).bit_length()))
        present = np.zeros(1 << bits, bool)
        present[flat >> np.uint32(32 - bits)] = True
        return cls(np.array(ids, np.int64), passages, edits, sizes + 1 - Q * (edits + 1),
                   flat[order], owners[order], places[order], present)

    def candidates(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Rows (text, passage, first diagonal) whose band holds enough shared q-grams."""
        codes = _gram_codes(data)
        shift = np.uint32(33 - len(self.present).bit_length())
        at = np.flatnonzero(self.present[codes >> shift])
        first = np.searchsorted(self.codes, codes[at], "left")
        n = np.searchsorted(self.codes, codes[at], "right") - first
        at, first, n = at[n > 0], first[n > 0], n[n > 0]
        if not len(at):
            return np.empty((0, 3), np.int64)
        hit = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        at = np.repeat(at, n)
        owner = self.owners[hit]
        text = np.searchsorted(bounds, at, "right") - 1
        diagonal = at - self.places[hit]
        width = self.edits[owner] + 1
        band = diagonal // width
        keys = np.concatenate((np.stack((text, owner, band), 1), np.stack((text, owner, band - 1), 1)))
        order = np.lexsort(keys.T[::-1])
        keys = keys[order]
        cut = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(1), True])
        keys, count = keys[cut[:-1]], np.diff(cut)
        keys = keys[count >= self.least[keys[:, 1]]]
        keys[:, 2] *= self.edits[keys[:, 1]] + 1
        return keys


def banded_edits(passage: np.ndarray, text: np.ndarray, low: int, high: int) -> tuple[int, int]:
    """The fewest edits that turn the passage into a part of the text starting at low..high.

    Only alignments on the diagonals low..high count. Returns (edits, end of the part).
    """
    size = high - low + 1
    step = np.arange(size)
    far = len(passage) + size
    padded = np.full(len(passage) + size, 256, np.int64)
    first = max(0, -low)
    part = text[low + first:low + len(padded)]
    padded[first:first + len(part)] = part
    row = np.zeros(size, np.int64)
    for i, byte in enumerate(passage.tolist()):
        change = row + (padded[i:i + size] != byte)
        delete = np.append(row[1:], far) + 1
        row = np.minimum(change, delete)
        row = np.minimum.accumulate(row - step) + step
    best = int(row.argmin())
    return int(row[best]), min(len(text), low + best + len(passage))


def _leaks(index: PassageIndex, data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """(text, item, first byte, last byte, edits) of every leak; the best for each text and item."""
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for text, owner, diagonal in index.candidates(data, bounds).tolist():
        passage, edits = index.passages[owner], int(index.edits[owner])
        own = data[bounds[text]:bounds[text + 1]]
        low, high = diagonal - bounds[text], diagonal - bounds[text] + 2 * edits + 1
        found, end = banded_edits(passage, own, int(low), int(high))
        key = (text, int(index.ids[owner]))
        if found <= edits and (key not in best or (found, end) < (best[key][2], best[key][1])):
            best[key] = (max(0, end - len(passage)), end, found)
    for (text, item), where in best.items():
        yield text, item, *where


def _scan(shared, drop: bool):
    """Report the leaks of each text, or pass on the rows without one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for chunk in ta.chunks(batches):
            data, bounds = ta.text_bytes(ta.column(chunk, "text"))
            data = _EVEN[data]
            found = sorted(_leaks(index, data, bounds)) if len(index.ids) else []
            if drop:
                keep = np.ones(chunk.num_rows, bool)
                keep[[f[0] for f in found]] = False
                yield chunk.filter(pa.array(keep))
                continue
            ids = ta.column(chunk, "doc_id")
            letters = lambda text, end: int(np.count_nonzero((data[bounds[text]:bounds[text] + end] & 0xC0) != 0x80))
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array([f[0] for f in found], pa.int64())), pa.array([f[1] for f in found], pa.int64()),
                 pa.array([letters(f[0], f[2]) for f in found], pa.int64()),
                 pa.array([letters(f[0], f[3]) for f in found], pa.int64()),
                 pa.array([f[4] for f in found], pa.int64())],
                names=["doc_id", "item_id", "start", "end", "edits"])
    return run


def _indexes(benchmark: DataFrame) -> Iterator:
    """Broadcast indexes of the benchmark, each over a block of bounded size."""
    spark = benchmark.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).collect()
        yield spark.sparkContext.broadcast(PassageIndex.of([tuple(r) for r in block]))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, start, end, edits): benchmark items (item_id, text) in `docs` (doc_id, text).

    An item leaks into a text if part of the text equals it but for at most one edit in 20
    bytes; case and kind of white space don't count. Items over 400 bytes are sought in
    overlapping passages of that size, one of which is enough. Items under 12 bytes are not
    sought. start and end are character places of the best match. Null and empty texts have no
    leak; repeated documents report theirs each, repeated items once for each item_id.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    kind = "doc_id long, item_id long, start long, end long, edits long"
    found = [docs.mapInArrow(_scan(index, False), kind) for index in _indexes(benchmark)]
    all_found = found[0]
    for more in found[1:]:
        all_found = all_found.union(more)
    return all_found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` whose text holds no benchmark item, with all their columns."""
    for index in _indexes(benchmark):
        docs = docs.mapInArrow(_scan(index, True), docs.schema)
    return docs
