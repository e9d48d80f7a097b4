"""Token counts of whole texts under a byte-level BPE tokenizer, mostly without encoding them.

Such a tokenizer first cuts a text into pre-tokens (a word with the space before it, a number,
punctuation, white space) and encodes each on its own, so a text's count is the sum over its
pre-tokens. Few of them make up most of all text. The steps:

1. Every task lists the pre-tokens it meets most often; the lists are merged in a tree. All
   texts take part, but only these short lists leave the tasks.
2. The lengths of the most frequent go to all tasks in a small hash table. A pre-token that it
   lacks is looked up in a cache that each worker keeps, and encoded if that lacks it too.

Both tables are of fixed size and only save work: the counts are those of the library whatever
they hold. No row per pre-token is ever made or shuffled.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fathom.llm import textarrays as ta

FREQUENT = 1 << 16
_LISTED = 1 << 15
_TABLE_BITS = 18
_CACHE_BITS = 20
OTHER, LETTER, NUMBER, SPACE = range(4)
#: The endings that the tokenizer cuts off behind an apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


def character_kinds() -> np.ndarray:
    """Letter, number, white space or other, for every code point, as the library's patterns see it."""
    from tokenizers import Regex, normalizers
    points = [*range(0xD800), *range(0xE000, 0x110000)]
    text = "".join(map(chr, points))
    marks = normalizers.Sequence([normalizers.Replace(Regex(pattern), mark) for pattern, mark in (
        (r"[^\s\p{L}\p{N}]", "!"), (r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", " "))])
    found = "".join(marks.normalize_str(text[k:k + 4096]) for k in range(0, len(text), 4096))
    kinds = np.full(0x110000, OTHER, np.uint8)
    for mark, kind in (("a", LETTER), ("1", NUMBER), (" ", SPACE)):
        own = np.frombuffer(found.encode(), np.uint8) == ord(mark)
        kinds[np.array(points)[own]] = kind
    return kinds


def pre_tokens(texts: pa.Array, kinds: np.ndarray) -> ta.Words:
    """The pre-tokens of all texts. They follow each other without a gap."""
    data, offsets = ta.text_bytes(texts)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    if not len(points):
        return ta.Words(data, offsets[:0], offsets[:0], np.zeros(len(offsets), np.int64))
    at = np.flatnonzero((data & 0xC0) != 0x80)
    kind = kinds[points]
    first = np.zeros(len(points) + 1, bool)  # where texts begin
    first[np.searchsorted(at, offsets)] = True
    start = first[:-1].copy()
    start[1:] |= kind[1:] != kind[:-1]
    # The last white space before other characters stands apart; a blank joins what follows.
    word = np.flatnonzero(start[1:] & ~first[1:-1] & (kind[:-1] == SPACE)) + 1
    start[word - 1] = True
    start[word[points[word - 1] == 32]] = False
    # Endings such as 's belong to the apostrophe, unless that belongs to something before it.
    quote = np.flatnonzero(start & (points == 39))
    padded = np.append(np.where(first[1:], points | 1 << 31, points), [0, 0, 0])  # marks the last of a text
    for ending in ENDINGS:
        own = quote[padded[quote] == 39]
        for k, letter in enumerate(ending, 1):
            own = own[padded[own + k] & ~(1 << 31) == ord(letter)]
            if k < len(ending):
                own = own[padded[own + k] < 1 << 31]
        start[own + 1] = False
        after = own + len(ending) + 1
        after = after[after < len(points)]
        start[after[kind[after] == LETTER]] = True
    starts = at[start]
    return ta.Words(data, starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets))


def _slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


class LengthTable:
    """Pre-token lengths in a hash table with one place for each slot; a newer entry takes it over."""

    def __init__(self, bits: int):
        self.bits = bits
        self.keys = np.zeros(1 << bits, np.uint64)
        self.lengths = np.full(1 << bits, -1, np.int32)

    def put(self, hashes: np.ndarray, lengths: np.ndarray) -> None:
        slots = _slots(hashes, self.bits)
        self.keys[slots], self.lengths[slots] = hashes, lengths

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """The length of each, or -1."""
        slots = _slots(hashes, self.bits)
        return np.where(self.keys[slots] == hashes, self.lengths[slots], -1)


class TokenCounter:
    """The tokenizer of one worker, with the lengths it has worked out."""

    def __init__(self, config: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks in parallel
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(config)
        self.special = special_pattern(config)
        self.known = LengthTable(_CACHE_BITS)

    def encoded_lengths(self, parts: list[str]) -> np.ndarray:
        found = self.tokenizer.encode_batch(parts, add_special_tokens=False)
        return np.array([len(e.ids) for e in found], np.int32)

    def counts(self, texts: pa.Array, kinds: np.ndarray, frequent: LengthTable) -> np.ndarray:
        """The number of tokens of each text."""
        parts, owner, special = split_at_special(texts, self.special)
        found = pre_tokens(parts, kinds)
        hashes = found.hashes(fold=False)
        lengths = frequent.get(hashes)
        missed = np.flatnonzero(lengths < 0)
        names, first, which = np.unique(hashes[missed], return_index=True, return_inverse=True)
        own = self.known.get(names)
        new = np.flatnonzero(own < 0)
        if len(new):
            data = found.data.tobytes()
            at = missed[first[new]]
            own[new] = self.encoded_lengths([data[a:b].decode() for a, b in zip(found.starts[at].tolist(), found.ends[at].tolist())])
            self.known.put(names[new], own[new])
        lengths[missed] = own[which]
        total = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
        return special + np.bincount(owner, np.diff(total[found.bounds]), len(texts)).astype(np.int64)


@lru_cache(maxsize=1)
def _counter(config: str) -> TokenCounter:
    return TokenCounter(config)


def special_pattern(config: str) -> str:
    """A pattern for the special strings that the tokenizer takes as one token inside texts.

    Raises ValueError for tokenizers that are not plain byte-level BPE: their pre-tokens are others.
    """
    config = json.loads(config)
    before = config.get("pre_tokenizer") or {}
    added = config.get("added_tokens") or []
    if (config.get("normalizer") or config["model"].get("type") != "BPE" or before.get("type") != "ByteLevel"
            or before.get("add_prefix_space") or not before.get("use_regex", True)
            or any(t.get(k) for t in added for k in ("single_word", "lstrip", "rstrip", "normalized"))):
        raise ValueError("only byte-level BPE tokenizers without normalisation or added spaces can be counted this way")
    return "|".join(re.escape(t["content"]) for t in sorted(added, key=lambda t: -len(t["content"])))


def split_at_special(texts: pa.Array, pattern: str) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The parts of texts between special strings, the text each part is of, and how many strings each text has."""
    rows = len(texts)
    if not pattern or not pc.any(pc.match_substring_regex(texts, pattern)).as_py():
        return texts, np.arange(rows), np.zeros(rows, np.int64)
    parts = pc.split_pattern_regex(pc.fill_null(texts, ""), pattern)
    return parts.flatten(), pc.list_parent_indices(parts).to_numpy(), pc.list_value_length(parts).to_numpy() - 1


def _most_frequent(counts: Counter, most: int) -> Counter:
    return counts if len(counts) <= most else Counter(dict(counts.most_common(most)))


def _listed(shared):
    """One row for each task: its most frequent pre-tokens and how often it met them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = shared.value
        total: Counter = Counter()
        for chunk in ta.chunks(batches):
            found = pre_tokens(ta.column(chunk, "text"), kinds)
            _, first, times = np.unique(found.hashes(fold=False), return_index=True, return_counts=True)
            often = times > 1
            at, data = first[often], found.data.tobytes()
            total.update({data[a:b]: n for a, b, n in zip(found.starts[at].tolist(), found.ends[at].tolist(), times[often].tolist())})
            total = total if len(total) < 4 * _LISTED else _most_frequent(total, _LISTED)
        total = _most_frequent(total, _LISTED)
        yield pa.RecordBatch.from_pydict({"parts": pa.array([list(total)], pa.list_(pa.binary())),
                                          "times": pa.array([list(total.values())], pa.list_(pa.int64()))})
    return run


def frequent_pre_tokens(docs: DataFrame, kinds) -> list[bytes]:
    """Up to FREQUENT pre-tokens that are common in all texts, most frequent first."""
    def merged(a: Counter, b: Counter) -> Counter:
        return _most_frequent(a + b, 2 * FREQUENT)
    lists = docs.select("text").mapInArrow(_listed(kinds), "parts array<binary>, times array<long>")
    total = lists.rdd.map(lambda r: Counter(dict(zip(map(bytes, r.parts), r.times)))).treeAggregate(Counter(), merged, merged, depth=3)
    return [part for part, _ in total.most_common(FREQUENT)]


def count_tokens(docs: DataFrame, config: str) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, n_bytes of its text in UTF-8 and n_tokens.

    `config` is the JSON text of a `tokenizers` file. No tokens are added at either end; special
    strings inside a text count as one token each, as the library has it. Null and empty texts
    have no bytes and no tokens. Repeated rows are counted each; other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    docs = docs.select("doc_id", "text")
    coder = TokenCounter(config)
    kinds = context.broadcast(character_kinds())
    table = LengthTable(_TABLE_BITS)
    if parts := frequent_pre_tokens(docs, kinds)[::-1]:  # the more frequent one keeps a slot
        array = pa.array([p.decode() for p in parts])
        data, offsets = ta.text_bytes(array)
        table.put(ta.Words(data, offsets[:-1], offsets[1:], offsets).hashes(fold=False), coder.encoded_lengths(array.to_pylist()))
    shared = context.broadcast((config, table))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        config, frequent = shared.value
        for chunk in ta.chunks(batches):
            texts = ta.column(chunk, "text")
            yield pa.RecordBatch.from_arrays(
                [ta.column(chunk, "doc_id"), pa.array(np.diff(ta.text_bytes(texts)[1])),
                 pa.array(_counter(config).counts(texts, kinds.value, frequent))], names=["doc_id", "n_bytes", "n_tokens"])
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
