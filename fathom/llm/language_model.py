"""Log-probabilities of texts under a hashed maximum-entropy model with word classes.

The probability of a word is that of its class, given the words before it, times that of the
word in its class. Classes come from a word's last two bytes, so every word has one, met or
not. The first factor is a softmax over hashed n-gram and skip features; its weights are
learned by gradient steps over all training texts in parallel tasks, averaged after each round.
The second is the word's share of its class, add-one smoothed, from exact counts over all
training texts; the words before it don't change it.

The counts are too many for one machine. Each task packs the distinct words of a few megabytes
of text, with the texts that hold them, by ranges of the word hash. Tasks that each own a range
add up the counts and return what they mean for each text. So only packed arrays are shuffled,
no row per word.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.llm import textarrays as ta
from fathom.session import Workspace

CLASSES = 32
END_CLASS = CLASSES - 1
WORD_CELLS = 1 << 14
PAIR_CELLS = CLASSES * CLASSES
FEATURE_CELLS = WORD_CELLS + 3 * PAIR_CELLS
SLICES = 128
_END = np.uint64(0x5DEECE66D)


def token_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of every word, an end after each text; and where each text begins."""
    w = ta.words(texts)
    n = len(w.bounds) - 1
    last = ta.LOWER[w.data[w.ends - 1]].astype(np.uint64)
    before = ta.LOWER[w.data[np.maximum(w.ends - 2, w.starts)]].astype(np.uint64)
    kinds = (ta.mixed(before << np.uint64(8) | last) % np.uint64(END_CLASS)).astype(np.int64)
    return (np.insert(w.hashes(), w.bounds[1:], _END), np.insert(kinds, w.bounds[1:], END_CLASS),
            w.bounds + np.arange(n + 1))


def features(hashes: np.ndarray, kinds: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Cells of the four features of each token; before a text stand ends.

    They are the word before; the classes one and two back; and, as skip features, the classes
    two and four back, and three and five back.
    """
    place = np.arange(len(kinds)) - np.repeat(bounds[:-1], np.diff(bounds))

    def back(k: int) -> np.ndarray:
        shifted = np.concatenate((np.full(min(k, len(kinds)), END_CLASS), kinds[:-k]))
        return np.where(place >= k, shifted, END_CLASS)
    word = np.where(place >= 1, np.roll(hashes, 1), _END)
    cells = [(word % np.uint64(WORD_CELLS)).astype(np.int64)]
    for k, (a, b) in enumerate(((1, 2), (2, 4), (3, 5))):
        cells.append(WORD_CELLS + k * PAIR_CELLS + back(a) * CLASSES + back(b))
    return np.stack(cells, 1)


def class_chances(weights: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Probabilities of all classes for each row of feature cells."""
    x = weights[cells[:, 0]]
    for k in range(1, cells.shape[1]):
        x += weights[cells[:, k]]
    x -= x.max(1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(1, keepdims=True)
    return x


def _improved(shared, rate: float):
    """One pass of gradient steps over a task's texts, from the shared weights on; returned in slices."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value.copy()
        slopes = np.full(FEATURE_CELLS, 1e-3, np.float32)
        seen = 0
        for chunk in ta.chunks(batches):
            hashes, kinds, bounds = token_stream(ta.column(chunk, "text"))
            cells = features(hashes, kinds, bounds).astype(np.int16)  # sorted much faster than long ones
            order = np.random.default_rng(len(kinds)).permutation(len(kinds))
            for first in range(0, len(order), 2048):
                rows = order[first:first + 2048]
                off = class_chances(weights, cells[rows])
                off[np.arange(len(rows)), kinds[rows]] -= 1
                for k in range(cells.shape[1]):
                    own = np.argsort(cells[rows, k], kind="stable")
                    at = cells[rows[own], k]
                    cut = np.flatnonzero(np.diff(at, prepend=-1))
                    slope = np.add.reduceat(off[own], cut)
                    slopes[at[cut]] += (slope * slope).mean(1)
                    weights[at[cut]] -= rate * slope / np.sqrt(slopes[at[cut]])[:, None]
            seen += len(kinds)
        if seen:
            yield pa.RecordBatch.from_pydict({"slice": pa.array(range(SLICES), pa.int32()), "n": [seen] * SLICES,
                                              "weights": [part.tobytes() for part in np.split(weights, SLICES)]})
    return run


def _averaged(key, table):
    """The mean of one slice of the weights over all tasks, each counted by its tokens."""
    counts = table["n"].to_pylist()
    seen = sum(counts)
    total = sum(n / seen * np.frombuffer(w.as_buffer(), np.float32).astype(float)
                for n, w in zip(counts, table["weights"]))
    return pa.table({"slice": pa.array([key[0].as_py()], pa.int32()), "weights": [total.astype(np.float32).tobytes()]})


def train_classes(texts: DataFrame, rounds: int = 3) -> np.ndarray:
    """Weights of the class softmax, learned from all `texts`."""
    texts = texts.select("text").where("text is not null")
    weights = np.zeros((FEATURE_CELLS, CLASSES), np.float32)
    for k in range(rounds):
        shared = texts.sparkSession.sparkContext.broadcast(weights)
        slices = (texts.mapInArrow(_improved(shared, 0.3 / (k + 1)), "slice int, n long, weights binary")
                  .groupBy("slice").applyInArrow(_averaged, "slice int, weights binary").collect())
        if slices:
            learned = b"".join(s["weights"] for s in sorted(slices, key=lambda s: s["slice"]))
            weights = np.frombuffer(learned, np.float32).reshape(weights.shape)
        shared.unpersist()
    return weights


_PACKED = [("chunk", "long"), ("range", "int"), ("hashes", "binary"), ("kinds", "binary"), ("learned", "binary"),
           ("holders", "binary"), ("texts", "binary"), ("times", "binary"),
           ("doc_ids", "array<long>"), ("held_out", "array<boolean>"), ("sizes", "binary"), ("class_counts", "binary"),
           ("class_logs", "binary")]


def _packed(shared, ranges: int):
    """Per chunk of texts a row about them, and one for each hash range with its words."""
    schema = pa.schema([(n, {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(),
                             "array<long>": pa.list_(pa.int64()), "array<boolean>": pa.list_(pa.bool_())}[k])
                        for n, k in _PACKED])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for chunk in ta.chunks(batches):
            name = int.from_bytes(os.urandom(7), "big")
            hashes, kinds, bounds = token_stream(ta.column(chunk, "text"))
            held = np.array(ta.column(chunk, "held_out").to_pylist())
            n = len(held)
            text = np.repeat(np.arange(n), np.diff(bounds))
            cells, logs = features(hashes, kinds, bounds), np.empty(len(kinds))
            for first in range(0, len(kinds), 8192):
                part = slice(first, first + 8192)
                chance = class_chances(weights, cells[part])
                logs[part] = np.log10(chance[np.arange(len(chance)), kinds[part]] + 1e-30)
            about = {"chunk": name, "range": -1, "doc_ids": ta.column(chunk, "doc_id").to_pylist(),
                     "held_out": held.tolist(), "sizes": np.diff(bounds).tobytes(),
                     "class_counts": np.bincount(text * CLASSES + kinds, minlength=n * CLASSES).astype(np.int32).tobytes(),
                     "class_logs": np.bincount(text, logs, n).tobytes()}
            order = np.argsort(hashes, kind="stable")  # texts stay in order within a word
            h, t = hashes[order], text[order]
            pair = np.flatnonzero(np.r_[True, (h[1:] != h[:-1]) | (t[1:] != t[:-1])])
            times = np.diff(pair, append=len(h))
            h, t = h[pair], t[pair]
            word = np.flatnonzero(np.r_[True, h[1:] != h[:-1]])
            holders = np.diff(word, append=len(h)).astype(np.int32)
            learned = np.add.reduceat(np.where(held[t], 0, times), word).astype(np.int32)
            own_kinds = kinds[order][pair][word].astype(np.uint8)
            limits = np.array([k * (1 << 64) // ranges for k in range(1, ranges)], np.uint64)
            cut = np.r_[0, np.searchsorted(h[word], limits), len(word)]
            rows = [about]
            starts = np.append(word, len(h))
            for k, (a, b) in enumerate(zip(cut[:-1], cut[1:])):
                if a < b:
                    held_by = slice(starts[a], starts[b])
                    rows.append({"chunk": name, "range": k, "hashes": h[word[a:b]].tobytes(), "kinds": own_kinds[a:b].tobytes(),
                                 "learned": learned[a:b].tobytes(), "holders": holders[a:b].tobytes(),
                                 "texts": t[held_by].astype(np.int32).tobytes(), "times": times[held_by].astype(np.int32).tobytes()})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
    return run


def _counted(key, table):
    """Add up the counts of a hash range; per chunk return what they give each of its texts."""
    read = lambda name, kind: [np.frombuffer(x.as_buffer(), kind) for x in table.column(name)]
    hashes, learned = read("hashes", np.uint64), np.concatenate(read("learned", np.int32))
    _, first, word = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    count = np.bincount(word, learned)
    kinds = np.concatenate(read("kinds", np.uint8))[first]
    ends = np.cumsum([len(h) for h in hashes])[:-1]
    rows = [{"chunk": None, "totals": np.stack((np.bincount(kinds, count, CLASSES),
                                                np.bincount(kinds, count > 0, CLASSES))).ravel().tolist()}]
    for name, own, holders, text, times in zip(
            table.column("chunk").to_pylist(), np.split(count[word], ends), read("holders", np.int32),
            read("texts", np.int32), read("times", np.int32)):
        own = np.repeat(own, holders)
        some, at = np.unique(text, return_inverse=True)
        rows.append({"chunk": name, "texts": some.astype(np.int32).tobytes(),
                     "logs": np.bincount(at, times * np.log10(own + 1)).tobytes(),
                     "known": np.bincount(at, times * (own > 0)).astype(np.int32).tobytes()})
    return pa.Table.from_pylist(rows, schema=pa.schema([
        ("chunk", pa.int64()), ("texts", pa.binary()), ("logs", pa.binary()), ("known", pa.binary()),
        ("totals", pa.list_(pa.float64()))]))


def _scored(totals: np.ndarray):
    """Bring together what all hash ranges say about the texts of a chunk."""
    words, distinct = totals
    of_class = np.log10(words + distinct + 1)
    of_all = np.log10(words.sum() + distinct.sum() + 1)

    def run(key, table):
        rows = table.to_pylist()
        about = next(r for r in rows if r["doc_ids"] is not None)
        sizes = np.frombuffer(about["sizes"], np.int64)
        logs, known = np.zeros(len(sizes)), np.zeros(len(sizes), np.int64)
        for r in rows:
            if r["texts"] is not None:
                at = np.frombuffer(r["texts"], np.int32)
                logs[at] += np.frombuffer(r["logs"], float)
                known[at] += np.frombuffer(r["known"], np.int32)
        in_class = np.frombuffer(about["class_counts"], np.int32).reshape(-1, CLASSES) @ of_class
        return pa.table({
            "doc_id": pa.array(about["doc_ids"], pa.int64()), "held_out": pa.array(about["held_out"], pa.bool_()),
            "n_tokens": sizes, "n_known": known, "train_tokens": np.full(len(sizes), int(words.sum())),
            "base_score": logs - sizes * of_all,
            "score": np.frombuffer(about["class_logs"], float) + logs - in_class})
    return run


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probabilities of all texts of `docs` (doc_id, text), learned where not `held_out`.

    Tokens are the words of a text, with A-Z lower-cased, and an end. Per row: doc_id, held_out,
    n_tokens, n_known (tokens met in training), train_tokens (all of those), base_score (each
    token on its own, add-one smoothed, with one more word for all unknown ones) and score (the
    model's). Null and empty texts are an end alone. Repeated rows are scored and counted each.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", held_out.alias("held_out"))
    shared = spark.sparkContext.broadcast(train_classes(docs.where("not held_out")))
    ranges = max(8, 2 * docs.rdd.getNumPartitions())
    with Workspace(spark, "language-model") as work:
        packed = work.table(docs.mapInArrow(_packed(shared, ranges), ", ".join(f"`{n}` {k}" for n, k in _PACKED)), "packed")
        counted = work.table(
            packed.where("range >= 0").select("range", "chunk", "hashes", "kinds", "learned", "holders", "texts", "times")
            .groupBy("range").applyInArrow(_counted, "chunk long, texts binary, logs binary, known binary, totals array<double>"),
            "counted")
        each = [F.sum(F.col("totals")[k]).alias(f"t{k}") for k in range(2 * CLASSES)]
        totals = np.array([x or 0.0 for x in counted.where("totals is not null").agg(*each).first()]).reshape(2, CLASSES)
        about = packed.where("range = -1").select("chunk", "doc_ids", "held_out", "sizes", "class_counts", "class_logs")
        parts = counted.where("chunk is not null").drop("totals")
        scored = about.unionByName(parts, allowMissingColumns=True).groupBy("chunk").applyInArrow(
            _scored(totals), "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                             "base_score double, score double")
        return work.table(scored, "scores", keep=True)
