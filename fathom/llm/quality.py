"""Document quality by co-training two classifiers with different views.

One classifier sees the words of a text, the other its page metadata: source, language, size
and layout. Both learn from labelled documents. In each round, each labels the unlabelled
documents it is sure of, and the other learns from them as well. In the end both views are
calibrated on labelled documents that neither learned from, and combined to score every
document. Learning uses bounded samples; scoring reads all texts whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.llm import textarrays as ta

WORD_CELLS = 1 << 20
SOURCE_CELLS = 64
SURE = 3.0
PRIOR = 0.5
DOUBT = 2.0
PARTS = 4
_KINDS = np.zeros(256, np.int8)  # 1 upper case, 2 digit, 3 symbol, 4 line end
_KINDS[65:91] = 1
_KINDS[48:58] = 2
_KINDS[[k for k in range(33, 127) if not chr(k).isalnum() and chr(k) not in ".,"]] = 3
_KINDS[10] = 4


def views(chunk: pa.RecordBatch) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct word cells of each text, and a row of metadata figures for each."""
    w = ta.words(ta.column(chunk, "text"))
    cells = (w.hashes() % np.uint64(WORD_CELLS)).astype(np.uint32)
    words = [np.unique(cells[a:b]) for a, b in zip(w.bounds[:-1], w.bounds[1:])]
    _, offsets = ta.text_bytes(ta.column(chunk, "text"))
    n, sizes = chunk.num_rows, np.diff(offsets)
    kinds = _KINDS[w.data]
    counts = np.bincount(np.repeat(np.arange(n), sizes) * 5 + kinds, minlength=5 * n).reshape(n, 5)
    shares = np.sqrt(counts[:, 1:] / np.maximum(1, sizes)[:, None])
    page = np.zeros((n, 9 + 2 * SOURCE_CELLS), np.float32)
    page[:, 0], page[:, 1] = 1, np.log1p(sizes) / 10
    page[:, 2:6] = shares
    page[:, 6] = np.log1p(np.diff(w.bounds)) / 10
    page[:, 7] = sizes / np.maximum(1, np.diff(w.bounds)) / 10
    page[:, 8] = np.log1p([len(own) for own in words]) / 10  # beside the number of words: how often they repeat
    for k, name in enumerate(("source", "lang")):
        values = ta.column(chunk, name).to_pylist()
        cell = [crc32(str(v).encode()) % SOURCE_CELLS for v in values]
        page[np.arange(n), 9 + k * SOURCE_CELLS + np.array(cell)] = 1
    return words, page


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, penalty: float = 1e-3) -> np.ndarray:
    """Logistic regression by Newton's method."""
    w, weight = np.zeros(x.shape[1]), np.ones(len(y)) if weight is None else weight
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - y)) + penalty * len(y) * w
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + penalty * len(y) * np.eye(len(w))
        w = w - np.linalg.solve(bend, slope)
    return w


@dataclass
class WordView:
    """Log-odds of each word cell, summed up by their mean and their extremes in a text.

    A few words can make a long text a bad one, so the lowest odds count for themselves.
    """

    odds: np.ndarray
    weights: np.ndarray

    @staticmethod
    def figures(odds: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(words), 6))
        out[:, 0] = 1
        for row, cells in zip(out, words):
            if len(cells):
                own = np.sort(odds[cells])
                row[1:] = own.mean(), own[0], own[:2].mean(), own[:3].mean(), own[-3:].mean()
        return out

    @staticmethod
    def odds_of(words: list[np.ndarray], y: np.ndarray) -> np.ndarray:
        """How much likelier each word cell is in a good text than in a bad one, as a logarithm.

        Only what the counts make certain: a word met once or twice says nothing.
        """
        good = np.repeat(y, [len(c) for c in words])
        cells = np.concatenate([*words, np.empty(0, np.uint32)])
        counts = [np.bincount(cells[good == k], minlength=WORD_CELLS) + PRIOR for k in (0, 1)]
        odds = np.log(counts[1] / (1 + (y == 1).sum())) - np.log(counts[0] / (1 + (y == 0).sum()))
        return np.sign(odds) * np.maximum(0, np.abs(odds) - DOUBT * np.sqrt(1 / counts[0] + 1 / counts[1]))

    @classmethod
    def fit(cls, words: list[np.ndarray], y: np.ndarray) -> "WordView":
        """The weights come from texts whose own words had no part in the odds that they are told by."""
        part, figures = np.arange(len(y)) % PARTS, np.zeros((len(y), 6))
        for k in range(PARTS):
            odds = cls.odds_of([words[i] for i in np.flatnonzero(part != k)], y[part != k])
            figures[part == k] = cls.figures(odds, [words[i] for i in np.flatnonzero(part == k)])
        return cls(cls.odds_of(words, y), fit_logistic(figures, y))

    def score(self, words: list[np.ndarray]) -> np.ndarray:
        return self.figures(self.odds, words) @ self.weights


@dataclass
class QualityModel:
    words: WordView
    page: np.ndarray
    blend: np.ndarray

    def scores(self, words: list[np.ndarray], page: np.ndarray) -> np.ndarray:
        """Columns: good by both views, by words, by metadata."""
        by_words, by_page = self.words.score(words), page @ self.page
        both = np.stack((np.ones(len(page)), by_words, by_page), 1) @ self.blend
        return 1 / (1 + np.exp(-np.clip(np.stack((both, by_words, by_page), 1), -30, 30)))


def co_train(words: list[np.ndarray], page: np.ndarray, y: np.ndarray, rounds: int = 3) -> QualityModel:
    """Fit both views; y is 1 for good, 0 for bad and -1 for unlabelled documents."""
    order = np.arange(len(y))
    check = (y >= 0) & (order % 4 == 3)
    known = {"words": np.where(check, -1, y), "page": np.where(check, -1, y)}
    for turn in range(rounds + 1):
        use = np.flatnonzero(known["words"] >= 0)
        by_words = WordView.fit([words[i] for i in use], known["words"][use])
        use = known["page"] >= 0
        by_page = fit_logistic(page[use], known["page"][use])
        if turn == rounds:
            break
        for name, other, scores in (("page", "words", by_words.score(words)), ("words", "page", page @ by_page)):
            sure = (y < 0) & (np.abs(scores) >= SURE)
            known[name] = np.where(sure, scores > 0, known[name])
    held = np.flatnonzero(check)
    both = np.stack((np.ones(len(held)), by_words.score([words[i] for i in held]), page[held] @ by_page), 1)
    return QualityModel(by_words, by_page, fit_logistic(both, y[held]))


def fit(docs: DataFrame, labels: DataFrame, labelled_rows: int = 20_000, unlabelled_rows: int = 4000) -> QualityModel:
    """Co-train on about so many labelled and unlabelled rows, drawn by their hash.

    `labels` has doc_id, quality and toxic; a document is good if it has quality and isn't
    toxic. Labels that are null, or differ between repeated rows, count as bad where any is.
    """
    seen = labels.where("doc_id is not null and quality is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.min(F.when((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0), 1).otherwise(0)).alias("good"))

    def drawn(rows: DataFrame, most: int, seed: int) -> DataFrame:
        share = min(1.0, most / max(1, rows.count()))
        return rows.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) < int(share * 1_000_000))
    known = docs.join(drawn(seen, labelled_rows, 1), "doc_id")
    rest = drawn(docs, unlabelled_rows, 2).join(seen, "doc_id", "left_anti").withColumn("good", F.lit(-1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in ta.chunks(batches):
            words, page = views(chunk)
            first = [own[:2].tobytes() for own in ta.shingles(ta.words(ta.column(chunk, "text")), 5)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(first, pa.binary()), ta.column(chunk, "doc_id"), ta.column(chunk, "good").cast(pa.int32()), pa.array([c.tobytes() for c in words], pa.binary()),
                 pa.array([p.tobytes() for p in page], pa.binary())], names=["first", "doc_id", "good", "words", "page"])
    rows = known.unionByName(rest).mapInArrow(run, "first binary, doc_id long, good int, words binary, page binary").collect()
    rows.sort(key=lambda r: (crc32(str(r["doc_id"]).encode()), r["words"]))
    # Met often, near copies would make all their words look telling: learn from one of each group.
    rows = list({bytes(r["first"]) or k: r for k, r in enumerate(rows)}.values())
    if {0, 1} - {r["good"] for r in rows[::2]}:
        raise ValueError("co-training needs good and bad labelled documents")
    return co_train([np.frombuffer(r["words"], np.uint32) for r in rows],
                    np.stack([np.frombuffer(r["page"], np.float32) for r in rows]).astype(float), np.array([r["good"] for r in rows]))


def score_quality(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """Per row of `docs` (doc_id, text, source, lang): doc_id, score, by_words, by_page and keep.

    The score is the probability that a document is good; keep is true from `least` on. Null
    and empty texts are scored by their metadata and the lack of words. Without good and bad
    labels there is nothing to learn from, which is an error.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "source", "lang")
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in ta.chunks(batches):
            scores = shared.value.scores(*views(chunk))
            yield pa.RecordBatch.from_arrays(
                [ta.column(chunk, "doc_id"), *(pa.array(c) for c in scores.T), pa.array(scores[:, 0] >= least)],
                names=["doc_id", "score", "by_words", "by_page", "keep"])
    return docs.mapInArrow(run, "doc_id long, score double, by_words double, by_page double, keep boolean")
