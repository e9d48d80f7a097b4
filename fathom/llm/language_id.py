"""Language identification by a small convolutional network over bytes.

Filters of two, three and four bytes slide over windows of fixed length; the strongest
answer of each filter in a window feeds a softmax over the languages. The network learns from
a bounded sample of labelled windows. A filter's answer is a sum over its bytes, so for
scoring it is tabulated by pairs of bytes, and a window costs two look-ups a byte. All
windows of a text count, by their number of bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.llm import textarrays as ta

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
UNDETERMINED = "und"


@dataclass
class ByteNetwork:
    """Weights: filters (4, 256, all filters), their bias, and the softmax layer."""

    languages: list[str]
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Answers of all filters to bytes 1-2 and to bytes 3-4, by the pair's value."""
        f = self.filters
        first = (f[0][:, None] + f[1][None, :] + self.bias).reshape(65536, -1)
        return first.astype(np.float32), (f[2][:, None] + f[3][None, :]).reshape(65536, -1).astype(np.float32)

    def window_scores(self, windows: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Log-probabilities of the languages for each row of 256 bytes."""
        pooled = np.empty((len(windows), self.filters.shape[2]), np.float32)
        for first in range(0, len(windows), 32):
            part = windows[first:first + 32].astype(np.int32)
            pairs = part[:, :-1] << 8 | part[:, 1:]
            answers = np.take(tables[0], pairs[:, :-2], axis=0)
            answers += np.take(tables[1], pairs[:, 2:], axis=0)
            pooled[first:first + 32] = answers.max(1)
        return _log_softmax(np.maximum(pooled, 0) @ self.out + self.out_bias)


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(1, keepdims=True)
    return x - np.log(np.exp(x).sum(1, keepdims=True))


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 400,
          batch: int = 64, rate: float = 0.02, seed: int = 7) -> ByteNetwork:
    """Fit the network to windows (n, 256) of bytes with Adam; labels index `languages`."""
    rng = np.random.default_rng(seed)
    count = FILTERS * len(WIDTHS)
    weights = [rng.normal(0, 0.1, (4, 256, count)), np.zeros(count),
               rng.normal(0, 0.3, (count, len(languages))), np.zeros(len(languages))]
    used = np.repeat(np.array([[k < w for w in WIDTHS] for k in range(4)]), FILTERS, 1)[:, None, :]
    weights[0] *= used
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(windows), batch)
        x, y = windows[rows].astype(np.int64), labels[rows]
        size = WINDOW - 3
        answers = sum(weights[0][k][x[:, k:k + size]] for k in range(4)) + weights[1]
        top = answers.argmax(1)
        pooled = np.take_along_axis(answers, top[:, None], 1)[:, 0]
        active = np.maximum(pooled, 0)
        off = np.exp(_log_softmax(active @ weights[2] + weights[3]))
        off[np.arange(batch), y] -= 1
        off /= batch
        back = (off @ weights[2].T) * (pooled > 0)
        slopes = [np.zeros_like(weights[0]), back.sum(0), active.T @ off, off.sum(0)]
        for k in range(4):
            np.add.at(slopes[0][k], (np.take_along_axis(x, top + k, 1), np.arange(count)), back)
        slopes[0] *= used
        for w, g, m, v in zip(weights, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return ByteNetwork(languages, *weights)


def cut_windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in rows of 256 bytes, padded with zeros: rows, text of each, bytes in each."""
    sizes = np.diff(bounds)
    rows = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), rows)
    place = np.arange(rows.sum()) - np.repeat(np.cumsum(rows) - rows, rows)
    starts = bounds[owner] + place * WINDOW
    filled = np.minimum(WINDOW, bounds[owner + 1] - starts)
    padded = np.append(data, np.zeros(WINDOW, np.uint8))
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[starts]
    windows[np.arange(WINDOW) >= filled[:, None]] = 0
    return windows, owner, filled


def fit(labelled: DataFrame, per_language: int = 600) -> ByteNetwork:
    """Learn from `labelled` (text, lang): about `per_language` windows of each language.

    The sample takes one window of a text, at a place drawn by the text's hash. Rows without
    text or lang are left out. Without any labelled row the network knows no language.
    """
    rows = labelled.where("lang is not null and text is not null and length(text) > 0")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return ByteNetwork([], np.zeros((4, 256, 0)), np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    share = F.create_map(*[F.lit(v) for k in languages for v in (k, min(1.0, per_language / counts[k]))])
    drawn = F.xxhash64("text", F.lit(1))
    sample = (rows.where(F.pmod(drawn, F.lit(1_000_000)) < F.lit(1_000_000) * share[F.col("lang")])
              .select("lang", F.expr(f"substring(text, 1 + cast(pmod(xxhash64(text, 2), greatest(1, length(text) - {WINDOW} + 1)) as int), {WINDOW})").alias("part"))
              .collect())
    sample.sort()
    texts = pa.array([r["part"] for r in sample], pa.string())
    data, bounds = ta.text_bytes(texts)
    windows, owner, _ = cut_windows(ta.LOWER[data], bounds)
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    labels = np.array([languages.index(r["lang"]) for r in sample])
    return train(windows[first], labels, languages)


def _predicted(shared):
    """Add lang_pred and score to the columns of each batch, the last of which is `letters`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        tables = network.tables()
        names = np.array([*network.languages, UNDETERMINED], object)
        for chunk in ta.chunks(batches):
            data, bounds = ta.text_bytes(ta.column(chunk, "text"))
            best, score = np.full(chunk.num_rows, len(names) - 1), np.zeros(chunk.num_rows)
            if len(names) > 1 and len(data):
                windows, owner, filled = cut_windows(ta.LOWER[data], bounds)
                logs = network.window_scores(windows, tables) * filled[:, None]
                total = np.stack([np.bincount(owner, logs[:, k], chunk.num_rows) for k in range(len(names) - 1)], 1)
                chance = np.exp(_log_softmax(total / np.maximum(1, np.diff(bounds))[:, None]))
                letters = chunk.columns[-1].to_numpy(zero_copy_only=False).astype(bool)
                best = np.where(letters, chance.argmax(1), best)
                score = np.where(letters, chance.max(1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*chunk.columns[:-1], pa.array(names[best], pa.string()), pa.array(score)],
                names=[*chunk.schema.names[:-1], "lang_pred", "score"])
    return run


def identify(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """`docs` with lang_pred and score, found from the column `text` alone.

    A null text, or one without a letter, is `und` with score 0. The score is the probability
    of the language, averaged over the whole text. Columns of `docs` named lang_pred or score
    are replaced; all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    docs = docs.drop("lang_pred", "score")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    has_letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select("*", has_letters.alias("has letters")).mapInArrow(
        _predicted(shared), fields + ", lang_pred string, score double")


def held_out(key: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold, by the CRC-32 of its key as text; a null key does not."""
    return F.coalesce(F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))
