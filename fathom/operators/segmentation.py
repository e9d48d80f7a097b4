"""k-means with many numbers of segments and many starts at once.

Each pass over the rows serves all fits, so their number hardly changes the number of Spark jobs.
Tasks return sums per segment only, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLOCK_ROWS = 8192


@dataclass
class Segmentation:
    centres: np.ndarray
    cost: float
    silhouette: float | None


def _blocks(rows: Iterator) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Points, and how many rows have each, as matrices of bounded size."""
    while some := list(islice(rows, _BLOCK_ROWS)):
        yield np.array([r.point for r in some], float), np.array([r.n for r in some], float)


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each centre."""
    return np.stack([((points - c) ** 2).sum(axis=1) for c in centres], axis=1)


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def _members(points: np.ndarray, n: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Per segment: rows, their distance to the centre, and the sums of their squared lengths and of their columns."""
    own = _nearest(points, centres)
    away = ((points - centres[own]) ** 2).sum(axis=1)
    each = n[:, None] * np.column_stack([np.ones(len(n)), away, (points ** 2).sum(axis=1), points])
    return (own == np.arange(len(centres))[:, None]).astype(float) @ each


def _silhouettes(points: np.ndarray, n: np.ndarray, fit: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of the rows' silhouettes; the mean distance to a segment follows from the sums of its members."""
    centres, members = fit
    own = _nearest(points, centres)
    size = members[:, 0]
    filled = np.maximum(size, 1)
    mean = (points ** 2).sum(axis=1)[:, None] + members[:, 2] / filled - 2 * points @ (members[:, 3:] / filled[:, None]).T
    mean = np.where(size > 0, np.maximum(mean, 0), np.inf)
    at = np.arange(len(own)), own
    inside = mean[at] * size[own] / np.maximum(size[own] - 1, 1)
    mean[at] = np.inf
    outside = mean.min(axis=1)
    most = np.maximum(inside, outside)
    return float((n * np.where((size[own] > 1) & (most > 0), (outside - inside) / np.where(most > 0, most, 1), 0)).sum())


def _summed(blocks: RDD, fits: list, measure: Callable) -> list:
    """One pass: the sum of `measure` over all blocks, for each fit."""
    return (blocks.map(lambda block: [measure(*block, fit) for fit in fits])
            .reduce(lambda some, others: [a + b for a, b in zip(some, others)]))


def _starts(blocks: RDD, most: int, starts: int) -> list[np.ndarray]:
    """For each start, up to `most` rows, each drawn by its squared distance to those drawn before.

    The row with the largest logarithm of its weight plus Gumbel noise is drawn with a chance of its
    share of all weights, so that one pass draws a row of the whole table for every start.
    """
    drawn: list[np.ndarray | None] = [None] * starts
    for turn in range(most):
        def best(part: int, own: Iterable, drawn=tuple(drawn), turn=turn) -> Iterator[list]:
            found = [(-np.inf, None)] * len(drawn)
            noise = np.random.default_rng([turn, part])
            for points, n in own:
                for start, centres in enumerate(drawn):
                    weight = n if centres is None else n * _distances(points, centres).min(axis=1)
                    with np.errstate(divide="ignore"):
                        key = np.log(weight) + noise.gumbel(size=len(n))
                    at = int(key.argmax())
                    if key[at] > found[start][0]:
                        found[start] = float(key[at]), points[at]
            yield found
        chosen = blocks.mapPartitionsWithIndex(best).reduce(lambda a, b: [max(x, y, key=lambda f: f[0]) for x, y in zip(a, b)])
        drawn = [old if row is None else row[None] if old is None else np.vstack([old, row]) for old, (_, row) in zip(drawn, chosen)]
    return drawn


def segmentations(rows: DataFrame, counts: Iterable[int], starts: int, iterations: int = 100, tolerance: float = 1e-5) -> dict[int, Segmentation]:
    """For each number of segments the k-means fit with the lowest cost of several starts.

    `rows` has a vector column features and at least one row; equal rows are counted once and weighted.
    A fit ends when no centre moves further than `tolerance`. There are fewer segments than asked for
    where fewer rows differ. Where all rows fall into one segment there is no silhouette.
    """
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    points = rows.groupBy(vector_to_array("features").alias("point")).agg(F.count(F.lit(1)).alias("n"))
    # In a fixed order, so that a repeated run draws the same rows.
    blocks = (points.repartition(tasks, "point").sortWithinPartitions("point")
              .rdd.mapPartitions(_blocks).persist(StorageLevel.MEMORY_AND_DISK))
    counts = list(counts)
    fits = [drawn[:k] for drawn in _starts(blocks, max(counts), starts) for k in counts]
    moving = list(range(len(fits)))
    for _ in range(iterations):
        still = []
        for at, members in zip(moving, _summed(blocks, [fits[at] for at in moving], _members)):
            size = members[:, :1]
            moved = np.where(size > 0, members[:, 3:] / np.maximum(size, 1), fits[at])
            if ((moved - fits[at]) ** 2).sum(axis=1).max() > tolerance ** 2:
                still.append(at)
            fits[at] = moved
        moving = still
        if not moving:
            break
    members = _summed(blocks, fits, _members)
    best = [min(range(i, len(fits), len(counts)), key=lambda at: members[at][:, 1].sum()) for i in range(len(counts))]
    sums = _summed(blocks, [(fits[at], members[at]) for at in best], _silhouettes)
    blocks.unpersist()
    return {k: Segmentation(fits[at], float(members[at][:, 1].sum()),
                            total / float(members[at][:, 0].sum()) if (members[at][:, 0] > 0).sum() > 1 else None)
            for k, at, total in zip(counts, best, sums)}
