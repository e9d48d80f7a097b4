"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated at random (sign flips and fast Hadamard transforms, three times) and
hashed to the nearest signed axis: the coordinate that is largest in absolute value. Close
vectors nearly always agree on it, or have each other's axis among the next largest; so each
vector also goes to the buckets of its next best axes. With more vectors, several rotations
are combined into finer buckets, in as many independent tables, so that close vectors still meet. All pairs in a bucket are compared exactly, in blocks, and
only counts per vector and a spanning forest of the links leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.llm.components import name_components
from fathom.session import Workspace

BLOCK_ROWS = 2048
MOST_HASHES = 3  # as many as a 64-bit bucket code holds


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of each row; the row length is a power of two."""
    rows, size = x.shape
    half = 1
    while half < size:
        x = x.reshape(rows, -1, 2, half)
        x = np.stack((x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]), 2).reshape(rows, size)
        half *= 2
    return x / np.sqrt(size)


def _axes(x: np.ndarray, seed: int, best: int) -> np.ndarray:
    """The `best` nearest signed axes of each row after the rotation that `seed` names."""
    size = 1 << max(1, (x.shape[1] - 1).bit_length())
    y = np.zeros((len(x), size))
    y[:, :x.shape[1]] = x
    signs = np.random.default_rng([seed, size]).choice([-1.0, 1.0], (3, size))
    for flip in signs:
        y = _hadamard(y * flip)
    best = min(best, size)
    top = np.argsort(-np.abs(y), axis=1, kind="stable")[:, :best]
    return 2 * top + (np.take_along_axis(y, top, 1) < 0)


def bucket_codes(x: np.ndarray, hashes: int, probes: int) -> np.ndarray:
    """The buckets of each row: its own, then those with one axis replaced by a next best one.

    There are as many independent tables as rotations in a bucket. At a cosine of 0.95 in 64
    dimensions 98.7 % of the pairs meet with one rotation, and over 99 % with two or three.
    """
    codes = []
    for table in range(hashes):
        axes = [_axes(x, table * hashes + k, probes + 1) for k in range(hashes)]
        choices = [[0] * hashes] + [[p * (k == j) for k in range(hashes)]
                                    for j in range(hashes) for p in range(1, axes[0].shape[1])]
        for choice in choices:
            code = np.full(len(x), (table << 14) + x.shape[1], np.int64)
            for axis, pick in zip(axes, choice):
                code = code * (1 << 14) + axis[:, pick]
            codes.append(code)
    return np.stack(codes, 1)


def _coded(hashes: int, probes: int, kind: str):
    """Add unit vectors and buckets. A vector that can't be compared becomes an empty one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            units: list[bytes] = [b""] * rows
            codes: list[list[int]] = [[-1 - i % 4096] for i in range(rows)]
            vectors = [None if v is None or None in v else np.asarray(v, float) for v in batch.column(2).to_pylist()]
            by_size: dict[int, list[int]] = {}
            for i, v in enumerate(vectors):
                if v is not None and len(v) and np.isfinite(v).all() and v.any():
                    by_size.setdefault(len(v), []).append(i)
            for own in by_size.values():
                x = np.stack([vectors[i] for i in own])
                x /= np.abs(x).max(1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                for i, code in zip(own, bucket_codes(x, hashes, probes).tolist()):
                    units[i], codes[i] = vectors[i].astype(kind).tobytes(), sorted(set(code))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(units, pa.binary()), pa.array(codes, pa.list_(pa.int64()))],
                names=["row", "vec_id", "vector", "codes"])
    return run


def _compared(least: float, kind: str):
    """Links of one block pair of a bucket: how many each row has, and a forest of them."""
    schema = pa.schema([("row", pa.int64()), ("vec_id", pa.int64()), ("n", pa.int64()), ("other", pa.int64())])

    def run(key, table):
        code, first, second = (k.as_py() for k in key)
        table = table.combine_chunks()
        ids, names = table["row"].to_numpy(), table["vec_id"]
        counts = np.zeros(len(ids), np.int64)
        a, b = np.empty(0, np.int64), np.empty(0, np.int64)
        if code >= 0 and len(ids) > 1:
            x = np.frombuffer(b"".join(table["vector"].to_pylist()), kind).reshape(len(ids), -1).astype(float)
            x /= np.abs(x).max(1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            close = x @ x.T >= least
            np.fill_diagonal(close, False)
            if first != second:  # rows of one block are compared where it meets itself
                block = table["block"].to_numpy()
                close &= block[:, None] != block[None, :]
            u, v = np.nonzero(close)
            # A pair that shares several buckets counts in the first of them alone.
            shared = np.full(len(u), np.iinfo(np.int64).max)
            codes = table["codes"].to_pylist()
            width = max(map(len, codes))
            codes = np.array([c + [-1] * (width - len(c)) for c in codes])
            for k in range(width):
                own = codes[u, k]
                both = (codes[v] == own[:, None]).any(1) & (own >= 0)
                shared = np.where(both, np.minimum(shared, own), shared)
            counts = np.bincount(u[shared == code], minlength=len(ids))
            a, b = _forest(close)
        none = pa.nulls(len(a), pa.int64())
        return pa.concat_tables([
            pa.table([table["row"], names, pa.array(counts), pa.nulls(len(ids), pa.int64())], schema=schema),
            pa.table([pa.array(ids[a]), none, none, pa.array(ids[b])], schema=schema)])
    return run


def _forest(close: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (start, member) that join what `close` joins, one for each member."""
    fresh = close.any(1)
    starts, members = [], []
    for start in np.flatnonzero(fresh):
        if not fresh[start]:
            continue
        fresh[start] = False
        front = np.array([start])
        while len(front):
            front = np.flatnonzero(close[front].any(0) & fresh)
            fresh[front] = False
            starts.append(np.full(len(front), start))
            members.append(front)
    return (np.concatenate(starts), np.concatenate(members)) if starts else (np.empty(0, int), np.empty(0, int))


def near_duplicates(vectors: DataFrame, least: float = 0.95, probes: int = 2,
                    bucket_rows: int = 1024, dimension: int = 64) -> DataFrame:
    """Per row of `vectors` (vec_id, embedding): vec_id, n_links, component_id and kept.

    Vectors are linked when their cosine, in double precision, is at least `least`. n_links
    counts the other rows linked directly; component_id is the smallest vec_id reachable;
    kept marks the row that names its group. Null, empty or zero vectors and those with null or
    non-finite parts have no link, nor have vectors of different lengths with each other.
    Repeated rows count as rows of their own, and rows without vec_id never name a group.
    `bucket_rows` and `dimension` only set how fine the buckets are: the more vectors, the more
    rotations are combined, and the more tables are searched. A larger bucket is compared in blocks, never cut.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.monotonically_increasing_id().alias("row"),
                             F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    kind = "f4" if vectors.schema["embedding"].dataType.elementType.typeName() == "float" else "f8"
    hashes = min(MOST_HASHES, max(1, ceil(log(max(1, vectors.count() / bucket_rows)) / log(2 * dimension))))
    with Workspace(spark, "embedding-dedup") as work:
        coded = vectors.mapInArrow(_coded(hashes, probes, kind),
                                   "row long, vec_id long, vector binary, codes array<long>")
        sizes = work.table(coded.select(F.explode("codes").alias("code")).groupBy("code").count()
                           .where(F.col("count") > BLOCK_ROWS)
                           .select("code", F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks")), "sizes")
        placed = (coded.withColumn("code", F.explode("codes")).join(sizes, "code", "left")
                  .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
                  .withColumn("block", F.pmod(F.xxhash64("row"), "blocks"))
                  .withColumn("partner", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
                  .withColumn("low", F.least("block", "partner")).withColumn("high", F.greatest("block", "partner")))
        found = work.table(placed.select("code", "low", "high", "row", "vec_id", "vector", "codes", "block")
                           .groupBy("code", "low", "high")
                           .applyInArrow(_compared(least, kind), "row long, vec_id long, n long, other long"), "found")
        counts = work.table(found.where("other is null").groupBy("row")
                            .agg(F.first("vec_id").alias("vec_id"), F.sum("n").alias("n_links")), "counts")
        links = found.where("other is not null").select(F.col("row").alias("a"), F.col("other").alias("b"))
        named = name_components(counts.select(F.col("row").alias("node"), F.col("vec_id").alias("id")), links, work)
        return work.table(
            counts.join(named.withColumnRenamed("node", "row"), "row")
            .select("vec_id", "n_links", "component_id",
                    F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept")),
            "groups", keep=True)
