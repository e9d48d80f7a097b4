"""Which rows may have a key of another table, told by a bitmap of fixed size.

Joining wide rows with a few keys would shuffle all of them. The bitmap (8 MB at any input
size) goes to all tasks, and only rows whose key's bit is set need the exact join. With very
many keys more rows are marked that have none of them; none is ever missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELLS = 1 << 26
_SLICE = 1 << 20


def _cell(key: str):
    return F.pmod(F.xxhash64(key), F.lit(CELLS)).cast("int")


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bits of the cells of a task, which holds all cells of its slices."""
    bits: dict[int, np.ndarray] = {}
    for batch in batches:
        cells = np.unique(batch.column(0).to_numpy())
        for k in np.unique(cells // _SLICE).tolist():
            own = cells[np.searchsorted(cells, k * _SLICE):np.searchsorted(cells, (k + 1) * _SLICE)]
            bits.setdefault(k, np.zeros(_SLICE, bool))[own - k * _SLICE] = True
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(bits), pa.int32()), pa.array([np.packbits(b).tobytes() for b in bits.values()], pa.binary())],
        names=["slice", "bits"])


def marked(rows: DataFrame, key: str, of: DataFrame) -> DataFrame:
    """`rows` with the column `marked`: false only if no row of `of` has the same `key`."""
    spark = rows.sparkSession
    slices = (of.select(_cell(key).alias("cell")).repartition(16, F.expr(f"cell div {_SLICE}"))
              .mapInArrow(_slices, "slice int, bits binary").collect())
    bits = np.zeros(CELLS // 8, np.uint8)
    for k, part in slices:
        bits[k * _SLICE // 8:(k + 1) * _SLICE // 8] = np.frombuffer(part, np.uint8)
    shared = spark.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = batch.columns[-1].to_numpy()
            found = shared.value[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found.astype(bool))],
                                             names=[*batch.schema.names[:-1], "marked"])
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.select("*", _cell(key).alias("own cell")).mapInArrow(run, fields + ", marked boolean")
