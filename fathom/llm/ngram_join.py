"""Groups of documents whose sets of word n-grams overlap strongly (Jaccard similarity).

Two sets that are similar enough share an n-gram among the first few of each, when all sets
are sorted by one common order. Sorting the rarest first keeps the lists of sets per n-gram
short. The steps:

1. Read every text once: the size of its set, a name for the set (a hash of its members,
   so exact copies are one set from here on), and how often each n-gram occurs, counted in
   a table of fixed size. A shared cell can only make an n-gram look more frequent, which
   changes the order and never the result.
2. Compare each set with one hub for each of a few of its n-grams, chosen so that similar sets
   mostly choose alike, and join what is linked; repeat with more hubs. A large group of near
   copies becomes one component, or nearly so, after work in proportion to its size.
3. List each set under the n-grams of its prefix, and keep n-grams that list sets of several
   components.
4. Compare the pairs left that share a prefix n-gram but not a component.

Before two sets are compared in full, three bounds must leave the similarity possible: their
lengths, the position of the first n-gram they share, and their sketches. A sketch has one bit
for each of 256 cells, telling whether the cell holds an odd number of members, so two sets
differ in at least as many members as their sketches in bits. Texts, not sets, are sent to
where two sets are compared: they take a fraction of the space.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm import textarrays as ta
from fathom.llm.bitmaps import marked
from fathom.llm.components import connected_components, name_components
from fathom.session import Workspace

SKETCH_CELLS = 1 << 20
_SLICE = 1 << 14
_WORDS = 4
_KEYS = 4
# Few sets are left apart after the first turn; those meet many hubs at once.
HUB_TURNS = (range(1), range(1, 17))
BATCH_BYTES = 8 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Send few bytes to Python at once: a row can hold two long texts."""
    before = spark.conf.get(_BATCH_SETTING, None)
    spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_SETTING) if before is None else spark.conf.set(_BATCH_SETTING, before)


def _set_name(grams: np.ndarray) -> int:
    """A 64-bit name of a set, the same in whatever order it is read."""
    return int(ta.mixed(grams + np.uint64(len(grams))).sum(dtype=np.uint64).astype(np.int64))


_SKETCH = [f"bits{k}" for k in range(_WORDS)]
_CELLS = np.uint64(64 * _WORDS)
_STARTS = np.arange(_KEYS, dtype=np.uint64) * np.uint64((1 << 64) // _KEYS)
_PROFILE = ("doc_id long, set_id long, n_shingles int, " + "".join(f"{name} long, " for name in _SKETCH)
            + "keys array<long>, slice int, counts binary")


def _sketch(grams: np.ndarray) -> np.ndarray:
    """Per cell one bit: whether it holds an odd number of the set's members."""
    odd = np.bincount((grams >> np.uint64(32)) % _CELLS, minlength=64 * _WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _profiles(n: int):
    """Per text its set's name, size, sketch and keys; at the end the counts of the task.

    The keys are the first members from fixed points on. Two sets have each in common about as
    often as any other member.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("set_id", pa.int64()), ("n_shingles", pa.int32()),
                        *[(name, pa.int64()) for name in _SKETCH],
                        ("keys", pa.list_(pa.int64())), ("slice", pa.int32()), ("counts", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SKETCH_CELLS, np.int32)
        for chunk in ta.chunks(batches):
            names, sizes, sketches, keys, cells = [], [], [], [], []
            for grams in ta.shingles(ta.words(ta.column(chunk, "text")), n):
                names.append(_set_name(grams) if len(grams) else None)
                sizes.append(len(grams))
                sketches.append(_sketch(grams))
                keys.append(np.unique(grams[np.searchsorted(grams, _STARTS) % len(grams)]).view(np.int64) if len(grams) else None)
                cells.append(grams)
            cell = (np.concatenate(cells) & np.uint64(SKETCH_CELLS - 1)).astype(np.int64)
            counts += np.bincount(cell, minlength=SKETCH_CELLS).astype(np.int32)
            rows = chunk.num_rows
            yield pa.RecordBatch.from_arrays(
                [ta.column(chunk, "doc_id"), pa.array(names, pa.int64()), pa.array(sizes, pa.int32()),
                 *[pa.array(word) for word in np.array(sketches).T.copy()],
                 pa.array(keys, pa.list_(pa.int64())), pa.nulls(rows, pa.int32()), pa.nulls(rows, pa.binary())],
                schema=schema)
        slices = [counts[k:k + _SLICE] for k in range(0, SKETCH_CELLS, _SLICE)]
        used = [k for k, part in enumerate(slices) if part.any()]
        yield pa.RecordBatch.from_arrays(
            [*[pa.nulls(len(used), field.type) for field in list(schema)[:-2]], pa.array(used, pa.int32()),
             pa.array([slices[k].tobytes() for k in used], pa.binary())], schema=schema)
    return run


def _added_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the counts of equal slices, one row at a time."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            part = np.frombuffer(counts.as_buffer(), np.int32)
            total[k] = total[k] + part if k in total else part.astype(np.int64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(total), pa.int32()),
         pa.array([np.minimum(x, 2**31 - 1).astype(np.int32).tobytes() for x in total.values()], pa.binary())],
        names=["slice", "counts"])


def _frequencies(profiles: DataFrame) -> np.ndarray:
    """How often the n-grams of each cell occur: 4 MB at any input size."""
    rows = (profiles.where("slice is not null").select("slice", "counts")
            .repartition(SKETCH_CELLS // _SLICE // 4, "slice")
            .mapInArrow(_added_slices, "slice int, counts binary").collect())
    counts = np.zeros(SKETCH_CELLS, np.int32)
    for k, part in rows:
        counts[k * _SLICE:(k + 1) * _SLICE] = np.frombuffer(part, np.int32)
    return counts


def _prefixes(n: int, same: int, of: int, shared):
    """(gram, set_id, size, place): the n-grams of each set's prefix, rarest first."""
    schema = pa.schema([("gram", pa.int64()), ("set_id", pa.int64()), ("size", pa.int32()), ("place", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        seen: set[int] = set()
        for chunk in ta.chunks(batches):
            grams_out, names, sizes, places = [], [], [], []
            if len(seen) > 200_000:
                seen.clear()
            for grams in ta.shingles(ta.words(ta.column(chunk, "text")), n):
                if not len(grams) or (name := _set_name(grams)) in seen:
                    continue
                seen.add(name)
                length = len(grams) - -(-same * len(grams) // of) + 1
                rank = counts[(grams & np.uint64(SKETCH_CELLS - 1)).astype(np.int64)]
                first = np.argsort(rank, kind="stable")[:length]
                grams_out.append(grams[first])
                names.append(np.full(length, name, np.int64))
                sizes.append(np.full(length, len(grams), np.int32))
                places.append(np.arange(length, dtype=np.int32))
            if names:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(grams_out).view(np.int64)), pa.array(np.concatenate(names)),
                     pa.array(np.concatenate(sizes)), pa.array(np.concatenate(places))], schema=schema)
    return run


def _named(n: int):
    """(set_id, text): each text with its set's name."""
    schema = pa.schema([("set_id", pa.int64()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in ta.chunks(batches):
            texts = ta.column(chunk, "text")
            names = [_set_name(s) for s in ta.shingles(ta.words(texts), n)]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), texts.cast(pa.string())], schema=schema)
    return run


def _possible(same: int, of: int) -> str:
    """SQL that is false where sizes or sketches of sets a and b rule the similarity out."""
    differ = " + ".join(f"bit_count(a.{name} ^ b.{name})" for name in _SKETCH)
    # They share (sizes - differ) / 2 at most, and are similar if of * shared >= same * union.
    return (f"{of}L * least(a.size, b.size) >= {same}L * greatest(a.size, b.size) and "
            f"{of + same}L * (a.size + b.size - ({differ})) >= {2 * same}L * (a.size + b.size)")


def _in_place(same: int, of: int) -> str:
    """SQL that is false where too little of a and b follows the n-gram they share.

    It holds for the first n-gram that two similar sets share, as they share nothing before it.
    """
    return f"{of + same}L * least(a.size - a.place, b.size - b.place) >= {same}L * (a.size + b.size)"


def _similar(n: int, same: int, of: int):
    """Keep pairs whose whole sets are similar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in ta.chunks([batch], "text_a"):
                keep = []
                sides = [ta.shingles(ta.words(ta.column(chunk, name)), n) for name in ("text_a", "text_b")]
                for x, y in zip(*sides):
                    both = np.concatenate((x, y))
                    both.sort()
                    shared = int(np.count_nonzero(both[1:] == both[:-1]))
                    keep.append(of * shared >= same * (len(both) - shared))
                yield chunk.select([0, 1]).filter(pa.array(keep, pa.bool_()))
    return run


def _hub_pairs(sets: DataFrame, orders: range) -> DataFrame:
    """(a, b): each set with the hubs of each of its keys, where the key has several components.

    In each of `orders` a key's hub is the set that comes first. An order is the same for all keys.
    """
    salts = [F.lit(salt) for salt in ta.mixed(np.array(orders, np.uint64) + np.uint64(1)).view(np.int64).tolist()]
    keyed = sets.select("set_id", "root", F.explode("keys").alias("key"))
    first = [F.min(F.col("set_id").bitwiseXOR(salt)).bitwiseXOR(salt).alias(f"hub{k}") for k, salt in enumerate(salts)]
    hubs = (keyed.groupBy("key").agg(*first, F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
            .select("key", F.explode(F.array_distinct(F.array(*[f"hub{k}" for k in range(len(salts))]))).alias("b")))
    return keyed.join(hubs, "key").where("set_id <> b").select(F.col("set_id").alias("a"), "b").distinct()


def _open_lists(listed: DataFrame, sets: DataFrame, work: Workspace) -> DataFrame:
    """Rows of `listed` whose n-gram lists several components, with root, sketch and one `main` root."""
    listed = work.table(listed.join(sets.select("set_id", "root"), "set_id"), "rooted")
    mains = (listed.groupBy("gram").agg(F.min("set_id").alias("hub"), F.min("root").alias("low"), F.max("root").alias("high"))
             .where("low <> high").select("gram", "hub")
             .join(sets.select(F.col("set_id").alias("hub"), F.col("root").alias("main")), "hub").drop("hub"))
    return work.table(listed.join(mains, "gram").join(sets.select("set_id", *_SKETCH), "set_id"), "open")


def _near_pairs(listed: DataFrame, same: int, of: int) -> DataFrame:
    """(a, b): sets of different components that share an n-gram of `listed` and may be similar."""
    return (listed.where("root <> main").alias("a").join(listed.alias("b"), F.expr(
        "a.gram = b.gram and a.root <> b.root and (a.set_id < b.set_id or b.root = b.main) and "
        f"{_in_place(same, of)} and {_possible(same, of)}"))
        .select(F.least("a.set_id", "b.set_id").alias("a"), F.greatest("a.set_id", "b.set_id").alias("b")).distinct())


def jaccard_groups(docs: DataFrame, n: int = 3, same: int = 90, of: int = 100) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, n_shingles and component_id.

    Two documents are linked when the n-grams they share are at least same/of of all that
    either has. component_id is the smallest doc_id reachable by links. A text of fewer than
    n words is one n-gram; a null text, or one without words, has none and no link. Repeated
    rows and copies are linked with each other; rows without doc_id keep their place in a
    group and never name it. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    with _small_batches(spark), Workspace(spark, "ngram-join") as work:
        profiles = work.table(docs.mapInArrow(_profiles(n), _PROFILE), "profiles")
        shared = spark.sparkContext.broadcast(_frequencies(profiles))
        rows = profiles.where("slice is null").select("doc_id", "set_id", F.col("n_shingles").cast("long").alias("n_shingles"))
        named = profiles.where("set_id is not null")
        keys = named.select("set_id", "keys")
        sets = work.table(named.groupBy("set_id").agg(
            F.first("n_shingles").alias("size"), *[F.first(name).alias(name) for name in _SKETCH],
            F.min("doc_id").alias("doc_id")).withColumn("root", F.col("set_id")), "sets")

        def linked(near: DataFrame) -> DataFrame:
            """The pairs (a, b) of `near` that are similar, by their whole sets."""
            with Workspace(spark, "ngram-pairs") as brief:
                near = brief.table(near, "near")
                needed = near.select(F.col("a").alias("set_id")).union(near.select("b")).distinct()
                one_each = brief.table(sets.join(needed, "set_id").select("doc_id", "set_id"), "needed")
                texts = brief.table(
                    marked(docs, "doc_id", one_each).where("marked").select("text").mapInArrow(_named(n), "set_id long, text string")
                    .join(one_each.select("set_id"), "set_id").dropDuplicates(["set_id"]), "texts")
                a, b = [texts.toDF(side, f"text_{side}") for side in "ab"]
                return work.table(near.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b")
                                  .mapInArrow(_similar(n, same, of), "a long, b long"), "linked")

        links = spark.range(0).select(F.col("id").alias("a"), F.col("id").alias("b"))
        for orders in HUB_TURNS:
            pairs = _hub_pairs(keys.distinct().join(sets.select("set_id", "root"), "set_id"), orders)
            a, b = [sets.drop("doc_id").withColumn(side, F.col("set_id")).alias(side) for side in "ab"]
            pairs = pairs.join(a, "a").join(b, "b").where(f"a.root <> b.root and {_possible(same, of)}").select("a", "b")
            links = work.table(links.union(linked(pairs)), "links")
            roots = connected_components(links, work).toDF("set_id", "new")
            sets = work.table(sets.join(roots, "set_id", "left").withColumn("root", F.coalesce("new", "set_id")).drop("new"), "sets")
        with Workspace(spark, "ngram-lists") as brief:
            every = brief.table(docs.select("text").mapInArrow(
                _prefixes(n, same, of, shared), "gram long, set_id long, size int, place int"), "listed")
            repeated = brief.table(every.groupBy("gram").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"))
                                   .where("low <> high").select("gram"), "repeated")
            listed = marked(every, "gram", repeated).where("marked").drop("marked").join(repeated, "gram").distinct()
            near = work.table(_near_pairs(_open_lists(listed, sets, brief), same, of), "near")
        components = name_components(sets.select(F.col("set_id").alias("node"), F.col("doc_id").alias("id")),
                                     links.union(linked(near)), work).withColumnRenamed("node", "set_id")
        shared.unpersist()
        return work.table(
            rows.join(components, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")),
            "groups", keep=True)
