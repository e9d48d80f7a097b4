"""How the tokens of a byte-level BPE tokenizer (A) and a SentencePiece model (B) line up in texts.

Both encode a text with a blank before it. Where a token of A and one of B end at the same byte,
the text is cut; the tokens between two cuts form a group, and each A token of a group is linked
with each of its B tokens. The spans that both libraries report give the cuts between characters.
They say nothing of tokens that hold part of a character, as byte-fallback tokens do; those are
placed by the bytes they decode to.

Neither tokenizer joins the end of a word to the blank or line break behind it. So texts are cut
there into units, each distinct unit is aligned once, and workers keep what they have aligned.

The distinct pairs of linked ids of each text are written in packed form, and how many documents
hold a pair is counted from them. Those counts can be too many for one machine: up to COMMON_PAIRS
of the pairs found most often go to all tasks, and the links of the others, few in any document,
are joined with their counts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.llm import textarrays as ta
from fathom.session import Workspace

COMMON_PAIRS = 1 << 20
_KEPT_UNITS = 250_000
_KEPT_BYTES = 1 << 24
_PENDING_PAIRS = 1 << 21
_LARGE_GROUP = 1 << 12
_SPACES = [chr(k).encode() for k in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
_SPACE_ENDS = {size: [int.from_bytes(c) for c in _SPACES if len(c) == size] for size in (2, 3)}


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin characters stand for themselves; the other bytes, in order, for those from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def token_ends(spans: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The byte at which each token ends, from its span in bytes and the number of bytes it decodes to.

    A token whose span is empty, or shares a character with the next one's, ends inside a
    character. Its end is counted in decoded bytes from the last token that ends with one.
    """
    after = np.append(spans[1:, 0], np.int64(2**62))
    whole = (spans[:, 0] < spans[:, 1]) & (spans[:, 1] <= after)
    total = np.cumsum(sizes)
    last = np.maximum.accumulate(np.where(whole, np.arange(len(spans)), -1))
    return total + np.where(last >= 0, spans[last, 1] - total[last], 0)


def group_links(ids_a: np.ndarray, group_a: np.ndarray, ids_b: np.ndarray, group_b: np.ndarray,
                pieces: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair (A id * pieces + B id), number of links and group for all links inside groups.

    Groups of very many links give one row for each pair of distinct ids, others one for each link.
    """
    in_b = np.bincount(group_b)
    first_b = np.cumsum(in_b) - in_b
    large = np.flatnonzero(np.bincount(group_a) * in_b > _LARGE_GROUP)
    times = np.where(np.isin(group_a, large), 0, in_b[group_a]) if len(large) else in_b[group_a]
    place = np.arange(times.sum()) + np.repeat(first_b[group_a] - np.cumsum(times) + times, times)
    pairs, links = [np.repeat(ids_a, times) * pieces + ids_b[place]], [np.ones(len(place), np.int64)]
    groups = [np.repeat(group_a, times)]
    for k in large.tolist():
        (a, n), (b, m) = (np.unique(ids[group == k], return_counts=True) for ids, group in ((ids_a, group_a), (ids_b, group_b)))
        pairs.append((a[:, None] * pieces + b).ravel())
        links.append((n[:, None] * m).ravel())
        groups.append(np.full(len(a) * len(b), k))
    if not len(large):
        return pairs[0], links[0], groups[0]
    groups = np.concatenate(groups)
    order = np.argsort(groups, kind="stable")
    return np.concatenate(pairs)[order], np.concatenate(links)[order], groups[order]


class Aligner:
    """Both tokenizers of one worker, with the units it has aligned.

    Of a unit it keeps the numbers of its A tokens, B tokens and groups; its groups as text; and
    its links as pairs with their numbers.
    """

    def __init__(self, config: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks in parallel
        import sentencepiece
        from tokenizers import Tokenizer
        self.a = Tokenizer.from_str(config)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        alphabet = byte_alphabet()
        vocabulary = self.a.get_vocab()
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes_a[i] = bytes(alphabet[c] for c in token) if all(c in alphabet for c in token) else token.encode()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes_a, self.sizes_b = (np.array([len(x) for x in tokens]) for tokens in (self.bytes_a, self.bytes_b))
        # An id with what follows it: another of its group, or the next side of the group, or the next group.
        self.said_a, self.said_b = (np.array([f"{k}{end}" for end in ends for k in range(len(tokens))], object)
                                    for ends, tokens in ((",|", self.bytes_a), (",;", self.bytes_b)))
        # Texts may be cut before a blank or line break only if no piece reaches across it.
        self.cut_at = [ord(c) for c, mark in ((" ", "▁"), ("\n", "\n"))
                       if not any(mark in p.lstrip("▁" if c == " " else "") for p in pieces)]
        self.clear()

    def clear(self) -> None:
        self.places: dict[int, int] = {}
        self.sizes: list[tuple[int, int, int]] = []
        self.said: list[str | None] = []
        self.pairs: list[bytes] = []
        self.links: list[bytes] = []
        self.held = 0

    def units(self, texts: pa.Array) -> ta.Words:
        """Texts with a blank before them, cut before each blank or line break that follows other characters.

        Not before a text's last character, so that a lone blank is always an empty text; that has no pieces.
        """
        data, offsets = ta.text_bytes(texts)
        start, last = np.zeros((2, len(data) + 1), bool)
        last[offsets[1:] - 1] = True
        at = np.flatnonzero(np.isin(data[1:], self.cut_at) & (data[:-1] > 32) & ~last[1:-1]) + 1 if len(data) else offsets[:0]
        before = [np.where(at >= k, data[at - k], 0).astype(np.int64) for k in (1, 2, 3)]
        two = before[1] << 8 | before[0]
        space = np.isin(two, _SPACE_ENDS[2]) | np.isin(before[2] << 16 | two, _SPACE_ENDS[3])
        start[at[~space]] = True
        start[offsets] = True
        starts = np.flatnonzero(start[:-1])
        return ta.Words(data, starts, np.append(starts[1:], len(data))[:len(starts)], np.searchsorted(starts, offsets))

    def align(self, units: list[str]) -> None:
        """Align units, all at once, and keep what is found; none may end with white space but the last."""
        text = "".join(units)
        raw = text.encode()
        # The model puts a blank first. A text that has one goes without it; for others, the model's is taken off.
        blank = text[0] == " "
        a = self.a.encode(text, add_special_tokens=False)
        b = np.array([(p.id, p.begin, p.end) for p in self.b.encode(text[blank:], return_type="proto").pieces], np.int64).reshape(-1, 3)[not blank:]
        ids_a, ids_b = np.array(a.ids, np.int64), b[:, 0]
        if b"".join([self.bytes_a[i] for i in a.ids]) != raw or b"".join([self.bytes_b[i] for i in ids_b.tolist()]) != raw:
            if len(units) > 1:
                for unit in units:
                    self.align([unit])
            else:
                self._keep([len(raw)], [(0, 0, 0)], [None], [b""], [b""])
            return
        at = np.append(np.flatnonzero((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80), len(raw))
        ends_a = token_ends(at[np.array(a.offsets, np.int64)], self.sizes_a[ids_a])
        ends_b = token_ends(b[:, 1:] + blank, self.sizes_b[ids_b])
        cuts = np.intersect1d(ends_a, ends_b)
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        sizes = np.array([len(u.encode()) for u in units]) if len(raw) > len(text) else np.array([len(u) for u in units])
        ends = np.searchsorted(cuts, np.cumsum(sizes)) + 1  # in groups
        pairs, links, group = group_links(ids_a, group_a, ids_b, group_b, len(self.bytes_b))
        # All ids in order: those of A and then those of B, group by group.
        order = np.argsort(np.concatenate((2 * group_a, 2 * group_b + 1)), kind="stable")
        closing_a, closing_b = np.isin(ends_a, cuts), np.isin(ends_b, cuts)
        said = np.concatenate((self.said_a[ids_a + closing_a * len(self.bytes_a)], self.said_b[ids_b + closing_b * len(self.bytes_b)]))[order].tolist()
        stops_a, stops_b, stops = (np.searchsorted(x, ends).tolist() for x in (group_a, group_b, group))
        figures, own, first = [], [], (0, 0, 0)
        for in_a, in_b, groups in zip(stops_a, stops_b, ends.tolist()):
            figures.append((in_a - first[0], in_b - first[1], groups - first[2]))
            own.append("".join(said[first[0] + first[1]:in_a + in_b]))
            first = (in_a, in_b, groups)
        cut = [0, *stops]
        slices = lambda x: [x[8 * i:8 * j] for i, j in zip(cut, stops)]
        self._keep(sizes.tolist(), figures, own, slices(pairs.tobytes()), slices(links.tobytes()))

    def _keep(self, sizes, figures, said, pairs, links) -> None:
        self.held += sum(sizes)
        self.sizes += figures
        self.said += said
        self.pairs += pairs
        self.links += links

    def read(self, texts: pa.Array) -> "Aligned":
        """Align all texts of a chunk."""
        if len(self.sizes) > _KEPT_UNITS or self.held > _KEPT_BYTES:
            self.clear()
        found = self.units(pc.binary_join_element_wise("", texts, " "))
        names, first, which = np.unique(found.hashes(fold=False), return_index=True, return_inverse=True)
        names, first, data = names.tolist(), first.tolist(), found.data
        run: list[str] = []
        length = 0
        for name, k in zip(names, first):
            if name not in self.places:
                unit = data[found.starts[k]:found.ends[k]].tobytes().decode()
                if run and (unit == " " or length > 1 << 14 or run[-1][-1].isspace()):  # a lone blank is an empty text
                    self.align(run)
                    run, length = [], 0
                self.places[name] = len(self.sizes) + len(run)
                run.append(unit)
                length += len(unit)
        if run:
            self.align(run)
        return Aligned(self, [self.places[name] for name in names], which, found.bounds)


class Aligned:
    """The aligned texts of a chunk, as uses of its distinct units."""

    def __init__(self, aligner: Aligner, places: list[int], which: np.ndarray, bounds: np.ndarray):
        self.n = len(bounds) - 1
        self.said = [aligner.said[k] for k in places]
        self.sizes = np.array([aligner.sizes[k] for k in places], np.int64).reshape(-1, 3)
        self.which, self.bounds = which, bounds
        self.text = np.repeat(np.arange(self.n), np.diff(bounds))
        # A text without an exact alignment has no tokens.
        self.whole = np.bincount(self.text, np.array([s is None for s in self.said], bool)[which], self.n) == 0
        self.pairs = np.frombuffer(b"".join([aligner.pairs[k] for k in places]), np.int64)
        self.links = np.frombuffer(b"".join([aligner.links[k] for k in places]), np.int64)
        self.pair_bounds = np.cumsum([0, *(len(aligner.pairs[k]) // 8 for k in places)])

    def totals(self, k: int) -> np.ndarray:
        """The number of A tokens, B tokens or groups of each text."""
        total = np.concatenate(([0], np.cumsum(self.sizes[self.which, k])))
        return np.where(self.whole, np.diff(total[self.bounds]), 0)

    def linked(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, pair and number of links for the distinct pairs of each text, in order."""
        use = self.whole[self.text]
        unit = self.which[use]
        sizes = np.diff(self.pair_bounds)[unit]
        place = np.arange(sizes.sum()) + np.repeat(self.pair_bounds[unit] - np.cumsum(sizes) + sizes, sizes)
        key = np.repeat(self.text[use] << 40, sizes) | self.pairs[place]
        order = np.argsort(key)
        key = key[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
        links = np.add.reduceat(self.links[place[order]], first) if len(first) else key
        return key[first] >> 40, key[first] & ((1 << 40) - 1), links

    def digests(self) -> list[str]:
        """The SHA-256 of the groups of each text, written as a1,a2|b1;a3|b2; empty without tokens."""
        use = self.which.tolist()
        return [hashlib.sha256("".join([self.said[k] for k in use[a:b]])[:-1].encode()).hexdigest() if a < b and ok else ""
                for a, b, ok in zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist(), self.whole.tolist())]


@lru_cache(maxsize=1)
def _aligner(config: str, model: bytes) -> Aligner:
    return Aligner(config, model)


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each part of an array."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
        None, pa.py_buffer((bounds * values.itemsize).astype(np.int32).tobytes()), pa.py_buffer(values.tobytes())])


def _unpacked(values: pa.Array, kind: type) -> np.ndarray:
    return ta.text_bytes(values)[0].view(kind).astype(np.int64)


def _described(shared):
    """Per text its figures and its distinct pairs with their links."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for chunk in ta.chunks(batches):
            found = aligner.read(ta.column(chunk, "text"))
            text, pair, links = found.linked()
            bounds = np.searchsorted(text, np.arange(found.n + 1))
            total = np.concatenate(([0], np.cumsum(links)))
            yield pa.RecordBatch.from_arrays(
                [ta.column(chunk, "row"), ta.column(chunk, "doc_id"), *(pa.array(found.totals(k)) for k in range(3)), pa.array(np.diff(total[bounds])),
                 pa.array(found.digests(), pa.string()), _packed(pair.astype(np.uint32), bounds), _packed(links.astype(np.uint32), bounds)],
                names=["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "links"])
    return run


def _paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(pair, n): in how many texts of a task the pair is linked, in one row or a few."""
    pairs, n = np.empty(0, np.int64), np.empty(0, np.int64)
    for chunk in ta.chunks(batches, "pairs", 8 * ta.CHUNK_BYTES):
        own, times = np.unique(_unpacked(ta.column(chunk, "pairs"), np.uint32), return_counts=True)
        pairs, where = np.unique(np.concatenate((pairs, own)), return_inverse=True)
        n = np.bincount(where, np.concatenate((n, times)), len(pairs)).astype(np.int64)
        if len(pairs) > _PENDING_PAIRS:
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], names=["pair", "n"])
            pairs, n = pairs[:0], n[:0]
    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], names=["pair", "n"])


def _weighed(common):
    """Per text the sums over links of common pairs, and its links of the other pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, best = common.value
        for chunk in ta.chunks(batches, "pairs"):
            pairs, links = (_unpacked(ta.column(chunk, name), np.uint32) for name in ("pairs", "links"))
            bounds = ta.text_bytes(ta.column(chunk, "pairs"))[1] // 4
            at = np.searchsorted(keys, pairs)
            known = keys[at] == pairs
            summed = lambda x: np.diff(np.concatenate(([0], np.cumsum(x)))[bounds])
            others = np.concatenate(([0], np.cumsum(~known)))[bounds]
            rare = pa.ListArray.from_arrays(pa.array(others, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(pairs[~known]), pa.array(links[~known])], names=["pair", "links"]))
            yield pa.RecordBatch.from_arrays(
                [*(ta.column(chunk, name) for name in _FIGURES), pa.array(summed((known & best[at]) * links)),
                 pa.array(summed(known * counts[at] * links)), rare], names=[*_FIGURES, "n_best", "count_sum", "rare"])
    return run


_FIGURES = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]


def align_documents(docs: DataFrame, config: str, model: bytes) -> DataFrame:
    """Per row of `docs` (doc_id, text): how its tokens line up, and how usual its links are.

    `config` is the JSON text of a byte-level `tokenizers` file (A), `model` a SentencePiece model
    (B). Special strings in texts are plain text. The columns are doc_id; n_a, n_b, n_groups and
    n_links; n_best, the links whose pair is found in as many documents as any of its A id;
    count_sum, the number of documents of its pair summed over all links; and groups_sha256, of the
    ids in order (`a1,a2|b1;a3|b2`). Null and empty texts, and those that a tokenizer doesn't give
    back byte by byte, have no tokens: zeros and an empty string, and they add to no count. Repeated
    rows are counted each; other columns are ignored.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((config, model))
    pieces = len(Aligner(config, model).bytes_b)
    doc_id = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
    figures = f"row long, {doc_id}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    with Workspace(spark, "token-alignment") as work:
        texts = work.table(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
                           .mapInArrow(_described(shared), f"{figures}, pairs binary, links binary"), "texts")
        pairs = work.table(texts.select("pairs").mapInArrow(_paired, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "pairs")
        a_id = F.expr(f"pair div {pieces}").alias("a")
        highest = pairs.groupBy(a_id).agg(F.max("n").alias("most"))
        counts = work.table(pairs.withColumn("a", a_id).join(highest, "a")
                            .select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "counts")
        # The lowest power of two that few enough pairs reach.
        level = F.floor(F.log2("n")).cast("int")
        left, least = COMMON_PAIRS, 64
        for k, size in sorted(((r[0], r[1]) for r in counts.groupBy(level).count().collect()), reverse=True):
            if (left := left - size) < 0:
                break
            least = k
        table = counts.where(level >= least).toArrow().sort_by("pair")
        common = spark.sparkContext.broadcast(
            tuple(np.append(table[c].to_numpy(), end) for c, end in (("pair", np.int64(2**63 - 1)), ("n", 0), ("best", False))))
        weighed = work.table(texts.mapInArrow(_weighed(common), f"{figures}, n_best long, count_sum long, rare array<struct<pair: long, links: long>>"), "weighed")
        others = (weighed.select("row", F.inline("rare")).join(counts, "pair").groupBy("row")
                  .agg(F.sum(F.when(F.col("best"), F.col("links"))).alias("more_best"), F.sum(F.col("links") * F.col("n")).alias("more_sum")))
        added = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
        return work.table(
            weighed.join(others, "row", "left").select(
                "doc_id", "n_a", "n_b", "n_groups", "n_links", added("n_best", "more_best"), added("count_sum", "more_sum"), "groups_sha256"),
            "aligned", keep=True)
