"""SentencePiece encoding and decoding with forward scores shared between words.

A text is cut into marked words (its white-space marks and what follows them), which no piece
crosses. The words of a batch that are not known yet are sorted, so that they form a trie in
depth-first order: a word keeps the forward states of the prefix that it shares with the word
before it, and only the rest is scored. Two kinds of models are covered:

- unigram: the state of a prefix is its best score and last piece (Viterbi).
- merge (BPE): two neighbouring pieces either survive merging or not, which scores 0 or minus
  infinity; exactly one path to each prefix survives, so the same forward pass finds it.

Both give the ids that the model's own library gives.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fathom.llm import textarrays as ta

MARK = "▁"
# The words of so many bytes of text are held at once; as Python strings they take many times that.
TEXT_BYTES = ta.CHUNK_BYTES // 4
KEPT_WORDS = 150_000
KEPT_STATES = 300_000
_NORMAL, _UNKNOWN, _USER, _BYTE = 1, 2, 4, 6


def _wire_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(field number, value) pairs of a protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value
    while at < len(data):
        tag = varint()
        if tag & 7 == 0:
            yield tag >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or varint()
            yield tag >> 3, data[at:at + size]
            at += size


@dataclass
class PieceModel:
    """A vocabulary: pieces with scores, bytes for what no piece covers, and the kind of model."""

    pieces: list[str]
    kinds: list[int]
    scores: dict[str, float]
    merging: bool
    dummy_prefix: bool
    ids: dict[str, int] = field(init=False)
    byte_ids: list[int] = field(init=False)
    unknown: int = field(init=False)
    lowest: float = field(init=False)
    halves: dict[str, tuple[str, str]] = field(init=False)

    def __post_init__(self) -> None:
        self.ids = {p: i for i, p in enumerate(self.pieces) if p in self.scores}
        self.byte_ids = [i for i, k in enumerate(self.kinds) if k == _BYTE]
        self.unknown = self.kinds.index(_UNKNOWN)
        self.lowest = min(self.scores.values()) - 10
        self.halves = {}
        if self.merging:
            for piece in self.ids:
                parts = self._last_merge(piece)
                if len(parts) == 2:
                    self.halves[piece] = parts[0], parts[1]
            # What merging never makes is no piece of a text.
            self.ids = {p: i for p, i in self.ids.items() if len(p) == 1 or p in self.halves}

    @cached_property
    def encoder(self) -> "Encoder":
        """One encoder for all tasks of a Python worker, which share the words it knows."""
        return Encoder(self)

    def _last_merge(self, piece: str) -> list[str]:
        """The two parts that merging joins last to make the piece, or more if it never does."""
        parts = [*piece]
        while len(parts) > 2:
            score, at = max(((self.scores.get(a + b, -np.inf), -k) for k, (a, b) in enumerate(zip(parts, parts[1:]))))
            if score == -np.inf:
                break
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Read a model file. Models that rewrite characters or white space are refused."""
        with open(path, "rb") as file:
            parts = list(_wire_fields(file.read()))
        pieces, kinds, scores = [], [], {}
        for body in (v for k, v in parts if k == 1):
            own = dict(_wire_fields(body))
            pieces.append(own[1].decode())
            kinds.append(own.get(3, _NORMAL))
            if kinds[-1] in (_NORMAL, _USER):
                scores[pieces[-1]] = struct.unpack("<f", own[2])[0] if 2 in own else 0.0
        trainer = dict(_wire_fields(next((v for k, v in parts if k == 2), b"")))
        normal = dict(_wire_fields(next((v for k, v in parts if k == 3), b"")))
        if normal.get(2) or normal.get(4, 1) or trainer.get(3, 1) not in (1, 2):
            raise ValueError(f"{path}: only unigram and merge models that keep texts as they are can be used")
        return cls(pieces, kinds, scores, trainer.get(3, 1) == 2, bool(normal.get(3, 1)))


def _word_pattern(pieces: list[str]) -> re.Pattern:
    """Cuts a text where no piece can reach across: the shorter the words, the fewer differ."""
    plain = [p.replace(MARK, " ") for p in pieces]
    if any(re.search(r"[^ ] |\n.|.\n", p, re.S) for p in plain):
        return re.compile(r".+", re.S)
    # Letters that stand before something else in a piece count as something else too.
    inner = {c for p in plain for c in re.findall(r"([^\W\d_])(?=[\W\d_])", p)}
    inner = "".join(map(re.escape, sorted(inner)))
    letter, other = rf"[^\W\d_{inner}]", rf"(?:[^\w \n]|[\d_{inner}])"
    return re.compile(rf" *{other}*{letter}+| *{other}+| +|\n")


class Encoder:
    """Encodes marked words, keeping those met lately."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.known: dict[str, bytes] = {}
        self._survives: dict[tuple[int, int], bool] = {}
        self._spines: tuple[dict, dict] = ({}, {})
        self._words = _word_pattern(list(model.ids))
        self._starts = {p[:k] for p in model.ids for k in range(1, len(p) + 1)}
        self._reached: dict[str, tuple[str, list[tuple[int, int]]]] = {}
        self._id_scores = {i: model.scores[p] for p, i in model.ids.items()}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers in one bytes object."""
        prefix = " " if self.model.dummy_prefix else ""
        cut = [self._words.findall(prefix + t.replace(MARK, " ")) if t else [] for t in texts]
        fresh = set().union(*cut).difference(self.known)
        if len(self.known) + len(fresh) > KEPT_WORDS:
            self.known.clear()
            fresh = set().union(*cut)
        self._learn(sorted(fresh))
        of = self.known.__getitem__
        return [b"".join(map(of, own)) for own in cut]

    def _learn(self, ordered: list[str]) -> None:
        """Depth-first pass over the trie of sorted words.

        For each prefix of a word, `lasts` and `begins` have the id and the start of the last
        piece on the way to it; an id of -1 is a character that no piece covers.
        """
        step = self._surviving if self.model.merging else self._best
        states, scores, lasts, begins, before = [""], [0.0], [-1], [0], ""
        reached, begun = self._reached, self._begun
        for word in ordered:
            word = word.replace(" ", MARK)
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del states[shared + 1:], scores[shared + 1:], lasts[shared + 1:], begins[shared + 1:]
            state = states[-1]
            for char in word[shared:]:
                found = reached.get(state + char) or begun(state + char)
                state = found[0]
                states.append(state)
                step(found[1], scores, lasts, begins)
            before = word
            path, end = [], len(word)
            while end:
                start = begins[end]
                path.append((lasts[end], start, end))
                end = start
            self.known[word.replace(MARK, " ")] = self._as_ids(word, path[::-1])

    def _begun(self, read: str) -> tuple[str, list[tuple[int, int]]]:
        """The longest end of `read` that begins a piece, and (id, length) of the pieces that end there.

        The longest piece comes first. What was read before can't be part of any of them.
        """
        if len(self._reached) > KEPT_STATES:
            self._reached.clear()
        state = next((read[k:] for k in range(len(read)) if read[k:] in self._starts), "")
        ends = [(self.model.ids[state[k:]], len(state) - k) for k in range(len(state)) if state[k:] in self.model.ids]
        self._reached[read] = state, ends
        return state, ends

    def _best(self, ends: list[tuple[int, int]], scores: list[float], lasts: list[int], begins: list[int]) -> None:
        end = len(scores)
        best, last, begin = scores[-1] + self.model.lowest, -1, end - 1
        for own, length in reversed(ends):
            score = scores[end - length] + self._id_scores[own]
            if score >= best or last < 0:
                best, last, begin = score, own, end - length
        scores.append(best)
        lasts.append(last)
        begins.append(begin)

    def _surviving(self, ends: list[tuple[int, int]], scores: list[float], lasts: list[int], begins: list[int]) -> None:
        end, survives = len(lasts), self._survives
        scores.append(0.0)
        for own, length in ends:
            left = lasts[end - length]
            fits = survives.get((left, own))
            if fits is None:
                if len(survives) > 2 * KEPT_STATES:
                    survives.clear()
                pieces = self.model.pieces
                fits = survives[left, own] = self._unmerged(pieces[left] if left >= 0 else "", pieces[own])
            if fits:
                lasts.append(own)
                begins.append(end - length)
                return
        lasts.append(-1)
        begins.append(end - 1)

    def _unmerged(self, left: str, right: str) -> bool:
        """Whether two pieces side by side stay apart while letters are merged into them.

        At the border stand, one after the other, the parts at the end of `left` and those at
        the start of `right`, each until a merge uses it up. A part pair that is a piece would
        be merged across the border if its turn came before both were used up.
        """
        scores = self.model.scores
        for a, made_a, used_a in self._spine(left, 1):
            for b, made_b, used_b in self._spine(right, 0):
                if made_a > used_b and made_b > used_a:
                    score = scores.get(a + b)
                    if score is not None and score > used_a and score >= used_b:
                        return False
        return True

    def _spine(self, piece: str, side: int) -> list[tuple[str, float, float]]:
        """The parts at one end of a piece, with the scores of the merges that made and used them."""
        found = self._spines[side].get(piece)
        if found is None:
            found, part, used = [], piece, -np.inf
            while part:
                halves = self.model.halves.get(part)
                made = self.model.scores.get(part, 0.0) if halves else np.inf
                found.append((part, made, used))
                part, used = (halves[side], made) if halves else ("", made)
            self._spines[side][piece] = found
        return found

    def _as_ids(self, word: str, path: list[tuple[int, int, int]]) -> bytes:
        ids: list[int] = []
        for own, start, end in path:
            if own >= 0:
                ids.append(own)
            elif self.model.byte_ids:
                ids.extend(self.model.byte_ids[b] for b in word[start:end].encode())
            elif not ids or ids[-1] != self.model.unknown:
                ids.append(self.model.unknown)
        return struct.pack(f"<{len(ids)}i", *ids)


def piece_bytes(model: PieceModel) -> list[bytes]:
    """What each id stands for in a decoded text."""
    out = []
    for piece, kind in zip(model.pieces, model.kinds):
        if kind == _BYTE:
            out.append(bytes([int(piece[3:5], 16)]))
        elif kind == _UNKNOWN:
            out.append(" ⁇ ".encode())
        else:
            out.append(piece.replace(MARK, " ").encode() if kind in (_NORMAL, _USER) else b"")
    return out


def _texts_of(ids: Iterator[bytes], table: list[bytes], dummy_prefix: bool) -> list[str]:
    of = table.__getitem__
    texts = [b"".join(map(of, np.frombuffer(own, np.int32).tolist())) for own in ids]
    return [t[dummy_prefix and t[:1] == b" ":].decode("utf-8", "replace") for t in texts]


def _coded(shared, decode: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        encoder, table = model.encoder, piece_bytes(model)
        for chunk in ta.chunks(batches, most=TEXT_BYTES):
            texts = ta.column(chunk, "text")
            ids = encoder.encode(texts.to_pylist())
            ends = np.cumsum([0, *(len(own) // 4 for own in ids)])
            missing = texts.is_null()
            offsets = pa.array(ends, pa.int32(), mask=np.append(missing.to_numpy(zero_copy_only=False), False))
            flat = pa.array(np.frombuffer(b"".join(ids), np.int32))
            columns = [*chunk.columns, pa.ListArray.from_arrays(offsets, flat)]
            if decode:
                decoded = _texts_of(ids, table, model.dummy_prefix)
                columns.append(pa.array(decoded, pa.string(), mask=missing.to_numpy(zero_copy_only=False)))
            yield pa.RecordBatch.from_arrays(columns, names=[*chunk.schema.names, *("pieces", "decoded")[:1 + decode]])
    return run


def encode(docs: DataFrame, model: PieceModel, decode: bool = False) -> DataFrame:
    """`docs` with the column `pieces`, the ids of each text, and on demand `decoded`.

    Texts are encoded whole. A null text has null ids, an empty one none. Columns of `docs`
    named pieces or decoded are replaced; all others stay.
    """
    docs = docs.drop("pieces", "decoded")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(_coded(shared, decode), fields + ", pieces array<int>" + ", decoded string" * decode)


def decode(rows: DataFrame, model: PieceModel) -> DataFrame:
    """`rows` with the column `decoded`, the text of the ids in `pieces`; null stays null."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        table = piece_bytes(model)
        for batch in batches:
            own = [None if x is None else np.asarray(x, np.int32).tobytes() for x in ta.column(batch, "pieces").to_pylist()]
            texts = iter(_texts_of((x for x in own if x is not None), table, model.dummy_prefix))
            decoded = pa.array([None if x is None else next(texts) for x in own], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], names=[*batch.schema.names, "decoded"])
    rows = rows.drop("decoded")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, fields + ", decoded string")
