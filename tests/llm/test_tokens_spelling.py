"""Token counts, token alignment and spelling variants on made-up rows, against the libraries and brute force."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest

from fathom.llm import jobs, spelling, token_alignment, token_counts

tokenizers = pytest.importorskip("tokenizers")
sentencepiece = pytest.importorskip("sentencepiece")

# Made-up pieces of text; joined at random they give odd white space, split characters and special strings.
PIECES = ["'s", "'", "s", "'ll", "'re", " ", "  ", "\n", "\n\n", "\t", "é", "日", "1", "٣", "!", "...", "a", "word", " the", "''", " ", "　",
          "😀", "𐍈", "<|endoftext|>", "<s>", "aaaa", "\r", "” ", "Zürich", "▁", "́"]


def texts(n=400):
    rng = random.Random(5)
    return ["".join(rng.choices(PIECES, k=rng.randrange(14))) for _ in range(n)] + [None, "", " ", "\n", "x" * 70_000, "two words " * 9_000]


def documents(spark, rows):
    return spark.createDataFrame([(i, t, i, None) for i, t in enumerate(rows)], "doc_id long, text string, n long, row string").repartition(3)


def test_token_counts_are_those_of_the_library(spark):
    config, rows = jobs.byte_tokenizer(), texts()
    encode = tokenizers.Tokenizer.from_str(config).encode
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(documents(spark, rows), config).collect()}
    assert got == {i: (len((t or "").encode()), len(encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(rows)}
    assert token_counts.count_tokens(documents(spark, rows).limit(0), config).count() == 0


def test_other_tokenizers_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        with pytest.raises(ValueError):
            token_counts.TokenCounter(file.read())


def groups_of(text, a, b, aligner):
    """The groups of one text, from whole encodings and decoded bytes alone."""
    if not text:
        return []
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    left = [(i, aligner.bytes_a[i]) for i in ids_a][::-1]
    right = [(i, aligner.bytes_b[i]) for i in ids_b][::-1]
    if any(b"".join(x for _, x in side[::-1]) != (" " + text).encode() for side in (left, right)):
        return []
    groups, at_a, at_b = [], 0, 0
    own = ([], [])
    while left or right:
        if at_a <= at_b and left:
            token, data = left.pop()
            own[0].append(token)
            at_a += len(data)
        else:
            token, data = right.pop()
            own[1].append(token)
            at_b += len(data)
        if at_a == at_b:
            groups.append(own)
            own = ([], [])
    return groups


@pytest.mark.parametrize("common", [1 << 20, 64])
def test_alignment_matches_whole_encodings(spark, monkeypatch, common):
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", common)
    config, rows = jobs.byte_tokenizer(), texts(200)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL), "rb") as file:
        model = file.read()
    a, b = tokenizers.Tokenizer.from_str(config), sentencepiece.SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    aligner = token_alignment.Aligner(config, model)
    groups = [groups_of(t, a, b, aligner) for t in rows]
    links = [Counter((x, y) for own in g for x in own[0] for y in own[1]) for g in groups]
    found = Counter(pair for own in links for pair in own)
    most = Counter()
    for (x, _), n in found.items():
        most[x] = max(most[x], n)
    said = [";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g) for g in groups]
    want = {i: (sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), sum(own.values()),
                sum(n for pair, n in own.items() if found[pair] == most[pair[0]]), sum(n * found[pair] for pair, n in own.items()),
                hashlib.sha256(text.encode()).hexdigest() if g else "") for i, (g, own, text) in enumerate(zip(groups, links, said))}
    got = token_alignment.align_documents(documents(spark, rows), config, model).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == want


def test_an_empty_table_has_no_alignment(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL), "rb") as file:
        assert token_alignment.align_documents(documents(spark, ["x"]).limit(0), jobs.byte_tokenizer(), file.read()).count() == 0


@pytest.mark.parametrize("crowded", [0, 5, 10**6])
def test_spelling_variants_match_brute_force(spark, crowded):
    rng = random.Random(7)
    base = ["lantern", "lanterns", "harbour", "harbor", "aaaaaa", "éclair", "straße", "abcde"]
    words = Counter()
    for word in base:
        words[word] += rng.randrange(30, 60)
        for _ in range(25):
            k, c = rng.randrange(len(word)), rng.choice("aeßr")
            words[rng.choice((word[:k] + word[k + 1:], word[:k] + c + word[k:], word[:k] + c + word[k + 1:]))] += rng.randrange(1, 9)

    def near(a, b):
        if abs(len(a) - len(b)) > 1 or a == b:
            return False
        same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]
    kept = {w: n for w, n in words.items() if n >= 3 and len(w) >= 5}
    others = {w: sorted((-m, x) for x, m in kept.items() if near(w, x)) for w in kept}
    form = {w: own[0][1] if own and -own[0][0] >= 2 * kept[w] else None for w, own in others.items()}

    def root(w):
        return root(form[w]) if form[w] else w
    rows = [(w, 1) for w, n in words.items() for _ in range(n)] + [(None, 1), ("", 1)] * 5
    table = spark.createDataFrame(rows, "word string, n int").repartition(4)
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(table, crowded=crowded).collect()}
    assert got == {w: (form[w], root(w), kept[w], len(others[w]), kept.get(form[w])) for w in kept}
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_letter_runs(spark):
    rows = spelling.letter_runs(documents(spark, ["Don't É-TÉ x9y", None, "", "ÀB"])).collect()
    assert sorted((r.doc_id, r.word) for r in rows) == [(0, "don"), (0, "t"), (0, "tÉ"), (0, "x"), (0, "y"), (0, "É"), (3, "Àb")]
