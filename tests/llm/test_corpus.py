"""Corpus operators on small made-up rows, against brute force, round trips and held-out rows."""

from __future__ import annotations

import io
import os
import random
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fathom.llm import (decontamination, embedding_dedup, language_id, language_model, licenses, ngram_join, quality,
                        sentencepiece, surrogates, warc)

DOCS = "doc_id long, text string, lang string, source string, score int"
WORDS = "sun moon rain tree stone river cloud grass wind snow leaf bird fish road hill lake".split()


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, 1) for i, t in enumerate(texts)], DOCS).repartition(3)


def test_jaccard_groups_match_brute_force(spark):
    rng = random.Random(4)
    base = [" ".join(rng.choices(WORDS, k=60)) for _ in range(6)]
    texts = [None, "", " \n", "One two", "one TWO", "word"]
    for text in base * 5:  # near copies with a few words changed
        words = text.split()
        for _ in range(rng.choice((0, 1, 1, 2, 6))):
            words[rng.randrange(60)] = rng.choice(WORDS)
        texts.append(" ".join(words))

    def grams(text):
        words = (text or "").lower().split()
        return {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    sets, group = [grams(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.jaccard_groups(documents(spark, texts)).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in range(len(texts))}
    assert ngram_join.jaccard_groups(documents(spark, texts).limit(0)).count() == 0


def test_texts_of_common_passages_are_not_compared_in_full(spark, monkeypatch):
    """Each of these made-up texts shares passages with most others, but none is similar to another."""
    rng = random.Random(8)
    passages = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(20)) for _ in range(60)]
    texts = [" ".join(rng.sample(passages, 15)) for _ in range(60)]
    pairs = []
    write = ngram_join.Workspace.table

    def table(work, df, name, keep=False):
        written = write(work, df, name, keep)
        if name == "near":
            pairs.append(written.count())
        return written
    monkeypatch.setattr(ngram_join.Workspace, "table", table)
    groups = ngram_join.jaccard_groups(documents(spark, texts), n=5, same=80).collect()
    assert len({r.component_id for r in groups}) == 60
    assert sum(pairs) == 0


def test_embedding_groups(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 16))
    x[100:200] = x[:100] + rng.normal(size=(100, 16)) * 0.15
    rows = [(i, [float(v) for v in np.float32(r)]) for i, r in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (None, rows[0][1]), (903, [])]
    got = embedding_dedup.near_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), dimension=16).collect()
    assert len(got) == 305
    unit = np.float32(x).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    want = close.sum() - 300 + 2 * close[0].sum()  # the row without vec_id repeats row 0
    assert 0.9 * want <= sum(r.n_links for r in got) <= want
    assert all(r.n_links == 0 and r.kept for r in got if r.vec_id in (900, 901, 902, 903))


@pytest.mark.parametrize("hashes", [1, 2, 3])
def test_close_vectors_meet_however_fine_the_buckets(hashes):
    x, z = np.random.default_rng(3).normal(size=(2, 3000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    z -= (z * x).sum(1, keepdims=True) * x
    y = 0.95 * x + (1 - 0.95 ** 2) ** 0.5 * z / np.linalg.norm(z, axis=1, keepdims=True)
    a, b = (embedding_dedup.bucket_codes(v, hashes, 2) for v in (x, y))
    assert (a[:, :, None] == b[:, None, :]).any((1, 2)).mean() > 0.98


def test_archive_round_trip_and_revisits(spark):
    same = "<p>é" + "x" * 200
    pages = spark.createDataFrame([(5, "http://a/ü\n", same), (2, None, same), (7, "http://b", same), (8, "u", None), (9, "u", "short"),
                                   (10, "u", "short"), (None, "u", "lone")], "page_id long, url string, html string")
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.archived_pages(pages).collect()}
    assert got == {5: (205, "revisit", 2), 2: (205, "response", None), 7: (205, "revisit", 2), 8: (0, "response", None),
                   9: (5, "response", None), 10: (5, "response", None), None: (4, "response", None)}


def test_every_record_is_read_in_one_range():
    import zlib
    records = [warc._record(i, "u", os.urandom(50 * i), "d", None, 50 * i, "2024-01-01T00:00:00Z") for i in range(40)]
    members = []
    for record in records:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        members.append(packer.compress(record) + packer.flush())
    data = b"".join(members[:20]) + warc.MAGIC + b"no member" + b"".join(members[20:])
    for size in (97, 1000, 10**6):
        found = [r for at in range(0, len(data), size) for _, r in warc.records_in_range(io.BytesIO(data), at, min(at + size, len(data)))]
        assert found == records


def test_records_after_a_long_member_are_read():
    import zlib
    noise = random.Random(8)
    records = [warc._record(i, "u", noise.randbytes(size), "d", None, size, "2024-01-01T00:00:00Z") for i, size in enumerate((900_000, 50, 700_000, 50))]
    members = []
    for record in records:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        members.append(packer.compress(record) + packer.flush())
    data = b"".join(members)
    for start in (1, 1000, 300_000):
        assert [r for _, r in warc.records_in_range(io.BytesIO(data), start, len(data))] == records[1:]


def test_leaks_with_few_edits(spark):
    rng = random.Random(2)
    items = [" ".join(rng.choices(WORDS, k=30)) for _ in range(5)]
    noise = lambda: " ".join(rng.choices(WORDS, k=50))
    edited = items[1][:40] + "#" + items[1][41:90] + items[1][92:]
    texts = [f"{noise()} {items[0].upper()} {noise()}", edited, noise(), None, "", items[2][: len(items[2]) // 2], items[3].replace(" ", "\n")]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "tiny")], "item_id long, text string")
    docs = documents(spark, texts)
    assert {(r.doc_id, r.item_id, r.edits) for r in decontamination.find_leaks(docs, benchmark).collect()} == {(0, 0, 0), (1, 1, 3), (6, 3, 0)}
    assert {r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()} == {2, 3, 4, 5}


def test_pieces_match_the_library_and_decode(spark):
    library = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["Hello  world,\nthis isn't 1st!", "  lead", "日本 тест 😀 x²y", "aaaaaaa bbbb", "", "trail  ", None, "\t$$$ (ok)..."]
    rows = {r.doc_id: r for r in sentencepiece.encode(documents(spark, texts), sentencepiece.PieceModel.load(path), decode=True).collect()}
    processor = library.SentencePieceProcessor(model_file=path)
    for i, text in enumerate(texts):
        assert rows[i].pieces == (None if text is None else processor.encode(text))
        assert rows[i].decoded == text


def test_best_path_of_a_unigram_model():
    scores = {"▁a": -2.0, "b": -3.0, "▁ab": -4.0, "c": -3.0, "bc": -1.5, "▁": -6.0, "a": -5.0}
    model = sentencepiece.PieceModel(["<unk>", *scores], [2] + [1] * len(scores), scores, False, True)
    ids = np.frombuffer(sentencepiece.Encoder(model).encode(["abc"])[0], np.int32)
    assert [model.pieces[i] for i in ids] == ["▁a", "bc"]


def test_coding_holds_few_words_at_once():
    letters = "abcdefghij"
    model = sentencepiece.PieceModel(["<unk>", *letters, "▁"], [2] + [1] * 11, {c: -1.0 for c in letters + "▁"}, False, True)
    words = ["".join(letters[int(d)] for d in f"{k * 7919 % 10**6:06}") for k in range(200_000)]
    texts = pa.RecordBatch.from_arrays([pa.array([" ".join(words[k:k + 100]) for k in range(0, len(words), 100)])], names=["text"])
    tracemalloc.start()
    coded = sentencepiece._coded(SimpleNamespace(value=model), decode=False)(iter([texts]))
    assert sum(part.num_rows for part in coded) == 2000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40e6


def test_surrogates_keep_format_and_identity(spark):
    # All names and numbers are made up for the test.
    text = "Mrs Anna Berg (anna.b@mail.example.com, +1 (555) 010-7788) met Mr. Iwo Kral. Anna Berg: 10.0.12.255, 4111 1111 1111 1111"
    made = surrogates.Surrogates(b"test key")
    fresh, log = surrogates.replace_entities(text, made)
    assert [k for k, _, _ in log] == ["person", "email", "phone", "person", "person", "address", "card"]
    names = [fresh[a:a + n] for k, a, n in log if k == "person"]
    assert names[0] == names[2] != "Anna Berg" and names[0].split()[0] in surrogates.GIVEN_NAMES[0]
    card = [c for c in fresh[-19:] if c.isdigit()]
    assert surrogates._check_digit("".join(card[:-1])) == int(card[-1])
    numbers = [f"{k:07d}" for k in range(3000)]
    others = [made.of("phone", n) for n in numbers]
    assert len(set(others)) == 3000 and not any(a == b for a, b in zip(numbers, others))
    rows = surrogates.pseudonymize(documents(spark, [None, "", "plain 12.5 text"]), b"k").collect()
    assert {r.text for r in rows} == {None, "", "plain 12.5 text"}


@pytest.mark.parametrize("card", ["4111-1111-1111-1111", "3782-822463-10005", "4111111111111111", "4111 1111 1111 1111"])
def test_cards_in_all_spellings(card):
    # The card numbers are public test numbers.
    for text in (f"pay {card}.", f"card-{card} or {card}"):
        at = text.index(card)
        assert (at, at + len(card), "card") in surrogates.find_entities(text)
        assert card not in surrogates.replace_entities(text, surrogates.Surrogates(b"k"))[0]
    assert not surrogates.find_entities("ISBN 978-3-16-148410-0, release-candidate-2024-final")


@pytest.mark.parametrize("kind, own", [
    # All names and numbers are made up for the test.
    *(("phone", n) for n in ("555.123.4567", "555) 123 4567", "555 123 4567", "555-123-4567", "06 12 34 56 78", "06.12.34.56.78", "0612345678",
                             "020 7946 0958", "0171/1234567", "+33 6 12 34 56 78", "+1 555 123 4567", "+44 (0)20 7946 0958", "+46 8 123 456 78",
                             "612 34 56 78")),
    *(("person", n) for n in ("Jennifer Brown", "Kevin O'Neill", "Jessica A. Moore", "Pedro de la Cruz", "Hans Peter Vogt", "Virginia Smith",
                              "Екатерина Волкова"))])
def test_common_forms_of_phones_and_names(kind, own):
    text = f"Then ({own}) and {own}, or {own}."
    assert [(text[a:b], k) for a, b, k in surrogates.find_entities(text)] == [(own, kind)] * 3
    fresh, _ = surrogates.replace_entities(text, surrogates.Surrogates(b"k"))
    assert own not in fresh and len(set(fresh[6:].replace(") and ", "|").replace(", or ", "|").rstrip(".").split("|"))) == 1


def test_other_numbers_and_words_stay():
    for text in ("On 01.02.2003 04:05 it was 3.0612345678 or 0.123456789", "ISBN 0-306-40615-2 or 978-3-030-12345-6", "2024-01-15 10:30:00",
                 "Virginia Beach, Grace Period, The Brown Fox", "1,234,567 of 12 345 678 and 10 20 30"):
        assert surrogates.find_entities(text) == []


def test_license_notices(spark):
    texts = ["x y z. Released under THE MIT License!", "released under the license", None, "",
             "intro " * 30 + licenses.TEMPLATES[7][1] + " outro" * 9, "This work is licensed under the GNU General Public License"]
    got = {(r.doc_id, r.license) for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert got == {(0, "MIT"), (4, "GPL-3.0")}


def test_similar_licenses_are_told_apart(spark):
    wordings = [t for t in licenses.TEMPLATES if len(t[1].split()) > 8]
    unknown = licenses.TEMPLATES[7][1].replace("version 3", "version 9")
    got = licenses.scan_licenses(documents(spark, [f"Some words here. {t} And more." for _, t in wordings] + [unknown])).collect()
    assert {(r.doc_id, r.license) for r in got} == {(i, name) for i, (name, _) in enumerate(wordings)}


def test_languages_of_held_out_texts(spark):
    rng = random.Random(3)
    parts = {"aa": "ba ko ti ru".split(), "bb": "xen quz vyr zho".split()}
    rows = [(i, " ".join("".join(rng.choices(parts[k], k=3)) for _ in range(40)), k) for i in range(200) for k in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language_id.fit(docs.where("doc_id < 150"))
    got = language_id.identify(docs.where("doc_id >= 150"), network).collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in got)
    odd = language_id.identify(documents(spark, [None, "", "123 !"]), network).collect()
    assert [(r.lang_pred, r.score) for r in odd] == [("und", 0.0)] * 3


def test_documents_stay_when_no_language_is_labelled(spark):
    docs = documents(spark, ["plain words", "123 !", None, "слово"]).withColumn("lang", F.lit(None).cast("string"))
    assert {(r.doc_id, r.lang) for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {(0, None), (3, None)}


def test_stages_keep_columns_named_like_their_own(spark, tmp_path):
    texts = ["the sun is over the hill and the moon is not", "le soleil est sur la colline et la lune dort"] * 8
    rows = [(i, t, ("en", "fr")[i % 2], i, f"p{i}", -i, i) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, score int, lang_pred string, marked int, `own row` int"
                          ).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    known = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert known.schema == docs.schema and sorted(map(tuple, known.collect())) == rows
    single = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert single.columns == docs.columns and sorted(r.lang for r in single.collect()) == ["en", "fr"]
    assert all(tuple(r) in rows for r in single.collect())


def test_text_scores_match_counts(spark):
    texts = ["a b a", "b C", "a c d", None, "", "zz top"] * 3
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in language_model.score_texts(docs, docs.doc_id % 7 == 2).collect()}
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    seen = [w for i, own in enumerate(tokens) if i % 7 != 2 for w in own]
    for i, own in enumerate(tokens):
        want = sum(np.log10((seen.count(w) + 1) / (len(seen) + len(set(seen)) + 1)) for w in own)
        assert got[i].base_score == pytest.approx(want)
        assert (got[i].n_tokens, got[i].train_tokens) == (len(own), len(seen)) and got[i].score < 0


def test_class_weights_are_learned_from_all_texts(spark):
    texts = [f"w{i} sun" for i in range(9000)]
    weights = language_model.train_classes(documents(spark, texts), rounds=1)
    cells = language_model.features(*language_model.token_stream(pa.array(texts)))
    assert weights[np.unique(cells)].any(1).all()


def test_quality_of_held_out_documents(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choices(WORDS, k=40) + ["spam"] * 4 * (i % 3 == 0)) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 != 0), None) for i in range(400)], "doc_id long, quality int, toxic int")
    got = [r for r in quality.score_quality(documents(spark, texts), labels).collect() if r.doc_id >= 400]
    assert np.mean([r.keep == (r.doc_id % 3 != 0) for r in got]) > 0.95
