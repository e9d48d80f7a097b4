"""Groups of spelling variants: words that differ by one character and the usual form of each.

Comparing all words with each other is out of the question, so candidates are found by asymmetric
q-chunks. The shorter word of a pair is cut into two disjoint chunks, each half as long as the word.
One edit changes only one of them, so the other stands in the longer word as one of its positional
grams, shifted by the difference in length, which is one at most. Grams at other places can't
match and are left out before the join.

Some chunks, such as common beginnings, are in very many words. There, comparing each pair would
take the square of their number. Words with such a chunk are joined by what is left of them
without one character instead, at the same place: a key that only true variants share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.session import Workspace

LETTER_RUN = "[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 5
LEAST_COUNT = 3
CROWDED = 200
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for each run of Latin letters in the texts of `docs`, with A-Z in lower case.

    Null and empty texts have none.
    """
    runs = F.regexp_extract_all("text", F.lit(LETTER_RUN), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", _UPPER, _UPPER.lower()))


def _chunks(words: DataFrame) -> DataFrame:
    """Two rows for each word as the shorter one: length, which chunk, and the chunk."""
    size = F.expr("length(word) div 2")
    return words.select("word", F.inline(F.array(
        *(F.struct(F.length("word").alias("size"), F.lit(k).alias("chunk"), F.substring("word", k * size + 1, size).alias("part"))
          for k in (0, 1)))))


def _grams(words: DataFrame) -> DataFrame:
    """The grams of each word as the longer one that can equal a chunk of a word as long, or one shorter."""
    def gram(shift: int, k: int):
        size = F.expr(f"(length(word) - {shift}) div 2")
        return F.struct((F.length("word") - shift).alias("size"), F.lit(k).alias("chunk"),
                        F.substring("word", k * (size + shift) + 1, size).alias("part"))
    return words.select("word", F.inline(F.array(*(gram(shift, k) for shift in (0, 1) for k in (0, 1)))))


def near_pairs(words: DataFrame, work: Workspace, crowded: int = CROWDED) -> DataFrame:
    """(a, b): each pair of distinct `words` (column word) that differ by one code point, once.

    A code point may be inserted, deleted or replaced. `crowded` is the number of words with one
    chunk from which they are joined by their remainders; it changes the work and not the result.
    """
    key = ["size", "chunk", "part"]
    parts = work.table(_chunks(words).withColumn("short", F.lit(True)).union(_grams(words).withColumn("short", F.lit(False))), "parts")
    full = work.table(parts.groupBy(*key).count().where(F.col("count") > crowded).select(*key), "crowded")
    few = parts.join(full, key, "left_anti")
    one_edit = "levenshtein(s.word, l.word, 1) = 1 and (length(s.word) < length(l.word) or s.word < l.word)"
    joined = (few.where("short").alias("s").join(few.where("not short").alias("l"), F.expr(
        " and ".join(f"s.{c} = l.{c}" for c in key) + " and " + one_edit)).select(F.col("s.word").alias("a"), F.col("l.word").alias("b")))

    many = parts.join(full, key, "left_semi").select("word").distinct()
    less_one = many.select("word", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.length("word")), lambda k: F.concat(F.substring("word", F.lit(1), k - 1),
                                                F.substring("word", k + 1, F.length("word"))))).alias("place", "rest"))
    less_one = work.table(less_one, "remainders")
    replaced = (less_one.alias("s").join(less_one.alias("l"), F.expr("s.rest = l.rest and s.place = l.place and s.word < l.word"))
                .select(F.col("s.word").alias("a"), F.col("l.word").alias("b")))
    longer = (many.join(less_one.select("rest", F.col("word").alias("b")), F.expr("word = rest"))
              .select(F.col("word").alias("a"), "b"))
    return work.table(joined.union(replaced).union(longer).distinct(), "pairs")


def _roots(forms: DataFrame, work: Workspace) -> DataFrame:
    """(word, root) for words with a form: where following forms ends. Each step doubles the distance."""
    found = work.table(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = work.table(found.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        found = further.select("word", "root")
        if further.where("moved").isEmpty():
            return found


def spelling_variants(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, crowded: int = CROWDED) -> DataFrame:
    """Per distinct word: word, form, root, n, n_near and form_n.

    `words` has a row for each use of a word, in the column word; others are ignored. Words of fewer
    than `least_length` code points or `least_count` uses (n) are left out, and so are nulls.
    n_near is the number of words that differ by one code point. The form is the one of them used
    most (the first in code-point order of equals), if it is used at least twice as often as the
    word; form_n is how often. The root is where following forms ends: the word itself without one.
    """
    with Workspace(words.sparkSession, "spelling") as work:
        counted = work.table(words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                             .where(F.col("n") >= least_count), "words")
        pairs = near_pairs(counted.select("word"), work, crowded)
        both = pairs.union(pairs.select("b", "a")).toDF("word", "near")
        near = (both.join(counted.select(F.col("word").alias("near"), F.col("n").alias("form_n")), "near")
                .groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("order"), "near")).alias("most")))
        usual = -F.col("most.order") >= 2 * F.col("n")
        forms = work.table(counted.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, F.col("most.near")).alias("form"), F.when(usual, -F.col("most.order")).alias("form_n")), "forms")
        roots = _roots(forms.where("form is not null"), work)
        return work.table(forms.join(roots, "word", "left").select(
            "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"), "variants", keep=True)
