"""From raw documents to token ids: five stages, each on all that the one before kept.

Every stage takes (spark, docs, data_dir), where docs was read from Parquet, and returns the
documents it keeps. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm import decontamination, jobs, language_id, ngram_join, sentencepiece, surrogates
from fathom.llm.bitmaps import marked
from fathom.session import Workspace

LEAST_LANGUAGE_SCORE = 0.3


def _set_aside(docs: DataFrame, *names: str) -> DataFrame:
    """`docs` with other names for those columns that are named like the ones a stage adds."""
    return docs.toDF(*[f"own column {k}" if c.lower() in names else c for k, c in enumerate(docs.columns)])


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter or a likely language; name the language where it's missing.

    Without any labelled text no language can be learned: all documents with a letter stay as they are.
    """
    network = language_id.fit(docs.select("text", "lang"))
    if not network.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    plain = _set_aside(docs, "lang_pred", "score", "has letters")
    found = language_id.identify(plain, network)
    return (found.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(plain.columns).toDF(*docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents linked by sharing 80 % of their five-word shingles, keep one.

    Rows are told apart by their place in the files read, as doc_id may repeat or be null.
    """
    plain = _set_aside(docs, "own row", "own cell", "marked")
    placed = plain.withColumn("own row", F.monotonically_increasing_id())
    groups = ngram_join.jaccard_groups(placed.select(F.col("own row").alias("doc_id"), "text"), n=5, same=80, of=100)
    others = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("own row"))
    placed = marked(placed, "own row", others)
    kept = placed.where("not marked").union(placed.where("marked").join(others, "own row", "left_anti").select(placed.columns))
    return kept.select(plain.columns).toDF(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put surrogates in place of personal data."""
    return (surrogates.pseudonymize(docs, jobs.surrogate_key(spark))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each text, and the text decoded from them."""
    return sentencepiece.encode(docs, jobs.piece_model(), decode=True)


STAGES = [
    ("language identification", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("SentencePiece coding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    with Workspace(spark, "corpus") as work:
        for k, (_, stage) in enumerate(STAGES, 1):
            docs = work.table(stage(spark, docs, data_dir), f"stage-{k}", keep=k == len(STAGES))
        return docs
