"""The corpus operators applied to the tables in a data folder.

Each function takes the session and the folder, reads whole tables and returns the whole
result as a DataFrame.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm import (decontamination, embedding_dedup, language_id, language_model, licenses, ngram_join,
                        quality, sentencepiece, surrogates, token_alignment, token_counts, warc)

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
KEY_SETTING = "spark.fathom.surrogateKey"


def piece_model(path: str | None = None) -> sentencepiece.PieceModel:
    """The model at `path`, by default the one in the folder that TOKENIZER_DIR names."""
    return sentencepiece.PieceModel.load(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def byte_tokenizer(path: str | None = None) -> str:
    """The configuration at `path`, by default the file in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER), encoding="utf-8") as file:
        return file.read()


def surrogate_key(spark: SparkSession) -> bytes:
    """The key in the session's settings; without one, a new key that only this run knows."""
    key = spark.conf.get(KEY_SETTING, None)
    return key.encode() if key else secrets.token_bytes(32)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, pieces and decoded: the SentencePiece ids of each document and their text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return sentencepiece.encode(docs, piece_model(), decode=True).drop("text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of each document by co-trained classifiers, and whether to keep it."""
    return quality.score_quality(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                 spark.read.parquet(f"{data_dir}/labels.parquet"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices found in each document."""
    return licenses.scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))


def surrogate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, text with surrogates for personal data, and where they stand."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return surrogates.pseudonymize(docs, surrogate_key(spark))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each embedding."""
    return embedding_dedup.near_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records that an archive of all pages holds, read back from it."""
    return warc.archived_pages(spark.read.parquet(f"{data_dir}/pages.parquet"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where benchmark items stand in documents, with up to one edit in 20 bytes."""
    return decontamination.find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                      spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles."""
    return ngram_join.jaccard_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), n=3, same=90, of=100)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of those labelled."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held = language_id.held_out(F.col("doc_id"), 5, 0)
    network = language_id.fit(docs.where(~held).select("text", "lang"))
    return language_id.identify(docs.select("doc_id", held.alias("held_out"), "text"), network).drop("text")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of each document, learned from six sevenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return language_model.score_texts(docs, language_id.held_out(F.col("doc_id"), 7, 2))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The length of each document in bytes and tokens, and whether it exceeds a context of 1,024 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return (token_counts.count_tokens(docs, byte_tokenizer())
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how usual the links are."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        model = file.read()
    return token_alignment.align_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), byte_tokenizer(), model)
