"""Airline-review text jobs: preparation, tokens, vocabulary, TF-IDF, topics, reports.

Words are produced by native array expressions. The vocabulary is the 1000
most frequent cleaned terms (a top-k that Spark computes per partition before
merging), so everything joined against it has a fixed size and is broadcast.
Topic modelling uses Spark ML: counts from the fixed vocabulary, IDF weights
and an EM-fitted LDA model, cached per data folder within a session so the
topic, mixture and report jobs share one fit.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import IDF, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.functions.scalars import parse_day_month_year, string_prefix, year_month
from fathom.operators.clean import spread, top_k_above
from fathom.operators.metrics import publish_report
from fathom.functions.text import (STOP_WORDS, clean_tokens, clean_word, is_content_word, pieces,
                                  review_text, simple_tokens)
from fathom.session import ensure_context_checkpoint_dir, scratch_path
from fathom.sources.files import csv_sink
from fathom.sources.tables import read_table, table_version

VOCAB_SIZE = 1000
HASH_BUCKETS = 20
TOPICS = 25
TOPIC_SEED = 123
REPORT_TOPICS = (12, 20)
REPORT_AIRLINES = ["Aurora Skyways", "Bellmont Air", "Cinderhawk Airlines", "Dovetail Air",
                   "Estrada Wings"]
SEARCH_DEFAULTS = {"airline": "Aurora Skyways", "phrase": "delay", "since": "2015-01-01"}

REVIEW_SCHEMA = ("id bigint, airline string, date string, author_country string, cabin string, rating int, value int, "
                 "recommended string, review string")

_TOPIC_FITS: dict[tuple[str, str, str], tuple[LDAModel, list[str]]] = {}


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airline_reviews")


# ---------------------------------------------------------------- preparation

def prepare(df: DataFrame) -> DataFrame:
    """Fill missing text, parse the ``d-MMM-yy`` date, derive the month key and prefix."""
    parsed = parse_day_month_year("date")
    return df.select(
        "id", "airline", "cabin", F.col("rating").try_cast("int").alias("rating"),
        review_text("review").alias("review_text"),
        parsed.alias("review_date"), year_month(parsed).alias("year_month"),
        string_prefix("date", 7).alias("date_prefix"))


def review_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with filled text, parsed date, year-month key, integer rating and date prefix.

    The view `review_prepare_report` has the number of reviews whose date did not parse.
    """
    prepared = prepare(reviews(spark, data_dir))
    publish_report(spark, "review_prepare", {"unparsed_dates": prepared.where(F.col("review_date").isNull()).count()})
    return prepared


# DuckDB parses the same day, month-name and two-digit-year text; the shape
# guard keeps other forms (ISO dates, empty text) out.
PARSED_DATE_SQL = ("CASE WHEN regexp_full_match(date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}') "
                   "THEN CAST(try_strptime(date, '%d-%b-%y') AS DATE) END")

REVIEW_PREPARE_SQL = f"""
SELECT id, airline, cabin, CAST(rating AS INTEGER) AS rating, coalesce(review, '') AS review_text,
       {PARSED_DATE_SQL} AS review_date, strftime({PARSED_DATE_SQL}, '%Y-%m') AS year_month,
       substr(date, 1, 7) AS date_prefix
FROM airline_reviews
"""


def review_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review with a generated unique id, valid for joins within one job only."""
    return reviews(spark, data_dir).select("id", F.monotonically_increasing_id().alias("uid"))


def review_search(spark: SparkSession, data_dir: str, airline: str = SEARCH_DEFAULTS["airline"],
                  phrase: str = SEARCH_DEFAULTS["phrase"],
                  since: str = SEARCH_DEFAULTS["since"]) -> DataFrame:
    """Reviews of one airline containing a phrase (case-sensitive, literal), on or after a date.

    The values are bound as named SQL parameters, never pasted into the
    query text, and ``contains`` treats ``%`` and ``_`` as plain characters.
    """
    return spark.sql(
        """SELECT id, review_date, rating FROM {prepared}
           WHERE airline = :airline AND contains(review_text, :phrase)
             AND review_date >= CAST(:since AS DATE)""",
        args={"airline": airline, "phrase": phrase, "since": since},
        prepared=prepare(reviews(spark, data_dir)))


REVIEW_SEARCH_SQL = f"""
SELECT id, {PARSED_DATE_SQL} AS review_date, CAST(rating AS INTEGER) AS rating FROM airline_reviews
WHERE airline = '{SEARCH_DEFAULTS["airline"]}' AND contains(review, '{SEARCH_DEFAULTS["phrase"]}')
  AND {PARSED_DATE_SQL} >= DATE '{SEARCH_DEFAULTS["since"]}'
"""


def review_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, rated reviews and mean rating per airline and month, and per airline overall.

    One grouping-sets pass computes both levels; ``grouping_id`` separates the
    airline totals from months that did not parse.
    """
    df = review_prepare(spark, data_dir).select("airline", "year_month", "rating")
    g = df.groupingSets([["airline", "year_month"], ["airline"]], "airline", "year_month").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("rating").alias("rated"),
        F.avg("rating").alias("mean_rating"), F.grouping_id().alias("_gid"))
    return (g.where((F.col("_gid") == 1) | F.col("year_month").isNotNull())
             .select("airline", "year_month", "reviews", "rated", "mean_rating"))


REVIEW_RATING_TREND_SQL = f"""
WITH p AS (SELECT airline, strftime({PARSED_DATE_SQL}, '%Y-%m') AS year_month, rating FROM airline_reviews)
SELECT airline, year_month, count(*) AS reviews, count(rating) AS rated, avg(rating) AS mean_rating
FROM p WHERE year_month IS NOT NULL GROUP BY airline, year_month
UNION ALL
SELECT airline, NULL, count(*), count(rating), avg(rating) FROM p GROUP BY airline
"""


def review_recommendation_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airline and cabin: reviews, answered recommendation questions and the
    share answered 'yes' (case and surrounding spaces ignored)."""
    answer = F.lower(F.trim("recommended"))
    df = reviews(spark, data_dir).select("airline", "cabin", answer.alias("answer"))
    answered = F.col("answer").isin("yes", "no")
    return (df.groupBy("airline", "cabin")
              .agg(F.count(F.lit(1)).alias("reviews"), F.count_if(answered).alias("answered"),
                   F.try_divide(F.count_if(F.col("answer") == "yes").cast("double"),
                                F.count_if(answered)).alias("recommend_share")))


REVIEW_RECOMMENDATION_SHARE_SQL = """
SELECT airline, cabin, count(*) AS reviews,
       count(*) FILTER (WHERE lower(trim(recommended)) IN ('yes', 'no')) AS answered,
       CAST(count(*) FILTER (WHERE lower(trim(recommended)) = 'yes') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE lower(trim(recommended)) IN ('yes', 'no')), 0) AS recommend_share
FROM airline_reviews GROUP BY airline, cabin
"""


# ---------------------------------------------------------------- tokens and vocabulary

def words(df: DataFrame, stopwords=STOP_WORDS) -> DataFrame:
    """``(id, words)``: each review's cleaned content words in order."""
    return spread(df.select("id", "review")).select("id", clean_tokens("review", stopwords).alias("words"))


def review_clean_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review as an ordered list of cleaned, lower-case content words."""
    return words(reviews(spark, data_dir))


def review_simple_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review lower-cased and split on white space, punctuation kept."""
    return reviews(spark, data_dir).select("id", simple_tokens("review").alias("tokens"))


def _word_rows(df: DataFrame) -> DataFrame:
    """``(id, term)``: one row per content word of each review.

    The pieces are exploded first and cleaned with plain column expressions,
    which whole-stage code generation compiles, instead of per-array lambdas.
    """
    exploded = spread(df.select("id", "review")).select("id", F.explode(pieces("review")).alias("p"))
    return (exploded.select("id", clean_word(F.col("p")).alias("term"))
                    .where(is_content_word(F.col("term"))))


def term_doc_counts(df: DataFrame) -> DataFrame:
    """``(term, id, n)``: occurrences of each term in each review.

    Both the vocabulary and the per-review counts start from this one
    aggregation, so within a query Spark tokenises the text once and reuses
    the shuffle; counting per (term, review) also spreads frequent terms
    over many tasks.
    """
    return _word_rows(df).groupBy("term", "id").agg(F.count(F.lit(1)).alias("n"))


def vocabulary_of(per_doc: DataFrame, size: int = VOCAB_SIZE) -> DataFrame:
    """The ``size`` most frequent terms of ``(term, id, n)`` rows, ranked by
    occurrences descending, then term; the top-k is merged from per-task tops."""
    per_term = per_doc.groupBy("term").agg(F.sum("n").alias("occurrences"),
                                           F.count(F.lit(1)).alias("documents"))
    top = per_term.orderBy(F.col("occurrences").desc(), F.col("term").asc()).limit(size)
    # The window runs over at most ``size`` rows.
    ranked = Window.orderBy(F.col("occurrences").desc(), F.col("term").asc())
    return top.select((F.row_number().over(ranked) - 1).cast("int").alias("term_index"),
                      "term", "occurrences", "documents")


def vocabulary(df: DataFrame, size: int = VOCAB_SIZE) -> DataFrame:
    """The ``size`` most frequent cleaned terms: term_index, term, occurrences, documents."""
    return vocabulary_of(term_doc_counts(df), size)


def review_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked 1000-term review vocabulary with corpus and document counts."""
    return vocabulary(reviews(spark, data_dir))


def term_counts_of(per_doc: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(id, term, term_index, count)`` for vocabulary terms present in each review.

    The vocabulary has at most ``VOCAB_SIZE`` rows, so it is broadcast.
    """
    return (per_doc.join(F.broadcast(vocab.select("term", "term_index", "documents")), "term")
                   .select("id", "term", "term_index", F.col("n").alias("count"), "documents"))


def saved_term_doc_counts(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``term_doc_counts`` written once to the shared checkpoint folder, so the
    vocabulary and the per-review counts read it instead of tokenising twice."""
    ensure_context_checkpoint_dir(spark)
    return term_doc_counts(df).checkpoint(eager=True)


def review_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review, the count of each vocabulary term it contains."""
    per_doc = saved_term_doc_counts(spark, reviews(spark, data_dir))
    return term_counts_of(per_doc, vocabulary_of(per_doc)).drop("documents")


def review_airline_terms(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` most frequent cleaned terms of each airline's reviews, ranked by
    occurrences descending, then term; ``row_number() <= top`` keeps only each
    task's leaders per airline before the shuffle."""
    df = reviews(spark, data_dir)
    # Words are counted per (term, review) first, so the join to the airline
    # moves one row per distinct term of a review rather than every word.
    per_airline = (term_doc_counts(df).join(df.select("id", "airline"), "id")
                   .groupBy("airline", "term").agg(F.sum("n").alias("occurrences")))
    ranked = Window.partitionBy("airline").orderBy(F.col("occurrences").desc(), F.col("term").asc())
    return (per_airline.withColumn("term_rank", F.row_number().over(ranked))
                       .where(F.col("term_rank") <= top)
                       .select("airline", F.col("term_rank").cast("int"), "term", "occurrences"))


def review_hashed_terms(spark: SparkSession, data_dir: str, buckets: int = HASH_BUCKETS) -> DataFrame:
    """Per review, word counts in ``buckets`` hashed buckets (Murmur3 of the term)."""
    rows = _word_rows(reviews(spark, data_dir))
    return (rows.groupBy("id", F.pmod(F.hash("term"), F.lit(buckets)).alias("bucket"))
                .agg(F.count(F.lit(1)).alias("count")))


def review_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary term counts weighted by ln((N + 1) / (df + 1)), N counting every review."""
    df = reviews(spark, data_dir)
    n_docs = df.count()
    per_doc = saved_term_doc_counts(spark, df)
    counts = term_counts_of(per_doc, vocabulary_of(per_doc))
    return counts.select("id", "term", "term_index", "count",
                         (F.col("count") * F.log((F.lit(n_docs) + 1) / (F.col("documents") + 1)))
                         .alias("weight"))


# Cleaned words in DuckDB: the same split, character deletion, length and stop-word rules.
def _words_sql() -> str:
    stops = ", ".join(f"'{w}'" for w in sorted({w for w in STOP_WORDS if len(w) >= 3}))
    return f"""
w AS (SELECT id, lower(regexp_replace(piece, '[^a-zA-Z0-9]', '', 'g')) AS term
      FROM (SELECT id, unnest(regexp_split_to_array(coalesce(review, ''), '[\\s\\x0b\\x1c-\\x1f\\x85\\p{{Z}}]+')) AS piece
            FROM airline_reviews)),
cw AS (SELECT id, term FROM w WHERE length(term) >= 3 AND term NOT IN ({stops})),
pt AS (SELECT term, count(*) AS occurrences, count(DISTINCT id) AS documents FROM cw GROUP BY term),
vocab AS (SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, term ASC) - 1 AS INTEGER) AS term_index,
                 term, occurrences, documents FROM pt ORDER BY occurrences DESC, term ASC LIMIT {VOCAB_SIZE})"""


REVIEW_VOCABULARY_SQL = "WITH " + _words_sql() + " SELECT term_index, term, occurrences, documents FROM vocab"

REVIEW_TERM_COUNTS_SQL = "WITH " + _words_sql() + """
SELECT cw.id, cw.term, vocab.term_index, count(*) AS count FROM cw JOIN vocab ON cw.term = vocab.term
GROUP BY cw.id, cw.term, vocab.term_index"""

REVIEW_AIRLINE_TERMS_SQL = "WITH " + _words_sql() + """,
pa AS (SELECT a.airline, cw.term, count(*) AS occurrences FROM cw JOIN airline_reviews a ON cw.id = a.id
       GROUP BY a.airline, cw.term)
SELECT airline, CAST(term_rank AS INTEGER) AS term_rank, term, occurrences FROM (
  SELECT *, row_number() OVER (PARTITION BY airline ORDER BY occurrences DESC, term ASC) AS term_rank FROM pa)
WHERE term_rank <= 10"""

REVIEW_TF_IDF_SQL = "WITH " + _words_sql() + """
SELECT cw.id, cw.term, vocab.term_index, count(*) AS count,
       count(*) * ln(((SELECT count(*) FROM airline_reviews) + 1.0) / (vocab.documents + 1.0)) AS weight
FROM cw JOIN vocab ON cw.term = vocab.term GROUP BY cw.id, cw.term, vocab.term_index, vocab.documents"""


# ---------------------------------------------------------------- topics

def tf_idf_vectors(df: DataFrame, vocab_terms: list[str]) -> DataFrame:
    """``(id, tfidf)`` sparse vectors over the fixed vocabulary, with IDF weights."""
    counted = CountVectorizerModel.from_vocabulary(vocab_terms, inputCol="words", outputCol="tf") \
        .transform(words(df))
    return IDF(inputCol="tf", outputCol="tfidf").fit(counted).transform(counted).select("id", "tfidf")


def topic_model(spark: SparkSession, data_dir: str) -> tuple[LDAModel, list[str]]:
    """LDA with 25 topics fitted by EM (seed 123) on TF-IDF weights, and its vocabulary.

    The model is saved below the shared checkpoint folder and kept for the
    session, so document scoring reuses the same fit.
    """
    key = (spark.sparkContext.applicationId, data_dir, table_version(spark, data_dir, "airline_reviews"))
    if key not in _TOPIC_FITS:
        ensure_context_checkpoint_dir(spark)
        df = reviews(spark, data_dir)
        vocab_terms = [r.term for r in vocabulary(df).orderBy("term_index").collect()]
        docs = spread(tf_idf_vectors(df, vocab_terms)).persist(StorageLevel.MEMORY_AND_DISK)
        model = LDA(k=TOPICS, seed=TOPIC_SEED, optimizer="em", featuresCol="tfidf").fit(docs)
        model.save(scratch_path(spark, "review-topics"))
        docs.unpersist()
        _TOPIC_FITS[key] = (model, vocab_terms)
    return _TOPIC_FITS[key]


def review_topics(spark: SparkSession, data_dir: str, n_terms: int = 10) -> DataFrame:
    """The ten leading terms of each of the 25 topics, with their weights."""
    model, vocab_terms = topic_model(spark, data_dir)
    topics = model.describeTopics(n_terms)
    vocab = spark.createDataFrame(list(enumerate(vocab_terms)), "term_index int, term string")
    exploded = topics.select(
        F.col("topic").cast("int").alias("topic"),
        F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("pos", "tw"))
    return (exploded.join(F.broadcast(vocab), exploded["tw.termIndices"] == vocab["term_index"])
                    .select("topic", (F.col("pos") + 1).cast("int").alias("term_rank"), "term",
                            F.col("tw.termWeights").alias("term_weight")))


def review_document_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review's 25-topic mixture, with topics 12 and 20 broken out."""
    model, vocab_terms = topic_model(spark, data_dir)
    df = reviews(spark, data_dir)
    scored = model.transform(tf_idf_vectors(df, vocab_terms))
    mixture = vector_to_array(F.col("topicDistribution"))
    a, b = REPORT_TOPICS
    return (df.select("id", "airline", "date", F.col("rating").try_cast("int").alias("rating"))
              .join(scored.select("id", mixture.alias("mixture")), "id")
              .select("id", "airline", "date", "rating", "mixture",
                      F.col("mixture")[a].alias(f"topic_{a}"), F.col("mixture")[b].alias(f"topic_{b}")))


def review_topic_report(spark: SparkSession, data_dir: str,
                        airlines: list[str] = REPORT_AIRLINES, min_weight: float = 0.25,
                        top: int = 2) -> DataFrame:
    """Reviews of chosen airlines with their topic 12 and 20 weights, newest first,
    flagging the two strongest topic-12 reviews; also written as headerless CSV."""
    topics = review_document_topics(spark, data_dir).where(F.col("airline").isin(*airlines))
    prepared = review_prepare(spark, data_dir).select("id", "review_date", "year_month")
    rows = topics.join(prepared, "id").drop("mixture")
    best = top_k_above(rows, "topic_12", min_weight, top, "id").select(
        "id", F.lit(True).alias("is_top"))
    report = (rows.join(F.broadcast(best), "id", "left")
                  .select("id", "airline", "date", "year_month", "rating", "topic_12", "topic_20",
                          F.coalesce(F.col("is_top"), F.lit(False)).alias("is_top"), "review_date")
                  .orderBy(F.col("review_date").desc_nulls_last(), F.col("id").asc())
                  .drop("review_date"))
    csv_sink(report, scratch_path(spark, "topic-report"), header=False)
    return report


def review_topic_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airline and topic: the topic's terms, how much reviewers write about it, and their mean rating.

    Each review counts towards a topic by the topic's share of its mixture. Reviews without a
    rating, or without any word of the vocabulary, are left out.
    """
    terms = review_topics(spark, data_dir).groupBy("topic").agg(
        F.array_sort(F.collect_list(F.struct("term_rank", "term")))["term"].alias("terms"))
    rated = review_document_topics(spark, data_dir).where(F.col("rating").isNotNull() & F.exists("mixture", lambda w: w > 0))
    weighed = (rated.select("airline", "rating", F.posexplode("mixture").alias("topic", "w"))
               .groupBy("airline", "topic")
               .agg(F.count(F.lit(1)).alias("reviews"), F.sum("w").alias("weight"), F.sum(F.col("w") * F.col("rating")).alias("total")))
    return weighed.join(F.broadcast(terms), "topic").select(
        "airline", "topic", "terms", "reviews", "weight", F.try_divide("total", "weight").alias("mean_rating"))
