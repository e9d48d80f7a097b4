import math

from pyspark.sql import functions as F

from fathom.functions.text import clean_tokens, simple_tokens
from fathom.plans import reviews as R
from tests.conftest import assert_same_rows

SQL_CASES = [
    (R.review_prepare, R.REVIEW_PREPARE_SQL),
    (R.review_search, R.REVIEW_SEARCH_SQL),
    (R.review_rating_trend, R.REVIEW_RATING_TREND_SQL),
    (R.review_vocabulary, R.REVIEW_VOCABULARY_SQL),
    (R.review_term_counts, R.REVIEW_TERM_COUNTS_SQL),
    (R.review_tf_idf, R.REVIEW_TF_IDF_SQL),
]


def test_review_queries_match_sql(spark, mid_dir, odd_dir):
    for fn, sql in SQL_CASES:
        for d in (mid_dir, odd_dir):
            assert_same_rows(fn(spark, d), sql, d)


def test_clean_tokens_rules(spark):
    # Made-up review text for the test.
    df = spark.createDataFrame([("The Wi-Fi was OK, café café!",), ("  leading space\x1cand ctrl",),
                                (None,), ("",)], "t string")
    got = [r[0] for r in df.select(clean_tokens("t")).collect()]
    assert got == [["wifi", "caf", "caf"], ["leading", "space", "ctrl"], [], []]
    simple = [r[0] for r in df.select(simple_tokens("t")).collect()]
    assert simple[0] == ["the", "wi-fi", "was", "ok,", "café", "café!"]
    assert simple[2] == [] and simple[3] == []


def test_hashed_terms_sum_to_word_counts(spark, mid_dir):
    hashed = R.review_hashed_terms(spark, mid_dir).groupBy("id").agg(F.sum("count").alias("n"))
    words = R.review_clean_tokens(spark, mid_dir).select("id", F.size("words").alias("n")).where("n > 0")
    assert hashed.exceptAll(words).count() == 0 and words.exceptAll(hashed).count() == 0


def test_row_ids_unique(spark, mid_dir):
    ids = R.review_row_ids(spark, mid_dir)
    assert ids.select("uid").distinct().count() == ids.count() == R.reviews(spark, mid_dir).count()


def test_topics_and_mixtures(spark, small_dir):
    topics = R.review_topics(spark, small_dir).toPandas()
    assert len(topics) == 250
    for _, grp in topics.groupby("topic"):
        w = grp.sort_values("term_rank").term_weight.values
        assert (w >= 0).all() and (w[:-1] >= w[1:] - 1e-12).all() and grp.term.nunique() == 10
    mix = R.review_document_topics(spark, small_dir).toPandas()
    assert mix.id.is_unique and len(mix) == R.reviews(spark, small_dir).count()
    words = R.review_term_counts(spark, small_dir).select("id").distinct().toPandas()
    has_terms = set(words.id)
    for _, row in mix.iterrows():
        total = sum(row.mixture)
        if row.id in has_terms:
            assert math.isclose(total, 1.0, abs_tol=1e-6)
        assert row.topic_12 == row.mixture[12] and row.topic_20 == row.mixture[20]
    report = R.review_topic_report(spark, small_dir).toPandas()
    assert report.is_top.sum() <= 2
    assert (report[report.is_top].topic_12 >= 0.25).all()


def test_recommendation_share_matches_sql(spark, mid_dir, odd_dir):
    for d in (mid_dir, odd_dir):
        assert_same_rows(R.review_recommendation_share(spark, d), R.REVIEW_RECOMMENDATION_SHARE_SQL, d)


def test_airline_terms_match_sql(spark, mid_dir, odd_dir):
    for d in (mid_dir, odd_dir):
        assert_same_rows(R.review_airline_terms(spark, d), R.REVIEW_AIRLINE_TERMS_SQL, d)
