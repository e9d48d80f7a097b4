"""Reports over all fitted models, and ratings by topic."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from fathom.plans import flights, reviews


def test_flight_models_are_scored_on_the_same_rows(spark, small_dir):
    report = {r.model: r for r in flights.flight_model_test_report(spark, small_dir).collect()}
    rows = flights.model_rows(spark, small_dir).where("side = 'test'")
    assert set(report) == {"ridge", "ridge_holdout", "ridge_cv", "boosted_trees"}
    assert {r.test_rows for r in report.values()} == {rows.count()}
    plain = flights._ridge(0.0, 100).fit(flights.model_rows(spark, small_dir).where("side = 'train'"))
    least = flights._rmse_of(plain, rows)
    assert all(abs(r.value / least - 1) < 0.05 for r in report.values() if r.metric == "rmse")
    late = [r.late for r in rows.selectExpr("ArrDelay > 15 as late").collect()]
    on_time = late.count(False) / len(late)
    assert on_time * 2 * on_time / (1 + on_time) < report["boosted_trees"].value <= 1


def test_topic_ratings_add_up_to_the_ratings(spark, small_dir):
    rows = reviews.review_topic_ratings(spark, small_dir).collect()
    rated = {r.airline: r for r in reviews.review_document_topics(spark, small_dir)
             .where("rating is not null and exists(mixture, w -> w > 0)").groupBy("airline")
             .agg(F.count("*").alias("reviews"), F.sum("rating").alias("total")).collect()}
    assert len(rows) == 25 * len(rated)
    for airline, expected in rated.items():
        own = [r for r in rows if r.airline == airline]
        assert {r.reviews for r in own} == {expected.reviews}
        assert math.isclose(sum(r.weight for r in own), expected.reviews, rel_tol=1e-5)
        assert math.isclose(sum(r.weight * (r.mean_rating or 0) for r in own), expected.total, rel_tol=1e-5)
    assert len({(r.topic, tuple(r.terms)) for r in rows}) == 25 and all(len(r.terms) == 10 for r in rows)
