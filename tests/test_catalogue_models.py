"""Catalogue tables from CSV, segment counts, the recommendation classifier and streamed forecasts."""

from __future__ import annotations

import os

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from fathom.operators import segmentation
from fathom.plans import customers, flights, recommended
from fathom.sources import catalogue
from fathom.streaming import forecasts as forecast
from fathom.streaming.jobs import StreamPaths, run_until_caught_up


def test_types_come_from_the_content(spark, tmp_path):
    lines = ['id,code,amount,day,name,none,big', '1,007,1.5,2024-02-29,"a ""b"",\n c ",,9999999999', '-2,12,3,2024-01-01,"",,0', '0,NA,,,,,5']
    (tmp_path / "in.csv").write_text("\n".join(lines) + "\n")
    texts = catalogue.csv_texts(spark, str(tmp_path / "in.csv"))
    assert catalogue.inferred_types(texts, unused="int") == {
        "id": "int", "code": "string", "amount": "double", "day": "date", "name": "string", "none": "int", "big": "bigint"}
    assert [r.name for r in texts.orderBy(F.desc("day")).collect()] == ['a "b",\n c ', "", None]
    for _ in range(2):  # a second run replaces the table
        assert catalogue.csv_to_catalogue(spark, str(tmp_path / "in.csv"), "small_catalogue").count() == 3
    assert spark.sql("SELECT sum(big) FROM small_catalogue").first()[0] == 10000000004


def test_customer_names_stay_text(spark, tmp_path):
    (tmp_path / "in.csv").write_text("CustomerID,CustomerName,Age\n1,007,\n2,42,\n2,42,\n")
    got = customers.catalogue_from_csv(spark, str(tmp_path / "in.csv"), "numbered_names")
    assert got.dtypes == [("CustomerID", "bigint"), ("CustomerName", "string"), ("Age", "int")]
    assert sorted(tuple(r) for r in got.collect()) == [(1, "007", None), (2, "42", None), (2, "42", None)]


def test_the_true_number_of_segments_is_best(spark):
    rng = np.random.default_rng(2)
    points = [(np.array([20.0 * (k % 2), 20.0 * (k // 2)]) + rng.normal(size=2)).tolist() for k in range(4) for _ in range(30)]
    rows = spark.createDataFrame([(p,) for p in points], "p array<double>").select(array_to_vector("p").alias("features"))
    got = {r.k: r for r in customers.compare_segment_counts(rows, range(2, 7)).collect()}
    assert [k for k, r in got.items() if r.is_best] == [4] and {r.customers for r in got.values()} == {120}
    x = np.array(points).reshape(4, 30, 2)
    assert abs(got[4].cost - ((x - x.mean(1, keepdims=True)) ** 2).sum()) < 1e-6
    assert customers.compare_segment_counts(rows.limit(0)).count() == 0


def test_all_segment_counts_share_their_passes(spark):
    rng = np.random.default_rng(5)
    points = np.round(rng.normal(size=(400, 3)) * [5, 20, 1] + 20 * rng.integers(0, 3, (400, 1)))
    rows = spark.createDataFrame([(p,) for p in [*points.tolist(), *points[:50].tolist()]], "p array<double>").select(array_to_vector("p").alias("features"))
    last_job = lambda: max(spark.sparkContext.statusTracker().getJobIdsForGroup())
    rows.count()
    before = last_job()
    found = segmentation.segmentations(rows, range(2, 11), starts=4)
    assert last_job() - before < 130  # 36 fits of at least ten jobs each would take more
    for k, fit in found.items():
        model = KMeans(k=k, seed=1).fit(rows)
        assert len(fit.centres) == k and fit.cost <= 1.1 * model.summary.trainingCost
    centres = found[4].centres
    labels = [(p, int(((np.array(p) - centres) ** 2).sum(1).argmin())) for p in [*points.tolist(), *points[:50].tolist()]]
    labelled = spark.createDataFrame(labels, "p array<double>, prediction int").select(array_to_vector("p").alias("features"), "prediction")
    assert abs(ClusteringEvaluator().evaluate(labelled) - found[4].silhouette) < 1e-9


def test_equal_customers_are_one_segment(spark):
    rows = spark.createDataFrame([([1.0, 2.0],)] * 5, "p array<double>").select(array_to_vector("p").alias("features"))
    assert [tuple(r) for r in customers.compare_segment_counts(rows, [2, 3]).collect()] == [(2, 5, 0.0, None, True), (3, 5, 0.0, None, False)]


def test_recommendations_are_learned_from_words(spark, mid_dir):
    got = recommended.review_recommendation_classifier(spark, mid_dir)
    rows = recommended.labelled_words(recommended.reviews(spark, mid_dir)).where("side <> 'train'")
    both = got.join(rows.select("id", "words"), "id")
    assert got.count() == rows.count() == both.count()
    assert both.groupBy("words").agg((F.max("probability") - F.min("probability")).alias("d")).where("d > 1e-9").isEmpty()
    report = {r.metric: r.value for r in spark.table("review_recommendation_classifier_report").collect()}
    assert report["auc"] > 0.75 and 0 < report["precision"] <= 1 and 0 < report["recall"] <= 1


def test_no_answers_give_even_chances(spark):
    rows = spark.createDataFrame([(1, ["good"]), (2, [])], "id long, words array<string>")
    assert {(r.probability, r.prediction) for r in recommended.predicted(rows, None).collect()} == {(0.5, 0.0)}


def test_forecasts_survive_restarts_and_repeats(spark, mid_dir, tmp_path):
    model_path, data = str(tmp_path / "model"), tmp_path / "data" / "flights.parquet"
    forecast.save_delay_model(spark, mid_dir, model_path)
    source = spark.read.parquet(f"{mid_dir}/flights.parquet")
    waiting = source.where("ArrDelay is null and DepDelay is not null")
    parts = source.where("flight_id % 50 = 0").union(waiting).randomSplit([1.0] * 3, seed=1)
    paths = StreamPaths(*(str(tmp_path / name) for name in ("checkpoint", "output", "quarantine")))
    os.makedirs(data)
    for part in [*parts, parts[0]]:  # the first part is delivered again
        part.write.mode("append").parquet(str(data))
        run_until_caught_up(forecast.start_delay_forecasts(spark, str(tmp_path / "data"), model_path, paths, files_per_batch=1))
    got = forecast.read_forecasts(spark, paths).collect()
    assert sorted(r.flight_id for r in got) == sorted(r[0] for r in waiting.select("flight_id").distinct().collect())
    train = flights.model_rows(spark, mid_dir).where("side = 'train'").select(*flights.FEATURES, "label").toPandas().to_numpy(float)
    fit, *_ = np.linalg.lstsq(np.c_[train[:, :-1], np.ones(len(train))], train[:, -1], rcond=None)
    features = {r.flight_id: [float(r[c]) for c in flights.FEATURES] for r in waiting.collect()}
    for r in got:
        plain = float(np.dot(features[r.flight_id] + [1.0], fit))
        assert abs(r.forecast - plain) <= 2 + 0.02 * abs(plain) and r.expected_late == (r.forecast > 15)
