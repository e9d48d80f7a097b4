import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler

from fathom.plans import flights as FL


def _one_best(rows, score, higher):
    scores = [getattr(r, score) for r in rows]
    assert all(s is not None and math.isfinite(s) for s in scores)
    best = [i for i, r in enumerate(rows) if r.is_best]
    assert len(best) == 1
    target = max(scores) if higher else min(scores)
    first = next(i for i, s in enumerate(scores) if s == target)
    assert best[0] == first


def _report(spark, job):
    return {r.metric: r.value for r in spark.table(f"{job}_report").collect()}


def test_threshold_search_ties_go_to_first(spark, small_dir):
    rows = FL.flight_late_threshold_tuning(spark, small_dir).collect()
    assert len(rows) == 12
    _one_best(rows, "validation_auc", True)
    by = {(r.regParam, r.threshold, r.maxIter): r.validation_auc for r in rows}
    for (reg, thr, it), auc in by.items():
        assert abs(auc - by[(reg, 0.30, it)]) < 1e-12
    report = _report(spark, "flight_late_threshold_tuning")
    assert set(report) == {"precision", "recall", "weighted_f1", "roc_area"}
    assert 0.5 < report["roc_area"] <= 1


def test_elastic_and_regression_searches_report_on_test_rows(spark, small_dir):
    rows = FL.flight_late_elastic_tuning(spark, small_dir).collect()
    assert len(rows) == 18
    _one_best(rows, "validation_auc", True)
    assert 0.5 < _report(spark, "flight_late_elastic_tuning")["roc_area"] <= 1
    rows = FL.flight_delay_regression_cv(spark, small_dir).collect()
    assert len(rows) == 4
    _one_best(rows, "mean_rmse", False)
    assert _report(spark, "flight_delay_regression_cv")["rmse"] > 0


def test_logistic_cv_and_comparison(spark, small_dir):
    rows = FL.flight_late_logistic_cv(spark, small_dir).collect()
    assert len(rows) == 18
    _one_best(rows, "mean_auc", True)
    comp = FL.flight_classifier_comparison(spark, small_dir).collect()
    assert [r.model for r in comp] == ["holdout_threshold", "holdout_elastic", "cv_elastic"]
    totals = {r.tp + r.fp + r.tn + r.fn for r in comp}
    assert totals == {FL.classifier_rows(spark, small_dir).where("side = 'test'").count()}
    for r in comp:
        if r.tp + r.fp:
            assert math.isclose(r.precision, r.tp / (r.tp + r.fp))


def test_boosted_tree_search(spark, small_dir):
    rows = FL.flight_late_boosted_trees(spark, small_dir).collect()
    assert len(rows) == 48
    _one_best(rows, "validation_f1", True)


def test_boosted_trees_on_counted_flights_equal_those_on_single_flights(spark):
    """The flights are made up for the test."""
    rows = spark.range(8000).selectExpr(
        "cast(id % 31 as int) as DayofMonth", "cast(pmod(hash(id, 3), 57) as int) as OriginAirportID",
        "cast(pmod(hash(id), 40) * pmod(hash(id, 1), 12) - 9 as int) as DepDelay",
        "cast(pmod(hash(id), 40) * pmod(hash(id, 1), 12) + pmod(hash(id, 2), 60) + id % 31 > 90 as double) as label")
    bins = FL._tree_bins(rows)
    cells = FL._tree_cells(rows, bins)
    assert cells.count() < 8000 and cells.agg({"flights": "sum"}).first()[0] == 8000
    counted = FL._boosted(bins, 3, 0.0, 0.1).fit(cells).transform(rows)
    single = Pipeline(stages=[VectorAssembler(inputCols=FL.TREE_FEATURES, outputCol="plain"), GBTClassifier(
        featuresCol="plain", labelCol="label", maxIter=10, maxDepth=3, stepSize=0.1, seed=7,
        predictionCol="expected")]).fit(rows)
    assert single.transform(counted.drop("rawPrediction", "probability")).where("prediction <> expected").count() == 0
    assert counted.agg({"prediction": "sum"}).first()[0] > 0
