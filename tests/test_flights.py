import math

import pytest
from pyspark.sql import functions as F

from fathom.plans import flights as FL
from fathom.operators import metrics
from tests.conftest import assert_same_rows

SQL_CASES = [
    (FL.flight_delay_summary, FL.FLIGHT_DELAY_SUMMARY_SQL),
    (FL.flight_carrier_delays, FL.FLIGHT_CARRIER_DELAYS_SQL),
    (FL.flight_carriers, FL.FLIGHT_CARRIERS_SQL),
    (FL.flight_distinct_counts, FL.FLIGHT_DISTINCT_COUNTS_SQL),
    (FL.flight_late_labels, FL.FLIGHT_LATE_LABELS_SQL),
    (FL.flight_delay_scaled, FL.FLIGHT_DELAY_SCALED_SQL),
    (FL.flight_categorical_index, FL.FLIGHT_CATEGORICAL_INDEX_SQL),
    (FL.flight_split, FL.FLIGHT_SPLIT_SQL),
    (FL.flight_feature_vectors, FL.FLIGHT_FEATURE_VECTORS_SQL),
]


def test_flight_profiles_match_sql(spark, mid_dir, odd_dir):
    for fn, sql in SQL_CASES:
        for d in (mid_dir, odd_dir):
            assert_same_rows(fn(spark, d), sql, d)


def test_approx_quantiles_within_one_percent(spark, mid_dir):
    import duckdb
    got = {r["OriginAirportID"]: r for r in FL.flight_delay_quantiles_approx(spark, mid_dir).collect()}
    con = duckdb.connect()
    rows = con.sql(f"""SELECT OriginAirportID, list(ArrDelay ORDER BY ArrDelay)
        FROM (SELECT DISTINCT flight_id, OriginAirportID, ArrDelay FROM '{mid_dir}/flights.parquet'
              WHERE ArrDelay IS NOT NULL) GROUP BY 1""").fetchall()
    assert set(got) == {r[0] for r in rows}
    for origin, vals in rows:
        n = len(vals)
        assert got[origin]["flights"] == n
        for p, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[origin][name]
            assert v in vals
            exact = max(1, math.ceil(p * n))
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            tol = 0.01 * n + 1
            assert lo - tol <= exact <= hi + tol, (origin, name)


def test_split_is_repeatable_and_disjoint(spark, mid_dir):
    a = FL.flight_split(spark, mid_dir)
    b = FL.flight_split(spark, mid_dir).repartition(7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    share = a.agg(F.avg((F.col("side") == "train").cast("double"))).first()[0]
    assert 0.65 < share < 0.75


def test_regression_beats_mean_and_matches_least_squares(spark, mid_dir):
    run = FL.delay_regression_run(spark, mid_dir)
    rows = FL.model_rows(spark, mid_dir)
    test_ids = rows.where("side = 'test'").select("flight_id")
    assert run.predictions.select("flight_id").exceptAll(test_ids).count() == 0
    assert test_ids.exceptAll(run.predictions.select("flight_id")).count() == 0
    mean_train = rows.where("side = 'train'").agg(F.avg("label")).first()[0]
    base = metrics.rmse(run.predictions.withColumn("m", F.lit(mean_train)), "label", "m")
    ols = FL.delay_regression_run(spark, mid_dir, reg=0.0).test_rmse
    assert run.test_rmse < base
    assert abs(run.test_rmse - ols) / ols < 0.05


def test_regression_reports_its_test_error(spark, small_dir):
    rows = FL.flight_delay_regression(spark, small_dir).collect()
    report = {r.metric: r.value for r in spark.table("flight_delay_regression_report").collect()}
    assert report == {"rmse": pytest.approx((sum((r.label - r.prediction) ** 2 for r in rows) / len(rows)) ** 0.5)}


def test_confusion_metrics_from_counts(spark):
    # TP 3, FP 1, TN 5, FN 2
    rows = [(1.0, 1.0)] * 3 + [(0.0, 1.0)] + [(0.0, 0.0)] * 5 + [(1.0, 0.0)] * 2
    df = spark.createDataFrame(rows, "label double, prediction double")
    r = metrics.confusion_counts(df).first()
    assert (r.tp, r.fp, r.tn, r.fn) == (3, 1, 5, 2)
    assert math.isclose(r.precision, 0.75) and math.isclose(r.recall, 0.6)
    assert math.isclose(r.auc_predictions, (0.6 + 5 / 6) / 2)
    assert math.isclose(metrics.weighted_f1(df), 0.722611, rel_tol=1e-5)
    none_pos = spark.createDataFrame([(1.0, 0.0), (0.0, 0.0)], "label double, prediction double")
    assert metrics.confusion_counts(none_pos).first().precision is None


def test_late_classifier_report(spark, mid_dir):
    rep = {r.metric: r.value for r in FL.flight_late_classifier(spark, mid_dir).collect()}
    assert len(rep) == 9
    assert rep["TP"] + rep["FP"] + rep["TN"] + rep["FN"] == rep["TestRows"]
    assert rep["RocAreaOnScores"] > 0.5
    tpr = rep["TP"] / (rep["TP"] + rep["FN"])
    tnr = rep["TN"] / (rep["TN"] + rep["FP"])
    assert math.isclose(rep["RocAreaOnPredictions"], (tpr + tnr) / 2)


def test_regression_search_picks_lowest(spark, small_dir):
    t = FL.flight_delay_regression_holdout_tuning(spark, small_dir).collect()
    assert len(t) == 6 and sum(r.is_best for r in t) == 1
    best = [r for r in t if r.is_best][0]
    assert best.validation_rmse == min(r.validation_rmse for r in t)


def test_prediction_grid_counts_all_test_flights(spark, small_dir):
    g = FL.flight_prediction_grid(spark, small_dir)
    n = FL.model_rows(spark, small_dir).where("side = 'test'").count()
    assert g.agg(F.sum("flights")).first()[0] == n
    assert g.where((F.col("label_bin") < 0) | (F.col("label_bin") > 19)).count() == 0


def test_route_delays_match_sql(spark, mid_dir, odd_dir):
    for d in (mid_dir, odd_dir):
        assert_same_rows(FL.flight_route_delays(spark, d), FL.FLIGHT_ROUTE_DELAYS_SQL, d)


def test_day_carrier_delays_match_sql(spark, mid_dir, odd_dir):
    for d in (mid_dir, odd_dir):
        assert_same_rows(FL.flight_day_carrier_delays(spark, d), FL.FLIGHT_DAY_CARRIER_DELAYS_SQL, d)
