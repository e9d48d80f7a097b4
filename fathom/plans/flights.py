"""Flight-delay jobs: profiling, labels, features, regression and classification.

Flights may be re-sent, so most jobs first keep one row per ``flight_id``
(rows sharing an id are exact copies). Train/test membership comes from a
keyed md5 bucket of the id, which makes the split repeatable on any cluster
layout. Models are Spark ML estimators; only coefficients and metrics reach
the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import Bucketizer, SQLTransformer, VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from fathom.functions.scalars import clean_code, equal_width_bin, md5_bucket, threshold_label
from fathom.operators import metrics
from fathom.operators.stats import describe_numeric, distinct_counts, grouped_exact_quantiles
from fathom.operators.tuning import cv_search, grid, holdout_search, remembered
from fathom.session import ensure_context_checkpoint_dir
from fathom.sources.files import csv_scan_checked
from fathom.sources.tables import read_table

FLIGHT_COLUMNS = ["flight_id", "DayofMonth", "DayOfWeek", "Carrier", "OriginAirportID",
                  "DestAirportID", "DepDelay", "ArrDelay"]
FEATURES = ["DayofMonth", "DayOfWeek", "OriginAirportID", "DestAirportID", "DepDelay"]
TREE_FEATURES = ["DayofMonth", "OriginAirportID", "DepDelay"]
TREE_BINS = 32
LATE_MINUTES = 15
TRAIN_PERCENT = 70
FIT_PERCENT = 80


def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flights table, read with its declared schema."""
    return read_table(spark, data_dir, "flights", FLIGHT_SCHEMA)


def one_per_flight(df: DataFrame) -> DataFrame:
    """Collapse re-sent flights: one row per ``flight_id``.

    Rows sharing a ``flight_id`` are exact copies, so a plain ``distinct`` of
    the selected columns gives one row per flight. It runs as a hash
    aggregate that drops copies map-side before the shuffle, where keeping
    the first row per id would need a sort-based aggregate.
    """
    return df.distinct()


def with_split(df: DataFrame, key: str = "flight_id") -> DataFrame:
    """Add ``bucket`` (0-99) and ``side`` ('train' below 70, else 'test')."""
    bucket = (md5_bucket("split", key) % 100).cast("int")
    return df.withColumn("bucket", bucket).withColumn(
        "side", F.when(F.col("bucket") < TRAIN_PERCENT, "train").otherwise("test"))


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per flight with every feature and the label present, with its split side."""
    df = one_per_flight(flights(spark, data_dir).select(*FLIGHT_COLUMNS))
    df = df.dropna(subset=FEATURES + ["ArrDelay"])
    return with_split(df).withColumn("label", F.col("ArrDelay").cast("double"))


def _fit_part(df: DataFrame) -> DataFrame:
    """Training rows used for fitting during a hold-out search (about 80%)."""
    return df.where(md5_bucket("validation", "flight_id") % 100 < FIT_PERCENT)


def _valid_part(df: DataFrame) -> DataFrame:
    return df.where(md5_bucket("validation", "flight_id") % 100 >= FIT_PERCENT)


def _with_fold(df: DataFrame, folds: int) -> DataFrame:
    return df.withColumn("fold", (md5_bucket("fold", "flight_id") % folds).cast("int"))


FLIGHT_SCHEMA = StructType([
    StructField("flight_id", LongType()), StructField("DayofMonth", IntegerType()),
    StructField("DayOfWeek", IntegerType()), StructField("Carrier", StringType()),
    StructField("OriginAirportID", IntegerType()), StructField("DestAirportID", IntegerType()),
    StructField("DepDelay", IntegerType()), StructField("ArrDelay", IntegerType())])
# Columns that must be present in every ingested flight record.
REQUIRED = ["flight_id", "DayofMonth", "DayOfWeek", "Carrier", "OriginAirportID", "DestAirportID"]


def ingest_flights_csv(spark: SparkSession, csv_path: str, table_path: str,
                       quarantine_path: str) -> DataFrame:
    """Ingest headered flight CSV files with the declared schema (never inferred).

    Lines that do not parse, or lack a required column, go to the quarantine
    table with their reasons; accepted rows are written unchanged as a Parquet
    table, which is returned.
    """
    accepted, quarantined = csv_scan_checked(spark, csv_path, FLIGHT_SCHEMA, REQUIRED)
    accepted.write.mode("errorifexists").parquet(table_path)
    quarantined.write.mode("errorifexists").parquet(quarantine_path)
    return spark.read.parquet(table_path)


# ---------------------------------------------------------------- profiling

def flight_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min, exact quartiles, max of both delays."""
    df = one_per_flight(flights(spark, data_dir).select("flight_id", "DepDelay", "ArrDelay"))
    return describe_numeric(df, ["DepDelay", "ArrDelay"])


FLIGHT_DELAY_SUMMARY_SQL = """
WITH f AS (SELECT DISTINCT * FROM flights)
SELECT 'DepDelay' AS "column", count(DepDelay) AS n, avg(DepDelay) AS mean,
       CASE WHEN count(DepDelay) >= 2 THEN stddev_samp(DepDelay) END AS stddev,
       CAST(min(DepDelay) AS DOUBLE) AS min, quantile_cont(DepDelay, 0.25) AS q25,
       quantile_cont(DepDelay, 0.5) AS q50, quantile_cont(DepDelay, 0.75) AS q75,
       CAST(max(DepDelay) AS DOUBLE) AS max FROM f
UNION ALL
SELECT 'ArrDelay', count(ArrDelay), avg(ArrDelay),
       CASE WHEN count(ArrDelay) >= 2 THEN stddev_samp(ArrDelay) END,
       CAST(min(ArrDelay) AS DOUBLE), quantile_cont(ArrDelay, 0.25), quantile_cont(ArrDelay, 0.5),
       quantile_cont(ArrDelay, 0.75), CAST(max(ArrDelay) AS DOUBLE) FROM f
"""


def flight_carrier_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned carrier code: flights, mean delays and share arriving over 15 minutes late."""
    df = one_per_flight(flights(spark, data_dir).select("flight_id", "Carrier", "DepDelay", "ArrDelay"))
    return (df.groupBy(clean_code("Carrier").alias("carrier"))
              .agg(F.count(F.lit(1)).alias("flights"),
                   F.avg("DepDelay").alias("mean_dep_delay"),
                   F.avg("ArrDelay").alias("mean_arr_delay"),
                   F.avg(threshold_label("ArrDelay", LATE_MINUTES)).alias("late_share")))


FLIGHT_CARRIER_DELAYS_SQL = """
WITH f AS (SELECT DISTINCT * FROM flights)
SELECT upper(regexp_replace(Carrier, '^\\s+|\\s+$', '', 'g')) AS carrier, count(*) AS flights, avg(DepDelay) AS mean_dep_delay,
       avg(ArrDelay) AS mean_arr_delay,
       avg(CASE WHEN ArrDelay > 15 THEN 1.0 WHEN ArrDelay IS NOT NULL THEN 0.0 END) AS late_share
FROM f GROUP BY 1
"""


def flight_delay_quantiles_approx(spark: SparkSession, data_dir: str,
                                  accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of arrival delay per origin.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a hot airport costs no more memory than any other; its rank
    error is at most ``1/accuracy`` of the group size.
    """
    df = one_per_flight(flights(spark, data_dir).select("flight_id", "OriginAirportID", "ArrDelay"))
    q = F.percentile_approx("ArrDelay", [0.5, 0.9, 0.99], accuracy)
    return (df.where(F.col("ArrDelay").isNotNull())
              .groupBy("OriginAirportID")
              .agg(F.count(F.lit(1)).alias("flights"), q.alias("q"))
              .select("OriginAirportID", "flights",
                      F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p90"),
                      F.col("q")[2].cast("int").alias("p99")))


def flight_route_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin-destination route: flights, mean delays and late share.

    Routes out of the hot airport are many separate groups, and each group is
    combined map-side, so the skew does not reach a single task.
    """
    df = one_per_flight(flights(spark, data_dir).select(
        "flight_id", "OriginAirportID", "DestAirportID", "DepDelay", "ArrDelay"))
    return (df.groupBy("OriginAirportID", "DestAirportID")
              .agg(F.count(F.lit(1)).alias("flights"),
                   F.avg("DepDelay").alias("mean_dep_delay"),
                   F.avg("ArrDelay").alias("mean_arr_delay"),
                   F.avg(threshold_label("ArrDelay", LATE_MINUTES)).alias("late_share")))


FLIGHT_ROUTE_DELAYS_SQL = """
WITH f AS (SELECT DISTINCT flight_id, OriginAirportID, DestAirportID, DepDelay, ArrDelay FROM flights)
SELECT OriginAirportID, DestAirportID, count(*) AS flights, avg(DepDelay) AS mean_dep_delay,
       avg(ArrDelay) AS mean_arr_delay,
       avg(CASE WHEN ArrDelay > 15 THEN 1.0 WHEN ArrDelay IS NOT NULL THEN 0.0 END) AS late_share
FROM f GROUP BY 1, 2
"""


def flight_day_carrier_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of month and cleaned carrier: flights, mean arrival delay, late
    share and exact quartiles of arrival delay."""
    df = one_per_flight(flights(spark, data_dir).select("flight_id", "DayofMonth", "Carrier", "ArrDelay"))
    df = df.withColumn("carrier", clean_code("Carrier"))
    keys = ["DayofMonth", "carrier"]
    stats = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("flights"), F.avg("ArrDelay").alias("mean_arr_delay"),
        F.avg(threshold_label("ArrDelay", LATE_MINUTES)).alias("late_share"))
    q = (grouped_exact_quantiles(df, keys, "ArrDelay", [0.25, 0.5, 0.75])
         .groupBy(*keys).pivot("p", [0.25, 0.5, 0.75]).agg(F.first("quantile"))
         .toDF(*keys, "q25", "median", "q75"))
    return stats.join(q, keys, "left").select(*keys, "flights", "mean_arr_delay", "late_share",
                                              "q25", "median", "q75")


def flight_carrier_expected_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier: late flights, and how many to expect from the airports and weekdays it flies.

    A flight's expected lateness is the late share of all flights from its origin on its weekday.
    Flights are first counted per origin, weekday and carrier, so the window over an origin and
    weekday holds one row per carrier, however many flights leave there. A ratio above 1 means
    later than expected; it is null where no late flight is expected.
    """
    place = ["OriginAirportID", "DayOfWeek"]
    arrived = one_per_flight(flights(spark, data_dir).where(F.col("ArrDelay").isNotNull())
                             .select("flight_id", *place, "Carrier", "ArrDelay"))
    counted = arrived.groupBy(*place, clean_code("Carrier").alias("carrier")).agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(F.col("ArrDelay") > LATE_MINUTES).alias("late"))
    everyone = Window.partitionBy(*place)
    share = F.sum("late").over(everyone) / F.sum("flights").over(everyone)
    return (counted.withColumn("expected", F.col("flights") * share)
            .groupBy("carrier").agg(F.sum("flights").alias("flights"), F.sum("late").alias("late"),
                                    F.sum("expected").alias("expected_late"))
            .withColumn("late_ratio", F.try_divide("late", "expected_late")))


FLIGHT_CARRIER_EXPECTED_LATENESS_SQL = """
WITH f AS (SELECT DISTINCT flight_id, OriginAirportID, DayOfWeek, ArrDelay > 15 AS is_late,
                  upper(regexp_replace(Carrier, '^\\s+|\\s+$', '', 'g')) AS carrier
           FROM flights WHERE ArrDelay IS NOT NULL),
p AS (SELECT OriginAirportID, DayOfWeek, avg(CAST(is_late AS INTEGER)) AS expected FROM f GROUP BY 1, 2)
SELECT carrier, count(*) AS flights, count(*) FILTER (WHERE is_late) AS late, sum(expected) AS expected_late,
       count(*) FILTER (WHERE is_late) / nullif(sum(expected), 0) AS late_ratio
FROM f JOIN p ON f.OriginAirportID IS NOT DISTINCT FROM p.OriginAirportID AND f.DayOfWeek IS NOT DISTINCT FROM p.DayOfWeek
GROUP BY carrier
"""


FLIGHT_DAY_CARRIER_DELAYS_SQL = """
WITH f AS (SELECT DISTINCT flight_id, DayofMonth, upper(regexp_replace(Carrier, '^\\s+|\\s+$', '', 'g')) AS carrier,
                  ArrDelay FROM flights)
SELECT DayofMonth, carrier, count(*) AS flights, avg(ArrDelay) AS mean_arr_delay,
       avg(CASE WHEN ArrDelay > 15 THEN 1.0 WHEN ArrDelay IS NOT NULL THEN 0.0 END) AS late_share,
       quantile_cont(ArrDelay, 0.25) AS q25, quantile_cont(ArrDelay, 0.5) AS median,
       quantile_cont(ArrDelay, 0.75) AS q75
FROM f GROUP BY 1, 2
"""


def flight_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw carrier codes with their cleaned form and row counts."""
    df = flights(spark, data_dir).select("Carrier")
    return (df.groupBy(F.col("Carrier").alias("raw_carrier"))
              .agg(F.count(F.lit(1)).alias("rows"))
              .select("raw_carrier", clean_code("raw_carrier").alias("cleaned"), "rows"))


FLIGHT_CARRIERS_SQL = """
SELECT Carrier AS raw_carrier, upper(regexp_replace(Carrier, '^\\s+|\\s+$', '', 'g')) AS cleaned, count(*) AS rows
FROM flights GROUP BY Carrier
"""


def flight_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct values (null as a value) and nulls of every flight column."""
    df = flights(spark, data_dir)
    return distinct_counts(df, df.columns)


FLIGHT_DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) AS rows, "
    f"CAST(count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS nulls FROM flights"
    for c in FLIGHT_COLUMNS)


def flight_late_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late share per origin airport and day of week (late: arrival over 15 minutes late)."""
    df = one_per_flight(flights(spark, data_dir).select(
        "flight_id", "OriginAirportID", "DayOfWeek", "ArrDelay"))
    late = threshold_label("ArrDelay", LATE_MINUTES)
    return (df.withColumn("late", late)
              .groupBy("OriginAirportID", "DayOfWeek")
              .agg(F.count(F.lit(1)).alias("flights"),
                   F.count("late").alias("labelled"),
                   F.avg("late").alias("late_share")))


FLIGHT_LATE_LABELS_SQL = """
WITH f AS (SELECT DISTINCT * FROM flights)
SELECT OriginAirportID, DayOfWeek, count(*) AS flights, count(ArrDelay) AS labelled,
       avg(CASE WHEN ArrDelay > 15 THEN 1.0 WHEN ArrDelay IS NOT NULL THEN 0.0 END) AS late_share
FROM f GROUP BY 1, 2
"""


def flight_delay_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure delay rescaled to [0, 1] by its minimum and maximum (0.5 if constant)."""
    df = one_per_flight(flights(spark, data_dir).select("flight_id", "DepDelay")).where(
        F.col("DepDelay").isNotNull())
    lo, hi = df.agg(F.min("DepDelay"), F.max("DepDelay")).first()
    if lo is None:
        return df.withColumn("scaled", F.lit(None).cast("double"))
    scaled = (F.lit(0.5) if hi == lo
              else (F.col("DepDelay") - F.lit(lo)) / F.lit(float(hi - lo)))
    return df.select("flight_id", "DepDelay", scaled.cast("double").alias("scaled"))


FLIGHT_DELAY_SCALED_SQL = """
WITH f AS (SELECT DISTINCT flight_id, DepDelay FROM flights WHERE DepDelay IS NOT NULL),
     s AS (SELECT min(DepDelay) AS lo, max(DepDelay) AS hi FROM f)
SELECT flight_id, DepDelay,
       CASE WHEN hi = lo THEN 0.5 ELSE (DepDelay - lo) / CAST(hi - lo AS DOUBLE) END AS scaled
FROM f, s
"""


def flight_categorical_index(spark: SparkSession, data_dir: str,
                             max_categories: int = 20) -> DataFrame:
    """Re-code columns with at most ``max_categories`` values as category indices.

    Uses ``VectorIndexer``: the value 0 (if present) gets index 0 and the other
    values follow in ascending order; wider columns pass through unchanged.
    """
    cols = ["DayOfWeek", "DayofMonth", "OriginAirportID"]
    df = one_per_flight(flights(spark, data_dir).select("flight_id", *cols)).dropna(subset=cols)
    vec = VectorAssembler(inputCols=cols, outputCol="_vec").transform(df)
    indexed = VectorIndexer(inputCol="_vec", outputCol="_idx",
                            maxCategories=max_categories).fit(vec).transform(vec)
    arr = vector_to_array(F.col("_idx"))
    return indexed.select("flight_id", *[arr[i].alias(f"{c}_idx") for i, c in enumerate(cols)])


FLIGHT_CATEGORICAL_INDEX_SQL = """
WITH f AS (SELECT DISTINCT flight_id, DayOfWeek, DayofMonth, OriginAirportID FROM flights
           WHERE DayOfWeek IS NOT NULL AND DayofMonth IS NOT NULL AND OriginAirportID IS NOT NULL),
     card AS (SELECT count(DISTINCT DayOfWeek) AS dw, count(DISTINCT DayofMonth) AS dm,
                     count(DISTINCT OriginAirportID) AS oa FROM f),
     dw AS (SELECT DayOfWeek AS v, row_number() OVER (ORDER BY CASE WHEN DayOfWeek = 0 THEN 0 ELSE 1 END, DayOfWeek) - 1 AS i
            FROM (SELECT DISTINCT DayOfWeek FROM f)),
     dm AS (SELECT DayofMonth AS v, row_number() OVER (ORDER BY CASE WHEN DayofMonth = 0 THEN 0 ELSE 1 END, DayofMonth) - 1 AS i
            FROM (SELECT DISTINCT DayofMonth FROM f)),
     oa AS (SELECT OriginAirportID AS v, row_number() OVER (ORDER BY CASE WHEN OriginAirportID = 0 THEN 0 ELSE 1 END, OriginAirportID) - 1 AS i
            FROM (SELECT DISTINCT OriginAirportID FROM f))
SELECT f.flight_id,
       CAST(CASE WHEN card.dw <= 20 THEN dw.i ELSE f.DayOfWeek END AS DOUBLE) AS DayOfWeek_idx,
       CAST(CASE WHEN card.dm <= 20 THEN dm.i ELSE f.DayofMonth END AS DOUBLE) AS DayofMonth_idx,
       CAST(CASE WHEN card.oa <= 20 THEN oa.i ELSE f.OriginAirportID END AS DOUBLE) AS OriginAirportID_idx
FROM f, card, dw, dm, oa
WHERE dw.v = f.DayOfWeek AND dm.v = f.DayofMonth AND oa.v = f.OriginAirportID
"""


def flight_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 70/30 train/test assignment of every flight by md5 bucket of its id."""
    df = one_per_flight(flights(spark, data_dir).select("flight_id"))
    return with_split(df).select("flight_id", "bucket", "side")


FLIGHT_SPLIT_SQL = """
SELECT flight_id, CAST(h % 100 AS INTEGER) AS bucket,
       CASE WHEN h % 100 < 70 THEN 'train' ELSE 'test' END AS side
FROM (SELECT DISTINCT flight_id,
             CAST(('0x' || substr(md5('split:' || CAST(flight_id AS VARCHAR)), 1, 8)) AS BIGINT) AS h
      FROM flights)
"""


def flight_feature_vectors_with_count(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Feature arrays of valid flights, and the number of flights dropped for a null feature."""
    df = one_per_flight(flights(spark, data_dir).select(*FLIGHT_COLUMNS))
    valid = F.lit(True)
    for c in FEATURES:
        valid = valid & F.col(c).isNotNull()
    flagged = df.withColumn("_valid", valid)
    dropped = flagged.where(~F.col("_valid")).count()
    out = flagged.where("_valid").select(
        "flight_id",
        F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"),
        F.col("ArrDelay").cast("double").alias("label"))
    return out, dropped


def flight_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five flight features, in order, as one array of doubles per valid flight.

    The view `flight_feature_vectors_report` has the number of flights dropped for a null feature.
    """
    vectors, dropped = flight_feature_vectors_with_count(spark, data_dir)
    metrics.publish_report(spark, "flight_feature_vectors", {"dropped_rows": dropped})
    return vectors


FLIGHT_FEATURE_VECTORS_SQL = """
SELECT DISTINCT flight_id,
       [CAST(DayofMonth AS DOUBLE), CAST(DayOfWeek AS DOUBLE), CAST(OriginAirportID AS DOUBLE),
        CAST(DestAirportID AS DOUBLE), CAST(DepDelay AS DOUBLE)] AS features,
       CAST(ArrDelay AS DOUBLE) AS label
FROM flights
WHERE DayofMonth IS NOT NULL AND DayOfWeek IS NOT NULL AND OriginAirportID IS NOT NULL
  AND DestAirportID IS NOT NULL AND DepDelay IS NOT NULL
"""


# ---------------------------------------------------------------- regression

def _ridge(reg: float, max_iter: int) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=reg,
                         elasticNetParam=0.0, maxIter=max_iter)])


@dataclass
class RegressionRun:
    predictions: DataFrame
    test_rmse: float


def delay_regression_run(spark: SparkSession, data_dir: str, reg: float = 0.3,
                         max_iter: int = 10) -> RegressionRun:
    rows = model_rows(spark, data_dir)
    model = _ridge(reg, max_iter).fit(rows.where(F.col("side") == "train"))
    scored = model.transform(rows.where(F.col("side") == "test")).select(
        "flight_id", "label", "prediction")
    return RegressionRun(scored, metrics.regression_rmse(scored))


def fit_delay_regression(spark: SparkSession, data_dir: str):
    """The arrival-delay regression (L2 0.3, 10 iterations), fitted to the training flights."""
    return _ridge(0.3, 10).fit(model_rows(spark, data_dir).where(F.col("side") == "train"))


def flight_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge regression (L2 0.3, 10 iterations) of arrival delay; held-out predictions.

    Their RMSE is in the view `flight_delay_regression_report`.
    """
    ensure_context_checkpoint_dir(spark)
    rows = model_rows(spark, data_dir)
    model = _ridge(0.3, 10).fit(rows.where(F.col("side") == "train"))
    scored = model.transform(rows.where(F.col("side") == "test")).select(
        "flight_id", "label", "prediction").checkpoint()
    metrics.publish_report(spark, "flight_delay_regression", {"rmse": metrics.regression_rmse(scored)})
    return scored


def _rmse_of(model, rows: DataFrame) -> float:
    return metrics.regression_rmse(model.transform(rows))


REGRESSION_TUNING_SCHEMA = "regParam double, maxIter int, validation_rmse double, is_best boolean"


@remembered("flights")
def regression_holdout_search(spark: SparkSession, data_dir: str):
    rows = model_rows(spark, data_dir)
    train = rows.where(F.col("side") == "train")
    cands = grid(regParam=[0.3, 0.1, 0.01], maxIter=[10, 5])
    return holdout_search(lambda c: _ridge(c["regParam"], c["maxIter"]), cands,
                          _fit_part(train), _valid_part(train), _rmse_of, False,
                          REGRESSION_TUNING_SCHEMA, "validation_rmse", refit_rows=train)


def test_rmse_of(spark: SparkSession, data_dir: str, model) -> float:
    """Test-set RMSE of a fitted regression model."""
    rows = model_rows(spark, data_dir)
    return metrics.regression_rmse(model.transform(rows.where(F.col("side") == "test")))


def flight_delay_regression_holdout_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge penalty and iteration cap chosen by one hold-out split of the training rows."""
    found = regression_holdout_search(spark, data_dir)
    metrics.publish_report(spark, "flight_delay_regression_holdout_tuning", {"rmse": test_rmse_of(spark, data_dir, found.best_model)})
    return found.table


@remembered("flights")
def regression_cv_search(spark: SparkSession, data_dir: str, folds: int = 10):
    rows = model_rows(spark, data_dir)
    train = _with_fold(rows.where(F.col("side") == "train"), folds)
    cands = grid(regParam=[0.3, 0.01], maxIter=[10, 5])
    return cv_search(lambda c: _ridge(c["regParam"], c["maxIter"]), cands, train, "fold", folds,
                     _rmse_of, False,
                     "regParam double, maxIter int, mean_rmse double, is_best boolean", "mean_rmse")


def flight_delay_regression_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge penalty and iteration cap chosen by 10-fold cross-validation."""
    found = regression_cv_search(spark, data_dir)
    metrics.publish_report(spark, "flight_delay_regression_cv", {"rmse": test_rmse_of(spark, data_dir, found.best_model)})
    return found.table


def flight_prediction_grid(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Counts of test flights per (label bin, prediction bin) over the joint value range."""
    scored = flight_delay_regression(spark, data_dir)
    lo, hi = scored.agg(F.least(F.min("label"), F.min("prediction")),
                        F.greatest(F.max("label"), F.max("prediction"))).first()
    if lo is None:
        return spark.createDataFrame([], "label_bin int, prediction_bin int, flights bigint")
    lo_c, hi_c = F.lit(float(lo)), F.lit(float(hi))
    return (scored.select(equal_width_bin("label", lo_c, hi_c, bins).alias("label_bin"),
                          equal_width_bin("prediction", lo_c, hi_c, bins).alias("prediction_bin"))
                  .groupBy("label_bin", "prediction_bin").agg(F.count(F.lit(1)).alias("flights")))


# ---------------------------------------------------------------- classification

def classifier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rows with the late label (1.0 when arrival is over 15 minutes late)."""
    return model_rows(spark, data_dir).withColumn(
        "label", threshold_label("ArrDelay", LATE_MINUTES))


def _logistic(reg: float, max_iter: int, threshold: float = 0.5,
              elastic: float = 0.0) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                           maxIter=max_iter, threshold=threshold, elasticNetParam=elastic)])


def _auc_on_scores(model, rows: DataFrame) -> float:
    scored = model.transform(rows).withColumn("score", metrics.positive_score())
    return metrics.area_under_roc(scored, "label", "score")


def _confusion_rows(scored: DataFrame) -> DataFrame:
    """Nine (metric, value) rows from a scored test table."""
    c = metrics.confusion_counts(scored).withColumn("n", F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn"))
    auc_scores = metrics.area_under_roc(scored.withColumn("score", metrics.positive_score()),
                                        "label", "score")
    pairs = [("TP", "tp"), ("FP", "fp"), ("TN", "tn"), ("FN", "fn"), ("Precision", "precision"),
             ("Recall", "recall"), ("RocAreaOnPredictions", "auc_predictions"), ("TestRows", "n")]
    stacked = c.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("metric"), F.col(col).cast("double").alias("value"))
        for name, col in pairs])).alias("m")).select("m.*")
    extra = stacked.sparkSession.createDataFrame([("RocAreaOnScores", float(auc_scores))],
                                                 "metric string, value double")
    return stacked.unionByName(extra)


def flight_late_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression for late flights: confusion counts, precision, recall, ROC areas."""
    rows = classifier_rows(spark, data_dir)
    model = _logistic(0.01, 5).fit(rows.where(F.col("side") == "train"))
    ensure_context_checkpoint_dir(spark)
    scored = model.transform(rows.where(F.col("side") == "test")).checkpoint(eager=True)
    return _confusion_rows(scored)


@remembered("flights")
def threshold_search(spark: SparkSession, data_dir: str):
    rows = classifier_rows(spark, data_dir)
    train = rows.where(F.col("side") == "train")
    cands = grid(regParam=[0.01, 0.5, 2.0], threshold=[0.30, 0.35], maxIter=[1, 5])
    return holdout_search(
        lambda c: _logistic(c["regParam"], c["maxIter"], threshold=c["threshold"]), cands,
        _fit_part(train), _valid_part(train), _auc_on_scores, True,
        "regParam double, threshold double, maxIter int, validation_auc double, is_best boolean",
        "validation_auc", refit_rows=train)


def classifier_test_report(spark: SparkSession, data_dir: str, model) -> dict:
    """Test precision, recall, ROC area on probabilities and weighted F1 of a fitted classifier."""
    rows = classifier_rows(spark, data_dir)
    scored = model.transform(rows.where(F.col("side") == "test")).persist(StorageLevel.MEMORY_AND_DISK)
    counts = metrics.confusion_counts(scored).first().asDict()
    report = {"precision": counts["precision"], "recall": counts["recall"],
              "weighted_f1": metrics.weighted_f1(scored)}
    if "probability" in scored.columns:
        report["roc_area"] = metrics.area_under_roc(
            scored.withColumn("score", metrics.positive_score()), "label", "score")
    scored.unpersist()
    return report


def flight_late_threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression tuned over penalty, threshold and iterations by hold-out ROC area."""
    found = threshold_search(spark, data_dir)
    metrics.publish_report(spark, "flight_late_threshold_tuning", classifier_test_report(spark, data_dir, found.best_model))
    return found.table


@remembered("flights")
def elastic_search(spark: SparkSession, data_dir: str):
    rows = classifier_rows(spark, data_dir)
    train = rows.where(F.col("side") == "train")
    cands = grid(regParam=[0.01, 0.5, 2.0], elasticNetParam=[0.0, 0.5, 1.0], maxIter=[1, 5])
    return holdout_search(
        lambda c: _logistic(c["regParam"], c["maxIter"], elastic=c["elasticNetParam"]), cands,
        _fit_part(train), _valid_part(train), _auc_on_scores, True,
        "regParam double, elasticNetParam double, maxIter int, validation_auc double, is_best boolean",
        "validation_auc", refit_rows=train)


def flight_late_elastic_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression tuned over penalty, elastic-net mix and iterations by hold-out ROC area."""
    found = elastic_search(spark, data_dir)
    metrics.publish_report(spark, "flight_late_elastic_tuning", classifier_test_report(spark, data_dir, found.best_model))
    return found.table


@remembered("flights")
def logistic_cv_search(spark: SparkSession, data_dir: str, folds: int = 5):
    rows = classifier_rows(spark, data_dir)
    train = _with_fold(rows.where(F.col("side") == "train"), folds)
    cands = grid(regParam=[0.01, 0.5, 2.0], elasticNetParam=[0.0, 0.5, 1.0], maxIter=[1, 5])
    return cv_search(
        lambda c: _logistic(c["regParam"], c["maxIter"], elastic=c["elasticNetParam"]), cands,
        train, "fold", folds, _auc_on_scores, True,
        "regParam double, elasticNetParam double, maxIter int, mean_auc double, is_best boolean",
        "mean_auc")


def flight_late_logistic_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 18-candidate elastic-net grid chosen by 5-fold cross-validated ROC area."""
    found = logistic_cv_search(spark, data_dir)
    metrics.publish_report(spark, "flight_late_logistic_cv", classifier_test_report(spark, data_dir, found.best_model))
    return found.table


def flight_classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three tuned logistic models scored on one test set."""
    rows = classifier_rows(spark, data_dir)
    ensure_context_checkpoint_dir(spark)
    test = rows.where(F.col("side") == "test").checkpoint(eager=True)
    models = [("holdout_threshold", threshold_search(spark, data_dir).best_model),
              ("holdout_elastic", elastic_search(spark, data_dir).best_model),
              ("cv_elastic", logistic_cv_search(spark, data_dir).best_model)]
    parts = [metrics.confusion_counts(m.transform(test)).select(F.lit(name).alias("model"), "*")
             for name, m in models]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _cut_points(counts: list[tuple[float, int]], bins: int) -> list[float]:
    """Where a tree may cut a column, from its sorted (value, rows): at most `bins` parts of about equal size."""
    halfway = [(low[0] + high[0]) / 2 for low, high in zip(counts, counts[1:])]
    if len(halfway) < bins:
        return halfway
    share = sum(n for _, n in counts) / bins
    cuts, target, below = [], share, 0
    for cut, (_, n), (_, following) in zip(halfway, counts, counts[1:]):
        below += n
        if abs(below - target) < abs(below + following - target):
            cuts.append(cut)
            target += share
    return cuts


def _tree_bins(rows: DataFrame, max_categories: int = 20) -> PipelineModel:
    """The trees' features: day of month, origin and scaled departure delay, each as the number of its bin.

    A tree looks at its columns in at most TREE_BINS bins anyway. A day or origin column of at most
    `max_categories` values becomes a category instead. The column `cell` tells the bins of a row.
    """
    counts = {c: sorted((float(v), n) for v, n in rows.groupBy(c).count().collect()) for c in TREE_FEATURES}
    delays = [v for v, _ in counts["DepDelay"]] or [0.0]
    low, width = delays[0], delays[-1] - delays[0]
    scaled = f"(DepDelay - {low}D) / {width}D" if width else "0.5D"
    counts["_scaled"] = [((v - low) / width if width else 0.5, n) for v, n in counts.pop("DepDelay")]
    stages, features = [SQLTransformer(statement=f"SELECT *, {scaled} AS _scaled FROM __THIS__")], []
    for c, values in counts.items():
        features.append(f"{c}_bin")
        if c != "_scaled" and len(values) <= max_categories:
            stages += [VectorAssembler(inputCols=[c], outputCol=f"{c}_value"),
                       VectorIndexer(inputCol=f"{c}_value", outputCol=f"{c}_bin", maxCategories=max_categories)]
        else:  # a value equal to a cut point belongs below it
            cuts = [math.nextafter(x, math.inf) for x in _cut_points(values, TREE_BINS)] or [math.nextafter(values[-1][0], math.inf) if values else 0.0]
            # Bin numbers are marked as categories; a sum of them is not, so that the trees keep their order.
            stages += [Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol=c, outputCol=f"{c}_part"),
                       SQLTransformer(statement=f"SELECT *, {c}_part + 0D AS {c}_bin FROM __THIS__")]
    return Pipeline(stages=[*stages, VectorAssembler(inputCols=features, outputCol="features")]).fit(rows)


def _tree_cells(rows: DataFrame, bins: PipelineModel) -> DataFrame:
    """One row for all flights with equal bins and label, with their number as `flights`.

    There are at most 2 * TREE_BINS ** 3 of them, however many flights there are.
    """
    return (bins.transform(rows).groupBy(vector_to_array("features").alias("cell"), "label")
            .agg(*[F.min(c).alias(c) for c in TREE_FEATURES], F.count(F.lit(1)).cast("double").alias("flights"))
            .drop("cell").coalesce(4))


def _boosted(bins: PipelineModel, max_depth: int, min_info_gain: float, step: float) -> Pipeline:
    return Pipeline(stages=[
        bins, GBTClassifier(featuresCol="features", labelCol="label", weightCol="flights", maxIter=10, maxDepth=max_depth,
                            minInfoGain=min_info_gain, stepSize=step, maxBins=TREE_BINS, seed=7)])


def _f1_of(model, cells: DataFrame) -> float:
    return metrics.weighted_f1(model.transform(cells), weight="flights")


@remembered("flights")
def boosted_search(spark: SparkSession, data_dir: str, parallelism: int = 4):
    """Boosted trees for late flights, fitted and scored on counts of flights that a tree can't tell apart."""
    train = classifier_rows(spark, data_dir).where(F.col("side") == "train").select(
        "flight_id", *TREE_FEATURES, "label").persist(StorageLevel.MEMORY_AND_DISK)
    cands = grid(maxDepth=[2, 3, 4], minInfoGain=[0.0, 0.1, 0.2, 0.3],
                 stepSize=[0.05, 0.1, 0.2, 0.4])
    bins = _tree_bins(_fit_part(train))
    found = holdout_search(
        lambda c: _boosted(bins, c["maxDepth"], c["minInfoGain"], c["stepSize"]), cands,
        _tree_cells(_fit_part(train), bins), _tree_cells(_valid_part(train), bins), _f1_of, True,
        "maxDepth int, minInfoGain double, stepSize double, validation_f1 double, is_best boolean",
        "validation_f1", parallelism=parallelism)
    bins = _tree_bins(train)
    best = found.best
    found.best_model = _boosted(bins, best["maxDepth"], best["minInfoGain"], best["stepSize"]).fit(_tree_cells(train, bins))
    train.unpersist()
    return found


def flight_late_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees on day of month, origin and scaled departure delay, tuned by weighted F1."""
    found = boosted_search(spark, data_dir)
    metrics.publish_report(spark, "flight_late_boosted_trees", classifier_test_report(spark, data_dir, found.best_model))
    return found.table


# ---------------------------------------------------------------- report on all models

def flight_model_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-set error of each fitted and tuned flight model: RMSE in minutes, or weighted F1.

    Searches that ran earlier in the session are not repeated. All models score the same rows.
    """
    ensure_context_checkpoint_dir(spark)
    test = model_rows(spark, data_dir).where(F.col("side") == "test").select("flight_id", *FEATURES, "ArrDelay", "label").checkpoint()
    size = test.count()
    ridges = {"ridge": fit_delay_regression(spark, data_dir),
              "ridge_holdout": regression_holdout_search(spark, data_dir).best_model,
              "ridge_cv": regression_cv_search(spark, data_dir).best_model}
    report = [(name, "rmse", metrics.rmse(model.transform(test)), size) for name, model in ridges.items()]
    late = test.withColumn("label", threshold_label("ArrDelay", LATE_MINUTES))
    trees = boosted_search(spark, data_dir).best_model
    report.append(("boosted_trees", "weighted_f1", metrics.weighted_f1(trees.transform(late)) if size else None, size))
    return spark.createDataFrame(report, "model string, metric string, value double, test_rows bigint")
