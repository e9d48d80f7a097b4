"""Evaluation of scored tables.

Each metric takes any table with a label and a prediction or score column,
so rule-based scores and fitted models are evaluated the same way. Counts are
one aggregation; ROC areas use Spark's evaluator with binning disabled, which
ranks the scores with a distributed sort and is therefore exact.
"""

from __future__ import annotations

from pyspark.ml.evaluation import (BinaryClassificationEvaluator, MulticlassClassificationEvaluator,
                                   RegressionEvaluator)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def rmse(df: DataFrame, label: str = "label", prediction: str = "prediction") -> float | None:
    """Root mean squared error over rows where both columns are present."""
    row = df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull()).agg(
        F.sqrt(F.avg(F.pow(F.col(prediction) - F.col(label), 2)))).first()
    return row[0]


def regression_rmse(df: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    """RMSE as Spark's regression evaluator computes it."""
    return RegressionEvaluator(labelCol=label, predictionCol=prediction, metricName="rmse").evaluate(df)


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: tp, fp, tn, fn, precision, recall and the ROC area of 0/1 predictions.

    Precision and recall are null when their divisor is zero; the ROC area of
    hard predictions is the mean of the true-positive and true-negative rates.
    """
    y, p = F.col(label), F.col(prediction)
    counts = df.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 1) & (p == 0)).alias("fn"))
    tpr = F.try_divide(F.col("tp"), F.col("tp") + F.col("fn"))
    tnr = F.try_divide(F.col("tn"), F.col("tn") + F.col("fp"))
    return counts.select(
        "tp", "fp", "tn", "fn",
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).cast("double").alias("precision"),
        tpr.cast("double").alias("recall"),
        ((tpr + tnr) / 2).cast("double").alias("auc_predictions"))


def positive_score(probability: str = "probability") -> Column:
    """Probability of class 1 from a probability vector."""
    return vector_to_array(F.col(probability)).getItem(1)


def area_under_roc(df: DataFrame, label: str = "label", score: str = "score") -> float:
    """Exact area under the ROC curve of a numeric score (no binning)."""
    ev = BinaryClassificationEvaluator(labelCol=label, rawPredictionCol=score,
                                       metricName="areaUnderROC", numBins=0)
    return ev.evaluate(df.select(F.col(label).cast("double").alias(label),
                                 F.col(score).cast("double").alias(score)))


def weighted_f1(df: DataFrame, label: str = "label", prediction: str = "prediction", weight: str | None = None) -> float:
    """Per-class F1 weighted by true class size; a row counts as often as its `weight` says."""
    ev = MulticlassClassificationEvaluator(labelCol=label, predictionCol=prediction, metricName="f1")
    return (ev.setWeightCol(weight) if weight else ev).evaluate(df)


def within_cluster_sse(df: DataFrame, features: list[str], cluster: str = "cluster") -> DataFrame:
    """Sum of squared distances to the cluster mean, per cluster.

    Uses ``sum over features of members * population variance``, a single
    aggregation with partial (map-side) combining.
    """
    terms = [F.coalesce(F.var_pop(c), F.lit(0.0)) * F.count(F.lit(1)) for c in features]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return df.groupBy(cluster).agg(F.count(F.lit(1)).alias("members"), total.alias("sse"))


def publish_report(spark: SparkSession, job: str, figures: dict[str, float | None]) -> None:
    """Offer the figures of a job as the temporary view `<job>_report` (metric, value)."""
    rows = [(name, None if value is None else float(value)) for name, value in figures.items()]
    spark.createDataFrame(rows, "metric string, value double").createOrReplaceTempView(f"{job}_report")
