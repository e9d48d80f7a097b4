"""Does a reviewer recommend the airline? Learned from the review's words alone.

Every cleaned word of a review is hashed to a place in a sparse count vector, so there is no
vocabulary to build or keep. A logistic regression weighs the places; its size doesn't depend
on the number of reviews.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.functions.scalars import md5_bucket
from fathom.operators import metrics
from fathom.plans.reviews import reviews, words
from fathom.session import ensure_context_checkpoint_dir

TRAIN_PERCENT = 70
PLACES = 1 << 16


def labelled_words(df: DataFrame) -> DataFrame:
    """(id, words, label, side): cleaned words, 1.0 for 'yes' and 0.0 for 'no', and train, test or unanswered."""
    label = F.when(F.col("recommended") == "yes", 1.0).when(F.col("recommended") == "no", 0.0)
    side = (F.when(F.col("label").isNull(), "unanswered").when(md5_bucket("split", "id") % 100 < TRAIN_PERCENT, "train").otherwise("test"))
    answers = df.select("id", label.alias("label"))
    return words(df).join(answers, "id").withColumn("side", side)


def fit_recommendation(train: DataFrame, places: int = PLACES) -> PipelineModel:
    """A model of `label` from `words`. The penalty keeps words met once or twice from deciding alone."""
    return Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="counts", numFeatures=places, binary=True),
        IDF(inputCol="counts", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.02, maxIter=50)]).fit(train)


def predicted(df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add probability (of 'yes') and prediction. Without a model both answers are equally likely."""
    if model is None:
        return df.withColumn("probability", F.lit(0.5)).withColumn("prediction", F.lit(0.0))
    scored = model.transform(df).withColumn("probability", metrics.positive_score())
    return scored.withColumn("prediction", (F.col("probability") > 0.5).cast("double"))


def review_recommendation_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test and unanswered reviews with the probability that their reviewer recommends the airline.

    Precision, recall and ROC area over the test reviews are in the view
    `review_recommendation_classifier_report`. If the training reviews don't hold both answers,
    nothing can be learned and every probability is 0.5.
    """
    ensure_context_checkpoint_dir(spark)
    rows = labelled_words(reviews(spark, data_dir)).checkpoint()
    train = rows.where("side = 'train'")
    answers = train.select("label").distinct().count()
    scored = (predicted(rows.where("side <> 'train'"), fit_recommendation(train) if answers == 2 else None)
              .select("id", "label", "probability", "prediction").checkpoint())
    test = scored.where("label is not null")
    counts = metrics.confusion_counts(test).first()
    metrics.publish_report(spark, "review_recommendation_classifier", {
        "precision": counts["precision"], "recall": counts["recall"],
        "auc": metrics.area_under_roc(test, score="probability") if not test.isEmpty() else None})
    return scored
