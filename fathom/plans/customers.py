"""Customer segmentation: k-means on unscaled profile columns, and its reports.

The model rows are one per customer with every profile column present. The
k-means fit (k = 5, seed 0) is cached per data folder within a session, so the
reports built on the same segmentation (members, cost, silhouette, profiles)
share one fit and agree on the cluster numbers.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.operators.metrics import within_cluster_sse
from fathom.operators.segmentation import segmentations
from fathom.operators.stats import describe_numeric, to_long
from fathom.session import ensure_context_checkpoint_dir, scratch_path
from fathom.sources.catalogue import csv_to_catalogue
from fathom.sources.tables import read_table, table_version

PROFILE = ["Age", "MaritalStatus", "IncomeRange", "Gender", "TotalChildren", "ChildrenAtHome",
           "Education", "Occupation", "HomeOwner", "Cars"]
SEGMENTS = 5
CATALOGUE_TABLE = "customer_catalogue"
SEGMENT_COUNTS = range(2, 11)
STARTS = 4

_FITS: dict[tuple[str, str, str], KMeansModel] = {}


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer: re-sent rows are exact copies, so ``distinct`` (a
    map-side combined hash aggregate) collapses them."""
    return read_table(spark, data_dir, "customer_profiles").distinct()


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with every profile column present, with the feature vector."""
    df = profiles(spark, data_dir).dropna(subset=PROFILE)
    return VectorAssembler(inputCols=PROFILE, outputCol="features").transform(df)


def segment_model(spark: SparkSession, data_dir: str) -> KMeansModel:
    """k-means (k = 5, seed 0, squared Euclidean) fitted to the model rows, run to convergence."""
    key = (spark.sparkContext.applicationId, data_dir, table_version(spark, data_dir, "customer_profiles"))
    if key not in _FITS:
        rows = model_rows(spark, data_dir).select("features").persist(StorageLevel.MEMORY_AND_DISK)
        _FITS[key] = KMeans(k=SEGMENTS, seed=0, maxIter=200, tol=1e-7,
                            featuresCol="features", predictionCol="cluster").fit(rows)
        rows.unpersist()
    return _FITS[key]


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model row with its cluster label."""
    return segment_model(spark, data_dir).transform(model_rows(spark, data_dir))


def cluster_centers(model: KMeansModel) -> list[tuple[int, str, float]]:
    """The fitted centres as (cluster, feature, value) rows."""
    return [(i, f, float(v)) for i, c in enumerate(model.clusterCenters()) for f, v in zip(PROFILE, c)]


def save_centres(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the segmentation's centres as (cluster, feature, value) rows."""
    rows = cluster_centers(segment_model(spark, data_dir))
    spark.createDataFrame(rows, "cluster int, feature string, value double").write.parquet(path)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment sizes and centres (the mean of each segment's members) per cluster.

    The five result rows are sorted in one partition, which needs no range shuffle.
    """
    save_centres(spark, data_dir, scratch_path(spark, "segment-centres"))
    df = labelled(spark, data_dir)
    return (df.groupBy("cluster")
              .agg(F.count(F.lit(1)).alias("customers"),
                   *[F.avg(c).alias(c) for c in PROFILE])
              .select(F.col("cluster").cast("int"), "customers", *PROFILE)
              .coalesce(1).orderBy("cluster"))


def customer_segment_members(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` members with the smallest CustomerID in each segment.

    ``row_number() <= n`` lets Spark keep only the first ``n`` rows per cluster
    in each task before the shuffle, so no task sorts a whole segment.
    """
    df = labelled(spark, data_dir).select("cluster", "CustomerID", "CustomerName", "Age", "IncomeRange")
    w = Window.partitionBy("cluster").orderBy("CustomerID")
    return (df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
              .select(F.col("cluster").cast("int"), "CustomerID", "CustomerName", "Age", "IncomeRange"))


def customer_segment_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squared distances to the member mean, per cluster and in total."""
    ensure_context_checkpoint_dir(spark)
    per = within_cluster_sse(labelled(spark, data_dir), PROFILE, "cluster").select(
        F.col("cluster").cast("int"), "members", "sse").checkpoint(eager=True)
    total = per.agg(F.lit(None).cast("int").alias("cluster"), F.sum("members").alias("members"),
                    F.sum("sse").alias("sse"))
    return per.unionByName(total)


def customer_segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of the segmentation on squared Euclidean distance."""
    df = labelled(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    value = ClusteringEvaluator(featuresCol="features", predictionCol="cluster",
                                metricName="silhouette",
                                distanceMeasure="squaredEuclidean").evaluate(df)
    points = df.count()
    df.unpersist()
    return spark.createDataFrame([(float(value), points)], "silhouette double, points bigint")


def customer_profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, exact quartiles and extremes of every profile column."""
    return describe_numeric(profiles(spark, data_dir).select(*PROFILE), PROFILE)


CUSTOMER_PROFILE_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS n, avg({c}) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS stddev, CAST(min({c}) AS DOUBLE) AS min, "
    f"quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, "
    f"CAST(max({c}) AS DOUBLE) AS max FROM (SELECT DISTINCT * FROM customer_profiles)"
    for c in PROFILE)


def customer_segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment and profile column: members and the column's mean among them."""
    long = to_long(labelled(spark, data_dir), PROFILE, keep=["cluster"])
    return (long.groupBy(F.col("cluster").cast("int").alias("cluster"), F.col("column").alias("feature"))
                .agg(F.count(F.lit(1)).alias("members"), F.avg("value").alias("mean")))


# ---------------------------------------------------------------- catalogue

def catalogue_from_csv(spark: SparkSession, path: str, table: str = CATALOGUE_TABLE) -> DataFrame:
    """Save a headered customer CSV as a catalogue table, and select its rows by name in SQL.

    Types come from the file's content. Only the key and the name are fixed: the key takes 64 bits,
    and a name stays text even if all names look like numbers. Codes without any value are integers.
    """
    csv_to_catalogue(spark, path, table, known={"CustomerID": "bigint", "CustomerName": "string"}, unused="int")
    return spark.sql("SELECT * FROM IDENTIFIER(:table)", args={"table": table})


# ---------------------------------------------------------------- number of segments

def compare_segment_counts(rows: DataFrame, counts=SEGMENT_COUNTS, starts: int = STARTS) -> DataFrame:
    """Per number of segments: customers, cost, silhouette, and whether its silhouette is the highest.

    `rows` has a vector column features. The cost is the sum of squared distances to the own
    segment's centre. Where all rows fall into one segment there is no silhouette.
    """
    spark = rows.sparkSession
    schema = "k int, customers bigint, cost double, silhouette double, is_best boolean"
    rows = rows.select("features").persist(StorageLevel.MEMORY_AND_DISK)
    customers = rows.count()
    found = segmentations(rows, counts, starts) if customers else {}
    rows.unpersist()
    best = max(found, key=lambda k: (-2.0 if found[k].silhouette is None else found[k].silhouette, -k), default=None)
    return spark.createDataFrame([(k, customers, fit.cost, fit.silhouette, k == best) for k, fit in found.items()], schema)


def customer_segment_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segmentations with two to ten segments side by side, to choose how many to keep."""
    return compare_segment_counts(model_rows(spark, data_dir))
