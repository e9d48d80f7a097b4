"""Monthly trip extracts: stacking differing layouts, completeness and summaries.

The extracts arrive one file per month with different column sets and
orders, so they are read separately and aligned by column name. The summary
jobs run over the stacked table exactly as the extracts were sent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from fathom.operators.stats import describe_numeric
from fathom.sources.files import csv_scan_renamed, read_by_name
from fathom.sources.tables import read_table

TRIP_SCHEMA = StructType([
    StructField("trip_id", LongType()), StructField("source_file", StringType()),
    StructField("pickup_time", StringType()), StructField("lat", DoubleType()),
    StructField("lon", DoubleType()), StructField("base", StringType()),
    StructField("distance_traveled", DoubleType()), StructField("fare", DoubleType())])
RENAMED = (["id", "pickup", "distance", "fare"], ["bigint", "string", "double", "double"])


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips")


def stack_months(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Stack monthly extract files of differing layouts by column name."""
    return read_by_name(spark, paths, TRIP_SCHEMA)


def read_renamed(spark: SparkSession, path: str) -> DataFrame:
    """A headered trip CSV with its header replaced by id, pickup, distance, fare."""
    names, types = RENAMED
    return csv_scan_renamed(spark, path, names, types)


def trips_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min, exact quartiles and max of distance and fare."""
    df = trips(spark, data_dir).select("distance_traveled", "fare")
    return describe_numeric(df, ["distance_traveled", "fare"])


TRIPS_DESCRIBE_SQL = """
SELECT 'distance_traveled' AS "column", count(distance_traveled) AS n, avg(distance_traveled) AS mean,
       CASE WHEN count(distance_traveled) >= 2 THEN stddev_samp(distance_traveled) END AS stddev,
       min(distance_traveled) AS min, quantile_cont(distance_traveled, 0.25) AS q25,
       quantile_cont(distance_traveled, 0.5) AS q50, quantile_cont(distance_traveled, 0.75) AS q75,
       max(distance_traveled) AS max FROM trips
UNION ALL
SELECT 'fare', count(fare), avg(fare), CASE WHEN count(fare) >= 2 THEN stddev_samp(fare) END,
       min(fare), quantile_cont(fare, 0.25), quantile_cont(fare, 0.5), quantile_cont(fare, 0.75), max(fare)
FROM trips
"""


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with no null in any column."""
    return df.dropna(how="any")


def trips_drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: rows, rows with every column present, and rows dropped."""
    df = trips(spark, data_dir)
    complete = F.lit(True)
    for c in df.columns:
        complete = complete & F.col(c).isNotNull()
    return (df.groupBy("source_file")
              .agg(F.count(F.lit(1)).alias("rows"), F.count_if(complete).alias("complete_rows"))
              .withColumn("dropped", F.col("rows") - F.col("complete_rows")))


TRIPS_DROP_INCOMPLETE_SQL = """
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE trip_id IS NOT NULL AND source_file IS NOT NULL AND pickup_time IS NOT NULL
                        AND lat IS NOT NULL AND lon IS NOT NULL AND base IS NOT NULL
                        AND distance_traveled IS NOT NULL AND fare IS NOT NULL) AS complete_rows,
       count(*) - count(*) FILTER (WHERE trip_id IS NOT NULL AND source_file IS NOT NULL AND pickup_time IS NOT NULL
                        AND lat IS NOT NULL AND lon IS NOT NULL AND base IS NOT NULL
                        AND distance_traveled IS NOT NULL AND fare IS NOT NULL) AS dropped
FROM trips GROUP BY 1
"""


def trips_hourly_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per base and hour of day (from ``pickup_time`` as ``M/d/yyyy H:mm:ss``),
    with the mean fare over trips that carry one; unparsable times are left out."""
    # Date and clock time are checked and read from the text itself, so no
    # session time zone or daylight-saving gap can drop or move a pickup.
    shape = r"^(\d{1,2}/\d{1,2}/\d{4}) (\d{1,2}):(\d{2}):(\d{2})$"
    t = F.col("pickup_time")
    hour = F.regexp_extract(t, shape, 2).try_cast("int")
    valid = (t.rlike(shape)
             & F.try_to_date(F.regexp_extract(t, shape, 1), "M/d/yyyy").isNotNull()
             & (hour < 24) & (F.regexp_extract(t, shape, 3).try_cast("int") < 60)
             & (F.regexp_extract(t, shape, 4).try_cast("int") < 60))
    df = trips(spark, data_dir).select("base", valid.alias("ok"), hour.alias("hour"), "fare")
    return (df.where("ok")
              .groupBy("base", "hour")
              .agg(F.count(F.lit(1)).alias("pickups"), F.count("fare").alias("fares"),
                   F.avg("fare").alias("mean_fare")))


TRIPS_HOURLY_PICKUPS_SQL = """
SELECT base, CAST(hour(try_strptime(pickup_time, '%m/%d/%Y %H:%M:%S')) AS INTEGER) AS hour,
       count(*) AS pickups, count(fare) AS fares, avg(fare) AS mean_fare
FROM trips WHERE try_strptime(pickup_time, '%m/%d/%Y %H:%M:%S') IS NOT NULL GROUP BY 1, 2
"""


def trips_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per extract and base, with fares estimated where an extract lacks them.

    The estimate is the least-squares line of fare by distance over all trips that have both.
    It is not rounded and may be negative. Where those trips show fewer than two distances,
    nothing is estimated. NaN and infinite figures count as missing.
    """
    def known(name: str):
        return F.when(F.abs(name) < float("inf"), F.col(name)).alias(name)

    df = (trips(spark, data_dir).select("trip_id", "source_file", "base", known("distance_traveled"), known("fare"))
          .distinct())
    fare, distance = F.col("fare"), F.col("distance_traveled")
    line = df.where(fare.isNotNull() & distance.isNotNull()).agg(
        F.struct(F.regr_slope(fare, distance).alias("slope"), F.regr_intercept(fare, distance).alias("start"))).scalar()
    estimate = F.when(fare.isNull(), line["start"] + line["slope"] * distance)
    return (df.withColumn("estimate", estimate).groupBy("source_file", "base")
            .agg(F.count(F.lit(1)).alias("trips"), F.count("fare").alias("known"), F.count("estimate").alias("estimated"),
                 F.coalesce(F.sum("fare"), F.lit(0.0)).alias("revenue_known"),
                 F.coalesce(F.sum("estimate"), F.lit(0.0)).alias("revenue_estimated")))


TRIPS_REVENUE_REPORT_SQL = """
WITH t AS (
  SELECT DISTINCT trip_id, source_file, base,
         CASE WHEN CAST(distance_traveled AS VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN distance_traveled END AS distance,
         CASE WHEN CAST(fare AS VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN fare END AS fare
  FROM trips),
line AS (SELECT regr_slope(fare, distance) AS slope, regr_intercept(fare, distance) AS start,
                count(DISTINCT distance) AS distances FROM t WHERE fare IS NOT NULL AND distance IS NOT NULL),
e AS (SELECT t.*, CASE WHEN fare IS NULL AND distances > 1 THEN start + slope * distance END AS estimate FROM t, line)
SELECT source_file, base, count(*) AS trips, count(fare) AS known, count(estimate) AS estimated,
       coalesce(sum(fare), 0) AS revenue_known, coalesce(sum(estimate), 0) AS revenue_estimated
FROM e GROUP BY source_file, base
"""
