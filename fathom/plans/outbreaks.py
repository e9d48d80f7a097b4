"""Outbreak bulletins: melting the wide count table and daily totals.

Each bulletin row carries ``Cases_<region>`` and ``Deaths_<region>`` count
columns. The jobs turn them into long rows (per bulletin and column), split
the column names into status and region, align cases with deaths, and total
counts per report date across the offices that report them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.operators.reshape import melt, melt_prefix, melt_split, side_by_side
from fathom.sources.tables import read_table

IDS = ["report_id", "Date", "Day"]


def bulletins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "outbreak_counts")


def count_columns(df: DataFrame) -> list[str]:
    """Every column that is neither an id nor the reporting office."""
    return [c for c in df.columns if c not in IDS and c != "office"]


def outbreak_melt(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per bulletin and count column, missing counts kept as null."""
    df = bulletins(spark, data_dir)
    return melt(df, IDS, count_columns(df))


OUTBREAK_MELT_SQL = """
SELECT report_id, Date, Day, variable, value FROM (SELECT * FROM (SELECT * EXCLUDE (office) FROM outbreak_counts)
      UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS(* EXCLUDE (report_id, Date, Day)))))
"""


def outbreak_melt_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Melted bulletins with the column name split into status and region."""
    df = bulletins(spark, data_dir)
    long = melt_split(df, IDS, count_columns(df), "_", ["status", "region"],
                      var_name="status_region", value_name="counts")
    return long.select("report_id", "Date", "Day", "status_region", "status", "region", "counts")


OUTBREAK_MELT_SPLIT_SQL = """
SELECT report_id, Date, Day, variable AS status_region,
       split_part(variable, '_', 1) AS status,
       CASE WHEN len(string_split(variable, '_')) >= 2 THEN string_split(variable, '_')[2] END AS region,
       value AS counts
FROM (SELECT * FROM (SELECT * EXCLUDE (office) FROM outbreak_counts)
      UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS(* EXCLUDE (report_id, Date, Day)))))
"""


def outbreak_melt_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Melted bulletins with the first character of each column name as a code."""
    df = bulletins(spark, data_dir)
    long = melt_prefix(df, IDS, count_columns(df), "code")
    return long.select("report_id", "variable", "code", "value")


OUTBREAK_MELT_PREFIX_SQL = """
SELECT report_id, variable, nullif(substr(variable, 1, 1), '') AS code, value
FROM (SELECT * FROM (SELECT * EXCLUDE (office) FROM outbreak_counts)
      UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS(* EXCLUDE (report_id, Date, Day)))))
"""


def outbreak_cases_deaths_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases and deaths of each bulletin and region side by side, with the death ratio."""
    df = bulletins(spark, data_dir)
    families = {"cases": {}, "deaths": {}}
    for c in count_columns(df):
        status, _, region = c.partition("_")
        if status == "Cases":
            families["cases"][region] = c
        elif status == "Deaths":
            families["deaths"][region] = c
    aligned = side_by_side(df, ["report_id", "Date"], "region", families)
    ratio = F.when(F.col("cases") != 0, F.col("deaths") / F.col("cases"))
    return aligned.select("report_id", "region", "Date",
                          F.col("cases").cast("double").alias("cases"),
                          F.col("deaths").cast("double").alias("deaths"),
                          ratio.cast("double").alias("death_ratio"))


OUTBREAK_CASES_DEATHS_SIDE_BY_SIDE_SQL = """
WITH l AS (
  SELECT report_id, Date, split_part(variable, '_', 1) AS status, split_part(variable, '_', 2) AS region, value
  FROM (SELECT * FROM (SELECT * EXCLUDE (office) FROM outbreak_counts)
      UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS(* EXCLUDE (report_id, Date, Day))))))
SELECT report_id, region, any_value(Date) AS Date,
       max(value) FILTER (WHERE status = 'Cases') AS cases,
       max(value) FILTER (WHERE status = 'Deaths') AS deaths,
       CASE WHEN max(value) FILTER (WHERE status = 'Cases') <> 0
            THEN max(value) FILTER (WHERE status = 'Deaths') / max(value) FILTER (WHERE status = 'Cases') END
         AS death_ratio
FROM l GROUP BY report_id, region
"""


def outbreak_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total counts per report date, region and status across offices."""
    long = outbreak_melt_split(spark, data_dir).where(F.col("counts").isNotNull())
    return (long.groupBy(F.try_to_date("Date", "M/d/yyyy").alias("report_date"), "region", "status")
                .agg(F.count(F.lit(1)).alias("bulletins"), F.sum("counts").alias("total")))


OUTBREAK_DAILY_TOTALS_SQL = """
SELECT CAST(try_strptime(Date, '%m/%d/%Y') AS DATE) AS report_date,
       CASE WHEN len(string_split(variable, '_')) >= 2 THEN string_split(variable, '_')[2] END AS region,
       split_part(variable, '_', 1) AS status, count(*) AS bulletins, sum(value) AS total
FROM (SELECT * FROM (SELECT * EXCLUDE (office) FROM outbreak_counts)
      UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS(* EXCLUDE (report_id, Date, Day)))))
WHERE value IS NOT NULL
GROUP BY 1, 2, 3
"""


def outbreak_cumulative_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals of cases and deaths per region, in order of the report date.

    Bulletins are totalled by region and date first, so each running window has one
    row per date. Missing counts add nothing; bulletins without a real date are left out.
    """
    df = bulletins(spark, data_dir)
    regions = [c.removeprefix("Cases_") for c in df.columns if c.startswith("Cases_")]
    count = lambda c: F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))
    daily = (df.where(F.col("Date").rlike(r"\A\d{1,2}/\d{1,2}/\d{4}\z"))
             .withColumn("report_date", F.try_to_date("Date", "M/d/yyyy")).where("report_date is not null")
             .groupBy("report_date").agg(*[F.sum(count(f"{kind}_{r}")).alias(f"{kind}_{r}")
                                           for r in regions for kind in ("Cases", "Deaths")]))
    rows = daily.select("report_date", F.explode(F.array(*[
        F.struct(F.lit(r).alias("region"), F.col(f"Cases_{r}").alias("cases"), F.col(f"Deaths_{r}").alias("deaths"))
        for r in regions])).alias("v")).select("report_date", "v.*")
    so_far = Window.partitionBy("region").orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select("region", "report_date", F.sum("cases").over(so_far).alias("cumulative_cases"),
                       F.sum("deaths").over(so_far).alias("cumulative_deaths"))
