"""Forest-fire readings: cleaning steps, principal components and chart data.

NaN is treated as missing throughout. Chart jobs return small tables whose
size is set by their bin counts and column lists, never by the row count:
per-row work is an ``explode`` of a fixed number of (column, bin) cells
followed by a map-side combined count.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.functions.scalars import equal_width_bin, is_present, nan_to_null, right_closed_bins
from fathom.operators.clean import filter_bounds
from fathom.operators.ordering import row_index
from fathom.operators.stats import exact_quantiles_long, named_columns, to_long
from fathom.sources.tables import read_table

MEASURES = ["FFMC", "DMC", "DC", "ISI", "temp", "RH", "wind", "rain", "area"]
PCA_COLUMNS = ["FFMC", "DMC", "DC", "ISI", "temp", "RH", "area"]
WIND_EDGES = [0, 2.5, 5, 7.5, 10]
CHART_BINS = 10
DENSITY_POINTS = 50
SERIES_WIDTH = 100
CLUSTER_PLOTS = [("area", v) for v in ["FFMC", "DC", "ISI", "temp", "RH", "rain"]] + \
                [("FFMC", v) for v in ["DC", "ISI", "temp", "RH", "rain", "area"]]


# The SQL checks read the readings through this view, which turns NaN into null
# by its text form so that no engine can skip NaN through column statistics.
FIRE_NAN_FREE_VIEW = "fr AS (SELECT * REPLACE (" + ", ".join(
    f"CASE WHEN CAST({c} AS VARCHAR) = 'nan' THEN NULL ELSE {c} END AS {c}" for c in MEASURES
) + ") FROM fire_readings)"


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fire_readings")


# ---------------------------------------------------------------- cleaning steps

# Plausible ranges of a reading: strict lower and upper bounds.
OUTLIER_LOWER = {"FFMC": 40}
OUTLIER_UPPER = {"ISI": 30, "rain": 3}


def filter_outliers(df: DataFrame) -> DataFrame:
    """Keep readings with FFMC > 40, ISI < 30 and rain < 3 (strict; missing fails)."""
    return filter_bounds(df, OUTLIER_LOWER, OUTLIER_UPPER)


def wind_categories(df: DataFrame) -> DataFrame:
    """Add ``wind_cat``: right-closed wind-speed bins over 0, 2.5, 5, 7.5, 10."""
    return df.withColumn("wind_cat", right_closed_bins("wind", WIND_EDGES))


def apply_steps(df: DataFrame, *steps) -> DataFrame:
    """Chain table-in, table-out steps."""
    for step in steps:
        df = df.transform(step)
    return df


def fire_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings inside the plausible ranges, all columns unchanged."""
    return filter_outliers(readings(spark, data_dir))


FIRE_OUTLIER_FILTER_SQL = """
SELECT f.* FROM fire_readings f JOIN (SELECT reading_id FROM (WITH """ + FIRE_NAN_FREE_VIEW + """
  SELECT reading_id FROM fr WHERE coalesce(FFMC > 40, false) AND coalesce(ISI < 30, false)
  AND coalesce(rain < 3, false))) k ON f.reading_id = k.reading_id
"""


def fire_wind_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind speed of every reading with its right-closed category."""
    return wind_categories(readings(spark, data_dir).select("reading_id", "wind"))


FIRE_WIND_CATEGORIES_SQL = """
SELECT reading_id, wind,
  CASE WHEN CAST(wind AS VARCHAR) = 'nan' THEN NULL
       WHEN wind > 0 AND wind <= 2.5 THEN '(0.0, 2.5]' WHEN wind > 2.5 AND wind <= 5 THEN '(2.5, 5.0]'
       WHEN wind > 5 AND wind <= 7.5 THEN '(5.0, 7.5]' WHEN wind > 7.5 AND wind <= 10 THEN '(7.5, 10.0]' END AS wind_cat
FROM fire_readings
"""


def fire_clean_and_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outlier filter followed by wind categories, as one reusable chain."""
    out = apply_steps(readings(spark, data_dir), filter_outliers, wind_categories)
    return out.select("reading_id", "FFMC", "ISI", "rain", "wind", "area", "Assignments", "wind_cat")


FIRE_CLEAN_AND_BIN_SQL = """
SELECT f.reading_id, f.FFMC, f.ISI, f.rain, f.wind, f.area, f.Assignments,
  CASE WHEN CAST(f.wind AS VARCHAR) = 'nan' THEN NULL
       WHEN f.wind > 0 AND f.wind <= 2.5 THEN '(0.0, 2.5]' WHEN f.wind > 2.5 AND f.wind <= 5 THEN '(2.5, 5.0]'
       WHEN f.wind > 5 AND f.wind <= 7.5 THEN '(5.0, 7.5]' WHEN f.wind > 7.5 AND f.wind <= 10 THEN '(7.5, 10.0]'
  END AS wind_cat
FROM fire_readings f JOIN (SELECT reading_id FROM (WITH """ + FIRE_NAN_FREE_VIEW + """
  SELECT reading_id FROM fr WHERE coalesce(FFMC > 40, false) AND coalesce(ISI < 30, false)
  AND coalesce(rain < 3, false))) k ON f.reading_id = k.reading_id
"""


# ---------------------------------------------------------------- principal components

def fire_pca_view(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Readings projected on the top two principal components of seven centred columns.

    Spark ML fits the components (a distributed covariance, then a k x 7
    eigen-decomposition on the driver). Each component is signed so that its
    largest-magnitude loading is positive, and the projection of the centred
    columns is written as plain column arithmetic.
    """
    present = F.lit(True)
    for c in PCA_COLUMNS:
        present = present & is_present(c)
    rows = readings(spark, data_dir).where(present).select("reading_id", "Assignments", *PCA_COLUMNS)
    vec = VectorAssembler(inputCols=PCA_COLUMNS, outputCol="_raw").transform(rows)
    scaler = StandardScaler(inputCol="_raw", outputCol="_centred", withMean=True, withStd=False).fit(vec)
    pca = PCA(k=k, inputCol="_centred", outputCol="_pc").fit(scaler.transform(vec))
    means = scaler.mean.toArray()
    loadings = pca.pc.toArray()
    comps = []
    for j in range(k):
        w = loadings[:, j]
        if w[int(np.argmax(np.abs(w)))] < 0:
            w = -w
        expr: Column = F.lit(0.0)
        for c, m, wi in zip(PCA_COLUMNS, means, w):
            expr = expr + (F.col(c) - F.lit(float(m))) * F.lit(float(wi))
        comps.append(expr.alias(f"PC{j + 1}"))
    return rows.select("reading_id", *comps, "Assignments")


# ---------------------------------------------------------------- chart data

def _column_ranges(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Minimum and maximum of each column over present values: one aggregation."""
    aggs = []
    for c in cols:
        v = nan_to_null(c)
        aggs += [F.min(v).alias(f"lo_{c}"), F.max(v).alias(f"hi_{c}")]
    r = df.agg(*aggs).first()
    return {c: (r[f"lo_{c}"], r[f"hi_{c}"]) for c in cols}


def _bin(c: str, ranges: dict, bins: int) -> Column:
    lo, hi = ranges[c]
    if lo is None:
        return F.lit(None).cast("int")
    return equal_width_bin(nan_to_null(c), F.lit(float(lo)), F.lit(float(hi)), bins)


def fire_scatter_matrix(spark: SparkSession, data_dir: str, bins: int = CHART_BINS) -> DataFrame:
    """Joint cell counts for every pair of measures, each binned over its own range."""
    df = readings(spark, data_dir).select(*MEASURES)
    ranges = _column_ranges(df, MEASURES)
    # Bin every column once, then pair the bins: each bin expression is
    # evaluated once per row rather than once per pair.
    # Readings sharing all nine bins are counted together first, so the pair
    # fan-out below runs once per occupied bin tuple instead of once per row.
    bin_cols = [f"_b_{c}" for c in MEASURES]
    binned = (df.select(*[_bin(c, ranges, bins).alias(f"_b_{c}") for c in MEASURES])
                .groupBy(*bin_cols).agg(F.count(F.lit(1)).alias("_n")))
    pairs = [(a, b) for i, a in enumerate(MEASURES) for b in MEASURES[i + 1:]]
    cells = F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                               F.col(f"_b_{a}").alias("bin_a"), F.col(f"_b_{b}").alias("bin_b"))
                      for a, b in pairs])
    return (binned.select("_n", F.explode(cells).alias("c")).select("c.*", "_n")
              .where(F.col("bin_a").isNotNull() & F.col("bin_b").isNotNull())
              .groupBy("col_a", "col_b", "bin_a", "bin_b").agg(F.sum("_n").alias("readings")))


def _scatter_sql(pairs, bins, group_expr=None) -> str:
    def b(c):
        return (f"CAST(CASE WHEN hi_{c} = lo_{c} THEN 0 ELSE least(floor(({c} - lo_{c}) / (hi_{c} - lo_{c}) * {bins}), "
                f"{bins - 1}) END AS INTEGER)")
    ranges = ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in MEASURES)
    parts = []
    for a, c in pairs:
        if group_expr is None:
            sel = f"'{a}' AS col_a, '{c}' AS col_b, {b(a)} AS bin_a, {b(c)} AS bin_b"
            grp = "1, 2, 3, 4"
        else:
            sel = (f"'{a}' AS target, '{c}' AS variable, {group_expr} AS cluster, {b(c)} AS x_bin, "
                   f"{b(a)} AS y_bin")
            grp = "1, 2, 3, 4, 5"
        parts.append(f"SELECT {sel}, count(*) AS readings FROM fr, r "
                     f"WHERE {a} IS NOT NULL AND {c} IS NOT NULL GROUP BY {grp}")
    return f"WITH {FIRE_NAN_FREE_VIEW}, r AS (SELECT {ranges} FROM fr) " + " UNION ALL ".join(parts)


FIRE_SCATTER_MATRIX_SQL = _scatter_sql(
    [(a, b) for i, a in enumerate(MEASURES) for b in MEASURES[i + 1:]], CHART_BINS)


def fire_cluster_scatter(spark: SparkSession, data_dir: str, bins: int = CHART_BINS) -> DataFrame:
    """Per cluster: area against six measures and FFMC against six, as binned cell counts."""
    df = readings(spark, data_dir).select("Assignments", *MEASURES)
    ranges = _column_ranges(df, MEASURES)
    used = sorted({c for plot in CLUSTER_PLOTS for c in plot})
    bin_cols = [f"_b_{c}" for c in used]
    binned = (df.select("Assignments", *[_bin(c, ranges, bins).alias(f"_b_{c}") for c in used])
                .groupBy("Assignments", *bin_cols).agg(F.count(F.lit(1)).alias("_n")))
    cells = F.array(*[F.struct(F.lit(t).alias("target"), F.lit(v).alias("variable"),
                               F.col(f"_b_{v}").alias("x_bin"), F.col(f"_b_{t}").alias("y_bin"))
                      for t, v in CLUSTER_PLOTS])
    return (binned.select(F.col("Assignments").alias("cluster"), "_n", F.explode(cells).alias("c"))
              .select("c.target", "c.variable", "cluster", "c.x_bin", "c.y_bin", "_n")
              .where(F.col("x_bin").isNotNull() & F.col("y_bin").isNotNull())
              .groupBy("target", "variable", "cluster", "x_bin", "y_bin")
              .agg(F.sum("_n").alias("readings")))


FIRE_CLUSTER_SCATTER_SQL = _scatter_sql(CLUSTER_PLOTS, CHART_BINS, group_expr="Assignments")


def fire_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR and outlier counts of every measure."""
    long = to_long(readings(spark, data_dir).select(*MEASURES), MEASURES).where(
        F.col("value").isNotNull())
    q = (exact_quantiles_long(long, [0.25, 0.5, 0.75])
         .groupBy("column").pivot("p", [0.25, 0.5, 0.75]).agg(F.first("quantile"))
         .toDF("column", "q1", "median", "q3")
         .withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")))
         .withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))))
    v = F.col("value")
    inside = (v >= F.col("_lo")) & (v <= F.col("_hi"))
    # One row per measure on the quartile side: a fixed, small broadcast.
    boxes = (long.join(F.broadcast(q), "column")
                .groupBy("column", "q1", "median", "q3")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.min(F.when(inside, v)).alias("lower_whisker"),
                     F.max(F.when(inside, v)).alias("upper_whisker"),
                     F.count_if(~inside).alias("outliers")))
    return (named_columns(long, MEASURES).join(boxes, "column", "left").fillna(0, ["n", "outliers"])
                .select("column", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                        "outliers"))


FIRE_BOX_STATS_SQL = "WITH " + FIRE_NAN_FREE_VIEW + ", l AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS col, {c} AS v FROM fr WHERE {c} IS NOT NULL"
    for c in MEASURES) + """),
q AS (SELECT col, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM l GROUP BY col)
SELECT q.col AS "column", q.n, q.q1, q.median, q.q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM l JOIN q ON l.col = q.col GROUP BY q.col, q.n, q.q1, q.median, q.q3
"""


def fire_kernel_density(spark: SparkSession, data_dir: str, points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density of each measure on an even grid of ``points`` values.

    Bandwidths and grid ends come from one aggregation; each present value then
    adds its kernel to every grid point of its column (a fixed fan-out of
    ``points``), and the sums are combined map-side.
    """
    df = readings(spark, data_dir).select(*MEASURES)
    aggs = []
    for c in MEASURES:
        v = nan_to_null(c)
        aggs += [F.count(v).alias(f"n_{c}"), F.stddev_samp(v).alias(f"s_{c}"),
                 F.min(v).alias(f"lo_{c}"), F.max(v).alias(f"hi_{c}")]
    r = df.agg(*aggs).first()
    grids, norms = [], []
    for c in MEASURES:
        n, s, lo, hi = r[f"n_{c}"], r[f"s_{c}"], r[f"lo_{c}"], r[f"hi_{c}"]
        if not n or s is None or s == 0:
            continue
        h = s * n ** (-1 / 5)
        grids.append((c, float(lo), float(hi), h, n))
    if not grids:
        return spark.createDataFrame([], "column string, j int, x double, density double")
    # Each distinct value adds its kernel once, weighted by how often it occurs,
    # so the grid fan-out scales with distinct values rather than rows.
    values = (to_long(df, [c for c, *_ in grids]).where(F.col("value").isNotNull())
              .groupBy("column", "value").agg(F.count(F.lit(1)).alias("w")))
    params = spark.createDataFrame(
        [(c, h, float(n), lo, (hi - lo) / (points - 1)) for c, lo, hi, h, n in grids],
        "column string, h double, n double, lo double, dx double")
    # One row per measure: a fixed, small broadcast.
    per_col = values.join(F.broadcast(params), "column")
    fanned = per_col.withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    g = F.col("lo") + F.col("j") * F.col("dx")
    z = (g - F.col("value")) / F.col("h")
    kernel = F.col("w") * F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    return (fanned.groupBy("column", "j", "n", "h", "lo", "dx")
                  .agg(F.sum(kernel).alias("_k"))
                  .select("column", F.col("j").cast("int").alias("j"),
                          (F.col("lo") + F.col("j") * F.col("dx")).alias("x"),
                          (F.col("_k") / (F.col("n") * F.col("h"))).alias("density")))


def fire_series_points(spark: SparkSession, data_dir: str, width: int = SERIES_WIDTH) -> DataFrame:
    """Min, mean and max of every measure per bucket of ``width`` readings in id order."""
    indexed = row_index(readings(spark, data_dir).select("reading_id", *MEASURES), ["reading_id"], "_k")
    long = to_long(indexed.withColumn("bucket", F.floor(F.col("_k") / width).cast("bigint")),
                   MEASURES, keep=["bucket"])
    return (long.groupBy("column", "bucket")
                .agg(F.count("value").alias("n"), F.min("value").alias("min_value"),
                     F.avg("value").alias("mean_value"), F.max("value").alias("max_value")))


FIRE_SERIES_POINTS_SQL = ("WITH " + FIRE_NAN_FREE_VIEW + ", o AS (SELECT *, "
    "(row_number() OVER (ORDER BY reading_id) - 1) // 100 AS bucket FROM fr) " + " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", CAST(bucket AS BIGINT) AS bucket, count({c}) AS n, "
        f"min({c}) AS min_value, avg({c}) AS mean_value, max({c}) AS max_value FROM o GROUP BY bucket"
        for c in MEASURES))


FIRE_KERNEL_DENSITY_SQL = "WITH " + FIRE_NAN_FREE_VIEW + ", l AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS col, {c} AS v FROM fr WHERE {c} IS NOT NULL"
    for c in MEASURES) + """),
s AS (SELECT col, count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi FROM l GROUP BY col),
g AS (SELECT col, n, sd * pow(n, -0.2) AS h, CAST(j AS INTEGER) AS j, lo + j * (hi - lo) / 49 AS x
      FROM s, range(50) t(j) WHERE sd > 0)
SELECT g.col AS "column", g.j, g.x,
       sum(exp(-0.5 * ((g.x - l.v) / g.h) * ((g.x - l.v) / g.h))) / sqrt(2 * pi()) / (g.n * g.h) AS density
FROM g JOIN l ON g.col = l.col GROUP BY g.col, g.j, g.x, g.n, g.h
"""
