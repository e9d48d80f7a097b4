"""Rental-listing reports: price matrices, yearly series, shares and map cells.

Every job reads the ``listings`` table of a data folder and returns a small
chart-ready table. Global scalars (the mean price, the coordinate bounding
box) are computed by one aggregation and used as literals, so the per-row
work stays a single scan with pushed-down column pruning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.functions.scalars import equal_width_bin
from fathom.operators.stats import describe_numeric, grouped_exact_quantiles
from fathom.sources.tables import read_table

BOROUGH = "neighbourhood_group_cleansed"
HEATMAP_YEARS = list(range(2009, 2022))
MAP_BINS = 20


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def pivot_mean(df: DataFrame, index: str, column: str, value: str, values: list,
               prefix: str = "") -> DataFrame:
    """Matrix of ``avg(value)`` with one row per ``index`` and one column per
    listed ``column`` value. Rows with a null index or column value are left
    out; an empty cell is null. Listing the pivot values keeps the output
    width fixed and skips the extra job that would discover them."""
    kept = df.where(F.col(index).isNotNull() & F.col(column).isNotNull())
    wide = kept.groupBy(index).pivot(column, values).agg(F.avg(value))
    return wide.toDF(index, *[f"{prefix}{v}" for v in values])


def listing_price_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per borough (rows) and first-review year (columns y2009..y2021)."""
    df = _listings(spark, data_dir).select(
        F.col(BOROUGH).alias("borough"), "first_review_year", "price")
    return pivot_mean(df, "borough", "first_review_year", "price", HEATMAP_YEARS, prefix="y")


LISTING_PRICE_HEATMAP_SQL = (
    "SELECT neighbourhood_group_cleansed AS borough, "
    + ", ".join(f"avg(price) FILTER (WHERE first_review_year = {y}) AS y{y}" for y in HEATMAP_YEARS)
    + " FROM listings WHERE neighbourhood_group_cleansed IS NOT NULL"
      " AND first_review_year IS NOT NULL GROUP BY 1")


def listing_reviews_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total reviews (nulls as 0) and listings per last-review year."""
    df = _listings(spark, data_dir).where(F.col("last_review_year").isNotNull())
    return df.groupBy("last_review_year").agg(
        F.coalesce(F.sum("number_of_reviews"), F.lit(0)).cast("bigint").alias("total_reviews"),
        F.count(F.lit(1)).alias("listings"))


LISTING_REVIEWS_PER_YEAR_SQL = """
SELECT last_review_year, CAST(coalesce(sum(number_of_reviews), 0) AS BIGINT) AS total_reviews,
       count(*) AS listings
FROM listings WHERE last_review_year IS NOT NULL GROUP BY 1
"""


def listing_prices_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with a non-null price per last-review year."""
    df = _listings(spark, data_dir).where(F.col("last_review_year").isNotNull())
    return df.groupBy("last_review_year").agg(F.count("price").alias("priced"))


LISTING_PRICES_PER_YEAR_SQL = """
SELECT last_review_year, count(price) AS priced
FROM listings WHERE last_review_year IS NOT NULL GROUP BY 1
"""


def listing_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, mean to one decimal (half to even), sample stddev, min, exact quartiles, max
    of reviews per listing."""
    df = _listings(spark, data_dir).select("number_of_reviews")
    described = describe_numeric(df, ["number_of_reviews"])
    return described.select(
        "n", F.bround("mean", 1).alias("mean_1dp"), "stddev",
        F.col("min").cast("int").alias("min"), "q25", "q50", "q75",
        F.col("max").cast("int").alias("max"))


LISTING_REVIEW_STATS_SQL = """
SELECT count(*) AS n, round_even(avg(number_of_reviews), 1) AS mean_1dp,
       stddev_samp(number_of_reviews) AS stddev, min(number_of_reviews) AS min,
       quantile_cont(number_of_reviews, 0.25) AS q25, quantile_cont(number_of_reviews, 0.5) AS q50,
       quantile_cont(number_of_reviews, 0.75) AS q75, max(number_of_reviews) AS max
FROM listings WHERE number_of_reviews IS NOT NULL
"""


def listing_borough_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per borough with a one-decimal percentage and a rank, largest first."""
    counts = (_listings(spark, data_dir).where(F.col(BOROUGH).isNotNull())
              .groupBy(F.col(BOROUGH).alias("borough")).agg(F.count(F.lit(1)).alias("listings")))
    # The windows below run over the aggregated boroughs, a handful of rows.
    everything = Window.partitionBy()
    ordered = Window.orderBy(F.col("listings").desc(), F.col("borough").asc())
    return counts.select(
        "borough", "listings",
        F.round(F.col("listings") * 100.0 / F.sum("listings").over(everything), 1).alias("pct"),
        F.row_number().over(ordered).alias("rank"))


LISTING_BOROUGH_SHARES_SQL = """
SELECT borough, listings, round(listings * 100.0 / sum(listings) OVER (), 1) AS pct,
       CAST(row_number() OVER (ORDER BY listings DESC, borough ASC) AS INTEGER) AS rank
FROM (SELECT neighbourhood_group_cleansed AS borough, count(*) AS listings
      FROM listings WHERE neighbourhood_group_cleansed IS NOT NULL GROUP BY 1)
"""


def _price_and_box(df: DataFrame):
    """Mean price and coordinate bounding box: one aggregation, one row."""
    return df.agg(F.avg("price").alias("m"),
                  F.min("longitude").alias("min_lon"), F.max("longitude").alias("max_lon"),
                  F.min("latitude").alias("min_lat"), F.max("latitude").alias("max_lat")).first()


def listing_above_mean_map(spark: SparkSession, data_dir: str, bins: int = MAP_BINS) -> DataFrame:
    """Coordinate-cell counts per borough of listings priced above the mean price."""
    df = _listings(spark, data_dir).select(BOROUGH, "price", "longitude", "latitude")
    s = _price_and_box(df)
    if s["m"] is None:
        return spark.createDataFrame([], "borough string, x_bin int, y_bin int, listings bigint")
    above = df.where(F.col("price") > F.lit(s["m"]))
    return (above.select(
                F.col(BOROUGH).alias("borough"),
                equal_width_bin("longitude", F.lit(s["min_lon"]), F.lit(s["max_lon"]), bins).alias("x_bin"),
                equal_width_bin("latitude", F.lit(s["min_lat"]), F.lit(s["max_lat"]), bins).alias("y_bin"))
            .groupBy("borough", "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("listings")))


LISTING_ABOVE_MEAN_MAP_SQL = """
WITH s AS (SELECT avg(price) AS m, min(longitude) AS min_lon, max(longitude) AS max_lon,
                  min(latitude) AS min_lat, max(latitude) AS max_lat FROM listings)
SELECT neighbourhood_group_cleansed AS borough,
       CAST(CASE WHEN max_lon = min_lon THEN 0
            ELSE least(floor((longitude - min_lon) / (max_lon - min_lon) * 20), 19) END AS INTEGER) AS x_bin,
       CAST(CASE WHEN max_lat = min_lat THEN 0
            ELSE least(floor((latitude - min_lat) / (max_lat - min_lat) * 20), 19) END AS INTEGER) AS y_bin,
       count(*) AS listings
FROM listings, s WHERE price > m GROUP BY 1, 2, 3
"""


def listing_bounding_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinate bounding box per borough (null borough kept) and overall.

    One rollup pass computes both levels; ``grouping`` tells the overall row
    apart from the null-borough group.
    """
    df = _listings(spark, data_dir).select(F.col(BOROUGH).alias("borough"), "longitude", "latitude")
    rolled = df.rollup("borough").agg(
        F.grouping("borough").alias("_g"),
        F.count(F.lit(1)).alias("listings"),
        F.min("longitude").alias("min_lon"), F.max("longitude").alias("max_lon"),
        F.min("latitude").alias("min_lat"), F.max("latitude").alias("max_lat"))
    return rolled.select(
        F.when(F.col("_g") == 1, "all").otherwise("borough").alias("scope"),
        "borough", "listings", "min_lon", "max_lon", "min_lat", "max_lat")


LISTING_BOUNDING_BOX_SQL = """
SELECT 'borough' AS scope, neighbourhood_group_cleansed AS borough, count(*) AS listings,
       min(longitude) AS min_lon, max(longitude) AS max_lon, min(latitude) AS min_lat, max(latitude) AS max_lat
FROM listings GROUP BY 2
UNION ALL
SELECT 'all', NULL, count(*), min(longitude), max(longitude), min(latitude), max(latitude) FROM listings
"""


def listing_price_split_by_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings above and below the mean price, counted per borough."""
    df = _listings(spark, data_dir).select(F.col(BOROUGH).alias("borough"), "price")
    m = df.agg(F.avg("price")).first()[0]
    if m is None:
        return spark.createDataFrame([], "borough string, side string, listings bigint, mean_price double")
    side = (F.when(F.col("price") > F.lit(m), "above")
             .when(F.col("price") < F.lit(m), "below"))
    return (df.withColumn("side", side).where(F.col("side").isNotNull())
              .groupBy("borough", "side")
              .agg(F.count(F.lit(1)).alias("listings"), F.avg("price").alias("mean_price")))


LISTING_PRICE_SPLIT_BY_MEAN_SQL = """
WITH m AS (SELECT avg(price) AS m FROM listings)
SELECT neighbourhood_group_cleansed AS borough,
       CASE WHEN price > m THEN 'above' ELSE 'below' END AS side,
       count(*) AS listings, avg(price) AS mean_price
FROM listings, m WHERE price > m OR price < m GROUP BY 1, 2
"""


def listing_room_type_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borough and room type: listings, priced listings, and mean, lowest
    and highest price (null borough kept as its own group)."""
    df = _listings(spark, data_dir).select(F.col(BOROUGH).alias("borough"), "room_type", "price")
    return df.groupBy("borough", "room_type").agg(
        F.count(F.lit(1)).alias("listings"), F.count("price").alias("priced"),
        F.avg("price").alias("mean_price"), F.min("price").alias("min_price"),
        F.max("price").alias("max_price"))


LISTING_ROOM_TYPE_PRICES_SQL = """
SELECT neighbourhood_group_cleansed AS borough, room_type, count(*) AS listings, count(price) AS priced,
       avg(price) AS mean_price, min(price) AS min_price, max(price) AS max_price
FROM listings GROUP BY 1, 2
"""


def listing_room_type_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles and median of price per borough and room type (null prices
    ignored, null borough kept as its own group)."""
    df = _listings(spark, data_dir).select(F.col(BOROUGH).alias("borough"), "room_type", "price")
    q = grouped_exact_quantiles(df, ["borough", "room_type"], "price", [0.25, 0.5, 0.75])
    wide = (q.groupBy("borough", "room_type").pivot("p", [0.25, 0.5, 0.75]).agg(F.first("quantile"))
             .toDF("borough", "room_type", "q25", "median", "q75"))
    counts = df.where(F.col("price").isNotNull()).groupBy("borough", "room_type").agg(
        F.count(F.lit(1)).alias("priced"))
    return (counts.join(wide, counts["borough"].eqNullSafe(wide["borough"])
                        & (counts["room_type"] == wide["room_type"]))
                  .select(counts["borough"], counts["room_type"], "priced", "q25", "median", "q75"))


LISTING_ROOM_TYPE_MEDIANS_SQL = """
SELECT neighbourhood_group_cleansed AS borough, room_type, count(price) AS priced,
       quantile_cont(price, 0.25) AS q25, quantile_cont(price, 0.5) AS median, quantile_cont(price, 0.75) AS q75
FROM listings WHERE price IS NOT NULL GROUP BY 1, 2
"""
