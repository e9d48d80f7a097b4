"""Reading the portfolio's Parquet tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a data
folder. Reading goes through ``spark.read.parquet`` so column pruning and
predicate pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PROJECT_TABLES = (
    "flights", "ratings", "movies", "airline_reviews", "customer_profiles",
    "fire_readings", "listings", "outbreak_counts", "trips", "securities",
    "investors", "holdings",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """Read one table of the data folder, with a declared schema when one is given
    (columns are then matched by name and no schema is inferred from footers)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table or temporary view by name."""
    return spark.table(name)


def sql_over_view(df: DataFrame, view: str, sql: str, args: dict | None = None) -> DataFrame:
    """Register ``df`` as a temporary view and run ``sql`` against it.

    ``args`` are bound as named parameters (``:name``) so values are never
    pasted into the query text.
    """
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql, args=args or {})


def literal_table(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """A small table from literal rows and a DDL schema."""
    return spark.createDataFrame(rows, schema)


def table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """Names, sizes and times of a table's files: another value once the table has changed."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{data_dir}/{name}.parquet")
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    files = store.listStatus(path) if store.exists(path) else []
    return ";".join(sorted(f"{f.getPath().getName()}:{f.getLen()}:{f.getModificationTime()}" for f in files))
