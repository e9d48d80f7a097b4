"""Schema profile of the portfolio's tables: columns, types, positions and sizes.

Column names and types come from each table's schema (metadata only); row
counts are computed by Spark, which answers them from Parquet footers without
reading column data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.sources.tables import PROJECT_TABLES, read_table


def schema_profile(spark: SparkSession, data_dir: str,
                   tables: tuple[str, ...] = PROJECT_TABLES) -> DataFrame:
    """One row per top-level column of each table with its type, position and the
    table's row and column counts."""
    columns, counts = [], None
    for name in tables:
        df = read_table(spark, data_dir, name)
        fields = df.schema.fields
        columns += [(name, i + 1, f.name, f.dataType.simpleString(), len(fields))
                    for i, f in enumerate(fields)]
        part = df.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("tbl"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    meta = spark.createDataFrame(columns, "tbl string, position int, column string, data_type string, "
                                          "columns int")
    return (meta.join(counts, "tbl")
                .select("tbl", "position", "column", "data_type", "rows", "columns"))
