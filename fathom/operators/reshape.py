"""Wide-to-long reshaping.

Melting is a per-row operation (``unpivot`` expands each row in place), so it
never shuffles; aligning two families of columns side by side is done the
same way, by exploding an array of per-row structs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.functions.scalars import split_get


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str] | None = None,
         var_name: str = "variable", value_name: str = "value",
         value_type: str = "double") -> DataFrame:
    """One row per input row and value column; missing values are kept as null.

    Value columns default to every column that is not an id. They are cast to
    one common type first (``value_type``; use ``string`` for mixed columns).
    """
    values = [c for c in (values or df.columns) if c not in ids]
    typed = df.select(*ids, *[F.col(f"`{c}`").cast(value_type).alias(c) for c in values])
    return typed.unpivot(list(ids), values, var_name, value_name)


def melt_split(df: DataFrame, ids: Sequence[str], values: Sequence[str], sep: str,
               names: Sequence[str], var_name: str = "variable",
               value_name: str = "value") -> DataFrame:
    """Melt, then split the column name on ``sep`` into fields ``names``
    (0-based items of the split; a missing item is null)."""
    long = melt(df, ids, values, var_name, value_name)
    return long.select(*long.columns,
                       *[split_get(var_name, sep, i).alias(n) for i, n in enumerate(names)])


def melt_prefix(df: DataFrame, ids: Sequence[str], values: Sequence[str], name: str,
                var_name: str = "variable", value_name: str = "value") -> DataFrame:
    """Melt, then take the first character of the column name as ``name``
    (null for an empty name)."""
    long = melt(df, ids, values, var_name, value_name)
    return long.withColumn(name, F.nullif(F.substring(var_name, 1, 1), F.lit("")))


def side_by_side(df: DataFrame, ids: Sequence[str], key_name: str,
                 families: dict[str, dict[str, str]]) -> DataFrame:
    """Align several column families on the row and a shared key.

    ``families`` maps an output column to ``{key value: source column}``; the
    result has one row per input row and key value, with each family's value
    (null when a family lacks that key).
    """
    keys = sorted({k for cols in families.values() for k in cols})
    items = [F.struct(F.lit(k).alias(key_name),
                      *[(F.col(f"`{cols[k]}`") if k in cols else F.lit(None)).alias(out)
                        for out, cols in families.items()])
             for k in keys]
    return (df.select(*ids, F.explode(F.array(*items)).alias("_s"))
              .select(*ids, "_s.*"))


def concat_rows(*frames: DataFrame) -> DataFrame:
    """Stack tables by column name, keeping repeats; a column missing from a
    table is null for its rows."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
