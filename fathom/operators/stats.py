"""Summary statistics over whole tables.

The quantiles here are exact (linear interpolation at position ``p*(n-1)``)
and fully distributed: values are first counted per distinct value, the
distinct values are cut into ordered ranges by approximate split points, and
each range is ranked on its own. No task ever holds more than one range, so
a column dominated by one hot value, or with billions of distinct values,
still fits in executor memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fathom.functions.scalars import nan_to_null
from fathom.session import ensure_context_checkpoint_dir

QUARTILES = (0.25, 0.5, 0.75)

# Number of ordered ranges the distinct values of a column are cut into when
# ranking them. Each range is ranked by one task.
RANK_RANGES = 256

# Columns with at most this many distinct values get their quantiles from one
# frequency-weighted percentile aggregate (memory: one entry per distinct value).
INLINE_DISTINCT_LIMIT = 200_000


def to_long(df: DataFrame, cols: Sequence[str], value_type: str = "double",
            keep: Sequence[str] = ()) -> DataFrame:
    """Stack ``cols`` into ``(column, value)`` rows, NaN turned into null."""
    pairs = [F.struct(F.lit(c).alias("column"),
                      (nan_to_null(F.col(c).cast("double")) if value_type == "double"
                       else F.col(c).cast(value_type)).alias("value"))
             for c in cols]
    return (df.select(*keep, F.explode(F.array(*pairs)).alias("_kv"))
              .select(*keep, "_kv.column", "_kv.value"))


def value_counts_long(long: DataFrame) -> DataFrame:
    """Pre-aggregate ``(column, value)`` rows to one row per distinct non-null value."""
    return (long.where(F.col("value").isNotNull())
                .groupBy("column", "value").agg(F.count(F.lit(1)).alias("cnt")))


def exact_quantiles_long(long: DataFrame, probs: Sequence[float],
                         inline_limit: int = INLINE_DISTINCT_LIMIT) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per ``column``.

    Returns ``(column, p, quantile)`` rows, one per column and probability.
    Nulls are ignored; a column without values gives no rows.

    Values are first counted per distinct value and that (usually much
    smaller) table is checkpointed. Columns with at most ``inline_limit``
    distinct values are finished by ``percentile`` with the counts as
    frequencies, whose final merge holds one entry per distinct value; wider
    columns are ranked range by range so that no task holds a whole column.
    """
    ensure_context_checkpoint_dir(long.sparkSession)
    vc = value_counts_long(long).checkpoint(eager=True)
    widths = {r["column"]: r["distinct"] for r in
              vc.groupBy("column").agg(F.count(F.lit(1)).alias("distinct")).collect()}
    narrow = [c for c, w in widths.items() if w <= inline_limit]
    wide = [c for c, w in widths.items() if w > inline_limit]
    parts = []
    if narrow:
        prob_array = F.array(*[F.lit(float(p)) for p in probs])
        pct = F.percentile("value", prob_array, F.col("cnt"))
        inline = (vc.where(F.col("column").isin(*narrow)).groupBy("column").agg(pct.alias("_q"))
                    .select("column", F.posexplode("_q").alias("_i", "quantile"))
                    .select("column", F.element_at(prob_array, F.col("_i") + 1).alias("p"), "quantile"))
        parts.append(inline)
    if wide:
        parts.append(_ranked_quantiles(vc.where(F.col("column").isin(*wide)), probs, ["column"], True))
    if not parts:
        return long.sparkSession.createDataFrame([], "column string, p double, quantile double")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _maybe_broadcast(df: DataFrame, bounded: bool) -> DataFrame:
    return F.broadcast(df) if bounded else df


def _range_index(value: Column, points: Sequence[float], lo: int, hi: int) -> Column:
    """Number of ``points`` (sorted, distinct) strictly below ``value``, as a
    nested comparison tree of depth log2(len(points))."""
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(value <= F.lit(float(points[mid])), _range_index(value, points, lo, mid)) \
            .otherwise(_range_index(value, points, mid + 1, hi))


def _join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` where null equals null, keeping one copy of the keys."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(renamed[f"_r_{k}"])
    return left.join(renamed, cond).drop(*[f"_r_{k}" for k in keys])


def _ranked_quantiles(vc: DataFrame, probs: Sequence[float], keys: Sequence[str] = ("column",),
                      bounded: bool = True) -> DataFrame:
    """Exact quantiles from ``(keys..., value, cnt)`` rows, one value range per task.

    ``bounded`` says the number of groups is small and fixed (for example the
    columns of a table), so the per-group helper tables may be broadcast;
    otherwise they are joined like any other table.
    """
    keys = list(keys)
    split_probs = [i / RANK_RANGES for i in range(1, RANK_RANGES)]
    splits = (vc.groupBy(*keys)
                .agg(F.array_sort(F.array_distinct(
                    F.percentile_approx("value", split_probs, 10000))).alias("splits")))
    if bounded and keys == ["column"]:
        # Few groups: bring the split points (at most RANK_RANGES per column) to
        # the driver and find each value's range with a compiled binary search.
        per_column = {r["column"]: r["splits"] for r in splits.collect()}
        rng = None
        for column, points in per_column.items():
            tree = _range_index(F.col("value"), points, 0, len(points))
            rng = (F.when(F.col("column") == column, tree) if rng is None
                   else rng.when(F.col("column") == column, tree))
        ranged = vc.withColumn("rng", rng)
    else:
        # One row per group with at most RANK_RANGES split points.
        ranged = (_join_on_keys(vc, _maybe_broadcast(splits, bounded), keys)
                    .withColumn("rng", F.size(F.filter("splits", lambda s: s < F.col("value"))))
                    .drop("splits"))
    range_counts = ranged.groupBy(*keys, "rng").agg(F.sum("cnt").alias("rcnt"))
    by_range = Window.partitionBy(*keys).orderBy("rng")
    offsets = (range_counts
               .withColumn("offset", F.coalesce(
                   F.sum("rcnt").over(by_range.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
               .withColumn("n", F.sum("rcnt").over(Window.partitionBy(*keys))))
    within = Window.partitionBy(*keys, "rng").orderBy("value")
    ranked = (_join_on_keys(ranged, _maybe_broadcast(offsets.select(*keys, "rng", "offset", "n"),
                                                      bounded), [*keys, "rng"])
                    .withColumn("upto", F.col("offset") + F.sum("cnt").over(
                        within.rowsBetween(Window.unboundedPreceding, 0)))
                    .withColumn("from_rank", F.col("upto") - F.col("cnt")))
    targets = (offsets.select(*[F.col(k).alias(f"_t_{k}") for k in keys], "n").distinct()
                      .withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
                      .withColumn("pos", F.col("p") * (F.col("n") - 1))
                      .withColumn("lo", F.floor("pos"))
                      .withColumn("hi", F.ceil("pos")))
    lo_in = (F.col("lo") >= F.col("from_rank")) & (F.col("lo") < F.col("upto"))
    hi_in = (F.col("hi") >= F.col("from_rank")) & (F.col("hi") < F.col("upto"))
    # Each (group, p) target matches at most two value rows: an equi-join on the
    # group keys with a range condition. With bounded groups the target side
    # (groups x probabilities rows) is broadcast.
    same_group = F.lit(True)
    for k in keys:
        same_group = same_group & F.col(k).eqNullSafe(F.col(f"_t_{k}"))
    hits = (ranked.select(*keys, "value", "from_rank", "upto")
                  .join(_maybe_broadcast(targets, bounded), same_group & (lo_in | hi_in)))
    picked = (hits.groupBy(*keys, "p", "pos", "lo")
                  .agg(F.max(F.when(lo_in, F.col("value"))).alias("v_lo"),
                       F.max(F.when(hi_in, F.col("value"))).alias("v_hi")))
    return picked.select(
        *keys, "p",
        (F.col("v_lo") + (F.col("pos") - F.col("lo")) * (F.col("v_hi") - F.col("v_lo")))
        .alias("quantile"))


def grouped_exact_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                            probs: Sequence[float],
                            inline_limit: int = INLINE_DISTINCT_LIMIT) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group of ``keys``.

    Returns ``(keys..., p, quantile)`` rows; null and NaN values are ignored and
    null keys form their own groups. Values are counted per (group, value) and
    checkpointed. When no group has more than ``inline_limit`` distinct values
    a single frequency-weighted ``percentile`` aggregate finishes the job;
    otherwise narrow groups still do, and wide groups are ranked range by range.
    The number of groups is not assumed to be small: nothing per group is
    collected to the driver or broadcast.
    """
    keys = list(keys)
    ensure_context_checkpoint_dir(df.sparkSession)
    v = nan_to_null(F.col(value).cast("double"))
    vc = (df.select(*keys, v.alias("value")).where(F.col("value").isNotNull())
            .groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("cnt"))
            .checkpoint(eager=True))
    widths = vc.groupBy(*keys).agg(F.count(F.lit(1)).alias("_distinct"))
    widest = widths.agg(F.max("_distinct")).first()[0] or 0
    prob_array = F.array(*[F.lit(float(p)) for p in probs])

    def inline(rows: DataFrame) -> DataFrame:
        return (rows.groupBy(*keys).agg(F.percentile("value", prob_array, F.col("cnt")).alias("_q"))
                    .select(*keys, F.posexplode("_q").alias("_i", "quantile"))
                    .select(*keys, F.element_at(prob_array, F.col("_i") + 1).alias("p"), "quantile"))

    if widest <= inline_limit:
        return inline(vc)
    flagged = _join_on_keys(vc, widths, keys)
    narrow = inline(flagged.where(F.col("_distinct") <= inline_limit).drop("_distinct"))
    wide = _ranked_quantiles(flagged.where(F.col("_distinct") > inline_limit).drop("_distinct"),
                             probs, keys, bounded=False)
    return narrow.unionByName(wide)


def quantile_columns(long: DataFrame, probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Exact quantiles as one row per column with one field per probability."""
    q = exact_quantiles_long(long, probs)
    return (q.groupBy("column")
             .pivot("p", [float(p) for p in probs])
             .agg(F.first("quantile"))
             .toDF("column", *names))


def named_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row (column) per name, to join figures to that columns without values lack."""
    return df.sparkSession.createDataFrame([(c,) for c in cols], "column string")


def describe_numeric(df: DataFrame, cols: Sequence[str],
                     probs: Sequence[float] = QUARTILES,
                     quantile_names: Sequence[str] = ("q25", "q50", "q75")) -> DataFrame:
    """Count, mean, sample standard deviation, min, exact quartiles and max per column.

    NaN counts as missing. ``stddev`` is null when a column has fewer than two
    values. Output has one row per input column; one without values has n = 0.
    """
    long = to_long(df, cols).where(F.col("value").isNotNull())
    moments = long.groupBy("column").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"))
    qs = quantile_columns(long, probs, quantile_names)
    out = (named_columns(df, cols).join(moments, "column", "left").fillna(0, ["n"])
                  .join(qs, "column", "left")
                  .withColumn("stddev", F.when(F.col("n") >= 2, F.col("stddev"))))
    return out.select("column", "n", "mean", "stddev", "min", *quantile_names, "max")


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows, distinct values (null counted as one value) and nulls per column.

    Values are compared in their text form after a per-column pre-aggregation,
    so the work is two aggregations whatever the number of columns.
    """
    long = to_long(df, cols, value_type="string")
    per_value = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("cnt"))
    return per_value.groupBy("column").agg(
        F.sum("cnt").alias("rows"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("cnt"))), F.lit(0)).alias("nulls"))


def distinct_count(df: DataFrame, col: str) -> int:
    """Exact number of distinct values of ``col``, counting null as a value."""
    return df.select(col).distinct().count()


def column_extrema(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.min(col).alias("min"), F.max(col).alias("max"))


def mean_stddev(df: DataFrame, col: str, decimals: int = 1) -> DataFrame:
    """Mean rounded half to even and sample standard deviation."""
    return df.agg(F.bround(F.avg(col), decimals).alias("mean"),
                  F.stddev_samp(col).alias("stddev"))


def group_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per group; null keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def group_count_non_null(df: DataFrame, keys: Sequence[str], col: str, name: str) -> DataFrame:
    """Non-null values of ``col`` per group; rows with a null key are left out."""
    return (df.where(_all_not_null(keys)).groupBy(*keys)
              .agg(F.count(col).alias(name)))


def group_sum(df: DataFrame, keys: Sequence[str], col: str, name: str) -> DataFrame:
    """Sum per group with nulls as 0; rows with a null key are left out."""
    return (df.where(_all_not_null(keys)).groupBy(*keys)
              .agg(F.coalesce(F.sum(col), F.lit(0)).alias(name)))


def group_mean(df: DataFrame, keys: Sequence[str], col: str, name: str) -> DataFrame:
    """Mean per group ignoring nulls; rows with a null key are left out."""
    return (df.where(_all_not_null(keys)).groupBy(*keys)
              .agg(F.avg(col).alias(name)))


def _all_not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The distinct values of ``col`` (null included if present)."""
    return df.select(col).distinct()


def value_shares(df: DataFrame, col: str, decimals: int = 1) -> DataFrame:
    """Frequency of each non-null value with its percentage of all non-null
    values (rounded half away from zero) and a rank, largest first."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    # Both windows run over the aggregated values, one row per distinct value.
    total = F.sum("count").over(Window.partitionBy())
    ranked = Window.orderBy(F.col("count").desc(), F.col(col).asc())
    return counts.select(col, "count",
                         F.round(F.col("count") * 100.0 / total, decimals).alias("pct"),
                         F.row_number().over(ranked).alias("rank"))


def bounding_box(df: DataFrame, lon: str, lat: str, group: str | None = None) -> DataFrame:
    """Minimum and maximum of both coordinates, overall or per group."""
    aggs = [F.count(F.lit(1)).alias("rows"),
            F.min(lon).alias("min_lon"), F.max(lon).alias("max_lon"),
            F.min(lat).alias("min_lat"), F.max(lat).alias("max_lat")]
    return df.groupBy(group).agg(*aggs) if group else df.agg(*aggs)


def parse_and_total(df: DataFrame, col: str) -> DataFrame:
    """Count, sum and mean of the values of a text column that are whole numbers
    (optional sign, digits, surrounding white space allowed), and the number of
    non-null values rejected."""
    from fathom.functions.scalars import WHOLE_NUMBER_PATTERN, parse_decimal_text, trimmed_matches
    ok = trimmed_matches(col, WHOLE_NUMBER_PATTERN)
    value = parse_decimal_text(col, WHOLE_NUMBER_PATTERN, "decimal(38,0)")
    agg = df.agg(F.count_if(ok).alias("accepted"),
                 F.sum(value).cast("decimal(38,0)").alias("total"),
                 F.count_if(F.col(col).isNotNull() & ~ok).alias("rejected"))
    return agg.select("accepted", "total",
                      F.try_divide(F.col("total").cast("double"), F.col("accepted")).alias("mean"),
                      "rejected")
