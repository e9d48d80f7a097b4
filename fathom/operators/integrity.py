"""Integrity rules as jobs that return the violating rows.

Parquet tables cannot enforce NOT NULL, CHECK, PRIMARY KEY or FOREIGN KEY
clauses, so each rule is a query. Rules that depend on other rows (repeated
keys, references) aggregate or join by key: repeated keys are found with a
partially aggregated count, and references with a join against the distinct
parent keys, so neither ever gathers one key's rows into a single task.

``validated_load`` folds any set of rules into a sorted ``reasons`` array per
row and writes accepted rows to the target table and the rest, with their
reasons, to a quarantine table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fathom.functions.scalars import col_of
from fathom.session import ensure_context_checkpoint_dir
from fathom.sources.files import typed_table_append


def too_long(c: str | Column, limit: int) -> Column:
    """True when a string has more than ``limit`` characters; null passes."""
    return F.coalesce(F.length(col_of(c)) > F.lit(limit), F.lit(False))


def outside_domain(c: str | Column, allowed: Sequence[str]) -> Column:
    """True when a value is present and not exactly one of ``allowed``; null passes."""
    c = col_of(c)
    return c.isNotNull() & ~c.isin(*allowed)


def any_of(conds: Sequence[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def reasons_column(rules: Sequence[tuple[str, Column]]) -> Column:
    """Distinct, ascending reason names of the rules a row breaks (empty if none)."""
    tags = [F.when(cond, F.lit(name)) for name, cond in rules]
    return F.array_sort(F.array_distinct(F.filter(F.array(*tags), lambda x: x.isNotNull())))


def _cut(keys: DataFrame) -> DataFrame:
    """Checkpoint aggregated keys, so that a join on them shuffles both sides afresh:
    only then can adaptive execution split the rows of a hot key over several tasks."""
    ensure_context_checkpoint_dir(keys.sparkSession)
    return keys.checkpoint(eager=True)


def flag_repeated(df: DataFrame, keys: Sequence[str], flag: str) -> DataFrame:
    """Add boolean ``flag``: the (non-null) key occurs on more than one row.

    Counts are partially aggregated per key, only the repeated keys are kept,
    and those are joined back; adaptive execution broadcasts them when they
    turn out small and splits skewed partitions otherwise.
    """
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    repeated = (df.where(not_null).groupBy(*keys).count()
                  .where(F.col("count") > 1).select(*keys).withColumn(flag, F.lit(True)))
    repeated = _cut(repeated)
    return (df.join(repeated, list(keys), "left")
              .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def flag_known(df: DataFrame, key: str, parent: DataFrame, parent_key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: ``key`` equals some non-null ``parent_key`` value."""
    keys = (parent.where(F.col(parent_key).isNotNull()).select(F.col(parent_key).alias(key))
                  .distinct().withColumn(flag, F.lit(True)))
    keys = _cut(keys)
    return (df.join(keys, key, "left")
              .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def check_not_null(df: DataFrame, cols: Sequence[str], key: str) -> DataFrame:
    """One row per (row, required column that is null) with the row's key."""
    hits = [F.when(F.col(c).isNull(), F.lit(c)) for c in cols]
    return (df.select(F.col(key), F.explode(F.filter(F.array(*hits), lambda x: x.isNotNull()))
                      .alias("column")))


def check_domain(df: DataFrame, table: str, key: str,
                 rules: Sequence[tuple[str, Column, Sequence[str]]]) -> DataFrame:
    """One row per (row, rule) whose value lies outside its allowed list.

    ``rules`` holds ``(field name, value column, allowed values)``.
    """
    items = [F.when(outside_domain(value, allowed),
                    F.struct(F.lit(field).alias("field"), value.cast("string").alias("value")))
             for field, value, allowed in rules]
    return (df.select(F.lit(table).alias("tbl"), F.col(key).cast("string").alias("row_key"),
                      F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("v"))
              .select("tbl", "row_key", "v.field", "v.value"))


def check_primary_key(df: DataFrame, table: str, key_value: Column) -> DataFrame:
    """Key values that are null (all such rows counted together) or repeated."""
    counted = df.groupBy(key_value.alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
    return (counted.where(F.col("key_value").isNull() | (F.col("rows") > 1))
                   .select(F.lit(table).alias("tbl"), "key_value", "rows",
                           F.when(F.col("key_value").isNull(), "null").otherwise("repeated")
                           .alias("reason")))


def check_unique(df: DataFrame, col: str, carry: str, carry_name: str) -> DataFrame:
    """Non-null values of ``col`` held by more than one row, with the sorted
    ``carry`` values of those rows."""
    held = df.where(F.col(col).isNotNull())
    repeated = held.groupBy(col).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    return (held.join(repeated, col).groupBy(col, "rows")
                .agg(F.array_sort(F.collect_list(carry)).alias(carry_name)))


def check_foreign_key(child: DataFrame, key: str, parent: DataFrame, parent_key: str,
                      reference: str) -> DataFrame:
    """Distinct orphan values of ``key`` (non-null, with no parent) and their row counts."""
    parent_keys = parent.where(F.col(parent_key).isNotNull()).select(
        F.col(parent_key).alias(key)).distinct()
    counted = child.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return (counted.join(parent_keys, key, "left_anti")
                   .select(F.lit(reference).alias("reference"), F.col(key).alias("value"), "rows"))


def check_lengths(df: DataFrame, key: str, limits: Sequence[tuple[str, Column, int]]) -> DataFrame:
    """One row per (row, field) longer than its limit in characters; null passes."""
    items = [F.when(too_long(value, limit),
                    F.struct(F.lit(field).alias("field"), F.length(value).alias("length"),
                             F.lit(limit).alias("max_length")))
             for field, value, limit in limits]
    return (df.select(F.col(key), F.explode(F.filter(F.array(*items), lambda x: x.isNotNull()))
                      .alias("v"))
              .select(key, "v.field", "v.length", "v.max_length"))


def validated_load(decisions: DataFrame, target: str, quarantine: str,
                   target_schema: StructType, mode: str = "append") -> DataFrame:
    """Append accepted rows to the typed table ``target`` and rejected rows with
    their reasons to ``quarantine``; return the decisions with ``accepted``.

    ``decisions`` must carry a ``reasons`` array column and the target's columns
    (by name). The decisions are checkpointed once, so both writes and the
    returned table see the same rows even if an executor is lost meanwhile.
    """
    ensure_context_checkpoint_dir(decisions.sparkSession)
    decided = decisions.withColumn("accepted", F.size("reasons") == 0).checkpoint(eager=True)
    typed_table_append(decided.where("accepted").select(*[f.name for f in target_schema.fields]),
                       target, target_schema, mode)
    decided.where(~F.col("accepted")).write.mode(mode).parquet(quarantine)
    return decided
