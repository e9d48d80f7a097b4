"""Counts that jobs report beside their rows, and exact share counts and values."""

from __future__ import annotations

from decimal import Decimal

from fathom.plans import brokerage, reviews


def report(spark, job):
    return {r.metric: r.value for r in spark.table(f"{job}_report").collect()}


def test_share_counts_too_long_for_the_table_are_invalid(spark):
    rows = spark.createDataFrame([("1", "9" * 29), ("2", "9" * 28), ("3", " +5.5 "), (None, "5"), ("4", "n/a")], "taxID string, shares string")
    assert {r.taxID: r.shares for r in brokerage.valid_positions(rows).collect()} == {"2": Decimal("9" * 28), "3": Decimal("5.5")}


def test_only_the_sum_of_values_is_rounded(spark, tmp_path):
    # Each product, 0.0000004 * 1.00, would vanish if it were rounded to six decimals.
    holdings = [("1", f"T{k}", "S", "0.0000004") for k in range(12500)]
    spark.createDataFrame(holdings, "taxID string, ticker string, kind string, shares string").selectExpr(
        "*", "timestamp_ntz'2021-01-01 00:00:00' recorded_at").write.parquet(str(tmp_path / "holdings.parquet"))
    spark.range(12500).selectExpr("concat('T', id) ticker", "cast(1 as decimal(10,2)) currentPrice").write.parquet(str(tmp_path / "securities.parquet"))
    spark.createDataFrame([("1",)], "taxID string").write.parquet(str(tmp_path / "investors.parquet"))
    assert brokerage.portfolio_values(spark, str(tmp_path)).first().value == Decimal("0.01")
