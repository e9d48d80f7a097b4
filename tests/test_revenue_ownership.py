"""Fair comparisons, estimated revenue, month-end ownership and the linked brokerage tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fathom.plans import brokerage, brokerage_tables, flights, trips
from tests.conftest import assert_same_rows

JOBS = [(flights.flight_carrier_expected_lateness, flights.FLIGHT_CARRIER_EXPECTED_LATENESS_SQL),
        (brokerage.security_monthly_ownership, brokerage.SECURITY_MONTHLY_OWNERSHIP_SQL),
        (trips.trips_revenue_report, trips.TRIPS_REVENUE_REPORT_SQL),
        (brokerage_tables.brokerage_schema_load, brokerage_tables.BROKERAGE_SCHEMA_LOAD_SQL)]


@pytest.mark.parametrize("job,sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_equal_to_sql(spark, small_dir, odd_dir, job, sql):
    for folder in (small_dir, odd_dir):
        assert_same_rows(job(spark, folder), sql, folder)


def test_positions_last_through_months_without_snapshots(spark, tmp_path):
    rows = [("1", "A", "5", "2021-01-10"), ("1", "A", "7", "2021-01-31"), ("2", "A", "-1", "2021-02-01"),
            ("1", "A", "0", "2021-04-01"), ("1", "B", "2.5", "2021-03-31"), ("1", "C", "n/a", "2021-06-01")]
    spark.createDataFrame([(t, k, "S", n, dt.datetime.fromisoformat(day)) for t, k, n, day in rows * 2],
                          "taxID string, ticker string, kind string, shares string, recorded_at timestamp_ntz"
                          ).write.parquet(str(tmp_path / "holdings.parquet"))
    got = {(r.ticker, str(r.month_end)): (r.holders, r.shares) for r in brokerage.security_monthly_ownership(spark, str(tmp_path)).collect()}
    assert got == {("A", "2021-01-31"): (1, 7), ("A", "2021-02-28"): (1, 6), ("A", "2021-03-31"): (1, 6),
                   ("A", "2021-04-30"): (0, -1), ("B", "2021-03-31"): (1, Decimal("2.5")), ("B", "2021-04-30"): (1, Decimal("2.5"))}


def test_fares_are_estimated_only_from_two_distances(spark, tmp_path):
    def report(name, rows):
        folder = tmp_path / name
        spark.createDataFrame(rows, "trip_id long, source_file string, base string, distance_traveled double, fare double"
                              ).write.parquet(str(folder / "trips.parquet"))
        return {r.base: tuple(r)[2:] for r in trips.trips_revenue_report(spark, str(folder)).collect()}

    nan = float("nan")
    known = [(1, "a", "x", 1.0, 3.0), (2, "a", "x", 2.0, 5.0), (2, "a", "x", 2.0, 5.0), (3, "a", None, nan, 4.0)]
    missing = [(4, "b", "y", 10.0, nan), (5, "b", "y", float("inf"), None), (6, "b", "y", -1.0, None)]
    assert report("two", known + missing) == {"x": (2, 2, 0, 8, 0), None: (1, 1, 0, 4, 0), "y": (3, 0, 2, 0, 20)}
    assert report("one", known[:1] + missing) == {"x": (1, 1, 0, 3, 0), "y": (3, 0, 0, 0, 0)}


def test_rows_without_a_loaded_parent_are_quarantined(spark, odd_dir, tmp_path):
    def row(ticker, family, name):
        return (ticker, "F", "fund " + ticker, (family, name, None))

    # Made-up funds: the two records of family 2 differ.
    funds = spark.createDataFrame([row("F1", "1", "one"), row("F2", "2", "two"), row("F3", "2", "other"), row("F4", None, None)],
                                  "ticker string, kind string, sName string, fundFamily struct<fFamilyID:string,familyName:string,"
                                  "familyAddress:struct<streetName:string,cityName:string,zipCode:string>>")
    every = brokerage.securities(spark, odd_dir).limit(0).unionByName(funds, allowMissingColumns=True)
    people = brokerage.investors(spark, odd_dir).limit(0).unionByName(
        spark.createDataFrame([("9", "I", ("s", "c", "1"))], "taxID string, cType string, "
                              "cAddress struct<streetName:string,cityName:string,zipCode:string>"), allowMissingColumns=True)
    held = spark.sql("select * from values ('9', 'F1'), ('9', 'F2'), ('8', 'F1') t(taxID, ticker)").selectExpr(
        "*", "cast(1 as decimal(38,10)) shares", "timestamp_ntz'2021-01-01 00:00:00' recorded_at")
    load = brokerage_tables.load_tables(people, every, held, str(tmp_path / "load"))
    keys = {(r.tbl, r.key1, r.key2) for r in load.keys().collect()}
    assert keys == {("client", "9", None), ("individual", "9", None), ("fund_family", "1", None), ("mutual_fund", "F1", None),
                    ("mutual_fund", "F4", None), ("mutual_fund_portfolio", "9", "F1")}
    refused = spark.read.parquet(f"{load.folder}/quarantine/positions").collect()
    assert {(r.taxID, r.ticker, *r.reasons) for r in refused} == {("9", "F2", "security_not_loaded"), ("8", "F1", "client_not_loaded")}
