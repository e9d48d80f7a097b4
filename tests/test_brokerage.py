from pyspark.sql import functions as F

from fathom.plans import brokerage as B
from tests.conftest import assert_same_rows

SQL_CASES = [
    (B.investors_validated_load, B.INVESTORS_VALIDATED_LOAD_SQL),
    (B.securities_validated_load, B.SECURITIES_VALIDATED_LOAD_SQL),
    (B.holdings_validated_load, B.HOLDINGS_VALIDATED_LOAD_SQL),
    (B.investor_required_fields, B.INVESTOR_REQUIRED_FIELDS_SQL),
    (B.security_rating_domain, B.SECURITY_RATING_DOMAIN_SQL),
    (B.investor_key_violations, B.INVESTOR_KEY_VIOLATIONS_SQL),
    (B.security_name_unique, B.SECURITY_NAME_UNIQUE_SQL),
    (B.holdings_orphans, B.HOLDINGS_ORPHANS_SQL),
    (B.investor_length_limits, B.INVESTOR_LENGTH_LIMITS_SQL),
    (B.stock_price_lookup, B.STOCK_PRICE_LOOKUP_SQL),
    (B.holdings_latest_positions, B.HOLDINGS_LATEST_POSITIONS_SQL),
    (B.holdings_share_totals, B.HOLDINGS_SHARE_TOTALS_SQL),
    (B.investor_records_flat, B.INVESTOR_RECORDS_FLAT_SQL),
    (B.portfolio_values, B.PORTFOLIO_VALUES_SQL),
]


def test_brokerage_queries_match_sql(spark, mid_dir, odd_dir):
    for fn, sql in SQL_CASES:
        for d in (mid_dir, odd_dir):
            assert_same_rows(fn(spark, d), sql, d)


def test_share_parsing_examples(spark):
    df = spark.createDataFrame([(" 7 ",), ("+3",), ("1.5",), ("x",), (None,)], "shares string")
    from fathom.functions.scalars import WHOLE_NUMBER_PATTERN, trimmed_matches
    ok = [r[0] for r in df.select(trimmed_matches("shares", WHOLE_NUMBER_PATTERN)).collect()]
    assert ok == [True, True, False, False, False]


def test_positions_merge_is_order_free_and_idempotent(spark, tmp_path):
    rows = [("1", "AAA", "S", "10", "2021-01-01 00:00:00"),
            ("1", "AAA", "S", "5", "2021-03-01 00:00:00"),
            ("1", "AAA", "S", "7", "2021-03-01 00:00:00"),
            ("2", "BBB", "F", "3", "2021-02-01 00:00:00")]
    df = (spark.createDataFrame(rows, "taxID string, ticker string, kind string, shares string, t string")
          .withColumn("recorded_at", F.to_timestamp_ntz("t")).drop("t"))
    table = B.positions_table(spark, str(tmp_path / "pos"))
    table.merge(B.valid_positions(df.where("shares = '7'")), 1)
    table.merge(B.valid_positions(df), 2)
    table.merge(B.valid_positions(df.where("shares = '10'")), 3)
    table.merge(B.valid_positions(df.where("shares = '10'")), 3)
    got = {(r.taxID, r.ticker): float(r.shares) for r in table.read().collect()}
    assert got == {("1", "AAA"): 7.0, ("2", "BBB"): 3.0}


def test_price_function_callable_from_sql(spark, mid_dir):
    B.stock_price_lookup(spark, mid_dir).count()
    row = spark.sql("SELECT stock_price('KLVX') AS p, stock_price('ZZZZ') AS q").first()
    assert row.p is not None and row.q is None


def test_position_history_matches_sql(spark, mid_dir, odd_dir):
    for d in (mid_dir, odd_dir):
        assert_same_rows(B.holdings_position_history(spark, d), B.HOLDINGS_POSITION_HISTORY_SQL, d)


def test_positions_table_reads_empty_before_first_merge(spark, tmp_path):
    table = B.positions_table(spark, str(tmp_path / "none"))
    empty = table.read()
    assert empty.count() == 0 and empty.columns == ["taxID", "ticker", "kind", "shares", "recorded_at"]
