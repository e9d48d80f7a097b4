"""Brokerage jobs: validated loads, integrity reports, positions and valuations.

The brokerage keeps investors (nested address, name and personal records),
securities (stocks and funds, funds with a nested family record) and holding
snapshots with typed-in share counts. The schema's rules (required fields,
value lists, keys, uniqueness, references and length limits) are checked by
the jobs here; positions are an upserted "latest snapshot wins" table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DecimalType, StringType, StructField, StructType,
                               TimestampNTZType)

from fathom.functions.scalars import SHARES_PATTERN, parse_decimal_text, trimmed_matches
from fathom.operators.integrity import (any_of, check_domain, check_foreign_key, check_lengths,
                                        check_not_null, check_primary_key, check_unique,
                                        flag_known, flag_repeated, outside_domain,
                                        reasons_column, too_long, validated_load)
from fathom.operators.stats import parse_and_total
from fathom.operators.upsert import LatestTable, latest_by_key
from fathom.session import scratch_path
from fathom.sources.tables import read_table

# Declared limits, in characters, of the investor record's text fields.
INVESTOR_LIMITS = [
    ("taxID", "taxID", 10),
    ("cAddress.streetName", "cAddress.streetName", 50),
    ("cAddress.cityName", "cAddress.cityName", 20),
    ("cAddress.zipCode", "cAddress.zipCode", 5),
    ("indvName.indvFirstName", "indvName.indvFirstName", 20),
    ("indvName.indvLastName", "indvName.indvLastName", 20),
    ("bizCompanyName", "bizCompanyName", 40),
]
# Typed holdings table: share counts stored as numbers.
HOLDING_TABLE = StructType([
    StructField("taxID", StringType()), StructField("ticker", StringType()),
    StructField("kind", StringType()), StructField("shares_num", DecimalType(38, 10)),
    StructField("recorded_at", TimestampNTZType())])
CLIENT_TYPES = ["I", "B"]
GENDERS = ["M", "F", "O"]
RATINGS = ["A", "B", "C", "D", "F"]
SECURITY_KINDS = ["S", "F"]


def investors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "investors")


def securities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "securities")


def holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdings")


# ---------------------------------------------------------------- validated loads

def investor_decisions(df: DataFrame) -> DataFrame:
    """Each investor row with its sorted list of broken rules."""
    flagged = flag_repeated(df, ["taxID"], "_repeated")
    rules = [
        ("taxID_null", F.col("taxID").isNull()),
        ("taxID_repeated", F.col("_repeated")),
        ("address_null", F.col("cAddress").isNull()),
        ("cType_domain", outside_domain("cType", CLIENT_TYPES)),
        ("gender_domain", outside_domain(F.col("indvInformation.indvGender"), GENDERS)),
        ("company_null", F.coalesce((F.col("cType") == "B") & F.col("bizCompanyName").isNull(),
                                    F.lit(False))),
        ("too_long", any_of([too_long(F.col(path), n) for _, path, n in INVESTOR_LIMITS])),
    ]
    return flagged.withColumn("reasons", reasons_column(rules)).drop("_repeated")


def _texts(*names: str) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


INVESTOR_TABLE = StructType([
    StructField("taxID", StringType()), StructField("cAddress", _texts("streetName", "cityName", "zipCode")),
    StructField("cType", StringType()), StructField("indvName", _texts("indvFirstName", "indvLastName")),
    StructField("indvInformation", StructType([StructField("indvDOB", DateType()), StructField("indvGender", StringType())])),
    StructField("bizCompanyName", StringType()), StructField("bizEstablishedDate", DateType())])


def investors_validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an investor batch into an empty typed table; reject rule-breaking rows with reasons."""
    raw = investors(spark, data_dir)
    base = scratch_path(spark, "investors-load")
    decided = validated_load(investor_decisions(raw), f"{base}/investors", f"{base}/quarantine",
                             INVESTOR_TABLE)
    return decided.select("taxID", "accepted", "reasons")


INVESTORS_VALIDATED_LOAD_SQL = """
WITH r AS (SELECT taxID FROM investors WHERE taxID IS NOT NULL GROUP BY taxID HAVING count(*) > 1),
d AS (
  SELECT i.taxID, list_sort(list_distinct(list_filter([
    CASE WHEN i.taxID IS NULL THEN 'taxID_null' END,
    CASE WHEN r.taxID IS NOT NULL THEN 'taxID_repeated' END,
    CASE WHEN i.cAddress IS NULL THEN 'address_null' END,
    CASE WHEN i.cType IS NOT NULL AND i.cType NOT IN ('I', 'B') THEN 'cType_domain' END,
    CASE WHEN i.indvInformation.indvGender IS NOT NULL AND i.indvInformation.indvGender NOT IN ('M', 'F', 'O') THEN 'gender_domain' END,
    CASE WHEN i.cType = 'B' AND i.bizCompanyName IS NULL THEN 'company_null' END,
    CASE WHEN coalesce(length(i.taxID) > 10, false) OR coalesce(length(i.cAddress.streetName) > 50, false)
           OR coalesce(length(i.cAddress.cityName) > 20, false) OR coalesce(length(i.cAddress.zipCode) > 5, false)
           OR coalesce(length(i.indvName.indvFirstName) > 20, false) OR coalesce(length(i.indvName.indvLastName) > 20, false)
           OR coalesce(length(i.bizCompanyName) > 40, false) THEN 'too_long' END
  ], lambda x: x IS NOT NULL))) AS reasons
  FROM investors i LEFT JOIN r ON i.taxID = r.taxID)
SELECT taxID, len(reasons) = 0 AS accepted, reasons FROM d
"""


def security_decisions(df: DataFrame) -> DataFrame:
    """Each securities row with its sorted list of broken rules."""
    flagged = flag_repeated(flag_repeated(df, ["ticker"], "_t_rep"), ["sName"], "_n_rep")
    kind = F.col("kind")
    long_checks = [
        (kind == "S") & too_long("ticker", 4),
        (kind == "F") & too_long("ticker", 10),
        too_long("sName", 40), too_long("prinBusiness", 22), too_long("prinObjective", 20),
        too_long(F.col("fundFamily.fFamilyID"), 10), too_long(F.col("fundFamily.familyName"), 40),
        too_long(F.col("fundFamily.familyAddress.streetName"), 50),
        too_long(F.col("fundFamily.familyAddress.cityName"), 20),
        too_long(F.col("fundFamily.familyAddress.zipCode"), 5),
    ]
    rules = [
        ("ticker_repeated", F.col("_t_rep")),
        ("name_repeated", F.col("_n_rep")),
        ("rating_domain", outside_domain("ratings", RATINGS)),
        ("too_long", F.coalesce(any_of(long_checks), F.lit(False))),
    ]
    return flagged.withColumn("reasons", reasons_column(rules)).drop("_t_rep", "_n_rep")


def securities_validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load securities into a typed table, rejecting key, uniqueness, domain and length breaks."""
    raw = securities(spark, data_dir)
    base = scratch_path(spark, "securities-load")
    decided = validated_load(security_decisions(raw), f"{base}/securities", f"{base}/quarantine",
                             raw.schema)
    return decided.select("ticker", "kind", "accepted", "reasons")


SECURITIES_VALIDATED_LOAD_SQL = """
WITH tr AS (SELECT ticker FROM securities WHERE ticker IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
nr AS (SELECT sName FROM securities WHERE sName IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
d AS (
  SELECT s.ticker, s.kind, list_sort(list_distinct(list_filter([
    CASE WHEN tr.ticker IS NOT NULL THEN 'ticker_repeated' END,
    CASE WHEN nr.sName IS NOT NULL THEN 'name_repeated' END,
    CASE WHEN s.ratings IS NOT NULL AND s.ratings NOT IN ('A', 'B', 'C', 'D', 'F') THEN 'rating_domain' END,
    CASE WHEN coalesce(s.kind = 'S' AND length(s.ticker) > 4, false)
           OR coalesce(s.kind = 'F' AND length(s.ticker) > 10, false)
           OR coalesce(length(s.sName) > 40, false) OR coalesce(length(s.prinBusiness) > 22, false)
           OR coalesce(length(s.prinObjective) > 20, false)
           OR coalesce(length(s.fundFamily.fFamilyID) > 10, false)
           OR coalesce(length(s.fundFamily.familyName) > 40, false)
           OR coalesce(length(s.fundFamily.familyAddress.streetName) > 50, false)
           OR coalesce(length(s.fundFamily.familyAddress.cityName) > 20, false)
           OR coalesce(length(s.fundFamily.familyAddress.zipCode) > 5, false) THEN 'too_long' END
  ], lambda x: x IS NOT NULL))) AS reasons
  FROM securities s LEFT JOIN tr ON s.ticker = tr.ticker LEFT JOIN nr ON s.sName = nr.sName)
SELECT ticker, kind, len(reasons) = 0 AS accepted, reasons FROM d
"""


def shares_are_valid() -> F.Column:
    """The typed-in share count is a number, and one that the tables can hold."""
    return trimmed_matches("shares", SHARES_PATTERN) & parse_decimal_text("shares").isNotNull()


def holding_decisions(h: DataFrame, inv: DataFrame, sec: DataFrame) -> DataFrame:
    """Each holding row with its parsed share count and sorted broken rules."""
    flagged = flag_known(h, "taxID", inv, "taxID", "_known_inv")
    flagged = flag_known(flagged, "ticker", sec, "ticker", "_known_sec")
    rules = [
        ("taxID_null", F.col("taxID").isNull()),
        ("unknown_investor", F.col("taxID").isNotNull() & ~F.col("_known_inv")),
        ("unknown_security", ~F.col("_known_sec")),
        ("shares_invalid", ~shares_are_valid()),
    ]
    return (flagged.withColumn("shares_num", parse_decimal_text("shares"))
                   .withColumn("reasons", reasons_column(rules))
                   .drop("_known_inv", "_known_sec"))


def holdings_validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate holding snapshots against investors and securities; parse share counts."""
    raw = holdings(spark, data_dir)
    decisions = holding_decisions(raw, investors(spark, data_dir), securities(spark, data_dir))
    base = scratch_path(spark, "holdings-load")
    decided = validated_load(decisions, f"{base}/holdings", f"{base}/quarantine", HOLDING_TABLE)
    return decided.select("taxID", "ticker", "recorded_at", "shares", "shares_num", "accepted",
                          "reasons")


HOLDINGS_VALIDATED_LOAD_SQL = r"""
WITH inv AS (SELECT DISTINCT taxID FROM investors WHERE taxID IS NOT NULL),
sec AS (SELECT DISTINCT ticker FROM securities WHERE ticker IS NOT NULL),
d AS (
  SELECT h.taxID, h.ticker, h.recorded_at, h.shares,
    CASE WHEN regexp_full_match(trim(h.shares), '[+-]?[0-9]+(\.[0-9]+)?')
         THEN CAST(ltrim(trim(h.shares), '+') AS DECIMAL(38,10)) END AS shares_num,
    list_sort(list_distinct(list_filter([
      CASE WHEN h.taxID IS NULL THEN 'taxID_null' END,
      CASE WHEN h.taxID IS NOT NULL AND inv.taxID IS NULL THEN 'unknown_investor' END,
      CASE WHEN sec.ticker IS NULL THEN 'unknown_security' END,
      CASE WHEN NOT coalesce(regexp_full_match(trim(h.shares), '[+-]?[0-9]+(\.[0-9]+)?'), false) THEN 'shares_invalid' END
    ], lambda x: x IS NOT NULL))) AS reasons
  FROM holdings h LEFT JOIN inv ON h.taxID = inv.taxID LEFT JOIN sec ON h.ticker = sec.ticker)
SELECT taxID, ticker, recorded_at, shares, shares_num, len(reasons) = 0 AS accepted, reasons FROM d
"""


# ---------------------------------------------------------------- integrity reports

def investor_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Investor rows missing the tax id or the whole address record."""
    return check_not_null(investors(spark, data_dir), ["taxID", "cAddress"], "taxID")


INVESTOR_REQUIRED_FIELDS_SQL = """
SELECT taxID, 'taxID' AS "column" FROM investors WHERE taxID IS NULL
UNION ALL
SELECT taxID, 'cAddress' FROM investors WHERE cAddress IS NULL
"""


def security_rating_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded values outside their allowed lists, in securities and investors."""
    sec = check_domain(securities(spark, data_dir), "securities", "ticker", [
        ("ratings", F.col("ratings"), RATINGS), ("kind", F.col("kind"), SECURITY_KINDS)])
    inv = check_domain(investors(spark, data_dir), "investors", "taxID", [
        ("cType", F.col("cType"), CLIENT_TYPES),
        ("indvGender", F.col("indvInformation.indvGender"), GENDERS)])
    return sec.unionByName(inv)


SECURITY_RATING_DOMAIN_SQL = """
SELECT 'securities' AS tbl, ticker AS row_key, 'ratings' AS field, ratings AS value FROM securities
 WHERE ratings IS NOT NULL AND ratings NOT IN ('A', 'B', 'C', 'D', 'F')
UNION ALL SELECT 'securities', ticker, 'kind', kind FROM securities WHERE kind IS NOT NULL AND kind NOT IN ('S', 'F')
UNION ALL SELECT 'investors', taxID, 'cType', cType FROM investors WHERE cType IS NOT NULL AND cType NOT IN ('I', 'B')
UNION ALL SELECT 'investors', taxID, 'indvGender', indvInformation.indvGender FROM investors
 WHERE indvInformation.indvGender IS NOT NULL AND indvInformation.indvGender NOT IN ('M', 'F', 'O')
"""


def holdings_latest_positions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid position per (taxID, ticker), reduced directly (no stored table)."""
    return latest_by_key(valid_positions(holdings(spark, data_dir)), ["taxID", "ticker"],
                         ["recorded_at", "shares"], ["kind", "shares", "recorded_at"])


def investor_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or repeated keys: taxID of investors, (taxID, ticker) of the latest positions."""
    inv = check_primary_key(investors(spark, data_dir), "investors", F.col("taxID"))
    pos = holdings_latest_positions_table(spark, data_dir)
    hk = check_primary_key(pos, "holdings", F.concat(F.col("taxID"), F.lit("|"), F.col("ticker")))
    return inv.unionByName(hk)


INVESTOR_KEY_VIOLATIONS_SQL = r"""
WITH v AS (
  SELECT taxID, ticker, recorded_at FROM holdings
  WHERE taxID IS NOT NULL AND regexp_full_match(trim(shares), '[+-]?[0-9]+(\.[0-9]+)?')),
pos AS (SELECT DISTINCT taxID, ticker FROM v)
SELECT 'investors' AS tbl, taxID AS key_value, count(*) AS rows,
       CASE WHEN taxID IS NULL THEN 'null' ELSE 'repeated' END AS reason
FROM investors GROUP BY taxID HAVING taxID IS NULL OR count(*) > 1
UNION ALL
SELECT 'holdings', taxID || '|' || ticker, count(*),
       CASE WHEN taxID || '|' || ticker IS NULL THEN 'null' ELSE 'repeated' END
FROM pos GROUP BY taxID || '|' || ticker HAVING taxID || '|' || ticker IS NULL OR count(*) > 1
"""


def security_name_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Security names carried by more than one security, with their tickers."""
    return check_unique(securities(spark, data_dir), "sName", "ticker", "tickers")


SECURITY_NAME_UNIQUE_SQL = """
SELECT sName, count(*) AS rows, list_sort(list(ticker)) AS tickers
FROM securities WHERE sName IS NOT NULL GROUP BY sName HAVING count(*) > 1
"""


def holdings_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdings referring to a missing investor or security, per distinct orphan value."""
    h = holdings(spark, data_dir)
    return (check_foreign_key(h, "taxID", investors(spark, data_dir), "taxID", "investor")
            .unionByName(check_foreign_key(h, "ticker", securities(spark, data_dir), "ticker",
                                           "security")))


HOLDINGS_ORPHANS_SQL = """
SELECT 'investor' AS reference, taxID AS value, count(*) AS rows FROM holdings
WHERE taxID IS NOT NULL AND taxID NOT IN (SELECT taxID FROM investors WHERE taxID IS NOT NULL) GROUP BY taxID
UNION ALL
SELECT 'security', ticker, count(*) FROM holdings
WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM securities WHERE ticker IS NOT NULL) GROUP BY ticker
"""


def investor_length_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Investor text fields longer than their declared limits."""
    limits = [(name, F.col(path), n) for name, path, n in INVESTOR_LIMITS] + [("cType", F.col("cType"), 1)]
    return check_lengths(investors(spark, data_dir), "taxID", limits)


INVESTOR_LENGTH_LIMITS_SQL = " UNION ALL ".join(
    f"SELECT taxID, '{name}' AS field, CAST(length({path}) AS INTEGER) AS length, "
    f"{n} AS max_length FROM investors WHERE length({path}) > {n}"
    for name, path, n in INVESTOR_LIMITS + [("cType", "cType", 1)])


def stock_price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current price of every distinct held ticker, as a keyed lookup of securities.

    The bulk lookup is a join against securities grouped by ticker; if a ticker
    ever had two securities rows the job fails instead of picking one. The same
    lookup is also registered as a SQL function ``stock_price(ticker)``.
    """
    sec = securities(spark, data_dir)
    register_price_function(spark, sec)
    tickers = holdings(spark, data_dir).where(F.col("ticker").isNotNull()).select("ticker").distinct()
    prices = sec.groupBy("ticker").agg(F.count(F.lit(1)).alias("_n"),
                                       F.first("currentPrice").alias("_price"))
    looked = tickers.join(prices, "ticker", "left")
    checked_price = (F.when(F.col("_n") > 1, F.raise_error(
                         F.concat(F.lit("ticker has more than one securities row: "), F.col("ticker"))))
                      .otherwise(F.col("_price")).cast("decimal(10,2)"))
    return looked.select("ticker", F.col("_n").isNotNull().alias("found"),
                         checked_price.alias("currentPrice"))


def register_price_function(spark: SparkSession, sec: DataFrame, name: str = "stock_price",
                            view: str = "fathom_securities") -> None:
    """Make ``name(ticker)`` callable from SQL: the ticker's current price, null
    when unknown; a ticker with two rows raises an error."""
    sec.select("ticker", "currentPrice").createOrReplaceTempView(view)
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(t STRING)
                  RETURNS DECIMAL(10,2)
                  RETURN SELECT currentPrice FROM {view} WHERE ticker = t""")


STOCK_PRICE_LOOKUP_SQL = """
SELECT h.ticker, s.ticker IS NOT NULL AS found, s.currentPrice
FROM (SELECT DISTINCT ticker FROM holdings WHERE ticker IS NOT NULL) h
LEFT JOIN securities s ON h.ticker = s.ticker
"""


# ---------------------------------------------------------------- positions

def position_is_valid() -> F.Column:
    """A holding row can update a position: tax id present and shares parse."""
    return F.col("taxID").isNotNull() & shares_are_valid()


def valid_positions(h: DataFrame) -> DataFrame:
    """Valid holding rows with their share count parsed."""
    return h.where(position_is_valid()).withColumn("shares", parse_decimal_text("shares"))


def positions_table(spark: SparkSession, path: str) -> LatestTable:
    """The positions table at ``path``: latest share count per (taxID, ticker)."""
    return LatestTable(spark, path, ["taxID", "ticker"], ["recorded_at", "shares"],
                       ["kind", "shares", "recorded_at"],
                       schema="taxID string, ticker string, kind string, shares decimal(38,10), "
                              "recorded_at timestamp_ntz")


def holdings_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all holding snapshots into a new positions table and return it."""
    table = positions_table(spark, scratch_path(spark, "positions"))
    table.merge(valid_positions(holdings(spark, data_dir)), batch_id=0)
    return table.read().select("taxID", "ticker", "kind", "shares", "recorded_at")


HOLDINGS_LATEST_POSITIONS_SQL = r"""
WITH v AS (
  SELECT taxID, ticker, kind, CAST(ltrim(trim(shares), '+') AS DECIMAL(38,10)) AS shares, recorded_at
  FROM holdings WHERE taxID IS NOT NULL AND regexp_full_match(trim(shares), '[+-]?[0-9]+(\.[0-9]+)?'))
SELECT taxID, ticker, kind, shares, recorded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY taxID, ticker ORDER BY recorded_at DESC, shares DESC, kind DESC) AS rn
  FROM v) WHERE rn = 1
"""


def holdings_position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (taxID, ticker) over valid snapshots: snapshot count, first and latest
    record time and the latest share count (the positions rule breaks ties)."""
    valid = valid_positions(holdings(spark, data_dir))
    return (valid.groupBy("taxID", "ticker")
                 .agg(F.count(F.lit(1)).alias("snapshots"),
                      F.min("recorded_at").alias("first_recorded_at"),
                      F.max(F.struct("recorded_at", "shares")).alias("_latest"))
                 .select("taxID", "ticker", "snapshots", "first_recorded_at",
                         F.col("_latest.recorded_at").alias("latest_recorded_at"),
                         F.col("_latest.shares").alias("latest_shares")))


HOLDINGS_POSITION_HISTORY_SQL = r"""
WITH v AS (
  SELECT taxID, ticker, CAST(ltrim(trim(shares), '+') AS DECIMAL(38,10)) AS shares, recorded_at
  FROM holdings WHERE taxID IS NOT NULL AND regexp_full_match(trim(shares), '[+-]?[0-9]+(\.[0-9]+)?'))
SELECT taxID, ticker, count(*) AS snapshots, min(recorded_at) AS first_recorded_at,
       max(recorded_at) AS latest_recorded_at,
       arg_max(shares, (recorded_at, shares)) AS latest_shares
FROM v GROUP BY taxID, ticker
"""


def security_monthly_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holders of each security and their shares at every month's end, from its first snapshot on.

    A position stays until a later snapshot replaces it. It is reduced to its last state of each
    month, and every state becomes two changes: one when it begins and one when the next replaces
    it. Changes are summed per ticker and month, and only those sums are accumulated over time.
    """
    month = F.trunc("recorded_at", "MM")
    valid = valid_positions(holdings(spark, data_dir)).select("taxID", "ticker", month.alias("month"), "recorded_at", "shares")
    states = (valid.groupBy("taxID", "ticker", "month").agg(F.max(F.struct("recorded_at", "shares")).alias("last"))
              .select("taxID", "ticker", "month", F.col("last.shares").alias("shares")))
    held = (F.col("shares") > 0).cast("bigint")
    until = F.lead("month").over(Window.partitionBy("taxID", "ticker").orderBy("month"))
    changes = (states.withColumn("until", until)
               .select("ticker", F.inline(F.array(
                   F.struct(F.col("month"), held.alias("holders"), F.col("shares")),
                   F.struct(F.col("until").alias("month"), (-held).alias("holders"), (-F.col("shares")).alias("shares")))))
               .where(F.col("month").isNotNull())
               .groupBy("ticker", "month").agg(F.sum("holders").alias("holders"), F.sum("shares").alias("shares")))
    final = valid.agg(F.max("month")).scalar()
    months = changes.groupBy("ticker").agg(F.min("month").alias("first")).select(
        "ticker", F.explode(F.sequence("first", final, F.expr("interval 1 month"))).alias("month"))
    so_far = Window.partitionBy("ticker").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (months.join(changes, ["ticker", "month"], "left")
            .select("ticker", F.last_day("month").alias("month_end"), F.sum("holders").over(so_far).alias("holders"),
                    F.sum("shares").over(so_far).alias("shares")))


SECURITY_MONTHLY_OWNERSHIP_SQL = r"""
WITH v AS (
  SELECT taxID, ticker, CAST(ltrim(trim(shares), '+') AS DECIMAL(38,10)) AS shares, recorded_at
  FROM holdings WHERE taxID IS NOT NULL AND regexp_full_match(trim(shares), '[+-]?[0-9]+(\.[0-9]+)?')),
m AS (SELECT ticker, CAST(unnest(generate_series(date_trunc('month', min(recorded_at)),
             (SELECT date_trunc('month', max(recorded_at)) FROM v), INTERVAL 1 MONTH)) AS DATE) AS month FROM v GROUP BY ticker),
s AS (SELECT m.ticker, m.month, v.taxID, arg_max(v.shares, (v.recorded_at, v.shares)) AS shares
      FROM m JOIN v ON v.ticker = m.ticker AND v.recorded_at < m.month + INTERVAL 1 MONTH GROUP BY ALL)
SELECT ticker, last_day(month) AS month_end, count(*) FILTER (WHERE shares > 0) AS holders,
       CAST(sum(shares) AS DECIMAL(38,10)) AS shares
FROM s GROUP BY ticker, month
"""


def holdings_share_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many share counts parse as whole numbers, their sum and mean, and how many are rejected."""
    return parse_and_total(holdings(spark, data_dir).select("shares"), "shares")


HOLDINGS_SHARE_TOTALS_SQL = """
WITH v AS (SELECT shares, coalesce(regexp_full_match(trim(shares), '[+-]?[0-9]+'), false) AS ok FROM holdings)
SELECT count(*) FILTER (WHERE ok) AS accepted,
       CAST(sum(CASE WHEN ok THEN CAST(ltrim(trim(shares), '+') AS DECIMAL(38,0)) END) AS DECIMAL(38,0)) AS total,
       CAST(sum(CASE WHEN ok THEN CAST(ltrim(trim(shares), '+') AS DECIMAL(38,0)) END) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE ok), 0) AS mean,
       count(*) FILTER (WHERE shares IS NOT NULL AND NOT ok) AS rejected
FROM v
"""


def portfolio_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of each investor's latest positions at current prices.

    Products of whole shares and of fractions are summed apart: each keeps all its decimals, and
    only the sum is rounded, half up.
    """
    pos = holdings_latest_positions_table(spark, data_dir)
    prices = (securities(spark, data_dir).where(F.col("currentPrice").isNotNull())
              .select("ticker", "currentPrice"))
    priced = pos.join(prices, "ticker", "left")
    known = (investors(spark, data_dir).where(F.col("taxID").isNotNull())
             .select("taxID").distinct().withColumn("known_investor", F.lit(True)))
    per_investor = priced.groupBy("taxID").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count("currentPrice").alias("priced_positions"),
        F.sum(F.floor("shares") * F.col("currentPrice")).alias("_whole"),
        F.sum((F.col("shares") - F.floor("shares")).cast("decimal(10,10)") * F.col("currentPrice")).alias("_part"))
    return (per_investor.join(known, "taxID", "left")
            .select("taxID", "positions", "priced_positions",
                    F.coalesce(F.col("_whole") + F.round("_part", 2), F.lit(0)).cast("decimal(38,2)").alias("value"),
                    F.coalesce(F.col("known_investor"), F.lit(False)).alias("known_investor")))


PORTFOLIO_VALUES_SQL = r"""
WITH v AS (
  SELECT taxID, ticker, kind, CAST(ltrim(trim(shares), '+') AS DECIMAL(38,10)) AS shares, recorded_at
  FROM holdings WHERE taxID IS NOT NULL AND regexp_full_match(trim(shares), '[+-]?[0-9]+(\.[0-9]+)?')),
pos AS (SELECT taxID, ticker, shares FROM (
  SELECT *, row_number() OVER (PARTITION BY taxID, ticker ORDER BY recorded_at DESC, shares DESC, kind DESC) AS rn
  FROM v) WHERE rn = 1),
inv AS (SELECT DISTINCT taxID FROM investors WHERE taxID IS NOT NULL)
SELECT p.taxID, count(*) AS positions, count(s.currentPrice) AS priced_positions,
       CAST(round(coalesce(sum(CAST(p.shares AS DOUBLE) * CAST(s.currentPrice AS DOUBLE)), 0), 2) AS DECIMAL(38,2)) AS value,
       bool_or(inv.taxID IS NOT NULL) AS known_investor
FROM pos p LEFT JOIN securities s ON p.ticker = s.ticker AND s.currentPrice IS NOT NULL
LEFT JOIN inv ON p.taxID = inv.taxID
GROUP BY p.taxID
"""


def investor_records_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested investor records as plain columns, plus the rebuilt name record."""
    df = investors(spark, data_dir)
    return df.select(
        "taxID", "cType",
        F.col("cAddress.streetName").alias("street"), F.col("cAddress.cityName").alias("city"),
        F.col("cAddress.zipCode").alias("zip"),
        F.col("indvName.indvFirstName").alias("first_name"),
        F.col("indvName.indvLastName").alias("last_name"),
        F.col("indvInformation.indvDOB").alias("dob"),
        F.col("indvInformation.indvGender").alias("gender"),
        F.col("bizCompanyName").alias("company"), F.col("bizEstablishedDate").alias("established"),
        F.when(F.col("indvName").isNotNull(),
               F.struct(F.col("indvName.indvFirstName").alias("first_name"),
                        F.col("indvName.indvLastName").alias("last_name"))).alias("full_name"))


INVESTOR_RECORDS_FLAT_SQL = """
SELECT taxID, cType, cAddress.streetName AS street, cAddress.cityName AS city, cAddress.zipCode AS zip,
       indvName.indvFirstName AS first_name, indvName.indvLastName AS last_name,
       indvInformation.indvDOB AS dob, indvInformation.indvGender AS gender,
       bizCompanyName AS company, bizEstablishedDate AS established,
       CASE WHEN indvName IS NOT NULL THEN {'first_name': indvName.indvFirstName, 'last_name': indvName.indvLastName} END AS full_name
FROM investors
"""
