"""Loading the linked brokerage tables: clients, securities, fund families and portfolios.

Parents are loaded before their children, and a row whose parent was not loaded is quarantined
with the reason. Every decision is one aggregation or join, so no key is checked row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.operators.integrity import flag_known, reasons_column, validated_load
from fathom.plans import brokerage
from fathom.session import ensure_context_checkpoint_dir, scratch_path

_ADDRESS = "struct<streetName:string,cityName:string,zipCode:string>"
# Columns of the eight tables, with the expression that each is loaded from.
TABLES = {
    "client": {"taxID": "taxID", "cType": "cType", "cAddress": "cAddress"},
    "individual": {"taxID": "taxID", "firstName": "indvName.indvFirstName", "lastName": "indvName.indvLastName",
                   "dob": "indvInformation.indvDOB", "gender": "indvInformation.indvGender"},
    "business": {"taxID": "taxID", "companyName": "bizCompanyName", "established": "bizEstablishedDate"},
    "fund_family": {"fFamilyID": "fFamilyID", "familyName": "record.familyName", "familyAddress": "record.familyAddress"},
    "stock": {"ticker": "ticker", "sName": "sName", "ratings": "ratings", "prinBusiness": "prinBusiness",
              "currentPrice": "currentPrice", "annualHigh": "annualHigh", "annualLow": "annualLow"},
    "mutual_fund": {"ticker": "ticker", "sName": "sName", "fFamilyID": "fundFamily.fFamilyID", "prinObjective": "prinObjective",
                    "currentPrice": "currentPrice", "oneYearReturn": "oneYearReturn", "fiveYearReturn": "fiveYearReturn",
                    "percentYield": "percentYield"},
    "stock_portfolio": {"taxID": "taxID", "ticker": "ticker", "shares": "shares", "recordedAt": "recorded_at"},
    "mutual_fund_portfolio": {"taxID": "taxID", "ticker": "ticker", "shares": "shares", "recordedAt": "recorded_at"},
}
# Types of the columns that are not text.
TYPES = {"cAddress": _ADDRESS, "familyAddress": _ADDRESS, "dob": "date", "established": "date",
         "currentPrice": "decimal(10,2)", "annualHigh": "decimal(10,2)", "annualLow": "decimal(10,2)",
         "percentYield": "decimal(10,2)", "oneYearReturn": "decimal(38,10)", "fiveYearReturn": "decimal(38,10)",
         "shares": "decimal(38,10)", "recordedAt": "timestamp_ntz"}
KEYS = {"fund_family": ["fFamilyID"], "stock": ["ticker"], "mutual_fund": ["ticker"],
        "stock_portfolio": ["taxID", "ticker"], "mutual_fund_portfolio": ["taxID", "ticker"]}


class BrokerageLoad:
    """The eight tables and the quarantine of one load, below one new folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write `rows` as the typed table `name` and return it read back."""
        typed = rows.select(*[F.col(source).cast(TYPES.get(column, "string")).alias(column)
                              for column, source in TABLES[name].items()])
        typed.write.parquet(f"{self.folder}/{name}")
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        schema = ", ".join(f"{column} {TYPES.get(column, 'string')}" for column in TABLES[name])
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")

    def refuse(self, source: str, rows: DataFrame) -> None:
        """Quarantine `rows`, which carry their `reasons`."""
        rows.write.parquet(f"{self.folder}/quarantine/{source}")

    def keys(self) -> DataFrame:
        """One row (tbl, key1, key2) per loaded row."""
        found = None
        for name in TABLES:
            key = KEYS.get(name, ["taxID"])
            part = self.read(name).select(F.lit(name).alias("tbl"), F.col(key[0]).alias("key1"),
                                          (F.col(key[1]) if len(key) > 1 else F.lit(None).cast("string")).alias("key2"))
            found = part if found is None else found.unionByName(part)
        return found


def load_tables(investors: DataFrame, securities: DataFrame, positions: DataFrame, folder: str) -> BrokerageLoad:
    """Load the linked tables into the new folder `folder`.

    Investors and securities pass the rules of their own loads first. A fund family whose ID comes
    with differing records is not loaded, nor are its funds. A position needs a loaded client and a
    loaded security.
    """
    spark = investors.sparkSession
    ensure_context_checkpoint_dir(spark)
    load = BrokerageLoad(spark, folder)
    people = validated_load(brokerage.investor_decisions(investors), f"{folder}/accepted/investors",
                            f"{folder}/quarantine/investors", investors.schema).where("accepted")
    client = load.write("client", people)
    load.write("individual", people.where("cType = 'I'"))
    load.write("business", people.where("cType = 'B'"))

    listed = validated_load(brokerage.security_decisions(securities), f"{folder}/accepted/securities",
                            f"{folder}/quarantine/securities", securities.schema).where("accepted")
    stock = load.write("stock", listed.where("kind = 'S'"))
    funds = listed.where("kind = 'F'").drop("reasons")
    families = (funds.where("fundFamily.fFamilyID is not null").groupBy(F.col("fundFamily.fFamilyID").alias("fFamilyID"))
                .agg(F.min("fundFamily").alias("record"), F.max("fundFamily").alias("other")))
    family = load.write("fund_family", families.where("record <=> other"))
    load.refuse("fund_families", families.where("not record <=> other")
                .select("fFamilyID", F.array(F.lit("records_differ")).alias("reasons")))
    funds = flag_known(funds.withColumn("fFamilyID", F.col("fundFamily.fFamilyID")), "fFamilyID", family, "fFamilyID", "_loaded")
    orphan = F.col("fFamilyID").isNotNull() & ~F.col("_loaded")
    fund = load.write("mutual_fund", funds.where(~orphan))
    load.refuse("mutual_funds", funds.where(orphan).select("ticker", "fFamilyID", F.array(F.lit("family_not_loaded")).alias("reasons")))

    held = positions.select("taxID", "ticker", "shares", "recorded_at")
    for parent, key, flag in ((client, "taxID", "_client"), (stock, "ticker", "_stock"), (fund, "ticker", "_fund")):
        held = flag_known(held, key, parent, key, flag)
    held = held.withColumn("reasons", reasons_column([
        ("client_not_loaded", ~F.col("_client")), ("security_not_loaded", ~(F.col("_stock") | F.col("_fund")))])).checkpoint()
    kept = held.where(F.size("reasons") == 0)
    load.write("stock_portfolio", kept.where("_stock"))
    load.write("mutual_fund_portfolio", kept.where("_fund"))
    load.refuse("positions", held.where(F.size("reasons") > 0).select("taxID", "ticker", "shares", "recorded_at", "reasons"))
    return load


def brokerage_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load investors, securities and latest positions into the eight linked tables; the keys loaded."""
    return load_tables(brokerage.investors(spark, data_dir), brokerage.securities(spark, data_dir),
                       brokerage.holdings_latest_positions_table(spark, data_dir),
                       scratch_path(spark, "brokerage")).keys()


BROKERAGE_SCHEMA_LOAD_SQL = f"""
WITH client AS (SELECT i.taxID, i.cType FROM investors i JOIN ({brokerage.INVESTORS_VALIDATED_LOAD_SQL}) a
                ON i.taxID = a.taxID WHERE a.accepted),
sec AS (SELECT s.* FROM securities s JOIN ({brokerage.SECURITIES_VALIDATED_LOAD_SQL}) a ON s.ticker = a.ticker WHERE a.accepted),
stock AS (SELECT ticker FROM sec WHERE kind = 'S'),
family AS (SELECT fundFamily.fFamilyID AS id FROM sec WHERE kind = 'F' AND fundFamily.fFamilyID IS NOT NULL
           GROUP BY 1 HAVING count(DISTINCT CAST(fundFamily AS VARCHAR)) = 1),
fund AS (SELECT ticker FROM sec WHERE kind = 'F' AND (fundFamily.fFamilyID IS NULL OR fundFamily.fFamilyID IN (SELECT id FROM family))),
held AS (SELECT taxID, ticker FROM ({brokerage.HOLDINGS_LATEST_POSITIONS_SQL}) WHERE taxID IN (SELECT taxID FROM client))
SELECT 'client' AS tbl, taxID AS key1, CAST(NULL AS VARCHAR) AS key2 FROM client
UNION ALL SELECT CASE cType WHEN 'I' THEN 'individual' ELSE 'business' END, taxID, NULL FROM client WHERE cType IN ('I', 'B')
UNION ALL SELECT 'fund_family', id, NULL FROM family
UNION ALL SELECT 'stock', ticker, NULL FROM stock
UNION ALL SELECT 'mutual_fund', ticker, NULL FROM fund
UNION ALL SELECT 'stock_portfolio', taxID, ticker FROM held WHERE ticker IN (SELECT ticker FROM stock)
UNION ALL SELECT 'mutual_fund_portfolio', taxID, ticker FROM held WHERE ticker IN (SELECT ticker FROM fund)
"""
