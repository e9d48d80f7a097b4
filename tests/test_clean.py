from fathom.functions.scalars import epoch_seconds_to_timestamp
from fathom.operators.stats import describe_numeric
from fathom.plans.outbreaks import outbreak_cumulative_by_region
from fathom.sources.tables import table_version


def test_columns_without_values_are_described(spark):
    df = spark.createDataFrame([(1.0, None), (3.0, None)], "a double, b double")
    rows = {r["column"]: (r.n, r.mean, r.max) for r in describe_numeric(df, ["a", "b"]).collect()}
    assert rows == {"a": (2, 2.0, 3.0), "b": (0, None, None)}


def test_digits_with_a_line_end_are_no_time(spark):
    df = spark.createDataFrame([("1420070400",), ("1420070400\n",)], "t string")
    assert [r[0] is None for r in df.select(epoch_seconds_to_timestamp("t")).collect()] == [False, True]


def test_cumulative_counts_follow_dates_not_text(spark, tmp_path):
    rows = [("10/1/2014", 5.0, None), ("9/2/2014", 2.0, float("nan")), ("9/2/2014", 1.0, 1.0), ("bad", 9.0, 9.0)]
    spark.createDataFrame(rows, "Date string, Cases_X double, Deaths_X double").write.parquet(f"{tmp_path}/outbreak_counts.parquet")
    got = [tuple(r)[1:] for r in outbreak_cumulative_by_region(spark, str(tmp_path)).orderBy("report_date").collect()]
    assert [(str(d), c, x) for d, c, x in got] == [("2014-09-02", 3.0, 1.0), ("2014-10-01", 8.0, 1.0)]


def test_a_changed_table_has_another_version(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/t.parquet")
    before = table_version(spark, str(tmp_path), "t")
    spark.range(4).write.mode("append").parquet(f"{tmp_path}/t.parquet")
    assert before != table_version(spark, str(tmp_path), "t")
