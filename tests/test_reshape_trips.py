from fathom.plans import outbreaks as O
from fathom.plans import trips as T
from fathom.operators.reshape import melt
from tests.conftest import assert_same_rows

SQL_CASES = [
    (O.outbreak_melt, O.OUTBREAK_MELT_SQL),
    (O.outbreak_melt_split, O.OUTBREAK_MELT_SPLIT_SQL),
    (O.outbreak_melt_prefix, O.OUTBREAK_MELT_PREFIX_SQL),
    (O.outbreak_cases_deaths_side_by_side, O.OUTBREAK_CASES_DEATHS_SIDE_BY_SIDE_SQL),
    (O.outbreak_daily_totals, O.OUTBREAK_DAILY_TOTALS_SQL),
    (T.trips_describe, T.TRIPS_DESCRIBE_SQL),
    (T.trips_drop_incomplete, T.TRIPS_DROP_INCOMPLETE_SQL),
]


def test_reshape_and_trip_queries_match_sql(spark, mid_dir, odd_dir):
    for fn, sql in SQL_CASES:
        for d in (mid_dir, odd_dir):
            assert_same_rows(fn(spark, d), sql, d)


def test_melt_keeps_missing_values(spark):
    df = spark.createDataFrame([(1, None, 2.0)], "id int, a double, b double")
    rows = melt(df, ["id"]).collect()
    assert len(rows) == 2 and {r.variable: r.value for r in rows} == {"a": None, "b": 2.0}


def test_stack_by_name_and_renamed_read(spark, tmp_path):
    a = spark.createDataFrame([(1, "x", 2.5)], "trip_id bigint, base string, fare double")
    b = spark.createDataFrame([(3.5, 2)], "fare double, trip_id bigint")
    a.write.option("header", "true").csv(str(tmp_path / "a"))
    b.write.option("header", "true").csv(str(tmp_path / "b"))
    out = T.stack_months(spark, [str(tmp_path / "a"), str(tmp_path / "b")])
    got = sorted((r.trip_id, r.base, r.fare) for r in out.collect())
    assert got == [(1, "x", 2.5), (2, None, 3.5)]
    c = spark.createDataFrame([(5, "4/1/2014 0:11:00", 1.5, None)],
                              "z bigint, y string, x double, w double")
    c.write.option("header", "true").csv(str(tmp_path / "c"))
    r = T.read_renamed(spark, str(tmp_path / "c")).collect()
    assert T.read_renamed(spark, str(tmp_path / "c")).columns == ["id", "pickup", "distance", "fare"]
    assert (r[0].id, r[0].fare) == (5, None)


def test_schema_profile_lists_every_column(spark, mid_dir):
    from fathom.plans.catalog import schema_profile
    from tests.conftest import duck
    prof = schema_profile(spark, mid_dir).toPandas()
    con = duck(mid_dir)
    for tbl, grp in prof.groupby("tbl"):
        n = con.sql(f"SELECT count(*) FROM {tbl}").fetchall()[0][0]
        cols = con.sql(f"SELECT * FROM {tbl} LIMIT 0").columns
        assert list(grp.sort_values("position").column) == cols
        assert (grp["rows"] == n).all() and (grp["columns"] == len(cols)).all()
    inv = prof[(prof.tbl == "investors") & (prof.column == "cAddress")].data_type.iloc[0]
    assert inv == "struct<streetName:string,cityName:string,zipCode:string>"


def test_hourly_pickups_match_sql(spark, mid_dir, odd_dir):
    for d in (mid_dir, odd_dir):
        assert_same_rows(T.trips_hourly_pickups(spark, d), T.TRIPS_HOURLY_PICKUPS_SQL, d)
