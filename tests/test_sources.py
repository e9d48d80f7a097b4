import pytest

from fathom.plans import flights as FL


def test_flight_csv_ingest_quarantines_bad_lines(spark, tmp_path):
    # Made-up flight lines for the test: two good ones (one with a padded
    # carrier and missing delays), one with text in an integer field and one
    # missing a required column.
    src = tmp_path / "csv"
    src.mkdir()
    (src / "part-0.csv").write_text(
        "flight_id,DayofMonth,DayOfWeek,Carrier,OriginAirportID,DestAirportID,DepDelay,ArrDelay\n"
        "1,5,3,AA,10100,10200,4,-2\n"
        "2,6,4, qk ,10101,10201,,\n"
        "3,seven,4,BB,10102,10202,1,1\n"
        "4,8,5,CC,,10203,2,2\n")
    out = FL.ingest_flights_csv(spark, str(src), str(tmp_path / "table"), str(tmp_path / "q"))
    got = {r.flight_id: r for r in out.collect()}
    assert set(got) == {1, 2}
    assert got[2].Carrier == " qk " and got[2].DepDelay is None
    q = sorted((r.reasons, r.line) for r in spark.read.parquet(str(tmp_path / "q")).collect())
    assert q == [(["null_OriginAirportID"], None), (["unparsable"], "3,seven,4,BB,10102,10202,1,1")]
