
from fathom.plans import listings as L
from tests.conftest import assert_same_rows

CASES = [
    (L.listing_price_heatmap, L.LISTING_PRICE_HEATMAP_SQL),
    (L.listing_reviews_per_year, L.LISTING_REVIEWS_PER_YEAR_SQL),
    (L.listing_prices_per_year, L.LISTING_PRICES_PER_YEAR_SQL),
    (L.listing_review_stats, L.LISTING_REVIEW_STATS_SQL),
    (L.listing_borough_shares, L.LISTING_BOROUGH_SHARES_SQL),
    (L.listing_above_mean_map, L.LISTING_ABOVE_MEAN_MAP_SQL),
    (L.listing_bounding_box, L.LISTING_BOUNDING_BOX_SQL),
    (L.listing_price_split_by_mean, L.LISTING_PRICE_SPLIT_BY_MEAN_SQL),
]


def test_listing_queries_match_sql(spark, mid_dir, odd_dir):
    for fn, sql in CASES:
        for d in (mid_dir, odd_dir):
            assert_same_rows(fn(spark, d), sql, d)


def test_pivot_mean_drops_null_keys(spark):
    df = spark.createDataFrame(
        [("a", 2019, 10.0), ("a", 2019, 20.0), ("a", None, 5.0), (None, 2019, 7.0), ("b", 2020, None)],
        "borough string, year int, price double")
    out = {r["borough"]: r for r in L.pivot_mean(df, "borough", "year", "price", [2019, 2020], "y").collect()}
    assert set(out) == {"a", "b"}
    assert out["a"]["y2019"] == 15.0 and out["a"]["y2020"] is None
    assert out["b"]["y2020"] is None


def test_heatmap_plan_prunes_columns(spark, mid_dir):
    import re
    plan = L.listing_price_heatmap(spark, mid_dir)._jdf.queryExecution().executedPlan().toString()
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    fields = {f.split(":")[0] for f in schema.split(",")}
    assert fields == {"neighbourhood_group_cleansed", "price", "first_review_year"}
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_ranked_and_inline_quantiles_agree(spark):
    from fathom.operators.stats import exact_quantiles_long, to_long
    rows = [(float(v), float(v % 7) if v % 5 else None) for v in range(1, 2001)] + [(1.0, 3.0)] * 500
    df = spark.createDataFrame(rows, "a double, b double")
    long = to_long(df, ["a", "b"])
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    inline = {(r.column, r.p): r.quantile for r in exact_quantiles_long(long, probs).collect()}
    ranked = {(r.column, r.p): r.quantile for r in exact_quantiles_long(long, probs, inline_limit=0).collect()}
    assert inline.keys() == ranked.keys() and len(inline) == 10
    import numpy as np
    for (c, p), v in inline.items():
        vals = np.array([r[0 if c == "a" else 1] for r in rows if r[0 if c == "a" else 1] is not None])
        assert abs(v - np.quantile(vals, p)) < 1e-9 and abs(ranked[(c, p)] - v) < 1e-9


def test_room_type_prices_match_sql(spark, mid_dir, odd_dir):
    for d in (mid_dir, odd_dir):
        assert_same_rows(L.listing_room_type_prices(spark, d), L.LISTING_ROOM_TYPE_PRICES_SQL, d)


def test_grouped_quantiles_both_paths_match_numpy(spark):
    import numpy as np
    from fathom.operators.stats import grouped_exact_quantiles
    rows = ([("a", float(v)) for v in range(1, 301)] + [("b", float(v % 4)) for v in range(50)]
            + [(None, 5.0), (None, 7.0), ("c", None), ("c", float("nan")), ("c", 2.0)])
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.25, 0.5, 0.75]
    for limit in (200_000, 10):
        got = {(r.g, r.p): r.quantile for r in grouped_exact_quantiles(df, ["g"], "v", probs, limit).collect()}
        assert len(got) == 12
        for g in ("a", "b", None, "c"):
            vals = np.array([v for k, v in rows if k == g and v is not None and not np.isnan(v)])
            for p in probs:
                assert abs(got[(g, p)] - np.quantile(vals, p)) < 1e-9, (limit, g, p)


def test_room_type_medians_match_sql(spark, mid_dir, odd_dir):
    for d in (mid_dir, odd_dir):
        assert_same_rows(L.listing_room_type_medians(spark, d), L.LISTING_ROOM_TYPE_MEDIANS_SQL, d)
