import numpy as np

from fathom.plans import customers as C
from fathom.plans import fires as FI
from tests.conftest import assert_same_rows

SQL_CASES = [
    (FI.fire_outlier_filter, FI.FIRE_OUTLIER_FILTER_SQL),
    (FI.fire_wind_categories, FI.FIRE_WIND_CATEGORIES_SQL),
    (FI.fire_clean_and_bin, FI.FIRE_CLEAN_AND_BIN_SQL),
    (FI.fire_scatter_matrix, FI.FIRE_SCATTER_MATRIX_SQL),
    (FI.fire_cluster_scatter, FI.FIRE_CLUSTER_SCATTER_SQL),
    (FI.fire_box_stats, FI.FIRE_BOX_STATS_SQL),
    (FI.fire_kernel_density, FI.FIRE_KERNEL_DENSITY_SQL),
    (FI.fire_series_points, FI.FIRE_SERIES_POINTS_SQL),
    (C.customer_profile_summary, C.CUSTOMER_PROFILE_SUMMARY_SQL),
]


def test_fire_and_customer_queries_match_sql(spark, mid_dir, odd_dir):
    for fn, sql in SQL_CASES:
        for d in (mid_dir, odd_dir):
            assert_same_rows(fn(spark, d), sql, d)


def test_wind_bins_are_right_closed(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 2.5), (3, 5.0), (4, 10.0), (5, 11.0), (6, float("nan")), (7, None)],
                               "reading_id int, wind double")
    got = {r.reading_id: r.wind_cat for r in FI.wind_categories(df).collect()}
    assert got == {1: None, 2: "(0.0, 2.5]", 3: "(2.5, 5.0]", 4: "(7.5, 10.0]", 5: None, 6: None, 7: None}


def test_outlier_filter_drops_edges_and_nan(spark):
    df = spark.createDataFrame([(1, 40.0, 1.0, 0.0), (2, float("nan"), 1.0, 0.0), (3, 50.0, 30.0, 0.0),
                                (4, 50.0, 1.0, 3.0), (5, 50.0, 1.0, 0.0)], "id int, FFMC double, ISI double, rain double")
    assert [r.id for r in FI.filter_outliers(df).collect()] == [5]
    once = FI.filter_outliers(df)
    assert FI.filter_outliers(once).count() == once.count()


def test_pca_matches_numpy(spark, mid_dir):
    out = FI.fire_pca_view(spark, mid_dir).orderBy("reading_id").toPandas()
    raw = FI.readings(spark, mid_dir).orderBy("reading_id").toPandas().set_index("reading_id")
    x = raw[FI.PCA_COLUMNS].dropna()
    x = x[~np.isnan(x.values).any(axis=1)]
    xc = x.values - x.values.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(xc, rowvar=False))
    order = np.argsort(vals)[::-1][:2]
    for j, idx in enumerate(order):
        w = vecs[:, idx]
        if w[np.argmax(np.abs(w))] < 0:
            w = -w
        assert np.allclose(out[f"PC{j + 1}"].values, xc @ w, rtol=1e-6, atol=1e-6)
    assert abs(np.corrcoef(out.PC1, out.PC2)[0, 1]) < 1e-6


def test_segments_obey_kmeans_laws(spark, mid_dir):
    seg = C.customer_segments(spark, mid_dir).toPandas()
    rows = C.labelled(spark, mid_dir).select("cluster", *C.PROFILE).toPandas()
    assert len(seg) == 5 and seg.customers.sum() == len(rows) and (seg.customers > 0).all()
    centres = seg.set_index("cluster")[C.PROFILE].values
    x = rows[C.PROFILE].values.astype(float)
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), rows.cluster.values]
    assert (own <= d.min(axis=1) * (1 + 1e-4) + 1e-9).all()
    members = C.customer_segment_members(spark, mid_dir).toPandas()
    assert members.groupby("cluster").size().max() <= 10
    for c, grp in members.groupby("cluster"):
        cutoff = grp.CustomerID.max()
        assert (rows.assign(id=C.labelled(spark, mid_dir).select("CustomerID").toPandas().CustomerID)
                .query("cluster == @c and id < @cutoff").shape[0]) <= len(grp)
    cost = C.customer_segment_cost(spark, mid_dir).toPandas()
    total = cost[cost.cluster.isna()].sse.iloc[0]
    assert abs(total - cost[cost.cluster.notna()].sse.sum()) < 1e-6 * max(1.0, total)
    brute = sum(((x[rows.cluster.values == c] - x[rows.cluster.values == c].mean(axis=0)) ** 2).sum()
                for c in range(5))
    assert abs(total - brute) / brute < 1e-9
    prof = C.customer_segment_profiles(spark, mid_dir).toPandas()
    assert len(prof) == 50


def test_silhouette_matches_brute_force(spark, small_dir):
    sil = C.customer_segment_silhouette(spark, small_dir).first()
    rows = C.labelled(spark, small_dir).select("cluster", *C.PROFILE).toPandas()
    x = rows[C.PROFILE].values.astype(float)
    lab = rows.cluster.values
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)
    s = []
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s.append((b - a) / max(a, b))
    assert sil.points == len(x)
    assert abs(sil.silhouette - np.mean(s)) < 1e-6 * max(1.0, abs(np.mean(s)))
