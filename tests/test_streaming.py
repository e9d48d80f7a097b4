import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from fathom.plans import brokerage as B
from fathom.streaming import jobs as S
from tests.conftest import assert_same_rows


def test_stream_results_equal_batch_aggregates(spark, mid_dir):
    assert_same_rows(S.ratings_stream_movie_stats(spark, mid_dir), S.RATINGS_STREAM_MOVIE_STATS_SQL, mid_dir)
    assert_same_rows(S.ratings_stream_daily(spark, mid_dir), S.RATINGS_STREAM_DAILY_SQL, mid_dir)
    assert_same_rows(S.holdings_stream_positions(spark, mid_dir), B.HOLDINGS_LATEST_POSITIONS_SQL, mid_dir)
    assert_same_rows(S.holdings_stream_ticker_activity(spark, mid_dir),
                     S.HOLDINGS_STREAM_TICKER_ACTIVITY_SQL, mid_dir)
    assert_same_rows(S.review_stream_ingest(spark, mid_dir), S.REVIEW_STREAM_INGEST_SQL, mid_dir)


def _split_table(spark, src_dir, name, dst_dir, parts, work_dir):
    """Write a table as ``parts`` files in arrival (file) order, under a new data folder."""
    df = spark.read.parquet(f"{src_dir}/{name}.parquet")
    rows = df.count()
    step = (rows // parts) + 1
    ordered = df.withColumn("_part", F.floor(
        F.row_number().over(Window.orderBy(F.monotonically_increasing_id())) / step))
    os.makedirs(f"{dst_dir}/{name}.parquet", exist_ok=True)
    paths = []
    for p in range(parts):
        tmp = f"{work_dir}/{name}-{p}"
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(tmp)
        part_file = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        path = f"{dst_dir}/{name}.parquet/part-{p:03d}.parquet"
        os.rename(os.path.join(tmp, part_file), path)
        paths.append(path)
    return paths


def test_restart_neither_loses_nor_double_counts(spark, small_dir, tmp_path):
    data = str(tmp_path / "data")
    files = _split_table(spark, small_dir, "ratings", data, 4, str(tmp_path / "work"))
    os.makedirs(tmp_path / "later")
    staged = [str(tmp_path / "later" / os.path.basename(f)) for f in files[2:]]
    for f, s in zip(files[2:], staged):
        os.rename(f, s)
    paths = S.StreamPaths(str(tmp_path / "cp"), str(tmp_path / "out"), str(tmp_path / "q"))
    S.run_until_caught_up(S.start_movie_stats(spark, data, paths, files_per_batch=1))
    for f, s in zip(files[2:], staged):
        os.rename(s, f)
    S.run_until_caught_up(S.start_movie_stats(spark, data, paths, files_per_batch=1))
    S.run_until_caught_up(S.start_movie_stats(spark, data, paths, files_per_batch=1))
    got = S.read_latest_per_key(spark, paths.output, ["movieId"], ["ratings", "rating_sum"])
    want = (spark.read.parquet(f"{small_dir}/ratings.parquet").where("rating IS NOT NULL")
            .groupBy("movieId").agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("rating_sum")))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    batches = spark.read.parquet(paths.output).select("batch_id").distinct().count()
    assert batches == 4


def test_positions_stream_in_batches(spark, small_dir, tmp_path):
    data = str(tmp_path / "data")
    _split_table(spark, small_dir, "holdings", data, 3, str(tmp_path / "work"))
    paths = S.StreamPaths(str(tmp_path / "cp"), str(tmp_path / "out"), str(tmp_path / "q"))
    S.run_until_caught_up(S.start_positions(spark, data, paths, files_per_batch=1))
    got = B.positions_table(spark, paths.output).read().select("taxID", "ticker", "kind", "shares", "recorded_at")
    want = B.holdings_latest_positions_table(spark, small_dir).select("taxID", "ticker", "kind", "shares", "recorded_at")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_review_stream_survives_a_replayed_batch(spark, small_dir, tmp_path):
    data = str(tmp_path / "data")
    _split_table(spark, small_dir, "airline_reviews", data, 3, str(tmp_path / "work"))
    paths = S.StreamPaths(str(tmp_path / "cp"), str(tmp_path / "out"), str(tmp_path / "q"))
    S.run_until_caught_up(S.start_review_ingest(spark, data, paths, files_per_batch=1))
    # Forget that the last batch finished, as after a crash between its write and
    # its commit: the restarted stream must run it again with the same batch id.
    commits = sorted(os.listdir(os.path.join(paths.checkpoint, "commits")), key=lambda n: (len(n), n))
    last = [c for c in commits if not c.startswith(".")][-1]
    os.remove(os.path.join(paths.checkpoint, "commits", last))
    crc = os.path.join(paths.checkpoint, "commits", f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    S.run_until_caught_up(S.start_review_ingest(spark, data, paths, files_per_batch=1))
    accepted = spark.read.parquet(paths.output).select("id")
    quarantined = S.quarantined_ids(spark, paths.quarantine)
    every = spark.read.parquet(f"{small_dir}/airline_reviews.parquet").select("id")
    assert accepted.union(quarantined).exceptAll(every).count() == 0
    assert every.exceptAll(accepted.union(quarantined)).count() == 0


def test_ticker_activity_in_batches(spark, small_dir, tmp_path):
    data = str(tmp_path / "data")
    _split_table(spark, small_dir, "holdings", data, 3, str(tmp_path / "work"))
    paths = S.StreamPaths(str(tmp_path / "cp"), str(tmp_path / "out"), str(tmp_path / "q"))
    S.run_until_caught_up(S.start_ticker_activity(spark, data, paths, files_per_batch=1))
    partial = spark.read.parquet(paths.output)
    got = (partial.groupBy("ticker", "hour", "taxID").agg(F.sum("rows").alias("rows"))
                  .groupBy("ticker", "hour").agg(F.sum("rows").alias("snapshots"),
                                                 F.count("taxID").alias("investors")))
    raw = spark.read.parquet(f"{small_dir}/holdings.parquet")
    want = (raw.groupBy("ticker", F.date_trunc("hour", "recorded_at").alias("hour"))
               .agg(F.count(F.lit(1)).alias("snapshots"), F.countDistinct("taxID").alias("investors")))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert partial.select("batch_id").distinct().count() == 3
