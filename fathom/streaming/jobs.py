"""Structured Streaming jobs over the rating, holding and review tables.

Each job reads its table as a file stream with a declared schema, so new
files are picked up as they land, and writes through ``foreachBatch`` into
tables partitioned by micro-batch id. Writing a batch overwrites only its own
partition, so a batch replayed after a failure (Spark re-runs the last
uncommitted batch with the same id) replaces its earlier output instead of
adding to it. Progress and aggregation state live in a checkpoint folder, so
a stopped job restarts where it left off.

Running aggregates use Spark's state store in update mode: each batch emits
the full current value of every key it touched, and the result table keeps,
per key, the row of the latest batch. Distinct counts, which the state store
cannot keep, are stored as per-batch partial aggregates and finished on read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, StructType

from fathom.functions.scalars import epoch_seconds_to_utc_date
from fathom.operators.upsert import latest_by_key
from fathom.plans.brokerage import position_is_valid, positions_table, valid_positions
from fathom.plans.reviews import PARSED_DATE_SQL, REVIEW_SCHEMA, prepare
from fathom.session import scratch_path
from fathom.sources.tables import table_path


@dataclass
class StreamPaths:
    """Where a streaming job keeps its progress and its output tables."""
    checkpoint: str
    output: str
    quarantine: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "StreamPaths":
        base = scratch_path(spark, label)
        return cls(f"{base}/checkpoint", f"{base}/output", f"{base}/quarantine")


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: StructType | str,
                 files_per_batch: int | None = None) -> DataFrame:
    """A table of the data folder read as a file stream with a declared schema.

    A table stored as a folder of part files is streamed from that folder; a
    table stored as a single file is streamed from its folder, restricted to
    that file name.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hpath.getName()).parquet(str(hpath.getParent()))


def _write_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` of ``path``, replacing it."""
    (df.withColumn("batch_id", F.lit(int(batch_id)))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch_id").parquet(path))


def _trigger(writer, processing_time: str | None):
    """Run until caught up (``availableNow``), or keep running every
    ``processing_time`` (for example ``"1 minute"``) as a long-lived job."""
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer.trigger(availableNow=True)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Block until a started ``availableNow`` query has processed all data."""
    query.awaitTermination()


def _schema(spark: SparkSession, data_dir: str, name: str) -> StructType:
    return spark.read.parquet(table_path(data_dir, name)).schema


# ---------------------------------------------------------------- ratings

def start_movie_stats(spark: SparkSession, data_dir: str, paths: StreamPaths,
                      files_per_batch: int | None = None,
                      processing_time: str | None = None) -> StreamingQuery:
    """Running rating count, sum and mean per movie (null ratings skipped)."""
    stream = table_stream(spark, data_dir, "ratings", _schema(spark, data_dir, "ratings"),
                          files_per_batch)
    running = (stream.where(F.col("rating").isNotNull())
               .groupBy("movieId")
               .agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("rating_sum")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        _write_partition(batch, paths.output, batch_id)

    return _trigger(running.writeStream.outputMode("update").foreachBatch(merge)
                    .option("checkpointLocation", paths.checkpoint), processing_time).start()


def read_batches(spark: SparkSession, path: str, like: StructType | None = None) -> DataFrame:
    """All rows written so far by a stream's micro-batches.

    A sink that has not received a row yet has no files; it reads as an empty
    table with the columns of ``like`` (plus ``batch_id``) when that is given.
    """
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.globStatus(jvm.org.apache.hadoop.fs.Path(path + "/batch_id=*")):
        return spark.read.parquet(path)
    if like is None:
        raise FileNotFoundError(f"no micro-batch has written to {path}")
    return spark.createDataFrame([], StructType(list(like.fields)).add("batch_id", LongType()))


def read_latest_per_key(spark: SparkSession, path: str, keys: list[str], values: list[str],
                        like: StructType | None = None) -> DataFrame:
    """Per key, the row written by the latest micro-batch."""
    return latest_by_key(read_batches(spark, path, like), keys, ["batch_id"], values)


def ratings_stream_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running rating counts, sums and means per movie, maintained from the ratings stream."""
    paths = StreamPaths.fresh(spark, "movie-stats-stream")
    run_until_caught_up(start_movie_stats(spark, data_dir, paths))
    like = StructType().add("movieId", LongType()).add("ratings", LongType()).add("rating_sum", DoubleType())
    out = read_latest_per_key(spark, paths.output, ["movieId"], ["ratings", "rating_sum"], like)
    return out.select("movieId", "ratings", "rating_sum",
                      (F.col("rating_sum") / F.col("ratings")).alias("mean_rating"))


RATINGS_STREAM_MOVIE_STATS_SQL = """
SELECT movieId, count(*) AS ratings, sum(rating) AS rating_sum, avg(rating) AS mean_rating
FROM ratings WHERE rating IS NOT NULL GROUP BY movieId
"""


def start_daily_counts(spark: SparkSession, data_dir: str, paths: StreamPaths,
                       files_per_batch: int | None = None,
                       processing_time: str | None = None) -> StreamingQuery:
    """Running count and rating sum per event-time UTC day and movie; late rows fold in."""
    stream = table_stream(spark, data_dir, "ratings", _schema(spark, data_dir, "ratings"),
                          files_per_batch)
    timed = stream.withColumn("day", epoch_seconds_to_utc_date("timestamp")).where(F.col("day").isNotNull())
    running = (timed.groupBy("day", "movieId")
               .agg(F.count(F.lit(1)).alias("ratings"), F.count("rating").alias("rated"),
                    F.sum("rating").alias("rating_sum")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        _write_partition(batch, paths.output, batch_id)

    return _trigger(running.writeStream.outputMode("update").foreachBatch(merge)
                    .option("checkpointLocation", paths.checkpoint), processing_time).start()


def ratings_stream_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per event-time day and movie from the ratings stream, late rows included."""
    paths = StreamPaths.fresh(spark, "daily-ratings-stream")
    run_until_caught_up(start_daily_counts(spark, data_dir, paths))
    like = (StructType().add("day", DateType()).add("movieId", LongType()).add("ratings", LongType())
            .add("rated", LongType()).add("rating_sum", DoubleType()))
    out = read_latest_per_key(spark, paths.output, ["day", "movieId"], ["ratings", "rated", "rating_sum"], like)
    return out.select("day", "movieId", "ratings",
                      F.try_divide(F.col("rating_sum"), F.col("rated")).alias("mean_rating"))


RATINGS_STREAM_DAILY_SQL = """
SELECT CAST(make_timestamp(CAST(timestamp AS BIGINT) * 1000000) AS DATE) AS day, movieId,
       count(*) AS ratings, avg(rating) AS mean_rating
FROM ratings WHERE regexp_full_match(timestamp, '[0-9]+') GROUP BY 1, 2
"""


# ---------------------------------------------------------------- holdings

def start_positions(spark: SparkSession, data_dir: str, paths: StreamPaths,
                    files_per_batch: int | None = None,
                    processing_time: str | None = None) -> StreamingQuery:
    """Merge each batch of holding snapshots into the positions table; quarantine invalid rows."""
    stream = table_stream(spark, data_dir, "holdings", _schema(spark, data_dir, "holdings"),
                          files_per_batch)
    table = positions_table(spark, paths.output)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        table.merge(valid_positions(batch), batch_id)
        _write_partition(batch.where(~position_is_valid()), paths.quarantine, batch_id)
        batch.unpersist()

    return _trigger(stream.writeStream.foreachBatch(merge)
                    .option("checkpointLocation", paths.checkpoint), processing_time).start()


def holdings_stream_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The positions table kept current from the holdings snapshot stream."""
    paths = StreamPaths.fresh(spark, "positions-stream")
    run_until_caught_up(start_positions(spark, data_dir, paths))
    return positions_table(spark, paths.output).read().select(
        "taxID", "ticker", "kind", "shares", "recorded_at")


def _hour_of(name: str) -> Column:
    """The full hour of a time without zone, whatever the session's zone."""
    return F.expr(f"{name} - make_dt_interval(0, 0, extract(minute from {name}), extract(second from {name}))")


def start_ticker_activity(spark: SparkSession, data_dir: str, paths: StreamPaths,
                          files_per_batch: int | None = None,
                          processing_time: str | None = None) -> StreamingQuery:
    """Per batch: snapshot rows per (ticker, hour, taxID), stored as partial aggregates."""
    stream = table_stream(spark, data_dir, "holdings", _schema(spark, data_dir, "holdings"),
                          files_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        partial = (batch.groupBy("ticker", _hour_of("recorded_at").alias("hour"), "taxID")
                        .agg(F.count(F.lit(1)).alias("rows")))
        _write_partition(partial, paths.output, batch_id)

    return _trigger(stream.writeStream.foreachBatch(merge)
                    .option("checkpointLocation", paths.checkpoint), processing_time).start()


def holdings_stream_ticker_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows and distinct investors per ticker and hour from the holdings stream."""
    paths = StreamPaths.fresh(spark, "ticker-activity-stream")
    run_until_caught_up(start_ticker_activity(spark, data_dir, paths))
    partial = spark.read.parquet(paths.output)
    per_investor = partial.groupBy("ticker", "hour", "taxID").agg(F.sum("rows").alias("rows"))
    return (per_investor.groupBy("ticker", "hour")
                        .agg(F.sum("rows").alias("snapshots"), F.count("taxID").alias("investors"))
                        .select("ticker", F.col("hour").cast("timestamp_ntz").alias("hour"),
                                "snapshots", "investors"))


HOLDINGS_STREAM_TICKER_ACTIVITY_SQL = """
SELECT ticker, date_trunc('hour', recorded_at) AS hour, count(*) AS snapshots,
       count(DISTINCT taxID) AS investors
FROM holdings GROUP BY 1, 2
"""


# ---------------------------------------------------------------- reviews

def start_review_ingest(spark: SparkSession, data_dir: str, paths: StreamPaths,
                        files_per_batch: int | None = None,
                        processing_time: str | None = None) -> StreamingQuery:
    """Prepare each batch of reviews; parsable dates go to the cleaned table, the rest
    to quarantine."""
    stream = table_stream(spark, data_dir, "airline_reviews", REVIEW_SCHEMA, files_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        prepared = prepare(batch).persist()
        _write_partition(prepared.where(F.col("review_date").isNotNull()), paths.output, batch_id)
        _write_partition(prepared.where(F.col("review_date").isNull()), paths.quarantine, batch_id)
        prepared.unpersist()

    return _trigger(stream.writeStream.foreachBatch(merge)
                    .option("checkpointLocation", paths.checkpoint), processing_time).start()


REVIEW_COLUMNS = ["id", "airline", "review_date", "year_month", "rating", "review_text"]

REVIEW_STREAM_INGEST_SQL = f"""
SELECT id, airline, review_date, year_month, rating, review_text FROM (
  SELECT id, airline, {PARSED_DATE_SQL} AS review_date, strftime({PARSED_DATE_SQL}, '%Y-%m') AS year_month,
         CAST(rating AS INTEGER) AS rating, coalesce(review, '') AS review_text FROM airline_reviews)
WHERE review_date IS NOT NULL
"""


def review_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned review table built from the review stream, one row per accepted id."""
    paths = StreamPaths.fresh(spark, "review-stream")
    run_until_caught_up(start_review_ingest(spark, data_dir, paths))
    like = prepare(spark.createDataFrame([], REVIEW_SCHEMA)).schema
    return read_latest_per_key(spark, paths.output, ["id"], REVIEW_COLUMNS[1:], like).select(*REVIEW_COLUMNS)


def quarantined_ids(spark: SparkSession, path: str) -> DataFrame:
    """Ids a review stream has sent to quarantine (none if nothing was quarantined)."""
    return read_batches(spark, path, StructType().add("id", LongType())).select("id").distinct()
