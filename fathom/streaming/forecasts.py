"""Arrival-delay forecasts for flights that have left but not reported an arrival, as records stream in.

The regression model is fitted and saved by a batch job, and the stream loads it when it starts.
Spark's state store remembers the flights forecast so far, across restarts, so a record that is
delivered again, in the same batch or a later one, gives no second forecast.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fathom.plans.flights import FEATURES, FLIGHT_SCHEMA, LATE_MINUTES, fit_delay_regression
from fathom.session import scratch_path
from fathom.streaming.jobs import StreamPaths, _trigger, _write_partition, read_batches, run_until_caught_up, table_stream

FORECAST_SCHEMA = "flight_id bigint, forecast double, expected_late boolean"


def save_delay_model(spark: SparkSession, data_dir: str, path: str) -> None:
    """Fit the arrival-delay regression to the training flights and save it; an existing folder is an error."""
    fit_delay_regression(spark, data_dir).write().save(path)


def forecasts(flights: DataFrame, model: PipelineModel) -> DataFrame:
    """(flight_id, forecast, expected_late) for flights with a departure delay and no arrival delay."""
    waiting = flights.where(F.col("ArrDelay").isNull()).dropna(subset=FEATURES)
    return model.transform(waiting).select(
        "flight_id", F.col("prediction").alias("forecast"), (F.col("prediction") > LATE_MINUTES).alias("expected_late"))


def start_delay_forecasts(spark: SparkSession, data_dir: str, model_path: str, paths: StreamPaths,
                          files_per_batch: int | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Write one forecast for each flight that waits for its arrival, with the model saved at `model_path`."""
    stream = table_stream(spark, data_dir, "flights", FLIGHT_SCHEMA, files_per_batch)
    once = forecasts(stream, PipelineModel.load(model_path)).dropDuplicates(["flight_id"])
    return _trigger(once.writeStream.outputMode("append").foreachBatch(lambda batch, batch_id: _write_partition(batch, paths.output, batch_id))
                    .option("checkpointLocation", paths.checkpoint), processing_time).start()


def read_forecasts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """All forecasts written so far; none before the first."""
    return read_batches(spark, paths.output, spark.createDataFrame([], FORECAST_SCHEMA).schema).drop("batch_id")


def flight_stream_delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast all flights that wait for their arrival, read as a stream until it is caught up."""
    model_path = scratch_path(spark, "delay-model")
    save_delay_model(spark, data_dir, model_path)
    paths = StreamPaths.fresh(spark, "delay-forecasts")
    run_until_caught_up(start_delay_forecasts(spark, data_dir, model_path, paths))
    return read_forecasts(spark, paths)
