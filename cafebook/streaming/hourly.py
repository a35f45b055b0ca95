"""Per-hour arrival counts of idea-box attempts, as a stream.

Arrivals are bucketed by UTC hour of `received_at` (computed on epoch
microseconds, so the session time zone does not matter). Each micro-batch
appends one slim row per arrival; the table of hours counts the distinct
attempts in them. Copies of a delivery are identical and so share their hour,
which makes the counts exact in whatever order, batches or restarts they come.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import is_blank
from .common import read_batches, read_stream, write_batch


def arrival_rows(attempts: DataFrame) -> DataFrame:
    late = (F.unix_micros("received_at") - F.unix_micros("ts")) > F.lit(3_600_000_000)
    hour_us = F.lit(3_600_000_000)
    start = F.timestamp_micros(F.floor(F.unix_micros("received_at") / hour_us) * hour_us)
    return attempts.select("attempt_id", start.alias("window_start"),
                           (~is_blank("website")).alias("trap"), late.alias("late"))


def run_hourly_stream(spark: SparkSession, source_folder: str, out_dir: str,
                      max_files_per_trigger: int | None = None) -> str:
    """Run the stream over everything available, then stop. Restarting with
    the same out_dir resumes from its checkpoint."""
    table = os.path.join(out_dir, "partials")

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)

    src = read_stream(spark, source_folder, "idea_attempts", max_files_per_trigger)
    q = (arrival_rows(src).writeStream.foreachBatch(sink)
         .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return table


def hourly_counts(spark: SparkSession, table: str) -> DataFrame:
    arrivals = read_batches(spark, table).dropDuplicates(["attempt_id", "window_start"])
    return arrivals.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("arrivals"), F.count_if("trap").alias("trap_hits"),
        F.count_if("late").alias("late"))


def write_hours(spark: SparkSession, partials: str, path: str) -> DataFrame:
    """Write the summed table of hours to `path` and return it as read back."""
    hourly_counts(spark, partials).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
