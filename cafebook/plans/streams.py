"""Streaming jobs run to completion over the tables in a folder, each in a
fresh output folder with its own checkpoint."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..sources.storage import new_run_dir
from ..streaming import hourly, idea_intake, membership_intake

# Files per micro-batch: bounds how many rows one batch, and one client's
# group inside it, can hold.
FILES_PER_TRIGGER = 256


def idea_attempts_hourly_stream(spark: SparkSession, root: str) -> DataFrame:
    """Runs the stream, then writes the table of hours (the sum of the
    per-batch partial counts) beside it and returns it."""
    out = new_run_dir(spark, "idea_attempts_hourly")
    table = hourly.run_hourly_stream(spark, root, out, FILES_PER_TRIGGER)
    return hourly.write_hours(spark, table, os.path.join(out, "hours"))


def idea_intake_stream(spark: SparkSession, root: str) -> DataFrame:
    paths = idea_intake.run_idea_stream(spark, root, new_run_dir(spark, "idea_intake_stream"),
                                        FILES_PER_TRIGGER)
    return idea_intake.decisions(spark, paths)


def membership_intake_stream(spark: SparkSession, root: str) -> DataFrame:
    paths = membership_intake.run_membership_stream(
        spark, root, new_run_dir(spark, "membership_intake_stream"), FILES_PER_TRIGGER)
    return membership_intake.members(spark, paths)
