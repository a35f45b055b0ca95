"""Idea-box jobs: quota decisions, intake, the public wall and reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ideas as idea_ops
from ..operators import quota, themes
from ..sources.lasting import LastingTables
from ..sources.storage import files_key, new_run_dir, output_root, write_table
from ..sources.tables import read_table

COOLDOWN_AS_OF = "2026-06-15T12:00:00Z"
TZ = "Europe/Paris"


def _attempts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "idea_attempts")


def _decided(spark: SparkSession, root: str) -> DataFrame:
    """The decision on every attempt, which all quota reports read. The attempts are
    decided when the first report on these files needs it."""
    attempts = _attempts(spark, root)
    log = LastingTables(spark, os.path.join(output_root(spark), "quota-decisions", files_key(attempts)),
                        decisions="attempt_id bigint, client_id bigint, ts timestamp, contact string, "
                                  "status string, window_count int")
    if not log.runs():
        run = log.start()
        run.write("decisions", quota.decide_attempts(attempts, carry=["contact"]))
        run.finish()
    return log.read("decisions")


def admit_submissions(spark: SparkSession, root: str) -> DataFrame:
    return quota.decide_attempts(_attempts(spark, root)).select(
        "attempt_id", "client_id", "ts", "status", "window_count")


def run_idea_intake(spark: SparkSession, attempts: DataFrame, out_dir: str) -> dict[str, str]:
    """Batch intake: decide every distinct attempt once, write the decision
    log, and append the accepted ideas (trimmed fields, visible, created at
    the attempt time) to the idea table, read from the logged decisions."""
    paths = {"decisions": os.path.join(out_dir, "decisions"),
             "ideas": os.path.join(out_dir, "ideas")}
    decided = quota.decide_attempts(attempts.select(
        "attempt_id", "client_id", "ts", "website", "insert_ok", "received_at",
        *quota.trimmed_fields()), carry=["received_at", "pseudo", "idee", "contact"])
    write_table(decided, paths["decisions"], mode="append")
    log = spark.read.schema(decided.schema).parquet(paths["decisions"])
    accepted = log.where(F.col("status") == "accepted").select(
        F.col("attempt_id").alias("id"), "pseudo", "idee", "contact",
        F.lit(True).alias("visible"), F.col("ts").alias("created_at"))
    write_table(accepted, paths["ideas"], mode="append")
    return paths


def idea_intake_batch(spark: SparkSession, root: str) -> DataFrame:
    paths = run_idea_intake(spark, _attempts(spark, root), new_run_dir(spark, "idea_intake"))
    return spark.read.parquet(paths["ideas"])


def cooldown_status(spark: SparkSession, root: str) -> DataFrame:
    return quota.cooldown_status(_decided(spark, root), COOLDOWN_AS_OF)


def quota_outcomes_by_day(spark: SparkSession, root: str) -> DataFrame:
    return idea_ops.outcomes_by_day(_decided(spark, root))


def heavy_submitters(spark: SparkSession, root: str) -> DataFrame:
    return idea_ops.heavy_submitters(_decided(spark, root))


def drop_honeypot(spark: SparkSession, root: str) -> DataFrame:
    return idea_ops.drop_honeypot(_attempts(spark, root))


def validate_ideas(spark: SparkSession, root: str) -> DataFrame:
    return idea_ops.validate_ideas(_attempts(spark, root))


def escape_markup(spark: SparkSession, root: str) -> DataFrame:
    return idea_ops.escape_markup(_attempts(spark, root))


def approx_distinct_clients_by_day(spark: SparkSession, root: str) -> DataFrame:
    return idea_ops.approx_clients_by_day(_attempts(spark, root))


def approx_idea_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return idea_ops.approx_length_quantiles(_attempts(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return idea_ops.late_arrivals(_attempts(spark, root))


def public_ideas(spark: SparkSession, root: str) -> DataFrame:
    return idea_ops.public_ideas(read_table(spark, root, "ideas"))


def idea_count(spark: SparkSession, root: str) -> DataFrame:
    return idea_ops.idea_count(read_table(spark, root, "ideas"))


def idea_wall(spark: SparkSession, root: str) -> DataFrame:
    """Writes the rendered wall and returns the written rows."""
    wall = idea_ops.idea_wall(read_table(spark, root, "ideas"), TZ)
    out = new_run_dir(spark, "idea_wall")
    write_table(wall, out, mode="errorifexists")
    return spark.read.parquet(out)


def idea_themes(spark: SparkSession, root: str) -> DataFrame:
    return themes.idea_themes(read_table(spark, root, "ideas"))


def quota_pressure_by_client_day(spark: SparkSession, root: str) -> DataFrame:
    return idea_ops.quota_pressure(_decided(spark, root))


def contacts_over_quota(spark: SparkSession, root: str) -> DataFrame:
    return idea_ops.contacts_over_quota(_decided(spark, root))


def idea_funnel_by_site(spark: SparkSession, root: str) -> DataFrame:
    return idea_ops.funnel_by_site(_decided(spark, root),
                                   read_table(spark, root, "visits"))
