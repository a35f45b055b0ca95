"""Member register jobs: merging pending sign-ups, data retention, dashboard."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import register
from ..operators.identity import identity_groups
from ..sources.storage import new_run_dir, read_back, write_table
from ..sources.tables import read_table

RETENTION_AS_OF = "2027-07-01T00:00:00Z"
DASHBOARD_AS_OF = "2026-05-14T12:00:00Z"


def member_register_sync(spark: SparkSession, root: str) -> DataFrame:
    """Writes the merged register and the ids of the sign-ups to tick as copied,
    and returns the register."""
    members = read_table(spark, root, "memberships")
    merged = register.merged_register(members, identity_groups(members))
    out = new_run_dir(spark, "member_register")
    write_table(merged, os.path.join(out, "register"))
    write_table(members.where(~F.coalesce("membre_ajoute", F.lit(False))).select("id"),
                os.path.join(out, "merged_ids"))
    return read_back(merged, os.path.join(out, "register"))


def apply_retention(memberships: DataFrame, as_of: str, out_dir: str) -> dict[str, str]:
    """Writes each sign-up's status, the member table of active and undated
    people, the archive, and how many sign-ups have each status. Expired data
    is in no table but the status list, which holds ids and dates only."""
    paths = {n: os.path.join(out_dir, n) for n in ("statuses", "members", "archive", "report")}
    statuses = register.retention_status(memberships, identity_groups(memberships), as_of)
    write_table(statuses, paths["statuses"])
    stored = read_back(statuses, paths["statuses"])
    for name, kept in (("members", ["active", "undated"]), ("archive", ["archived"])):
        rows = stored.where(F.col("status").isin(kept)).select("id")
        write_table(memberships.join(rows, "id", "left_semi"), paths[name])
    write_table(stored.groupBy("status").agg(F.count(F.lit(1)).alias("signups")), paths["report"])
    return paths


def member_data_retention(spark: SparkSession, root: str) -> DataFrame:
    paths = apply_retention(read_table(spark, root, "memberships"), RETENTION_AS_OF,
                            new_run_dir(spark, "member_retention"))
    return spark.read.parquet(paths["statuses"])


def member_dashboard(spark: SparkSession, root: str) -> DataFrame:
    members = read_table(spark, root, "memberships")
    return register.dashboard(members, identity_groups(members), DASHBOARD_AS_OF)
