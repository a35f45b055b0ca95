"""Access-code audits and pseudonymized identifiers.

Codes are checked by their salted double SHA-256 against the access-level
table, joined on the digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import local_date
from ..functions.digest import double_sha256
from ..functions.text import js_trim


def match_access_codes(attempts: DataFrame, credentials: DataFrame, salt: str,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Per attempt: whether the trimmed code is blank and the highest level
    whose digest matches and that meets the page's requirement, else null.
    Columns named in `keep` are carried through."""
    cols = ["attempt_id", "session_id", "required", "blank", "level", *keep]
    a = attempts.withColumn("_code", js_trim("code"))
    blank = F.col("_code").isNull() | (F.col("_code") == F.lit(""))
    a = a.withColumn("blank", blank).withColumn("_dg", double_sha256(F.col("_code"), salt))
    levels = (credentials.where("level is not null and digest is not null")
              .groupBy(F.col("digest").alias("_dg")).agg(F.collect_set("level").alias("_levels")))
    enough = F.filter("_levels", lambda level: level >= F.col("required"))
    best = F.when(~F.col("blank"), F.array_max(enough)).cast("int")
    return a.join(levels, "_dg", "left").withColumn("level", best).select(*cols)


def access_audit_by_day(attempts: DataFrame, credentials: DataFrame, salt: str) -> DataFrame:
    """Per UTC day of the attempts: how many, blank, granted per level,
    refused and distinct sessions."""
    m = match_access_codes(attempts, credentials, salt, keep=("ts",))
    return m.groupBy(local_date("ts", "UTC").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if("blank").alias("blank"),
        F.count_if(F.col("level") == 1).alias("granted_1"),
        F.count_if(F.col("level") == 2).alias("granted_2"),
        F.count_if(~F.col("blank") & F.col("level").isNull()).alias("refused"),
        F.count_distinct("session_id").alias("sessions"))


def pseudonymize(df: DataFrame, column: str, salt: str, out: str) -> DataFrame:
    """Replace `column` by its salted double digest, used exactly as stored."""
    return df.withColumn(out, double_sha256(F.col(column), salt)).drop(column)


def code_guessing(attempts: DataFrame, credentials: DataFrame, visits: DataFrame,
                  salt: str) -> DataFrame:
    """Per client: attempts with a code, refused ones, the longest run of refused
    attempts, and the longest one that a granted attempt ended.

    A run is named by the number of granted attempts before it. That number is
    summed over the client's days first and then within one day, so a busy client
    is not ordered in a single task."""
    clients = visits.select("session_id", "client_id").where(F.col("client_id").isNotNull())
    tried = (match_access_codes(attempts, credentials, salt, keep=("ts",)).where(~F.col("blank"))
             .join(clients, "session_id")
             .select("client_id", "session_id", "ts", "attempt_id", F.to_date("ts").alias("_day"),
                     F.col("level").isNotNull().cast("long").alias("_granted")))
    earlier_days = Window.partitionBy("client_id").orderBy("_day").rowsBetween(
        Window.unboundedPreceding, -1)
    earlier_today = Window.partitionBy("client_id", "_day").orderBy("ts", "attempt_id").rowsBetween(
        Window.unboundedPreceding, -1)
    days = tried.groupBy("client_id", "_day").agg(F.sum("_granted").alias("_n")).select(
        "client_id", "_day", F.coalesce(F.sum("_n").over(earlier_days), F.lit(0)).alias("_before"))
    runs = (tried.withColumn("_today", F.coalesce(F.sum("_granted").over(earlier_today), F.lit(0)))
            .join(days, ["client_id", "_day"])
            .groupBy("client_id", (F.col("_before") + F.col("_today")).alias("_run"))
            .agg(F.count(F.lit(1)).alias("_n"), F.sum("_granted").alias("_granted")))
    refused = F.col("_n") - F.col("_granted")
    per_client = runs.groupBy("client_id").agg(
        F.sum("_n").alias("attempts"), F.sum(refused).alias("refused"),
        F.max(refused).alias("longest_run"),
        F.max(F.when(F.col("_granted") > 0, refused)).alias("run_before_grant"))
    sessions = tried.groupBy("client_id").agg(F.count_distinct("session_id").alias("sessions"))
    return per_client.join(sessions, "client_id").select(
        "client_id", "sessions", "attempts", "refused", "longest_run", "run_before_grant")
