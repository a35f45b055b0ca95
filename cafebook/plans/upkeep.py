"""Lasting idea and member tables that every intake run adds to.

Runs may overlap or be repeated: an attempt that an earlier run has dealt with is
left out before anything else, so it is neither added nor refused twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import memberships as mem
from ..operators import quota
from ..sources.lasting import LastingTables
from .memberships import TZ

IDEA = "source string, id bigint, pseudo string, idee string, contact string, visible boolean, created_at timestamp"
DECISION = ("attempt_id bigint, client_id bigint, ts timestamp, received_at timestamp, status string, "
            "pseudo string, idee string, contact string")
MEMBER = ("source string, id bigint, prenom string, nom string, email string, telephone string, adresse string, "
          "annee_naissance int, membre_ajoute boolean, created_at timestamp")
REFUSED = ("attempt_id bigint, ts timestamp, errors array<string>, prenom string, nom string, email string, "
           "telephone string, adresse string, annee_naissance string, website string, rgpd boolean")
MAIL = "attempt_id bigint, to_name string, to_email string, adhesion_date string"


def idea_tables(spark: SparkSession, folder: str) -> LastingTables:
    """`ideas`, the log of `decisions`, and `quotas`: after each run, the latest accepted
    times of the clients it accepted something from."""
    return LastingTables(spark, folder, ideas=IDEA, decisions=DECISION, quotas="client_id bigint, earlier array<bigint>")


def member_tables(spark: SparkSession, folder: str) -> LastingTables:
    """`members`, the `refused` sign-ups with their errors, and the `mails` to send."""
    return LastingTables(spark, folder, members=MEMBER, refused=REFUSED, mails=MAIL)


def take_over(tables: LastingTables, name: str, rows: DataFrame) -> int:
    """Add rows that were stored elsewhere before, unchanged."""
    run = tables.start()
    run.write(name, rows.withColumn("source", F.lit("stored")))
    return run.finish()


def add_ideas(tables: LastingTables, attempts: DataFrame) -> int:
    """One intake run: decide the attempts that no earlier run has decided, log the
    decisions and add the accepted ideas. The quota goes on from run to run."""
    known = tables.read("decisions").select("attempt_id")
    before = tables.read("quotas").groupBy("client_id").agg(F.max_by("earlier", "run").alias("earlier"))
    fresh = attempts.join(known, "attempt_id", "left_anti").select(
        "attempt_id", "client_id", "ts", "received_at", "website", "insert_ok", *quota.trimmed_fields())
    run = tables.start()
    log = run.write("decisions", quota.decide_attempts(
        fresh, carry=["received_at", "pseudo", "idee", "contact"], earlier=before))
    accepted = log.where(F.col("status") == "accepted")
    run.write("ideas", accepted.select(
        F.lit("form").alias("source"), F.col("attempt_id").alias("id"), "pseudo", "idee", "contact",
        F.lit(True).alias("visible"), F.col("ts").alias("created_at")))
    times = (before.join(accepted, "client_id", "left_semi").select("client_id", F.explode("earlier").alias("t"))
             .select("client_id", F.timestamp_micros("t").alias("ts"), F.lit("accepted").alias("status")))
    run.write("quotas", quota.last_accepted(accepted.select("client_id", "ts", "status").unionByName(times)))
    return run.finish()


def add_members(tables: LastingTables, attempts: DataFrame, tz: str = TZ) -> int:
    """One intake run: add the accepted sign-ups, set the others aside with their
    errors, and queue one confirmation mail for each row added."""
    known = tables.read("members").where(F.col("source") == "form").select(F.col("id").alias("attempt_id")).unionByName(
        tables.read("refused").select("attempt_id"))
    # Copies of one attempt are one sign-up.
    first = Window.partitionBy("attempt_id").orderBy("ts")
    decided = (mem.decide(attempts.join(known, "attempt_id", "left_anti"))
               .withColumn("nth", F.row_number().over(first)).where(F.col("nth") == 1))
    run = tables.start()
    added = run.write("members", mem.accepted_members(decided).select(
        F.lit("form").alias("source"), F.col("attempt_id").alias("id"), "*", F.lit(False).alias("membre_ajoute")))
    run.write("refused", mem.quarantined(decided))
    run.write("mails", mem.confirmation_payloads(added.withColumnRenamed("id", "attempt_id"), tz))
    return run.finish()
