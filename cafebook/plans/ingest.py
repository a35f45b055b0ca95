"""Calendar ingestion: split raw rows into a typed table and a quarantine."""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.calendar import with_event_date
from ..sources.storage import read_back, write_table

log = logging.getLogger(__name__)

TYPED_ORDER = ["src_file", "src_pos", "site_id", "id", "date", "event_date", "titre",
               "titre_en", "heureDebut", "heureFin", "lieu", "lieu_en", "description",
               "description_en", "confirmationMail", "photos", "photo_alt", "liens",
               "heure_debut", "heure_fin", "jour_semaine", "public", "categorie"]


@dataclass
class IngestResult:
    typed: DataFrame
    quarantine: DataFrame
    good_rows: int
    quarantined_rows: int


def ingest_calendar(spark: SparkSession, raw: DataFrame, out_dir: str) -> IngestResult:
    """One pass over the raw rows writes both outputs: the rows are tagged
    once, written partitioned by outcome, and each side is read back from its
    own partition folder."""
    tagged = with_event_date(raw).withColumn(
        "_outcome", F.when(F.col("event_date").isNull(), F.lit("bad_date")).otherwise(F.lit("ok")))
    staging = os.path.join(out_dir, "by_outcome")
    write_table(tagged, staging, mode="errorifexists", partition_by=["_outcome"])
    both = read_back(tagged, staging)
    typed = both.where(F.col("_outcome") == "ok").select(*TYPED_ORDER)
    quarantine = (both.where(F.col("_outcome") == "bad_date")
                  .select(*[c for c in raw.columns], F.lit("bad_date").alias("reason")))
    # One row per outcome, so at most two rows reach the driver.
    summary = both.groupBy("_outcome").agg(F.count(F.lit(1)).alias("n"))
    summary.write.mode("errorifexists").parquet(os.path.join(out_dir, "counts"))
    saved = read_back(summary, os.path.join(out_dir, "counts")).collect()
    counts = {r["_outcome"]: r["n"] for r in saved}
    good, bad = int(counts.get("ok", 0)), int(counts.get("bad_date", 0))
    log.info("calendar ingest: %d typed rows, %d quarantined", good, bad)
    return IngestResult(typed, quarantine, good, bad)
