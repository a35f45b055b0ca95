"""The sign-up intake as a stream. Decisions depend on each row alone, so the
batch job's logic runs unchanged on every micro-batch; per-batch overwrite
plus the query checkpoint give each accepted attempt exactly one member row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..operators import memberships as mem
from .common import read_batches, read_stream, write_batch

TZ = "Europe/Paris"


def run_membership_stream(spark: SparkSession, source_folder: str, out_dir: str,
                          max_files_per_trigger: int | None = None) -> dict[str, str]:
    paths = {n: os.path.join(out_dir, n)
             for n in ("members", "quarantine", "outbox", "warnings")}

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            decided = mem.decide(batch)
            members = mem.accepted_members(decided)
            write_batch(members, paths["members"], batch_id)
            write_batch(mem.quarantined(decided), paths["quarantine"], batch_id)
            write_batch(mem.confirmation_payloads(members, TZ), paths["outbox"], batch_id)
            write_batch(mem.length_warnings(mem.drop_trap_hits(batch)), paths["warnings"],
                        batch_id)
        finally:
            batch.unpersist()

    src = read_stream(spark, source_folder, "membership_attempts", max_files_per_trigger)
    q = (src.writeStream.foreachBatch(sink)
         .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return paths


def members(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    return read_batches(spark, paths["members"])
