"""The idea-box intake as a stream, in arrival order, with per-client quota
state kept across micro-batches and restarts.

A repeated delivery is dropped first, however much later it arrives: Spark
keeps the ids seen so far in its keyed state. That state grows with the number
of attempts, so long-running deployments should keep it on disk by setting
spark.sql.streaming.stateStore.providerClass to the RocksDB provider.

The new attempts of a micro-batch are stored, and only their ids, times and
kinds are sorted by client and arrival and decided in Arrow batches, so no
client's attempts are ever held together. What stays of a client is small: its
last accepted times (at most 5) and the largest ts decided so far. These are
stored with each batch, and in full every SNAPSHOT batches. A non-trap attempt
stamped earlier than an attempt already decided for the client is 'late' and is
not charged; no row is dropped for lateness, so there is no watermark.

Each batch writes everything under its own batch folder and reads what earlier
batches left, so replays after a restart overwrite instead of duplicating.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import is_blank, js_trim
from ..operators.quota import QUOTA, SPAM, STATUS_NAMES, WINDOW_MICROS, attempt_kind, decide_run
from ..sources.storage import is_folder
from .common import read_batches, read_stream, write_batch

SNAPSHOT = 50
STATE = "client_id bigint, accepted array<bigint>, max_ts bigint"
#: A decided attempt, or what is left of a client (without attempt_id).
DECIDED = "attempt_id bigint, ts_us bigint, recv_us bigint, status string, " + STATE


def _prepared(src: DataFrame) -> DataFrame:
    return src.select(
        "attempt_id", "client_id", F.unix_micros("ts").alias("ts_us"), F.unix_micros("received_at").alias("recv_us"),
        attempt_kind().alias("kind"), js_trim("pseudo").alias("pseudo"), js_trim("idee").alias("idee"),
        js_trim("contact").alias("contact"))


def decide_arrivals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decide attempts sorted by client and arrival. A client's rows may start with
    what earlier batches left of it, and end with what is left now.

    'late' is a prefix test: a non-trap attempt stamped before the largest ts
    decided so far. The other attempts are in time order among themselves, so
    they go through the same acceptance walk as the batch job."""
    names = ["attempt_id", "ts_us", "recv_us", "status", "client_id", "accepted", "max_ts"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.list_(pa.int64()), pa.int64()]
    client, carried, top = None, deque(), None

    def rows(*columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    def left() -> pa.RecordBatch:
        return rows([None], [None], [None], [None], [client], [list(carried)], [top])

    for batch in batches:
        clients, is_new, ids, ts, arrived, kind = (
            batch.column(c).to_numpy(zero_copy_only=False) for c in ("client_id", "is_new", "attempt_id", "ts_us", "recv_us", "kind"))
        starts = np.flatnonzero(np.concatenate(([True], clients[1:] != clients[:-1]))) if len(clients) else []
        for first, end in zip(starts, [*starts[1:], len(clients)]):
            if clients[first] != client:
                if client is not None:
                    yield left()
                client, carried, top = int(clients[first]), deque(), np.iinfo(np.int64).min
            if not is_new[first]:
                carried, top = deque(batch.column("accepted")[first].as_py()), batch.column("max_ts")[first].as_py()
                first += 1
            if first == end:
                continue
            own = slice(first, end)
            seen = np.maximum.accumulate(np.concatenate(([top], ts[own])))
            on_time = np.flatnonzero((kind[own] == SPAM) | (ts[own] >= seen[:-1]))
            status = np.full(end - first, "late", dtype=object)
            codes, _ = decide_run(ts[own][on_time], kind[own][on_time], carried, QUOTA, WINDOW_MICROS)
            status[on_time], top = STATUS_NAMES[codes], int(seen[-1])
            none = [None] * (end - first)
            yield rows(ids[own], ts[own], arrived[own], status, clients[own], none, none)
    if client is not None:
        yield left()


def states_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """What the batches before this one left of each client."""
    if batch_id == 0 or not is_folder(spark, path):
        return spark.createDataFrame([], STATE)
    stored = spark.read.schema(STATE + ", batch_id bigint").option("basePath", path).parquet(path)
    full = (batch_id - 1) // SNAPSHOT * SNAPSHOT
    return (stored.where(F.col("batch_id").between(full, batch_id - 1)).groupBy("client_id")
            .agg(F.max_by(F.struct("accepted", "max_ts"), "batch_id").alias("s")).select("client_id", "s.*"))


def run_idea_stream(spark: SparkSession, source_folder: str, out_dir: str,
                    max_files_per_trigger: int | None = None) -> dict[str, str]:
    paths = {n: os.path.join(out_dir, n) for n in ("arrivals", "decided", "states", "decisions", "ideas", "metrics")}

    def stored(rows: DataFrame, name: str, batch_id: int) -> DataFrame:
        """The rows as written, which no later step computes again."""
        write_batch(rows, paths[name], batch_id)
        return rows.sparkSession.read.schema(rows.schema).parquet(os.path.join(paths[name], f"batch_id={batch_id}"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        arrivals = stored(batch, "arrivals", batch_id)
        before = states_before(batch.sparkSession, paths["states"], batch_id)
        known = before.join(arrivals, "client_id", "left_semi").withColumn("is_new", F.lit(False))
        slim = arrivals.select("client_id", "attempt_id", "ts_us", "recv_us", "kind", F.lit(True).alias("is_new"))
        both = slim.unionByName(known, allowMissingColumns=True).fillna(0, ["attempt_id", "ts_us", "recv_us", "kind"])
        decided = stored(both.repartition("client_id").sortWithinPartitions("client_id", "is_new", "recv_us", "attempt_id")
                         .mapInArrow(decide_arrivals, DECIDED), "decided", batch_id)
        states = decided.where("attempt_id is null").select("client_id", "accepted", "max_ts")
        if batch_id % SNAPSHOT == 0:
            states = states.unionByName(before.join(arrivals, "client_id", "left_anti"))
        write_batch(states, paths["states"], batch_id)
        attempts = decided.where("attempt_id is not null").withColumn("ts", F.timestamp_micros("ts_us"))
        write_batch(attempts.select("attempt_id", "client_id", "ts", F.timestamp_micros("recv_us").alias("received_at"),
                                    "status"), paths["decisions"], batch_id)
        accepted = attempts.where(F.col("status") == "accepted").select("attempt_id", "ts")
        write_batch(arrivals.join(accepted, "attempt_id").select(
            F.col("attempt_id").alias("id"), "pseudo", "idee", "contact",
            F.lit(True).alias("visible"), F.col("ts").alias("created_at")), paths["ideas"], batch_id)
        write_batch(attempts.agg(F.count(F.lit(1)).alias("decided"),
                                 F.count_if(F.col("status") == "late").alias("late")), paths["metrics"], batch_id)

    new = _prepared(read_stream(spark, source_folder, "idea_attempts", max_files_per_trigger).dropDuplicates(["attempt_id"]))
    q = (new.writeStream.foreachBatch(sink)
         .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return paths


def late_attempts(spark: SparkSession, paths: dict[str, str]) -> int:
    """Number of attempts decided 'late' so far."""
    row = read_batches(spark, paths["metrics"]).agg(F.sum("late").alias("n")).first()
    return int(row["n"] or 0)


def decisions(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    return read_batches(spark, paths["decisions"])


def ideas_table(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    return read_batches(spark, paths["ideas"])

