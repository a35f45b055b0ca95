"""The idea box's rolling quota: at most 5 accepted submissions per client in
any rolling 24 hours, decided attempt by attempt.

Whether an attempt is accepted depends on the acceptances before it, so a
windowed count cannot express the rule. Only attempts that could be accepted
matter for it. They are sorted into one list per client and day, and where 24
hours pass without one, the quota is empty again: the history is cut there, and
its pieces are walked by different tasks. The walk keeps the last 5 accepted
times as its only state. A client who never pauses for 24 hours is one piece;
its task gets sorted lists of times and ids and looks up at most 5 of them for
each 24 hours.

Everything else is native: each attempt meets its client's acceptances of the
same and the previous 24-hour slot, counts those still inside its window, and
takes its status from that count. Attempts are spread by client and slot, so a
busy client's history is shared by many tasks.

Decisions can go on from earlier ones: all that these leave behind is each
client's last 5 accepted times.
"""

from __future__ import annotations

from bisect import insort
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import instant_micros
from ..functions.text import is_blank, js_trim

QUOTA = 5
WINDOW_MICROS = 86_400_000_000
HOUR_MICROS = 3_600_000_000

SPAM, INVALID, FAILED, CANDIDATE = 0, 1, 2, 3


def attempt_kind():
    """What an attempt would be if the quota allowed it."""
    return (F.when(~is_blank("website"), F.lit(SPAM))
            .when(is_blank("pseudo") | is_blank("idee") | is_blank("contact"), F.lit(INVALID))
            .when(~F.col("insert_ok"), F.lit(FAILED))
            .otherwise(F.lit(CANDIDATE)))


STATUS_NAMES = np.array(["spam", "limited", "invalid", "failed", "accepted"], dtype=object)
_SPAM, _LIMITED, _INVALID, _FAILED, _ACCEPTED = range(5)


def accepted_positions(ts: np.ndarray, carried: deque, quota: int, window: int) -> np.ndarray:
    """Which of one client's sorted candidate times are accepted, given its latest
    accepted times. Updates `carried`, kept in order, to the latest `quota` of them;
    they can be later than `ts` where they stem from another run.

    While the window is full, every candidate before its oldest entry expires
    is refused, so the walk jumps there by binary search: it takes as many steps
    as there are acceptances, not candidates."""
    taken = []
    i = 0
    while i < len(ts):
        live = [a for a in carried if ts[i] - a < window]
        if len(live) < quota:
            insort(carried, int(ts[i]))
            taken.append(i)
            i += 1
            while len(carried) > quota:
                carried.popleft()
        else:
            i = int(np.searchsorted(ts, live[0] + window, side="left"))
    return np.array(taken, dtype=np.int64)


def decide_run(ts: np.ndarray, kind: np.ndarray, carried: deque, quota: int,
               window: int) -> tuple[np.ndarray, np.ndarray]:
    """Statuses and window counts of one client's rows, already in decision
    order, given the client's last accepted times from earlier rows. Updates
    `carried` in place to the last `quota` accepted times."""
    n = len(ts)
    cand = np.flatnonzero(kind == CANDIDATE)
    prev = np.array(sorted(carried), dtype=np.int64)
    acc_rows = cand[accepted_positions(ts[cand], carried, quota, window)]
    acc_ts = ts[acc_rows]
    # Accepted attempts decided before each row and still inside its window:
    # earlier acceptances of this run plus the carried ones.
    pos = np.arange(n)
    before = np.searchsorted(acc_rows, pos, side="left")
    expired = np.minimum(np.searchsorted(acc_ts, ts - window, side="right"), before)
    carried_live = len(prev) - np.searchsorted(prev, ts - window, side="right")
    counts = (before - expired + carried_live).astype(np.int32)
    status = np.full(n, _LIMITED, dtype=np.int8)
    free = counts < quota
    status[free & (kind == INVALID)] = _INVALID
    status[free & (kind == FAILED)] = _FAILED
    status[acc_rows] = _ACCEPTED
    status[kind == SPAM] = _SPAM
    return status, counts


def _walk(quota: int, window: int):
    """Keep the accepted ones of the candidates in `hits`, lists in order of client,
    piece and day."""
    def run(batches):
        piece, carried = None, deque()
        for batch in batches:
            hits = batch.column("hits")
            times, ids = (f.to_numpy() for f in hits.flatten().flatten())
            ends = np.cumsum(hits.value_lengths().to_numpy())
            clients = batch.column("client_id").to_numpy()
            pieces = list(zip(clients.tolist(), batch.column("piece").to_pylist()))
            starts = [i for i in range(len(pieces)) if i == 0 or pieces[i] != pieces[i - 1]]
            taken = []
            for first, after in zip(starts, [*starts[1:], len(pieces)]):
                if pieces[first] != piece:
                    piece, carried = pieces[first], deque(batch.column("earlier")[first].as_py() or [])
                at = ends[first - 1] if first else 0
                taken.append(at + accepted_positions(times[at:ends[after - 1]], carried, quota, window))
            rows = np.concatenate([np.empty(0, np.int64), *taken])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (clients[np.searchsorted(ends, rows, side="right")], times[rows], ids[rows])],
                names=["client_id", "_t", "attempt_id"])
    return run


def accepted_attempts(attempts: DataFrame, quota: int = QUOTA, window_micros: int = WINDOW_MICROS,
                      earlier: DataFrame | None = None) -> DataFrame:
    """client_id, _t (microseconds) and attempt_id of the accepted attempts.
    `earlier` is as in `decide_attempts`."""
    t = F.unix_micros("ts")
    # With keys that are known not to be null, one shuffle serves both uses of the lists.
    day = F.coalesce(t - F.pmod(t, F.lit(window_micros)), F.lit(0)).alias("day")
    known = F.col("client_id").isNotNull() & F.col("ts").isNotNull()
    listed = (attempts.where(known & (attempt_kind() == CANDIDATE)).groupBy("client_id", day)
              .agg(F.array_sort(F.collect_set(F.struct(t.alias("t"), "attempt_id"))).alias("hits")))
    days = Window.partitionBy("client_id").orderBy("day")
    bounds = listed.select("client_id", "day", F.col("hits")[0]["t"].alias("first"),
                           F.element_at("hits", -1)["t"].alias("last"))
    rested = F.col("first") - F.lag("last").over(days) >= window_micros
    pieces = (bounds.withColumn("cut", rested.cast("int"))
              .select("client_id", "day", F.coalesce(F.sum("cut").over(days), F.lit(0)).alias("piece")))
    pieces = pieces.join(earlier, "client_id", "left") if earlier is not None else \
        pieces.withColumn("earlier", F.lit(None).cast("array<bigint>"))
    return (listed.join(pieces, ["client_id", "day"]).repartition("client_id", "piece")
            .sortWithinPartitions("client_id", "piece", "day").select("client_id", "piece", "earlier", "hits")
            .mapInArrow(_walk(quota, window_micros), "client_id bigint, _t bigint, attempt_id bigint"))


def decide_attempts(attempts: DataFrame, carry: list[str] | None = None, quota: int = QUOTA,
                    window_micros: int = WINDOW_MICROS, earlier: DataFrame | None = None) -> DataFrame:
    """Status of every distinct attempt: 'spam', 'limited', 'invalid',
    'failed' or 'accepted', and window_count, the accepted attempts of the same
    client still inside the rolling window just before the decision.

    Repeated deliveries (same attempt_id, identical rows) count once. Columns
    in `carry` ride along unchanged. `earlier` (client_id, earlier: see
    `last_accepted`) holds what earlier decisions left; those acceptances count
    even if they are later than an attempt, up to `quota` of them."""
    carry = [c for c in (carry or []) if c not in ("attempt_id", "client_id", "ts")]
    width = F.lit(window_micros)
    t = F.col("_t")
    slot = t - F.pmod(t, width)
    rows = (attempts.select("attempt_id", "client_id", "ts", *carry, attempt_kind().alias("_kind"),
                            F.unix_micros("ts").alias("_t"))
            .withColumn("_slot", slot).repartition("client_id", "_slot")
            .dropDuplicates(["client_id", "_slot", "attempt_id"]))
    recent = accepted_attempts(attempts, quota, window_micros, earlier) \
        .withColumn("_slot", F.explode(F.array(slot, slot + width))) \
        .groupBy("client_id", "_slot").agg(F.collect_list(F.struct("_t", "attempt_id")).alias("_recent"))
    inside = F.filter("_recent", lambda a: (a["_t"] > t - width) & (
        (a["_t"] < t) | ((a["_t"] == t) & (a["attempt_id"] < F.col("attempt_id")))))
    count = F.when(F.col("_recent").isNull(), 0).otherwise(F.size(inside))
    met = rows.join(recent, ["client_id", "_slot"], "left")
    if earlier is not None:
        slots = attempts.select("client_id", F.unix_micros("ts").alias("_t")).select("client_id", slot.alias("_slot")).distinct()
        met = met.join(slots.join(earlier, "client_id"), ["client_id", "_slot"], "left")
        count = count + F.coalesce(F.size(F.filter("earlier", lambda a: a > t - width)), F.lit(0))
    status = (F.when(F.col("_kind") == SPAM, "spam").when(F.col("window_count") >= quota, "limited")
              .when(F.col("_kind") == INVALID, "invalid").when(F.col("_kind") == FAILED, "failed")
              .otherwise("accepted"))
    return (met.withColumn("window_count", count)
            .select("attempt_id", "client_id", "ts", *carry, status.alias("status"), "window_count"))


def last_accepted(decided: DataFrame, quota: int = QUOTA) -> DataFrame:
    """client_id and `earlier`, the client's latest `quota` accepted times in
    order: all that its later decisions need to know."""
    latest = Window.partitionBy("client_id").orderBy(F.desc("ts"))
    last = (decided.where(F.col("status") == "accepted").select("client_id", "ts")
            .withColumn("nth", F.row_number().over(latest)).where(F.col("nth") <= quota))
    return last.groupBy("client_id").agg(F.array_sort(F.collect_list(F.unix_micros("ts"))).alias("earlier"))


def trimmed_fields():
    return [js_trim("pseudo").alias("pseudo"), js_trim("idee").alias("idee"),
            js_trim("contact").alias("contact")]


def cooldown_status(decided: DataFrame, as_of: str, quota: int = QUOTA) -> DataFrame:
    """Per client at as_of: accepted attempts in the last 24 hours (later ones
    ignored), whether the quota blocks it, and the whole hours until it
    frees up."""
    now = F.lit(instant_micros(as_of))
    t = F.unix_micros("ts")
    recent = (F.col("status") == "accepted") & (t <= now) & (now - t < F.lit(WINDOW_MICROS))
    g = decided.groupBy("client_id").agg(
        F.count_if(recent).cast("int").alias("recent"),
        F.min(F.when(recent, t)).alias("_oldest"))
    blocked = F.col("recent") >= quota
    left = F.ceil((F.col("_oldest") + F.lit(WINDOW_MICROS) - now) / F.lit(HOUR_MICROS))
    return g.select("client_id", "recent", blocked.alias("blocked"),
                    F.when(blocked, left).cast("int").alias("hours_left"))
