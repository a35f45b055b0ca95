"""Per-session announcement queues: which of a site's events fall in each
visit's horizon, which the visitor dismissed, their order, and reach reports.

The horizon is a range condition (event date within [today, today + days]).
Rather than joining every visit with every event of its site, each calendar
row is expanded to the days + 1 visit days whose horizon holds it, and visits
join on the equality (site_id, visit day). The expansion touches the calendar,
the smaller table, and the join shuffles on a key that spreads a busy site
over its days. Spark sizes the calendar by its file, before the expansion, and
would give every task a copy of it; the merge hints keep it spread instead.
Dismissal is a per-row test on the visit's own list, so it needs no further
join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import local_date
from .calendar import HORIZON_DAYS, PARIS, with_event_date


def _visit_days(cal: DataFrame, days: int) -> DataFrame:
    d = with_event_date(cal).where(F.col("event_date").isNotNull())
    return d.select(
        "site_id", "src_file", "src_pos", "id", "event_date",
        F.explode(F.sequence(F.date_sub("event_date", days), F.col("event_date")))
        .alias("visit_day"))


def horizon_candidates(visits: DataFrame, cal: DataFrame, tz: str = PARIS,
                       days: int = HORIZON_DAYS, carry: tuple = ()) -> DataFrame:
    """One row per (visit, calendar row of its site within its horizon), with
    `dismissed_it`: the visit's list holds the event's id (a null id matches a
    null element). Visit columns or expressions in `carry` ride along."""
    v = visits.select("session_id", "site_id", "dismissed",
                      local_date("started_at", tz).alias("visit_day"), *carry)
    j = v.join(_visit_days(cal, days).hint("merge"), ["site_id", "visit_day"])
    extra = [c for c in v.columns if c not in ("session_id", "site_id", "dismissed", "visit_day")]
    return j.select(
        "session_id", "src_file", "src_pos", "site_id", "id", "event_date",
        F.datediff("event_date", "visit_day").alias("days_until"), *extra,
        F.exists(F.coalesce(F.col("dismissed"), F.array().cast("array<string>")),
                 lambda x: x.eqNullSafe(F.col("id"))).alias("dismissed_it"))


def exclude_dismissed(visits: DataFrame, cal: DataFrame, tz: str = PARIS,
                      days: int = HORIZON_DAYS, carry: tuple = ()) -> DataFrame:
    return (horizon_candidates(visits, cal, tz, days, carry).where(~F.col("dismissed_it"))
            .drop("dismissed_it"))


def announcement_queue(visits: DataFrame, cal: DataFrame, tz: str = PARIS,
                       days: int = HORIZON_DAYS, carry: tuple = ()) -> DataFrame:
    """Each session's remaining candidates numbered by date, then input order,
    with the '1 / 2' style label shown when there is more than one."""
    rows = exclude_dismissed(visits, cal, tz, days, carry)
    w = Window.partitionBy("session_id").orderBy("event_date", "src_file", "src_pos")
    whole = Window.partitionBy("session_id")
    q = (rows.withColumn("position", F.row_number().over(w).cast("int"))
         .withColumn("total", F.count(F.lit(1)).over(whole).cast("int")))
    extra = [c for c in rows.columns if c not in (
        "session_id", "src_file", "src_pos", "site_id", "id", "event_date", "days_until")]
    return q.select(
        "session_id", "position", "total", "src_file", "src_pos", "id", "event_date", *extra,
        (F.col("position") > 1).alias("has_prev"),
        (F.col("position") < F.col("total")).alias("has_next"),
        F.when(F.col("total") > 1, F.concat_ws(" / ", F.col("position").cast("string"),
                                               F.col("total").cast("string"))).alias("label"))


def _numbered(cal: DataFrame, days: int) -> DataFrame:
    """Per site and visit day, the events in the horizon numbered in display order.
    Of events that share an id only the first counts, as dismissing one dismisses
    all: an event is the first on the days after the date of the one before it."""
    d = with_event_date(cal).where(F.col("event_date").isNotNull()).select(
        "site_id", "src_file", "src_pos", "id", "event_date")
    same_id = Window.partitionBy("site_id", "id").orderBy("event_date", "src_file", "src_pos")
    since = F.greatest(F.date_sub("event_date", days),
                       F.date_add(F.lag("event_date").over(same_id), 1))
    shown = d.withColumn("_since", since).where("_since <= event_date").select(
        *d.columns, F.explode(F.sequence("_since", "event_date")).alias("visit_day"))
    order = Window.partitionBy("site_id", "visit_day").orderBy("event_date", "src_file", "src_pos", "id")
    return shown.withColumn("place", F.row_number().over(order))


def next_announcement(visits: DataFrame, cal: DataFrame, tz: str = PARIS,
                      days: int = HORIZON_DAYS) -> DataFrame:
    """The head of each session's queue: the smallest (event_date, src_file, src_pos).

    It stands at the first place of the site's day that the visitor has not
    dismissed. Only the dismissed ids are looked up, and then that one place, so
    the work follows the visits and not their number times that of the events."""
    events = _numbered(cal, days)
    # The struct lets a null in the list meet a null id.
    ids = F.transform(F.array_distinct("dismissed"), lambda x: F.struct(x.alias("id")))
    v = visits.select("session_id", "site_id", local_date("started_at", tz).alias("visit_day"),
                      F.xxhash64("dismissed").alias("_list"), F.explode_outer(ids).alias("_id"))
    gone = v.join(events.select("site_id", "visit_day", F.struct("id").alias("_id"), "place").hint("merge"),
                  ["site_id", "visit_day", "_id"], "left")
    free = (gone.groupBy("session_id", "site_id", "visit_day", "_list")
            .agg(F.sort_array(F.collect_set("place")).alias("_gone"))
            .select("session_id", "site_id", "visit_day",
                    (F.size(F.filter("_gone", lambda p, i: p == i + 1)) + 1).alias("place")))
    head = F.min(F.struct("event_date", "src_file", "src_pos", "id",
                          F.datediff("event_date", "visit_day").alias("days_until")))
    return (free.join(events.hint("merge"), ["site_id", "visit_day", "place"]).groupBy("session_id")
            .agg(head.alias("h")).select(
                "session_id", "h.src_file", "h.src_pos", "h.id", "h.event_date", "h.days_until"))


def announcement_reach(visits: DataFrame, cal: DataFrame, tz: str = PARIS,
                       days: int = HORIZON_DAYS) -> DataFrame:
    """Per calendar row with a readable date: sessions that had it in their
    horizon, that dismissed it, that still had it queued, and that saw it
    first."""
    cand = horizon_candidates(visits, cal, tz, days)
    # One pass over the candidates: a window per session marks the head of
    # its queue, then a single aggregation per event counts everything.
    order = Window.partitionBy("session_id", "dismissed_it").orderBy("event_date", "src_file",
                                                                       "src_pos")
    marked = cand.withColumn("_first", ~F.col("dismissed_it") & (F.row_number().over(order) == 1))
    counts = marked.groupBy("src_file", "src_pos").agg(
        F.count(F.lit(1)).alias("candidate_sessions"),
        F.count_if("dismissed_it").alias("dismissed_sessions"),
        F.count_if("_first").alias("first_sessions"))
    base = with_event_date(cal).where(F.col("event_date").isNotNull()) \
        .select("src_file", "src_pos", "site_id", "id", "event_date")
    out = base.join(counts, ["src_file", "src_pos"], "left")
    zero = F.lit(0).cast("bigint")
    cs = F.coalesce(F.col("candidate_sessions"), zero)
    ds = F.coalesce(F.col("dismissed_sessions"), zero)
    return out.select("src_file", "src_pos", "site_id", "id", "event_date",
                      cs.alias("candidate_sessions"), ds.alias("dismissed_sessions"),
                      (cs - ds).alias("queued_sessions"),
                      F.coalesce(F.col("first_sessions"), zero).alias("first_sessions"))


def site_activity(visits: DataFrame, cal: DataFrame, tz: str = PARIS,
                  days: int = HORIZON_DAYS) -> DataFrame:
    """Per site and month: events held, sessions, sessions with a non-empty
    queue and sessions that dismissed something."""
    events = (with_event_date(cal).where(F.col("event_date").isNotNull())
              .groupBy("site_id", F.trunc("event_date", "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("events")))
    announced = (exclude_dismissed(visits, cal, tz, days).select("session_id").distinct()
                 .withColumn("_announced", F.lit(True)))
    v = visits.select("session_id", "site_id", "dismissed",
                      F.trunc(local_date("started_at", tz), "month").alias("month"))
    sessions = (v.join(announced, "session_id", "left")
                .groupBy("site_id", "month").agg(
                    F.count(F.lit(1)).alias("sessions"),
                    F.count_if(F.coalesce(F.col("_announced"), F.lit(False))).alias("announced"),
                    F.count_if(F.size(F.coalesce(F.col("dismissed"),
                                                 F.array().cast("array<string>"))) > 0)
                    .alias("dismissing")))
    zero = F.lit(0).cast("bigint")
    return events.join(sessions, ["site_id", "month"], "full").select(
        "site_id", "month",
        F.coalesce("events", zero).alias("events"),
        F.coalesce("sessions", zero).alias("sessions"),
        F.coalesce("announced", zero).alias("announced"),
        F.coalesce("dismissing", zero).alias("dismissing"))


def with_next_dismissed(visits: DataFrame) -> DataFrame:
    """session_id, site_id and `next`: the dismissed list of the client's next
    session, in a struct that is null when there is none. The next session is
    looked up within the day first, then among the first sessions of later days."""
    v = visits.select("session_id", "site_id", "client_id", "started_at",
                      F.to_date("started_at").alias("_day"), F.struct("dismissed").alias("_list"))
    order = F.struct("started_at", "session_id")
    days = v.groupBy("client_id", "_day").agg(F.min_by("_list", order).alias("_first"))
    later = Window.partitionBy("client_id").orderBy("_day")
    days = days.select("client_id", "_day", F.lead("_first").over(later).alias("_later"))
    today = Window.partitionBy("client_id", "_day").orderBy("started_at", "session_id")
    v = v.withColumn("_today", F.lead("_list").over(today))
    return v.join(days, ["client_id", "_day"]).select(
        "session_id", "site_id", F.coalesce("_today", "_later").alias("next"))


def announcement_conversion(visits: DataFrame, cal: DataFrame, tz: str = PARIS,
                            days: int = HORIZON_DAYS) -> DataFrame:
    """Per event that some session saw first: those sessions, how many have a
    next session of the same client, and in how many of these the event had
    been dismissed."""
    seen = next_announcement(visits, cal, tz, days).join(with_next_dismissed(visits), "session_id")
    dismissed = F.exists(F.coalesce("next.dismissed", F.array().cast("array<string>")),
                         lambda x: x.eqNullSafe(F.col("id")))
    counts = seen.groupBy("src_file", "src_pos", "site_id", "id", "event_date").agg(
        F.count(F.lit(1)).alias("first_sessions"), F.count("next").alias("returning"),
        F.count_if(F.col("next").isNotNull() & dismissed).alias("converted"))
    return counts.withColumn("rate", F.when(F.col("returning") > 0,
                                            F.col("converted") / F.col("returning")))
