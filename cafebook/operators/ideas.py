"""Idea-box operators: trap filter, validation, escaping, the public wall and
reports over the attempt log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import local_date, long_date
from ..functions.text import escape_html, is_blank, js_trim
from .calendar import PARIS
from .quota import QUOTA, WINDOW_MICROS
from .ranking import global_row_number


def drop_honeypot(attempts: DataFrame) -> DataFrame:
    """Attempts whose hidden field is null or blank, unchanged; copies stay."""
    return attempts.where(is_blank("website"))


def validate_ideas(attempts: DataFrame) -> DataFrame:
    d = attempts.dropDuplicates(["attempt_id"])
    return d.select("attempt_id", js_trim("pseudo").alias("pseudo"), js_trim("idee").alias("idee"),
                    js_trim("contact").alias("contact"),
                    (~is_blank("pseudo") & ~is_blank("idee") & ~is_blank("contact"))
                    .alias("is_valid"))


def escape_markup(attempts: DataFrame) -> DataFrame:
    d = attempts.dropDuplicates(["attempt_id"])
    return d.select("attempt_id", escape_html("pseudo").alias("pseudo_html"),
                    escape_html("idee").alias("idee_html"),
                    escape_html("contact").alias("contact_html"))


def public_ideas(ideas: DataFrame) -> DataFrame:
    """Visible ideas ranked newest first (null dates first, ties by id),
    without the private contact column."""
    v = ideas.where(F.col("visible")).select("id", "pseudo", "idee", "created_at")
    ranked = global_row_number(v, [F.col("created_at").desc_nulls_first(), F.col("id").asc()])
    return ranked.select("rank", "id", "pseudo", "idee", "created_at")


def idea_count(ideas: DataFrame) -> DataFrame:
    n = F.count_if(F.coalesce(F.col("visible"), F.lit(False)))
    g = ideas.agg(n.alias("n"))
    label = (F.when(F.col("n") == 0, F.lit("")).when(F.col("n") == 1, F.lit("1 idée"))
             .otherwise(F.concat(F.col("n").cast("string"), F.lit(" idées"))))
    return g.select("n", label.alias("label"))


def idea_wall(ideas: DataFrame, tz: str = PARIS) -> DataFrame:
    """The rendered wall: feed order, escaped author and text (a null shows as
    'null'), and the French long date (a missing date shows as the epoch)."""
    p = public_ideas(ideas)
    epoch = F.lit(0).cast("timestamp")
    return p.select(
        "rank", "id",
        escape_html(F.coalesce(F.col("pseudo"), F.lit("null"))).alias("pseudo_html"),
        escape_html(F.coalesce(F.col("idee"), F.lit("null"))).alias("idee_html"),
        long_date(local_date(F.coalesce(F.col("created_at"), epoch), tz), "fr").alias("date_fr"))


def outcomes_by_day(decided: DataFrame) -> DataFrame:
    def n(s):
        return F.count_if(F.col("status") == s).alias(s)
    return decided.groupBy(local_date("ts", "UTC").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"), n("accepted"), n("limited"), n("spam"),
        n("invalid"), n("failed"), F.count_distinct("client_id").alias("clients"))


def heavy_submitters(decided: DataFrame, top: int = 100) -> DataFrame:
    """The `top` clients by attempts (ties by client_id). Per-client counts
    are partial aggregations; the top-k keeps `top` rows per task."""
    per_client = decided.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "accepted").alias("accepted"),
        F.count_if(F.col("status") == "spam").alias("spam"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    best = per_client.orderBy(F.col("attempts").desc(), F.col("client_id").asc()).limit(top)
    w = Window.orderBy(F.col("attempts").desc(), F.col("client_id").asc())
    return best.select(F.row_number().over(w).alias("rank"), "client_id", "attempts",
                       "accepted", "spam", "first_ts", "last_ts")


def approx_clients_by_day(attempts: DataFrame, rsd: float = 0.01) -> DataFrame:
    return attempts.groupBy(local_date("ts", "UTC").alias("day")).agg(
        F.approx_count_distinct("client_id", rsd).cast("double").alias("approx_clients"))


def approx_length_quantiles(attempts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of trimmed idea length in code points (a
    mergeable quantile sketch, relative rank error 1/accuracy) and the exact
    population size."""
    d = attempts.dropDuplicates(["attempt_id"]).select(js_trim("idee").alias("t")) \
        .where(F.col("t").isNotNull() & (F.col("t") != ""))
    q = F.percentile_approx(F.length("t"), [0.5, 0.9, 0.99], accuracy)
    g = d.agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select("n", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"))


def late_arrivals(attempts: DataFrame) -> DataFrame:
    """Attempts that arrived after a later-stamped attempt of the same client.

    The largest ts among a client's earlier arrivals is a prefix maximum,
    computed in two levels so one busy client does not land in a single task:
    per (client, arrival hour) maxima by partial aggregation, a prefix over the
    client's hours, and a window only over the rows of one hour."""
    # Copies are identical rows, so they share client and arrival hour:
    # hash-partitioning by (client, hour) once serves the de-duplication, the
    # per-hour maxima and the window inside each hour.
    d = (attempts.select("attempt_id", "client_id", "ts", "received_at")
         .withColumn("_hour", F.date_trunc("hour", "received_at"))
         .repartition("client_id", "_hour")
         .dropDuplicates(["client_id", "_hour", "attempt_id"]))
    hours = d.groupBy("client_id", "_hour").agg(F.max("ts").alias("_hmax"))
    earlier_hours = Window.partitionBy("client_id").orderBy("_hour").rowsBetween(
        Window.unboundedPreceding, -1)
    hours = hours.withColumn("_before", F.max("_hmax").over(earlier_hours)).drop("_hmax")
    earlier_rows = Window.partitionBy("client_id", "_hour").orderBy("received_at", "attempt_id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    j = d.join(hours, ["client_id", "_hour"]) \
        .withColumn("_prev", F.greatest(F.col("_before"), F.max("ts").over(earlier_rows)))
    secs = 1_000_000.0
    out = j.where(F.col("_prev") > F.col("ts"))
    return out.select(
        "attempt_id", "client_id", "ts", "received_at",
        F.floor((F.unix_micros("received_at") - F.unix_micros("ts")) / secs).alias("delay"),
        F.floor((F.unix_micros("_prev") - F.unix_micros("ts")) / secs).alias("behind"))


def quota_pressure(decided: DataFrame) -> DataFrame:
    """Per client and UTC day: attempts, the fullest the rolling window got,
    limited attempts and when the first one was refused."""
    return decided.groupBy("client_id", local_date("ts", "UTC").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max("window_count").alias("peak_window"),
        F.count_if(F.col("status") == "limited").alias("limited"),
        F.min(F.when(F.col("status") == "limited", F.col("ts"))).alias("first_limited_at"))


def person_of(contact: Column) -> Column:
    """Who a contact stands for: a phone number by its digits, all else in lower case."""
    written = F.lower(js_trim(contact))
    digits = F.regexp_replace(written, "[^0-9]", "")
    return F.when(~F.contains(written, F.lit("@")) & (F.length(digits) >= 9), digits).otherwise(written)


def contacts_over_quota(decided: DataFrame, quota: int = QUOTA, window_micros: int = WINDOW_MICROS) -> DataFrame:
    """People with more accepted ideas in 24 hours than one browser may send: the
    largest such span, when it starts, and from how many browsers it came.

    An attempt's span reaches into the next day at most. Each day is therefore
    looked at together with the next, so that nobody's history is one task."""
    sent = decided.where(F.col("status") == "accepted").select(
        person_of(F.col("contact")).alias("person"), "client_id", F.unix_micros("ts").alias("t"))
    day = F.floor(F.col("t") / window_micros)
    near = sent.withColumn("first", F.explode(F.array(F.lit(True), F.lit(False)))) \
        .withColumn("day", F.when(F.col("first"), day).otherwise(day - 1))
    span = Window.partitionBy("person", "day").orderBy("t").rangeBetween(0, window_micros - 1)
    # The largest span; of equal ones the earliest.
    size = F.struct(F.col("n"), -F.col("t"))
    peaks = (near.withColumn("n", F.count("*").over(span)).where("first").groupBy("person")
             .agg(F.max(size).alias("peak"), F.count("*").alias("accepted")).where(F.col("peak.n") > quota)
             .select("person", F.col("peak.n").alias("peak"), (-F.col("peak.col2")).alias("start"), "accepted"))
    inside = sent.join(peaks, "person").where((F.col("t") - F.col("start")).between(0, window_micros - 1))
    return inside.groupBy("person", "peak", "start", "accepted").agg(F.count_distinct("client_id").alias("clients")) \
        .select("person", "peak", F.timestamp_micros("start").alias("peak_start"), "clients", "accepted")


STATUSES = ["accepted", "limited", "spam", "invalid", "failed"]


def funnel_by_site(decided: DataFrame, visits: DataFrame, tz: str = PARIS) -> DataFrame:
    """Per site and month: sessions, sessions that sent an idea, and what became
    of the attempts. An attempt belongs to the client's latest visit before it.

    Visits and attempts of a client are put in one order. The latest visit is a
    running maximum, taken over the client's earlier days and then within the
    day, so that a busy client is shared by several tasks."""
    visit = F.struct("started_at", "session_id", "site_id")
    events = visits.select("client_id", F.col("started_at").alias("_at"), visit.alias("_visit"),
                           F.lit(None).cast("string").alias("status")).unionByName(
        decided.select("client_id", F.col("ts").alias("_at"), "status"), allowMissingColumns=True) \
        .where(F.col("client_id").isNotNull()).withColumn("_day", F.to_date("_at"))
    earlier_days = Window.partitionBy("client_id").orderBy("_day").rowsBetween(
        Window.unboundedPreceding, -1)
    until_now = Window.partitionBy("client_id", "_day").orderBy("_at").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    days = events.groupBy("client_id", "_day").agg(F.max("_visit").alias("_last")).select(
        "client_id", "_day", F.max("_last").over(earlier_days).alias("_before"))
    traced = (events.withColumn("_today", F.max("_visit").over(until_now))
              .where(F.col("status").isNotNull()).join(days, ["client_id", "_day"])
              .withColumn("_visit", F.coalesce("_today", "_before")))
    sent = traced.groupBy(F.col("_visit.site_id").alias("site_id"),
                          F.trunc(local_date("_at", tz), "month").alias("month")).agg(
        F.count_distinct("_visit.session_id").alias("sending_sessions"),
        F.count(F.lit(1)).alias("attempts"),
        *[F.count_if(F.col("status") == s).alias(s) for s in STATUSES])
    sessions = visits.groupBy("site_id", F.trunc(local_date("started_at", tz), "month")
                              .alias("month")).agg(F.count(F.lit(1)).alias("sessions"))
    counts = ["sessions", "sending_sessions", "attempts", *STATUSES]
    return sessions.unionByName(sent, allowMissingColumns=True).groupBy("site_id", "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
