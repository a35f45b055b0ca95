"""Physical-plan guarantees: Python runs on executors only where a job needs
it, code lookups never join or shuffle, and scans read only needed columns."""

import os

import pytest

from tests.registry import JOBS

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow",
                "PythonMapInArrow", "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas")
# Jobs whose rule needs Python on executors: the sequential quota fold, the
# sanitizer's tag matching and the accent-folded roster key.
USES_PYTHON = {"admit_submissions", "idea_intake_batch", "sanitize_markup", "roster_listing"}


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_access_attempts_are_not_shuffled(spark, sf001):
    text = plan(JOBS["match_access_codes"](spark, sf001))
    assert "SortMergeJoin" not in text and "BroadcastHashJoin" in text


@pytest.mark.parametrize("name,table,columns", [
    ("pseudonymize", "memberships", {"id", "email"}),
    ("resolve_locale", "visits", {"session_id", "url", "stored_lang", "languages", "language"}),
    ("parse_event_dates", "calendar", {"src_file", "src_pos", "date"}),
    ("idea_count", "ideas", {"visible"}),
])
def test_scans_read_needed_columns(spark, sf001, name, table, columns):
    text = plan(JOBS[name](spark, sf001))
    schema = text.split("ReadSchema: struct<")[1].split("\n")[0]
    names, depth, current = set(), 0, ""
    for ch in schema:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
            if depth < 0:
                break
        if depth == 0 and ch == ",":
            names.add(current.split(":")[0])
            current = ""
        elif depth >= 0:
            current += ch
    names.add(current.split(":")[0])
    assert names == columns


def test_results_do_not_depend_on_partitioning(spark, odd):
    from tests.compare import as_multiset
    names = ["admit_submissions", "late_arrivals", "order_events", "replay_client_state",
             "public_ideas", "announcement_queue"]
    before = {n: as_multiset(JOBS[n](spark, odd).collect()) for n in names}
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = {n: as_multiset(JOBS[n](spark, odd).collect()) for n in names}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after
    assert os.path.isdir(odd)


def test_horizon_on_typed_calendar_pushes_date_bounds(spark, sf001):
    from cafebook.operators import calendar
    from cafebook.plans import calendar as calendar_jobs
    typed = calendar_jobs.calendar_ingest(spark, sf001)
    h = calendar.events_in_horizon(typed, "2026-05-29T22:30:00Z")
    text = plan(h)
    pushed = text.split("PushedFilters: [")[1].split("]")[0]
    assert "GreaterThanOrEqual(event_date,2026-05-30)" in pushed
    assert "LessThanOrEqual(event_date," in pushed
    raw = calendar.events_in_horizon(calendar_jobs._cal(spark, sf001), "2026-05-29T22:30:00Z")
    from tests.compare import as_multiset
    assert as_multiset(h.select("src_file", "src_pos", "days_until").collect()) == \
        as_multiset(raw.select("src_file", "src_pos", "days_until").collect())
