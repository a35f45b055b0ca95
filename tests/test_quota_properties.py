"""The quota decision against a row-by-row loop, on generated histories, and
with client histories split across many small Arrow batches."""

from collections import deque

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cafebook.operators.quota import (CANDIDATE, FAILED, INVALID, SPAM, STATUS_NAMES,
                                      decide_run)
from tests import brute
from tests.compare import as_multiset, diff

W = 1000


def loop(ts, kind, carried, quota=5):
    acc = list(carried)
    out = []
    for t, k in zip(ts, kind):
        c = sum(1 for a in acc if t - a < W)
        if k == SPAM:
            s = "spam"
        elif c >= quota:
            s = "limited"
        elif k == INVALID:
            s = "invalid"
        elif k == FAILED:
            s = "failed"
        else:
            s = "accepted"
            acc.append(t)
        out.append((s, c))
    return out


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.sampled_from([SPAM, INVALID, FAILED, CANDIDATE,
                                                                 CANDIDATE, CANDIDATE])),
                max_size=60),
       st.lists(st.integers(-1200, -1), max_size=5))
def test_run_matches_loop(steps, carried_offsets):
    t, ts, kind = 0, [], []
    for gap, k in steps:
        t += gap * 25
        ts.append(t)
        kind.append(k)
    carried = sorted(carried_offsets)
    status, counts = decide_run(np.array(ts, dtype=np.int64), np.array(kind, dtype=np.int8),
                                 deque(carried), 5, W)
    got = list(zip(STATUS_NAMES[status].tolist(), counts.tolist()))
    assert got == loop(ts, kind, carried)


def test_state_carries_across_small_batches(spark, odd):
    from cafebook.operators import quota
    from cafebook.sources.tables import read_table
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = quota.decide_attempts(read_table(spark, odd, "idea_attempts")).select(
            "attempt_id", "client_id", "ts", "status", "window_count").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    want = brute.admit(brute.load(odd, "idea_attempts"))
    assert as_multiset(got) == as_multiset(want), diff(got, want)


def test_carried_fields_ride_along(spark, odd):
    from cafebook.operators import quota
    from cafebook.sources.tables import read_table
    rows = quota.decide_attempts(read_table(spark, odd, "idea_attempts"),
                                 carry=["pseudo", "received_at"]).collect()
    given = {r["attempt_id"]: r for r in brute.load(odd, "idea_attempts")}
    assert len(rows) == len(given)
    assert all(r["pseudo"] == given[r["attempt_id"]]["pseudo"] for r in rows)
