"""Streaming jobs over a table split into several files: several
micro-batches, a stop and restart from the checkpoint in the middle, and the
same final result as the batch rules."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from cafebook.streaming import hourly, idea_intake
from tests import brute
from tests.compare import as_multiset, diff


def split_table(root, table, order, parts, dest):
    """Write the table as `parts` files in arrival order under dest/table."""
    t = pq.read_table(os.path.join(root, f"{table}.parquet")).sort_by(order)
    os.makedirs(os.path.join(dest, table), exist_ok=True)
    step = -(-t.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(dest, table, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), name)
        os.utime(name, (1_700_000_000 + i, 1_700_000_000 + i))  # the stream takes files by age
        names.append(name)
    return names


def staged_runs(run, src, out, files):
    """Run the stream over the first half of the files, then add the rest and
    restart from the same checkpoint."""
    hidden = files[len(files) // 2:]
    parked = os.path.join(os.path.dirname(src), "parked")
    os.makedirs(parked, exist_ok=True)
    for f in hidden:
        os.rename(f, os.path.join(parked, os.path.basename(f)))
    first = run(src, out)
    for f in hidden:
        os.rename(os.path.join(parked, os.path.basename(f)), f)
    return first, run(src, out)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_idea_intake_stream_restarts(spark, request, which):
    root = request.getfixturevalue(which)
    tmp = tempfile.mkdtemp(prefix="cafebook-stream-test-")
    src, out = os.path.join(tmp, "src"), os.path.join(tmp, "out")
    files = split_table(root, "idea_attempts", [("received_at", "ascending"),
                                                ("attempt_id", "ascending")], 6, src)
    _, paths = staged_runs(
        lambda s, o: idea_intake.run_idea_stream(spark, s, o, max_files_per_trigger=2),
        src, out, files)
    got = idea_intake.decisions(spark, paths).select(
        "attempt_id", "client_id", "ts", "received_at", "status").collect()
    want = brute.intake_stream(brute.load(root, "idea_attempts"))
    assert as_multiset(got) == as_multiset(want), diff(got, want)
    late = sum(1 for w in want if w[4] == "late")
    assert idea_intake.late_attempts(spark, paths) == late
    accepted = {w[0] for w in want if w[4] == "accepted"}
    ids = [r["id"] for r in idea_intake.ideas_table(spark, paths).collect()]
    assert sorted(ids) == sorted(accepted)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_hourly_stream_counts(spark, request, which):
    root = request.getfixturevalue(which)
    tmp = tempfile.mkdtemp(prefix="cafebook-stream-test-")
    src, out = os.path.join(tmp, "src"), os.path.join(tmp, "out")
    files = split_table(root, "idea_attempts", [("received_at", "ascending")], 4, src)
    _, table = staged_runs(
        lambda s, o: hourly.run_hourly_stream(spark, s, o, max_files_per_trigger=1),
        src, out, files)
    got = hourly.hourly_counts(spark, table).collect()
    rows = {r["attempt_id"]: r for r in brute.load(root, "idea_attempts")}
    c = {}
    for r in rows.values():
        h = r["received_at"].astimezone(dt.timezone.utc).replace(minute=0, second=0, microsecond=0)
        k = c.setdefault(h, Counter())
        k["a"] += 1
        k["t"] += not brute.blank(r["website"])
        k["l"] += (r["received_at"] - r["ts"]) > dt.timedelta(hours=1)
    want = [(h, k["a"], k["t"], k["l"]) for h, k in c.items()]
    assert as_multiset(got) == as_multiset(want), diff(got, want)


def _sorted_attempts(root):
    return pq.read_table(os.path.join(root, "idea_attempts.parquet")).sort_by(
        [("received_at", "ascending"), ("attempt_id", "ascending")])


def _stream_pieces(spark, pieces, order_first, order_later):
    """Write pieces as files; stream the files in `order_first`, then add the
    rest and restart. Returns the decisions."""
    tmp = tempfile.mkdtemp(prefix="cafebook-stream-test-")
    src, out, parked = (os.path.join(tmp, n) for n in ("src", "out", "parked"))
    os.makedirs(os.path.join(src, "idea_attempts"))
    os.makedirs(parked)
    names = [f"part-{i}.parquet" for i in range(len(pieces))]
    for piece, name in zip(pieces, names):
        pq.write_table(piece, os.path.join(parked, name))
    for batch in (order_first, order_later):
        for i in batch:
            os.rename(os.path.join(parked, names[i]), os.path.join(src, "idea_attempts", names[i]))
        paths = idea_intake.run_idea_stream(spark, src, out, max_files_per_trigger=1)
    return idea_intake.decisions(spark, paths).collect()


def test_idea_stream_copy_split_across_batches(spark, odd):
    """A repeated delivery whose two copies land in consecutive batches is
    decided once, and the result equals the arrival-order rule."""
    t = _sorted_attempts(odd)
    ids = t.column("attempt_id").to_pylist()
    cut = next(i for i in range(1, len(ids)) if ids[i] == ids[i - 1])
    got = _stream_pieces(spark, [t.slice(0, cut), t.slice(cut)], [0], [1])
    got = [tuple(r[c] for c in ("attempt_id", "client_id", "ts", "received_at", "status"))
           for r in got]
    want = brute.intake_stream(brute.load(odd, "idea_attempts"))
    assert as_multiset(got) == as_multiset(want), diff(got, want)


def test_idea_stream_out_of_order_files(spark, odd):
    """A later-arriving file streamed before an earlier one: every attempt
    still gets exactly one decision."""
    t = _sorted_attempts(odd)
    ids = t.column("attempt_id").to_pylist()
    cuts = [c for c in (len(ids) // 3, 2 * len(ids) // 3)]
    cuts = [next(c2 for c2 in range(c, len(ids)) if ids[c2] != ids[c2 - 1]) for c in cuts]
    pieces = [t.slice(0, cuts[0]), t.slice(cuts[0], cuts[1] - cuts[0]), t.slice(cuts[1])]
    got = [r["attempt_id"] for r in _stream_pieces(spark, pieces, [0, 2], [1])]
    assert sorted(got) == sorted(set(ids))


@pytest.mark.parametrize("snapshot", [2, 50])
def test_idea_stream_copies_several_batches_apart(spark, odd, monkeypatch, snapshot):
    """Attempts delivered again long after, in the opposite order, change nothing,
    however often the clients' states are stored in full."""
    monkeypatch.setattr(idea_intake, "SNAPSHOT", snapshot)
    t = _sorted_attempts(odd)
    third = len(t) // 3
    again = t.slice(0, 50).take(list(range(49, -1, -1)))
    got = _stream_pieces(spark, [t.slice(0, third), t.slice(third, third), t.slice(2 * third), again],
                         [0, 1], [2, 3])
    got = [tuple(r[c] for c in ("attempt_id", "client_id", "ts", "received_at", "status"))
           for r in got]
    want = brute.intake_stream(brute.load(odd, "idea_attempts"))
    assert as_multiset(got) == as_multiset(want), diff(got, want)
