"""Reports over members, access codes, announcements and ideas against
row-by-row versions of their rules."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from tests import brute
from tests.compare import as_multiset, diff
from tests.registry import JOBS

ROOTS = ["sf001", "odd"]
LONG_AGO = dt.datetime(1, 1, 1, tzinfo=dt.timezone.utc)


def check(got, want):
    assert as_multiset(got) == as_multiset(want), diff(got, want)


@pytest.fixture(params=ROOTS)
def root(request):
    return request.getfixturevalue(request.param)


def people(root):
    members = brute.load(root, "memberships")
    group_of = {row[0]: row[1] for row in brute.identity_groups(members)}
    found = defaultdict(list)
    for m in members:
        found[group_of[m["id"]]].append(m)
    for rows in found.values():
        rows.sort(key=lambda m: (m["created_at"] or LONG_AGO, m["id"]))
    return found


def newest(rows, field):
    given = [m[field] for m in rows if m[field] is not None and not brute.blank(str(m[field]))]
    return given[-1] if given else None


def years_later(day, n):
    try:
        return day.replace(year=day.year + n)
    except ValueError:
        return day.replace(year=day.year + n, day=28)


def test_register_sync(spark, root):
    want = []
    for group, rows in people(root).items():
        dates = [m["created_at"] for m in rows if m["created_at"]]
        pending = sum(not m["membre_ajoute"] for m in rows)
        action = "keep" if not pending else "new" if pending == len(rows) else "update"
        want.append((group, *[newest(rows, f) for f in (
            "prenom", "nom", "email", "telephone", "adresse", "annee_naissance")],
            min(dates, default=None), max(dates, default=None), len(rows), pending, action))
    check(JOBS["member_register_sync"](spark, root).collect(), want)


def test_retention(spark, root):
    today, want = dt.date(2027, 7, 1), []
    for group, rows in people(root).items():
        dates = [m["created_at"] for m in rows if m["created_at"]]
        left = gone = None
        status = "undated"
        if dates:
            left = years_later(brute.paris_date(max(dates)), 1)
            gone = years_later(left, 3)
            status = "active" if today < left else "archived" if today < gone else "expired"
        want += [(m["id"], group, left, gone, status) for m in rows]
    check(JOBS["member_data_retention"](spark, root).collect(), want)


def test_retention_tables_hold_no_expired_data(spark, odd, tmp_path):
    from cafebook.plans.register import apply_retention
    from cafebook.sources.tables import read_table
    paths = apply_retention(read_table(spark, odd, "memberships"), "2029-01-01T00:00:00Z",
                            str(tmp_path / "run"))
    status = {r["id"]: r["status"] for r in spark.read.parquet(paths["statuses"]).collect()}
    for table, kept in (("members", {"active", "undated"}), ("archive", {"archived"})):
        ids = [r["id"] for r in spark.read.parquet(paths[table]).collect()]
        assert sorted(ids) == sorted(i for i, s in status.items() if s in kept)
    assert {tuple(r) for r in spark.read.parquet(paths["report"]).collect()} \
        == set(Counter(status.values()).items())


def test_dashboard(spark, root):
    now, count = dt.datetime(2026, 5, 14, 12, tzinfo=dt.timezone.utc), Counter()
    for rows in people(root).values():
        rows = [m for m in rows if m["created_at"] and m["created_at"] <= now]
        if not rows or brute.paris_date(rows[-1]["created_at"]) <= dt.date(2025, 5, 14):
            continue
        born = newest(rows, "annee_naissance")
        codes = [d for d in re.findall("[0-9]+", newest(rows, "adresse") or "") if len(d) == 5]
        known = born is not None and 1900 <= born <= 2015
        count["age", str((2026 - born) // 10 * 10) if known else "unknown"] += 1
        count["seniority", str(2026 - brute.paris_date(rows[0]["created_at"]).year)] += 1
        count["postcode", codes[-1] if codes else "unknown"] += 1
    check(JOBS["member_dashboard"](spark, root).collect(), [(*k, n) for k, n in count.items()])


def test_form_limits_allow_the_boundary(spark):
    from cafebook.operators.memberships import form_warnings
    ideas = spark.createDataFrame([(1, "p" * 50, "i" * 500, " " + "c" * 101), (2, "\U0001f600" * 26, None, "")],
                                  "attempt_id long, pseudo string, idee string, contact string")
    signups = spark.createDataFrame([(i, y) for i, y in enumerate(["1900", "2015", "1899", "2016x", "x"])],
                                    "attempt_id long, annee_naissance string")
    got = {(r["attempt_id"], r["field"], r["value"]) for r in form_warnings(ideas, signups).collect()}
    assert got == {(1, "contact", 101), (2, "pseudo", 52), (2, "annee_naissance", 1899),
                   (3, "annee_naissance", 2016)}


def test_code_guessing(spark, root):
    client_of = {v["session_id"]: v["client_id"] for v in brute.load(root, "visits")}
    attempts = {a["attempt_id"]: a for a in brute.load(root, "access_attempts")}
    by_client = defaultdict(list)
    for r in JOBS["match_access_codes"](spark, root).collect():
        if not r["blank"] and client_of.get(r["session_id"]) is not None:
            by_client[client_of[r["session_id"]]].append(
                (attempts[r["attempt_id"]]["ts"], r["attempt_id"], r["session_id"], r["level"]))
    want = []
    for client, rows in by_client.items():
        run = longest = refused = 0
        ended = None
        for *_, level in sorted(rows, key=lambda r: r[:2]):
            if level is None:
                run, refused = run + 1, refused + 1
                longest = max(longest, run)
            else:
                ended, run = max(ended or 0, run), 0
        want.append((client, len({r[2] for r in rows}), len(rows), refused, longest, ended))
    check(JOBS["access_code_guessing"](spark, root).collect(), want)


def test_conversion(spark, root):
    visits, following = brute.load(root, "visits"), {}
    visits.sort(key=lambda v: (v["client_id"], v["started_at"], v["session_id"]))
    for a, b in zip(visits, visits[1:]):
        if a["client_id"] == b["client_id"]:
            following[a["session_id"]] = b["dismissed"]
    site_of = {v["session_id"]: v["site_id"] for v in visits}
    count = defaultdict(lambda: [0, 0, 0])
    for q in JOBS["announcement_queue"](spark, root).where("position = 1").collect():
        c = count[q["src_file"], q["src_pos"], site_of[q["session_id"]], q["id"], q["event_date"]]
        c[0] += 1
        if q["session_id"] in following:
            c[1] += 1
            c[2] += q["id"] in following[q["session_id"]]
    check(JOBS["announcement_conversion"](spark, root).collect(),
          [(*k, *c, c[2] / c[1] if c[1] else None) for k, c in count.items()])


def test_idea_funnel(spark, root):
    visits = brute.load(root, "visits")
    by_client = defaultdict(list)
    count = defaultdict(Counter)
    senders = defaultdict(set)
    for v in visits:
        by_client[v["client_id"]].append((v["started_at"], v["session_id"], v["site_id"]))
        count[v["site_id"], brute.paris_date(v["started_at"]).replace(day=1)]["sessions"] += 1
    for _, client, ts, status, _ in brute.admit(brute.load(root, "idea_attempts")):
        _, session, site = max((v for v in by_client[client] if v[0] <= ts), default=(None,) * 3)
        key = site, brute.paris_date(ts).replace(day=1)
        count[key].update(["attempts", status])
        senders[key] |= {session} - {None}
    check(JOBS["idea_funnel_by_site"](spark, root).collect(), [
        (*k, c["sessions"], len(senders[k]), *[c[n] for n in (
            "attempts", "accepted", "limited", "spam", "invalid", "failed")])
        for k, c in count.items()])
