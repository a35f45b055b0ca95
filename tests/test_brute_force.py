"""Spark jobs against plain-Python versions of their rules, on sf0.01 and on
the odd tables."""

import datetime as dt
import math
import re
import urllib.parse
from collections import Counter

import pytest

from tests import brute
from tests.compare import as_multiset, diff
from tests.registry import JOBS

ROOTS = ["sf001", "odd"]


def check(got, want):
    assert as_multiset(got) == as_multiset(want), diff(got, want)


@pytest.mark.parametrize("which", ROOTS)
def test_admit_submissions(spark, request, which):
    root = request.getfixturevalue(which)
    got = JOBS["admit_submissions"](spark, root).collect()
    check(got, brute.admit(brute.load(root, "idea_attempts")))


@pytest.mark.parametrize("which", ROOTS)
def test_quota_reports(spark, request, which):
    root = request.getfixturevalue(which)
    decided = brute.admit(brute.load(root, "idea_attempts"))
    # daily outcomes
    days = {}
    for aid, cid, ts, s, _ in decided:
        d = days.setdefault(ts.astimezone(dt.timezone.utc).date(), Counter())
        d["attempts"] += 1
        d[s] += 1
    clients = {}
    for aid, cid, ts, s, _ in decided:
        clients.setdefault(ts.astimezone(dt.timezone.utc).date(), set()).add(cid)
    want = [(d, c["attempts"], c["accepted"], c["limited"], c["spam"], c["invalid"], c["failed"],
             len(clients[d])) for d, c in days.items()]
    check(JOBS["quota_outcomes_by_day"](spark, root).collect(), want)
    # cooldown at the fixed instant
    now = dt.datetime(2026, 6, 15, 12, tzinfo=dt.timezone.utc)
    per = {}
    for aid, cid, ts, s, _ in decided:
        per.setdefault(cid, [])
        if s == "accepted" and ts <= now and now - ts < dt.timedelta(hours=24):
            per[cid].append(ts)
    want = []
    for cid, acc in per.items():
        blocked = len(acc) >= 5
        left = math.ceil((min(acc) + dt.timedelta(hours=24) - now) / dt.timedelta(hours=1)) if blocked else None
        want.append((cid, len(acc), blocked, left))
    check(JOBS["cooldown_status"](spark, root).collect(), want)
    # top submitters
    stats = {}
    for aid, cid, ts, s, _ in decided:
        st = stats.setdefault(cid, [0, 0, 0, ts, ts])
        st[0] += 1
        st[1] += s == "accepted"
        st[2] += s == "spam"
        st[3] = min(st[3], ts)
        st[4] = max(st[4], ts)
    order = sorted(stats.items(), key=lambda kv: (-kv[1][0], kv[0]))[:100]
    want = [(i + 1, cid, *st) for i, (cid, st) in enumerate(order)]
    check(JOBS["heavy_submitters"](spark, root).collect(), want)


@pytest.mark.parametrize("which", ROOTS)
def test_idea_intake_batch(spark, request, which):
    root = request.getfixturevalue(which)
    rows = {r["attempt_id"]: r for r in brute.load(root, "idea_attempts")}
    want = [(aid, brute.trim(rows[aid]["pseudo"]), brute.trim(rows[aid]["idee"]),
             brute.trim(rows[aid]["contact"]), True, ts)
            for aid, _, ts, s, _ in brute.admit(list(rows.values())) if s == "accepted"]
    check(JOBS["idea_intake_batch"](spark, root).collect(), want)


@pytest.mark.parametrize("which", ROOTS)
def test_resolve_locale(spark, request, which):
    root = request.getfixturevalue(which)
    want = [(v["session_id"], *brute.resolve_locale(v)) for v in brute.load(root, "visits")]
    check(JOBS["resolve_locale"](spark, root).collect(), want)


@pytest.mark.parametrize("which", ROOTS)
def test_translate_keys(spark, request, which):
    root = request.getfixturevalue(which)
    msgs = brute.load(root, "messages")
    want = []
    for v in brute.load(root, "visits"):
        loc = "en" if v["stored_lang"] == "en" else "fr"
        for m in msgs:
            if loc == "en" and m["en"]:
                t = m["en"]
            elif m["fr"]:
                t = m["fr"]
            else:
                t = m["key"]
            want.append((v["session_id"], m["key"], loc, t))
    check(JOBS["translate_keys"](spark, root).collect(), want)


@pytest.mark.parametrize("which", ROOTS)
def test_member_identity_groups(spark, request, which):
    root = request.getfixturevalue(which)
    want = brute.identity_groups(brute.load(root, "memberships"))
    check(JOBS["member_identity_groups"](spark, root).collect(), want)


@pytest.mark.parametrize("which", ROOTS)
def test_suggestion_payloads(spark, request, which):
    root = request.getfixturevalue(which)

    def enc(s):
        return urllib.parse.quote_plus(s, safe="*").replace("~", "%7E")

    want = []
    for s in brute.load(root, "suggestions"):
        t = brute.trim(s["titre"])
        if not t:
            continue
        d = brute.trim(s["description"])
        title = "[Site] " + t
        tail = "\n---\n*Sent from the site idea box*"
        body = ("### Description\n" + d + "\n" + tail) if d else tail
        url = ("https://tracker.example.org/issues/new?title=" + enc(title) + "&body=" + enc(body)
               + "&labels=" + enc("amélioration"))
        want.append((s["id"], title, body, "amélioration", url))
    check(JOBS["suggestion_payloads"](spark, root).collect(), want)


@pytest.mark.parametrize("which", ROOTS)
def test_roster_listing(spark, request, which):
    root = request.getfixturevalue(which)
    rows = brute.load(root, "roster")
    keys = [(brute.fold_name(r["nom"]), r["nom"]) for r in rows]
    want = []
    for r, k in zip(rows, keys):
        rank = 1 + sum(1 for o in keys if o < k)
        poles = r["poles"] or []
        want.append((rank, r["nom"], r["nom"][:1].upper(), poles[0] if poles else None,
                     poles[1:], r["titre"]))
    check(JOBS["roster_listing"](spark, root).collect(), want)


@pytest.mark.parametrize("which", ROOTS)
def test_match_access_codes_law(spark, request, which):
    assert brute.double_sha("demo", "pepper") == (
        "5db6d63183fe79ae38a9939aa9a03dcbc3b81185415f47407250e8692fd6bda3")


@pytest.mark.parametrize("which", ROOTS)
def test_quota_pressure(spark, request, which):
    root = request.getfixturevalue(which)
    per = {}
    for aid, cid, ts, s, c in brute.admit(brute.load(root, "idea_attempts")):
        k = (cid, ts.astimezone(dt.timezone.utc).date())
        p = per.setdefault(k, [0, 0, 0, None])
        p[0] += 1
        p[1] = max(p[1], c)
        if s == "limited":
            p[2] += 1
            p[3] = ts if p[3] is None else min(p[3], ts)
    want = [(cid, d, *p) for (cid, d), p in per.items()]
    check(JOBS["quota_pressure_by_client_day"](spark, root).collect(), want)


@pytest.mark.parametrize("which", ROOTS)
def test_member_renewals(spark, request, which):
    root = request.getfixturevalue(which)
    members = brute.load(root, "memberships")
    group = {i: g for i, g, _ in brute.identity_groups(members)}
    years = {}
    for m in members:
        if m["created_at"] is None:
            continue
        y = brute.paris_date(m["created_at"]).year
        years.setdefault(group[m["id"]], []).append(y)
    cohorts = {}
    for ys in years.values():
        c = cohorts.setdefault(min(ys), [0, 0])
        c[0] += 1
        c[1] += max(ys) > min(ys)
    want = [(y, p, r, round(r / p, 6)) for y, (p, r) in cohorts.items()]
    check(JOBS["member_renewals_by_year"](spark, root).collect(), want)


@pytest.mark.parametrize("which", ROOTS)
def test_locale_mix_by_site(spark, request, which):
    root = request.getfixturevalue(which)
    c = Counter()
    for v in brute.load(root, "visits"):
        month = brute.paris_date(v["started_at"]).replace(day=1)
        c[(v["site_id"], month, *brute.resolve_locale(v))] += 1
    check(JOBS["locale_mix_by_site"](spark, root).collect(), [(*k, n) for k, n in c.items()])


def _final_values(rows):
    """(owner, key) -> (value after the last write, last seq), distinct rows."""
    last_write, last_seq = {}, {}
    for r in {(r["owner_id"], r["seq"]): r for r in rows}.values():
        k = (r["owner_id"], r["key"])
        last_seq[k] = max(last_seq.get(k, r["seq"]), r["seq"])
        if r["action"] in ("set", "clear"):
            if k not in last_write or r["seq"] > last_write[k][0]:
                last_write[k] = (r["seq"], r["value"] if r["action"] == "set" else None)
    return {k: (last_write[k][1] if k in last_write else None, s) for k, s in last_seq.items()}


def _level(text):
    import re
    t = "0" if text is None or text == "" else text
    m = re.match("[" + re.escape(brute.WS) + "]*([+-]?[0-9]+)", t)
    if not m:
        return None
    v = int(m.group(1))
    return v if -2**31 <= v < 2**31 else None


@pytest.mark.parametrize("which", ROOTS)
def test_session_access_state(spark, request, which):
    root = request.getfixturevalue(which)
    changes = brute.load(root, "state_changes")
    final = _final_values(changes)
    distinct = Counter(o for o, _ in {(r["owner_id"], r["seq"]) for r in changes})
    want = []
    for v in brute.load(root, "visits"):
        sid = v["session_id"]
        lang = final.get((sid, "site-lang"), (None, None))[0]
        lvl = _level(final.get((sid, "auth_level"), (None, None))[0])
        want.append((sid, brute.resolve_locale(v)[0], lang, lvl, distinct.get(sid, 0)))
    check(JOBS["session_access_state"](spark, root).collect(), want)


@pytest.mark.parametrize("which", ROOTS)
def test_links_and_tags(spark, request, which):
    import re
    from cafebook.functions.urls import LINK_URL
    root = request.getfixturevalue(which)
    link = re.compile(LINK_URL.replace("(?i)", "").replace(r"\z", r"\Z"), re.I | re.S)
    links, opens, pages = [], Counter(), {}
    for p in brute.load(root, "pages"):
        for pos, (kind, name, value, attrs, sc) in enumerate(brute.tokens(p["html"])):
            if kind != "open":
                continue
            opens[name] += 1
            pages.setdefault(name, set()).add(p["page_id"])
            if name == "A" and "href" in attrs:
                h = attrs["href"]
                m = re.match(r"([^:/?#]+):", h, re.S)
                links.append((p["page_id"], pos, h, bool(link.match(h)),
                              m.group(1).lower() if m else None))
    check(JOBS["link_inventory"](spark, root).collect(), links)
    allowed = {"STRONG", "EM", "B", "I", "S", "BR", "SPAN", "A"}
    check(JOBS["tag_usage"](spark, root).collect(),
          [(n, c, len(pages[n]), n in allowed) for n, c in opens.items()])


@pytest.mark.parametrize("which", ROOTS)
def test_session_announcements_follow_queue_and_locale(spark, request, which):
    root = request.getfixturevalue(which)
    got = JOBS["session_announcements"](spark, root).collect()
    queue = JOBS["announcement_queue"](spark, root).collect()
    assert sorted((r["session_id"], r["position"], r["src_file"], r["src_pos"]) for r in got) == \
        sorted((r["session_id"], r["position"], r["src_file"], r["src_pos"]) for r in queue)
    locales = {v["session_id"]: brute.resolve_locale(v)[0] for v in brute.load(root, "visits")}
    cal = {(c["src_file"], c["src_pos"]): c for c in brute.load(root, "calendar")}
    for r in got:
        assert r["locale"] == locales[r["session_id"]]
        c = cal[(r["src_file"], r["src_pos"])]
        en = c["titre_en"] if r["locale"] == "en" and not brute.blank(c["titre_en"]) else None
        title = en if en is not None else (c["titre"] or "")
        assert r["title"] == (title or r["title"])
        if title:
            assert r["title"] == title


@pytest.mark.parametrize("which", ROOTS)
def test_contacts_over_quota(spark, request, which):
    root = request.getfixturevalue(which)
    rows = {r["attempt_id"]: r for r in brute.load(root, "idea_attempts")}
    people = {}
    for aid, cid, ts, s, _ in brute.admit(list(rows.values())):
        if s == "accepted":
            who = brute.trim(rows[aid]["contact"]).lower()
            digits = re.sub("[^0-9]", "", who)
            people.setdefault(digits if "@" not in who and len(digits) >= 9 else who, []).append((ts, cid))
    want = []
    for who, sent in people.items():
        spans = [[(t, c) for t, c in sent if dt.timedelta(0) <= t - ts < dt.timedelta(hours=24)] for ts, _ in sent]
        peak = max(map(len, spans))
        if peak > 5:
            start, span = min((min(t for t, _ in span), span) for span in spans if len(span) == peak)
            want.append((who, peak, start, len({c for _, c in span}), len(sent)))
    check(JOBS["contacts_over_quota"](spark, root).collect(), want)
