"""Edge cases of each rule on small tables built here."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from cafebook.functions.dates import parse_event_date
from cafebook.operators import access, announcements, calendar, ideas, locale, markup, memberships
from cafebook.operators import quota, sanitize, state
from cafebook.sources.tables import CALENDAR_FIELDS, schema_of
from tests import brute

UTC = dt.timezone.utc


def cal_rows(spark, rows):
    """rows: dicts of calendar fields; missing fields are null."""
    schema = schema_of("calendar")
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def test_parse_event_date_rolls_over(spark):
    df = spark.createDataFrame([(s,) for s in [
        "2026-02-30", "2026-13-01", "2026-00-00", "0099-01-01", "2026-5-1", "2026-05-01\n",
        " 2026-05-01", "", None, "2026-05-01"]], "date string")
    got = [r[0] for r in df.select(parse_event_date(F.col("date"))).collect()]
    assert got == [dt.date(2026, 3, 2), dt.date(2027, 1, 1), dt.date(2025, 11, 30),
                   dt.date(1999, 1, 1), None, None, None, None, None, dt.date(2026, 5, 1)]


DATES = ["2026-05-22", "2026-05-29", "2026-06-06", "2026-06-20", "2026-07-04", "2026-08-01",
         "2026-05-16", "2026-03-27", "2026-03-21", "2026-03-17"]


def ten_events(spark):
    return cal_rows(spark, [{"id": f"e{i}", "site_id": 1, "date": d, "src_file": "a.json",
                             "src_pos": i} for i, d in enumerate(DATES)])


@pytest.mark.parametrize("as_of,up,past,horizon", [
    ("2026-05-28T12:00:00Z", 5, 5, ["2026-05-29", "2026-06-06"]),
    ("2026-05-29T12:00:00Z", 4, 6, ["2026-06-06", "2026-06-20"]),
    ("2026-08-02T12:00:00Z", 0, 10, []),
])
def test_split_and_horizon(spark, as_of, up, past, horizon):
    cal = ten_events(spark)
    # as_of is noon UTC the day before the local day in the table's cases
    as_of = (dt.datetime.fromisoformat(as_of.replace("Z", "+00:00")) + dt.timedelta(days=1)).isoformat()
    s = calendar.split_events(cal, as_of).groupBy("bucket").count().collect()
    counts = {r["bucket"]: r["count"] for r in s}
    assert counts.get("upcoming", 0) == up and counts.get("past", 0) == past
    h = calendar.events_in_horizon(cal, as_of).orderBy("event_date").collect()
    assert [str(r["event_date"]) for r in h] == horizon


def test_local_versus_utc_today(spark):
    cal = cal_rows(spark, [{"id": "x", "site_id": 1, "date": "2026-05-29", "src_file": "a",
                            "src_pos": 0, "titre": "t"}])
    as_of = "2026-05-29T22:30:00Z"
    assert calendar.split_events(cal, as_of).first()["bucket"] == "past"
    assert calendar.archive_cards(cal, as_of).count() == 0


def test_order_keeps_input_order_on_ties(spark):
    rows = [{"id": f"e{i}", "site_id": 1, "date": d, "src_file": "a", "src_pos": i}
            for i, d in enumerate(["2026-06-01", "2026-06-01", "2026-01-01", "2026-01-01"])]
    o = calendar.order_events(cal_rows(spark, rows), "2026-03-01T00:00:00Z").collect()
    ranks = {(r["bucket"], r["src_pos"]): r["rank"] for r in o}
    assert ranks == {("upcoming", 0): 1, ("upcoming", 1): 2, ("past", 2): 1, ("past", 3): 2}


def test_queue_and_next(spark):
    cal = ten_events(spark)
    visits = spark.createDataFrame(
        [(1, 9, 1, dt.datetime(2026, 5, 30, 8, tzinfo=UTC), None, None, None, None, ["e2"]),
         (2, 9, 1, dt.datetime(2026, 5, 30, 8, tzinfo=UTC), None, None, None, None, [])],
        schema_of("visits"))
    q = announcements.announcement_queue(visits, cal).orderBy("session_id", "position").collect()
    assert [(r["session_id"], r["id"], r["label"]) for r in q] == [
        (1, "e3", None), (2, "e2", "1 / 2"), (2, "e3", "2 / 2")]
    n = announcements.next_announcement(visits, cal).orderBy("session_id").collect()
    assert [(r["session_id"], r["id"]) for r in n] == [(1, "e3"), (2, "e2")]


def test_next_is_the_head_of_the_queue(spark):
    # Made-up events, some sharing an id or without one, and visits that dismissed up to four ids.
    ids = ["a", "b", None, "a", "c", "b", "d", None, "a", "e"]
    cal = cal_rows(spark, [{"id": ids[i % 10], "site_id": i % 2, "date": f"2026-06-{1 + i * 7 % 30:02d}",
                            "src_file": f"f{i % 3}", "src_pos": i} for i in range(40)])
    lists = [None, [], ["a"], ["b", "a", "a"], [None], ["x"], ["a", "b", "c", None], ["d", "e", "c", "b"],
             ["a", "b", "c", "d", "e", None]]
    visits = spark.createDataFrame(
        [(n // 2 if n < 8 else n, 9, n % 2, dt.datetime(2026, 5, 5, 8, tzinfo=UTC) + dt.timedelta(days=n % 60),
          None, None, None, None, lists[n % 9]) for n in range(240)], schema_of("visits"))
    fields = ("session_id", "event_date", "src_file", "src_pos", "id", "days_until")
    want = {}
    for r in announcements.exclude_dismissed(visits, cal).select(*fields).collect():
        want[r[0]] = min(want.get(r[0], r), r, key=lambda x: x[1:4])
    got = announcements.next_announcement(visits, cal)
    assert sorted(got.select(*fields).collect()) == [want[k] for k in sorted(want)]


def test_next_does_not_pair_visits_with_all_their_events(spark):
    # Made-up: 300 visits of one day and 300 events in their horizon.
    cal = cal_rows(spark, [{"id": f"e{i}", "site_id": 1, "date": "2026-06-01", "src_file": "a", "src_pos": i}
                           for i in range(300)])
    visits = spark.createDataFrame([(n, 9, 1, dt.datetime(2026, 5, 30, 8, tzinfo=UTC), None, None, None, None,
                                     ["e0"]) for n in range(300)], schema_of("visits"))
    out = announcements.next_announcement(visits, cal)
    assert {r["id"] for r in out.collect()} == {"e1"}
    plan = out._jdf.queryExecution().executedPlan()
    assert "BroadcastHashJoin" not in plan.toString()
    assert "dismissed_it" not in out._jdf.queryExecution().analyzed().toString()


def test_conversion_does_not_pair_visits_with_all_their_events(spark):
    # Made-up: each client comes twice and has dismissed the first event by the second time.
    cal = cal_rows(spark, [{"id": f"e{i}", "site_id": 1, "date": "2026-06-01", "src_file": "a", "src_pos": i}
                           for i in range(50)])
    visits = spark.createDataFrame([(n, n // 2, 1, dt.datetime(2026, 5, 30, 8 + n % 2, tzinfo=UTC), None, None,
                                     None, None, ["e0"] if n % 2 else []) for n in range(20)], schema_of("visits"))
    out = announcements.announcement_conversion(visits, cal)
    assert sorted((r["id"], r["first_sessions"], r["returning"], r["converted"]) for r in out.collect()) == [
        ("e0", 10, 10, 10), ("e1", 10, 0, 0)]
    assert "dismissed_it" not in out._jdf.queryExecution().analyzed().toString()


def test_null_id_dismissal(spark):
    cal = cal_rows(spark, [{"id": None, "site_id": 1, "date": "2026-06-01", "src_file": "a",
                            "src_pos": 0}])
    at = dt.datetime(2026, 5, 30, 8, tzinfo=UTC)
    visits = spark.createDataFrame([(1, 9, 1, at, None, None, None, None, [None]),
                                    (2, 9, 1, at, None, None, None, None, ["x"])],
                                   schema_of("visits"))
    got = announcements.exclude_dismissed(visits, cal).collect()
    assert [r["session_id"] for r in got] == [2]


def test_localization_policies(spark):
    df = spark.createDataFrame([("a", " "), ("a", ""), (None, None)], "fr string, en string")
    out = df.select(*[calendar.localized(F.col("fr"), F.col("en"), "en", p).alias(p)
                      for p in ("non_blank", "non_empty", "defined")]).collect()
    assert [tuple(r) for r in out] == [("a", " ", " "), ("a", "a", ""), ("", "", None)]


def test_event_card_hours_and_photo(spark):
    msgs = spark.createDataFrame([("event.from", "dès", "from"),
                                  ("event.alt.prefix", "Image", "Picture")], schema_of("messages"))
    rows = [{"site_id": 1, "src_file": "a", "src_pos": 0, "date": "2026-08-01", "titre": "T",
             "heureDebut": "16:00", "heureFin": "19:00",
             "photos": ["javascript:f()", "assets/images/a.png"]},
            {"site_id": 1, "src_file": "a", "src_pos": 1, "heureDebut": "16:00",
             "photos": ["assets/images/a.png"]},
            {"site_id": 1, "src_file": "a", "src_pos": 2, "heureFin": "19:00"}]
    out = calendar.event_cards(cal_rows(spark, rows), msgs, "en").orderBy("src_pos").collect()
    assert [r["hours"] for r in out] == ["16:00 – 19:00", "from 16:00", ""]
    assert [r["photo"] for r in out] == [None, "assets/images/a.png", None]
    assert out[0]["long_date"] == "1 August 2026" and out[1]["long_date"] == ""
    assert [r["alt"] for r in out] == ["Picture : T", "Picture", "Picture"]


def test_archive_meta(spark):
    rows = [{"site_id": 1, "src_file": "a", "src_pos": 0, "date": "2026-01-10", "heureDebut": "16:00"},
            {"site_id": 1, "src_file": "a", "src_pos": 1, "date": "2026-01-10",
             "heure_debut": "16:00:00", "jour_semaine": "Samedi"},
            {"site_id": 1, "src_file": "a", "src_pos": 2, "date": "2026-02-30"}]
    out = calendar.archive_cards(cal_rows(spark, rows), "2026-03-15T00:30:00Z").orderBy("rank").collect()
    assert [(r["src_pos"], r["meta"], r["month_short"]) for r in out] == [
        (0, "", "Jan"), (1, "Samedi · 16:00", "Jan")]


@pytest.mark.parametrize("url,media,link", [
    ("HTTPS://x.example", True, True), ("a.html#top", True, True), ("//x.example/a.html", True, True),
    ("assets/images/a.png", True, False), ("mailto:a@x.example", False, True),
    ("/about", False, True), ("#top", False, True), ("page?x=1", False, True),
    ("javascript:f()", False, False), ("assets/images/sub/a.png", False, False), ("", False, False),
])
def test_url_allowlists(spark, url, media, link):
    from cafebook.functions.urls import is_link_url, is_media_url
    r = spark.createDataFrame([(url,)], "u string").select(
        is_media_url("u").alias("m"), is_link_url("u").alias("l")).first()
    assert (r["m"], r["l"]) == (media, link)


def test_markup_escape_and_decode(spark):
    from cafebook.functions.text import decode_entities, escape_html
    r = spark.createDataFrame([("&amp;lt; &copy; &LT;", '<a> & "b"\u00a0')], "a string, b string") \
        .select(decode_entities("a").alias("d"), escape_html("b").alias("e")).first()
    assert r["d"] == "&lt; &copy; &LT;"
    assert r["e"] == '&lt;a&gt; &amp; "b"&nbsp;'


def test_tokens_of_a_tag_with_duplicate_attributes(spark):
    pages = spark.createDataFrame([(1, None, 'a<b ID="1" id="2">c</b>')], schema_of("pages"))
    toks = markup.markup_tokens(pages).orderBy("pos").collect()
    assert [(t["type"], t["name"], t["value"]) for t in toks] == [
        ("text", None, "a"), ("open", "B", None), ("text", None, "c"), ("close", "B", None)]
    assert toks[1]["attrs"] == {"id": "2"} and toks[1]["self_close"] is False


SANITIZED = [
    ("<p>a<b>c</b></p>", "a<b>c</b>", "ac"),
    ("<script>f()</script>", "f()", "f()"),
    ('<a class="k" href="javascript:f()">x</a>', '<a class="k">x</a>', "x"),
    ('<a ID="i" rel="r" href="a.html?q=&quot;1&quot;">x</a>',
     '<a href="a.html?q=&quot;1&quot;" rel="r" id="i">x</a>', "x"),
    ("<a href='a.html'>x</a>", "<a>x</a>", "x"),
    ('<b href="a.html">x</b>', "<b>x</b>", "x"),
    ('<b>x<img src="i">y</b>z', "<b>xyz</b>", "xyz"),
    ("<b>x</i>y", "<b>x</b>y", "xy"),
    ("</b></i>x<b>y", "x<b>y</b>", "xy"),
    ("<b><i>x", "<b><i>x</i></b>", "x"),
    ("<span/>x", "<span></span>x", "x"),
    ("&lt;b&gt; &amp;amp;", "&lt;b&gt; &amp;amp;", "<b> &amp;"),
    ('<a tar\u212aet="x" id\u212a="y" id="z">t</a>', '<a id="z">t</a>', "t"),
    ("a<b", "a", "a"),
    ("x<br/>y<BR>z", "x<br>y<br>z", "xyz"),
    ("", "", ""),
    (None, None, None),
]


def test_sanitize_cases(spark):
    pages = spark.createDataFrame([(i, None, c[0]) for i, c in enumerate(SANITIZED)],
                                  schema_of("pages"))
    got = sanitize.sanitize_markup(pages).orderBy("page_id").collect()
    assert [(r["clean_html"], r["text"]) for r in got] == [c[1:] for c in SANITIZED]


def test_native_tokens_match_python_tokenizer(spark, sf001):
    from cafebook.sources.tables import read_table
    pages = read_table(spark, sf001, "pages")
    got = markup.markup_tokens(pages).collect()
    want = []
    for p in pages.collect():
        for i, (kind, name, value, attrs, sc) in enumerate(brute.tokens(p["html"])):
            want.append((p["page_id"], i, kind, name, value, attrs, sc))
    from tests.compare import as_multiset, diff
    assert as_multiset(got) == as_multiset(want), diff(got, want)


def test_quota_sequence(spark):
    base = dt.datetime(2026, 1, 1, tzinfo=UTC)
    h = dt.timedelta(hours=1)
    ms = dt.timedelta(milliseconds=1)
    plan = [(0 * h, "ok"), (1 * h, "ok"), (2 * h, "ok"), (3 * h, "ok"), (4 * h, "ok"),
            (5 * h, "ok"), (6 * h, "trap"), (7 * h, "blank"), (24 * h - ms, "ok"), (24 * h, "ok"),
            (25 * h, "blank"), (25 * h + ms, "nostore"), (25 * h + 2 * ms, "ok")]
    rows = []
    for i, (off, kind) in enumerate(plan):
        rows.append((i, 7, base + off, base + off, "p", "" if kind == "blank" else "idea", "c",
                     "x" if kind == "trap" else None, kind != "nostore"))
    rows.append(rows[0])  # a repeated delivery
    df = spark.createDataFrame(rows, schema_of("idea_attempts"))
    got = {r["attempt_id"]: r["status"] for r in quota.decide_attempts(df).collect()}
    assert [got[i] for i in range(len(plan))] == [
        "accepted"] * 5 + ["limited", "spam", "limited", "limited", "accepted", "invalid",
                           "failed", "accepted"]
    cd = quota.cooldown_status(quota.decide_attempts(df.where("attempt_id <= 5")),
                               (base + 5 * h).isoformat()).first()
    assert (cd["recent"], cd["blocked"], cd["hours_left"]) == (5, True, 19)
    cd = quota.cooldown_status(quota.decide_attempts(df.where("attempt_id <= 5")),
                               (base + 24 * h - ms).isoformat()).first()
    assert cd["hours_left"] == 1


def test_locale_cases(spark):
    rows = [(1, 1, 1, None, "https://x/?lang=en", "fr", None, None, []),
            (2, 1, 1, None, "https://x/?lang=EN", "fr", None, None, []),
            (3, 1, 1, None, "https://x/?lang=auto", "fr", ["de-DE", "EN-us"], None, []),
            (4, 1, 1, None, "https://x/", None, ["de"], "en", []),
            (5, 1, 1, None, "https://x/?a=1&lang=e%6E#x", None, None, None, []),
            (6, 1, 1, None, None, None, [], "en-GB", [])]
    v = spark.createDataFrame(rows, schema_of("visits"))
    got = {r["session_id"]: (r["locale"], r["source"]) for r in locale.resolve_locale(v).collect()}
    assert got == {1: ("en", "url"), 2: ("fr", "stored"), 3: ("en", "browser"),
                   4: ("fr", "default"), 5: ("en", "url"), 6: ("en", "browser")}


def test_replay_set_read_clear_read(spark):
    rows = [(1, 1, "set", "site-lang", "en"), (1, 2, "read", "site-lang", None),
            (1, 3, "clear", "site-lang", None), (1, 4, "read", "site-lang", None),
            (1, 4, "read", "site-lang", None), (1, 5, "set", "theme", "dark")]
    df = spark.createDataFrame(rows, schema_of("state_changes"))
    got = [r["current"] for r in state.replay(df, block=2).orderBy("seq").collect()]
    assert got == ["en", "en", None, None, "dark"]
    fin = {r["key"]: (r["current"], r["last_seq"]) for r in state.final_state(df).collect()}
    assert fin == {"site-lang": (None, 4), "theme": ("dark", 5)}


def test_access_levels(spark):
    from cafebook.functions.digest import double_sha256
    salt = "test-salt"  # made up for the test
    creds = spark.createDataFrame([("one",), ("two",)], "c string").select(
        F.when(F.col("c") == "one", 1).otherwise(2).alias("level"),
        double_sha256(F.col("c"), salt).alias("digest"))
    att = spark.createDataFrame(
        [(1, 10, dt.datetime(2026, 1, 1, tzinfo=UTC), " two ", 1),
         (2, 10, dt.datetime(2026, 1, 1, tzinfo=UTC), "one", 2),
         (3, 10, dt.datetime(2026, 1, 1, tzinfo=UTC), "TWO", 1),
         (4, 10, dt.datetime(2026, 1, 1, tzinfo=UTC), "  ", 1)], schema_of("access_attempts"))
    got = {r["attempt_id"]: (r["blank"], r["level"])
           for r in access.match_access_codes(att, creds, salt).collect()}
    assert got == {1: (False, 2), 2: (False, None), 3: (False, None), 4: (True, None)}


def test_membership_rules(spark):
    rows = [(1, None, "a", "b", " a@b.c ", None, None, "1985.7", None, True),
            (2, None, "a", "b", "a@b..c", None, None, "1e3", "   ", True),
            (3, None, " ", "", "a@b", None, None, "", None, False),
            (4, None, "a", "b", "a@@b.c", None, None, "2020", None, None),
            (5, None, "a", "b", "a@.c", None, None, "-5", None, True),
            (6, None, "a", "b", "a\u00a0x@b.c", " ", None, "abc", None, True)]
    df = spark.createDataFrame(rows, schema_of("membership_attempts"))
    v = {r["attempt_id"]: r["errors"] for r in memberships.validate(df).collect()}
    assert v == {1: [], 2: [], 3: ["prenom", "nom", "email", "rgpd"], 4: ["email", "rgpd"],
                 5: ["email"], 6: ["email"]}
    n = {r["attempt_id"]: (r["annee_naissance"], r["telephone"])
         for r in memberships.normalize(df).collect()}
    assert n[1] == (1985, None) and n[2] == (1, None) and n[3] == (None, None)
    assert n[4] == (2020, None) and n[5] == (-5, None) and n[6] == (None, None)


def test_membership_stats_periods(spark):
    schema = schema_of("memberships")
    empty = spark.createDataFrame([], schema)
    assert tuple(memberships.stats(empty, "2026-05-14T12:00:00Z").first()) == (0, 0)
    rows = [(i, "a", "b", "e", None, None, None, None, dt.datetime(*d, tzinfo=UTC))
            for i, d in enumerate([(2026, 5, 2), (2026, 4, 15), (2025, 5, 10), (2026, 5, 20)])]
    df = spark.createDataFrame(rows, schema)
    assert tuple(memberships.stats(df, "2026-05-14T12:00:00Z").first()) == (1, 2)


def test_idea_count_labels(spark):
    schema = schema_of("ideas")
    for n, label in [(0, ""), (1, "1 idée"), (2, "2 idées")]:
        rows = [(i, "p", "x", "c", True, None) for i in range(n)] + [(99, "p", "x", "c", None, None)]
        assert ideas.idea_count(spark.createDataFrame(rows, schema)).first()["label"] == label


def test_pseudonymize_law(spark):
    df = spark.createDataFrame([(1, "demo")], "id bigint, email string")
    assert access.pseudonymize(df, "email", "pepper", "d").first()["d"] == (
        "5db6d63183fe79ae38a9939aa9a03dcbc3b81185415f47407250e8692fd6bda3")


def test_team_members_counts(spark):
    teams = [["daily", "comm"], ["daily", "animation"], ["daily", "admin", "daily"], ["daily"],
             ["daily", "finance"], ["animation", "comm"], ["animation", "admin"],
             ["animation", "finance"], ["comm", "admin"], ["finance"], ["volunteers"], [], None]
    rows = [(f"P{i}", t, None, None) for i, t in enumerate(teams)]
    from cafebook.operators import roster
    got = {r["team"]: r["head_count"] for r in
           roster.team_members(spark.createDataFrame(rows, schema_of("roster"))).collect()}
    assert got == {"daily": 5, "animation": 4, "admin": 3, "comm": 3, "finance": 3, "volunteers": 1}


def test_table_reader_pushes_filter_and_columns(spark, sf001):
    from cafebook.sources.tables import read_table
    df = read_table(spark, sf001, "ideas").where("visible = true").select("id", "pseudo", "idee", "created_at")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(visible), EqualTo(visible,true)]" in plan
    assert "contact" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("piece", ["<", "<a ", "<b>", "</b>", "< ", "x", "<a b=\"", "&amp;"])
def test_long_pages_take_time_in_proportion(spark, piece):
    pages = spark.createDataFrame([(1, "http://a.example", piece * (1_000_000 // len(piece)) + ">")],
                                  schema_of("pages"))
    start = time.monotonic()
    assert sanitize.sanitize_markup(pages).count() == 1
    markup.markup_tokens(pages).write.format("noop").mode("overwrite").save()
    assert time.monotonic() - start < 30


def test_contacts_over_quota(spark):
    """Made-up attempts of people with several browsers: spans over midnight, equal
    times, an attempt exactly 24 hours later, and spellings of one phone number."""
    start = dt.datetime(2026, 3, 1, 20, tzinfo=UTC)
    at = lambda hours: start + dt.timedelta(hours=hours)
    rows = [(client, at(h), contact, "accepted") for client, h, contact in [
        *[(1, h, " Lea@Example.org") for h in (0, 1, 2, 3, 4)], (2, 4, "lea@example.org"), (2, 23.9, "lea@example.org"),
        (3, 24, "lea@example.org"),
        *[(i, 5, "06 12 34 56 78") for i in (4, 5, 6)], *[(i, 6, "06.12.34.56.78") for i in (7, 8, 9)],
        *[(10, h, "five@example.org") for h in range(5)], (11, 24, "five@example.org")]]
    rows.append((12, at(1), "lea@example.org", "limited"))
    got = ideas.contacts_over_quota(spark.createDataFrame(rows, "client_id long, ts timestamp, contact string, status string"))
    assert sorted(map(tuple, got.select("person", "peak", F.unix_seconds("peak_start"), "clients", "accepted").collect())) == [
        ("0612345678", 6, int(at(5).timestamp()), 6, 6), ("lea@example.org", 7, int(at(0).timestamp()), 2, 8)]
