"""Plain-Python versions of the jobs, written straight from their rules,
row by row, for cross-checking the Spark jobs on small tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import os
import re
import unicodedata
import urllib.parse
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

WS = ("\t\n\u000b\u000c\r \u00a0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
      + "\u2028\u2029\u202f\u205f\u3000\ufeff")
PARIS = ZoneInfo("Europe/Paris")
DAY_US = 86_400_000_000


def load(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def trim(s):
    return None if s is None else s.strip(WS)


def blank(s):
    return s is None or trim(s) == ""


ENTITY_TEXT = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "#39": "'", "apos": "'", "nbsp": " ",
               "laquo": "«", "raquo": "»", "hellip": "…", "mdash": "—", "ndash": "–"}


def tokens(html):
    """(type, name, value, attrs, self_close) of each token of a page."""
    found, rest = [], html or ""
    while rest:
        text, bracket, rest = rest.partition("<")
        if text:
            found.append(("text", None, text, None, None))
        inside, closed, rest = rest.partition(">")
        if not (bracket and closed):
            break
        inside = trim(inside)
        if inside[:1] == "/":
            found.append(("close", trim(inside[1:]).upper(), None, None, None))
            continue
        slash = inside[-1:] == "/"
        name, *attributes = re.split(f"[{WS}]", trim(inside[:-1]) if slash else inside, maxsplit=1)
        pairs = re.findall(f'([A-Za-z_][A-Za-z0-9_-]*)[{WS}]*=[{WS}]*"([^"]*)"', "".join(attributes))
        attrs = {k.lower(): re.sub("&(#?[a-z0-9]+);", lambda m: ENTITY_TEXT.get(m[1], m[0]), v)
                 for k, v in pairs}
        found.append(("open", name.upper(), None, attrs, slash or name.upper() == "BR"))
    return found


def us(ts):
    return (ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def admit(rows):
    """Statuses of distinct attempts, decided per client in (ts, attempt_id) order."""
    seen = {}
    for r in rows:
        seen.setdefault(r["attempt_id"], r)
    by_client = {}
    for r in seen.values():
        by_client.setdefault(r["client_id"], []).append(r)
    out = {}
    for cid, rs in by_client.items():
        rs.sort(key=lambda r: (r["ts"], r["attempt_id"]))
        accepted = []
        for r in rs:
            t = us(r["ts"])
            inside = [a for a in accepted if t - a < DAY_US]
            c = len(inside)
            if not blank(r["website"]):
                s = "spam"
            elif c >= 5:
                s = "limited"
            elif blank(r["pseudo"]) or blank(r["idee"]) or blank(r["contact"]):
                s = "invalid"
            elif not r["insert_ok"]:
                s = "failed"
            else:
                s = "accepted"
                accepted.append(t)
            out[r["attempt_id"]] = (r["attempt_id"], cid, r["ts"], s, c)
    return list(out.values())


def resolve_locale(v):
    url = v["url"]
    p = None
    if url is not None and "?" in url:
        q = url.split("?", 1)[1].split("#", 1)[0]
        for pair in q.split("&"):
            name, eq, value = pair.partition("=")
            try:
                n = urllib.parse.unquote_plus(name, errors="strict")
            except UnicodeDecodeError:
                n = None
            if n == "lang":
                if not eq:
                    p = ""
                else:
                    try:
                        p = urllib.parse.unquote_plus(value, errors="strict")
                    except UnicodeDecodeError:
                        p = None
                break
    if p in ("fr", "en"):
        return p, "url"
    if p != "auto" and v["stored_lang"] in ("fr", "en"):
        return v["stored_lang"], "stored"
    langs = v["languages"] if v["languages"] else [v["language"] or ""]
    for x in langs:
        if x is None:
            continue
        tag = x.lower().split("-", 1)[0]
        if tag in ("fr", "en"):
            return tag, "browser"
    return "fr", "default"


def identity_groups(members):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first_by_key = {}
    for m in members:
        parent[m["id"]] = m["id"]
    for m in members:
        email = (trim(m["email"]) or "").lower()
        phone = "".join(ch for ch in (m["telephone"] or "") if ch in "0123456789")
        keys = []
        if email:
            keys.append(("e", email))
        if len(phone) >= 9 and m["prenom"] is not None and m["nom"] is not None:
            keys.append(("p", trim(m["prenom"]).lower(), trim(m["nom"]).lower(), phone))
        for k in keys:
            if k in first_by_key:
                union(first_by_key[k], m["id"])
            else:
                first_by_key[k] = m["id"]
    groups = {}
    for m in members:
        groups.setdefault(find(m["id"]), []).append(m["id"])
    out = []
    for ids in groups.values():
        g = min(ids)
        out += [(i, g, len(ids)) for i in ids]
    return out


def fold_name(s):
    return "".join(ch for ch in unicodedata.normalize("NFD", s.lower())
                   if not unicodedata.category(ch).startswith("M"))


def double_sha(s, salt):
    inner = hashlib.sha256((s + salt).encode()).hexdigest()
    return hashlib.sha256(inner.encode()).hexdigest()


def paris_date(ts):
    return ts.astimezone(PARIS).date()


def ceil_hours(us_value):
    return math.ceil(us_value / 3_600_000_000)


def intake_stream(rows):
    """Decisions in arrival order (received_at, attempt_id) per client, with
    'late' for non-trap attempts stamped before an already decided one."""
    seen = set()
    by_client = {}
    for r in sorted(rows, key=lambda r: (r["received_at"], r["attempt_id"])):
        if r["attempt_id"] in seen:
            continue
        seen.add(r["attempt_id"])
        by_client.setdefault(r["client_id"], []).append(r)
    out = []
    for cid, rs in by_client.items():
        accepted, max_ts = [], None
        for r in rs:
            t = us(r["ts"])
            if not blank(r["website"]):
                s = "spam"
            elif max_ts is not None and t < max_ts:
                s = "late"
            else:
                accepted = [a for a in accepted if t - a < DAY_US]
                if len(accepted) >= 5:
                    s = "limited"
                elif blank(r["pseudo"]) or blank(r["idee"]) or blank(r["contact"]):
                    s = "invalid"
                elif not r["insert_ok"]:
                    s = "failed"
                else:
                    s = "accepted"
                    accepted.append(t)
            max_ts = t if max_ts is None else max(max_ts, t)
            out.append((r["attempt_id"], cid, r["ts"], r["received_at"], s))
    return out
