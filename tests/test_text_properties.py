"""Generated inputs for the text rules: the strict date reader against Python
date arithmetic, and the native markup tokenizer against the Python one."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cafebook.functions.dates import parse_event_date
from cafebook.operators import markup, sanitize
from tests import brute
from tests.compare import as_multiset, diff


def rolled(text):
    if (text is None or len(text) != 10 or text[4] != "-" or text[7] != "-"
            or not (text[:4] + text[5:7] + text[8:]).isdigit()
            or not all(c in "0123456789" for c in text[:4] + text[5:7] + text[8:])):
        return None
    y, m, d = int(text[:4]), int(text[5:7]), int(text[8:])
    if y <= 99:
        y += 1900
    months = y * 12 + (m - 1)
    first = dt.date(months // 12, months % 12 + 1, 1)
    return first + dt.timedelta(days=d - 1)


dates = st.one_of(
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(0, 2100),
              st.integers(0, 99), st.integers(0, 99)),
    st.text(alphabet="0123456789- \n\u00a0", max_size=12),
)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(dates, min_size=1, max_size=40))
def test_date_reader(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, date string")
    got = {r["i"]: r["d"] for r in df.select("i", parse_event_date(F.col("date")).alias("d")).collect()}
    assert [got[i] for i in range(len(texts))] == [rolled(t) for t in texts]


pieces = st.sampled_from([
    "<", ">", "/", "a", "B", "br", "span", " ", "\t", "\n", "\u00a0", "\u3000", "\u200b", '"',
    "'", "=", "href", "class", "id", "&amp;", "&lt;", "&quot;", "x", "\u00e9", "-", "_", "<!--", "-->",
])


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(pieces, max_size=40).map("".join), min_size=1, max_size=20))
def test_native_tokenizer_matches_python(spark, docs):
    pages = spark.createDataFrame([(i, None, h) for i, h in enumerate(docs)],
                                  "page_id bigint, url string, html string")
    got = markup.markup_tokens(pages).collect()
    want = [(i, p, *tok) for i, h in enumerate(docs)
            for p, tok in enumerate(brute.tokens(h))]
    assert as_multiset(got) == as_multiset(want), diff(got, want)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from([1, 0, -1]), min_size=1, max_size=40))
def test_close_tags_end_the_innermost_open_tag(steps):
    still_open, markup = [], ""
    for i, step in enumerate(steps):
        markup += f"<{i}>" + (f"</{still_open.pop()}>" if step < 0 and still_open else "")
        still_open += [i] if step > 0 else []
    markup += "".join(f"</{i}>" for i in still_open[::-1])
    tokens = [(step, f"<{i}>", str(i), f"</{i}>") for i, step in enumerate(steps)]
    assert sanitize.joined(iter(tokens)) == (markup, "".join(map(str, range(len(steps)))))
