"""Text column expressions: browser-style trimming, blank tests, HTML escaping
and entity decoding, URI encoding and leading-integer parsing.

Everything here builds native Spark column expressions, so it runs inside
whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ECMAScript white-space and line-terminator set used by String.prototype.trim
# and by \s: U+0009-000D, U+0020, U+00A0, U+1680, U+2000-200A, U+2028, U+2029,
# U+202F, U+205F, U+3000 and U+FEFF. U+200B is deliberately not in the set.
WHITESPACE_CHARS = (
    "\t\n\u000b\u000c\r \u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000\ufeff"
)

# The same set as a Java regular-expression character class body.
WS_CLASS = (
    "\\t\\n\\u000B\\f\\r \\u00A0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000\\uFEFF"
)
WS = f"[{WS_CLASS}]"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def js_trim(c: Column | str) -> Column:
    """Trim the ECMAScript white-space set from both ends; null stays null."""
    return F.trim(col_(c), F.lit(WHITESPACE_CHARS))


def is_blank(c: Column | str) -> Column:
    """True when the value is null or empty after js_trim."""
    c = col_(c)
    return c.isNull() | (js_trim(c) == F.lit(""))


def not_blank(c: Column | str) -> Column:
    return ~is_blank(c)


def empty_to_null(c: Column | str) -> Column:
    return F.nullif(col_(c), F.lit(""))


def non_empty(c: Column | str) -> Column:
    """True when the value is neither null nor the empty string."""
    c = col_(c)
    return c.isNotNull() & (c != F.lit(""))


def escape_html(c: Column | str) -> Column:
    """Escape &, <, > and U+00A0 for publishing; '&' goes first so nothing is
    escaped twice. Quotes are left alone. Null stays null."""
    c = col_(c)
    c = F.replace(c, F.lit("&"), F.lit("&amp;"))
    c = F.replace(c, F.lit("<"), F.lit("&lt;"))
    c = F.replace(c, F.lit(">"), F.lit("&gt;"))
    return F.replace(c, F.lit("\u00a0"), F.lit("&nbsp;"))


def escape_attr(c: Column | str) -> Column:
    """escape_html plus the double quote, for attribute values."""
    return F.replace(escape_html(c), F.lit('"'), F.lit("&quot;"))


# The entities the site decodes and what each becomes, in the order the site
# lists them. '&nbsp;' becomes a plain U+0020 space.
ENTITIES = [
    ("&amp;", "&"),
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&apos;", "'"),
    ("&nbsp;", " "),
    ("&laquo;", "«"),
    ("&raquo;", "»"),
    ("&hellip;", "…"),
    ("&mdash;", "—"),
    ("&ndash;", "–"),
]


def decode_entities(c: Column | str) -> Column:
    """Decode the known entities one level deep, case-sensitively.

    Entities start with '&' and end with ';' and hold neither inside, so matches
    never overlap, and no replacement except that of '&amp;' yields an '&'.
    Replacing '&amp;' last therefore equals one left-to-right scan:
    '&amp;lt;' gives '&lt;' and is not decoded again.
    """
    c = text = col_(c)
    for ent, out in ENTITIES[1:]:
        text = F.replace(text, F.lit(ent), F.lit(out))
    text = F.replace(text, F.lit(ENTITIES[0][0]), F.lit(ENTITIES[0][1]))
    return F.when(F.contains(c, F.lit("&")), text).otherwise(c)


def form_encode(c: Column | str) -> Column:
    """application/x-www-form-urlencoded of the UTF-8 bytes: letters, digits and
    * - . _ unchanged, space as '+', every other byte as %XX (upper-case hex).
    This is exactly Spark's url_encode."""
    return F.url_encode(col_(c))


def uri_component_encode(c: Column | str) -> Column:
    """encodeURIComponent: like form encoding, but space is %20, '*' is
    escaped and ! ' ( ) ~ stay as they are."""
    e = F.url_encode(col_(c))
    for src, dst in [("+", "%20"), ("*", "%2A"), ("%21", "!"), ("%27", "'"),
                     ("%28", "("), ("%29", ")"), ("%7E", "~")]:
        e = F.replace(e, F.lit(src), F.lit(dst))
    return e


def leading_int(c: Column | str) -> Column:
    """parseInt-style reading of already-trimmed text: an optional sign followed
    by the longest run of leading decimal digits; null when there is no digit
    or the value does not fit in an int."""
    c = col_(c)
    digits = F.regexp_extract(c, r"^([+-]?[0-9]+)", 1)
    return F.when(digits != F.lit(""), digits.try_cast("int"))


def js_utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units: characters outside the Basic Multilingual
    Plane count twice."""
    c = col_(c)
    astral = F.length(F.regexp_replace(c, r"[^\x{10000}-\x{10FFFF}]", ""))
    return F.length(c) + astral
