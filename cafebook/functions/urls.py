"""URL allowlists applied by the site. Both ignore case, never trim, and check
the scheme rather than the host; null fails both."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_

# Media sources (photos): an http(s) URL; a colon-free path to an .html page
# followed by '?', '#' or the end; or a jpg, jpeg, png, gif, webp or svg file
# directly under assets/images/.
MEDIA_URL = (
    r"(?i)^(?:https?://"
    r"|[^:]+\.html(?:\?|#|\z)"
    r"|assets/images/[^/]+\.(?:jpe?g|png|gif|webp|svg)\z)"
)

# Link targets: a leading http:, https:, mailto:, tel:, '#' or '/'; or a prefix
# free of ':', '?' and '#' ending in .html followed by '?', '#' or the end; or
# such a prefix followed by '?' or '#'.
LINK_URL = (
    r"(?i)^(?:(?:https?:|mailto:|tel:|#|/)"
    r"|[^:?#]+\.html(?:\?|#|\z)"
    r"|[^:?#]+(?:\?|#))"
)

# An e-mail address: no white space or '@' in three non-empty parts around
# '@' and a later '.'. The class is the ECMAScript \s set.
EMAIL_SHAPE_TEMPLATE = r"^[^{ws}@]+@[^{ws}@]+\.[^{ws}@]+\z"


def is_media_url(c: Column | str) -> Column:
    return F.coalesce(col_(c).rlike(MEDIA_URL), F.lit(False))


def is_link_url(c: Column | str) -> Column:
    return F.coalesce(col_(c).rlike(LINK_URL), F.lit(False))


def url_scheme(c: Column | str) -> Column:
    """Lower-cased text before the first ':' when it is non-empty and free of
    '/', '?' and '#'; else null."""
    s = F.regexp_extract(col_(c), r"^([^:/?#]+):", 1)
    return F.when(s != F.lit(""), F.lower(s))
