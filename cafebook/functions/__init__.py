"""Column expressions shared by the operators."""

from .dates import local_date, long_date, parse_event_date, parse_real_date
from .digest import double_sha256
from .text import decode_entities, escape_html, is_blank, js_trim
from .urls import is_link_url, is_media_url

__all__ = [
    "decode_entities", "double_sha256", "escape_html", "is_blank", "is_link_url",
    "is_media_url", "js_trim", "local_date", "long_date", "parse_event_date",
    "parse_real_date",
]
