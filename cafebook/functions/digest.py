"""Salted double SHA-256, used to pseudonymize identifiers and to check access
codes without storing them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_


def double_sha256(c: Column | str, salt: str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of the lower-case hex SHA-256 of
    the UTF-8 bytes of value + salt. Null gives null."""
    inner = F.sha2(F.concat(col_(c), F.lit(salt)), 256)
    return F.sha2(inner, 256)
