"""Small fixed dimensions (message catalog, access levels) turned into
literal expressions.

These tables are keyed and small by nature. Each lookup reads only the rows it
needs, checks that their number stays within a stated bound, and turns them
into literals that Catalyst folds into the plan, so the large side is never
shuffled or joined for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DimensionTooLarge(RuntimeError):
    pass


def bounded_rows(df: DataFrame, bound: int) -> list:
    rows = df.take(bound + 1)
    if len(rows) > bound:
        raise DimensionTooLarge(f"expected at most {bound} rows")
    return rows


def message_texts(messages: DataFrame, keys: list[str], lang: str) -> dict[str, str | None]:
    """Text of each key in `lang` ('fr' or 'en'); a missing key maps to None."""
    rows = bounded_rows(messages.where(F.col("key").isin(keys)).select("key", lang), len(keys))
    found = {r["key"]: r[lang] for r in rows}
    return {k: found.get(k) for k in keys}
