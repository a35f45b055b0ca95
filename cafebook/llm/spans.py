"""Writing found spans as text: kind:start:end, joined by commas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,rank:int,kind:string,end:int>"


def spans_text(spans: Column) -> Column:
    """Spans (SPAN, rank being the order among kinds) by start, then kind;
    offsets count code points, the end is exclusive."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
