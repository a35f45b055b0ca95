"""Volunteer roster: teams to people, and the alphabetical listing."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from .ranking import global_row_number


def team_members(roster: DataFrame) -> DataFrame:
    """One row per team code: head count and the people's names sorted by
    code point (equal names kept). A code repeated in one person's list
    counts once; null codes are ignored."""
    e = roster.select("nom", F.explode(F.array_distinct(
        F.filter(F.coalesce(F.col("poles"), F.array().cast("array<string>")),
                 lambda x: x.isNotNull()))).alias("team"))
    return e.groupBy("team").agg(F.count(F.lit(1)).alias("head_count"),
                                 F.array_sort(F.collect_list("nom")).alias("names"))


def _fold(v: str | None) -> str | None:
    if v is None:
        return None
    d = unicodedata.normalize("NFD", v.lower())
    return "".join(ch for ch in d if not unicodedata.category(ch).startswith("M"))


@pandas_udf(StringType())
def name_sort_key(names: pd.Series) -> pd.Series:
    """Lower-cased name with accents removed (canonical decomposition,
    combining marks dropped)."""
    return names.map(_fold)


def roster_listing(roster: DataFrame) -> DataFrame:
    """Volunteers in alphabetical order (accent- and case-blind, then by code
    point); equal names share a rank."""
    keyed = roster.withColumn("_k", name_sort_key(F.col("nom")))
    numbered = global_row_number(keyed, [F.col("_k"), F.col("nom")], out="_n")
    first = numbered.groupBy("_k", "nom").agg(F.min("_n").alias("rank"))
    poles = F.coalesce(F.col("poles"), F.array().cast("array<string>"))
    out = numbered.join(first, ["_k", "nom"])
    return out.select(
        "rank", "nom",
        F.upper(F.substring("nom", 1, 1)).alias("initial"),
        F.get(poles, 0).alias("first_team"),
        F.when(F.size(poles) > 1, F.slice(poles, 2, F.size(poles)))
        .otherwise(F.array().cast("array<string>")).alias("other_teams"),
        "titre")
