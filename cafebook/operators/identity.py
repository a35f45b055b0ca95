"""Group sign-ups that belong to one person.

Two rows are linked when their normalized emails are equal and non-empty, or
when normalized first name, last name and phone (digits only, at least 9)
are all equal. Groups are the connected components of these links.

Links are never made pairwise: each key ties its rows to the smallest id that
has it. Rows without a key take no part in the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import local_date
from ..functions.text import js_trim
from .components import connected_components

MIN_PHONE_DIGITS = 9


def _keys(memberships: DataFrame) -> DataFrame:
    email = F.lower(js_trim("email"))
    phone = F.regexp_replace(F.coalesce(F.col("telephone"), F.lit("")), r"[^0-9]", "")
    person = F.concat_ws("\u0000", F.lower(js_trim("prenom")), F.lower(js_trim("nom")), phone)
    both_names = js_trim("prenom").isNotNull() & js_trim("nom").isNotNull()
    return memberships.select(
        "id",
        F.when(email.isNotNull() & (email != ""), email).alias("k_email"),
        F.when(both_names & (F.length(phone) >= MIN_PHONE_DIGITS), person).alias("k_person"))


def identity_groups(memberships: DataFrame) -> DataFrame:
    keys = _keys(memberships)
    tagged = keys.select("id", F.explode(F.filter(F.array(
        F.xxhash64(F.lit("email"), "k_email") * F.when(F.col("k_email").isNotNull(), 1),
        F.xxhash64(F.lit("person"), "k_person") * F.when(F.col("k_person").isNotNull(), 1)),
        lambda k: k.isNotNull())).alias("key"))
    first = tagged.groupBy("key").agg(F.min("id").alias("first"))
    links = tagged.join(first, "key").select(F.col("id").alias("a"), F.col("first").alias("b"))
    groups = connected_components(links).withColumnRenamed("node", "id")
    grouped = keys.select("id").join(groups, "id", "left").select(
        "id", F.coalesce("component", "id").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").select("id", "group_id", "group_size")


def renewals_by_year(memberships: DataFrame, groups: DataFrame,
                     tz: str = "Europe/Paris") -> DataFrame:
    """Per year of a person's first sign-up (in tz): how many people started
    that year and how many signed up again in a later year. People are
    identity groups; rows without created_at are left out."""
    m = memberships.where(F.col("created_at").isNotNull()).select(
        "id", F.year(local_date("created_at", tz)).alias("year"))
    per_person = m.join(groups.select("id", "group_id"), "id").groupBy("group_id").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    return per_person.groupBy(F.col("first_year").alias("year")).agg(
        F.count(F.lit(1)).alias("people"),
        F.count_if(F.col("last_year") > F.col("first_year")).alias("renewed")) \
        .withColumn("rate", F.round(F.col("renewed") / F.col("people"), 6))
