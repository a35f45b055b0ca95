"""The association's member register: one entry per person, the published data
retention policy and the members' dashboard.

A person is a group of sign-ups (see identity). All jobs aggregate the sign-ups
of each group, with partial sums before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import instant_lit, local_date
from ..functions.text import is_blank
from .calendar import PARIS
from .memberships import BIRTH_YEARS

REGISTER_FIELDS = ["prenom", "nom", "email", "telephone", "adresse", "annee_naissance"]


def newest(field: str) -> Column:
    """The field of the newest sign-up where it is neither null nor blank."""
    given = F.when(~is_blank(F.col(field).cast("string")),
                   F.struct(F.col("created_at"), F.col("id"), F.col(field)))
    return F.max(given)[field]


def merged_register(memberships: DataFrame, groups: DataFrame) -> DataFrame:
    """One up-to-date entry per person once all pending sign-ups are merged.
    `action` is 'new', 'update' or 'keep', by how many of them were pending."""
    pending = F.count_if(~F.coalesce("membre_ajoute", F.lit(False)))
    people = memberships.join(groups.select("id", "group_id"), "id").groupBy("group_id").agg(
        *[newest(f).alias(f) for f in REGISTER_FIELDS],
        F.min("created_at").alias("first_signup"), F.max("created_at").alias("last_signup"),
        F.count(F.lit(1)).alias("signups"), pending.alias("pending"))
    return people.withColumn("action", F.when(F.col("pending") == F.col("signups"), "new")
                             .when(F.col("pending") > 0, "update").otherwise("keep"))


def retention_status(memberships: DataFrame, groups: DataFrame, as_of: str,
                     tz: str = PARIS) -> DataFrame:
    """What the data policy says about each sign-up: a membership lasts a year
    after the person's last sign-up, then is archived for three years, then its
    data expires. People without any dated sign-up are 'undated'."""
    people = memberships.join(groups.select("id", "group_id"), "id").groupBy("group_id").agg(
        F.add_months(local_date(F.max("created_at"), tz), 12).alias("left_on"))
    today = local_date(instant_lit(as_of), tz)
    status = (F.when(F.col("left_on").isNull(), "undated").when(today < F.col("left_on"), "active")
              .when(today < F.col("delete_on"), "archived").otherwise("expired"))
    return (groups.select("id", "group_id").join(people, "group_id")
            .withColumn("delete_on", F.add_months("left_on", 36))
            .select("id", "group_id", "left_on", "delete_on", status.alias("status")))


def dashboard(memberships: DataFrame, groups: DataFrame, as_of: str, tz: str = PARIS) -> DataFrame:
    """Current members by decade of age, years since their first sign-up and
    postcode. Sign-ups after `as_of` are ignored."""
    now = instant_lit(as_of)
    today = local_date(now, tz)
    people = (memberships.where(F.col("created_at") <= now)
              .join(groups.select("id", "group_id"), "id").groupBy("group_id").agg(
                  local_date(F.min("created_at"), tz).alias("first"),
                  local_date(F.max("created_at"), tz).alias("last"),
                  newest("annee_naissance").alias("born"), newest("adresse").alias("address"))
              .where(F.col("last") > F.add_months(today, -12)))
    age = F.year(today) - F.col("born")
    postcode = F.regexp_extract("address", r"(?s)^.*(?<![0-9])([0-9]{5})(?![0-9])", 1)
    values = {
        "age": F.when(F.col("born").between(*BIRTH_YEARS), (age - F.pmod(age, F.lit(10)))),
        "seniority": F.year(today) - F.year("first"),
        "postcode": F.nullif(postcode, F.lit("")),
    }
    measures = F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"),
                 F.coalesce(value.cast("string"), F.lit("unknown")).alias("value"))
        for name, value in values.items()]))
    return people.select(measures.alias("m")).groupBy("m.measure", "m.value").agg(
        F.count(F.lit(1)).alias("members"))
