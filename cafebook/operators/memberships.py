"""Membership sign-ups: trap, validation, normalization, warnings, statistics
and identity grouping.

Validation and normalization depend on each row alone, so intake is a single
narrow stage with no shuffle, in batch or streaming form alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import instant_lit, local_date, long_date
from ..functions.text import (WS_CLASS, empty_to_null, is_blank, js_trim, js_utf16_length,
                              leading_int)
from .calendar import PARIS

EMAIL_SHAPE = rf"^[^{WS_CLASS}@]+@[^{WS_CLASS}@]+\.[^{WS_CLASS}@]+\z"

# Form length caps, in UTF-16 code units; exceeding one is only a warning.
LENGTH_CAPS = [("prenom", 50), ("nom", 50), ("email", 100), ("telephone", 20), ("adresse", 150)]

IDEA_LENGTH_CAPS = [("pseudo", 50), ("idee", 500), ("contact", 100)]
BIRTH_YEARS = (1900, 2015)

MEMBER_COLUMNS = ["attempt_id", "prenom", "nom", "email", "telephone", "adresse",
                  "annee_naissance"]


def is_trap_hit(website_col: str = "website"):
    """The hidden field was filled: its trimmed text is not empty."""
    return ~is_blank(website_col)


def drop_trap_hits(df: DataFrame) -> DataFrame:
    return df.where(is_blank("website"))


def validation_errors(df: DataFrame) -> DataFrame:
    """Adds `errors` (the failed rules among 'prenom', 'nom', 'email', 'rgpd',
    in that order) and `is_valid`."""
    email = js_trim("email")
    checks = F.array(
        F.when(is_blank("prenom"), F.lit("prenom")),
        F.when(is_blank("nom"), F.lit("nom")),
        F.when(~F.coalesce(email.rlike(EMAIL_SHAPE), F.lit(False)), F.lit("email")),
        F.when(~F.coalesce(F.col("rgpd"), F.lit(False)), F.lit("rgpd")))
    return (df.withColumn("errors", F.array_compact(checks))
            .withColumn("is_valid", F.size("errors") == 0))


def validate(df: DataFrame) -> DataFrame:
    return validation_errors(df).select("attempt_id", "errors", "is_valid")


def normalized_columns():
    return [
        js_trim("prenom").alias("prenom"),
        js_trim("nom").alias("nom"),
        js_trim("email").alias("email"),
        empty_to_null(js_trim("telephone")).alias("telephone"),
        empty_to_null(js_trim("adresse")).alias("adresse"),
        leading_int(js_trim("annee_naissance")).alias("annee_naissance"),
    ]


def normalize(df: DataFrame) -> DataFrame:
    return df.select("attempt_id", *normalized_columns())


def length_warnings(df: DataFrame) -> DataFrame:
    """One row per attempt and field longer than its cap."""
    items = F.array(*[
        F.struct(F.lit(name).alias("field"), js_utf16_length(js_trim(name)).alias("length"),
                 F.lit(cap).alias("cap"))
        for name, cap in LENGTH_CAPS])
    e = df.select("attempt_id", F.explode(items).alias("w"))
    return (e.where(F.col("w.length") > F.col("w.cap"))
            .select("attempt_id", "w.field", F.col("w.length").cast("int").alias("length"),
                    F.col("w.cap").cast("int").alias("cap")))


def form_warnings(ideas: DataFrame, signups: DataFrame) -> DataFrame:
    """One row per value outside what the forms allow: idea texts that are too
    long and birth years out of range. These are reports; no attempt is refused."""
    def outside(form, rows, fields):
        values = F.explode(F.array(*[F.struct(
            F.lit(name).alias("field"), value.cast("int").alias("value"), F.lit(low).alias("low"),
            F.lit(high).alias("high")) for name, value, low, high in fields])).alias("w")
        return rows.select(F.lit(form).alias("form"), "attempt_id", values) \
            .select("form", "attempt_id", "w.*").where(~F.col("value").between(F.col("low"), F.col("high")))

    texts = [(name, js_utf16_length(js_trim(name)), 0, cap) for name, cap in IDEA_LENGTH_CAPS]
    year = [("annee_naissance", leading_int(js_trim("annee_naissance")), *BIRTH_YEARS)]
    return outside("idea", ideas, texts).dropDuplicates(["attempt_id", "field"]).unionByName(
        outside("membership", signups, year))


def decide(attempts: DataFrame) -> DataFrame:
    """Non-trap attempts with their errors, validity and normalized fields."""
    kept = drop_trap_hits(attempts)
    return validation_errors(kept).select(
        "attempt_id", "ts", "errors", "is_valid", *normalized_columns(),
        *[F.col(c).alias(f"raw_{c}") for c in
          ["prenom", "nom", "email", "telephone", "adresse", "annee_naissance", "website", "rgpd"]])


def accepted_members(decided: DataFrame) -> DataFrame:
    return decided.where("is_valid").select(*MEMBER_COLUMNS, F.col("ts").alias("created_at"))


def quarantined(decided: DataFrame) -> DataFrame:
    return decided.where(~F.col("is_valid")).select(
        "attempt_id", "ts", "errors",
        *[F.col(f"raw_{c}").alias(c) for c in
          ["prenom", "nom", "email", "telephone", "adresse", "annee_naissance", "website", "rgpd"]])


def confirmation_payloads(members: DataFrame, tz: str = PARIS) -> DataFrame:
    """One mail payload per stored sign-up: recipient name and address and the
    French long date of the sign-up."""
    return members.select(
        "attempt_id",
        F.concat_ws(" ", F.col("prenom"), F.col("nom")).alias("to_name"),
        F.col("email").alias("to_email"),
        long_date(local_date("created_at", tz), "fr").alias("adhesion_date"))


def stats(memberships: DataFrame, as_of: str, tz: str = PARIS) -> DataFrame:
    """Sign-ups in the month and in the year of as_of, both in tz; one row,
    (0, 0) for an empty table."""
    now = instant_lit(as_of)
    today = local_date(now, tz)
    d = local_date("created_at", tz)
    seen = F.col("created_at").isNotNull() & (F.col("created_at") <= now)
    same_year = seen & (F.year(d) == F.year(today))
    same_month = same_year & (F.month(d) == F.month(today))
    return memberships.agg(F.count_if(same_month).alias("total_mois"),
                           F.count_if(same_year).alias("total_annee"))


def pending(memberships: DataFrame) -> DataFrame:
    return memberships.where(~F.coalesce(F.col("membre_ajoute"), F.lit(False)))


def email_key():
    return F.lower(js_trim("email"))


def monthly_signups(memberships: DataFrame, tz: str = PARIS) -> DataFrame:
    m = memberships.where(F.col("created_at").isNotNull())
    return m.groupBy(F.trunc(local_date("created_at", tz), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("signups"), F.count_distinct(email_key()).alias("distinct_emails"))


def approx_members_by_month(memberships: DataFrame, tz: str = PARIS,
                            rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct member emails per month: fixed
    memory per month, mergeable partial sketches, no shuffle of emails."""
    m = memberships.where(F.col("created_at").isNotNull())
    return m.groupBy(F.trunc(local_date("created_at", tz), "month").alias("month")).agg(
        F.approx_count_distinct(email_key(), rsd).cast("double").alias("approx_members"))


def intake_report(attempts: DataFrame, tz: str = PARIS) -> DataFrame:
    """Daily funnel: attempts, trap hits, rejected, accepted and missing
    consent."""
    d = validation_errors(attempts).withColumn("_trap", is_trap_hit())
    return d.groupBy(local_date("ts", tz).alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if("_trap").alias("trapped"),
        F.count_if(~F.col("_trap") & ~F.col("is_valid")).alias("rejected"),
        F.count_if(~F.col("_trap") & F.col("is_valid")).alias("accepted"),
        F.count_if(~F.col("_trap") & F.array_contains("errors", "rgpd")).alias("missing_consent"))
