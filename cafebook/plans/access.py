"""Access-code audits and pseudonymized member tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import access
from ..sources.tables import read_table

# Salts of the audit and of the shared member extract.
ACCESS_SALT = "grenadine-sel-2031"
EMAIL_SALT = "pepper"


def match_access_codes(spark: SparkSession, root: str) -> DataFrame:
    return access.match_access_codes(read_table(spark, root, "access_attempts"),
                                     read_table(spark, root, "credentials"), ACCESS_SALT)


def access_audit_by_day(spark: SparkSession, root: str) -> DataFrame:
    return access.access_audit_by_day(read_table(spark, root, "access_attempts"),
                                      read_table(spark, root, "credentials"), ACCESS_SALT)


def pseudonymize(spark: SparkSession, root: str) -> DataFrame:
    m = read_table(spark, root, "memberships").select("id", "email")
    return access.pseudonymize(m, "email", EMAIL_SALT, "email_digest")


def access_code_guessing(spark: SparkSession, root: str) -> DataFrame:
    return access.code_guessing(read_table(spark, root, "access_attempts"),
                                read_table(spark, root, "credentials"),
                                read_table(spark, root, "visits"), ACCESS_SALT)
