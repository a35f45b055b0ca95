"""Roster, suggestion and member-identity jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import identity, roster, suggestions
from ..sources.tables import read_table

# Where suggestions are filed, and how they are signed and labelled.
TRACKER_BASE = "https://tracker.example.org/issues/new"
TRACKER_FOOTER = "*Sent from the site idea box*"
TRACKER_LABEL = "amélioration"


def team_members(spark: SparkSession, root: str) -> DataFrame:
    return roster.team_members(read_table(spark, root, "roster"))


def roster_listing(spark: SparkSession, root: str) -> DataFrame:
    return roster.roster_listing(read_table(spark, root, "roster"))


def suggestion_payloads(spark: SparkSession, root: str) -> DataFrame:
    return suggestions.suggestion_payloads(read_table(spark, root, "suggestions"),
                                           TRACKER_BASE, TRACKER_FOOTER, TRACKER_LABEL)


def member_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    return identity.identity_groups(read_table(spark, root, "memberships"))


def member_renewals_by_year(spark: SparkSession, root: str) -> DataFrame:
    m = read_table(spark, root, "memberships")
    return identity.renewals_by_year(m, identity.identity_groups(m))
