"""Session jobs: announcement queues, reach, activity, locale and storage
state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import announcements as ann
from ..operators import locale as loc
from ..operators import state
from ..sources.tables import read_table

TZ = "Europe/Paris"
HORIZON_DAYS = 21


def _vc(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "visits"), read_table(spark, root, "calendar")


def exclude_dismissed(spark: SparkSession, root: str) -> DataFrame:
    v, c = _vc(spark, root)
    return ann.exclude_dismissed(v, c, TZ, HORIZON_DAYS).select(
        "session_id", "src_file", "src_pos", "site_id", "id", "event_date",
        F.col("days_until").cast("int").alias("days_until"))


def announcement_queue(spark: SparkSession, root: str) -> DataFrame:
    v, c = _vc(spark, root)
    return ann.announcement_queue(v, c, TZ, HORIZON_DAYS)


def next_announcement(spark: SparkSession, root: str) -> DataFrame:
    v, c = _vc(spark, root)
    n = ann.next_announcement(v, c, TZ, HORIZON_DAYS)
    return n.withColumn("days_until", F.col("days_until").cast("int"))


def announcement_reach(spark: SparkSession, root: str) -> DataFrame:
    v, c = _vc(spark, root)
    return ann.announcement_reach(v, c, TZ, HORIZON_DAYS)


def site_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    v, c = _vc(spark, root)
    return ann.site_activity(v, c, TZ, HORIZON_DAYS)


def resolve_locale(spark: SparkSession, root: str) -> DataFrame:
    return loc.resolve_locale(read_table(spark, root, "visits"))


def locale_mix_by_site(spark: SparkSession, root: str) -> DataFrame:
    return loc.locale_mix_by_site(read_table(spark, root, "visits"), TZ)


def translate_keys(spark: SparkSession, root: str) -> DataFrame:
    return loc.translate_keys(read_table(spark, root, "visits"),
                              read_table(spark, root, "messages"))


def replay_client_state(spark: SparkSession, root: str) -> DataFrame:
    return state.replay(read_table(spark, root, "state_changes"))


def final_client_state(spark: SparkSession, root: str) -> DataFrame:
    return state.final_state(read_table(spark, root, "state_changes"))


def filter_by_level(spark: SparkSession, root: str) -> DataFrame:
    return state.filter_by_level(read_table(spark, root, "access_attempts"),
                                 read_table(spark, root, "state_changes"))


def session_access_state(spark: SparkSession, root: str) -> DataFrame:
    return state.session_access_state(read_table(spark, root, "visits"),
                                      read_table(spark, root, "state_changes"))


def announcement_conversion(spark: SparkSession, root: str) -> DataFrame:
    return ann.announcement_conversion(*_vc(spark, root), TZ, HORIZON_DAYS)
