"""Calendar jobs: typed dates, split, horizon, ordering, localized cards,
listings, the archive and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import calendar as cal_ops
from ..operators import popups
from ..sources.storage import new_run_dir, read_back, write_table
from ..sources.tables import read_table
from .ingest import ingest_calendar

# The instant and zone the site's calendar pages are evaluated at.
AS_OF = "2026-05-29T22:30:00Z"
TZ = "Europe/Paris"
ARCHIVE_AS_OF = "2026-03-15T00:30:00Z"
LISTING_AS_OF = "2026-03-15T10:00:00Z"


def _cal(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "calendar")


def parse_event_dates(spark: SparkSession, root: str) -> DataFrame:
    return cal_ops.parse_event_dates(_cal(spark, root))


def split_events(spark: SparkSession, root: str) -> DataFrame:
    s = cal_ops.split_events(_cal(spark, root), AS_OF, TZ)
    return s.select("src_file", "src_pos", "site_id", "id", "event_date", "bucket",
                    F.col("days_until").cast("int").alias("days_until"))


def events_in_horizon(spark: SparkSession, root: str) -> DataFrame:
    h = cal_ops.events_in_horizon(_cal(spark, root), AS_OF, TZ)
    return h.select("src_file", "src_pos", "site_id", "id", "event_date",
                    F.col("days_until").cast("int").alias("days_until"))


def order_events(spark: SparkSession, root: str) -> DataFrame:
    o = cal_ops.order_events(_cal(spark, root), AS_OF, TZ)
    return o.select("site_id", "bucket", "rank", "src_file", "src_pos", "id", "event_date")


def format_long_dates(spark: SparkSession, root: str) -> DataFrame:
    return cal_ops.format_long_dates(_cal(spark, root))


def localize_fields(spark: SparkSession, root: str) -> DataFrame:
    return cal_ops.localize_fields(_cal(spark, root), locale="en")


def screen_urls(spark: SparkSession, root: str) -> DataFrame:
    return cal_ops.screen_urls(_cal(spark, root))


def event_cards(spark: SparkSession, root: str) -> DataFrame:
    return cal_ops.event_cards(_cal(spark, root), read_table(spark, root, "messages"), "fr")


def past_events_archive(spark: SparkSession, root: str) -> DataFrame:
    return cal_ops.archive_cards(_cal(spark, root), ARCHIVE_AS_OF, "fr")


def upcoming_events_listing(spark: SparkSession, root: str) -> DataFrame:
    """Writes the English upcoming listing partitioned by site and returns
    the written rows."""
    listing = cal_ops.upcoming_listing(_cal(spark, root), LISTING_AS_OF, TZ, "en")
    out = new_run_dir(spark, "upcoming_events_listing")
    write_table(listing, out, mode="errorifexists", partition_by=["site_id"])
    written = read_back(listing, out)
    return written.select(*listing.columns)


def calendar_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return cal_ops.quality_report(_cal(spark, root))


def reused_event_ids(spark: SparkSession, root: str) -> DataFrame:
    return cal_ops.reused_ids(_cal(spark, root))


def calendar_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Types the raw calendar: rows with a readable date go to the typed
    calendar table, the others unchanged to a quarantine with reason
    'bad_date'; logs both counts and returns the typed table."""
    result = ingest_calendar(spark, _cal(spark, root), new_run_dir(spark, "calendar_ingest"))
    return result.typed


# The site's own social pages, used when an event has none or an unsafe one.
FACEBOOK_PAGE = "https://social.example.org/cafe"
INSTAGRAM_PAGE = "https://photos.example.org/cafe"


def announcement_details(spark: SparkSession, root: str) -> DataFrame:
    return popups.announcement_details(_cal(spark, root), read_table(spark, root, "messages"), "fr",
                   FACEBOOK_PAGE, INSTAGRAM_PAGE)


def session_announcements(spark: SparkSession, root: str) -> DataFrame:
    return popups.session_announcements(read_table(spark, root, "visits"), _cal(spark, root),
                       read_table(spark, root, "messages"), FACEBOOK_PAGE, INSTAGRAM_PAGE, TZ)


def event_weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    return cal_ops.weekday_profile(_cal(spark, root))
