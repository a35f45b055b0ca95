"""Page-collection jobs: entity decoding, tokens, links, tag usage and
sanitizing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import markup, sanitize
from ..sources.tables import read_table


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pages")


def decode_entities(spark: SparkSession, root: str) -> DataFrame:
    return markup.decode_pages(_pages(spark, root))


def markup_tokens(spark: SparkSession, root: str) -> DataFrame:
    return markup.markup_tokens(_pages(spark, root))


def link_inventory(spark: SparkSession, root: str) -> DataFrame:
    return markup.link_inventory(_pages(spark, root))


def tag_usage(spark: SparkSession, root: str) -> DataFrame:
    return markup.tag_usage(_pages(spark, root))


def sanitize_markup(spark: SparkSession, root: str) -> DataFrame:
    return sanitize.sanitize_markup(_pages(spark, root))
