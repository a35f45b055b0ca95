"""Replay of per-session browser storage logs (set, clear, read) and the
state they leave.

The value after a row is the last write (set or clear) at or before it, a
prefix "last" that can be split: rows are grouped into blocks of consecutive
sequence numbers, each block's last write comes from a partial aggregation,
earlier blocks are combined over the small block table, and only rows of one
block are scanned together. An owner with a huge log is thus spread over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import WS
from .locale import locale_columns

BLOCK = 4096
WRITES = ("set", "clear")


def _write(value: Column, action: Column) -> Column:
    """Null for reads; for writes a struct holding the stored value (null for
    clear), so a write of null stays distinguishable from no write."""
    return F.when(action.isin(*WRITES),
                  F.struct(F.when(action == "set", value).alias("v")))


def replay(state_changes: DataFrame, block: int = BLOCK) -> DataFrame:
    keys = ["owner_id", "key"]
    # Copies of a row share every column, so hash-partitioning by
    # (owner, key, block) once serves the de-duplication, the block
    # aggregates, the join and the window inside each block.
    rows = (state_changes.withColumn("_blk", F.floor(F.col("seq") / F.lit(block)))
            .repartition(*keys, "_blk")
            .dropDuplicates([*keys, "_blk", "seq"])
            .withColumn("_w", _write(F.col("value"), F.col("action"))))
    blocks = rows.groupBy(*keys, "_blk").agg(
        F.max(F.when(F.col("_w").isNotNull(), F.struct("seq", "_w"))).alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_prev", F.last("_last", ignorenulls=True).over(earlier)) \
        .select(*keys, "_blk", F.col("_prev._w").alias("_prev"))
    inside = Window.partitionBy(*keys, "_blk").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, 0)
    out = rows.join(blocks, [*keys, "_blk"]) \
        .withColumn("_cur", F.coalesce(F.last("_w", ignorenulls=True).over(inside),
                                       F.col("_prev")))
    return out.select("owner_id", "seq", "key", "action", F.col("_cur.v").alias("current"))


def final_state(state_changes: DataFrame) -> DataFrame:
    """Per (owner_id, key): the value left by the owner's last write (null
    after a clear or with no write) and the highest seq. A pure aggregation,
    partially combined before the shuffle."""
    is_write = F.col("action").isin(*WRITES)
    last_write = F.max(F.when(is_write, F.struct(
        "seq", F.when(F.col("action") == "set", F.col("value")).alias("v"))))
    g = state_changes.groupBy("owner_id", "key").agg(
        last_write.alias("_lw"), F.max("seq").alias("last_seq"))
    return g.select("owner_id", "key", F.col("_lw.v").alias("current"), "last_seq")


def level_from_text(text: Column) -> Column:
    """parseInt of a stored level: leading white space skipped, an optional
    sign, then the leading decimal digits; '0' stands in for an absent, null or
    empty value; null when there is no digit."""
    t = F.when(text.isNull() | (text == F.lit("")), F.lit("0")).otherwise(text)
    digits = F.regexp_extract(t, rf"^{WS}*([+-]?[0-9]+)", 1)
    return F.when(digits != F.lit(""), digits.try_cast("int"))


def held_levels(state_changes: DataFrame) -> DataFrame:
    return (final_state(state_changes.where(F.col("key") == "auth_level"))
            .select(F.col("owner_id").alias("session_id"), F.col("current").alias("_lvl")))


def filter_by_level(access_attempts: DataFrame, state_changes: DataFrame) -> DataFrame:
    """Requests whose session already holds at least the required level."""
    a = access_attempts.join(held_levels(state_changes), "session_id", "left")
    a = a.withColumn("held_level", level_from_text(F.col("_lvl")))
    return a.where(F.col("held_level").isNotNull() & F.col("required").isNotNull()
                   & (F.col("held_level") >= F.col("required"))) \
        .select("attempt_id", "session_id", "required", "held_level")


def session_access_state(visits: DataFrame, state_changes: DataFrame) -> DataFrame:
    """Per visit: resolved locale, final stored language, final access level
    and the number of distinct storage-log rows of the session."""
    fs = final_state(state_changes.where(F.col("key").isin("site-lang", "auth_level")))
    per_owner = fs.groupBy("owner_id").agg(
        F.max(F.when(F.col("key") == "site-lang", F.struct(F.col("current").alias("v"))))
        .alias("_lang"),
        F.max(F.when(F.col("key") == "auth_level", F.struct(F.col("current").alias("v"))))
        .alias("_lvl"))
    changes = (state_changes.select("owner_id", "seq").distinct()
               .groupBy("owner_id").agg(F.count(F.lit(1)).alias("changes")))
    v = visits.select("session_id", *locale_columns(visits))
    j = (v.join(per_owner, v.session_id == per_owner.owner_id, "left").drop("owner_id")
         .join(changes, v.session_id == changes.owner_id, "left"))
    return j.select("session_id", "locale",
                    F.col("_lang.v").alias("stored_final"),
                    level_from_text(F.col("_lvl.v")).alias("level_final"),
                    F.coalesce(F.col("changes"), F.lit(0).cast("bigint")).alias("changes"))

