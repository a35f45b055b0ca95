"""Ranks that stay parallel when one group holds a large share of the rows.

A plain window ranked over a whole group sends that group to one task. Both
helpers here split the work instead:

* rank_by_steps ranks inside groups whose order has a coarse leading key (a
  date, say). Rows are counted per (group, step) with partial aggregation, the
  counts are summed cumulatively over the few steps of each group, and only the
  rows of one step of one group are numbered together.
* global_row_number numbers a whole table in a total order: a range-partitioned
  sort splits any hot key across tasks, each partition numbers its own rows,
  and the per-partition counts (one row per partition, a bounded set) give the
  offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import cut_lineage


def rank_by_steps(df: DataFrame, group_cols: list[str], step: Column,
                  ties: list[Column], out: str = "rank") -> DataFrame:
    """Number rows from 1 within each group, in ascending order of `step` and
    then of `ties`. `step` must be a non-null sortable column; reverse the
    order by passing a negated step."""
    steps = df.withColumn("_step", step)
    counts = steps.groupBy(*group_cols, "_step").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_step").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))) \
        .drop("_n")
    within = Window.partitionBy(*group_cols, "_step").orderBy(*ties)
    return (steps.join(offsets, on=[*group_cols, "_step"])
            .withColumn(out, (F.col("_offset") + F.row_number().over(within)).cast("bigint"))
            .drop("_step", "_offset"))


def global_row_number(df: DataFrame, order: list[Column], out: str = "rank") -> DataFrame:
    """Number all rows from 1 in the total order `order` (make it total by
    ending with a unique column)."""
    tagged = (df.orderBy(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    # The ids depend on the physical partitioning, so they are saved before
    # being used twice.
    tagged = cut_lineage(tagged)
    stats = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"),
                                       F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One row per partition of the sort: bounded by the partition count.
    return (tagged.join(F.broadcast(stats.select("_pid", "_first", "_offset")), "_pid")
            .withColumn(out, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1)
                        .cast("bigint"))
            .drop("_pid", "_mid", "_first", "_offset"))
