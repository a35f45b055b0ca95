"""Dealing documents to shards of near equal bytes through fixed virtual slots.

Each document hashes by its text to one of a few thousand virtual slots, so
copies of a text stay together. The bytes of every slot are summed and a small
versioned map sends each slot to a shard. Rebalancing edits the map: only the
slots it moves change shard. A slot that holds more than a set part of a
shard, such as one with a text copied very often, is dealt over as many smaller
slots as its bytes call for.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.storage import saved, scratch_table_dir
from .batches import read_documents

#: A slot may hold this part of a shard's mean bytes before it is split.
SPLIT_PART = 1 / 16
#: The slots made from a split one hold about this part of a shard or less.
FINE_PART = 1 / 64
#: Rows that are alike in every way are dealt in at most so many lots.
LOTS = 4096
MAP_FIELDS = "version int, virtual_slot int, slot_bytes bigint, slot_rows bigint, shard int"


def with_sizes(docs: DataFrame, slots: int) -> DataFrame:
    """Slim rows: doc_id, size (UTF-8 bytes plus 16; a null text has none),
    text_crc32 and the home slot of the text. Rows that are alike in all of these
    are counted, and each of their lots says how many `copies` it stands for."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lots = F.least(F.col("n"), F.lit(LOTS))
    return (docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(slots)).cast("int").alias("home"))
        .groupBy("doc_id", "size", "text_crc32", "home").agg(F.count("*").alias("n"))
        .withColumn("lot", F.explode(F.sequence(F.lit(0), lots - 1)))
        .withColumn("copies", F.floor((F.col("n") + F.col("lot")) / lots)).drop("n"))


def with_slots(sized: DataFrame, slots: int, shards: int) -> DataFrame:
    """Add virtual_slot: the home slot, or for a heavy one the part of it that
    the row takes. Parts are a power of two, so a slot that grows splits its
    parts and moves no row between others. At most shards / SPLIT_PART slots
    are heavy, which bounds what is broadcast."""
    size = F.sum(F.col("size") * F.col("copies"))
    mean = (sized.agg(size).first()[0] or 0) / shards
    heavy = (sized.groupBy("home").agg(size.alias("bytes"), F.sum("copies").alias("rows"))
             .where((F.col("bytes") > mean * SPLIT_PART) & (F.col("rows") > 1))
             .select("home", F.pow(F.lit(2), F.ceil(F.log2(F.col("bytes") / (mean * FINE_PART))))
                     .cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("doc_id", "text_crc32", "lot"), F.col("parts")).cast("int")
    return (sized.join(F.broadcast(heavy), "home", "left")
            .withColumn("virtual_slot", F.coalesce(F.col("home") + slots * (1 + part), F.col("home"))))


def slot_sums(slotted: DataFrame) -> list[tuple[int, int, int]]:
    """(virtual slot, bytes, rows) of every slot in use. Their number depends on
    the slots and shards, not on the table."""
    return sorted(map(tuple, slotted.groupBy("virtual_slot").agg(
        F.sum(F.col("size") * F.col("copies")), F.sum("copies")).collect()))


def edit_map(sums: Sequence[tuple[int, int, int]], shards: int,
             current: dict[int, int] | None = None, tolerance: float = 0.002) -> dict[int, int]:
    """The next slot-to-shard map. Slots stay where `current` has them; new ones
    go to the lightest shard, largest first; then single slots move from the
    heaviest to the lightest shard while that narrows the gap and the gap is
    over `tolerance` of the mean."""
    size = {slot: n for slot, n, _ in sums}
    placed = {s: k for s, k in (current or {}).items() if s in size and 0 <= k < shards}
    loads = [0] * shards
    held: list[list[int]] = [[] for _ in range(shards)]
    for slot, shard in placed.items():
        loads[shard] += size[slot]
        held[shard].append(slot)
    lightest = [(n, k) for k, n in enumerate(loads)]
    heapq.heapify(lightest)
    for slot in sorted(size.keys() - placed.keys(), key=lambda s: (-size[s], s)):
        _, shard = heapq.heappop(lightest)
        placed[slot] = shard
        loads[shard] += size[slot]
        held[shard].append(slot)
        heapq.heappush(lightest, (loads[shard], shard))
    mean = sum(loads) / shards
    while True:
        high, low = max(range(shards), key=loads.__getitem__), min(range(shards), key=loads.__getitem__)
        gap = loads[high] - loads[low]
        fitting = [s for s in held[high] if 0 < size[s] < gap]
        if gap <= tolerance * mean or not fitting:
            return placed
        slot = min(fitting, key=lambda s: (abs(gap - 2 * size[s]), s))
        held[high].remove(slot)
        held[low].append(slot)
        loads[high] -= size[slot]
        loads[low] += size[slot]
        placed[slot] = low


def store_map(spark: SparkSession, path: str, version: int,
              sums: Sequence[tuple[int, int, int]], placed: dict[int, int]) -> None:
    """Append a version of the map to its table; earlier versions stay."""
    rows = [(version, slot, size, rows, placed[slot]) for slot, size, rows in sums]
    spark.createDataFrame(rows, MAP_FIELDS).coalesce(1).write.mode("append").parquet(path)


def shard_documents(docs: DataFrame, shards: int = 40, slots: int = 2048,
                    map_path: str | None = None) -> DataFrame:
    """Every row of `docs` with the shard that takes it.

    Returns doc_id, size, text_crc32, law ('bytes': shards have near equal
    bytes), shard, slot (the row's place in its shard, gapless from 0),
    grown_shard (null: this law does not fix what a further shard would take)
    and virtual_slot. `map_path` names the table of slot maps; when it
    exists its latest version is edited, else a first version is stored there
    (by default in a new folder beside the checkpoints). Null and repeated
    doc_ids, repeated rows and null texts are dealt like any others; an empty
    table gives no rows."""
    spark = docs.sparkSession
    slotted = with_slots(saved(with_sizes(docs, slots), "sizes"), slots, shards)
    sums = slot_sums(slotted)
    version, current = 0, None
    if map_path is None:
        map_path = scratch_table_dir(spark, "slot-map")
    else:
        version, current = latest_map(spark, map_path)
    store_map(spark, map_path, version + 1, sums, edit_map(sums, shards, current))

    stored = spark.read.schema(MAP_FIELDS).parquet(map_path).where(F.col("version") == version + 1)
    before = F.sum("slot_rows").over(
        Window.partitionBy("shard").orderBy("virtual_slot")
        .rowsBetween(Window.unboundedPreceding, -1))
    places = stored.select("virtual_slot", "shard", F.coalesce(before, F.lit(0)).alias("before"))
    inside = F.sum("copies").over(
        Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size", "lot")
        .rowsBetween(Window.unboundedPreceding, -1))
    return (slotted.withColumn("inside", F.coalesce(inside, F.lit(0)))
            .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
            .join(F.broadcast(places), "virtual_slot")
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("before") + F.col("inside") + F.col("copy")).cast("long").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"))


def latest_map(spark: SparkSession, path: str) -> tuple[int, dict[int, int]]:
    """The newest version number of a stored map and its slot-to-shard pairs;
    0 and none when nothing is stored yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return 0, {}
    stored = spark.read.schema(MAP_FIELDS).parquet(path)
    version = stored.agg(F.max("version")).first()[0] or 0
    rows = stored.where(F.col("version") == version).select("virtual_slot", "shard").collect()
    return version, dict(map(tuple, rows))


def shard_table(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards."""
    return shard_documents(read_documents(spark, root))
