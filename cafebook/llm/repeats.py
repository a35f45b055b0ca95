"""Removing long passages that occur more than once in a collection.

Equal strings are found by sampled anchors and hashing: the text around equal
anchors is hashed for long stretches of window starts first and then for ever
shorter ones, and a stretch leaves the work as soon as its strings are all
unique or known to be repeated.

Comparing every byte position would shuffle many times the text, so only anchors
are compared: in every window of `length` bytes, the start of the short string
with the least hash. The choice depends on nothing but the window, so two equal
windows have their anchors at the same place, and no repeat is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.storage import saved
from .batches import keep_counted, mark_listed, read_documents, split_batch, text_bytes
from .wordhash import RunHasher, mix

PLACE_BITS = np.uint64((1 << 28) - 1)


def least_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every `width` consecutive hashes the place of the least; the first
    of equal ones."""
    least = (hashes & ~PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[:span - width], least[width - span:])
    return (least & PLACE_BITS).astype(np.int64)


def find_anchors(texts: DataFrame, length: int, short: int) -> DataFrame:
    """(name, at, gram, whole): each anchor's place, the hash of its short string
    and that of its surroundings, which are all windows that hold the string.
    A task gives a text that it meets repeatedly twice, which is enough to
    tell that everything in it is repeated."""
    reach = length - short

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, met = RunHasher(), {}
        for batch in batches:
            for part in split_batch(batch, "text"):
                keep = []
                for name in part.column("name").to_pylist():
                    met[name] = met.get(name, 0) + 1
                    keep.append(met[name] <= 2)
                part = part.filter(pa.array(keep, pa.bool_()))
                data, offsets = text_bytes(part.column("text"))
                if len(data) < length:
                    continue
                hasher.load(data)
                grams = hasher.all_runs(short)
                place = least_positions(grams, reach + 1)
                long = np.diff(offsets) >= length
                change = np.zeros(len(place) + 1, np.int64)
                np.add.at(change, offsets[:-1][long], 1)
                np.add.at(change, offsets[1:][long] - length + 1, -1)
                chosen = np.zeros(len(grams), bool)
                chosen[place[np.cumsum(change[:-1]) > 0]] = True
                at = np.flatnonzero(chosen)
                row = np.searchsorted(offsets, at, side="right") - 1
                begin, end = np.maximum(offsets[row], at - reach), np.minimum(offsets[row + 1], at + length)
                whole = mix(hasher.runs(begin, end) + (at - begin).astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [part.column("name").take(pa.array(row)), pa.array((at - offsets[row]).astype(np.int32)),
                     pa.array(grams[at].view(np.int64)), pa.array(whole.view(np.int64))],
                    names=["name", "at", "gram", "whole"])

    return texts.select("text", "name").mapInArrow(run, "name bigint, at int, gram bigint, whole bigint")


def cut_surroundings(texts: DataFrame, length: int, short: int) -> DataFrame:
    """(name, at, gram, before, around): the bytes around the anchors listed in
    `anchors` (at, gram) of each text, and how many of them stand before."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in split_batch(batch, "text"):
                rows = []
                for text, name, anchors in zip(*(c.to_pylist() for c in part.columns)):
                    data = text.encode()
                    for a in anchors:
                        begin = max(0, a["at"] - length + short)
                        rows.append((name, a["at"], a["gram"], a["at"] - begin, data[begin:a["at"] + length]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
                        (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary()))],
                    names=["name", "at", "gram", "before", "around"])

    return texts.select("text", "name", "anchors").mapInArrow(
        run, "name bigint, at int, gram bigint, before int, around binary")


def rank_pairs(around: DataFrame, length: int, size: int) -> DataFrame:
    """Names for the strings around anchors, for stretches of `size` window
    starts, first to last bytes before the anchor, within the stretch `low` to
    `high` still open. `inner` names what all windows of the stretch share,
    `outer` what they cover together (null where the text ends before). `times`
    is 2 for a stretch that stands for several equal ones."""
    def name_of(*parts) -> int:
        return int.from_bytes(blake2b(b"%d,%d," % parts[:2] + parts[2], digest_size=8).digest(), signed=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in split_batch(batch, "around"):
                rows = []
                for data, name, at, gram, before, low, high, times in zip(*(c.to_pylist() for c in part.columns)):
                    least = length - (len(data) - before)
                    for first in range(low, high, size):
                        last = min(first + size, high) - 1
                        if last < least or first > before:
                            continue
                        inner = name_of(gram, first, data[before - first:before - last + length])
                        outer = None
                        if first >= least and last <= before:
                            outer = name_of(gram, first, data[before - last:before - first + length])
                        rows.append((name, at, first, last + 1, times, inner, outer))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
                        (pa.int64(), *[pa.int32()] * 4, pa.int64(), pa.int64()))],
                    names=["name", "at", "low", "high", "times", "inner", "outer"])

    return around.select("around", "name", "at", "gram", "before", "low", "high", "times").mapInArrow(
        run, "name bigint, at int, low int, high int, times int, inner bigint, outer bigint")


def repeated_ranges(texts: DataFrame, length: int, short: int) -> DataFrame:
    """(name, ranges): the byte ranges of each text (text, name) that strings of
    `length` bytes cover which also start elsewhere."""
    anchors = saved(find_anchors(texts, length, short), "anchors")
    often = saved(anchors.groupBy("gram").count().where("count > 1"), "repeated-grams")
    anchors = saved(keep_counted(anchors, ["gram"], often), "repeated-anchors")

    wholes = saved(anchors.groupBy("gram", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("name", "at")).alias("place")), "surroundings-counts")
    alike = wholes.where("n > 1").select("gram", "whole", F.col("n").alias("count"))
    equal = keep_counted(anchors, ["gram", "whole"], alike).select(
        "name", F.greatest(F.col("at") - (length - short), F.lit(0)).alias("begin"),
        (F.col("at") + length).alias("end"))

    # Strings of several surroundings, not all repeated as a whole: look closer.
    unlike = saved(wholes.groupBy("gram").agg(F.count("*").alias("count"), F.min("n").alias("least")).where(
        "count > 1 and least = 1"), "unlike-grams")
    places = saved(keep_counted(wholes, ["gram"], unlike).select(
        "place.name", "place.at", "gram", F.least("n", F.lit(2)).cast("int").alias("times")), "open-places")
    open_ = places.groupBy("name").agg(F.collect_list(F.struct("at", "gram")).alias("anchors"))
    held = mark_listed(texts, "name", places).where("listed").groupBy("name").agg(F.first("text").alias("text"))
    around = saved(cut_surroundings(held.join(open_, "name"), length, short), "surroundings")

    found, stretches = [equal], places.select("name", "at", "times", F.lit(0).alias("low"),
                                              F.lit(length - short + 1).alias("high"))
    size = length - short + 1
    while size > 1:
        size = -(-size // 7)
        pairs = rank_pairs(around.join(stretches, ["name", "at"]), length, size)
        same_inner, same_outer = Window.partitionBy("inner"), Window.partitionBy("inner", "outer")
        repeated = F.col("outer").isNotNull() & (F.sum("times").over(same_outer) > 1)
        # Of equal stretches only the first goes on, to be compared with others that are still open.
        ranked = saved(pairs.withColumn("repeated", repeated)
                       .withColumn("first", F.row_number().over(same_outer.orderBy("name", "at")) == 1)
                       .withColumn("n", F.sum("times").over(same_inner))
                       .withColumn("settled", F.min("repeated").over(same_inner))
                       .withColumn("open", F.expr("not settled and (first or not repeated)"))
                       .where("n > 1 and (open or repeated and times = 1)")
                       .select("name", "at", "low", "high", "times", "repeated", "open"), "ranked")
        found.append(ranked.where("repeated and times = 1").select(
            "name", (F.col("at") - F.col("high") + 1).alias("begin"), (F.col("at") - F.col("low") + length).alias("end")))
        stretches = ranked.where("open").select(
            "name", "at", F.when(F.col("repeated"), 2).otherwise(F.col("times")).alias("times"), "low", "high")
    ranges = found[0]
    for more in found[1:]:
        ranges = ranges.union(more)
    return ranges.groupBy("name").agg(F.collect_set(F.struct("begin", "end")).alias("ranges"))


def remove_repeats(docs: DataFrame, length: int = 400, short: int = 160) -> DataFrame:
    """Each document without the bytes that a string of `length` bytes covers
    which also starts anywhere else, in the same document or another.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept
    (the other bytes, which may begin or end inside a character). Null texts are
    empty, every row is a document of its own whatever its doc_id, and texts
    under `length` bytes stay whole."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("name", F.xxhash64("text"))
    ranges = saved(repeated_ranges(texts, length, short), "repeated-ranges")
    marked = mark_listed(texts, "name", ranges)
    kept = marked.where("not listed").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), F.col("text").cast("binary").alias("kept"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in split_batch(batch, "text"):
                out = []
                for text, doc_id, covered in zip(*(c.to_pylist() for c in part.columns)):
                    data, rest, at, spans = text.encode(), [], 0, 0
                    for begin, end in sorted((r["begin"], r["end"]) for r in covered or []):
                        if begin > at or not spans:
                            rest.append(data[at:begin])
                            spans += 1
                        at = max(at, min(end, len(data)))
                    rest = b"".join([*rest, data[at:]])
                    out.append((doc_id, len(data), len(data) - len(rest), spans, rest))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in out], kind) for i, kind in enumerate((*[pa.int64()] * 4, pa.binary()))],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    cut = (marked.where("listed").join(ranges, "name", "left").select("text", "doc_id", "ranges")
           .mapInArrow(run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"))
    return kept.union(cut)


def repeats_table(spark: SparkSession, root: str) -> DataFrame:
    """All documents without passages of 400 bytes that occur elsewhere."""
    return remove_repeats(read_documents(spark, root)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
