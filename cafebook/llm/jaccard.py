"""Groups of near-duplicate documents by the Jaccard similarity of their n-grams.

Which documents to compare: the n-grams are dealt by hash into so many buckets
that two sets similar enough cannot differ in all of them, so they share a
bucket of equal content. Sets that share one, directly or through others,
form a block. In each block the product of the sparse document by n-gram
matrix with its transpose, taken over slices of n-grams, accumulates the
overlaps, and pairs below the bound that their sizes set are discarded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..sources.storage import saved
from .batches import map_texts, mark_listed, read_documents, split_batch, text_bytes, with_own_columns
from .wordhash import RunHasher, find_words, lower_ascii, mix, sequence_hashes

#: A matrix block holds about so many n-grams; each document counts as DOC_COST
#: more. Larger groups are compared block by block.
BLOCK_COST, DOC_COST = 1_000_000, 1000
#: N-grams taken into one step of the product.
SLICE = 4096


class Shingler:
    """The sets of word n-grams of texts, as sorted arrays of 64-bit hashes."""

    def __init__(self, words: int) -> None:
        self.words = words
        self.lower, self.hasher = lower_ascii(), RunHasher()
        self.in_word = np.ones(256, bool)
        self.in_word[[32, *range(9, 14)]] = False

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        data, offsets = text_bytes(texts)
        data = self.lower[data]
        starts, ends, first = find_words(data, offsets, self.in_word)
        self.hasher.load(data)
        words = self.hasher.runs(starts, ends)
        grams = sequence_hashes(words, self.words)
        return [np.unique(grams[a:b - self.words + 1]) if b - a >= self.words
                else sequence_hashes(words[a:b], int(b - a)) if b > a else words[:0]
                for a, b in zip(first[:-1].tolist(), first[1:].tolist())]


def set_name(grams: np.ndarray) -> int:
    """A hash of a whole set, as a signed 64-bit number."""
    return int(mix(np.array([mix(grams).sum(dtype=np.uint64) + np.uint64(len(grams))])).view(np.int64)[0])


class Buckets:
    """How sets of each size are dealt into buckets, for a least similarity
    of percent / 100.

    Sizes fall into classes. A set is dealt once for its own class and once for
    each higher one that can hold a set similar to it. Each n-gram that only one
    of two sets has spoils one bucket, so with the largest partner that a set can
    have in the class, at most `differ` of its buckets have another content there.

    All sets prefer the same buckets, the fullest first, by their content alone. Of
    the buckets that two similar sets have in common, the most preferred one has at
    most `differ` others before it in either set. So the first differ + 1 are
    enough."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        self.least = [1]
        while self.least[-1] < 1 << 40:
            self.least.append(max(self.least[-1] + 1, self.least[-1] * 5 // 4 + 1))

    def classes(self, size: int) -> range:
        first = int(np.searchsorted(self.least, size, side="right")) - 1
        last = int(np.searchsorted(self.least, size * 100 // self.percent, side="right")) - 1
        return range(first, last + 1)

    def signatures(self, grams: np.ndarray) -> np.ndarray:
        found, size = [], len(grams)
        mixed = mix(grams)
        for number in self.classes(size):
            most = self.least[number + 1] - 1
            count = 2 * most * (100 - self.percent) // (100 + self.percent) + 1
            count += count // 4
            bucket = ((grams >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)
            sums = np.arange(count, dtype=np.uint64) << np.uint64(20) | np.uint64(number + 1)
            np.add.at(sums, bucket, mixed)
            names = mix(sums)
            held = np.minimum(np.bincount(bucket, minlength=count), 255).astype(np.uint64)
            preferred = held << np.uint64(56) | names >> np.uint64(8)
            partner = min(most, size * 100 // self.percent)
            differ = (size + partner) * (100 - self.percent) // (100 + self.percent)
            last = max(count - differ - 1, 0)
            found.append(names[preferred >= np.partition(preferred, last)[last]])
        return np.concatenate(found)


def name_sets(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles and set_name (null without n-grams) of every row."""
    def start():
        shingler = Shingler(words)

        def work(batch: pa.RecordBatch) -> list[pa.Array]:
            sets = shingler.sets(batch.column("text"))
            return [pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([set_name(s) if len(s) else None for s in sets], pa.int64())]
        return work

    return map_texts(docs, start, "n_shingles bigint, set_name bigint", ["doc_id"])


def bucket_rows(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(signature, set_name) of every set; a task gives each set once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, buckets, seen = Shingler(words), Buckets(percent), set()
        for batch in batches:
            for part in split_batch(batch, "text"):
                signatures, names = [], []
                for grams in shingler.sets(part.column("text")):
                    name = set_name(grams) if len(grams) else None
                    if name is not None and name not in seen:
                        seen.add(name)
                        signatures.append(buckets.signatures(grams))
                        names.append(name)
                if names:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(signatures).view(np.int64)),
                         pa.array(np.repeat(np.array(names, np.int64), [len(s) for s in signatures]))],
                        names=["signature", "set_name"])

    return docs.select("text").mapInArrow(run, "signature bigint, set_name bigint")


def similar_in_block(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of the first one that links reach it from: the
    overlaps of all pairs, summed over slices of the n-grams, must reach the
    bound given by the two sizes."""
    sizes = np.array([len(s) for s in sets])
    rows = np.repeat(np.arange(len(sets)), sizes)
    grams, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held[column] > 1
    order = np.argsort(column[shared], kind="stable")
    rows = rows[shared][order]
    _, column = np.unique(column[shared][order], return_inverse=True)
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, SLICE):
        a, b = np.searchsorted(column, [first, first + SLICE])
        matrix = np.zeros((len(sets), min(SLICE, int(column[-1]) + 1 - first)), np.float32)
        matrix[rows[a:b], column[a:b] - first] = 1
        overlap += matrix @ matrix.T
    # 100 * overlap >= percent * (sizes of both - overlap)
    linked = (100 + percent) * overlap.astype(np.int64) >= percent * (sizes[:, None] + sizes)
    np.fill_diagonal(linked, True)
    label = np.arange(len(sets))
    while True:
        lower = np.where(linked, label, len(sets)).min(1)
        lower = np.minimum(lower, lower[lower])
        if (lower == label).all():
            return label
        label = lower


def compare_blocks(members: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b) links that join the similar sets of each block of `members`
    (block, set_name, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        block, names, sets = None, [], []

        def links() -> pa.RecordBatch:
            own = np.array(names, np.int64)
            label = similar_in_block(sets, percent) if len(sets) > 1 else np.arange(len(sets))
            joined = label != np.arange(len(sets))
            return pa.RecordBatch.from_arrays([pa.array(own[joined]), pa.array(own[label[joined]])], names=["a", "b"])

        for batch in batches:
            for part in split_batch(batch, "text"):
                found = shingler.sets(part.column("text"))
                for number, name, grams in zip(part.column("block").to_pylist(),
                                               part.column("set_name").to_pylist(), found):
                    if number != block:
                        if names:
                            yield links()
                        block, names, sets = number, [], []
                    if set_name(grams) == name and name not in names[-1:]:
                        names.append(name)
                        sets.append(grams)
        if names:
            yield links()

    dealt = members.select("text", "block", "set_name").repartition("block")
    return dealt.sortWithinPartitions("block", "set_name").mapInArrow(run, "a bigint, b bigint")


def blocks_of(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """(doc_id, set_name, block) of one document of each set in `groups` (node,
    component). A group over BLOCK_COST is dealt into parts, and every two parts
    meet in one block, so a set is in as many blocks as its group has parts."""
    members = (sets.groupBy("set_name").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"))
               .join(groups.withColumnRenamed("node", "set_name"), "set_name"))
    parts = members.groupBy("component").agg(
        F.ceil(F.sum(F.col("n") + DOC_COST) / BLOCK_COST).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("set_name"), F.col("parts")).cast("int")
    return (members.join(parts, "component").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("doc_id", "set_name", F.xxhash64(
                "component", F.least("own", "other"), F.greatest("own", "other")).alias("block")))


def near_duplicates(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of `docs`.

    A text's words are runs without ASCII white space, A to Z in lower case; its
    set has each run of `words` words, or all words when there are fewer. Two rows
    link when 100 * intersection >= percent * union, and component_id is the
    smallest doc_id that links reach. Texts without words link with nothing; a
    row without doc_id is returned with a null component and links nothing."""
    sets = saved(name_sets(docs, words), "shingle-sets")
    known = sets.where("doc_id is not null and set_name is not null")
    rows = bucket_rows(docs.where("doc_id is not null"), words, percent)
    before = F.lag("set_name").over(Window.partitionBy("signature").orderBy("set_name"))
    shared = rows.select(before.alias("a"), F.col("set_name").alias("b")).where("a != b")
    places = blocks_of(known, connected_components(shared))
    places = saved(places, "blocks")
    listed = mark_listed(docs.select("doc_id", "text"), "doc_id", places).where("listed").drop("listed")
    members = listed.join(places, "doc_id")
    groups = connected_components(compare_blocks(members, words, percent))
    named = known.join(groups.withColumnRenamed("node", "set_name"), "set_name", "left").select(
        "doc_id", "set_name", F.coalesce("component", "set_name").alias("component"))
    first = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_set = named.select("set_name", "component").distinct().join(first, "component")
    return (sets.join(of_set.select("set_name", "component_id"), "set_name", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(
                "component_id", "doc_id")).alias("component_id")))


def keep_first_of_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest doc_id.

    Rows with one doc_id are one document and stay or go together; equal ones
    stay once. Documents without doc_id stay."""
    groups = saved(near_duplicates(docs, words, percent), "groups")
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    several = groups.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")

    def keep(rows: DataFrame) -> DataFrame:
        marked = mark_listed(rows, "doc_id", copies.union(several))
        unsure = marked.where("listed").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
        return marked.where("not listed").unionByName(unsure)

    return with_own_columns(docs, keep)


def near_duplicate_table(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word n-grams, 85 percent."""
    return near_duplicates(read_documents(spark, root))
