"""Finding and removing benchmark text in training documents.

The hashes of the benchmark's windows of consecutive normalised words are sent
to every task as sorted arrays, with the words that they stand for. Tasks hash
every window of every document, look the hashes up and confirm each hit by
comparing the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import cut_lineage
from .batches import map_texts, read_documents, share, split_batch, text_bytes, with_own_columns
from .wordhash import RunHasher, find_words, lower_ascii, sequence_hashes

#: Bytes of benchmark text that one pass over the documents looks for. A larger
#: benchmark takes several passes, so no task ever holds more. The arrays take about
#: six times as much memory.
BLOCK_BYTES = 32_000_000
#: Hashes whose words a task keeps at hand once they were found.
KEPT_HASHES = 1 << 14
FIELDS = "n_words bigint, n_hit bigint, hits array<struct<first:int,last:int>>, items array<string>"


class Normaliser:
    """Lower-cased words of digits, a to z and non-ASCII characters, hashed."""

    def __init__(self) -> None:
        self.lower = lower_ascii()
        self.in_word = np.zeros(256, bool)
        self.in_word[48:58] = self.in_word[97:123] = self.in_word[128:] = True
        self.hasher = RunHasher()

    def words(self, texts: pa.Array) -> tuple:
        data, offsets = text_bytes(texts)
        data = self.lower[data]
        starts, ends, first = find_words(data, offsets, self.in_word)
        self.hasher.load(data)
        return data, starts, ends, first, self.hasher.runs(starts, ends)


def window_text(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    return b" ".join(data[a:b].tobytes() for a, b in zip(starts, ends))


class Windows:
    """All windows of some benchmark items as arrays: the words one after another,
    and by number of words in a window the sorted hashes, each with its first
    word and its item."""

    def __init__(self, items: list[tuple], window: int) -> None:
        self.items = [str(item) for item, _ in items]
        normaliser, words = Normaliser(), 0
        data, starts, ends = [np.empty(0, np.uint8)], [np.empty(0, np.uint32)], [np.empty(0, np.uint32)]
        by_length: dict[int, list[tuple]] = {}
        texts = pa.record_batch([pa.array([t for _, t in items], pa.string())], ["text"])
        k = size = 0
        for part in split_batch(texts, "text"):
            lower, a, b, first, hashes = normaliser.words(part.column(0))
            for i, n in enumerate(np.diff(first)):
                if n:
                    found = sequence_hashes(hashes[first[i]:first[i + 1]], min(window, int(n)))
                    at = np.arange(len(found), dtype=np.uint32) + np.uint32(words + first[i])
                    by_length.setdefault(min(window, int(n)), []).append((found, at, np.full(len(found), k, np.uint32)))
                k += 1
            data.append(lower)
            starts.append((a + size).astype(np.uint32))
            ends.append((b + size).astype(np.uint32))
            size, words = size + len(lower), words + len(a)
        self.data, self.starts, self.ends = map(np.concatenate, (data, starts, ends))
        self.known, self.maybe = {}, {}
        for n, parts in by_length.items():
            hashes, at, item = map(np.concatenate, zip(*parts))
            order = np.argsort(hashes)
            self.known[n] = hashes[order], at[order], item[order]
            self.maybe[n] = np.zeros(1 << 22, bool)
            self.maybe[n][hashes >> np.uint64(42)] = True
        self.kept: dict[tuple[int, int], dict[bytes, set]] = {}

    def candidates(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(words in the window, first word, hash) of windows whose hash is known."""
        for length, (known, _, _) in self.known.items():
            hashes = sequence_hashes(words, length)
            at = np.flatnonzero(self.maybe[length][hashes >> np.uint64(42)])
            near = np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)
            at = at[known[near] == hashes[at]]
            yield from zip([length] * len(at), at.tolist(), hashes[at].tolist())

    def named(self, length: int, value: int) -> dict[bytes, set]:
        """The words that have this hash, and the ids of the items with them."""
        if (length, value) not in self.kept:
            known, at, item = self.known[length]
            first, last = (np.searchsorted(known, np.uint64(value), side) for side in ("left", "right"))
            found: dict[bytes, set] = {}
            for i, k in zip(at[first:last].tolist(), item[first:last].tolist()):
                words = window_text(self.data, self.starts[i:i + length], self.ends[i:i + length])
                found.setdefault(words, set()).add(self.items[k])
            if len(self.kept) == KEPT_HASHES:
                self.kept.clear()
            self.kept[length, value] = found
        return self.kept[length, value]


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[list[int]] = []
    for first, last in sorted(ranges):
        if merged and first <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    return [tuple(r) for r in merged]


def scan(docs: DataFrame, items: list[tuple], window: int, carry: list[str]) -> DataFrame:
    """One pass: add FIELDS for these items to the hits that the documents may
    already carry from earlier passes."""
    table = share(docs.sparkSession, Windows(items, window))
    earlier = "hits" in docs.columns

    def start():
        windows, normaliser = table(), Normaliser()

        def work(batch: pa.RecordBatch) -> list[pa.Array]:
            data, starts, ends, first, hashes = normaliser.words(batch.column("text"))
            n = batch.num_rows
            hits: list[list] = [[] for _ in range(n)]
            found: list[set] = [set() for _ in range(n)]
            if earlier:
                hits = [[(h["first"], h["last"]) for h in x] for x in batch.column("hits").to_pylist()]
                found = [set(x) for x in batch.column("items").to_pylist()]
            for length, at, h in windows.candidates(hashes):
                row = int(np.searchsorted(first, at, side="right")) - 1
                if at + length > first[row + 1]:
                    continue
                named = windows.named(length, h).get(
                    window_text(data, starts[at:at + length], ends[at:at + length]))
                if named:
                    hits[row].append((int(at - first[row]), int(at - first[row]) + length))
                    found[row].update(named)
            hits = [merge_ranges(x) if x else x for x in hits]
            ranges = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
            return [pa.array(np.diff(first)), pa.array([sum(b - a for a, b in x) for x in hits], pa.int64()),
                    pa.array([[{"first": a, "last": b} for a, b in x] for x in hits], ranges),
                    pa.array([sorted(x) for x in found], pa.list_(pa.string()))]
        return work

    return map_texts(docs, start, FIELDS, carry, ["text", *(["hits", "items"] if earlier else [])])


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                       carry: list[str] | None = None) -> DataFrame:
    """The `carry` columns (by default all) of every document with n_words, n_hit (words inside any
    occurrence of a window), hits (their ranges, by word number) and items
    (ids of the items found, as sorted strings).

    An item with fewer words than `window` is one window; one without words
    matches nothing. Items that share an id count as one; a null id reads 'None'.
    A null or empty document has no words. Columns of `docs` named like the new
    ones are replaced."""
    carry = docs.columns if carry is None else carry
    docs = docs.drop("n_words", "n_hit", "hits", "items")
    items = benchmark.where("text is not null").select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    for block in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        if block:
            docs = cut_lineage(docs)
        last = block == blocks - 1
        docs = scan(docs, [tuple(r) for r in part.collect()], window,
                    carry if last else list(dict.fromkeys([*carry, "text"])))
    return docs


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that hold no benchmark window, with their own columns."""
    return with_own_columns(docs, lambda rows: find_contamination(rows, benchmark, window).where("n_hit = 0"))


def contamination_table(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark words in every document."""
    found = find_contamination(read_documents(spark, root), read_documents(spark, root, "benchmark"),
                               carry=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
