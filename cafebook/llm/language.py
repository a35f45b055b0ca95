"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to three bytes long. A byte is
coded under its longest context that was seen in training; where the byte is
new there, an escape probability leads to the next shorter context, down to a
uniform one. The statistics are frozen after training, so a text's code
length under each language is exact and the shortest one names the language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import map_texts, read_documents, share, text_bytes, with_own_columns
from .wordhash import lower_ascii

#: Bytes of text per language that the statistics are learned from; the
#: documents are chosen by a hash of doc_id.
TRAINING_BYTES = 4_000_000
#: A three-byte context gets a node of its own from this many occurrences on.
MIN_CONTEXT = 16
UNDETERMINED = "und"


def training_sample(labelled: DataFrame, budget: int = TRAINING_BYTES) -> DataFrame:
    """About `budget` bytes of text of each language (lang, text), all of it
    where there is less."""
    sized = labelled.where("text is not null and lang is not null")
    totals = sized.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("n")).collect()
    share = F.lit(0.0)
    for lang, n in totals:
        share = F.when(F.col("lang") == lang, budget / max(n, 1)).otherwise(share)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    return sized.where(place < share).select("lang", "text")


def count_contexts(sample: DataFrame) -> DataFrame:
    """(lang, gram, n): how often each run of four bytes occurs, the oldest in
    the high byte. A text starts as if after three spaces."""
    def start():
        lower = lower_ascii()

        def count(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            data, offsets = text_bytes(texts)
            grams = np.zeros(len(data), np.uint32)
            for back in range(4):
                grams |= previous(lower[data], offsets, back).astype(np.uint32) << np.uint32(8 * back)
            return np.unique(grams, return_counts=True)
        return count

    def run(batches):
        count = start()
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for lang in sorted(set(langs)):
                grams, n = count(batch.column("text").filter(pa.array([x == lang for x in langs])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)),
                     pa.array(n.astype(np.int64))], names=["lang", "gram", "n"])

    counts = sample.mapInArrow(run, "lang string, gram bigint, n bigint")
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def previous(data: np.ndarray, offsets: np.ndarray, back: int) -> np.ndarray:
    """The byte `back` places before each one; a space before a row's start."""
    out = np.full(len(data), 32, data.dtype)
    out[back:] = data[:len(data) - back]
    for i in range(back):
        at = offsets[:-1] + i
        out[at[at < offsets[1:]]] = 32
    return out


class ContextTrees:
    """The compiled trees: bits to code each byte after each context, for all
    languages side by side."""

    def __init__(self, counts: list[tuple[str, int, int]]) -> None:
        self.languages = sorted({lang for lang, _, _ in counts})
        which = {lang: i for i, lang in enumerate(self.languages)}
        lang = np.array([which[x] for x, _, _ in counts], np.int64)
        gram = np.array([x for _, x, _ in counts], np.int64)
        n = np.array([x for _, _, x in counts], np.float64)
        seen = np.unique(np.concatenate([gram & 255, [32]]))
        #: Code of each byte; bytes never seen share the last one.
        self.code = np.full(256, len(seen), np.int64)
        self.code[seen] = np.arange(len(seen))
        size, langs = len(seen) + 1, len(self.languages)
        last, one, two, three = (self.code[(gram >> (8 * k)) & 255] for k in range(4))

        shorter = np.full((langs, 1, size), 1 / 256)
        shorter = _refine(shorter, lang, np.zeros_like(last), last, n)
        shorter = _refine(np.repeat(shorter, size, 1), lang, one, last, n)
        shorter = _refine(np.tile(shorter, (1, size, 1)), lang, two * size + one, last, n)
        context = (three * size + two) * size + one
        often = np.bincount(context, n, size ** 3) >= MIN_CONTEXT
        own = np.flatnonzero(often)
        #: Row of the cost table for each three-byte context.
        self.node = np.tile(np.arange(size * size, dtype=np.int32), size)
        self.node[own] = size * size + np.arange(len(own))
        kept = often[context]
        longest = _refine(shorter[:, own % (size * size)], lang[kept],
                          self.node[context[kept]] - size * size, last[kept], n[kept])
        chance = np.concatenate([shorter, longest], 1)
        self.bits = np.ascontiguousarray(
            -np.log2(chance).reshape(langs, chance.shape[1] * size).T.astype(np.float32))
        self.size = size

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits of each row's text under each language."""
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        if not len(data):
            return total
        codes = self.code[lower_ascii()[data]]
        space = self.code[32]
        context = np.zeros(len(data), np.int64)
        for back in (3, 2, 1):
            before = np.full(len(data), space)
            before[back:] = codes[:len(data) - back]
            for i in range(back):
                at = offsets[:-1] + i
                before[at[at < offsets[1:]]] = space
            context = context * self.size + before
        index = self.node[context].astype(np.int64) * self.size + codes
        filled = np.flatnonzero(offsets[1:] > offsets[:-1])
        for k in range(len(self.languages)):
            bits = self.bits[:, k][index]
            total[filled, k] = np.add.reduceat(bits, offsets[:-1][filled], dtype=np.float64)
        return total


def _refine(shorter: np.ndarray, lang: np.ndarray, context: np.ndarray, symbol: np.ndarray,
            n: np.ndarray) -> np.ndarray:
    """Chances of symbols after longer contexts from those after the shorter
    ones: a seen symbol takes its share of the context's occurrences plus one
    escape per distinct symbol; the escapes' share goes by the shorter context."""
    langs, contexts, size = shorter.shape
    seen = np.bincount((lang * contexts + context) * size + symbol, n,
                       langs * contexts * size).reshape(shorter.shape)
    distinct = (seen > 0).sum(2, keepdims=True)
    total = seen.sum(2, keepdims=True) + distinct
    return np.where(total == 0, shorter,
                    np.where(seen > 0, seen, distinct * shorter) / np.maximum(total, 1))


def train(labelled: DataFrame, budget: int = TRAINING_BYTES) -> ContextTrees:
    """Trees for every language of `labelled` (doc_id, lang, text). The counts that reach
    the driver are bounded by the training bytes."""
    counts = count_contexts(training_sample(labelled, budget)).collect()
    return ContextTrees([tuple(r) for r in counts])


def identify(docs: DataFrame, trees: ContextTrees, carry: list[str]) -> DataFrame:
    """Add lang_pred and score (0 to 1: the language's share of the likelihood)
    to the `carry` columns. A text without letters, an empty or a null one
    gets 'und' and 0; so does every text when no language was learned."""
    model = share(docs.sparkSession, trees)

    def start():
        trees = model()
        names = np.array([*trees.languages, UNDETERMINED], object)

        def work(batch: pa.RecordBatch) -> list[pa.Array]:
            data, offsets = text_bytes(batch.column("text"))
            letters = np.array(batch.column("has_letter").to_pylist(), bool)
            if not trees.languages:
                letters[:] = False
                best, score = np.zeros(len(letters), int), np.zeros(len(letters))
            else:
                bits = trees.code_lengths(data, offsets)
                best = bits.argmin(1)
                least = bits.min(1, keepdims=True)
                score = 1 / np.exp2(np.maximum(least - bits, -500)).sum(1)
            return [pa.array(names[np.where(letters, best, len(names) - 1)], pa.string()),
                    pa.array(np.where(letters, score, 0.0))]
        return work

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    out = map_texts(docs.withColumn("has_letter", has_letter), start,
                    "lang_pred string, score double", [c for c in carry if c != "has_letter"],
                    ["text", "has_letter"])
    return out


def keep_determined(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """The documents whose language can be told, with their own columns; when no
    language was learned, those with letters."""
    if not trees.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return with_own_columns(docs, lambda rows: identify(rows, trees, rows.columns).where(
        F.col("lang_pred") != UNDETERMINED))


def held_out(parts: int, part: int):
    """Whether crc32 of the doc_id as text leaves `part` when divided by `parts`."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part,
                      F.lit(False))


def language_table(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a fifth of the documents takes no part
    in training."""
    docs = read_documents(spark, root)
    trees = train(docs.where(~held_out(5, 0)))
    marked = docs.select("doc_id", "text", held_out(5, 0).alias("held_out"))
    return identify(marked, trees, ["doc_id", "held_out"])
