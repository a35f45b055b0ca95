"""Packing token sequences along a space-filling curve.

Hashed vectors of the documents are projected to four dimensions, and their
place on a Hilbert curve through that space is the sort key: documents near
each other on the curve are alike. Spark sorts the documents by key into
ranges; every task tokenizes its range and cuts the stream of tokens into full
sequences. What the ranges' last sequences hold is packed together in the end,
so at most one sequence of all has padding.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.storage import saved
from .batches import map_texts, read_documents, split_batch, text_bytes

DIMENSIONS, BITS, BINS = 4, 12, 256
#: How the vocabulary's texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
SEPARATOR, END_OF_TEXT = 0, "<|endoftext|>"
#: Numbers of the sequences packed from the ranges' last ones start here.
JOINED = 1 << 62
#: Longer texts are cut where a long run of white space ends, since the splitting pattern
#: cannot step back over a million characters. It would split there anyway. The classes
#: are the pattern's white space, which leaves out four control characters.
LONG_TEXT = 500_000
AFTER_SPACE = re.compile(r"(?<=[^\S\x1c-\x1f]{1000})(?=[^\S\x1c-\x1f](?!<\|endoftext\|>)[\S\x1c-\x1f])")


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of points with whole coordinates of `bits` bits.

    From the highest bit down, each axis either inverts or swaps the lower bits
    of the first axis, which turns the sub-cubes so that they join; a Gray code
    of the result then gives the bits of the key, one per axis and level."""
    x = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        lower = (1 << level) - 1
        for axis in x:
            high = (axis >> level) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ axis) & lower)
            x[0] ^= np.where(high, lower, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turned
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> level) & 1
    return key


def curve_keys(docs: DataFrame, carry: list[str]) -> DataFrame:
    """Add curve_key, the place of each text on the curve."""
    def start():
        rng = np.random.default_rng(7)
        axes = rng.standard_normal((BINS, DIMENSIONS))
        axes -= axes.mean(0)

        def work(batch: pa.RecordBatch) -> list[pa.Array]:
            data, offsets = text_bytes(batch.column("text"))
            grams = data.astype(np.uint32)
            grams[1:] |= data[:-1].astype(np.uint32) << np.uint32(8)
            grams[2:] |= data[:-2].astype(np.uint32) << np.uint32(16)
            bins = (grams * np.uint32(0x9E3779B1)) >> np.uint32(24)
            rows = np.repeat(np.arange(batch.num_rows) * BINS, np.diff(offsets))
            vectors = np.sqrt(np.bincount(rows + bins, minlength=batch.num_rows * BINS)
                              .reshape(-1, BINS).astype(float))
            vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
            cells = np.clip((np.tanh(vectors @ axes) + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1)
            return [pa.array(hilbert_key(cells, BITS))]
        return work

    return map_texts(docs, start, "curve_key bigint", carry)


def load_tokenizer(ranks: bytes) -> tiktoken.Encoding:
    """A byte-pair tokenizer from the lines of a rank file."""
    merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=merges,
                             special_tokens={END_OF_TEXT: len(merges)})


def encode(tokenizer: tiktoken.Encoding, text: str) -> list[int]:
    parts = AFTER_SPACE.split(text) if len(text) > LONG_TEXT else [text]
    return [i for part in parts for i in tokenizer.encode(part, allowed_special="all")]


def join_last_sequences(pieces: DataFrame, length: int) -> DataFrame:
    """The pieces, with the last sequences of all ranges joined in order and cut
    into full ones. A piece across a border becomes two."""
    count = (F.octet_length("ids") / 4).cast("int")
    last = F.max(F.struct("sequence_id", (F.col("offset") + count).alias("filled")))
    # One row for each range, so this window stays small however long the texts are.
    before = F.sum("last.filled").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    ends = (pieces.groupBy(F.shiftright("sequence_id", 32).alias("range")).agg(last.alias("last"))
            .select("last.sequence_id", F.coalesce(before, F.lit(0)).alias("before")))
    place = F.col("before") + F.col("offset")
    room, second = F.col("room"), F.col("second")
    moved = (pieces.join(F.broadcast(ends), "sequence_id", "left")
             .withColumn("place", place).withColumn("room", (length - F.col("place") % length).cast("int"))
             .withColumn("second", F.explode(F.when(count > room, F.array(F.lit(0), F.lit(1)))
                                             .otherwise(F.array(F.lit(0))))))
    return moved.select(
        "doc_id", (F.col("start") + F.when(second == 1, room).otherwise(0)).alias("start"),
        F.when(second == 1, F.substring("ids", 4 * room + 1, F.lit(4 * length)))
        .when(count > room, F.substring("ids", F.lit(1), 4 * room)).otherwise(F.col("ids")).alias("ids"),
        "doc_tokens",
        F.coalesce(JOINED + F.floor(F.col("place") / length) + second, F.col("sequence_id")).alias("sequence_id"),
        F.when(second == 1, 0).otherwise(F.coalesce(F.col("place") % length, F.col("offset"))).cast("long").alias("offset"))


def pack_documents(docs: DataFrame, rank_file: str, length: int = 1024) -> DataFrame:
    """Pieces of documents in sequences of at most `length` tokens.

    A document is its text's ids and a closing 0; `rank_file` is the vocabulary
    on the driver. Returns per piece doc_id, start (ids of its document before
    it), ids (unsigned 32-bit, little-endian), doc_tokens, sequence_id and
    offset in the sequence. Null and empty texts are one closing id. Rows with
    equal or null doc_ids are documents of their own; their pieces follow each
    other."""
    spark = docs.sparkSession
    with open(rank_file, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tie = F.xxhash64("doc_id", "text")
    keyed = curve_keys(docs.select("doc_id", "text"), ["doc_id", "text"])
    ranged = (keyed.withColumn("tie", tie).repartitionByRange(partitions, "curve_key", "tie")
              .sortWithinPartitions("curve_key", "tie").select("doc_id", "text"))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(ranks.value)
        sequence, filled = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for part in split_batch(batch, "text"):
                pieces = []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = np.array([*encode(tokenizer, text or ""), SEPARATOR], "<u4").tobytes()
                    at, end = 0, len(ids) // 4
                    while at < end:
                        if filled == length:
                            sequence, filled = sequence + 1, 0
                        take = min(end - at, length - filled)
                        pieces.append((doc_id, at, ids[4 * at:4 * (at + take)], end, sequence, filled))
                        at, filled = at + take, filled + take
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(c), f.type) for c, f in zip(zip(*pieces), schema)], schema=schema)

    pieces = ranged.mapInArrow(run, "doc_id bigint, start bigint, ids binary, doc_tokens bigint, "
                                    "sequence_id bigint, offset bigint")
    return join_last_sequences(saved(pieces, "pieces"), length)


def packing_table(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed with the vocabulary in the folder TOKENIZER_DIR."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(read_documents(spark, root), ranks).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
