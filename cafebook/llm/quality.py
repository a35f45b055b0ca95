"""Scoring text quality by compression.

Two zstandard dictionaries are built, from text labelled good and from text
labelled bad. Text compresses better with the dictionary of the kind it
resembles; the difference of the two sizes, divided by their sum, is turned
into a probability by a logistic curve fitted on labelled documents that the
dictionaries have not seen.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import map_texts, read_documents, share, text_bytes
from .language import held_out

#: Bytes of labelled text that are used to fit, chosen by a hash of doc_id.
TRAINING_BYTES = 16_000_000
DICTIONARY_BYTES = 64_000
#: Text is compressed in pieces of this many bytes, so that a long text cannot
#: serve as its own dictionary.
PIECE_BYTES = 1024


class CompressionScorer:
    """Dictionaries of both kinds of text and the curve that turns their size
    difference into the chance of being good."""

    def __init__(self, texts: list[bytes], good: list[bool]) -> None:
        labels = np.array(good, bool)
        halves = np.array([zlib.crc32(t) % 2 == 0 for t in texts], bool)
        self.dictionaries = [self._dictionary([t for t, use in zip(texts, halves & (labels == kind)) if use])
                             for kind in (False, True)]
        self.centre = self.slope = self.base = 0.0
        unseen = np.flatnonzero(~halves)
        if len(set(labels[unseen].tolist())) < 2 or len(set(labels[halves].tolist())) < 2:
            self.base = 4.0 if len(good) and all(good) else -4.0 if len(good) else 0.0
            return
        compressors = self.compressors()
        x = np.array([self.difference(compressors, texts[i]) for i in unseen])
        self.base, self.slope = fit_curve(x, labels[unseen].astype(float))

    @staticmethod
    def _dictionary(texts: list[bytes]) -> bytes:
        pieces = [t[i:i + PIECE_BYTES] for t in texts for i in range(0, len(t), PIECE_BYTES)]
        try:
            return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
        except zstandard.ZstdError:  # too little text to choose from: take all of it
            return b"".join(pieces)[:DICTIONARY_BYTES]

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for data in self.dictionaries:
            known = zstandard.ZstdCompressionDict(data)
            known.precompute_compress(level=3)
            made.append(zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_dict_id=False))
        return made

    @staticmethod
    def difference(compressors: list[zstandard.ZstdCompressor], text: bytes) -> float:
        bad, good = (sum(len(c.compress(text[i:i + PIECE_BYTES])) for i in range(0, len(text), PIECE_BYTES))
                     for c in compressors)
        return (bad - good) / max(bad + good, 1)

    def chance(self, difference: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.base + self.slope * difference, -500, 500)))


def fit_curve(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Logistic regression of y on x by Newton's method: intercept and slope."""
    scale = x.std() or 1.0
    columns = np.stack([np.ones_like(x), x / scale], 1)
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-columns @ weights))
        gradient = columns.T @ (y - p) / len(x) - ridge * weights
        curvature = (columns * (p * (1 - p))[:, None]).T @ columns / len(x) + ridge * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0]), float(weights[1] / scale)


def train(docs: DataFrame, labels: DataFrame, budget: int = TRAINING_BYTES) -> CompressionScorer:
    """Fit on `labels` (doc_id, quality 1 or 0) and the texts they name. The sample that
    reaches the driver is bounded by `budget` bytes of text, about half of each
    label."""
    labels = labels.where("quality is not null").select("doc_id", "quality")
    known = docs.where("text is not null")
    totals = dict(map(tuple, known.select("doc_id", F.octet_length("text").alias("n"))
                      .join(labels, "doc_id").groupBy("quality").agg(F.sum("n")).collect()))
    shares = {kind: budget / 2 / max(totals.get(kind) or 1, 1) for kind in (0, 1)}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    rows = (known.where(place < max(shares.values())).select("doc_id", "text")
            .join(labels, "doc_id")
            .where(place < F.when(F.col("quality") == 1, shares[1]).otherwise(shares[0])).collect())
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    return CompressionScorer([r["text"].encode() for r in rows], [r["quality"] == 1 for r in rows])


def score_quality(docs: DataFrame, scorer: CompressionScorer, carry: list[str]) -> DataFrame:
    """Add score (0 to 1, higher for better text) and predicted (1 from 0.5 on)
    to the `carry` columns. An empty or null text gets the score of no
    difference."""
    model = share(docs.sparkSession, scorer)

    def start():
        scorer = model()
        compressors = scorer.compressors()

        def work(batch: pa.RecordBatch) -> list[pa.Array]:
            data, offsets = text_bytes(batch.column("text"))
            data = data.tobytes()
            difference = np.array([scorer.difference(compressors, data[a:b])
                                   for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())])
            score = scorer.chance(difference)
            return [pa.array(score), pa.array((score >= 0.5).astype(np.int32))]
        return work

    return map_texts(docs, start, "score double, predicted int", carry)


def quality_table(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document; a third of the labels is held out."""
    docs = read_documents(spark, root)
    scorer = train(docs.where(~held_out(3, 1)), read_documents(spark, root, "labels"))
    marked = docs.select("doc_id", "text", held_out(3, 1).alias("held_out"))
    return score_quality(marked, scorer, ["doc_id", "held_out"])
