"""Merkle fingerprints of documents.

A text is a tree: words make up paragraphs (lines), paragraphs make up
sections, sections the root. Every node's hash is made from its children's, so
equal roots mean equal texts and differing branches show where two texts
differ. Sections end where a paragraph's hash says so, or at an empty line, so
an edit does not move the borders after it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import read_documents, split_batch

#: A leaf: a word with what follows it up to the next one.
WORDS = re.compile(r"\w+\W*|\W+")
#: One paragraph in so many ends a section.
SECTION_PARAGRAPHS = 8
#: Hashes are kept for this many leaves of at most so many characters.
KEPT_LEAVES, KEPT_LENGTH = 1 << 17, 32


class LeafHashes(dict):
    """The hash of each leaf; those of short leaves are kept."""

    def __missing__(self, leaf: str) -> bytes:
        found = blake2b(leaf.encode(), digest_size=16).digest()
        if len(leaf) <= KEPT_LENGTH and len(self) < KEPT_LEAVES:
            self[leaf] = found
        return found


LEAF_HASHES = LeafHashes()


def fingerprint(text: str) -> str:
    """`root;section:leaf leaf leaf;section:...` in hex: 32 digits for the root,
    16 for a section, 6 for a leaf."""
    sections, nodes, below = [], b"", []

    def close() -> None:
        nonlocal nodes, below
        leaves = np.frombuffer(b"".join(below), np.uint8).reshape(-1, 16)[:, :3]
        sections.append((blake2b(nodes, digest_size=16).digest(), leaves.tobytes().hex()))
        nodes, below = b"", []

    for line in text.split("\n"):
        hashes = b"".join(map(LEAF_HASHES.__getitem__, WORDS.findall(line)))
        node = blake2b(hashes, digest_size=16).digest()
        nodes += node
        below.append(hashes)
        if node[0] % SECTION_PARAGRAPHS == 0 or not line:
            close()
    if nodes:
        close()
    root = blake2b(b"".join(h for h, _ in sections), digest_size=16).hexdigest()
    return ";".join([root, *(f"{h.hex()[:16]}:{leaves}" for h, leaves in sections)])


def sections_of(printed: str) -> list[tuple[str, str]]:
    """Hash and leaves of each section."""
    return [(x[:16], x[17:]) for x in printed.split(";")[1:]]


def numbered_leaves(printed: str) -> np.ndarray:
    """The leaves of a fingerprint in order of their hashes, equal ones told
    apart by a running number."""
    data = np.frombuffer(bytes.fromhex("".join(leaves for _, leaves in sections_of(printed))), np.uint8)
    leaves = np.sort(data.reshape(-1, 3) @ np.array([1 << 16, 1 << 8, 1]))
    return (leaves << 32) + np.arange(len(leaves)) - np.searchsorted(leaves, leaves)


def likeness(a: str, b: str) -> float:
    """Twice the leaves that two fingerprints share over all their leaves; 1
    for equal roots."""
    if a[:32] == b[:32]:
        return 1.0
    left, right = numbered_leaves(a), numbered_leaves(b)
    total = len(left) + len(right)
    return 2 * len(np.intersect1d(left, right, assume_unique=True)) / total if total else 0.0


def changed_sections(a: str, b: str) -> list[int]:
    """Numbers of the sections of `a` that `b` does not have: where to look for
    the edits."""
    there = {h for h, _ in sections_of(b)}
    return [i for i, (h, _) in enumerate(sections_of(a)) if h not in there]


def with_ranges(docs: DataFrame, ranges: int) -> DataFrame:
    """The rows with `range`, the number of the stretch of doc_ids they fall in,
    and `guest`. Each stretch starts at a doc_id that exists; its first row is
    also sent to the stretch before as a guest, and the very first row to
    the last stretch, so each row's successor is in its own stretch."""
    found = docs.agg(F.min("doc_id"), F.percentile_approx(
        "doc_id", [i / ranges for i in range(1, ranges)] or [0.5], 100 * ranges)).first()
    starts = sorted({x for x in [found[0], *(found[1] or [])] if x is not None}) or [0]
    step = max(1, round(len(starts) ** 0.5))
    groups = [starts[i:i + step] for i in range(0, len(starts), step)]
    below = lambda values: F.size(F.filter(values, lambda s: s <= F.col("doc_id")))
    array = lambda values: F.expr("array(" + ",".join(f"{v}L" for v in values) + ")")
    group = F.greatest(below(array([g[0] for g in groups])), F.lit(1))
    inside = F.greatest(below(F.element_at(F.array(*map(array, groups)), F.col("group"))), F.lit(1))
    number = ((F.col("group") - 1) * step + F.col("inside") - 1).cast("int")
    first = F.element_at(F.element_at(F.array(*map(array, groups)), F.col("group")), F.col("inside"))
    here = F.struct(number.alias("range"), F.lit(False).alias("guest"))
    before = F.struct(F.pmod(number - 1, F.lit(len(starts))).cast("int").alias("range"), F.lit(True).alias("guest"))
    places = F.when(F.col("doc_id") == first, F.array(here, before)).otherwise(F.array(here))
    return (docs.withColumn("group", group).withColumn("inside", inside)
            .withColumn("place", F.explode(places))
            .select("doc_id", "text", "place.range", F.when(F.col("place.guest"), F.when(
                F.col("place.range") == len(starts) - 1, 2).otherwise(1)).otherwise(0).alias("guest")))


def compare_with_successors(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint, compared with its edited text's and the
    next document's.

    The next document is the one with the next doc_id (after the last, the
    first); rows that share a doc_id follow each other by a hash of the text.
    The edited text is the text with its last quarter of code points replaced
    by as many from the start of the next document, or all it has. Null texts
    count as empty. Rows without doc_id come first and never follow the last."""
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = with_ranges(docs.select("doc_id", "text"), ranges)
    dealt = (rows.repartitionById(ranges, F.col("range"))
             .sortWithinPartitions("range", "guest", "doc_id", F.xxhash64("text")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for part in split_batch(batch, "text"):
                out = []
                for doc_id, text, number, guest in zip(*(c.to_pylist() for c in part.columns)):
                    text = text or ""
                    new = (doc_id, text, fingerprint(text), number)
                    if held and held[3] == number:
                        out.append(compared(held, new))
                    held = None if guest else new
                yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                        ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                        ("near_edited", pa.float64()), ("near_next", pa.float64())])
    return dealt.mapInArrow(run, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                                 "edited_fingerprint string, near_edited double, near_next double")


def compared(this: tuple, following: tuple) -> dict:
    doc_id, text, own, _ = this
    part = len(text) // 4
    edited = text[:len(text) - part] + following[1][:part]
    changed = fingerprint(edited)
    return {"doc_id": doc_id, "n_chars": len(text), "edited_sha256": sha256(edited.encode()).hexdigest(),
            "fingerprint": own, "edited_fingerprint": changed, "near_edited": likeness(own, changed),
            "near_next": likeness(own, following[2])}


def fingerprint_table(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents."""
    return compare_with_successors(read_documents(spark, root))
