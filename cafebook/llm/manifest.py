"""A Merkle manifest of a dataset: one digest that fixes every row, and a short
proof for each row.

Every group of rows (documents of one language, say) is a binary hash tree over
its rows in order; the groups' roots, in order, are the leaves of one more tree,
whose root stands for the dataset. Two neighbouring nodes become one, hashed
from their digests; a last node without neighbour is hashed alone.

The manifest stores only every `STEP`-th level of the trees. A proof needs the
levels between as well: they are computed again from the stored nodes below, one
aligned subtree of at most 2**STEP nodes at a time, and forgotten once the
siblings are taken from them. So no task holds more than one subtree, however
large a group is, and a lost task only repeats its own subtrees.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..sources.storage import saved

#: Levels from one stored level to the next: a subtree has up to 1024 nodes below.
STEP = 10
ROW_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(columns: Sequence[str | Column] = ROW_COLUMNS) -> Column:
    """Hex SHA-256 of a row. Each value is written as its UTF-8 length, a colon
    and itself, so no two rows share a spelling; a null is a lone dash."""
    def spelled(column: str | Column) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(spelled, columns)), 256)


def numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add `place`, the row's number from 0 in its group, and `size`, the rows of
    the group, without putting a group into one task.

    Rows (with a `group` that is never null) are sorted by range and stored; a row's number is its distance from
    the first row of its group in the same range, plus the rows of the group in
    the ranges before."""
    ranked = saved(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                   .withColumn("_at", F.monotonically_increasing_id()), "manifest-rows")
    pieces = (ranked.groupBy(F.col(group).alias("_group"), F.shiftright("_at", 33).alias("_piece"))
              .agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
              .selectExpr("_group", "_piece", "sum(_rows) over (partition by _group) as size",
                          "sum(_rows) over (partition by _group order by _piece) - _rows - _first as _shift"))
    found = ranked.join(pieces, (F.col(group) == F.col("_group")) & (F.shiftright("_at", 33) == F.col("_piece")))
    return saved(found.select(*rows.columns, (F.col("_at") + F.col("_shift")).alias("place"), "size"),
                 "manifest-level")


def raised(nodes: list[str]) -> list[str]:
    """The level above: every two nodes as one, a last single one hashed alone."""
    return [sha256("".join(nodes[i:i + 2]).encode()).hexdigest() for i in range(0, len(nodes), 2)]


def levels_of(nodes: list[str], height: int) -> list[list[str]]:
    """The nodes and the `height` levels above them."""
    levels = [nodes]
    for _ in range(height):
        levels.append(raised(levels[-1]))
    return levels


def siblings(levels: list[list[str]], place: int) -> str:
    """What is needed to climb from node `place` to the top of `levels`: for each
    level `<` or `>` and the digest to the left or right, or `=` if there is none,
    each followed by a space."""
    steps = []
    for level in levels[:-1]:
        other = place ^ 1
        steps.append("= " if other == len(level) else f"{'<' if other < place else '>'}{level[other]} ")
        place >>= 1
    return "".join(steps)


def levels_above(size: Column, below: int) -> Column:
    """How many levels a tree of `size` leaves has above level `below`, at most STEP."""
    height = F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0)
    return F.least(F.greatest(height - below, F.lit(0)), F.lit(STEP)).cast("int")


def subtrees(nodes: DataFrame, below: int, columns: Sequence[str]) -> DataFrame:
    """The stored nodes of level `below`, gathered into aligned subtrees: `block` is
    the place of the subtree's top, `nodes` its nodes in order with `columns`."""
    return (nodes.groupBy("tree", "size", F.shiftright("place", STEP).alias("block"))
            .agg(F.array_sort(F.collect_list(F.struct("place", *columns))).alias("nodes"))
            .withColumn("height", levels_above(F.col("size"), below)))


def tops(nodes: DataFrame, below: int) -> DataFrame:
    """The next stored level: the top of each subtree."""
    top = F.udf(lambda held, height: levels_of(held, height)[-1][0], "string")
    return subtrees(nodes, below, ["node"]).select(
        "tree", "size", F.col("block").alias("place"), top(F.col("nodes.node"), "height").alias("node"))


@dataclass
class Trees:
    """Hash trees by their stored levels, leaves first. `levels[i]` has the
    columns tree, size, place and node; the last one holds the roots."""

    levels: list[DataFrame]

    @staticmethod
    def over(leaves: DataFrame) -> "Trees":
        largest = leaves.agg(F.max("size")).first()[0] or 0
        levels = [leaves]
        while largest > 1 << STEP * (len(levels) - 1):
            levels.append(saved(tops(levels[-1], STEP * (len(levels) - 1)), "manifest-level"))
        return Trees(levels)

    def roots(self) -> DataFrame:
        return self.levels[-1].select("tree", "node")

    def proofs(self, above: DataFrame, columns: Sequence[str]) -> DataFrame:
        """The `columns` of every leaf with `proof`, the steps from the leaf to its
        root followed by those that `above` (tree, proof, ends) gives for its tree,
        and `ends` of the tree."""
        path = above.withColumn("block", F.lit(0).cast("long"))
        for i in reversed(range(len(self.levels) - 1)):
            kept = columns if i == 0 else []
            below = subtrees(self.levels[i], STEP * i, ["node", *kept]).join(path, ["tree", "block"])
            path = opened(below, kept).withColumnRenamed("place", "block")
        if len(self.levels) == 1:  # every tree is a lone leaf
            path = self.levels[0].join(above, "tree")
        return path.select("tree", "proof", "ends", *columns)


def opened(below: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per node of each subtree, with the steps to the tree's root. The
    levels between are computed here and dropped with the subtree."""
    held = below.schema["nodes"].dataType.elementType
    schema = StructType([below.schema["tree"], held["place"], StructField("proof", StringType()),
                         below.schema["ends"], *[held[c] for c in columns]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                nodes = pa.RecordBatch.from_struct_array(batch.column("nodes")[i].values)
                height, above = batch.column("height")[i].as_py(), batch.column("proof")[i].as_py()
                levels = levels_of(nodes.column("node").to_pylist(), height)
                proofs = [siblings(levels, at) + above for at in range(nodes.num_rows)]
                same = np.full(nodes.num_rows, i)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("tree").take(same), nodes.column("place"), pa.array(proofs, pa.string()),
                     batch.column("ends").take(same), *[nodes.column(c) for c in columns]], names=schema.names)

    return below.select("tree", "height", "nodes", "proof", "ends").mapInArrow(run, schema)


def prove_rows(rows: DataFrame, group: str = "lang", order: Sequence[str] = ("doc_id",),
               carry: Sequence[str] = ()) -> DataFrame:
    """The manifest's entry for every row: the `order` and `carry` columns, `leaf`,
    `subroot` (root of the row's group), `root` (of the dataset) and `proof`.

    `rows` has a column `leaf` (see `row_digest`). Groups are in the order of
    their names, null first; rows in the order given, nulls first, equal ones by
    their leaf. Repeated rows are leaves of their own. An empty table gives no
    rows."""
    kept = list(dict.fromkeys([*order, *carry]))
    # A name that is never null and sorts as the group does.
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    slim = rows.select(name.alias("tree"), F.struct("leaf", *kept).alias("row"), F.col("leaf").alias("node"),
                       *[F.col(c).alias(f"by{i}") for i, c in enumerate(order)])
    groups = Trees.over(numbered(slim, "tree", [*[f"by{i}" for i in range(len(order))], "node"]))
    names = groups.roots().select(F.lit("").alias("tree"), F.struct("tree", "node").alias("row"), "node")
    dataset = Trees.over(numbered(names, "tree", ["row"]))
    start = dataset.roots().select("tree", F.lit("").alias("proof"), F.struct("node").alias("ends"))
    tops = dataset.proofs(start, ["row"]).select(
        "row.tree", "proof", F.struct(F.col("row.node").alias("subroot"), F.col("ends.node").alias("root")).alias("ends"))
    return groups.proofs(tops, ["row"]).select("row.*", "ends.*", "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and a proof lead to. It equals the dataset's root only
    if the leaf's row is unchanged. Null if either is null."""
    def climb(leaves: Sequence[str], proofs: Sequence[str]) -> Iterator[str | None]:
        for node, steps in zip(leaves, proofs):
            for step in steps.split() if node is not None and steps else ():
                other = step[1:]
                node = sha256((other + node if step[0] == "<" else node + other).encode()).hexdigest()
            yield node if steps is not None else None

    def run(leaves: pa.Array, proofs: pa.Array) -> pa.Array:
        return pa.array(climb(leaves.to_pylist(), proofs.to_pylist()), pa.string())

    run.__annotations__ = {"leaves": pa.Array, "proofs": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "string")(leaf, proof)


def proof_digest(proof: Column) -> Column:
    """Hex SHA-256 of the proof's digests, from the leaf's sibling upwards."""
    return F.sha2(F.regexp_replace(proof, "[<>= ]", ""), 256)
