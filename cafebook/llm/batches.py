"""Running a function over the texts of a DataFrame in bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


#: Bytes of text worked on at a time; a longer text is taken alone.
CHUNK_BYTES = 1 << 20
#: Words of 64 bits in the filter of `mark_listed`.
FILTER_WORDS = 1 << 18
#: Keys that `keep_counted` looks up without moving their rows.
FREQUENT_KEYS = 1000


def read_documents(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def with_own_columns(docs: DataFrame, work: Callable[[DataFrame], DataFrame],
                     needs: Sequence[str] = ("doc_id", "text")) -> DataFrame:
    """The rows of work(docs) with exactly the columns of `docs`.

    `work` sees the `needs` columns; all others travel as one, so none can
    clash with a column that an operator adds, whatever its name."""
    others = [c for c in docs.columns if c not in needs]
    held = F.struct(F.lit(0).alias("none"), *[F.col(f"`{c}`").alias(str(i)) for i, c in enumerate(others)])
    done = work(docs.select(*needs, held.alias("_others")))
    return done.select(*[F.col("_others").getField(str(others.index(c))).alias(c) if c in others else F.col(c)
                         for c in docs.columns])


def mark_listed(rows: DataFrame, key: str, listed: DataFrame) -> DataFrame:
    """Add `listed`: false only for rows whose key is not in that column of
    `listed`.

    This keeps long texts out of joins in which they have no partner. The bits
    broadcast for it have a fixed size; with very many keys, more rows are let
    through, and the join that follows still decides."""
    def word(name: str) -> Column:
        return F.shiftrightunsigned(F.xxhash64(name), 6).bitwiseAND(FILTER_WORDS - 1)

    def bit(name: str) -> Column:
        return F.expr(f"shiftleft(1L, cast(xxhash64({name}) & 63 as int))")

    words = listed.groupBy(word(key).alias("_word")).agg(F.bit_or(bit(key)).alias("_bits"))
    return (rows.withColumn("_word", word(key)).join(F.broadcast(words), "_word", "left")
            .withColumn("listed", F.coalesce(F.col("_bits").bitwiseAND(bit(key)) != 0, F.lit(False)))
            .drop("_word", "_bits"))


def keep_counted(rows: DataFrame, keys: Sequence[str], counts: DataFrame) -> DataFrame:
    """The rows whose `keys` are in `counts`, which holds each key once with its
    `count` of rows.

    A join brings all rows of one key to one task. The keys with the most rows are
    therefore broadcast and their rows stay where they are; only the others are
    shuffled. `counts` is read several times, so give it saved."""
    frequent = counts.orderBy(F.desc("count"), *keys).limit(FREQUENT_KEYS).select(*keys, F.lit(True).alias("_frequent"))
    marked = rows.join(F.broadcast(frequent), list(keys), "left")
    others = marked.where("_frequent is null").join(counts.select(*keys), list(keys))
    return marked.where("_frequent").union(others).select(*rows.columns)


def share(spark: SparkSession, value: object) -> Callable[[], object]:
    """Broadcast a value of bounded size, with the code of its class, so that
    executors need not have this package installed. Call the result in a task."""
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: cloudpickle.loads(sent.value)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column as one array, and the offset of each
    row in it (one more than rows). A null has no bytes."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def split_batch(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES
                ) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with at most `limit` bytes in `column`
    (or a single row)."""
    _, offsets = text_bytes(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def map_texts(docs: DataFrame, start: Callable[[], Callable[[pa.RecordBatch], Sequence]],
              fields: str, carry: Sequence[str], needs: Sequence[str] = ("text",)) -> DataFrame:
    """The `carry` columns of `docs` and the new columns `fields` (DDL), one row
    per row. `start()` runs once per task and returns the function that turns
    a batch holding the `needs` columns into the new columns, in order. A
    carried column with the name of a new one is replaced by it."""
    new = StructType.fromDDL(fields)
    carry = [c for c in carry if c not in new.names]
    sent = docs.select(*carry, *[c for c in needs if c not in carry])
    schema = StructType([sent.schema[c] for c in carry] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in split_batch(batch, needs[0]):
                columns = [part.column(c) for c in carry]
                yield pa.RecordBatch.from_arrays([*columns, *work(part)], names=schema.names)

    return sent.mapInArrow(run, schema)
