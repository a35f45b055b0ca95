"""Lasting tables to which runs add, each run wholly or not at all.

A run writes its rows of every table into a piece of its own and then notes the
piece in the list of runs. Readers see only noted pieces, so a run that failed
half way leaves nothing behind in the tables, and starting it again adds its rows
once. Earlier rows are never rewritten. One run at a time may add.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .storage import is_folder

RUNS = "run int, piece string"


class Run:
    """One run's rows. What `write` returns are the rows as stored, to derive further
    tables from; `finish` makes all of them visible."""

    def __init__(self, tables: "LastingTables", number: int) -> None:
        self.tables, self.number, self.piece = tables, number, uuid.uuid4().hex

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        schema = self.tables.schemas[name]
        path = f"{self.tables.folder}/{name}/run={self.number}/piece={self.piece}"
        rows.select(*schema.names).write.parquet(path)
        return rows.sparkSession.read.schema(schema).parquet(path)

    def finish(self) -> int:
        spark = self.tables.spark
        spark.createDataFrame([(self.number, self.piece)], RUNS).coalesce(1).write.mode("append") \
            .parquet(f"{self.tables.folder}/runs")
        return self.number


class LastingTables:
    """Tables by name, with their columns as DDL, under one folder."""

    def __init__(self, spark: SparkSession, folder: str, **columns: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")
        self.schemas = {name: StructType.fromDDL(ddl) for name, ddl in columns.items()}

    def runs(self) -> dict[int, str]:
        """The finished runs and their pieces: one entry per run, however large."""
        path = f"{self.folder}/runs"
        if not is_folder(self.spark, path):
            return {}
        return {r["run"]: r["piece"] for r in self.spark.read.schema(RUNS).parquet(path).collect()}

    def start(self) -> Run:
        return Run(self, max(self.runs(), default=-1) + 1)

    def read(self, name: str) -> DataFrame:
        """All rows of a table with the `run` that added them."""
        path, runs = f"{self.folder}/{name}", self.runs()
        schema = StructType([*self.schemas[name].fields, *StructType.fromDDL(RUNS).fields])
        if not runs or not is_folder(self.spark, path):
            return self.spark.createDataFrame([], schema).drop("piece")
        return (self.spark.read.schema(schema).option("basePath", path).parquet(path)
                .where(F.col("piece").isin(list(runs.values()))).drop("piece"))
