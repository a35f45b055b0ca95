"""Shared pieces of the streaming jobs: sources with declared schemas and
idempotent per-batch sinks.

Each micro-batch is written under its own `batch_id=N` folder with overwrite,
so a batch re-run after a failure or restart replaces its own output instead
of adding to it; together with the query checkpoint this gives each batch's
rows exactly once in the sink tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..sources.storage import is_folder
from ..sources.tables import schema_of


def read_stream(spark: SparkSession, folder: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of `table` under `folder`: a sub-folder `<table>`
    or `<table>.parquet` of part files, or else files named `<table>.parquet`."""
    reader = spark.readStream.schema(schema_of(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for sub in (os.path.join(folder, table), os.path.join(folder, f"{table}.parquet")):
        if is_folder(spark, sub):
            return reader.parquet(sub)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write this batch's slice of the table at `path`. A replay of the same
    batch after a failure replaces only the slice this job wrote for that
    batch id; nothing else under `path` is touched."""
    df.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("basePath", path).parquet(path).drop("batch_id")

