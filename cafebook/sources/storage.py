"""Where jobs write: the shared checkpoint folder and fresh per-run folders.

On a cluster the checkpoint folder is the shared location named by the
session setting `spark.checkpoint.dir`. Jobs never fall back to a
machine-local folder there; only a local-mode session with the setting unset
gets a private temporary folder. Each job run writes under a new folder of its
own, so a run never overwrites or deletes anything it did not create.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_SETTING = "spark.cafebook.output.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        v = spark.conf.get(key, None)
    except Exception:
        v = None
    return v or None


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set up once.

    Uses `spark.checkpoint.dir` when the session names it. A local-mode session
    without it gets a fresh temporary folder; a cluster session without it is
    an error, since executors cannot share a machine-local folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = _conf(spark, "spark.checkpoint.dir")
    if named is None:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for checkpoints")
        named = tempfile.mkdtemp(prefix="cafebook-checkpoint-")
    sc.setCheckpointDir(named)
    return sc.getCheckpointDir() or named


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: `spark.cafebook.output.dir` when set, else a
    folder beside the checkpoints."""
    named = _conf(spark, OUTPUT_SETTING)
    if named:
        return named
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(os.path.dirname(base.rstrip("/")) or base, "cafebook-output")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for one run of `job`."""
    return os.path.join(output_root(spark), job, uuid.uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize df in the reliable checkpoint folder. Later stages read the
    saved rows and never recompute them, even if an executor is lost."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_table(df: DataFrame, path: str, mode: str = "append",
                partition_by: list[str] | None = None) -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_back(written: DataFrame, path: str) -> DataFrame:
    """The rows that were written from `written` to `path`. The schema is given,
    so a write without rows reads back as an empty table."""
    return written.sparkSession.read.schema(written.schema).parquet(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Asked of the file system that the path names, which may be remote."""
    there = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = there.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(there) and files.getFileStatus(there).isDirectory()


def files_key(table: DataFrame) -> str:
    """A name for the files that a table is read from: it changes with any of them."""
    file = F.struct("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    found = table.select(file.alias("f")).distinct().agg(F.count("*"), F.bit_xor(F.xxhash64("f"))).first()
    return f"{found[0]}-{(found[1] or 0) & (1 << 64) - 1:x}"


def scratch_table_dir(spark: SparkSession, name: str) -> str:
    """A new folder for an intermediate table inside the shared checkpoint
    folder, so later stages read saved rows instead of recomputing them."""
    base = checkpoint_dir(spark)
    return base.rstrip("/") + f"/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """The rows of df, written to the shared checkpoint folder and read again."""
    path = scratch_table_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
