"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns the documents it keeps, with
their own columns; the last one returns the packed pieces. `run` writes every
stage's result as Parquet in the shared checkpoint folder and reads it again
for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cafebook.llm import decontamination, jaccard, language, packing, personal
from cafebook.llm.batches import read_documents
from cafebook.sources.storage import saved


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: null texts and those
    without letters."""
    return language.keep_determined(docs, language.train(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share four fifths of their five-word sequences, directly
    or through others, keep the one with the smallest doc_id."""
    return jaccard.keep_first_of_groups(docs, words=5, percent=80)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return decontamination.remove_contaminated(docs, read_documents(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace addresses, card and phone numbers by their kind."""
    return personal.mask_personal_data(docs, personal.CandidateJudge(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 1024 ids, like documents next to each other."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_text),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of `sf_dir`."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
