"""From raw documents to training sequences: each stage works on all that the one before it kept.

``run`` applies the stages in order and returns the packed sequences; every stage's result is
written to the shared folder and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import line_dedup, near_documents, packing, quality, repeats
from starloom.llm.scratch import stored


def _with_words(changed: DataFrame, columns: list[str]) -> DataFrame:
    """Documents whose text has changed, with their new length; those without a word left go."""
    found = changed.where(r"text rlike '[^\\x20\\x09-\\x0D]'")
    return found.withColumn("n_chars", F.char_length("text").cast("long")).select(*columns)


def pass_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    rejected = stored(quality.judge_documents(docs).where("not kept").select("doc_id"), "rejected")
    return docs.join(rejected, "doc_id", "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that repeat an earlier line of any document up to two edits."""
    return _with_words(line_dedup.lines_removed(docs), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-equal documents, keep the one with the smallest id."""
    others = near_documents.near_documents(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(stored(others, "near-copies"), "doc_id", "left_anti")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out every passage of 100 bytes or more that also stands earlier."""
    return _with_words(repeats.passages_removed(docs), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4,096 tokens with the sources mixed evenly."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", pass_quality_rules),
    ("line dedup", drop_repeated_lines),
    ("near documents", keep_one_of_each_group),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
