"""The text operations applied to whole stored tables; each function takes a session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import encode, lattice, line_dedup, packing, prefix_counts, quality, repeats, resampling, tree_encode, url_rules, whitening
from starloom.llm import near_documents as near_docs
from starloom.llm.url_rules import HostRule
from starloom.sources.tables import read_table

#: Hosts and sections that are settled without looking at labels.
HOST_RULES = [
    HostRule("block", "net"),
    HostRule("allow", "example.net", "/en/"),
    HostRule("block", "example.com", "/de/"),
    HostRule("allow", "org", "/fr/"),
]


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tokens of every document, and which exceed a context of 1,024."""
    return prefix_counts.token_budget(read_table(spark, input_dir, "documents"), _vocabulary("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens with the sources mixed evenly."""
    return packing.pack_documents(read_table(spark, input_dir, "documents"), _vocabulary("word_bpe_49k.json"))


def encoded_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fingerprints of every document's token ids and of the text decoded from them."""
    return encode.encoding_digests(read_table(spark, input_dir, "documents"), _vocabulary("byte_bpe_50k.json"))


def judged_urls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every page allowed or blocked by its URL; a page's label is that of the document with its id."""
    labels = read_table(spark, input_dir, "labels").select(
        F.col("doc_id").alias("page_id"), (F.col("quality") == 0).alias("reject")
    )
    return url_rules.judge_urls(read_table(spark, input_dir, "pages"), labels, HOST_RULES)


def linked_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Embeddings grouped by near-equality within their label."""
    return lattice.near_vectors(read_table(spark, input_dir, "embeddings"))


def judged_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document with its quality counts and verdict."""
    return quality.judge_documents(read_table(spark, input_dir, "documents"))


def documents_without_repeats(spark: SparkSession, input_dir: str) -> DataFrame:
    """How much of every document repeats earlier text of 100 bytes or more, and a fingerprint of the rest."""
    return repeats.remove_repeats(read_table(spark, input_dir, "documents")).drop("kept_text")


def near_equal_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """The numbers of the lines of every document that repeat an earlier line up to two edits."""
    return line_dedup.lines_removed(read_table(spark, input_dir, "documents")).select("doc_id", "removed_lines")


def near_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Documents grouped by near-equality of their word shingles."""
    return near_docs.near_documents(read_table(spark, input_dir, "documents"))


def tree_encoded_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fingerprints of every document's ids in a vocabulary for many languages, and of the bytes decoded from them."""
    return tree_encode.encoding_digests(read_table(spark, input_dir, "documents"), _vocabulary("byte_bpe_multi_50k.tiktoken"))


def resampled_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark texts."""
    docs, target = (read_table(spark, input_dir, name) for name in ("documents", "benchmark"))
    return resampling.resample(docs, target, percent=10, seed=2024)


def whitened_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """All embeddings in 16 uncorrelated coordinates of equal variance."""
    return whitening.whiten_vectors(read_table(spark, input_dir, "embeddings"))
