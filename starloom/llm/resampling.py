"""Resampling towards a target: documents whose words are typical of the target texts are drawn more often.

Words, or runs of words, are counted in a fixed number of hash buckets, once over all documents
and once over the target texts.  A document's weight is the sum of its features' log ratios, and
noise of the Gumbel distribution turns the highest scores into a draw without replacement.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.scratch import stored
from starloom.llm.subwords import text_slices
from starloom.operators.keys import dense_keys

#: Stands between two texts; this byte occurs in no UTF-8 text.
BREAK = b"\xff"
#: Letters, digits and everything beyond ASCII, in bytes; a break counts as a word of its own.
WORD = re.compile(rb"[0-9a-z\x80-\xfe]+|\xff")
SLICE_BYTES = 4 << 20


class Checksums(dict):
    """CRC-32 of each word, remembered for the words seen last."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        found = self[word] = zlib.crc32(word)
        return found


def batch_features(texts: pa.Array, longest: int, buckets: int, known: Checksums) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... ``longest`` words: the bucket of every run, and the text that holds it.

    All texts are joined and searched at once; runs that reach over a break between texts are left out.
    """
    joined = BREAK.join(texts.cast(pa.large_binary()).to_pylist()).lower()
    words = WORD.findall(joined)
    sums = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    breaks = np.flatnonzero(np.fromiter(map(BREAK.__eq__, words), bool, len(words)))
    places = np.arange(len(words))
    # A run from i to j lies in one text if no break stands before j that does not stand before i.
    owner = np.searchsorted(breaks, places, "left")
    after = np.searchsorted(breaks, places, "right")
    for size in range(1, longest + 1):
        if size > 1:
            sums = np.array([zlib.crc32(b" " + word, crc) for word, crc in zip(words[size - 1 :], sums.tolist())], np.int64)
        inside = owner[: len(sums)] == after[size - 1 :]
        yield sums[inside] % buckets, owner[: len(sums)][inside]


def bucket_counts(texts: DataFrame, longest: int, buckets: int, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket; only these counts reach Spark's driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, known = np.zeros(buckets, np.int64), Checksums()
        for part in text_slices(batches, "text", SLICE_BYTES):
            for found, _ in batch_features(part.column("text"), longest, buckets, known):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = texts.select(F.col(text).alias("text")).mapInArrow(run, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The log ratio of each bucket's share in the target and in the source, in thousandths, with one added to each count."""
    s, t, size = source.astype(float), target.astype(float), len(source)
    ratio = (t + 1) * (s.sum() + size) / ((s + 1) * (t.sum() + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the sum of the features' gains, of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, gain = Checksums(), shared.value
        for part in text_slices(batches, "text", SLICE_BYTES):
            counts, weight = [], np.zeros(part.num_rows)
            for found, owner in batch_features(part.column("text"), longest, len(gain), known):
                counts.append(np.bincount(owner, minlength=part.num_rows))
                weight += np.bincount(owner, gain[found], part.num_rows)
            columns = [part.column("doc_id"), *map(pa.array, (counts[0], sum(counts), weight.astype(np.int64)))]
            yield pa.record_batch(columns, ["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def resample(
    docs: DataFrame, target: DataFrame, percent: int, seed: int, longest: int = 1, buckets: int = 10_000, least_words: int = 20
) -> DataFrame:
    """Draw ``percent`` of the documents, those like the texts of ``target`` more often.

    One row per row of ``docs``: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``, the
    place among the drawn ones or null.  Only documents of ``least_words`` words or more are drawn,
    the highest scores first and the smaller ``doc_id`` of equals.  Null and empty texts have no
    features and weight 0, as has every document if neither table holds a word.  The same ``seed``
    gives the same draw.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    code = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(code, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(share)))
    scored = stored(weigh_documents(docs, gains, longest).withColumn("score", score), "scored")

    able = F.col("n_words") >= least_words
    ranked, n = dense_keys(scored.where(able), [F.col("score").desc(), F.col("doc_id")], "rank", stored=True)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= percent * n // 100, F.col("rank")))
    rest = scored.where(~able).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select("doc_id", "n_features", "weight", "score", "rank")
