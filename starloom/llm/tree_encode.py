"""Byte-pair encoding as a tree: halves of a word are encoded on their own, then joined where they meet.

A sequence of tokens is what merging gives exactly when every two neighbours fit, that is, when
merging their bytes gives the same two tokens again.  Two encoded halves therefore disagree only
around their seam: tokens there are merged anew in a growing window until both ends of the window
fit the tokens outside, which then stand for good.  Decoding joins the bytes of tokens up the tree.
"""

from __future__ import annotations

import base64
import functools
import hashlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.subwords import WordResults, joined_bytes, spread, text_slices

#: Bytes that are merged outright, the leaves of the tree.
LEAF = 8
#: Merged leaves and windows, and fitting neighbours, that are remembered at once.
REMEMBERED = 400_000


class RankedTokens:
    """A vocabulary given as ranks: of all neighbours that form a token, the lowest-ranked merge first."""

    def __init__(self, text: str):
        rows = (line.split() for line in text.splitlines() if line.strip())
        self.rank = {base64.b64decode(token): int(rank) for token, rank in rows}
        self.token = {rank: token for token, rank in self.rank.items()}
        self.merged = functools.lru_cache(REMEMBERED)(self.merge)
        self.fits = functools.lru_cache(REMEMBERED)(lambda a, b: self.merge(self.token[a] + self.token[b]) == [a, b])

    def merge(self, raw: bytes) -> list[int]:
        """Exact merging; of equal ranks the leftmost comes first."""
        size, rank = len(raw), self.rank.get
        # Where the part that starts at a byte ends (0: no part starts there), and where the one before it starts.
        end, before = list(range(1, size + 1)), list(range(-1, size))
        queue = [(r, i, i + 2) for i in range(size - 1) if (r := rank(raw[i : i + 2])) is not None]
        heapify(queue)
        while queue:
            _, start, stop = heappop(queue)
            middle = end[start]
            if not middle or middle >= stop or end[middle] != stop:
                continue
            end[start], end[middle], before[stop] = stop, 0, start
            if start and (r := rank(raw[before[start] : stop])) is not None:
                heappush(queue, (r, before[start], stop))
            if stop < size and (r := rank(raw[start : end[stop]])) is not None:
                heappush(queue, (r, start, end[stop]))
        return [self.rank[raw[i : end[i]]] for i in range(size) if end[i]]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The tokens of two texts put together, from the tokens of each.

        ``fits`` tells whether two tokens stay as they are when they stand side by side.
        """
        if not left or not right:
            return left + right
        stop, start, step, window = len(left), 0, 1, []
        while True:
            seam = left[max(stop - 1, 0) : stop] + window + right[start : start + 1]
            left_stands = not stop or self.fits(*seam[:2])
            right_stands = start == len(right) or self.fits(*seam[-2:])
            if left_stands and right_stands:
                return left[:stop] + window + right[start:]
            stop = stop if left_stands else max(0, stop - step)
            start = start if right_stands else min(len(right), start + step)
            step *= 2
            window = self.merged(self.decode(left[stop:] + right[:start]))

    def encode(self, raw: bytes) -> list[int]:
        """The tokens of one word.

        Long words are cut at powers of two, since tokens of a repeated character mostly end there too.
        """
        if len(raw) <= LEAF:
            return self.merged(raw)
        half = len(raw) // 2 if len(raw) <= 64 else 1 << (len(raw) - 1).bit_length() - 1
        return self.join(self.encode(raw[:half]), self.encode(raw[half:]))

    def encode_word(self, word: str) -> list[int]:
        """A word that is a token counts as that token, even where merging would not arrive at it."""
        raw = word.encode()
        known = self.rank.get(raw)
        return self.encode(raw) if known is None else [known]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of tokens."""
        if len(ids) <= 1024:
            return b"".join([self.token[i] for i in ids])
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


@functools.lru_cache(maxsize=2)
def ranked_tokens(text: str) -> RankedTokens:
    """The vocabulary of a rank file's text; each Python worker reads it once."""
    return RankedTokens(text)


@functools.lru_cache(maxsize=2)
def _words(text: str) -> WordResults:
    tokens = ranked_tokens(text)
    return WordResults(lambda words: [np.array(tokens.encode_word(word), "<u4").tobytes() for word in words], {})


def _encoded(texts: pa.Array, ranks: str) -> tuple[np.ndarray, np.ndarray]:
    data, ends = spread(texts, _words(ranks))
    return data.view("<u4"), ends // 4


def _ranks(df: DataFrame, rank_file: str):
    """The text of a rank file (about one MB) for all executors, which then need no copy of the file."""
    with open(rank_file, encoding="ascii") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_documents(docs: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text by the ranks in ``rank_file``: ``key``, ``ids`` (array of token ids).

    Words are split as byte-level vocabularies of this kind do, and each is encoded separately.
    Nothing in a text counts as a special token.  A null text counts as empty and gives no ids.
    Repeated keys keep their rows; other columns are not read.
    """
    ranks = _ranks(docs, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            ids, ends = _encoded(part.column("text"), ranks.value)
            found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.record_batch([part.column("key"), found], ["key", "ids"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, ids array<int>")
    return found.withColumnRenamed("key", key)


def decode_documents(encoded: DataFrame, rank_file: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """The bytes of every row of ids: ``key`` and ``decoded`` (binary).  Null ids give no bytes."""
    ranks = _ranks(encoded, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = ranked_tokens(ranks.value)
        for batch in batches:
            found = [tokens.decode(row or []) for row in batch.column("ids").to_pylist()]
            yield pa.record_batch([batch.column("key"), pa.array(found, pa.binary())], ["key", "decoded"])

    rows = encoded.select(F.col(key).alias("key"), F.col(ids).alias("ids"))
    found = rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, decoded binary")
    return found.withColumnRenamed("key", key)


def encoding_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode every document, decode its ids again, and return fingerprints of both.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids in decimal, joined by commas) and
    ``decoded_sha256`` (of the decoded bytes).  Null texts count as empty.
    """
    ranks = _ranks(docs, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = ranked_tokens(ranks.value)
        decimal = pa.array([b"%d," % i for i in range(max(tokens.token) + 1)], pa.large_binary())
        for part in text_slices(batches, "text"):
            ids, ends = _encoded(part.column("text"), ranks.value)
            written, places = joined_bytes(decimal.take(pa.array(ids)))
            own, decoded = [], []
            for start, stop in zip(ends[:-1].tolist(), ends[1:].tolist()):
                own.append(hashlib.sha256(written[places[start] : max(places[start], places[stop] - 1)]).hexdigest())
                decoded.append(hashlib.sha256(tokens.decode(ids[start:stop].tolist())).hexdigest())
            yield pa.record_batch(
                [part.column("doc_id"), pa.array(np.diff(ends)), pa.array(own), pa.array(decoded)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
