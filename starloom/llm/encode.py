"""Encoding by speculation: propose the longest tokens, verify neighbours, merge only the words that fail."""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.subwords import Vocabulary, WordResults, joined_bytes, spread, text_slices, vocabulary


def longest_tokens(vocab: Vocabulary, word: bytes) -> list[int]:
    """Greedy proposal: the longest token at each place."""
    found, at, id_of = [], 0, vocab.id_of
    while at < len(word):
        end = min(len(word), at + vocab.longest)
        while word[at:end] not in id_of:
            end -= 1
        found.append(id_of[word[at:end]])
        at = end
    return found


def encode_words(vocab: Vocabulary, words: list[bytes]) -> list[np.ndarray]:
    """Token ids of each word.

    A sequence of tokens is what merging gives exactly when every two neighbours fit, so the
    proposals of all words are checked together, each distinct pair once.
    """
    if not words:
        return []
    proposals = [longest_tokens(vocab, word) for word in words]
    sizes = np.fromiter(map(len, proposals), np.int64, len(words))
    ids = np.fromiter((i for p in proposals for i in p), np.int64, int(sizes.sum()))
    owner = np.repeat(np.arange(len(words)), sizes)
    inside = owner[1:] == owner[:-1]
    pairs, place = np.unique((ids[:-1] << 32 | ids[1:])[inside], return_inverse=True)
    fits = np.fromiter((vocab.fits(p >> 32, p & 0xFFFFFFFF) for p in pairs.tolist()), bool, len(pairs))
    failed = np.zeros(len(words), bool)
    failed[owner[1:][inside][~fits[place]]] = True
    return [
        np.array(vocab.merge(word) if bad else proposal, "<u4")
        for word, proposal, bad in zip(words, proposals, failed.tolist())
    ]


def decode_ids(vocab: Vocabulary, ids: np.ndarray) -> str:
    """The text of token ids, special tokens included; broken UTF-8 becomes the replacement character."""
    return b"".join([vocab.token[i] for i in ids.tolist()]).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def _encoder(text: str) -> WordResults:
    vocab = vocabulary(text)
    return WordResults(
        lambda words: [ids.tobytes() for ids in encode_words(vocab, [w.encode() for w in words])],
        {special: np.uint32(i).tobytes() for special, i in vocab.specials.items()},
    )


def _token_table(vocab: Vocabulary) -> pa.Array:
    return pa.array([vocab.token.get(i, b"") for i in range(max(vocab.token) + 1)], pa.large_binary())


def encode_texts(texts: pa.Array, spec: str) -> tuple[np.ndarray, np.ndarray]:
    """All token ids of ``texts`` in one array, and the offsets of the texts in it."""
    data, ends = spread(texts, _encoder(spec), tuple(vocabulary(spec).specials))
    return data.view("<u4"), ends // 4


def encode_documents(docs: DataFrame, vocabulary_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text and keep the ids: ``key``, ``ids`` (little-endian unsigned 32-bit integers), ``n_tokens``.

    A null text counts as empty and gives no ids.  Special strings inside a text become their
    special tokens, as the vocabulary's own library does by default.  Other columns are not read.
    """
    spec = _broadcast_file(docs, vocabulary_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            ids, ends = encode_texts(part.column("text"), spec.value)
            found = [ids[a:b].tobytes() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.record_batch(
                [part.column("key"), pa.array(found, pa.binary()), pa.array(np.diff(ends))], ["key", "ids", "n_tokens"]
            )

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, ids binary, n_tokens long")
    return found.withColumnRenamed("key", key)


def decode_documents(encoded: DataFrame, vocabulary_file: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """The text of every row of ids, special tokens included: ``key`` and ``text``.  Null ids give an empty text."""
    spec = _broadcast_file(encoded, vocabulary_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(spec.value)
        for batch in batches:
            texts = [decode_ids(vocab, np.frombuffer(x or b"", "<u4")) for x in batch.column("ids").to_pylist()]
            yield pa.record_batch([batch.column("key"), pa.array(texts, pa.string())], ["key", "text"])

    rows = encoded.select(F.col(key).alias("key"), F.col(ids).alias("ids"))
    found = rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, text string")
    return found.withColumnRenamed("key", key)


def encoding_digests(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Encode and decode every document and return fingerprints of both.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned 32-bit
    integers) and ``decoded_sha256`` (of the decoded text in UTF-8).  Null texts count as empty.
    """
    spec = _broadcast_file(docs, vocabulary_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _token_table(vocabulary(spec.value))
        for part in text_slices(batches, "text"):
            ids, ends = encode_texts(part.column("text"), spec.value)
            bounds = list(zip(ends[:-1].tolist(), ends[1:].tolist()))
            own = [hashlib.sha256(ids[a:b]).hexdigest() for a, b in bounds]
            raw, places = joined_bytes(table.take(pa.array(ids)))
            places = places[ends]
            texts = [raw[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(places[:-1], places[1:])]
            decoded = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
            yield pa.record_batch(
                [part.column("doc_id"), pa.array(np.diff(ends)), pa.array(own), pa.array(decoded)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def _broadcast_file(df: DataFrame, path: str):
    """The text of a vocabulary file (one or two MB) for all executors, which then need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())
