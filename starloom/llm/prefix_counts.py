"""Exact token counts of every prefix of a text, by dynamic programming over its words."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.encode import _broadcast_file
from starloom.llm.subwords import WORD, Vocabulary, WordResults, spread, text_slices, vocabulary

_RUN = regex.compile(r"\p{White_Space}{2,}(?=\P{White_Space})")
#: Endings whose first two characters alone are split as two words.
_ENDINGS = ("'re", "'ve", "'ll")


def prefix_tokens(vocab: Vocabulary, word: bytes) -> list[int]:
    """Tokens of the first 1, 2, ... bytes of a word.

    The last token of a prefix is the one that ends there and fits the last token of what
    stands before it; exactly one does.
    """
    size = len(word)
    last, counts = [-1] * (size + 1), [0] * (size + 1)
    id_of, known, fits = vocab.id_of.get, vocab.fitting.get, vocab.fits
    for end in range(1, size + 1):
        for start in range(end - 1, max(-1, end - vocab.longest - 1), -1):
            token = id_of(word[start:end])
            if token is None:
                continue
            if start:
                pair = last[start], token
                if not (fits(*pair) if (fit := known(pair)) is None else fit):
                    continue
            last[end], counts[end] = token, counts[start] + 1
            break
    return counts[1:]


def word_steps(vocab: Vocabulary, word: str) -> bytes:
    """How much each further character of ``word`` adds to its tokens, as signed bytes."""
    raw = word.encode()
    counts = prefix_tokens(vocab, raw)
    if len(raw) > len(word):
        counts = [n for n, after in zip(counts, [*raw[1:], 0]) if after & 0xC0 != 0x80]
    if word in _ENDINGS:
        counts[1] = 2
    return bytes([b - a & 0xFF for a, b in zip([0, *counts], counts)])


class _Steps(WordResults):
    """Steps of whole texts: those of their words, set right where later characters change how a word is split."""

    def __init__(self, vocab: Vocabulary):
        super().__init__(
            lambda words: [word_steps(vocab, w) for w in words], {s: bytes([1] * len(s)) for s in vocab.specials}
        )
        self.vocab = vocab

    def _tokens(self, text: str) -> int:
        return sum(prefix_tokens(self.vocab, w.encode())[-1] for w in WORD.findall(text))

    def __call__(self, texts: list[str]) -> list[bytes]:
        found = super().__call__(texts)
        for i, text in enumerate(texts):
            special = self.parts.search(text) if self.parts else None
            if special or _RUN.search(text):
                found[i] = self._mended(text, found[i])
        return found

    def _mended(self, text: str, steps: bytes) -> bytes:
        """A prefix may end inside a run of white space that the next word cuts, or inside a special string."""
        counts = np.concatenate([[0], np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64)])
        for special in self.parts.finditer(text) if self.parts else ():
            start, end = special.span()
            counts[end:] += counts[start] + 1 - counts[end]
        for run in _RUN.finditer(text):
            start, end = run.span()
            counts[end] = counts[start] + self._tokens(run[0])
        at = 0
        for special in self.parts.finditer(text) if self.parts else ():
            start, end = special.span()
            before = WORD.findall(text[at:start])
            first = start - len(before[-1]) if before else start
            for cut in range(start + 1, end):
                counts[cut] = counts[first] + self._tokens(text[first:cut])
            at = end
        return np.diff(counts).astype(np.int8).tobytes()


@functools.lru_cache(maxsize=2)
def _counter(spec: str) -> _Steps:
    return _Steps(vocabulary(spec))


def prefix_steps(docs: DataFrame, vocabulary_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The token count of every prefix of every text: ``key``, ``steps``.

    ``steps`` holds one signed byte per character; the sum of the first n is the exact token
    count of the first n characters.  ``tokens_before`` and ``longest_within`` read it, so
    budget and truncation questions need no second encoding.  Null texts count as empty.
    """
    spec = _broadcast_file(docs, vocabulary_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            data, ends = spread(part.column("text"), _counter(spec.value), tuple(vocabulary(spec.value).specials))
            steps = [data[a:b].tobytes() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.record_batch([part.column("key"), pa.array(steps, pa.binary())], ["key", "steps"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, steps binary")
    return found.withColumnRenamed("key", key)


def tokens_before(steps: bytes, n_chars: int) -> int:
    """Exact token count of the first ``n_chars`` characters."""
    return int(np.frombuffer(steps, np.int8)[:n_chars].sum(dtype=np.int64))


def longest_within(steps: bytes, budget: int) -> int:
    """Characters of the longest prefix that takes at most ``budget`` tokens."""
    fits = np.flatnonzero(np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64) <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


def token_budget(docs: DataFrame, vocabulary_file: str, limit: int = 1024) -> DataFrame:
    """Size every document against a token budget.

    Columns: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` (more than ``limit``
    tokens) and ``chars_within`` (characters of the longest prefix that keeps the budget).
    Null texts count as empty.
    """
    spec = _broadcast_file(docs, vocabulary_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            texts = part.column("text")
            data, ends = spread(texts, _counter(spec.value), tuple(vocabulary(spec.value).specials))
            bounds = list(zip(ends[:-1].tolist(), ends[1:].tolist()))
            counts = np.array([tokens_before(data[a:b], b - a) for a, b in bounds], np.int64)
            within = [longest_within(data[a:b], limit) if n > limit else b - a for (a, b), n in zip(bounds, counts)]
            yield pa.record_batch(
                [
                    part.column("doc_id"),
                    pc.binary_length(texts).cast(pa.int64()),
                    pa.array(counts),
                    pa.array(counts > limit),
                    pa.array(within, pa.int64()),
                ],
                ["doc_id", "n_bytes", "n_tokens", "over_limit", "chars_within"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, chars_within long"
    )
