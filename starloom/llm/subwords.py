"""Byte-pair vocabularies: merge rules, pair compatibility, and whole texts through per-word results.

A byte-level vocabulary splits text into words first and merges only inside a word, so every
distinct word is worked out once per batch and its result is copied to all its places.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: The word pattern of byte-level vocabularies of this kind.
WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: White space as RE2 writes it; RE2's own \s knows ASCII only.
_SPACE = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
#: A space that does not simply open the next word.
_LOOSE_SPACE = f" (?:{_SPACE}|$)"
#: Text of one slice of work, which bounds a task's memory.
SLICE_BYTES = 8 << 20


def byte_characters() -> dict[str, int]:
    """The printable stand-in of each byte in vocabulary files: itself if printable, else the next free code from 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens as bytes, the merge rules that make them, and which tokens may stand side by side."""

    def __init__(self, text: str):
        spec = json.loads(text)
        stand_in = byte_characters()
        ids = spec["model"]["vocab"]
        self.id_of = {bytes(stand_in[c] for c in token): i for token, i in ids.items()}
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token = {i: t for t, i in self.id_of.items()} | {i: s.encode() for s, i in self.specials.items()}
        self.longest = max(map(len, self.id_of))
        self.single = [self.id_of[bytes([b])] for b in range(256)]
        self.rank: dict[tuple[int, int], int] = {}
        self.made: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            pair = ids[a], ids[b]
            self.rank.setdefault(pair, rank)
            self.made.setdefault(pair, ids[a + b])
            self.halves.setdefault(ids[a + b], (*pair, rank))
        self.fitting: dict[tuple[int, int], bool] = {}

    @functools.cache
    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that lie at one end of ``token`` while it is built, each with the rank that uses it up."""
        found, until = [(token, float("inf"))], float("inf")
        while token in self.halves:
            until = self.halves[token][2]
            token = self.halves[token][side]
            found.append((token, until))
        return found

    def fits(self, a: int, b: int) -> bool:
        """Whether merging the bytes of ``a`` and ``b`` gives just these two tokens.

        It does unless some merge joins their touching ends while both ends exist; of equal
        merges the leftmost comes first.
        """
        known = self.fitting.get((a, b))
        if known is None:
            if len(self.fitting) > 1_500_000:
                self.fitting.clear()
            known = self.fitting[a, b] = not self._joins(a, b)
        return known

    def _joins(self, a: int, b: int) -> bool:
        right, ranks = self._edge(b, 0), self.rank
        for x, x_until in self._edge(a, 1):
            for y, y_until in right:
                rank = ranks.get((x, y))
                if rank is not None and rank < x_until and rank <= y_until:
                    return True
        return False

    def merge(self, word: bytes) -> list[int]:
        """Exact merging: the lowest-ranked pair first, the leftmost of equals."""
        parts, rank, never = [self.single[b] for b in word], self.rank.get, len(self.rank)
        ranks = [rank(pair, never) for pair in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < never:
            i = ranks.index(best)
            parts[i] = self.made[parts[i], parts.pop(i + 1)]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), never)
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), never)
        return parts


@functools.lru_cache(maxsize=2)
def vocabulary(text: str) -> Vocabulary:
    """The vocabulary of a file's text; each Python worker reads it once."""
    return Vocabulary(text)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of bounded text, null texts as empty ones; a longer text makes its own slice."""
    for batch in batches:
        if not batch.num_rows:
            continue
        at = batch.schema.get_field_index(column)
        texts = pc.fill_null(batch.column(at).cast(pa.large_string()), "")
        batch = batch.set_column(at, column, texts)
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop
        pa.default_memory_pool().release_unused()


def spread(
    texts: pa.Array, results: WordResults, specials: tuple[str, ...] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Join the results of the pieces of each text.

    Texts are cut where a space opens a word, and each distinct piece is worked out once.  A
    text with other spaces or with a special string is worked out whole.  Returns all
    bytes and the offsets of the texts in them.
    """
    loose = pc.match_substring_regex(texts, _LOOSE_SPACE)
    for special in specials:
        loose = pc.or_(loose, pc.match_substring(texts, special))
    pieces = pc.split_pattern(pc.if_else(loose, pa.scalar("", texts.type), texts), " ")
    offsets = pieces.offsets.to_numpy() - pieces.offsets[0].as_py()
    coded = pieces.flatten().dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    whole = loose.to_numpy(zero_copy_only=False)
    first = coded.dictionary.take(coded.indices.take(pa.array(offsets[:-1]))).to_pylist()
    for row in np.flatnonzero(whole):
        first[row] = texts[int(row)].as_py()
    values = results.pieces(distinct) + results(first)
    indices = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    indices[offsets[:-1]] = len(distinct) + np.arange(len(texts))
    data, ends = joined_bytes(pa.array(values, pa.large_binary()).take(pa.array(indices)))
    return data, ends[offsets]


def joined_bytes(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an array just taken, end to end, and the offsets of its values in them."""
    ends = np.frombuffer(values.buffers()[1], np.int64)[: len(values) + 1]
    data = values.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), ends


class Kept:
    """Results kept between batches: the recent ones, and the older ones until as many new have come."""

    def __init__(self, work: Callable[[list[str]], list[bytes]], most: int):
        self.work, self.most = work, most
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def __call__(self, keys: Iterable[str]) -> dict[str, bytes]:
        """A mapping that holds all of ``keys``."""
        if len(self.recent) > self.most:
            self.older, self.recent = self.recent, {}
        new = set(keys).difference(self.recent)
        again = new.intersection(self.older)
        self.recent.update({key: self.older[key] for key in again})
        fresh = list(new - again)
        self.recent.update(zip(fresh, self.work(fresh)))
        return self.recent


class WordResults:
    """Results of texts, joined from those of their words."""

    def __init__(self, work: Callable[[list[str]], list[bytes]], specials: dict[str, bytes], most: int = 100_000):
        self.known = Kept(lambda words: self._fresh(words, work), most)
        self.known_pieces = Kept(lambda pieces: self([" " + piece for piece in pieces]), most)
        self.specials = specials
        self.parts = regex.compile("|".join(map(regex.escape, specials))) if specials else None

    def forget(self) -> None:
        """Give back the memory of all results kept, for what the same Python worker does next."""
        for kept in (self.known, self.known_pieces):
            kept.recent, kept.older = {}, {}

    def _fresh(self, words: list[str], work: Callable[[list[str]], list[bytes]]) -> list[bytes]:
        plain = iter(work([word for word in words if word not in self.specials]))
        return [self.specials[word] if word in self.specials else next(plain) for word in words]

    def pieces(self, pieces: list[str]) -> list[bytes]:
        """Results of pieces of text that follow a space, which count with that space."""
        known = self.known_pieces(pieces)
        return [known[piece] for piece in pieces]

    def words(self, text: str) -> list[str]:
        if self.parts is None or not self.parts.search(text):
            return WORD.findall(text)
        found, at = [], 0
        for special in self.parts.finditer(text):
            found += [*WORD.findall(text[at : special.start()]), special[0]]
            at = special.end()
        return found + WORD.findall(text[at:])

    def __call__(self, texts: list[str]) -> list[bytes]:
        split = [self.words(text) for text in texts]
        known = self.known(chain.from_iterable(split))
        return [known[words[0]] if len(words) == 1 else b"".join([known[w] for w in words]) for words in split]
