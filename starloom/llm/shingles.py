"""Hashed word shingles of whole texts, worked out on arrays of bytes."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

#: Text worked on at once; every byte takes a few machine words.
SLICE_BYTES = (2 << 20) - 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_BASE = np.uint64(0x9E3779B97F4A7C15)
_VALUES = np.random.default_rng(5).integers(1, 2**63, 256, np.uint64)
_PLACES = np.random.default_rng(6).integers(1, 2**63, 16, np.uint64) | np.uint64(1)


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    return tuple(np.concatenate([[np.uint64(1)], np.full(size, b).cumprod(dtype=np.uint64)]) for b in (_BASE, inverse))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a large-string array and the offsets of its texts in them."""
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, ends - ends[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, A-Z taken as a-z, and the offsets of the texts among the words."""
    data, ends = text_bytes(texts)
    inner = np.concatenate([[False], ~_IS_SPACE[data], [False]])
    first = np.zeros(len(data) + 1, bool)
    first[ends] = True
    starts = np.flatnonzero(inner[1:] & (~inner[:-1] | first))
    stops = np.flatnonzero(inner[:-1] & (~inner[1:] | first))
    up, down = _powers(max(1 << 21, 1 << int(len(data)).bit_length()))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_VALUES[_LOWER[data]] * up[: len(data)], dtype=np.uint64)])
    return mixed((sums[stops] - sums[starts]) * down[starts]), np.searchsorted(starts, ends)


def shingle_sets(texts: pa.Array, width: int = 5) -> list[np.ndarray]:
    """The distinct shingles of each text in ascending order; a shorter text is one shingle, an empty one has none."""
    words, ends = word_hashes(texts)
    sums = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for place in range(width if len(sums) else 0):
        sums += words[place : place + len(sums)] * _PLACES[place]
    sums = mixed(sums)
    found = []
    for start, stop in zip(ends[:-1].tolist(), ends[1:].tolist()):
        if stop - start >= width:
            found.append(np.unique(sums[start : stop - width + 1]))
        else:
            few = words[start:stop]
            whole = (few * _PLACES[: len(few)]).sum(dtype=np.uint64) + np.uint64(len(few))
            found.append(mixed(np.array([whole], np.uint64)) if len(few) else np.zeros(0, np.uint64))
    return found
