"""Packing documents into training sequences whose every window keeps the mixture of sources.

Each source is a queue of tokens, served in cells of a fixed size by deficit round-robin: a
source earns its target share of every window, and is served a cell as soon as its credit covers
one.  What is missing or left over carries into the next window.  Credit grows evenly, so the
moment at which a cell is served follows from its place in the queue, and all cells of all
partitions are ordered by that moment instead of being dealt one after another.
"""

from __future__ import annotations

import functools
import json
import unicodedata
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm.encode import _broadcast_file
from starloom.llm.scratch import stored
from starloom.llm.subwords import joined_bytes, text_slices

#: Tokens served at a time; sequence lengths are multiples of it.
CELL = 256
#: Cells numbered together by one window, of any mixture.
BLOCK = 1 << 14
#: Text encoded at a time, which bounds the memory of a task.
SLICE_BYTES = 4 << 20


class _Words:
    """Ids of whole texts under a vocabulary that drops white space: each distinct word is encoded once.

    Words and their ids are kept in Arrow arrays, which take a fraction of what Python objects would.
    """

    #: A word, or the end of a piece of text.
    WORD = regex.compile(r"\n|'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
    #: Words kept from slice to slice; beyond that only the last slice's stay.
    MOST = 300_000

    def __init__(self, spec: str):
        self.spec = spec
        plain = json.loads(spec)
        plain["normalizer"] = None
        self.plain = Tokenizer.from_str(json.dumps(plain))
        self.known, self.ids = pa.array(["\n"], pa.large_string()), pa.array([b""], pa.large_binary())

    @functools.cached_property
    def full(self) -> Tokenizer:
        """The whole tokenizer, for texts whose lower case or special strings need it."""
        return Tokenizer.from_str(self.spec)

    def _encoded(self, words: pa.Array) -> pa.Array:
        """Ids of new words, which go to the library many at a time."""
        ids, sizes = [], []
        for start in range(0, len(words), 2000):  # an encoding is far larger than its ids
            part = words.slice(start, 2000).to_pylist()
            found = self.plain.encode("\n".join(part), add_special_tokens=False)
            counts = np.bincount(found.word_ids, minlength=len(part))
            if len(counts) != len(part):  # the library cuts some word further
                found = self.plain.encode(part, is_pretokenized=True, add_special_tokens=False)
                counts = np.bincount(found.word_ids, minlength=len(part))
            ids.append(np.array(found.ids, "<u4"))
            sizes.append(counts)
        ends = 4 * np.cumsum(np.concatenate([[0], *sizes]), dtype=np.int64)
        return _binary(ends, np.concatenate([np.zeros(0, "<u4"), *ids]))

    def _ids_of(self, words: pa.Array) -> pa.Array:
        new = words.filter(pc.is_null(pc.index_in(words, value_set=self.known)))
        if len(new):
            self.known = pa.concat_arrays([self.known, new])
            self.ids = pa.concat_arrays([self.ids, self._encoded(new)])
        found = self.ids.take(pc.index_in(words, value_set=self.known))
        if len(self.known) > self.MOST:
            self.known, self.ids = words, found
        return found

    def _normal(self, lines: str) -> str:
        """Composed lines whose lower case needs no rule of its own are normalised by Python, others by the library."""
        if _is_plain(lines):
            return lines.lower()
        return "\n".join([x.lower() if _is_plain(x) else self.full.normalizer.normalize_str(x) for x in lines.split("\n")])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, as bytes, and the offsets of the texts in them.

        Texts are cut at white space, and each distinct piece is cut into words once.
        """
        pieces = pc.ascii_split_whitespace(texts)
        offsets = pieces.offsets.to_numpy() - pieces.offsets[0].as_py()
        coded = pieces.flatten().dictionary_encode()
        none, line_end = pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())
        lines, _ = joined_bytes(pc.binary_join_element_wise(coded.dictionary, none, line_end))
        words = pa.array(self.WORD.findall(self._normal(lines.tobytes().decode())), pa.large_string()).dictionary_encode()
        data, ends = joined_bytes(self._ids_of(words.dictionary).take(words.indices))
        line_ends = np.flatnonzero(pc.equal(words.dictionary, line_end).to_numpy(zero_copy_only=False)[words.indices.to_numpy()])
        data, ends = joined_bytes(_binary(np.append(0, ends[line_ends]), data).take(coded.indices))
        return data, ends[offsets]


def _binary(ends: np.ndarray, data: np.ndarray) -> pa.Array:
    """Byte strings that lie end to end in ``data``."""
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data)])


def _is_plain(text: str) -> bool:
    return unicodedata.is_normalized("NFC", text) and not _ODD_CASE.search(text)


#: Letters whose lower case depends on their neighbours or is two characters.
_ODD_CASE = regex.compile("[\u03a3\u0130]")


@functools.lru_cache(maxsize=2)
def _words(spec: str) -> tuple[_Words, tuple[str, ...]]:
    words = _Words(spec)
    return words, tuple(t["content"] for t in json.loads(spec)["added_tokens"])


@functools.cache
def _unassigned() -> str:
    """A pattern of the characters that Python's tables do not know, whose case and kind it cannot tell."""
    unknown = np.array([unicodedata.category(chr(c)) == "Cn" for c in range(0x110000)])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], unknown, [False]]).astype(np.int8)))
    return "[" + "".join(f"\\x{{{a:X}}}-\\x{{{b - 1:X}}}" for a, b in edges.reshape(-1, 2).tolist()) + "]"


def _encode(texts: pa.Array, spec: str) -> list[np.ndarray]:
    """Ids of each text, as the tokenizers library gives them; texts that need all of the library go through it whole."""
    words, specials = _words(spec)
    data, ends = words(texts)
    found = [data[a:b].view("<u4") for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
    whole = pc.match_substring_regex(texts, _unassigned())
    for special in specials:
        whole = pc.or_(whole, pc.match_substring(texts, special))
    for row in np.flatnonzero(whole.to_numpy(zero_copy_only=False)).tolist():
        found[row] = np.array(words.full.encode(texts[row].as_py(), add_special_tokens=False).ids, "<u4")
    return found


def _queued(docs: DataFrame, vocabulary_file: str, end_id: int) -> DataFrame:
    """Ids of every document with its place in its source's queue, as far as its own partition tells it."""
    spec = _broadcast_file(docs, vocabulary_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, queued = TaskContext.get().partitionId(), {}
        for rows in text_slices(batches, "text", SLICE_BYTES):
            starts, sizes, ids = [], [], []
            for source, found in zip(rows.column("source").to_pylist(), _encode(rows.column("text"), spec.value)):
                starts.append(queued.get(source, 0))
                sizes.append(len(found) + 1)
                queued[source] = starts[-1] + sizes[-1]
                ids.append(np.append(found, np.uint32(end_id)).astype("<u4").tobytes())
            parts = pa.array([part] * len(ids), pa.int32())
            yield pa.record_batch(
                [rows.column("doc_id"), rows.column("source"), parts, pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "source", "part", "queue_start", "doc_tokens", "ids"],
            )

    return docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), "text").mapInArrow(
        run, "doc_id long, source string, part int, queue_start long, doc_tokens long, ids binary"
    )


def _cut(batches: Iterator[pa.RecordBatch], window: int, rest_start: int) -> Iterator[pa.RecordBatch]:
    """Cut documents at the ends of their source's cells; what fills no cell, at the ends of sequences."""
    names = ["doc_id", "source", "start", "length", "ids_crc32", "doc_tokens", "cell", "place"]
    for batch in batches:
        rows = []
        for doc, source, ids, at, full, rest in zip(*(batch.column(i).to_pylist() for i in range(6))):
            size, start = len(ids) // 4, 0
            while start < size:
                in_cell = at < full * CELL
                place = at % CELL if in_cell else rest_start + rest + at - full * CELL
                length = min(size - start, CELL - place if in_cell else window - place % window)
                crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                rows.append((doc, source, start, length, crc, size, at // CELL if in_cell else None, place))
                start, at = start + length, at + length
        if rows:
            kinds = [pa.int64(), pa.string(), *[pa.int64()] * 6]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def pack_documents(
    docs: DataFrame,
    vocabulary_file: str,
    window: int = 4096,
    end_id: int = 2,
    targets: dict[str, float] | None = None,
) -> DataFrame:
    """Pack the tokens of all documents into sequences of ``window`` tokens with the sources mixed evenly.

    Reads ``doc_id``, ``source`` and ``text``.  Every document is encoded and followed by
    ``end_id``; a null text counts as empty, a null source as the source ''.  ``targets`` gives
    sources their share of each window (together below 1); the others divide the rest by size,
    as all do without it.  A source that runs out leaves its share to the others.  A window holds
    each source's share up to one cell.

    One row per piece: ``doc_id``, ``start`` (ids of its document before it), ``length``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, and ``source``.  Every sequence is full but the last.
    """
    if window % CELL:
        raise ValueError(f"window must be a multiple of {CELL}")
    targets = targets or {}
    if sum(targets.values()) >= 1:
        raise ValueError("targets must sum to less than 1")
    queued = stored(_queued(docs, vocabulary_file, end_id), "packing-ids")

    parts = queued.groupBy("source", "part").agg(F.sum("doc_tokens").alias("tokens"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("part_start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    sources = parts.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    sources = sources.withColumns({"full": F.expr(f"tokens div {CELL}"), "rest": F.col("tokens") % CELL})
    # The rests line up behind the cells: sums within hash groups of sources, then over the groups.
    sources = stored(sources.withColumn("block", F.pmod(F.hash("source"), F.lit(4096))), "packing-sources")
    blocks = _starts(sources.groupBy("block").agg(F.sum("rest").alias("size")))
    inside = Window.partitionBy("block").orderBy("source").rowsBetween(Window.unboundedPreceding, -1)
    listed = F.col("source").isin(*targets) if targets else F.lit(False)
    totals = sources.agg(F.sum("full"), F.sum(F.when(~listed, F.col("full")))).first()
    cells, open_cells = totals[0] or 0, totals[1] or 0
    share = (1 - sum(targets.values())) * F.col("full") / F.lit(max(open_cells, 1))
    for source, target in targets.items():
        share = F.when(F.col("source") == source, F.lit(float(target))).otherwise(share)
    sources = sources.join(blocks, "block").select(
        "source",
        "full",
        share.alias("share"),
        (F.col("block_start") + F.coalesce(F.sum("rest").over(inside), F.lit(0))).alias("rest_place"),
    )
    places = stored(parts.join(sources, "source").select("source", "part", "part_start", "full", "rest_place", "share"), "packing-places")

    pieces = queued.join(places, ["source", "part"]).select(
        "doc_id", "source", "ids", (F.col("part_start") + F.col("queue_start")).alias("at"), "full", "rest_place"
    )
    pieces = stored(
        pieces.mapInArrow(
            lambda batches: _cut(batches, window, cells * CELL),
            "doc_id long, source string, start long, length long, ids_crc32 long, doc_tokens long, cell long, place long",
        ),
        "packing-pieces",
    )
    return _ordered(pieces, places.select("source", "share").distinct(), window)


def _starts(sizes: DataFrame) -> DataFrame:
    """Running start of each block, from one row per block."""
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("block_start"))


def _ordered(pieces: DataFrame, shares: DataFrame, window: int) -> DataFrame:
    """Give every cell its place: cells in the order in which their sources' credit covers them."""
    served = pieces.where("cell is not null and place = 0").join(shares, "source")
    served = served.select("source", "cell", ((F.col("cell") + 0.5) / F.col("share")).alias("moment"))
    served = served.withColumn("block", F.floor(F.col("moment") / BLOCK))
    blocks = _starts(served.groupBy("block").agg(F.count("*").alias("size")))
    number = F.row_number().over(Window.partitionBy("block").orderBy("moment", "source")) - 1
    served = served.withColumn("number", number).join(blocks, "block")
    served = served.select("source", "cell", ((F.col("block_start") + F.col("number")) * CELL).alias("cell_start"))
    position = F.coalesce(F.col("cell_start"), F.lit(0)) + F.col("place")
    return pieces.join(served, ["source", "cell"], "left").select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        F.floor(position / window).alias("sequence_id"),
        (position % window).alias("offset"),
        "source",
    )
