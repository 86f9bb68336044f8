"""Removing passages that repeat anywhere in the corpus, down to the byte.

Every string of ``length`` bytes contains an anchor: the 32-byte gram of smallest hash in it.
Equal strings have equal anchors at equal places, so consecutive strings with one anchor form
a segment, and segments are compared only under the same anchor.  Of equal segments the first
stays.  Different segments around one anchor can still share strings: a suffix array, sorted
shallow by multikey steps and deep by blind tries, in both directions from the anchor, tells for
each string of each segment which others equal it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_128_digest

from starloom.llm.scratch import stored
from starloom.llm.shingles import _VALUES, SLICE_BYTES, _powers, mixed, text_bytes
from starloom.llm.subwords import text_slices

GRAM = 32
#: Bytes that the multikey steps sort by before blind tries take over.
SHALLOW = 64
#: Segments sorted together, of any anchors.
CHUNK = 100_000
#: Segments of one anchor that are compared at once; an anchor with more is dealt out in slices.
CROWD = 5_000
#: What tells texts apart: their id, and a hash of the text for ids that occur more than once.
_TEXT = ["doc_id", "version"]


def segments(texts: pa.Array, length: int) -> dict[str, np.ndarray]:
    """Cut texts into segments: row, first byte, strings in it, anchor's place behind the first byte, and two hashes."""
    data, ends = text_bytes(texts)
    empty = np.zeros(0, np.int64)
    if len(data) < length:
        return dict.fromkeys(["row", "start", "strings", "anchor", "key", "mark"], empty)
    up, down = _powers(max(1 << 21, 1 << int(len(data)).bit_length()))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_VALUES[data] * up[: len(data)], dtype=np.uint64)])
    least = mixed((sums[GRAM:] - sums[:-GRAM]) * down[: len(data) - GRAM + 1])
    at = np.arange(len(least), dtype=np.int32)
    grams, span = length - GRAM + 1, 1
    while span < grams:
        step = min(span, grams - span)
        later = least[step:] < least[:-step]
        at = np.where(later, at[step:], at[:-step])
        least = np.where(later, least[step:], least[:-step])
        span += step
    row = np.repeat(np.arange(len(ends) - 1, dtype=np.int32), np.diff(ends))[: len(least)]
    inside = np.arange(length, length + len(least)) <= ends[1:][row]
    new = inside & np.concatenate([[True], (at[1:] != at[:-1]) | (row[1:] != row[:-1])])
    starts = np.flatnonzero(new)
    strings = np.add.reduceat(inside.astype(np.int64), starts) if len(starts) else empty
    mark = (sums[starts + strings + length - 1] - sums[starts]) * down[starts] + strings.astype(np.uint64)
    return {
        "row": row[starts],
        "start": starts - ends[row[starts]],
        "strings": strings,
        "anchor": at[starts] - starts,
        "key": least[starts].view(np.int64),
        "mark": mixed(mark).view(np.int64),
    }


def _segments(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    names = ["key", "mark", *_TEXT, "start", "strings", "anchor"]
    for part in text_slices(batches, "text", SLICE_BYTES):
        found = segments(part.column("text"), length)
        own = [part.column(name).take(pa.array(found["row"])) for name in _TEXT]
        small = [pa.array(found[n].astype(np.int32)) for n in ("start", "strings", "anchor")]
        yield pa.record_batch([pa.array(found["key"]), pa.array(found["mark"]), *own, *small], names)


def _sifted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tell later copies of segments (``copy``) from first ones whose anchor has other segments too; drop the rest.

    Rows come sorted by anchor, segment and place.  An anchor at either end of a partition may
    go on in the next one, so its first segments are kept.  Rows that are equal altogether stem
    from repeated documents and are no copies of each other.
    """
    held, held_kept, edge = None, False, None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()[0]
        key, mark = (rows.column(i).to_numpy() for i in (0, 1))
        edge = key[0] if edge is None else edge
        first = np.concatenate([[True], (key[1:] != key[:-1]) | (mark[1:] != mark[:-1])])
        places = np.flatnonzero(first)
        same = key[places[1:]] == key[places[:-1]]
        kept = np.append(same, False) | np.concatenate([[held_kept], same]) | (key[places] == edge)
        # The last first segment waits for the next batch to show whether its anchor goes on.
        last = places[-1]
        held, held_kept = rows.slice(last, 1), bool(kept[-1])
        origin = places[np.cumsum(first) - 1]
        spot = [rows.column(i).fill_null(-1).to_numpy() for i in (2, 3, 4)]
        wanted = ~first & np.any([x != x[origin] for x in spot], axis=0)
        wanted[places[:-1][kept[:-1]]] = True
        yield rows.append_column("copy", pa.array(~first)).filter(pa.array(wanted))
    if held is not None:
        yield held.append_column("copy", pa.array([False]))


def _in_trie(strings: list[bytes]) -> list[int]:
    """Order of strings by a blind trie, whose nodes hold only where strings part and by which byte."""
    root: list = [0]  # a leaf is [i, ...of equal strings]; a node is (depth, {byte: child})
    width = max(map(len, strings))
    for i in range(1, len(strings)):
        node, text = root, strings[i]
        while isinstance(node, tuple):
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        other = strings[node[0]]
        if text == other:
            node.append(i)
            continue
        differ = int.from_bytes(text) ^ int.from_bytes(other)
        depth = width - (differ.bit_length() + 7) // 8
        parent, node = None, root
        while isinstance(node, tuple) and node[0] < depth:
            parent, node = node, node[1][text[node[0]]]
        if isinstance(node, tuple) and node[0] == depth:
            node[1][text[depth]] = [i]
            continue
        split = (depth, {other[depth]: node, text[depth]: [i]})
        if parent is None:
            root = split
        else:
            parent[1][text[parent[0]]] = split
    order, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        if isinstance(node, tuple):
            waiting += [node[1][b] for b in sorted(node[1], reverse=True)]
        else:
            order += node
    return order


def suffix_order(texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of equally long byte strings (rows), and how many bytes each shares with the one before it."""
    words = np.ascontiguousarray(texts[:, :SHALLOW]).view(">u8")
    order = np.arange(len(texts))
    groups = np.zeros(len(texts), np.int64)
    open_rows = np.arange(len(texts))
    for step in range(words.shape[1]):
        # Multikey step: the groups that are still tied part by their next eight bytes.
        inner = np.lexsort((words[order[open_rows], step], groups[open_rows]))
        order[open_rows] = order[open_rows][inner]
        word = words[order[open_rows], step]
        change = np.concatenate([[True], (word[1:] != word[:-1]) | (groups[open_rows][1:] != groups[open_rows][:-1])])
        groups[open_rows] = open_rows[np.maximum.accumulate(np.where(change, np.arange(len(word)), 0))]
        tied = ~change | np.append(~change[1:], False)
        open_rows = open_rows[tied]
        if not len(open_rows):
            break
    if len(open_rows):
        bounds = np.flatnonzero(np.diff(groups[open_rows], prepend=-1, append=-1))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            rows = open_rows[a:b]
            members = order[rows]
            order[rows] = members[_in_trie([x.tobytes() for x in texts[members]])]
    differ = texts[order[1:]] != texts[order[:-1]]
    shared = np.where(differ.any(1), differ.argmax(1), texts.shape[1])
    return order, np.concatenate([[0], shared])


def repeated_strings(found: dict[str, np.ndarray], raw: list[bytes], length: int) -> np.ndarray:
    """Which strings of which segments also occur in an earlier segment: a row per segment, a column per string's distance to the anchor."""
    n, reach = len(raw), length - GRAM
    right, left = np.zeros((n, length + 4), np.uint8), np.zeros((n, reach + 4), np.uint8)
    for i, (text, anchor) in enumerate(zip(raw, found["anchor"].tolist())):
        after, before = text[anchor : anchor + length], text[:anchor][::-1]
        right[i, : len(after)] = np.frombuffer(after, np.uint8)
        left[i, : len(before)] = np.frombuffer(before, np.uint8)
    classes = []
    for texts in (right, left):
        order, shared = suffix_order(texts)
        place = np.empty(n, np.int64)
        place[order] = np.arange(n)
        classes.append((place, shared))
    age = np.empty(n, np.int64)
    age[np.lexsort((found["start"], found["doc_id"]))] = np.arange(n)
    again = np.zeros((n, reach + 1), bool)
    last = found["anchor"] - found["strings"] + 1
    for distance in range(reach + 1):
        rows = np.flatnonzero((distance <= found["anchor"]) & (distance >= last))
        if len(rows) < 2:
            continue
        # Strings at one distance are equal if the bytes on both sides of the anchor are.
        (place, shared), (back, back_shared) = classes
        same = np.cumsum(shared < length - distance)[place[rows]] * (n + 1) + np.cumsum(back_shared < distance)[back[rows]]
        order = np.lexsort((age[rows], same))
        again[rows[order[1:]], distance] = same[order[1:]] == same[order[:-1]]
    return again


def _compared(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Byte ranges that repeat, from segments sorted by anchor and place.

    Of an anchor's slice, the strings that are first in it come out one by one, with a hash (``string``).
    """
    waiting: list[pa.RecordBatch] = []

    def work(table: pa.Table) -> pa.RecordBatch:
        names = [*_TEXT, "start", "strings", "anchor"]
        spot = np.stack([table.column(name).to_numpy() for name in ("key", *_TEXT, "start")])
        table = table.filter(pa.array(np.append(True, (spot[:, 1:] != spot[:, :-1]).any(0))))
        found = {name: table.column(name).to_numpy().astype(np.int64) for name in names}
        raw = table.column("raw").to_pylist()
        again = repeated_strings(found, raw, length)
        segment, distance = np.nonzero(again)
        start = found["start"][segment] + found["anchor"][segment] - distance
        # Strings that follow each other join into one range.
        order = np.lexsort((start, segment))
        segment, start = segment[order], start[order]
        new = np.ones(len(start), bool)
        new[1:] = (segment[1:] != segment[:-1]) | (start[1:] != start[:-1] + 1)
        last = np.append(new[1:], True)[: len(start)]
        ranges = segment[new], start[new], start[last] + length

        sliced = table.column("sliced").to_numpy()[:, None]
        distance, anchor = np.arange(again.shape[1]), found["anchor"][:, None]
        inside = (distance <= anchor) & (distance > anchor - found["strings"][:, None])
        segment, distance = np.nonzero(sliced & inside & ~again)
        at = found["anchor"][segment] - distance
        strings = [xxh3_128_digest(raw[i][a : a + length]) for i, a in zip(segment.tolist(), at.tolist())]
        start = found["start"][segment] + at
        segment, start, stop = (np.concatenate(x) for x in zip(ranges, (segment, start, start + length)))
        columns = [found["doc_id"][segment], found["version"][segment].astype(np.int32), start, stop]
        strings = pa.array([None] * len(ranges[0]) + strings, pa.binary())
        return pa.record_batch([*map(pa.array, columns), strings], [*_TEXT, "start", "stop", "string"])

    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= CHUNK:
            table = pa.Table.from_batches(waiting)
            key = table.column("key").to_numpy()
            cut = int(np.searchsorted(key, key[-1]))
            if cut:
                yield work(table.slice(0, cut))
            waiting = table.slice(cut).combine_chunks().to_batches()
    if sum(b.num_rows for b in waiting):
        yield work(pa.Table.from_batches(waiting))


def repeated_ranges(docs: DataFrame, length: int = 100) -> DataFrame:
    """Byte ranges covered by strings of ``length`` bytes that also start earlier: ``doc_id``, ``version``, ``start``, ``stop``.

    Earlier means a smaller ``doc_id``, or an earlier place in the same text.  Ranges may touch or
    overlap.  Different texts under one ``doc_id`` are told apart by ``version``, a hash of the text.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    texts = docs.where("doc_id is not null").select("doc_id", F.hash("text").alias("version"), "text")
    schema = "key long, mark long, doc_id long, version int, start int, strings int, anchor int"
    found = texts.mapInArrow(lambda batches: _segments(batches, length), schema)
    # By range over all columns, so that a passage of very many documents is dealt to several tasks.
    order = ["key", "mark", *_TEXT, "start"]
    found = found.repartitionByRange(*order).sortWithinPartitions(*order)
    found = stored(found.mapInArrow(_sifted, schema + ", copy boolean"), "repeat-segments")
    stop = (F.col("start") + F.col("strings") + length - 1).cast("long")
    copies = found.where("copy").select(*_TEXT, F.col("start").cast("long"), stop.alias("stop"))

    firsts = found.where("not copy")
    slices = firsts.groupBy("key").count().where(F.col("count") > CROWD)
    slices = stored(slices.select("key", F.ceil(F.col("count") / CROWD).alias("slices")), "repeat-slices")
    firsts = firsts.groupBy(*_TEXT).agg(F.collect_list(F.struct("key", "start", "strings", "anchor")).alias("segments"))
    cut_schema = "key long, doc_id long, version int, start int, strings int, anchor int, raw binary"
    names = ["key", *_TEXT, "start", "strings", "anchor", "raw"]
    kinds = [pa.int64(), pa.int64(), *[pa.int32()] * 4, pa.binary()]

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, version, text, own in zip(*(batch.column(i).to_pylist() for i in range(4))):
                data = text.encode()
                rows = [
                    (s["key"], doc, version, s["start"], s["strings"], s["anchor"], data[s["start"] : s["start"] + s["strings"] + length - 1])
                    for s in own
                ]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    raw = texts.join(firsts, _TEXT).select(*_TEXT, "text", "segments").mapInArrow(cut_out, cut_schema)
    raw = raw.join(slices, "key", "left").withColumn("sliced", F.col("slices").isNotNull())
    part = F.xxhash64("key", F.pmod(F.xxhash64(*_TEXT, "start"), F.col("slices")))
    raw = raw.withColumn("key", F.when(F.col("sliced"), part).otherwise(F.col("key"))).drop("slices")
    raw = raw.repartition("key").sortWithinPartitions("key", *_TEXT, "start")
    compared = raw.mapInArrow(
        lambda batches: _compared(batches, length), "doc_id long, version int, start long, stop long, string binary"
    )
    compared = stored(compared, "repeat-ranges")
    # A string is first in each slice at most once, so few rows share one.
    age = F.row_number().over(Window.partitionBy("string").orderBy(*_TEXT, "start"))
    later = compared.where("string is not null").withColumn("age", age).where("age > 1")
    return copies.union(compared.where("string is null").drop("string")).union(later.drop("string", "age"))


def _without_repeats(docs: DataFrame, length: int, carried: list[str]) -> DataFrame:
    """The measures and the text left of every document, with its columns ``carried`` in one."""
    ranges = repeated_ranges(docs, length).groupBy(*_TEXT).agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("ranges"))
    rows = docs.select(F.struct(*carried).alias("carried"), "doc_id", F.hash("text").alias("version"), "text")
    rows = rows.join(ranges, _TEXT, "left").select("carried", "text", "ranges")
    names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            rows = []
            for text, ranges in zip(part.column("text").to_pylist(), part.column("ranges").to_pylist()):
                data, kept, at, spans = text.encode(), [], 0, 0
                for r in ranges or ():
                    if r["start"] > at or not spans:
                        kept.append(data[at : r["start"]])
                        spans += 1
                    at = max(at, r["stop"])
                left = b"".join([*kept, data[at:]])
                rows.append((len(data), len(data) - len(left), spans, hashlib.sha256(left).hexdigest(), left.decode("utf-8", "ignore")))
            kinds = [*[pa.int64()] * 3, pa.string(), pa.string()]
            yield pa.record_batch([part.column("carried"), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))], ["carried", *names])

    schema = T.StructType([rows.schema["carried"], *(T.StructField(n, T.LongType()) for n in names[:3])])
    for name in names[3:]:
        schema = schema.add(name, T.StringType())
    return rows.mapInArrow(run, schema)


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Every document without its repeated bytes.

    Reads ``doc_id`` and ``text`` (null: empty).  Columns: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs
    removed), ``kept_sha256`` (of the remaining bytes), ``kept_text``.  A range's end inside a
    character leaves broken UTF-8, which ``kept_text`` leaves out.  Rows that are equal in both
    columns count as one document and get the same result; a document
    without an id stays whole and takes nothing from others.
    """
    return _without_repeats(docs, length, ["doc_id"]).select("carried.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text")


def passages_removed(docs: DataFrame, length: int = 100) -> DataFrame:
    """All columns of ``docs`` with repeated bytes taken out of ``text``, as ``remove_repeats`` does; a null text becomes empty."""
    found = _without_repeats(docs, length, [c for c in docs.columns if c != "text"])
    return found.select(*(F.col("kept_text" if c == "text" else f"carried.`{c}`").alias(c) for c in docs.columns))
