"""Repeated lines, equal or a few edits apart, found by a join on segments.

A line within ``edits`` edits of another still holds one of its ``edits`` + 1 segments unchanged, and
nearly in place.  Lines of 40 characters or more are filed under their segments, and every line looks up the pieces of
its own text that could be such a segment of an equally long or slightly shorter line.  Lines
that meet are compared by edit distance.  Shorter lines count as repeated only if they are equal.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from starloom.llm.components import components, root
from starloom.llm.near_documents import HELD_IDS
from starloom.llm.scratch import stored
from starloom.llm.subwords import text_slices

#: Shorter lines are compared for equality alone: a few edits make another heading, item or number of them.
MIN_CHARS = 40
#: Filed lines, and lines that look for them, that are compared in one cell, and the characters of each side.
CELL, CELL_CHARS = 500, 4_000_000


def line_id(line: str) -> int:
    return int.from_bytes(hashlib.blake2b(line.encode(), digest_size=8).digest(), signed=True)


def pieces(line: str, edits: int) -> Iterator[tuple[int, bool]]:
    """Keys of a line: of its own segments, and of pieces that may be segments of lines up to ``edits`` shorter.

    A piece is worth a look only if the text before it and the text behind it can both be
    aligned with what surrounds the segment in no more than ``edits`` edits altogether.
    """
    size, parts = len(line), edits + 1
    for shorter in range(edits + 1):
        other, start = size - shorter, 0
        for part in range(parts):
            length = other // parts + (part >= parts - other % parts)
            low = max(0, start - part, start + shorter - (edits - part))
            high = min(size - length, start + part, start + shorter + (edits - part))
            for at in range(low, high + 1):
                own = not shorter and at == start
                yield xxh3_64_intdigest(f"{other} {part} {line[at : at + length]}") - (1 << 63), own
            start += length


def sketches(lines: list[str]) -> np.ndarray:
    """For each line 64 parities of the counts of neighbouring characters; an edit changes at most four."""
    chars = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(lines)), np.fromiter(map(len, lines), np.int64, len(lines)))
    pairs = (chars[:-1] * np.uint64(0x9E3779B97F4A7C15) + chars[1:] * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(58)
    inside = owner[1:] == owner[:-1]
    counts = np.bincount(owner[1:][inside] * 64 + pairs[inside].astype(np.int64), minlength=64 * len(lines))
    return np.packbits((counts & 1).astype(np.uint8).reshape(-1, 64), axis=1).view(np.int64).ravel()


def within_edits(a: str, b: str, edits: int) -> bool:
    """Whether ``a`` and ``b`` are at most ``edits`` edits apart.

    A column of the distance table is kept as two bit vectors of its rises and falls, and only
    for the band of rows within ``edits`` of the diagonal.
    """
    if len(a) < len(b):
        a, b = b, a
    extra = len(a) - len(b)
    if extra > edits:
        return False
    width, middle = 2 * edits + 1, 1 << edits
    mask = (1 << width) - 1
    # Bit i of a column stands for the row that lies i - edits below the diagonal.
    rises, falls, distance = mask & ~(middle - 1), 0, 0
    for j, char in enumerate(b):
        equal = 0
        for i in range(max(0, edits - j), min(width, len(a) - j + edits)):
            if a[j + i - edits] == char:
                equal |= 1 << i
        still = (((equal & rises) + rises) ^ rises) | equal | falls
        up, down = falls | ~(still | rises) & mask, still & rises
        distance += not still & middle
        rises, falls = (down | ~(still >> 1 | up)) & mask, still >> 1 & up
    below = ((1 << extra) - 1) << edits
    return distance + (rises & below).bit_count() - (falls & below).bit_count() <= edits


def _lines(text: str) -> Iterator[tuple[int, str]]:
    for number, line in enumerate(text.split("\n")):
        if line.strip(" \t\n\v\f\r"):
            yield number, line


def _keys(batches: Iterator[pa.RecordBatch], edits: int) -> Iterator[pa.RecordBatch]:
    """Where lines stand (``doc_id``, ``mark`` of the text, ``number``), and the keys under which they are filed (``own``) or looked up.

    Each key carries a sketch of its line, which tells most pairs apart without their texts.
    """
    names = ["key", "line", "own", "sketch", "doc_id", "mark", "number"]
    for part in text_slices(batches, "text", 4 << 20):
        docs, marks, numbers, ids, lines = [], [], [], [], {}
        for doc, mark, text in zip(*(part.column(name).to_pylist() for name in ("doc_id", "mark", "text"))):
            for number, line in _lines(text):
                docs.append(doc)
                marks.append(mark)
                numbers.append(number)
                ids.append(line_id(line))
                lines[ids[-1]] = line
        if not lines:
            continue
        nothing = lambda n, kind: pa.nulls(n, kind)
        n = len(ids)
        places = [nothing(n, pa.int64()), pa.array(ids, pa.int64()), nothing(n, pa.bool_()), nothing(n, pa.int64()), pa.array(docs, pa.int64()), pa.array(marks, pa.int64()), pa.array(numbers, pa.int32())]
        yield pa.record_batch(places, names)
        lines = {i: line for i, line in lines.items() if len(line) >= MIN_CHARS}
        if not lines:
            continue
        keys, sizes, own = [], [], []
        for line in lines.values():
            found: dict[int, bool] = {}
            for key, is_own in pieces(line, edits):
                found[key] = is_own or found.get(key, False)
            keys += found
            own += found.values()
            sizes.append(len(found))
        columns = [np.array(keys, np.int64), np.repeat(np.array(list(lines), np.int64), sizes)]
        columns += [np.array(own, bool), np.repeat(sketches(list(lines.values())), sizes)]
        n = len(keys)
        yield pa.record_batch([*map(pa.array, columns), nothing(n, pa.int64()), nothing(n, pa.int64()), nothing(n, pa.int32())], names)


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key, filed lines first, those whose key brings lines together, with the first filed line.

    Keys at both ends of a partition may go on in the next one and are kept as well.
    """
    held, hub, edge = None, None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()[0]
        key, line, own, marks = (rows.column(i).to_numpy(zero_copy_only=False) for i in range(4))
        edge = key[0] if edge is None else edge
        new = np.concatenate([[held is None], key[1:] != key[:-1]])
        start = np.maximum.accumulate(np.where(new, np.arange(len(key)), -1))
        filed, hub_line, hub_mark = (
            np.where(start >= 0, x[start.clip(0)], before) for x, before in zip((own, line, marks), hub or (False, 0, 0))
        )
        keep = (filed & (~new | np.append(~new[1:], False))) | (key == edge)
        held, hub = rows.slice(len(key) - 1), (bool(filed[-1]), int(hub_line[-1]), int(hub_mark[-1]))
        keep[-1] = False
        rows = rows.append_column("hub", pa.array(hub_line)).append_column("hub_sketch", pa.array(hub_mark))
        yield rows.filter(pa.array(keep))
    if held is not None:
        yield held.append_column("hub", pa.array([hub[1]])).append_column("hub_sketch", pa.array([hub[2]]))


def _texts(docs: DataFrame, places: DataFrame, lines: DataFrame) -> DataFrame:
    """The text of each of ``lines``, read at one of its places: ``line``, ``text``."""
    wanted = places.join(lines.distinct(), "line", "left_semi")
    wanted = wanted.groupBy("line").agg(F.min(F.struct("doc_id", "mark", "number")).alias("at"))
    wanted = wanted.groupBy("at.doc_id", "at.mark").agg(F.collect_list("at.number").alias("numbers"))
    wanted = stored(wanted, "line-wanted")
    if wanted.count() <= HELD_IDS // 10:
        wanted = F.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, numbers in zip(batch.column("text").to_pylist(), batch.column("numbers").to_pylist()):
                own = text.split("\n")
                found += [own[number] for number in numbers]
            yield pa.record_batch([pa.array([line_id(x) for x in found], pa.int64()), pa.array(found, pa.string())], ["line", "text"])

    found = docs.join(wanted, ["doc_id", "mark"]).select("text", "numbers").mapInArrow(run, "line long, text string")
    # Equal rows of documents give their lines twice.
    return stored(found.dropDuplicates(["line"]), "line-texts")


def _near(docs: DataFrame, places: DataFrame, pairs: DataFrame, edits: int) -> DataFrame:
    """Those of the pairs of lines ``a``, ``b`` that are within ``edits`` edits, compared on their texts."""
    pairs = stored(pairs.distinct(), "line-pairs")
    lines = _texts(docs, places, pairs.select(F.col("a").alias("line")).union(pairs.select("b")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [within_edits(a, b, edits) for a, b in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist())]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    both = pairs.join(lines.toDF("a", "x"), "a").join(lines.toDF("b", "y"), "b").select("a", "b", "x", "y")
    return stored(both.mapInArrow(compare, "a long, b long"), "line-links")


def _joining(cell: list[tuple[bool, int, int, int, str]], edits: int) -> Iterator[tuple[int, int]]:
    """Links between the lines of a cell that join groups still apart, so fewer than the cell has lines."""
    filed = [row[1:] for row in cell if not row[0]]
    marks = np.array([row[2] for row in filed], np.int64)
    above: dict[int, int] = {}
    for asks, line, component, sketch, text in cell:
        for i in np.flatnonzero(np.bitwise_count((marks ^ sketch).view(np.uint64)) <= 4 * edits).tolist() if asks else ():
            other, other_component, _, other_text = filed[i]
            a, b = root(above, component), root(above, other_component)
            if a != b and within_edits(text, other_text, edits):
                above[a] = b
                yield line, other


def _compared(docs: DataFrame, places: DataFrame, rows: DataFrame, edits: int) -> DataFrame:
    """Links between lines that share a key and are still apart: ``a``, ``b``.

    A key of many lines is dealt out in cells of some filed lines and some lines that look for
    them, so that neither side gathers in one task and no pair is written out.
    """
    lines = _texts(docs, places, rows.select("line"))
    rows = stored(rows.join(lines.select("line", F.char_length("text").alias("chars")), "line"), "line-apart")
    cells = lambda own: F.ceil(F.greatest(F.count(F.when(own, 1)) / CELL, F.sum(F.when(own, F.col("chars"))) / CELL_CHARS))
    sizes = rows.groupBy("key").agg(cells(F.col("own")).alias("rows"), cells(F.lit(True)).alias("columns")).where("rows > 0")
    place = lambda n: F.pmod(F.xxhash64("line"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    rows = rows.join(sizes, "key")
    kept = ["line", "component", "sketch"]
    plan = rows.where("own").select("key", place("rows").alias("row"), every("columns").alias("column"), F.lit(False).alias("asks"), *kept)
    plan = plan.union(rows.select("key", every("rows").alias("row"), place("columns").alias("column"), F.lit(True).alias("asks"), *kept))
    names = ["key", "row", "column"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        cells = itertools.groupby(found, key=lambda row: row[:3])
        links = itertools.chain.from_iterable(_joining([row[3:] for row in cell], edits) for _, cell in cells)
        while part := list(itertools.islice(links, 10_000)):
            yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*part)], ["a", "b"])

    found = plan.join(lines, "line").select(*names, "asks", *kept, "text").repartition(*names).sortWithinPartitions(*names)
    return stored(found.mapInArrow(run, "a long, b long"), "line-links")


def repeated_lines(docs: DataFrame, edits: int = 2) -> DataFrame:
    """Every line that repeats an earlier one up to ``edits`` edits: ``doc_id``, ``mark`` and ``number`` (from 0).

    ``mark`` is a hash of the whole text, which tells different texts of one id apart; equal rows are treated alike.

    Lines end at line feeds; those under 40 characters must be equal, and blank ones stay.  Links carry over: lines
    are alike if a chain of such lines joins them, and the first of them, by ``doc_id`` and
    place, stays.  Lines are told apart by 64-bit hashes.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("mark"), "text")
    schema = "key long, line long, own boolean, sketch long"
    found = docs.mapInArrow(lambda batches: _keys(batches, edits), schema + ", doc_id long, mark long, number int")
    found = stored(found, "line-keys")
    places = found.where("number is not null").select("doc_id", "mark", "number", "line")
    keys = found.where("number is null").select("key", "line", "own", "sketch")
    # By range over the line as well, so that a segment of very many lines is dealt to several tasks.
    order = [F.col("key"), F.col("own").desc(), F.col("line")]
    keys = keys.repartitionByRange(*order).sortWithinPartitions(*order)
    met = stored(keys.mapInArrow(_met, schema + ", hub long, hub_sketch long"), "line-met").distinct()
    close = F.bit_count(F.col("sketch").bitwiseXOR(F.col("other_sketch"))) <= 4 * edits
    stars = met.withColumnRenamed("hub_sketch", "other_sketch").where((F.col("line") != F.col("hub")) & close)
    links = _near(docs, places, stars.select(F.col("line").alias("a"), F.col("hub").alias("b")), edits)

    # What stars have not joined: filed lines and lookups under one key that are still apart.
    groups = components(links).withColumnRenamed("id", "line")
    rows = met.select("key", "line", "own", "sketch").join(groups, "line", "left")
    rows = rows.withColumn("component", F.coalesce("component", "line"))
    mixed = rows.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    rows = stored(rows.join(mixed.where("low <> high").select("key"), "key"), "line-rest")
    more = _compared(docs, places, rows, edits)

    groups = components(links.union(more)).withColumnRenamed("id", "line")
    firsts = places.groupBy("line").agg(F.min(F.struct("doc_id", "mark", "number")).alias("first"), F.count("*").alias("count"))
    firsts = firsts.join(groups, "line", "left").withColumn("component", F.coalesce("component", "line"))
    kept = firsts.groupBy("component").agg(F.min("first").alias("kept"), F.sum("count").alias("total")).where("total > 1")
    found = places.join(firsts.join(kept, "component").select("line", "kept"), "line")
    return found.where(F.struct("doc_id", "mark", "number") != F.col("kept")).select("doc_id", "mark", "number")


def lines_removed(docs: DataFrame, edits: int = 2) -> DataFrame:
    """All columns of ``docs`` with repeated lines taken out of ``text``, and ``removed_lines``, their numbers.

    Null texts stay null; a text may become empty.  Of different texts under one id each keeps what is
    its own.  A column of ``docs`` that is called ``removed_lines`` is replaced.
    """
    repeated = repeated_lines(docs, edits).groupBy("doc_id", F.col("mark").alias("_mark"))
    repeated = repeated.agg(F.array_sort(F.collect_set("number")).alias("removed_lines"))
    rows = docs.drop("removed_lines").withColumn("_mark", F.xxhash64("text")).join(repeated, ["doc_id", "_mark"], "left").drop("_mark")
    lines = F.expr("filter(split(text, '\\n'), (line, i) -> not array_contains(removed_lines, i))")
    text = F.when(F.col("removed_lines").isNull(), F.col("text")).otherwise(F.array_join(lines, "\n"))
    return rows.withColumns({"text": text, "removed_lines": F.coalesce("removed_lines", F.array().cast("array<int>"))})
