"""Near-equal documents by Jaccard similarity of word shingles, joined exactly through groups.

Two documents of similarity s share at least s of the larger set, so in any fixed order of all
shingles some of the first ones of both sets are equal.  These first shingles form a
token-group matrix: documents already linked, and those that share many first shingles with the
same hub, make up a group, a group holds the union of its members' first shingles, and a document
is compared with a group's members only if it shares enough of the union.  Copies and links to
hubs are settled before, so neither step writes out all pairs of a group.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import components, root
from starloom.llm.scratch import stored
from starloom.llm.shingles import SLICE_BYTES, shingle_sets
from starloom.llm.subwords import text_slices

#: Shingles that a task counts at once, and from how many documents on a shingle is frequent.
COUNTED, FREQUENT = 4_000_000, 6
#: Identifiers that every executor may hold at once (16 MB, with counts 24 MB); more are joined by a shuffle.
HELD_IDS = 2_000_000
#: Members, and askers, of a group that are compared in one cell, and the shingles of each side.
CELL, CELL_SHINGLES = 500, 1_000_000


def _frequent(docs: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that many documents hold, and how many; they come last in the order of shingles, the rarest first.

    All documents are counted, but a task passes on only what two of its own documents share, since
    frequent shingles meet somewhere.  The order decides how much is compared, never the result, so
    of more than ``HELD_IDS`` frequent shingles the most frequent ones will do.
    """

    def repeated(sets: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(sets), return_counts=True)
        found, counts = found[counts > 1].view(np.int64), counts[counts > 1]
        return pa.record_batch([pa.array(found), pa.array(counts)], ["shingle", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in text_slices(batches, "text", SLICE_BYTES):
            sets = shingle_sets(part.column("text"), width)
            held, size = held + sets, size + sum(map(len, sets))
            if size >= COUNTED:
                yield repeated(held)
                held, size = [], 0
        if held:
            yield repeated(held)

    counts = docs.select("text").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    counts = stored(counts.where(F.col("n") >= FREQUENT), "near-frequent")
    least, total = FREQUENT, 0
    for n, shingles in sorted(counts.groupBy("n").count().collect(), reverse=True):
        total += shingles
        if total > HELD_IDS:
            least = n + 1
            break
    found = counts.where(F.col("n") >= least).select("shingle", F.least("n", F.lit(2**31 - 1)).cast("int")).toArrow()
    shingles, n = found.column(0).to_numpy().astype(np.int64).view(np.uint64), found.column(1).to_numpy()
    order = np.argsort(shingles)
    return shingles[order], n[order].astype(np.int32)


def _profiles(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: the size of its set, a fingerprint of the set, and its first shingles."""
    last = docs.sparkSession.sparkContext.broadcast(_frequent(docs, width))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, holders = last.value
        for part in text_slices(batches, "text", SLICE_BYTES):
            sets = shingle_sets(part.column("text"), width)
            firsts = []
            for found in sets:
                n = len(found)
                n_first = n + (percent * n) // -100 + 1 + n // 25
                if len(known):
                    place = np.searchsorted(known, found).clip(max=len(known) - 1)
                    found = found[np.argsort(np.where(known[place] == found, holders[place], 0), kind="stable")]
                firsts.append((found[:n_first] >> np.uint64(32)).astype(np.uint32).view(np.int32))
            marks = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
            sizes = pa.array([len(s) for s in sets], pa.int64())
            columns = [part.column("doc_id"), sizes, pa.array(marks, pa.binary()), pa.array(firsts, pa.list_(pa.int32()))]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "mark", "firsts"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, mark binary, firsts array<int>")


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by shingle, those whose shingle another row holds.

    The shingles at both ends of a partition may go on in the next one and are kept as well.
    """
    held, held_kept, edge = None, False, None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()[0]
        token = rows.column(0).to_numpy()
        edge = token[0] if edge is None else edge
        same = token[1:] == token[:-1]
        keep = np.append(same, False) | np.concatenate([[held_kept], same]) | (token == edge)
        # The last row waits for the next batch to show whether its shingle goes on.
        held, held_kept = rows.slice(len(token) - 1), bool(keep[-1])
        yield rows.slice(0, len(token) - 1).filter(pa.array(keep[:-1]))
    if held is not None:
        yield held


def _hubs(shared: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of a document and the hub of a shingle that it holds, their sizes, and the first shingles in ``common``.

    A shingle's hub is the document that shares most with others: of many near copies, the
    text they all stem from, to which each is closer than to its siblings.  Documents that share
    too few first shingles with a hub are left out; a hub is paired with itself as well.
    """
    sizes = shared.groupBy("token").agg(F.count("*").alias("holders"))
    ties = shared.join(sizes.where("holders > 1"), "token")
    central = ties.groupBy("doc_id").agg(F.sum("holders").alias("weight"))
    ties = stored(ties.select("token", "doc_id", "n").join(central, "doc_id"), "near-ties")
    hubs = ties.groupBy("token").agg(F.max(F.struct("weight", -F.col("doc_id"), "n")).alias("hub"))
    pairs = ties.join(hubs, "token").select("token", F.col("doc_id").alias("a"), "n", (-F.col("hub.col2")).alias("b"), F.col("hub.n").alias("hub_n"))
    pairs = pairs.groupBy("a", "b", "n", "hub_n").agg(F.count_distinct("token").alias("common"))
    return pairs.where(F.col("common") >= _least_shared("n"))


def _least_shared(n: str) -> F.Column:
    """How many first shingles a document of ``n`` shingles shares with any that it links to."""
    return F.floor(F.col(n) * 0.8 / 25) + 1


def _alike(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("set_a"), batch.column("set_b")):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            both = len(a) + len(b) - len(np.union1d(a, b))
            keep.append(100 * both >= percent * (len(a) + len(b) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """The whole sets of the documents in ``ids``: ``doc_id``, ``shingles``."""
    ids = stored(ids.distinct(), "near-ids")
    if ids.count() <= HELD_IDS:
        ids = F.broadcast(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            sets = pa.array([s.tobytes() for s in shingle_sets(part.column("text"), width)], pa.binary())
            yield pa.record_batch([part.column("doc_id"), sets], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").mapInArrow(run, "doc_id long, shingles binary")


def _linked(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose similarity, counted on the whole sets, is high enough."""
    pairs = stored(pairs, "near-pairs")
    sets = _sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), width)
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    return stored(both.mapInArrow(lambda batches: _alike(batches, percent), "a long, b long"), "near-links")


def _answers(cell: list[tuple[bool, int, int, bytes]], percent: int) -> list[tuple[int, int]]:
    """Links between documents of a cell that join components still apart, so fewer than the cell has documents."""
    members = [(doc, np.frombuffer(raw, np.uint64)) for asks, doc, _, raw in cell if not asks]
    if not members:
        return []
    sizes = np.array([len(found) for _, found in members])
    starts, everything = np.cumsum(sizes) - sizes, np.concatenate([found for _, found in members])
    parts = np.array([component for asks, _, component, _ in cell if not asks])
    links, above = [], {}
    for asks, doc, component, raw in cell:
        if asks:
            own = np.frombuffer(raw, np.uint64)
            hits = own[np.searchsorted(own, everything).clip(max=len(own) - 1)] == everything
            both = np.add.reduceat(hits, starts, dtype=np.int64)
            near = np.flatnonzero(100 * both >= percent * (len(own) + sizes - both))
            for part, at in zip(*(x.tolist() for x in np.unique(parts[near], return_index=True))):
                a, b = root(above, component), root(above, part)
                if a != b:
                    above[a] = b
                    links.append((doc, members[near[at]][0]))
    return links


def _apart(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """First shingles that documents of several components hold, without documents that share too few to link again."""
    rows = shared.select("token", "doc_id", "n").distinct().join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    rows = rows.withColumn("component", F.coalesce("component", "doc_id"))
    for _ in range(2):
        mixed = rows.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        rows = stored(rows.join(mixed.where("low <> high"), "token").drop("low", "high"), "near-matrix")
        enough = rows.groupBy("doc_id", "n").count().where(F.col("count") >= _least_shared("n"))
        rows = rows.join(enough.select("doc_id"), "doc_id", "left_semi")
    return rows


def _grouped(rows: DataFrame) -> DataFrame:
    """Give every component the ``group`` of the hub with which one of its documents shares most.

    Near copies that are too far apart to link directly so meet in one group, not in one for each.
    """
    near = _hubs(rows).join(rows.select(F.col("doc_id").alias("a"), "component").distinct(), "a")
    near = near.groupBy("component").agg(F.max(F.struct("common", -F.col("b"))).alias("hub"))
    rows = rows.join(near.select("component", (-F.col("hub.col2")).alias("group")), "component", "left")
    return stored(rows.withColumn("group", F.coalesce("group", "component")), "near-groups")


def _opened(docs: DataFrame, asked: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Compare documents with all members of the groups they ask for: links ``a``, ``b`` that join components.

    A large group is dealt out in cells of some members and some askers, so that neither side
    gathers in one task and no pair is written out.
    """
    asked, members = stored(asked, "near-asked"), stored(members, "near-members")
    members = members.join(asked.select("group").distinct(), "group", "left_semi")
    cells = F.ceil(F.greatest(F.count("*") / CELL, F.sum("n") / CELL_SHINGLES))
    sizes = members.groupBy("group").agg(cells.alias("rows")).join(asked.groupBy("group").agg(cells.alias("columns")), "group")
    place = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    plan = members.join(sizes, "group").select("group", place("rows").alias("row"), every("columns").alias("column"), F.lit(False).alias("asks"), "doc_id", "component")
    plan = plan.union(
        asked.join(sizes, "group").select("group", every("rows").alias("row"), place("columns").alias("column"), F.lit(True).alias("asks"), "doc_id", "component")
    )
    plan = stored(plan, "near-cells")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(i).to_pylist() for i in range(7))))
        for _, cell in itertools.groupby(rows, key=lambda row: row[:3]):
            links = _answers([row[3:] for row in cell], percent)
            yield pa.record_batch([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    cells = plan.join(_sets(docs, plan.select("doc_id"), width), "doc_id")
    cells = cells.select("group", "row", "column", "asks", "doc_id", "component", "shingles").repartition("group", "row", "column")
    cells = cells.sortWithinPartitions("group", "row", "column")
    return stored(cells.mapInArrow(run, "a long, b long"), "near-links")


def near_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that links of similarity connect.

    Reads ``doc_id`` and ``text``.  Words are runs of characters other than ASCII white space, with
    A-Z taken as a-z; a document's set holds its distinct shingles of ``width`` words, or all its
    words as one if they are fewer.  Two documents link if their sets' intersection is at least
    ``percent`` (80 or more) of their union.  One row per document: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id that links reach.  Null, empty and blank texts link with nothing.
    """
    if percent < 80:
        raise ValueError("the shared part of first shingles is worked out for 80 percent and more")
    profiles = stored(_profiles(docs, width, percent), "near-profiles")
    marked = profiles.where("n_shingles > 0")
    classes = marked.groupBy("mark").agg(F.min("doc_id").alias("first_id"))
    single = stored(classes.select(F.col("first_id").alias("doc_id")), "near-classes")

    first = marked.select("doc_id", "n_shingles", "firsts").join(single, "doc_id", "left_semi")
    first = first.select(F.explode("firsts").alias("token"), "doc_id", F.col("n_shingles").alias("n"))
    # By range, so that a shingle of very many documents is dealt to several tasks.
    first = first.repartitionByRange("token", "doc_id").sortWithinPartitions("token", "doc_id")
    shared = stored(first.mapInArrow(_shared, "token int, doc_id long, n long"), "near-shared")
    pairs = _hubs(shared).where("a <> b and 5 * least(n, hub_n) >= 4 * greatest(n, hub_n)")
    pairs = pairs.where(F.col("common") >= _least_shared("hub_n"))
    links = _linked(docs, pairs.select("a", "b"), width, percent)

    rows = _grouped(_apart(shared, components(links)))
    # Of two groups one asks the other; within a group, documents ask for those of other components.
    matrix = rows.groupBy("token", "group").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    asked = rows.withColumnRenamed("group", "own").join(matrix, "token").where("own >= group and (low <> component or high <> component)")
    asked = asked.groupBy("doc_id", "n", "component", "group").count().where(F.col("count") >= _least_shared("n"))
    more = _opened(docs, asked.drop("count"), rows.select("group", "doc_id", "n", "component").distinct(), width, percent)

    groups = components(links.union(more)).withColumnRenamed("id", "first_id")
    classes = classes.join(groups, "first_id", "left").select("mark", F.coalesce("component", "first_id").alias("component_id"))
    found = profiles.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("mark")).alias("mark"))
    return found.join(classes, "mark", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
