"""Near-duplicate vectors by lattice hashing.

Random projections take a vector to eight dimensions, where the nearest point of the E8 lattice
is its cell.  Close vectors mostly share a cell in one of several tables; each is also filed
under the next nearest cells.  Only vectors that share a cell are compared, by exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import components
from starloom.llm.scratch import stored

#: Vectors compared at once; a larger cell is compared in pairs of blocks.
BLOCK = 1500


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest whole-number points with an even sum: round, and where the sum is odd, turn the coordinate rounded furthest."""
    near = np.round(x)
    off = x - near
    rows = np.flatnonzero(near.sum(1) % 2)
    worst = np.abs(off[rows]).argmax(1)
    near[rows, worst] += np.where(off[rows, worst] >= 0, 1, -1)
    return near


def nearest_points(x: np.ndarray) -> np.ndarray:
    """Nearest points of the E8 lattice (whole or half-odd coordinates with an even sum), doubled to be whole numbers."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - half) ** 2).sum(1) < ((x - whole) ** 2).sum(1)
    return np.where(closer[:, None], half, whole) * 2


def cell_keys(vectors: np.ndarray, tables: int, probes: int, scale: float) -> np.ndarray:
    """Keys of the cells of each unit vector: in every table its own and ``probes`` neighbouring ones."""
    rng = np.random.default_rng(8)
    mix = rng.integers(1, 2**62, 9, np.int64) | 1
    keys = []
    for table in range(tables):
        x = vectors @ rng.standard_normal((vectors.shape[1], 8)) * scale
        own = nearest_points(x)
        found = [own]
        # Going on past the vector, away from its cell's centre, leads into the neighbouring cells.
        away = x - own / 2
        for probe in range(probes):
            turn = np.ones(8) if probe == 0 else 1 + 0.8 * rng.standard_normal(8)
            found.append(nearest_points(x + away * turn * 0.6))
        keys += [(points.astype(np.int64) * mix[:8]).sum(1) + mix[8] * (table + 1) for points in found]
    return np.stack(keys, 1)


def _cells(batches: Iterator[pa.RecordBatch], tables: int, probes: int, scale: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        by_size: dict[int, list[int]] = {}
        vectors = batch.column("embedding").to_pylist()
        for row, vector in enumerate(vectors):
            by_size.setdefault(len(vector), []).append(row)
        for rows in by_size.values():
            x = np.array([vectors[row] for row in rows], np.float64)
            x /= np.abs(x).max(1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            keys = cell_keys(x, tables, probes, scale)
            table = pa.array(list(keys), pa.list_(pa.int64()))
            raw = pa.array([v.tobytes() for v in x], pa.binary())
            kept = batch.take(pa.array(rows))
            columns = [kept.column("vec_id"), kept.column("label"), kept.column("copies"), raw, table]
            yield pa.record_batch(columns, ["vec_id", "label", "copies", "unit", "cells"])


def _links(group: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links within one cell, or between two of its blocks: for each vector how many, and one way to its component there.

    A pair that shares several cells counts only in the one with the smallest key.
    """
    empty = pd.DataFrame({"vec_id": [], "linked": [], "root": []}).astype("int64")
    group = group.sort_values("vec_id")
    for _, alike in group.groupby(group["unit"].str.len()):
        ids, sides = alike["vec_id"].to_numpy(), alike["side"].to_numpy()
        x = np.frombuffer(b"".join(alike["unit"]), np.float64).reshape(len(ids), -1)
        close = x @ x.T >= least
        np.fill_diagonal(close, False)
        if alike["first_block"].iloc[0] != alike["second_block"].iloc[0]:
            close &= sides[:, None] != sides[None, :]
        a, b = np.nonzero(np.triu(close))
        cells, own = np.stack(alike["cells"]), alike["cell"].iloc[0]
        counted = np.ones(len(a), bool)
        for start in range(0, len(a), 20_000):
            part = slice(start, start + 20_000)
            mine, other = cells[a[part]], cells[b[part]]
            shared = (mine[:, :, None] == other[:, None, :]).any(2)
            counted[part] = np.where(shared, mine, np.iinfo(np.int64).max).min(1) == own
        copies = alike["copies"].to_numpy()
        linked = np.bincount(a[counted], copies[b[counted]], len(ids)) + np.bincount(b[counted], copies[a[counted]], len(ids))
        root = np.arange(len(ids))
        while len(a):
            low = np.minimum(root[a], root[b])
            after = root.copy()
            np.minimum.at(after, a, low)
            np.minimum.at(after, b, low)
            after = after[after]
            if (after == root).all():
                break
            root = after
        found = pd.DataFrame({"vec_id": ids, "linked": linked.astype(np.int64), "root": ids[root]})
        empty = pd.concat([empty, found[(found["linked"] > 0) | (found["root"] != found["vec_id"])]])
    return empty


def near_vectors(
    embeddings: DataFrame, least: float = 0.98, tables: int = 6, probes: int = 3, scale: float = 1.5
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least``, and group them.

    Reads ``vec_id``, ``embedding`` and ``label``.  One row per vector: ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (smallest id reachable by links) and ``kept`` (it is
    that one).  Vectors that are null, empty, zero or hold null or non-finite components, and
    those without a label, link with nothing.  Exact copies are hashed once and counted
    together.  ``scale`` sets how fine the cells are; larger collections take a larger one.
    """
    usable = F.expr(
        "label is not null and embedding is not null and exists(embedding, x -> x <> 0) and "
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    rows = embeddings.select("vec_id", F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.withColumn("alike", F.when(usable, F.sha2(F.concat_ws(",", F.transform("embedding", lambda x: x.cast("string"))), 256)))
    good = rows.where("alike is not null")
    classes = good.groupBy("label", "alike").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")
    )
    schema = "vec_id long, label string, copies long, unit binary, cells array<long>"
    hashed = classes.select("vec_id", "label", "copies", "embedding").mapInArrow(lambda b: _cells(b, tables, probes, scale), schema)
    hashed = stored(hashed, "vector-cells")
    filed = hashed.select("vec_id", "label", F.explode(F.array_distinct("cells")).alias("cell"))
    sizes = filed.groupBy("label", "cell").count().where("count > 1")
    sizes = sizes.select("label", "cell", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    # A cell of several blocks meets block by block; each vector goes once to every pair with its own.
    filed = filed.join(sizes, ["label", "cell"]).withColumn("side", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
    filed = filed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    filed = filed.withColumns({"first_block": F.least("side", "other"), "second_block": F.greatest("side", "other")})
    links = filed.join(hashed.drop("label"), "vec_id").groupBy("label", "cell", "first_block", "second_block")
    links = stored(
        links.applyInPandas(lambda group: _links(group, least), "vec_id long, linked long, root long"), "vector-links"
    )
    groups = components(links.select("vec_id", "root")).withColumnsRenamed({"id": "vec_id", "component": "component_id"})
    counts = links.groupBy("vec_id").agg(F.sum("linked").alias("linked"))
    classes = classes.select("label", "alike", "copies", "vec_id").join(counts, "vec_id", "left").join(groups, "vec_id", "left")
    classes = classes.select(
        "label",
        "alike",
        (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )
    found = rows.select("vec_id", "label", "alike").join(classes, ["label", "alike"], "left")
    component = F.coalesce("component_id", "vec_id")
    return found.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
