"""Fact loading: swap natural keys for surrogate keys.

Each lookup is an inner equi-join, so a row whose lookup value is null or has
no member is dropped (the rejects are captured separately), and a lookup key
held by several members repeats the row once per member.  A dimension is
broadcast only when its exact member count, known from key assignment, is
within ``broadcast_rows``; beyond that Spark plans a shuffle join, and adaptive
execution splits a hot key on the fact side.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 2_000_000
# Upper bound on the estimated in-memory size of a broadcast dimension.
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


def measured_bytes(df: DataFrame) -> int:
    """Estimated in-memory size of a table: string bytes plus 8 bytes per other value and per row."""
    from pyspark.sql import types as T

    parts = [F.lit(16)]
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) + 8)
        else:
            parts.append(F.lit(8))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return int(df.agg(F.coalesce(F.sum(total.cast("long")), F.lit(0))).first()[0])


@dataclass(frozen=True)
class Lookup:
    """One fact-to-dimension lookup: staging columns matched to dimension columns."""

    dimension: str
    key: str  # dimension surrogate key
    fact_key: str  # name of the key column on the fact
    pairs: tuple[tuple[str, str], ...]  # (staging column, dimension column)


def maybe_broadcast(
    dim: DataFrame, rows: int | None, broadcast_rows: int, size: int | None = None
) -> DataFrame:
    """Broadcast hint only for a side whose row count is known and within the limit and whose
    measured size, when known, is within DEFAULT_BROADCAST_BYTES.  Otherwise Spark decides from
    its own statistics and falls back to a shuffle join."""
    if rows is None or not 0 <= rows <= broadcast_rows:
        return dim
    if size is not None and size > DEFAULT_BROADCAST_BYTES:
        return dim
    return F.broadcast(dim)


def lookup_join(
    df: DataFrame,
    dim: DataFrame,
    lookup: Lookup,
    dim_rows: int | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    dim_size: int | None = None,
) -> DataFrame:
    """Inner equi-join on the lookup columns; adds ``lookup.fact_key``."""
    renamed = [(s, d, f"_lk_{lookup.fact_key}_{i}") for i, (s, d) in enumerate(lookup.pairs)]
    side = dim.select(
        F.col(lookup.key).alias(lookup.fact_key), *[F.col(d).alias(tmp) for _, d, tmp in renamed]
    )
    side = maybe_broadcast(side, dim_rows, broadcast_rows, dim_size)
    cond = None
    for s, _, tmp in renamed:
        c = df[s] == side[tmp]
        cond = c if cond is None else cond & c
    return df.join(side, cond, "inner").drop(*[tmp for _, _, tmp in renamed])


def mark_lookups(
    staging: DataFrame,
    dims: dict[str, DataFrame],
    lookups: Sequence[Lookup],
    dim_rows: dict[str, int] | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    dim_sizes: dict[str, int] | None = None,
) -> DataFrame:
    """Staging with one boolean ``_hit<i>`` per lookup: whether the row finds a member.

    Each dimension contributes its distinct lookup keys through a left join, so
    every lookup is tested in the same pass over staging.
    """
    out = staging
    for i, lk in enumerate(lookups):
        names = [f"_l{i}_{j}" for j in range(len(lk.pairs))]
        keys = (
            dims[lk.dimension]
            .select(*[F.col(d).alias(n) for (_, d), n in zip(lk.pairs, names)])
            .distinct()
            .withColumn(f"_hit{i}", F.lit(True))
        )
        keys = maybe_broadcast(
            keys, (dim_rows or {}).get(lk.dimension), broadcast_rows, (dim_sizes or {}).get(lk.dimension)
        )
        cond = None
        for (src, _), n in zip(lk.pairs, names):
            c = out[src] == keys[n]
            cond = c if cond is None else cond & c
        out = out.join(keys, cond, "left").drop(*names)
        out = out.withColumn(f"_hit{i}", F.coalesce(F.col(f"_hit{i}"), F.lit(False)))
    return out


def lookup_rejects(
    staging: DataFrame,
    dims: dict[str, DataFrame],
    lookups: Sequence[Lookup],
    carry: Sequence[str] = ("row_id", "file_name"),
    dim_rows: dict[str, int] | None = None,
    dim_sizes: dict[str, int] | None = None,
) -> DataFrame:
    """One row per (staging row, dimension whose lookup fails); a null lookup part always fails.

    All lookups are tested in one pass over staging.
    """
    marked = mark_lookups(staging.select(*carry, *{s for lk in lookups for s, _ in lk.pairs}), dims, lookups,
                          dim_rows, DEFAULT_BROADCAST_ROWS, dim_sizes)
    failing = F.array_compact(
        F.array(*[F.when(~F.col(f"_hit{i}"), F.lit(lk.dimension)) for i, lk in enumerate(lookups)])
    )
    return marked.select(*carry, F.explode(failing).alias("dimension"))


def swap_keys(
    staging: DataFrame,
    dims: dict[str, DataFrame],
    lookups: Sequence[Lookup],
    dim_rows: dict[str, int] | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    dim_sizes: dict[str, int] | None = None,
) -> DataFrame:
    """Apply every lookup in turn; the result keeps staging columns plus the fact keys."""
    out = staging
    for lk in lookups:
        rows = (dim_rows or {}).get(lk.dimension)
        size = (dim_sizes or {}).get(lk.dimension)
        out = lookup_join(out, dims[lk.dimension], lk, rows, broadcast_rows, size)
    return out


def member_lists(dim: DataFrame, lookup: Lookup) -> DataFrame:
    """One row per lookup key of a dimension, with the keys of all its members as an array, smallest first.

    A lookup over this table never repeats a row; exploding the array later gives the same rows as ``swap_keys``.
    """
    return dim.groupBy(*[d for _, d in lookup.pairs]).agg(F.sort_array(F.collect_list(lookup.key)).alias(lookup.key))


def conditional_update(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """Rows meeting ``condition`` take the new values; other rows and nulls stay as they are."""
    cols = []
    for c in df.columns:
        if c in assignments:
            cols.append(F.when(condition, assignments[c]).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)
