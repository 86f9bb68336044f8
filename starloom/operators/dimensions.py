"""Dimension building: project, rename, de-duplicate, key.

A dimension holds the distinct tuples of its attributes.  Values compare
exactly (case, spaces and Unicode form make separate members).  Members are
looked up on a natural key that may be only part of the tuple, so one lookup
key can map to several members; that is kept, and reported by the duplicate-key
check rather than hidden.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import dense_keys


@dataclass(frozen=True)
class DimensionSpec:
    """How a dimension is derived from staging.

    columns: (dimension column, staging column) pairs, in output order.
    lookup:  (dimension column, staging column) pairs of the natural lookup key.
    order:   dimension columns giving the key order (binary, nulls first).
    required: staging columns that must be non-null for a row to make a member.
    key:     surrogate key column, or None for dimensions that keep a source key.
    """

    name: str
    key: str | None
    columns: tuple[tuple[str, str], ...]
    lookup: tuple[tuple[str, str], ...]
    order: tuple[str, ...]
    required: tuple[str, ...] = field(default_factory=tuple)

    @property
    def attribute_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def lookup_names(self) -> list[str]:
        return [c for c, _ in self.lookup]


def dimension_members(staging: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The distinct attribute tuples of a dimension, before keying."""
    rows = staging
    for c in spec.required:
        rows = rows.where(F.col(c).isNotNull())
    return rows.select(*[F.col(src).alias(dst) for dst, src in spec.columns]).distinct()


def build_dimension(
    staging: DataFrame, spec: DimensionSpec, start: int = 1, scratch: str | None = None
) -> tuple[DataFrame, int]:
    """Distinct members with a dense surrogate key in ``spec.order``; returns (dim, rows)."""
    members = dimension_members(staging, spec)
    if spec.key is None:
        return members, -1
    order = list(spec.order) + [c for c in spec.attribute_names if c not in spec.order]
    return dense_keys(members, order, spec.key, start=start, scratch=scratch)


def append_members(dim: DataFrame, new_members: DataFrame, key: str, scratch: str | None = None) -> DataFrame:
    """New members take the keys after the greatest existing one; existing keys never change.

    Members already present are skipped; new ones are numbered in the order of
    their attribute columns, in parallel.
    """
    attrs = [c for c in dim.columns if c != key]
    top = dim.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    fresh = new_members.select(*attrs).subtract(dim.select(*attrs))
    keyed, _ = dense_keys(fresh, attrs, key, start=int(top) + 1, scratch=scratch)
    return dim.unionByName(keyed.select(key, *attrs))
