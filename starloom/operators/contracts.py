"""Column contracts: types, NOT NULL and text widths, enforced or reported.

``enforce`` casts every column to its declared type and fails the job on the
first row that breaks a rule (Parquet tables do not enforce constraints).
``violations`` returns the breaking rows with the first failed rule instead,
so they can be set aside while the rest loads.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ColumnRule:
    name: str
    type: str
    nullable: bool = True
    max_width: int | None = None


def _problem(rule: ColumnRule) -> Column:
    c = F.col(rule.name)
    typed = c.try_cast(rule.type)
    out = F.when(c.isNotNull() & typed.isNull(), F.lit(f"{rule.name}: not a {rule.type}"))
    if not rule.nullable:
        out = out.when(c.isNull(), F.lit(f"{rule.name}: null"))
    if rule.max_width is not None:
        out = out.when(F.length(c.cast("string")) > rule.max_width, F.lit(f"{rule.name}: wider than {rule.max_width}"))
    return out


def first_problem(rules: Sequence[ColumnRule]) -> Column:
    """The first broken rule of a row as text, or null."""
    return F.coalesce(*[_problem(r) for r in rules])


def enforce(df: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    """Columns cast to their declared types; a row that breaks a rule fails the job."""
    problem = first_problem(rules)
    checked = df.withColumn("_problem", problem)
    cols = [
        F.when(F.col("_problem").isNotNull(), F.raise_error(F.concat(F.lit("contract broken: "), F.col("_problem"))))
        .otherwise(F.col(r.name).cast(r.type))
        .cast(r.type)
        .alias(r.name)
        for r in rules
    ]
    return checked.select(*cols)


def violations(df: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    """Rows that break a rule, with the first broken rule as ``reason``."""
    return df.withColumn("reason", first_problem(rules)).where(F.col("reason").isNotNull())
