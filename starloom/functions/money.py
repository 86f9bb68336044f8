"""Exact money arithmetic.

Sales and profit arrive as doubles with at most four decimal places.  Summing
doubles gives results that depend on the order in which partitions are
combined, so totals are summed as ``DECIMAL(18,4)`` (exact) and only the final
value is turned into a double.  Means and ratios divide exact sums.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 4)

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c: ColumnOrName) -> Column:
    """Exact decimal sum of a money column; null when every value is null."""
    return F.sum(_c(c).cast(MONEY))


def money_total(c: ColumnOrName) -> Column:
    """Exact sum returned as a double (the one rounding happens at the end)."""
    return exact_sum(c).cast("double")


def rounded_total(c: ColumnOrName, scale: int) -> Column:
    """Exact sum rounded half away from zero to ``scale`` places, as DECIMAL(18, scale)."""
    return F.round(exact_sum(c), scale).cast(DecimalType(18, scale))


def mean_of(c: ColumnOrName) -> Column:
    """Unweighted mean of the non-null values as a double, from an exact sum."""
    c = _c(c)
    return F.when(F.count(c) > 0, F.sum(c).cast("double") / F.count(c))


def ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """num / den, null when den is 0 or null."""
    num, den = _c(num), _c(den)
    return F.when(den != 0, num / den)
