"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_length(c: Column | str) -> Column:
    """Length in characters ignoring trailing spaces (U+0020 only); leading spaces count."""
    c = F.col(c) if isinstance(c, str) else c
    return F.length(F.rtrim(c))


def natural_key_text(*parts: Column) -> Column:
    """A composite natural key written as text, parts joined by '|'; dates as yyyy-MM-dd."""
    return F.concat_ws("|", *[p.cast("string") for p in parts])
