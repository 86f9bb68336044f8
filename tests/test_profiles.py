"""Statistics and schema profiles of the star against a plain pandas reading."""

from __future__ import annotations

import os

from starloom.operators import profiling
from starloom.plans.retail import STAR_TABLES, retail_star


def test_table_stats(spark, data_dir):
    star = retail_star(spark, os.path.join(data_dir, "odd"))
    tables = {t: star[t] for t in STAR_TABLES}
    got = {(r[0], r[1]): tuple(r[2:5]) for r in profiling.table_stats(tables).collect()}
    expected = {}
    for name, df in tables.items():
        pdf = df.toPandas()
        for c in df.columns:
            expected[(name, c)] = (len(pdf), int(pdf[c].isna().sum()), int(pdf[c].dropna().nunique()))
    assert got == expected
