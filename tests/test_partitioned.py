"""Keys and as-of lookups stay exact when the data is spread over many range partitions.

Adaptive execution normally merges the small range partitions of test data
into one; here merging is switched off so that per-partition offsets and the
versions carried across partition boundaries are exercised.
"""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from starloom.operators.history import asof_lookup
from starloom.operators.keys import dense_keys
from starloom.plans.retail import scratch_dir


@contextmanager
def many_partitions(spark, n=16):
    keys = ["spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions"]
    before = {k: spark.conf.get(k) for k in keys}
    spark.conf.set(keys[0], "false")
    spark.conf.set(keys[1], str(n))
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_keys_over_many_partitions(spark):
    with many_partitions(spark):
        df = spark.range(5000).select(((F.col("id") * 7919) % 5000).alias("v"), (F.col("id") % 3).alias("g"))
        scratch = scratch_dir(spark, "many_partitions")
        keyed, n = dense_keys(df, ["g", "v"], "sk", scratch=scratch)
        parts = spark.read.parquet(f"{scratch}/tagged").select(F.shiftright("_sl_pos", 33)).distinct().count()
        assert parts > 4
        rows = keyed.collect()
        assert n == 5000
        assert len({r["sk"] for r in rows}) == 5000
        by_key = sorted(rows, key=lambda r: r["sk"])
        assert [(r["g"], r["v"]) for r in by_key] == sorted((r["g"], r["v"]) for r in rows)
        assert by_key[0]["sk"] == 1 and by_key[-1]["sk"] == 5000


@pytest.mark.parametrize("n_versions", [1, 7, 60])
def test_asof_over_many_partitions(spark, n_versions):
    with many_partitions(spark):
        # Made-up versions of two keys: "hot" has many lines, "cold" few; versions are contiguous.
        base = dt.datetime(2020, 1, 1)
        versions = []
        for key in ("hot", "cold"):
            starts = [base + dt.timedelta(days=10 * i) for i in range(n_versions)]
            for i, s in enumerate(starts):
                e = starts[i + 1] if i + 1 < len(starts) else None
                versions.append((key, s, e, len(versions) + 1))
        vdf = spark.createDataFrame(versions, "k string, s timestamp_ntz, e timestamp_ntz, sk long")
        events = spark.range(4000).select(
            F.col("id").alias("eid"),
            F.when(F.col("id") % 10 == 0, "cold").otherwise("hot").alias("k"),
            F.date_add(F.lit(dt.date(2019, 12, 25)), (F.col("id") % 700).cast("int")).alias("d"),
        )
        got = asof_lookup(events, "k", F.col("d").cast("timestamp_ntz"), vdf, "k", "s", "e", "sk", "vsk",
                          version_order="sk")
        result = {r["eid"]: r["vsk"] for r in got.collect()}
        for r in events.collect():
            t = dt.datetime.combine(r["d"], dt.time())
            hit = [v[3] for v in versions if v[0] == r["k"] and v[1] <= t and (v[2] is None or v[2] > t)]
            assert result[r["eid"]] == (hit[0] if hit else None)
