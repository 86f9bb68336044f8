"""Merges, incremental loads, type 2 versions and as-of lookups against plain-Python answers."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starloom.operators.history import latest_per_key
from starloom.plans import customers
from starloom.plans.loads import CurrentLines
from starloom.plans.retail import scratch_dir
from starloom.sources.tables import read_table


@pytest.fixture(scope="module")
def odd_dir(data_dir):
    return os.path.join(data_dir, "odd")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_incremental_equals_full_and_rerun_changes_nothing(spark, odd_dir):
    landed = read_table(spark, odd_dir, "order_extract")
    full = _rows(latest_per_key(landed, ["row_id"], ["landed_at", "file_name"]))
    table = CurrentLines(spark, scratch_dir(spark, "inc_test"))
    table.initialize(landed, dt.datetime(2024, 7, 1))
    first_version = table.store.current_version()
    assert _rows(table.load(landed)) == full
    after = table.mark()
    assert after == landed.agg(F.max("landed_at")).first()[0]
    version = table.store.current_version()
    assert version != first_version
    assert _rows(table.load(landed)) == full
    assert table.store.current_version() == version and table.mark() == after
    audit = table.audit().orderBy("recorded_at").collect()
    assert len(audit) == 2 and audit[-1]["rows_read"] == 0


def test_merging_in_landing_order_splits_gives_the_same(spark, odd_dir):
    landed = read_table(spark, odd_dir, "order_extract")
    full = _rows(latest_per_key(landed, ["row_id"], ["landed_at", "file_name"]))
    table = CurrentLines(spark, scratch_dir(spark, "split_test"))
    table.initialize(landed, dt.datetime(2021, 1, 1))
    for cut in (dt.datetime(2022, 6, 1), dt.datetime(2023, 9, 1)):
        table.load(landed.where(F.col("landed_at") <= F.lit(cut)))
    assert _rows(table.load(landed)) == full


def test_a_load_writes_its_own_lines_alone(spark):
    """Line 1 is corrected twice and line 2 never; a load stores what it brings and leaves earlier files alone."""
    day = lambda n: dt.datetime(2024, 1, n)
    names = ["order_id", "ship_mode", "customer_id", "product_id", "product_name", "postal_code", "city"]
    row = lambda row_id, sales, n: (row_id, sales, day(n), f"f{n}", day(1).date(), *"abcdefg")
    kind = "row_id long, sales double, landed_at timestamp_ntz, file_name string, order_date date, " + ", ".join(f"{n} string" for n in names)
    table = CurrentLines(spark, scratch_dir(spark, "append_test"))
    assert table.load(spark.createDataFrame([], kind)).count() == 0 and table.mark() is None
    landed, sizes = [], []
    for batch in ([row(1, 1.0, 2), row(2, 5.0, 2)], [row(1, 2.0, 3)], [row(1, 3.0, 4), row(3, 7.0, 4)]):
        landed += batch
        former = table.current()
        known = sorted(map(tuple, former.select("row_id", "sales").collect()))
        table.load(spark.createDataFrame(landed, kind))
        assert sorted(map(tuple, former.select("row_id", "sales").collect())) == known
        sizes.append(table.store.read("lines").count())
    assert sizes == [2, 1, 2]
    assert sorted(map(tuple, table.current().select("row_id", "sales").collect())) == [(1, 3.0), (2, 5.0), (3, 7.0)]


def _brute_versions(updates):
    tracked = customers.TRACKED
    by_id = {}
    for r in sorted(updates, key=lambda r: (r["customer_id"], r["changed_at"], r["change_id"])):
        by_id.setdefault(r["customer_id"], []).append(r)
    versions = []
    for cid in sorted(by_id):
        current = None
        opened = []
        for r in by_id[cid]:
            values = tuple(r[t] for t in tracked)
            if current is None or values != current:
                opened.append((cid, values, r["changed_at"], r["change_id"]))
                current = values
        for i, (c, values, eff, chg) in enumerate(opened):
            end = opened[i + 1][2] if i + 1 < len(opened) else None
            versions.append((c, values, eff, end, chg))
    return [(i + 1, v[0], *v[1], v[2], v[3], v[3] is None, v[4]) for i, v in enumerate(versions)]


def test_scd2_against_a_plain_reading(spark, odd_dir):
    updates = read_table(spark, odd_dir, "customer_updates")
    got = sorted(tuple(r) for r in customers.scd2_customer(updates).collect())
    assert got == _brute_versions([r.asDict() for r in updates.collect()])


def test_versions_of_order_lines_against_a_plain_reading(spark, odd_dir):
    updates = read_table(spark, odd_dir, "customer_updates")
    versions = customers.scd2_customer(updates)
    vs = versions.collect()
    staging = read_table(spark, odd_dir, "order_extract")
    got = sorted(
        (tuple(r) for r in customers.fact_customer_versions(staging, versions).collect()), key=repr
    )
    expected = []
    for r in staging.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).collect():
        t = dt.datetime.combine(r["order_date"], dt.time())
        hit = [
            v["customer_sk"]
            for v in vs
            if v["customer_id"] == r["customer_id"]
            and v["effective_date"] <= t
            and (v["end_date"] is None or v["end_date"] > t)
        ]
        assert len(hit) <= 1
        expected.append((r["row_id"], r["file_name"], r["customer_id"], r["order_date"], hit[0] if hit else None))
    assert got == sorted(expected, key=repr)


def test_hot_customer_versions_split_across_partitions(spark):
    # Made-up change feed: one account holds most of the lines and many versions.
    n = 3000
    updates = spark.range(40).select(
        F.col("id").alias("change_id"),
        F.lit("HOT").alias("customer_id"),
        (F.col("id") % 7).cast("string").alias("customer_name"),
        F.lit("Consumer").alias("segment"),
        F.lit(None).cast("string").alias("city"),
        F.lit(None).cast("string").alias("state"),
        F.lit(None).cast("string").alias("postal_code"),
        F.lit(None).cast("string").alias("region"),
        (F.lit(dt.datetime(2020, 1, 1)) + F.expr("make_interval(0, 0, 0, cast(id * 9 as int))")).alias("changed_at"),
    )
    versions = customers.scd2_customer(updates)
    lines = spark.range(n).select(
        F.col("id").alias("row_id"),
        F.lit("f.csv").alias("file_name"),
        F.lit("HOT").alias("customer_id"),
        F.date_add(F.lit(dt.date(2019, 12, 20)), (F.col("id") % 400).cast("int")).alias("order_date"),
    )
    got = customers.fact_customer_versions(lines, versions)
    vs = versions.collect()
    by_row = {r["row_id"]: r["customer_version_sk"] for r in got.collect()}
    for r in lines.collect():
        t = dt.datetime.combine(r["order_date"], dt.time())
        hit = [v["customer_sk"] for v in vs if v["effective_date"] <= t and (v["end_date"] is None or v["end_date"] > t)]
        assert by_row[r["row_id"]] == (hit[0] if hit else None)


def test_fixed_clock_repeats_records(spark, odd_dir):
    landed = read_table(spark, odd_dir, "order_extract")
    at = dt.datetime(2025, 1, 1, 6, 0)
    table = CurrentLines(spark, scratch_dir(spark, "clock_test"), clock=lambda: at)
    table.initialize(landed, dt.datetime(2024, 7, 1))
    table.load(landed)
    assert {r["recorded_at"] for r in table.audit().collect()} == {at}
