"""Corrected order lines: found, counted once while streaming, spread, and stored for lookups."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql import types as T
from starloom.operators.differences import row_differences
from starloom.plans.corrections import order_line_spread, repeated_lines
from starloom.plans.customers import current_lines
from starloom.plans.retail import scratch_dir
from starloom.sources.lookup_table import LookupTable
from starloom.sources.tables import order_extract
from starloom.streaming.corrected_sales import CORRECTED_SALES_SQL, run_corrected_sales
from tests.sqlcheck import assert_same, duck, rows_of


def test_differences(spark):
    kind = "id long, a string, b double, seen string"
    old = spark.createDataFrame([(1, "x", 1.0, "m"), (2, None, 2.0, "m"), (3, "z", None, "m"), (4, "q", 4.0, "m")], kind)
    new = spark.createDataFrame([(1, "x", 1.0, "n"), (2, "y", 2.5, "n"), (3, None, None, "n"), (5, "q", 4.0, "n")], kind)
    found = row_differences(old, new, "id", scratch_dir(spark, "differences"), ["seen"]).collect()
    assert {r["id"]: r["changed_columns"] for r in found} == {2: "a, b", 3: "a", 4: "a, b", 5: "a, b"}
    assert {r["id"] for r in found if r["before"] is None} == {5} and {r["id"] for r in found if r["after"] is None} == {4}


def test_equal_tables_are_not_joined(spark):
    table = spark.range(1000).withColumn("a", F.col("id") % 7)
    found = row_differences(table, table.repartition(3), "id", scratch_dir(spark, "differences"))
    assert found.count() == 0
    assert "Join" not in found._jdf.queryExecution().toString()


def test_only_repeated_lines_are_compared(spark):
    lines = spark.createDataFrame([("a", 1, 1.0), ("b", 2, 2.0), ("c", 2, 3.0), ("d", 3, 4.0), ("d", 3, 4.0)], "file_name string, row_id long, sales double")
    found = repeated_lines(lines, scratch_dir(spark, "repeated"))
    assert sorted(map(tuple, found.collect())) == [("b", 2, 2.0), ("c", 2, 3.0), ("d", 3, 4.0), ("d", 3, 4.0)]


def test_lookups_open_part_of_the_files(spark, data_dir):
    lines = current_lines(order_extract(spark, os.path.join(data_dir, "sf0.001")))
    # One customer holds a third of the lines.
    lines = lines.withColumn("customer_id", F.when(F.col("row_id") % 3 == 0, "MM-1").otherwise(F.col("customer_id")))
    table = LookupTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lines", ["order_date", "customer_id", "product_id"])
    table.write(lines)
    assert rows_of(table.read().collect()) == rows_of(lines.collect())
    files = table._stored().groupBy(F.input_file_name()).agg(F.count("*").alias("n"), *[f(c) for c in table.columns for f in (F.min, F.max)]).collect()
    n = lines.count()
    assert len(files) >= 64 and max(r["n"] for r in files) <= 0.05 * n
    for row in table.file_shares().collect():
        column = row["column_name"]
        values = [r[0] for r in lines.select(column).distinct().collect() if r[0] is not None]
        edges = [(r[f"min({column})"], r[f"max({column})"]) for r in files if r[f"min({column})"] is not None]
        opened = sum(a <= v <= b for v in values for a, b in edges)
        assert (row["distinct_values"], row["files"]) == (len(values), len(files))
        assert abs(row["file_share"] - opened / len(values) / len(files)) < 1e-9 and row["file_share"] <= 0.4
        value = values[len(values) // 2]
        found = table.lookup(column, value)
        assert found.count() == lines.where(F.col(column) == F.lit(value)).count() > 0
        assert found.select(F.input_file_name()).distinct().count() <= 0.4 * len(files)


def test_lookup_table_without_rows(spark, data_dir):
    lines = order_extract(spark, os.path.join(data_dir, "odd")).limit(0)
    table = LookupTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lines", ["order_date"])
    table.write(lines)
    assert [tuple(r) for r in table.file_shares().collect()] == [("order_date", 0, 0, None)]


def test_spread(spark, data_dir):
    lines = current_lines(order_extract(spark, os.path.join(data_dir, "sf0.001")))
    amounts = lines.select("sub_category", "sales", "profit", "discount").toPandas()
    found = order_line_spread(lines).collect()
    assert len(found) == 7 * sum(amounts.groupby("sub_category", dropna=False)[m].count().gt(0).sum() for m in ("sales", "profit", "discount"))
    for r in found:
        own = amounts["sub_category"].isna() if r["sub_category"] is None else amounts["sub_category"] == r["sub_category"]
        usable = amounts.loc[own, r["measure"]].dropna().to_numpy()
        assert r["lines"] == len(usable) and r["value"] in usable
        assert np.mean(usable < r["value"]) <= r["share"] + 0.01 and np.mean(usable <= r["value"]) >= r["share"] - 0.01


def test_stream_takes_back_what_is_corrected(spark, data_dir):
    """Files in two runs, latest first, give the totals of the current lines; a further run adds nothing."""
    path = os.path.join(data_dir, "odd")
    lines, base = order_extract(spark, path), scratch_dir(spark, "corrected")
    middle = sorted(r[0] for r in lines.select("landed_at").distinct().collect())[1]
    for part in (lines.where(F.col("landed_at") >= F.lit(middle)), lines.where(F.col("landed_at") < F.lit(middle)), lines.limit(0)):
        part.write.mode("append").parquet(f"{base}/landing")
        totals = run_corrected_sales(spark, f"{base}/landing", lines.schema, f"{base}/out")
    assert_same(totals, duck(path), CORRECTED_SALES_SQL)


def test_stream_counts_late_copies_and_old_versions_once(spark):
    """Made-up deliveries over four batches: a line, an exact copy, a correction into another region, and an older version."""
    base = scratch_dir(spark, "late")
    kind = "row_id long, order_date date, region string, quantity int, sales double, file_name string, landed_at timestamp_ntz"
    found = []
    for name, day, region, quantity in [("b", 2, "East", 5), ("b", 2, "East", 5), ("c", 3, "West", 7), ("a", 1, "North", 9)]:
        row = (1, dt.date(2023, 5, 4), region, quantity, 1.5, name, dt.datetime(2024, 1, day))
        spark.createDataFrame([row], kind).write.mode("append").parquet(f"{base}/landing")
        totals = run_corrected_sales(spark, f"{base}/landing", T.StructType.fromDDL(kind), f"{base}/out")
        found.append([(r["region"], r["order_lines"], r["total_qty"]) for r in totals.collect()])
    assert found == [[("East", 1, 5)], [("East", 1, 5)], [("West", 1, 7)], [("West", 1, 7)]]
