"""Streaming loads: the final state equals the batch answer, and restarts and replays add nothing."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from starloom.plans.retail import scratch_dir
from starloom.sources import extract_files
from starloom.sources.tables import read_table
from starloom.streaming.batches import STATE_STORE
from starloom.streaming.daily_totals import run_daily_totals
from starloom.streaming.extract_stream import quarantined_rows, run_extract_stream


def _land(df, folder):
    df.repartition("file_name").write.partitionBy("file_name").parquet(folder)


def test_extract_stream_loads_each_file_once(spark, data_dir):
    lines = read_table(spark, os.path.join(data_dir, "odd"), "extract_lines")
    files = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    base = scratch_dir(spark, "stream_test")
    _land(lines.where(F.col("file_name").isin(files[:2])), f"{base}/landing")
    run_extract_stream(spark, f"{base}/landing", f"{base}/out", files_per_batch=1)
    # More files arrive; the stream is started again and picks up only those.
    _land(lines.where(~F.col("file_name").isin(files[:2])), f"{base}/landing2")
    staged = run_extract_stream(spark, f"{base}/landing2", f"{base}/out", files_per_batch=2)
    expected = extract_files.loaded_rows(extract_files.parse_lines(lines))
    assert sorted(map(tuple, staged.collect())) == sorted(map(tuple, expected.collect()))
    # Started once more with nothing new: no batch, no duplicates.
    again = run_extract_stream(spark, f"{base}/landing2", f"{base}/out")
    assert again.count() == expected.count()
    rejected = extract_files.rejected_lines(extract_files.parse_lines(lines))
    assert sorted(map(tuple, quarantined_rows(spark, f"{base}/out").collect())) == sorted(
        map(tuple, rejected.collect())
    )


def test_file_that_arrives_in_parts_loads_every_line_once(spark, data_dir):
    lines = read_table(spark, os.path.join(data_dir, "odd"), "extract_lines")
    lines = lines.where(F.col("file_name") == lines.agg(F.min("file_name")).first()[0])
    base = scratch_dir(spark, "stream_parts")
    lines.where("line_no % 2 = 0").write.parquet(f"{base}/landing/part=1")
    run_extract_stream(spark, f"{base}/landing", f"{base}/out")
    lines.write.parquet(f"{base}/landing/part=2")
    # The state that remembers loaded lines lies on disk, and the session's own setting is back.
    state = glob.glob(f"{base}/out/_checkpoint/state/0/*/*".removeprefix("file:"))
    assert any(name.endswith((".zip", ".changelog")) for name in state)
    assert "HDFS" in spark.conf.get(STATE_STORE)
    staged = run_extract_stream(spark, f"{base}/landing", f"{base}/out")
    expected = extract_files.loaded_rows(extract_files.parse_lines(lines))
    assert sorted(map(tuple, staged.collect())) == sorted(map(tuple, expected.collect()))


def test_daily_totals_stream(spark, data_dir):
    landed = read_table(spark, os.path.join(data_dir, "sf0.001"), "order_extract")
    base = scratch_dir(spark, "daily_test")
    _land(landed, f"{base}/landing")
    schema = landed.select(*[c for c in landed.columns if c != "file_name"], "file_name").schema
    got = run_daily_totals(spark, f"{base}/landing", schema, f"{base}/out", files_per_batch=40)
    expected = (
        landed.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(
            F.sum("quantity").cast("bigint").alias("total_qty"),
            F.sum(F.col("sales").cast("decimal(18,4)")).cast("double").alias("total_sales"),
            F.count(F.lit(1)).alias("order_lines"),
        )
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    rerun = run_daily_totals(spark, f"{base}/landing", schema, f"{base}/out")
    assert sorted(map(tuple, rerun.collect())) == sorted(map(tuple, expected.collect()))
