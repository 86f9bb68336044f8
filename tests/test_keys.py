"""Dense keys equal a global row_number and do not depend on how the input is split."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.operators.keys import combination_keys, dense_keys


def _rows(n: int, seed: int):
    rnd = random.Random(seed)
    words = ["b", "a", "B", " a", "á", None, "a "]
    return [(rnd.choice(words), rnd.choice([1, 2, None, 3]), i) for i in range(n)]


@pytest.mark.parametrize("parts", [1, 3, 11])
def test_keys_follow_the_order_and_are_dense(spark, parts):
    rows = _rows(500, parts)
    df = spark.createDataFrame(rows, "s string, k int, id long").repartition(parts)
    keyed, n = dense_keys(df, ["s", "k", "id"], "sk")
    got = sorted((r["sk"], r["s"], r["k"], r["id"]) for r in keyed.collect())
    assert n == 500
    assert [g[0] for g in got] == list(range(1, 501))

    def sort_key(r):
        s, k, i = r
        return (s is not None, (s or "").encode("utf-8"), k is not None, k or 0, i)

    assert [g[1:] for g in got] == sorted(rows, key=sort_key)


def test_keys_do_not_depend_on_partitioning(spark):
    rows = [(x,) for x in ["d", "a", "c", "b", "e", "aa", "A"]]
    maps = []
    for parts in (1, 2, 5):
        df = spark.createDataFrame(rows, "v string").repartition(parts)
        keyed, _ = dense_keys(df, ["v"], "sk", start=10)
        maps.append({r["v"]: r["sk"] for r in keyed.collect()})
    assert maps[0] == maps[1] == maps[2]
    assert maps[0] == {"A": 10, "a": 11, "aa": 12, "b": 13, "c": 14, "d": 15, "e": 16}


def test_empty_input(spark):
    keyed, n = dense_keys(spark.createDataFrame([], "v string"), ["v"], "sk")
    assert n == 0 and keyed.count() == 0


def test_hot_value_spreads_over_partitions(spark):
    # One value holds most rows; range bounds on the full order still split it.
    df = spark.range(20000).select(F.lit("hot").alias("v"), F.col("id"))
    keyed, n = dense_keys(df, ["v", "id"], "sk")
    assert n == 20000
    assert keyed.agg(F.min("sk"), F.max("sk"), F.count_distinct("sk")).first() == (1, 20000, 20000)


def test_many_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2000")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        keyed, n = dense_keys(spark.range(4000), ["id"], "sk")
        assert n == 4000 and keyed.where("sk <> id + 1").count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_combinations_are_numbered(spark, tmp_path):
    # Every fifth line stands for six rows; ids come up to three times, with other members each time.
    n = F.col("id")
    lists = [F.when(n % 5 == 0, F.array(n + 2, n, n + 1)).otherwise(F.array(n)), F.when(n % 5 == 0, F.array(F.lit(2), F.lit(1))).otherwise(F.array(F.lit(3)))]
    spark.range(200_000).select((n % 90_000).alias("k"), lists[0].alias("a"), lists[1].alias("b")).write.parquet(f"{tmp_path}/lines")
    lines = spark.read.parquet(f"{tmp_path}/lines")
    keyed, total = combination_keys(lines, ["a", "b"], ["k", "a", "b"], 1, "sk", f"{tmp_path}/scratch")
    assert keyed.columns == ["sk", "k", "a", "b"] and total == 400_000
    # A task sorts a bounded number of rows, so there are more tasks for more rows.
    assert keyed.select(F.spark_partition_id()).distinct().count() == 2
    expected = lines.select("k", F.explode("a").alias("a"), "b").select("k", "a", F.explode("b").alias("b"))
    expected = expected.withColumn("sk", F.row_number().over(Window.orderBy("k", "a", "b")).cast("long")).select(*keyed.columns)
    assert keyed.exceptAll(expected).count() == 0 and expected.count() == total


def test_no_combinations(spark, tmp_path):
    spark.createDataFrame([], "k long, a array<long>").write.parquet(f"{tmp_path}/lines")
    keyed, total = combination_keys(spark.read.parquet(f"{tmp_path}/lines"), ["a"], ["k", "a"], 1, "sk", f"{tmp_path}/scratch")
    assert total == 0 and keyed.count() == 0
