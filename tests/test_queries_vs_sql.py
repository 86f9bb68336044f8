"""Every query that SQL can state is compared with its statement, on the odd tables
(nulls, repeated rows and keys) and on the smallest scale."""

from __future__ import annotations

import os

import pytest
from starloom.plans import  loads, measures
from starloom.streaming.daily_totals import DAILY_TOTALS_SQL
from tests.sqlcheck import assert_same, duck


@pytest.fixture(scope="module")
def odd(data_dir):
    path = os.path.join(data_dir, "odd")
    return path, duck(path)


def test_daily_totals_statement_is_the_batch_answer(spark, odd):
    path, con = odd
    from pyspark.sql import functions as F

    from starloom.sources.tables import order_extract

    batch = (
        order_extract(spark, path)
        .where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(
            F.sum("quantity").cast("bigint").alias("total_qty"),
            F.sum(F.col("sales").cast("decimal(18,4)")).cast("double").alias("total_sales"),
            F.count(F.lit(1)).alias("order_lines"),
        )
    )
    assert_same(batch, con, DAILY_TOTALS_SQL)
