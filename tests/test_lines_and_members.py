"""Reports read order lines before they multiply by members, and build no more of the star than they need."""

from __future__ import annotations

from dataclasses import replace

import pytest
from starloom.plans.retail import  retail_star
from tests import golden


@pytest.fixture
def folder(spark, tmp_path) -> str:
    """The worked-out lines, with one customer known under two names, a product in two categories and a place in two regions."""
    lines = golden.with_change(4, customer_name="A. Alder", category="Technology", region="North")
    golden.staging(spark, lines).write.parquet(f"{tmp_path}/order_extract.parquet")
    updates = spark.createDataFrame(
        [(1, "2017-01-01", "AA-00001", "Ari Elder", None)],
        "change_id long, changed_at string, customer_id string, customer_name string, segment string",
    )
    updates.selectExpr("change_id", "cast(changed_at as timestamp_ntz) changed_at", "customer_id", "customer_name", "segment").write.parquet(
        f"{tmp_path}/customer_updates.parquet"
    )
    return str(tmp_path)


def test_star_starts_anew_after_a_failed_write(spark, folder, monkeypatch):
    from starloom.plans import retail

    def fail(star):
        raise RuntimeError("no space")

    with monkeypatch.context() as patched:
        patched.setattr(retail, "add_fact", fail)
        with pytest.raises(RuntimeError):
            retail_star(spark, folder)
    assert retail_star(spark, folder).fact.count() > len(golden.LINES)
