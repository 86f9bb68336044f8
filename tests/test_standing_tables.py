"""Merges into stored tables: only what changed is written again, and the result is that of a rebuild."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from starloom.plans.customer_history import CustomerHistory
from starloom.plans.retail import full_reload, retail_star, scratch_dir
from starloom.plans.semantic import BusinessModel
from starloom.plans.standing_customers import StandingCustomers
from starloom.sources.store import VersionedStore
from starloom.sources.tables import order_extract
from tests.sqlcheck import rows_of

UPDATES = "change_id long, customer_id string, customer_name string, segment string, city string, state string, postal_code string, region string, changed_at timestamp_ntz"


def _change(number: int, customer: str, segment: str | None, day: int):
    return (number, customer, "Ann", segment, "Rye", "NY", "1", "East", dt.datetime(2024, 1, day))


def test_a_batch_touches_only_its_customers(spark):
    history = CustomerHistory(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), buckets=16)
    first = [_change(i, f"C{i}", "Home", 1) for i in range(40)]
    history.load(spark.createDataFrame(first, UPDATES))
    places, keys = history.table.places(), {r["change_id"]: r["customer_sk"] for r in history.table.read().collect()}
    # One real change, one that is ended again in the same batch, one that alters nothing, and a new customer.
    later = [_change(50, "C3", "Office", 5), _change(51, "C3", None, 6), _change(52, "C4", "Home", 7), _change(53, "New", "Home", 8)]
    found = history.load(spark.createDataFrame(first + later, UPDATES)).collect()
    changed = {r["change_id"]: (r["merge_action"], r["end_date"] and r["end_date"].day, r["current_flag"]) for r in found if r["merge_action"] != "kept"}
    assert changed == {3: ("expired", 5, False), 50: ("added", 6, False), 51: ("added", None, True), 53: ("added", None, True)}
    assert {r["change_id"]: r["customer_sk"] for r in found if r["change_id"] < 50} == keys
    assert {r["change_id"]: r["customer_sk"] for r in found if r["change_id"] >= 50} == {50: 41, 51: 42, 53: 43}
    assert sum(places.get(bucket) != place for bucket, place in history.table.places().items()) <= 2
    again = history.table.places()
    assert {r["merge_action"] for r in history.load(spark.createDataFrame(first + later, UPDATES)).collect()} == {"kept"}
    assert history.table.places() == again and history.audit().count() == 3


def test_a_rate_too_large_for_the_fact_is_set_aside(spark, data_dir):
    """One discount of 12.5 neither stops the load nor reaches the fact; it is made up for the test."""
    landed = order_extract(spark, os.path.join(data_dir, "odd")).limit(60)
    bad = landed.where("discount is not null").limit(1).selectExpr(*[c if c != "discount" else "12.5D as discount" for c in landed.columns])
    store = VersionedStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    star = full_reload(landed.unionByName(bad), store)
    assert [r["discount"] for r in store.read("refused_lines").collect()] == [12.5]
    assert star.fact.where("discount >= 10").count() == 0 and star.fact.count() > 0


def test_business_names(spark, data_dir):
    star = retail_star(spark, os.path.join(data_dir, "odd"))
    model = BusinessModel(star)
    assert "Ship Mode" in model.publish()
    assert spark.table("global_temp.`Ship Mode`").columns == ["Ship Mode"]
    with pytest.raises(KeyError):
        model.evaluate(["Total Sales"], ["Customer[Customer Key]"])
    shipped = model.evaluate(["Order Lines"], date_role="Ship Date", by=["Date[Year]"])
    years = star.fact.where("ship_date is not null").groupBy("ship_date").count().selectExpr("year(ship_date) y", "count n").groupBy("y").sum("n")
    assert rows_of(shipped.collect()) == rows_of(years.collect())


def test_customer_changes_touch_their_buckets(spark):
    """Three customers; a change renames one, leaves its segment, and brings a new one."""
    day = dt.datetime(2024, 1, 1)
    lines = [(i, f"C-{i}", f"name {i}", "Home", day.date(), day, "f") for i in (1, 2, 3)]
    kind = "row_id long, customer_id string, customer_name string, segment string, order_date date, landed_at timestamp_ntz, file_name string"
    keys = spark.createDataFrame([(7, "C-1"), (4, "C-1"), (5, "C-2"), (6, "C-3")], "customer_sk long, customer_id string")
    table = StandingCustomers(spark, scratch_dir(spark, "customers_test"))
    table.initialize(spark.createDataFrame(lines, kind), keys)
    before = table.table.places()
    changes = [(1, "C-2", "old", "Office", day), (2, "C-2", "new", None, day), (3, "D-1", None, "Office", day)]
    updates = spark.createDataFrame(changes, "change_id long, customer_id string, customer_name string, segment string, changed_at timestamp_ntz")
    touched = table.merge(updates)
    after = table.table.places()
    assert len(touched) <= 2 and all(after[b] == place for b, place in before.items() if b not in touched)
    # Key 7 went to a second member of the first customer, so the next one is 8.
    expected = [(4, "C-1", "name 1", "Home"), (5, "C-2", "new", "Home"), (6, "C-3", "name 3", "Home"), (8, "D-1", None, "Office")]
    assert sorted(map(tuple, table.read().collect())) == expected
    assert table.merge(updates.limit(0)) == [] and table.table.places() == after
