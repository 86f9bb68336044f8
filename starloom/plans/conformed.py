"""A fact with exactly one row per current order line and one member per business key.

Texts that differ only in case or outer spaces mean the same member.  A line whose key is
incomplete points to the unknown member 0, so no line is lost, and each key has one member,
so none is doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import exact_sum
from starloom.operators.facts import DEFAULT_BROADCAST_ROWS, maybe_broadcast, measured_bytes
from starloom.operators.keys import dense_keys
from starloom.plans.customers import CURRENT_LINES_SQL
from starloom.sources.store import VersionedStore, new_version_id

# Dimension: (business key, {attribute: column of the order line}).
MEMBERS = {
    "customer": (("customer_id",), {"customer_name": "customer_name", "customer_segment": "segment"}),
    "product": (("product_id", "product_name"), {"product_category": "category", "product_sub_category": "sub_category"}),
    "geog": (("postal_code", "city"), {"region": "region", "state": "state"}),
    "ship_mode": (("ship_mode",), {"ship_mode": "ship_mode"}),
}


def conformed_members(lines: DataFrame, name: str) -> tuple[DataFrame, int]:
    """The members of a dimension with keys from 1, attributes from each one's newest line, and the unknown member 0."""
    keys, attributes = MEMBERS[name]
    named = [F.lower(F.trim(c)).alias(f"{name}_key{i}") for i, c in enumerate(keys)]
    shown = F.struct(*[F.col(c).alias(a) for a, c in attributes.items()])
    known = lines.dropna(subset=list(keys)).select(*named, shown.alias("shown"), F.struct("landed_at", "row_id").alias("age"))
    key_names = [f"{name}_key{i}" for i in range(len(keys))]
    known = known.groupBy(*key_names).agg(F.max_by("shown", "age").alias("shown"))
    members, n = dense_keys(known.select(*key_names, "shown.*"), key_names, f"{name}_sk")
    unknown = lines.sparkSession.range(1).select(F.col("id").alias(f"{name}_sk"))
    return members.unionByName(unknown, allowMissingColumns=True), n + 1


def conformed_order_fact(lines: DataFrame, store: VersionedStore) -> DataFrame:
    """Write the four dimensions and the fact as one version, which is committed only if lines and sales add up.

    ``lines`` holds one row per order line and should be a stored table, as it is read several times.
    """
    version, written, fact = new_version_id(), [], lines
    for name, (keys, attributes) in MEMBERS.items():
        members, n = conformed_members(lines, name)
        members = store.write(version, f"dim_{name}", members)
        written.append(f"dim_{name}")
        members = members.select(*[F.col(c).alias(f"_{c}") for c in members.columns])
        side = maybe_broadcast(members, n, DEFAULT_BROADCAST_ROWS, measured_bytes(members))
        same = [F.lower(F.trim(lines[c])) == side[f"_{name}_key{i}"] for i, c in enumerate(keys)]
        fact = fact.join(side, same, "left")
    member = lambda name: [
        F.coalesce(f"_{name}_sk", F.lit(0)).cast("bigint").alias(f"{name}_sk"),
        *[F.col(f"_{a}").alias(a) for a in MEMBERS[name][1]],
    ]
    fact = fact.select(
        "row_id",
        "order_id",
        "order_date",
        F.to_date("ship_date").alias("ship_date"),
        *[column for name in MEMBERS for column in member(name)],
        "sales",
        F.col("quantity").alias("qty"),
        "discount",
        "profit",
    )
    fact = store.write(version, "conformed_order_fact", fact)
    totals = [df.agg(F.count("*"), exact_sum("sales")).first() for df in (lines, fact)]
    if totals[0] != totals[1]:
        raise RuntimeError(f"lines and sales of the fact {tuple(totals[1])} differ from the input's {tuple(totals[0])}")
    store.commit(version, [*written, "conformed_order_fact"])
    return fact


def _member_sql(name: str) -> str:
    keys, attributes = MEMBERS[name]
    parts = ", ".join(f"lower(trim({c}, ' ')) AS k{i}" for i, c in enumerate(keys))
    names = ", ".join(f"k{i}" for i in range(len(keys)))
    present = " AND ".join(f"{c} IS NOT NULL" for c in keys)
    shown = ", ".join(f"{c} AS {a}" for a, c in attributes.items())
    return f"""{name} AS (
  SELECT CAST(row_number() OVER (ORDER BY {names}) AS BIGINT) AS {name}_sk, * EXCLUDE (rn) FROM (
    SELECT {parts}, {shown}, row_number() OVER (PARTITION BY {names} ORDER BY landed_at DESC NULLS LAST, row_id DESC NULLS LAST) AS rn
    FROM lines WHERE {present}) WHERE rn = 1)"""


# The same fact in SQL (DuckDB dialect) over the landed order lines.
CONFORMED_ORDER_FACT_SQL = (
    f"WITH lines AS ({CURRENT_LINES_SQL}), "
    + ", ".join(_member_sql(name) for name in MEMBERS)
    + """
SELECT l.row_id, l.order_id, l.order_date, CAST(l.ship_date AS DATE) AS ship_date,
       COALESCE(customer_sk, 0) AS customer_sk, c.customer_name, c.customer_segment,
       COALESCE(product_sk, 0) AS product_sk, p.product_category, p.product_sub_category,
       COALESCE(geog_sk, 0) AS geog_sk, g.region, g.state, COALESCE(ship_mode_sk, 0) AS ship_mode_sk, m.ship_mode,
       l.sales, l.quantity AS qty, l.discount, l.profit
FROM lines l LEFT JOIN customer c ON lower(trim(l.customer_id, ' ')) = c.k0
LEFT JOIN product p ON lower(trim(l.product_id, ' ')) = p.k0 AND lower(trim(l.product_name, ' ')) = p.k1
LEFT JOIN geog g ON lower(trim(l.postal_code, ' ')) = g.k0 AND lower(trim(l.city, ' ')) = g.k1
LEFT JOIN ship_mode m ON lower(trim(l.ship_mode, ' ')) = m.k0"""
)
