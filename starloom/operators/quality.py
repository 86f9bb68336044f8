"""Post-load data-quality checks.

Each check returns its findings as rows (an empty result means healthy) or,
for counts, exactly one row.  Checks report and never block a load.  The
suite turns every check into one finding count with PASS or FAIL, computing
all counts in a single job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.money import rounded_total
from starloom.functions.text import natural_key_text

# Default expected row counts: those of the classic 9,994-line sample order extract.
SAMPLE_ROW_COUNTS = {
    "staging": 9994,
    "dim_ship_mode": 4,
    "dim_geog": 632,
    "dim_product": 1894,
    "dim_customer": 794,
    "dim_date": 1458,
    "fact_order_item": 9994,
}


def _pass_fail(cond: Column) -> Column:
    return F.when(cond, F.lit("PASS")).otherwise(F.lit("FAIL"))


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_row_counts(tables: dict[str, DataFrame], expected: dict[str, int]) -> DataFrame:
    """expected_rows against actual_rows per object, PASS or FAIL each."""
    parts = [
        tables[name].agg(F.count(F.lit(1)).alias("actual_rows")).select(
            F.lit(name).alias("object_name"), F.lit(exp).cast("bigint").alias("expected_rows"), "actual_rows"
        )
        for name, exp in expected.items()
    ]
    return _union(parts).withColumn("result", _pass_fail(F.col("expected_rows") == F.col("actual_rows")))


def _sides(staging: DataFrame, fact: DataFrame, col: str | None = None) -> DataFrame:
    """Staging and fact stacked into one frame with a side flag (and one value column)."""
    value = [F.col(col).alias("_v")] if col else []
    return staging.select(F.lit(True).alias("_staging"), *value).unionByName(
        fact.select(F.lit(False).alias("_staging"), *value)
    )


def reconcile_rows(staging: DataFrame, fact: DataFrame) -> DataFrame:
    """staging_rows, fact_rows and PASS when they are equal; always one row, from one aggregate."""
    both = _sides(staging, fact).agg(
        F.count_if(F.col("_staging")).alias("staging_rows"), F.count_if(~F.col("_staging")).alias("fact_rows")
    )
    return both.withColumn("result", _pass_fail(F.col("staging_rows") == F.col("fact_rows")))


def reconcile_totals(staging: DataFrame, fact: DataFrame, col: str = "sales") -> DataFrame:
    """Exact totals rounded to cents on both sides; PASS only when equal (a null fails)."""
    both = _sides(staging, fact, col).agg(
        rounded_total(F.when(F.col("_staging"), F.col("_v")), 2).alias(f"staging_{col}"),
        rounded_total(F.when(~F.col("_staging"), F.col("_v")), 2).alias(f"fact_{col}"),
    )
    return both.withColumn("result", _pass_fail(F.col(f"staging_{col}") == F.col(f"fact_{col}")))


def check_duplicate_keys(dims: dict[str, DataFrame], lookup_keys: dict[str, Sequence[str]]) -> DataFrame:
    """Lookup keys held by more than one member, per dimension."""
    parts = []
    for name, key in lookup_keys.items():
        parts.append(
            dims[name]
            .groupBy(*key)
            .agg(F.count(F.lit(1)).alias("member_count"))
            .where(F.col("member_count") > 1)
            .select(
                F.lit(f"duplicate_{name}").alias("check_name"),
                natural_key_text(*[F.col(k) for k in key]).alias("natural_key"),
                "member_count",
            )
        )
    return _union(parts)


def check_null_keys(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fact rows with any null foreign key; always one row, 0 when healthy."""
    any_null = None
    for k in keys:
        c = F.col(k).isNull()
        any_null = c if any_null is None else any_null | c
    return fact.agg(F.count_if(any_null).cast("bigint").alias("null_key_rows"))


def mark_parents(
    fact: DataFrame,
    dims: dict[str, DataFrame],
    relationships,
    rows: dict[str, int] | None = None,
    sizes: dict[str, int] | None = None,
) -> DataFrame:
    """The fact with one boolean ``_has_<fk>`` per relationship: whether the key finds its parent.

    All relationships are tested in one pass over the fact; each parent key set
    is broadcast within its checked size.
    """
    from starloom.operators.facts import DEFAULT_BROADCAST_ROWS, maybe_broadcast

    out = fact
    for _, fk, parent, pk in relationships:
        keys = dims[parent].select(F.col(pk).alias(f"_p_{fk}")).withColumn(f"_has_{fk}", F.lit(True))
        keys = maybe_broadcast(keys, (rows or {}).get(parent), DEFAULT_BROADCAST_ROWS, (sizes or {}).get(parent))
        out = out.join(keys, out[fk] == keys[f"_p_{fk}"], "left").drop(f"_p_{fk}")
        out = out.withColumn(f"_has_{fk}", F.coalesce(F.col(f"_has_{fk}"), F.lit(False)))
    return out


def check_orphans(fact: DataFrame, dims: dict[str, DataFrame], relationships, rows=None, sizes=None) -> DataFrame:
    """Fact rows whose foreign key is null or has no parent member, one row per failing key."""
    marked = mark_parents(fact.select("fact_sk", "row_id", *[r[1] for r in relationships]), dims, relationships,
                          rows, sizes)
    failing = F.array_compact(
        F.array(*[F.when(~F.col(f"_has_{fk}"), F.lit(f"orphan_{fk}")) for _, fk, _, _ in relationships])
    )
    return marked.select(F.explode(failing).alias("check_name"), "fact_sk", "row_id")


def check_ship_before_order(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Lines shipped before their order date; same-day shipping passes, null ship dates are skipped."""
    cal = calendar.select(F.col("date_sk").alias("order_date_sk"), F.col("date_value").alias("order_date"))
    return (
        fact.join(cal, "order_date_sk")
        .where(F.col("ship_date") < F.col("order_date"))
        .select(F.lit("ship_before_order").alias("check_name"), "fact_sk", "row_id", "order_date", "ship_date")
    )


def check_positive_qty(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("qty") <= 0).select(
        F.lit("non_positive_qty").alias("check_name"), "fact_sk", "row_id", "qty"
    )


def check_discount_range(fact: DataFrame) -> DataFrame:
    return fact.where((F.col("discount") < 0) | (F.col("discount") > 1)).select(
        F.lit("discount_out_of_range").alias("check_name"), "fact_sk", "row_id", "discount"
    )


def check_constraints(fact: DataFrame, dims: dict[str, DataFrame], relationships, rows=None, sizes=None) -> DataFrame:
    """One row per fact-to-dimension relationship with its orphan count and whether it holds."""
    marked = mark_parents(fact.select(*[r[1] for r in relationships]), dims, relationships, rows, sizes)
    counts = marked.agg(*[F.count_if(~F.col(f"_has_{fk}")).alias(fk) for _, fk, _, _ in relationships])
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("constraint_name"),
                F.lit(fk).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                F.col(fk).alias("orphan_rows"),
            )
            for name, fk, parent, _ in relationships
        ]
    )
    return counts.select(F.inline(entries)).withColumn("holds", F.col("orphan_rows") == 0)


def finding_count(name: str, findings: DataFrame) -> DataFrame:
    return findings.agg(F.count(F.lit(1)).alias("findings")).select(F.lit(name).alias("check_name"), "findings")


def suite(counts: Sequence[DataFrame]) -> DataFrame:
    """Stack per-check finding counts and mark each PASS (0) or FAIL."""
    return _union(counts).withColumn("result", _pass_fail(F.col("findings") == 0))


SUITE_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("findings", T.LongType()),
        T.StructField("result", T.StringType()),
    ]
)
