"""Quality checks and profiles applied to the retail star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import rounded_total
from starloom.operators import quality
from starloom.operators.facts import DEFAULT_BROADCAST_ROWS, maybe_broadcast
from starloom.operators.facts import lookup_rejects as lookup_rejects_of
from starloom.operators.facts import mark_lookups
from starloom.operators.profiling import describe_columns, profile_lengths, table_stats
from starloom.plans.retail import LOOKUP_KEYS, LOOKUPS, RELATIONSHIPS, RETAIL_STAR_SQL, STAR_TABLES, Star

FACT_FOREIGN_KEYS = ["customer_sk", "product_sk", "ship_mode_sk", "geog_sk", "order_date_sk"]

# Text columns of the landed order extract, in table order.
STAGING_TEXT_COLUMNS = [
    "order_id",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
    "product_id",
    "category",
    "sub_category",
    "product_name",
    "file_name",
]


def check_row_counts(star: Star, expected: dict[str, int] | None = None) -> DataFrame:
    tables = {"staging": star.staging, **{t: star[t] for t in STAR_TABLES}}
    return quality.check_row_counts(tables, expected or quality.SAMPLE_ROW_COUNTS)


def reconcile_rows(star: Star) -> DataFrame:
    return quality.reconcile_rows(star.staging, star.fact)


def reconcile_totals(star: Star) -> DataFrame:
    return quality.reconcile_totals(star.staging, star.fact, "sales")


def check_duplicate_keys(star: Star) -> DataFrame:
    return quality.check_duplicate_keys(star.tables, LOOKUP_KEYS)


def check_null_keys(star: Star) -> DataFrame:
    return quality.check_null_keys(star.fact, FACT_FOREIGN_KEYS)


def check_orphans(star: Star) -> DataFrame:
    return quality.check_orphans(star.fact, star.tables, RELATIONSHIPS, star.rows, star.sizes)


def check_ship_before_order(star: Star) -> DataFrame:
    return quality.check_ship_before_order(star.fact, star["dim_date"])


def check_positive_qty(star: Star) -> DataFrame:
    return quality.check_positive_qty(star.fact)


def check_discount_range(star: Star) -> DataFrame:
    return quality.check_discount_range(star.fact)


def check_constraints(star: Star) -> DataFrame:
    return quality.check_constraints(star.fact, star.tables, RELATIONSHIPS, star.rows, star.sizes)


def lookup_rejects(star: Star) -> DataFrame:
    """Staging rows the fact load drops, one row per failing dimension."""
    return lookup_rejects_of(star.staging, star.tables, LOOKUPS, dim_rows=star.rows, dim_sizes=star.sizes)


def quality_suite(star: Star) -> DataFrame:
    """One finding count and PASS/FAIL per post-load check.

    The fact is read once for all fact checks and staging once for the lookup
    and reconciliation checks: each dimension contributes its key set through
    a left join (broadcast within the checked size), and the findings are
    conditional counts of one aggregate.  The result equals counting the rows
    of each individual check.
    """
    cal = star["dim_date"].select(F.col("date_sk").alias("_order_date_sk"), F.col("date_value").alias("_order_date"))
    cal = maybe_broadcast(cal, star.rows.get("dim_date"), DEFAULT_BROADCAST_ROWS, star.sizes.get("dim_date"))
    fact = quality.mark_parents(star.fact, star.tables, RELATIONSHIPS, star.rows, star.sizes)
    fact = fact.join(cal, fact["order_date_sk"] == cal["_order_date_sk"], "left")
    orphans = None
    for _, fk, _, _ in RELATIONSHIPS:
        t = F.count_if(~F.col(f"_has_{fk}"))
        orphans = t if orphans is None else orphans + t
    any_null = None
    for fk in FACT_FOREIGN_KEYS:
        c = F.col(fk).isNull()
        any_null = c if any_null is None else any_null | c
    fact_side = fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        rounded_total("sales", 2).alias("fact_sales"),
        F.count_if(any_null).alias("null_keys"),
        orphans.alias("orphans"),
        F.count_if(F.col("ship_date") < F.col("_order_date")).alias("ship_before_order"),
        F.count_if(F.col("qty") <= 0).alias("non_positive_qty"),
        F.count_if((F.col("discount") < 0) | (F.col("discount") > 1)).alias("discount_out_of_range"),
    )
    staging = mark_lookups(star.staging, star.tables, LOOKUPS, star.rows, DEFAULT_BROADCAST_ROWS, star.sizes)
    misses = None
    for i in range(len(LOOKUPS)):
        t = F.count_if(~F.col(f"_hit{i}"))
        misses = t if misses is None else misses + t
    staging_side = staging.agg(
        F.count(F.lit(1)).alias("staging_rows"),
        rounded_total("sales", 2).alias("staging_sales"),
        misses.alias("lookup_rejects"),
    )
    duplicates = quality.finding_count("duplicate_keys", check_duplicate_keys(star)).select(
        F.col("findings").alias("duplicate_keys")
    )
    # The three one-row aggregates are stacked as (name, value) pairs and
    # spread back into one row by a tiny aggregate.
    def long(df: DataFrame) -> DataFrame:
        pairs = [F.struct(F.lit(c).alias("name"), F.col(c).cast("decimal(38,2)").alias("value")) for c in df.columns]
        return df.select(F.inline(F.array(*pairs)))

    stacked = long(fact_side).unionByName(long(staging_side)).unionByName(long(duplicates))
    names = fact_side.columns + staging_side.columns + duplicates.columns
    both = stacked.agg(*[F.max(F.when(F.col("name") == n, F.col("value"))).alias(n) for n in names])

    def mismatch(a: str, b: str):
        return F.when(F.col(a) == F.col(b), 0).otherwise(1)

    rows = F.array(
        *[
            F.struct(F.lit(name).alias("check_name"), value.cast("bigint").alias("findings"))
            for name, value in (
                ("reconcile_rows", mismatch("staging_rows", "fact_rows")),
                ("reconcile_totals", mismatch("staging_sales", "fact_sales")),
                ("duplicate_keys", F.col("duplicate_keys")),
                ("null_keys", F.col("null_keys")),
                ("orphans", F.col("orphans")),
                ("ship_before_order", F.col("ship_before_order")),
                ("non_positive_qty", F.col("non_positive_qty")),
                ("discount_out_of_range", F.col("discount_out_of_range")),
                ("lookup_rejects", F.col("lookup_rejects")),
            )
        ]
    )
    return quality.suite([both.select(F.inline(rows))])


def profile_staging_lengths(star_or_staging) -> DataFrame:
    staging = star_or_staging.staging if isinstance(star_or_staging, Star) else star_or_staging
    return profile_lengths(staging, STAGING_TEXT_COLUMNS)


def describe_star(star: Star) -> DataFrame:
    tables = {"order_extract": star.staging, **{t: star[t] for t in STAR_TABLES}}
    return describe_columns(star.staging.sparkSession, tables)


def star_stats(star: Star) -> DataFrame:
    return table_stats({t: star[t] for t in STAR_TABLES})


_ROWS_SQL = "CAST(COUNT(*) AS BIGINT)"
CHECK_ROW_COUNTS_SQL = RETAIL_STAR_SQL + ", counts AS (" + " UNION ALL ".join(
    f"SELECT '{name}' AS object_name, CAST({exp} AS BIGINT) AS expected_rows, {_ROWS_SQL} AS actual_rows "
    f"FROM {'order_extract' if name == 'staging' else name}"
    for name, exp in quality.SAMPLE_ROW_COUNTS.items()
) + """)
SELECT *, CASE WHEN expected_rows = actual_rows THEN 'PASS' ELSE 'FAIL' END AS result FROM counts"""
RECONCILE_ROWS_SQL = RETAIL_STAR_SQL + """
SELECT s.n AS staging_rows, f.n AS fact_rows, CASE WHEN s.n = f.n THEN 'PASS' ELSE 'FAIL' END AS result
FROM (SELECT CAST(COUNT(*) AS BIGINT) AS n FROM order_extract) s,
     (SELECT CAST(COUNT(*) AS BIGINT) AS n FROM fact_order_item) f"""
RECONCILE_TOTALS_SQL = RETAIL_STAR_SQL + """
SELECT s.v AS staging_sales, f.v AS fact_sales, CASE WHEN s.v = f.v THEN 'PASS' ELSE 'FAIL' END AS result
FROM (SELECT CAST(ROUND(SUM(CAST(sales AS DECIMAL(18,4))), 2) AS DECIMAL(18,2)) AS v FROM order_extract) s,
     (SELECT CAST(ROUND(SUM(CAST(sales AS DECIMAL(18,4))), 2) AS DECIMAL(18,2)) AS v FROM fact_order_item) f"""
CHECK_DUPLICATE_KEYS_SQL = RETAIL_STAR_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT 'duplicate_{name}' AS check_name, concat_ws('|', "
    + ", ".join(f"CAST({k} AS VARCHAR)" for k in key)
    + f") AS natural_key, CAST(COUNT(*) AS BIGINT) AS member_count FROM {name} GROUP BY "
    + ", ".join(key)
    + " HAVING COUNT(*) > 1"
    for name, key in LOOKUP_KEYS.items()
)
CHECK_NULL_KEYS_SQL = RETAIL_STAR_SQL + """
SELECT CAST(COUNT(*) FILTER (WHERE customer_sk IS NULL OR product_sk IS NULL OR ship_mode_sk IS NULL
                              OR geog_sk IS NULL OR order_date_sk IS NULL) AS BIGINT) AS null_key_rows
FROM fact_order_item"""
CHECK_ORPHANS_SQL = RETAIL_STAR_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT 'orphan_{fk}' AS check_name, f.fact_sk, f.row_id FROM fact_order_item f "
    f"WHERE f.{fk} IS NULL OR NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pk} = f.{fk})"
    for _, fk, parent, pk in RELATIONSHIPS
)
CHECK_SHIP_BEFORE_ORDER_SQL = RETAIL_STAR_SQL + """
SELECT 'ship_before_order' AS check_name, f.fact_sk, f.row_id, d.date_value AS order_date, f.ship_date
FROM fact_order_item f JOIN dim_date d ON f.order_date_sk = d.date_sk WHERE f.ship_date < d.date_value"""
CHECK_POSITIVE_QTY_SQL = RETAIL_STAR_SQL + """
SELECT 'non_positive_qty' AS check_name, fact_sk, row_id, qty FROM fact_order_item WHERE qty <= 0"""
CHECK_DISCOUNT_RANGE_SQL = RETAIL_STAR_SQL + """
SELECT 'discount_out_of_range' AS check_name, fact_sk, row_id, discount FROM fact_order_item
WHERE discount < 0 OR discount > 1"""
CHECK_CONSTRAINTS_SQL = RETAIL_STAR_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS constraint_name, '{fk}' AS child_column, '{parent}' AS parent_table, "
    f"CAST(COUNT(*) AS BIGINT) AS orphan_rows, COUNT(*) = 0 AS holds FROM fact_order_item f "
    f"WHERE f.{fk} IS NULL OR NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pk} = f.{fk})"
    for name, fk, parent, pk in RELATIONSHIPS
)
LOOKUP_REJECTS_SQL = RETAIL_STAR_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT s.row_id, s.file_name, '{lk.dimension}' AS dimension FROM order_extract s WHERE NOT EXISTS "
    f"(SELECT 1 FROM {lk.dimension} d WHERE "
    + " AND ".join(f"d.{d} = s.{s_}" for s_, d in lk.pairs)
    + ")"
    for lk in LOOKUPS
)
_FINDINGS = {
    "duplicate_keys": CHECK_DUPLICATE_KEYS_SQL,
    "orphans": CHECK_ORPHANS_SQL,
    "ship_before_order": CHECK_SHIP_BEFORE_ORDER_SQL,
    "non_positive_qty": CHECK_POSITIVE_QTY_SQL,
    "discount_out_of_range": CHECK_DISCOUNT_RANGE_SQL,
}
QUALITY_SUITE_SQL = (
    RETAIL_STAR_SQL
    + ", "
    + ", ".join(f"q_{n} AS ({sql[len(RETAIL_STAR_SQL):]})" for n, sql in _FINDINGS.items())
    + ", rr AS ("
    + RECONCILE_ROWS_SQL[len(RETAIL_STAR_SQL):]
    + "), rt AS ("
    + RECONCILE_TOTALS_SQL[len(RETAIL_STAR_SQL):]
    + "), nk AS ("
    + CHECK_NULL_KEYS_SQL[len(RETAIL_STAR_SQL):]
    + """), counts AS (
SELECT 'reconcile_rows' AS check_name, CAST(CASE WHEN result = 'FAIL' THEN 1 ELSE 0 END AS BIGINT) AS findings FROM rr
UNION ALL SELECT 'reconcile_totals', CASE WHEN result = 'FAIL' THEN 1 ELSE 0 END FROM rt
UNION ALL SELECT 'null_keys', null_key_rows FROM nk
"""
    + "\n".join(f"UNION ALL SELECT '{n}', COUNT(*) FROM q_{n}" for n in _FINDINGS)
    + """)
SELECT check_name, findings, CASE WHEN findings = 0 THEN 'PASS' ELSE 'FAIL' END AS result FROM counts"""
)
PROFILE_LENGTHS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(MIN(length(rtrim({c}, ' '))) AS INTEGER) AS min_length, "
    f"CAST(MAX(length(rtrim({c}, ' '))) AS INTEGER) AS max_length FROM order_extract"
    for c in STAGING_TEXT_COLUMNS
)
PROFILE_DOMAIN_SQL = """
SELECT CAST(row_number() OVER (ORDER BY segment) AS INTEGER) AS position, segment AS value,
       CAST(COUNT(*) AS BIGINT) AS value_rows
FROM order_extract WHERE segment IS NOT NULL GROUP BY segment"""
PROFILE_SHIP_TIMES_SQL = """
SELECT strftime(ship_date, '%H:%M:%S') AS time_of_day, CAST(COUNT(*) AS BIGINT) AS value_rows
FROM order_extract WHERE ship_date IS NOT NULL GROUP BY 1"""
