"""Loading landed lines under the staging table's column rules.

Lines that keep every rule go to staging and on to the star; the others go to a side table
with each rule they break, so one unusable value never stops a load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.plans.retail import Star, full_reload
from starloom.sources.store import VersionedStore

# Greatest number of characters in each text column, trailing spaces not counted.
WIDTHS = {
    "order_id": 50,
    "ship_mode": 14,
    "customer_name": 50,
    "segment": 50,
    "country": 50,
    "city": 17,
    "state": 50,
    "postal_code": 5,
    "region": 50,
    "product_id": 15,
    "category": 50,
    "sub_category": 50,
    "product_name": 127,
}
# Greatest size of numbers after rounding to two places.
LIMITS = {"discount": 9.99}
LANDING_COLUMNS = ("file_name", "landed_at")


def broken_rules(columns: list[str]) -> Column:
    """Every rule that a row breaks, as structs of ``column_name`` and ``rule``."""
    checks = [(c, "null", F.col(c).isNull()) for c in columns]
    checks += [(c, "length", F.char_length(F.rtrim(c)) > width) for c, width in WIDTHS.items()]
    checks += [(c, "range", ~(F.abs(F.round(c, 2)) <= limit)) for c, limit in LIMITS.items()]
    found = [F.when(bad, F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"))) for c, rule, bad in checks]
    return F.array_compact(F.array(*found))


def load_checked(landed: DataFrame, root: str) -> tuple[Star, DataFrame]:
    """Write accepted and refused lines below ``root`` and build the star from the accepted ones.

    Returns the star and one row per refused line and broken rule.
    """
    spark = landed.sparkSession
    source = [c for c in landed.columns if c not in LANDING_COLUMNS]
    judged = landed.withColumn("broken", broken_rules(source)).withColumn("accepted", F.size("broken") == 0)
    judged.write.mode("errorifexists").partitionBy("accepted").parquet(f"{root}/lines")
    lines = spark.read.schema(judged.schema).parquet(f"{root}/lines")
    star = full_reload(lines.where("accepted").select(*landed.columns), VersionedStore(spark, f"{root}/star"))
    refused = lines.where("not accepted").select("file_name", "row_id", "landed_at", F.explode("broken").alias("broken"))
    return star, refused.select("file_name", "row_id", "landed_at", "broken.*")


# The refused lines in SQL (DuckDB dialect) over the landed order lines.
REFUSED_LINES_SQL = "\nUNION ALL\n".join(
    f"SELECT file_name, row_id, landed_at, '{c}' AS column_name, '{rule}' AS rule FROM order_extract WHERE {bad}"
    for c, rule, bad in [
        *[
            (c, "null", f"{c} IS NULL")
            for c in ("row_id", "order_date", "ship_date", "customer_id", "sales", "quantity", "discount", "profit", *WIDTHS)
        ],
        *[(c, "length", f"length(rtrim({c}, ' ')) > {width}") for c, width in WIDTHS.items()],
        *[(c, "range", f"NOT coalesce(abs(round({c}, 2)) <= {limit}, true)") for c, limit in LIMITS.items()],
    ]
)
