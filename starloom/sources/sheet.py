"""Spreadsheet exports conformed to the typed staging schema.

A spreadsheet stores every number as a float, so ids, quantities and postal
codes arrive as doubles and postal codes lose their leading zeros.  Rows whose
cells are all empty are dropped; nothing else is rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.sources.tables import STAGING_FIELDS


def conform_sheet(sheet: DataFrame, postal_width: int = 5) -> DataFrame:
    """Typed 21-column staging rows from a spreadsheet-shaped order table."""
    names = [n for n, _ in STAGING_FIELDS]
    all_null = None
    for n in names:
        c = F.col(n).isNull()
        all_null = c if all_null is None else all_null & c
    postal = F.col("postal_code").cast("bigint").cast("string")
    conformed = {
        "row_id": F.col("row_id").cast("bigint"),
        "order_date": F.to_date("order_date"),
        "ship_date": F.col("ship_date").cast("timestamp_ntz"),
        "postal_code": F.when(F.length(postal) < postal_width, F.lpad(postal, postal_width, "0")).otherwise(postal),
        "quantity": F.col("quantity").cast("int"),
    }
    return sheet.where(~all_null).select(*[conformed.get(n, F.col(n).cast(t)).alias(n) for n, t in STAGING_FIELDS])


CONFORM_ORDER_SHEET_SQL = """
SELECT CAST(row_id AS BIGINT) AS row_id, order_id, CAST(order_date AS DATE) AS order_date, ship_date, ship_mode,
       customer_id, customer_name, segment, country, city, state,
       CASE WHEN length(CAST(CAST(postal_code AS BIGINT) AS VARCHAR)) < 5
            THEN lpad(CAST(CAST(postal_code AS BIGINT) AS VARCHAR), 5, '0')
            ELSE CAST(CAST(postal_code AS BIGINT) AS VARCHAR) END AS postal_code,
       region, product_id, category, sub_category, product_name, sales, CAST(quantity AS INTEGER) AS quantity,
       discount, profit
FROM order_sheet
WHERE NOT (row_id IS NULL AND order_id IS NULL AND order_date IS NULL AND ship_date IS NULL AND ship_mode IS NULL
       AND customer_id IS NULL AND customer_name IS NULL AND segment IS NULL AND country IS NULL AND city IS NULL
       AND state IS NULL AND postal_code IS NULL AND region IS NULL AND product_id IS NULL AND category IS NULL
       AND sub_category IS NULL AND product_name IS NULL AND sales IS NULL AND quantity IS NULL
       AND discount IS NULL AND profit IS NULL)"""
