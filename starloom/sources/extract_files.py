"""Raw extract files: Windows-1252 lines to typed staging rows, with a quarantine.

Each physical line is one row of ``extract_lines`` (file_name, line_no, line
bytes).  Decoding, splitting and conversion are column expressions, so lines
are parsed in parallel without Python.  Windows-1252 agrees with ISO-8859-1
except in bytes 0x80-0x9F, so lines are decoded as ISO-8859-1 and those 32
characters are translated; the translation table is derived from Python's
cp1252 codec.

CSV fields are separated by commas and may be double-quoted with inner quotes
doubled; TSV fields are separated by tabs with no quoting.  Line 1 of each
file is the header and empty lines are skipped.  Every other line either loads
or is quarantined with the first failing test: field_count, missing_key,
bad_date, bad_number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import parse_dmy
from starloom.sources.tables import STAGING_FIELDS


def _cp1252_high_block() -> tuple[str, str]:
    """ISO-8859-1 characters U+0080..U+009F and their Windows-1252 meanings."""
    src, dst = [], []
    for b in range(0x80, 0xA0):
        try:
            ch = bytes([b]).decode("cp1252")
        except UnicodeDecodeError:
            ch = chr(b)
        src.append(chr(b))
        dst.append(ch)
    return "".join(src), "".join(dst)


_HIGH_SRC, _HIGH_DST = _cp1252_high_block()

# One CSV field behind its comma: a double-quoted run (inner quotes doubled) with whatever follows the
# closing quote, or any run without commas.
# Possessive quantifiers keep the regex engine from backtracking through long fields.
CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'
_WHOLE_NUMBER = r"^-?[0-9]+$"
_DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

FIELD_COUNT = len(STAGING_FIELDS)


def decode_cp1252(binary: Column) -> Column:
    """Windows-1252 bytes to text."""
    return F.translate(F.decode(binary, "ISO-8859-1"), _HIGH_SRC, _HIGH_DST)


def split_csv(text: Column) -> Column:
    """Comma-separated fields; quoted fields lose their quotes and inner quotes are undoubled."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(CSV_FIELD_PATTERN), 1)

    def unquote(x: Column) -> Column:
        quoted = x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
        inner = x.substr(F.lit(2), F.length(x) - F.lit(2))
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(x)

    return F.transform(raw, unquote)


def split_tsv(text: Column) -> Column:
    """Tab-separated fields; a double quote is an ordinary character."""
    return F.split(text, "\t", -1)


def _is_csv(file_name: Column) -> Column:
    return file_name.endswith(".csv")


def parse_lines(lines: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Decode and split every data line; adds ``reason`` (null for a line that loads) and keeps the columns ``carried``.

    Header lines (line 1) and empty lines are dropped.  The typed 21 columns are
    filled for every line and are meaningful only where ``reason`` is null.
    """
    text = decode_cp1252(F.col("line"))
    decoded = lines.select("file_name", "line_no", *carried, text.alias("line_text")).where(
        (F.col("line_no") != 1) & (F.col("line_text") != "")
    )
    fields = F.when(_is_csv(F.col("file_name")), split_csv(F.col("line_text"))).otherwise(
        split_tsv(F.col("line_text"))
    )
    split = decoded.withColumn("_f", fields)
    f = [F.get(F.col("_f"), i) for i in range(FIELD_COUNT)]
    names = [n for n, _ in STAGING_FIELDS]
    idx = {n: i for i, n in enumerate(names)}
    order_date = parse_dmy(f[idx["order_date"]])
    ship_date = parse_dmy(f[idx["ship_date"]])

    def whole(c: Column, t: str) -> Column:
        return F.when(c.rlike(_WHOLE_NUMBER), c.try_cast(t))

    def decimal(c: Column) -> Column:
        return F.when(c.rlike(_DECIMAL_NUMBER), c.try_cast("double"))

    typed = {
        "row_id": whole(f[idx["row_id"]], "bigint"),
        "order_date": order_date,
        "ship_date": ship_date.cast("timestamp_ntz"),
        "sales": decimal(f[idx["sales"]]),
        "quantity": whole(f[idx["quantity"]], "int"),
        "discount": decimal(f[idx["discount"]]),
        "profit": decimal(f[idx["profit"]]),
    }
    cols = [typed.get(n, f[idx[n]]).alias(n) for n in names]
    with_cols = split.select("file_name", "line_no", *carried, "line_text", F.size("_f").alias("_n"), *cols)
    c = F.col
    missing_key = (c("order_id") == "") | (c("customer_id") == "") | (c("product_id") == "")
    bad_date = c("order_date").isNull() | c("ship_date").isNull()
    bad_number = (
        c("row_id").isNull() | c("quantity").isNull() | c("sales").isNull() | c("discount").isNull() | c("profit").isNull()
    )
    reason = (
        F.when(c("_n") != FIELD_COUNT, F.lit("field_count"))
        .when(missing_key, F.lit("missing_key"))
        .when(bad_date, F.lit("bad_date"))
        .when(bad_number, F.lit("bad_number"))
    )
    return with_cols.withColumn("reason", reason).drop("_n")


LOADED_COLUMNS = ["file_name", "line_no"] + [n for n, _ in STAGING_FIELDS]


def loaded_rows(parsed: DataFrame, kind: str | None = None) -> DataFrame:
    """Lines that convert fully, as typed staging rows keyed by (file_name, line_no)."""
    rows = parsed.where(F.col("reason").isNull())
    if kind is not None:
        rows = rows.where(F.col("file_name").endswith(f".{kind}"))
    return rows.select(*LOADED_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Lines that cannot become staging rows, with the first failing test."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line_text", "reason")


def load_extract(lines: DataFrame, kind: str) -> DataFrame:
    """Typed staging rows of the '.csv' or '.tsv' files among ``lines``."""
    files = lines.where(F.col("file_name").endswith(f".{kind}"))
    return loaded_rows(parse_lines(files))


def quarantine(lines: DataFrame) -> DataFrame:
    return rejected_lines(parse_lines(lines))


def land(lines: DataFrame, staging_path: str, quarantine_path: str, kind: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse once, write the typed staging table and the quarantine, and read both back."""
    if kind is not None:
        lines = lines.where(F.col("file_name").endswith(f".{kind}"))
    parsed = parse_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    spark = lines.sparkSession
    try:
        loaded_rows(parsed).write.mode("errorifexists").parquet(staging_path)
        rejected_lines(parsed).write.mode("errorifexists").parquet(quarantine_path)
    finally:
        parsed.unpersist()
    return spark.read.parquet(staging_path), spark.read.parquet(quarantine_path)
