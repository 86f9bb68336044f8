"""The Spark parser of raw extract lines against a plain-Python reading."""

from __future__ import annotations

import os

import pytest

from starloom.sources import extract_files
from tests import brute

HEADER = (
    "Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,City,State,"
    "Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales,Quantity,Discount,Profit"
)
GOOD = "7,AV-1,4/1/2021,04/01/2021,Same Day,AB-1,Ann,Consumer,Arveland,Oslo,St,01234,East,P-1,Cat,Sub,{name},1.5,2,0.1,-0.5"


def _lines():
    # Made-up lines for the test, covering quoting, encoding and each rejection reason.
    csv_lines = [
        HEADER,
        GOOD.format(name='"Desk, 24"" wide"'),
        GOOD.format(name="\x93Tall\x94 stool\xa0caf\xe9"),
        "",
        GOOD.format(name="x").replace("4/1/2021,04", "31/02/2021,04"),
        GOOD.format(name="x").replace(",2,0.1,", ",3 units,0.1,"),
        GOOD.format(name="x").replace("AB-1", ""),
        "1,2,3",
        GOOD.format(name="x").replace("04/01/2021", "n/a"),
        GOOD.format(name='"' + "long " * 3000 + '"'),
        GOOD.format(name="dup"),
        GOOD.format(name="dup"),
    ]
    tsv_lines = [HEADER.replace(",", "\t"), GOOD.format(name='say "hi"').replace(",", "\t"), "a\tb"]
    rows = [("x.csv", i + 1, s.encode("latin-1")) for i, s in enumerate(csv_lines)]
    rows += [("y.tsv", i + 1, s.encode("latin-1")) for i, s in enumerate(tsv_lines)]
    return rows


def _compare(spark, rows):
    df = spark.createDataFrame(rows, "file_name string, line_no long, line binary")
    parsed = extract_files.parse_lines(df)
    got_loaded = sorted(tuple(r) for r in extract_files.loaded_rows(parsed).collect())
    got_bad = sorted(tuple(r) for r in extract_files.rejected_lines(parsed).collect())
    exp_loaded, exp_bad = brute.parse(rows)
    assert got_loaded == sorted(exp_loaded)
    assert got_bad == sorted(exp_bad)
    return got_loaded, got_bad


def test_made_up_lines(spark):
    loaded, bad = _compare(spark, _lines())
    assert {r[3] for r in bad} == {"field_count", "missing_key", "bad_date", "bad_number"}
    names = {r[18] for r in loaded}
    assert 'Desk, 24" wide' in names and "“Tall” stool café" in names and 'say "hi"' in names


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_given_tables(spark, data_dir, folder):
    import pyarrow.parquet as pq

    path = os.path.join(data_dir, folder, "extract_lines.parquet")
    rows = [(r["file_name"], r["line_no"], r["line"]) for r in pq.read_table(path).to_pylist()]
    _compare(spark, rows)


def test_load_by_kind(spark):
    df = spark.createDataFrame(_lines(), "file_name string, line_no long, line binary")
    assert {r["file_name"] for r in extract_files.load_extract(df, "tsv").collect()} == {"y.tsv"}
    assert {r["file_name"] for r in extract_files.load_extract(df, "csv").collect()} == {"x.csv"}


def test_csv_fields_keep_empty_first_field_and_text_after_a_quote(spark):
    from pyspark.sql import functions as F

    from starloom.sources.extract_files import split_csv

    lines = {',b,"c,""d"""': ["", "b", 'c,"d"'], '"abc"def,x': ['"abc"def', "x"], "": [""], '"a,b",,': ["a,b", "", ""]}
    rows = spark.createDataFrame([(line,) for line in lines], "line string")
    for line, fields in rows.select("line", split_csv(F.col("line"))).collect():
        assert fields == lines[line]
