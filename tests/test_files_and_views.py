"""Extract files read from storage equal the landed lines; business views rename and hide."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from starloom.sources import extract_files
from starloom.sources.files import extract_lines_from_files, load_csv


def test_files_round_trip(spark, data_dir):
    table = pq.read_table(os.path.join(data_dir, "odd", "extract_lines.parquet")).to_pylist()
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    by_file: dict[str, list] = {}
    for r in table:
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    for name, lines in by_file.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(b"\r\n".join(b for _, b in sorted(lines)) + b"\r\n")
    got = sorted(map(tuple, extract_lines_from_files(spark, folder).collect()))
    expected = sorted((r["file_name"], r["line_no"], bytes(r["line"])) for r in table)
    assert [(a, b, bytes(c)) for a, b, c in got] == expected
    lines = spark.createDataFrame(expected, "file_name string, line_no long, line binary")
    assert sorted(map(tuple, load_csv(spark, folder).collect())) == sorted(
        map(tuple, extract_files.load_extract(lines, "csv").collect())
    )


def test_large_file_is_read_by_many_tasks(spark):
    """Line numbers and line ends do not depend on where a file is cut; the text is made up for the test."""
    texts = {
        "open.csv": b"\r\n".join(b"%d,caf\xe9\r x" % i for i in range(900)) + b"\n\n\r\nlast\r",
        "closed.csv": b"\n".join(b"y" * (i % 90) for i in range(700)) + b"\r\n",
        "marked.csv": b"\xef\xbb\xbfhead\nrow\r",
        "empty.csv": b"",
        "notes.txt": b"left out\n",
    }
    folder, expected = tempfile.mkdtemp(prefix="run-", dir="/tmp"), []
    for name, text in texts.items():
        with open(os.path.join(folder, name), "wb") as file:
            file.write(text)
        *ended, rest = text.removeprefix(b"\xef\xbb\xbf").split(b"\n")
        lines = [line.removesuffix(b"\r") for line in ended] + ([rest] if rest else [])
        expected += [(name, n, line) for n, line in enumerate(lines, 1) if name.endswith("csv")]
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    kept = [spark.conf.get(name) for name in names]
    try:
        for name in names:
            spark.conf.set(name, "1000")
        found = extract_lines_from_files(spark, folder)
        assert found.rdd.getNumPartitions() > 3
        assert sorted((a, b, bytes(c)) for a, b, c in found.collect()) == sorted(expected)
    finally:
        for name, value in zip(names, kept):
            spark.conf.set(name, value)
