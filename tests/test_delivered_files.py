"""Delivered extract files: re-sent files replace their rows, whatever the order and however often the load runs."""

from __future__ import annotations

import os
import tempfile

from starloom.streaming.delivered_files import DeliveredFiles

HEADER = "header"


def _line(row_id: str, name: str = "Café") -> str:
    fields = [row_id, "O-1", "01/02/2024", "03/02/2024", "Air", "C-1", name, "Home", "US", "Rye", "NY", "1", "East"]
    return ",".join([*fields, "P-1", "Desk", "Chairs", "Seat", "10.5", "2", "0.1", "3"])


def _deliver(folder: str, delivery: int, landed: int, name: str, text: str) -> None:
    path = os.path.join(folder, f"{delivery}_{landed}")
    os.makedirs(path)
    with open(os.path.join(path, name), "wb") as file:
        file.write(text.encode("cp1252"))


def _state(table: DeliveredFiles) -> tuple[list, list]:
    staged = table.staged().select("file_name", "line_no", "delivery_id", "row_id", "customer_name").collect()
    rejected = table.rejected().select("file_name", "line_no", "delivery_id", "reason").collect()
    return sorted(map(tuple, staged)), sorted(map(tuple, rejected))


def test_resent_files_replace_their_rows(spark):
    """The deliveries are made up for the test: a file sent twice, one with other line ends, one of another kind."""
    deliveries = [
        (3, 50, "a.csv", f"{HEADER}\r\n{_line('1')}\r\n\r\n{_line('x')}\r\n"),
        (1, 70, "a.csv", f"{HEADER}\n{_line('7')}\nshort\n{_line('8')}"),
        (2, 60, "b.tsv", f"{HEADER}\n" + _line("4", "A").replace(",", "\t") + "\n"),
        (4, 90, "notes.txt", f"{HEADER}\n{_line('9')}\n"),
    ]
    expected = (
        [("a.csv", 2, 1, 7, "Café"), ("a.csv", 4, 1, 8, "Café"), ("b.tsv", 2, 2, 4, "A")],
        [("a.csv", 3, 1, "field_count")],
    )
    for order in (deliveries, deliveries[::-1]):
        base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        table = DeliveredFiles(spark, f"{base}/table")
        for part in (order[:2], order[2:], []):
            for delivery in part:
                _deliver(f"{base}/landing", *delivery)
            table.load(f"{base}/landing")
        assert _state(table) == expected
