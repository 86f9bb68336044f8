"""A plain-Python reading of raw extract lines: the expected answer for the Spark parser."""

from __future__ import annotations

import csv
import datetime
import re


def parse_date(s: str):
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", s)
    if not m:
        return None
    try:
        return datetime.date(int(m[3]), int(m[2]), int(m[1]))
    except ValueError:
        return None


def parse(rows):
    """rows: (file_name, line_no, bytes) -> (loaded rows, rejected rows)."""
    loaded, bad = [], []
    for fn, ln, b in rows:
        s = b.decode("cp1252")
        if ln == 1 or s == "":
            continue
        if fn.endswith(".csv"):
            f = next(csv.reader([s], delimiter=",", quotechar='"', doublequote=True, strict=False))
        else:
            f = s.split("\t")
        if len(f) != 21:
            bad.append((fn, ln, s, "field_count"))
            continue
        if f[1] == "" or f[5] == "" or f[13] == "":
            bad.append((fn, ln, s, "missing_key"))
            continue
        od, sd = parse_date(f[2]), parse_date(f[3])
        if od is None or sd is None:
            bad.append((fn, ln, s, "bad_date"))
            continue
        whole = re.compile(r"-?\d+")
        num = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)")
        if not (whole.fullmatch(f[0]) and whole.fullmatch(f[18]) and all(num.fullmatch(f[i]) for i in (17, 19, 20))):
            bad.append((fn, ln, s, "bad_number"))
            continue
        loaded.append(
            (fn, ln, int(f[0]), f[1], od, datetime.datetime.combine(sd, datetime.time()), *f[4:17],
             float(f[17]), int(f[18]), float(f[19]), float(f[20]))
        )
    return loaded, bad
