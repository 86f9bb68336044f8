"""Duplicate removal equals brute force on small made-up tables with chains, copies, ties and odd rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from starloom.llm import lattice, line_dedup, near_documents, repeats


class Groups(dict):
    def find(self, x):
        self.setdefault(x, x)
        while self[x] != x:
            x = self[x]
        return x

    def link(self, a, b):
        a, b = sorted((self.find(a), self.find(b)))
        self[b] = a


def test_near_documents(spark):
    rnd = random.Random(3)
    vocabulary, rows = [f"w{i}" for i in range(2000)], [(9000, None), (9001, " \n"), (9002, "A"), (9003, "a")]
    for _ in range(25):
        words = rnd.choices(vocabulary, k=rnd.choice([3, 8, 40, 300]))
        for _ in range(rnd.choice([1, 2, 30])):
            changed = [rnd.choice(vocabulary) if rnd.random() < 0.015 else w for w in words]
            words = changed if rnd.random() < 0.3 else words
            rows.append((len(rows) * 7 % 1009, " ".join(changed)))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, mark int").repartition(5)
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    groups = Groups()
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                groups.link(a, b)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_documents.near_documents(docs).collect()}
    assert found == {doc: (len(s), groups.find(doc)) for doc, s in sets.items()}
    assert near_documents.near_documents(docs.limit(0)).count() == 0


def test_repeated_passages(spark):
    rnd = random.Random(5)
    base = [" ".join(rnd.choices(["ab", "cé", "d", "eff", "ga"], k=150)) for _ in range(4)]
    rows = [(5000, None), (5001, "-" * 700), (5002, "ab" * 300 + "c" + "ab" * 90), (5003, "x" * 99), (5004, "-" * 100)]
    for i in range(80):
        rows.append((i * 11 % 1009, " ".join(rnd.choice(base)[rnd.randint(0, 200) : rnd.randint(200, 400)] for _ in range(3))))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    seen, expected = set(), {}
    for doc, text in sorted(rows):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 99):
            if raw[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(raw[at : at + 100])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        spans = len([x for x in bytes(gone).split(b"\0") if x])
        expected[doc] = (len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    found = repeats.remove_repeats(docs).drop("kept_text").collect()
    assert {r[0]: tuple(r)[1:] for r in found} == expected
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_repeated_passages_of_crowded_anchors_and_repeated_rows(spark, monkeypatch):
    """Slices of one anchor give what the whole group gives; equal rows do not wipe each other out."""
    rnd = random.Random(7)
    passage = "".join(rnd.choices("abcdefgh ", k=260))
    rows = [(i, f"{rnd.random()}{passage[rnd.randint(0, 60) : rnd.randint(170, 260)]}{rnd.random()}", "x") for i in range(90)]
    docs = spark.createDataFrame([*rows, rows[0], (5, passage, "y"), (None, passage, "z")], "doc_id long, text string, ranges string")
    whole = sorted(map(tuple, repeats.remove_repeats(docs).collect()), key=str)
    monkeypatch.setattr(repeats, "CROWD", 8)
    assert sorted(map(tuple, repeats.remove_repeats(docs).collect()), key=str) == whole
    changed = repeats.passages_removed(docs)
    assert changed.columns == docs.columns and changed.count() == len(rows) + 3
    assert [r["text"] for r in changed.where("doc_id = 0").collect()] == [rows[0][1]] * 2


def test_suffix_order():
    rnd = np.random.default_rng(1)
    texts = rnd.integers(97, 99, (300, 104), np.uint8)
    texts[:, :90] = texts[0, :90]
    order, shared = repeats.suffix_order(texts)
    raw = [texts[i].tobytes() for i in order]
    assert raw == sorted(raw)
    assert all(a[:n] == b[:n] and a[n : n + 1] != b[n : n + 1] for a, b, n in zip(raw, raw[1:], shared[1:]) if a != b)


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        after = [i]
        for j, y in enumerate(b, 1):
            after.append(min(row[j] + 1, after[-1] + 1, row[j - 1] + (x != y)))
        row = after
    return row[-1]


def test_edit_distance_and_segments():
    rnd = random.Random(1)
    for _ in range(1500):
        a = "".join(rnd.choices("abc", k=rnd.randint(6, 14)))
        b = list(a)
        for _ in range(rnd.randint(0, 3)):
            at = rnd.randrange(len(b))
            b[at : at + rnd.randint(0, 1)] = rnd.choice(["", "a", "b"])
        b = "".join(b)
        near = _edits(a, b) <= 2
        assert line_dedup.within_edits(a, b, 2) == near
        if near:
            short, long = sorted((a, b), key=len)
            assert {k for k, own in line_dedup.pieces(short, 2) if own} & {k for k, _ in line_dedup.pieces(long, 2)}


def test_repeated_lines(spark):
    rnd = random.Random(2)
    base = ["".join(rnd.choices("abcdefgh ", k=rnd.choice([39, 42, 60]))) for _ in range(20)]
    rows = [(2000, None, 1), (2001, "", 1), (2002, "a" * 100 + "\n" + "a" * 101, 1)]
    for i in range(60):
        lines = []
        for _ in range(3):
            line = list(rnd.choice(base))
            for _ in range(rnd.choice([0, 1, 2])):
                line[rnd.randrange(len(line))] = rnd.choice(["", "x"])
            lines.append("".join(line))
        rows.append((i * 7 % 997, "\n".join(lines), 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed_lines int").repartition(4)
    places = [(d, n, x) for d, t, _ in sorted(rows) for n, x in enumerate((t or "").split("\n")) if x.strip()]
    groups, distinct = Groups(), sorted({x for *_, x in places})
    for i, a in enumerate(distinct):
        for b in distinct[i + 1 :]:
            if min(len(a), len(b)) >= 40 and abs(len(a) - len(b)) <= 2 and _edits(a, b) <= 2:
                groups.link(a, b)
    seen, expected = set(), set()
    for doc, number, line in places:
        if groups.find(line) in seen:
            expected.add((doc, number))
        seen.add(groups.find(line))
    assert {(r["doc_id"], r["number"]) for r in line_dedup.repeated_lines(docs).collect()} == expected
    assert line_dedup.lines_removed(docs).count() == len(rows)
    assert line_dedup.lines_removed(docs.limit(0)).count() == 0


def test_repeated_short_lines(spark):
    """Equal short lines go, even within one document; short lines an edit apart and blank lines stay."""
    rows = [(1, "Notes\n\nRight.\nNotes"), (2, "Right.\n \n\nRight!\nnotes"), (3, "Notes"), (4, "\n \n\t")]
    found = line_dedup.lines_removed(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {1: "Notes\n\nRight.", 2: " \n\nRight!\nnotes", 3: "", 4: "\n \n\t"}


def test_lines_of_repeated_ids(spark):
    """Different texts under one id keep what is theirs; equal rows are treated alike; other columns pass through."""
    rows = [(1, "same", 5), (2, "same\nown", 6), (2, "other\nmore", 7), (3, "new", 8), (3, "new", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, mark int")
    found = {r["mark"]: (r["text"], r["removed_lines"]) for r in line_dedup.lines_removed(docs).collect()}
    assert found == {5: ("same", []), 6: ("own", [0]), 7: ("other\nmore", []), 8: ("new", []), 9: ("new", [])}


def test_many_near_copies_of_one_line(spark, monkeypatch):
    """Links stay fewer than the lines, also where most copies are too far apart to link directly, and cells change nothing."""
    rnd = random.Random(6)
    base, lines = "".join(rnd.choices("abcdefghij klm", k=90)), []
    for _ in range(250):
        line = list(base)
        for _ in range(2):
            line[rnd.randrange(90)] = rnd.choice("xyz")
        lines.append("".join(line))
    docs = spark.createDataFrame([(i, line) for i, line in enumerate([*lines, base])], "doc_id long, text string")
    cell = [(asks, i, i, int(line_dedup.sketches([x])[0]), x) for i, x in enumerate([*lines, base]) for asks in (False, True)]
    assert len(list(line_dedup._joining(cell, 2))) == len(lines)
    for size in (500, 40):
        monkeypatch.setattr(line_dedup, "CELL", size)
        assert [r["doc_id"] for r in line_dedup.lines_removed(docs).where("text <> ''").collect()] == [0]


def test_near_vectors(spark):
    rnd = np.random.default_rng(4)
    rows, kept = [(9000, None, 1), (9001, [0.0] * 16, 1), (9002, [1.0, None] * 8, 1), (9003, [float("nan")] * 16, 1)], {}
    for i in range(300):
        centre = np.random.default_rng(i % 20).standard_normal(16)
        x = (centre + 0.04 * rnd.standard_normal(16) * (i % 3)).astype(np.float32)
        rows.append((i, x.tolist(), None if i % 50 == 7 else i % 2))
        kept[i] = x.astype(float) / np.linalg.norm(x.astype(float))
    labels = {i: label for i, _, label in rows}
    groups, links = Groups(), dict.fromkeys(labels, 0)
    for a in kept:
        for b in kept:
            if a < b and labels[a] is not None and labels[a] == labels[b] and kept[a] @ kept[b] >= 0.98:
                groups.link(a, b)
                links[a] += 1
                links[b] += 1
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    found = lattice.near_vectors(frame).collect()
    assert len(found) == len(rows)
    assert sum(r["n_links"] for r in found) >= 0.9 * sum(links.values()) > 0
    assert all(r["n_links"] <= links[r["vec_id"]] for r in found)
    assert sum(r["component_id"] == groups.find(r["vec_id"]) for r in found) >= 0.95 * len(rows)
    assert lattice.near_vectors(frame.limit(0)).count() == 0


def test_near_copies_too_far_apart_to_link(spark, monkeypatch):
    """Documents that share much but do not link ask for few groups, not for one another's; those that link are found."""
    rnd = random.Random(9)
    vocabulary = [f"w{i}" for i in range(5000)]
    base, rows = rnd.choices(vocabulary, k=200), []
    for i in range(120):
        words = list(base)
        for at in rnd.sample(range(5, 195), 4):
            words[at] = rnd.choice(vocabulary)
        rows += [(2 * i, " ".join(words))] + [(2 * i + 1, " ".join(words[:-1]))] * (i % 3 == 0)
    asked, opened = [], near_documents._opened
    monkeypatch.setattr(near_documents, "_opened", lambda docs, asks, *rest: asked.append(asks.count()) or opened(docs, asks, *rest))
    found = near_documents.near_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {doc: doc - doc % 2 for doc, _ in rows}
    assert asked[0] <= 5 * len(rows)
