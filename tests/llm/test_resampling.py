"""Weights, scores and ranks of the draw equal a plain-Python count on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from starloom.llm import resampling

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _features(text: str | None, longest: int) -> list[str]:
    words = WORD.findall(_lower(text))
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def _expected(docs, target, percent, seed, longest, buckets, least):
    place = lambda feature: zlib.crc32(feature.encode()) % buckets
    s = Counter(place(f) for _, text in docs for f in _features(text, longest))
    t = Counter(place(f) for text in target for f in _features(text, longest))
    s_size, t_size = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s_size + buckets) / ((s[b] + 1) * (t_size + buckets))))
    rows = {}
    for doc, text in docs:
        found = _features(text, longest)
        weight = sum(gain(place(f)) for f in found)
        h = int(hashlib.sha256(f"{seed}:{doc}".encode()).hexdigest()[:8], 16)
        rows[doc] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((-rows[doc][2], doc) for doc, text in docs if len(_features(text, 1)) >= least)
    for rank, (_, doc) in enumerate(able[: percent * len(able) // 100], 1):
        rows[doc][3] = rank
    return rows


def test_resampling_equals_a_plain_count(spark):
    rnd = random.Random(4)
    words = ["Wien", "été", "x1", "ÀB", "no", "7", "é", "日本", "a-b", "O'n", "\x00", "Z\ny"]
    docs = [(i, " ".join(rnd.choices(words, k=rnd.randint(0, 40)))) for i in range(120)]
    docs += [(200, None), (201, ""), (202, "..."), (203, docs[3][1]), (204, "wien " * 30_000)]
    target = [" ".join(rnd.choices(words[:4], k=30)) for _ in range(9)] + [None, ""]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, rank int, weight string").repartition(3)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for longest, buckets in ((1, 10_000), (3, 50)):
        found = resampling.resample(table, wanted, 30, 7, longest, buckets, least_words=5)
        rows = {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in found.collect()}
        assert rows == _expected(docs, target, 30, 7, longest, buckets, 5)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert resampling.resample(docs.limit(0), docs, 10, 1).count() == 0
    found = resampling.resample(docs, docs.limit(0), 100, 1, least_words=1).orderBy("doc_id").collect()
    assert [(r["n_features"], r["rank"]) for r in found] == [(2, 1), (0, None)]
