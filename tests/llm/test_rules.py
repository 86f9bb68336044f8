"""Quality rules, URL rules and tool calls on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from starloom.llm import quality, tool_calls, url_rules
from starloom.llm.url_rules import HostRule


def _counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words, places = re.findall(r"[^\x20\x09-\x0D]+", text), defaultdict(list)
    for i in range(len(words) - 2):
        places[tuple(words[i : i + 3])].append(i)
    covered = {j for found in places.values() if len(found) > 1 for i in found for j in (i, i + 1, i + 2)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality(spark):
    plain = " ".join(f"the {w}ing of {w}er and" for w in map("".join, zip("abcdefghijklmnop", "qrstuvwxyzabcdef")))
    texts = [plain] * 60 + [plain.replace(" ", "$$$### ")] + [None, "", " \n ", "a b a b a b", "x\nx\n\x85 y", "é 😀 " * 40]
    rows = [(i, text, "en" if i % 5 else None) for i, text in enumerate(texts)]
    found = quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert tuple(r)[1:6] == _counts(texts[r["doc_id"]])
        assert r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"])
        assert r["kept"] == (r["doc_id"] < 60)


def test_quality_by_common_words_alone(spark):
    """Invented words without common ones go, as does text of another language; short good text stays."""
    rnd = random.Random(6)
    invented = lambda: "".join(rnd.choices("abcdefghilmnoprstu", k=rnd.randint(3, 8)))

    def text(n: int, lang: str | None) -> str:
        return " ".join(rnd.choice(quality.COMMON_WORDS[lang]) if lang and rnd.random() < 0.25 else invented() for _ in range(n))

    good = [text(rnd.choice([50, 60, 200, 900]), "en") for _ in range(150)]
    bad = [text(n, lang) for n in (200, 400, 900) for lang in (None, "de")]
    rows = [(i, x, "en") for i, x in enumerate(good + bad)]
    found = quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert not any(r["base_failed"] or r["class_distance"] > quality.MAX_CLASS_DISTANCE for r in found)
    assert {r["doc_id"] for r in found if not r["kept"]} == set(range(len(good), len(rows)))


def test_urls(spark):
    rows = [(i, f"http://{'spam' if i % 5 == 0 else 'good'}.{'xy'[i % 2]}.com/a/{i}") for i in range(300)]
    rows += [(500, None), (501, ""), (502, "ftp://NET"), (503, "x://a.NET/q?b=1"), (504, "http://spam.y.com/zz"), (505, "h://b.c.net/en/1")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    labels = spark.createDataFrame([(i, i % 5 == 0) for i in range(0, 300, 2)], "page_id long, reject boolean")
    rules = [HostRule("block", "net"), HostRule("allow", "c.net", "/en/")]
    found = {r["page_id"]: tuple(r)[1:5] for r in url_rules.judge_urls(pages, labels, rules).collect()}
    assert len(found) == len(rows)
    assert all(found[i][3] == ("block" if i % 5 == 0 else "allow") for i in range(300))
    assert found[500] == found[501] == ("", "", None, "allow")
    assert found[502] == ("net", "", None, "allow")
    assert found[503] == ("a.net", "/q", "net/", "block")
    assert found[504][3] == "block"
    assert found[505] == ("b.c.net", "/en/1", "c.net/en/", "allow")
    assert url_rules.judge_urls(pages, labels.limit(0), rules).count() == len(rows)


def test_tool_calls(spark):
    schemas = {"search": {"query": "string", "limit": "integer"}, "measure": {"length": "number", "exact": "boolean?"}}
    # Made-up calls: late needs, a circle, a wrong type, a surplus argument, no identifier.
    calls = [
        (1, "a", 5, "search", '{"limit": 3, "query": "x"}', ["b"]),
        (1, "b", 7, "search", '{"query": "x", "z": 1, "limit": "3"}', ["c"]),
        (1, "c", 9, "measure", '{"length": 1.50}', None),
        (2, "a", 1, "other", "{}", ["b"]),
        (2, "b", 2, "measure", "[1]", ["a"]),
        (None, "q", 1, "search", None, None),
    ]
    results = [(1, "a", 6, "r"), (1, "a", 6, "r"), (1, "zz", 8, "lost"), (1, None, 8, "no id")]
    calls = spark.createDataFrame(calls, "conv_id long, call_id string, turn long, name string, arguments string, needs array<string>")
    results = spark.createDataFrame(results, "conv_id long, call_id string, turn long, content string")
    rows = tool_calls.link_tool_calls(calls, results, schemas).collect()
    found = {(r["conv_id"], r["call_id"]): r for r in rows}
    assert len(rows) == len(found) == 8
    assert found[1, "c"]["step"] < found[1, "b"]["step"] < found[1, "a"]["step"]
    assert [found[2, x]["circular"] for x in "ab"].count(True) == 1
    assert found[1, "a"]["json"] == '{"arguments":{"limit":3,"query":"x"},"id":"a","name":"search","result":"r"}'
    assert found[1, "b"]["errors"] == ["unknown z", "type of limit"]
    assert (found[1, "c"]["errors"], found[1, "c"]["status"]) == ([], "unanswered")
    assert (found[2, "a"]["errors"], found[2, "b"]["errors"]) == (["unknown tool"], ["not a JSON object"])
    assert found[1, "zz"]["status"] == "orphan" and found[None, "q"]["status"] == "no_id"
    assert tool_calls.link_tool_calls(calls.limit(0), results.limit(0), schemas).count() == 0
