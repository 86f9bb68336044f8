"""Token results equal those of the vocabularies' own library, on odd texts too."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starloom.llm import encode, packing, prefix_counts

# Invented texts: odd white space, special strings, broken-up endings and long runs.
ODD = [
    None, "", " ", " a", "a  b", "a \n b\n\nc", "x<|endoftext|> y", "don't we're 're '\n's", "\u00a0 x \u3000y",
    "'r've'll", "日本語 テキスト 😀😀 é", "a\x1cb \x1d c", "  <|endoftext|>", "ΣΑΣ İI", "word " * 3000, "a\x00b c\x00",
]


def _texts() -> list[str | None]:
    rnd = random.Random(1)
    return ODD + ["".join(rnd.choices("ab 's\n\té.,1<|re", k=rnd.randint(1, 40))) for _ in range(300)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if i % 9 == 0 else f"s{i % 3}", "x") for i, text in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, ids string").repartition(3)


def _file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_encoding_and_decoding(docs):
    path = _file("byte_bpe_50k.json")
    own = Tokenizer.from_file(path)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for r in encode.encoding_digests(docs, path).collect():
        ids = own.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        text = own.decode(ids, skip_special_tokens=False)
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    back = encode.decode_documents(encode.encode_documents(docs, path), path)
    assert {r["doc_id"]: r["text"] for r in back.collect()} == texts


def test_every_prefix_is_counted(docs):
    path = _file("byte_bpe_50k.json")
    own = Tokenizer.from_file(path)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for r in prefix_counts.prefix_steps(docs, path).collect():
        text = texts[r["doc_id"]]
        if len(text) < 100:
            counts = [len(own.encode(text[:n], add_special_tokens=False).ids) for n in range(len(text) + 1)]
            assert [prefix_counts.tokens_before(r["steps"], n) for n in range(len(text) + 1)] == counts
            assert prefix_counts.longest_within(r["steps"], 3) == max(n for n, c in enumerate(counts) if c <= 3)
    for r in prefix_counts.token_budget(docs, path).collect():
        n = len(own.encode(texts[r["doc_id"]], add_special_tokens=False).ids)
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(texts[r["doc_id"]].encode()), n, n > 1024)


def test_packing_knows_every_character():
    """Ids equal the library's for text around each character of Unicode, assigned or not."""
    with open(_file("word_bpe_49k.json")) as file:
        spec = file.read()
    own = Tokenizer.from_str(spec)
    texts = [f"A{chr(c)}1 {chr(c)} b" for c in range(0x110000) if not 0xD800 <= c < 0xE000 and (c < 0x20000 or c % 64 == 0)]
    wrong = []
    for start in range(0, len(texts), 2000):
        part = texts[start : start + 2000]
        found = packing._encode(pa.array(part, pa.large_string()), spec)
        expected = own.encode_batch(part, add_special_tokens=False)
        wrong += [text for text, a, b in zip(part, found, expected) if a.tolist() != b.ids]
    assert wrong == []


def test_packing_holds_every_token_once(docs):
    path = _file("word_bpe_49k.json")
    own = Tokenizer.from_file(path)
    ids = {r["doc_id"]: np.array(own.encode(r["text"] or "", add_special_tokens=False).ids + [2], "<u4") for r in docs.collect()}
    pieces = packing.pack_documents(docs, path, window=512).orderBy("sequence_id", "offset").collect()
    filled: dict[int, int] = {}
    for p in pieces:
        assert p["offset"] == filled.get(p["sequence_id"], 0)
        filled[p["sequence_id"]] = p["offset"] + p["length"]
        own_ids = ids[p["doc_id"]]
        assert p["doc_tokens"] == len(own_ids)
        assert p["ids_crc32"] == zlib.crc32(own_ids[p["start"] : p["start"] + p["length"]].tobytes())
    assert sum(filled.values()) == sum(map(len, ids.values()))
    assert sorted(filled.values())[1:] == [512] * (len(filled) - 1)


def test_packing_follows_targets(spark):
    rows = [(i, "word " * 2000, source) for i, source in enumerate(["a"] * 6 + ["b"] * 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = packing.pack_documents(docs, _file("word_bpe_49k.json"), window=1024, targets={"a": 0.75})
    first = pieces.where("sequence_id < 8").groupBy("source").sum("length").collect()
    assert dict(first) == {"a": 6144, "b": 2048}


def test_empty_tables(docs):
    none, path = docs.limit(0), _file("byte_bpe_50k.json")
    assert encode.encoding_digests(none, path).count() == prefix_counts.token_budget(none, path).count() == 0
    assert packing.pack_documents(none, _file("word_bpe_49k.json")).count() == 0
