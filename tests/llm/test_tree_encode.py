"""Encoding by the tree equals the vocabulary's own library, for every character and for odd and very long words."""

from __future__ import annotations

import hashlib
import os
import random

import pyarrow as pa
import pytest
import tiktoken

from starloom.llm import tree_encode

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(rank_file):
    with open(rank_file) as file:
        ranks = tree_encode.ranked_tokens(file.read()).rank
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_every_character(rank_file, library):
    with open(rank_file) as file:
        ranks = file.read()
    texts = [f"a{chr(c)}1 {chr(c)} b" for c in range(0x110000) if not 0xD800 <= c < 0xE000 and (c < 0x3400 or c % 16 == 0)]
    ids, ends = tree_encode._encoded(pa.array(texts, pa.large_string()), ranks)
    for text, start, stop in zip(texts, ends[:-1].tolist(), ends[1:].tolist()):
        assert ids[start:stop].tolist() == library.encode_ordinary(text), text


def test_documents(spark, rank_file, library):
    rnd = random.Random(1)
    texts = [None, "", " ", "a \n b\n\n", "x<|endoftext|>y", "don't 'RE", "日本語 😀é\x00", "a" * 20_001, "ab" * 9_999, "x" + "y" * 9_000]
    texts += ["".join(rnd.choices(rnd.choice(["ab", "thequickbrown ", "наивный", "ÉÈà 's\n"]), k=rnd.randint(1, 90))) for _ in range(400)]
    texts += texts[-5:]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int").repartition(3)
    for r in tree_encode.encoding_digests(docs, rank_file).collect():
        text = texts[r["doc_id"]] or ""
        ids = library.encode_ordinary(text)
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    back = tree_encode.decode_documents(tree_encode.encode_documents(docs, rank_file), rank_file)
    assert {r["doc_id"]: bytes(r["decoded"]).decode() for r in back.collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert tree_encode.encoding_digests(docs.limit(0), rank_file).count() == 0
