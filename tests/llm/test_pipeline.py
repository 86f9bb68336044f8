"""The whole chain of stages over a small made-up table with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline


def _documents(spark, folder, rows):
    schema = "doc_id long, text string, lang string, source string, n_chars long, mark int"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")


def test_chain(spark, tmp_path):
    rnd = random.Random(8)
    common = "the of and to in a is that for it was on as with be at by this have from".split()
    words = [f"{a}{b}" for a in "bcdfglmnprst" for b in ("ale", "ore", "ine", "udge", "ark", "est")] + common * 3
    text = lambda n: " ".join(rnd.choice(words) for _ in range(n))
    copied = text(200)
    rows = [(i, text(150), "en", f"s{i % 2}", 1, i) for i in range(12)]
    rows += [(20, copied, "en", "s0", 1, 0), (21, copied, "en", None, None, None), (22, None, None, None, None, None), (23, "", "en", "s1", 0, 1)]
    rows += [(24, "too short", "en", "s1", 9, 1), (3, rows[3][1], "en", "s1", 1, 3), (25, text(9000), None, "s1", 1, 1)]
    _documents(spark, tmp_path, rows)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "mark"], name
    kept = {r["doc_id"] for r in docs.collect()}
    assert 20 in kept and not kept & {21, 22, 23, 24} and set(range(12)) <= kept
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == kept


def test_empty_table(spark, tmp_path):
    _documents(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
