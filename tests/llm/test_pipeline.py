"""The corpus pipeline on made-up documents: what each stage removes, and what stays."""

from __future__ import annotations

import os
import random

import pytest

pipeline = pytest.importorskip("corpus_pipeline")


def test_stages(spark, tmp_path):
    r = random.Random(11)
    text = lambda n: " ".join(f"w{r.randint(0, 5000)}" for _ in range(n))
    clean = [(i, text(150), "en") for i in range(20)]
    item = text(45)
    near = clean[3][1].split()
    near[20] = near[90] = "changed"
    rows = clean + [
        (100, "spam and more " * 60, "en"),
        (101, clean[2][1], "en"),
        (102, " ".join(near), "en"),
        (103, f"{text(60)} {item} {text(60)}", "en"),
        (104, None, "en"),
    ]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    one_word = clean[5][1].split()[7]
    spark.createDataFrame([(1, item), (2, one_word)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = []
    for k, (_, stage) in enumerate(pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / str(k)))
        docs = spark.read.parquet(str(tmp_path / str(k)))
        kept.append({x.doc_id for x in docs.select("doc_id").collect()})
        assert k == 4 or docs.columns == ["doc_id", "text", "lang"]
    ids = set(range(20))
    assert kept == [ids | {101, 102, 103}, ids | {102, 103}, ids | {103}, ids, ids]
    assert pipeline.run(spark, str(tmp_path)).count() == docs.count()
    assert os.path.exists(tmp_path / "documents.parquet")


def test_odd_rows(spark, tmp_path):
    r = random.Random(12)
    text = " ".join(f"w{r.randint(0, 5000)}" for _ in range(150))
    long = " ".join(f"w{r.randint(0, 10**6)}" for _ in range(150_000))
    rows = [(1, text, "en"), (1, text, "en"), (None, text, "en"), (2, long, None), (3, None, None), (4, "", "en")]
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for some in (rows, []):
        docs = spark.createDataFrame(some, "doc_id long, text string, _row string")
        for _, stage in pipeline.STAGES[:-1]:
            docs = stage(spark, docs, str(tmp_path))
        assert sorted((d.doc_id, d.text) for d in docs.collect()) == ([(1, text), (2, long)] if some else [])
        assert sum(p.length for p in pipeline.pack(spark, docs, str(tmp_path)).collect()) > 150_000 * bool(some) - 1
