"""Language identification: held-out accuracy, and texts with nothing to go by."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from obslake.llm import language_id as L
from obslake.sources.tables import read_table
from table_compare import tables_dir


def test_held_out_accuracy(spark):
    docs = read_table(spark, tables_dir("sf0.01"), "documents").where("lang IS NOT NULL")
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = L.fit(docs.where(~held).select("text", "lang"))
    rows = docs.where(held).select("lang", F.length("text").alias("n"), L.language(F.col("text"), model).alias("found")).collect()
    assert np.mean([r.found.lang == r.lang for r in rows]) > 0.97
    assert np.mean([r.found.lang == r.lang for r in rows if r.n > 100]) > 0.99
    assert all(0 <= r.found.score <= 1 for r in rows)


def test_odd_texts(spark):
    # Made-up lines in two languages, far too few for a real model.
    lines = [("the cat and the dog went there", "en"), ("with the other thing that they had", "en"), ("der hund und die katze", "de"), ("ich habe das nicht gesehen", "de")]
    labelled = spark.createDataFrame([*lines, *lines, (None, "fr"), ("of no language", None), ("123 !?", "es")], "text string, lang string")
    model = L.fit(labelled)
    assert model.languages == ["de", "en"]
    texts = [(0, None), (1, ""), (2, " 12 + 3 = 15!\n"), (3, "the other dog and the thing"), (4, "und der hund nicht die katze"), (5, "the dog " * 100_000), (6, "Привет мир"), (7, "THE OTHER DOG AND THE THING"), (8, "𝒳 🙂")]
    got = {r.id: r.found for r in spark.createDataFrame(texts, "id int, text string").select("id", L.language(F.col("text"), model).alias("found")).collect()}
    assert [got[k].lang for k in range(6)] == ["und", "und", "und", "en", "de", "en"]
    assert got[6].lang in model.languages and got[7] == got[3] and got[0].score == 0
    assert L.fit(labelled.where("lang IS NULL")) is None
    assert spark.range(1).select(L.language(F.lit("text"), None).alias("found")).first().found.lang == "und"


def test_kernel_counts_presence():
    spectrum = L.Spectrum()
    once, twice = spectrum("ab"), spectrum("ab ab ab")
    # " ab " has the letters " ", a, b and the sequences " a", ab, "b ", " ab", "ab ", " ab ".
    assert len(once) == 9 and set(once) < set(twice)
    model = L.Model(["x"], [once, twice], np.zeros((0, 0)))
    model.prepare()
    assert np.allclose(model.kernel([once, spectrum("zz")]), [[1, 9 / np.sqrt(9 * len(twice))], [1 / np.sqrt(9 * 8), 1 / np.sqrt(8 * len(twice))]])
