"""Repetition rules against a plain count over all windows."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from obslake.llm.quality import repetition_verdict


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    n = len(words)
    longest = [0] * n
    for i in range(n):
        for j in range(n):
            if i != j:
                k = 0
                while max(i, j) + k < n and words[i + k] == words[j + k]:
                    k += 1
                longest[i] = max(longest[i], k)
    covered = lambda least: sum(any(longest[i - k] > k and longest[i - k] >= least for k in range(i + 1)) for i in range(n))
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    repeat = covered(5)
    failed = n < 10 or 100 * repeat > 20 * n
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeat, covered(10), max(longest, default=0), failed, not failed and covered(10) <= 0.15 * n and max(longest) <= 200)


def test_against_plain_count(spark):
    r = random.Random(5)
    unit = ["a", "bé", "c#", "the", "日本", "x y", "<b>"]
    texts = [None, "", " \n ", "a " * 9, "a " * 300, "one two three " * 40, "\n\n"]
    for _ in range(60):
        words = [r.choice(unit) if r.random() < 0.5 else str(r.random()) for _ in range(r.randint(1, 150))]
        if r.random() < 0.5:
            words += words[: r.randint(1, 30)]
        texts.append("".join(w + r.choice([" ", "\n", " \t\n", "  "]) for w in words))
    frame = spark.createDataFrame(list(enumerate(texts)), "n_words long, text string").repartition(3)
    got = {x[0]: tuple(x[1]) for x in frame.select("n_words", repetition_verdict(F.col("text"))).collect()}
    for i, text in enumerate(texts):
        assert got[i] == plain(text), text


def test_each_limit_of_the_method_rejects_texts_that_pass_the_base(spark):
    # Made-up words: one string of ten words twice in 110, and one of 201 words twice in 3,000.
    words = [f"w{k}" for k in range(3000)]
    texts = [" ".join(words[:100] + words[20:30]), " ".join(words[:140] + words[20:30]), " ".join(words[:2799] + words[:201]), " ".join(words[:2800] + words[:200])]
    got = [r.v for r in spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1).select(repetition_verdict(F.col("text")).alias("v")).collect()]
    assert [v.base_failed for v in got] == [False] * 4 and [v.kept for v in got] == [False, True, False, True]


def test_empty_table(spark):
    assert spark.createDataFrame([], "text string").select(repetition_verdict(F.col("text"))).collect() == []
