"""Benchmark passages are found despite replaced words; other documents are left alone."""

from __future__ import annotations

import random

import pytest

from obslake.llm import decontamination
from obslake.llm.decontamination import find_leaks


@pytest.mark.parametrize("limit", [64 << 20, 0])
def test_planted_passages(spark, limit, monkeypatch):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", limit)
    r = random.Random(7)
    unit = ["the", "of", "and", *(f"w{k}" for k in range(400))]
    text = lambda n: [r.choice(unit[:3]) if r.random() < 0.4 else r.choice(unit) for _ in range(n)]
    items = [(i, text(45)) for i in range(30)] + [(90, text(14)), (91, text(5))]
    rows, want = [], set()
    for d in range(200):
        words = text(r.randint(0, 300))
        if d % 4 == 0:
            i, item = items[d % len(items)]
            part = list(item if len(item) < 40 or d % 8 else item[5:33])
            for k in range(4, len(part), 12):
                part[k] = "other"
            at = r.randint(0, len(words))
            words[at:at] = [w.upper() + "," for w in part]
            if len(item) > 5:
                want.add((d, i))
        rows.append((d, " ".join(words), "x"))
    rows += [(900, None, None), (901, "", None), rows[4], (None, " ".join(items[0][1]), None)]
    benchmark = [(i, " ".join(w)) for i, w in items] + [(None, None), (92, ""), (0, " ".join(items[0][1]))]
    got = find_leaks(spark.createDataFrame(rows, "doc_id long, text string, item_id string"), spark.createDataFrame(benchmark, "item_id long, text string")).collect()
    assert {(x.doc_id, x.item_id) for x in got} == want | {(None, 0)} and len(got) == len(want) + 1


def test_short_passages_with_all_permitted_words_replaced(spark):
    """Made-up items of 13 to 20 words, each in one document with a fifth of its words replaced."""
    r = random.Random(3)
    text = lambda n: [f"w{r.randint(0, 3000)}" for _ in range(n)]
    items, rows = [(i, text(13 + i % 8)) for i in range(400)], []
    for i, item in items:
        part = list(item)
        for k in r.sample(range(len(part)), len(part) // 5):
            part[k] = "other"
        rows.append((i, " ".join([*text(r.randint(0, 60)), *part, *text(r.randint(0, 60))])))
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id long, text string"))
    assert sorted((x.doc_id, x.item_id) for x in found.collect()) == [(i, i) for i in range(400)]


def test_against_every_item_at_every_place(spark):
    """Made-up texts of few words, so that many come near the limit."""
    r = random.Random(9)
    text = lambda n: [f"w{r.randint(0, 60)}" for _ in range(n)]
    items = {i: text(r.randint(13, 40)) for i in range(12)}
    docs = {}
    for d in range(80):
        part = list(items[d % 12])
        for k in range(len(part)):
            part[k] = "other" if r.random() < (d % 5) * 0.08 else part[k]
        docs[d] = text(r.randint(0, 20)) + part + text(r.randint(0, 20))

    def best(doc, item):
        n, most = min(20, len(item)), 0
        for shift in range(-len(item), len(doc)):
            same = [0 <= k + shift < len(doc) and doc[k + shift] == w for k, w in enumerate(item)]
            most = max(most, *(sum(same[k : k + n]) for k in range(len(item) - n + 1)))
        return most if most >= 0.8 * n else 0

    want = {(d, i): n for d, doc in docs.items() for i, item in items.items() if (n := best(doc, item))}
    found = find_leaks(spark.createDataFrame([(d, " ".join(w)) for d, w in docs.items()], "doc_id long, text string"), spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string"))
    got = {(x.doc_id, x.item_id): x.matched_words for x in found.collect()}
    # A seed needs six words in place, so a pair at the very limit can be missed.
    assert set(got) <= set(want) and len(got) >= 0.97 * len(want) and len(want) > 40
    assert all(got[k] == want[k] for k in got)


def test_short_items_are_found_word_for_word(spark):
    """Made-up questions of 3 to 12 words."""
    items = [(n, " ".join(f"q{n}x{k}" for k in range(n))) for n in range(3, 13)]
    rows = [(n, f"Some words, {text.upper()}? And more.") for n, text in items] + [(50, items[4][1]), (51, items[4][1][:-2]), (52, "one"), (53, None)]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {tuple(x) for x in found} == {(n, n, n) for n, _ in items} | {(50, 7, 7)}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(docs, items).collect() == []
