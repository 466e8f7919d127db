"""Near copies are classed together and other texts stay apart."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from obslake.llm import near_dedup
from obslake.llm.near_dedup import class_ids, components, keep_one_of_each, near_classes, sample_bands, shingles

SCHEMA = "doc_id long, text string, class string"


def corpus():
    """Made-up texts: groups of near copies, exact copies, and texts that share an opening."""
    r = random.Random(4)
    line = lambda n: [f"w{r.randint(0, 900)}" for _ in range(n)]
    opening, rows, group = " ".join(line(30)), [], {}
    for g in range(40):
        base = line(r.randint(120, 400))
        for _ in range(r.choice([1, 1, 2, 5, 40 if g == 7 else 3])):
            words = list(base)
            for _ in range(r.randint(0, 2)):
                words[r.randrange(len(words))] = "changed"
            rows.append((len(rows) * 2, " ".join(words) if g % 2 else f"{opening} {' '.join(words)}", "x"))
            group[rows[-1][0]] = g
    for i, (text, g) in enumerate([("", -1), (None, -1), (" \n", -1), ("one two", -2), ("one  two", -2), ("two one", -3)]):
        rows.append((9000 + i, text, None))
        group[9000 + i] = g
    return rows, group


def test_groups(spark):
    rows, group = corpus()
    documents = spark.createDataFrame([*rows, rows[3], (None, rows[3][1], None)], SCHEMA)
    first = defaultdict(lambda: 10**9)
    for i, g in group.items():
        first[g] = min(first[g], i)
    got = [x for x in class_ids(near_classes(documents)).collect()]
    assert len(got) == len(rows) + 2
    assert {x.doc_id: x.class_id for x in got} == {i: first[g] for i, g in group.items()} | {None: first[group[rows[3][0]]]}
    kept = keep_one_of_each(documents).collect()
    assert sorted(x.doc_id for x in kept) == sorted(first.values())
    assert {x.doc_id: x.text for x in kept} == {i: t for i, t, _ in rows if i in first.values()}


@pytest.mark.parametrize("block", [1000, 60])
def test_copies_edited_apart_join_through_their_original(spark, block, monkeypatch):
    """Made-up texts: each copy is like the original, but too little like the other copies."""
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", block)
    r = random.Random(6)
    original = [f"w{r.randint(0, 5000)}" for _ in range(300)]
    rows = [(0, " ".join(original), None)]
    for i in range(1, 300):
        words = list(original)
        for k in range(2):
            words[r.randrange(k * 150 + 5, k * 150 + 145)] = f"new{i}_{k}"
        rows.append((i, " ".join(words), None))
    rows += [(1000 + i, " ".join(f"x{r.randint(0, 5000)}" for _ in range(300)), None) for i in range(700)]
    got = dict(class_ids(near_classes(spark.createDataFrame(rows, SCHEMA))).collect())
    apart = sum(got[i] != 0 for i in range(300))
    assert apart <= 3 and all(got[i] == i for i in range(1000, 1700)), apart


def test_draws_agree_as_often_as_sets_are_alike():
    r = np.random.default_rng(1)
    base = [f"w{k}" for k in range(200)]
    near = base[:170] + [f"x{k}" for k in range(30)]
    texts = []
    for k in range(400):
        order = [f"{k}_{w}" for w in base]
        texts += [" ".join(order), " ".join([*order[:170], *(f"{k}_{w}" for w in near[170:])])]
    text, name, count, _ = shingles(pa.chunked_array([texts]))
    bands, _ = sample_bands(text, name, count * 3.0, len(texts))
    alike = 166 / (2 * 196 - 166)
    assert abs((bands[::2] == bands[1::2]).mean() - alike**3) < 0.03, r


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 160)} | {200: 200, 201: 200}


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_classes(empty).collect() == [] and keep_one_of_each(empty).collect() == []
