"""Repeated passages and byte strings, against a plain search over all windows."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from obslake.llm.repeats import Pack
from obslake.llm.substring_dedup import _words, interior_symbols, remove_repeated_passages
from obslake.llm.suffix_dedup import remove_repeated_bytes

SCHEMA = "doc_id long, text string, pack string"


def plain(rows, length, split):
    """Removed places of each document by comparing every window with those of smaller ids."""
    last = 1 << 62
    items = [(last if i is None else i, split(t or "")) for i, t, _ in rows]
    first = {}
    for i, x in items:
        for k in range(len(x) - length + 1):
            w = tuple(x[k : k + length])
            first[w] = min(first.get(w, last), i)
    out = []
    for i, x in items:
        gone = [False] * len(x)
        for k in range(len(x) - length + 1):
            if first[tuple(x[k : k + length])] < i:
                gone[k : k + length] = [True] * length
        out.append((x, gone))
    return out


def corpus(seed, unit, n):
    """Made-up documents that share passages, copies and runs of one word."""
    r = random.Random(seed)
    passages = [[r.choice(unit) for _ in range(r.randint(15, 120))] for _ in range(12)]
    rows = []
    for i in range(n):
        words = []
        for _ in range(r.randint(0, 5)):
            words += r.choice(passages) if r.random() < 0.5 else [r.choice(unit) for _ in range(r.randint(1, 60))]
            if r.random() < 0.2:
                words += [r.choice(unit)] * r.randint(1, 90)
        rows.append((i * 3 + 1, r.choice([" ", "\n", " x\t "]).join(words), "x"))
    long = [r.choice(unit) for _ in range(9000)]
    rows += [(5000, " ".join(long), None), (2, " ".join(long[100:8000]), None), (rows[3][0], rows[3][1], "again"), (rows[4][0], rows[7][1], "same id")]
    return rows + [(None, rows[0][1], None), (None, " ".join(long[50:400]), None), (9001, None, None), (9002, "", None), (9003, " \n ", None)]


def spans(gone):
    return sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))


@pytest.mark.parametrize("seed,window", [(1, 20), (2, 50), (3, 50)])
def test_passages(spark, seed, window):
    rows = corpus(seed, ["a", "b", "cé", "dd", "the"] if seed != 3 else ["a", "b"], 60)
    want = sorted((-1 if i is None else i, len(x), sum(g), spans(g), b" ".join(w for w, k in zip(x, g) if not k)) for (i, _, _), (x, g) in zip(rows, plain(rows, window, lambda t: t.encode().split())))
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), window).collect()
    assert sorted((-1 if r[0] is None else r[0], r[1], r[2], r[3], bytes(r[4])) for r in got) == want


@pytest.mark.parametrize("seed,threshold", [(4, 50), (5, 17)])
def test_bytes(spark, seed, threshold):
    rows = corpus(seed, ["a", "be", "é", "the"], 50)
    want = sorted((-1 if i is None else i, len(x), sum(g), spans(g), bytes(w for w, k in zip(x, g) if not k)) for (i, _, _), (x, g) in zip(rows, plain(rows, threshold, lambda t: t.encode())))
    got = remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA), threshold).collect()
    assert sorted((-1 if r[0] is None else r[0], r[1], r[2], r[3], bytes(r[4])) for r in got) == want


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_passages(empty).collect() == []
    assert remove_repeated_bytes(empty).collect() == []


def test_a_pack_is_read_alike_whatever_order_its_rows_arrive_in():
    rows = corpus(6, ["a", "b", "cé", "dd", "the"], 60)
    found = []
    for seed in range(3):
        random.Random(seed).shuffle(rows)
        table = pa.table({"doc_id": pa.array([r[0] for r in rows], pa.int64()), "text": [r[1] for r in rows]})
        pack = Pack(table, 50, _words, interior_symbols(50))
        found.append((pack.doc_ids.to_pylist(), [x.tolist() for x in (pack.items, pack.bounds, *pack.scan(stretches=True))]))
    assert found[0] == found[1] == found[2]
