"""Line dedup against a plain comparison of all lines."""

from __future__ import annotations

import random

import pytest

from obslake.llm import line_dedup
from obslake.llm.line_dedup import remove_repeated_lines

SCHEMA = "doc_id long, text string, _row string, n_lines int"


def near(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)) :] == b[k + (len(b) >= len(a)) :]


def alike(w, x, least):
    a, b = " ".join(w), " ".join(x)
    short = len(w) < least and len(x) < least and min(len(a), len(b)) >= 16
    return near(a, b) if short else min(len(w), len(x)) >= least and near(w, x)


def plain(rows, least):
    seen, out = [], {}
    for i, text, *_ in sorted(set(rows), key=lambda r: (r[0] is None, r[0] or 0)):
        if text is None:
            out[i] = None
            continue
        keep = []
        for line in text.split("\n"):
            w = line.split()
            gone = w and any(line == o or alike(w, x, least) for o, x in seen)
            if w:
                seen.append((line, w))
            if not gone:
                keep.append(line)
        out[i] = "\n".join(keep)
    return out


@pytest.mark.parametrize("limit", [32 << 20, -1])
def test_against_plain_comparison(spark, limit, monkeypatch):
    monkeypatch.setattr(line_dedup, "BROADCAST_BYTES", limit)
    r = random.Random(3)
    base = [[r.choice("abcdefgh") + str(r.randint(0, 3)) for _ in range(r.randint(1, 14))] for _ in range(40)]
    rows = []
    for i in range(120):
        lines = []
        for _ in range(r.randint(0, 7)):
            w = list(r.choice(base))
            if len(w) < 6 and r.random() < 0.5:
                k = r.randrange(len(w))
                w[k] = w[k][: r.randint(0, 1)] + r.choice(["", "é"]) + w[k][1:]
            for _ in range(r.choice([0, 0, 1, 1, 2])):
                k = r.randrange(len(w) + 1)
                w[k : k + r.randint(0, 1)] = r.choice([[], ["new%d" % r.randint(0, 5)]])
            lines.append(r.choice(["", " "]) + r.choice([" ", "  "] if r.random() < 0.1 else [" "]).join(w))
        rows.append((i, "\n".join(lines), "x", 1))
    rows += [(200, None, None, None), (201, "", None, 1), (202, "\n \n", None, 1), (None, rows[5][1] + "\nlast", None, 1), rows[9]]
    got = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA), near_words=6).collect()
    want = plain(rows, 6)
    assert len(got) == len(rows)
    for row in got:
        assert row.text == want[row.doc_id], row.doc_id
        assert row._row == next(x[2] for x in rows if x[0] == row.doc_id)


def test_one_wrong_character_in_a_short_line(spark):
    # Made-up lines: a footer with a typing error, short lines that differ, words against letters.
    lines = ["Subscribe to our newsletter", "Subscribe to our newsleter", "Subscribe to our newsletters!", "Yes", "Yet", "a b c d e f g h i j k l", "abcdefghijkl", "very long line " * 20_000, "very long line " * 20_000 + "x"]
    rows = [(i, line, None, None) for i, line in enumerate(lines)]
    got = {r.doc_id: r.n_removed for r in remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sorted(i for i in got if got[i]) == [1, 8]


def test_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []
