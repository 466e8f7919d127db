"""Bucketed per-key sequence operators against brute force on random rows.

Keys are skewed (one key holds most rows), gaps span many empty buckets, and
bucket widths are small so almost every neighbour sits in another bucket.
"""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from obslake.operators.sequences import fill_forward, previous_row, sessionize, trailing_range

KEYS = ["k"]

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(0, 5000), st.integers(-50, 50)),
    min_size=1, max_size=60,
).map(lambda rows: list({(k, e): (k, e, v) for k, e, v in rows}.values()))


def _df(spark, rows):
    return spark.createDataFrame(rows, "k string, e bigint, v bigint")


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy, width=st.sampled_from([7, 50, 1000]))
def test_previous_row(spark, rows, width):
    got = {(r["k"], r["e"]): (r["prev_e"], r["prev_v"])
           for r in previous_row(_df(spark, rows), KEYS, "e", ["v"], bucket_seconds=width).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        seq = sorted((e, v) for kk, e, v in rows if kk == k)
        for i, (e, v) in enumerate(seq):
            want[(k, e)] = seq[i - 1] if i else (None, None)
    assert got == want


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy, width=st.sampled_from([7, 50, 1000]))
def test_fill_forward(spark, rows, width):
    df = _df(spark, rows).withColumn(
        "mark", F.when(F.col("v") > 20, F.struct(F.col("e").alias("e"), F.col("v").alias("v"))))
    df = df.withColumn("bk", F.floor(F.col("e") / width))
    got = {(r["k"], r["e"]): (r["last"]["e"] if r["last"] else None)
           for r in fill_forward(df, KEYS, ["e"], "mark", "bk", "last").collect()}
    want = {}
    for k in {r[0] for r in rows}:
        last = None
        for e, v in sorted((e, v) for kk, e, v in rows if kk == k):
            if v > 20:
                last = e
            want[(k, e)] = last
    assert got == want


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy, span=st.sampled_from([1, 30, 700]))
def test_trailing_range(spark, rows, span):
    out = trailing_range(_df(spark, rows), KEYS, "e", span, {"s": F.sum("v"), "n": F.count(F.lit(1))})
    got = {(r["k"], r["e"]): (r["s"], r["n"]) for r in out.collect()}
    want = {}
    for k, e, _ in rows:
        inside = [v for kk, ee, v in rows if kk == k and e - span < ee <= e]
        want[(k, e)] = (sum(inside), len(inside))
    assert got == want


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy, width=st.sampled_from([7, 50, 1000]), gap=st.sampled_from([0, 5, 40]))
def test_sessionize(spark, rows, width, gap):
    got = {(r["k"], r["e"]): r["session_start"]
           for r in sessionize(_df(spark, rows), KEYS, "e", gap, bucket_seconds=width).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        start = prev = None
        for e in sorted(e for kk, e, _ in rows if kk == k):
            if prev is None or e - prev > gap:
                start = e
            want[(k, e)] = start
            prev = e
    assert got == want
