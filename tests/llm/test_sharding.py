"""Shards hold every row once and stay within the limit."""

from __future__ import annotations

from pyspark.sql import functions as F

from obslake.llm.sharding import assign_shards, write_shards

SCHEMA = "doc_id long, text string, _hash string"


def plain_shards(sizes, limit):
    """Split the one bucket of (hash bits, bytes) again and again while it is too large."""
    out, todo = {}, [("", sizes)]
    while todo:
        prefix, rows = todo.pop()
        if sum(n for _, n in rows) <= limit or len(rows) == 1:
            out |= {bits: prefix or "all" for bits, _ in rows}
        else:
            todo += [(prefix + b, part) for b in "01" if (part := [r for r in rows if r[0][len(prefix)] == b])]
    return out


def test_against_plain_splitting(spark):
    rows = [(i, "x" * (i * 7 % 90), "old") for i in range(2000)]
    bits = F.lpad(F.bin(F.xxhash64(F.col("doc_id").cast("string"))), 64, "0")
    got = assign_shards(spark.createDataFrame(rows, SCHEMA), 3000).select(bits.alias("bits"), F.length("text").alias("n"), "shard", "_hash").collect()
    want = plain_shards([(r.bits, r.n) for r in got], 3000)
    assert all(r.shard == want[r.bits] and r._hash == "old" for r in got)


def test_limits(spark, tmp_path):
    rows = [(i, "é" * (i % 50), "old") for i in range(3000)] + [(5000, "x" * 9000, None), (5001, None, None), (5002, "", None)]
    got = assign_shards(spark.createDataFrame(rows, SCHEMA), 4000)
    shards = got.groupBy("shard").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).alias("n"), F.max("shard_bytes").alias("said"), F.count("*").alias("rows"), F.min("shard_bytes").alias("least")).collect()
    assert sum(s.rows for s in shards) == len(rows)
    assert all(s.n == s.said == s.least and (s.n <= 4000 or s.rows == 1) for s in shards)
    names = {s.shard for s in shards}
    assert not any(a != b and b.startswith(a) for a in names for b in names)
    # Only full buckets were split: two halves together are over the limit.
    sizes = {s.shard: s.n for s in shards}
    assert all(sizes[a] + sizes[a[:-1] + "10"[int(a[-1])]] > 4000 for a in names if a[:-1] + "10"[int(a[-1])] in names)
    write_shards(got, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(rows)


def test_one_id_for_most_rows(spark):
    rows = [(None, "x" * (i % 90), None) for i in range(900)] + [(7, "y" * 999, None)] * 9 + [(i, "z", None) for i in range(9)]
    got = assign_shards(spark.createDataFrame(rows, SCHEMA).repartition(3), 1000)
    shards = got.groupBy("shard").agg(F.sum(F.octet_length("text")).alias("n"), F.max("shard_bytes").alias("said"), F.count("*").alias("rows")).collect()
    assert sum(s.rows for s in shards) == len(rows) and all(s.n == s.said <= 1000 for s in shards)


def test_small_and_empty(spark):
    assert assign_shards(spark.createDataFrame([(1, "a", None)], SCHEMA), 10).first().shard == "all"
    assert assign_shards(spark.createDataFrame([], SCHEMA), 10).collect() == []
