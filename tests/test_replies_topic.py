"""Reply and topic operators compared with their reference SQL, plus laws."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from obslake.functions.jsonflat import flatten_object
from obslake.plans import replies as RJ

from table_compare import duck, tables_dir


def test_classify_agrees_with_flatten(spark):
    folder = tables_dir("odd")
    good = RJ.classify_reply_failures(spark, folder).where("good").select("response_id")
    flat = RJ.flatten_replies(spark, folder).where(F.col("location_name").isNotNull()
                                                   & (F.col("location_name") != "")).select("response_id")
    assert sorted(good.collect()) == sorted(flat.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_topic_records_round_trip(spark, scale):
    folder = tables_dir(scale)
    landed = {r["response_id"]: r for r in RJ.collect_replies_to_topic(spark, folder).collect()}
    resp = spark.read.parquet(f"{folder}/api_responses.parquet")
    good = {r["response_id"] for r in RJ.classify_reply_failures(spark, folder).where("good").collect()}
    assert set(landed) == good
    for r in resp.where(F.col("response_id").isin(list(good))).collect():
        rec = landed[r["response_id"]]
        assert rec["key"] is None and rec["topic"] == "weather"
        want = flatten_object(json.loads(r["body"]))
        want.pop("timestamp", None)
        want["timestamp"] = r["requested_at"].strftime("%Y-%m-%d %H:%M:%S")
        assert json.loads(bytes(rec["value"]).decode("utf-8")) == want
        assert "key=" not in bytes(rec["value"]).decode("utf-8")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_latency_percentiles_rank_error(spark, scale):
    folder = tables_dir(scale)
    got = {r["day"]: r for r in RJ.fetch_latency_percentiles(spark, folder).collect()}
    con = duck(folder)
    days = con.sql("""SELECT CAST(timezone('UTC', requested_at) AS DATE), list(elapsed_ms ORDER BY elapsed_ms)
                      FROM api_responses WHERE elapsed_ms IS NOT NULL GROUP BY 1""").fetchall()
    assert set(got) == {d for d, _ in days}
    for day, vals in days:
        n = len(vals)
        assert got[day]["fetches"] == n
        for q, col in [(0.5, "p50_ms"), (0.95, "p95_ms")]:
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[day][col]]
            assert any(abs(r / n - q) <= 0.01 + 1 / n for r in ranks), (day, col)


def test_dynamic_flatten_matches_python_walk(spark):
    folder = tables_dir("odd")
    got = {(r["response_id"], r["name"]): json.loads(r["value"])
           for r in RJ.flatten_replies_dynamic(spark, folder).collect()}
    want = {}
    for r in spark.read.parquet(f"{folder}/api_responses.parquet").collect():
        try:
            doc = json.loads(r["body"]) if r["body"] else None
        except ValueError:
            doc = None
        if isinstance(doc, dict):
            for k, v in flatten_object(doc).items():
                want[(r["response_id"], k)] = v
    assert got == want


def test_redaction_hides_every_key(spark):
    folder = tables_dir("odd")
    import re
    for r in spark.read.parquet(f"{folder}/api_responses.parquet").where("error IS NOT NULL").collect():
        keys = re.findall(r"[?&]key=([^&\s\"')]+)", r["error"])
        red = [x["error_redacted"] for x in RJ.redact_api_keys(spark, folder)
               .where(F.col("response_id") == r["response_id"]).collect()][0]
        for k in keys:
            assert k not in red
