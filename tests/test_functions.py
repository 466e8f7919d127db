"""Flattening, encoding, URL and text helpers on small rows built here."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from pyspark.util import PythonEvalType

from obslake.functions.jsonflat import flat_json, flatten_object, json_leaves, leaf_items, normalised_flat_json
from obslake.functions.structs import encode_record, flatten_struct
from obslake.functions.text import fold_text, form_encode, redact_keys
from obslake.operators.topic import parse_records
from obslake.schema import READING_COLUMNS, REPLY_SCHEMA


@pytest.mark.parametrize("doc,kwargs,want", [
    ({"a": {"b": {"c": 1}}, "d": 2}, {}, {"a_b_c": 1, "d": 2}),
    ({"a": [{"b": 1}]}, {}, {"a": [{"b": 1}]}),
    ({"a": {}, "b": None}, {}, {"b": None}),
    ({"a_b": 1, "a": {"b": 2}}, {}, {"a_b": 2}),
    ({"a": {"b": 2}, "a_b": 1}, {}, {"a_b": 1}),
    ({"a": {"x-y": 1, "p.q": 2}}, {}, {"a_x-y": 1, "a_p.q": 2}),
    ({"": {"b": 1}}, {}, {"b": 1}),
    ({"a": {"b": 1}}, {"prefix": "p", "sep": "."}, {"p.a.b": 1}),
])
def test_flatten_cases(doc, kwargs, want):
    assert flatten_object(doc, **kwargs) == want


def test_deep_documents_do_not_recurse():
    doc = leaf = {}
    for _ in range(5000):
        leaf["k"] = {}
        leaf = leaf["k"]
    leaf["v"] = 1
    assert list(leaf_items(doc)) == [("_".join(["k"] * 5000) + "_v", 1)]


@pytest.mark.parametrize("flatten", [flat_json, normalised_flat_json, json_leaves], ids=["flat", "normalised", "leaves"])
def test_workers_hold_a_few_bodies_at_a_time(flatten):
    # Spark sends a hundred rows at a time to such a UDF, and ten thousand to one on pandas.
    assert flatten.evalType == PythonEvalType.SQL_BATCHED_UDF


def test_flatten_struct_matches_reading_columns(spark):
    df = spark.createDataFrame([], REPLY_SCHEMA)
    assert flatten_struct(df).columns == READING_COLUMNS
    nested = spark.createDataFrame([(1, {"x": {"y-z": 5}})], "id int, s struct<x:struct<`y-z`:int>>")
    out = flatten_struct(nested, "s", dash_to="_")
    assert out.columns == ["id", "x_y_z"] and out.collect()[0]["x_y_z"] == 5


def test_encode_then_parse_is_identity(spark):
    rows = [("Tokyo", 12.5, None, 3), (None, None, None, None), ("São Paulo", float("nan"), "x", -1)]
    df = spark.createDataFrame(rows, "location_name string, current_temp_c double, "
                                     "current_condition_text string, current_humidity int")
    enc = df.select(encode_record(df).alias("value"))
    decoded = [json.loads(bytes(r["value"]).decode("utf-8")) for r in enc.collect()]
    assert decoded[1] == {"location_name": None, "current_temp_c": None,
                          "current_condition_text": None, "current_humidity": None}
    env = enc.select(F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"), "value")
    parsed = parse_records(env).select("row.location_name", "row.current_temp_c", "row.current_humidity").collect()
    assert parsed[0]["location_name"] == "Tokyo" and parsed[2]["location_name"] == "São Paulo"


def test_form_encoding_and_redaction(spark):
    # Made-up key values for the test.
    df = spark.createDataFrame([("New  York*~é", "GET /v1?key=abc123&q=x failed; also &key='zz9'")], "q string, e string")
    r = df.select(form_encode("q").alias("q"), redact_keys("e").alias("e")).collect()[0]
    assert r["q"] == "New++York%2A~%C3%A9"
    assert r["e"] == "GET /v1?key=***&q=x failed; also &key=***'zz9'"
    assert "abc123" not in r["e"]


def test_fold_text():
    assert fold_text("  Ａ　b\tC  ") == "ａ b c"
    assert fold_text("Café") == fold_text("café")
    assert fold_text("   ") is None and fold_text(None) is None


def test_hash_first_distinct_handles_collisions(spark):
    from obslake.functions.columns import count_distinct_rows, distinct_rows
    # (NULL, 1) and (1, NULL) hash alike because NULL values are skipped.
    rows = [(None, 1, "g"), (1, None, "g"), (1, None, "g"), (None, None, "g"), (None, None, "g"),
            (2, 2, "g"), (2, 2, "h"), (3, 3, "h")]
    df = spark.createDataFrame(rows, "a int, b int, g string")
    got = sorted(distinct_rows(df, ["a", "b", "g"]).collect(), key=str)
    assert sorted(df.distinct().collect(), key=str) == got
    assert count_distinct_rows(df, ["a", "b", "g"]).collect()[0]["distinct_rows"] == 6
    per = {r["g"]: r["distinct_rows"] for r in count_distinct_rows(df, ["a", "b", "g"], ["g"]).collect()}
    assert per == {"g": 4, "h": 2}


def test_package_is_shipped_once_and_imports_in_workers(spark, tmp_path):
    from obslake import session

    pkg = tmp_path / "shipme"
    (pkg / "sub").mkdir(parents=True)
    (pkg / "__init__.py").write_text("")
    (pkg / "sub" / "__init__.py").write_text("")
    (pkg / "sub" / "mod.py").write_text("VALUE = 7\n")
    before = set(session._SHIPPED)
    session.ship_package(spark, str(pkg))
    session.ship_package(spark, str(pkg))
    assert len(set(session._SHIPPED) - before) == 1
    rdd = spark.sparkContext.parallelize([0], 1)
    assert rdd.map(lambda _: __import__("shipme.sub.mod", fromlist=["VALUE"]).VALUE).collect() == [7]


def test_counting_distinct_rows_shuffles_no_wide_rows(spark):
    from obslake.functions.columns import count_distinct_rows

    df = spark.createDataFrame([(0.0, "a", None), (-0.0, "a", None), (float("nan"), None, "a"), (float("nan"), "a", None), (float("nan"), "a", None)],
                               "x double, y string, z string")
    counted = count_distinct_rows(df, ["x", "y", "z"])
    assert counted.collect()[0]["distinct_rows"] == 3
    shuffled = [n for n in counted._jdf.queryExecution().sparkPlan().toString().splitlines() if "Join" in n]
    assert not shuffled
