"""Streaming jobs on small topic folders built here (records made up for the tests)."""

from __future__ import annotations

import json
import os
import tempfile

from obslake.schema import ENVELOPE_SCHEMA
from obslake.streaming import ingest as ING
from obslake.streaming import stateful as ST

BASE = 1774483200  # 2026-03-26 00:00:00 UTC


def record(name, epoch, temp=10.0, **extra):
    rec = {"location_name": name, "location_region": "R", "location_country": "C",
           "current_last_updated_epoch": epoch, "location_localtime_epoch": epoch + 60,
           "current_temp_c": temp, "current_gust_kph": 20.0}
    rec.update(extra)
    return json.dumps(rec).encode("utf-8")


def write_segment(spark, folder, rows):
    import datetime as dt
    data = [(None, v, topic, p, o, dt.datetime(2026, 3, 26, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=o), 0)
            for topic, p, o, v in rows]
    spark.createDataFrame(data, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_quarantine_and_restart(spark):
    run = tempfile.mkdtemp(prefix="ingest-test-")
    topic, root = os.path.join(run, "topic"), os.path.join(run, "out")
    nan_rec = b'{"location_name": "N", "location_region": "R", "location_country": "C", ' \
              b'"current_last_updated_epoch": 1774483200, "current_temp_c": NaN}'
    write_segment(spark, topic, [
        ("weather", 0, 1, record("A", BASE)),
        ("weather", 0, 2, record("A", BASE + 900, **{"current_air_quality_us-epa-index": 3})),
        ("weather", 0, 3, b"null"),
        ("weather", 0, 4, b""),
        ("weather", 1, 1, b'\xff\xfe{"location_name": "B"}'),
        ("weather", 1, 2, b'{"error_code": 2007, "error_message": "quota", "timestamp": "x"}'),
        ("weather", 1, 3, b'{"location_name": "A", "current_last_updated_epoch": "late"'),
        ("weather", 1, 4, nan_rec),
        ("weather", 1, 5, record("B", BASE, current_humidity=57.0)),
        ("weather-staging", 0, 9, record("S", BASE)),
    ])
    progress = []
    ING.run_ingest(spark, topic, root, progress=progress)
    delivered = [p["observedMetrics"]["delivered"] for p in progress if p.get("observedMetrics")]
    assert delivered and delivered[0]["records"] == 9 and delivered[0]["max_offset"] == 5
    # A second segment repeats two records and adds one new record and one array.
    write_segment(spark, topic, [
        ("weather", 0, 2, record("A", BASE + 900, **{"current_air_quality_us-epa-index": 3})),
        ("weather", 0, 3, b"null"),
        ("weather", 0, 5, record("A", BASE + 1800)),
        ("weather", 0, 6, b'[{"location_name": "A"}]'),
    ])
    paths = ING.run_ingest(spark, topic, root)
    ING.run_ingest(spark, topic, root)
    table = {(r["partition"], r["offset"]): r for r in ING.ingest_output(spark, paths).collect()}
    assert set(table) == {(0, 1), (0, 2), (0, 5), (1, 4), (1, 5)}
    assert table[(0, 2)]["current_air_quality_us_epa_index"] == 3
    assert table[(1, 4)]["current_temp_c"] != table[(1, 4)]["current_temp_c"]
    assert table[(1, 5)]["current_humidity"] is None and table[(1, 5)]["location_name"] == "B"
    reasons = {(r["partition"], r["offset"]): r["reason"] for r in ING.read_quarantine(spark, paths).collect()}
    assert reasons == {(0, 3): "not_object", (0, 4): "empty_value", (1, 1): "invalid_utf8",
                       (1, 2): "error_record", (1, 3): "not_json", (0, 6): "not_object"}
    assert set(r["batch_id"] for r in ING.read_table(spark, paths, as_of_batch=0).collect()) == {0}
    assert len(ING.read_table(spark, paths, as_of_batch=0).collect()) == 4


def test_latest_start_skips_existing_records(spark):
    run = tempfile.mkdtemp(prefix="latest-test-")
    topic, root = os.path.join(run, "topic"), os.path.join(run, "out")
    write_segment(spark, topic, [("weather", 0, 1, record("A", BASE)), ("weather", 1, 7, record("B", BASE))])
    ING.run_ingest(spark, topic, root, starting="latest")
    write_segment(spark, topic, [("weather", 0, 2, record("A", BASE + 900)), ("weather", 1, 8, record("B", BASE + 900)),
                                 ("weather", 2, 0, record("C", BASE))])
    paths = ING.run_ingest(spark, topic, root, starting="latest")
    keys = sorted((r["partition"], r["offset"]) for r in ING.ingest_output(spark, paths).collect())
    assert keys == [(0, 2), (1, 8), (2, 0)]


def test_stateful_streams(spark):
    run = tempfile.mkdtemp(prefix="stateful-test-")
    topic = os.path.join(run, "topic")
    write_segment(spark, topic, [
        ("weather", 0, 1, record("A", BASE, temp=10.0)),
        ("weather", 0, 2, record("A", BASE, temp=12.0)),
        ("weather", 0, 3, record("A", BASE + 900, temp=14.0)),
        ("weather", 0, 3, record("A", BASE + 900, temp=14.0)),
        ("weather", 0, 4, record("A", BASE + 7200, temp=20.0)),
    ])
    hourly = {(r["window_start"].hour, r["records"], r["readings"]): r["mean_temp_c"]
              for r in ST.run_hourly_stats(spark, topic, os.path.join(run, "h")).collect()}
    assert hourly == {(0, 3, 2): 12.0, (2, 1, 1): 20.0}
    dedup = ST.run_dedup_readings(spark, topic, os.path.join(run, "d"))
    assert sorted(r["current_last_updated_epoch"] for r in dedup.collect()) == [BASE, BASE + 900, BASE + 7200]
    current = ST.run_current_conditions(spark, topic, os.path.join(run, "c")).collect()
    assert [(r["location_name"], r["temp_c"], r["offset"]) for r in current] == [("A", 20.0, 4)]
    # An older record arriving later never replaces the newer one.
    write_segment(spark, topic, [("weather", 0, 9, record("A", BASE - 86400, temp=-5.0))])
    current = ST.run_current_conditions(spark, topic, os.path.join(run, "c")).collect()
    assert [(r["location_name"], r["temp_c"], r["offset"]) for r in current] == [("A", 20.0, 4)]


def test_named_table_holds_what_the_ingest_wrote(spark):
    run = tempfile.mkdtemp(prefix="named-test-")
    topic, root = os.path.join(run, "topic"), os.path.join(run, "out")
    spark.sql("DROP TABLE IF EXISTS ingested_weather")
    for offset in (1, 2):
        write_segment(spark, topic, [("weather", 0, offset, record("A", BASE + offset))])
        source = spark.readStream.schema(ENVELOPE_SCHEMA).parquet(topic)
        paths = ING.run_ingest(spark, None, root, table_name="ingested_weather", source=source)
        rows = spark.table("ingested_weather").select("offset", "location_name", "batch_id").collect()
        assert sorted(r["offset"] for r in rows) == list(range(1, offset + 1))
    assert spark.table("ingested_weather").count() == ING.read_table(spark, paths).count()
    spark.sql("DROP TABLE ingested_weather")
