"""Topic records with values of the wrong JSON type or text after the object."""

from __future__ import annotations

from obslake.operators.topic import good_rows, parse_records, permissive_rows, quarantine_rows, schema_drift_keys
from obslake.schema import ENVELOPE_SCHEMA

#: Made-up records: each value, whether it is good, and its reason if not.
RECORDS = [
    ('{"location_name": "Oslo", "current_last_updated_epoch": 1, "location_tz_id": 7, "current_temp_c": "NaN"}', None),
    ('{"location_name": "NaN", "current_last_updated_epoch": 1, "current_temp_c": NaN, "location_region": null}', None),
    ('{"location_name": 42, "current_last_updated_epoch": 1}', "missing_required"),
    ('{"location_name": "Oslo", "current_last_updated_epoch": "1"}', "missing_required"),
    ('{"location_name": "Oslo", "current_last_updated_epoch": 1} trailing', "not_json"),
    ('{"location_name": "Oslo", "current_last_updated_epoch": 1}{"a": 1}', "not_json"),
    ('{"location_name": "Oslo", "current_last_updated_epoch": 1}]', "not_json"),
    ('{"location_name": "a } b", "current_last_updated_epoch": 1, "x": {"y": {}}}', None),
    ('[{"location_name": "Oslo", "current_last_updated_epoch": 1}]', "not_object"),
    ("[NaN]", "not_object"),
    ("null", "not_object"),
    ("  ", "not_json"),
]


def topic(spark):
    rows = [(None, bytearray(v, "utf-8"), "weather", 0, i, None, 0) for i, (v, _) in enumerate(RECORDS)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_strict_records(spark):
    parsed = parse_records(topic(spark))
    reasons = {r.offset: r.reason for r in quarantine_rows(parsed).collect()}
    assert reasons == {i: why for i, (_, why) in enumerate(RECORDS) if why}
    good = {r.offset: r for r in good_rows(parsed).collect()}
    assert set(good) == {i for i, (_, why) in enumerate(RECORDS) if not why}
    assert (good[0].location_name, good[0].location_tz_id, good[0].current_temp_c) == ("Oslo", None, None)
    assert good[1].location_name == "NaN" and good[1].current_temp_c != good[1].current_temp_c


def test_permissive_records(spark):
    rows = {r.offset: r for r in permissive_rows(topic(spark)).collect()}
    assert {i for i, r in rows.items() if not r.malformed} == {1, 7}
    assert rows[0].location_name == "Oslo" and rows[2].current_last_updated_epoch == 1
    assert all(rows[i].location_name is None for i in (2, 4, 5, 6, 8, 9, 10, 11))


def test_keys_of_whole_objects_only(spark):
    found = {r.json_key: r.records for r in schema_drift_keys(topic(spark)).collect()}
    assert found["location_name"] == 5 and "a" not in found and found["x"] == 1
