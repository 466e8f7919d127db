"""Replies with values of the wrong JSON type, text after the object, or broken escapes."""

from __future__ import annotations

from obslake.operators.replies import classify_replies, flatten_replies

#: Made-up reply bodies; each is wrong in one way.
BODIES = [
    '{"location": {"name": "Oslo", "tz_id": [1]}, "current": {"temp_c": "NaN"}}',
    '{"location": {"name": 7}}',
    '{"location": {"name": "Oslo"}} trailing',
    '{"location": {"name": "Oslo"}}{"a": 1}',
    '{"location": {"name": "Oslo"}}, 1',
    '{"location": {"name": "Oslo"}}]',
    '{"location": {"name": "half \\ud83d"}, "current": {"temp_c": 3.5}}',
]


def test_wrong_types_and_trailing_text(spark):
    rows = [(i, 200, b) for i, b in enumerate(BODIES)]
    replies = spark.createDataFrame(rows, "response_id long, status int, body string")
    reasons = {r.response_id: r.reason for r in classify_replies(replies).collect()}
    assert reasons == {0: None, 1: "no_location", 2: "not_json", 3: "not_json", 4: "not_json", 5: "not_json", 6: None}
    flat = {r.response_id: r for r in flatten_replies(replies).collect()}
    assert set(flat) == {0, 1, 6}
    assert (flat[0].location_name, flat[0].location_tz_id, flat[0].current_temp_c) == ("Oslo", None, None)
    assert flat[1].location_name is None
    assert (flat[6].location_name, flat[6].current_temp_c) == ("half \ufffd", 3.5)
