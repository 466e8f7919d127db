"""Rain alerts: the same for every order of arrival, and reported while open."""

from __future__ import annotations

import json
import os
import random

import pytest
from obslake.schema import ENVELOPE_SCHEMA, PLACE
from obslake.session import new_run_dir
from obslake.sources.topic import read_topic_stream
from obslake.streaming import rain_alerts as A


def plain_alerts(told, heavy=10.0):
    """The alerts of one place by walking over its readings."""
    most = {}
    for e, mm in told:
        if mm is not None:
            most[e] = max(mm, most.get(e, mm))
    out, run = [], []
    for e in sorted(most):
        if most[e] > heavy:
            run.append(e)
        elif run:
            out.append((run[0], run[-1], e, len(run), max(most[x] for x in run)))
            run = []
    return out + ([(run[0], run[-1], None, len(run), max(most[x] for x in run))] if run else [])


def _deliver(spark, topic, records, first):
    # Made-up rain for the test.
    rows = [(None, bytearray(json.dumps({**dict(zip(PLACE, place)), "current_last_updated_epoch": e, "current_precip_mm": mm}), "utf-8"), "weather", 0, first + i, None, 0)
            for i, (place, e, mm) in enumerate(records)]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(topic)


def test_any_arrival_order_and_batches_give_the_same_alerts(spark):
    r = random.Random(5)
    places = [("a", "r", "c"), ("a", "r2", "c")]
    records = [(p, 900 * r.randint(0, 60), r.choice([None, 0.0, 3.0, 10.0, 10.5, 25.0, 40.0])) for p in places for _ in range(90)]
    records += records[:20]
    want = {p: plain_alerts([x[1:] for x in records if x[0] == p]) for p in places}
    for seed in range(2):
        random.Random(seed).shuffle(records)
        root = new_run_dir(spark, "alerts-test")
        topic, done = os.path.join(root, "topic"), 0
        for part in (records[:7], records[7:90], records[90:]):
            _deliver(spark, topic, part, done)
            done += len(part)
            # A restart after each delivery, and one that finds nothing new.
            for _ in range(2):
                found = A.run(spark, read_topic_stream(spark, topic), root).collect()
            seen = {p: plain_alerts([x[1:] for x in records[:done] if x[0] == p]) for p in places}
            assert {p: sorted(tuple(x)[3:] for x in found if tuple(x)[:3] == p) for p in places} == seen
        assert seen == want


def test_an_alert_opens_grows_splits_and_closes(spark):
    root, place = new_run_dir(spark, "alerts-test"), ("Bergen", "", "Norway")
    topic, alerts = os.path.join(root, "topic"), []
    steps = [[(0, 12.0)], [(1800, 15.0)], [(900, 0.0)], [(900, 11.0)], [(2700, 1.0)]]
    for k, step in enumerate(steps):
        _deliver(spark, topic, [(place, e, mm) for e, mm in step], 10 * k)
        alerts.append(sorted(tuple(x)[3:] for x in A.run(spark, read_topic_stream(spark, topic), root).collect()))
    assert alerts == [
        [(0, 0, None, 1, 12.0)],
        [(0, 1800, None, 2, 15.0)],
        [(0, 0, 900, 1, 12.0), (1800, 1800, None, 1, 15.0)],
        [(0, 1800, None, 3, 15.0)],
        [(0, 1800, 2700, 3, 15.0)],
    ]
