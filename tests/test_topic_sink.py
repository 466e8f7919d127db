"""Publishing to the topic folder: partitions, dense offsets, kept end offsets."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from obslake.sources.topic import end_offsets, publish, read_topic


def _records(spark, ids):
    # Made-up record values for the test.
    rows = [(i, None, f'{{"n": {i}}}'.encode()) for i in ids]
    return (spark.createDataFrame(rows, "response_id bigint, key binary, value binary")
            .withColumn("timestamp", F.current_timestamp()))


def test_offsets_are_dense_and_continue(spark):
    topic = os.path.join(tempfile.mkdtemp(prefix="sink-test-"), "topic")
    publish(spark, _records(spark, range(0, 500)), topic, "weather", partitions=3)
    publish(spark, _records(spark, range(500, 800)), topic, "weather", partitions=3)
    landed = read_topic(spark, topic).collect()
    assert len(landed) == 800
    by_part = {}
    for r in landed:
        by_part.setdefault(r["partition"], []).append(r["offset"])
    for offs in by_part.values():
        assert sorted(offs) == list(range(len(offs)))
    ends = {r["partition"]: r["next_offset"] for r in end_offsets(spark, topic, "weather")}
    assert ends == {p: len(o) for p, o in by_part.items()}
