"""Days that readers see only after a check, in versions that never change."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from obslake.operators.topic import ingest_rows
from obslake.session import new_run_dir
from obslake.sources import versions as V
from obslake.sources.topic import read_topic
from obslake.streaming import checked_days as D

from table_compare import  tables_dir


def _rows(df):
    return sorted((r.partition, r.offset) for r in df.select("partition", "offset").collect())


def test_versions_hold_whole_days_and_stay(spark):
    topic = read_topic(spark, os.path.join(tables_dir("sf0.01"), "topic_messages.parquet")).persist()
    root, day = new_run_dir(spark, "days-test"), F.to_date("timestamp")
    days = sorted(r[0] for r in topic.where("topic = 'weather'").select(day).distinct().collect())
    early = topic.where(day <= days[len(days) // 2])
    first = D.publish_days(spark, early, root).collect()
    before = _rows(V.read_version(spark, root, D.READERS))
    assert sorted(D.publish_days(spark, early, root).collect()) == sorted(first)

    last = {d.part: d for d in D.publish_days(spark, topic, root).collect()}
    assert V.decisions(spark, root).count() == len(days) and {d.published for d in last.values()} == {True, False}
    good = ingest_rows(topic).join(topic.select("partition", "offset", day.cast("string").alias("day")).distinct(), ["partition", "offset"]).persist()
    shown = [p for p, d in last.items() if d.published]
    assert _rows(V.read_version(spark, root, D.READERS)) == _rows(good.where(F.col("day").isin(shown)))
    assert _rows(V.read_version(spark, root, D.READERS, version=len(first) - 1)) == before
    seen = {d.version: d.visible_rows for d in last.values()}
    assert all(V.read_version(spark, root, D.READERS, version=v).count() == seen[v] for v in (0, len(days) // 3, len(days) - 1))

    held = V.read_held(spark, root, D.STAGED)
    one = next(p for p, d in last.items() if not d.published)
    assert held.where(F.col("part") == one).count() == last[one].records
    assert held.where("NOT good AND reason IS NULL").count() == 0
    V.release(spark, root, one)
    V.release(spark, root, one)
    assert V.decisions(spark, root).count() == len(days) + 1
    assert _rows(V.read_version(spark, root, D.READERS)) == _rows(good.where(F.col("day").isin([*shown, one])))


def test_a_stopped_run_shows_no_part_of_a_day(spark, monkeypatch):
    topic = read_topic(spark, os.path.join(tables_dir("odd"), "topic_messages.parquet"))
    root, decide, done = new_run_dir(spark, "days-test"), V.decide, []

    def stopping(*args, **kwargs):
        if len(done) == 3:
            raise RuntimeError("stopped")
        done.append(decide(*args, **kwargs))
        return done[-1]

    with monkeypatch.context() as m:
        m.setattr(V, "decide", stopping)
        with pytest.raises(RuntimeError, match="stopped"):
            D.publish_days(spark, topic, root)
    assert V.read_version(spark, root, D.READERS).count() == done[-1].visible_rows
    whole = D.publish_days(spark, topic, root).drop("folder").collect()
    other = D.publish_days(spark, topic, new_run_dir(spark, "days-test")).drop("folder").collect()
    assert sorted(whole) == sorted(other)


def test_late_records_replace_their_day(spark):
    topic = read_topic(spark, os.path.join(tables_dir("sf0.01"), "topic_messages.parquet"))
    root = new_run_dir(spark, "days-test")
    D.publish_days(spark, topic.where("offset % 2 = 0"), root, most_rejected_percent=100)
    D.publish_days(spark, topic, root, most_rejected_percent=100)
    assert _rows(V.read_version(spark, root, D.READERS)) == _rows(ingest_rows(topic))
    assert D.publish_days(spark, topic.where("false"), new_run_dir(spark, "days-test")).count() == 0


def test_a_version_number_is_given_once(spark):
    root = new_run_dir(spark, "days-test")
    V.decide(spark, root, [], "a", "x", 2, 1, 0, publish=True)
    with pytest.raises(FileExistsError):
        V.decide(spark, root, [], "b", "y", 2, 1, 0, publish=True)
