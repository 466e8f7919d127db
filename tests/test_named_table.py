"""Replies carried through a topic into a named table that SQL can query."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from obslake.operators import replies_sql as Q
from obslake.plans import replies as RJ
from obslake.schema import ENVELOPE_SCHEMA, TABLE_SCHEMA
from obslake.session import new_run_dir
from obslake.sources.tables import read_table
from obslake.sources.topic import folder_sink, format_sink, kafka_sink, read_topic_stream
from obslake.streaming import named_table as NT

from table_compare import assert_same_rows, duck, tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_table_equals_reference_sql(spark, scale):
    table = RJ.replies_to_named_table(spark, tables_dir(scale))
    assert [(f.name, f.dataType, f.nullable) for f in table.schema] == [(f.name, f.dataType, True) for f in TABLE_SCHEMA]
    assert_same_rows(table, duck(tables_dir(scale)), Q.REPLIES_TO_NAMED_TABLE_SQL)


def test_restarts_and_small_batches_add_each_reply_once(spark):
    replies = read_table(spark, tables_dir("odd"), "api_responses").persist()
    root = new_run_dir(spark, "named-test")
    topic, name = os.path.join(root, "topic"), f"weather_{uuid.uuid4().hex[:10]}"
    sink = folder_sink(spark, topic)
    counts = []
    for part in (0, 1):
        RJ.publish_replies(replies.where(F.col("response_id") % 2 == part), sink, os.path.join(root, "failed"))
        for _ in range(2):
            stream = read_topic_stream(spark, topic, max_files_per_trigger=1)
            NT.run(spark, stream, name, root, location=os.path.join(root, "table"))
            counts.append(spark.sql(f"SELECT count(*) FROM {name}").first()[0])
    assert 0 < counts[0] == counts[1] < counts[2] == counts[3]
    failed = spark.read.parquet(os.path.join(root, "failed"))
    rejected = NT.read_quarantine(spark, root)
    assert counts[3] + failed.count() + rejected.count() == replies.count()
    assert failed.where("reason IS NULL").count() == rejected.where("reason IS NULL").count() == 0
    stored = [str(r) for df in (spark.table(name), failed, rejected.withColumn("raw", F.col("raw").cast("string"))) for r in df.collect()]
    assert not any("key=" in r or "http://api" in r for r in stored)
    with pytest.raises(ValueError, match="another checkpoint"):
        NT.run(spark, read_topic_stream(spark, topic), name, os.path.join(root, "elsewhere"))


def test_other_sinks_and_sources(spark):
    root = new_run_dir(spark, "sink-test")
    topic = os.path.join(root, "topic")

    def numbered(records):
        # Another broker than the topic folder: positions of its own.
        records.select("key", "value", "topic", F.lit(7).alias("partition"), F.col("response_id").alias("offset"), "timestamp",
                       F.lit(0).alias("timestampType")).write.format("json").save(topic)

    replies = read_table(spark, tables_dir("sf0.01"), "api_responses")
    RJ.publish_replies(replies, numbered, os.path.join(root, "failed"))
    name = f"weather_{uuid.uuid4().hex[:10]}"
    table = NT.run(spark, spark.readStream.schema(ENVELOPE_SCHEMA).json(topic), name, root, location=os.path.join(root, "table"), provider="orc")
    assert_same_rows(table, duck(tables_dir("sf0.01")), Q.REPLIES_TO_NAMED_TABLE_SQL)
    RJ.publish_replies(replies, format_sink("parquet", {"path": os.path.join(root, "plain")}), os.path.join(root, "failed"))
    assert spark.read.parquet(os.path.join(root, "plain")).columns == ["key", "value", "topic"]
    # Without the connector's jar Spark names what is missing.
    with pytest.raises(Exception, match="(?i)kafka"):
        RJ.publish_replies(replies, kafka_sink("localhost:9092"), os.path.join(root, "failed"))
