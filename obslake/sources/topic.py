"""The message topic as a folder of Parquet files in the Kafka envelope.

Deployed, the topic is Kafka (``format("kafka")`` with ``subscribe`` and
``kafka.*`` options); here a folder with the same columns stands in, read in
batch or as a file stream.  Writers assign each record a partition and a
dense offset continuing that partition's end.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obslake.operators.topic import assign_offsets
from obslake.schema import DEFAULT_TOPIC, ENVELOPE_SCHEMA
from obslake.session import configure
from obslake.sources.tables import path_exists, was_written


def read_topic(spark: SparkSession, topic_dir: str) -> DataFrame:
    """The landed records, read with the envelope schema (never inferred)."""
    configure(spark)
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(topic_dir)


def read_topic_stream(spark: SparkSession, topic_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic folder as an unbounded stream of envelope records."""
    configure(spark)
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(topic_dir)


def kafka_reader_options(bootstrap: str, topic: str, starting: str = "earliest") -> dict[str, str]:
    """Options for the deployed Kafka source (needs the Kafka connector jar)."""
    return {"kafka.bootstrap.servers": bootstrap, "subscribe": topic, "startingOffsets": starting}


def kafka_writer_options(bootstrap: str, topic: str) -> dict[str, str]:
    """Options for the deployed Kafka sink: all replicas acknowledge, retries on."""
    return {"kafka.bootstrap.servers": bootstrap, "topic": topic, "kafka.acks": "all",
            "kafka.retries": "10", "kafka.linger.ms": "100", "kafka.batch.size": "16384"}


# Next free offset of each topic partition, kept in a hidden folder of the
# topic (readers skip names starting with "_") so writers never rescan segments.
END_OFFSETS = "_end_offsets"
_ENDS_SCHEMA = "partition int, next_offset bigint"


def _ends_path(topic_dir: str, topic: str) -> str:
    return os.path.join(topic_dir, END_OFFSETS, f"topic={topic}")


def end_offsets(spark: SparkSession, topic_dir: str, topic: str) -> list:
    """(partition, next_offset) rows of ``topic``: one per topic partition.

    Read from the kept end offsets; a folder written without them is scanned
    once instead.
    """
    if was_written(spark, _ends_path(topic_dir, topic)):
        return spark.read.schema(_ENDS_SCHEMA).parquet(_ends_path(topic_dir, topic)).collect()
    if not path_exists(spark, topic_dir):
        return []
    landed = read_topic(spark, topic_dir).where(F.col("topic") == topic)
    return landed.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset")).collect()


def publish(spark: SparkSession, records: DataFrame, topic_dir: str, topic: str,
            partitions: int = 4, order: str = "response_id",
            headers: list[str] = ("response_id",)) -> DataFrame:
    """Append records (``key``, ``value``, ``timestamp`` and ``order``) to the
    topic folder with partition and offset; ``headers`` columns travel as
    Kafka-style headers.  Returns the topic as landed.

    One writer at a time is assumed, as for offsets a broker would assign.
    The batch is cached while it is written so its new end offsets come from
    the cache, not from rescanning the topic; a batch that cannot be
    recomputed identically (a live fetch) should be checkpointed first.
    """
    ends = {r["partition"]: r["next_offset"] for r in end_offsets(spark, topic_dir, topic)}
    start = spark.createDataFrame(list(ends.items()), _ENDS_SCHEMA)
    # Offsets are counted per chunk before rows are numbered, so the records
    # are cached once rather than computed for each pass.
    records = records.persist()
    placed = assign_offsets(records, partitions, order, start)
    hdr = F.array(*[F.struct(F.lit(h).alias("key"), F.col(h).cast("string").cast("binary").alias("value"))
                    for h in headers])
    out = placed.select("key", "value", F.lit(topic).alias("topic"), "partition", "offset",
                        "timestamp", F.lit(0).alias("timestampType"), hdr.alias("headers")).persist()
    try:
        out.write.mode("append").parquet(topic_dir)
        for r in out.groupBy("partition").agg((F.max("offset") + 1).alias("n")).collect():
            ends[r["partition"]] = max(ends.get(r["partition"], 0), r["n"])
    finally:
        out.unpersist()
        records.unpersist()
    spark.createDataFrame(list(ends.items()), _ENDS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        _ends_path(topic_dir, topic))
    return read_topic_with_headers(spark, topic_dir)


#: Takes records with ``response_id``, ``key``, ``value``, ``topic`` and ``timestamp``.
Sink = Callable[[DataFrame], None]


def folder_sink(spark: SparkSession, topic_dir: str, topic: str = DEFAULT_TOPIC, partitions: int = 4) -> Sink:
    """Publish to a topic folder."""
    return lambda records: publish(spark, records, topic_dir, topic, partitions) and None


def format_sink(name: str, options: dict[str, str]) -> Sink:
    """Publish with any Spark writer that takes ``key``, ``value`` and ``topic``."""
    return lambda records: records.select("key", "value", "topic").write.format(name).options(**options).mode("append").save()


def kafka_sink(bootstrap: str, topic: str = DEFAULT_TOPIC) -> Sink:
    """Publish to a Kafka topic (needs the Kafka connector jar)."""
    return format_sink("kafka", kafka_writer_options(bootstrap, topic))


HEADERS = T.StructField("headers", T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])))


def read_topic_with_headers(spark: SparkSession, topic_dir: str) -> DataFrame:
    """The landed records with their Kafka-style headers."""
    return spark.read.schema(T.StructType(ENVELOPE_SCHEMA.fields + [HEADERS])).parquet(topic_dir)


def header(name: str) -> Column:
    """The text of one header of a record, NULL when absent."""
    found = F.filter(F.col("headers"), lambda h: h["key"] == name)
    return F.when(F.size(found) > 0, found[0]["value"].cast("string"))
