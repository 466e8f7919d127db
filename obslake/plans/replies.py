"""Jobs over the poll list and the recorded provider replies."""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.functions.text import DEFAULT_BASE_URL
from obslake.operators import replies as RP
from obslake.session import ensure_checkpoint_dir, new_run_dir
from obslake.sources import provider as PV
from obslake.sources.tables import observations, read_table, table_path, was_written
from obslake.sources.topic import Sink, folder_sink, header, publish, read_topic_stream
from obslake.streaming import named_table


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_responses")


def _places(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "places")


def classify_reply_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.classify_replies(_responses(spark, tables_dir)).select("response_id", "good", "reason", "error_code")


def flatten_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.flatten_replies(_responses(spark, tables_dir))


def flatten_replies_dynamic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.flatten_replies_dynamic(_responses(spark, tables_dir))


def redact_api_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.redact_api_keys(_responses(spark, tables_dir))


def request_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.request_urls(_places(spark, tables_dir))


def api_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.api_error_summary(_responses(spark, tables_dir))


def fetch_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.fetch_latency_percentiles(_responses(spark, tables_dir))


def places_without_good_reply(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.places_without_good_reply(_places(spark, tables_dir), _responses(spark, tables_dir))


def asof_table_reading_for_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stored reading at or before each reply's reading time."""
    ensure_checkpoint_dir(spark)
    # Flattened once: the as-of join reads the replies three times.
    replies = RP.flatten_replies(_responses(spark, tables_dir)).checkpoint()
    return RP.asof_table_reading(replies, observations(spark, tables_dir))


def collect_replies_to_topic(spark: SparkSession, tables_dir: str, topic_dir: str | None = None,
                             quarantine_dir: str | None = None, partitions: int = 4) -> DataFrame:
    """Publish the usable recorded replies to a topic folder and quarantine
    the rest; returns the records as landed, keyed by response id."""
    root = new_run_dir(spark, "collect")
    topic_dir = topic_dir or os.path.join(root, "topic")
    quarantine_dir = quarantine_dir or os.path.join(root, "quarantine")
    good, bad = RP.reply_records(_responses(spark, tables_dir))
    bad.write.mode("append").parquet(quarantine_dir)
    landed = publish(spark, good, topic_dir, "weather", partitions)
    return landed.select(header("response_id").cast("long").alias("response_id"), "key", "value", "topic")


def publish_replies(responses: DataFrame, sink: Sink, quarantine_dir: str, topic: str = "weather") -> None:
    """Send the usable replies to ``sink`` as topic records and all others to quarantine."""
    good, bad = RP.reply_records(responses, topic)
    bad.write.mode("append").parquet(quarantine_dir)
    sink(good)


def replies_to_named_table(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """Publish the recorded replies, stream the topic into the named table and read it by name."""
    root = new_run_dir(spark, "named")
    topic_dir, fresh = os.path.join(root, "topic"), f"weather_{os.path.basename(root).replace('-', '_')}"
    publish_replies(_responses(spark, tables_dir), folder_sink(spark, topic_dir), os.path.join(root, "failed"))
    location = None if name else os.path.join(root, "table")
    return named_table.run(spark, read_topic_stream(spark, topic_dir), name or fresh, root, location=location)


def fetch_observations(spark: SparkSession, tables_dir: str, transport: PV.Transport,
                       requests_per_second: float | None = None) -> DataFrame:
    """Fetch current conditions for every enabled place, in parallel."""
    places = _places(spark, tables_dir)
    reqs = RP.request_urls(places).join(places.select("place_id", "query"), on="place_id")
    return PV.fetch_observations(reqs, transport, requests_per_second)


def first_start(spark: SparkSession, folder: str) -> float:
    """When polling first started: kept in ``folder``, so that rounds keep their numbers."""
    if not was_written(spark, folder):
        now = spark.createDataFrame([(time.time(),)], "started double")
        now.coalesce(1).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder).first()["started"]


def start_polling(spark: SparkSession, tables_dir: str, transport: str, out_dir: str,
                  transport_arg: str | None = None, interval_s: float = 10.0, slices: int = 4,
                  rounds: int | None = None, topic: str = "weather",
                  requests_per_second: float | None = None, base_url: str = DEFAULT_BASE_URL):
    """Poll every enabled place round after round and feed the topic folder.

    ``transport`` names a ``module:callable`` importable in executors (with
    ``transport_arg``, the callable is a factory taking it).  A round starts
    every ``interval_s``, counted from the first start, also after a restart;
    ``requests_per_second`` caps the total request rate, of which each slice of
    each round that is due gets an equal share.  Each micro-batch
    of replies is checked, flattened, stamped and published; failures go to
    quarantine.  Returns the ``StreamingQuery``.
    """
    spark.dataSource.register(PV.poll_source_class())
    opts = {"places": table_path(tables_dir, "places"), "transport": transport,
            "interval_s": str(interval_s), "slices": str(slices), "base_url": base_url,
            "origin": str(first_start(spark, os.path.join(out_dir, "first_start")))}
    if transport_arg is not None:
        opts["transport_arg"] = transport_arg
    if rounds is not None:
        opts["rounds"] = str(rounds)
    if requests_per_second:
        opts["requests_per_second"] = str(requests_per_second)
    replies = spark.readStream.format("weather_poll").options(**opts).load()
    topic_dir, quarantine_dir = os.path.join(out_dir, "topic"), os.path.join(out_dir, "quarantine")

    def feed(batch: DataFrame, batch_id: int) -> None:
        # A fetch cannot be replayed (a retry gets a newer reading), so the
        # batch is checkpointed once and every later step reads that copy.
        ensure_checkpoint_dir(spark)
        fetched = batch.checkpoint()
        keyed = fetched.withColumn("response_id", F.xxhash64("place_id", "requested_at"))
        good, bad = RP.reply_records(keyed, topic)
        bad.write.mode("append").parquet(quarantine_dir)
        publish(spark, good, topic_dir, topic)

    return (replies.writeStream.foreachBatch(feed)
            .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
            .trigger(processingTime=f"{interval_s} seconds").start())
