"""Stateful streaming jobs over the good records of the topic.

* Hourly statistics per place: a watermarked windowed aggregation in update
  mode; each micro-batch's updated windows are upserted into a result table
  partitioned by day, so a window's row always holds its latest value and
  state older than the watermark is dropped by Spark.
* Repeated polls removed within a watermark (``dropDuplicatesWithinWatermark``).
* Current conditions per place: each micro-batch is reduced to its newest
  record per place and merged into a keyed table where the newer record by
  (reading time, poll time, partition, offset) always wins.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.functions.columns import complete_places
from obslake.operators.topic import good_rows, parse_records
from obslake.schema import PLACE, POLL_TIME, READING_TIME
from obslake.session import configure, ensure_checkpoint_dir
from obslake.sources.tables import path_exists
from obslake.sources.topic import read_topic_stream

WATERMARK = "6 hours"


def good_record_stream(spark: SparkSession, topic_dir: str, topic: str = "weather") -> DataFrame:
    """Good records of the topic as a stream: 48 fields plus partition, offset
    and an event-time column ``event_ts`` from the reading epoch."""
    s = read_topic_stream(spark, topic_dir).where(F.col("topic") == topic)
    rows = complete_places(good_rows(parse_records(s)))
    return rows.withColumn("event_ts", F.timestamp_seconds(READING_TIME))


def upsert_partitions(spark: SparkSession, path: str, updates: DataFrame, keys: list[str],
                      part: str, pick: Column | None = None) -> None:
    """Merge ``updates`` into the table at ``path`` (partitioned by ``part``).

    Only partitions the updates touch are read and rewritten.  Rows of a key
    are resolved by ``pick`` -- an aggregate over the union of old and new
    rows -- or, when None, the update replaces the old row.  The merged
    partitions are checkpointed before the overwrite so reading and writing
    the same folder never overlap, and a lost executor can recompute nothing
    it cannot reread.
    """
    ensure_checkpoint_dir(spark)
    # Used by several jobs below; without this each would parse and aggregate the batch again.
    updates = updates.persist()
    try:
        _merge(spark, path, updates, keys, part, pick)
    finally:
        updates.unpersist()


def _merge(spark: SparkSession, path: str, updates: DataFrame, keys: list[str],
           part: str, pick: Column | None) -> None:
    parts = [r[0] for r in updates.select(part).distinct().collect()]
    if not parts:
        return
    old = None
    if path_exists(spark, path):  # any other failure to read it stops the job
        old = spark.read.schema(updates.schema).parquet(path).where(F.col(part).isin(parts))
    if old is None:
        merged = updates
    elif pick is None:
        merged = old.join(updates.select(*keys), on=keys, how="left_anti").unionByName(updates).checkpoint()
    else:
        both = old.unionByName(updates)
        merged = both.groupBy(*keys).agg(pick.alias("_m")).select(*keys, "_m.*").checkpoint()
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(part).parquet(path))


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


# ------------------------------------------------------------- hourly stats

HOURLY_KEYS = PLACE + ["window_start"]


def start_hourly_stats(spark: SparkSession, topic_dir: str, root: str, available_now: bool = True):
    configure(spark)
    g = (good_record_stream(spark, topic_dir)
         .withWatermark("event_ts", WATERMARK)
         .dropDuplicates(["partition", "offset", "event_ts"])
         .groupBy(*PLACE, F.window("event_ts", "1 hour"))
         .agg(F.count(F.lit(1)).alias("records"),
              F.size(F.collect_set(READING_TIME)).cast("long").alias("readings"),
              F.avg("current_temp_c").alias("mean_temp_c"),
              F.max("current_gust_kph").alias("max_gust_kph")))
    g = g.select(*PLACE, F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                 "records", "readings", "mean_temp_c", "max_gust_kph",
                 F.to_date(F.col("window.start")).alias("day"))
    result = os.path.join(root, "hourly")

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(spark, result, batch, HOURLY_KEYS, "day")

    w = (g.writeStream.outputMode("update").foreachBatch(merge)
         .option("checkpointLocation", os.path.join(root, "checkpoint")))
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def run_hourly_stats(spark: SparkSession, topic_dir: str, root: str) -> DataFrame:
    _drain(start_hourly_stats(spark, topic_dir, root))
    return read_result(spark, os.path.join(root, "hourly")).drop("day")


# ------------------------------------------------------------- dedup

def start_dedup_readings(spark: SparkSession, topic_dir: str, root: str, available_now: bool = True):
    configure(spark)
    d = (good_record_stream(spark, topic_dir)
         .withWatermark("event_ts", WATERMARK)
         .dropDuplicatesWithinWatermark(PLACE + [READING_TIME])
         .select(*PLACE, READING_TIME, "current_temp_c", "partition", "offset"))
    w = (d.writeStream.format("parquet").outputMode("append")
         .option("path", os.path.join(root, "readings"))
         .option("checkpointLocation", os.path.join(root, "checkpoint")))
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def run_dedup_readings(spark: SparkSession, topic_dir: str, root: str) -> DataFrame:
    _drain(start_dedup_readings(spark, topic_dir, root))
    return spark.read.parquet(os.path.join(root, "readings"))


# ------------------------------------------------------------- current conditions

CURRENT_BUCKETS = 16


def _newest() -> Column:
    """The newest record of a group by (reading time, poll time, partition, offset)."""
    return F.max(F.struct(
        F.col(READING_TIME).alias(READING_TIME), F.col("polled_epoch").alias("polled_epoch"),
        F.col("partition").alias("partition"), F.col("offset").alias("offset"),
        F.col("temp_c").alias("temp_c"), F.col("condition_text").alias("condition_text"),
        F.col("gust_kph").alias("gust_kph"), F.col("bucket").alias("bucket")))


def start_current_conditions(spark: SparkSession, topic_dir: str, root: str, available_now: bool = True):
    configure(spark)
    s = good_record_stream(spark, topic_dir).select(
        *PLACE, READING_TIME, F.col(POLL_TIME).alias("polled_epoch"), "partition", "offset",
        F.col("current_temp_c").alias("temp_c"), F.col("current_condition_text").alias("condition_text"),
        F.col("current_gust_kph").alias("gust_kph"),
        F.pmod(F.xxhash64(*PLACE), F.lit(CURRENT_BUCKETS)).cast("int").alias("bucket"))
    table = os.path.join(root, "current")

    def merge(batch: DataFrame, batch_id: int) -> None:
        newest = batch.groupBy(*PLACE).agg(_newest().alias("_m")).select(*PLACE, "_m.*")
        upsert_partitions(spark, table, newest, PLACE, "bucket", pick=_newest())

    w = (s.writeStream.foreachBatch(merge)
         .option("checkpointLocation", os.path.join(root, "checkpoint")))
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def run_current_conditions(spark: SparkSession, topic_dir: str, root: str) -> DataFrame:
    _drain(start_current_conditions(spark, topic_dir, root))
    cols = PLACE + [READING_TIME, "polled_epoch", "temp_c", "condition_text", "gust_kph", "partition", "offset"]
    return read_result(spark, os.path.join(root, "current")).select(*cols)


def read_result(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
