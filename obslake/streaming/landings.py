"""Ingest a stream that comes in numbered landings, and read the table as of any of them.

A landing is one delivery of records, some of them days late.  Each is added as a batch of
its own, in order of its number, whatever the micro-batches of the stream hold.  No later
landing removes or changes a row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obslake.schema import DEFAULT_TOPIC, ENVELOPE_SCHEMA, READING_TIME
from obslake.session import configure
from obslake.streaming.ingest import TABLE_WITH_META, IngestPaths, ensure_folder, make_batch_writer

LANDINGS = f"landing_id long, landing int, {', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in ENVELOPE_SCHEMA)}"
#: The landed table also has the time at which each record was sent.
LANDED_TABLE = T.StructType([*TABLE_WITH_META.fields, T.StructField("event_time", T.TimestampType())])
#: A landing's rows have batch numbers from its own number times this.
_BATCHES = 1 << 32


def run(spark: SparkSession, source: DataFrame, root: str, topic: str = DEFAULT_TOPIC,
        after: Callable[[int], None] | None = None) -> IngestPaths:
    """Take in all landings that the stream has; after a stop the same call goes on.

    ``source`` has the topic envelope, ``landing`` and ``landing_id``.  Of records with one
    position the first counts: lowest landing, then lowest id.  ``after`` is called with a
    landing's number once its rows are in the table, and again if the landing goes on in a later
    micro-batch or is repeated after a failure.
    """
    configure(spark)
    paths = IngestPaths(root)
    ensure_folder(spark, paths.table, TABLE_WITH_META)
    write = make_batch_writer(spark, paths, topic, start=None, broker_time=True)
    others = [c for c in ENVELOPE_SCHEMA.names if c not in ("partition", "offset")]

    def add(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(F.col("topic") == topic).persist()
        try:
            for landing in sorted(r.landing for r in batch.select("landing").distinct().collect()):
                first = F.min_by(F.struct(*others), "landing_id").alias("r")
                records = batch.where(F.col("landing") == landing).groupBy("partition", "offset").agg(first)
                write(records.select("partition", "offset", "r.*"), landing * _BATCHES + batch_id)
                if after:
                    after(landing)
        finally:
            batch.unpersist()

    stream = source.writeStream.foreachBatch(add).option("checkpointLocation", paths.checkpoint)
    stream.trigger(availableNow=True).start().awaitTermination()
    return paths


def read_landings(spark: SparkSession, paths: IngestPaths, last: int | None = None) -> DataFrame:
    """The table with each row's ``landing``, as it stood after landing ``last`` or now."""
    rows = spark.read.schema(LANDED_TABLE).parquet(paths.table)
    if last is not None:
        rows = rows.where(F.col("batch_id") < (last + 1) * _BATCHES)
    return rows.withColumn("landing", F.floor(F.col("batch_id") / _BATCHES).cast("int")).drop("batch_id")


def read_landing(spark: SparkSession, paths: IngestPaths, landing: int) -> DataFrame:
    """The rows that one landing added; only its own files are read."""
    rows = spark.read.schema(LANDED_TABLE).parquet(paths.table)
    return rows.where(F.col("batch_id").between(landing * _BATCHES, (landing + 1) * _BATCHES - 1)).drop("batch_id")


def lateness(rows: DataFrame) -> DataFrame:
    """Each row with ``late_s``: how far its reading lies behind the latest one that the table
    had before its landing, NULL if it had none."""
    # One row for each landing.
    marks = rows.groupBy("landing").agg(F.max(READING_TIME).alias("latest"))
    before = Window.orderBy("landing").rowsBetween(Window.unboundedPreceding, -1)
    marks = marks.select("landing", F.max("latest").over(before).alias("before"))
    late = F.when(F.col("before").isNotNull(), F.greatest(F.col("before") - F.col(READING_TIME), F.lit(0)))
    return rows.join(marks, "landing").select("partition", "offset", "landing", "location_name", READING_TIME, late.alias("late_s"))
