"""Stream the message topic into the weather table.

Each micro-batch is parsed once and split into good rows and quarantine,
both written by ``foreachBatch`` into folders partitioned by ``batch_id``:

* A replayed batch (after a failure between write and commit) overwrites its
  own ``batch_id`` partition, so the table is exactly-once per record.
* Records already stored by an earlier batch (a segment landed twice) are
  dropped before parsing by an anti-join with a key index laid out by topic
  partition and offset bucket; only the index folders the batch's offset
  ranges touch are listed and read, however large the table grows.
* Every committed batch stays readable by its number (read as of a batch).

Starting at ``latest`` records each partition's end offset at first start in
the checkpoint folder; restarts reuse it rather than jumping to the end again.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obslake.operators.topic import good_rows, parse_records, quarantine_rows, topic_records
from obslake.schema import DEFAULT_TOPIC, TABLE_SCHEMA, table_ddl
from obslake.sources.tables import path_exists, was_written
from obslake.sources.topic import read_topic, read_topic_stream
from obslake.session import configure

META = [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())]
BATCH = T.StructField("batch_id", T.LongType())
TABLE_WITH_META = T.StructType(TABLE_SCHEMA.fields + META + [BATCH])
# Index of stored record keys, laid out as keys/partition=P/bucket=B/batch_id=N.
KEY_BUCKET = 1 << 20
KEYS_SCHEMA = T.StructType([T.StructField("offset", T.LongType()), T.StructField("partition", T.IntegerType()),
                            T.StructField("bucket", T.LongType()), BATCH])
QUARANTINE_SCHEMA = T.StructType(META + [T.StructField("reason", T.StringType()),
                                         T.StructField("raw", T.BinaryType()), BATCH])


def batch_folder(root: str, batch_id: int) -> str:
    """The partition folder of one batch; rewriting it replaces a replayed batch."""
    return os.path.join(root, f"batch_id={batch_id}")


@dataclass(frozen=True)
class IngestPaths:
    """Where one ingest keeps its table, quarantine and checkpoint."""

    root: str

    @property
    def table(self) -> str:
        return os.path.join(self.root, "table")

    @property
    def quarantine(self) -> str:
        return os.path.join(self.root, "quarantine")

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")

    @property
    def keys(self) -> str:
        return os.path.join(self.root, "keys")

    @property
    def start_positions(self) -> str:
        return os.path.join(self.checkpoint, "start_positions")


def create_table(spark: SparkSession, name: str, location: str, provider: str = "parquet") -> None:
    """Create the weather table (48 nullable columns plus partition, offset
    and batch_id) in the session catalog if it is missing."""
    extra = ", partition INT, offset BIGINT, batch_id BIGINT"
    ddl = table_ddl(name, provider, extra=extra) + f" PARTITIONED BY (batch_id) LOCATION '{location}'"
    spark.sql(ddl)


def read_table(spark: SparkSession, paths: IngestPaths, as_of_batch: int | None = None) -> DataFrame:
    """The ingested table, optionally as it stood after batch ``as_of_batch``."""
    df = spark.read.schema(TABLE_WITH_META).parquet(paths.table)
    return df if as_of_batch is None else df.where(F.col("batch_id") <= as_of_batch)


def read_quarantine(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(paths.quarantine)


def ensure_folder(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create the table folder if missing, so readers (which always pass the
    schema) find an empty table before the first batch."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(p):
        fs.mkdirs(p)


def _start_filter(spark: SparkSession, paths: IngestPaths, topic_dir: str, topic: str,
                  starting: str) -> DataFrame | None:
    """End offsets recorded at first start when starting at ``latest``."""
    if was_written(spark, paths.start_positions):
        return spark.read.parquet(paths.start_positions)
    started = path_exists(spark, os.path.join(paths.checkpoint, "metadata"))
    if starting != "latest" or started:
        return None
    ends = (read_topic(spark, topic_dir).where(F.col("topic") == topic)
            .groupBy("partition").agg(F.max("offset").alias("end_offset")))
    ends.write.mode("overwrite").parquet(paths.start_positions)
    return spark.read.parquet(paths.start_positions)


def offset_ranges(records: DataFrame) -> list:
    """(partition, lowest, highest offset) of a batch: one small row per topic partition."""
    return records.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect()


def stored_keys(spark: SparkSession, paths: IngestPaths, ranges: list, batch_id: int) -> DataFrame | None:
    """Keys that earlier batches stored within the batch's offset ranges.

    Only the index folders of the (partition, offset bucket) pairs the ranges
    touch are listed and read, however large the table has grown.
    """
    folders = []
    for r in ranges:
        for b in range(r["lo"] // KEY_BUCKET, r["hi"] // KEY_BUCKET + 1):
            folder = os.path.join(paths.keys, f"partition={r['partition']}", f"bucket={b}")
            if path_exists(spark, folder):
                folders.append(folder)
    if not folders:
        return None
    cond = None
    for r in ranges:
        c = (F.col("partition") == r["partition"]) & F.col("offset").between(r["lo"], r["hi"])
        cond = c if cond is None else cond | c
    keys = spark.read.schema(KEYS_SCHEMA).option("basePath", paths.keys).parquet(*folders)
    return keys.where((F.col("batch_id") < batch_id) & cond).select("partition", "offset")


def _write_keys(parsed: DataFrame, paths: IngestPaths, batch_id: int) -> None:
    """Index every record of the batch, good or quarantined, by (partition, bucket)."""
    keys = parsed.select("partition", "offset", F.floor(F.col("offset") / KEY_BUCKET).alias("bucket"),
                         F.lit(batch_id).cast("long").alias("batch_id"))
    # Appending is enough: a replayed batch only adds copies of its own keys,
    # and a batch never consults keys of its own number.
    (keys.repartition("partition", "bucket").write.mode("append")
     .partitionBy("partition", "bucket", "batch_id").parquet(paths.keys))


def make_batch_writer(spark: SparkSession, paths: IngestPaths, topic: str, start: DataFrame | None,
                      table_name: str | None = None, broker_time: bool = False):
    """The ``foreachBatch`` function of the ingest; ``table_name`` gets each batch as a partition,
    and ``broker_time`` keeps the time at which each record was sent, as ``event_time``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        records = topic_records(batch_df, topic)
        if start is not None:
            records = (records.join(F.broadcast(start), on="partition", how="left")
                       .where(F.col("end_offset").isNull() | (F.col("offset") > F.col("end_offset")))
                       .drop("end_offset"))
        if batch_id > 0:
            seen = stored_keys(spark, paths, offset_ranges(batch_df.where(F.col("topic") == topic)), batch_id)
            if seen is not None:
                records = records.join(seen, on=["partition", "offset"], how="left_anti")
        parsed = parse_records(records).persist()
        try:
            good_rows(parsed, broker_time=broker_time).write.mode("overwrite").parquet(batch_folder(paths.table, batch_id))
            quarantine_rows(parsed).write.mode("overwrite").parquet(batch_folder(paths.quarantine, batch_id))
            _write_keys(parsed, paths, batch_id)
        finally:
            parsed.unpersist()
        if table_name:
            spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS PARTITION (batch_id = {batch_id})")
            spark.catalog.refreshTable(table_name)

    return write_batch


def start_ingest(spark: SparkSession, topic_dir: str | None, root: str, topic: str = DEFAULT_TOPIC,
                 starting: str = "earliest", available_now: bool = True,
                 processing_time: str | None = None, max_files_per_trigger: int | None = None,
                 table_name: str | None = None, source: DataFrame | None = None):
    """Start the topic-to-table stream; returns the ``StreamingQuery``.

    ``source`` is any stream of records in the topic envelope, such as a Kafka
    source with its own start offsets; without it the folder ``topic_dir`` is read.
    ``table_name`` names a catalog table that holds what the ingest wrote.

    ``available_now`` processes what is present and stops (bounded runs);
    otherwise the query runs until stopped, on ``processing_time`` if given.
    """
    configure(spark)
    paths = IngestPaths(root)
    ensure_folder(spark, paths.table, TABLE_WITH_META)
    ensure_folder(spark, paths.quarantine, QUARANTINE_SCHEMA)
    if table_name:
        create_table(spark, table_name, paths.table)
    start = None
    if source is None:
        start = _start_filter(spark, paths, topic_dir, topic, starting)
        source = read_topic_stream(spark, topic_dir, max_files_per_trigger)
    stream = source.where(F.col("topic") == topic)
    # Live delivery counts per micro-batch, reported in each query progress.
    stream = stream.observe("delivered", F.count(F.lit(1)).alias("records"),
                            F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"))
    writer = (stream.writeStream.foreachBatch(make_batch_writer(spark, paths, topic, start, table_name))
              .option("checkpointLocation", paths.checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_ingest(spark: SparkSession, topic_dir: str | None, root: str, progress: list | None = None,
               **kwargs) -> IngestPaths:
    """Run the ingest until the topic is drained, then stop; the query's
    progress reports are appended to ``progress`` when given."""
    q = start_ingest(spark, topic_dir, root, available_now=True, **kwargs)
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    if progress is not None:
        progress.extend(q.recentProgress)
    return IngestPaths(root)


def ingest_output(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The table as the ingest left it: 48 columns plus partition and offset."""
    return read_table(spark, paths).drop("batch_id")
