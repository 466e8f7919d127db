"""Stream topic records into a named catalog table with exactly the 48 weather columns.

Good records go to the table and rejected ones to a quarantine folder, by two streams
with a checkpoint each.  Both use Spark's own streaming sinks, which commit a micro-batch
once however often it is tried, so the table needs no batch column.  Any stream that has
the message envelope can be the source, and any provider that takes streamed appends can
hold the table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from obslake.operators.topic import good_rows, parse_records, quarantine_rows
from obslake.schema import DEFAULT_TOPIC, table_ddl
from obslake.session import configure
from obslake.sources.tables import path_exists, table_location

QUARANTINE = "partition int, offset long, reason string, raw binary"


def create_table(spark: SparkSession, name: str, provider: str = "parquet", location: str | None = None) -> None:
    """Create the table with its 48 nullable columns if it is missing."""
    spark.sql(table_ddl(name, provider) + (f" LOCATION '{location}'" if location else ""))


def _refuse_new_checkpoint(spark: SparkSession, name: str, checkpoint: str) -> None:
    """A file table remembers the batch numbers it has; from a new checkpoint they
    would start at 0 again, and the table would skip them as already there."""
    log = os.path.join(table_location(spark, name), "_spark_metadata")
    if path_exists(spark, log) and not path_exists(spark, os.path.join(checkpoint, "metadata")):
        raise ValueError(f"{name} was filled from another checkpoint; go on with that one")


def start(spark: SparkSession, source: DataFrame, name: str, root: str, topic: str = DEFAULT_TOPIC,
          provider: str = "parquet", location: str | None = None, available_now: bool = True) -> list[StreamingQuery]:
    """Start the table's stream and the quarantine's; both resume from ``root`` after a stop.

    A record that the source delivers again under a new position is a new row: the two
    streams compare no records with each other or with the table.
    """
    configure(spark)
    create_table(spark, name, provider, location)
    checkpoints = {k: os.path.join(root, "checkpoint", k) for k in ("table", "quarantine")}
    if provider in ("parquet", "orc", "json", "csv"):
        _refuse_new_checkpoint(spark, name, checkpoints["table"])
    parsed = parse_records(source.where(F.col("topic") == topic))

    def write(rows: DataFrame, kind: str):
        out = rows.writeStream.option("checkpointLocation", checkpoints[kind])
        return out.trigger(availableNow=True) if available_now else out

    table = write(good_rows(parsed, extra=[]), "table").format(provider).toTable(name)
    rejected = write(quarantine_rows(parsed), "quarantine").format("parquet")
    return [table, rejected.start(os.path.join(root, "quarantine"))]


def run(spark: SparkSession, source: DataFrame, name: str, root: str, **kwargs) -> DataFrame:
    """Take in all that the source has, then return the table by its name."""
    for query in start(spark, source, name, root, available_now=True, **kwargs):
        query.awaitTermination()
    spark.catalog.refreshTable(name)
    return spark.table(name)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The rejected records with their reasons."""
    return spark.read.schema(QUARANTINE).parquet(os.path.join(root, "quarantine"))
