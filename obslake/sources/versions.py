"""A table that readers see in whole versions, one checked part after another.

A part, such as a day, is staged in a folder of its own.  A decision then publishes or
holds it.  Decisions are numbered files in ``log``; a version of the table is made of the
parts that the decisions up to its number publish.  A file of the log appears whole or not
at all, and staged folders never change, so readers see a part whole or not at all, and
every earlier version stays as it was.  One writer at a time is assumed: of two, the slower
one fails on its next number.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from obslake.sources.tables import create_text, path_exists

#: ``content`` tells which records a part was made of; ``visible_rows`` are those of the version.
DECISION = ("version long, part string, records long, rejected long, content long, published boolean, "
            "rows long, visible_rows long, folder string")


def decisions(spark: SparkSession, root: str) -> DataFrame:
    """All decisions so far, one row each."""
    log = os.path.join(root, "log")
    return spark.read.schema(DECISION).json(log) if path_exists(spark, log) else spark.createDataFrame([], DECISION)


def latest_decisions(spark: SparkSession, root: str) -> DataFrame:
    """The last decision on each part."""
    last = F.max_by(F.struct("*"), "version").alias("d")
    return decisions(spark, root).groupBy("part").agg(last).select("d.*")


def decide(spark: SparkSession, root: str, past: list[Row], part: str, folder: str, records: int, rejected: int,
           content: int, publish: bool) -> Row:
    """Publish a staged part as a whole, in place of what it had before, or hold it.

    ``past`` are the decisions so far.  Holding a part that readers already see leaves
    them what they have.
    """
    version = max((d.version for d in past), default=-1) + 1
    seen = {d.part: d.rows for d in sorted(past, key=lambda d: d.version) if d.published}
    if publish:
        seen[part] = records - rejected
    row = Row(version=version, part=part, records=records, rejected=rejected, content=content, published=publish,
              rows=records - rejected, visible_rows=sum(seen.values()), folder=folder)
    create_text(spark, os.path.join(root, "log", f"{version:012d}.json"), json.dumps(row.asDict()) + "\n")
    return row


def read_version(spark: SparkSession, root: str, schema: str, version: int | None = None) -> DataFrame:
    """The published rows as of a version, or now."""
    known = decisions(spark, root).where("published AND rows > 0")
    if version is not None:
        known = known.where(F.col("version") <= version)
    folders = known.groupBy("part").agg(F.max_by("folder", "version").alias("folder")).collect()
    paths = [os.path.join(r.folder, "good=true") for r in folders]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_held(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All records of the parts that are held, good and rejected ones, with ``part``."""
    held = latest_decisions(spark, root).where("NOT published").collect()
    parts = [spark.read.schema(f"{schema}, good boolean").parquet(d.folder).withColumn("part", F.lit(d.part)) for d in held]
    found = spark.createDataFrame([], f"{schema}, good boolean, part string")
    for part in parts:
        found = found.unionByName(part)
    return found


def release(spark: SparkSession, root: str, part: str) -> None:
    """Publish a part that was held, after someone has looked at it."""
    past = decisions(spark, root).collect()
    d = max((d for d in past if d.part == part), key=lambda d: d.version)
    if not d.published:
        decide(spark, root, past, part, d.folder, d.records, d.rejected, d.content, publish=True)
