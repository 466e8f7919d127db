"""Load a topic into a versioned table day by day, each day only after a quality check."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.operators.topic import parse_records, topic_records
from obslake.schema import DEFAULT_TOPIC, TABLE_COLUMNS, TABLE_SCHEMA
from obslake.session import configure
from obslake.sources import versions

#: What readers see: the table's columns and each record's position.
READERS = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TABLE_SCHEMA) + ", partition int, offset long"
#: Staged records also have, if they were rejected, the reason and the raw value.
STAGED = f"{READERS}, reason string, raw binary"


def _day() -> Column:
    return F.to_date("timestamp").alias("day")


def _new_days(spark: SparkSession, records: DataFrame, past: list) -> dict[str, int]:
    """Days whose records differ from those of the last decision on them, with a hash of
    the records' positions.  One small row for each day comes to the driver."""
    known = {d.part: d.content for d in sorted(past, key=lambda d: d.version)}
    keys = records.select("partition", "offset", "timestamp").dropDuplicates(["partition", "offset"])
    days = keys.groupBy(_day()).agg(F.bit_xor(F.xxhash64("partition", "offset")).alias("content")).collect()
    return {str(d.day): d.content for d in days if known.get(str(d.day)) != d.content}


def publish_days(spark: SparkSession, topic: DataFrame, root: str, most_rejected_percent: int = 3,
                 topic_name: str = DEFAULT_TOPIC) -> DataFrame:
    """Decide on each day of the topic in order; returns the last decision on each.

    A day is the UTC date of the records' envelope time.  It is published if at most
    ``most_rejected_percent`` of its records are rejected, else held aside in full.  Days
    without new records stay as they were decided, so running again changes nothing, and
    a run that stopped midway is finished by the next one.
    """
    configure(spark)
    past = versions.decisions(spark, root).collect()
    records = topic.where(F.col("topic") == topic_name)
    new = _new_days(spark, records, past)
    if new:
        parsed = parse_records(topic_records(records.where(_day().cast("string").isin(*new)), topic_name))
        good = F.col("good")
        rows = parsed.select(*[F.when(good, F.col(f"row.{c}")).alias(c) for c in TABLE_COLUMNS], "partition", "offset",
                             "reason", F.when(~good, F.col("value")).alias("raw"), _day(), "good")
        staged = os.path.join(root, "staged", uuid.uuid4().hex)
        # Rebalancing splits a day that is much larger than the others over several tasks.
        rows.hint("rebalance", "day").write.partitionBy("day", "good").parquet(staged)
        counts = spark.read.schema(f"{STAGED}, day string, good boolean").parquet(staged).groupBy("day").agg(
            F.count("*").alias("records"), F.count_if(~good).alias("rejected"))
        for d in sorted(counts.collect(), key=lambda d: d.day):
            passed = 100 * d.rejected <= most_rejected_percent * d.records
            past.append(versions.decide(spark, root, past, d.day, os.path.join(staged, f"day={d.day}"),
                                        d.records, d.rejected, new[d.day], publish=passed))
    return versions.latest_decisions(spark, root)
