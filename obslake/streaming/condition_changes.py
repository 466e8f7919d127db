"""The current conditions of each place, and what each landing changed in them.

After each landing the whole table of current conditions is written anew, one row for each
place, with the rows that the landing changed in a folder of their own.  A copy elsewhere
follows by reading these alone.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.functions.columns import complete_places
from obslake.schema import PLACE, POLL_TIME, READING_TIME
from obslake.sources.tables import path_exists
from obslake.streaming import landings

_RECORD = "struct<epoch:long, polled:long, partition:int, offset:long, temp_c:double>"
_STATE = f"{', '.join(f'{c} string' for c in PLACE)}, now {_RECORD}, old {_RECORD}, landing int, changed boolean"


def _record() -> Column:
    """A record so that the largest is the current one; NULL times count as the earliest."""
    return F.struct(F.col(READING_TIME).alias("epoch"), F.col(POLL_TIME).alias("polled"), "partition", "offset",
                    F.col("current_temp_c").alias("temp_c"))


def _state(spark: SparkSession, root: str) -> DataFrame:
    folder = os.path.join(root, "current")
    return spark.read.schema(_STATE).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], _STATE)


def current_conditions(spark: SparkSession, root: str, landing: int | None = None) -> DataFrame:
    """The table of current conditions as it stood after a landing, or now."""
    state = _state(spark, root)
    if landing is not None:
        state = state.where(F.col("landing") <= landing)
    last = state.agg(F.max("landing")).first()[0]
    return state.where(F.col("landing") == F.lit(last)).select(*PLACE, "now")


def run(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """Take in all landings that the stream has and return the changes of all landings so far.

    A landing is compared with the table before it, so doing it again after a stop gives the same rows.
    """
    paths = landings.IngestPaths(root)

    def publish(landing: int) -> None:
        added = complete_places(landings.read_landing(spark, paths, landing)).groupBy(*PLACE).agg(F.max(_record()).alias("new"))
        before = current_conditions(spark, root, landing - 1).withColumnRenamed("now", "old")
        now = F.greatest("old", "new")
        state = before.join(added, PLACE, "full").select(*PLACE, now.alias("now"), "old", (~now.eqNullSafe(F.col("old"))).alias("changed"))
        state.write.mode("overwrite").partitionBy("changed").parquet(os.path.join(root, "current", f"landing={landing}"))

    landings.run(spark, source, root, after=publish)
    return changes(spark, root)


def changes(spark: SparkSession, root: str, after: int = -1) -> DataFrame:
    """One row for each place and landing later than ``after`` that gave the place another record."""
    rows = _state(spark, root).where(F.col("changed") & (F.col("landing") > after))
    return rows.select(
        *PLACE, "landing", F.when(F.col("old").isNull(), "insert").otherwise("update").alias("change"),
        "now.partition", "now.offset", F.col("now.epoch").alias(READING_TIME), "now.temp_c",
        *[F.col(f"old.{c}").alias(f"old_{c}") for c in ("partition", "offset", "epoch", "temp_c")])
