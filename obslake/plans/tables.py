"""Jobs that change a stored weather table: compaction, backfill and missing air-quality indices.

The table is a catalog table over a folder.  Compaction and the filling of indices write the new
contents to a fresh folder and then repoints the table in one metadata
change (``ALTER TABLE ... SET LOCATION``), so readers resolving the table see
the old or the new folder, never a mix.  Backfill appends the missing rows in
one write job and is a no-op on rerun.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from obslake.operators import air_quality as AQ
from obslake.operators import readings as R
from obslake.operators import replies as RP
from obslake.operators.series import DEFAULT_CUTOFF
from obslake.schema import TABLE_COLUMNS, TABLE_SCHEMA
from obslake.session import configure
from obslake.sources.tables import table_location


def create_weather_table(spark: SparkSession, name: str, location: str) -> None:
    """Register the 48-column weather table over ``location`` if missing."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({TABLE_SCHEMA.toDDL()}) USING parquet "
              f"LOCATION '{location}'")


def _replace(spark: SparkSession, name: str, rows: DataFrame, what: str, versions_dir: str | None = None) -> DataFrame:
    """Write the table's new contents beside the old ones, which stay, and point the table to them."""
    versions_dir = versions_dir or os.path.dirname(table_location(spark, name).rstrip("/"))
    target = os.path.join(versions_dir, f"{what}-{uuid.uuid4().hex[:12]}")
    rows.write.parquet(target)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{target}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def compact_table(spark: SparkSession, name: str, versions_dir: str | None = None) -> DataFrame:
    """Rewrite the table without exact copies and empty rows, then swap it in."""
    configure(spark)
    return _replace(spark, name, R.compacted(spark.table(name)), "compacted", versions_dir)


def restore_air_quality_index(spark: SparkSession, name: str, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Fill the US air-quality index into the table's rows that lack it, as learned from readings
    before ``cutoff``; returns each reading with its stored and its estimated index."""
    configure(spark)
    before = spark.read.schema(TABLE_SCHEMA).parquet(table_location(spark, name))
    readings = AQ.index_readings(before)
    limits = AQ.learn_limits(readings, cutoff)
    _replace(spark, name, AQ.filled(before, limits), "indexed")
    return readings.withColumn("estimated_index", AQ.estimate(readings["pm2_5"], limits))


def backfill_from_replies(spark: SparkSession, name: str, responses: DataFrame) -> DataFrame:
    """Append reply readings whose poll the table lacks; rerunning adds nothing."""
    configure(spark)
    table = spark.table(name)
    # The flattened replies are used twice (their poll-time range, then the
    # rows to add), so they are cached for the duration of the job.
    flat = RP.flatten_replies(responses).persist()
    try:
        new = RP.backfill_rows(table, flat, responses)
        new.select(*TABLE_COLUMNS).write.insertInto(name)
    finally:
        flat.unpersist()
    spark.catalog.refreshTable(name)
    return spark.table(name)
