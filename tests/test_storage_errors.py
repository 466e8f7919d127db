"""Failed reads stop a job; they are never taken for missing data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from obslake.operators.readings import temp_humidity_correlation
from obslake.session import ensure_checkpoint_dir
from obslake.sources import topic
from obslake.streaming.stateful import upsert_partitions

SCHEMA = "k int, v int, part int"


def _damage(folder) -> list:
    """Overwrite the data files of a made-up table with text that is not Parquet."""
    files = [f for f in folder.rglob("part-*") if f.is_file()]
    for f in files:
        f.write_bytes(b"damaged")
        crc = f.parent / f".{f.name}.crc"
        if crc.exists():
            crc.unlink()
    return files


def test_upsert_stops_when_the_table_cannot_be_read(spark, tmp_path):
    path = tmp_path / "table"
    upsert_partitions(spark, str(path), spark.createDataFrame([(1, 1, 0), (2, 1, 0)], SCHEMA), ["k"], "part")
    upsert_partitions(spark, str(path), spark.createDataFrame([(2, 5, 0)], SCHEMA), ["k"], "part")
    assert sorted((r.k, r.v) for r in spark.read.parquet(str(path)).collect()) == [(1, 1), (2, 5)]
    files = _damage(path)
    with pytest.raises(Exception):
        upsert_partitions(spark, str(path), spark.createDataFrame([(2, 7, 0)], SCHEMA), ["k"], "part")
    assert files and all(f.read_bytes() == b"damaged" for f in files)


def test_offsets_stop_when_they_cannot_be_read(spark, tmp_path):
    assert topic.end_offsets(spark, str(tmp_path / "none"), "weather") == []
    records = spark.range(20).select(F.col("id").alias("response_id"), F.lit(None).cast("binary").alias("key"), F.lit(b"x").alias("value"), F.current_timestamp().alias("timestamp"))
    topic.publish(spark, records, str(tmp_path / "t"), "weather")
    landed = topic.publish(spark, records, str(tmp_path / "t"), "weather")
    assert landed.select("partition", "offset").distinct().count() == 40
    _damage(tmp_path / "t")
    with pytest.raises(Exception):
        topic.end_offsets(spark, str(tmp_path / "t"), "weather")


def test_correlation_of_constant_values_is_null(spark):
    rows = [("a", "r", c, e, 20.0, 50 + (e if c == "X" else 0)) for c in "XY" for e in (900, 1800, 2700)]
    names = "location_name string, location_region string, location_country string, current_last_updated_epoch long, current_temp_c double, current_humidity int"
    assert [(r.pairs, r["corr"]) for r in temp_humidity_correlation(spark.createDataFrame(rows, names)).collect()] == [(3, None)] * 2


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://made-up:7077"
        getCheckpointDir = staticmethod(lambda: None)

    class Session:
        sparkContext = Context
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(Session)
