"""The air-quality index learned from fine dust."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from obslake.operators import air_quality as AQ
from obslake.operators.series import DEFAULT_CUTOFF
from obslake.plans import tables as TB
from obslake.schema import READING_TIME
from obslake.session import new_run_dir
from obslake.sources.tables import observations

from table_compare import tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_indices_are_filled_and_mostly_right(spark, scale):
    location, name = f"{new_run_dir(spark, 'index-test')}/v0", f"index_test_{scale.replace('.', '_')}"
    obs = observations(spark, tables_dir(scale))
    obs.write.parquet(location)
    TB.create_weather_table(spark, name, location)
    report = TB.restore_air_quality_index(spark, name)
    later = report.where((F.col(READING_TIME) >= DEFAULT_CUTOFF) & F.col("us_epa_index").isNotNull())
    right = later.agg(F.avg((F.col("estimated_index") == F.col("us_epa_index")).cast("int"))).first()[0]
    assert right >= 0.95 and report.where("estimated_index IS NULL").count() == 0
    stored = F.count(AQ.INDEX), F.count_if(F.col(AQ.INDEX).isNull() & (F.abs(AQ.DUST) < float("inf")))
    table = spark.table(name)
    assert table.agg(*stored).first()[1] == 0 and table.count() == obs.count()
    kept = obs.where(F.col(AQ.INDEX).isNotNull())
    assert kept.exceptAll(table).count() == 0
    spark.sql(f"DROP TABLE {name}")


def test_only_earlier_indices_teach(spark):
    # Made-up readings: two categories known before the cutoff, others only after it.
    rows = [(0, 5.0, 1), (1, 11.0, 1), (2, 13.0, 2), (3, 2000.0, 2), (100, 5.0, 6), (101, 40.0, 3)]
    readings = spark.createDataFrame(rows, f"{READING_TIME} long, pm2_5 double, us_epa_index int")
    limits = AQ.learn_limits(readings, 100)
    assert 110 < limits[0] <= 130 and limits[1:] == [10_001] * 4
    got = readings.select(AQ.estimate(F.col("pm2_5"), limits).alias("e")).collect()
    assert [r.e for r in got] == [1, 1, 2, 2, 1, 2]
    assert AQ.learn_limits(readings, 0) is None
