"""The hourly series and the forecast."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from obslake.operators import readings_sql as Q
from obslake.operators.series import DEFAULT_CUTOFF, forecast_temperature, hourly_temperature_series
from obslake.plans import observations as J
from obslake.schema import PLACE, READING_TIME
from obslake.sources.tables import observations

from table_compare import assert_same_rows, duck, tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hourly_series_equals_reference_sql(spark, scale):
    assert_same_rows(J.hourly_temperature_series(spark, tables_dir(scale)), duck(tables_dir(scale)), Q.HOURLY_TEMPERATURE_SERIES_SQL)


def test_hours_between_two_readings(spark):
    # Made-up readings: over midnight, on the hour, a gap of exactly six hours and one a second longer.
    told = [(82800, 1.0), (82800, 3.0), (90000, 5.0), (90000 + 21600, 11.0), (90000 + 43201, 0.0), (90000 + 43300, None), (90000 + 43400, float("nan"))]
    rows = spark.createDataFrame([("a", "", "c", e, t) for e, t in told], f"{', '.join(f'{c} string' for c in PLACE)}, {READING_TIME} long, current_temp_c double")
    got = hourly_temperature_series(rows).select(F.unix_seconds("hour").alias("h"), "temp_c", "gap_s").orderBy("h").collect()
    assert [tuple(r) for r in got] == [(82800, 3.0, 0), (86400, 4.0, 7200), (90000, 5.0, 0), *[(90000 + 3600 * k, 5.0 + k, 21600) for k in range(1, 6)], (111600, 11.0, 0)]


def _errors(forecast, obs):
    """The forecast's mean error, and that of each place's earlier mean."""
    past = obs.where((F.col(READING_TIME) < DEFAULT_CUTOFF) & (F.abs("current_temp_c") < float("inf"))).groupBy(*PLACE, READING_TIME).agg(F.max("current_temp_c").alias("t")).dropna()
    mean = past.groupBy(*PLACE).agg(F.avg("t").alias("m"))
    both = forecast.join(mean, PLACE, "left").fillna(past.agg(F.avg("t")).first()[0], ["m"])
    return both.agg(F.avg(F.abs(F.col("forecast_c") - F.col("temp_c"))), F.avg(F.abs(F.col("m") - F.col("temp_c")))).first()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_forecast_beats_the_mean(spark, scale):
    forecast = J.forecast_temperature(spark, tables_dir(scale))
    assert forecast.where("forecast_c IS NULL OR isnan(forecast_c)").count() == 0
    error, plain = _errors(forecast, observations(spark, tables_dir(scale)))
    assert error < 0.65 * plain


def test_later_measurements_do_not_change_a_forecast(spark):
    obs = observations(spark, tables_dir("sf0.01"))
    new = F.col("location_country") == "Norway"
    later = F.col(READING_TIME) >= DEFAULT_CUTOFF
    obs = obs.where(later | ~new)
    changed = obs.withColumn("current_temp_c", F.when(later, F.lit(-40.0)).otherwise(F.col("current_temp_c")))
    rows = [{tuple(r)[:4]: r.forecast_c for r in forecast_temperature(o).collect()} for o in (obs, changed)]
    assert rows[0] and all(np.isclose(f, rows[1][k]) for k, f in rows[0].items())
    nothing = forecast_temperature(obs.where(later)).select("forecast_c").distinct().collect()
    assert [r[0] for r in nothing] == [0.0]
