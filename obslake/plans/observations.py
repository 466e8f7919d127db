"""Jobs over the stored weather table of a folder.

Each job takes the session and the folder holding the tables and returns
the result DataFrame; parameters keep the defaults of the operators.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from obslake.operators import neighbours, series
from obslake.operators import readings as R
from obslake.sources.tables import observations


def distinct_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.distinct_readings(observations(spark, tables_dir))


def avg_temp_by_country(spark: SparkSession, tables_dir: str, as_of=R.DEFAULT_AS_OF) -> DataFrame:
    return R.avg_temp_by_country(observations(spark, tables_dir), R.as_epoch(as_of))


def heavy_rain_locations(spark: SparkSession, tables_dir: str, as_of=R.DEFAULT_AS_OF,
                         threshold: float = 10.0) -> DataFrame:
    return R.heavy_rain_locations(observations(spark, tables_dir), R.as_epoch(as_of), threshold)


def max_gust_yesterday(spark: SparkSession, tables_dir: str, as_of=R.DEFAULT_AS_OF,
                       region: str = "California") -> DataFrame:
    return R.max_gust_yesterday(observations(spark, tables_dir), R.as_epoch(as_of), region)


def local_day_readings(spark: SparkSession, tables_dir: str,
                       day: dt.date = dt.date(2026, 3, 29)) -> DataFrame:
    return R.local_day_readings(observations(spark, tables_dir), day)


def daily_place_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_place_summary(observations(spark, tables_dir))


def temp_humidity_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.temp_humidity_correlation(observations(spark, tables_dir))


def hottest_place_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.hottest_place_per_country(observations(spark, tables_dir))


def distinct_places_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.distinct_places_approx(observations(spark, tables_dir))


def country_region_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.country_region_rollup(observations(spark, tables_dir))


def condition_by_country_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.condition_by_country_pivot(observations(spark, tables_dir))


def latest_reading_per_place(spark: SparkSession, tables_dir: str, as_of=R.DEFAULT_AS_OF) -> DataFrame:
    return R.latest_reading_per_place(observations(spark, tables_dir), R.as_epoch(as_of))


def top_windiest_readings(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return R.top_windiest_readings(observations(spark, tables_dir), k)


def daily_condition_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_condition_lists(observations(spark, tables_dir))


def daily_extremes_local(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_extremes_local(observations(spark, tables_dir))


def country_daily_heat_stress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.country_daily_heat_stress(observations(spark, tables_dir))


def air_quality_category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.air_quality_category_share(observations(spark, tables_dir))


def pm25_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.pm25_percentiles_approx(observations(spark, tables_dir))


def hourly_place_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.hourly_place_buckets(observations(spark, tables_dir))


def local_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.local_hour_profile(observations(spark, tables_dir))


def temperature_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.temperature_anomalies(observations(spark, tables_dir))


def same_slot_place_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.same_slot_place_pair(observations(spark, tables_dir))


def gusts_near_heavy_rain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.gusts_near_heavy_rain(observations(spark, tables_dir))


def temp_change_since_previous(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.temp_change_since_previous(observations(spark, tables_dir))


def moving_avg_temp_3h(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.moving_avg_temp_3h(observations(spark, tables_dir))


def reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.reporting_gaps(observations(spark, tables_dir))


def condition_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.condition_transitions(observations(spark, tables_dir))


def polling_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.polling_sessions(observations(spark, tables_dir))


def provider_staleness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.provider_staleness(observations(spark, tables_dir))


def duplicate_poll_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.duplicate_poll_rate(observations(spark, tables_dir))


def unit_mismatch_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.unit_mismatch_readings(observations(spark, tables_dir))


def data_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.data_quality_summary(observations(spark, tables_dir))


def sql_predicate_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.sql_predicate_mix(observations(spark, tables_dir))


def rain_or_snow_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.rain_or_snow_readings(observations(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.preview_rows(observations(spark, tables_dir))


def neighbour_temperature_check(spark: SparkSession, tables_dir: str, within_km: float = 100.0) -> DataFrame:
    return neighbours.neighbour_temperature_check(observations(spark, tables_dir), within_km)


def hourly_temperature_series(spark: SparkSession, tables_dir: str, longest_gap_s: int = 21600) -> DataFrame:
    return series.hourly_temperature_series(observations(spark, tables_dir), longest_gap_s)


def forecast_temperature(spark: SparkSession, tables_dir: str, cutoff=series.DEFAULT_CUTOFF) -> DataFrame:
    return series.forecast_temperature(observations(spark, tables_dir), R.as_epoch(cutoff))


def outages_in_heavy_rain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.outages_in_heavy_rain(observations(spark, tables_dir))
