"""Reading analytics compared with their reference SQL, on clean and odd tables."""

from __future__ import annotations

import pytest

from obslake.operators import readings_sql as Q
from obslake.operators.readings import hottest_place_per_country
from obslake.plans import observations as J

from table_compare import assert_same_rows, duck, tables_dir

CASES = [
    ("distinct_readings", J.distinct_readings, Q.DISTINCT_READINGS_SQL),
    ("avg_temp_by_country", J.avg_temp_by_country, Q.AVG_TEMP_BY_COUNTRY_SQL),
    ("heavy_rain_locations", J.heavy_rain_locations, Q.HEAVY_RAIN_LOCATIONS_SQL),
    ("max_gust_yesterday", J.max_gust_yesterday, Q.MAX_GUST_YESTERDAY_SQL),
    ("local_day_readings", J.local_day_readings, Q.LOCAL_DAY_READINGS_SQL),
    ("daily_place_summary", J.daily_place_summary, Q.DAILY_PLACE_SUMMARY_SQL),
    ("temp_humidity_correlation", J.temp_humidity_correlation, Q.TEMP_HUMIDITY_CORRELATION_SQL),
    ("hottest_place_per_country", J.hottest_place_per_country, Q.HOTTEST_PLACE_PER_COUNTRY_SQL),
    ("country_region_rollup", J.country_region_rollup, Q.COUNTRY_REGION_ROLLUP_SQL),
    ("condition_by_country_pivot", J.condition_by_country_pivot, Q.CONDITION_BY_COUNTRY_PIVOT_SQL),
    ("latest_reading_per_place", J.latest_reading_per_place, Q.LATEST_READING_PER_PLACE_SQL),
    ("top_windiest_readings", J.top_windiest_readings, Q.TOP_WINDIEST_READINGS_SQL),
    ("daily_condition_lists", J.daily_condition_lists, Q.DAILY_CONDITION_LISTS_SQL),
    ("daily_extremes_local", J.daily_extremes_local, Q.DAILY_EXTREMES_LOCAL_SQL),
    ("country_daily_heat_stress", J.country_daily_heat_stress, Q.COUNTRY_DAILY_HEAT_STRESS_SQL),
    ("air_quality_category_share", J.air_quality_category_share, Q.AIR_QUALITY_CATEGORY_SHARE_SQL),
    ("hourly_place_buckets", J.hourly_place_buckets, Q.HOURLY_PLACE_BUCKETS_SQL),
    ("local_hour_profile", J.local_hour_profile, Q.LOCAL_HOUR_PROFILE_SQL),
    ("temperature_anomalies", J.temperature_anomalies, Q.TEMPERATURE_ANOMALIES_SQL),
    ("same_slot_place_pair", J.same_slot_place_pair, Q.SAME_SLOT_PLACE_PAIR_SQL),
    ("gusts_near_heavy_rain", J.gusts_near_heavy_rain, Q.GUSTS_NEAR_HEAVY_RAIN_SQL),
    ("temp_change_since_previous", J.temp_change_since_previous, Q.TEMP_CHANGE_SINCE_PREVIOUS_SQL),
    ("moving_avg_temp_3h", J.moving_avg_temp_3h, Q.MOVING_AVG_TEMP_3H_SQL),
    ("reporting_gaps", J.reporting_gaps, Q.REPORTING_GAPS_SQL),
    ("condition_transitions", J.condition_transitions, Q.CONDITION_TRANSITIONS_SQL),
    ("polling_sessions", J.polling_sessions, Q.POLLING_SESSIONS_SQL),
    ("provider_staleness", J.provider_staleness, Q.PROVIDER_STALENESS_SQL),
    ("duplicate_poll_rate", J.duplicate_poll_rate, Q.DUPLICATE_POLL_RATE_SQL),
    ("unit_mismatch_readings", J.unit_mismatch_readings, Q.UNIT_MISMATCH_READINGS_SQL),
    ("data_quality_summary", J.data_quality_summary, Q.DATA_QUALITY_SUMMARY_SQL),
    ("sql_predicate_mix", J.sql_predicate_mix, Q.SQL_PREDICATE_MIX_SQL),
    ("rain_or_snow_readings", J.rain_or_snow_readings, Q.RAIN_OR_SNOW_READINGS_SQL),
    ("distinct_places_approx", J.distinct_places_approx, Q.DISTINCT_PLACES_EXACT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, job, sql):
    folder = tables_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_percentiles_have_bounded_rank_error(spark, scale):
    folder = tables_dir(scale)
    got = {r["location_country"]: r for r in J.pm25_percentiles_approx(spark, folder).collect()}
    con = duck(folder)
    values = con.sql("""
        SELECT location_country, list(pm ORDER BY pm) FROM (
          SELECT location_country, max(current_air_quality_pm2_5) AS pm FROM observations
          WHERE location_name IS NOT NULL AND location_region IS NOT NULL AND location_country IS NOT NULL
            AND current_last_updated_epoch IS NOT NULL AND current_air_quality_pm2_5 IS NOT NULL
          GROUP BY location_name, location_region, location_country, current_last_updated_epoch)
        GROUP BY 1""").fetchall()
    assert set(got) == {c for c, _ in values}
    for country, vals in values:
        n = len(vals)
        row = got[country]
        assert row["n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[col]]
            assert ranks, (country, col)
            assert any(abs(r / n - q) <= 0.01 + 1 / n for r in ranks), (country, col)


def test_preview_rows_are_table_rows(spark):
    folder = tables_dir("odd")
    got = J.preview_rows(spark, folder)
    table = spark.read.parquet(f"{folder}/observations.parquet")
    assert got.count() == min(20, table.count())
    assert got.exceptAll(table).count() == 0


def test_trailing_filter_reaches_the_scan(spark):
    df = J.avg_temp_by_country(spark, tables_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "current_last_updated_epoch" in plan.split("PushedFilters")[1]
    assert "ReadSchema: struct<location_country:string,current_last_updated_epoch:bigint,current_temp_c:double>" in plan


def test_sequences_cross_bucket_boundaries(spark):
    # Readings of one place one day apart and one second apart across midnight.
    rows = [("P", "R", "C", e, float(i)) for i, e in enumerate([86399, 86400, 3 * 86400 + 5, 10 * 86400])]
    df = spark.createDataFrame(rows, "location_name string, location_region string, "
                                     "location_country string, current_last_updated_epoch bigint, t double")
    from obslake.operators.sequences import previous_row
    got = {r["current_last_updated_epoch"]: r["prev_current_last_updated_epoch"]
           for r in previous_row(df, ["location_name", "location_region", "location_country"],
                                 "current_last_updated_epoch", ["t"]).collect()}
    assert got == {86399: None, 86400: 86399, 3 * 86400 + 5: 86400, 10 * 86400: 3 * 86400 + 5}


def test_distinct_places_sketch_accuracy(spark):
    from pyspark.sql import functions as F

    from obslake.operators.readings import distinct_places_approx
    # Day d has sizes[d] made-up places, each read twice; place names are unique per day.
    sizes = [1, 7, 99, 100, 2500, 20000]
    rows = None
    for day, n in enumerate(sizes):
        part = (spark.range(2 * n).select(
            (F.col("id") % n).cast("string").alias("location_name"), F.lit("R").alias("location_region"),
            F.lit("C").alias("location_country"),
            (F.lit(day * 86400) + F.col("id")).alias("current_last_updated_epoch")))
        rows = part if rows is None else rows.unionByName(part)
    got = {r["day"].toordinal(): r["places_est"] for r in distinct_places_approx(rows).collect()}
    base = min(got)
    for day, n in enumerate(sizes):
        est = got[base + day]
        assert est == n if n < 100 else abs(est - n) <= 0.05 * n, (n, est)


def test_nan_is_the_hottest(spark):
    # Made-up readings.
    rows = [("a", "", "x", 900, 30.0), ("b", "", "x", 1800, float("nan")), ("a", "", "y", 900, -5.0), ("b", "", "y", 900, None), ("c", "", "y", 0, -5.0)]
    obs = spark.createDataFrame(rows, "location_name string, location_region string, location_country string, current_last_updated_epoch long, current_temp_c double")
    got = {r.location_country: (r.location_name, str(r.max_temp_c)) for r in hottest_place_per_country(obs).collect()}
    assert got == {"x": ("b", "nan"), "y": ("c", "-5.0")}
