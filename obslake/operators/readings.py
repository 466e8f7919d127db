"""Analytics over the stored weather table.

The table holds polls, not readings: a place polled several times between
provider refreshes repeats one reading with other poll times, and some rows
are exact copies.  Most operators therefore first collapse rows into
*distinct readings* -- one per place and ``current_last_updated_epoch`` --
with a map-side partial aggregation, so a hot place never lands whole in one
task.  Functions take and return DataFrames; column names follow the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obslake.functions.columns import (
    MAX_ZONE_OFFSET_S, complete_places, count_distinct_rows, epoch_ts, floor_to, local_ts, strip_ws, utc_day,
)
from obslake.operators.intervals import overlapping, shared_seconds
from obslake.operators.sequences import previous_row, sessionize, trailing_range
from obslake.schema import PLACE, POLL_TIME, POLLUTANTS, READING_TIME, TABLE_COLUMNS

EPOCH = READING_TIME
READING = PLACE + [EPOCH]

# Default "now" of the time-relative questions: 2026-04-15 00:00:00 UTC.
DEFAULT_AS_OF = 1776211200


def as_epoch(value) -> int:
    """Seconds since the epoch for an int, a datetime (naive means UTC) or ISO text."""
    if isinstance(value, (int, float)):
        return int(value)
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return int(value.timestamp())


def reading_rows(obs: DataFrame) -> DataFrame:
    """Rows with a complete place and a reading time."""
    return complete_places(obs).where(F.col(EPOCH).isNotNull())


def distinct_readings(obs: DataFrame) -> DataFrame:
    """One row per place and reading time.

    ``polls`` counts stored rows (copies included); the poll epochs bound when
    it was seen; each value is the largest non-NULL one among its rows.
    """
    return reading_rows(obs).groupBy(*READING).agg(
        F.count(F.lit(1)).alias("polls"),
        F.min(POLL_TIME).alias("first_poll_epoch"),
        F.max(POLL_TIME).alias("last_poll_epoch"),
        F.max("current_temp_c").alias("temp_c"),
        F.max("current_humidity").alias("humidity"),
        F.max("current_precip_mm").alias("precip_mm"),
        F.max("current_gust_kph").alias("gust_kph"),
    )


def reading_max(obs: DataFrame, column: str, alias: str) -> DataFrame:
    """Each distinct reading with the largest non-NULL value of one column;
    readings without any value are dropped."""
    return (reading_rows(obs).where(F.col(column).isNotNull())
            .groupBy(*READING).agg(F.max(column).alias(alias)))


# ---------------------------------------------------------------- time filters

def trailing_window(obs: DataFrame, as_of: int, seconds: int) -> DataFrame:
    """Rows read in ``(as_of - seconds, as_of]``; the epoch test reaches the scan."""
    return obs.where((F.col(EPOCH) > as_of - seconds) & (F.col(EPOCH) <= as_of))


def on_local_date(obs: DataFrame, day: dt.date, zone: str = "location_tz_id") -> DataFrame:
    """Rows whose reading time falls on ``day`` in the row's own zone.

    A coarse epoch range (the day widened by the largest zone offset) is
    applied first so Parquet statistics skip other days.
    """
    start = as_epoch(dt.datetime.combine(day, dt.time()))
    coarse = obs.where((F.col(EPOCH) >= start - MAX_ZONE_OFFSET_S)
                       & (F.col(EPOCH) < start + 86400 + MAX_ZONE_OFFSET_S)
                       & F.col(zone).isNotNull())
    return coarse.where(F.to_date(local_ts(EPOCH, zone)) == F.lit(day))


# ------------------------------------------------------ the README's questions

def avg_temp_by_country(obs: DataFrame, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Mean temperature per country over the 24 hours before ``as_of``.
    Every stored row counts, so a reading polled twice counts twice."""
    rows = trailing_window(obs, as_of, 86400).where(F.col("location_country").isNotNull())
    return rows.groupBy("location_country").agg(
        F.avg("current_temp_c").alias("avg_temp_c"),
        F.count("current_temp_c").alias("readings"),
    )


def heavy_rain_locations(obs: DataFrame, as_of: int = DEFAULT_AS_OF,
                         threshold: float = 10.0) -> DataFrame:
    """Places where one reading of the past hour exceeded ``threshold`` mm."""
    rows = trailing_window(obs, as_of, 3600).where(
        (F.col("current_precip_mm") > threshold) & F.col("location_name").isNotNull())
    return rows.groupBy("location_name").agg(F.max("current_precip_mm").alias("max_precip_mm"))


def max_gust_yesterday(obs: DataFrame, as_of: int = DEFAULT_AS_OF,
                       region: str = "California") -> DataFrame:
    """Highest gust in a region on the local calendar day before ``as_of``.

    "Yesterday" is taken in each row's own zone, with daylight saving.
    Always one row; with no counted rows the maximum is NULL and the count 0.
    """
    zone = F.col("location_tz_id")
    yesterday = F.date_sub(F.to_date(local_ts(F.lit(as_of), zone)), 1)
    rows = obs.where(
        (F.col("location_region") == region)
        & (F.col(EPOCH) > as_of - 2 * 86400 - MAX_ZONE_OFFSET_S)
        & (F.col(EPOCH) <= as_of + MAX_ZONE_OFFSET_S)
        & zone.isNotNull())
    rows = rows.where(F.to_date(local_ts(EPOCH, zone)) == yesterday)
    return rows.agg(F.max("current_gust_kph").alias("max_gust_kph"),
                    F.count("current_gust_kph").alias("readings"))


def local_day_readings(obs: DataFrame, day: dt.date = dt.date(2026, 3, 29)) -> DataFrame:
    """Every stored row read on ``day`` in its place's local time, with the
    local date and hour added; repeats and copies stay."""
    rows = on_local_date(obs.where(F.col(EPOCH).isNotNull()), day)
    lt = local_ts(EPOCH, "location_tz_id")
    return rows.select(*TABLE_COLUMNS, F.to_date(lt).alias("local_date"),
                       F.hour(lt).alias("local_hour"))


# ---------------------------------------------------------------- aggregates

def daily_place_summary(obs: DataFrame) -> DataFrame:
    """Per place and UTC day: count and statistics of distinct readings' temperatures."""
    r = reading_max(obs, "current_temp_c", "t").withColumn("day", utc_day(EPOCH))
    return r.groupBy(*PLACE, "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("t").alias("min_temp_c"),
        F.max("t").alias("max_temp_c"),
        F.avg("t").alias("mean_temp_c"),
        F.stddev_samp("t").alias("stddev_temp_c"),
        F.median("t").alias("median_temp_c"),
    )


def temp_humidity_correlation(obs: DataFrame) -> DataFrame:
    """Per country, Pearson correlation of temperature and humidity over
    distinct readings that have both."""
    r = reading_rows(obs).groupBy(*READING).agg(
        F.max("current_temp_c").alias("t"), F.max("current_humidity").alias("h"))
    r = r.where(F.col("t").isNotNull() & F.col("h").isNotNull())
    return r.groupBy("location_country").agg(
        F.count(F.lit(1)).alias("pairs"),
        # NULL where all temperatures or all humidities are equal.
        F.try_divide(F.covar_pop("t", F.col("h").cast("double")), F.stddev_pop("t") * F.stddev_pop("h")).alias("corr"))


def hottest_place_per_country(obs: DataFrame) -> DataFrame:
    """Each country's single hottest row: place and reading time.

    NaN counts as the highest value, as in every other maximum.  Ties go to the earliest reading, then name and region in binary order;
    the minimum of a struct keeps this a plain partial aggregation.
    """
    rows = complete_places(obs).where(F.col("current_temp_c").isNotNull())
    best = rows.groupBy("location_country").agg(F.min(F.struct(
        (~F.isnan("current_temp_c")).alias("number"), (-F.col("current_temp_c")).alias("neg"), F.col(EPOCH).alias("e"),
        F.col("location_name").alias("n"), F.col("location_region").alias("r"))).alias("b"))
    return best.select(
        "location_country", F.col("b.n").alias("location_name"),
        F.col("b.r").alias("location_region"), F.col("b.e").alias(EPOCH),
        (-F.col("b.neg")).alias("max_temp_c"))


def distinct_places_approx(obs: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct places per UTC day from HyperLogLog sketches.

    Sketches keep exact coupon lists while they are small, so small counts
    come out exact; ``lg_k = 14`` puts the relative standard error near
    0.8 %, so a 5 % bound is about six standard errors.
    """
    rows = reading_rows(obs).withColumn("day", utc_day(EPOCH))
    key = F.to_json(F.array(*[F.col(c) for c in PLACE]))
    return rows.groupBy("day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k)).alias("places_est"))


def country_region_rollup(obs: DataFrame) -> DataFrame:
    """Row counts and mean temperature by (country, region), by country, and
    overall; ``level`` 2, 1, 0 tells subtotals from real NULL or empty regions."""
    rows = obs.where(F.col("location_country").isNotNull() & F.col("location_region").isNotNull())
    g = rows.rollup("location_country", "location_region").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("rows"),
        F.avg("current_temp_c").alias("mean_temp_c"))
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0)
    return g.select("location_country", "location_region", level.cast("int").alias("level"),
                    "rows", "mean_temp_c")


# Broad condition classes by provider condition code.
CONDITION_CLASSES = ["clear", "cloudy", "fog", "rain", "snow", "other"]


def condition_class(code: Column) -> Column:
    """Class of a provider condition code: clear 1000; cloudy 1003, 1006, 1009;
    fog 1030, 1135, 1147; snow 1066, 1114, 1117, 1204-1237, 1249-1264, 1279,
    1282; rain every other code of 1063-1201, and 1240-1246, 1273, 1276."""
    return (F.when(code == 1000, "clear")
            .when(code.isin(1003, 1006, 1009), "cloudy")
            .when(code.isin(1030, 1135, 1147), "fog")
            .when(code.isin(1066, 1114, 1117, 1279, 1282) | code.between(1204, 1237)
                  | code.between(1249, 1264), "snow")
            .when(code.between(1063, 1201) | code.between(1240, 1246) | code.isin(1273, 1276), "rain")
            .otherwise("other"))


def condition_by_country_pivot(obs: DataFrame) -> DataFrame:
    """Distinct readings per country in each broad condition class, one column
    per class; a reading seen with several codes counts under its largest."""
    r = (reading_rows(obs).where(F.col("current_condition_code").isNotNull())
         .groupBy(*READING).agg(F.max("current_condition_code").alias("code")))
    r = r.withColumn("cls", condition_class(F.col("code")))
    p = r.groupBy("location_country").pivot("cls", CONDITION_CLASSES).count()
    return p.select("location_country", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                          for c in CONDITION_CLASSES])


def latest_reading_per_place(obs: DataFrame, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Each place's most recent reading at or before ``as_of``."""
    r = reading_rows(obs).where(F.col(EPOCH) <= as_of).groupBy(*READING).agg(
        F.max(POLL_TIME).alias("polled_epoch"),
        F.max("current_temp_c").alias("temp_c"),
        F.max("current_condition_text").alias("condition_text"),
        F.max("current_wind_kph").alias("wind_kph"),
        F.max("current_humidity").alias("humidity"))
    vals = ["polled_epoch", "temp_c", "condition_text", "wind_kph", "humidity"]
    last = r.groupBy(*PLACE).agg(F.max(F.struct(EPOCH, *vals)).alias("l"))
    return last.select(*PLACE, *[F.col(f"l.{c}").alias(c) for c in [EPOCH] + vals])


def top_windiest_readings(obs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` distinct readings with the strongest gusts, ranked with a
    total order so ties are stable."""
    r = reading_max(obs, "current_gust_kph", "current_gust_kph")
    order = [F.col("current_gust_kph").desc(), *[F.col(c).asc() for c in PLACE], F.col(EPOCH).asc()]
    top = r.orderBy(*order).limit(k)
    return top.select(*READING, "current_gust_kph",
                      F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


def daily_condition_lists(obs: DataFrame) -> DataFrame:
    """Per place and UTC day, the sorted distinct condition texts (trimmed,
    case kept) and the number of distinct condition codes."""
    rows = complete_places(obs).where(F.col(EPOCH).isNotNull()).withColumn("day", utc_day(EPOCH))
    text = strip_ws("current_condition_text")
    rows = rows.withColumn("txt", F.when(text != "", text))
    return rows.groupBy(*PLACE, "day").agg(
        F.array_sort(F.collect_set("txt")).alias("conditions"),
        F.count_distinct("current_condition_code").alias("codes"))


def daily_extremes_local(obs: DataFrame) -> DataFrame:
    """Per place and local calendar day: temperature range, highest gust,
    peak precipitation and the number of distinct readings."""
    rows = (reading_rows(obs).where(F.col("location_tz_id").isNotNull())
            .withColumn("local_date", F.to_date(local_ts(EPOCH, "location_tz_id"))))
    return rows.groupBy(*PLACE, "local_date").agg(
        F.min("current_temp_c").alias("min_temp_c"),
        F.max("current_temp_c").alias("max_temp_c"),
        F.max("current_gust_kph").alias("max_gust_kph"),
        F.max("current_precip_mm").alias("max_precip_mm"),
        F.count_distinct(EPOCH).alias("readings"))


def country_daily_heat_stress(obs: DataFrame, hot_c: float = 32.0) -> DataFrame:
    """Per country and UTC day: readings with a heat index, how many reached
    ``hot_c``, and the worst value."""
    r = reading_max(obs, "current_heatindex_c", "hi").withColumn("day", utc_day(EPOCH))
    return r.groupBy("location_country", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("hi") >= hot_c, 1)).alias("hot_readings"),
        F.max("hi").alias("max_heatindex_c"))


def air_quality_category_share(obs: DataFrame) -> DataFrame:
    """Share of distinct readings per country in each US EPA index category,
    with ``missing`` for readings without an index."""
    r = reading_rows(obs).groupBy(*READING).agg(
        F.max("current_air_quality_us_epa_index").alias("idx"))
    r = r.withColumn("category", F.coalesce(F.col("idx").cast("string"), F.lit("missing")))
    c = r.groupBy("location_country", "category").agg(F.count(F.lit(1)).alias("readings"))
    total = F.sum("readings").over(Window.partitionBy("location_country"))
    return c.withColumn("share", F.col("readings") / total)


def pm25_percentiles_approx(obs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of PM2.5 per country over
    distinct readings; rank error is at most 1/accuracy."""
    r = reading_max(obs, "current_air_quality_pm2_5", "pm")
    q = r.groupBy("location_country").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("pm", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("location_country", "n", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def hourly_place_buckets(obs: DataFrame) -> DataFrame:
    """Per place and aligned one-hour UTC window: distinct readings, mean
    temperature and peak gust."""
    r = distinct_readings(obs).withColumn("ws", floor_to(EPOCH, 3600))
    g = r.groupBy(*PLACE, "ws").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temp_c").alias("mean_temp_c"),
        F.max("gust_kph").alias("max_gust_kph"))
    return g.select(*PLACE, epoch_ts("ws").alias("window_start"),
                    epoch_ts(F.col("ws") + 3600).alias("window_end"),
                    "readings", "mean_temp_c", "max_gust_kph")


def local_hour_profile(obs: DataFrame) -> DataFrame:
    """Mean temperature of each place by hour of its local day, over distinct
    readings, in the place's zone with daylight saving."""
    r = distinct_readings(obs).where(F.col("temp_c").isNotNull())
    zones = (complete_places(obs).where(F.col("location_tz_id").isNotNull())
             .groupBy(*PLACE).agg(F.max("location_tz_id").alias("tz")))
    r = r.join(zones, on=PLACE, how="inner")
    r = r.withColumn("local_hour", F.hour(local_ts(EPOCH, "tz")))
    return r.groupBy(*PLACE, "local_hour").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("temp_c").alias("mean_temp_c"))


def temperature_anomalies(obs: DataFrame, min_readings: int = 30, z_limit: float = 3.0) -> DataFrame:
    """Distinct readings more than ``z_limit`` population standard deviations
    from their place's mean, for places with at least ``min_readings``."""
    r = reading_max(obs, "current_temp_c", "temp_c")
    stats = r.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("n"), F.avg("temp_c").alias("mean_c"),
                                  F.stddev_pop("temp_c").alias("sd"))
    stats = stats.where((F.col("n") >= min_readings) & (F.col("sd") > 0))
    j = r.join(stats, on=PLACE, how="inner")
    j = j.where(F.abs(F.col("temp_c") - F.col("mean_c")) > z_limit * F.col("sd"))
    return j.select(*READING, "temp_c", "mean_c",
                    ((F.col("temp_c") - F.col("mean_c")) / F.col("sd")).alias("z"))


def same_slot_place_pair(obs: DataFrame,
                         a: tuple[str, str, str] = ("Corvale", "California", "United States of America"),
                         b: tuple[str, str, str] = ("Ashby Wold", "Greater London", "United Kingdom"),
                         ) -> DataFrame:
    """Two places compared reading by reading at the reading times both have."""
    def one(place, alias):
        cond = None
        for c, v in zip(PLACE, place):
            cond = (F.col(c) == v) if cond is None else cond & (F.col(c) == v)
        return (obs.where(cond & F.col(EPOCH).isNotNull() & F.col("current_temp_c").isNotNull())
                .groupBy(EPOCH).agg(F.max("current_temp_c").alias(alias)))
    j = one(a, "temp_a_c").join(one(b, "temp_b_c"), on=EPOCH, how="inner")
    return j.select(EPOCH, "temp_a_c", "temp_b_c",
                    (F.col("temp_a_c") - F.col("temp_b_c")).alias("diff_c"))


def gusts_near_heavy_rain(obs: DataFrame, rain_mm: float = 5.0, gust_kph: float = 50.0,
                          within_s: int = 3600) -> DataFrame:
    """Pairs of a rain reading and a strong-gust reading of the same place at
    most ``within_s`` apart.

    A range join: gust readings are copied into the neighbouring time buckets
    so an equi-join on (place, bucket) finds every candidate, then the exact
    distance test keeps the pairs.
    """
    r = distinct_readings(obs)
    rain = (r.where(F.col("precip_mm") > rain_mm)
            .select(*PLACE, F.col(EPOCH).alias("rain_epoch"), "precip_mm",
                    F.floor(F.col(EPOCH) / within_s).alias("bk")))
    gust = (r.where(F.col("gust_kph") >= gust_kph)
            .select(*PLACE, F.col(EPOCH).alias("gust_epoch"), "gust_kph",
                    F.explode(F.array(*[F.floor(F.col(EPOCH) / within_s) + d for d in (-1, 0, 1)]))
                    .alias("bk")))
    j = rain.join(gust, on=PLACE + ["bk"], how="inner")
    j = j.where(F.abs(F.col("gust_epoch") - F.col("rain_epoch")) <= within_s)
    return j.select(*PLACE, "rain_epoch", "gust_epoch", "precip_mm", "gust_kph")


def temp_change_since_previous(obs: DataFrame) -> DataFrame:
    """Each distinct reading with the change since the place's previous reading."""
    r = distinct_readings(obs).where(F.col("temp_c").isNotNull()).select(*READING, "temp_c")
    p = previous_row(r, PLACE, EPOCH, ["temp_c"])
    return p.select(*READING, "temp_c", F.col(f"prev_{EPOCH}").alias("prev_epoch"),
                    F.col("prev_temp_c"),
                    (F.col("temp_c") - F.col("prev_temp_c")).alias("delta_c"),
                    (F.col(EPOCH) - F.col(f"prev_{EPOCH}")).alias("gap_s"))


def moving_avg_temp_3h(obs: DataFrame, span_s: int = 10800) -> DataFrame:
    """Each distinct reading with the place's mean temperature over the
    trailing ``span_s`` seconds, itself included."""
    r = distinct_readings(obs).where(F.col("temp_c").isNotNull()).select(*READING, "temp_c")
    return trailing_range(r, PLACE, EPOCH, span_s, {
        "avg_3h_c": F.avg("temp_c"), "n_3h": F.count(F.lit(1))})


def reporting_gaps(obs: DataFrame, gap_s: int = 3600) -> DataFrame:
    """Consecutive distinct reading times of a place more than ``gap_s`` apart."""
    r = reading_rows(obs).select(*READING).distinct()
    p = previous_row(r, PLACE, EPOCH, [])
    p = p.where(F.col(EPOCH) - F.col(f"prev_{EPOCH}") > gap_s)
    return p.select(*PLACE, F.col(f"prev_{EPOCH}").alias("gap_start_epoch"),
                    F.col(EPOCH).alias("gap_end_epoch"),
                    (F.col(EPOCH) - F.col(f"prev_{EPOCH}")).alias("gap_s"))


def rain_periods(obs: DataFrame, heavy_mm: float = 10.0, rain_s: int = 3600) -> DataFrame:
    """Times of heavy rain per country and region.  A heavy reading stands for the ``rain_s``
    seconds up to it; those of all places of a region that overlap or touch are one period."""
    region = ["location_country", "location_region"]
    heavy = reading_rows(obs).where((F.col("current_precip_mm") > heavy_mm) & (F.col("current_precip_mm") < float("inf")))
    runs = sessionize(heavy.select(*region, EPOCH).distinct(), region, EPOCH, rain_s, out="first")
    return runs.groupBy(*region, (F.col("first") - rain_s).alias("rain_start_epoch")).agg(F.max(EPOCH).alias("rain_end_epoch"))


def outages_in_heavy_rain(obs: DataFrame) -> DataFrame:
    """Each outage with each period of heavy rain in its region that it has time in common with."""
    gap, rain = ("gap_start_epoch", "gap_end_epoch"), ("rain_start_epoch", "rain_end_epoch")
    found = overlapping(reporting_gaps(obs).drop("gap_s"), rain_periods(obs), ["location_country", "location_region"], gap, rain)
    return found.select(*PLACE, *gap, *rain, shared_seconds(gap, rain).alias("shared_s"))


def condition_transitions(obs: DataFrame) -> DataFrame:
    """How often the condition code changes from one value to another between
    consecutive distinct readings of a place."""
    r = (reading_rows(obs).where(F.col("current_condition_code").isNotNull())
         .groupBy(*READING).agg(F.max("current_condition_code").alias("code")))
    p = previous_row(r, PLACE, EPOCH, ["code"])
    p = p.where(F.col("prev_code").isNotNull() & (F.col("prev_code") != F.col("code")))
    return p.groupBy(F.col("prev_code").alias("from_code"), F.col("code").alias("to_code")).agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct(*[F.col(c) for c in PLACE]).alias("places"))


def polling_sessions(obs: DataFrame, idle_s: int = 1800) -> DataFrame:
    """Runs of a place's poll times with no pause over ``idle_s`` seconds."""
    polls = (complete_places(obs).where(F.col(POLL_TIME).isNotNull())
             .groupBy(*PLACE, POLL_TIME).agg(F.count(F.lit(1)).alias("n")))
    s = sessionize(polls, PLACE, POLL_TIME, idle_s)
    return s.groupBy(*PLACE, "session_start").agg(
        F.max(POLL_TIME).alias("session_end"), F.sum("n").alias("polls"))


def provider_staleness(obs: DataFrame, stale_s: int = 3600) -> DataFrame:
    """How old readings were when polled, per place and UTC day of the poll."""
    rows = complete_places(obs).where(F.col(POLL_TIME).isNotNull() & F.col(EPOCH).isNotNull())
    rows = rows.withColumn("lag", F.col(POLL_TIME) - F.col(EPOCH)).withColumn("day", utc_day(POLL_TIME))
    return rows.groupBy(*PLACE, "day").agg(
        F.count(F.lit(1)).alias("polls"), F.avg("lag").alias("mean_lag_s"),
        F.max("lag").alias("max_lag_s"), F.count(F.when(F.col("lag") > stale_s, 1)).alias("stale_polls"))


def duplicate_poll_rate(obs: DataFrame) -> DataFrame:
    """Per place: stored rows, distinct readings, distinct full rows and copies."""
    rows = complete_places(obs)
    g = rows.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(EPOCH).alias("readings"))
    g = g.join(count_distinct_rows(rows, TABLE_COLUMNS, PLACE), on=PLACE, how="left")
    return g.select(*PLACE, "rows", "readings", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("copies"),
                    F.when(F.col("readings") > 0, F.col("rows") / F.col("readings"))
                    .alias("polls_per_reading"))


def unit_mismatch_readings(obs: DataFrame) -> DataFrame:
    """Stored rows whose metric and imperial values disagree beyond rounding."""
    def bad(a, b, expr, tol):
        return F.when(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.abs(expr) > tol), F.lit(True))
    tests = [
        ("temp", bad("current_temp_f", "current_temp_c",
                     F.col("current_temp_f") - (F.col("current_temp_c") * 1.8 + 32), 0.15)),
        ("wind", bad("current_wind_mph", "current_wind_kph",
                     F.col("current_wind_mph") - F.col("current_wind_kph") / 1.609344, 0.15)),
        ("gust", bad("current_gust_mph", "current_gust_kph",
                     F.col("current_gust_mph") - F.col("current_gust_kph") / 1.609344, 0.15)),
        ("precip", bad("current_precip_in", "current_precip_mm",
                       F.col("current_precip_in") - F.col("current_precip_mm") / 25.4, 0.015)),
    ]
    failed = F.concat_ws(",", *[F.when(t, F.lit(name)) for name, t in tests])
    out = obs.select("location_name", "location_region", "location_country", POLL_TIME, EPOCH,
                     failed.alias("failed"))
    return out.where(F.col("failed") != "")


def data_quality_summary(obs: DataFrame) -> DataFrame:
    """Counts of defect kinds in the stored table, one row per metric."""
    named = F.col("location_name").isNotNull()
    all_null = None
    for c in TABLE_COLUMNS:
        all_null = F.col(c).isNull() if all_null is None else all_null & F.col(c).isNull()
    others_null = None
    for c in TABLE_COLUMNS:
        if c != "timestamp":
            others_null = F.col(c).isNull() if others_null is None else others_null & F.col(c).isNull()
    no_aq = None
    for c in POLLUTANTS:
        no_aq = F.col(c).isNull() if no_aq is None else no_aq & F.col(c).isNull()
    metrics = [
        ("rows", F.lit(True)),
        ("empty_rows", all_null),
        ("stamp_only_rows", others_null & F.col("timestamp").isNotNull()),
        ("no_timestamp", F.col("timestamp").isNull() & named),
        ("no_air_quality", named & no_aq),
        ("no_epa_index", named & F.col("current_air_quality_us_epa_index").isNull()),
        ("stale_rows", (F.col(POLL_TIME) - F.col(EPOCH)) > 3600),
    ]
    sums = obs.agg(*[F.count(F.when(cond, 1)).alias(name) for name, cond in metrics])
    names = [name for name, _ in metrics]
    stack = "stack({}, {}) as (metric, rows)".format(
        len(names), ", ".join(f"'{n}', CAST(coalesce({n}, 0) AS BIGINT)" for n in names))
    counted = sums.selectExpr(stack)
    copies = obs.agg(F.count(F.lit(1)).alias("n")).join(
        count_distinct_rows(obs, TABLE_COLUMNS), how="inner").select(
        F.lit("copy_rows").alias("metric"), (F.col("n") - F.col("distinct_rows")).cast("long").alias("rows"))
    return counted.unionByName(copies)


def sql_predicate_mix(obs: DataFrame) -> DataFrame:
    """Conformance filter: AND, OR, NOT, IN, BETWEEN, LIKE, IS NULL, CASE and COALESCE."""
    kept = obs.where(
        "(location_country IN ('India', 'Japan') OR location_region LIKE 'New %') "
        "AND current_humidity BETWEEN 60 AND 90 "
        "AND NOT (current_condition_code = 1000) "
        "AND current_air_quality_us_epa_index IS NULL")
    return kept.selectExpr(
        "location_name", "location_region", "location_country", EPOCH, "current_humidity",
        "COALESCE(current_air_quality_pm2_5, -1.0) AS aq",
        "CASE WHEN current_humidity >= 80 THEN 'high' ELSE 'mid' END AS band")


def rain_or_snow_readings(obs: DataFrame,
                          countries: tuple[str, ...] = ("United States of America", "Canada",
                                                        "United Kingdom")) -> DataFrame:
    """Rows with rain or snow by condition text, or wet by amount, in ``countries``."""
    text = F.lower(strip_ws("current_condition_text"))
    snow, rain = F.contains(text, F.lit("snow")), F.contains(text, F.lit("rain"))
    wet = F.col("current_precip_mm").between(0.5, 5.0)
    kept = obs.where(F.col("location_country").isin(*countries)
                     & (F.coalesce(snow, F.lit(False)) | F.coalesce(rain, F.lit(False))
                        | F.coalesce(wet, F.lit(False))))
    kind = F.when(snow, "snow").when(rain, "rain").otherwise("amount_only")
    return kept.select(*PLACE, EPOCH, "current_condition_text", "current_precip_mm",
                       kind.alias("wet_kind"))


def preview_rows(obs: DataFrame, n: int = 20) -> DataFrame:
    """Up to ``n`` whole rows of the table, values never cut short."""
    return obs.select(*TABLE_COLUMNS).limit(n)


def compacted(obs: DataFrame) -> DataFrame:
    """The table without exact copies and without rows lacking a place name."""
    return obs.where(F.col("location_name").isNotNull()).select(*TABLE_COLUMNS).distinct()
