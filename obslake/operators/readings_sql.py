"""Reference SQL (DuckDB dialect) stating what the reading operators return.

Each constant runs over views named like the stored tables (``observations``)
and is compared with the Spark operator in the tests.
"""

from obslake.schema import POLLUTANTS, TABLE_COLUMNS

_PLACE_OK = ("location_name IS NOT NULL AND location_region IS NOT NULL "
             "AND location_country IS NOT NULL")
_DAY = "(DATE '1970-01-01' + CAST(floor({e} / 86400) AS INTEGER))"
_UTC_DAY = _DAY.format(e="current_last_updated_epoch")

DISTINCT_READINGS_SQL = f"""
SELECT location_name, location_region, location_country, current_last_updated_epoch,
       count(*) AS polls, min(location_localtime_epoch) AS first_poll_epoch,
       max(location_localtime_epoch) AS last_poll_epoch, max(current_temp_c) AS temp_c,
       max(current_humidity) AS humidity, max(current_precip_mm) AS precip_mm,
       max(current_gust_kph) AS gust_kph
FROM observations
WHERE {_PLACE_OK} AND current_last_updated_epoch IS NOT NULL
GROUP BY ALL
"""

AVG_TEMP_BY_COUNTRY_SQL = """
SELECT location_country, avg(current_temp_c) AS avg_temp_c, count(current_temp_c) AS readings
FROM observations
WHERE current_last_updated_epoch > 1776211200 - 86400 AND current_last_updated_epoch <= 1776211200
  AND location_country IS NOT NULL
GROUP BY location_country
"""

HEAVY_RAIN_LOCATIONS_SQL = """
SELECT location_name, max(current_precip_mm) AS max_precip_mm
FROM observations
WHERE current_last_updated_epoch > 1776211200 - 3600 AND current_last_updated_epoch <= 1776211200
  AND current_precip_mm > 10 AND location_name IS NOT NULL
GROUP BY location_name
"""

MAX_GUST_YESTERDAY_SQL = """
SELECT max(current_gust_kph) AS max_gust_kph, count(current_gust_kph) AS readings
FROM observations
WHERE location_region = 'California' AND location_tz_id IS NOT NULL
  AND CAST(timezone(location_tz_id, to_timestamp(current_last_updated_epoch)) AS DATE)
      = CAST(timezone(location_tz_id, to_timestamp(1776211200)) AS DATE) - 1
"""

LOCAL_DAY_READINGS_SQL = """
SELECT *, CAST(timezone(location_tz_id, to_timestamp(current_last_updated_epoch)) AS DATE) AS local_date,
       CAST(hour(timezone(location_tz_id, to_timestamp(current_last_updated_epoch))) AS INTEGER) AS local_hour
FROM observations
WHERE current_last_updated_epoch IS NOT NULL AND location_tz_id IS NOT NULL
  AND CAST(timezone(location_tz_id, to_timestamp(current_last_updated_epoch)) AS DATE) = DATE '2026-03-29'
"""

_READING_TEMP = f"""
SELECT location_name, location_region, location_country, current_last_updated_epoch,
       max(current_temp_c) AS t
FROM observations
WHERE {_PLACE_OK} AND current_last_updated_epoch IS NOT NULL AND current_temp_c IS NOT NULL
GROUP BY ALL
"""

DAILY_PLACE_SUMMARY_SQL = f"""
WITH r AS ({_READING_TEMP})
SELECT location_name, location_region, location_country, {_UTC_DAY} AS day,
       count(*) AS readings, min(t) AS min_temp_c, max(t) AS max_temp_c, avg(t) AS mean_temp_c,
       stddev_samp(t) AS stddev_temp_c, median(t) AS median_temp_c
FROM r GROUP BY ALL
"""

TEMP_HUMIDITY_CORRELATION_SQL = f"""
WITH r AS (
  SELECT location_country, max(current_temp_c) AS t, max(current_humidity) AS h
  FROM observations
  WHERE {_PLACE_OK} AND current_last_updated_epoch IS NOT NULL
  GROUP BY location_name, location_region, location_country, current_last_updated_epoch)
SELECT location_country, count(*) AS pairs,
       CASE WHEN count(*) < 2 OR var_pop(t) = 0 OR var_pop(h) = 0 THEN NULL
            ELSE corr(t, CAST(h AS DOUBLE)) END AS corr
FROM r WHERE t IS NOT NULL AND h IS NOT NULL
GROUP BY location_country
"""

HOTTEST_PLACE_PER_COUNTRY_SQL = f"""
SELECT location_country, location_name, location_region, current_last_updated_epoch,
       current_temp_c AS max_temp_c
FROM (
  SELECT *, row_number() OVER (PARTITION BY location_country
        ORDER BY current_temp_c DESC, current_last_updated_epoch, location_name, location_region) AS rn
  FROM observations
  WHERE {_PLACE_OK} AND current_temp_c IS NOT NULL)
WHERE rn = 1
"""

DISTINCT_PLACES_EXACT_SQL = f"""
SELECT {_UTC_DAY} AS day,
       count(DISTINCT (location_name, location_region, location_country)) AS places_est
FROM observations
WHERE {_PLACE_OK} AND current_last_updated_epoch IS NOT NULL
GROUP BY 1
"""

COUNTRY_REGION_ROLLUP_SQL = """
SELECT location_country, location_region, 2 AS level, count(*) AS rows, avg(current_temp_c) AS mean_temp_c
FROM observations WHERE location_country IS NOT NULL AND location_region IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT location_country, NULL, 1, count(*), avg(current_temp_c)
FROM observations WHERE location_country IS NOT NULL AND location_region IS NOT NULL GROUP BY 1
UNION ALL
SELECT NULL, NULL, 0, count(*), avg(current_temp_c)
FROM observations WHERE location_country IS NOT NULL AND location_region IS NOT NULL
"""

CONDITION_BY_COUNTRY_PIVOT_SQL = f"""
WITH r AS (
  SELECT location_country, max(current_condition_code) AS code
  FROM observations
  WHERE {_PLACE_OK} AND current_last_updated_epoch IS NOT NULL AND current_condition_code IS NOT NULL
  GROUP BY location_name, location_region, location_country, current_last_updated_epoch),
c AS (
  SELECT location_country,
    CASE WHEN code = 1000 THEN 'clear'
         WHEN code IN (1003, 1006, 1009) THEN 'cloudy'
         WHEN code IN (1030, 1135, 1147) THEN 'fog'
         WHEN code IN (1066, 1114, 1117, 1279, 1282) OR code BETWEEN 1204 AND 1237
              OR code BETWEEN 1249 AND 1264 THEN 'snow'
         WHEN code BETWEEN 1063 AND 1201 OR code BETWEEN 1240 AND 1246 OR code IN (1273, 1276) THEN 'rain'
         ELSE 'other' END AS cls
  FROM r)
SELECT location_country,
  count(*) FILTER (WHERE cls = 'clear') AS clear, count(*) FILTER (WHERE cls = 'cloudy') AS cloudy,
  count(*) FILTER (WHERE cls = 'fog') AS fog, count(*) FILTER (WHERE cls = 'rain') AS rain,
  count(*) FILTER (WHERE cls = 'snow') AS snow, count(*) FILTER (WHERE cls = 'other') AS other
FROM c GROUP BY location_country
"""

LATEST_READING_PER_PLACE_SQL = f"""
WITH r AS (
  SELECT location_name, location_region, location_country, current_last_updated_epoch,
         max(location_localtime_epoch) AS polled_epoch, max(current_temp_c) AS temp_c,
         max(current_condition_text) AS condition_text, max(current_wind_kph) AS wind_kph,
         max(current_humidity) AS humidity
  FROM observations
  WHERE {_PLACE_OK} AND current_last_updated_epoch IS NOT NULL AND current_last_updated_epoch <= 1776211200
  GROUP BY ALL),
l AS (
  SELECT *, row_number() OVER (PARTITION BY location_name, location_region, location_country
                               ORDER BY current_last_updated_epoch DESC) AS rn FROM r)
SELECT location_name, location_region, location_country, current_last_updated_epoch, polled_epoch,
       temp_c, condition_text, wind_kph, humidity
FROM l WHERE rn = 1
"""

TOP_WINDIEST_READINGS_SQL = f"""
WITH r AS (
  SELECT location_name, location_region, location_country, current_last_updated_epoch,
         max(current_gust_kph) AS current_gust_kph
  FROM observations
  WHERE {_PLACE_OK} AND current_last_updated_epoch IS NOT NULL AND current_gust_kph IS NOT NULL
  GROUP BY ALL)
SELECT *, CAST(row_number() OVER (ORDER BY current_gust_kph DESC, location_name, location_region,
                                  location_country, current_last_updated_epoch) AS INTEGER) AS rank
FROM r
ORDER BY rank
LIMIT 10
"""

DAILY_CONDITION_LISTS_SQL = f"""
WITH t AS (
  SELECT location_name, location_region, location_country, {_UTC_DAY} AS day,
         regexp_replace(current_condition_text, '^\\s+|\\s+$', '', 'g') AS txt, current_condition_code
  FROM observations WHERE {_PLACE_OK} AND current_last_updated_epoch IS NOT NULL)
SELECT location_name, location_region, location_country, day,
       coalesce(list_sort(list(DISTINCT txt) FILTER (WHERE txt IS NOT NULL AND txt <> '')), []) AS conditions,
       count(DISTINCT current_condition_code) AS codes
FROM t GROUP BY ALL
"""

DAILY_EXTREMES_LOCAL_SQL = f"""
SELECT location_name, location_region, location_country,
       CAST(timezone(location_tz_id, to_timestamp(current_last_updated_epoch)) AS DATE) AS local_date,
       min(current_temp_c) AS min_temp_c, max(current_temp_c) AS max_temp_c,
       max(current_gust_kph) AS max_gust_kph, max(current_precip_mm) AS max_precip_mm,
       count(DISTINCT current_last_updated_epoch) AS readings
FROM observations
WHERE {_PLACE_OK} AND current_last_updated_epoch IS NOT NULL AND location_tz_id IS NOT NULL
GROUP BY ALL
"""

COUNTRY_DAILY_HEAT_STRESS_SQL = f"""
WITH r AS (
  SELECT location_country, current_last_updated_epoch, max(current_heatindex_c) AS hi
  FROM observations
  WHERE {_PLACE_OK} AND current_last_updated_epoch IS NOT NULL AND current_heatindex_c IS NOT NULL
  GROUP BY location_name, location_region, location_country, current_last_updated_epoch)
SELECT location_country, {_UTC_DAY} AS day, count(*) AS readings,
       count(*) FILTER (WHERE hi >= 32) AS hot_readings, max(hi) AS max_heatindex_c
FROM r GROUP BY ALL
"""

AIR_QUALITY_CATEGORY_SHARE_SQL = f"""
WITH r AS (
  SELECT location_country, coalesce(CAST(max(current_air_quality_us_epa_index) AS VARCHAR), 'missing') AS category
  FROM observations
  WHERE {_PLACE_OK} AND current_last_updated_epoch IS NOT NULL
  GROUP BY location_name, location_region, location_country, current_last_updated_epoch),
c AS (SELECT location_country, category, count(*) AS readings FROM r GROUP BY ALL)
SELECT location_country, category, readings,
       readings / sum(readings) OVER (PARTITION BY location_country) AS share
FROM c
"""

PM25_PERCENTILES_EXACT_SQL = f"""
WITH r AS (
  SELECT location_country, max(current_air_quality_pm2_5) AS pm
  FROM observations
  WHERE {_PLACE_OK} AND current_last_updated_epoch IS NOT NULL AND current_air_quality_pm2_5 IS NOT NULL
  GROUP BY location_name, location_region, location_country, current_last_updated_epoch)
SELECT location_country, count(*) AS n, quantile_disc(pm, 0.5) AS p50,
       quantile_disc(pm, 0.9) AS p90, quantile_disc(pm, 0.99) AS p99
FROM r GROUP BY location_country
"""

HOURLY_PLACE_BUCKETS_SQL = f"""
WITH r AS ({DISTINCT_READINGS_SQL})
SELECT location_name, location_region, location_country,
       make_timestamp((current_last_updated_epoch - current_last_updated_epoch % 3600) * 1000000) AS window_start,
       make_timestamp((current_last_updated_epoch - current_last_updated_epoch % 3600 + 3600) * 1000000) AS window_end,
       count(*) AS readings, avg(temp_c) AS mean_temp_c, max(gust_kph) AS max_gust_kph
FROM r GROUP BY ALL
"""

LOCAL_HOUR_PROFILE_SQL = f"""
WITH r AS ({DISTINCT_READINGS_SQL}),
z AS (SELECT location_name, location_region, location_country, max(location_tz_id) AS tz
      FROM observations WHERE {_PLACE_OK} AND location_tz_id IS NOT NULL GROUP BY ALL)
SELECT r.location_name, r.location_region, r.location_country,
       CAST(hour(timezone(z.tz, to_timestamp(r.current_last_updated_epoch))) AS INTEGER) AS local_hour,
       count(*) AS readings, avg(r.temp_c) AS mean_temp_c
FROM r JOIN z USING (location_name, location_region, location_country)
WHERE r.temp_c IS NOT NULL
GROUP BY ALL
"""

TEMPERATURE_ANOMALIES_SQL = f"""
WITH r AS (
  SELECT location_name, location_region, location_country, current_last_updated_epoch, max(current_temp_c) AS temp_c
  FROM observations
  WHERE {_PLACE_OK} AND current_last_updated_epoch IS NOT NULL AND current_temp_c IS NOT NULL
  GROUP BY ALL),
s AS (SELECT location_name, location_region, location_country, count(*) AS n, avg(temp_c) AS mean_c,
             stddev_pop(temp_c) AS sd FROM r GROUP BY ALL)
SELECT r.location_name, r.location_region, r.location_country, r.current_last_updated_epoch, r.temp_c,
       s.mean_c, (r.temp_c - s.mean_c) / s.sd AS z
FROM r JOIN s USING (location_name, location_region, location_country)
WHERE s.n >= 30 AND s.sd > 0 AND abs(r.temp_c - s.mean_c) > 3 * s.sd
"""

SAME_SLOT_PLACE_PAIR_SQL = """
WITH a AS (SELECT current_last_updated_epoch, max(current_temp_c) AS t FROM observations
           WHERE location_name = 'Corvale' AND location_region = 'California'
             AND location_country = 'United States of America' AND current_temp_c IS NOT NULL
             AND current_last_updated_epoch IS NOT NULL GROUP BY 1),
b AS (SELECT current_last_updated_epoch, max(current_temp_c) AS t FROM observations
      WHERE location_name = 'Ashby Wold' AND location_region = 'Greater London'
        AND location_country = 'United Kingdom' AND current_temp_c IS NOT NULL
        AND current_last_updated_epoch IS NOT NULL GROUP BY 1)
SELECT current_last_updated_epoch, a.t AS temp_a_c, b.t AS temp_b_c, a.t - b.t AS diff_c
FROM a JOIN b USING (current_last_updated_epoch)
"""

GUSTS_NEAR_HEAVY_RAIN_SQL = f"""
WITH r AS ({DISTINCT_READINGS_SQL})
SELECT a.location_name, a.location_region, a.location_country,
       a.current_last_updated_epoch AS rain_epoch, b.current_last_updated_epoch AS gust_epoch,
       a.precip_mm, b.gust_kph
FROM r a JOIN r b USING (location_name, location_region, location_country)
WHERE a.precip_mm > 5 AND b.gust_kph >= 50
  AND abs(b.current_last_updated_epoch - a.current_last_updated_epoch) <= 3600
"""

TEMP_CHANGE_SINCE_PREVIOUS_SQL = f"""
WITH r AS ({DISTINCT_READINGS_SQL}),
p AS (
  SELECT location_name, location_region, location_country, current_last_updated_epoch, temp_c,
         lag(current_last_updated_epoch) OVER w AS prev_epoch, lag(temp_c) OVER w AS prev_temp_c
  FROM r WHERE temp_c IS NOT NULL
  WINDOW w AS (PARTITION BY location_name, location_region, location_country ORDER BY current_last_updated_epoch))
SELECT *, temp_c - prev_temp_c AS delta_c, current_last_updated_epoch - prev_epoch AS gap_s FROM p
"""

MOVING_AVG_TEMP_3H_SQL = f"""
WITH r AS ({DISTINCT_READINGS_SQL})
SELECT location_name, location_region, location_country, current_last_updated_epoch, temp_c,
       avg(temp_c) OVER w AS avg_3h_c, count(*) OVER w AS n_3h
FROM r WHERE temp_c IS NOT NULL
WINDOW w AS (PARTITION BY location_name, location_region, location_country
             ORDER BY current_last_updated_epoch RANGE BETWEEN 10799 PRECEDING AND CURRENT ROW)
"""

REPORTING_GAPS_SQL = f"""
WITH e AS (SELECT DISTINCT location_name, location_region, location_country, current_last_updated_epoch
           FROM observations WHERE {_PLACE_OK} AND current_last_updated_epoch IS NOT NULL),
p AS (SELECT *, lag(current_last_updated_epoch) OVER (PARTITION BY location_name, location_region,
             location_country ORDER BY current_last_updated_epoch) AS prev FROM e)
SELECT location_name, location_region, location_country, prev AS gap_start_epoch,
       current_last_updated_epoch AS gap_end_epoch, current_last_updated_epoch - prev AS gap_s
FROM p WHERE current_last_updated_epoch - prev > 3600
"""

CONDITION_TRANSITIONS_SQL = f"""
WITH r AS (
  SELECT location_name, location_region, location_country, current_last_updated_epoch,
         max(current_condition_code) AS code
  FROM observations
  WHERE {_PLACE_OK} AND current_last_updated_epoch IS NOT NULL AND current_condition_code IS NOT NULL
  GROUP BY ALL),
p AS (SELECT *, lag(code) OVER (PARTITION BY location_name, location_region, location_country
                               ORDER BY current_last_updated_epoch) AS prev FROM r)
SELECT prev AS from_code, code AS to_code, count(*) AS transitions,
       count(DISTINCT (location_name, location_region, location_country)) AS places
FROM p WHERE prev IS NOT NULL AND prev <> code
GROUP BY ALL
"""

POLLING_SESSIONS_SQL = f"""
WITH t AS (SELECT location_name, location_region, location_country, location_localtime_epoch AS t, count(*) AS n
           FROM observations WHERE {_PLACE_OK} AND location_localtime_epoch IS NOT NULL GROUP BY ALL),
m AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > 1800 THEN 1 ELSE 0 END AS s
      FROM t WINDOW w AS (PARTITION BY location_name, location_region, location_country ORDER BY t)),
g AS (SELECT *, sum(s) OVER (PARTITION BY location_name, location_region, location_country ORDER BY t
                             ROWS UNBOUNDED PRECEDING) AS sid FROM m)
SELECT location_name, location_region, location_country, min(t) AS session_start, max(t) AS session_end,
       sum(n) AS polls
FROM g GROUP BY location_name, location_region, location_country, sid
"""

PROVIDER_STALENESS_SQL = f"""
SELECT location_name, location_region, location_country,
       {_DAY.format(e="location_localtime_epoch")} AS day, count(*) AS polls,
       avg(location_localtime_epoch - current_last_updated_epoch) AS mean_lag_s,
       max(location_localtime_epoch - current_last_updated_epoch) AS max_lag_s,
       count(*) FILTER (WHERE location_localtime_epoch - current_last_updated_epoch > 3600) AS stale_polls
FROM observations
WHERE {_PLACE_OK} AND location_localtime_epoch IS NOT NULL AND current_last_updated_epoch IS NOT NULL
GROUP BY ALL
"""

DUPLICATE_POLL_RATE_SQL = f"""
WITH d AS (SELECT location_name, location_region, location_country, count(*) AS distinct_rows
           FROM (SELECT DISTINCT * FROM observations WHERE {_PLACE_OK}) GROUP BY ALL),
s AS (SELECT location_name, location_region, location_country, count(*) AS rows,
             count(DISTINCT current_last_updated_epoch) AS readings
      FROM observations WHERE {_PLACE_OK} GROUP BY ALL)
SELECT location_name, location_region, location_country, rows, readings, distinct_rows,
       rows - distinct_rows AS copies,
       CASE WHEN readings > 0 THEN rows / readings END AS polls_per_reading
FROM s JOIN d USING (location_name, location_region, location_country)
"""

UNIT_MISMATCH_READINGS_SQL = """
WITH t AS (
  SELECT location_name, location_region, location_country, location_localtime_epoch, current_last_updated_epoch,
    concat_ws(',',
      CASE WHEN abs(current_temp_f - (current_temp_c * 1.8 + 32)) > 0.15 THEN 'temp' END,
      CASE WHEN abs(current_wind_mph - current_wind_kph / 1.609344) > 0.15 THEN 'wind' END,
      CASE WHEN abs(current_gust_mph - current_gust_kph / 1.609344) > 0.15 THEN 'gust' END,
      CASE WHEN abs(current_precip_in - current_precip_mm / 25.4) > 0.015 THEN 'precip' END) AS failed
  FROM observations)
SELECT * FROM t WHERE failed <> ''
"""

_ALL_NULL = " AND ".join(f'"{c}" IS NULL' for c in TABLE_COLUMNS)
_ONLY_STAMP = " AND ".join(f'"{c}" IS NULL' for c in TABLE_COLUMNS if c != "timestamp")
_NO_AQ = " AND ".join(f"{c} IS NULL" for c in POLLUTANTS)

DATA_QUALITY_SUMMARY_SQL = f"""
WITH f AS (
  SELECT count(*) AS rows,
    count(*) FILTER (WHERE {_ALL_NULL}) AS empty_rows,
    count(*) FILTER (WHERE {_ONLY_STAMP} AND "timestamp" IS NOT NULL) AS stamp_only_rows,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM observations)) AS copy_rows,
    count(*) FILTER (WHERE "timestamp" IS NULL AND location_name IS NOT NULL) AS no_timestamp,
    count(*) FILTER (WHERE location_name IS NOT NULL AND {_NO_AQ}) AS no_air_quality,
    count(*) FILTER (WHERE location_name IS NOT NULL AND current_air_quality_us_epa_index IS NULL) AS no_epa_index,
    count(*) FILTER (WHERE location_localtime_epoch - current_last_updated_epoch > 3600) AS stale_rows
  FROM observations)
SELECT 'rows' AS metric, rows FROM f UNION ALL SELECT 'empty_rows', empty_rows FROM f
UNION ALL SELECT 'stamp_only_rows', stamp_only_rows FROM f UNION ALL SELECT 'copy_rows', copy_rows FROM f
UNION ALL SELECT 'no_timestamp', no_timestamp FROM f UNION ALL SELECT 'no_air_quality', no_air_quality FROM f
UNION ALL SELECT 'no_epa_index', no_epa_index FROM f UNION ALL SELECT 'stale_rows', stale_rows FROM f
"""

SQL_PREDICATE_MIX_SQL = """
SELECT location_name, location_region, location_country, current_last_updated_epoch, current_humidity,
       COALESCE(current_air_quality_pm2_5, -1.0) AS aq,
       CASE WHEN current_humidity >= 80 THEN 'high' ELSE 'mid' END AS band
FROM observations
WHERE (location_country IN ('India', 'Japan') OR location_region LIKE 'New %')
  AND current_humidity BETWEEN 60 AND 90
  AND NOT (current_condition_code = 1000)
  AND current_air_quality_us_epa_index IS NULL
"""

RAIN_OR_SNOW_READINGS_SQL = """
WITH t AS (SELECT *, lower(regexp_replace(current_condition_text, '^\\s+|\\s+$', '', 'g')) AS lt FROM observations)
SELECT location_name, location_region, location_country, current_last_updated_epoch, current_condition_text,
       current_precip_mm,
       CASE WHEN contains(lt, 'snow') THEN 'snow' WHEN contains(lt, 'rain') THEN 'rain' ELSE 'amount_only' END AS wet_kind
FROM t
WHERE location_country IN ('United States of America', 'Canada', 'United Kingdom')
  AND (coalesce(contains(lt, 'rain'), false) OR coalesce(contains(lt, 'snow'), false)
       OR coalesce(current_precip_mm BETWEEN 0.5 AND 5.0, false))
"""

COMPACT_TABLE_READINGS_SQL = """
SELECT DISTINCT * FROM observations WHERE location_name IS NOT NULL
"""

STATION_HOURS = """
SELECT location_name, location_region, location_country, location_lat, location_lon,
       make_timestamp((e - e % 3600) * 1000000) AS hour, avg(t) AS temp_c
FROM (SELECT location_name, location_region, location_country, location_lat, location_lon,
             current_last_updated_epoch AS e, max(current_temp_c) AS t
      FROM observations
      WHERE location_name IS NOT NULL AND location_region IS NOT NULL AND location_country IS NOT NULL
        AND location_lat BETWEEN -90 AND 90 AND location_lon BETWEEN -180 AND 180
        AND current_last_updated_epoch IS NOT NULL AND isfinite(current_temp_c)
      GROUP BY ALL)
GROUP BY ALL
"""

NEIGHBOUR_TEMPERATURE_CHECK_SQL = f"""
WITH h AS ({STATION_HOURS}),
s AS (SELECT DISTINCT location_name AS n, location_region AS r, location_country AS c, location_lat AS lat, location_lon AS lon FROM h),
p AS (SELECT a.n, a.r, a.c, a.lat, a.lon, b.n AS n2, b.r AS r2, b.c AS c2, b.lat AS lat2, b.lon AS lon2
      FROM s a JOIN s b ON a <> b
       AND 12742 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
             + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 100)
SELECT h.location_name, h.location_region, h.location_country, h.location_lat, h.location_lon, h.hour, h.temp_c,
       count(*) AS neighbours, avg(o.temp_c) AS neighbour_mean_c, any_value(h.temp_c) - avg(o.temp_c) AS difference_c
FROM h JOIN p ON h.location_name = p.n AND h.location_region = p.r AND h.location_country = p.c AND h.location_lat = p.lat AND h.location_lon = p.lon
JOIN h o ON o.location_name = p.n2 AND o.location_region = p.r2 AND o.location_country = p.c2 AND o.location_lat = p.lat2
        AND o.location_lon = p.lon2 AND o.hour = h.hour
GROUP BY ALL
"""

_PLACE_READINGS = """
SELECT location_name, location_region, location_country, current_last_updated_epoch AS e, max(current_temp_c) AS t
FROM observations
WHERE location_name IS NOT NULL AND location_region IS NOT NULL AND location_country IS NOT NULL
  AND current_last_updated_epoch IS NOT NULL AND isfinite(current_temp_c)
GROUP BY ALL
"""

HOURLY_TEMPERATURE_SERIES_SQL = f"""
WITH r AS ({_PLACE_READINGS}),
n AS (SELECT *, lead(e) OVER w AS e2, lead(t) OVER w AS t2 FROM r
      WINDOW w AS (PARTITION BY location_name, location_region, location_country ORDER BY e)),
h AS (SELECT *, unnest(generate_series(e // 3600 * 3600 + 3600, e2 - 1, 3600)) AS h FROM n WHERE e2 - e <= 21600)
SELECT location_name, location_region, location_country, make_timestamp(h * 1000000) AS hour,
       t + (t2 - t) * (h - e) / (e2 - e) AS temp_c, e2 - e AS gap_s FROM h
UNION ALL
SELECT location_name, location_region, location_country, make_timestamp(e * 1000000), t, 0 FROM r WHERE e % 3600 = 0
"""

OUTAGES_IN_HEAVY_RAIN_SQL = f"""
WITH g AS ({REPORTING_GAPS_SQL}),
w AS (SELECT DISTINCT location_country AS c, location_region AS r, current_last_updated_epoch AS e FROM observations
      WHERE location_name IS NOT NULL AND current_last_updated_epoch IS NOT NULL
        AND isfinite(current_precip_mm) AND current_precip_mm > 10),
m AS (SELECT *, e - lag(e) OVER (PARTITION BY c, r ORDER BY e) <= 3600 AS goes_on FROM w),
s AS (SELECT *, count(*) FILTER (NOT coalesce(goes_on, false)) OVER (PARTITION BY c, r ORDER BY e) AS n FROM m),
p AS (SELECT c, r, min(e) - 3600 AS a, max(e) AS b FROM s GROUP BY c, r, n)
SELECT location_name, location_region, location_country, gap_start_epoch, gap_end_epoch, a AS rain_start_epoch,
       b AS rain_end_epoch, least(gap_end_epoch, b) - greatest(gap_start_epoch, a) AS shared_s
FROM g JOIN p ON c = location_country AND r = location_region AND a < gap_end_epoch AND b > gap_start_epoch
"""
