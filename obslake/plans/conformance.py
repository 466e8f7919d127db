"""SQL conformance queries: Spark SQL texts over the weather table, each run
the way a submitted text is run -- cleaned, checked as one read-only query,
then executed on the table registered as ``weather``.

Each ``*_SPARK`` constant is the query; each ``*_SQL`` constant is the same
question in DuckDB's dialect, over the ``observations`` view, used as the
reference in tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obslake.operators import questions as QN
from obslake.sources.tables import observations

_DUCK = "WITH weather AS (SELECT * FROM observations)\n"


def _duck(text: str) -> str:
    """``text`` over the ``observations`` view under the name ``weather``."""
    body = text.lstrip()
    if body[:4].upper() == "WITH":
        return "WITH weather AS (SELECT * FROM observations),\n" + body[4:]
    return _DUCK + text


_PLACE_OK = "location_name IS NOT NULL AND location_region IS NOT NULL AND location_country IS NOT NULL"


def run_query_text(spark: SparkSession, tables_dir: str, text: str) -> DataFrame:
    """Check ``text`` with the query-only check, then run it on the table."""
    req = spark.createDataFrame([(0, text)], "request_id bigint, sql_text string")
    outcome = QN.check_sql(spark, req).collect()[0]
    if not outcome["allowed"]:
        raise ValueError(f"refused: {outcome['reason']}")
    return QN.run_checked(spark, outcome["sql"], observations(spark, tables_dir))


SQL_AGGREGATES_SPARK = """
SELECT location_country, count(*) AS n_rows, count(current_temp_c) AS temps,
       sum(current_precip_mm) AS total_precip_mm, min(current_temp_c) AS min_temp_c,
       max(current_temp_c) AS max_temp_c, stddev_samp(current_temp_c) AS sd_temp_c,
       var_pop(current_humidity) AS var_humidity, percentile(current_temp_c, 0.5) AS median_temp_c,
       count(DISTINCT location_name) AS names
FROM weather WHERE location_country IS NOT NULL
GROUP BY location_country HAVING count(*) >= 10
"""
SQL_AGGREGATES_SQL = _duck(SQL_AGGREGATES_SPARK).replace("percentile(", "quantile_cont(")

SQL_DISTINCT_SPARK = f"""
SELECT count(DISTINCT location_country) AS countries,
       count(DISTINCT location_name, location_region, location_country) AS places,
       (SELECT count(*) FROM (SELECT DISTINCT location_name, location_region, location_country,
               current_last_updated_epoch FROM weather WHERE {_PLACE_OK})) AS readings
FROM weather
"""
SQL_DISTINCT_SQL = _duck(SQL_DISTINCT_SPARK).replace(
    "count(DISTINCT location_name, location_region, location_country)",
    "count(DISTINCT (location_name, location_region, location_country)) FILTER "
    "(WHERE location_name IS NOT NULL AND location_region IS NOT NULL AND location_country IS NOT NULL)")

SQL_GROUPING_SETS_SPARK = """
SELECT location_country, location_region, grouping_id(location_country, location_region) AS gid,
       count(*) AS n_rows, max(current_gust_kph) AS max_gust_kph
FROM weather WHERE location_country IS NOT NULL AND location_region IS NOT NULL
GROUP BY GROUPING SETS ((location_country, location_region), (location_country), ())
"""
SQL_GROUPING_SETS_SQL = _duck(SQL_GROUPING_SETS_SPARK).replace("grouping_id(", "grouping(")

SQL_EQUI_JOIN_SPARK = """
WITH a AS (SELECT current_last_updated_epoch AS e, max(current_temp_c) AS t FROM weather
           WHERE location_name = 'Corvale' AND location_region = 'California'
             AND location_country = 'United States of America' AND current_last_updated_epoch IS NOT NULL
           GROUP BY current_last_updated_epoch),
b AS (SELECT current_last_updated_epoch AS e, max(current_temp_c) AS t FROM weather
      WHERE location_name = 'Ashby Wold' AND location_region = 'Greater London'
        AND location_country = 'United Kingdom' AND current_last_updated_epoch IS NOT NULL
      GROUP BY current_last_updated_epoch)
SELECT coalesce(a.e, b.e) AS epoch, a.t AS temp_a_c, b.t AS temp_b_c,
       CASE WHEN a.e IS NULL THEN 'b_only' WHEN b.e IS NULL THEN 'a_only' ELSE 'both' END AS side
FROM a FULL OUTER JOIN b ON a.e = b.e
"""
SQL_EQUI_JOIN_SQL = _duck(SQL_EQUI_JOIN_SPARK)

SQL_SUBQUERIES_SPARK = f"""
WITH pl AS (SELECT DISTINCT location_name, location_region, location_country FROM weather WHERE {_PLACE_OK}),
hot AS (SELECT DISTINCT location_country FROM weather WHERE current_temp_c > 25)
SELECT pl.location_name, pl.location_region, pl.location_country,
       (SELECT max(w.current_temp_c) FROM weather w
         WHERE w.location_name = pl.location_name AND w.location_region = pl.location_region
           AND w.location_country = pl.location_country) AS max_temp_c
FROM pl
WHERE pl.location_country IN (SELECT location_country FROM hot)
  AND EXISTS (SELECT 1 FROM weather r WHERE r.location_name = pl.location_name
                AND r.location_region = pl.location_region AND r.location_country = pl.location_country
                AND r.current_precip_mm > 2)
  AND NOT EXISTS (SELECT 1 FROM weather c WHERE c.location_name = pl.location_name
                    AND c.location_region = pl.location_region AND c.location_country = pl.location_country
                    AND c.current_temp_c < -20)
"""
SQL_SUBQUERIES_SQL = _duck(SQL_SUBQUERIES_SPARK)

SQL_RANGE_JOIN_SPARK = """
WITH a AS (SELECT DISTINCT current_last_updated_epoch AS e, current_temp_c AS t FROM weather
           WHERE location_name = 'Corvale' AND location_region = 'California'
             AND location_country = 'United States of America'
             AND current_last_updated_epoch IS NOT NULL AND current_temp_c IS NOT NULL),
b AS (SELECT current_last_updated_epoch AS e, max(current_temp_c) AS t FROM weather
      WHERE location_name = 'Ashby Wold' AND location_region = 'Greater London'
        AND location_country = 'United Kingdom' AND current_last_updated_epoch IS NOT NULL
      GROUP BY current_last_updated_epoch),
bk AS (SELECT e, t, CAST(floor(e / 1800) AS BIGINT) AS k FROM b
       UNION ALL SELECT e, t, CAST(floor(e / 1800) AS BIGINT) + 1 AS k FROM b)
SELECT a.e AS epoch_a, a.t AS temp_a_c, bk.e AS epoch_b, bk.t AS temp_b_c
FROM a JOIN bk ON CAST(floor(a.e / 1800) AS BIGINT) = bk.k AND bk.e BETWEEN a.e - 1800 AND a.e
"""
SQL_RANGE_JOIN_SQL = _duck(SQL_RANGE_JOIN_SPARK)

SQL_RANKING_SPARK = f"""
WITH m AS (SELECT location_country, location_name, location_region, max(current_temp_c) AS t
           FROM weather WHERE {_PLACE_OK} AND current_temp_c IS NOT NULL
           GROUP BY location_country, location_name, location_region)
SELECT location_country, location_name, location_region, t,
       row_number() OVER (PARTITION BY location_country ORDER BY t DESC, location_name, location_region) AS rn,
       rank() OVER (PARTITION BY location_country ORDER BY t DESC) AS rk,
       dense_rank() OVER (PARTITION BY location_country ORDER BY t DESC) AS drk,
       ntile(4) OVER (PARTITION BY location_country ORDER BY t DESC, location_name, location_region) AS quartile
FROM m
"""
SQL_RANKING_SQL = _duck(SQL_RANKING_SPARK)

SQL_WINDOW_FRAMES_SPARK = f"""
WITH r AS (SELECT location_name, location_region, location_country, current_last_updated_epoch AS e,
                  max(current_temp_c) AS t
           FROM weather WHERE {_PLACE_OK} AND current_last_updated_epoch IS NOT NULL AND current_temp_c IS NOT NULL
           GROUP BY location_name, location_region, location_country, current_last_updated_epoch),
d AS (SELECT *, CAST(floor(e / 86400) AS BIGINT) AS day_no FROM r)
SELECT location_name, location_region, location_country, e, t,
       lag(t) OVER w AS prev_t, lead(t) OVER w AS next_t, first_value(t) OVER w AS first_t_of_day,
       avg(t) OVER (PARTITION BY location_name, location_region, location_country, day_no ORDER BY e
                    ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg_last3,
       max(t) OVER (PARTITION BY location_name, location_region, location_country, day_no ORDER BY e
                    RANGE BETWEEN 3600 PRECEDING AND CURRENT ROW) AS max_last_hour
FROM d
WINDOW w AS (PARTITION BY location_name, location_region, location_country, day_no ORDER BY e)
"""
SQL_WINDOW_FRAMES_SQL = _duck(SQL_WINDOW_FRAMES_SPARK)

SQL_TOP_K_SPARK = f"""
SELECT location_name, location_region, location_country, current_last_updated_epoch,
       max(current_gust_kph) AS gust_kph
FROM weather WHERE {_PLACE_OK} AND current_last_updated_epoch IS NOT NULL AND current_gust_kph IS NOT NULL
GROUP BY location_name, location_region, location_country, current_last_updated_epoch
ORDER BY gust_kph DESC, location_name, location_region, location_country, current_last_updated_epoch
LIMIT 10 OFFSET 5
"""
SQL_TOP_K_SQL = _duck(SQL_TOP_K_SPARK)

SQL_SET_OPS_SPARK = """
SELECT 'intersect' AS op, location_country AS v FROM (
  SELECT location_country FROM weather WHERE current_temp_c > 25
  INTERSECT SELECT location_country FROM weather WHERE current_precip_mm > 5) x
UNION ALL SELECT 'except', location_country FROM (
  SELECT location_country FROM weather WHERE current_humidity > 95
  EXCEPT SELECT location_country FROM weather WHERE current_temp_c < 0) y
UNION ALL SELECT 'union', location_country FROM (
  SELECT location_country FROM weather WHERE current_uv > 9
  UNION SELECT location_country FROM weather WHERE current_gust_kph > 90) z
UNION ALL SELECT 'except_all', location_region FROM (
  SELECT location_region FROM weather WHERE location_country = 'Japan'
  EXCEPT ALL SELECT location_region FROM weather WHERE location_country = 'Japan' AND current_temp_c > 5) w
UNION ALL SELECT 'intersect_all', location_region FROM (
  SELECT location_region FROM weather WHERE location_country = 'India' AND current_temp_c > 25
  INTERSECT ALL SELECT location_region FROM weather WHERE location_country = 'India' AND current_humidity < 40) u
"""
SQL_SET_OPS_SQL = _duck(SQL_SET_OPS_SPARK)

SQL_STRING_MATH_SPARK = """
SELECT DISTINCT location_name, lower(location_name) AS lower_name, upper(substring(location_name, 1, 3)) AS prefix3,
       location_name || ', ' || location_country AS label, trim(current_condition_text) AS condition_text,
       regexp_extract(current_condition_icon, '/(day|night)/', 1) AS daypart,
       abs(location_lon) AS abs_lon, sqrt(abs(location_lat)) AS sqrt_lat, sin(radians(location_lat)) AS sin_lat,
       floor(location_lat) AS lat_floor, ceil(location_lon) AS lon_ceil
FROM weather WHERE location_name IS NOT NULL
"""
SQL_STRING_MATH_SQL = _duck(SQL_STRING_MATH_SPARK)

SQL_DATETIME_SPARK = f"""
SELECT location_name, location_region, location_country, current_last_updated_epoch,
       timestamp_seconds(current_last_updated_epoch) AS reading_ts,
       date_trunc('HOUR', timestamp_seconds(current_last_updated_epoch)) AS reading_hour,
       to_date(timestamp_seconds(current_last_updated_epoch)) AS reading_day,
       from_utc_timestamp(timestamp_seconds(current_last_updated_epoch), location_tz_id) AS local_ts,
       try_to_timestamp(current_last_updated, 'yyyy-MM-dd HH:mm') AS stated_local_ts,
       location_localtime_epoch - current_last_updated_epoch AS age_s
FROM weather WHERE {_PLACE_OK} AND current_last_updated_epoch IS NOT NULL AND location_tz_id IS NOT NULL
"""
SQL_DATETIME_SQL = _DUCK + f"""
SELECT location_name, location_region, location_country, current_last_updated_epoch,
       make_timestamp(current_last_updated_epoch * 1000000) AS reading_ts,
       date_trunc('hour', make_timestamp(current_last_updated_epoch * 1000000)) AS reading_hour,
       CAST(make_timestamp(current_last_updated_epoch * 1000000) AS DATE) AS reading_day,
       timezone(location_tz_id, to_timestamp(current_last_updated_epoch)) AS local_ts,
       try_strptime(current_last_updated, '%Y-%m-%d %H:%M') AS stated_local_ts,
       location_localtime_epoch - current_last_updated_epoch AS age_s
FROM weather WHERE {_PLACE_OK} AND current_last_updated_epoch IS NOT NULL AND location_tz_id IS NOT NULL
"""

SQL_COLLECTIONS_SPARK = """
WITH d AS (SELECT location_country, to_date(timestamp_seconds(current_last_updated_epoch)) AS day,
                  trim(current_condition_text) AS c, current_condition_code AS code
           FROM weather WHERE location_country IS NOT NULL AND current_last_updated_epoch IS NOT NULL
             AND current_condition_text IS NOT NULL AND current_condition_code IS NOT NULL),
g AS (SELECT location_country, day, sort_array(collect_set(c)) AS conditions,
             sort_array(collect_set(code)) AS codes
      FROM d GROUP BY location_country, day)
SELECT location_country, day, conditions, size(codes) AS n_codes, element_at(codes, 1) AS smallest_code,
       get_json_object(to_json(named_struct('first', element_at(conditions, 1))), '$.first') AS first_condition,
       e.code AS each_code
FROM g LATERAL VIEW explode(codes) e AS code
"""
SQL_COLLECTIONS_SQL = _DUCK + """
, d AS (SELECT location_country, CAST(make_timestamp(current_last_updated_epoch * 1000000) AS DATE) AS day,
              trim(current_condition_text) AS c, current_condition_code AS code
       FROM weather WHERE location_country IS NOT NULL AND current_last_updated_epoch IS NOT NULL
         AND current_condition_text IS NOT NULL AND current_condition_code IS NOT NULL),
g AS (SELECT location_country, day, list_sort(list(DISTINCT c)) AS conditions, list_sort(list(DISTINCT code)) AS codes
      FROM d GROUP BY location_country, day)
SELECT location_country, day, conditions, len(codes) AS n_codes, codes[1] AS smallest_code,
       json_extract_string(json_object('first', conditions[1]), '$.first') AS first_condition,
       unnest(codes) AS each_code
FROM g
"""


def _job(text: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return run_query_text(spark, tables_dir, text)
    return job


sql_aggregates = _job(SQL_AGGREGATES_SPARK)
sql_distinct = _job(SQL_DISTINCT_SPARK)
sql_grouping_sets = _job(SQL_GROUPING_SETS_SPARK)
sql_equi_join = _job(SQL_EQUI_JOIN_SPARK)
sql_subqueries = _job(SQL_SUBQUERIES_SPARK)
sql_range_join = _job(SQL_RANGE_JOIN_SPARK)
sql_ranking = _job(SQL_RANKING_SPARK)
sql_window_frames = _job(SQL_WINDOW_FRAMES_SPARK)
sql_top_k = _job(SQL_TOP_K_SPARK)
sql_set_ops = _job(SQL_SET_OPS_SPARK)
sql_string_math = _job(SQL_STRING_MATH_SPARK)
sql_datetime = _job(SQL_DATETIME_SPARK)
sql_collections = _job(SQL_COLLECTIONS_SPARK)
