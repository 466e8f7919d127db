"""Reference SQL (DuckDB dialect) for the reply and topic operators.

Typed fields are read by JSON path with the JSON type checked, so a text
where a number belongs, or a fraction where an integer belongs, gives NULL.
The air-quality index keys are read under both of their spellings.
"""

from __future__ import annotations

from pyspark.sql import types as T

from obslake.schema import READING_SCHEMA, REPLY_SCHEMA, TABLE_SCHEMA

_NUMBER = "('BIGINT', 'UBIGINT', 'DOUBLE')"
_INTEGER = "('BIGINT', 'UBIGINT')"


def typed(doc: str, paths: list[str], kind: T.DataType) -> str:
    """A typed read of the first present path of ``paths`` in JSON text ``doc``."""
    x = "coalesce(" + ", ".join(f"json_extract({doc}, '{p}')" for p in paths) + ")" if len(paths) > 1 \
        else f"json_extract({doc}, '{paths[0]}')"
    if isinstance(kind, T.StringType):
        return f"json_extract_string({x}, '$')"
    if isinstance(kind, T.DoubleType):
        return f"CASE WHEN json_type({x}) IN {_NUMBER} THEN CAST({x} AS DOUBLE) END"
    lo, hi = (-2147483648, 2147483647) if isinstance(kind, T.IntegerType) else (-9223372036854775808,
                                                                              9223372036854775807)
    cast = "INTEGER" if isinstance(kind, T.IntegerType) else "BIGINT"
    return (f"CASE WHEN json_type({x}) IN {_INTEGER} AND CAST({x} AS HUGEINT) BETWEEN {lo} AND {hi} "
            f"THEN CAST({x} AS {cast}) END")


def _nested_paths() -> list[tuple[str, list[str], T.DataType]]:
    """(column, JSON paths in a nested reply, type) for the 47 reading columns."""
    out = []

    def walk(st: T.StructType, path: list[str]):
        for f in st.fields:
            if isinstance(f.dataType, T.StructType):
                walk(f.dataType, path + [f.name])
            else:
                keys = [f.name] + ([f.name.replace("_", "-")] if f.name.endswith("_index") else [])
                paths = ["$." + ".".join(f'"{k}"' for k in path + [leaf]) for leaf in keys]
                out.append(("_".join(path + [f.name]), paths, f.dataType))
    walk(REPLY_SCHEMA, [])
    return out


def _flat_paths(schema: T.StructType) -> list[tuple[str, list[str], T.DataType]]:
    """(column, JSON paths in a flat record, type); index keys in both spellings."""
    out = []
    for f in schema.fields:
        keys = [f.name] + ([f.name.replace("us_epa_index", "us-epa-index").replace("gb_defra_index", "gb-defra-index")]
                           if f.name.endswith("_index") else [])
        out.append((f.name, [f'$."{k}"' for k in keys], f.dataType))
    return out


_REPLY_COLUMNS = ",\n  ".join(f"{typed('body', p, k)} AS {c}" for c, p, k in _nested_paths())
assert [c for c, _, _ in _nested_paths()] == READING_SCHEMA.fieldNames()

CLASSIFIED_REPLIES = """
WITH s AS (SELECT *, coalesce(json_valid(body), false) AS is_json FROM api_responses),
t AS (SELECT *, CASE WHEN is_json THEN json_type(body) END AS jt FROM s),
u AS (SELECT *, CASE WHEN jt = 'OBJECT' THEN json_keys(body) END AS ks,
             CASE WHEN jt = 'OBJECT' THEN json_extract_string(body, '$.location.name') END AS nm,
             CASE WHEN is_json THEN TRY_CAST(json_extract(body, '$.error.code') AS INTEGER) END AS code
      FROM t),
r AS (
  SELECT *,
    CASE WHEN status IS NULL THEN 'no_reply'
         WHEN status <> 200 THEN 'http_error'
         WHEN body IS NULL OR regexp_matches(body, '^\\s*$') THEN 'empty_body'
         WHEN NOT is_json THEN 'not_json'
         WHEN jt <> 'OBJECT' THEN 'not_object'
         WHEN list_contains(ks, 'error') THEN 'api_error'
         WHEN coalesce(nm, '') = '' THEN 'no_location'
    END AS reason
  FROM u)
SELECT *, reason IS NULL AS good,
       CASE WHEN reason IN ('http_error', 'api_error') THEN code END AS error_code
FROM r
"""

CLASSIFY_REPLY_FAILURES_SQL = f"""
WITH c AS ({CLASSIFIED_REPLIES})
SELECT response_id, good, reason, error_code FROM c
"""

FLATTEN_REPLIES_SQL = f"""
WITH c AS ({CLASSIFIED_REPLIES})
SELECT response_id,
  {_REPLY_COLUMNS}
FROM c
WHERE status = 200 AND jt = 'OBJECT' AND NOT coalesce(list_contains(ks, 'error'), false)
"""

REDACT_API_KEYS_SQL = """
SELECT response_id, regexp_replace(error, '([?&]key=)[^&\\s"'')]*', '\\1***', 'g') AS error_redacted
FROM api_responses WHERE error IS NOT NULL
"""

REQUEST_URLS_SQL = """
WITH p AS (SELECT place_id, regexp_replace(query, '^\\s+|\\s+$', '', 'g') AS q0 FROM places
           WHERE enabled AND query IS NOT NULL AND NOT regexp_matches(query, '^\\s*$'))
SELECT place_id, replace(url_encode(q0), '%20', '+') AS q,
       'http://api.wx-feed.test/v1/current.json?q=' || replace(url_encode(q0), '%20', '+') || '&aqi=yes' AS url
FROM p
"""

API_ERROR_SUMMARY_SQL = f"""
WITH c AS ({CLASSIFIED_REPLIES})
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, coalesce(reason, 'ok') AS reason,
       count(*) AS fetches, avg(elapsed_ms) AS mean_elapsed_ms, count(DISTINCT place_id) AS places
FROM c GROUP BY ALL
"""

PLACES_WITHOUT_GOOD_REPLY_SQL = f"""
WITH c AS ({CLASSIFIED_REPLIES}),
per AS (SELECT place_id, count(*) AS attempts, bool_or(good) AS any_good FROM c GROUP BY place_id),
last AS (SELECT place_id, status FROM (
  SELECT place_id, status, row_number() OVER (PARTITION BY place_id ORDER BY requested_at DESC, response_id DESC) AS rn
  FROM c) WHERE rn = 1)
SELECT p.place_id, p.query, coalesce(per.attempts, 0) AS attempts, last.status AS last_status
FROM places p LEFT JOIN per USING (place_id) LEFT JOIN last USING (place_id)
WHERE p.enabled AND NOT coalesce(per.any_good, false)
"""

ASOF_TABLE_READING_FOR_REPLIES_SQL = f"""
WITH f AS ({FLATTEN_REPLIES_SQL}),
r AS (SELECT * FROM f WHERE location_name IS NOT NULL AND location_region IS NOT NULL
        AND location_country IS NOT NULL AND current_last_updated_epoch IS NOT NULL),
t AS (SELECT location_name, location_region, location_country, current_last_updated_epoch AS e,
             max(current_temp_c) AS tt
      FROM observations
      WHERE location_name IS NOT NULL AND location_region IS NOT NULL AND location_country IS NOT NULL
        AND current_last_updated_epoch IS NOT NULL
      GROUP BY ALL)
SELECT r.response_id, r.current_last_updated_epoch, t.e AS table_epoch, t.tt AS table_temp_c,
       r.current_temp_c AS reply_temp_c
FROM r ASOF LEFT JOIN t
  ON r.location_name = t.location_name AND r.location_region = t.location_region
 AND r.location_country = t.location_country AND r.current_last_updated_epoch >= t.e
"""

# ------------------------------------------------------------------ topic

_RECORD_COLUMNS = ",\n  ".join(f"{typed('txt', p, k)} AS {c}" for c, p, k in _flat_paths(TABLE_SCHEMA))

PARSED_RECORDS = f"""
WITH rec AS (SELECT DISTINCT ON (partition, "offset") key, value, topic, partition, "offset",
                    "timestamp" AS record_time
             FROM topic_messages WHERE topic = 'weather'),
d AS (SELECT *, try(decode(value)) AS txt FROM rec),
v AS (SELECT *, CASE WHEN txt IS NOT NULL THEN coalesce(json_valid(txt), false) ELSE false END AS ok FROM d),
o AS (SELECT *, CASE WHEN ok THEN json_type(txt) END AS jt FROM v),
p AS (SELECT *, {_RECORD_COLUMNS},
        CASE WHEN jt = 'OBJECT' THEN json_keys(txt) END AS ks
      FROM (SELECT * REPLACE (CASE WHEN jt = 'OBJECT' THEN txt END AS txt) FROM o))
SELECT *,
  txt IS NOT NULL AND location_name IS NOT NULL AND current_last_updated_epoch IS NOT NULL AS good,
  CASE WHEN value IS NULL THEN 'null_value'
       WHEN octet_length(value) = 0 THEN 'empty_value'
       WHEN try(decode(value)) IS NULL THEN 'invalid_utf8'
       WHEN NOT ok THEN 'not_json'
       WHEN jt <> 'OBJECT' THEN 'not_object'
       WHEN list_contains(ks, 'error_code') THEN 'error_record'
       ELSE 'missing_required' END AS reason
FROM p
"""

_TABLE_COLUMN_LIST = ", ".join(f'"{c}"' for c in TABLE_SCHEMA.fieldNames())

INGEST_TOPIC_TO_TABLE_SQL = f"""
WITH p AS ({PARSED_RECORDS})
SELECT {_TABLE_COLUMN_LIST}, partition, "offset" FROM p WHERE good
"""

QUARANTINE_FAILED_MESSAGES_SQL = f"""
WITH p AS ({PARSED_RECORDS})
SELECT partition, "offset", reason, value AS raw FROM p WHERE NOT good
"""

DELIVERY_REPORT_SQL = """
SELECT topic, partition, count(DISTINCT "offset") AS records, min("offset") AS min_offset,
       max("offset") AS max_offset, max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS gaps,
       timezone('UTC', min("timestamp")) AS first_time, timezone('UTC', max("timestamp")) AS last_time
FROM topic_messages GROUP BY topic, partition
"""

SCHEMA_DRIFT_KEYS_SQL = f"""
WITH rec AS (SELECT DISTINCT ON (partition, "offset") * FROM topic_messages WHERE topic = 'weather'),
d AS (SELECT try(decode(value)) AS txt FROM rec),
o AS (SELECT txt FROM d WHERE txt IS NOT NULL AND coalesce(json_valid(txt), false) AND json_type(txt) = 'OBJECT'),
n AS (SELECT row_number() OVER () AS rid, txt FROM o),
k AS (SELECT DISTINCT rid, json_key FROM (SELECT rid, unnest(json_keys(txt)) AS json_key FROM n))
SELECT json_key, count(*) AS records,
  CASE WHEN list_contains([{", ".join(f"'{c}'" for c in TABLE_SCHEMA.fieldNames())}], json_key) THEN 'exact'
       WHEN list_contains([{", ".join(f"'{c}'" for c in TABLE_SCHEMA.fieldNames())}], replace(json_key, '-', '_')) THEN 'normalised'
       ELSE 'unknown' END AS match
FROM k GROUP BY json_key
"""

NEW_PLACES_IN_STREAM_SQL = f"""
WITH g AS ({INGEST_TOPIC_TO_TABLE_SQL})
SELECT location_name, location_region, location_country, count(DISTINCT (partition, "offset")) AS records
FROM g
WHERE location_name IS NOT NULL AND location_region IS NOT NULL AND location_country IS NOT NULL
  AND (location_name, location_region, location_country) NOT IN (
    SELECT (location_name, location_region, location_country) FROM observations
    WHERE location_name IS NOT NULL AND location_region IS NOT NULL AND location_country IS NOT NULL)
GROUP BY ALL
"""

LATE_MESSAGES_REPORT_SQL = f"""
WITH g AS (SELECT * FROM ({PARSED_RECORDS}) WHERE good),
w AS (SELECT partition, "offset", location_name,
             CAST(floor(epoch_us(record_time) / 1000000.0) AS BIGINT) - current_last_updated_epoch AS lag_s,
             record_time < max(record_time) OVER (PARTITION BY partition ORDER BY "offset"
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ooo
      FROM g)
SELECT partition, "offset", location_name, lag_s, lag_s > 3600 AS stale, coalesce(ooo, false) AS out_of_order
FROM w WHERE lag_s > 3600 OR coalesce(ooo, false)
"""

STREAM_HOURLY_STATS_SQL = f"""
WITH g AS ({INGEST_TOPIC_TO_TABLE_SQL})
SELECT location_name, location_region, location_country,
       make_timestamp((current_last_updated_epoch - current_last_updated_epoch % 3600) * 1000000) AS window_start,
       make_timestamp((current_last_updated_epoch - current_last_updated_epoch % 3600 + 3600) * 1000000) AS window_end,
       count(*) AS records, count(DISTINCT current_last_updated_epoch) AS readings,
       avg(current_temp_c) AS mean_temp_c, max(current_gust_kph) AS max_gust_kph
FROM g
WHERE location_name IS NOT NULL AND location_region IS NOT NULL AND location_country IS NOT NULL
GROUP BY ALL
"""

UPSERT_CURRENT_CONDITIONS_SQL = f"""
WITH g AS ({INGEST_TOPIC_TO_TABLE_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY location_name, location_region, location_country
        ORDER BY current_last_updated_epoch DESC, location_localtime_epoch DESC, partition DESC, "offset" DESC) AS rn
      FROM g WHERE location_name IS NOT NULL AND location_region IS NOT NULL AND location_country IS NOT NULL)
SELECT location_name, location_region, location_country, current_last_updated_epoch,
       location_localtime_epoch AS polled_epoch, current_temp_c AS temp_c,
       current_condition_text AS condition_text, current_gust_kph AS gust_kph, partition, "offset"
FROM r WHERE rn = 1
"""


def _third_bound(cmp: str) -> str:
    return f"""
WITH t AS (SELECT partition, "offset", ntile(3) OVER (PARTITION BY partition ORDER BY "offset") AS delivery
           FROM topic_messages WHERE topic = 'weather'),
b AS (SELECT partition, max("offset") AS end1 FROM t WHERE delivery = 1 GROUP BY partition),
g AS ({INGEST_TOPIC_TO_TABLE_SQL})
SELECT g.* FROM g JOIN b USING (partition) WHERE g."offset" {cmp} b.end1
"""


INGEST_FROM_LATEST_SQL = _third_bound(">")
INGEST_READ_AS_OF_BATCH_SQL = f"""
WITH r AS ({_third_bound("<=")})
SELECT *, CAST(0 AS BIGINT) AS batch_id FROM r
"""

_IDENT = ["location_name", "location_region", "location_country", "location_localtime_epoch"]

BACKFILL_TABLE_FROM_REPLIES_SQL = f"""
WITH f AS ({FLATTEN_REPLIES_SQL}),
s AS (SELECT response_id, strftime(timezone('UTC', requested_at), '%Y-%m-%d %H:%M:%S') AS stamp FROM api_responses),
c AS (SELECT f.*, s.stamp AS "timestamp" FROM f JOIN s USING (response_id)
      WHERE {" AND ".join(f"f.{c} IS NOT NULL" for c in _IDENT)}),
m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {", ".join(_IDENT)} ORDER BY response_id) AS rn
                     FROM c) WHERE rn = 1),
n AS (SELECT * FROM m WHERE NOT EXISTS (
        SELECT 1 FROM observations o WHERE {" AND ".join(f"o.{c} = m.{c}" for c in _IDENT)}))
SELECT {_TABLE_COLUMN_LIST} FROM observations
UNION ALL
SELECT {_TABLE_COLUMN_LIST} FROM n
"""

REPLIES_TO_NAMED_TABLE_SQL = f"""
WITH f AS ({FLATTEN_REPLIES_SQL}),
s AS (SELECT response_id, strftime(timezone('UTC', requested_at), '%Y-%m-%d %H:%M:%S') AS "timestamp" FROM api_responses)
SELECT {_TABLE_COLUMN_LIST} FROM f JOIN s USING (response_id)
WHERE location_name <> '' AND current_last_updated_epoch IS NOT NULL
"""

PUBLISH_CHECKED_DAYS_SQL = f"""
WITH p AS ({PARSED_RECORDS}),
d AS (SELECT CAST(timezone('UTC', record_time) AS DATE) AS day, count(*) AS records,
             count(*) FILTER (NOT good) AS rejected
      FROM p GROUP BY 1)
SELECT day, records, rejected, 100 * rejected <= 3 * records AS published,
       CAST(sum(CASE WHEN 100 * rejected <= 3 * records THEN records - rejected ELSE 0 END) OVER (ORDER BY day) AS BIGINT) AS visible_rows
FROM d
"""

STREAM_RAIN_ALERTS_SQL = f"""
WITH g AS ({INGEST_TOPIC_TO_TABLE_SQL}),
r AS (SELECT location_name, location_region, location_country, current_last_updated_epoch AS e, max(current_precip_mm) AS mm
      FROM g WHERE location_name IS NOT NULL AND location_region IS NOT NULL AND location_country IS NOT NULL
        AND isfinite(current_precip_mm) GROUP BY ALL),
n AS (SELECT *, lead(e) OVER p AS next_e, row_number() OVER p - row_number() OVER (
        PARTITION BY location_name, location_region, location_country, mm > 10 ORDER BY e) AS run
      FROM r WINDOW p AS (PARTITION BY location_name, location_region, location_country ORDER BY e))
SELECT location_name, location_region, location_country, min(e) AS opened_epoch, max(e) AS last_heavy_epoch,
       list(next_e ORDER BY e)[-1] AS closed_epoch, count(*) AS readings, max(mm) AS peak_mm
FROM n WHERE mm > 10 GROUP BY location_name, location_region, location_country, run
"""

_FIRST_LANDED = """
SELECT DISTINCT ON (partition, "offset") *
FROM topic_landings WHERE topic = 'weather' ORDER BY partition, "offset", landing, landing_id
"""
LANDED_RECORDS = f"""
SELECT l.landing, p.* FROM ({PARSED_RECORDS.replace("topic_messages", f"({_FIRST_LANDED})")}) p
JOIN ({_FIRST_LANDED}) l ON l.partition = p.partition AND l."offset" = p."offset"
WHERE good
"""

STREAM_LATE_ROWS_KEPT_SQL = f"""
WITH g AS ({LANDED_RECORDS}),
m AS (SELECT landing, max(max(current_last_updated_epoch)) OVER (ORDER BY landing ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM g GROUP BY landing)
SELECT partition, "offset", landing, location_name, current_last_updated_epoch,
       CASE WHEN before IS NOT NULL THEN greatest(before - current_last_updated_epoch, 0) END AS late_s
FROM g JOIN m USING (landing)
"""

CURRENT_CONDITIONS_CHANGES_SQL = f"""
WITH g AS (SELECT *, (coalesce(current_last_updated_epoch, -1), coalesce(location_localtime_epoch, -1), partition, "offset") AS rank
           FROM ({LANDED_RECORDS})
           WHERE location_name IS NOT NULL AND location_region IS NOT NULL AND location_country IS NOT NULL),
best AS (SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY location_name, location_region, location_country, landing ORDER BY rank DESC) = 1),
won AS (SELECT *, max(rank) OVER (PARTITION BY location_name, location_region, location_country ORDER BY landing
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM best
        QUALIFY before IS NULL OR rank > before)
SELECT location_name, location_region, location_country, landing, CASE WHEN before IS NULL THEN 'insert' ELSE 'update' END AS change,
       partition, "offset", current_last_updated_epoch, current_temp_c AS temp_c,
       lag(partition) OVER w AS old_partition, lag("offset") OVER w AS old_offset,
       lag(current_last_updated_epoch) OVER w AS old_epoch, lag(current_temp_c) OVER w AS old_temp_c
FROM won WINDOW w AS (PARTITION BY location_name, location_region, location_country ORDER BY landing)
"""

LIVE_EXAMPLE_ANSWERS_SQL = f"""
WITH g AS MATERIALIZED (SELECT r.*, epoch(t.sent)::BIGINT AS sent FROM ({LANDED_RECORDS}) r
           JOIN (SELECT partition, "offset", date_trunc('second', min(timestamp)) AS sent FROM ({_FIRST_LANDED}) GROUP BY ALL) t
           ON t.partition = r.partition AND t."offset" = r."offset"),
n AS (SELECT landing, max(max(sent)) OVER (ORDER BY landing) AS now FROM g GROUP BY landing),
r AS (SELECT n.landing, n.now, g.* EXCLUDE (landing, sent), current_last_updated_epoch AS e FROM n JOIN g ON g.landing <= n.landing),
a AS (SELECT landing, now, 'avg_temp_by_country' AS question, location_country AS subject, avg(current_temp_c) AS value
      FROM r WHERE e > now - 86400 AND e <= now AND location_country IS NOT NULL GROUP BY ALL
      UNION ALL
      SELECT landing, now, 'heavy_rain_locations', location_name, max(current_precip_mm)
      FROM r WHERE e > now - 3600 AND e <= now AND current_precip_mm > 10 AND location_name IS NOT NULL GROUP BY ALL
      UNION ALL
      SELECT landing, now, 'max_gust_yesterday', 'California', max(current_gust_kph) FILTER (
          location_region = 'California' AND CAST(timezone(location_tz_id, to_timestamp(e)) AS DATE)
          = CAST(timezone(location_tz_id, to_timestamp(now)) AS DATE) - 1)
      FROM r GROUP BY landing, now)
SELECT landing, question, subject, timezone('UTC', to_timestamp(now)) AS as_of, value FROM a
"""
