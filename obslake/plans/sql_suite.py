"""Check the query-only SQL path end to end: fixed Spark SQL texts, one for each feature, whose
answers are compared with those of DataFrame code that counts the same in another way."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.functions.columns import complete_places
from obslake.operators import questions as QN
from obslake.operators.readings import reading_rows
from obslake.operators.sequences import previous_row
from obslake.schema import PLACE, READING_TIME
from obslake.sources.tables import observations

_PLACE = ", ".join(PLACE)
_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in PLACE)

TEXTS = {
    "set_operations": """
        SELECT count(*) AS answer FROM (
          SELECT location_country FROM weather WHERE current_condition_code = 1000 AND location_country IS NOT NULL
          EXCEPT SELECT location_country FROM weather WHERE current_condition_code = 1225)""",
    "grouping_sets": """
        SELECT count(*) AS answer FROM (
          SELECT location_country, location_region, count(*) AS n FROM weather
          GROUP BY GROUPING SETS ((location_country, location_region), (location_country), ()))""",
    "joins": f"""
        WITH places AS (SELECT DISTINCT {_PLACE} FROM weather WHERE {_COMPLETE})
        SELECT count(*) AS answer FROM places a JOIN places b ON a.location_name = b.location_name
          AND (a.location_region < b.location_region
               OR a.location_region = b.location_region AND a.location_country < b.location_country)""",
    "subqueries": """
        SELECT count(*) AS answer FROM weather w WHERE current_humidity =
          (SELECT min(current_humidity) FROM weather c WHERE c.location_country = w.location_country)""",
    "windows": f"""
        WITH readings AS (SELECT DISTINCT {_PLACE}, {READING_TIME} AS e FROM weather WHERE {_COMPLETE} AND {READING_TIME} IS NOT NULL),
        steps AS (SELECT e - lag(e) OVER (PARTITION BY {_PLACE} ORDER BY e) AS step FROM readings)
        SELECT count(*) AS answer FROM steps WHERE step = 900""",
    "strings": "SELECT count(DISTINCT lower(trim(current_condition_text))) AS answer FROM weather",
    "dates": f"SELECT count(DISTINCT to_date(timestamp_seconds({READING_TIME}))) AS answer FROM weather",
    "collections": f"""
        SELECT coalesce(max(size(codes)), 0) AS answer FROM (
          SELECT collect_set(current_condition_code) AS codes FROM weather WHERE {_COMPLETE} GROUP BY {_PLACE})""",
}


def expected_answers(obs: DataFrame) -> dict[str, DataFrame]:
    """The same counts from DataFrame code; one row with ``expected`` for each feature."""
    country, code = F.col("location_country"), F.col("current_condition_code")
    places = complete_places(obs)
    lowest = obs.where(country.isNotNull() & F.col("current_humidity").isNotNull()).groupBy(country, "current_humidity").count()
    seen = obs.where(country.isNotNull()).groupBy(country).agg(F.bool_or(code == 1000).alias("clear"), F.bool_or(code == 1225).alias("snow"))
    levels = [(country, F.col("location_region")), (country, F.lit(None).cast("string")), (F.lit(None).cast("string"), F.lit(None).cast("string"))]
    groups = obs.select(F.explode(F.array(*[F.struct(F.lit(k).alias("level"), c.alias("c"), r.alias("r")) for k, (c, r) in enumerate(levels)])))
    namesakes = places.select(*PLACE).distinct().groupBy("location_name").count()
    steps = previous_row(reading_rows(obs).select(*PLACE, READING_TIME).distinct(), PLACE, READING_TIME, [])
    codes = places.where(code.isNotNull()).select(*PLACE, code).distinct().groupBy(*PLACE).count()
    return {
        "set_operations": seen.agg(F.count_if(F.col("clear") & ~F.coalesce("snow", F.lit(False))).alias("expected")),
        "grouping_sets": groups.distinct().agg(F.count("*").alias("expected")),
        "joins": namesakes.agg(F.sum(F.expr("count * (count - 1) div 2")).alias("expected")),
        "subqueries": lowest.groupBy(country).agg(F.min_by("count", "current_humidity").alias("n")).agg(F.sum("n").alias("expected")),
        "windows": steps.agg(F.count_if(F.col(READING_TIME) - F.col(f"prev_{READING_TIME}") == 900).alias("expected")),
        "strings": obs.select(F.lower(F.btrim("current_condition_text")).alias("t")).dropna().distinct().agg(F.count("*").alias("expected")),
        "dates": obs.select(F.floor(F.col(READING_TIME) / 86400).alias("d")).dropna().distinct().agg(F.count("*").alias("expected")),
        "collections": codes.agg(F.max("count").alias("expected")),
    }


def run_suite(spark: SparkSession, obs: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``feature``, ``answer`` and ``expected`` of each text.  A text that the query-only check
    refuses is an error."""
    requests = spark.createDataFrame(list(texts.items()), "feature string, sql_text string")
    checked = {r.feature: r for r in QN.check_sql(spark, requests).collect()}
    refused = {f: r.reason for f, r in checked.items() if not r.allowed}
    if refused:
        raise ValueError(f"refused: {refused}")
    expected, report = expected_answers(obs), None
    for feature in texts:
        answer = QN.run_checked(spark, checked[feature].sql, obs).select(F.lit(feature).alias("feature"), F.col("answer").cast("long"))
        row = answer.join(expected[feature].select(F.lit(feature).alias("feature"), F.coalesce("expected", F.lit(0)).alias("expected")), "feature")
        report = row if report is None else report.unionByName(row)
    return report


def sql_conformance_suite(spark: SparkSession, tables_dir: str, texts: dict[str, str] = TEXTS) -> DataFrame:
    """The answer of each text; a warning names those that differ from what is expected."""
    rows = run_suite(spark, observations(spark, tables_dir), texts).collect()  # one row for each text
    wrong = [f"{r.feature}: {r.answer}, expected {r.expected}" for r in rows if r.answer != r.expected]
    if wrong:
        warnings.warn("SQL answers differ: " + "; ".join(wrong), stacklevel=2)
    return spark.createDataFrame([(r.feature, r.answer) for r in rows], "feature string, answer long")


SQL_CONFORMANCE_SUITE_SQL = f"""
WITH p AS (SELECT * FROM observations WHERE {_COMPLETE})
SELECT 'set_operations' AS feature, count(*) AS answer FROM (SELECT location_country FROM observations WHERE location_country IS NOT NULL
  GROUP BY 1 HAVING count(*) FILTER (current_condition_code = 1000) > 0 AND count(*) FILTER (current_condition_code = 1225) = 0)
UNION ALL SELECT 'grouping_sets', count(*) FROM (SELECT 1 FROM observations
  GROUP BY GROUPING SETS ((location_country, location_region), (location_country), ()))
UNION ALL SELECT 'joins', coalesce(sum(n * (n - 1) // 2), 0)::BIGINT FROM (SELECT count(DISTINCT (location_region, location_country)) AS n FROM p GROUP BY location_name)
UNION ALL SELECT 'subqueries', count(*) FROM (SELECT current_humidity AS h, min(current_humidity) OVER (PARTITION BY location_country) AS m
  FROM observations WHERE location_country IS NOT NULL) WHERE h = m
UNION ALL SELECT 'windows', count(*) FROM (SELECT e - lag(e) OVER (PARTITION BY {_PLACE} ORDER BY e) AS s
  FROM (SELECT DISTINCT {_PLACE}, {READING_TIME} AS e FROM p WHERE {READING_TIME} IS NOT NULL)) WHERE s = 900
UNION ALL SELECT 'strings', count(DISTINCT lower(trim(current_condition_text))) FROM observations
UNION ALL SELECT 'dates', count(DISTINCT {READING_TIME} // 86400) FROM observations
UNION ALL SELECT 'collections', coalesce(max(n), 0) FROM (SELECT count(DISTINCT current_condition_code) AS n FROM p GROUP BY {_PLACE})
"""
