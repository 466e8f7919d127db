"""Answers to standing questions, brought up to date after each landing.

The time of an answer is that of the latest record sent so far, so it doesn't depend on when
the job runs.  Earlier answers stay as they were.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.functions.columns import epoch_ts
from obslake.operators import readings as R
from obslake.sources.tables import path_exists
from obslake.streaming import landings

ANSWERS = "question string, subject string, as_of timestamp, value double, landing int"


def answer_all(rows: DataFrame, as_of: int, region: str = "California") -> DataFrame:
    """Mean temperature by country, places with heavy rain, and yesterday's highest gust of a region."""
    found = [("avg_temp_by_country", R.avg_temp_by_country(rows, as_of), F.col("location_country"), "avg_temp_c"),
             ("heavy_rain_locations", R.heavy_rain_locations(rows, as_of), F.col("location_name"), "max_precip_mm"),
             ("max_gust_yesterday", R.max_gust_yesterday(rows, as_of, region), F.lit(region), "max_gust_kph")]
    parts = [d.select(F.lit(name).alias("question"), subject.alias("subject"), epoch_ts(F.lit(as_of)).alias("as_of"), F.col(value).alias("value"))
             for name, d, subject, value in found]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def read_answers(spark: SparkSession, root: str) -> DataFrame:
    folder = os.path.join(root, "answers")
    return spark.read.schema(ANSWERS).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], ANSWERS)


def run(spark: SparkSession, source: DataFrame, root: str, region: str = "California") -> DataFrame:
    """Take in all landings that the stream has; returns the answers after each landing that added rows.

    Each question looks back two days at most, and its time limits reach the scan.
    """
    paths = landings.IngestPaths(root)

    def answer(landing: int) -> None:
        sent = landings.read_landing(spark, paths, landing).agg(F.unix_seconds(F.max("event_time"))).first()[0]
        if sent is None:
            return
        past = read_answers(spark, root).where(F.col("landing") < landing).agg(F.unix_seconds(F.max("as_of"))).first()[0]
        rows = landings.read_landings(spark, paths, landing)
        answers = answer_all(rows, sent if past is None else max(sent, past), region)
        answers.coalesce(1).write.mode("overwrite").parquet(os.path.join(root, "answers", f"landing={landing}"))

    landings.run(spark, source, root, after=answer)
    return read_answers(spark, root)
