"""Learn how the US air-quality index follows from fine dust, and estimate it where it was not stored."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obslake.operators.readings import EPOCH, READING, reading_rows

INDEX, DUST = "current_air_quality_us_epa_index", "current_air_quality_pm2_5"
CATEGORIES = 6
#: Dust is counted in steps of a tenth of a microgram; all values from 1000 on share the last one.
_LAST_STEP = 10_000


def _step(dust: Column) -> Column:
    return F.least(F.greatest(F.floor(dust * 10), F.lit(0)), F.lit(_LAST_STEP))


def index_readings(obs: DataFrame) -> DataFrame:
    """Each reading's largest finite dust value and largest index, if any; those without dust are left out."""
    finite = F.when(F.abs(DUST) < float("inf"), F.col(DUST))
    readings = reading_rows(obs).groupBy(*READING).agg(F.max(finite).alias("pm2_5"), F.max(INDEX).alias("us_epa_index"))
    return readings.where(F.col("pm2_5").isNotNull())


def learn_limits(readings: DataFrame, cutoff: int) -> list[int] | None:
    """The dust step at which each next category begins, from the readings before ``cutoff`` that
    have an index; None if there are none.

    A limit is put where the fewest readings lie on its wrong side, in the middle of all such
    places.  Spark counts; at most 60,006 counts come to the driver, however many readings there are.
    """
    known = readings.where((F.col(EPOCH) < cutoff) & F.col("us_epa_index").between(1, CATEGORIES))
    counts = np.zeros((_LAST_STEP + 1, CATEGORIES), dtype=np.int64)
    for r in known.groupBy(_step(F.col("pm2_5")).alias("step"), "us_epa_index").count().collect():
        counts[r.step, r.us_epa_index - 1] = r["count"]
    if not counts.any():
        return None
    limits = []
    for k in range(1, CATEGORIES):
        low, high = counts[:, :k].sum(axis=1), counts[:, k:].sum(axis=1)
        if not high.any():
            limits.append(_LAST_STEP + 1)
            continue
        wrong = np.append(0, np.cumsum(high)) + low.sum() - np.append(0, np.cumsum(low))
        best = np.flatnonzero(wrong == wrong.min())
        limits.append(int(best[len(best) // 2]) if low.any() else 0)
    return [int(x) for x in np.maximum.accumulate(limits)]


def estimate(dust: Column, limits: list[int] | None) -> Column:
    """The category of a dust value, 1 to 6; NULL if nothing was learned or the value isn't finite."""
    if limits is None:
        return F.lit(None).cast("int")
    above = sum(((_step(dust) >= x).cast("int") for x in limits), F.lit(1))
    return F.when(F.abs(dust) < float("inf"), above)


def filled(table: DataFrame, limits: list[int] | None) -> DataFrame:
    """The table with the index estimated in rows that lack it; a stored index stays."""
    return table.withColumn(INDEX, F.coalesce(F.col(INDEX), estimate(F.col(DUST), limits)))
