"""Temperatures over time: an hourly series, and a forecast learned from the history."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obslake.functions.columns import epoch_ts
from obslake.operators.readings import EPOCH, READING, reading_max, reading_rows
from obslake.operators.sequences import previous_row
from obslake.schema import PLACE

HOUR = 3600
#: 2026-04-08 00:00 UTC.
DEFAULT_CUTOFF = 1775606400
_DAY, _WEEK = 86400, 7 * 86400


def _finite(obs: DataFrame, column: str) -> DataFrame:
    return obs.where(F.abs(column) < float("inf"))


def hourly_temperature_series(obs: DataFrame, longest_gap_s: int = 6 * HOUR) -> DataFrame:
    """The temperature of each place at each whole UTC hour, on the straight line between the
    readings on both sides if they are at most ``longest_gap_s`` apart."""
    readings = reading_max(_finite(obs, "current_temp_c"), "current_temp_c", "t")
    d = previous_row(readings, PLACE, EPOCH, ["t"]).withColumnRenamed(f"prev_{EPOCH}", "before")
    gap = F.col(EPOCH) - F.col("before")
    first, last = (F.floor(F.col("before") / HOUR) + 1) * HOUR, F.ceil(F.col(EPOCH) / HOUR) * HOUR - HOUR
    between = F.when((gap <= longest_gap_s) & (first <= last), F.sequence(first, last, F.lit(HOUR).cast("long")))
    on_the_hour = F.when(F.col(EPOCH) % HOUR == 0, F.array(EPOCH))
    nothing = F.array().cast("array<bigint>")
    d = d.withColumn("h", F.explode(F.concat(F.coalesce(between, nothing), F.coalesce(on_the_hour, nothing))))
    exact = F.col("h") == F.col(EPOCH)
    line = F.col("prev_t") + (F.col("t") - F.col("prev_t")) * (F.col("h") - F.col("before")) / gap
    return d.select(*PLACE, epoch_ts("h").alias("hour"), F.when(exact, F.col("t")).otherwise(line).alias("temp_c"),
                    F.when(exact, F.lit(0).cast("long")).otherwise(gap).alias("gap_s"))


# ---------------------------------------------------------------- forecast

def _local_shape(cutoff: int) -> list[Column]:
    """What a place's own temperature may follow: a level, a trend, and two daily waves."""
    turn = 2 * np.pi * (F.pmod(F.col(EPOCH), F.lit(_DAY)) / _DAY + F.coalesce("lon", F.lit(0.0)) / 360)
    return [F.lit(1.0), (F.col(EPOCH) - cutoff) / (30.0 * _DAY), F.cos(turn), F.sin(turn), F.cos(2 * turn), F.sin(2 * turn)]


def _general_shape(cutoff: int) -> list[Column]:
    """What all places share: the same, and how far they are from the equator."""
    north = F.coalesce(F.col("lat"), F.lit(0.0)) / 90
    return [*_local_shape(cutoff), north, north * north]


def _sums(x: list[Column], y: Column, weight: Column) -> list[Column]:
    """The sums from which a least-squares fit of ``y`` on ``x`` follows."""
    products = [F.sum(weight * a * b) for a, b in combinations_with_replacement(x, 2)]
    return [F.array(*products).alias("xx"), F.array(*[F.sum(weight * a * y) for a in x]).alias("xy")]


def solve(xx: np.ndarray, xy: np.ndarray, ridge: float) -> np.ndarray:
    """The coefficients of each row of sums; ``ridge`` draws them to zero."""
    k = xy.shape[1]
    whole = np.zeros((len(xx), k, k))
    for column, (a, b) in enumerate(combinations_with_replacement(range(k), 2)):
        whole[:, a, b] = whole[:, b, a] = xx[:, column]
    return np.linalg.solve(whole + ridge * np.eye(k), xy[:, :, None])[:, :, 0]


def _dot(x: list[Column], coefficients: Column | np.ndarray) -> Column:
    return sum((a * (F.lit(float(coefficients[i])) if isinstance(coefficients, np.ndarray) else coefficients[i]) for i, a in enumerate(x)), F.lit(0.0))


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        xx, xy = (np.array(batch[c].to_pylist(), float).reshape(len(batch), -1) for c in ("xx", "xy"))
        own = solve(xx, xy, ridge=2.0).tolist() if len(batch) else []
        yield pa.record_batch([*[batch[c] for c in PLACE], pa.array(own, pa.list_(pa.float64()))], names=[*PLACE, "own"])


def forecast_temperature(obs: DataFrame, cutoff: int = DEFAULT_CUTOFF, half_life_days: float = 10.0) -> DataFrame:
    """A forecast beside each reading of the week after ``cutoff``, learned from those before.

    First one fit over all places by time and latitude, then one for each place on what that
    leaves, in which older readings count less.  Both follow from sums that Spark adds up, so
    only a few numbers for each place are solved.  A place with little history stays near the
    general fit, and one without any has just that.
    """
    rows = reading_rows(_finite(obs, "current_temp_c")).where(F.col(EPOCH) < cutoff + _WEEK)
    readings = rows.groupBy(*READING).agg(F.max("current_temp_c").alias("temp_c"), *[
        F.max(F.when(F.abs(f"location_{c}") <= 180, F.col(f"location_{c}"))).alias(c) for c in ("lat", "lon")])
    past, coming = readings.where(F.col(EPOCH) < cutoff), readings.where(F.col(EPOCH) >= cutoff)
    weight = F.pow(F.lit(0.5), (F.lit(cutoff) - F.col(EPOCH)) / (half_life_days * _DAY))
    local, general = _local_shape(cutoff), _general_shape(cutoff)

    sums = past.agg(*_sums(general, F.col("temp_c"), weight)).first()
    shared = np.zeros(len(general))
    if sums["xx"][0]:
        shared = solve(np.array([sums["xx"]]), np.array([sums["xy"]]), ridge=1e-3 * sums["xx"][0])[0]
    left = F.col("temp_c") - _dot(general, shared)
    places = past.groupBy(*PLACE).agg(*_sums(local, left, weight))
    own = places.mapInArrow(_solved, f"{', '.join(f'{c} string' for c in PLACE)}, own array<double>")
    d = coming.join(own, PLACE, "left")
    forecast = _dot(general, shared) + F.coalesce(_dot(local, F.col("own")), F.lit(0.0))
    return d.select(*READING, "temp_c", forecast.alias("forecast_c"))
