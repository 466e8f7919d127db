"""Rain alerts, live from the topic.

Spark keeps, for each place, its readings so far: their times and the most rain that any of
their records told.  An alert is a run of heavy readings with no other reading between.  A
late record can extend a run, split it in two or join two, so after each micro-batch the
runs of the places that it touched are compared with those before, and every difference
goes to a log of changes: an alert as it now is, or one that is gone.  The alerts at any
time are the last changes.  A place gets one reading in a quarter of an hour, so its
readings stay small, some half a megabyte a year, however often each is polled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from obslake.functions.columns import complete_places
from obslake.operators.topic import good_rows, parse_records
from obslake.schema import DEFAULT_TOPIC, PLACE, READING_TIME
from obslake.session import configure

_ALERT = ["opened_epoch", "last_heavy_epoch", "closed_epoch", "readings", "peak_mm"]
ALERT = "opened_epoch long, last_heavy_epoch long, closed_epoch long, readings long, peak_mm double"
CHANGE = f"{', '.join(f'{c} string' for c in PLACE)}, {ALERT}, gone boolean"
_LOG = f"{CHANGE}, batch_id long"


def merge_readings(times: np.ndarray, rain: np.ndarray, more_times: np.ndarray, more_rain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Readings in order of time, each with its most rain."""
    times, of = np.unique(np.r_[times, more_times], return_inverse=True)
    most = np.full(len(times), -np.inf)
    np.maximum.at(most, of, np.r_[rain, more_rain])
    return times, most


def alerts_of(times: np.ndarray, rain: np.ndarray, heavy_mm: float) -> dict[int, tuple]:
    """The alerts of one place by their opening time."""
    edge = np.diff(np.r_[False, rain > heavy_mm, False].astype(np.int8))
    runs = zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1), strict=True)
    return {int(times[a]): (int(times[a]), int(times[b - 1]), int(times[b]) if b < len(times) else None, int(b - a), float(rain[a:b].max())) for a, b in runs}


def _changes(heavy_mm: float):
    def update(place: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        times, rain = (np.frombuffer(x, t) for x, t in zip(state.get, (np.int64, np.float64), strict=True)) if state.exists else (np.zeros(0, np.int64), np.zeros(0))
        before = alerts_of(times, rain, heavy_mm)
        for frame in frames:
            times, rain = merge_readings(times, rain, frame["epoch"].to_numpy(), frame["rain"].to_numpy())
        state.update((times.tobytes(), rain.tobytes()))
        after = alerts_of(times, rain, heavy_mm)
        rows = [(*place, *alert, False) for opened, alert in after.items() if before.get(opened) != alert]
        rows += [(*place, *alert, True) for opened, alert in before.items() if opened not in after]
        out = pd.DataFrame(rows, columns=[*PLACE, *_ALERT, "gone"])
        yield out.astype({"closed_epoch": "Int64"})

    return update


def start(spark: SparkSession, source: DataFrame, root: str, topic: str = DEFAULT_TOPIC, heavy_mm: float = 10.0,
          available_now: bool = True) -> StreamingQuery:
    """Start the alerts of a stream of topic records; after a stop the same call goes on.

    Heavy is more than ``heavy_mm``.  Readings without a finite amount of rain are skipped,
    and records count at their reading time, however late they come.
    """
    configure(spark)
    rows = complete_places(good_rows(parse_records(source.where(F.col("topic") == topic)), extra=[], columns=[*PLACE, READING_TIME, "current_precip_mm"]))
    rain = F.col("current_precip_mm")
    rows = rows.where(F.abs(rain) < float("inf")).select(*PLACE, F.col(READING_TIME).alias("epoch"), rain.alias("rain"))
    changes = rows.groupBy(*PLACE).applyInPandasWithState(_changes(heavy_mm), CHANGE, "times binary, rain binary", "update", GroupStateTimeout.NoTimeout)

    def log(batch: DataFrame, batch_id: int) -> None:
        # A batch that is tried again replaces what it wrote.
        batch.write.mode("overwrite").parquet(os.path.join(root, "changes", f"batch_id={batch_id}"))

    out = changes.writeStream.outputMode("update").foreachBatch(log).option("checkpointLocation", os.path.join(root, "checkpoint"))
    return (out.trigger(availableNow=True) if available_now else out).start()


def read_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change to an alert with the micro-batch that made it."""
    return spark.read.schema(_LOG).parquet(os.path.join(root, "changes"))


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts as they now are; ``closed_epoch`` is NULL while one is open."""
    last = F.max_by(F.struct(*_ALERT, "gone"), "batch_id").alias("a")
    found = read_changes(spark, root).groupBy(*PLACE, F.col("opened_epoch").alias("_opened")).agg(last)
    return found.where("NOT a.gone").select(*PLACE, *[f"a.{c}" for c in _ALERT])


def run(spark: SparkSession, source: DataFrame, root: str, **kwargs) -> DataFrame:
    """Take in all that the source has, then return the alerts."""
    start(spark, source, root, available_now=True, **kwargs).awaitTermination()
    return read_alerts(spark, root)
