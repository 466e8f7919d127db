"""Compare places with those around them.

Distances are taken between points in space on a sphere, and an index of cubes as wide as
the search distance finds the candidates: two points that near lie in the same cube or in
touching ones.  So nothing special happens at the 180° meridian or at the poles, where a
grid of degrees would fail.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obslake.functions.columns import complete_places, epoch_ts
from obslake.schema import PLACE, READING_TIME

STATION = [*PLACE, "location_lat", "location_lon"]
EARTH_KM = 6371.0


def station_rows(obs: DataFrame) -> DataFrame:
    """Rows with a complete station: a place with coordinates that exist."""
    return complete_places(obs).where(F.col("location_lat").between(-90, 90) & F.col("location_lon").between(-180, 180))


def _point() -> list[Column]:
    """Kilometres from the earth's centre along three axes."""
    lat, lon = F.radians("location_lat"), F.radians("location_lon")
    return [EARTH_KM * F.cos(lat) * F.cos(lon), EARTH_KM * F.cos(lat) * F.sin(lon), EARTH_KM * F.sin(lat)]


CUBE = ["cx", "cy", "cz"]


def _chord(within_km: float) -> float:
    """The straight line through the earth; a thousandth of a millimetre is left for rounding."""
    return 2 * EARTH_KM * math.sin(min(within_km / (2 * EARTH_KM), math.pi / 2)) + 1e-9


def in_cubes(stations: DataFrame, within_km: float) -> DataFrame:
    """Add the cube of each station, as wide as the search distance: ``cx``, ``cy`` and ``cz``."""
    width = _chord(within_km) + 1e-6
    return stations.select("*", *[F.floor(p / width).alias(c) for p, c in zip(_point(), CUBE, strict=True)])


def near_rows(rows: DataFrame, cubes: DataFrame, within_km: float, a: list[str], b: list[str], same: list[str] = ()) -> DataFrame:
    """Pairs of rows of distinct stations at most ``within_km`` apart that agree in the columns
    ``same``: the columns ``a`` of one row beside the columns ``b`` of the other.

    ``rows`` have the station columns and their cube, ``cubes`` are all cubes with a station.  Each
    row goes to those of the 27 cubes around it that have stations, and the pairs come out
    partitioned by ``CUBE`` and ``same``: what is summed up by these and more needs no shuffle.
    """
    # Names are compared by hash, and only where the coordinates are the same.
    name, point = F.xxhash64(*STATION), [p.alias(x) for p, x in zip(_point(), "xyz", strict=True)]
    around = cubes
    for c in CUBE:
        around = around.withColumn(f"to_{c}", F.explode(F.array(F.col(c) - 1, F.col(c), F.col(c) + 1)))
    ways = around.join(cubes.select(*[F.col(c).alias(f"to_{c}") for c in CUBE]), [f"to_{c}" for c in CUBE])
    sent = rows.select(*same, *b, *CUBE, name.alias("name"), *point).join(F.broadcast(ways), CUBE)
    sent = sent.select(*same, *b, "name", *"xyz", *[F.col(f"to_{c}").alias(c) for c in CUBE])
    own = rows.select(*same, *a, *CUBE, name.alias("own_name"), *[p.alias(f"own_{x}") for p, x in zip(_point(), "xyz", strict=True)])
    apart = sum(((F.col(f"own_{x}") - F.col(x)) ** 2 for x in "xyz"), F.lit(0.0))
    other = (F.col("own_name") != F.col("name")) | (apart > 0)
    near = own.join(sent, [*CUBE, *same]).where((apart <= _chord(within_km) ** 2) & other)
    return near.select(*CUBE, *same, *a, *b)


def station_pairs(stations: DataFrame, within_km: float) -> DataFrame:
    """Pairs of distinct stations at most ``within_km`` apart along the great circle, in both
    orders: ``a`` and ``b``, each a struct of the station columns."""
    own = in_cubes(stations, within_km).select("*", F.struct(*STATION).alias("a"), F.struct(*STATION).alias("b"))
    return near_rows(own, own.select(*CUBE).distinct(), within_km, ["a"], ["b"]).select("a", "b")


def hourly_temperatures(stations: DataFrame) -> DataFrame:
    """The mean temperature of each station in each UTC hour; each reading counts once.

    The rows of one cube and hour are brought together once, for this and for finding neighbours.
    """
    rows = stations.where(F.col(READING_TIME).isNotNull() & (F.abs("current_temp_c") < float("inf")))
    hour = F.col(READING_TIME) - F.pmod(F.col(READING_TIME), F.lit(3600))
    rows = rows.select(*CUBE, hour.alias("hour"), *STATION, READING_TIME, "current_temp_c").repartition(*CUBE, "hour")
    readings = rows.groupBy(*CUBE, "hour", *STATION, READING_TIME).agg(F.max("current_temp_c").alias("t"))
    return readings.groupBy(*CUBE, "hour", *STATION).agg(F.avg("t").alias("temp_c"))


def neighbour_temperature_check(obs: DataFrame, within_km: float = 100.0) -> DataFrame:
    """Each station and hour with the mean of the stations around it in the same hour, and
    how far the station is from it.  Hours without a neighbour give no row."""
    stations = in_cubes(station_rows(obs), within_km)
    hours = hourly_temperatures(stations).withColumn("near_c", F.col("temp_c"))
    near = near_rows(hours, stations.select(*CUBE).distinct(), within_km, [*STATION, "temp_c"], ["near_c"], ["hour"])
    found = near.groupBy(*CUBE, "hour", *STATION, "temp_c").agg(
        F.count("*").alias("neighbours"), F.avg("near_c").alias("neighbour_mean_c"))
    return found.select(*STATION, epoch_ts("hour").alias("hour"), "temp_c", "neighbours", "neighbour_mean_c",
                        (F.col("temp_c") - F.col("neighbour_mean_c")).alias("difference_c"))
