"""Distance joins on the sphere against all pairs."""

from __future__ import annotations

import math
import random

import pytest

from obslake.operators import readings_sql as Q
from obslake.operators.neighbours import neighbour_temperature_check, station_pairs
from obslake.plans import observations as J

from table_compare import assert_same_rows, duck, tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_reference_sql(spark, scale):
    assert_same_rows(J.neighbour_temperature_check(spark, tables_dir(scale)), duck(tables_dir(scale)), Q.NEIGHBOUR_TEMPERATURE_CHECK_SQL)


def _km(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("within_km", [100.0, 2500.0, 0.0])
def test_pairs_at_the_date_line_and_the_poles(spark, within_km):
    r = random.Random(3)
    # Made-up stations in tight groups where degrees mislead.
    centres = [(0, 180), (0, -180), (89.9, 0), (-89.8, 90), (60, 179.5), (45, 7), (90, 33), (-90, -12)]
    points = [(max(-90, min(90, lat + r.uniform(-1, 1))), max(-180, min(180, r.choice([lon, -lon]) + r.uniform(-1, 1)))) for lat, lon in centres for _ in range(12)] + centres
    rows = [(f"s{i}", "", "x", float(lat), float(lon)) for i, (lat, lon) in enumerate([*points, points[0]])]
    want = {(a[0], b[0]) for a in rows for b in rows if a != b and _km(a[3:], b[3:]) <= within_km + 1e-9}
    found = station_pairs(spark.createDataFrame(rows, "location_name string, location_region string, location_country string, location_lat double, location_lon double"), within_km)
    pairs = [(x.a.location_name, x.b.location_name) for x in found.collect()]
    assert len(pairs) == len(set(pairs)) and set(pairs) == want
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_neighbours_are_summed_up_where_they_meet(spark):
    """Pairs of dense stations are many times the readings, so they must not be shuffled."""
    # Made-up readings of 40 stations close together, in three hours.
    rows = [(f"s{i}", "", "x", 45 + i / 1000, 7.0, 3600 * h, float(i)) for i in range(40) for h in range(3)]
    found = neighbour_temperature_check(spark.createDataFrame(rows, "location_name string, location_region string, location_country string, location_lat double, location_lon double, current_last_updated_epoch bigint, current_temp_c double"))
    got = {(r.location_name, r.hour.timestamp()): (r.neighbours, r.neighbour_mean_c) for r in found.collect()}
    assert len(got) == 120 and {n for n, _ in got.values()} == {39}
    assert all(math.isclose(mean, (780 - int(name[1:])) / 39) for (name, _), (_, mean) in got.items())
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert "Exchange" not in plan.split("Join")[0]
