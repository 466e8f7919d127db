"""The interval join against all pairs."""

from __future__ import annotations

import random

import pytest

from obslake.operators import readings_sql as Q
from obslake.operators.intervals import overlapping
from obslake.plans import observations as J

from table_compare import assert_same_rows, duck, tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_outages_equal_reference_sql(spark, scale):
    assert_same_rows(J.outages_in_heavy_rain(spark, tables_dir(scale)), duck(tables_dir(scale)), Q.OUTAGES_IN_HEAVY_RAIN_SQL)


def test_each_pair_once(spark):
    r = random.Random(2)
    # Made-up intervals from a minute to centuries, some before 1970, some that only touch.
    lengths = [60, 900, 21600, 21601, 86400, 10**6, 10**8, 10**10]

    def some(n):
        rows = [(i, r.choice("xy"), s, s + r.choice(lengths)) for i in range(n) for s in [r.randint(-10, 40) * 21600 + r.choice([0, 0, 1, 777])]]
        return [*rows, (n, "x", 0, 0), (n + 1, "x", -(10**12), 10**12), (n + 2, None, 0, 10**6)]

    a, b = some(80), some(90)
    want = sorted((p[0], q[0]) for p in a for q in b if p[1] and p[1] == q[1] and min(p[3], q[3]) > max(p[2], q[2]))
    schema = "{0} long, k string, {0}1 long, {0}2 long"
    found = overlapping(spark.createDataFrame(a, schema.format("a")), spark.createDataFrame(b, schema.format("b")), ["k"], ("a1", "a2"), ("b1", "b2"))
    assert sorted((x.a, x.b) for x in found.collect()) == want
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
