"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import re

from obslake.operators import topic as TP
from obslake.plans import observations as J
from obslake.sources.topic import read_topic

from table_compare import tables_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_parse_runs_once_and_stays_in_the_jvm(spark):
    t = read_topic(spark, f"{tables_dir('sf0.01')}/topic_messages.parquet")
    plan = _plan(TP.good_rows(TP.parse_records(TP.topic_records(t))))
    assert plan.count("from_json(StructField(location_name,") == 1
    assert not any(k in plan for k in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas"))


def test_per_place_windows_are_split_by_time_bucket(spark):
    folder = tables_dir("sf0.01")
    for df in (J.temp_change_since_previous(spark, folder), J.polling_sessions(spark, folder),
               J.moving_avg_temp_3h(spark, folder), J.reporting_gaps(spark, folder)):
        plan = _plan(df)
        specs = re.findall(r"windowspecdefinition\(([^)]*)\)", plan)
        assert specs
        big = [s for s in specs if "_bucket" in s]
        assert big, specs


def test_no_cartesian_or_nested_loop_joins(spark):
    folder = tables_dir("sf0.01")
    for job in (J.gusts_near_heavy_rain, J.temperature_anomalies, J.local_hour_profile, J.same_slot_place_pair):
        plan = _plan(job(spark, folder))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(J.daily_place_summary(spark, tables_dir("sf0.01")))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans and all(len(s.split(",")) <= 5 for s in scans), scans
