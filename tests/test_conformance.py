"""SQL conformance queries, run through the query-only path, against DuckDB."""

from __future__ import annotations

import pytest

from obslake.plans import conformance as C

from table_compare import assert_same_rows, duck, tables_dir

NAMES = ["sql_aggregates", "sql_distinct", "sql_grouping_sets", "sql_equi_join", "sql_subqueries",
         "sql_range_join", "sql_ranking", "sql_window_frames", "sql_top_k", "sql_set_ops",
         "sql_string_math", "sql_datetime", "sql_collections"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, scale, name):
    folder = tables_dir(scale)
    job = getattr(C, name)
    assert_same_rows(job(spark, folder), duck(folder), getattr(C, name.upper() + "_SQL"))


def test_refused_text_never_runs(spark):
    with pytest.raises(ValueError):
        C.run_query_text(spark, tables_dir("sf0.01"), "DROP TABLE weather")
