"""The fixed SQL texts and their expected answers."""

from __future__ import annotations

import pytest

from obslake.plans import sql_suite
from obslake.sources.tables import observations

from table_compare import assert_same_rows, duck, tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_suite_equals_reference_sql(spark, scale, recwarn):
    got = sql_suite.sql_conformance_suite(spark, tables_dir(scale))
    assert_same_rows(got, duck(tables_dir(scale)), sql_suite.SQL_CONFORMANCE_SUITE_SQL)
    assert not [w for w in recwarn if "SQL answers differ" in str(w.message)]


def test_differences_and_refused_texts_are_reported(spark):
    with pytest.warns(UserWarning, match="dates: -1, expected"):
        sql_suite.sql_conformance_suite(spark, tables_dir("odd"), {"dates": "SELECT -1 AS answer"})
    with pytest.raises(ValueError, match="not_query"):
        sql_suite.run_suite(spark, observations(spark, tables_dir("odd")), {"dates": "DROP TABLE weather"})
