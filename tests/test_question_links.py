"""SQL made earlier for the same question, and the values that questions name."""

from __future__ import annotations

import pytest

from obslake.functions.text import fold_text
from obslake.operators import question_links as L
from obslake.operators import questions as QN
from obslake.schema import PLACE
from obslake.sources.tables import read_table

from table_compare import  tables_dir


def test_what_adjoins_a_name(spark):
    # Made-up places and questions.
    obs = spark.createDataFrame([("Ash", "", "(Old) Land"), ("ASH ", "New  Ash", None), ("東", "é", "Land")], [*PLACE])
    asked = ["rain in ash?", "Ashby or ash2 or wash", "ashé", "東ash東", "new ash", "x(old) land", "the (old) land", "", None, "a東b 東"]
    questions = spark.createDataFrame(list(enumerate(asked)), "question_id long, question string")
    got = {(r.question_id, r.column_name[9:], r.value, tuple(r.spellings)) for r in L.link_question_values(questions, obs).collect()}
    ash = ("name", "ash", ("ASH ", "Ash"))
    land, old, east = ("country", "land", ("Land",)), ("country", "(old) land", ("(Old) Land",)), ("name", "東", ("東",))
    assert got == {(0, *ash), (3, *ash), (4, *ash), (4, "region", "new ash", ("New  Ash",)), (5, *land), (6, *land), (6, *old), (9, *east)}
    assert L.link_question_values(questions, obs.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reused_sql_equals_a_plain_search(spark, scale):
    questions = read_table(spark, tables_dir(scale), "questions")
    checked = QN.check_sql(spark, read_table(spark, tables_dir(scale), "sql_requests")).persist()
    asked = {r.question_id: (fold_text(r.question), r.asked_at) for r in questions.collect()}
    made = [(r.submitted_at, r.request_id, r.sql, asked[r.question_id][0]) for r in checked.collect() if r.allowed and r.question_id in asked]
    want = set()
    for question, (text, at) in asked.items():
        if text is not None:
            best = max((m for m in made if m[3] == text and m[0] < at), default=(None, None, None))
            want.add((question, best[1], best[2]))
    got = L.reuse_translations(questions, checked).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
