"""Reference SQL (DuckDB dialect) for the question and poll-list operators."""

from __future__ import annotations

from obslake.operators.questions import PROMPT_TEMPLATE, column_list

# Folding: NFC, lower case, white space runs (Unicode separators included) to
# one space, trimmed.
_WS = r"[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+"


def _fold(c: str) -> str:
    return f"nullif(trim(regexp_replace(lower(nfc_normalize({c})), '{_WS}', ' ', 'g')), '')"


FREQUENT_QUESTIONS_SQL = f"""
WITH f AS (SELECT *, {_fold("question")} AS folded FROM questions)
SELECT folded, count(*) AS asks, count(DISTINCT asked_by) AS askers, timezone('UTC', min(asked_at)) AS first_asked_at
FROM f WHERE folded IS NOT NULL GROUP BY folded
"""

DUPLICATE_PLACE_QUERIES_SQL = f"""
WITH f AS (SELECT *, {_fold("query")} AS folded FROM places)
SELECT folded, list_sort(list(place_id)) AS place_ids, count(*) FILTER (WHERE enabled) AS enabled
FROM f WHERE folded IS NOT NULL GROUP BY folded HAVING count(DISTINCT place_id) >= 2
"""

_TEMPLATE = PROMPT_TEMPLATE.replace("'", "''")

BUILD_PROMPTS_SQL = f"""
SELECT question_id,
       printf('{_TEMPLATE}', regexp_replace(question, '^\\s+|\\s+$', '', 'g'), 'weather', '{column_list()}') AS prompt
FROM questions
WHERE question IS NOT NULL AND NOT regexp_matches(question, '^\\s*$')
"""

_VALUES = " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS s FROM observations" for c in ("location_name", "location_region", "location_country"))

LINK_QUESTION_VALUES_SQL = rf"""
WITH v AS (SELECT column_name, {_fold("s")} AS value, list_sort(list(DISTINCT s)) AS spellings FROM ({_VALUES})
           WHERE {_fold("s")} IS NOT NULL GROUP BY ALL),
q AS (SELECT question_id, {_fold("question")} AS folded FROM questions)
SELECT question_id, column_name, value, spellings FROM q JOIN v
ON regexp_matches(folded, '(^|[^\p{{Latin}}0-9])' || regexp_escape(value) || '($|[^\p{{Latin}}0-9])')
"""
