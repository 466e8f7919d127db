"""The question interface: prompts, translation, checking and running SQL.

A caller-supplied translator turns prompts into Spark SQL.  Submitted SQL is
cleaned and checked before it may run: exactly one read-only query, no file
paths, no host calls.  Cleaning and the lexical checks are JVM expressions
over the whole request table; only distinct cleaned texts that pass them are
handed to Spark's own parser, which neither analyses nor runs them and lives
in the driver's session.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obslake.functions.columns import strip_ws
from obslake.functions.text import fold
from obslake.schema import DEFAULT_TABLE, TABLE_COLUMNS

# ------------------------------------------------------------------ prompts

PROMPT_TEMPLATE = (
    "You translate questions about a weather table into Spark SQL.\n"
    "Question: \"%s\"\n"
    "Table: `%s`\n"
    "Columns: %s\n"
    "Reply with one Spark SQL query only, with no explanation and no formatting."
)


def column_list(columns: Iterable[str] = TABLE_COLUMNS) -> str:
    """The table's column names in order, joined by ``, ``."""
    return ", ".join(columns)


def build_prompts(questions: DataFrame, table: str = DEFAULT_TABLE,
                  columns: Iterable[str] = TABLE_COLUMNS) -> DataFrame:
    """One prompt per question with non-blank text; the question is data
    inside the prompt, trimmed at both ends and otherwise unchanged."""
    q = strip_ws("question")
    kept = questions.where(F.col("question").isNotNull() & (q != ""))
    prompt = F.format_string(PROMPT_TEMPLATE, q, F.lit(table), F.lit(column_list(columns)))
    return kept.select("question_id", prompt.alias("prompt"))


# ---------------------------------------------------------------- translation

Translator = Callable[[list[str]], list[str]]
TRANSLATION_SCHEMA = T.StructType([
    T.StructField("prompt", T.StringType()), T.StructField("sql", T.StringType()),
    T.StructField("error", T.StringType())])


def _translate_batches(translator: Translator, batch_size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts = pdf["prompt"].tolist()
            for start in range(0, len(texts), batch_size):
                chunk = texts[start:start + batch_size]
                try:
                    replies = list(translator(chunk))
                    if len(replies) != len(chunk):
                        raise ValueError("translator returned a different number of replies")
                    results = [(r, None) for r in replies]
                except Exception:
                    results = []
                    for one in chunk:
                        try:
                            results.append((list(translator([one]))[0], None))
                        except Exception as e:
                            results.append((None, f"{type(e).__name__}: {e}"))
                rows = []
                for prompt, (reply, err) in zip(chunk, results):
                    text = reply.strip() if isinstance(reply, str) else None
                    if reply is not None and not isinstance(reply, str):
                        err = err or f"reply is {type(reply).__name__}, not text"
                    rows.append((prompt, text, err))
                yield pd.DataFrame(rows, columns=["prompt", "sql", "error"])
    return run


def translate_prompts(prompts: DataFrame, translator: Translator, batch_size: int = 16,
                      tasks: int | None = None) -> DataFrame:
    """Translate each prompt with ``translator`` (a batch call: prompts in,
    replies out, at temperature 0), trimming replies and recording errors.

    At temperature 0 equal prompts get equal replies, so each distinct prompt
    is sent once and its reply joined back to every question that asked it;
    a question repeated by many users costs one model call.  Calls run in
    executors through ``mapInPandas`` (``tasks`` of them when given); a
    failing batch is retried one prompt at a time so one bad question cannot
    fail its neighbours.
    """
    distinct = prompts.select("prompt").distinct()
    if tasks:
        distinct = distinct.repartition(tasks)
    replies = distinct.mapInPandas(_translate_batches(translator, batch_size), TRANSLATION_SCHEMA)
    return prompts.join(replies, on="prompt", how="left").select("question_id", "sql", "error")


# ---------------------------------------------------------------- SQL checks

# String literals and comments, matched left to right together with quoted
# identifiers (group 1, kept) so a quote inside a comment, or a comment
# marker inside a string, is never misread.  The repeats never give back what
# they took, so that long strings need no stack.
_STRINGS_COMMENTS = (r"""(?s)(?:'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+"|--[^\n]*+|/\*.*?\*/)"""
                     r"""|(`[^`]*+`)""")
_UNCLOSED = r"""(?s)'(?:[^'\\]|\\.)*+$|"(?:[^"\\]|\\.)*+$|/\*.*$"""
_QUOTED_IDENT = r"`[^`]*`"
_LEADING_QUERY = r"(?i)^[\s(]*+(select|values|with)\b"


def clean_sql(c) -> "F.Column":
    """Trim; drop a fenced first and last line; trim; drop one trailing ``;``; trim."""
    t = strip_ws(c)
    lines_fenced = t.startswith("```") & F.regexp_like(t, F.lit(r"\n[^\S\n]*+```$"))
    unfenced = F.regexp_replace(F.regexp_replace(t, r"^```[^\n]*\n", ""), r"\n[^\S\n]*+```$", "")
    t = strip_ws(F.when(lines_fenced, unfenced).otherwise(t))
    return strip_ws(F.regexp_replace(t, r";$", ""))


def lexical_checks(requests: DataFrame, text_col: str = "sql_text") -> DataFrame:
    """Add ``cleaned`` and the reasons decidable without parsing."""
    d = requests.withColumn("cleaned", clean_sql(F.col(text_col)))
    code = F.regexp_replace(F.regexp_replace("cleaned", _STRINGS_COMMENTS, " $1"), _UNCLOSED, " ")
    d = d.withColumn("_code", code).withColumn("_bare", F.regexp_replace("_code", _QUOTED_IDENT, " "))
    return d.select(
        "*",
        (F.col(text_col).isNull() | (F.col("cleaned") == "")).alias("_empty"),
        F.regexp_like("_bare", F.lit(r";\s*\S")).alias("_multi"),
        F.regexp_like("_bare", F.lit(_LEADING_QUERY)).alias("_lead"),
    ).drop("_code", "_bare")


# Classes of parsed plans that write, change state or are not queries.
_NOT_QUERY = re.compile(
    r"InsertInto\w*|\w*Command|\w*Statement|Drop\w+|Create\w+|Replace\w+|DeleteFrom\w*|Update\w*|"
    r"Merge\w*|Alter\w+|Truncate\w*|Set\w+|Cache\w*|Uncache\w*|Refresh\w*|Repair\w*|"
    r"Describe\w*|Show\w+|Call|Load\w*|AppendData|Overwrite\w*|Explain\w*|Use\w*|Add\w*|Comment\w*")
_FILE_SOURCE = re.compile(r"(?i)(.*\.)?(parquet|orc|json|csv|text|avro|binaryfile|delta|xml)")
_HOST_FUNCTIONS = {"reflect", "java_method", "try_reflect"}


def _table_outcome(parts: list[str]) -> str:
    """``file_access`` if a table of this name is read by path."""
    return "file_access" if len(parts) == 2 and (_FILE_SOURCE.fullmatch(parts[0]) or "/" in parts[1]) else "passed"


def _function_outcome(parts: list[str]) -> str:
    return "host_call" if parts[-1].lower() in _HOST_FUNCTIONS else "passed"


def _node_outcomes(nodes) -> Iterator[str]:
    """The reasons against a parsed plan, from all of its nodes and their expressions."""
    if isinstance(nodes, dict):
        for value in nodes.values():
            yield from _node_outcomes(value)
    elif isinstance(nodes, list):
        for k, node in enumerate(nodes):
            yield from _node_outcomes(node)
            if not isinstance(node, dict) or "class" not in node:
                continue
            package, _, name = node["class"].rpartition(".")
            if ("plans.logical" in package or "sql.execution" in package) and _NOT_QUERY.fullmatch(name):
                yield "not_query"
            elif name == "ScriptTransformation":
                yield "host_call"
            elif name == "UnresolvedFunction":
                yield _function_outcome(node["nameParts"][1:-1].split(", "))
            elif name == "UnresolvedRelation":
                yield _table_outcome(node["multipartIdentifier"][1:-1].split(", ", 1))
            elif name in ("PlanWithUnresolvedIdentifier", "ExpressionWithUnresolvedIdentifier"):
                # IDENTIFIER(...): a plain name is judged as if written out, a computed one is refused.
                of = node["identifierExpr"]
                given = of[0] if isinstance(of, list) else nodes[k + 1]
                plain = given["class"].endswith(".Literal") and re.findall(r"`([^`]*)`|([^.`]+)", given["value"] or "")
                parts = [x or y for x, y in plain or []]
                if name.startswith("Plan"):
                    yield _table_outcome(parts) if parts else "file_access"
                else:
                    yield _function_outcome(parts) if parts else "host_call"


def parse_outcome(spark: SparkSession, text: str) -> str:
    """``passed`` for a query that only reads tables, else the first of ``parse_error``,
    ``not_query``, ``file_access`` and ``host_call`` that holds.

    The text is parsed and nothing more: analysing or optimising a query can already
    call the functions in it.
    """
    try:
        plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(text)
    except AnalysisException:
        return "parse_error"
    found = set(_node_outcomes(json.loads(plan.toJSON())))
    return next((x for x in ("not_query", "file_access", "host_call") if x in found), "passed")


def check_sql(spark: SparkSession, requests: DataFrame, text_col: str = "sql_text",
              parse_threads: int = 8) -> DataFrame:
    """Every request with ``allowed``, the first failing ``reason`` and the
    cleaned ``sql`` when allowed.

    Reasons in order: empty, multiple_statements, parse_error, not_query,
    file_access, host_call.
    """
    lx = lexical_checks(requests, text_col)
    to_parse = lx.where(~F.col("_empty") & ~F.col("_multi")).select("cleaned").distinct()
    texts = [r["cleaned"] for r in to_parse.toLocalIterator()]
    with ThreadPoolExecutor(max_workers=parse_threads) as pool:
        outcomes = list(zip(texts, pool.map(lambda t: parse_outcome(spark, t), texts)))
    vdf = spark.createDataFrame(outcomes, "cleaned string, outcome string")
    d = lx.join(vdf, on="cleaned", how="left")
    outcome = F.col("outcome")
    reason = (F.when(F.col("_empty"), "empty")
              .when(F.col("_multi"), "multiple_statements")
              .when(outcome == "parse_error", "parse_error")
              .when((outcome == "not_query") | ~F.col("_lead"), "not_query")
              .when(outcome.isin("file_access", "host_call"), outcome)
              # A text that was not checked, as when it is computed anew and differs, is refused.
              .when(outcome.isNull() | (outcome != "passed"), "parse_error"))
    out = d.withColumn("reason", reason)
    return out.select(*requests.columns, F.col("reason").isNull().alias("allowed"), "reason",
                      F.when(F.col("reason").isNull(), F.col("cleaned")).alias("sql"))


def run_checked(spark: SparkSession, sql: str, table_df: DataFrame, table: str = DEFAULT_TABLE) -> DataFrame:
    """Run one checked SQL text against the table registered under its name."""
    table_df.createOrReplaceTempView(table)
    return spark.sql(sql)


# ---------------------------------------------------------------- grouping

def frequent_questions(questions: DataFrame) -> DataFrame:
    """Questions grouped by their folded text (case and spacing ignored)."""
    f = questions.withColumn("folded", fold(F.col("question"))).where(F.col("folded").isNotNull())
    return f.groupBy("folded").agg(
        F.count(F.lit(1)).alias("asks"), F.count_distinct("asked_by").alias("askers"),
        F.min("asked_at").alias("first_asked_at"))


def duplicate_place_queries(places: DataFrame) -> DataFrame:
    """Poll-list queries entered more than once under spellings that differ
    only in case or spacing."""
    f = places.withColumn("folded", fold(F.col("query"))).where(F.col("folded").isNotNull())
    g = f.groupBy("folded").agg(
        F.array_sort(F.collect_list("place_id")).alias("place_ids"),
        F.count(F.when(F.col("enabled"), 1)).alias("enabled"),
        F.count_distinct("place_id").alias("_n"))
    return g.where(F.col("_n") >= 2).drop("_n")


def question_outcomes(questions: DataFrame, checked: DataFrame) -> DataFrame:
    """Per question: submitted SQL texts, how many passed, first pass time."""
    per = checked.where(F.col("question_id").isNotNull()).groupBy("question_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("allowed"), 1)).alias("allowed"),
        F.min(F.when(F.col("allowed"), F.col("submitted_at"))).alias("first_allowed_at"))
    j = questions.select("question_id").join(per, on="question_id", how="left")
    return j.select("question_id", F.coalesce("requests", F.lit(0)).alias("requests"),
                    F.coalesce("allowed", F.lit(0)).alias("allowed"), "first_allowed_at")
