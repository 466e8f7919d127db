"""What a new question has in common with what is known: SQL already made for it, and the values it names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obslake.functions.text import fold
from obslake.operators.sequences import fill_forward
from obslake.schema import PLACE

#: Text is cut into runs of Latin letters and digits, and single other characters.
_PIECES = r"(?s)[\p{IsLatin}0-9]+|."
_WORD = r"^[\p{IsLatin}0-9]"


def reuse_translations(questions: DataFrame, checked: DataFrame) -> DataFrame:
    """For each question the latest allowed SQL text that was submitted before it for a question
    with the same folded text, NULL if there is none.

    ``checked`` has ``request_id``, ``question_id``, ``submitted_at``, ``allowed`` and ``sql``.
    Questions and requests form one sequence per text, cut by days, along which the latest
    request is carried forward, so a question that many people ask is spread over many tasks.
    """
    asked = questions.select("question_id", "asked_at", fold(F.col("question")).alias("folded")).where(F.col("folded").isNotNull())
    made = checked.where("allowed").select("request_id", "question_id", "submitted_at").join(asked.select("question_id", "folded"), "question_id")
    made = made.select("folded", F.col("submitted_at").alias("at"), F.lit(1).alias("kind"), F.lit(None).cast("long").alias("question_id"),
                       F.col("request_id").alias("tie"), F.struct(F.col("submitted_at").alias("at"), "request_id").alias("made"))
    asked = asked.select("folded", F.col("asked_at").alias("at"), F.lit(0).alias("kind"), "question_id", F.lit(0).cast("long").alias("tie"),
                         F.lit(None).cast(made.schema["made"].dataType).alias("made"))
    both = asked.unionByName(made).withColumn("day", F.unix_date(F.to_date("at")))
    found = fill_forward(both, ["folded"], ["at", "kind", "tie"], "made", "day", "last").where("kind = 0")
    return found.select("question_id", F.col("last.request_id").alias("request_id")).join(checked.select("request_id", "sql"), "request_id", "left").select("question_id", "request_id", "sql")


def place_values(obs: DataFrame) -> DataFrame:
    """The folded values of the place columns, each with its spellings in the table."""
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in PLACE]))
    told = obs.select(*PLACE).distinct().select(each.alias("v")).select("v.*").dropna().distinct()
    told = told.withColumn("value", fold(F.col("spelling"))).where(F.col("value").isNotNull())
    return told.groupBy("column_name", "value").agg(F.array_sort(F.collect_set("spelling")).alias("spellings"))


def _stretches(pieces: Column, lengths: list[int]) -> Column:
    """The distinct stretches of so many pieces that have no Latin letter or digit next to them."""
    def word(k: Column) -> Column:
        return F.coalesce(F.get(pieces, k).rlike(_WORD), F.lit(False))

    def stretch(start: Column, n: Column) -> Column:
        # Two words are never neighbours, so only other characters at an end need a look beyond it.
        free = (word(start) | ~word(start - 1)) & (word(start + n - 1) | ~word(start + n))
        return F.when(free, F.array_join(F.slice(pieces, start + 1, n), ""))

    fitting = F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.size(pieces))
    found = F.transform(fitting, lambda n: F.transform(F.sequence(F.lit(0), F.size(pieces) - n), lambda start: stretch(start, n)))
    return F.array_compact(F.array_distinct(F.flatten(found)))


def link_question_values(questions: DataFrame, obs: DataFrame) -> DataFrame:
    """The places, regions and countries that each question names, the column that holds each and
    its spellings there.

    A name counts where no Latin letter or digit adjoins it.  Questions are cut into stretches as
    long as the known values, which are then joined by equality.
    """
    values = place_values(obs).withColumn("n", F.size(F.regexp_extract_all("value", F.lit(_PIECES), F.lit(0))))
    lengths = sorted(r.n for r in values.select("n").distinct().collect())  # a few small numbers
    if not lengths:
        return questions.select("question_id").limit(0).join(values.drop("n"))
    pieces = questions.select("question_id", F.regexp_extract_all(fold(F.col("question")), F.lit(_PIECES), F.lit(0)).alias("pieces")).dropna()
    named = pieces.select("question_id", F.explode(_stretches(F.col("pieces"), lengths)).alias("value"))
    return named.join(values, "value").select("question_id", "column_name", "value", "spellings")
