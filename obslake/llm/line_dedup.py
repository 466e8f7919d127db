"""Remove lines that repeat an earlier line, up to one edit.

Equal lines are found by their hash.  For near copies each line has a deletion
neighbourhood: the line without one of its words, for each word, as a hashed key.  Lines one
word apart share such a key.  Short lines are taken as characters in place of words.  Only lines that have the first or the last half of their words
in common with another line can be one word apart, so only those get neighbourhoods.  A group of
equal keys is reduced to its earliest line, never to pairs; the edit distance is then verified.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window as W, functions as F

from obslake.llm.columns import set_aside
from obslake.session import ensure_checkpoint_dir


#: Bytes of a list of lines up to which every executor gets a copy, and those of a line in it.
BROADCAST_BYTES = 32 << 20
_LINE_BYTES = 120


def _copied_if_small(lines: DataFrame) -> DataFrame:
    """Joins with a short list send it to all tasks; a longer one is shuffled."""
    lines = lines.checkpoint()
    return F.broadcast(lines) if lines.count() * _LINE_BYTES <= BROADCAST_BYTES else lines


def _words(line: Column) -> Column:
    plain = F.when(line.rlike(r"[\x09-\x0D]"), F.regexp_replace(line, r"[\x09-\x0D]", " ")).otherwise(line)
    return F.array_remove(F.split(plain, " "), "")


def _units(words: Column, near_words: int, near_characters: int) -> Column:
    """What a line's edits are counted in: its words or, if it is short, its characters behind two
    marks, so that no short line is one edit from a long one.  Null for lines that have no near copies."""
    characters = F.split(F.array_join(words, " "), "")
    short = F.when(F.size(characters) >= near_characters, F.concat(F.array(F.lit(""), F.lit("")), characters))
    return F.when(F.size(words) >= near_words, words).otherwise(short)


def _half_keys(words: str) -> Column:
    """Keys of the first and last k words, even and odd, for k a little under half of the line's
    length and of the length of a line that is one word shorter."""
    return F.expr(f"""flatten(transform(array_distinct(array((size({words}) - 1) div 2, (size({words}) - 2) div 2)), k -> array(
        xxhash64(k, slice({words}, 1, int(k))) & -2L, xxhash64(k, slice({words}, -int(k), int(k))) | 1L)))""")


def _one_word_apart(a: str, b: str) -> Column:
    """Whether two word lists differ by one word replaced, added or left out."""
    differs = f"coalesce(nullif(array_position(zip_with({a}, {b}, (x, y) -> NOT x <=> y), true), 0), 1)"
    rest = lambda x, skip: f"slice({x}, int({differs}) + {skip}, size({x}))"
    return F.expr(f"""CASE size({a}) - size({b}) WHEN 0 THEN {rest(a, 1)} = {rest(b, 1)}
        WHEN 1 THEN {rest(a, 1)} = {rest(b, 0)} WHEN -1 THEN {rest(a, 0)} = {rest(b, 1)} ELSE false END""")


def _position(place: str) -> Column:
    """Sorts lines by their document's id, those without an id last, and their place in it."""
    return F.expr(f"""concat(if(doc_id IS NULL, '1', '0'), lpad(hex(coalesce(bigint(doc_id), 0L) ^ shiftleft(1L, 63)), 16, '0'),
        lpad(hex(_row), 16, '0'), lpad(hex({place}), 8, '0'))""")


def _row(at: str) -> Column:
    return F.conv(F.substring(at, 18, 16), 16, -10).cast("long")


def _place(at: str) -> Column:
    return F.conv(F.substring(at, 34, 8), 16, 10).cast("int")


def _near_copies(lines: DataFrame, texts: DataFrame, units: Callable[[Column], Column]) -> DataFrame:
    """Distinct lines that are one edit apart from an earlier line."""
    halves = lines.where("halves IS NOT NULL").select(F.xxhash64("line").alias("id"), F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("half")
    # 1 if another line has the same first half, 2 if the last, 3 if both.
    some = halves.join(_copied_if_small(shared), "half", "left_semi").groupBy("id").agg(F.bit_or(F.expr("1 + (half & 1)")).alias("same"))
    some = lines.withColumn("id", F.xxhash64("line")).join(_copied_if_small(some), "id").select("line", "at", "same").checkpoint()
    wanted = some.groupBy(_row("at").alias("_row")).agg(F.collect_list(F.struct("line", "same", _place("at").alias("place"))).alias("wanted"))
    if some.count() * _LINE_BYTES <= BROADCAST_BYTES:
        wanted = F.broadcast(wanted)
    found = texts.join(wanted, "_row").select("doc_id", "_row", F.split("text", "\n").alias("all"), F.inline("wanted"))
    found = found.select("line", "same", F.xxhash64("line").alias("id"), _position("place").alias("at"), _words(F.get("all", F.col("place"))).alias("words"))
    found = found.withColumn("words", units(F.col("words")))
    found = found.dropDuplicates(["id", "at"]).checkpoint()  # rows equal in id and text

    # Whole lines are shuffled, not their words one by one.
    together = found.select("id", "at", "same", "words").repartition("id", "at")
    each = together.select("id", "at", "same", F.size("words").alias("n"), F.posexplode("words").alias("i", "word"))
    each = each.select("id", "at", "same", "n", "i", F.xxhash64("word", "i").alias("own"), F.xxhash64("word", F.col("i") - 1).alias("before"))
    line = W.partitionBy("id", "at")  # as the rows lie already
    upto = line.orderBy("i").rowsBetween(W.unboundedPreceding, 0)
    each = each.select("id", "at", "same", "n", "i", "own", F.bit_xor("own").over(upto).alias("left"), F.bit_xor("before").over(upto).alias("moved"), F.bit_xor("before").over(line).alias("all"))
    without = "`left` ^ own ^ moved ^ `all`"
    # The edited word is not in the half that the lines share.
    edited = "((same & 1 = 1 AND i >= (n - 2) div 2) OR (same & 2 = 2 AND i <= n - 1 - (n - 2) div 2))"
    keys = each.select("id", F.expr(f"""inline(array(
        struct(if({edited}, xxhash64('replaced', n, i, {without}), NULL) AS key, false AS whole),
        struct(if({edited}, xxhash64('left out', n - 1, {without}), NULL) AS key, false AS whole),
        struct(if(i = n - 1, xxhash64('left out', n, `left`), NULL) AS key, true AS whole)))""")).where("key IS NOT NULL")
    several = keys.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("key")
    keys = keys.join(_copied_if_small(several), "key", "left_semi").join(found.select("id", "at"), "id")
    # A whole line is compared with lines that have a word more, and these with it.
    first = keys.groupBy("key").agg(F.min("at").alias("first"), F.min(F.when(F.col("whole"), F.col("at"))).alias("first_whole"))
    partner = F.when(F.col("first_whole").isNull() | F.col("whole"), F.col("first")).otherwise(F.col("first_whole"))
    pairs = keys.join(first, "key").withColumn("partner", partner).where("partner < at").select("id", "partner").distinct()
    a = found.select("id", "line", F.col("words").alias("a"))
    b = found.select(F.col("at").alias("partner"), F.col("words").alias("b"))
    return pairs.join(a, "id").join(b, "partner").where(_one_word_apart("a", "b")).select("line").distinct()


def remove_repeated_lines(documents: DataFrame, near_words: int = 10, near_characters: int = 16) -> DataFrame:
    """``documents`` with ``text`` without the lines that repeat an earlier one, and the counts
    ``n_lines`` and ``n_removed``.

    Lines end at ``\\n``; the earliest is that of the smallest ``doc_id``, then the first in
    its text; rows without an id come last.  A line goes if an earlier line is equal to it or, from
    ``near_words`` words on (at least 4), differs by one word replaced, added or left out.  Of two
    shorter lines one character may differ, from ``near_characters`` on.  Lines
    without a word stay.  Rows equal in id and text count as one.  A null text stays null; lines and
    texts may have any length.  Columns of the counts' names are replaced.
    """
    units = lambda words: _units(words, max(4, near_words), max(4, near_characters))
    documents, columns = set_aside(documents.drop("n_lines", "n_removed"), "doc_id", "text")
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.withColumn("_row", F.xxhash64("doc_id", "text"))
    lines = texts.select("doc_id", "_row", F.posexplode(F.split("text", "\n")).alias("place", "words")).where(F.col("words").rlike(r"[^\x20\x09-\x0D]"))
    lines = lines.select(_position("place").alias("at"), F.unhex(F.md5("words")).alias("line"), _words(F.col("words")).alias("words"))
    halves = F.when(F.col("words").isNotNull(), _half_keys("words"))
    distinct = lines.withColumn("words", units(F.col("words"))).select("at", "line", halves.alias("halves")).groupBy("line").agg(F.min("at").alias("at"), F.count("*").alias("n"), F.first("halves").alias("halves")).checkpoint()
    near = _near_copies(distinct, texts.select("doc_id", "text", "_row"), units).withColumn("near", F.lit(True))
    near = _copied_if_small(near)
    repeated = distinct.select("line", F.col("at").alias("first"), "n").join(near, "line", "left").where("n > 1 OR near")
    repeated = _copied_if_small(repeated)
    gone = lines.select("at", "line").join(repeated, "line").where("near OR first < at")
    gone = gone.groupBy(_row("at").alias("_row")).agg(F.collect_set(_place("at")).alias("_gone"))
    out = texts.join(gone, "_row", "left")
    kept = F.expr("""array_join(transform(array_except(sequence(0, size(split(text, '\n')) - 1), _gone), i -> split(text, '\n')[i]), '\n')""")
    out = out.withColumns({"n_lines": F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long"), "n_removed": F.coalesce(F.size("_gone"), F.lit(0)).cast("long"), "text": F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept)})
    return out.select(*columns, "n_lines", "n_removed")
