"""Column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obslake.schema import PLACE

# Widest UTC offset of any zone, used to bound local-day searches by epoch.
MAX_ZONE_OFFSET_S = 14 * 3600


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def complete_places(df: DataFrame, place: list[str] = PLACE) -> DataFrame:
    """Rows whose place columns are all present; a place is compared exactly."""
    cond = None
    for c in place:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def utc_day(epoch: str | Column) -> Column:
    """UTC calendar date of an epoch in seconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(col(epoch) / 86400).cast("int"))


def epoch_ts(epoch: str | Column) -> Column:
    return F.timestamp_seconds(col(epoch))


def local_ts(epoch: str | Column, zone: str | Column) -> Column:
    """Wall-clock time of an epoch in a named zone, with its real offsets.

    The result is a timestamp whose UTC reading is the local time, so ``hour``
    and ``to_date`` of it are the local hour and date in a UTC session.
    """
    return F.from_utc_timestamp(epoch_ts(epoch), col(zone))


def strip_ws(c: str | Column) -> Column:
    """Trim white space (not only spaces) at both ends."""
    return F.btrim(col(c), F.lit(" \t\n\x0b\f\r"))


def floor_to(epoch: str | Column, seconds: int) -> Column:
    return col(epoch) - F.pmod(col(epoch), F.lit(seconds))


def count_distinct_rows(df: DataFrame, cols: list[str], by: list[str] = ()) -> DataFrame:
    """Number of distinct rows over ``cols`` (NULL equal to NULL) per group of ``by``.

    Each row is shuffled as its SHA-256 digest and a hash of its stored values, 40 bytes
    however wide it is, and rows are the same when both are.
    """
    by = list(by)
    kinds = dict(df.dtypes)
    # 0.0 and -0.0 are the same value but not the same text.
    values = [(F.col(c) + F.lit(0.0)).alias(c) if kinds[c] in ("double", "float") else F.col(c) for c in cols]
    text = F.to_json(F.struct(*values), {"ignoreNullFields": "false"})
    rows = df.select(*by, F.xxhash64(*cols).alias("_hash"), F.unhex(F.sha2(text, 256)).alias("_digest")).distinct()
    return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("distinct_rows"))


def distinct_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """The distinct rows of ``df`` over ``cols`` (NULL equal to NULL), like
    ``distinct()`` but shuffling row hashes rather than rows.

    Rows whose hash occurs once pass straight through an anti-join with the
    (usually small) set of repeated hashes; only rows with a repeated hash
    are deduplicated in full.
    """
    hashed = df.select(*[F.col(c) for c in cols], F.xxhash64(*cols).alias("_h1"), F.hash(*cols).alias("_h2"))
    repeated = (hashed.groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select("_h1", "_h2"))
    single = hashed.join(repeated, on=["_h1", "_h2"], how="left_anti").select(*cols)
    multi = hashed.join(repeated, on=["_h1", "_h2"], how="left_semi").select(*cols).distinct()
    return single.unionByName(multi)


#: Put after a JSON value in a list, to tell where the value ends.
END_MARK = "end of record"


def in_list(text: str | Column) -> Column:
    """``text`` as the first element of a JSON list whose second is the end mark."""
    return F.concat(F.lit("["), text, F.lit(f', "{END_MARK}"]'))


def one_json_value(text: str | Column) -> Column:
    """Whether ``text`` is one JSON value and nothing else.  Spark's parsers stop after the
    first value, so the text is read inside a list; NaN counts as a value."""
    parts = F.from_json(in_list(text), "array<string>")
    return F.coalesce((F.size(parts) == 2) & (F.get(parts, F.lit(1)) == END_MARK), F.lit(False))
