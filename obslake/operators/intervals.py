"""Join two sets of time intervals where they overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Widths of time cells in seconds, from six hours to over a thousand years.
WIDTHS = [21600 * 8**k for k in range(8)]


def _cells(df: DataFrame, start: str, end: str) -> DataFrame:
    """Copies of each interval for the cells that it touches, at its own level, the narrowest
    that is as wide as the interval, and at all wider ones: at most two for each level."""
    levels = F.array(*[F.struct(F.lit(k).alias("level"), F.lit(w).alias("width")) for k, w in enumerate(WIDTHS)])
    length = F.col(end) - F.col(start)
    wide = F.filter(levels, lambda x: (x["width"] >= length) | (x["level"] == len(WIDTHS) - 1))
    d = df.withColumn("_own", F.get(wide, F.lit(0))["level"]).withColumn("_at", F.explode(wide))
    cell = [F.floor(F.col(x) / F.col("_at.width")) for x in (start, end)]
    return d.withColumn("_first", cell[0]).withColumn("_cell", F.explode(F.sequence(*cell)))


def overlapping(a: DataFrame, b: DataFrame, on: list[str], a_span: tuple[str, str], b_span: tuple[str, str]) -> DataFrame:
    """Pairs of intervals of ``a`` and ``b``, equal in ``on``, that share more than an instant.

    Two intervals meet at the level of the longer one, in the first cell that both touch, so
    each pair comes once, and a long interval has no more copies than a short one.
    ``a_span`` and ``b_span`` name the start and end columns, epoch seconds, not NULL.
    """
    left, right = _cells(a, *a_span), _cells(b, *b_span)
    left = left.select(*a.columns, F.col("_own").alias("_a"), F.col("_first").alias("_a1"), F.col("_at.level").alias("_level"), "_cell")
    right = right.select(*b.columns, F.col("_own").alias("_b"), F.col("_first").alias("_b1"), F.col("_at.level").alias("_level"), "_cell")
    pairs = left.join(right, [*on, "_level", "_cell"]).where(
        (F.col("_level") == F.greatest("_a", "_b")) & (F.col("_cell") == F.greatest("_a1", "_b1")) & (shared_seconds(a_span, b_span) > 0))
    return pairs.drop("_level", "_cell", "_a", "_b", "_a1", "_b1")


def shared_seconds(a_span: tuple[str, str], b_span: tuple[str, str]) -> Column:
    return F.least(a_span[1], b_span[1]) - F.greatest(a_span[0], b_span[0])
