"""Per-place sequence operators that stay balanced when one place is hot.

A window partitioned by place alone sends every row of a place to one task,
and one place can hold a large share of all rows.  These helpers partition
by place *and* a time bucket, so a task holds at most one bucket of one
place, and carry state across buckets through a small table with one row
per (place, bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86400


def _bucket(order: str, seconds: int) -> Column:
    return F.floor(F.col(order) / seconds)


def previous_row(df: DataFrame, keys: list[str], order: str, carry: list[str],
                 prefix: str = "prev_", bucket_seconds: int = DAY) -> DataFrame:
    """Add ``prefix + c`` for ``order`` and each ``carry`` column: the values of the
    previous row of the same key in ``order``, NULL for the first row.

    ``(keys, order)`` must be unique, as it is for distinct readings.
    """
    b, first, tail, cin = "_seq_bucket", "_seq_first", "_seq_tail", "_seq_carry"
    cols = [order] + [c for c in carry if c != order]
    d = df.withColumn(b, _bucket(order, bucket_seconds))
    w = Window.partitionBy(*keys, b).orderBy(order)
    d = d.select("*", *[F.lag(c).over(w).alias(prefix + c) for c in cols],
                 (F.row_number().over(w) == 1).alias(first))
    tails = d.groupBy(*keys, b).agg(F.max(F.struct(*cols)).alias(tail))
    tails = tails.select(*keys, b, F.lag(tail).over(Window.partitionBy(*keys).orderBy(b)).alias(cin))
    d = d.join(tails, on=keys + [b], how="left")
    out = [F.when(F.col(first), F.col(f"{cin}.{c}")).otherwise(F.col(prefix + c)).alias(prefix + c)
           for c in cols]
    keep = [c for c in df.columns]
    return d.select(*keep, *out)


def fill_forward(df: DataFrame, keys: list[str], order: list[str], value: str,
                 bucket_of: str, out: str) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` at or before each row of the same
    key, in ``order``.  ``value`` must be a struct whose first field is the
    leading order column, so its maximum within a bucket is the latest one.
    ``bucket_of`` names an integer column holding the row's time bucket.
    """
    tail, cin, here = "_ff_tail", "_ff_carry", "_ff_here"
    w = (Window.partitionBy(*keys, bucket_of).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = df.withColumn(here, F.last(value, ignorenulls=True).over(w))
    tails = d.groupBy(*keys, bucket_of).agg(F.max(value).alias(tail))
    wb = (Window.partitionBy(*keys).orderBy(bucket_of)
          .rowsBetween(Window.unboundedPreceding, -1))
    tails = tails.select(*keys, bucket_of, F.last(tail, ignorenulls=True).over(wb).alias(cin))
    d = d.join(tails, on=keys + [bucket_of], how="left")
    return d.withColumn(out, F.coalesce(F.col(here), F.col(cin))).drop(here, cin)


def trailing_range(df: DataFrame, keys: list[str], order: str, span: int,
                   aggs: dict[str, Column]) -> DataFrame:
    """Aggregate, for each row, the rows of the same key with
    ``order - span < o <= order`` (a time range, not a row count).

    Each row is placed in its own bucket of width ``span`` and copied into the
    next one, so a window over (key, bucket) sees every row in range.
    """
    b, own = "_tr_bucket", "_tr_own"
    base = df.withColumn(b, _bucket(order, span))
    both = base.withColumn(own, F.lit(True)).unionByName(
        base.withColumn(b, F.col(b) + 1).withColumn(own, F.lit(False)))
    w = Window.partitionBy(*keys, b).orderBy(order).rangeBetween(-(span - 1), 0)
    out = both.select("*", *[agg.over(w).alias(name) for name, agg in aggs.items()])
    return out.where(F.col(own)).drop(b, own)


def sessionize(df: DataFrame, keys: list[str], order: str, gap: int, out: str = "session_start",
               bucket_seconds: int = DAY) -> DataFrame:
    """Add ``out``: the first ``order`` value of the row's session, where a
    session is a maximal run of rows of one key with no step above ``gap``.

    ``(keys, order)`` must be unique.  One window pass over (key, bucket)
    marks sessions that start inside a bucket; a small per-(key, bucket)
    table then decides whether each bucket's first row starts a session and
    which session is in effect when a bucket begins.
    """
    b, prev, mark, local = "_ss_bucket", "_ss_prev", "_ss_mark", "_ss_local"
    d = df.withColumn(b, _bucket(order, bucket_seconds))
    w = Window.partitionBy(*keys, b).orderBy(order)
    d = d.withColumn(prev, F.lag(order).over(w))
    d = d.withColumn(mark, F.when(F.col(prev).isNotNull() & (F.col(order) - F.col(prev) > gap), F.col(order)))
    d = d.withColumn(local, F.last(mark, ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    tails = d.groupBy(*keys, b).agg(F.min(order).alias("first"), F.max(order).alias("last"),
                                    F.max(mark).alias("last_mark"))
    wb = Window.partitionBy(*keys).orderBy(b)
    tails = tails.withColumn("prev_last", F.lag("last").over(wb))
    starts = F.col("prev_last").isNull() | (F.col("first") - F.col("prev_last") > gap)
    tails = tails.withColumn("first_starts", starts)
    tails = tails.withColumn("latest", F.coalesce("last_mark", F.when(F.col("first_starts"), F.col("first"))))
    tails = tails.withColumn("carried", F.last("latest", ignorenulls=True).over(
        wb.rowsBetween(Window.unboundedPreceding, -1)))
    begin = F.when(F.col("first_starts"), F.col("first")).otherwise(F.col("carried"))
    tails = tails.select(*keys, b, begin.alias("_ss_begin"))
    j = d.join(tails, on=keys + [b], how="left")
    return j.withColumn(out, F.coalesce(F.col(local), F.col("_ss_begin"))).drop(b, prev, mark, local, "_ss_begin")
