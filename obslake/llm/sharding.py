"""Deal documents to shards of bounded size by extendible hashing.

A document's shard is given by the first bits of its id's hash.  The directory starts as
one bucket; only a bucket over the byte limit is split on another bit, so most of it stays
shallow.  Sizes are summed for 12 bits at a time, and only rows in buckets that are still
too large are looked at again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window as W, functions as F

from obslake.llm.columns import set_aside
from obslake.session import ensure_checkpoint_dir

_STEP = 12
#: Rows that agree in so many bits of the hash are taken to have the same id.
_DEEPEST = 60


def _prefix(bits: int) -> Column:
    return F.shiftrightunsigned("_hash", 64 - bits)


def _directory(rows: DataFrame, low: int, limit: int) -> DataFrame:
    """For each cell of ``low`` + 12 bits: the shallowest bucket around it that fits."""
    high = low + _STEP
    cells = rows.groupBy(_prefix(high).alias("_cell")).agg(F.sum("_size").alias("bytes"), F.count("*").alias("rows"))
    levels = cells.select("*", F.explode(F.sequence(F.lit(low), F.lit(high))).alias("depth"))
    levels = levels.withColumn("bucket", F.expr(f"shiftrightunsigned(_cell, {high} - depth)"))
    bucket = W.partitionBy("depth", "bucket")
    sized = levels.select("_cell", "depth", "bucket", F.sum("bytes").over(bucket).alias("bytes"), F.sum("rows").over(bucket).alias("rows"))
    fits = (F.col("bytes") <= limit) | (F.col("rows") == 1)
    leaf = F.min(F.when(fits, F.struct("depth", "bucket", "bytes")))
    return sized.groupBy("_cell").agg(leaf.alias("_leaf"))


def assign_shards(documents: DataFrame, max_bytes: int) -> DataFrame:
    """``documents`` with ``shard`` (the bits of its bucket, ``all`` if there is one) and
    ``shard_bytes``.

    Bytes are those of ``text`` in UTF-8; a null text has none.  A document over the limit
    has a shard of its own.  Rows with the same id, or none, go together while they fit;
    beyond that they are numbered and dealt to further shards, ``bits-partition-number``,
    each within the limit.  Columns of those names are replaced.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    documents, columns = set_aside(documents.drop("shard", "shard_bytes"), "doc_id", "text")
    rows = documents.withColumns({"_hash": F.xxhash64(F.col("doc_id").cast("string")), "_size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")})
    placed, open_, low = rows.withColumn("_leaf", F.lit(None).cast("struct<depth:int,bucket:bigint,bytes:bigint>")), rows.select("_hash", "_size"), 0
    while low < _DEEPEST:
        cells = _directory(open_, low, max_bytes).checkpoint()
        found = cells.withColumnRenamed("_leaf", "_found")
        placed = placed.withColumn("_cell", _prefix(low + _STEP)).join(found, "_cell", "left")
        placed = placed.withColumn("_leaf", F.coalesce("_leaf", "_found")).drop("_cell", "_found")
        over = cells.where("_leaf IS NULL").select("_cell")
        if over.isEmpty():
            break
        open_ = open_.withColumn("_cell", _prefix(low + _STEP)).join(over, "_cell", "left_semi").drop("_cell")
        low += _STEP
    bits = F.when(F.col("_leaf.depth") == 0, "all").otherwise(F.expr("lpad(bin(_leaf.bucket), _leaf.depth, '0')"))
    placed = placed.withColumns({"shard": bits, "shard_bytes": F.col("_leaf.bytes")})
    if low >= _DEEPEST:
        placed = placed.where("_leaf IS NOT NULL").unionByName(_number(placed.where("_leaf IS NULL"), max_bytes))
    return placed.select(*columns, "shard", "shard_bytes")


def _number(same: DataFrame, limit: int) -> DataFrame:
    """Rows of one id that are too many for a shard: each partition fills shards in turn."""
    own = W.partitionBy("_hash", "_part").orderBy("_size")
    # Any two neighbouring half-full slots hold over half the limit, and none holds more than all of it.
    slot = F.when(F.col("_size") * 2 > limit, F.concat(F.lit("x"), F.row_number().over(own))).otherwise(
        F.floor((F.sum("_size").over(own.rowsBetween(W.unboundedPreceding, 0)) - 1) / (limit / 2)).cast("string"))
    numbered = same.withColumn("_part", F.spark_partition_id()).withColumn("_slot", slot)
    numbered = numbered.withColumn("shard", F.concat_ws("-", F.lpad(F.bin(_prefix(_DEEPEST)), _DEEPEST, "0"), "_part", "_slot"))
    return numbered.withColumn("shard_bytes", F.sum("_size").over(W.partitionBy("_hash", "_part", "_slot"))).drop("_part", "_slot")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write each shard to a folder of its own."""
    assigned.repartition("shard").write.partitionBy("shard").parquet(path)
