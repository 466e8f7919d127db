"""A prefix tree of conversations of which many continue the same opening.

A conversation can borrow its first turns from another one.  The tree is built without ever
writing such a conversation out.  The fingerprint of a row of turns is a sum of the turns'
hashes, each times a power of a base; two rows behind one another have the sum of both, the
second moved by a power.  So the fingerprint of any prefix follows from two stored sums: one
of the opening, one of the conversation's own turns.  Equal fingerprints at one depth are a
node of the tree.  That its members are equal is then verified from node to node: they
must share the node above and refer to the same stored turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from obslake.session import ensure_checkpoint_dir

_PRIME = (1 << 31) - 1
#: One base for each of the numbers that make up a fingerprint.
_BASES = (1_103_515_245, 1_389_796_549, 1_812_433_253)
_F = [f"f{k}" for k in range(len(_BASES))]
_ABOVE = [f"above{k}" for k in range(len(_BASES))]
_NODE = ["depth", *_F]


def _power(base: int, exponent: Column) -> Column:
    """``base`` to a power below 2**31, by repeated squaring."""
    result = F.lit(1).cast("long")
    for bit in range(31):
        factor = F.when(exponent.bitwiseAND(1 << bit) != 0, F.lit(pow(base, 1 << bit, _PRIME)).cast("long"))
        result = result * F.coalesce(factor, F.lit(1).cast("long")) % _PRIME
    return result


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Turns with their place ``at`` from 1, a reference to what they say (``ref0``, ``ref1``:
    120 bits of a SHA-256), its UTF-8 ``bytes``, and the sums ``f0`` to ``f2`` up to each."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    told = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    turns = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *told)
    turns = turns.withColumn("at", F.row_number().over(order))
    said = F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    turns = turns.select("conv_id", "at", F.octet_length("text").cast("long").alias("bytes"), said.alias("said"))
    refs = [F.conv(F.substring("said", 1 + 15 * k, 15), 16, 10).cast("long").alias(f"ref{k}") for k in (0, 1)]
    turns = turns.select("conv_id", "at", "bytes", *refs)
    hashes = [F.col("ref0"), F.col("ref1"), F.shiftright("ref0", 29)]
    so_far = Window.partitionBy("conv_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    sums = [(F.sum((1 + x % (_PRIME - 1)) * _power(b, F.col("at")) % _PRIME).over(so_far) % _PRIME).alias(f) for x, b, f in zip(hashes, _BASES, _F, strict=True)]
    return turns.select("*", *sums)


def prefixes(turns: DataFrame, base: Column, shared: Column, most_shared: int) -> DataFrame:
    """One row for each conversation and depth, from 0, after its first turns are those of
    the conversation ``base`` (``shared`` of them, at most ``most_shared``) and the others its own.

    ``length`` is the rebuilt conversation's; only numbers are joined, never texts.
    """
    head = F.struct("at", "bytes", "ref0", "ref1", *_F)
    each = turns.groupBy("conv_id").agg(F.max("at").alias("n"), F.array_sort(F.collect_list(F.when(F.col("at") <= most_shared, head))).alias("heads"))
    lent = each.select(F.col("conv_id").alias("_base"), F.col("heads").alias("lent"))
    each = each.select("*", base.alias("_base"), shared.cast("int").alias("shared")).join(lent, "_base", "left")
    each = each.withColumn("lent", F.slice(F.coalesce("lent", F.array().cast(lent.schema["lent"].dataType)), F.lit(1), F.col("shared")))
    each = each.withColumn("k", F.size("lent")).withColumn("length", F.col("k") + F.greatest(F.col("n") - F.col("shared"), F.lit(0)))
    opening = each.select("conv_id", "length", F.explode("lent").alias("t")).select("conv_id", "length", F.col("t.at").alias("depth"), "t.bytes", "t.ref0", "t.ref1", *[f"t.{f}" for f in _F])
    zero = F.lit(0).cast("long")
    root = each.select("conv_id", "length", F.lit(0).alias("depth"), *[zero.alias(c) for c in ("bytes", "ref0", "ref1", *_F)])

    # What the opening lent, and then the own turns without the own opening, moved to their new place.
    own = turns.join(each.where("n > shared").select("conv_id", "length", "shared", "k", F.get("lent", F.col("k") - 1).alias("_lent"), F.get("heads", F.col("shared") - 1).alias("_own")), "conv_id")
    moved = []
    for b, f in zip(_BASES, _F, strict=True):
        back = F.element_at(F.array(*[F.lit(pow(b, -k, _PRIME)).cast("long") for k in range(most_shared + 1)]), F.col("shared") - F.col("k") + 1)
        rest = F.pmod(F.col(f) - F.coalesce(f"_own.{f}", zero), F.lit(_PRIME))
        moved.append(((F.coalesce(f"_lent.{f}", zero) + rest * back % _PRIME) % _PRIME).alias(f))
    own = own.where("at > shared").select("conv_id", "length", (F.col("k") + F.col("at") - F.col("shared")).alias("depth"), "bytes", "ref0", "ref1", *moved)
    return root.unionByName(opening).unionByName(own)


def _ends(members: DataFrame) -> DataFrame:
    """For each node the SHA-256 of the ids of the conversations that end there.

    The ids of a node are hashed in order as they stream by, so that a node at which very
    many conversations end needs no more memory than any other.
    """

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None

        def row(done: list) -> pa.RecordBatch:
            columns = list(zip(*done, strict=True)) if done else [[]] * (len(_NODE) + 1)
            types = [pa.int32(), *[pa.int64()] * len(_F), pa.string()]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=[*_NODE, "ends_sha256"])

        for batch in batches:
            done = []
            for *here, conv in zip(*(batch[c].to_pylist() for c in (*_NODE, "conv_id")), strict=True):
                if here == node:
                    digest.update(b",%d" % conv)
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = here, hashlib.sha256(b"%d" % conv)
            yield row(done)
        yield row([(*node, digest.hexdigest())] if node else [])

    last = members.where("depth = length").select(*_NODE, "conv_id")
    last = last.repartition(*_NODE).sortWithinPartitions(*_NODE, "conv_id")
    return last.mapInArrow(hashes, f"depth int, {', '.join(f'{f} long' for f in _F)}, ends_sha256 string")


def prefix_tree(conversations: DataFrame, base: Column, shared: Column, most_shared: int = 8) -> DataFrame:
    """The nodes of the prefix tree of all conversations (``conv_id``, ``turn``, ``role``, ``text``).

    ``base`` and ``shared``, expressions of ``conv_id``, name the conversation whose first
    turns open it and how many (0 to ``most_shared``).  The first ``shared`` turns of its own
    fall away.  A base that is missing lends nothing, a short one all it has.

    A node is a distinct row of first turns; its members are the conversations that start
    with it.  Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (in its subtree), ``saved_tokens`` (text bytes
    that the subtree stores once instead of for each member) and ``ends_sha256`` (of the
    sorted ids of members that end there).

    Turns are ordered by ``turn``, null first, then role and text; a null role or text is
    empty, so repeated rows are further turns.  Rows without ``conv_id`` are left out; an
    empty table has no node; other columns do not matter.
    """
    ensure_checkpoint_dir(conversations.sparkSession)
    paths = prefixes(numbered_turns(conversations), base, shared, most_shared).repartition("conv_id")
    path = Window.partitionBy("conv_id").orderBy("depth")
    members = paths.select("*", *[F.lag(f).over(path).alias(a) for f, a in zip(_F, _ABOVE, strict=True)]).checkpoint()

    # Each node is counted along the path of its smallest member, so no path is joined to a
    # node that very many share.
    first = members.groupBy(*_NODE).agg(F.min("conv_id").alias("conv_id"), (F.max("length") == F.col("depth")).alias("leaf"))
    own = members.join(first.select("conv_id", "depth", F.lit(1).alias("owner"), F.col("leaf").cast("int").alias("leaf")), ["conv_id", "depth"], "left").fillna(0, ["owner", "leaf"])
    below = path.rowsBetween(0, Window.unboundedFollowing)
    counted = own.select(
        "*",
        F.coalesce(F.lead("owner").over(path), F.lit(0)).alias("child"),
        F.sum("leaf").over(below).alias("leaves"),
        F.sum(F.when(F.col("owner") == 0, F.col("bytes")).otherwise(0)).over(below).alias("saved"),
    )
    alike = [F.min(c).eqNullSafe(F.max(c)) for c in ("ref0", "ref1", *_ABOVE)]
    same = alike[0]
    for x in alike[1:]:
        same = same & x
    nodes = counted.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum("child").alias("n_children"), F.sum("leaves").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"), same.alias("_same"), *[F.min(a).alias(a) for a in _ABOVE],
    )
    nodes = nodes.withColumn("conv_id", F.when(F.col("_same"), F.col("conv_id")).otherwise(F.raise_error(F.lit("different turns have one fingerprint"))))
    parents = first.select((F.col("depth") + 1).alias("depth"), *[F.col(f).alias(a) for f, a in zip(_F, _ABOVE, strict=True)], F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(_ends(members), _NODE, "left").join(parents, ["depth", *_ABOVE], "left")
    none = hashlib.sha256(b"").hexdigest()
    return found.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"),
    )
