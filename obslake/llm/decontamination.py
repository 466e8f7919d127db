"""Find documents that contain passages of a benchmark, by spaced seeds.

A seed is the hash of some of the words in a short window; a fixed mask says which words
count, so a replaced word at an ignored place does not hide a match.  Items and documents have
seeds at every word.  Around each hit the item and the document are laid side by side, and
enough of the words must agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Words that count in each mask.  Wherever a fifth of 13 to 20 words is replaced, at least one
#: mask fits somewhere on words that are left.
MASKS = ((0, 1, 2, 3, 5, 6), (0, 1, 2, 4, 8, 9), (0, 5, 8, 9, 10, 11))
SHORTEST = 13
#: Bytes of benchmark seeds up to which every executor gets a copy.
BROADCAST_BYTES = 64 << 20
_SEED_BYTES = 40


def words(text: str) -> Column:
    """Lower-case runs of letters and digits."""
    return F.expr(rf"filter(split(lower({text}), r'[^\p{{L}}\p{{N}}]+'), w -> w != '')")


def _seeds(frame: DataFrame, keep: list[str]) -> DataFrame:
    one = lambda m, mask: f"struct(p AS place, xxhash64({m}, {', '.join(f'w[p + {k}]' for k in mask)}) AS seed)"
    places = lambda mask: f"slice(sequence(0, size(w)), 1, greatest(0, size(w) - {mask[-1]}))"
    every = ", ".join(f"transform({places(mask)}, p -> {one(m, mask)})" for m, mask in enumerate(MASKS))
    rows = frame.select(*keep, F.expr("transform(words, x -> xxhash64(x))").alias("w"))
    return rows.select(*keep, F.expr(f"inline(concat({every}))"))


def _whole_items(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Items that a document has word for word, found by the hash of all their words."""
    items = items.select("item_id", F.size("words").alias("n"), F.xxhash64("words").alias("name"))
    lengths = sorted(r.n for r in items.select("n").distinct().collect())
    places = lambda n: f"slice(sequence(1, size(words) + 1), 1, greatest(0, size(words) - {n - 1}))"
    windows = ", ".join(f"transform({places(n)}, p -> struct({n} AS n, xxhash64(slice(words, p, {n})) AS name))" for n in lengths)
    found = texts.select("doc_id", words("text").alias("words")).select("doc_id", F.expr(f"inline(array_distinct(concat({windows or 'array(struct(0 AS n, 0L AS name))'})))"))
    return found.join(items, ["n", "name"]).select("doc_id", "item_id", F.col("n").alias("matched_words"))


def find_leaks(documents: DataFrame, benchmark: DataFrame, overlap: int = 20, agree: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item of which it has a passage.

    Returns ``doc_id``, ``item_id`` and ``matched_words``, the most that agree in ``overlap``
    words in a row, or in the whole item if that is shorter; at least the share ``agree`` must.
    Items below 13 words count only word for word.  Null texts match nothing; repeated rows count once.
    """
    items = benchmark.select("item_id", words("text").alias("words")).where(F.size("words") > 0).distinct()
    short, items = items.where(F.size("words") < SHORTEST), items.where(F.size("words") >= SHORTEST)
    seeds = _seeds(items, ["item_id"]).withColumnRenamed("place", "item_place").distinct()
    if seeds.count() * _SEED_BYTES <= BROADCAST_BYTES:
        seeds = F.broadcast(seeds)
    texts = documents.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")
    hits = _seeds(texts.select("row", words("text").alias("words")), ["row"]).join(seeds, "seed")
    hits = hits.select("row", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).distinct()
    hits = hits.join(items.withColumnRenamed("words", "item"), "item_id")
    by_document = hits.groupBy("row").agg(F.collect_list(F.struct("item_id", "shift", "item")).alias("hits"))
    found = texts.join(by_document, "row").select("doc_id", words("text").alias("words"), "hits")
    found = found.select("doc_id", "words", F.inline("hits"))
    # 1 where the words laid side by side agree; then the best stretch of them.
    found = found.withColumn("same", F.expr("transform(item, (x, i) -> int(i + shift >= 0 AND x <=> get(words, i + shift)))"))
    found = found.withColumn("n", F.least(F.lit(overlap), F.size("item")))
    best = F.expr("array_max(transform(sequence(0, size(same) - n), i -> aggregate(slice(same, i + 1, n), 0, (a, x) -> a + x)))")
    found = found.withColumn("matched_words", best).where(F.col("matched_words") >= F.lit(agree) * F.col("n")).select("doc_id", "item_id", "matched_words")
    if not short.isEmpty():
        found = found.unionByName(_whole_items(texts, short))
    return found.groupBy("doc_id", "item_id").agg(F.max("matched_words").cast("long").alias("matched_words"))
