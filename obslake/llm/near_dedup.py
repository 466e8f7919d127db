"""Group near copies by consistent weighted sampling of their word shingles.

A text is the weighted set of its five-word shingles, by count and rarity (TF-IDF).  Improved
consistent weighted sampling draws from such a set so that two texts draw the same with the
probability of their weighted Jaccard similarity.  Texts that agree in a band of three draws are
candidates; each is first compared in full with one text for each of its bands, chosen at random
but alike for all, which joins most groups to classes.  Where a band still has several classes,
its texts are compared across them inside tasks, the most typical text first, until one class is
left or all pairs are judged.  Equal texts are one text throughout, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from obslake.llm.columns import set_aside
from obslake.llm.names import block_names, pair, slices, text_bytes, word_names, word_spans
from obslake.session import ensure_checkpoint_dir

WORDS = 5
BANDS, ROWS = 10, 3
#: Counters for the number of documents with a shingle.  Their number is fixed: a rare shingle
#: shares its counter with others, which bounds how rare it can seem, alike at every size.
COUNTERS = 1 << 18
_BLOCK = 1 << 14
#: Texts and bytes of text for each block of a band that is compared inside a task.
BLOCK_TEXTS, BLOCK_BYTES = 1000, 4 << 20


def _draws() -> tuple[np.ndarray, ...]:
    r = np.random.default_rng(20)
    step = r.gamma(2, 1, 1 << 16).astype(np.float32)
    return step, np.log(r.gamma(2, 1, 1 << 16)).astype(np.float32), r.random(1 << 16).astype(np.float32)


_STEP, _LOG_C, _SHIFT = _draws()
_KEYS = np.random.default_rng(21).integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)


def shingles(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text: text, name and count; and a name for each whole
    text.  A text of one to four words is one shingle, one without words has none."""
    data, bounds = text_bytes(texts)
    starts, ends, words = word_spans(data, bounds)
    names = word_names(data, starts, ends)
    size = np.diff(words)
    whole = np.zeros(len(size), np.uint64)
    some = size > 0
    if len(names):
        place = np.arange(len(names)) - np.repeat(words[:-1], size)
        whole[some] = np.add.reduceat(pair(names, place.astype(np.uint64)), words[:-1][some])
    last = np.repeat(words[1:], size) - WORDS
    at = np.flatnonzero(np.arange(len(names)) <= last)
    short = np.flatnonzero(some & (size < WORDS))
    name = np.r_[block_names(names, WORDS)[at], whole[short]]
    text = np.r_[np.repeat(np.arange(len(size)), size)[at], short]
    order = np.lexsort((name, text))
    name, text = name[order], text[order]
    new = np.ones(len(name), bool)
    new[1:] = (name[1:] != name[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    return text[first], name[first], np.diff(np.r_[first, len(name)]), whole


def count_documents(documents: DataFrame) -> np.ndarray:
    """How rare the shingles of each counter are: the log of all documents over those that have one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, n = np.zeros(COUNTERS, np.int64), 0
        for batch in batches:
            n += batch.num_rows
            for (texts,) in slices(batch["text"]):
                counts += np.bincount(shingles(texts)[1] % np.uint64(COUNTERS), minlength=COUNTERS)
        blocks = range(COUNTERS // _BLOCK)
        yield pa.record_batch({"block": pa.array(blocks, pa.int32()), "n": pa.array([n] * len(blocks), pa.int64()), "counts": pa.array([counts[b * _BLOCK : (b + 1) * _BLOCK].astype(np.uint32).tobytes() for b in blocks], pa.binary())})

    def total(table: pa.Table) -> pa.Table:
        counts = np.zeros(_BLOCK, np.int64)
        for x in table["counts"]:
            counts += np.frombuffer(x.as_py(), np.uint32)
        return pa.table({"block": table["block"][:1], "n": [pc.sum(table["n"]).as_py()], "counts": [counts.tobytes()]})

    schema = "block int, n long, counts binary"
    rows = documents.select("text").mapInArrow(count, schema).groupBy("block").applyInArrow(total, schema).collect()
    counts, n = np.ones(COUNTERS), max([1, *(r.n for r in rows)])
    for r in rows:
        counts[r.block * _BLOCK : (r.block + 1) * _BLOCK] = np.maximum(1, np.frombuffer(r.counts, np.int64))
    return np.log1p(n / counts).astype(np.float32)


def sample_bands(text: np.ndarray, name: np.ndarray, weight: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Band keys of ``n`` texts (rows), zero for texts without shingles; and 16 bits of each draw."""
    drawn = np.full((n, len(_KEYS)), np.uint64(0))
    log = np.log(weight, dtype=np.float32)
    begin = np.flatnonzero(np.diff(text, prepend=-1))
    for k, key in enumerate(_KEYS if len(name) else []):
        h = name * key
        h ^= h >> np.uint64(31)
        h *= key
        draw = (h >> np.uint64(48)).astype(np.int64)
        step, shift = _STEP[draw], _SHIFT[draw]
        level = np.floor(log / step + shift)
        # Positive floats sort as their bits do; what follows them tells the shingle and level.
        rank = (_LOG_C[draw] - step * (level - shift + 1) + np.float32(4096)).view(np.uint32).astype(np.uint64) << np.uint64(32)
        rank |= (h + level.astype(np.int64).astype(np.uint64) * key) & np.uint64(0xFFFFFFFF)
        drawn[text[begin], k] = np.minimum.reduceat(rank, begin)
    bands = drawn[:, ::ROWS]
    for r in range(1, ROWS):
        bands = pair(bands, drawn[:, r::ROWS])
    bands = np.where(np.isin(np.arange(n), text[begin])[:, None], pair(bands, np.arange(BANDS, dtype=np.uint64)[None, :]), np.uint64(0))
    return bands, drawn.astype(np.uint16)


def text_name(text: Column) -> Column:
    """A name for a text's sequence of words; texts that differ in white space alone share it."""

    @F.arrow_udf("long")
    def name(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *(shingles(t)[3].view(np.int64) for (t,) in slices(batch))]))

    return name(F.coalesce(text.cast("string"), F.lit("")))


def _compare(rarity: np.ndarray):
    def weights(texts: pa.ChunkedArray) -> tuple[np.ndarray, ...]:
        text, name, count, _ = shingles(texts)
        return text, name, count * rarity[name % np.uint64(COUNTERS)]

    @F.arrow_udf("double")
    def similarity(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for a, b in batches:
            out = [np.zeros(0)]
            for left, right in slices(a, b):
                text, name, weight = (np.concatenate(x) for x in zip(weights(left), weights(right), strict=True))
                order = np.lexsort((name, text))
                text, name, weight = text[order], name[order], weight[order]
                both = np.flatnonzero((name[1:] == name[:-1]) & (text[1:] == text[:-1]))
                common = np.bincount(text[both], np.minimum(weight[both], weight[both + 1]), minlength=len(left))
                total = np.bincount(text, weight, minlength=len(left))
                out.append(common / np.maximum(total - common, 1e-9))
            yield pa.array(np.concatenate(out))

    return similarity


def join_classes(texts: pa.ChunkedArray, draws: np.ndarray, classes: np.ndarray, rarity: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Links between the classes of ``texts``: enough to join all that have texts of similarity
    ``least`` or more.  Texts are compared in full if about as many of their draws agree."""
    n, classes, links, sets = len(classes), classes.copy(), [], None
    typical = np.zeros(n, np.int64)
    for draw in draws.T:
        _, of, count = np.unique(draw, return_inverse=True, return_counts=True)
        typical += count[of]
    # Four standard deviations below what texts of the least similarity have in common.
    enough = int(least * draws.shape[1] - 4 * np.sqrt(draws.shape[1] * least * (1 - least)))
    left = np.ones(n, bool)
    for k in np.argsort(-typical, kind="stable"):
        left[k] = False
        others = np.flatnonzero(left & (classes != classes[k]))
        others = others[(draws[others] == draws[k]).sum(1) >= enough]
        if not len(others):
            continue
        if sets is None:
            text, name, count, _ = shingles(texts)
            weight = count * rarity[name % np.uint64(COUNTERS)]
            sets = np.unique(name, return_inverse=True)[1], weight, np.searchsorted(text, np.arange(n + 1)), np.bincount(text, weight, minlength=n)
            own = np.zeros(len(name), weight.dtype)
        name, weight, bounds, total = sets
        mine = slice(bounds[k], bounds[k + 1])
        own[name[mine]] = weight[mine]
        size = np.diff(bounds)[others]
        begin = np.cumsum(size) - size
        at = np.arange(int(size.sum())) + np.repeat(bounds[others] - begin, size)
        common = np.add.reduceat(np.minimum(weight[at], own[name[at]]), begin, dtype=np.float64)
        own[name[mine]] = 0
        found = np.unique(classes[others[common >= least * (total[others] + total[k] - common)]])
        links += [(int(x), int(classes[k])) for x in found]
        classes[np.isin(classes, found)] = classes[k]
    return links


def _open_bands(bands: DataFrame, classes: DataFrame) -> DataFrame:
    """``unit``, ``text_name`` and ``class`` for all texts to compare: any two texts of a band that
    are in different classes share a unit.

    The largest class of a band and the rest are dealt to blocks; a unit is a block of the rest
    with another block, so its size is bounded and texts of the largest class never meet.
    """
    bands = bands.join(classes, "text_name", "left").withColumn("class", F.coalesce("class", "text_name"))
    sizes = bands.groupBy("band", "class").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    sizes = sizes.groupBy("band").agg(F.max(F.struct("n", "size", "class")).alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size"))
    # Of two texts, each has met the other already.
    sizes = sizes.where("n > 2 AND n > main.n")
    blocks = lambda n, size: F.expr(f"1 + ({n}) div {BLOCK_TEXTS} + ({size}) div {BLOCK_BYTES}")
    sizes = sizes.select("band", F.col("main.class").alias("main"), blocks("main.n", "main.size").alias("m"), blocks("n - main.n", "size - main.size").alias("r"))
    dealt = bands.join(sizes, "band").withColumn("block", F.expr("if(class = main, pmod(xxhash64(text_name), m), m + pmod(xxhash64(text_name), r))"))
    others = F.expr("if(class = main, sequence(m, m + r - 1), sequence(0L, m + r - 1))")
    dealt = dealt.select("band", "text_name", "class", "block", F.explode(others).alias("other"))
    return dealt.select(F.xxhash64("band", F.least("block", "other"), F.greatest("block", "other")).alias("unit"), "text_name", "class")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``class``, the smallest node that links ``a`` - ``b`` lead to.

    Each round points all neighbours of a node to the smallest of them, first those above
    the node and then those below; a few rounds leave only stars.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        below = edges.join(least, "a")
        edges = below.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").union(least).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("class")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("class")).distinct())
        before = now


def near_classes(documents: DataFrame, least: float = 0.8) -> DataFrame:
    """``doc_id``, ``text_name`` and ``class`` for each row: rows of a class have equal words or
    are linked by texts whose weighted Jaccard similarity is ``least`` or more.

    A null text is empty; texts without words are equal.  Repeated rows and rows without an id
    are classed like all others.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rarity = count_documents(texts)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for (t,) in slices(batch["text"]):
                text, name, count, whole = shingles(t)
                bands, draws = sample_bands(text, name, count * rarity[name % np.uint64(COUNTERS)], len(t))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(t) + 1, dtype=np.int32) * BANDS), pa.array(bands.view(np.int64).ravel()))
                size = pc.cast(pc.binary_length(t), pa.int64()).combine_chunks()
                yield pa.record_batch({"row": batch["row"].slice(at, len(t)), "doc_id": batch["doc_id"].slice(at, len(t)), "text_name": pa.array(whole.view(np.int64)), "size": size, "bands": lists, "draws": pa.array([d.tobytes() for d in draws], pa.binary())})
                at += len(t)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Units come whole and one after another; the last of a batch can go on in the next."""
        kept: list[pa.RecordBatch] = []

        def links(rows: pa.Table) -> Iterator[tuple[int, int]]:
            unit = rows["unit"].to_numpy()
            cuts = [0, *(np.flatnonzero(unit[1:] != unit[:-1]) + 1), len(unit)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                part = rows.slice(a, b - a)
                draws = np.frombuffer(b"".join(part["draws"].to_pylist()), np.uint16).reshape(b - a, -1)
                yield from join_classes(part["text"], draws, part["class"].to_numpy(), rarity, least)

        def batch_of(found: list[tuple[int, int]]) -> pa.RecordBatch:
            return pa.record_batch({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

        for batch in batches:
            if not batch.num_rows:
                continue
            unit = batch["unit"].to_numpy()
            last = int(np.flatnonzero(unit != unit[-1])[-1]) + 1 if unit[0] != unit[-1] else 0
            if last or (kept and kept[0]["unit"][0].as_py() != unit[0]):
                yield batch_of(list(links(pa.Table.from_batches([*kept, batch.slice(0, last)]))))
                kept = []
            kept.append(batch.slice(last))
        if kept:
            yield batch_of(list(links(pa.Table.from_batches(kept))))

    signed = texts.mapInArrow(sign, "row long, doc_id long, text_name long, size long, bands array<long>, draws binary").checkpoint()
    bands = signed.where("text_name <> 0").groupBy("text_name").agg(F.first("bands").alias("bands"), F.first("size").alias("size")).select("text_name", "size", F.explode("bands").alias("band"))
    # Another text of the band for each band, so that no text is judged by one comparison alone.
    order = F.xxhash64("band", "text_name")
    met = bands.groupBy("band").agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1")
    chosen = bands.join(met, "band").withColumn("order", order)
    pivots = chosen.where("order = first").select("band", F.col("text_name").alias("b"))
    pairs = chosen.where("order <> first").select("band", F.col("text_name").alias("a")).join(pivots, "band")
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()

    ends = pairs.select(F.explode(F.array("a", "b")).alias("text_name")).distinct()
    chosen = signed.join(ends, "text_name").groupBy("text_name").agg(F.min("row").alias("row"), F.first("draws").alias("draws"))
    named = texts.select("row", "text").join(chosen, "row").dropDuplicates(["text_name"]).select("text_name", "text", "draws").checkpoint()
    left, right = (named.select("text_name", "text").toDF(x, f"text_{x}") for x in "ab")
    alike = pairs.join(left, "a").join(right, "b").where(_compare(rarity)("text_a", "text_b") >= least).select("a", "b")
    classes = components(alike).withColumnRenamed("node", "text_name").checkpoint()

    rest = _open_bands(bands.join(met.where("n > 2").select("band"), "band"), classes).join(named, "text_name")
    joined = rest.repartition("unit").sortWithinPartitions("unit").select("unit", "class", "draws", "text").mapInArrow(compare, "a long, b long")
    joined = components(joined).toDF("class", "joined")
    classes = ends.join(classes, "text_name", "left").withColumn("class", F.coalesce("class", "text_name"))
    classes = classes.join(joined, "class", "left").select("text_name", F.coalesce("joined", "class").alias("class"))
    return signed.select("doc_id", "text_name").join(classes, "text_name", "left").select("doc_id", "text_name", F.coalesce("class", "text_name").alias("class"))


def class_ids(classed: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest ``doc_id`` of its class."""
    first = classed.groupBy("class").agg(F.min("doc_id").alias("class_id"))
    return classed.join(first, "class").select("doc_id", "class_id")


def keep_one_of_each(documents: DataFrame, least: float = 0.8) -> DataFrame:
    """``documents`` with one row of each class of near copies, that of the smallest ``doc_id``."""
    last = F.lit(2**63 - 1)
    first = near_classes(documents, least).groupBy("class").agg(F.min(F.struct(F.coalesce("doc_id", last).alias("_id"), F.col("text_name").alias("_name"))).alias("first")).select("first.*")
    documents, columns = set_aside(documents, "doc_id", "text")
    rows = documents.withColumns({"_id": F.coalesce(F.col("doc_id").cast("long"), last), "_name": text_name(F.col("text"))})
    return rows.join(first, ["_name", "_id"]).dropDuplicates(["_name", "_id"]).select(*columns)
