"""Find windows of a document that also start in a document with a smaller id.

Two operators share this search: they differ in how they choose *anchors*, the
places by which equal windows meet.  An anchor depends only on what lies inside a
window, so equal windows have equal anchors at the same place.  Documents are dealt
into packs, and each step asks one question about names that Spark deals to buckets:

1. Which anchors occur in more than one document?  All others are done.
2. Is the whole stretch of windows around an anchor also in an earlier document?
   That settles copies, however many there are, by one row for each pack.
3. Where stretches around one anchor differ, which of their windows are in an
   earlier document?

The answers go back to the packs as bits.  All steps read the same shuffled
documents, and every row that moves holds many names, so the text moves once.
A name that very many documents share is sent once by each pack.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from obslake.llm.names import block_names, pair, text_bytes

#: to: bucket or pack; pack: who asks; a, b, c: arrays. ``pack`` is negative for what a pack keeps for its next step.
MESSAGE = "to int, pack int, a binary, b binary, c binary"
RESULT = "doc_id long, n_items long, n_removed long, n_spans long, kept binary"
_ARROW = pa.schema([("to", pa.int32()), ("pack", pa.int32()), ("a", pa.binary()), ("b", pa.binary()), ("c", pa.binary())])
_PIECE = 1 << 17
#: The most text that a pack holds on average.
_PACK_BYTES = 32 << 20
_PLACE = np.uint64((1 << 24) - 1)
_LAST_ID = np.iinfo(np.int64).max

#: Gives the items, the bounds of each text in items, and what ``keep`` needs.
Split = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, object]]
#: From items to (names by place, first place in a window, number of places).
Anchors = Callable[[np.ndarray], tuple[np.ndarray, int, int]]


def lowest(names: np.ndarray, width: int) -> np.ndarray:
    """The place of the smallest of each ``width`` names in a row, the first if several are."""
    best, size = (names & ~_PLACE) | np.arange(len(names), dtype=np.uint64), 1
    while size < width:
        step = min(size, width - size)
        best = np.minimum(best[:-step], best[step:])
        size += step
    return (best & _PLACE).astype(np.int64)


class Pack:
    """The documents of one pack as items, with the windows that each anchor stands for."""

    def __init__(self, table: pa.Table, length: int, split: Split, anchors: Anchors):
        # Shuffled rows arrive in any order, and each step applies what the step before found
        # to the same places: a pack has one order, in which equal rows cannot be told apart.
        large = table.set_column(table.column_names.index("text"), "text", table["text"].cast(pa.large_string()))
        table = large.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.length, self.anchors, self.doc_ids = length, anchors, table["doc_id"]
        self.ids = table["doc_id"].fill_null(_LAST_ID).to_numpy()
        self.items, self.bounds, self.source = split(*text_bytes(table["text"]))
        ends = self.bounds[1:] - length + 1
        fits = ends > self.bounds[:-1]
        edge = np.zeros(len(self.items) + 1, np.int8)
        edge[self.bounds[:-1][fits]] += 1
        edge[ends[fits]] -= 1
        self.starts_here = np.cumsum(edge, dtype=np.int8).astype(bool)

    def pieces(self) -> Iterator[tuple[int, np.ndarray]]:
        for a in range(0, len(self.items) - self.length + 1, _PIECE):
            items = self.items[a : a + _PIECE + self.length - 1]
            yield a, items

    def scan(self, stretches: bool = False) -> tuple[np.ndarray, ...]:
        """For each anchor: name, first and last start of its windows, document, and
        with ``stretches`` the name of all that these windows cover."""
        found = [[np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2, np.zeros(0, np.uint64)]]
        for a, items in self.pieces():
            names, first, width = self.anchors(items)
            at = lowest(names[first:], width)[: len(items) - self.length + 1]
            valid = self.starts_here[a : a + len(at)]
            change = np.ones(len(at) + 1, bool)
            change[1:-1] = at[1:] != at[:-1]
            begin, end = change[:-1].copy(), change[1:].copy()
            begin[1:] |= ~valid[:-1]
            end[:-1] |= ~valid[1:]
            s, e = np.flatnonzero(begin & valid), np.flatnonzero(end & valid)
            whole = np.zeros(len(s), np.uint64)
            if stretches:
                windows = block_names(items, self.length)
                whole = pair(pair(windows[s], windows[e]), (e - s).astype(np.uint64))
            found.append([names[at[s] + first], s + a, e + a, whole])
        name, s, e, whole = (np.concatenate(x) for x in zip(*found, strict=True))
        return name, s, e, self.ids[np.searchsorted(self.bounds, s, "right") - 1], whole

    def windows(self, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Name, start and document of every window from each first start to its last."""
        chosen = spread(first, last + 1, len(self.items))
        starts, names = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for a, items in self.pieces():
            here = np.flatnonzero(chosen[a : a + len(items) - self.length + 1])
            if len(here):
                names.append(block_names(items, self.length)[here])
                starts.append(here + a)
        start = np.concatenate(starts)
        return np.concatenate(names), start, self.ids[np.searchsorted(self.bounds, start, "right") - 1]


def spread(first: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
    """True for each of ``n`` places that lies in one of the spans."""
    return np.cumsum(np.bincount(first, minlength=n + 1)[: n + 1] - np.bincount(end, minlength=n + 1)[: n + 1])[:n] > 0


class Question:
    """Names with the ids of their documents, each name once with its smallest id."""

    def __init__(self, name: np.ndarray, ids: np.ndarray, buckets: int, within: np.ndarray | None = None):
        key = name if within is None else pair(name, within)
        order = np.lexsort((ids, key))
        new = np.ones(len(key), bool)
        new[1:] = key[order][1:] != key[order][:-1]
        pick = order[new]
        deal = np.argsort(name[pick] % np.uint64(buckets), kind="stable")
        self.pick, rank = pick[deal], np.empty(len(pick), np.int64)
        rank[deal] = np.arange(len(pick))
        self.of = np.empty(len(key), np.int64)
        self.of[order] = rank[np.cumsum(new) - 1]
        self.later = ids > ids[self.pick][self.of]
        self.cuts = np.searchsorted(name[self.pick] % np.uint64(buckets), np.arange(buckets + 1, dtype=np.uint64))

    def rows(self, pack: int, *arrays: np.ndarray) -> list[tuple]:
        return [(k, pack, *(x[a:b].tobytes() for x in arrays)) for k, (a, b) in enumerate(zip(self.cuts[:-1], self.cuts[1:], strict=True)) if b > a]

    def answers(self, table: pa.Table, column: str) -> np.ndarray:
        """The bit that came back for each of the names that were asked about."""
        bits = np.zeros(len(self.pick), bool)
        for bucket, x in zip(table["pack"].to_pylist(), table[column].to_pylist(), strict=True):
            if bucket >= 0:
                a, b = self.cuts[bucket : bucket + 2]
                bits[a:b] = np.unpackbits(np.frombuffer(x, np.uint8), count=b - a)
        return bits[self.of]


def message(rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) if rows else [[]] * 5
    return pa.table([pa.array([None if isinstance(v, bytes) and not v else v for v in c], t.type) for c, t in zip(columns, _ARROW, strict=True)], schema=_ARROW)


def kept_for(table: pa.Table) -> list[np.ndarray]:
    """What the pack sent itself in its step before."""
    for pack, *x in zip(*(table[c].to_pylist() for c in ("pack", "a", "b", "c")), strict=True):
        if pack < 0:
            return [np.frombuffer(v or b"", np.uint8) for v in x]
    return [np.zeros(0, np.uint8)] * 3


def gathered(table: pa.Table, **kinds: type) -> tuple[list[tuple], np.ndarray, dict[str, np.ndarray]]:
    """Rows to pass on, the row that each name came with, and the names' arrays."""
    rows = list(zip(*(table[c].to_pylist() for c in _ARROW.names), strict=True))
    asks = [r for r in rows if r[1] >= 0]
    out = {k: np.concatenate([np.zeros(0, t), *(np.frombuffer(r[2 + i] or b"", t) for r in asks)]) for i, (k, t) in enumerate(kinds.items())}
    return [r for r in rows if r[1] < 0], np.array([len(r[2]) for r in asks], np.int64), out


def replies(table: pa.Table, sizes: np.ndarray, *bits: np.ndarray) -> list[tuple]:
    asks = [r for r in zip(table["to"].to_pylist(), table["pack"].to_pylist(), strict=True) if r[1] >= 0]
    ends = np.cumsum(sizes)
    return [(pack, to, *(np.packbits(x[e - n : e]).tobytes() for x in bits), *[None] * (3 - len(bits))) for (to, pack), e, n in zip(asks, ends, sizes, strict=True)]


def answer_shared(table: pa.Table) -> pa.Table:
    """For each name, whether more than one document has it."""
    keep, sizes, x = gathered(table, name=np.uint32)
    rows = [np.unpackbits(np.frombuffer(b, np.uint8), count=len(a) // 4) for _, p, a, b, _ in zip(*(table[c].to_pylist() for c in _ARROW.names), strict=True) if p >= 0]
    own = np.concatenate([np.zeros(0, np.uint8), *rows]).astype(bool)
    _, of, count = np.unique(x["name"], return_inverse=True, return_counts=True)
    shared = (count > 1) | (np.bincount(of, own, minlength=len(count)) > 0)
    return message([(-1 - r[1], *r[1:]) for r in keep] + replies(table, sizes // 4, shared[of]))


def answer_earliest(table: pa.Table) -> pa.Table:
    """For each name and variant, whether an earlier document has both, and whether it
    is the earliest of its variant while the name has other variants."""
    keep, sizes, x = gathered(table, name=np.uint64, ids=np.int64, variant=np.uint64)
    name, ids = x["name"], x["ids"]
    variant = x["variant"] if len(x["variant"]) else np.zeros(len(name), np.uint64)
    order = np.lexsort((ids, variant, name))
    n, v, d = name[order], variant[order], ids[order]
    new_name, new = np.ones(len(n), bool), np.ones(len(n), bool)
    new_name[1:] = n[1:] != n[:-1]
    new[1:] = new_name[1:] | (v[1:] != v[:-1])
    earliest = d[new][np.cumsum(new) - 1] if len(n) else d
    by_name = np.cumsum(new_name) - 1
    several = (np.bincount(by_name, new) > 1)[by_name] if len(n) else new
    earlier, open_ = np.empty(len(n), bool), np.empty(len(n), bool)
    earlier[order], open_[order] = earliest < d, several & (earliest == d)
    return message([(-1 - r[1], *r[1:]) for r in keep] + replies(table, sizes // 8, earlier, open_))


def remove_repeats(documents: DataFrame, length: int, split: Split, anchors: Anchors, keep: Callable) -> DataFrame:
    """Remove each item covered by ``length`` items in a row that also start in a
    document with a smaller ``doc_id``, judged on the input.

    Returns one row for each row of ``documents``: ``doc_id``, ``n_items``,
    ``n_removed``, ``n_spans`` (removed runs) and ``kept``, what ``keep`` makes of the
    rest.  A null text is empty; rows without an id count as later than all others;
    rows with the same id never remove each other's text.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // (2 * _PACK_BYTES))
    texts = texts.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(2 * buckets)).cast("int").alias("pack"), "doc_id", "text")

    def load(table: pa.Table) -> Pack:
        return Pack(table, length, split, anchors)

    def own(pack: int, *arrays: np.ndarray) -> tuple:
        return (pack % buckets, -1 - pack, *(x.tobytes() for x in arrays), *[b""] * (3 - len(arrays)))

    def ask_anchors(table: pa.Table) -> pa.Table:
        p = load(table)
        name, _, _, ids, _ = p.scan()
        q = Question(name, ids, buckets)
        several = np.bincount(q.of, q.later, minlength=len(q.pick)) > 0
        pack = table["pack"][0].as_py()
        upper = (name[q.pick] >> np.uint64(32)).astype(np.uint32)
        return message([(k, pack, upper[a:b].tobytes(), np.packbits(several[a:b]).tobytes(), None) for k, (a, b) in enumerate(zip(q.cuts[:-1], q.cuts[1:], strict=True)) if b > a])

    def ask_stretches(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows or not answers.num_rows:
            return message([])
        p, pack = load(table), table["pack"][0].as_py()
        name, _, _, ids, whole = p.scan(stretches=True)
        shared = Question(name, ids, buckets).answers(answers, "a")
        name, ids, whole = name[shared], ids[shared], whole[shared]
        q = Question(name, ids, buckets, whole)
        return message([own(pack, np.packbits(shared)), *q.rows(pack, name[q.pick], ids[q.pick], whole[q.pick])])

    def ask_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows or not answers.num_rows:
            return message([])
        p, pack = load(table), table["pack"][0].as_py()
        name, s, e, ids, whole = p.scan(stretches=True)
        shared = np.unpackbits(kept_for(answers)[0], count=len(name)).astype(bool)
        name, s, e, ids, whole = (x[shared] for x in (name, s, e, ids, whole))
        q = Question(name, ids, buckets, whole)
        gone = q.answers(answers, "a") | q.later
        open_ = q.answers(answers, "b") & ~gone
        names, _, ids = p.windows(s[open_], e[open_])
        w = Question(names, ids, buckets)
        state = own(pack, np.stack([s[gone], e[gone]]), np.stack([s[open_], e[open_]]))
        return message([state, *w.rows(pack, names[w.pick], ids[w.pick], np.zeros(0, np.uint64))])

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        p = load(table)
        gone, open_ = (x.view(np.int64).reshape(2, -1) for x in kept_for(answers)[:2])
        names, start, ids = p.windows(*open_)
        w = Question(names, ids, buckets)
        start = start[w.answers(answers, "a") | w.later]
        removed = spread(np.r_[gone[0], start], np.r_[gone[1], start] + length, len(p.items))
        total = np.r_[0, np.cumsum(removed)]
        begins = removed.copy()
        begins[1:] &= ~removed[:-1]
        edges = p.bounds[:-1][p.bounds[:-1] < len(removed)]
        begins[edges] = removed[edges]
        runs = np.r_[0, np.cumsum(begins)]
        a, b = p.bounds[:-1], p.bounds[1:]
        return pa.table({"doc_id": p.doc_ids, "n_items": b - a, "n_removed": total[b] - total[a], "n_spans": runs[b] - runs[a], "kept": pa.array(keep(p.source, p.bounds, removed), pa.binary())})

    packs = texts.groupBy("pack")
    answers = packs.applyInArrow(ask_anchors, MESSAGE).groupBy("to").applyInArrow(answer_shared, MESSAGE)
    answers = packs.cogroup(answers.groupBy("to")).applyInArrow(ask_stretches, MESSAGE).groupBy("to").applyInArrow(answer_earliest, MESSAGE)
    answers = packs.cogroup(answers.groupBy("to")).applyInArrow(ask_windows, MESSAGE).groupBy("to").applyInArrow(answer_earliest, MESSAGE)
    return packs.cogroup(answers.groupBy("to")).applyInArrow(cut, RESULT)
