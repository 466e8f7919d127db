"""The prefix tree of conversations against one built from the rebuilt texts."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from obslake.llm.conversation_trie import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_tree(rows):
    own = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(ts)] for c, ts in own.items()}
    built = {}
    for c in turns:
        h = zlib.crc32(str(c).encode()) % 9
        built[c] = tuple(turns.get(c - c % 5, [])[:h] + turns[c][h:])
    members = defaultdict(list)
    for c, ts in built.items():
        for d in range(len(ts) + 1):
            members[ts[:d]].append(c)
    children = defaultdict(set)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    out = []
    for node, convs in members.items():
        below = [x for x in members if x[: len(node)] == node]
        ends = ",".join(str(c) for c in sorted(convs) if len(built[c]) == len(node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), len(children[node]), sum(not children[x] for x in below),
                    sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out)


def tree(spark, rows):
    conv = F.col("conv_id")
    found = prefix_tree(spark.createDataFrame(rows, SCHEMA), conv - conv % 5, F.crc32(conv.cast("string")) % 9)
    return sorted(tuple(-1 if v is None else v for v in r) for r in found.collect())


def test_equals_rebuilt_texts(spark):
    r = random.Random(1)
    # Made-up turns: few different ones, so that prefixes meet; nulls, ties and repeated rows.
    rows = []
    for conv in r.sample(range(200), 120):
        for turn in range(r.randint(1, 14)):
            rows.append((conv, r.choice([turn, turn, None]) if r.random() < 0.2 else turn, r.choice(["user", "assistant", None]) if turn > 2 else "user", r.choice(["hi", "é", "", None]) if turn > 2 else "hi", "x"))
    rows += rows[:9] + [(conv, t, "user", "the same", "x") for conv in range(1000, 1100, 5) for t in range(12)] + [(None, 1, "user", "no id", "x")]
    rows += [(2000, t, "user", f"turn {t % 7}", "x") for t in range(400)] + [(2001, 0, "user", "very long " * 50_000, "x")]
    assert tree(spark, rows) == plain_tree(rows)


def test_role_and_text_do_not_run_together(spark):
    rows = [(0, t, "ab", "c", "x") for t in range(9)] + [(5, t, "a", "bc", "x") for t in range(9)]
    assert tree(spark, rows) == plain_tree(rows)


def test_empty_table(spark):
    assert tree(spark, []) == []
