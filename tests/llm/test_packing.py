"""Packing: an exact round trip against the tokenizer library."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from obslake.llm.packing import pack_documents, piece_lengths, write_buckets

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
#: Made-up texts: empty, special token text, long runs, several scripts.
TEXTS = [None, "", " ", "a", "Hello  world\n\n it's 12345 <|endoftext|> done", "x" * 5000, " \n" * 3000 + "end", "Ärger 日本語 🙂 " * 900, "the quick fox " * 3000]


def test_round_trip(spark):
    rows = [(i, t, i) for i, t in enumerate(TEXTS)] + [(None, "no id", 0), (3, "a", 3)]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, length int"), FILE).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert all(p.offset == 0 and p.length & (p.length - 1) == 0 and p.length <= 2048 and len(p.ids) == 4 * p.length for p in pieces)
    tokenizer, found = Tokenizer.from_file(FILE), defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.start):
        found[p.doc_id].append(p)
    for i, text, _ in rows:
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        mine = found[i] if i != 3 else found[i][::2]
        assert np.frombuffer(b"".join(p.ids for p in mine), "<u4").tolist() == want
        assert {p.doc_tokens for p in mine} == {len(want)}


def test_lengths():
    assert piece_lengths(4096 + 13, 2048) == [2048, 2048, 8, 4, 1]
    assert all(sum(piece_lengths(n, 64)) == n for n in range(1, 300))


def test_buckets(spark, tmp_path):
    pieces = pack_documents(spark.createDataFrame([(1, "a b c d e")], "doc_id long, text string"), FILE)
    write_buckets(pieces, str(tmp_path / "out"))
    assert sum(r["length"] for r in spark.read.parquet(str(tmp_path / "out")).collect()) == pieces.first().doc_tokens


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), FILE).collect() == []
