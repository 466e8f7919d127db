"""Cut tokenized documents into pieces of power-of-two length.

Each document of n tokens becomes whole sequences of the longest length and one piece for
each bit of the rest.  Every piece is a sequence of its own, so no sequence crosses
documents and none needs padding; pieces of equal length are batched together.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

PIECE = "doc_id long, start long, length long, doc_tokens long, offset long, ids binary"
#: Texts with longer unbroken runs go to a tokenizer whose time does not grow with their square.
_LONG_RUN = 1000
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_ranks(vocabulary: dict[str, int], special: set[str]) -> dict[bytes, int]:
    """The byte strings of a byte-level vocabulary, which writes printable bytes as
    themselves and the others, in order, as the characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    return {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in special}


class Encoder:
    """Token ids of texts by a byte-level BPE tokenizer file."""

    def __init__(self, definition: str):
        import tiktoken
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.careful = Tokenizer.from_str(definition)
        self.quick = tiktoken.Encoding("corpus", pat_str=_SPLIT, mergeable_ranks=byte_ranks(spec["model"]["vocab"], set(special)), special_tokens=special)

    def __call__(self, text: str) -> np.ndarray:
        runs = [len(w) for w in text.split()]
        if max(runs, default=0) > _LONG_RUN or len(text) - sum(runs) - len(runs) > _LONG_RUN:
            return np.array(self.careful.encode(text, add_special_tokens=False).ids, "<u4")
        return self.quick.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)


def piece_lengths(n: int, longest: int) -> list[int]:
    """``n`` as whole pieces of ``longest`` and then its binary digits, largest first."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def pack_documents(documents: DataFrame, tokenizer_file: str, longest: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of all documents, each a sequence of its own.

    A document is its text's token ids and then ``end_id``; a null text is empty.  Returns
    ``doc_id``, ``start`` (the document's ids before the piece), ``length`` (a power of
    two up to ``longest``), ``doc_tokens``, ``sequence_id``, ``offset`` (always 0) and
    ``ids`` (unsigned 32-bit, little-endian).  Repeated rows and rows without an id are
    packed like all others.  The tokenizer file is read once, on the driver.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest piece is a power of two")
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(definition.value)
        for batch in batches:
            rows, waiting = [], 0
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id))
                start = 0
                for n in piece_lengths(len(ids), longest):
                    rows.append((doc, start, n, len(ids), 0, ids[start : start + n].tobytes()))
                    start += n
                waiting += len(ids)
                if waiting > 1 << 20:
                    yield _batch(rows)
                    rows, waiting = [], 0
            yield _batch(rows)

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(cut, PIECE).withColumn("sequence_id", F.monotonically_increasing_id())


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "doc_tokens", "offset", "ids"]
    columns = list(zip(*rows, strict=True)) if rows else [[]] * 6
    return pa.record_batch([pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, columns, strict=True)], names=names)


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write pieces to one folder for each length, from which batches are drawn."""
    pieces.write.partitionBy("length").parquet(path)
