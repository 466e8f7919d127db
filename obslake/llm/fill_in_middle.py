"""Turn texts into fill-in-the-middle examples by rotating blocks in place.

A text is cut into prefix, middle and suffix at two token ends.  Marks are inserted into
its bytes before each part, and exchanging two neighbouring blocks gives the order wanted:
``<P>prefix<S>suffix<M>middle`` (psm) or ``<S>suffix<P>prefix<M>middle`` (spm).  A block
exchange is three reversals within the text's own bytes, and the same exchange
the other way round gives the text back exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from obslake.llm.names import slices, text_bytes, word_spans

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_MARK = 3
EXAMPLE = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"
_ARROW = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.binary())])


def exchange(data: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange the neighbouring blocks ``start:middle`` and ``middle:end`` by three reversals."""
    view = np.frombuffer(data, np.uint8)
    for a, b in ((start, middle), (middle, end), (start, end)):
        half = (b - a) // 2
        left = view[a : a + half].copy()
        view[a : a + half] = view[b - half : b][::-1]
        view[b - half : b] = left[::-1]


def transform(text: bytes, prefix_end: int, middle_end: int, form: str) -> bytes:
    """The example of a text cut at two byte positions."""
    data = bytearray(text)
    for place, mark in ((middle_end, SUFFIX), (prefix_end, MIDDLE), (0, PREFIX)):
        data[place:place] = mark
    exchange(data, 0 if form == "spm" else prefix_end + _MARK, middle_end + 2 * _MARK, len(data))
    return bytes(data)


def restore(output: bytes, form: str) -> bytes:
    """The exact text behind an example, from the example and its form alone."""
    if form == "plain":
        return output
    data, middle = bytearray(output), output.index(MIDDLE)
    if form == "spm":
        second, start = output.index(PREFIX), 0
        prefix_end = middle - second - _MARK
    else:
        second, start = middle, output.index(SUFFIX)
        prefix_end = start - _MARK
    exchange(data, start, second, len(data))
    middle_end = prefix_end + len(output) - middle - _MARK
    for place in (middle_end + 2 * _MARK, prefix_end + _MARK, 0):
        del data[place : place + _MARK]
    return bytes(data)


def fill_in_middle(documents: DataFrame, seed: int = 42, share: int = 50, spm_share: int = 80) -> DataFrame:
    """One example for each document.

    A token is a word with the white space before it, or white space at the end.  The cuts
    and the form follow from the SHA-256 of ``seed:doc_id``: ``share`` percent of the texts
    are transformed, ``spm_share`` percent of these to spm and the others to psm.  A text
    that is null, empty or contains a mark stays ``plain``, whatever its length.  Returns
    ``doc_id``, ``n`` (tokens), ``form``, ``prefix_chars`` and ``middle_chars`` (characters,
    null where plain) and ``output`` (UTF-8).  Repeated rows give repeated examples; rows
    without an id are all cut alike; other columns are left out.
    """

    def example(doc: int | None, text: bytes, ends: np.ndarray) -> tuple:
        n = len(ends) + bool(text and (not len(ends) or ends[-1] < len(text)))
        digest = hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).hexdigest()
        one, two, chosen, order = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
        if not text or chosen % 100 >= share or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
            return doc, n, "plain", None, None, text
        cuts = sorted((one % (n + 1), two % (n + 1)))
        a, b = (0 if not k else int(ends[k - 1]) if k <= len(ends) else len(text) for k in cuts)
        form = "spm" if order % 100 < spm_share else "psm"
        return doc, n, form, _characters(text[:a]), _characters(text[a:b]), transform(text, a, b, form)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = iter(batch["doc_id"].to_pylist())
            for (texts,) in slices(batch["text"]):
                data, bounds = text_bytes(texts)
                _, ends, of_text = word_spans(data, bounds)
                rows = []
                for k in range(len(texts)):
                    words = ends[of_text[k] : of_text[k + 1]] - bounds[k]
                    rows.append(example(next(ids), data[bounds[k] : bounds[k + 1]].tobytes(), words))
                columns = zip(*rows, strict=True) if rows else [[]] * len(_ARROW)
                yield pa.record_batch([pa.array(c, t.type) for c, t in zip(columns, _ARROW, strict=True)], schema=_ARROW)

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(examples, EXAMPLE)


def _characters(text: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))


def restore_texts(examples: DataFrame) -> DataFrame:
    """``examples`` with ``restored``, the UTF-8 text behind each ``output`` and ``form``."""

    @F.arrow_udf("binary")
    def restored(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for outputs, forms in batches:
            yield pa.array([restore(o.as_py(), f.as_py()) for o, f in zip(outputs, forms, strict=True)], pa.binary())

    return examples.withColumn("restored", restored("output", "form"))
