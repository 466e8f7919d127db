"""Remove byte strings that an earlier document already has, found by names of suffixes.

The name of a suffix's first bytes comes from pairing two names at a growing offset, for
lengths 1, 2, 4, 8 and so on.  Names are hashes, so each task makes them for its own texts,
and no ranking round has to send a pair of ranks for every byte of the corpus.  Only the
smallest name among neighbouring suffixes is sent and compared; each string of the
threshold's length holds at least one of them.  Suffixes whose name is unique drop out, and
the search in ``repeats`` compares the others at the full length.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from obslake.llm.names import BYTES, block_names
from obslake.llm.repeats import remove_repeats


def sparse_suffixes(length: int):
    """Anchors for strings of ``length`` bytes: the suffix in it with the smallest name of
    its first two fifths."""
    prefix = 2 * length // 5

    def anchors(data: np.ndarray) -> tuple[np.ndarray, int, int]:
        return block_names(data, prefix), 0, length - prefix + 1

    return anchors


def _split(data: np.ndarray, bounds: np.ndarray):
    return BYTES[data], bounds, data


def _rest(data: np.ndarray, bounds: np.ndarray, removed: np.ndarray) -> list[bytes]:
    left = data[~removed].tobytes()
    ends = np.r_[0, np.cumsum(~removed)][bounds]
    return [left[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


def remove_repeated_bytes(documents: DataFrame, threshold: int = 50) -> DataFrame:
    """Remove each byte covered by a string of ``threshold`` bytes that also starts in a
    document with a smaller ``doc_id``.

    Texts are taken as UTF-8; strings are compared by 64-bit names.  ``kept`` holds the
    remaining bytes, which may cut a character in two.  See ``repeats.remove_repeats`` for
    the other columns and for nulls, repeated ids and empty texts.  ``threshold`` is at
    least 10.
    """
    if threshold < 10:
        raise ValueError("the threshold is at least 10 bytes")
    return remove_repeats(documents, threshold, _split, sparse_suffixes(threshold), _rest)
