"""Remove passages that an earlier document already has, found by recompression.

Recompression rewrites a text level by level: doubled words get one name, then
neighbouring symbols are paired wherever the left one's class is 0 and the right one's
is 1.  Names are hashes of what they stand for, so all documents are named alike.  A
symbol depends only on the few words around it; the symbols inside a repeated passage
are therefore the same in each copy, and shared symbols reveal the repeats, which the
search in ``repeats`` then verifies window by window.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
from pyspark.sql import DataFrame

from obslake.llm.names import pair, word_names, word_spans
from obslake.llm.repeats import remove_repeats

_DOUBLED = np.uint64(2)
_NONE = np.uint64(2**64 - 1)


def recompress(names: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Symbols after one round of naming runs and ``levels`` rounds of naming pairs.

    Returns names and first words of the symbols, how many words around a symbol its
    name can depend on, and the most words a symbol can hold.  Only runs of exactly two
    are named: the ends of a longer run can lie outside the window that is looked at.
    """
    same = np.zeros(len(names) + 1, bool)
    same[1:-1] = names[1:] == names[:-1]
    first = ~same[:-1] & same[1:]
    first[:-1] &= ~same[2:]
    second = np.zeros(len(names), bool)
    second[1:] = first[:-1]
    names, start = np.where(first, pair(names, _DOUBLED), names)[~second], np.flatnonzero(~second)
    around, longest = 2, 2
    for level in range(levels):
        right = (names >> np.uint64(17 + level)) & np.uint64(1) == 1
        joined = np.zeros(len(names), bool)
        joined[:-1] = ~right[:-1] & right[1:]
        absorbed = np.zeros(len(names), bool)
        absorbed[1:] = joined[:-1]
        both = names.copy()
        at = np.flatnonzero(joined)
        both[at] = pair(names[at], names[at + 1])
        names, start = both[~absorbed], start[~absorbed]
        around, longest = around + longest, 2 * longest
    return names, start, around, longest


def interior_symbols(length: int):
    """Anchors for windows of ``length`` words: the symbols that lie so far inside a window
    that nothing outside it can change them, at the highest level that leaves some."""
    levels = 0
    around, longest = 2, 2
    while 2 * (around + longest) + 4 * longest <= length - 2 * longest:
        levels, around, longest = levels + 1, around + longest, 2 * longest

    def anchors(words: np.ndarray) -> tuple[np.ndarray, int, int]:
        names, start, around, longest = recompress(words, levels)
        places = np.full(len(words), _NONE)
        places[start] = names
        return places, around, length - 2 * around - longest + 1

    return anchors


def _words(data: np.ndarray, bounds: np.ndarray):
    starts, ends, of_text = word_spans(data, bounds)
    return word_names(data, starts, ends), of_text, (data, bounds)


def _join_words(source: tuple[np.ndarray, np.ndarray], bounds: np.ndarray, removed: np.ndarray) -> list[bytes]:
    data, ends = source[0].tobytes(), source[1]
    keep, out = ~removed, []
    for i in range(len(ends) - 1):
        words = data[ends[i] : ends[i + 1]].split()
        out.append(b" ".join(compress(words, keep[bounds[i] : bounds[i + 1]].tolist())))
    return out


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove each word covered by ``window`` words in a row that also start in a document
    with a smaller ``doc_id``.

    Words are runs of characters other than ASCII white space, compared unchanged by 64-bit
    names.  ``kept`` holds the words that stay, joined by one space, in UTF-8.  See
    ``repeats.remove_repeats`` for the other columns and for nulls, repeated ids and empty
    texts.  ``window`` is at least 20.
    """
    if window < 20:
        raise ValueError("a window has at least 20 words")
    return remove_repeats(documents, window, _words, interior_symbols(window), _join_words)
