"""Quality rules on repetition inside a text, from its suffix array.

The suffixes of a text, taken by words, are sorted by prefix doubling.  What neighbours
in that order have in common are the text's maximal repeated strings: their spans are
joined, and a text may be covered by them only so far, and by no single very long one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

from obslake.llm.names import slices, text_bytes, word_names, word_spans

VERDICT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "covered_words long, longest_repeat long, base_failed boolean, kept boolean"
)
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_STARTS_CHARACTER = np.arange(256) & 0xC0 != 0x80


def repeat_lengths(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each word, how many words from it on also start elsewhere in its text."""
    n = len(words)
    if not n:
        return np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    end = bounds[1:][text]
    order = np.lexsort((words, text))
    new = np.ones(n, bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (text[order][1:] != text[order][:-1])
    group = np.flatnonzero(new)
    rank = np.empty(n, np.int64)
    rank[order] = np.repeat(group, np.diff(np.r_[group, n]))
    ranks, step = [], 1
    size = np.diff(np.r_[group, n])
    tied = order[np.repeat(size > 1, size)]
    while len(tied):
        ranks.append(rank.astype(np.int32))
        ahead = tied + step
        second = np.where(ahead < end[tied], rank[np.minimum(ahead, n - 1)] + 1, 0)
        key = rank[tied] * (n + 1) + second
        by = np.argsort(key, kind="stable")
        tied, key = tied[by], key[by]
        new = np.ones(len(tied), bool)
        new[1:] = key[1:] != key[:-1]
        first = np.flatnonzero(new)
        size = np.diff(np.r_[first, len(tied)])
        old = rank[tied]
        top = np.ones(len(tied), bool)
        top[1:] = old[1:] != old[:-1]
        begins = np.flatnonzero(top)
        within = np.arange(len(tied)) - np.repeat(begins, np.diff(np.r_[begins, len(tied)]))
        rank[tied] = np.repeat(old[first] + within[first], size)
        tied = tied[np.repeat(size > 1, size)]
        step *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    common = np.zeros(n + 1, np.int64)
    if ranks:
        near = np.flatnonzero(ranks[0][suffixes[1:]] == ranks[0][suffixes[:-1]])
        a, b = suffixes[near].copy(), suffixes[near + 1].copy()
        a_end = end[a]
        for level in range(len(ranks) - 1, -1, -1):
            inside = np.maximum(a, b) < a_end
            same = inside & (ranks[level][np.minimum(a, n - 1)] == ranks[level][np.minimum(b, n - 1)])
            common[near + 1] += same.astype(np.int64) << level
            a, b = a + (same.astype(np.int64) << level), b + (same.astype(np.int64) << level)
    out = np.empty(n, np.int64)
    out[suffixes] = np.maximum(common[:-1], common[1:])
    return out


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def _covered(lengths: np.ndarray, least: int, bounds: np.ndarray) -> np.ndarray:
    start = np.flatnonzero(lengths >= least)
    n = len(lengths)
    change = np.bincount(start, minlength=n + 1) - np.bincount(start + lengths[start], minlength=n + 1)
    return _per_text(np.cumsum(change)[:n] > 0, bounds)


def measure(texts: pa.ChunkedArray, min_repeat: int, max_covered: float, max_longest: int) -> pa.StructArray:
    data, bounds = text_bytes(texts)
    starts, ends, words = word_spans(data, bounds)
    lengths = repeat_lengths(word_names(data, starts, ends), words)
    n_words = np.diff(words)
    in_words = np.zeros(len(data) + 1, np.int8)
    in_words[starts] += 1
    in_words[ends] -= 1
    in_words = np.cumsum(in_words[:-1], dtype=np.int8).astype(bool)
    whole, repeated_lines = data.tobytes(), []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        lines = [line for line in whole[a:b].split(b"\n") if line.strip()]
        repeated_lines.append(len(lines) - len(set(lines)))
    repeat_words, covered = _covered(lengths, 5, words), _covered(lengths, min_repeat, words)
    longest = np.array([lengths[a:b].max(initial=0) for a, b in zip(words[:-1], words[1:], strict=True)], np.int64)
    failed = (n_words < 10) | (100 * repeat_words > 20 * n_words)
    kept = ~failed & (covered <= max_covered * n_words) & (longest <= max_longest)
    values = [n_words, _per_text(_STARTS_CHARACTER[data] & in_words, bounds), _per_text(_SYMBOL[data], bounds), np.array(repeated_lines, np.int64), repeat_words, covered, longest, failed, kept]
    return pa.StructArray.from_arrays([pa.array(v) for v in values], [f.split()[0] for f in VERDICT.split(", ")])


def repetition_verdict(text: Column, min_repeat: int = 10, max_covered: float = 0.15, max_longest: int = 200) -> Column:
    """Counts and the verdict on each text, as a struct (see ``VERDICT``).

    Words are runs of characters other than ASCII white space.  ``n_repeat_words`` are the
    words in 5-word windows found twice or more; ``base_failed`` is true below 10 words or
    if those are over a fifth of the text.  ``kept`` also asks that repeated strings of
    ``min_repeat`` words or more cover at most ``max_covered`` of the words, and that none
    is longer than ``max_longest`` words.  A null text has no words; texts are judged whole, whatever their
    length, and each by itself, so repeated rows get the same verdict.
    """

    @F.arrow_udf(VERDICT)
    def verdict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.concat_arrays([measure(texts, min_repeat, max_covered, max_longest) for (texts,) in slices(batch)])

    return verdict(text.cast("string"))
