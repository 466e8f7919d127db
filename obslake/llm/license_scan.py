"""Find licence notices in texts with a trained paragraph classifier.

A logistic regression on hashed words and word pairs tells licence families from ordinary
paragraphs.  It is fitted on notices with changed surroundings and a bounded sample of the
corpus; the least probability that counts is set on paragraphs held out from the fit.  What
it names must also share most word pairs with one of the family's notices.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from obslake.llm.names import pair, slices, text_bytes, word_names, word_spans

#: Usual wordings by which texts state their licence.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0.", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."],
    "bsd": ["Released under the BSD 3-Clause License.", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License."],
    "lgpl": ["Licensed under the GNU Lesser General Public License, version 3.", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License."],
    "mit": ["Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Released under the Mozilla Public License 2.0."],
}
FOUND = "array<struct<paragraph:int, family:string, probability:double, likeness:double>>"
_BINS = 1 << 13
_WINDOW, _STEP = 40, 20
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[b for b in range(128) if not chr(b).isalnum()]] = 32


def windows_of(column: pa.ChunkedArray):
    """Words and word pairs of all texts, cut into windows: whole lines, or stretches of 40 words
    that overlap by half in longer ones; then the same for paragraphs of several lines, which end
    at lines without words.  Also the text of each window and the bounds of lines in words, with
    the first line of each text."""
    data, bounds = text_bytes(column)
    edges = np.union1d(bounds, np.flatnonzero(data == 10) + 1)
    folded = _FOLD[data]
    starts, ends, words = word_spans(folded, edges)
    names = word_names(folded, starts, ends)
    pairs = np.zeros(len(names), np.uint64)
    pairs[:-1] = pair(names[:-1], names[1:])
    line_text = np.searchsorted(bounds, edges[:-1], "right") - 1
    some = np.flatnonzero(np.diff(words))
    new = np.ones(len(some), bool)
    new[1:] = (np.diff(some) > 1) | (np.diff(line_text[some]) > 0)
    begin = np.flatnonzero(new)
    end = np.r_[begin[1:], len(some)][: len(begin)] - 1
    several = end > begin
    begin, end = some[begin[several]], some[end[several]]
    from_word, to_word = np.r_[words[:-1], words[begin]], np.r_[words[1:], words[end + 1]]
    size = to_word - from_word
    count = np.where(size > 0, 1 + np.maximum(0, -(-(size - _WINDOW) // _STEP)), 0)
    of = np.repeat(np.arange(len(size)), count)
    first = from_word[of] + _STEP * (np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count))
    last = np.minimum(first + _WINDOW, to_word[of])
    return names, pairs, first, last, np.r_[line_text, line_text[begin]][of], (words, np.searchsorted(edges, bounds))


@dataclass
class Model:
    """Weights by bin and class (the last class is ordinary text), the least probability that
    counts, and the word pairs of each family's notices."""

    families: list[str]
    weights: np.ndarray
    least: float
    notices: list[list[np.ndarray]]

    def scores(self, names: np.ndarray, pairs: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        total = np.zeros((len(names) + 1, self.weights.shape[1]))
        np.cumsum(self.weights[names % np.uint64(_BINS)], axis=0, out=total[1:])
        both = np.zeros_like(total)
        np.cumsum(self.weights[pairs % np.uint64(_BINS)], axis=0, out=both[1:])
        n = (last - first)[:, None]
        return (total[last] - total[first] + both[last - 1] - both[first]) / np.sqrt(2 * n - 1)

    def find(self, column: pa.ChunkedArray) -> list[list[dict]]:
        names, pairs, first, last, text, (words, first_line) = windows_of(column)
        out: list[dict] = [{} for _ in range(len(column))]
        places: list[list] = [[] for _ in range(len(column))]
        p = softmax(self.scores(names, pairs, first, last)) if len(first) else np.zeros((0, len(self.families) + 1))
        best = p[:, :-1].argmax(1)
        for k in np.flatnonzero(p[np.arange(len(p)), best] >= self.least):
            here = pairs[first[k] : last[k] - 1]
            alike, notice = max((float(np.isin(x, here).mean()), i) for i, x in enumerate(self.notices[best[k]]))
            if alike < 0.6:
                continue
            shared = first[k] + np.flatnonzero(np.isin(here, self.notices[best[k]][notice]))
            lines, n = np.unique(np.searchsorted(words, shared, "right") - 1, return_counts=True)
            key = (int(lines[n.argmax()] - first_line[text[k]]), self.families[best[k]])
            # Windows overlap: the same words of a notice count once, at the line first found.
            same = [x for *place, x in places[text[k]] if place[0] == (best[k], notice) and place[1] <= shared[-1] and shared[0] <= place[2]]
            key = same[0] if same else key
            places[text[k]].append(((best[k], notice), shared[0], shared[-1], key))
            if alike >= out[text[k]].get(key, {"likeness": 0})["likeness"]:
                out[text[k]][key] = {"paragraph": key[0], "family": key[1], "probability": float(p[k, best[k]]), "likeness": alike}
        return [list(x.values()) for x in out]


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def _features(texts: list[str]) -> np.ndarray:
    names, pairs, first, last, text, _ = windows_of(pa.chunked_array([pa.array(texts, pa.string())]))
    x = np.zeros((len(first), _BINS), np.float32)
    for k, (a, b) in enumerate(zip(first, last, strict=True)):
        np.add.at(x[k], np.r_[names[a:b], pairs[a : b - 1]] % np.uint64(_BINS), 1 / np.sqrt(2 * (b - a) - 1))
    return x, text


def fit(ordinary: list[str], rounds: int = 150, seed: int = 1) -> Model:
    """Fit on the notices, each in 40 changed forms, and on ordinary paragraphs."""
    r = np.random.default_rng(seed)
    families = sorted(NOTICES)
    filler = " ".join(ordinary).split() or ["text"]
    texts, labels = [], []
    for c, family in enumerate(families):
        for notice in NOTICES[family]:
            for k in range(40):
                words = [w for w in notice.split() if k < 5 or r.random() > 0.05]
                a, b = r.integers(0, len(filler), 2)
                around = (k % 4) * 6
                texts.append(" ".join([*filler[a : a + around], *words, *filler[b : b + around]]))
                labels.append(c)
    texts, labels = texts + ordinary, np.array(labels + [len(families)] * len(ordinary))
    x, of = _features(texts)
    y = labels[of]
    held = r.random(len(y)) < 0.3
    weights, speed, target = np.zeros((_BINS, len(families) + 1), np.float32), 0, np.eye(len(families) + 1, dtype=np.float32)[y]
    rows, target = x[~held], target[~held]
    for _ in range(rounds):
        slope = rows.T @ (softmax(rows @ weights) - target) / len(rows) + 1e-5 * weights
        speed = 0.9 * speed - 20 * slope
        weights = weights + speed
    # Of the ordinary paragraphs held out, at most one in a thousand may pass.
    passed = softmax(x[held & (y == len(families))] @ weights)[:, :-1].max(1)
    least = max(0.5, float(np.quantile(passed, 0.999)) if len(passed) else 0.5)
    pairs = lambda t: np.unique((w := windows_of(pa.chunked_array([pa.array([t])])))[1][: len(w[0]) - 1])
    return Model(families, weights, min(least, 0.95), [[pairs(t) for t in NOTICES[f]] for f in families])


def sample_ordinary(documents: DataFrame, rows: int = 1000) -> list[str]:
    """At most ``rows`` distinct paragraphs of the corpus that do not speak of licences, by smallest hash."""
    lines = documents.select(F.explode(F.split("text", "\n")).alias("line")).where(F.length("line").between(20, 2000))
    lines = lines.where(~F.lower("line").rlike("licen[sc]|copyright|permission")).select(F.xxhash64("line").alias("h"), "line")
    # The smallest hash of each of ``rows`` cells: equal lines share one, and only hashes are compared.
    chosen = lines.groupBy(F.pmod("h", F.lit(rows))).agg(F.min("h").alias("h")).select("h")
    return [r.line for r in lines.join(chosen, "h", "left_semi").dropDuplicates(["h"]).orderBy("h").collect()]


def license_notices(text: Column, model: Model) -> Column:
    """The licence notices in a text: number from 0 of the line that has most of it, family, probability and
    the share of a known notice's word pairs that it has.  A null text has none."""

    @F.arrow_udf(FOUND)
    def notices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("paragraph", pa.int32()), ("family", pa.string()), ("probability", pa.float64()), ("likeness", pa.float64())]))
        for batch in batches:
            yield pa.array([found for (texts,) in slices(batch) for found in model.find(texts)], kind)

    return notices(text.cast("string"))
