"""Tell the language of whole texts with a string kernel.

The kernel of two texts is the number of letter sequences of one to four characters that
both have, over the geometric mean of how many each has: presence counts, not frequency, so
a line repeated a thousand times weighs no more than once.  Some labelled texts serve as
landmarks.  A text's kernel values with them, put through the Nyström map, are the features
of one ridge regression for each language.  Scoring a block of texts is two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from obslake.llm.names import pair, slices

LONGEST = 4
#: Letter sequences are told apart by this many places of a hash table.
_PLACES = 1 << 20
_SPACE = ord(" ")
UNKNOWN = "und"


def _letters() -> np.ndarray:
    """For each code point itself if it is a letter, else a space."""
    points = np.arange(0x110000, dtype=np.uint32)
    return np.where(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000), points, _SPACE)


class Spectrum:
    """The distinct letter sequences of texts, as places of the hash table."""

    def __init__(self):
        self.letters = _letters()
        self.last_seen = np.zeros(_PLACES, np.int64)

    def __call__(self, text: str) -> np.ndarray:
        points = self.letters[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")]
        points = points[np.r_[True, (points[1:] != _SPACE) | (points[:-1] != _SPACE)]].astype(np.uint64)
        names, found = points, []
        for size in range(1, LONGEST + 1):
            if size > 1:
                names = pair(names[:-1], points[size - 1 :])
            found.append(pair(names, np.full(len(names), size, np.uint64)) % np.uint64(_PLACES))
        places = np.concatenate(found).astype(np.int64)
        # Each place remembers the last sequence that fell on it; one for each place stays.
        order = np.arange(len(places))
        self.last_seen[places] = order
        return places[self.last_seen[places] == order]


@dataclass
class Model:
    languages: list[str]
    landmarks: list[np.ndarray]
    weights: np.ndarray

    def prepare(self) -> None:
        """Lay the landmarks out as a matrix over the places that any of them has."""
        known = np.unique(np.concatenate(self.landmarks))
        self.column = np.full(_PLACES, len(known), np.int32)
        self.column[known] = np.arange(len(known))
        self.matrix = np.zeros((len(known) + 1, len(self.landmarks)), np.float32)
        for k, places in enumerate(self.landmarks):
            self.matrix[self.column[places], k] = 1 / np.sqrt(len(places))
        self.block = max(1, (1 << 22) // len(self.matrix))

    def kernel(self, texts: list[np.ndarray]) -> np.ndarray:
        """Kernel values of texts with all landmarks."""
        out = [np.zeros((0, len(self.landmarks)), np.float32)]
        for a in range(0, len(texts), self.block):
            some = texts[a : a + self.block]
            present = np.zeros((len(some), len(self.matrix)), np.float32)
            for k, places in enumerate(some):
                present[k, self.column[places]] = 1 / np.sqrt(max(1, len(places)))
            # Sequences that no landmark has share the last column, which counts for nothing.
            out.append(present @ self.matrix)
        return np.concatenate(out)

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        return np.c_[self.kernel(texts), np.ones(len(texts), np.float32)] @ self.weights


def sample(labelled: DataFrame, per_language: int) -> list[tuple[str, np.ndarray]]:
    """At most ``per_language`` distinct texts of each language, chosen by their hashes from
    all rows, as language and letter sequences.  The texts themselves stay in the tasks."""
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text")
    rows = rows.withColumn("_hash", F.xxhash64("text"))
    chosen = rows.groupBy("lang", F.pmod("_hash", F.lit(per_language)).alias("_cell")).agg(F.min("_hash").alias("_hash"))
    texts = rows.join(chosen.select("lang", "_hash"), ["lang", "_hash"], "left_semi")

    def spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum()
        for batch in batches:
            places = [spectrum(t.as_py()).astype("<i4").tobytes() for t in batch["text"]]
            yield pa.record_batch([batch["lang"], batch["_hash"], pa.array(places, pa.binary())], names=["lang", "_hash", "places"])

    found = texts.mapInArrow(spectra, "lang string, _hash long, places binary").dropDuplicates(["lang", "_hash"])
    return [(r.lang, np.frombuffer(bytes(r.places), "<i4")) for r in found.orderBy("lang", "_hash").collect()]


def fit(labelled: DataFrame, per_language: int = 250, landmarks: int = 24, ridge: float = 0.01) -> Model | None:
    """Learn all languages of ``labelled`` (``text``, ``lang``) from at most ``per_language``
    whole texts of each, ``landmarks`` of them as landmarks.  None if no text has a language."""
    examples = sample(labelled, per_language)
    if not examples:
        return None
    languages = sorted({lang for lang, _ in examples})
    of = np.array([languages.index(lang) for lang, _ in examples])
    texts = [places for _, places in examples]
    # Long texts have the most sequences, so they make the best landmarks.
    longest = sorted(range(len(texts)), key=lambda k: (-len(texts[k]), k))
    marks = [k for c in range(len(languages)) for k in [k for k in longest if of[k] == c][:landmarks]]
    model = Model(languages, [texts[k] for k in marks], np.zeros((0, 0)))
    model.prepare()
    kernel = model.kernel(texts).astype(np.float64)
    values, vectors = np.linalg.eigh(kernel[marks])
    keep = values > 1e-6 * values.max()
    nystrom = vectors[:, keep] / np.sqrt(values[keep])
    features = np.c_[kernel @ nystrom, np.ones(len(texts))]
    target = np.eye(len(languages))[of]
    even = (1 / np.bincount(of))[of][:, None]
    penalty = ridge * np.eye(features.shape[1]) / len(languages)
    penalty[-1, -1] = 1e-9
    solved = np.linalg.solve(features.T @ (even * features) + penalty, features.T @ (even * target))
    weights = np.r_[nystrom @ solved[:-1], solved[-1:]].astype(np.float32)
    return Model(languages, model.landmarks, weights)


def language(text: Column, model: Model | None) -> Column:
    """``lang`` and ``score`` (0 to 1) of each whole text.

    A null text, one without a letter, and any text where there was nothing to learn from
    are ``und`` with score 0.  Equal scores go to the first language by name.
    """
    schema = "lang string, score double"
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return nothing

    @F.arrow_udf(schema)
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spectrum = Spectrum()
        model.prepare()
        for batch in batches:
            best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
            for (texts,) in slices(batch):
                scores = model.scores([spectrum(t.as_py() or "") for t in texts])
                best.append(scores.argmax(1))
                score.append(scores.max(1).clip(0, 1).astype(np.float64))
            names = pa.array(model.languages).take(pa.array(np.concatenate(best)))
            yield pa.StructArray.from_arrays([names, pa.array(np.concatenate(score))], ["lang", "score"])

    return F.when(text.rlike(r"\p{L}"), judge(text)).otherwise(nothing)
