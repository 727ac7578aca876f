"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  Three adjacent characters are
bound into one vector by multiplying their letters' vectors, each rotated by its
place.  A text's vector is the sum over its trigrams, a language's prototype the
sum of the normed vectors of sample texts, and a text gets the language whose
prototype has the largest cosine with it.

Characters other than letters all count as one gap.  A null text, or one without
a letter, is ``und`` with score 0.  Equal cosines go to the language first in
order.  With no sample to learn from, every text is ``und``."""

from __future__ import annotations

import functools
import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from quarry.llm.samples import fetch
from quarry.llm.texts import map_texts, mix

DIMENSIONS = 512
# Sample texts of each language that are enough, about.
SAMPLE = 1500
# Different runs of letters that are bundled at once.
GRAMS = 8192
UNKNOWN = "und"
RESULTS = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])


@functools.cache
def letters() -> np.ndarray:
    """For every code point its own number if it is a letter, else 0."""
    return np.fromiter((c if chr(c).isalpha() else 0 for c in range(sys.maxunicode + 1)), np.int64)


def letter_vectors(codes: np.ndarray) -> np.ndarray:
    seeds = codes.astype(np.uint64)[:, None] * np.uint64(DIMENSIONS // 64) + np.arange(DIMENSIONS // 64, dtype=np.uint64)
    bits = np.unpackbits(mix(mix(seeds + np.uint64(1))).view(np.uint8), axis=1)
    return bits.astype(np.float32) * 2 - 1


def text_vectors(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A vector for each text, and whether it has a letter."""
    lowered = [(t or "").lower() for t in texts]
    sizes = np.array([len(t) + 2 for t in lowered], np.int64)
    codes = np.frombuffer("".join(f" {t} " for t in lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    alphabet, code = np.unique(letters()[codes], return_inverse=True)
    has_gap = alphabet[0] == 0
    size = len(alphabet)
    owner = np.repeat(np.arange(len(texts)), sizes)
    grams = (code[:-2] * size + code[1:-1]) * size + code[2:]
    inside = (owner[:-2] == owner[2:]) & ~((code[1:-1] == 0) & has_gap)
    kinds, gram = np.unique(grams[inside], return_inverse=True)
    owner = owner[:-2][inside]
    vectors = letter_vectors(alphabet)
    turned, twice = np.roll(vectors, 1, 1), np.roll(vectors, 2, 1)
    bundled = np.zeros((len(texts), DIMENSIONS), np.float32)
    for at in range(0, len(kinds), GRAMS):  # languages with many signs have very many runs
        part = kinds[at : at + GRAMS]
        bound = twice[part // size // size] * turned[part // size % size] * vectors[part % size]
        here = slice(None) if len(kinds) <= GRAMS else (gram >= at) & (gram < at + GRAMS)
        own, found = owner[here], gram[here] - at
        if len(own) > 4 * len(part):
            counts = np.bincount(own * len(part) + found, minlength=len(texts) * len(part))
            bundled += counts.reshape(len(texts), len(part)).astype(np.float32) @ bound
        else:  # most occur once
            heads = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
            bundled[own[heads]] += np.add.reduceat(bound[found], heads)
    return bundled, np.bincount(owner, minlength=len(texts)) > 0


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def learn(sample: list[tuple[str, str]]) -> dict[str, np.ndarray]:
    """A prototype for each language of ``(text, language)`` pairs."""
    sums: dict[str, np.ndarray] = {}
    for at in range(0, len(sample), 200):
        part = sample[at : at + 200]
        for vector, (_, language) in zip(unit(text_vectors([t for t, _ in part])[0]), part):
            sums[language] = sums.get(language, 0) + vector
    return {language: unit(sums[language]) for language in sorted(sums)}


def _scorer(held: Broadcast, text: str) -> Callable:
    names = np.array([*held.value, UNKNOWN], object)
    prototypes = np.array([*held.value.values()], np.float32).reshape(-1, DIMENSIONS)

    def score(batch: pa.RecordBatch) -> list:
        vectors, known = text_vectors(batch.column(text).to_pylist())
        near = np.hstack([unit(vectors) @ prototypes.T, np.full((len(batch), 1), -2.0)])
        best = np.where(known, near.argmax(1), len(names) - 1)
        cosine = np.clip(near[np.arange(len(batch)), best], 0, 1)
        return [pa.array(names[best], pa.string()), pa.array(cosine.astype(np.float64))]

    return score


def identify(docs: DataFrame, sample: DataFrame, keep: list[str], text: str = "text", language: str = "lang") -> DataFrame:
    """Columns ``keep`` of every document with ``lang_pred`` and ``score``, the
    cosine with the language's prototype.  ``sample`` has the texts and
    languages to learn from, ``SAMPLE`` of each or so; it is read as a whole."""
    learnt = learn(fetch(sample, text, language))
    held = docs.sparkSession.sparkContext.broadcast(learnt)
    return map_texts(docs, text, keep, RESULTS, functools.partial(_scorer, held, text))
