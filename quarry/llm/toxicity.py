"""Toxicity scores from the subwords of a text.

A text is the set of all runs of four to six bytes in its words, each word
between two border marks, and each run hashed to a row of a table of embeddings.
The mean of its rows goes through a linear softmax over the two classes.  Rows and
softmax are trained together on a sample of labelled documents, from every run that
at least two of them have.  A misspelt word shares most of its runs with the right
one, and so most of its vectors.

In the mean a run weighs the more, the better it tells the classes apart in the
sample (by its chi-squared value).  Otherwise a few insults would be lost among the
many runs of a long text.

The softmax is linear in the mean, so once trained each row comes down to one number,
its part in the log-odds, and only these numbers are sent to the tasks.

A null or empty text gets the score of an empty set.  With no labelled document,
or only one class, all scores are 0."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from quarry.llm.samples import fetch
from quarry.llm.texts import BYTE_CODES, FOLDED_CODES, SPACE, map_texts, spans, utf8, words

ROWS = 1 << 22
RUNS = (4, 5, 6)
BORDER = BYTE_CODES[0x20]
DIMENSIONS = 8
# Sample texts of each class that are enough, about, and bytes of the longest one that
# is learnt from.
SAMPLE = 1500
LONGEST = 1 << 14
STEPS = 100
RATE = 0.05
# Weight that every run has besides its chi-squared value, and pull towards zero.
LEAST_WEIGHT = 1.0
DECAY = 1e-4
RESULTS = StructType([StructField("toxicity", DoubleType())])


def bags(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Table row of every run of bytes, and the text that it belongs to."""
    data, offsets = utf8(column)
    starts, ends, firsts = words(data, offsets, SPACE)
    size = ends - starts
    word = np.repeat(np.arange(len(starts)), size)
    place = np.arange(len(word))
    inside = data[place + np.repeat(starts - np.r_[0, np.cumsum(size)[:-1]][: len(size)], size)]
    # All words in a row, each between two border marks.
    codes = np.full(len(word) + 2 * len(starts), BORDER)
    codes[place + 2 * word + 1] = FOLDED_CODES[inside]
    last = np.cumsum(size + 2)
    left = np.repeat(last, size + 2) - np.arange(len(codes))
    owner = np.repeat(np.searchsorted(firsts, np.arange(len(starts)), "right") - 1, size + 2)
    rows, owners = [], []
    for run in RUNS:
        begin = np.flatnonzero(left >= run)
        rows.append((spans(codes, begin, begin + run) % np.uint64(ROWS)).astype(np.int32))
        owners.append(owner[begin])
    # A word shorter than any run is one itself.
    end = last[size + 2 < RUNS[0]]
    begin = end - size[size + 2 < RUNS[0]] - 2
    rows.append((spans(codes, begin, end) % np.uint64(ROWS)).astype(np.int32))
    owners.append(owner[begin])
    return np.concatenate(rows), np.concatenate(owners)


def distinct(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text and table row of every run, once for each text."""
    row, owner = bags(column)
    pair = np.unique(owner.astype(np.int64) * ROWS + row)
    return (pair // ROWS).astype(np.int32), (pair % ROWS).astype(np.int32)


def sample_runs(sample: list[tuple[str, int]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text and table row of every run, for a few texts at a time."""
    for at in range(0, len(sample), 50):
        owner, row = distinct(pa.array([text for text, _ in sample[at : at + 50]], pa.large_string()))
        yield owner + np.int32(at), row


@dataclass(frozen=True)
class Model:
    """For each row of the table its ``weight`` in the mean and its weighted part in
    the log-odds, and the log-odds of a text without runs."""

    weight: np.ndarray
    odds: np.ndarray
    bias: float


def informative(owner: np.ndarray, row: np.ndarray, toxic: np.ndarray, size: int) -> np.ndarray:
    """The weight of every run: how far its texts of each class are from what chance
    would give, squared once more so that the many of no use stay light."""
    texts, of_class = float(len(toxic)), toxic.sum(dtype=float)
    n = np.bincount(row, minlength=size).astype(float)
    lean = texts * np.bincount(row, toxic[owner], size) - n * of_class
    chi_squared = lean * lean / np.maximum(n * (texts - n) * of_class * (texts - of_class) / texts, 1)
    return LEAST_WEIGHT + chi_squared * chi_squared


def segment_sums(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sums of the stretches between each two of ``firsts``, which can be empty."""
    sums, filled = np.zeros(len(firsts) - 1, np.float32), np.diff(firsts) > 0
    if filled.any():
        sums[filled] = np.add.reduceat(values, firsts[:-1][filled])
    return sums


def train(sample: list[tuple[str, int]]) -> Model:
    """Embeddings and softmax after ``STEPS`` steps over the whole sample.

    All texts that hold a run pull its vector along the same line, so a step needs
    one sum for each run and not one for each of its dimensions."""
    toxic = np.array([label for _, label in sample], np.float32)
    if len(set(toxic.tolist())) < 2:
        return Model(np.ones(ROWS, np.float32), np.zeros(ROWS, np.float32), -np.inf)
    owner, row = (np.concatenate(x) for x in zip(*sample_runs(sample)))
    having = np.bincount(row, minlength=ROWS)
    used = np.flatnonzero(having > 1)
    kept = having[row] > 1
    place = np.zeros(ROWS, np.int32)
    place[used] = np.arange(len(used))
    owner, row = owner[kept], place[row[kept]]
    del having, kept, place

    weight = informative(owner, row, toxic, len(used)).astype(np.float32)
    texts = np.searchsorted(owner, np.arange(len(sample) + 1))
    share = weight[row] / np.maximum(segment_sums(weight[row], texts), 1e-9)[owner]
    by_run = np.argsort(row, kind="stable")
    runs, holder, share_by_run = np.r_[0, np.cumsum(np.bincount(row, minlength=len(used)))], owner[by_run], share[by_run]
    del by_run, owner

    of_class = toxic.sum(dtype=float)
    importance = np.where(toxic > 0, 0.5 / of_class, 0.5 / (len(sample) - of_class)).astype(np.float32)
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 0.1, (len(used), DIMENSIONS)).astype(np.float32)
    softmax, bias = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)
    trained = (vectors, softmax, bias)
    state = [[np.zeros_like(x), np.zeros_like(x)] for x in trained]
    for step in range(1, STEPS + 1):
        # of two classes, only the difference counts
        line = softmax[:, 1] - softmax[:, 0]
        odds = segment_sums(share * (vectors @ line)[row], texts) + bias[1] - bias[0]
        error = (1 / (1 + np.exp(-np.clip(odds, -50, 50))) - toxic) * importance
        pull = segment_sums(share_by_run * error[holder], runs)
        turn = pull @ vectors
        slopes = (
            pull[:, None] * line + DECAY / len(used) * vectors,
            np.stack([-turn, turn], 1) + DECAY * softmax,
            np.array([-error.sum(), error.sum()]),
        )
        for x, slope, (mean, square) in zip(trained, slopes, state):  # Adam
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            x -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    odds, weights = np.zeros(ROWS, np.float32), np.full(ROWS, LEAST_WEIGHT, np.float32)
    weights[used] = weight
    odds[used] = weight * (vectors @ (softmax[:, 1] - softmax[:, 0]))
    return Model(weights, odds, float(bias[1] - bias[0]))


def scores(model: Model, column: pa.Array) -> np.ndarray:
    owner, row = distinct(column)
    total, weight = (np.bincount(owner, x[row], len(column)) for x in (model.odds, model.weight))
    return 1 / (1 + np.exp(-np.clip(total / np.maximum(weight, 1e-9) + model.bias, -500, 500)))


def _scorer(held: Broadcast, text: str) -> Callable:
    return lambda batch: [pa.array(scores(held.value, batch.column(text)))]


def score_toxicity(docs: DataFrame, sample: DataFrame, keep: list[str], text: str = "text", label: str = "toxic") -> DataFrame:
    """Columns ``keep`` of every document with ``toxicity``, the probability of
    label 1.  ``sample`` has texts with labels 0 and 1, ``SAMPLE`` of each or so;
    it is read as a whole, but for texts of more than ``LONGEST`` bytes."""
    model = train(fetch(sample.filter(F.octet_length(text) <= LONGEST), text, label))
    held = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, text, keep, RESULTS, functools.partial(_scorer, held, text))
