"""Removal of word passages that earlier documents already have.

A word goes if it lies in a window of ``WINDOW`` consecutive words that also
starts in a document with a smaller id.

1. Anchors.  Every document is indexed by its non-overlapping blocks of
   ``BLOCK`` words, and probed with rolling windows of the same length: one for
   each alignment, in a stretch of ``BLOCK`` windows out of every ``STRETCH``.
   Any two equal windows of ``WINDOW`` words share at least one block that is
   met by a probe.
2. Extension.  Around anchors found in two documents, every full window gets a
   fingerprint, and the smallest document of each fingerprint is looked up.  Runs
   of repeated windows are the maximal exact repeats.
3. The covered words are cut out.

Equal anchors and windows are first brought together within a batch of
documents, and only one of them is sent on, so a passage that a third of all
documents share is not gathered in one task row by row.  No pairs are formed.

Fingerprints have 64 bits.  A null text has no words, a text shorter than a
window keeps all.  Ids are taken as unique; rows without an id count as one
document before all others."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quarry.llm.texts import BYTE_CODES, mix, slices, spans, utf8, words

WINDOW = 50
BLOCK = 10
STRETCH = 40
NO_ID = -(1 << 63)

# ``run`` holds the start of a run of windows, its length, and in the last bit
# whether the answer is known already; one number keeps the rows small.
FOUND = "code long, id long, run long"
RESULTS = StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept", StringType())])


def word_codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words, and each document's first one."""
    data, offsets = utf8(column)
    starts, ends, firsts = words(data, offsets)
    return spans(BYTE_CODES[data], starts, ends), firsts


def first_holders(code: np.ndarray, doc: np.ndarray, at: np.ndarray, ids: np.ndarray, first_too: bool) -> pa.RecordBatch:
    """One row for what a batch must ask the others about, and one for each run
    of windows whose answer is known: a smaller document of the batch has them,
    or, with ``first_too``, any other document."""
    order = np.lexsort((at, ids[doc], code))
    code, doc, at = code[order], doc[order], at[order]
    new = np.ones(len(code), bool)
    new[1:] = code[1:] != code[:-1]
    head = np.flatnonzero(new)[np.cumsum(new) - 1]
    known = ids[doc] != ids[doc[head]]
    shared = np.zeros(len(code), bool)
    if first_too and len(code):
        # By row, since rows without an id have places of their own.
        shared = np.logical_or.reduceat(doc != doc[head], np.flatnonzero(new))[np.cumsum(new) - 1]
    # Runs of known windows, by document and place.
    sure = known | shared
    spot = np.sort(doc[sure].astype(np.int64) << 32 | at[sure])
    begin = np.ones(len(spot), bool)
    begin[1:] = spot[1:] != spot[:-1] + 1
    heads = np.flatnonzero(begin)
    length = np.diff(np.r_[heads, len(spot)])
    runs = spot[heads]
    ask = ~known if not first_too else new
    begin = np.r_[at[ask], runs & 0xFFFFFFFF].astype(np.int64)
    size = np.r_[np.ones(ask.sum(), np.int64), length].astype(np.int64)
    sure = np.r_[np.zeros(ask.sum(), np.int64), np.ones(len(runs), np.int64)]
    parts = (
        np.r_[code[ask], mix(runs.astype(np.uint64) ^ mix(ids.view(np.uint64))[runs >> 32])].view(np.int64),
        np.r_[ids[doc[ask]], ids[runs >> 32]],
        begin << 32 | size << 1 | sure,
    )
    return pa.RecordBatch.from_arrays([pa.array(x) for x in parts], ["code", "id", "run"])


def blocks(codes: np.ndarray, firsts: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words and fingerprints of all blocks that can be anchors."""
    at = np.arange(len(codes)) - firsts[owner]
    size = np.diff(firsts)[owner]
    chosen = (at % BLOCK == 0) | (at % STRETCH < BLOCK)
    begin = np.flatnonzero(chosen & (at + BLOCK <= size) & (size >= WINDOW))
    return begin, spans(codes, begin, begin + BLOCK)


def anchors(batches):
    for batch in batches:
        for part in slices(batch, "text"):
            codes, firsts = word_codes(part.column("text"))
            owner = np.repeat(np.arange(len(part)), np.diff(firsts))
            begin, block = blocks(codes, firsts, owner)
            yield first_holders(block, owner[begin], begin - firsts[owner[begin]], part.column("id").to_numpy(), True)


def covered(firsts: np.ndarray, marks: pa.Array, before: int, after: int) -> np.ndarray:
    """Words from ``before`` ahead of each marked run to ``after`` behind it."""
    owner = np.repeat(np.arange(len(marks)), np.diff(marks.offsets.to_numpy()))
    runs = marks.flatten()
    start, length = (runs.field(i).to_numpy() for i in (0, 1))
    low = np.maximum(start.astype(np.int64) - before, 0) + firsts[owner]
    high = np.minimum(start.astype(np.int64) + length + after + firsts[owner], firsts[owner + 1])
    steps = np.zeros(firsts[-1] + 1, np.int64)
    np.add.at(steps, low, 1)
    np.add.at(steps, high, -1)
    return np.cumsum(steps)[:-1] > 0


def windows(batches):
    for batch in batches:
        for part in slices(batch, "text"):
            codes, firsts = word_codes(part.column("text"))
            owner = np.repeat(np.arange(len(part)), np.diff(firsts))
            met = covered(firsts, part.column("runs"), 0, 0)
            # A document asks about a block once, and the answer holds wherever
            # the block stands.
            begin, block = blocks(codes, firsts, owner)
            met[begin[np.isin(block, block[met[begin]])]] = True
            before, place = np.r_[0, np.cumsum(met)], np.arange(len(codes))
            near = before[np.minimum(place + WINDOW - BLOCK + 1, firsts[owner + 1])] > before[:-1]
            begin = np.flatnonzero(near & (place + WINDOW <= firsts[owner + 1]))
            at = begin - firsts[owner[begin]]
            yield first_holders(spans(codes, begin, begin + WINDOW), owner[begin], at, part.column("id").to_numpy(), False)


def cut(batches):
    for batch in batches:
        for part in slices(batch, "text"):
            data, offsets = utf8(part.column("text"))
            starts, ends, firsts = words(data, offsets)
            gone = covered(firsts, part.column("runs"), 0, WINDOW - 1)
            raw, kept = data.tobytes(), []
            for a, b in zip(firsts[:-1], firsts[1:]):
                left = np.flatnonzero(~gone[a:b]) + a
                kept.append(b" ".join([raw[i:j] for i, j in zip(starts[left].tolist(), ends[left].tolist())]))
            removed = np.diff(np.r_[0, np.cumsum(gone)][firsts])
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(np.diff(firsts)), pa.array(removed), pa.array(kept, pa.binary()).cast(pa.string())],
                ["id", *RESULTS.names],
            )


def _runs(rows: DataFrame) -> DataFrame:
    start, length = F.shiftright("run", 32).cast("int"), (F.shiftright("run", 1) % (1 << 31)).cast("int")
    return rows.groupBy("id").agg(F.collect_list(F.struct(start.alias("start"), length.alias("length"))).alias("runs"))


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``n_words``, ``n_removed`` and the ``kept`` words, joined by one
    space, of every row of ``docs``."""
    texts = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text).alias("text"))
    same = Window.partitionBy("code")
    met = texts.mapInArrow(anchors, FOUND)
    met = met.withColumn("met", (F.col("run") % 2 == 1) | (F.min("id").over(same) < F.max("id").over(same))).filter("met")
    found = texts.join(_runs(met), "id").select("id", "text", "runs").mapInArrow(windows, FOUND)
    found = found.withColumn("late", (F.col("run") % 2 == 1) | (F.min("id").over(same) < F.col("id"))).filter("late")
    none = F.array().cast("array<struct<start:int,length:int>>")
    marked = texts.join(_runs(found), "id", "left").select("id", "text", F.coalesce("runs", none).alias("runs"))
    schema = StructType([StructField("id", LongType()), *RESULTS.fields])
    return marked.mapInArrow(cut, schema).withColumn("id", F.nullif("id", F.lit(NO_ID)))
