"""Text columns as byte arrays: words, word fingerprints and window fingerprints
computed for many documents at once inside a task.

A batch of texts is one array of UTF-8 bytes plus the offset of every document.
Fingerprints are 64-bit polynomial sums with a mixed result, so any run of bytes
or words is fingerprinted from two prefix sums."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Bytes of text and documents worked on at once; a longer document is worked on
# alone.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 1000

SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
# The same codes with A-Z read as a-z.
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[ord("A") : ord("Z") + 1] = BYTE_CODES[ord("a") : ord("z") + 1]


class _Powers:
    """Powers of the base and of its inverse, grown as needed."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 2 * len(cls.up))
            steps = np.full(size, _BASE, np.uint64)
            steps[0] = 1
            cls.up = np.cumprod(steps)
            steps[1:] = _INVERSE
            cls.down = np.cumprod(steps)
        return cls.up, cls.down


def spans(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of ``codes[start:end]`` for every pair of positions."""
    up, down = _Powers.get(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its document offsets; null is empty."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and each document's first word.

    A word is a longest run of bytes not in ``apart`` within one document."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~apart[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece has at most ``limit`` bytes of text, or
    one document, and at most ``SLICE_ROWS`` documents."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    total, first = np.cumsum(sizes), 0
    while first < len(sizes):
        before = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, before + limit, "right")))
        last = min(last, first + SLICE_ROWS)
        yield batch.slice(first, last - first)
        first = last


def map_texts(
    docs: DataFrame,
    text: str,
    keep: list[str],
    results: StructType,
    scorer: Callable[[], Callable[[pa.RecordBatch], list]],
) -> DataFrame:
    """Columns ``keep`` of every row beside what ``scorer`` finds for its text.

    ``scorer`` is called once in each task and returns a function from a batch
    of rows to one array for each field of ``results``.  A kept column with the
    name of a result is replaced by the result."""
    keep = [c for c in keep if c not in results.names]
    rows = docs.select(*dict.fromkeys([*keep, text]))
    schema = StructType([*(docs.schema[c] for c in keep), *results.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer()
        for batch in batches:
            for part in slices(batch, text):
                found = [x if isinstance(x, pa.Array) else pa.array(x) for x in score(part)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), *found], schema.names)

    return rows.mapInArrow(run, schema)
