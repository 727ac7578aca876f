"""Nearest neighbours by cosine with one-bit codes.

All vectors are brought to length one and turned by one random rotation.  The
signs of the turned vector are its code, packed into bits; its inner product
with the code is kept as a correction.  The inner product of a query with a code,
divided by the correction, estimates the cosine, with a known error bound.  Only
vectors whose upper bound reaches the best ones found so far are compared with
the query in full.

Vectors that are null, zero, of another length than most, or hold a null or
non-finite component take no part.  Rows with the query's own id are no
neighbours of it.  Equal scores go to the smaller id."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import work_path

# Standard errors allowed for an estimate.
CERTAINTY = 4.0
# Queries sent to every task at once, and vectors compared with them at once.
QUERY_BLOCK = 2048
SLICE = 2048


def rotation(size: int) -> np.ndarray:
    turned, scale = np.linalg.qr(np.random.default_rng(11).normal(size=(size, size)))
    return (turned * np.sign(np.diag(scale))).astype(np.float32)


def usable(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` of the vectors that take part."""
    values = F.transform(vector, lambda x: x.cast("double"))
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), values.alias("vector")).filter("id is not null")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.filter(finite & F.exists("vector", lambda x: x != 0))
    size = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("vector") == (size.n if size else 0))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def build_index(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id``, ``vector``, its ``code`` and ``correction``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            full = matrix(batch.column("vector"))
            turned = full / np.linalg.norm(full, axis=1, keepdims=True) @ rotation(full.shape[1])
            code = np.packbits(turned > 0, axis=1)
            correction = np.abs(turned).sum(1) / np.sqrt(full.shape[1])
            coded = pa.array([row.tobytes() for row in code], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, coded, pa.array(correction)], names)

    names = ["id", "vector", "code", "correction"]
    schema = "id long, vector array<double>, code binary, correction double"
    return usable(vectors, vec_id, vector).mapInArrow(encode, schema)


def best(found: list[np.ndarray], k: int) -> list[np.ndarray]:
    """The ``k`` nearest of each query out of (query, id, score) columns."""
    query, other, score = found
    order = np.lexsort((other, -score, query))
    query, other, score = query[order], other[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return [query[rank < k], other[rank < k], score[rank < k]]


def _search_block(index: DataFrame, held: Broadcast, k: int) -> DataFrame:
    """The nearest vectors of each partition for the ids and vectors in ``held``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, queries = held.value
        lengths = np.linalg.norm(queries, axis=1)
        size = queries.shape[1]
        turned = (queries / lengths[:, None]).astype(np.float32) @ rotation(size)
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        for part in itertools.chain.from_iterable((b.slice(i, SLICE) for i in range(0, len(b), SLICE)) for b in batches):
            ids, full = part.column("id").to_numpy(), matrix(part.column("vector"))
            packed = np.frombuffer(b"".join(part.column("code").to_pylist()), np.uint8).reshape(len(ids), -1)
            signs = np.unpackbits(packed, axis=1, count=size).astype(np.float32) * 2 - 1
            correction = part.column("correction").to_numpy()
            guess = turned @ signs.T / (np.sqrt(size) * correction)
            error = CERTAINTY * np.sqrt(np.maximum(1 - correction**2, 0) / max(size - 1, 1)) / correction
            guess[own[:, None] == ids] = -np.inf
            # The k-th best so far, or what k vectors of this slice surely reach.
            bar = np.full(len(own), -np.inf)
            full_rank = np.bincount(found[0], minlength=len(own)) == k
            np.minimum.at(lowest := np.full(len(own), np.inf), found[0], found[2])
            bar[full_rank] = lowest[full_rank]
            if len(ids) > k:
                bar = np.maximum(bar, np.partition(guess - error, -k, axis=1)[:, -k])
            query, at = np.nonzero((guess + error >= bar[:, None] - 1e-6) & np.isfinite(guess))
            dots = np.concatenate(
                [np.einsum("ij,ij->i", queries[query[i : i + 65536]], full[at[i : i + 65536]]) for i in range(0, len(at), 65536)]
                or [np.zeros(0)]
            )
            score = dots / (lengths[query] * np.linalg.norm(full, axis=1)[at])
            found = best([np.concatenate(x) for x in zip(found, (query, ids[at], score))], k)
        yield pa.RecordBatch.from_arrays([pa.array(own[found[0]]), pa.array(found[1]), pa.array(found[2])], names)

    names = ["query_id", "vec_id", "score"]
    return index.mapInArrow(search, "query_id long, vec_id long, score double")


def nearest(index: DataFrame, queries: DataFrame, k: int = 5, block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` nearest vectors of ``index`` for each row of ``queries``, which
    are rows of an index too.

    Queries are taken in blocks.  The neighbours of a block are written before the
    next one is fetched, so memory does not grow with the number of queries."""
    spark, path = index.sparkSession, work_path(index.sparkSession, "neighbours")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    schema = "query_id long, vec_id long, score double, rank int"
    spark.createDataFrame([], schema).write.parquet(path)
    rows = queries.select("id", "vector").toLocalIterator()
    while part := list(itertools.islice(rows, block)):
        held = spark.sparkContext.broadcast((np.array([r.id for r in part]), np.array([r.vector for r in part])))
        ranked = _search_block(index, held, k).withColumn("rank", F.row_number().over(order))
        ranked.filter(F.col("rank") <= k).write.mode("append").parquet(path)
        held.destroy()
    return spark.read.schema(schema).parquet(path)
