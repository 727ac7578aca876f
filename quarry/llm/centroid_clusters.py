"""Clusters of vectors around centroids, in exact integers.

Vectors are put on a grid of whole numbers.  In every round each vector joins its
nearest centroid, and each centroid moves to the mean of its vectors, rounded down.
Everything is summed in whole numbers, so the result doesn't depend on how rows are
dealt over tasks.

The nearest centroid is searched in a vantage-point tree, which is built anew from
the centroids of each round and sent to the tasks; its size depends on the number of
centroids alone.  Every vector visits the part of the tree that can hold the nearest
centroid, most promising first, and stops when what is left is farther away than the
best one found.  A part that could hold an equally near centroid is still visited, as
the centroid with the smaller number wins.

Vectors of another length, null ones and those with null or non-finite components
take no part, nor do those with a component of 2**27 or more on the grid, whose
distances would not fit 64 bits.  Repeated rows count each.  With fewer vectors than
centroids every vector starts one.  An empty table gives no clusters."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize, stored

CENTROIDS = 40
ROUNDS = 5
DIMENSIONS = 64
SCALE = 256
SEED = 2
LEAF_CENTROIDS = 4
MOST = 1 << 27
# Vectors searched at once.
BATCH = 2048


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    apart = vectors[:, None, :] - centroids[None]
    return np.einsum("ijk,ijk->ij", apart, apart)


class VantageTree:
    """Exact search for the nearest of a few centroids.

    An inner node has one centroid as its vantage point.  The others are halved by
    their distance from it, and for each half the node knows the smallest and the
    largest distance."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.members: list[np.ndarray] = []  # centroids compared at each node
        self.parts: list[list[tuple[int, float, float]]] = []  # node, nearest, farthest
        self._grow(np.arange(len(centroids)))

    def _grow(self, inside: np.ndarray) -> int:
        node = len(self.members)
        self.members.append(inside if len(inside) <= LEAF_CENTROIDS else inside[:1])
        self.parts.append([])
        if len(inside) > LEAF_CENTROIDS:
            others = inside[1:]
            away = np.sqrt(squared_distances(self.centroids[inside[:1]], self.centroids[others])[0])
            order = np.argsort(away, kind="stable")
            for half in np.array_split(order, 2):
                part = (self._grow(np.sort(others[half])), away[half].min(), away[half].max())
                self.parts[node].append(part)
        return node

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each vector, and the squared
        distance."""
        rows = np.arange(len(vectors))
        least = np.full((len(vectors), len(self.members)), np.inf)  # to any centroid of a node
        least[:, 0] = 0
        best, number = np.full(len(vectors), np.iinfo(np.int64).max), np.zeros(len(vectors), np.int64)
        searching = rows
        while len(searching):
            node = least[searching].argmin(1)
            promising = least[searching, node] <= np.sqrt(best[searching])
            searching, node = searching[promising], node[promising]
            for at in np.unique(node):
                here = searching[node == at]
                least[here, at] = np.inf
                squares = squared_distances(vectors[here], self.centroids[self.members[at]])
                nearest = squares.argmin(1)  # the first of equally near ones
                square, found = squares[np.arange(len(here)), nearest], self.members[at][nearest]
                better = (square < best[here]) | ((square == best[here]) & (found < number[here]))
                best[here[better]], number[here[better]] = square[better], found[better]
                for part, low, high in self.parts[at]:
                    away = np.sqrt(squares[:, 0])
                    slack = 1e-9 * (away + high)  # more than the roots can be off
                    least[here, part] = np.maximum(np.maximum(away - high, low - away) - slack, 0)
        return number, best


@dataclass(frozen=True)
class Clusters:
    """``members`` (id, cluster, distance) and the final ``centroids``, one row
    each."""

    members: DataFrame
    centroids: np.ndarray


def on_grid(vectors: DataFrame, vec_id: str, vector: str, dimensions: int, scale: int) -> DataFrame:
    """``id`` and the whole-numbered ``point`` of every vector that takes part."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    usable = (F.size(vector) == dimensions) & F.forall(
        scaled, lambda x: F.coalesce(~F.isnan(x) & (x < MOST) & (x >= -MOST), F.lit(False))
    )
    point = F.when(usable, F.transform(scaled, lambda x: F.floor(x).cast("int")))
    return vectors.select(F.col(vec_id).alias("id"), point.alias("point")).filter("point is not null")


def _points(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for at in range(0, len(batch), BATCH):
        part = batch.slice(at, BATCH)
        yield part, part.column("point").flatten().to_numpy().astype(np.int64).reshape(len(part), -1)


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round."""
    held = points.sparkSession.sparkContext.broadcast(VantageTree(centroids))

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            for _, vectors in _points(batch):
                number, _ = held.value.nearest(vectors)
                np.add.at(sums[:, :-1], number, vectors)
                sums[:, -1] += np.bincount(number, minlength=len(sums))
        used = np.flatnonzero(sums[:, -1])
        yield pa.RecordBatch.from_pydict({"cluster": used, "sums": pa.array(list(sums[used]), pa.list_(pa.int64()))})

    partial = points.select("point").mapInArrow(sum_up, "cluster long, sums array<long>")
    totals = [F.sum(F.col("sums")[i]) for i in range(centroids.shape[1] + 1)]
    moved = centroids.copy()
    for cluster, *sums, n in partial.groupBy("cluster").agg(*totals).collect():  # one row a centroid
        moved[cluster] = np.array(sums, np.int64) // n
    return moved


def cluster_vectors(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    k: int = CENTROIDS,
    rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS,
    scale: int = SCALE,
    seed: int = SEED,
) -> Clusters:
    """``k`` clusters after ``rounds`` moves of the centroids.  They start at the
    vectors whose ids come first by a seeded hash."""
    points = stored(on_grid(vectors, vec_id, vector, dimensions, scale))
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    chosen = points.orderBy(place.asc_nulls_last(), "id", "point").limit(k).select("point").collect()  # k rows
    centroids = np.array([r.point for r in chosen], np.int64).reshape(-1, dimensions)
    id_type = points.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, cluster int, distance long"
    if not len(centroids):
        return Clusters(points.sparkSession.createDataFrame([], schema), centroids)
    for _ in range(rounds):
        centroids = _moved(points, centroids)
    held = points.sparkSession.sparkContext.broadcast(VantageTree(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, found in _points(batch):
                number, square = held.value.nearest(found)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(number.astype(np.int32)), pa.array(square)], ["id", "cluster", "distance"]
                )

    return Clusters(materialize(points.mapInArrow(assign, schema)), centroids)
