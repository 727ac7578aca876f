"""Solves symmetric positive definite systems whose matrix is a table.

The matrix has a row and a column for every level of a model's factors, never for
its data.  Up to ``DENSE_UNKNOWNS`` levels it is small enough to be solved directly.
Beyond that the matrix stays in Spark and the system is solved by conjugate
gradients: only vectors, with one number a level, are sent to the tasks and back."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DENSE_UNKNOWNS = 2000
# Vectors of so many numbers are still sent to every task (160 MB).
MOST_UNKNOWNS = 20_000_000
TOLERANCE = 1e-13


def sums_at(table: pa.Table, size: int, at: str = "i", value: str = "value") -> np.ndarray:
    """The sum of the values at every place from 0 to ``size - 1``."""
    return np.bincount(table.column(at).to_numpy(), table.column(value).to_numpy(), size)


def solve(matrix: DataFrame, right: np.ndarray, dense_unknowns: int = DENSE_UNKNOWNS) -> np.ndarray:
    """``x`` with ``matrix @ x = right``.

    ``matrix`` (i, j, value) holds the entries on the diagonal and on one side of
    it; those with the same place add up.  Pass a materialised table, as many steps
    can read it."""
    size = len(right)
    if size > MOST_UNKNOWNS:
        raise ValueError(f"{size} levels are too many to solve for; at most {MOST_UNKNOWNS} are")
    if size > dense_unknowns:
        return _conjugate_gradients(matrix, right)
    entries = matrix.groupBy("i", "j").agg(F.sum("value").alias("value")).toArrow()
    i, j, value = (entries.column(c).to_numpy() for c in ("i", "j", "value"))
    full = np.zeros((size, size))
    np.add.at(full, (i, j), value)
    np.add.at(full, (j[i != j], i[i != j]), value[i != j])
    return np.linalg.solve(full, right)


def _product(matrix: DataFrame, vector: np.ndarray) -> np.ndarray:
    held, size = matrix.sparkSession.sparkContext.broadcast(vector), len(vector)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            i, j, value = (batch.column(c).to_numpy() for c in ("i", "j", "value"))
            total += np.bincount(i, value * held.value[j], size)
            mirrored = np.where(i != j, value, 0.0)
            total += np.bincount(j, mirrored * held.value[i], size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"i": used, "value": total[used]})

    parts = matrix.select("i", "j", "value").mapInArrow(multiply, "i long, value double")
    result = sums_at(parts.groupBy("i").agg(F.sum("value").alias("value")).toArrow(), size)
    held.destroy()
    return result


def _conjugate_gradients(matrix: DataFrame, right: np.ndarray) -> np.ndarray:
    """Preconditioned by the diagonal.  Stops when the error left is ``TOLERANCE``
    of the right side, or no longer shrinks for lack of digits."""
    diagonal = sums_at(matrix.filter("i = j").groupBy("i").agg(F.sum("value").alias("value")).toArrow(), len(right))
    found, left = np.zeros_like(right), right.copy()
    scaled = left / diagonal
    direction, strength = scaled, left @ scaled
    goal, best, idle = TOLERANCE * np.linalg.norm(right), np.inf, 0
    while (error := np.linalg.norm(left)) > goal and idle < 20:
        best, idle = (error, 0) if error < 0.9 * best else (best, idle + 1)
        moved = _product(matrix, direction)
        step = strength / (direction @ moved)
        found = found + step * direction
        left = left - step * moved
        scaled = left / diagonal
        before, strength = strength, left @ scaled
        direction = scaled + strength / before * direction
    return found
