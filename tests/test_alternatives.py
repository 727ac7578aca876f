"""Joint fits, hit probabilities and platform drift against dense or row-by-row
versions.  The small tables are made up for the tests."""

import math
import random

import numpy as np
import pytest

from quarry.operators import solvers

FACTORS = ["colour", "size", "year"]


def rows_of(n, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        row = rng.choice(["red", "Red", None, "blue "]), rng.choice(["s", "m", "l"]), rng.choice([1.0, 2.0, None])
        rows.append((i, *row, round(rng.random() + (row[0] == "red") + (row[2] or 0), 2)))
    return rows


def design(rows, columns):
    levels = sorted({(at, row[c]) for row in rows for at, c in enumerate(columns)}, key=str)
    place = {level: i for i, level in enumerate(levels)}
    matrix = np.zeros((len(rows), len(levels)))
    for i, row in enumerate(rows):
        for at, c in enumerate(columns):
            matrix[i, place[at, row[c]]] = 1
    return levels, matrix


def effects(frame):
    return {(r.factor, r.level_text if r.level_text is not None else r.level_num): r.effect for r in frame.collect()}


@pytest.fixture(scope="module")
def table(spark):
    rows = rows_of(400)
    return rows, spark.createDataFrame(rows, "id long, colour string, size string, year double, y double").cache()


def test_solver_adds_up_entries_and_refuses_endless_systems(spark, monkeypatch):
    matrix = spark.createDataFrame([(0, 0, 1.0), (0, 0, 1.0), (0, 1, 1.0), (1, 1, 3.0)], "i long, j long, value double")
    for dense_unknowns in (10, 0):
        assert solvers.solve(matrix, np.array([3.0, 4.0]), dense_unknowns) == pytest.approx([1.0, 1.0])
    monkeypatch.setattr(solvers, "MOST_UNKNOWNS", 1)
    with pytest.raises(ValueError):
        solvers.solve(matrix, np.array([3.0, 4.0]))
