import os
import random
import tempfile

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def folder(spark):
    """Writes tables made by a test where the jobs look for them."""

    def write(**tables):
        path = tempfile.mkdtemp(prefix="quarry-texts-")
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).coalesce(2).write.parquet(os.path.join(path, f"{name}.parquet"))
        return path

    return write


@pytest.fixture
def prose():
    """A seeded source of invented sentences."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdefghijklmnoprstuvé", k=rng.randint(1, 8))) for _ in range(400)]

    def make(n, rng=rng):
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    return make
