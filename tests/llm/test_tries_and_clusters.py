"""Conversation tries and centroid clusters against their plain versions.  All
conversations and vectors are made up for the tests."""

import random

import expected
import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import centroid_clusters, prefix_trie, queries

TURNS = "conv_id long, turn long, role string, text string"
VECTORS = "vec_id long, embedding array<double>, label int"


def nodes(spark, rows, silent=()):
    turns = prefix_trie.numbered_turns(spark.createDataFrame(rows, TURNS))
    alone = spark.createDataFrame([(c, None, None, None) for c in silent], "conv_id long, position long, role string, text string")
    found = queries.conversation_nodes(turns.unionByName(alone)).collect()
    return sorted(map(tuple, found), key=lambda r: (r[0], r[1]))


def test_nodes_of_conversations(spark, monkeypatch):
    rng = random.Random(3)
    sayings = ["hello there", "", "  two\twords ", "Ünïcode 文 text", "no", "yes " * 30]
    conversations = {i: [(rng.choice("ua"), rng.choice(sayings[: 2 + i % 5])) for _ in range(rng.randint(1, 7))] for i in range(300)}
    conversations |= {1000 + i: [("u", "the same"), ("a", "answer")] for i in range(400)}  # a third are copies
    conversations |= {5000: [("u", "long")] * 700, 5001: [("u", "long")] * 650, 6000: [], 6001: []}
    rows = [(c, at if at else None, *turn) for c, turns in conversations.items() for at, turn in enumerate(turns)]
    rng.shuffle(rows)
    want = expected.conversation_nodes(conversations)
    assert nodes(spark, rows, [6000, 6001, 0]) == sorted(want, key=lambda r: (r[0], r[1]))
    monkeypatch.setattr(prefix_trie, "HEAVY_PART", 1)  # nothing is heavy
    assert nodes(spark, rows, [6000, 6001]) == sorted(want, key=lambda r: (r[0], r[1]))


def test_turns_with_nulls_ties_and_repeats(spark):
    rows = [(1, 2, "b", "x"), (1, 2, "a", None), (1, None, None, "first"), (1, 2, "b", "x"), (2, 5, "", "first")]
    conversations = {1: [("", "first"), ("a", ""), ("b", "x"), ("b", "x")], 2: [("", "first")]}
    assert nodes(spark, rows) == expected.conversation_nodes(conversations)
    assert nodes(spark, []) == []


def test_slots_are_gapless_and_strangers_have_none():
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(0, 200, (5000, 2)).astype(np.uint64), axis=0)
    slots = prefix_trie.SlotTable(keys)
    assert sorted(slots.find(keys)) == list(range(len(keys)))
    assert (slots.find(keys + np.uint64(1000)) == -1).all()


def test_clusters(spark, folder):
    rng = np.random.default_rng(5)
    vectors = [(i, rng.normal(size=64).round(1).tolist()) for i in range(500)]
    vectors += [(1000 + i, vectors[7][1]) for i in range(200)]  # very many equal ones
    vectors += [(2000, None), (2001, []), (2002, [1.0] * 63), (2003, [1.0] * 63 + [None]), (2004, [float("nan")] * 64), (2005, [float("inf")] * 64)]
    path = folder(embeddings=([(i, v, None) for i, v in vectors], VECTORS))
    want, centroids = expected.clusters(vectors)
    found = queries.embedding_clusters(spark, path).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == want and len(found) == len(want)
    assert {r.inertia for r in found} == {sum(d for _, d in want.values())}
    for r in found:
        assert r.cluster_inertia == sum(d for c, d in want.values() if c == r.cluster)
        assert r.centroid_sha256 == expected.sha(",".join(map(str, centroids[r.cluster])))


@pytest.mark.parametrize("n", [0, 1, 5])
def test_clusters_of_few_vectors(spark, folder, n):
    vectors = [(i, [i / 256.0] * 64) for i in range(n)]
    path = folder(embeddings=([(i, v, None) for i, v in vectors], VECTORS))
    found = queries.embedding_clusters(spark, path).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == expected.clusters(vectors)[0]


def test_nearest_centroid_with_ties():
    rng = np.random.default_rng(2)
    centroids = rng.integers(-3, 4, (300, 4))  # many equal and equally near ones
    vectors = rng.integers(-4, 5, (2000, 4))
    square = centroid_clusters.squared_distances(vectors, centroids)
    number, least = centroid_clusters.VantageTree(centroids).nearest(vectors)
    assert (number == square.argmin(1)).all() and (least == square.min(1)).all()


def test_other_column_names_and_types(spark):
    rows = spark.createDataFrame([("x", [0.5, 1.0], 1), ("y", [-0.5, 3.0], 2)], "name string, point array<float>, cluster int")
    found = centroid_clusters.cluster_vectors(rows, "name", "point", k=1, dimensions=2).members
    assert {(r.id, r.cluster, r.distance) for r in found.collect()} == {("x", 0, 128**2 + 256**2), ("y", 0, 128**2 + 256**2)}
    assert found.filter(F.col("id") == "x").count() == 1
