"""Benchmark passages, common lines, source mixing and sharding against their
plain versions.  All texts are invented."""

import dataclasses
import hashlib
import time
from collections import Counter, defaultdict

import expected
from conftest import DOCUMENTS
from pyspark.sql import functions as F

from quarry.llm import decontamination, hash_ring, line_index, queries, source_mix
from quarry.llm.line_index import LineIndex


def rows(texts, source="s"):
    return [(i, t, None, source, None) for i, t in enumerate(texts)]


def by_doc(frame, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) for r in frame.collect()}


def test_benchmark_passages(spark, folder, prose):
    long_item, short = prose(40), "Three little words"
    items = [(1, long_item), (2, short), (3, long_item), (10, None), (11, ""), (None, prose(20)), (12, "...")]
    words = long_item.split()
    texts = [
        prose(30) + " " + " ".join(words[5:18]).upper().replace("É", "é") + "! " + prose(30),
        " ".join(words[5:17]) + " x " + " ".join(words[18:30]),
        long_item.replace(" ", ",\n"),
        "three LITTLE-words, three little words",
        items[5][1],
        None,
        "",
        prose(3000) + " " + long_item,
        long_item + " " + long_item,
    ]
    path = folder(documents=(rows(texts), DOCUMENTS), benchmark=(items, "item_id long, text string"))
    got = by_doc(queries.benchmark_passages(spark, path), "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    want = expected.benchmark_passages(list(enumerate(texts)), items)
    assert got == want
    assert want[0][1] == 13 and want[1][1] == 0 and want[3][1] == 6

    # Items held in several blocks give the same spans.
    docs, tests = queries.table(spark, path, "documents"), queries.table(spark, path, "benchmark")
    whole = decontamination.find_passages(docs, tests, ["doc_id"])
    blocks = decontamination.find_passages(docs, tests, ["doc_id"], block_bytes=50)
    assert sorted(whole.collect()) == sorted(blocks.collect())
    blocks = decontamination.find_passages(docs, tests, docs.columns, block_bytes=50)
    assert blocks.columns == [*docs.columns, "n_words", "spans", "items"]
    assert sorted(whole.collect()) == sorted(blocks.select(whole.columns).collect())


def test_benchmark_passages_without_items(spark, folder):
    path = folder(documents=(rows(["a b", None]), DOCUMENTS), benchmark=([], "item_id long, text string"))
    assert {r.n_hit for r in queries.benchmark_passages(spark, path).collect()} == {0}


def test_common_lines_and_removal_of_documents(spark, folder, prose):
    shared = "  Shared LINE\t"
    texts = [f"{prose(5)}\n{shared if i % 2 else shared.lower()}\n\nrare {i % 3}" for i in range(20)]
    texts += [None, "", "\n", "shared line\nshared line", prose(9000) + "\nshared line"]
    path = folder(documents=(rows(texts), DOCUMENTS))
    got = by_doc(queries.common_line_removal(spark, path), "n_lines", "n_dropped", "kept_sha256")
    assert got == expected.common_line_removal(list(enumerate(texts)))
    assert got[0][1] == 1 and got[23][1] == 2

    docs = queries.table(spark, path, "documents").select("doc_id", "text", "n_chars")
    index = LineIndex.empty(spark).add(docs).remove(docs.filter("doc_id < 14"))
    left = docs.filter("doc_id >= 14")
    cleaned = {r.doc_id: r.kept for r in index.clean(left).collect()}
    assert cleaned[19] == texts[19]  # eight documents hold the shared line now
    again = {r.doc_id: r.n_dropped for r in index.add(docs.filter("doc_id < 14")).clean(docs).collect()}
    assert again == {doc: x[1] for doc, x in got.items()}


def test_line_filters_of_many_shards(spark, monkeypatch):
    common = [f"common {i}" for i in range(60)]
    docs = spark.createDataFrame([(i, "\n".join([*common, f"own {i}"])) for i in range(12)], "doc_id long, text string")
    monkeypatch.setattr(line_index, "SHARD_KEYS", 4)
    index = LineIndex.empty(spark).add(docs)
    assert index.shards > 10 and index.filters.count() > 10
    assert {r.kept for r in index.clean(docs).collect()} == {f"own {i}" for i in range(12)}
    lines = spark.createDataFrame([(0, 0, i, hashlib.md5(b"%d" % i).digest()) for i in range(5000)], "id int, version int, at int, line binary")
    assert index._possible(lines).count() < 50  # nearly all lines that are not common stop here
    overfull = dataclasses.replace(index, filters=index.filters.withColumn("filter", F.lit(None).cast("binary")))
    assert {r.n_dropped for r in overfull.clean(docs).collect()} == {60}


def test_mixed_sources(spark, folder, prose):
    data, sizes = [], Counter()
    for i in range(900):
        source = ["a", "b", "c", "d", None][min(i % 9, 4)]
        text = None if i % 97 == 0 else prose(i % 40)
        data.append((i, text, None, source, None))
        sizes[source] += len(expected.blank_words(text))
    path = folder(documents=(data + [(900, "", None, "empty", None)], DOCUMENTS))
    out = queries.mixed_sources(spark, path).collect()
    want = expected.targets({**sizes, "empty": 0})
    taken = defaultdict(int)
    source = {r[0]: r[3] for r in data} | {900: "empty"}
    for r in out:
        s = source[r.doc_id]
        assert abs(r.target - want[s]) < 1e-6 and r.source_size == sizes[s]
        assert r.taken in {r.size * k for k in range(4)}
        taken[s] += r.taken
    assert len(out) == 901
    assert all(abs(taken[s] - want[s]) <= 20 for s in sizes)  # half of the longest text
    assert sorted(out) == sorted(queries.mixed_sources(spark, path).collect())


def test_mix_prefers_quality(spark):
    docs = spark.range(4000).selectExpr("id doc_id", "'one two' text", "if(id < 3000, 'b', 'a') source")
    good = (docs.doc_id % 2).cast("double") * 0.75 + 0.25
    mixed = source_mix.mix_sources(docs, quality=good, weights=(3, 5)).filter("source = 'b'")
    taken = {r[0]: r[1] for r in mixed.groupBy((docs.doc_id % 2).alias("good")).sum("times").collect()}
    assert taken[1] > 1.1 * taken[0]


def test_sharded_documents(spark, folder, prose):
    texts = [prose(i % 30) for i in range(3000)] + ["copy of one text"] * 1500 + [None, "", prose(3000)] + ["small group"] * 9
    path = folder(documents=(rows(texts), DOCUMENTS))
    out = queries.sharded_documents(spark, path).collect()
    assert len(out) == len(texts)
    sizes, slots, groups = Counter(), defaultdict(list), defaultdict(set)
    for r in out:
        body = texts[r.doc_id] or ""
        assert (r.size, r.text_crc32, r.law) == (len(body.encode()) + 8, expected.crc(body), "bytes")
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        groups[body].add(r.shard)
    assert set(sizes) == set(range(24))
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert len(groups["small group"]) == 1 and len(groups["copy of one text"]) > 1
    largest = max(len((t or "").encode()) + 8 for t in texts)
    mean = sum(sizes.values()) / 24
    assert max(sizes.values()) <= max(1.02 * mean, largest)


def test_few_documents_move_when_a_shard_is_added(spark):
    docs = spark.range(20000).selectExpr("id doc_id", "cast(id as string) text")
    shard = lambda n: {r.doc_id: r.shard for r in hash_ring.assign_shards(docs, n, slack=0.02).collect()}
    before, after = shard(10), shard(11)
    assert sum(before[d] != after[d] for d in before) < 0.25 * len(before)


def test_empty_tables(spark, folder):
    path = folder(documents=([], DOCUMENTS))
    for job in (queries.sharded_documents, queries.mixed_sources, queries.common_line_removal):
        assert job(spark, path).count() == 0


def test_texts_of_very_many_common_lines(spark):
    text = "\n".join(f"line {i}" for i in range(100_000))
    docs = spark.createDataFrame([(i, f"{text}\nown {i}") for i in range(12)], "doc_id long, text string")
    start = time.time()
    cleaned = LineIndex.empty(spark).add(docs).clean(docs).select("doc_id", "kept", "n_dropped").collect()
    assert {(r.kept, r.n_dropped) for r in cleaned} == {(f"own {i}", 100_000) for i in range(12)}
    assert time.time() - start < 100


def test_copies_share_a_shard_if_they_fit(spark, prose):
    texts = [prose(30) for _ in range(6000)]
    total = sum(len(t.encode()) + 8 for t in texts)
    page = prose(30)
    some, many = int(0.3 * total / 24 / len(page.encode())), int(0.5 * total / len(page.encode()))
    texts += [page] * some + [page.upper()] * many
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = hash_ring.assign_shards(docs, 24).select("text", "shard").collect()
    assert len({r.shard for r in rows if r.text == page}) == 1
    spread = defaultdict(set)
    for r in rows:
        spread[r.text].add(r.shard)
    assert all(len(shards) == 1 for text, shards in spread.items() if text != page.upper())
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += len(r.text.encode()) + 8
    assert len(sizes) == 24 and max(sizes.values()) < 1.05 * sum(sizes.values()) / 24
