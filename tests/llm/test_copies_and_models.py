"""Repeated passages and strings, near copies, vector search and classifiers
against their plain versions or held-out rows.  All texts are invented."""

import random
import tracemalloc

import expected
import numpy as np
import pyarrow as pa
from conftest import DOCUMENTS

import corpus_pipeline
from quarry.llm import language_profiles, queries, toxicity, vector_search
from quarry.llm.near_duplicates import ShingleSets, find_near_duplicates, hanging_together
from quarry.llm.repeated_passages import remove_repeated_passages
from quarry.session import materialize


def by_doc(frame, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) for r in frame.collect()}


def edited(text, rng, share):
    return " ".join("changed" if rng.random() < share else w for w in text.split(" "))


def texts_with_copies(prose):
    rng = random.Random(3)
    base = [prose(n) for n in (30, 60, 120, 300, 5000)]
    out = [edited(t, rng, share) for t in base for share in (0, 0, 0.02, 0.04, 0.08)]
    passage = prose(70)
    out += [f"{prose(20)} {passage} {prose(i)}" for i in range(12)]
    out += [f"{passage}\t{passage}", None, "", " \n ", "é" * 150, "é" * 150 + " x", "ab" * 400, "one two", "One  TWO", "One  TWO"]
    rng.shuffle(out)
    return out


def test_repeats_and_near_copies(spark, folder, prose):
    texts = texts_with_copies(prose)
    docs = list(enumerate(texts))
    path = folder(documents=([(i, t, None, None, None) for i, t in docs], DOCUMENTS))
    found = queries.repeated_string_removal(spark, path)
    assert by_doc(found, "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected.repeated_bytes(docs)
    found = queries.repeated_passage_removal(spark, path)
    assert by_doc(found, "n_words", "n_removed", "kept_sha256") == expected.repeated_words(docs)
    found = queries.near_duplicate_groups(spark, path)
    assert by_doc(found, "n_shingles", "component_id", "kept") == expected.near_duplicates(docs)


def test_passage_twice_in_one_document(spark, prose):
    passage = prose(80)
    docs = [(1, passage), (2, f"{passage} {passage}"), (3, f"{prose(7)} {passage} {prose(33)} {passage}")]
    apart = spark.sparkContext.parallelize(docs, len(docs))
    found = remove_repeated_passages(spark.createDataFrame(apart, "doc_id long, text string"))
    removed = {r.id: r.n_removed for r in found.collect()}
    assert removed == {i: n for i, (_, n, _) in expected.repeated_words(docs).items()} == {1: 0, 2: 160, 3: 160}


def test_every_pair_of_near_copies_is_compared(spark, prose):
    # The 32-bit hashes of the first two ids have the same sum as those of the others.
    pairs = [(341, 381), (229, 433), (257, 550), (408, 572)]
    docs = []
    for a, b in pairs:
        text = prose(200)
        docs += [(a, text), (b, f"{text} more")]
    found = find_near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.id: r.component for r in found.collect()} == {i: a for a, b in pairs for i in (a, b)}


def test_nearest_embeddings(spark, folder):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(400, 16)) + rng.integers(0, 3, (400, 1)))]
    rows[7] = (7, rows[50][1])
    rows[9] = (9, rows[50][1])
    rows += [(400, None), (401, [0.0] * 16), (402, [float("nan")] * 16), (450, [None] + [1.0] * 15), (403, [1.0])]
    path = folder(embeddings=(rows, "vec_id long, embedding array<double>"))
    got = {(r.query_id, r["rank"]): (r.vec_id, round(r.score, 9)) for r in queries.nearest_embeddings(spark, path).collect()}
    full = np.array([v for _, v in rows[:400]])
    full /= np.linalg.norm(full, axis=1, keepdims=True)
    want = {}
    for query in range(0, 400, 50):
        near = sorted((-round(float(s), 9), i) for i, s in enumerate(full @ full[query]) if i != query)[:5]
        want |= {(query, k + 1): (i, -s) for k, (s, i) in enumerate(near)}
    assert set(got) == set(want)
    assert sum(got[k] == want[k] for k in want) >= 0.9 * len(want)
    assert [got[50, 1][0], got[50, 2][0]] == [7, 9]

    index = materialize(vector_search.build_index(queries.table(spark, path, "embeddings")))
    blocks = vector_search.nearest(index, index.filter("id % 50 = 0"), block=3)
    assert {(r.query_id, r["rank"]): (r.vec_id, round(r.score, 9)) for r in blocks.collect()} == got
    assert vector_search.nearest(index, index.limit(0)).count() == 0


def labelled(prose, n=600):
    """Two invented languages, and insults (made up for this test) in some texts."""
    rng = random.Random(2)
    docs, labels = [], []
    for i in range(n):
        language = rng.choice(["aa", "bb"])
        words = ["".join(rng.choices("abcdefgh" if language == "aa" else "mnopqrst", k=rng.randint(3, 7))) for _ in range(60)]
        toxic = int(rng.random() < 0.3)
        if toxic:
            words[rng.randrange(50)] = rng.choice(["grumblefoot", "snotwhistle"])
        docs.append((i, " ".join(words), language, "s", None))
        labels.append((i, 1, toxic))
    docs += [(n, None, "aa", None, None), (n + 1, "", None, "s", None), (n + 2, "123 !", "bb", "s", None)]
    docs += [(n + 3, " ".join(["cab bed", "grumblefooot"] * 3), "aa", "s", None)]
    return docs, labels


def test_language_and_toxicity_on_held_out_documents(spark, folder, prose):
    docs, labels = labelled(prose)
    path = folder(documents=(docs, DOCUMENTS), labels=(labels, "doc_id long, quality int, toxic int"))
    out = {r.doc_id: r for r in queries.document_languages(spark, path).collect()}
    apart = [d for d in docs[:600] if out[d[0]].held_out]
    assert 100 < len(apart) < 300 and all(out[d[0]].lang_pred == d[2] for d in apart)
    assert {out[i].lang_pred for i in (600, 601, 602)} == {"und"} and all(0 <= r.score <= 1 for r in out.values())

    out = {r.doc_id: r for r in queries.document_toxicity(spark, path).collect()}
    apart = [x for x in labels if out[x[0]].held_out]
    assert len(out) == 604 and sum(out[i].predicted == toxic for i, _, toxic in apart) >= 0.97 * len(apart)
    assert out[603].predicted == 1 and out[601].predicted == 0


def test_few_labels_and_rare_and_short_insults(prose):
    # Insults made up for this test: a rare one, and one of three letters.
    clean = [prose(40) for _ in range(400)]
    sample = [(t, 0) for t in clean[:150]] + [(f"{t} grumblefoot", 1) for t in clean[150:280]]
    sample += [(f"{t} snotwhistle", 1) for t in clean[280:292]] + [(f"{t} zqx", 1) for t in clean[292:300]]
    model = toxicity.train(sample)
    for insult in ("grumblefoot", "snotwhistle", "zqx"):
        found = toxicity.scores(model, pa.array([f"{t} {insult}" for t in clean[300:]]))
        assert (found > toxicity.scores(model, pa.array(clean[300:]))).all()
    few = toxicity.train(sample[:20] + sample[150:170])
    assert toxicity.scores(few, pa.array(["grumblefoot", "the"])).round().tolist() == [1, 0]


def test_pipeline_keeps_clean_documents(spark, folder, prose):
    docs, labels = labelled(prose)
    item = prose(40)
    docs += [(700, item, "aa", "s", None), (701, docs[0][1], "aa", "s", None), (701, docs[0][1], "aa", "s", None)]
    path = folder(
        documents=(docs, DOCUMENTS),
        labels=(labels, "doc_id long, quality int, toxic int"),
        benchmark=([(1, item)], "item_id long, text string"),
    )
    kept = spark.read.parquet(f"{path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, path)
        assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    ids = sorted(r.doc_id for r in kept.select("doc_id").collect())
    toxic = {i for i, _, t in labels if t}
    clean = [i for i in range(600) if i not in toxic]
    assert len(set(ids) & set(clean)) >= 0.99 * len(clean) and not toxic & set(ids)
    assert not {700, 701} & set(ids) or 0 in toxic and ids.count(701) == 1
    final = corpus_pipeline.run(spark, path)
    assert final.count() > 0 and "shard" in final.columns


def test_linked_sets_hang_together():
    rng = random.Random(8)
    words = [f"w{i}" for i in range(40)]
    texts = [" ".join(words[at : at + 20]) for at in range(20)]  # each links with the next few only
    texts += [edited(" ".join(words), rng, 0.1) for _ in range(40)] + [" ".join(rng.choices(words, k=25)) for _ in range(60)]
    rng.shuffle(texts)
    want = expected.near_duplicates(list(enumerate(texts)), length=1)
    links = hanging_together(np.arange(len(texts)), ShingleSets(pa.array(texts), 1, 80)).to_pylist()
    assert {r["a"]: r["b"] for r in links} == {i: component for i, (_, component, kept) in want.items() if not kept}


def test_very_large_family_of_near_copies(spark, prose):
    page = prose(24)
    docs = spark.range(50_000).selectExpr("id as doc_id", f"concat('No results for ', hash(id), ' ', '{page}') as text")
    found = find_near_duplicates(docs, length=1)
    assert found.groupBy("component").count().collect() == [(0, 50_000)]


def test_languages_with_very_many_letters(monkeypatch):
    rng = random.Random(5)
    texts = ["".join(chr(rng.randint(0x4E00, 0x9FA5)) for _ in range(300)) for _ in range(1000)] + ["plain text", None, "12"]
    tracemalloc.start()
    vectors, known = language_profiles.text_vectors(texts)
    assert tracemalloc.get_traced_memory()[1] < 1e9
    tracemalloc.stop()
    assert known.tolist() == [True] * 1001 + [False] * 2
    monkeypatch.setattr(language_profiles, "GRAMS", 1 << 30)
    few = texts[:20] + texts[-3:]
    whole, _ = language_profiles.text_vectors(few)
    assert np.allclose(vectors[[*range(20), -3, -2, -1]], whole, atol=1e-3)


def test_empty_tables_and_clashing_columns(spark, folder, prose):
    path = folder(documents=([], DOCUMENTS), labels=([], "doc_id long, quality int, toxic int"), benchmark=([], "item_id long, text string"),
                  embeddings=([], "vec_id long, embedding array<float>"))
    jobs = [queries.repeated_passage_removal, queries.benchmark_passages, queries.document_languages, queries.repeated_string_removal,
            queries.near_duplicate_groups, queries.document_toxicity, queries.nearest_embeddings, corpus_pipeline.run]
    assert [job.__name__ for job in jobs if not job(spark, path).isEmpty()] == []

    names = ["toxicity", "n_words", "spans", "items", "size", "times", "source_size", "target", "component", "id", "shard"]
    docs = [(i, prose(50), "s", *[f"{name} {i}" for name in names]) for i in range(40)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, source string, " + ", ".join(f"{name} string" for name in names))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, path)
        assert kept.columns == docs.columns, name
        assert sorted(set(kept.collect())) == sorted(docs.collect()), name
    last = corpus_pipeline.STAGES[-1][1](spark, docs, path)
    assert sorted(last.drop("shard").collect()) == sorted(docs.drop("shard").collect()) and dict(last.dtypes)["shard"] == "int"
