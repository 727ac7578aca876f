"""The operators of this package applied to the tables of one folder.

Every function takes ``(spark, folder)`` and reads ``documents.parquet``, and
beside it ``benchmark``, ``labels`` or ``embeddings`` where the job needs them."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import centroid_clusters, decontamination, hash_ring, language_profiles, personal_data, prefix_trie, source_mix, toxicity, vector_search
from quarry.llm.line_index import LineIndex
from quarry.llm.near_duplicates import find_near_duplicates
from quarry.llm.repeated_passages import remove_repeated_passages
from quarry.llm.repeated_strings import remove_repeated_strings
from quarry.llm.samples import draw, held_out
from quarry.session import materialize

SHARDS = 24


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard out of 24, all holding nearly the same number of
    bytes, and its slot in the shard."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    rows = hash_ring.assign_shards(docs, SHARDS).select(
        "doc_id",
        hash_ring.document_bytes("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.lit(None).cast("int").alias("grown_shard"),
        "_cell",
        "_part",
        "_first_slot",
    )
    return hash_ring.number_slots(rows, ["doc_id", "size", "text_crc32"])


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    return source_mix.mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken")
    )


def common_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without lines that ten documents share."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    cleaned = LineIndex.empty(spark).add(docs).clean(docs)
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document comes from benchmark items, and from which.

    ``items_sha256`` is the digest of the sorted item ids joined by commas."""
    found = decontamination.find_passages(
        table(spark, folder, "documents"), table(spark, folder, "benchmark"), keep=["doc_id"]
    )
    n_hit = decontamination.hit_words()
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        decontamination.is_contaminated(n_hit, F.col("n_words")).alias("contaminated"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document.  A third of them, marked ``held_out``, is
    kept apart from learning."""
    docs = table(spark, folder, "documents")
    apart = held_out("doc_id", 3, 1)
    sample = draw(docs.filter(~apart), "lang", "doc_id", language_profiles.SAMPLE)
    found = language_profiles.identify(docs, sample, keep=["doc_id"])
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score")


def toxicity_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with ``toxic`` labels to learn from, a bounded number of each."""
    marks = labels.filter(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = draw(marks, "toxic", "doc_id", toxicity.SAMPLE)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic.  A fifth of them, marked ``held_out``,
    is kept apart from learning."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").filter(~held_out("doc_id", 5, 0))
    sample = toxicity_sample(docs, labels)
    found = toxicity.score_toxicity(docs, sample, keep=["doc_id"])
    return found.select(
        "doc_id",
        held_out("doc_id", 5, 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, by runs of four
    words.  The document with the smallest id of each group is kept."""
    found = find_near_duplicates(table(spark, folder, "documents"), length=4)
    return found.select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors by cosine for every fiftieth vector."""
    index = materialize(vector_search.build_index(table(spark, folder, "embeddings")))
    found = vector_search.nearest(index, index.filter("id % 50 = 0"))
    return found.select("query_id", "rank", "vec_id", "score")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of fifty words or more
    that documents with smaller ids already have."""
    found = remove_repeated_passages(table(spark, folder, "documents"))
    kept = F.sha2(F.col("kept").cast("binary"), 256)
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", kept.alias("kept_sha256"))


def repeated_string_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes or more that
    occur more than once."""
    found = remove_repeated_strings(table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def conversation_nodes(turns: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (conv_id,
    position, role, text), with what its shared turns save.

    ``ends_sha256`` is the digest of the sorted ids, joined by commas, of the
    conversations that end there."""
    trie = prefix_trie.build_trie(turns)
    digests = prefix_trie.list_digests(trie.ends)
    nobody = F.lit(hashlib.sha256().hexdigest())
    return trie.nodes.join(digests, prefix_trie.NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", *prefix_trie.SUMS, F.coalesce("ends_sha256", nobody).alias("ends_sha256")
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each embedding, and how far apart clusters are in all.

    ``centroid_sha256`` is the digest of the centroid's components, joined by
    commas."""
    found = centroid_clusters.cluster_vectors(table(spark, folder, "embeddings"))
    digests = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in found.centroids.tolist()]
    named = spark.createDataFrame(list(enumerate(digests)), "cluster int, centroid_sha256 string")
    sums = materialize(found.members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")))
    sums = sums.crossJoin(sums.agg(F.sum("cluster_inertia").alias("inertia"))).join(named, "cluster")
    # one row a centroid
    return found.members.join(F.broadcast(sums), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document has personal data, as ``kind:start:end`` in order, joined
    by commas.  Counts and ``base_sha256`` tell what the strict rules find alone."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"), keep=["doc_id"])
    ruled = F.filter("personal", lambda s: s["by_rule"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(ruled, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, personal_data.KINDS), F.sha2(listed(ruled).cast("binary"), 256).alias("base_sha256"), listed(F.col("personal")).alias("spans")
    )
