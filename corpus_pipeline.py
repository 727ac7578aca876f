"""Prepares a training corpus from raw documents in five stages.

Every stage takes ``(spark, docs, folder)``, works on all that the stage before
kept, and returns a DataFrame that is written as Parquet and read again by the
next.  All but the last return the columns of ``docs``, whatever their names; the last
adds ``shard``, in place of an input column of that name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontamination, hash_ring, source_mix, toxicity
from quarry.llm.near_duplicates import drop_near_duplicates
from quarry.llm.queries import SHARDS, table, toxicity_sample
from quarry.session import work_path


# Columns that the stages read.
READ = ("doc_id", "text", "source")


def _set_apart(docs: DataFrame) -> DataFrame:
    """``docs`` with names that no stage uses for the columns it only carries along."""
    return docs.toDF(*[c if c in READ else f"_carried_{i}" for i, c in enumerate(docs.columns)])


def _restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return rows.select(_set_apart(docs).columns).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, does not
    find toxic."""
    rows = _set_apart(docs)
    sample = toxicity_sample(rows, table(spark, folder, "labels"))
    scored = toxicity.score_toxicity(rows, sample, keep=rows.columns)
    return _restored(scored.filter("toxicity < 0.5"), docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return _restored(drop_near_duplicates(_set_apart(docs)), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth comes from benchmark items."""
    rows = _set_apart(docs)
    found = decontamination.find_passages(rows, table(spark, folder, "benchmark"), keep=rows.columns)
    contaminated = decontamination.is_contaminated(decontamination.hit_words(), F.col("n_words"))
    return _restored(found.filter(~contaminated), docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    taken = source_mix.mix_sources(_set_apart(docs))
    return _restored(taken.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("times").cast("int")))), docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with the ``shard`` that each belongs to."""
    docs = docs.drop("shard")
    rows = hash_ring.assign_shards(_set_apart(docs), SHARDS)
    return rows.select(*_set_apart(docs).columns, "shard").toDF(*docs.columns, "shard")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("decontamination", drop_contaminated),
    ("source mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, from ``documents`` to the sharded corpus."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        path = work_path(spark, "corpus")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
