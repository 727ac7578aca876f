"""Mixing sources to target weights.

Every source gets a share of all words in proportion to its weight, but never
more than ``most_epochs`` times what it has; what a source cannot use is shared
out again among the others.  A source first gives whole epochs, each document
once per epoch.  The rest of its target is drawn by weighted sampling without
replacement (Efraimidis and Spirakis): every document gets an exponential key
divided by its quality weight, and documents enter in the order of their keys
until their summed sizes reach the rest.  The document on the boundary enters
if that brings the sum closer to the target.

The random part of a key comes from the document's id, so a rerun gives the
same mix.  The order within a source is never sorted as a whole: sizes are
summed over bins of keys, and only the one bin that holds the boundary is
looked at row by row.

A null source is a source of its own.  Null and empty texts have size 0 and are
never taken.  Repeated rows have equal keys and enter together.  An empty table
gives an empty mix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize, small

# Weights of the sources in the order of their names, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3
# Bins of keys in each of the two steps that narrow down the boundary.
BINS = 4096

PLAN = ["source_size", "target", "_epochs", "_last_key"]


def word_count(text: str) -> Column:
    """Number of runs of characters other than ASCII blanks."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def word_length_quality(text: str) -> Column:
    """1 where words are three to ten characters long on average, as in prose,
    falling to one half where they are much shorter or longer."""
    mean = F.length(text) / F.greatest(word_count(text), F.lit(1))
    off = F.greatest(F.lit(3) - mean, mean - 10, F.lit(0))
    return F.coalesce(1 / (1 + F.least(off / 10, F.lit(1.0))), F.lit(0.5))


def sampling_key(doc_id: str, quality: Column) -> Column:
    """Key in [0, 1]; documents enter in ascending order.  It is
    ``1 - exp(-e)`` of an exponential variate ``e`` with rate ``quality``."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 11)
    uniform = (bits + 1) / F.lit(float((1 << 53) + 1))
    return 1 - F.pow(uniform, 1 / quality)


def targets(sizes: DataFrame, weights: tuple[int, ...], most_epochs: int) -> DataFrame:
    """``target`` of every source, from one row per source with ``source_size``."""
    named = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy("_fill", "_rank")
    ranked = sizes.withColumn("_rank", F.row_number().over(named) - 1).withColumn(
        "_weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("_rank") % len(weights) + 1).cast("int"))
    )
    # Sources reach their limit in the order of limit / weight.  The level is
    # set by the first source that stays below its limit.
    limit = most_epochs * F.col("source_size")
    filled = (
        ranked.withColumn("_limit", limit)
        .withColumn("_fill", F.col("_limit") / F.col("_weight"))
        .withColumn("_order", F.row_number().over(by_fill))
        .withColumn("_before", F.coalesce(F.sum("_limit").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("_open", F.sum("_weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("_all", F.sum("source_size").over(Window.partitionBy()))
        .withColumn("_level", (F.col("_all") - F.col("_before")) / F.col("_open"))
    )
    first_open = F.min(F.when(F.col("_fill") >= F.col("_level"), F.struct("_order", "_level"))).over(Window.partitionBy())
    return filled.select(
        "source",
        "source_size",
        F.least(F.col("_limit").cast("double"), first_open["_level"] * F.col("_weight")).alias("target"),
    )


def _boundary(rows: DataFrame, plan: DataFrame, unit: Column) -> DataFrame:
    """The bin of ``unit`` in which each source's draw ends, and the words in
    the bins before it."""
    ordered = Window.partitionBy("source").orderBy("_bin")
    sums = rows.groupBy("source", unit.alias("_bin")).agg(F.sum("size").alias("_size"))
    sums = sums.withColumn("_to", F.sum("_size").over(ordered)).withColumn("_from", F.col("_to") - F.col("_size"))
    return (
        _with_plan(sums, plan)
        .filter((F.col("_from") < F.col("_rest")) & (F.col("_rest") <= F.col("_to")))
        .select("source", "_bin", F.col("_from") + F.col("_taken"), F.col("_rest") - F.col("_from"))
        .toDF("source", "_bin", "_taken", "_rest")
    )


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` beside the line of ``plan`` for their source; null matches null."""
    named = plan.withColumnRenamed("source", "_source")
    return rows.join(small(named), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def plan_mix(rows: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """One row per source: its size and target, the number of whole epochs and
    the last key drawn beyond them.  ``rows`` has source, size and key."""
    rows = materialize(rows.select("source", "size", "key"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    plan = materialize(targets(sizes, weights, most_epochs).withColumn("_epochs", whole))
    draw = plan.select(
        "source",
        F.lit(0).cast("long").alias("_taken"),
        (F.col("target") - F.col("_epochs") * F.col("source_size")).alias("_rest"),
    )
    coarse, fine = F.floor(F.col("key") * BINS), F.floor(F.col("key") * BINS * BINS)
    first = materialize(_boundary(rows, draw, coarse))
    within = _with_plan(rows, first.select("source", "_bin")).filter(coarse == F.col("_bin")).drop("_bin")
    second = materialize(_boundary(within, first.drop("_bin"), fine))
    last = _with_plan(rows, second).filter(fine == F.col("_bin"))
    in_order = Window.partitionBy("source").orderBy("key")
    drawn = last.withColumn("_to", F.sum("size").over(in_order)).groupBy("source").agg(
        F.max(F.when(F.col("_to") - F.col("size") / 2 <= F.col("_rest"), F.col("key"))).alias("_last_key"),
        F.first(F.col("_bin") / (BINS * BINS)).alias("_bin_key"),
    )
    # With no document of the boundary bin drawn, all earlier bins are.
    ends = drawn.select(
        F.col("source").alias("_source"),
        F.coalesce("_last_key", F.col("_bin_key") - F.lit(2.0**-50)).alias("_last_key"),
    )
    return materialize(
        plan.join(ends, F.col("source").eqNullSafe(F.col("_source")), "left").select("source", *PLAN)
    )


def mix_sources(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    quality: Column | None = None,
    weights: tuple[int, ...] = SOURCE_WEIGHTS,
    most_epochs: int = MOST_EPOCHS,
) -> DataFrame:
    """All columns of ``docs`` with the row's ``size`` in words, the
    ``source_size`` and ``target`` of its source, and ``times``, how often the
    mix takes the row.  Input columns named like these are replaced."""
    quality = word_length_quality(text) if quality is None else quality
    keyed = docs.drop("size", "times", *PLAN).withColumns(
        {"size": word_count(text), "_key": sampling_key(doc_id, quality)}
    )
    plan = plan_mix(keyed.select(F.col(source).alias("source"), "size", F.col("_key").alias("key")), weights, most_epochs)
    beside = small(plan.withColumnRenamed("source", "_source"))
    drawn = F.coalesce((F.col("_key") <= F.col("_last_key")).cast("int"), F.lit(0))
    times = F.when(F.col("size") > 0, F.col("_epochs") + drawn).otherwise(0).cast("long")
    return (
        keyed.join(beside, F.col(source).eqNullSafe(F.col("_source")), "left")
        .withColumns({"times": times, "source_size": F.coalesce("source_size", F.lit(0)), "target": F.coalesce("target", F.lit(0.0))})
        .drop("_key", "_source", "_epochs", "_last_key")
    )
