"""Connected components of links between documents, and grouping of documents
into pieces that fit one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it can reach, for
    every node of ``links`` (a, b) that is not the smallest itself.

    Every step hangs a node's neighbours on the smallest of them, in turn for
    larger and for all neighbours, until only stars are left."""

    def hang(pairs: DataFrame, larger_only: bool) -> DataFrame:
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        hung = pairs.join(least, "a")
        hung = hung.filter("b > a").select("b", "m") if larger_only else hung.select("b", "m").union(least.select("a", "m"))
        return hung.toDF("a", "b").filter("a != b").distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    down = materialize(down)
    before, now = None, state(down)
    while now != before:
        both = down.union(down.select("b", "a"))
        down = materialize(hang(hang(both, True), False))
        before, now = now, state(down)
    return down.toDF("node", "component")


def dealt(rows: DataFrame, group: str, item: str, weight: Column, limit: int) -> DataFrame:
    """``rows`` with ``pieces``, the names of the pieces of its group that each
    belongs to, such that any two rows of a group meet in a piece and no piece
    weighs much more than ``limit``.

    A group within the limit is one piece.  A larger one is dealt into parts of
    half the limit, and every two parts make a piece.  ``rows`` are best narrow;
    texts can be joined to the result."""
    weighed = rows.withColumn("_weight", weight.cast("long"))
    total = weighed.groupBy(group).agg(F.ceil(2 * F.sum("_weight") / limit).cast("int").alias("_parts"))
    part = F.pmod(F.xxhash64(item), F.col("_parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("_parts") - 1), lambda other: other != F.col("_part"))
    names = F.transform(others, lambda other: F.struct(F.least("_part", other), F.greatest("_part", other)))
    alone = F.array(F.struct(F.lit(0), F.lit(0)))
    return (
        weighed.join(total, group)
        .withColumn("_part", part)
        .withColumn("pieces", F.when(F.col("_parts") > 2, names).otherwise(alone))
        .drop("_weight", "_parts", "_part")
    )


def pieces(rows: DataFrame, group: str, item: str, weight: Column, limit: int) -> DataFrame:
    """One row for each ``piece`` that a row of ``rows`` is dealt to."""
    return dealt(rows, group, item, weight, limit).withColumn("piece", F.explode("pieces")).drop("pieces")
