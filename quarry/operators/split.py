"""Repeatable stratified train/test split.

The target's quantile breaks (0, 25, 50, 75 and 100%, repeated values
collapsed) cut the rows into strata, each interval closed above and the first
also holding the minimum.  In a stratum of ``m`` rows the ``ceil(p * m)`` rows
that come first by the MD5 of ``'<seed>:<key>'`` (then by key) are the test
rows.  The choice depends only on the key and the breaks, so it is the same on
any partitioning, any number of executors and after any task retry.

Ranking a whole stratum would put a quarter of the table into one task.  Rows
are instead counted per ``(stratum, hash prefix)`` bucket, and only the bucket in
which a stratum's quota ends is ranked row by row.  That gives the last test row
of each stratum, against which every row is compared where it lies: the rows are
never shuffled, and later steps read only the columns that they use.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.stats import approx_quantiles, exact_quantiles
from quarry.session import materialize

STRATUM = "stratum"
IS_TEST = "is_test"
# Hex digits of the hash used to bucket rows: at most 16**3 buckets per stratum
# (5 breaks give at most 4 strata), so the bucket table has a fixed bound, and a
# task with many rows counts them in far fewer buckets.
HASH_PREFIX_CHARS = 3


def quantile_breaks(
    df: DataFrame, target: str, approx_rank_error: float | None = None
) -> DataFrame:
    """One row, one column ``breaks``: the sorted distinct quartile breaks.

    Fails when the target has a NULL.  With ``approx_rank_error`` the inner
    three breaks come from a quantile sketch; the extremes stay exact."""
    y = F.col(target)
    if approx_rank_error is None:
        q = exact_quantiles(y, [0.0, 0.25, 0.5, 0.75, 1.0])
    else:
        inner = approx_quantiles(y, [0.25, 0.5, 0.75], approx_rank_error)
        q = F.concat(F.array(F.min(y)), inner, F.array(F.max(y)))
    breaks = F.array_sort(F.array_distinct(q))
    return df.agg(
        F.when(
            F.count_if(y.isNull()) > 0,
            F.raise_error(F.lit(f"stratified split: {target} has NULL values")),
        ).otherwise(breaks).alias("breaks")
    )


def stratum_of(target: str) -> F.Column:
    """Stratum number of a row given a ``breaks`` column: 1 + the number of
    breaks strictly below the value, counting the lowest break as stratum 1."""
    y = F.col(target)
    return F.greatest(F.lit(1), F.size(F.filter("breaks", lambda b: b < y))).cast("int")


def split_hash(key: str, seed: int | F.Column) -> F.Column:
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.md5(F.concat(seed.cast("string"), F.lit(":"), F.col(key).cast("string")))


def stratified_split(
    df: DataFrame,
    target: str,
    key: str,
    test_fraction: float = 0.2,
    seed: int = 1,
    approx_rank_error: float | None = None,
) -> DataFrame:
    """Add ``stratum`` (int) and ``is_test`` (boolean) to every row of ``df``.

    ``df`` is read several times (breaks, bucket counts, assignment), so pass
    a stored table.  ``key`` must be unique and not NULL."""
    breaks = materialize(quantile_breaks(df, target, approx_rank_error))
    rows = df.crossJoin(F.broadcast(breaks)).withColumn(STRATUM, stratum_of(target))
    return _mark_tests(rows, key, test_fraction, F.lit(seed), []).select(*df.columns, STRATUM, IS_TEST)


def repeated_splits(df: DataFrame, target: str, key: str, seeds: list[int], test_fraction: float = 0.2) -> DataFrame:
    """Every row of ``df`` once for each of ``seeds``, with ``seed`` and the columns
    of :func:`stratified_split`.  All splits share the strata and each scan."""
    breaks = materialize(quantile_breaks(df, target))
    rows = df.crossJoin(F.broadcast(breaks)).withColumn(STRATUM, stratum_of(target))
    rows = rows.withColumn("seed", F.explode(F.array(*map(F.lit, seeds))))
    return _mark_tests(rows, key, test_fraction, F.col("seed"), ["seed"]).select(*df.columns, "seed", STRATUM, IS_TEST)


def _mark_tests(rows: DataFrame, key: str, test_fraction: float, seed: F.Column, by: list[str]) -> DataFrame:
    """``rows`` with ``is_test``, chosen anew in each block of the ``by`` columns."""
    frac, stratum = Fraction(str(test_fraction)), [*by, STRATUM]
    place = F.struct(split_hash(key, seed).alias("hash"), F.col(key).alias("key"))
    placed = rows.select(*stratum, place.alias("_place")).withColumn(
        "_bucket", F.substring("_place.hash", 1, HASH_PREFIX_CHARS)
    )

    counts = placed.groupBy(*stratum, "_bucket").agg(F.count("*").alias("_n"))
    in_stratum = Window.partitionBy(*stratum)
    before = in_stratum.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    m = F.sum("_n").over(in_stratum)
    # ceil(frac * m) in exact integer arithmetic
    quota = F.floor((m * frac.numerator + (frac.denominator - 1)) / frac.denominator)
    take = quota - F.coalesce(F.sum("_n").over(before), F.lit(0))
    # one bucket per stratum
    last = counts.select(*stratum, "_bucket", "_n", take.alias("_take")).filter("_take between 1 and _n")
    number = F.row_number().over(in_stratum.orderBy("_place"))
    cuts = (
        placed.join(F.broadcast(last), [*stratum, "_bucket"])
        .withColumn("_number", number)
        .filter("_number = _take")
        .select(*stratum, F.col("_place").alias("_cut"))
    )
    return rows.join(F.broadcast(materialize(cuts)), stratum, "left").withColumn(
        IS_TEST, F.coalesce(place <= F.col("_cut"), F.lit(False))
    )


def stratum_report(split: DataFrame, target: str, breaks: DataFrame) -> DataFrame:
    """Per stratum: bounding breaks, sizes and the mean target of each side."""
    y = F.col(target)
    sizes = split.groupBy(STRATUM).agg(
        F.count("*").alias("n"),
        F.count_if(IS_TEST).alias("n_test"),
        F.avg(F.when(~F.col(IS_TEST), y)).alias("mean_na_sales_train"),
        F.avg(F.when(F.col(IS_TEST), y)).alias("mean_na_sales_test"),
    )
    b = F.col("breaks")
    single = F.size(b) == 1
    bounds = breaks.select(
        F.posexplode(F.when(F.size(b) > 1, F.slice(b, 2, 1_000_000)).otherwise(b)).alias("_i", "upper"),
        b.alias("breaks"),
    ).select(
        (F.col("_i") + 1).cast("int").alias(STRATUM),
        F.when(single, F.col("upper")).otherwise(F.element_at("breaks", F.col("_i") + 1)).alias("lower"),
        "upper",
    )
    return (
        sizes.join(F.broadcast(bounds), STRATUM)
        .select(
            STRATUM,
            "lower",
            "upper",
            "n",
            "n_test",
            (F.col("n") - F.col("n_test")).alias("n_train"),
            "mean_na_sales_train",
            "mean_na_sales_test",
        )
    )


# DuckDB text of the exact split over ``clean`` (seed 1, 20% test), as common
# table expressions ending in ``split``; a test oracle for stratified_split.
SPLIT_SQL_CTE = """
breaks AS (
  SELECT list_sort(list_distinct(quantile_cont(NA_Sales, [0, 0.25, 0.5, 0.75, 1]))) AS b FROM clean
),
strata AS (
  SELECT c.*, CAST(greatest(1, len(list_filter(b, lambda x: x < c.NA_Sales))) AS INTEGER) AS stratum,
         md5('1:' || CAST(c.row_id AS VARCHAR)) AS h
  FROM clean c, breaks
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY h, row_id) AS rn,
         count(*) OVER (PARTITION BY stratum) AS m
  FROM strata
),
split AS (SELECT * EXCLUDE (h, rn, m), rn <= (m + 4) // 5 AS is_test FROM ranked)"""
