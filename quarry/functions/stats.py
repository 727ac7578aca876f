"""Aggregate expressions with the strict missing-value rules of the study:
a mean or error over values that include a NULL is NULL, never a mean of the
rest."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_mean(c: str | Column) -> Column:
    """Mean of ``c``; NULL if any value is NULL or there are no rows."""
    c = _col(c)
    return F.when(F.count_if(c.isNull()) == 0, F.avg(c))


def strict_rmse(actual: str | Column, predicted: str | Column) -> Column:
    """Root mean squared error; NULL if any pair has a NULL or there are no rows."""
    diff = _col(actual) - _col(predicted)
    return F.when(F.count_if(diff.isNull()) == 0, F.sqrt(F.avg(diff * diff)))


def exact_quantiles(c: str | Column, probs: list[float]) -> Column:
    """Interpolated quantiles (Hyndman-Fan type 7) of the non-NULL values, as
    an array in the order of ``probs``.

    Spark's ``percentile`` keeps one counter per distinct value and merges them
    map-side, so its memory grows with the number of distinct values, not rows.
    For columns with very many distinct values use :func:`approx_quantiles`."""
    return F.percentile(_col(c), F.array(*[F.lit(float(p)) for p in probs]))


def approx_quantiles(c: str | Column, probs: list[float], rank_error: float) -> Column:
    """Quantiles that are values of ``c`` within ``rank_error * n`` in rank.

    The sketch's relative error is ``1 / accuracy``; asking for ten times the
    needed accuracy keeps the bound with room to spare."""
    accuracy = int(round(10.0 / rank_error))
    return F.percentile_approx(_col(c), [float(p) for p in probs], accuracy)
