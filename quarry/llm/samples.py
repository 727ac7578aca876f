"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether the document belongs to the fold kept apart from learning."""
    code = F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary"))
    return code % folds == fold


def draw(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of every label, or all if there are fewer, drawn
    by a hash of ``key``, so that reruns agree.  Null labels are left out."""
    rows = rows.filter(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows.limit(0)
    share = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, min(1.0, per_label / n))])
    place = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) / float(1 << 30)
    return rows.filter(place < F.element_at(share, F.col(label)))


def fetch(sample: DataFrame, text: str, label: str) -> list[tuple]:
    """``(text, label)`` of a bounded sample, in an order that reruns keep."""
    found = sample.filter(F.col(text).isNotNull()).select(text, label).collect()
    return sorted((tuple(r) for r in found), key=lambda r: (r[1], r[0]))
