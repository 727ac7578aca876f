"""Sketched quantiles and the sketched split, checked against exact ranks."""

import math

import numpy as np

from quarry.plans import profiling
from quarry.plans.tables import clean_table


def _rank_ok(values: np.ndarray, q: float, p: float, err: float) -> bool:
    n = len(values)
    below = int((values < q).sum())
    at_or_below = int((values <= q).sum())
    return q in set(values.tolist()) and below <= (p + err) * n and at_or_below >= (p - err) * n


def test_na_sales_quantiles_within_rank_error(spark, sf0001):
    y = clean_table(spark, sf0001).select("NA_Sales").toPandas()["NA_Sales"].dropna().to_numpy()
    rows = profiling.approx_na_sales_quantiles(spark, sf0001).orderBy("p").collect()
    assert [r.p for r in rows] == profiling.APPROX_PROBS
    assert all(a.value <= b.value for a, b in zip(rows, rows[1:]))
    for r in rows:
        assert _rank_ok(y, r.value, r.p, 0.01), r


def test_platform_quartiles_within_rank_error(spark, sf0001):
    clean = clean_table(spark, sf0001).select("Platform", "NA_Sales").toPandas()
    for r in profiling.approx_platform_quartiles(spark, sf0001).collect():
        y = clean[clean.Platform == r.Platform]["NA_Sales"].dropna().to_numpy()
        assert r.n == len(clean[clean.Platform == r.Platform])
        assert r.min == y.min() and r.max == y.max() and abs(r.mean - y.mean()) < 1e-6
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert _rank_ok(y, q, p, 0.01)
        assert r.min <= r.q1 <= r.median <= r.q3 <= r.max


def test_approx_summary_within_rank_error(spark, sf0001):
    clean = clean_table(spark, sf0001).toPandas()
    for r in profiling.approx_summary_table(spark, sf0001).collect():
        y = clean[r.column_name].dropna().astype(float).to_numpy()
        assert r.n == len(clean) and r.n_missing == len(clean) - len(y)
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert _rank_ok(y, q, p, 0.01), (r.column_name, p)


def test_approx_split_is_exact_given_its_breaks(spark, sf0001):
    split = profiling.approx_stratified_split(spark, sf0001)
    rows = split.join(clean_table(spark, sf0001).select("row_id", "NA_Sales"), "row_id").toPandas()
    assert rows.row_id.is_unique and len(rows) == clean_table(spark, sf0001).count()
    for _, g in rows.groupby("stratum"):
        assert g.is_test.sum() == math.ceil(0.2 * len(g))
    # strata are contiguous value ranges in stratum order
    bounds = rows.groupby("stratum").NA_Sales.agg(["min", "max"]).sort_index()
    assert (bounds["max"].to_numpy()[:-1] < bounds["min"].to_numpy()[1:]).all()
    y = rows.NA_Sales.to_numpy()
    for upper in bounds["max"].to_numpy()[:-1]:
        p = (y <= upper).mean()
        assert min(abs(p - t) for t in (0.25, 0.5, 0.75)) <= 0.001 + (y == upper).mean()
