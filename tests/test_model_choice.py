"""Cross-validated penalties and publisher effects against row-by-row pandas."""

import hashlib

import numpy as np
import pandas as pd
import pytest

from quarry.plans import modelling
from quarry.plans.tables import clean_table, split_table
from quarry.sources.releases import FACTORS


def _fit(rows: pd.DataFrame, lam: float) -> tuple[float, list[pd.Series]]:
    mean = rows.NA_Sales.mean()
    left, effects = rows.NA_Sales - mean, []
    for factor in FACTORS:
        sums = left.groupby(rows[factor]).agg(["sum", "count"])
        effects.append(sums["sum"] / (sums["count"] + lam))
        left = left - rows[factor].map(effects[-1])
    return mean, effects


def _frame(df) -> pd.DataFrame:
    rows = df.toPandas()
    for factor in FACTORS:
        rows[factor] = rows[factor].astype(object).where(rows[factor].notna(), "missing").astype(str)
    return rows


def test_penalties_are_scored_on_unseen_rows(spark, sf0001):
    train = _frame(split_table(spark, sf0001).filter("not is_test"))
    fold = train.row_id.map(lambda i: int(hashlib.md5(f"fold:{i}".encode()).hexdigest()[:8], 16) % 5)
    curves = modelling.kfold_sweep_curves(spark, sf0001).toPandas()
    assert len(curves) == 164 and curves.groupby("n_factors").chosen.sum().eq(1).all()
    for lam, k in ((0.0, 1), (2.5, 5), (10.0, 4)):
        errors = []
        for f in range(5):
            mean, effects = _fit(train[fold != f], lam)
            seen = train[fold == f]
            guess = mean + sum(seen[c].map(e).fillna(0) for c, e in zip(FACTORS[:k], effects))
            errors.append((seen.NA_Sales - guess) ** 2)
        found = curves[(curves.n_factors == k) & (curves["lambda"] == lam)].cv_rmse.item()
        assert found == pytest.approx(np.sqrt(pd.concat(errors).mean()), abs=2e-6)
    best = curves.loc[curves.groupby("n_factors").cv_rmse.idxmin()].set_index("n_factors").cv_rmse
    chosen = curves[curves.chosen].set_index("n_factors").cv_rmse
    assert np.allclose(best.sort_index(), chosen.sort_index(), atol=2e-6)


def test_publishers_by_unexplained_sales(spark, sf0001):
    rows = _frame(clean_table(spark, sf0001))
    mean, effects = _fit(rows, 1.0)
    left = rows.NA_Sales - mean - sum(rows[c].map(e) for c, e in zip(FACTORS, effects))
    sums = left.groupby(rows.Publisher.fillna("(none)")).agg(["sum", "count"])
    wanted = sums["sum"] / (sums["count"] + 1)
    found = modelling.publisher_effects(spark, sf0001).toPandas()
    found = found.set_index(found.Publisher.fillna("(none)"))
    assert len(found) == len(wanted)
    assert np.allclose(found.effect.sort_index(), wanted.sort_index(), atol=2e-6)
    assert (found.effect_rank.sort_index() == wanted.round(9).rank(method="min", ascending=False).sort_index()).all()
