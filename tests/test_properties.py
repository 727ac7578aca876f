"""Property tests: the statistics-based fit and score equal a plain
sequential fit done row by row in pandas, on random small tables with NULL
levels and levels that only one side has."""

import math

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.operators.effects import evaluate, factor_stats, fit, predict

FACTORS = ["a", "b", "c"]

level_a = st.sampled_from(["x", "y", "z", None])
level_b = st.sampled_from(["p", "q", None])
level_c = st.sampled_from([1.0, 2.0, 3.0, None])
row = st.tuples(level_a, level_b, level_c, st.floats(min_value=-5, max_value=5, allow_nan=False).map(lambda v: round(v, 2)))


def _sequential(train: pd.DataFrame, lam: float) -> tuple[float, list[dict]]:
    mu = train.y.mean()
    r = train.y - mu
    tables = []
    for f in FACTORS:
        key = train[f].astype(object).where(train[f].notna(), "<null>")
        b = (r.groupby(key).sum() / (r.groupby(key).count() + lam)).to_dict()
        r = r - key.map(b)
        tables.append(b)
    return mu, tables


def _predict(df: pd.DataFrame, mu: float, tables: list[dict], k: int) -> pd.Series:
    pred = pd.Series(mu, index=df.index)
    for f, b in zip(FACTORS[:k], tables[:k]):
        key = df[f].astype(object).where(df[f].notna(), "<null>")
        pred = pred + key.map(lambda v: b.get(v, 0.0))
    return pred


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    train_rows=st.lists(row, min_size=2, max_size=25),
    test_rows=st.lists(row, min_size=1, max_size=12),
    lam=st.sampled_from([0.0, 0.25, 1.0, 3.5]),
)
def test_fit_and_score_match_sequential(spark, train_rows, test_rows, lam):
    schema = "a string, b string, c double, y double"
    train = spark.createDataFrame(train_rows, schema)
    test = spark.createDataFrame(test_rows, schema)
    grid = spark.createDataFrame([(lam,)], "lambda double")
    fitted = fit(factor_stats(train, "y", FACTORS), grid)
    models = grid.crossJoin(spark.createDataFrame([(k,) for k in range(4)], "n_factors int"))
    scored = {r.n_factors: r.rmse for r in evaluate(fitted, factor_stats(test, "y", FACTORS), models).collect()}

    ptrain = pd.DataFrame(train_rows, columns=["a", "b", "c", "y"])
    ptest = pd.DataFrame(test_rows, columns=["a", "b", "c", "y"])
    mu, tables = _sequential(ptrain, lam)
    for k in range(4):
        want = math.sqrt(((ptest.y - _predict(ptest, mu, tables, k)) ** 2).mean())
        assert scored[k] == pytest.approx(want, abs=1e-9)

    rows = predict(test, fitted.effects, FACTORS).select("pred").toPandas()["pred"]
    assert sorted(rows.round(9)) == sorted(_predict(ptest, mu, tables, 3).round(9))
