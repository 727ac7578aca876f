import duckdb
import pytest
from pyspark.sql import functions as F

from quarry.operators.effects import FactorStats, evaluate, factor_stats, fit, one_factor_errors, predict
from quarry.plans.study import lambda_grid


FACTORS = ["Platform", "Genre", "Critic_Score", "User_Score", "Year_of_Release"]


def _in_sample(spark, tiny, lam, k, offset=None):
    stats = factor_stats(tiny, "NA_Sales", FACTORS)
    grid = spark.createDataFrame([(float(lam), k)], "lambda double, n_factors int")
    fitted = fit(stats, grid.select("lambda"))
    return evaluate(fitted, stats, grid, offset=offset).first().rmse


def test_platform_effects(spark, tiny):
    stats = factor_stats(tiny, "NA_Sales", ["Platform"])
    for lam, want in [(0.0, [0.6295, -0.209667, -0.629667]), (1.0, [0.5036, -0.15725, -0.47225])]:
        eff = fit(stats, spark.createDataFrame([(lam,)], "lambda double")).effects
        got = [round(r.effect, 6) for r in eff.orderBy("level_text").collect()]
        assert got == pytest.approx(want, abs=1e-6)


@pytest.mark.parametrize(
    "k,lam,want",
    [(0, 0, 1.142200), (1, 0, 1.006966), (1, 1, 1.014189), (2, 0, 0.866029), (2, 1, 0.858669),
     (4, 0, 0.451027), (4, 1, 0.448643), (5, 0, 0.424550), (5, 1, 0.421730), (2, 0.75, 0.857064),
     (4, 0.5, 0.434042), (5, 0.5, 0.412579)],
)
def test_rmse_by_prefix(spark, tiny, k, lam, want):
    assert _in_sample(spark, tiny, lam, k) == pytest.approx(want, abs=1e-6)


def test_mean_added_twice(spark, tiny):
    # the doubled mean gives sqrt(rmse^2 + mu^2) for an unregularized fit
    got = _in_sample(spark, tiny, 0.0, 2, offset=F.col("mu"))
    assert got == pytest.approx(1.141077, abs=1e-6)


def test_statistics_match_row_predictions(spark, tiny):
    """Scoring from statistics equals predicting every row and averaging."""
    stats = factor_stats(tiny, "NA_Sales", FACTORS)
    grid = spark.createDataFrame([(0.5,)], "lambda double")
    fitted = fit(stats, grid)
    pred = predict(tiny, fitted.effects, FACTORS)
    rmse_rows = pred.agg(F.sqrt(F.avg(F.pow(F.col("NA_Sales") - F.col("pred"), 2)))).first()[0]
    via_stats = evaluate(fitted, stats, grid.withColumn("n_factors", F.lit(5))).first().rmse
    assert via_stats == pytest.approx(rmse_rows, abs=1e-9)


def test_unseen_level_contributes_zero(spark, tiny):
    stats = factor_stats(tiny, "NA_Sales", ["Platform"])
    eff = fit(stats, spark.createDataFrame([(0.0,)], "lambda double")).effects
    new = spark.createDataFrame([("P9", 1.0), (None, 1.0)], "Platform string, NA_Sales double")
    preds = [r.pred for r in predict(new, eff, ["Platform"]).collect()]
    mu = eff.first().mu
    assert preds == pytest.approx([mu, mu])


def test_null_target_is_refused(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", None)], "Platform string, NA_Sales double")
    stats = factor_stats(df, "NA_Sales", ["Platform"])
    with pytest.raises(Exception):
        fit(stats, spark.createDataFrame([(0.0,)], "lambda double")).effects.collect()


def test_sweep_matches_row_by_row_oracle(spark, sf0001):
    from quarry.plans.modelling import LAMBDA_SWEEP_CURVES_SQL, lambda_sweep_curves

    got = lambda_sweep_curves(spark, sf0001).toPandas().sort_values(["n_factors", "lambda"]).reset_index(drop=True)
    con = duckdb.connect()
    con.sql(f"CREATE VIEW game_releases AS SELECT * FROM '{sf0001}/game_releases.parquet'")
    want = con.sql(LAMBDA_SWEEP_CURVES_SQL).df().sort_values(["n_factors", "lambda"]).reset_index(drop=True)
    assert len(got) == len(want) == 164
    assert (got["lambda"] == want["lambda"]).all()
    assert ((got["rmse"] - want["rmse"]).abs() <= 1e-6).all()
    one = got[got.n_factors == 1]["rmse"].to_numpy()
    assert (one[1:] >= one[:-1] - 1e-12).all()


def test_no_penalty_wins_with_one_factor_on_very_many_rows(spark):
    """Levels of 100 million rows each, of which only the sums are made up."""
    import random

    rng = random.Random(3)
    for _ in range(3):
        levels = [(1, str(i), None, 100_000_000 + rng.randint(0, 10**7), rng.uniform(1e7, 5e7)) for i in range(31)]
        n, total = sum(r[3] for r in levels), sum(r[4] for r in levels)
        totals = spark.createDataFrame([(n, 0, total, n * rng.uniform(0.5, 2))], "n long, n_null long, sum_y double, m2 double")
        table = spark.createDataFrame(levels, "factor_no int, level_text string, level_num double, n long, sum_y double")
        stats = FactorStats(("Platform",), (), totals, table, table.limit(0))
        curve = one_factor_errors(stats, lambda_grid(spark)).orderBy("lambda").toPandas()
        assert len(curve) == 41 and curve.rmse.is_monotonic_increasing
        assert curve["lambda"][curve.rmse == curve.rmse.min()].min() == 0
