"""The sales study: seven additive effect models compared by RMSE.

One :class:`SalesStudy` holds a split table and the sufficient statistics of
its training and test rows.  Every curve, tuned penalty and leaderboard is
derived from those two small statistic sets, so the fact rows are scanned a
fixed number of times however many penalties and models are compared.

Two protocols are offered:

* ``holdout`` (the one to trust): every model is fitted on the training rows
  and scored on the test rows.
* ``reference`` follows the study's own protocol: the mean-only model is a
  holdout estimate, the effect models are fitted on the test rows they are
  scored on (penalties tuned on the training rows), and the unregularized
  platform + genre model adds the mean to its predictions a second time.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.effects import FactorStats, Fitted, evaluate, factor_stats, fit, one_factor_errors
from quarry.operators.split import IS_TEST, stratified_split
from quarry.session import few_rows, materialize, stored
from quarry.sources import releases as R

# Penalty grid: 0, 0.25, ..., 10 (41 values, each exactly i / 4).
LAMBDA_STEPS = 41
LAMBDA_DIVISOR = 4
# Factor-list lengths whose penalties are tuned.
PREFIXES = [1, 2, 4, 5]

# Model number, method text, number of leading factors, tuned or fixed at 0.
MODELS = [
    (1, "Just the average", 0),
    (2, "Platform Effect Model", 1),
    (3, "Platform + Genre Effect Model", 2),
    (4, "Regularized Platform Effect Model", 1),
    (5, "Regularized Platform + Genre Effect Model", 2),
    (6, "Regularized Platform + Genre + Critic Score + User Score Effect Model", 4),
    (7, "Regularized Platform + Genre + Critic Score + User Score + Year of Release Effect Model", 5),
]
TUNED_MODELS = {4, 5, 6, 7}
# Model whose predictions get the mean added twice under the reference protocol.
DOUBLE_MEAN_MODEL = 3


def lambda_grid(spark: SparkSession) -> DataFrame:
    return spark.range(0, LAMBDA_STEPS, 1, 1).select((F.col("id") / LAMBDA_DIVISOR).alias("lambda"))


def prefix_table(spark: SparkSession) -> DataFrame:
    return few_rows(spark, [(k,) for k in PREFIXES], "n_factors int")


def model_table(spark: SparkSession) -> DataFrame:
    return few_rows(spark, MODELS, "model_no int, method string, n_factors int")


class SalesStudy:
    """Split, statistics, curves and leaderboards for one or more targets.

    ``clean`` is the clean release table.  The split is stratified on
    ``split_target``; pass ``split`` to reuse one
    already made.  With several ``targets`` the rows are stacked as
    ``(target, y)`` and every statistic, fit and score is kept per target, so
    all targets share the same scans and the same small jobs; results then
    carry a ``target`` column."""

    def __init__(
        self,
        clean: DataFrame,
        target: str | list[str] = R.TARGET,
        factors: list[str] = R.FACTORS,
        split_target: str = R.TARGET,
        key: str = R.KEY,
        split: DataFrame | None = None,
    ):
        self.spark = clean.sparkSession
        self.targets = [target] if isinstance(target, str) else list(target)
        self.target = self.targets[0]
        self.factors = list(factors)
        self._clean = clean
        self._split_target = split_target
        self._key = key
        self._given_split = split

    def _out(self, df: DataFrame) -> DataFrame:
        return df.drop("target") if len(self.targets) == 1 else df

    def _targets(self) -> DataFrame:
        return few_rows(self.spark, [(t,) for t in self.targets], "target string")

    @cached_property
    def split(self) -> DataFrame:
        if self._given_split is not None:
            return self._given_split
        return stratified_split(stored(self._clean), self._split_target, self._key)

    def _stacked(self) -> DataFrame:
        stack = F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).cast("double").alias("y")) for t in self.targets])
        return self.split.select(*self.factors, IS_TEST, F.inline(stack))

    @property
    def train(self) -> DataFrame:
        return self.split.filter(~F.col(IS_TEST))

    @property
    def test(self) -> DataFrame:
        return self.split.filter(F.col(IS_TEST))

    @cached_property
    def _stats(self) -> FactorStats:
        # training and test rows are two blocks of the same statistics, found in one scan
        return factor_stats(self._stacked(), "y", self.factors, by=["target", IS_TEST])

    def _side(self, test: bool) -> FactorStats:
        tables = (self._stats.totals, self._stats.levels, self._stats.pairs)
        return FactorStats(self._stats.factors, ("target",), *[t.filter(F.col(IS_TEST) == test).drop(IS_TEST) for t in tables])

    @property
    def train_stats(self) -> FactorStats:
        return self._side(test=False)

    @property
    def test_stats(self) -> FactorStats:
        return self._side(test=True)

    # -- penalty sweep on the training rows --------------------------------

    def _grid(self) -> DataFrame:
        return self._targets().crossJoin(lambda_grid(self.spark))

    @cached_property
    def _fits(self) -> Fitted:
        sides = few_rows(self.spark, [(False,), (True,)], f"{IS_TEST} boolean")
        return fit(self._stats, self._grid().crossJoin(sides))

    def _fit_of(self, test: bool) -> Fitted:
        tables = (self._fits.means, self._fits.effects)
        return Fitted(("target", "lambda"), *[t.filter(F.col(IS_TEST) == test).drop(IS_TEST) for t in tables])

    @property
    def sweep_fit(self) -> Fitted:
        """The training rows' models at every penalty."""
        return self._fit_of(test=False)

    def _sweep_models(self) -> DataFrame:
        return self._grid().crossJoin(prefix_table(self.spark))

    @cached_property
    def _curves(self) -> DataFrame:
        columns = ["target", "n_factors", "lambda", "rmse"]
        scored = evaluate(self.sweep_fit, self.train_stats, self._sweep_models().filter("n_factors > 1"))
        single = one_factor_errors(self.train_stats, self._grid()).withColumn("n_factors", F.lit(1))
        # without rows there is no level to tell the single factor's error by
        slots = self._sweep_models().join(scored.select(columns).union(single.select(columns)), columns[:3], "left")
        return materialize(slots.select(columns))

    @property
    def sweep_curves(self) -> DataFrame:
        """n_factors, lambda, rmse: training error at every penalty."""
        return self._out(self._curves)

    def holdout_curves(self) -> DataFrame:
        """n_factors, lambda, train_rmse, test_rmse of training-row fits."""
        test = evaluate(self.sweep_fit, self.test_stats, self._sweep_models())
        joined = self._curves.join(
            test.select("target", "n_factors", "lambda", F.col("rmse").alias("test_rmse")),
            ["target", "n_factors", "lambda"],
        )
        return self._out(joined.select("target", "n_factors", "lambda", F.col("rmse").alias("train_rmse"), "test_rmse"))

    @cached_property
    def _argmin(self) -> DataFrame:
        best = (
            self._curves.filter(F.col("rmse").isNotNull())
            .groupBy("target", "n_factors")
            .agg(
                F.min_by("lambda", F.struct("rmse", "lambda")).alias("lambda"),
                F.min("rmse").alias("min_rmse"),
            )
        )
        slots = self._targets().crossJoin(prefix_table(self.spark))
        return materialize(slots.join(best, ["target", "n_factors"], "left"))

    @property
    def sweep_argmin(self) -> DataFrame:
        """Per factor list: the smallest training RMSE and the first penalty
        reaching it, compared at full precision; NULL errors never win."""
        return self._out(self._argmin)

    # -- tuned refits ------------------------------------------------------

    def tuned_by_prefix(self) -> DataFrame:
        """Penalty tuned on training rows; refit and scored on the test rows
        themselves, as the reference protocol does."""
        grid = self._argmin.select("target", "n_factors", F.coalesce("lambda", F.lit(0.0)).alias("lambda"))
        fitted = fit(self.test_stats, grid)
        scored = evaluate(fitted, self.test_stats, grid)
        out = self._argmin.join(scored.select("target", "n_factors", F.col("rmse").alias("test_rmse")), ["target", "n_factors"])
        return self._out(out.select("target", "n_factors", "lambda", F.col("min_rmse").alias("train_rmse"), "test_rmse"))

    def _model_grid(self) -> DataFrame:
        tuned = self._argmin.select("target", F.col("n_factors").alias("_k"), F.col("lambda").alias("_tuned"))
        models = self._targets().crossJoin(model_table(self.spark))
        return models.join(
            F.broadcast(tuned), [models["target"] == tuned["target"], F.col("n_factors") == F.col("_k")], "left"
        ).select(
            models["target"],
            "model_no",
            "method",
            "n_factors",
            F.when(F.col("model_no").isin(*TUNED_MODELS), F.col("_tuned"))
            .when(F.col("n_factors") > 0, F.lit(0.0))
            .alias("lambda"),
        )

    def leaderboard(self, protocol: str = "holdout") -> DataFrame:
        """model_no, method, lambda, rmse for the seven models."""
        models = materialize(self._model_grid())
        scoring = models.select(
            "target", "model_no", F.coalesce("lambda", F.lit(0.0)).alias("lambda"), "n_factors"
        )
        # every penalty used here is on the sweep grid, for which both sides are fitted
        on_train = self.sweep_fit
        if protocol == "holdout":
            scored = evaluate(on_train, self.test_stats, scoring)
        elif protocol == "reference":
            baseline = evaluate(on_train, self.test_stats, scoring.filter("model_no = 1"))
            in_sample = evaluate(
                self._fit_of(test=True),
                self.test_stats,
                scoring.filter("model_no > 1"),
                offset=F.when(F.col("model_no") == DOUBLE_MEAN_MODEL, F.col("mu")),
            )
            scored = baseline.unionByName(in_sample)
        else:
            raise ValueError(f"unknown protocol {protocol!r}")
        board = models.join(scored.select("target", "model_no", "rmse"), ["target", "model_no"])
        return self._out(board.select("target", "model_no", "method", "lambda", "rmse"))


class RepeatedStudy(SalesStudy):
    """The study on several splits of ``repeated_splits``.  Each split is a block of
    the statistics, so all are fitted, swept and scored together; results carry the
    seed as text in ``target``."""

    def __init__(self, splits: DataFrame, seeds: list[int], target: str = R.TARGET, factors: list[str] = R.FACTORS):
        super().__init__(splits, [str(seed) for seed in seeds], factors, split=splits)
        self._predicted = target

    def _out(self, df: DataFrame) -> DataFrame:
        return df

    def _stacked(self) -> DataFrame:
        return self.split.select(*self.factors, IS_TEST, F.col("seed").cast("string").alias("target"), F.col(self._predicted).cast("double").alias("y"))


def best_model(leaderboard: DataFrame) -> DataFrame:
    """The lowest-error row, comparing RMSE rounded to 6 decimals so that
    models equal up to floating-point noise tie; ties go to the smaller
    model number.  RMSE is reported unrounded."""
    return (
        leaderboard.filter(F.col("rmse").isNotNull())
        .groupBy()
        .agg(F.min_by(F.struct("model_no", "method", "rmse"), F.struct(F.round("rmse", 6), "model_no")).alias("b"))
        .filter(F.col("b").isNotNull())
        .select("b.model_no", "b.method", "b.rmse")
    )
