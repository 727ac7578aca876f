"""Jobs that fit, tune and compare the effect models of North American sales.

Each job takes the Spark session and the folder holding the release tables and
returns a DataFrame.  Jobs that keep results write them under the session's
checkpoint directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.stats import strict_mean, strict_rmse
from quarry.operators.clean import CLEAN_RELEASES_SQL_CTE
from quarry.operators.effects import evaluate, factor_stats, fit, predict
from quarry.operators.split import IS_TEST, SPLIT_SQL_CTE
from quarry.plans.study import MODELS, SalesStudy, best_model, lambda_grid, prefix_table
from quarry.plans.tables import clean_table, output_dir, rounded, split_table, write_table
from quarry.session import materialize, stored
from quarry.sources import releases as R

FIT_LAMBDA = 1.0
FOLDS = 5
# Cross-validated errors this close count as equal.
CV_TOLERANCE = 1e-12
EFFECT_COLUMNS = ["factor_no", "factor", "level_text", "level_num", "n", "effect", "mu"]


def _study(spark: SparkSession, root: str) -> SalesStudy:
    return SalesStudy(clean_table(spark, root), split=split_table(spark, root))


def train_fit(split: DataFrame, grid: DataFrame | None = None):
    """Five-factor fit on the training rows of ``split`` for each penalty of
    ``grid`` (default: lambda 1)."""
    stats = factor_stats(split.filter(~F.col(IS_TEST)), R.TARGET, R.FACTORS)
    if grid is None:
        grid = split.sparkSession.createDataFrame([(FIT_LAMBDA,)], "lambda double")
    return fit(stats, grid)


def fold_of(key: str) -> F.Column:
    """A row's fold, from 0 on, by a hash of its key."""
    digits = F.substring(F.md5(F.concat(F.lit("fold:"), F.col(key).cast("string"))), 1, 8)
    return (F.conv(digits, 16, 10).cast("long") % FOLDS).cast("int")


def cross_validate(rows: DataFrame) -> DataFrame:
    """n_factors, lambda, cv_rmse and chosen: every penalty scored on rows that
    its fit has not seen.

    Each row counts in the statistics of the fits of all other folds, and is
    scored in its own.  All folds and penalties are fitted from one set of
    statistics."""
    spark = rows.sparkSession
    own = rows.select(fold_of(R.KEY).alias("fold"), R.TARGET, *R.FACTORS)
    every = F.sequence(F.lit(0), F.lit(FOLDS - 1))
    others = own.withColumn("fold", F.explode(F.filter(every, lambda other: other != F.col("fold"))))
    grid = spark.range(FOLDS).select(F.col("id").cast("int").alias("fold")).crossJoin(lambda_grid(spark))
    fitted = fit(factor_stats(others, R.TARGET, R.FACTORS, by=["fold"]), grid)
    models = grid.crossJoin(prefix_table(spark))
    scored = evaluate(fitted, factor_stats(own, R.TARGET, R.FACTORS, by=["fold"]), models)
    errors = scored.groupBy("n_factors", "lambda").agg(F.sqrt(F.sum("sse") / F.sum("n")).alias("cv_rmse"))
    curves = prefix_table(spark).crossJoin(lambda_grid(spark)).join(errors, ["n_factors", "lambda"], "left")
    curve = Window.partitionBy("n_factors")
    near = F.when(F.col("cv_rmse") <= F.min("cv_rmse").over(curve) + CV_TOLERANCE, F.col("lambda"))
    return curves.withColumn("_near", near).select(
        "n_factors", "lambda", "cv_rmse", F.coalesce(F.col("lambda") == F.min("_near").over(curve), F.lit(False)).alias("chosen")
    )


def kfold_sweep_curves(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated error of every penalty on the training rows, and the
    penalty to choose for each number of factors."""
    return rounded(cross_validate(split_table(spark, root).filter(~F.col(IS_TEST))))


def rank_publishers(clean: DataFrame) -> DataFrame:
    """Publisher, n, effect and effect_rank: shrunk mean of the sales that the
    five-factor model leaves unexplained."""
    grid = clean.sparkSession.createDataFrame([(FIT_LAMBDA,)], "lambda double")
    model = fit(factor_stats(clean, R.TARGET, R.FACTORS), grid).effects
    left = predict(clean.select("Publisher", R.TARGET, *R.FACTORS), model, R.FACTORS)
    effect = F.sum(F.col(R.TARGET) - F.col("pred")) / (F.count("*") + F.lit(FIT_LAMBDA))
    publishers = left.groupBy("Publisher").agg(F.count("*").alias("n"), effect.alias("effect"))
    # one row per publisher
    falling = Window.orderBy(F.round("effect", 9).desc())
    return publishers.withColumn("effect_rank", F.rank().over(falling))


def publisher_effects(spark: SparkSession, root: str) -> DataFrame:
    """Publishers by the sales that platform, genre, scores and year do not
    explain."""
    return rounded(rank_publishers(stored(clean_table(spark, root))))


def na_sales_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean North American sales, NULL if any value is missing."""
    return rounded(clean_table(spark, root).agg(F.count("*").alias("n"), strict_mean(R.TARGET).alias("mean")))


def baseline_rmse(spark: SparkSession, root: str) -> DataFrame:
    """Training mean scored on the test rows."""
    split = split_table(spark, root)
    mu = split.filter(~F.col(IS_TEST)).agg(strict_mean(R.TARGET).alias("mu_train"))
    scored = (
        split.filter(F.col(IS_TEST))
        .crossJoin(F.broadcast(mu))
        .agg(F.count("*").alias("n_test"), strict_rmse(R.TARGET, "mu_train").alias("rmse"))
    )
    return rounded(mu.crossJoin(scored).select("mu_train", "n_test", "rmse"))


def platform_mean_effects(spark: SparkSession, root: str) -> DataFrame:
    """Each platform's mean deviation from the overall mean, over all rows."""
    return _platform_effects(clean_table(spark, root), 0.0, with_mu=True)


def platform_shrunk_effects(spark: SparkSession, root: str) -> DataFrame:
    """Platform deviations summed and divided by count + 1."""
    return _platform_effects(clean_table(spark, root), FIT_LAMBDA, with_mu=False)


def _platform_effects(clean: DataFrame, lam: float, with_mu: bool) -> DataFrame:
    stats = factor_stats(clean, R.TARGET, ["Platform"])
    eff = fit(stats, clean.sparkSession.createDataFrame([(lam,)], "lambda double")).effects
    cols = [F.col("level_text").alias("Platform"), "n"] + (["mu"] if with_mu else []) + ["effect"]
    return rounded(eff.select(*cols))


def genre_residual_effects(spark: SparkSession, root: str) -> DataFrame:
    """Genre effect on what the shrunk platform effect leaves, over all rows."""
    clean = clean_table(spark, root)
    stats = factor_stats(clean, R.TARGET, ["Platform", "Genre"])
    eff = fit(stats, spark.createDataFrame([(FIT_LAMBDA,)], "lambda double")).effects
    return rounded(eff.filter("factor_no = 2").select(F.col("level_text").alias("Genre"), "n", "effect"))


def effects_fit_tables(spark: SparkSession, root: str) -> DataFrame:
    """Five-factor model fitted on the training rows at lambda 1."""
    eff = train_fit(split_table(spark, root)).effects
    return rounded(eff.select(*EFFECT_COLUMNS))


def effects_by_lambda(spark: SparkSession, root: str) -> DataFrame:
    """Every level's effect at every penalty on the grid."""
    split = split_table(spark, root)
    stats = factor_stats(split.filter(~F.col(IS_TEST)), R.TARGET, R.FACTORS)
    return rounded(fit(stats, lambda_grid(spark)).effects.select("lambda", *EFFECT_COLUMNS))


def effects_predict_rows(spark: SparkSession, root: str) -> DataFrame:
    """Test-row predictions of the training-row fit."""
    split = split_table(spark, root)
    eff = train_fit(split).effects
    pred = predict(split.filter(F.col(IS_TEST)), eff, R.FACTORS)
    return rounded(pred.select(R.KEY, R.TARGET, "pred"))


def effects_score_value(spark: SparkSession, root: str) -> DataFrame:
    """RMSE on the test rows of the training-row fit."""
    split = split_table(spark, root)
    eff = train_fit(split).effects
    pred = predict(split.filter(F.col(IS_TEST)), eff, R.FACTORS)
    return rounded(pred.agg(F.count("*").alias("n"), strict_rmse(R.TARGET, "pred").alias("rmse")))


def lambda_sweep_curves(spark: SparkSession, root: str) -> DataFrame:
    return rounded(_study(spark, root).sweep_curves)


def holdout_sweep_curves(spark: SparkSession, root: str) -> DataFrame:
    return rounded(_study(spark, root).holdout_curves())


def sweep_argmin(spark: SparkSession, root: str) -> DataFrame:
    return rounded(_study(spark, root).sweep_argmin)


def tuned_lambda_by_prefix(spark: SparkSession, root: str) -> DataFrame:
    return rounded(_study(spark, root).tuned_by_prefix())


def leaderboard_reference(spark: SparkSession, root: str) -> DataFrame:
    """Seven-model comparison under the study's own protocol; writes the table."""
    board = _study(spark, root).leaderboard("reference")
    return rounded(write_table(board, output_dir(spark, "leaderboard_reference")))


def leaderboard_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Seven models fitted on training rows, scored on test rows; writes the table."""
    board = _study(spark, root).leaderboard("holdout")
    return rounded(write_table(board, output_dir(spark, "leaderboard_holdout")))


def best_model_pick(spark: SparkSession, root: str) -> DataFrame:
    """The lowest-error model of each protocol."""
    study = _study(spark, root)
    picks = [
        best_model(materialize(study.leaderboard(p))).select(F.lit(p).alias("protocol"), "*")
        for p in ("reference", "holdout")
    ]
    return picks[0].unionByName(picks[1])


def region_leaderboards(spark: SparkSession, root: str) -> DataFrame:
    """Both leaderboards for each regional and the global sales target, on
    the one split stratified on North American sales.  The targets are
    stacked, so all five share each scan and each small job."""
    study = SalesStudy(clean_table(spark, root), target=R.SALES_COLUMNS, split=split_table(spark, root))
    boards = [
        materialize(study.leaderboard(protocol)).select("target", F.lit(protocol).alias("protocol"), "model_no", "method", "lambda", "rmse")
        for protocol in ("reference", "holdout")
    ]
    return rounded(boards[0].unionByName(boards[1]))


# -- DuckDB text of the same queries, fitted row by row, used as test oracles --

_TEXT_FACTORS = {"Platform", "Genre"}
_PREFIX_MODEL = {1: 0, 2: 1, 3: 2, 4: 1, 5: 2, 6: 4, 7: 5}


def _chain_sql(rows: str, tag: str, y: str = "NA_Sales") -> str:
    """CTEs fitting every model ``g`` of ``rows`` (columns g, lam) row by row:
    {tag}mu (g, mu), {tag}b1..b5 (g, lam, v, n, b) and {tag}r0..r5 (rows with
    the residual after each factor)."""
    parts = [
        f"{tag}mu AS (SELECT g, avg({y}) AS mu FROM {rows} GROUP BY g)",
        f"{tag}r0 AS (SELECT x.*, x.{y} - m.mu AS r0 FROM {rows} x JOIN {tag}mu m ON x.g = m.g)",
    ]
    for j, f in enumerate(R.FACTORS, 1):
        parts.append(
            f"{tag}b{j} AS (SELECT g, lam, {f} AS v, count(*) AS n, sum(r{j - 1}) / (count(*) + lam) AS b "
            f"FROM {tag}r{j - 1} GROUP BY g, lam, {f})"
        )
        parts.append(
            f"{tag}r{j} AS (SELECT x.*, x.r{j - 1} - b.b AS r{j} FROM {tag}r{j - 1} x JOIN {tag}b{j} b "
            f"ON x.g = b.g AND x.{f} IS NOT DISTINCT FROM b.v)"
        )
    return ",\n".join(parts)


def _predict_sql(name: str, rows: str, tag: str) -> str:
    """CTE ``name``: ``rows`` (with g) and p0..p5, the prediction using the
    first k factors of fit ``tag``; unseen levels add 0."""
    joins = " ".join(
        f"LEFT JOIN {tag}b{j} b{j} ON x.g = b{j}.g AND x.{f} IS NOT DISTINCT FROM b{j}.v"
        for j, f in enumerate(R.FACTORS, 1)
    )
    preds = ", ".join(
        "m.mu" + "".join(f" + coalesce(b{i}.b, 0)" for i in range(1, k + 1)) + f" AS p{k}" for k in range(6)
    )
    return f"{name} AS (SELECT x.*, {preds} FROM {rows} x JOIN {tag}mu m ON x.g = m.g {joins})"


def _effects_select(tag: str, with_lambda: bool) -> str:
    lam = "CAST(b.lam AS DOUBLE) AS lambda, " if with_lambda else ""
    parts = []
    for j, f in enumerate(R.FACTORS, 1):
        text = "b.v" if f in _TEXT_FACTORS else "CAST(NULL AS VARCHAR)"
        num = "CAST(NULL AS DOUBLE)" if f in _TEXT_FACTORS else "CAST(b.v AS DOUBLE)"
        parts.append(
            f"SELECT {lam}CAST({j} AS INTEGER) AS factor_no, '{f}' AS factor, {text} AS level_text, {num} AS level_num, "
            f"b.n, round(b.b, 6) AS effect, round(m.mu, 6) AS mu FROM {tag}b{j} b JOIN {tag}mu m ON b.g = m.g"
        )
    return "\nUNION ALL\n".join(parts)


_SPLIT_HEAD = f"WITH {CLEAN_RELEASES_SQL_CTE},\n{SPLIT_SQL_CTE}"
_GRID = "(SELECT i AS g, i / 4 AS lam FROM range(41) t(i))"
_RMSE_BY_PREFIX = "SELECT 1 AS k, g, r1 AS r FROM {t}r5 UNION ALL SELECT 2, g, r2 FROM {t}r5 UNION ALL SELECT 4, g, r4 FROM {t}r5 UNION ALL SELECT 5, g, r5 FROM {t}r5"
def _sweep_sql(head: str, y: str = R.TARGET) -> str:
    return f"""{head},
sweep_rows AS (SELECT s.*, gr.g, gr.lam FROM split s, {_GRID} gr WHERE NOT s.is_test),
{_chain_sql('sweep_rows', 's_', y)},
curves AS (SELECT k, g, g / 4 AS lam, sqrt(avg(r * r)) AS rmse FROM ({_RMSE_BY_PREFIX.format(t='s_')}) GROUP BY k, g),
best AS (SELECT k, min(rmse) AS m FROM curves WHERE rmse IS NOT NULL GROUP BY k),
argmin AS (SELECT b.k, (SELECT min(c.lam) FROM curves c WHERE c.k = b.k AND c.rmse = b.m) AS lam, b.m AS min_rmse FROM best b)"""


_SWEEP = _sweep_sql(_SPLIT_HEAD)

# Training error at every penalty for the four factor lists.
LAMBDA_SWEEP_CURVES_SQL = f"""{_SWEEP}
SELECT CAST(k AS INTEGER) AS n_factors, lam AS lambda, round(rmse, 6) AS rmse FROM curves"""

SWEEP_ARGMIN_SQL = f"""{_SWEEP}
SELECT CAST(k AS INTEGER) AS n_factors, lam AS lambda, round(min_rmse, 6) AS min_rmse FROM argmin"""

HOLDOUT_SWEEP_CURVES_SQL = f"""{_SWEEP},
test_rows AS (SELECT s.*, gr.g FROM split s, {_GRID} gr WHERE s.is_test),
{_predict_sql('test_pred', 'test_rows', 's_')},
test_curves AS (
  SELECT k, g, sqrt(avg(e * e)) AS rmse FROM (
    SELECT 1 AS k, g, NA_Sales - p1 AS e FROM test_pred UNION ALL SELECT 2, g, NA_Sales - p2 FROM test_pred
    UNION ALL SELECT 4, g, NA_Sales - p4 FROM test_pred UNION ALL SELECT 5, g, NA_Sales - p5 FROM test_pred)
  GROUP BY k, g)
SELECT CAST(c.k AS INTEGER) AS n_factors, c.lam AS lambda, round(c.rmse, 6) AS train_rmse, round(t.rmse, 6) AS test_rmse
FROM curves c JOIN test_curves t ON c.k = t.k AND c.g = t.g"""

def _tuned_sql(head: str, y: str = R.TARGET) -> str:
    return f"""{_sweep_sql(head, y)},
tuned_rows AS (SELECT s.*, a.k AS g, coalesce(a.lam, 0) AS lam FROM split s, argmin a WHERE s.is_test),
{_chain_sql('tuned_rows', 't_', y)},
tuned AS (
  SELECT g AS k, sqrt(avg(r * r)) AS rmse FROM ({_RMSE_BY_PREFIX.format(t='t_')}) WHERE k = g GROUP BY g)"""


_TUNED = _tuned_sql(_SPLIT_HEAD)

TUNED_LAMBDA_BY_PREFIX_SQL = f"""{_TUNED}
SELECT CAST(a.k AS INTEGER) AS n_factors, a.lam AS lambda, round(a.min_rmse, 6) AS train_rmse, round(t.rmse, 6) AS test_rmse
FROM argmin a JOIN tuned t ON a.k = t.k"""

_METHODS = "(VALUES " + ", ".join(f"({no}, '{m}', {k})" for no, m, k in MODELS) + ") AS mt(model_no, method, k)"
def boards_sql(head: str, y: str = R.TARGET) -> str:
    """Common table expressions of both leaderboards of target ``y`` over the
    tables ``head`` defines (it must end in a ``split`` expression)."""
    return f"""{_tuned_sql(head, y)},
mu_train AS (SELECT avg({y}) AS mu FROM split WHERE NOT is_test),
m1 AS (SELECT sqrt(avg((s.{y} - m.mu) * (s.{y} - m.mu))) AS rmse FROM split s, mu_train m WHERE s.is_test),
models AS (
  SELECT mt.model_no, mt.method, mt.k,
         CASE WHEN mt.model_no >= 4 THEN coalesce(a.lam, 0) WHEN mt.model_no > 1 THEN 0 END AS lam
  FROM {_METHODS} LEFT JOIN argmin a ON a.k = mt.k),
fixed_rows AS (SELECT s.*, m.model_no AS g, m.lam FROM split s, models m WHERE s.is_test AND m.model_no IN (2, 3)),
{_chain_sql('fixed_rows', 'f_', y)},
fixed AS (
  SELECT g AS model_no, sqrt(avg(e * e)) AS rmse FROM (
    SELECT x.g, CASE WHEN x.g = 2 THEN x.r1 ELSE x.r2 - m.mu END AS e FROM f_r5 x JOIN f_mu m ON x.g = m.g)
  GROUP BY g),
reference AS (
  SELECT m.model_no, m.method, m.lam, CASE WHEN m.model_no = 1 THEN (SELECT rmse FROM m1)
         WHEN m.model_no IN (2, 3) THEN f.rmse ELSE t.rmse END AS rmse
  FROM models m LEFT JOIN fixed f ON f.model_no = m.model_no LEFT JOIN tuned t ON t.k = m.k AND m.model_no >= 4),
hold_rows AS (SELECT s.*, m.model_no AS g, coalesce(m.lam, 0) AS lam FROM split s, models m WHERE NOT s.is_test),
{_chain_sql('hold_rows', 'h_', y)},
hold_test AS (SELECT s.*, m.model_no AS g FROM split s, models m WHERE s.is_test),
{_predict_sql('hold_pred', 'hold_test', 'h_')},
holdout AS (
  SELECT m.model_no, m.method, m.lam, sqrt(avg(e * e)) AS rmse FROM (
    SELECT g, {y} - CASE mt.k WHEN 0 THEN p0 WHEN 1 THEN p1 WHEN 2 THEN p2 WHEN 4 THEN p4 ELSE p5 END AS e
    FROM hold_pred JOIN models mt ON hold_pred.g = mt.model_no) x
  JOIN models m ON m.model_no = x.g GROUP BY m.model_no, m.method, m.lam)"""


_BOARDS = boards_sql(_SPLIT_HEAD)

LEADERBOARD_REFERENCE_SQL = f"""{_BOARDS}
SELECT CAST(model_no AS INTEGER) AS model_no, method, CAST(lam AS DOUBLE) AS lambda, round(rmse, 6) AS rmse FROM reference"""

LEADERBOARD_HOLDOUT_SQL = f"""{_BOARDS}
SELECT CAST(model_no AS INTEGER) AS model_no, method, CAST(lam AS DOUBLE) AS lambda, round(rmse, 6) AS rmse FROM holdout"""

BEST_MODEL_PICK_SQL = f"""{_BOARDS},
both_boards AS (SELECT 'reference' AS protocol, * FROM reference UNION ALL SELECT 'holdout', * FROM holdout)
SELECT protocol, CAST(model_no AS INTEGER) AS model_no, method, rmse FROM (
  SELECT *, row_number() OVER (PARTITION BY protocol ORDER BY round(rmse, 6), model_no) AS pick
  FROM both_boards WHERE rmse IS NOT NULL) WHERE pick = 1"""

_FIT1 = f"""{_SPLIT_HEAD},
fit_rows AS (SELECT s.*, 1 AS g, 1.0 AS lam FROM split s WHERE NOT s.is_test),
{_chain_sql('fit_rows', 'e_')}"""

EFFECTS_FIT_TABLES_SQL = f"{_FIT1}\n{_effects_select('e_', with_lambda=False)}"

EFFECTS_BY_LAMBDA_SQL = f"""{_SPLIT_HEAD},
fit_rows AS (SELECT s.*, gr.g, gr.lam FROM split s, {_GRID} gr WHERE NOT s.is_test),
{_chain_sql('fit_rows', 'e_')}
{_effects_select('e_', with_lambda=True)}"""

_PRED1 = f"""{_FIT1},
test_rows AS (SELECT s.*, 1 AS g FROM split s WHERE s.is_test),
{_predict_sql('test_pred', 'test_rows', 'e_')}"""

EFFECTS_PREDICT_ROWS_SQL = f"{_PRED1}\nSELECT row_id, NA_Sales, round(p5, 6) AS pred FROM test_pred"

EFFECTS_SCORE_VALUE_SQL = f"""{_PRED1}
SELECT count(*) AS n, round(CASE WHEN count(*) FILTER (WHERE NA_Sales IS NULL OR p5 IS NULL) = 0
                                 THEN sqrt(avg((NA_Sales - p5) * (NA_Sales - p5))) END, 6) AS rmse
FROM test_pred"""

_CLEAN_HEAD = f"WITH {CLEAN_RELEASES_SQL_CTE}"

NA_SALES_MEAN_SQL = f"""{_CLEAN_HEAD}
SELECT count(*) AS n, round(CASE WHEN count(*) FILTER (WHERE NA_Sales IS NULL) = 0 THEN avg(NA_Sales) END, 6) AS mean
FROM clean"""

BASELINE_RMSE_SQL = f"""{_SPLIT_HEAD},
mu AS (SELECT CASE WHEN count(*) FILTER (WHERE NA_Sales IS NULL) = 0 THEN avg(NA_Sales) END AS mu_train
       FROM split WHERE NOT is_test)
SELECT round(mu.mu_train, 6) AS mu_train, count(*) AS n_test,
       round(CASE WHEN count(*) FILTER (WHERE s.NA_Sales IS NULL OR mu.mu_train IS NULL) = 0
                  THEN sqrt(avg((s.NA_Sales - mu.mu_train) * (s.NA_Sales - mu.mu_train))) END, 6) AS rmse
FROM mu LEFT JOIN split s ON s.is_test GROUP BY mu.mu_train"""

PLATFORM_MEAN_EFFECTS_SQL = f"""{_CLEAN_HEAD},
m AS (SELECT avg(NA_Sales) AS mu FROM clean)
SELECT Platform, count(*) AS n, round(any_value(m.mu), 6) AS mu, round(avg(NA_Sales - m.mu), 6) AS effect
FROM clean, m GROUP BY Platform"""

PLATFORM_SHRUNK_EFFECTS_SQL = f"""{_CLEAN_HEAD},
m AS (SELECT avg(NA_Sales) AS mu FROM clean)
SELECT Platform, count(*) AS n, round(sum(NA_Sales - m.mu) / (count(*) + 1), 6) AS effect
FROM clean, m GROUP BY Platform"""

GENRE_RESIDUAL_EFFECTS_SQL = f"""{_CLEAN_HEAD},
m AS (SELECT avg(NA_Sales) AS mu FROM clean),
bp AS (SELECT Platform, sum(NA_Sales - m.mu) / (count(*) + 1) AS b FROM clean, m GROUP BY Platform)
SELECT c.Genre, count(*) AS n, round(sum(c.NA_Sales - m.mu - bp.b) / (count(*) + 1), 6) AS effect
FROM clean c CROSS JOIN m JOIN bp ON c.Platform IS NOT DISTINCT FROM bp.Platform GROUP BY c.Genre"""

REGION_LEADERBOARDS_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM ({boards_sql(_SPLIT_HEAD, t)}
SELECT '{t}' AS target, '{protocol}' AS protocol, CAST(model_no AS INTEGER) AS model_no, method,
       CAST(lam AS DOUBLE) AS lambda, round(rmse, 6) AS rmse FROM {protocol})"""
    for t in R.SALES_COLUMNS
    for protocol in ("reference", "holdout")
)

# The tuned five-factor model on the training rows, as the model table stores it.
EFFECTS_MODEL_EXPORT_SQL = f"""{_SWEEP},
fit_rows AS (SELECT s.*, 1 AS g, coalesce(a.lam, 0) AS lam FROM split s, argmin a WHERE NOT s.is_test AND a.k = 5),
{_chain_sql('fit_rows', 'x_')}
SELECT * EXCLUDE ("lambda"), "lambda" FROM (
{_effects_select('x_', with_lambda=True)})"""
