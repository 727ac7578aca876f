"""Regularized additive group-effect models.

For ordered factors ``f1..fk``, a target ``y`` and a penalty ``lambda >= 0``::

    mu      = mean(y)
    r0      = y - mu
    b_j(v)  = sum(r_{j-1} over rows with f_j = v) / (rows with f_j = v + lambda)
    r_j     = r_{j-1} - b_j(f_j)
    pred    = mu + b_1(f1) + ... + b_k(fk)

A NULL level is a level of its own.  The model is one pass in a fixed order,
not a joint least-squares fit.

Fitting and scoring never loop over the fact rows per penalty.  One grouped
scan reduces the rows to sufficient statistics:

* per level of each factor: row count ``n_j(v)`` and target sum;
* per pair of factors ``i < j`` and pair of levels: row count ``N_ij(u, v)``;
* overall: row count, target sum and sum of squared deviations.

Then ``S_j(v) = T_j(v) - sum_{i<j} sum_u N_ij(u, v) b_i(u)`` with
``T_j(v) = sum(y - mu)`` gives ``b_j = S_j / (n_j + lambda)``, and the squared
error of any fitted model on any table follows from that table's statistics.
These tables are bounded by the number of level pairs, not by the data, so a
grid of penalties, several factor lists and several models are all fitted and
scored from two scans (training and test rows) however large the facts are.
Each effect table is materialised, so plans stay linear in the number of
factors.

Statistics can be kept apart by ``by`` columns (for example one block per
sales target): every fit and score then runs per block, all blocks in the same
small jobs, so several targets cost one scan of the facts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from quarry.session import materialize, small

ROWS_PER_PARTITION = 1_000_000
LEVEL_TEXT = "level_text"
LEVEL_NUM = "level_num"
LEVEL = [LEVEL_TEXT, LEVEL_NUM]


def _is_text(df: DataFrame, column: str) -> bool:
    dtype = df.schema[column].dataType
    if isinstance(dtype, StringType):
        return True
    if isinstance(dtype, NumericType):
        return False
    raise TypeError(f"factor {column} must be text or numeric, not {dtype}")


def level_columns(df: DataFrame, factor: str, prefix: str = "level") -> list[F.Column]:
    """A factor's value as the (text, number) level pair; both NULL for NULL."""
    c = F.col(factor)
    if _is_text(df, factor):
        return [c.alias(f"{prefix}_text"), F.lit(None).cast("double").alias(f"{prefix}_num")]
    return [F.lit(None).cast("string").alias(f"{prefix}_text"), c.cast("double").alias(f"{prefix}_num")]


def _on(a: DataFrame, b: DataFrame, by: tuple[str, ...], how: str = "inner") -> DataFrame:
    """Join on the ``by`` columns, or a cross join of a small ``b`` when there
    are none."""
    return a.join(F.broadcast(b), list(by), how) if by else a.crossJoin(F.broadcast(b))


def _eq(a: str, b: str, columns) -> list[F.Column]:
    return [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in columns]


def _same_level(a: str, a_prefix: str, b: str, b_prefix: str = "level") -> F.Column:
    return F.col(f"{a}.{a_prefix}_text").eqNullSafe(F.col(f"{b}.{b_prefix}_text")) & F.col(
        f"{a}.{a_prefix}_num"
    ).eqNullSafe(F.col(f"{b}.{b_prefix}_num"))


@dataclass(frozen=True)
class FactorStats:
    """Sufficient statistics of one table for an ordered factor list, per
    block of the ``by`` columns."""

    factors: tuple[str, ...]
    by: tuple[str, ...]
    totals: DataFrame  # by..., n, n_null, sum_y, m2
    levels: DataFrame  # by..., factor_no, level_text, level_num, n, sum_y
    pairs: DataFrame  # by..., i, j, u_text, u_num, v_text, v_num, n


def factor_stats(df: DataFrame, target: str, factors: list[str], by: list[str] | None = None) -> FactorStats:
    """Reduce ``df`` to the statistics every fit and score needs.

    Rows are first grouped into cells, one per combination of factor levels
    (partial aggregation before the shuffle, so a dominant level costs no
    more than others); the cells then feed one GROUPING SETS aggregate for all
    single factors and factor pairs.  A NULL target is counted, so fits can
    refuse it."""
    by = tuple(by or ())
    k = len(factors)
    y = F.col(target)
    cells = materialize(
        df.groupBy(*by, *factors).agg(
            F.count("*").alias("n"),
            F.count_if(y.isNull()).alias("n_null"),
            F.sum(y).alias("sum_y"),
            (F.coalesce(F.var_pop(y), F.lit(0.0)) * F.count(y)).alias("m2"),
        )
    )

    first = cells.groupBy(*by).agg(
        F.sum("n").alias("_n"), F.sum("n_null").alias("_nn"), F.sum("sum_y").alias("_sy")
    )
    # sum of squared deviations from the block mean, from the cells' own
    totals = materialize(
        _on(cells, first, by)
        .groupBy(*by, "_n", "_nn", "_sy")
        .agg(
            F.sum(
                F.col("m2")
                + F.col("n") * F.pow(F.col("sum_y") / F.col("n") - F.col("_sy") / F.col("_n"), 2)
            ).alias("m2")
        )
        .select(*by, F.col("_n").alias("n"), F.col("_nn").alias("n_null"), F.col("_sy").alias("sum_y"), "m2")
    )

    singles = [[*by, f] for f in factors]
    pair_sets = [[*by, factors[i], factors[j]] for i in range(k) for j in range(i + 1, k)]
    grouped = materialize(
        cells.groupingSets(singles + pair_sets, *by, *factors).agg(
            F.sum("n").alias("n"), F.sum("sum_y").alias("sum_y"), F.grouping_id().alias("_gid")
        )
    )

    def gid(members: list[str]) -> int:
        # grouping_id bit is 1 for each column NOT in the set, first column
        # highest; the by columns are in every set, so their bits are 0
        return sum(1 << (k - 1 - idx) for idx, f in enumerate(factors) if f not in members)

    levels = reduce(
        DataFrame.unionByName,
        [
            grouped.filter(F.col("_gid") == gid([f])).select(
                *by, F.lit(j + 1).alias("factor_no"), *level_columns(cells, f), "n", "sum_y"
            )
            for j, f in enumerate(factors)
        ],
    )
    pairs = reduce(
        DataFrame.unionByName,
        [
            grouped.filter(F.col("_gid") == gid([factors[i], factors[j]])).select(
                *by,
                F.lit(i + 1).alias("i"),
                F.lit(j + 1).alias("j"),
                *level_columns(cells, factors[i], "u"),
                *level_columns(cells, factors[j], "v"),
                "n",
            )
            for i in range(k)
            for j in range(i + 1, k)
        ],
        grouped.limit(0).select(
            *by,
            F.lit(0).alias("i"),
            F.lit(0).alias("j"),
            *[F.lit(None).cast(t).alias(c) for c, t in (("u_text", "string"), ("u_num", "double"), ("v_text", "string"), ("v_num", "double"))],
            F.col("n"),
        ),
    )
    # both tables are bounded by level counts, not rows; about a million rows
    # per partition keeps the many small joins of a fit from spreading over
    # needless tasks
    parts = max(1, math.ceil(grouped.count() / ROWS_PER_PARTITION))
    return FactorStats(tuple(factors), by, totals, materialize(levels.coalesce(parts)), materialize(pairs.coalesce(parts)))


@dataclass(frozen=True)
class Fitted:
    """Models fitted on one table: ``means`` has one row per model (the grid's
    columns and ``mu``); ``effects`` one row per model, factor and level."""

    keys: tuple[str, ...]
    means: DataFrame
    effects: DataFrame


def fit(stats: FactorStats, grid: DataFrame, lam: str = "lambda", n_factors: int | None = None) -> Fitted:
    """Fit one model per row of ``grid``: its columns identify the model (and
    must include the statistics' ``by`` columns) and ``lam`` holds the
    penalty.  The effect table has the columns::

        <grid columns>, factor_no, factor, level_text, level_num, n, effect, mu

    Fails when the target has a NULL.  ``n_factors`` limits the fit to the
    leading factors."""
    by = stats.by
    keys = tuple(grid.columns)
    k = len(stats.factors) if n_factors is None else n_factors
    mu = stats.totals.select(
        *by,
        F.when(F.col("n_null") > 0, F.raise_error(F.lit("effect model: target has NULL values")))
        .otherwise(F.col("sum_y") / F.col("n"))
        .alias("mu"),
    )
    means = materialize(_on(grid, mu, by))
    models = small(means)

    fitted: DataFrame | None = None
    for j in range(1, k + 1):
        lv = stats.levels.filter(F.col("factor_no") == j)
        s = (lv.join(models, list(by)) if by else lv.crossJoin(models)).withColumn(
            "_s", F.col("sum_y") - F.col("n") * F.col("mu")
        )
        if fitted is not None:
            # sum_u N_ij(u, v) * b_i(u) over the earlier factors i
            carried = (
                stats.pairs.filter(F.col("j") == j).alias("p")
                .join(
                    fitted.alias("b"),
                    [F.col("p.i") == F.col("b.factor_no"), _same_level("p", "u", "b")] + _eq("p", "b", by),
                )
                .groupBy(*[F.col(f"b.{c}").alias(c) for c in keys], "p.v_text", "p.v_num")
                .agg(F.sum(F.col("p.n") * F.col("b.effect")).alias("_c"))
            )
            s = (
                s.alias("s")
                .join(carried.alias("c"), _eq("s", "c", keys) + [_same_level("c", "v", "s")], "left")
                .select("s.*", F.coalesce(F.col("c._c"), F.lit(0.0)).alias("_c"))
                .withColumn("_s", F.col("_s") - F.col("_c"))
            )
        step = materialize(
            s.select(
                *keys,
                "factor_no",
                F.lit(stats.factors[j - 1]).alias("factor"),
                *LEVEL,
                "n",
                (F.col("_s") / (F.col("n") + F.col(lam))).alias("effect"),
                "mu",
            )
        )
        fitted = step if fitted is None else fitted.unionByName(step)
    if fitted is None:
        fitted = means.select(
            *keys,
            F.lit(None).cast("int").alias("factor_no"),
            F.lit(None).cast("string").alias("factor"),
            F.lit(None).cast("string").alias(LEVEL_TEXT),
            F.lit(None).cast("double").alias(LEVEL_NUM),
            F.lit(None).cast("long").alias("n"),
            F.lit(None).cast("double").alias("effect"),
            "mu",
        ).limit(0)
    return Fitted(keys, means, fitted)


def evaluate(
    fitted: Fitted,
    stats: FactorStats,
    models: DataFrame,
    n_factors: str = "n_factors",
    offset: F.Column | None = None,
) -> DataFrame:
    """Squared error of fitted models on the table behind ``stats``.

    ``models`` has one row per model to score: the fit's key columns and the
    number of leading factors the model uses.  ``offset``, an expression over
    those columns and ``mu``, is added to every prediction.  A level the fit
    has no effect for contributes 0.  Returns ``models`` with ``mu``, ``n``,
    ``sse`` and ``rmse`` (NULL when the target has a NULL or there are no
    rows)."""
    by = stats.by
    keys = list(fitted.keys)
    ids = models.columns
    m = models.join(F.broadcast(fitted.means), keys).alias("m")
    eff = fitted.effects

    lin = (
        stats.levels.alias("l")
        .join(
            eff.alias("e"),
            [F.col("l.factor_no") == F.col("e.factor_no"), _same_level("l", "level", "e")] + _eq("l", "e", by),
        )
        .join(m, _eq("e", "m", keys) + [F.col("e.factor_no") <= F.col(f"m.{n_factors}")])
        .groupBy(*[F.col(f"m.{c}").alias(c) for c in ids])
        .agg(
            F.sum(F.col("e.effect") * (F.col("l.sum_y") - F.col("l.n") * F.col("m.mu"))).alias("_be"),
            F.sum(F.col("l.n") * F.col("e.effect") * F.col("e.effect")).alias("_nbb"),
            F.sum(F.col("l.n") * F.col("e.effect")).alias("_nb"),
        )
    )
    cross = (
        stats.pairs.alias("p")
        .join(
            eff.alias("ei"),
            [F.col("p.i") == F.col("ei.factor_no"), _same_level("p", "u", "ei")] + _eq("p", "ei", by),
        )
        .join(
            eff.alias("ej"),
            [F.col("p.j") == F.col("ej.factor_no"), _same_level("p", "v", "ej")] + _eq("ei", "ej", keys),
        )
        .join(m, _eq("ei", "m", keys) + [F.col("p.j") <= F.col(f"m.{n_factors}")])
        .groupBy(*[F.col(f"m.{c}").alias(c) for c in ids])
        .agg(F.sum(F.col("p.n") * F.col("ei.effect") * F.col("ej.effect")).alias("_bb"))
    )

    t = stats.totals.select(
        *by, F.col("n").alias("_n"), F.col("n_null").alias("_nn"), F.col("sum_y").alias("_sy"), F.col("m2").alias("_m2")
    )
    off = F.coalesce(offset, F.lit(0.0)) if offset is not None else F.lit(0.0)
    mu = F.col("mu")
    ss_e = F.col("_m2") + F.col("_n") * F.pow(F.col("_sy") / F.col("_n") - mu, 2)  # sum (y - mu)^2
    e_tot = F.col("_sy") - F.col("_n") * mu  # sum (y - mu)
    be, nbb, nb, bb = (F.coalesce(F.col(c), F.lit(0.0)) for c in ("_be", "_nbb", "_nb", "_bb"))
    sse = ss_e - 2 * be + nbb + 2 * bb
    sse_off = sse - 2 * off * (e_tot - nb) + F.col("_n") * off * off
    ok = (F.col("_nn") == 0) & (F.col("_n") > 0)
    return (
        _on(m, t, by, "left")
        .join(lin, ids, "left")
        .join(cross, ids, "left")
        .withColumn("_sse", F.greatest(sse_off, F.lit(0.0)))
        .select(
            *ids,
            "mu",
            F.col("_n").alias("n"),
            F.when(ok, F.col("_sse")).alias("sse"),
            F.when(ok, F.sqrt(F.col("_sse") / F.col("_n"))).alias("rmse"),
        )
    )


def one_factor_errors(stats: FactorStats, grid: DataFrame, lam: str = "lambda") -> DataFrame:
    """``grid`` with ``rmse`` of the first factor's effects on the table behind
    ``stats``, from which they are fitted at each penalty.

    The penalty keeps an effect short of the level's own mean.  What that costs is
    added to the error without a penalty, so on any number of rows the error never
    falls as the penalty rises."""
    by, n, penalty = list(stats.by), F.col("n"), F.col(lam)
    totals = stats.totals.select(
        *by, F.col("n").alias("_n"), F.col("n_null").alias("_nn"), (F.col("sum_y") / F.col("n")).alias("_mu"), F.col("m2").alias("_m2")
    )
    level = _on(stats.levels.filter("factor_no = 1"), totals, stats.by).withColumn("_mean", F.col("sum_y") / n - F.col("_mu"))
    best = materialize(
        level.groupBy(*by, "_n", "_nn", "_m2").agg(F.sum(n * F.col("_mean") * F.col("_mean")).alias("_explained"))
    )
    models = grid.join(level, by) if by else grid.crossJoin(level)
    short = F.col("_mean") * penalty / (n + penalty)
    lost = models.groupBy(*grid.columns).agg(F.sum(n * short * short).alias("_lost"))
    sse = F.greatest(F.col("_m2") - F.col("_explained"), F.lit(0.0)) + F.col("_lost")
    return _on(lost, best, stats.by).select(
        *grid.columns, F.when((F.col("_nn") == 0) & (F.col("_n") > 0), F.sqrt(sse / F.col("_n"))).alias("rmse")
    )


def predict(df: DataFrame, effects: DataFrame, factors: list[str], pred: str = "pred") -> DataFrame:
    """Add ``pred`` = mu + the effect of each factor's level to every row.

    ``effects`` is one fitted model (``factor``, level pair, ``effect``,
    ``mu``).  A level the model lacks contributes 0; a NULL level uses the
    model's NULL-level effect when it has one.  Each factor's effects are
    joined by a broadcast hash join when their row count allows, so the facts
    are not shuffled."""
    model = materialize(effects.select("factor", *LEVEL, "effect", "mu"))
    out = df.crossJoin(F.broadcast(model.agg(F.max("mu").alias("_mu"))))
    terms = []
    for idx, f in enumerate(factors):
        col = LEVEL_TEXT if _is_text(df, f) else LEVEL_NUM
        lv = small(
            materialize(
                model.filter(F.col("factor") == f).select(
                    F.col(col).alias(f"_lv{idx}"), F.col("effect").alias(f"_b{idx}")
                )
            )
        )
        key = F.col(f) if col == LEVEL_TEXT else F.col(f).cast("double")
        out = out.join(lv, key.eqNullSafe(F.col(f"_lv{idx}")), "left").drop(f"_lv{idx}")
        terms.append(F.coalesce(F.col(f"_b{idx}"), F.lit(0.0)))
    total = reduce(lambda a, b: a + b, terms, F.col("_mu"))
    return out.withColumn(pred, total).drop("_mu", *[f"_b{i}" for i in range(len(factors))])
