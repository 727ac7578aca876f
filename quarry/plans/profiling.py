"""Jobs that prepare, split and describe the release table.

Each job takes the Spark session and the folder holding the release tables
and returns a DataFrame; jobs whose product is a table also write it under the
session's checkpoint directory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.coerce import tier_label
from quarry.functions.stats import approx_quantiles
from quarry.operators.clean import CLEAN_RELEASES_SQL_CTE, add_tier, one_per_key
from quarry.operators.describe import column_summaries, correlations, histogram, missing_counts, numeric_columns, six_numbers
from quarry.operators.order import first_rows, positions, top_with_ties
from quarry.operators.profile import profile_table
from quarry.operators.split import IS_TEST, SPLIT_SQL_CTE, STRATUM, quantile_breaks, stratum_report
from quarry.plans.tables import clean_table, output_dir, rounded, split_table, write_table
from quarry.session import materialize
from quarry.sources import releases as R



def sales_order() -> list:
    """Descending sales, NULL last, ties by row_id."""
    return [F.col(R.TARGET).desc_nulls_last(), F.col(R.KEY).asc()]

APPROX_PROBS = [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]
SPLIT_RANK_ERROR = 0.001
SUMMARY_RANK_ERROR = 0.01
# Columns that number or divide the rows instead of measuring them.
NOT_PROFILED = [R.KEY, STRATUM]


# -- preparation ---------------------------------------------------------


def release_clean(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicate, type and tier the releases; writes the clean table."""
    return write_table(clean_table(spark, root), output_dir(spark, "release_clean"))


def _write_split(spark: SparkSession, split: DataFrame, job: str) -> DataFrame:
    out = output_dir(spark, job)
    write_table(split.filter(~F.col(IS_TEST)), f"{out}/train")
    write_table(split.filter(F.col(IS_TEST)), f"{out}/test")
    both = spark.read.parquet(f"{out}/train").unionByName(spark.read.parquet(f"{out}/test"))
    return both.select(R.KEY, STRATUM, IS_TEST)


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Exact stratified 80/20 split; writes the training and test tables."""
    return _write_split(spark, split_table(spark, root), "train_test_split")


def approx_stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Stratified split with sketched quartile breaks; writes both tables."""
    return _write_split(spark, split_table(spark, root, SPLIT_RANK_ERROR), "approx_stratified_split")


def split_stratum_report(spark: SparkSession, root: str) -> DataFrame:
    """Per stratum: bounds, sizes and mean target of each side."""
    split = split_table(spark, root)
    return rounded(stratum_report(split, R.TARGET, quantile_breaks(split, R.TARGET)))


# -- previews, orderings and counts ----------------------------------------


def _raw_named(spark: SparkSession, root: str) -> DataFrame:
    """Named raw releases, one per key, score columns still text, with tier."""
    raw = R.game_releases(spark, root).filter(F.col(R.NAME).isNotNull())
    return add_tier(one_per_key(raw))


def head_six_rows(spark: SparkSession, root: str) -> DataFrame:
    """First six named rows with a user-score field, before coercion."""
    rows = _raw_named(spark, root).filter(F.col("User_Score").isNotNull())
    head = first_rows(rows, [F.col(R.KEY)], 6)
    return head.select(F.col("position").cast("int"), *R.RAW_COLUMNS, R.TIER)


def sales_sorted_positions(spark: SparkSession, root: str) -> DataFrame:
    """Every clean release with its position in descending sales order."""
    rows = clean_table(spark, root).select(R.KEY, R.NAME, "Platform", R.TARGET)
    return positions(rows, sales_order()).select("position", R.KEY, R.NAME, "Platform", R.TARGET)


def slice_rows_range(spark: SparkSession, root: str) -> DataFrame:
    """Positions 11 to 20 of the descending sales order."""
    rows = clean_table(spark, root).select(R.KEY, R.NAME, "Platform", R.TARGET)
    page = first_rows(rows, sales_order(), 10, skip=10)
    return page.select(F.col("position").cast("long"), R.KEY, R.NAME, "Platform", R.TARGET)


def platform_release_counts(spark: SparkSession, root: str) -> DataFrame:
    """Releases per platform in platform order, NULL last."""
    counts = clean_table(spark, root).groupBy("Platform").agg(F.count("*").alias("n"))
    # one row per platform code
    pos = F.row_number().over(Window.orderBy(F.col("Platform").asc_nulls_last())).cast("int")
    return counts.select(pos.alias("position"), "Platform", "n")


def publisher_release_counts(spark: SparkSession, root: str) -> DataFrame:
    """Releases and strict total sales per publisher, largest first."""
    y = F.col(R.TARGET)
    counts = clean_table(spark, root).groupBy("Publisher").agg(
        F.count("*").alias("n"), F.when(F.count_if(y.isNull()) == 0, F.sum(y)).alias("na_sales")
    )
    order = [F.col("n").desc(), F.col("Publisher").asc_nulls_last()]
    ranked = positions(counts, order)
    return rounded(ranked.select(F.col("position").cast("int"), "Publisher", "n", "na_sales"))


def sales_tier_report(spark: SparkSession, root: str) -> DataFrame:
    """Releases per sales tier with its label, highest tier first."""
    return tier_report(clean_table(spark, root))


def tier_report(clean: DataFrame) -> DataFrame:
    counts = clean.groupBy(R.TIER).agg(F.count("*").alias("n"))
    # at most seven tiers
    pos = F.row_number().over(Window.orderBy(F.col(R.TIER).desc_nulls_last())).cast("int")
    return counts.select(pos.alias("position"), R.TIER, tier_label(R.TIER).alias("label"), "n")


def tier_counts_by_year(spark: SparkSession, root: str) -> DataFrame:
    counts = clean_table(spark, root).groupBy("Year_of_Release", R.TIER).agg(F.count("*").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("Year_of_Release"))
    return rounded(counts.select("Year_of_Release", R.TIER, "n", share.alias("share")))


def tier_counts_by_platform(spark: SparkSession, root: str) -> DataFrame:
    counts = clean_table(spark, root).groupBy("Platform", R.TIER).agg(F.count("*").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("Platform"))
    return rounded(counts.select("Platform", R.TIER, tier_label(R.TIER).alias("label"), "n", share.alias("share")))


def top_na_sellers(spark: SparkSession, root: str) -> DataFrame:
    """The ten best sellers, keeping every release tied with the tenth."""
    return top_sellers_table(clean_table(spark, root))


def top_sellers_table(clean: DataFrame) -> DataFrame:
    top = top_with_ties(clean, R.TARGET, 10, name="na_rank")
    return top.select(R.KEY, R.NAME, "Platform", "Year_of_Release", R.TARGET, F.col("na_rank").cast("int"))


def top_sellers_per_genre(spark: SparkSession, root: str) -> DataFrame:
    """The three best sellers of each genre, ties kept."""
    top = top_with_ties(clean_table(spark, root), R.TARGET, 3, by=["Genre"], name="genre_rank")
    return top.select("Genre", R.KEY, R.NAME, "Platform", R.TARGET, F.col("genre_rank").cast("int"))


def repeated_title_platform(spark: SparkSession, root: str) -> DataFrame:
    """Titles released more than once on one platform."""
    groups = clean_table(spark, root).groupBy(R.NAME, "Platform").agg(
        F.count("*").alias("n"), F.array_sort(F.collect_list(R.KEY)).alias("row_ids")
    )
    return groups.filter(F.col("n") > 1)


# -- summaries ---------------------------------------------------------------


def na_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    clean = clean_table(spark, root)
    y = F.col(R.TARGET)
    return rounded(clean.agg(F.count("*").alias("n"), F.count_if(y.isNull()).alias("n_missing"), *six_numbers(R.TARGET)))


def approx_na_sales_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketched quantiles of sales within 1% rank error."""
    q = clean_table(spark, root).agg(approx_quantiles(R.TARGET, APPROX_PROBS, SUMMARY_RANK_ERROR).alias("q"))
    probs = F.array(*[F.lit(p) for p in APPROX_PROBS])
    rows = F.transform(probs, lambda p, i: F.struct(p.alias("p"), F.try_element_at("q", i + 1).alias("value")))
    return q.select(F.inline(rows))


def platform_sales_quartiles(spark: SparkSession, root: str) -> DataFrame:
    clean = clean_table(spark, root)
    return rounded(clean.groupBy("Platform").agg(F.count("*").alias("n"), *six_numbers(R.TARGET)))


def approx_platform_quartiles(spark: SparkSession, root: str) -> DataFrame:
    clean = clean_table(spark, root)
    return rounded(
        clean.groupBy("Platform").agg(F.count("*").alias("n"), *six_numbers(R.TARGET, SUMMARY_RANK_ERROR))
    )


def raw_summary_table(spark: SparkSession, root: str) -> DataFrame:
    """The report's column summary of the named rows, before coercion."""
    rows = _raw_named(spark, root)
    order = R.RAW_COLUMNS[1:] + [R.TIER]
    numeric = R.SALES_COLUMNS + [R.TIER]
    text = [c for c in order if c not in numeric]
    summary = column_summaries(rows, numeric, text)
    pos = F.array_position(F.array(*[F.lit(c) for c in order]), F.col("column_name")).cast("int")
    return rounded(summary.select(pos.alias("position"), *summary.columns))


def approx_summary_table(spark: SparkSession, root: str) -> DataFrame:
    """Numeric clean columns with sketched quartiles within 1% rank error."""
    clean = clean_table(spark, root)
    summary = column_summaries(clean, numeric_columns(clean, NOT_PROFILED), rank_error=SUMMARY_RANK_ERROR)
    return rounded(summary.drop("kind"))


# -- training-set profiles --------------------------------------------------


def _train(spark: SparkSession, root: str) -> DataFrame:
    return split_table(spark, root).filter(~F.col(IS_TEST)).select(*R.CLEAN_COLUMNS)


def train_missing_profile(spark: SparkSession, root: str) -> DataFrame:
    return missing_profile_table(_train(spark, root))


def missing_profile_table(train: DataFrame) -> DataFrame:
    prof = missing_counts(train, R.CLEAN_COLUMNS)
    frac = F.try_divide(F.col("n_missing"), F.col("n"))
    return rounded(prof.select(F.col("position").cast("int"), "column_name", "n_missing", frac.alias("fraction")))


def missing_profile_by_platform(spark: SparkSession, root: str) -> DataFrame:
    columns = [c for c in R.CLEAN_COLUMNS if c not in (R.KEY, "Platform")]
    prof = missing_counts(_train(spark, root), columns, by=["Platform"])
    frac = F.try_divide(F.col("n_missing"), F.col("n"))
    return rounded(prof.select("Platform", "column_name", "n", "n_missing", frac.alias("fraction")))


def train_histograms(spark: SparkSession, root: str) -> DataFrame:
    """The three training-set histograms as bin tables."""
    return histogram_table(_train(spark, root))


def histogram_table(train: DataFrame) -> DataFrame:
    train = materialize(train.select(R.TARGET, R.TIER))
    charts = [
        ("na_sales", histogram(train, R.TARGET, bins=10)),
        ("sales_rank", histogram(train, R.TIER, width=1.0)),
        ("na_sales_le_0_5", histogram(train.filter(F.col(R.TARGET) <= 0.5), R.TARGET, bins=10)),
    ]
    out = None
    for name, h in charts:
        h = h.select(F.lit(name).alias("chart"), "*")
        out = h if out is None else out.unionByName(h)
    return rounded(out)


PROFILED_TABLES = ["release_updates", "part", "orders", "lineitem"]


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Summaries and correlations of whatever numeric columns the tables have."""
    profiles = [profile_table(R.read_table(spark, root, name), name) for name in PROFILED_TABLES]
    return rounded(reduce(DataFrame.unionByName, profiles))


def train_correlations(spark: SparkSession, root: str) -> DataFrame:
    return correlation_table(_train(spark, root))


def correlation_table(train: DataFrame, pairwise: bool = False) -> DataFrame:
    """Correlations of all numeric columns that the table has."""
    return rounded(correlations(train, numeric_columns(train, NOT_PROFILED), pairwise=pairwise))


def train_correlations_pairwise(spark: SparkSession, root: str) -> DataFrame:
    return correlation_table(_train(spark, root), pairwise=True)


# -- DuckDB text of the same queries, used as test oracles -------------------

_WITH_CLEAN = f"WITH {CLEAN_RELEASES_SQL_CTE}"
_WITH_SPLIT = f"WITH {CLEAN_RELEASES_SQL_CTE},\n{SPLIT_SQL_CTE}"
_TRAIN = "(SELECT * EXCLUDE (stratum, is_test) FROM split WHERE NOT is_test)"
_LABEL_SQL = (
    "CASE Sales_Rank WHEN 1 THEN 'Below 50,000' WHEN 2 THEN '50,000 - 100,000' "
    "WHEN 3 THEN '100,000 - 250,000' WHEN 4 THEN '250,000 - 500,000' "
    "WHEN 5 THEN '500,000 - 1 million' WHEN 6 THEN 'Above 1 million units sold' END"
)
_RAW_TIER_SQL = (
    "CAST(CASE WHEN NA_Sales IS NULL THEN NULL WHEN NA_Sales >= 1 THEN 6 WHEN NA_Sales >= 0.5 THEN 5 "
    "WHEN NA_Sales >= 0.25 THEN 4 WHEN NA_Sales >= 0.1 THEN 3 WHEN NA_Sales >= 0.05 THEN 2 ELSE 1 END AS INTEGER)"
)


def _six_sql(c: str) -> str:
    return (
        f"round(min({c}), 6) AS min, round(quantile_cont({c}, 0.25), 6) AS q1, "
        f"round(quantile_cont({c}, 0.5), 6) AS median, round(avg({c}), 6) AS mean, "
        f"round(quantile_cont({c}, 0.75), 6) AS q3, round(max({c}), 6) AS max"
    )


TRAIN_TEST_SPLIT_SQL = f"{_WITH_SPLIT}\nSELECT row_id, stratum, is_test FROM split"

SPLIT_STRATUM_REPORT_SQL = f"""{_WITH_SPLIT},
sizes AS (
  SELECT stratum, count(*) AS n, count(*) FILTER (WHERE is_test) AS n_test,
         avg(NA_Sales) FILTER (WHERE NOT is_test) AS mtr, avg(NA_Sales) FILTER (WHERE is_test) AS mte
  FROM split GROUP BY stratum)
SELECT s.stratum,
       CASE WHEN len(b) = 1 THEN b[1] ELSE b[s.stratum] END AS lower,
       CASE WHEN len(b) = 1 THEN b[1] ELSE b[s.stratum + 1] END AS upper,
       n, n_test, n - n_test AS n_train, round(mtr, 6) AS mean_na_sales_train, round(mte, 6) AS mean_na_sales_test
FROM sizes s, breaks"""

HEAD_SIX_ROWS_SQL = f"""{_WITH_CLEAN}
SELECT CAST(row_number() OVER (ORDER BY row_id) AS INTEGER) AS position, *, {_RAW_TIER_SQL} AS Sales_Rank
FROM dedup WHERE User_Score IS NOT NULL ORDER BY row_id LIMIT 6"""

SALES_SORTED_POSITIONS_SQL = f"""{_WITH_CLEAN}
SELECT row_number() OVER (ORDER BY NA_Sales DESC NULLS LAST, row_id) AS position, row_id, Name, Platform, NA_Sales
FROM clean"""

SLICE_ROWS_RANGE_SQL = f"""{_WITH_CLEAN}
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY NA_Sales DESC NULLS LAST, row_id) AS position, row_id, Name, Platform, NA_Sales
  FROM clean) WHERE position BETWEEN 11 AND 20"""

PLATFORM_RELEASE_COUNTS_SQL = f"""{_WITH_CLEAN}
SELECT CAST(row_number() OVER (ORDER BY Platform ASC NULLS LAST) AS INTEGER) AS position, Platform, count(*) AS n
FROM clean GROUP BY Platform"""

PUBLISHER_RELEASE_COUNTS_SQL = f"""{_WITH_CLEAN}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, Publisher ASC NULLS LAST) AS INTEGER) AS position,
       Publisher, count(*) AS n,
       round(CASE WHEN count(*) FILTER (WHERE NA_Sales IS NULL) = 0 THEN sum(NA_Sales) END, 6) AS na_sales
FROM clean GROUP BY Publisher"""

SALES_TIER_REPORT_SQL = f"""{_WITH_CLEAN}
SELECT CAST(row_number() OVER (ORDER BY Sales_Rank DESC NULLS LAST) AS INTEGER) AS position,
       Sales_Rank, {_LABEL_SQL} AS label, count(*) AS n
FROM clean GROUP BY Sales_Rank"""

TIER_COUNTS_BY_YEAR_SQL = f"""{_WITH_CLEAN}
SELECT Year_of_Release, Sales_Rank, count(*) AS n,
       round(count(*) / sum(count(*)) OVER (PARTITION BY Year_of_Release), 6) AS share
FROM clean GROUP BY Year_of_Release, Sales_Rank"""

TIER_COUNTS_BY_PLATFORM_SQL = f"""{_WITH_CLEAN}
SELECT Platform, Sales_Rank, {_LABEL_SQL} AS label, count(*) AS n,
       round(count(*) / sum(count(*)) OVER (PARTITION BY Platform), 6) AS share
FROM clean GROUP BY Platform, Sales_Rank"""

TOP_NA_SELLERS_SQL = f"""{_WITH_CLEAN}
SELECT * FROM (
  SELECT row_id, Name, Platform, Year_of_Release, NA_Sales,
         CAST(rank() OVER (ORDER BY NA_Sales DESC) AS INTEGER) AS na_rank
  FROM clean WHERE NA_Sales IS NOT NULL) WHERE na_rank <= 10"""

TOP_SELLERS_PER_GENRE_SQL = f"""{_WITH_CLEAN}
SELECT * FROM (
  SELECT Genre, row_id, Name, Platform, NA_Sales,
         CAST(rank() OVER (PARTITION BY Genre ORDER BY NA_Sales DESC) AS INTEGER) AS genre_rank
  FROM clean WHERE NA_Sales IS NOT NULL) WHERE genre_rank <= 3"""

REPEATED_TITLE_PLATFORM_SQL = f"""{_WITH_CLEAN}
SELECT Name, Platform, count(*) AS n, list(row_id ORDER BY row_id) AS row_ids
FROM clean GROUP BY Name, Platform HAVING count(*) > 1"""

NA_SALES_SUMMARY_SQL = f"""{_WITH_CLEAN}
SELECT count(*) AS n, count(*) FILTER (WHERE NA_Sales IS NULL) AS n_missing, {_six_sql('NA_Sales')}
FROM clean"""

PLATFORM_SALES_QUARTILES_SQL = f"""{_WITH_CLEAN}
SELECT Platform, count(*) AS n, {_six_sql('NA_Sales')} FROM clean GROUP BY Platform"""

_RAW_ORDER = R.RAW_COLUMNS[1:] + [R.TIER]
RAW_SUMMARY_TABLE_SQL = f"{_WITH_CLEAN},\nnamed AS (SELECT *, {_RAW_TIER_SQL} AS Sales_Rank FROM dedup)\n" + "\nUNION ALL\n".join(
    (
        f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, 'numeric' AS kind, count(*) AS n, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS n_missing, {_six_sql(f'CAST({c} AS DOUBLE)')} FROM named"
    )
    if c in R.SALES_COLUMNS + [R.TIER]
    else (
        f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, 'text' AS kind, count(*) AS n, "
        "CAST(NULL AS BIGINT) AS n_missing, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS q1, "
        "CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS q3, "
        "CAST(NULL AS DOUBLE) AS max FROM named"
    )
    for i, c in enumerate(_RAW_ORDER)
)

TRAIN_MISSING_PROFILE_SQL = f"{_WITH_SPLIT},\ntrain AS {_TRAIN}\n" + "\nUNION ALL\n".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_missing, "
    f"round(count(*) FILTER (WHERE {c} IS NULL) / count(*), 6) AS fraction FROM train"
    for i, c in enumerate(R.CLEAN_COLUMNS)
)

MISSING_PROFILE_BY_PLATFORM_SQL = f"{_WITH_SPLIT},\ntrain AS {_TRAIN}\n" + "\nUNION ALL\n".join(
    f"SELECT Platform, '{c}' AS column_name, count(*) AS n, count(*) FILTER (WHERE {c} IS NULL) AS n_missing, "
    f"round(count(*) FILTER (WHERE {c} IS NULL) / count(*), 6) AS fraction FROM train GROUP BY Platform"
    for c in R.CLEAN_COLUMNS
    if c not in (R.KEY, "Platform")
)


def _histogram_sql(chart: str, source: str, value: str, bins: int | None, width: float | None) -> str:
    w = f"{float(width)}" if width is not None else f"CASE WHEN hi = lo THEN 0.1 ELSE (hi - lo) / {bins - 1} END"
    return f"""(WITH v AS (SELECT CAST({value} AS DOUBLE) AS x FROM {source} WHERE {value} IS NOT NULL),
  p AS (SELECT w, w / 2 + floor((lo - w / 2) / w) * w AS origin
        FROM (SELECT {w} AS w, lo FROM (SELECT min(x) AS lo, max(x) AS hi FROM v) WHERE lo IS NOT NULL)),
  b AS (SELECT CAST(greatest(ceil((x - origin) / w - 1e-8) - 1, 0) AS INTEGER) AS bin FROM v, p),
  c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
  allb AS (SELECT CAST(range AS INTEGER) AS bin FROM range(0, (SELECT max(bin) + 1 FROM c)))
  SELECT '{chart}' AS chart, allb.bin, round(origin + allb.bin * w, 6) AS x_min,
         round(origin + (allb.bin + 1) * w, 6) AS x_max, coalesce(c.n, 0) AS n
  FROM allb CROSS JOIN p LEFT JOIN c ON allb.bin = c.bin)"""


TRAIN_HISTOGRAMS_SQL = f"{_WITH_SPLIT},\ntrain AS {_TRAIN}\n" + "\nUNION ALL\n".join(
    [
        "SELECT * FROM " + _histogram_sql("na_sales", "train", "NA_Sales", 10, None),
        "SELECT * FROM " + _histogram_sql("sales_rank", "train", "Sales_Rank", None, 1.0),
        "SELECT * FROM " + _histogram_sql("na_sales_le_0_5", "(SELECT * FROM train WHERE NA_Sales <= 0.5)", "NA_Sales", 10, None),
    ]
)


def _correlation_sql(pairwise: bool) -> str:
    cols = R.CLEAN_NUMERIC_COLUMNS
    parts = []
    for a in cols:
        for b in cols:
            if a == b:
                parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST(1.0 AS DOUBLE) AS corr")
                continue
            both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            xa, xb = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
            r = (
                f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND stddev_samp({xa}) FILTER (WHERE {both}) > 0 "
                f"AND stddev_samp({xb}) FILTER (WHERE {both}) > 0 THEN covar_samp({xa}, {xb}) FILTER (WHERE {both}) / "
                f"(stddev_samp({xa}) FILTER (WHERE {both}) * stddev_samp({xb}) FILTER (WHERE {both})) END"
            )
            if not pairwise:
                r = f"CASE WHEN count(*) FILTER (WHERE {a} IS NULL OR {b} IS NULL) = 0 THEN {r} END"
            parts.append(f"SELECT '{a}', '{b}', round({r}, 6) FROM train")
    return f"{_WITH_SPLIT},\ntrain AS {_TRAIN}\n" + "\nUNION ALL\n".join(parts)


TRAIN_CORRELATIONS_SQL = _correlation_sql(pairwise=False)
TRAIN_CORRELATIONS_PAIRWISE_SQL = _correlation_sql(pairwise=True)
