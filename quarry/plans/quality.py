"""Validation jobs over the raw and clean release tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.coerce import DECIMAL_TEXT
from quarry.operators.clean import CLEAN_RELEASES_SQL_CTE, one_per_key
from quarry.plans.tables import clean_table, output_dir, rounded, write_table
from quarry.sources import releases as R

# Largest gap between stated global sales and the regional sum that rounding
# four two-decimal figures explains.
GLOBAL_SUM_TOLERANCE = 0.025


def quality_rules(raw: DataFrame) -> DataFrame:
    """One row per input rule and the number of releases breaking it.

    One aggregate pass: the repeated-delivery rule compares the row count with
    the distinct key count; the other rules count distinct keys, reduced first
    to one row per key so repeated deliveries count once."""
    per_key = one_per_key(raw)
    name = F.col(R.NAME)
    rules: list[tuple[str, F.Column]] = [
        ("name_missing", name.isNull()),
        ("name_blank", name == ""),
        ("name_untrimmed", name != F.regexp_replace(name, r"^\s+|\s+$", "")),
    ]
    for c in R.NUMERIC_TEXT_COLUMNS:
        blank = F.col(c).isNull() | (F.regexp_replace(F.col(c), r"^\s+|\s+$", "") == "")
        rules.append((f"{c}_empty", blank))
        rules.append((f"{c}_unparseable", ~blank & ~F.col(c).rlike(DECIMAL_TEXT)))
    rules.append(("sales_missing", F.greatest(*[F.col(c).isNull() for c in R.SALES_COLUMNS])))
    rules.append(("sales_negative", F.greatest(*[F.coalesce(F.col(c) < 0, F.lit(False)) for c in R.SALES_COLUMNS])))
    counts = per_key.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(rule) for rule, cond in rules])
    repeated = raw.agg((F.count("*") - F.count_distinct(R.KEY)).alias("repeated_delivery"))
    names = ["repeated_delivery"] + [r for r, _ in rules]
    both = repeated.crossJoin(counts)
    return both.select(F.inline(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("n")) for r in names])))


def release_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """Rule-by-rule counts of the raw releases; writes the report table."""
    report = quality_rules(R.game_releases(spark, root))
    return write_table(report, output_dir(spark, "release_quality_checks"))


def global_sum_check(spark: SparkSession, root: str) -> DataFrame:
    """Clean releases whose global sales disagree with the regional sum."""
    clean = clean_table(spark, root).filter(F.greatest(*[F.col(c).isNull() for c in R.SALES_COLUMNS]) == F.lit(False))
    region_sum = F.col("NA_Sales") + F.col("EU_Sales") + F.col("JP_Sales") + F.col("Other_Sales")
    checked = clean.select(R.KEY, R.NAME, "Platform", "Global_Sales", region_sum.alias("region_sum"))
    checked = checked.withColumn("difference", F.col("Global_Sales") - F.col("region_sum"))
    return rounded(checked.filter(F.abs("difference") > GLOBAL_SUM_TOLERANCE))


# -- DuckDB text of the same queries, used as test oracles -------------------

_TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
_DECIMAL_SQL = r"^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$"


def _rule_sql() -> str:
    parts = [
        "SELECT 'repeated_delivery' AS rule, (SELECT count(*) - count(DISTINCT row_id) FROM game_releases) AS n",
        "SELECT 'name_missing', count(*) FILTER (WHERE Name IS NULL) FROM per_key",
        "SELECT 'name_blank', count(*) FILTER (WHERE Name = '') FROM per_key",
        f"SELECT 'name_untrimmed', count(*) FILTER (WHERE Name <> {_TRIM.format(c='Name')}) FROM per_key",
    ]
    for c in R.NUMERIC_TEXT_COLUMNS:
        empty = f"({c} IS NULL OR {_TRIM.format(c=c)} = '')"
        parts.append(f"SELECT '{c}_empty', count(*) FILTER (WHERE {empty}) FROM per_key")
        parts.append(
            f"SELECT '{c}_unparseable', count(*) FILTER (WHERE NOT {empty} AND NOT regexp_matches({c}, '{_DECIMAL_SQL}')) FROM per_key"
        )
    any_null = " OR ".join(f"{c} IS NULL" for c in R.SALES_COLUMNS)
    any_neg = " OR ".join(f"{c} < 0" for c in R.SALES_COLUMNS)
    parts.append(f"SELECT 'sales_missing', count(*) FILTER (WHERE {any_null}) FROM per_key")
    parts.append(f"SELECT 'sales_negative', count(*) FILTER (WHERE {any_neg}) FROM per_key")
    head = "WITH per_key AS (SELECT * FROM game_releases QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY row_id) = 1)\n"
    return head + "\nUNION ALL\n".join(parts)


RELEASE_QUALITY_CHECKS_SQL = _rule_sql()

GLOBAL_SUM_CHECK_SQL = f"""WITH {CLEAN_RELEASES_SQL_CTE}
SELECT row_id, Name, Platform, Global_Sales, round(s, 6) AS region_sum, round(Global_Sales - s, 6) AS difference
FROM (SELECT *, NA_Sales + EU_Sales + JP_Sales + Other_Sales AS s FROM clean
      WHERE NA_Sales IS NOT NULL AND EU_Sales IS NOT NULL AND JP_Sales IS NOT NULL
        AND Other_Sales IS NOT NULL AND Global_Sales IS NOT NULL)
WHERE abs(Global_Sales - s) > {GLOBAL_SUM_TOLERANCE}"""
