"""Turn raw release rows into the typed analysis table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.coerce import parse_decimal, round_half_even, sales_tier
from quarry.session import BROADCAST_ROW_LIMIT, materialize
from quarry.sources import releases as R


def add_tier(df: DataFrame, target: str = R.TARGET, tier: str = R.TIER) -> DataFrame:
    return df.withColumn(tier, sales_tier(target))


def typed_releases(
    df: DataFrame,
    numeric_text: list[str] = R.NUMERIC_TEXT_COLUMNS,
    rounded: list[str] = R.ROUNDED_COLUMNS,
    name: str = R.NAME,
) -> DataFrame:
    """Drop unnamed rows, coerce number-holding text, round scores, add the tier.

    Works row by row, so it applies equally to batch tables, streams and rows
    parsed from CSV."""
    typed = {c: parse_decimal(c) for c in numeric_text}
    rounded_cols = {c: round_half_even(typed[c]) for c in rounded}
    return add_tier(df.filter(F.col(name).isNotNull()).withColumns({**typed, **rounded_cols}))


def clean_columns(rows: DataFrame) -> DataFrame:
    """:func:`typed_releases` of rows with all or some of the raw columns, in the
    clean column order."""

    def held(columns: list[str]) -> list[str]:
        return [c for c in columns if c in rows.columns]

    return typed_releases(rows, held(R.NUMERIC_TEXT_COLUMNS), held(R.ROUNDED_COLUMNS)).select(*held(R.RAW_COLUMNS), R.TIER)


def one_per_key(raw: DataFrame, key: str = R.KEY) -> DataFrame:
    """Drop repeated deliveries: copies of a key are identical, so any one
    stands for the rest.

    Grouping by the key alone (not by whole rows) lets a later projection
    prune the scan to the key and the columns it uses, and the partial
    aggregate removes copies map-side before the shuffle."""
    return raw.dropDuplicates([key])


def without_copies(raw: DataFrame, key: str = R.KEY) -> DataFrame:
    """The rows of :func:`one_per_key`, for steps that use whole rows of a stored
    table.

    Only the keys are grouped.  Rows whose key is not repeated stay where they are,
    so whole rows are moved only for the others."""
    repeated = materialize(raw.groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("_n")).filter("_n > 1").select("_key"))
    if repeated.count() > BROADCAST_ROW_LIMIT:
        return one_per_key(raw, key)
    same = F.col(key).eqNullSafe(F.col("_key"))
    copies = raw.join(F.broadcast(repeated), same, "left_semi")
    return raw.join(F.broadcast(repeated), same, "left_anti").unionByName(one_per_key(copies, key))


def clean_releases(raw: DataFrame, key: str = R.KEY) -> DataFrame:
    """One row per key with a name, typed and tiered, in the clean column order.

    The name filter runs before the de-duplication shuffle and is pushed into
    the scan."""
    named = raw.filter(F.col(R.NAME).isNotNull())
    return typed_releases(one_per_key(named, key)).select(*R.CLEAN_COLUMNS)


def _sql_decimal(column: str) -> str:
    pattern = r"^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$"
    return (
        f"CASE WHEN regexp_matches({column}, '{pattern}') "
        f"THEN CAST(regexp_extract({column}, '{pattern}', 1) AS DOUBLE) END"
    )


def clean_releases_sql_cte(source: str = "game_releases", prefix: str = "") -> str:
    """DuckDB text of the clean release table over ``source``, as common table
    expressions ``{prefix}dedup`` and ``{prefix}clean``; a test oracle for
    clean_releases."""
    return f"""
{prefix}dedup AS (
  SELECT * FROM {source} WHERE Name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY row_id) = 1
),
{prefix}clean AS (
  SELECT row_id, Name, Platform,
         {_sql_decimal('Year_of_Release')} AS Year_of_Release,
         Genre, Publisher, NA_Sales, EU_Sales, JP_Sales, Other_Sales, Global_Sales,
         round_even({_sql_decimal('Critic_Score')}, 0) AS Critic_Score,
         {_sql_decimal('Critic_Count')} AS Critic_Count,
         round_even({_sql_decimal('User_Score')}, 0) AS User_Score,
         {_sql_decimal('User_Count')} AS User_Count,
         Developer, Rating,
         CAST(CASE WHEN NA_Sales IS NULL THEN NULL WHEN NA_Sales >= 1 THEN 6
                   WHEN NA_Sales >= 0.5 THEN 5 WHEN NA_Sales >= 0.25 THEN 4
                   WHEN NA_Sales >= 0.1 THEN 3 WHEN NA_Sales >= 0.05 THEN 2 ELSE 1 END
              AS INTEGER) AS Sales_Rank
  FROM {prefix}dedup
)"""


CLEAN_RELEASES_SQL_CTE = clean_releases_sql_cte()

RELEASE_CLEAN_SQL = f"WITH {CLEAN_RELEASES_SQL_CTE}\nSELECT * FROM clean"
