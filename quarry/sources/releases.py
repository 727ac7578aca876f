"""The release tables: column roles and readers.

Tables are Parquet datasets under a root folder, one folder or file per table
(``<root>/<name>.parquet``).  Readers return lazy scans, so filters and column
selections made later are pushed into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

KEY = "row_id"
NAME = "Name"
TARGET = "NA_Sales"

# Raw release columns in table order.
RAW_COLUMNS = [
    "row_id", "Name", "Platform", "Year_of_Release", "Genre", "Publisher",
    "NA_Sales", "EU_Sales", "JP_Sales", "Other_Sales", "Global_Sales",
    "Critic_Score", "Critic_Count", "User_Score", "User_Count", "Developer", "Rating",
]
SALES_COLUMNS = ["NA_Sales", "EU_Sales", "JP_Sales", "Other_Sales", "Global_Sales"]
REGION_COLUMNS = ["NA_Sales", "EU_Sales", "JP_Sales", "Other_Sales"]
# Text columns that hold numbers and are coerced when cleaning.
NUMERIC_TEXT_COLUMNS = ["Critic_Score", "Critic_Count", "User_Score", "User_Count", "Year_of_Release"]
# Scores rounded to whole numbers after coercion.
ROUNDED_COLUMNS = ["Critic_Score", "User_Score"]
TIER = "Sales_Rank"
CLEAN_COLUMNS = RAW_COLUMNS + [TIER]
# Numeric columns of the clean table, in the order the profiles report them.
CLEAN_NUMERIC_COLUMNS = [
    "Year_of_Release", "NA_Sales", "EU_Sales", "JP_Sales", "Other_Sales", "Global_Sales",
    "Critic_Score", "Critic_Count", "User_Score", "User_Count", "Sales_Rank",
]
# Fields a correction can set, in table order.
UPDATE_FIELDS = RAW_COLUMNS[1:15]
# Factors of the effect models, in fitting order.
FACTORS = ["Platform", "Genre", "Critic_Score", "User_Score", "Year_of_Release"]
# Columns that the tier counts and the sales study depend on.
TIER_COLUMNS = [KEY, NAME, TARGET]
STUDY_COLUMNS = [*TIER_COLUMNS, *FACTORS]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def game_releases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "game_releases")


def release_updates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "release_updates")


def release_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "release_csv_lines")
