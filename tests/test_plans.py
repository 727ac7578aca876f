"""Physical plans: pruned scans, broadcast effect lookups, no Python in the
hot path, partial top-n before the shuffle."""

from pyspark.sql import functions as F

from quarry.operators.effects import factor_stats, fit, predict
from quarry.plans.tables import clean_table, split_table

FACTORS = ["Platform", "Genre", "Critic_Score", "User_Score", "Year_of_Release"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_narrow_query_prunes_the_scan(spark, sf0001):
    plan = _plan(clean_table(spark, sf0001).groupBy("Platform").count())
    read = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<row_id:bigint,Name:string,Platform:string>" in read
    assert "PushedFilters: [IsNotNull(Name)]" in read


def test_predictions_use_broadcast_joins_and_no_python(spark, tiny):
    stats = factor_stats(tiny, "NA_Sales", FACTORS)
    eff = fit(stats, spark.createDataFrame([(1.0,)], "lambda double")).effects
    plan = _plan(predict(tiny, eff, FACTORS))
    assert plan.count("BroadcastHashJoin") >= len(FACTORS)
    assert "SortMergeJoin" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_the_split_reads_only_the_columns_in_use(spark, sf0001):
    plan = _plan(split_table(spark, sf0001).filter("is_test").agg(F.avg("NA_Sales")))
    read = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(read) == 1 and "ReadSchema: struct<row_id:bigint,NA_Sales:double>" in read[0]
