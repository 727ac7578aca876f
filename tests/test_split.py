import math

import duckdb
from pyspark.sql import functions as F

from quarry.operators.clean import CLEAN_RELEASES_SQL_CTE, clean_releases
from quarry.operators.split import SPLIT_SQL_CTE, stratified_split
from quarry.session import materialize
from quarry.sources.releases import game_releases


def test_split_matches_oracle_and_quota(spark, sf0001):
    clean = materialize(clean_releases(game_releases(spark, sf0001)))
    got = stratified_split(clean, "NA_Sales", "row_id").select("row_id", "stratum", "is_test").toPandas()
    con = duckdb.connect()
    con.sql(f"CREATE VIEW game_releases AS SELECT * FROM '{sf0001}/game_releases.parquet'")
    want = con.sql(f"WITH {CLEAN_RELEASES_SQL_CTE}, {SPLIT_SQL_CTE} SELECT row_id, stratum, is_test FROM split").df()
    merged = got.merge(want, on="row_id", suffixes=("", "_sql"))
    assert len(merged) == len(got) == len(want)
    assert (merged.stratum == merged.stratum_sql).all() and (merged.is_test == merged.is_test_sql).all()
    for _, g in got.groupby("stratum"):
        assert g.is_test.sum() == math.ceil(0.2 * len(g))


def test_split_survives_repartitioning(spark, sf0001):
    clean = materialize(clean_releases(game_releases(spark, sf0001)))
    a = stratified_split(clean, "NA_Sales", "row_id").select("row_id", "is_test")
    b = stratified_split(materialize(clean.repartition(3, "Genre")), "NA_Sales", "row_id").select("row_id", "is_test")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_small_and_repeated_breaks(spark):
    # made-up rows: one constant value gives a single stratum
    df = spark.createDataFrame([(i, 1.0) for i in range(7)], "row_id long, y double")
    out = stratified_split(df, "y", "row_id").collect()
    assert {r.stratum for r in out} == {1} and sum(r.is_test for r in out) == 2
    # a boundary bucket with several rows is ranked row by row
    df = spark.createDataFrame([(i, float(i % 4)) for i in range(400)], "row_id long, y double")
    out = stratified_split(df, "y", "row_id").groupBy("stratum").agg(F.count("*").alias("m"), F.count_if("is_test").alias("t"))
    for r in out.collect():
        assert r.t == math.ceil(0.2 * r.m)
