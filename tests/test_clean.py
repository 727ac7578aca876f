
from quarry.functions.coerce import parse_decimal, round_half_even, sales_tier, tier_label


def test_decimal_text(spark):
    texts = ["71", " 71", "71.0", "-3.5", "+2", "", "tbd", "N/A", "1e3", "0x1A", "7.", None, "2007.0"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_decimal("t")).collect()]
    assert got == [71.0, 71.0, 71.0, -3.5, 2.0, None, None, None, None, None, None, None, 2007.0]


def test_round_half_even(spark):
    df = spark.createDataFrame([(x,) for x in [7.5, 8.5, 6.5, 5.5, 8.4, None]], "x double")
    assert [r[0] for r in df.select(round_half_even("x")).collect()] == [8.0, 8.0, 6.0, 6.0, 8.0, None]


def test_tiers_and_labels(spark):
    df = spark.createDataFrame([(x,) for x in [1.0, 0.99, 0.5, 0.25, 0.1, 0.05, 0.049, 0.0, None]], "x double")
    rows = df.select(sales_tier("x").alias("t")).select("t", tier_label("t").alias("l")).collect()
    assert [r.t for r in rows] == [6, 5, 5, 4, 3, 2, 1, 1, None]
    assert rows[0].l == "Above 1 million units sold" and rows[-1].l is None


def test_tiny_cleaning(tiny):
    rows = tiny.orderBy("row_id").collect()
    assert len(rows) == 10
    assert rows[7].Name == ""
    assert [r.User_Score for r in rows] == [8, 8, None, None, 6, 8, None, None, 6, 6]
    assert [r.Sales_Rank for r in rows] == [6, 6, 6, 5, 4, 4, 3, 2, 1, 1]
    assert sum(r.Critic_Score is None for r in rows) == 4
    assert sum(r.Year_of_Release is None for r in rows) == 2


def test_clean_matches_oracle(spark, sf0001):
    import duckdb

    from quarry.operators.clean import RELEASE_CLEAN_SQL, clean_releases
    from quarry.sources.releases import game_releases

    got = clean_releases(game_releases(spark, sf0001)).toPandas().sort_values("row_id").reset_index(drop=True)
    con = duckdb.connect()
    con.sql(f"CREATE VIEW game_releases AS SELECT * FROM '{sf0001}/game_releases.parquet'")
    want = con.sql(RELEASE_CLEAN_SQL).df().sort_values("row_id").reset_index(drop=True)
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    for c in got.columns:
        a, b = got[c], want[c]
        assert ((a == b) | (a.isna() & b.isna())).all(), c
