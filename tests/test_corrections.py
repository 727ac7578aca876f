from quarry.sources.releases import release_updates


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_copies_are_dropped_without_moving_other_rows(spark, scratch):
    from quarry.operators.clean import without_copies

    # made-up rows; a missing key counts as a key
    rows = [(1, "a"), (1, "a"), (2, "b"), (None, "c"), (None, "c"), (3, "d")]
    spark.createDataFrame(rows, "row_id long, Name string").write.parquet(f"{scratch}/rows")
    left = without_copies(spark.read.parquet(f"{scratch}/rows"))
    assert sorted(left.collect(), key=lambda r: r.Name) == [(1, "a"), (2, "b"), (None, "c"), (3, "d")]
    union = left._jdf.queryExecution().optimizedPlan()
    assert "Aggregate" in union.toString() and "Aggregate" not in union.children().apply(0).toString()


def test_number_of_batches_does_not_follow_the_number_of_files(spark, sf0001, scratch):
    from quarry.streaming import feeds as S

    feed = release_updates(spark, sf0001).repartition(9)
    S.land_in_chunks(feed, f"{scratch}/landing", "received_at", 2)
    S.merge_stream(spark, f"{scratch}/landing", feed.schema, scratch)
    assert [r.batch_id for r in spark.read.parquet(f"{scratch}/log").select("batch_id").distinct().collect()] == [0]


def test_seen_releases_are_kept_on_disk(spark, scratch):
    import glob
    import json

    from quarry.streaming import feeds as S

    # made-up releases, one of them delivered twice
    rows = spark.createDataFrame([(1, "a", "P", 1.0), (2, "b", "P", 3.0), (2, "b", "P", 3.0)], "row_id long, Name string, Platform string, NA_Sales double")
    S.land_in_chunks(rows, f"{scratch}/landing", "row_id", 1)
    before = spark.conf.get(S.STATE_STORE, None)
    S.platform_totals_stream(spark, f"{scratch}/landing", rows.schema, scratch)
    assert spark.conf.get(S.STATE_STORE, None) == before
    settings = json.loads(open(glob.glob(f"{scratch}/checkpoint/offsets/0")[0]).read().splitlines()[1])["conf"]
    assert settings[S.STATE_STORE] == S.ROCKSDB
    assert [tuple(r) for r in S.platform_totals(spark, scratch).collect()] == [("P", 2, 4.0, 0)]


def test_rows_without_an_order_value_land_too(spark, scratch):
    from quarry.streaming import feeds as S

    rows = spark.createDataFrame([(1, 5.0), (2, None), (3, 9.0)], "id long, at double")
    S.land_in_chunks(rows, scratch, "at", 2)
    assert spark.read.parquet(scratch).count() == 3
