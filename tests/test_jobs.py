"""Whole jobs on the smallest tables: laws the results must obey and
agreement between streaming and batch forms."""

from pyspark.sql import functions as F

from quarry.plans import  modelling
from quarry.plans.pipeline import StudyRun


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_leaderboard_laws(spark, sf0001):
    board = {r.model_no: r for r in modelling.leaderboard_holdout(spark, sf0001).collect()}
    assert len(board) == 7 and board[1]["lambda"] is None
    if board[4]["lambda"] == 0:
        assert board[2].rmse == board[4].rmse


def test_leaderboard_takes_one_scan_and_one_fit(spark, sf0001, monkeypatch):
    from quarry.plans import study

    calls = []
    for step in ("factor_stats", "fit"):
        run = getattr(study, step)
        monkeypatch.setattr(study, step, lambda *a, _step=step, _run=run, **b: calls.append(_step) or _run(*a, **b))
    assert modelling.leaderboard_reference(spark, sf0001).count() == 7
    assert sorted(calls) == ["factor_stats", "fit"]


def test_study_resumes_after_stop(spark, sf0001, scratch):
    run = StudyRun(spark, sf0001, scratch)
    run.run(stop_after="train_test_split")
    first = dict(run.finished())
    assert set(first) == {"release_clean", "sales_tier_report", "top_na_sellers", "train_test_split"}
    picks = run.run()
    again = StudyRun(spark, sf0001, scratch).run()
    assert {k: v for k, v in run.finished().items() if k in first} == first
    assert _same(picks, again)
    six = [F.col(c) for c in ("protocol", "model_no", "method")] + [F.round("rmse", 6)]
    assert _same(picks.select(*six), modelling.best_model_pick(spark, sf0001).select(*six))


def test_later_stages_of_a_run_need_no_join(spark, sf0001, scratch):
    run = StudyRun(spark, sf0001, scratch)
    run.run(stop_after="train_test_split")
    files = run._split_rows.inputFiles()
    assert files and all("/release_clean/" in f for f in files)


def test_region_leaderboards_include_the_study(spark, sf0001):
    regions = modelling.region_leaderboards(spark, sf0001)
    assert regions.count() == 70
    for protocol, board in (("reference", modelling.leaderboard_reference), ("holdout", modelling.leaderboard_holdout)):
        na = regions.filter((F.col("target") == "NA_Sales") & (F.col("protocol") == protocol)).drop("target", "protocol")
        assert _same(na, board(spark, sf0001))
