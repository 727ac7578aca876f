"""The whole study as one restartable job.

Stages run in order and each writes its table to a fresh folder; only after
the write has committed is the stage recorded, with its folder, in an
append-only stage log.  A rerun reads the log, skips recorded stages and
starts at the first unrecorded one, so a stop at any point leaves no stage
table half-written and no finished stage is redone.  Running it again on the
same folder changes nothing.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.split import IS_TEST, STRATUM, stratified_split
from quarry.plans.profiling import correlation_table, histogram_table, missing_profile_table, tier_report, top_sellers_table
from quarry.plans.study import SalesStudy, best_model
from quarry.plans.tables import clean_table, finished, lasting_dir, record
from quarry.session import stored
from quarry.sources import releases as R

STAGES = [
    "release_clean",
    "sales_tier_report",
    "top_na_sellers",
    "train_test_split",
    "train_missing_profile",
    "train_histograms",
    "train_correlations",
    "leaderboard_reference",
    "leaderboard_holdout",
]


class StudyRun:
    def __init__(self, spark: SparkSession, root: str, out: str):
        self.spark, self.root, self.out = spark, root, out
        self.log = f"{out}/_stages"
        self._shared: SalesStudy | None = None
        self._done: dict[str, str] = {}

    def finished(self) -> dict[str, str]:
        """Stage name -> folder of its committed table."""
        return finished(self.spark, self.log)

    def table(self, stage: str) -> DataFrame:
        if stage not in self._done:
            self._done = self.finished()
        return self.spark.read.parquet(self._done[stage])

    @cached_property
    def _split_rows(self) -> DataFrame:
        """The clean table with its split.  A run that starts after the split joins
        them once for all its stages, which scan only the columns that they need."""
        return stored(self.table("release_clean").join(self.table("train_test_split"), R.KEY))

    def _compute(self, stage: str) -> DataFrame:
        if stage == "release_clean":
            return clean_table(self.spark, self.root)
        clean = self.table("release_clean")
        if stage == "sales_tier_report":
            return tier_report(clean)
        if stage == "top_na_sellers":
            return top_sellers_table(clean)
        if stage == "train_test_split":
            # marks the rows where they lie, so the later stages of this run need no join
            self._split_rows = stratified_split(clean, R.TARGET, R.KEY)
            return self._split_rows.select(R.KEY, STRATUM, IS_TEST)
        rows = self._split_rows
        train = rows.filter(~F.col(IS_TEST)).select(*R.CLEAN_COLUMNS)
        if stage == "train_missing_profile":
            return missing_profile_table(train)
        if stage == "train_histograms":
            return histogram_table(train)
        if stage == "train_correlations":
            return correlation_table(train)
        return self._study(clean, rows).leaderboard(stage.removeprefix("leaderboard_"))

    def _study(self, clean: DataFrame, rows: DataFrame) -> SalesStudy:
        """One study serves both leaderboard stages of a run, so their shared
        split statistics and penalty sweep are computed once."""
        if self._shared is None:
            self._shared = SalesStudy(clean, split=rows)
        return self._shared

    def run(self, stop_after: str | None = None) -> DataFrame:
        """Run the unfinished stages; ``stop_after`` ends the run early after
        the named stage (used to rehearse a restart)."""
        done = self._done = self.finished()
        for stage in STAGES:
            if stage not in done:
                path = f"{self.out}/{stage}/{uuid.uuid4().hex}"
                self._compute(stage).write.parquet(path)
                record(self.spark, self.log, stage, path)
                done[stage] = path
            if stage == stop_after:
                return self.spark.createDataFrame([], "protocol string, model_no int, method string, rmse double")
        return self.best_models()

    def best_models(self) -> DataFrame:
        picks = [
            best_model(self.table(f"leaderboard_{p}")).select(F.lit(p).alias("protocol"), "*")
            for p in ("reference", "holdout")
        ]
        return picks[0].unionByName(picks[1])


def sales_study_run(spark: SparkSession, root: str) -> DataFrame:
    """Every stage of the study, written and logged; returns the best models.

    With the session setting ``quarry.run.dir`` a later call skips the stages
    that are finished."""
    return StudyRun(spark, root, lasting_dir(spark, "sales_study_run")).run()
