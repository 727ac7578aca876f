"""Shared steps of the release jobs: the clean table, the split, writing
output tables whole, and the final projection of reported doubles."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from quarry.operators.clean import clean_releases
from quarry.operators.split import stratified_split
from quarry.session import stored, work_path
from quarry.sources import releases as R


def clean_table(spark: SparkSession, root: str) -> DataFrame:
    """The clean release table of ``root`` (lazy)."""
    return clean_releases(R.game_releases(spark, root))


def split_table(spark: SparkSession, root: str, approx_rank_error: float | None = None) -> DataFrame:
    """Clean rows with ``stratum`` and ``is_test``.  The clean table is stored
    once; whoever reads the split scans only the columns in use."""
    return stratified_split(stored(clean_table(spark, root)), R.TARGET, R.KEY, approx_rank_error=approx_rank_error)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table.

    Spark commits the files only when every task has finished, so a failed
    job leaves no partial table at ``path``."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def output_dir(spark: SparkSession, job: str) -> str:
    """Fresh folder for the tables of one run of ``job``."""
    return work_path(spark, job)


def lasting_dir(spark: SparkSession, job: str) -> str:
    """Folder in which ``job`` goes on where an earlier call stopped.

    It lies under the session setting ``quarry.run.dir``, which belongs to one
    set of input tables; without the setting every call starts afresh."""
    root = spark.conf.get("quarry.run.dir", None)
    return f"{root.rstrip('/')}/{job}" if root else output_dir(spark, job)


def finished(spark: SparkSession, log: str) -> dict[str, str]:
    """Name -> folder of every step recorded in ``log``."""
    try:
        rows = spark.read.parquet(log).collect()  # one row per finished step
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return {}
        raise
    return {r["stage"]: r["path"] for r in rows}


def record(spark: SparkSession, log: str, stage: str, path: str) -> None:
    """Note that ``stage`` has written all its tables under ``path``."""
    spark.createDataFrame([(stage, path)], "stage string, path string").write.mode("append").parquet(log)


def rounded(df: DataFrame, digits: int = 6, keep: tuple[str, ...] = ()) -> DataFrame:
    """Round every double column except ``keep`` for reporting."""
    return df.select(
        *[
            F.round(F.col(f.name), digits).alias(f.name)
            if isinstance(f.dataType, DoubleType) and f.name not in keep
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
