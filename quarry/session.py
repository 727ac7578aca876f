"""Session-level helpers: where durable intermediate data goes, and how small
tables are materialised and joined.

Everything that must survive the loss of an executor is written under the
checkpoint directory the cluster configures (``spark.checkpoint.dir``).  On a
cluster the library never invents its own location; only a single-machine
session without the setting gets a temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest table, in rows, that joins are allowed to broadcast.  Effect and
# lookup tables are bounded by the number of factor levels; anything larger is
# joined with a shuffle instead.
BROADCAST_ROW_LIMIT = 2_000_000


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the session's checkpoint directory.

    When the session has none, ``fallback`` is used; without one, a
    single-machine (``local``) session gets a fresh temporary folder, and a
    cluster session is refused, since only a folder every executor can reach
    will do there."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    chosen = sc.getConf().get("spark.checkpoint.dir", None) or fallback
    if chosen is None and sc.master.startswith("local"):
        chosen = tempfile.mkdtemp(prefix="quarry-checkpoints-")
    if chosen is None:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(chosen)
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the checkpoint directory for tables a job writes
    when the caller gave no output location."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return "/".join([root, "quarry", *parts, uuid.uuid4().hex])


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint directory and cut its lineage.

    Used for small intermediate tables (effects, statistics) whose plans would
    otherwise nest one inside the next, and for split results that several
    later stages read."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def few_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table of the given ``rows``, with a schema such as ``'a int, b string'``.

    Spark knows that it is small, so joins broadcast it, and no Python worker is
    started to read it."""
    names = [column.split() for column in schema.split(", ")]
    made = [F.struct(*[F.lit(v).cast(kind).alias(name) for v, (name, kind) in zip(row, names)]) for row in rows]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*made)))


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint directory and read it again.

    For wide tables that several steps read: each then scans only the columns
    that it needs."""
    path = work_path(df.sparkSession, "tables")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast if its row count is within ``limit``.

    ``df`` should be materialised, so that counting it is cheap.  Above the
    limit the table is returned unchanged and the optimizer picks a shuffle
    join."""
    return F.broadcast(df) if df.count() <= limit else df
