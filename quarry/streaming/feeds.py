"""Structured Streaming jobs over landing folders.

Each job reads a folder as a stream and handles every micro-batch with
``foreachBatch``.  A batch's output is written to a folder named by its batch
id with overwrite, so a batch replayed after a failure replaces its own output
instead of adding to it, and the checkpoint records which files and batches
are done.  Readers combine the batch folders, so the current table is always
whole: a batch is either fully visible or not at all.

Correction state is kept as registers (see :mod:`quarry.operators.corrections`):
combining them is idempotent and order-free, so a correction delivered twice,
or in another batch than its copy, counts once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from quarry.operators import corrections as K
from quarry.plans.feed import clean_from_state, correction_registers
from quarry.session import few_rows, small
from quarry.sources import csv_files as C
from quarry.sources import releases as R


# Spark's file streams skip files much older than the newest one they have seen.
# Files may land late or keep an old date, so none is ever too old here.
ANY_AGE = "36500d"
# Files that have landed are taken together up to this size, so the number of
# batches, each of which costs some time of its own, follows the data and not how
# many files it comes in.
BATCH_BYTES = 1 << 30
# Seen keys grow with the table, so their state is kept on disk, not on the heap.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def land_in_chunks(df: DataFrame, folder: str, order: str, chunks: int, first: int = 0, last: int | None = None) -> None:
    """Write ``df`` into ``folder`` as numbered chunk folders in ``order``,
    chunk ``first`` to ``last``, one write per chunk so they land one after
    another.  Chunks are equal slices of the ``order`` range; rows without a
    value come first."""
    o = F.col(order)
    num = F.unix_micros(o) if dict(df.dtypes)[order].startswith("timestamp") else o.cast("double")
    rng = df.agg(F.min(num).alias("lo"), F.max(num).alias("hi"))
    place = F.floor((num - F.col("lo")) * chunks / (F.col("hi") - F.col("lo") + 1))
    slot = F.coalesce(F.when(place < chunks, place).when(place >= chunks, chunks - 1), F.lit(0)).cast("int")
    tagged = df.crossJoin(F.broadcast(rng)).withColumn("_chunk", slot).drop("lo", "hi")
    for k in range(first, chunks if last is None else last + 1):
        tagged.filter(F.col("_chunk") == k).drop("_chunk").write.mode("overwrite").parquet(f"{folder}/chunk={k:05d}")


def _batches(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return spark.read.parquet(folder)
    except Exception as err:  # no batch written yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def _arrivals(spark: SparkSession) -> DataStreamReader:
    return spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES).option("maxFileAge", ANY_AGE)


def _run(stream: DataFrame, handle, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# -- corrections ---------------------------------------------------------------


def correction_stream(spark: SparkSession, landing: str, schema) -> DataFrame:
    return _arrivals(spark).schema(schema).parquet(f"{landing}/*/*.parquet")


def merge_stream(
    spark: SparkSession,
    landing: str,
    schema,
    out: str,
    on_batch=None,
    base_state: DataFrame | None = None,
    compact_every: int = 16,
) -> None:
    """Fold every landed correction batch into register logs under
    ``out/log/batch_id=<id>``; ``on_batch(spark, out, batch_id)`` runs after
    each.  With ``base_state``, the table that they correct, every
    ``compact_every`` batches the logs so far are folded into a new folder under
    ``out/compacted``, so reading the current state never combines more than
    ``compact_every`` logs.  The table itself is never written again.  The folder
    is listed in ``out/compactions`` once it is complete; one that a stop left
    unfinished is never listed and never read.  Fields that the table lacks are not
    logged."""
    columns = R.RAW_COLUMNS if base_state is None else base_state.columns

    def handle(batch: DataFrame, batch_id: int) -> None:
        correction_registers(batch, columns).write.mode("overwrite").parquet(f"{out}/log/batch_id={batch_id}")
        if base_state is not None and (batch_id + 1) % compact_every == 0:
            folded = logged_registers(batch.sparkSession, out, upto=batch_id)
            path = f"{out}/compacted/{uuid.uuid4().hex}"
            folded.write.parquet(path)
            listed = few_rows(batch.sparkSession, [(batch_id, path)], "upto long, path string")
            listed.write.mode("append").parquet(f"{out}/compactions")
        if on_batch is not None:
            on_batch(batch.sparkSession, out, batch_id)

    _run(correction_stream(spark, landing, schema), handle, f"{out}/checkpoint")


def _latest_compaction(spark: SparkSession, out: str, upto: int | None) -> tuple[int | None, str | None]:
    """The last batch in the latest complete compaction, and its folder."""
    listed = _batches(spark, f"{out}/compactions")
    if listed is None:
        return None, None
    if upto is not None:
        listed = listed.filter(F.col("upto") <= upto)
    return tuple(listed.agg(F.max("upto"), F.max_by("path", F.struct("upto", "path"))).first())  # one row


def logged_registers(spark: SparkSession, out: str, upto: int | None = None) -> DataFrame | None:
    """Registers of the logged batches up to ``upto`` (all when None), one row per
    key: the latest compaction at or below ``upto`` combined with the logs after it."""
    logs = _batches(spark, f"{out}/log")
    if logs is None:
        return None
    since, path = _latest_compaction(spark, out, upto)
    if upto is not None:
        logs = logs.filter(F.col("batch_id") <= upto)
    if since is None:
        return K.combine(logs.drop("batch_id"), R.KEY)
    later = logs.filter(F.col("batch_id") > since).drop("batch_id")
    return K.combine(spark.read.parquet(path).unionByName(later), R.KEY)


def current_state(
    spark: SparkSession, base_state: DataFrame, out: str, upto: int | None = None, keys: DataFrame | None = None
) -> DataFrame:
    """``base_state`` with the corrections logged up to ``upto``, optionally only for
    the keys in ``keys``, which has each once."""
    registers = logged_registers(spark, out, upto)
    if keys is not None:
        keys = small(keys)
        base_state = base_state.join(keys, R.KEY, "left_semi")
        registers = registers and registers.join(keys, R.KEY, "left_semi")
    return base_state if registers is None else K.note_corrections(base_state, registers, R.KEY)


def corrected_releases(
    spark: SparkSession, base_state: DataFrame, out: str, upto: int | None = None, keys: DataFrame | None = None
) -> DataFrame:
    return clean_from_state(current_state(spark, base_state, out, upto, keys))


def tier_count_delta(spark: SparkSession, base_state: DataFrame, out: str, batch_id: int) -> DataFrame:
    """(Sales_Rank, n) change made by one batch: the batch's releases counted
    after it, minus the same releases counted before it."""
    keys = spark.read.parquet(f"{out}/log/batch_id={batch_id}").select(R.KEY)
    after = corrected_releases(spark, base_state, out, upto=batch_id, keys=keys)
    before = corrected_releases(spark, base_state, out, upto=batch_id - 1, keys=keys)
    return (
        after.select(R.TIER, F.lit(1).alias("d"))
        .unionByName(before.select(R.TIER, F.lit(-1).alias("d")))
        .groupBy(R.TIER)
        .agg(F.sum("d").alias("n"))
    )


# -- releases as a stream --------------------------------------------------------


def platform_totals_stream(spark: SparkSession, landing: str, schema, out: str) -> None:
    """Running per-platform row counts and sales sums over streamed releases,
    each row_id counted once across batches.  Spark keeps the seen keys and
    the totals in its checkpointed state store; every batch writes the
    updated totals."""
    rows = (
        _arrivals(spark)
        .schema(schema)
        .parquet(f"{landing}/*/*.parquet")
        .filter(F.col(R.NAME).isNotNull())
        .dropDuplicates([R.KEY])
    )
    totals = rows.groupBy("Platform").agg(
        F.count("*").alias("n"), F.sum(R.TARGET).alias("sum_y"), F.count_if(F.col(R.TARGET).isNull()).alias("n_null")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/totals/batch_id={batch_id}")

    provider = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)  # a query keeps the settings that it started with
    try:
        query = (
            totals.writeStream.outputMode("update")
            .foreachBatch(handle)
            .option("checkpointLocation", f"{out}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    finally:
        if provider is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, provider)
    query.awaitTermination()


def platform_totals(spark: SparkSession, out: str) -> DataFrame:
    """Latest totals per platform from the update batches."""
    logs = spark.read.parquet(f"{out}/totals")
    latest = logs.groupBy("Platform").agg(F.max_by(F.struct("n", "sum_y", "n_null"), "batch_id").alias("t"))
    return latest.select("Platform", "t.n", "t.sum_y", "t.n_null")


# -- CSV files as a stream -----------------------------------------------------------


def csv_stream(spark: SparkSession, landing: str, out: str) -> None:
    """Parse CSV files as they land, each file once, whole, in one batch."""
    files = (
        _arrivals(spark)
        .text(f"{landing}/*/*.txt", wholetext=True)
        .select(
            F.regexp_extract(F.col("_metadata.file_path"), r"file_id=([0-9]+)", 1).cast("long").alias("file_id"),
            "value",
        )
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = C.parse_release_lines(C.split_file_lines(batch))
        C.release_rows(parsed).write.mode("overwrite").parquet(f"{out}/releases/batch_id={batch_id}")
        C.quarantine_rows(parsed).write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")

    _run(files, handle, f"{out}/checkpoint")


def csv_stream_tables(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    rows = spark.read.parquet(f"{out}/releases").drop("batch_id")
    quarantine = spark.read.parquet(f"{out}/quarantine").drop("batch_id")
    return rows, quarantine
