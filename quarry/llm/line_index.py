"""Line de-duplication that can be undone.

The index counts, for every distinct line, the documents that hold it.  Lines
are compared without ASCII blanks at their ends and with A-Z as a-z, through a
128-bit digest.  Documents can be added and removed at any time; counts go up
and down, and a line is common as long as ``min_docs`` documents hold it.

Digests of common lines also stand in cuckoo filters, one for each shard of the
digests.  A digest that is not in its filter is certainly not common, so when
documents are cleaned only the few lines that pass the filters are looked up in
the exact counts.  Lines enter and leave the filters as they become common or
cease to be.  Each filter goes to the lines of its shard, so no task holds more than
one.

A null text is one empty line.  Each row counts as a document, repeated rows
too.  Lines shorter than ``min_length`` are never common.  An empty table leaves
the index as it is."""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarry.session import materialize

MIN_DOCS = 10
BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Common lines in a shard on average, and what its filter has room for.
SHARD_KEYS = 8192
BUCKETS = 1 << 12
SLOTS = 4
# Groups that the lines of a shard are dealt over.
SPREAD = 128


def lines_of(text: str) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    return F.btrim(F.translate(line, UPPER, LOWER), F.lit(BLANKS))


def _digest(key: Column) -> Column:
    return F.unhex(F.md5(key.cast("binary")))


class CuckooFilter:
    """Fingerprints of digests in buckets of four; each has two buckets."""

    def __init__(self, table: np.ndarray | None = None):
        self.table = np.zeros((BUCKETS, SLOTS), np.uint16) if table is None else table

    @staticmethod
    def hashes(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint and both buckets, from digests as pairs of numbers."""
        mark = ((digests[:, 1] >> np.uint64(48)) | np.uint64(1)).astype(np.int64)
        one = (digests[:, 1] % np.uint64(BUCKETS)).astype(np.int64)
        return mark, one, one ^ (mark * 0x5BD1E995 % BUCKETS)

    def add(self, digests: np.ndarray) -> bool:
        """False if the filter is too full; it is then to be built anew."""
        for mark, at, other in zip(*(x.tolist() for x in self.hashes(digests))):
            for _ in range(500):
                for bucket in (at, other):
                    free = np.flatnonzero(self.table[bucket] == 0)
                    if len(free):
                        self.table[bucket, free[0]] = mark
                        break
                else:
                    slot = (mark + at) % SLOTS
                    mark, self.table[at, slot] = int(self.table[at, slot]), mark
                    at = at ^ (mark * 0x5BD1E995 % BUCKETS)
                    other = at
                    continue
                break
            else:
                return False
        return True

    def may_hold(self, digests: np.ndarray) -> np.ndarray:
        """False for digests that are certainly not in the filter."""
        mark, one, two = self.hashes(digests)
        return (self.table[one] == mark[:, None]).any(1) | (self.table[two] == mark[:, None]).any(1)

    def remove(self, digests: np.ndarray) -> None:
        for mark, *both in zip(*(x.tolist() for x in self.hashes(digests))):
            for bucket in both:
                held = np.flatnonzero(self.table[bucket] == mark)
                if len(held):
                    self.table[bucket, held[0]] = 0
                    break


def as_pairs(digests: list[bytes] | pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)


def _shard(digest: Column, shards: int) -> Column:
    return (F.conv(F.hex(F.substring(digest, 1, 4)), 16, 10).cast("long") % shards).cast("int")


def _passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines that can be in the filter of their shard.  Rows come by shard, the
    filter before its lines.  A shard without a filter holds nothing; one whose
    filter is null can hold anything."""
    known, current = None, None
    for batch in batches:
        shards = batch.column("shard").to_numpy()
        edges = np.flatnonzero(np.diff(shards, prepend=-1, append=-1))
        for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
            part = batch.slice(start, end - start)
            filters = part.filter(part.column("line").is_null())
            if len(filters):
                known, current = shards[start], filters.column("filter")[0].as_py()
            lines = part.filter(part.column("line").is_valid())
            if len(lines) and known == shards[start]:
                if current is not None:
                    filled = CuckooFilter(np.frombuffer(current, np.uint16).reshape(BUCKETS, SLOTS))
                    lines = lines.filter(pa.array(filled.may_hold(as_pairs(lines.column("line").to_pylist()))))
                yield lines.select(["id", "version", "at", "line"])


def _change_filter(key: tuple, old: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    """The filter of one shard after lines became common or ceased to be."""
    known = old["filter"].iloc[0] if len(old) else bytes(2 * BUCKETS * SLOTS)
    if known is not None:
        filled = CuckooFilter(np.frombuffer(known, np.uint16).reshape(BUCKETS, SLOTS).copy())
        filled.remove(as_pairs(changes.loc[~changes["enters"], "line"]))
        known = filled.table.tobytes() if filled.add(as_pairs(changes.loc[changes["enters"], "line"])) else None
    return pd.DataFrame({"shard": [key[0]], "filter": [known]})


@F.pandas_udf(StringType())
def _without(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    """Each text without the lines at the dropped positions, in one pass."""
    return pd.Series([text and _cut(text, places) for text, places in zip(texts, dropped)], dtype=object)


def _cut(text: str, places: np.ndarray) -> str:
    gone = set(places.tolist())
    return "\n".join(line for at, line in enumerate(text.split("\n")) if at not in gone)


@dataclasses.dataclass(frozen=True)
class LineIndex:
    """``counts`` (line, docs) with the number of documents for every digest of
    a line, and ``filters`` (shard, filter)."""

    counts: DataFrame
    filters: DataFrame
    shards: int = 1
    min_docs: int = MIN_DOCS
    min_length: int = 1

    @classmethod
    def empty(cls, spark: SparkSession, min_docs: int = MIN_DOCS, min_length: int = 1) -> LineIndex:
        counts = spark.createDataFrame([], "line binary, docs long")
        return cls(counts, spark.createDataFrame([], "shard int, filter binary"), 1, min_docs, max(1, min_length))

    def add(self, docs: DataFrame, text: str = "text") -> LineIndex:
        return self._changed(docs, text, 1)

    def remove(self, docs: DataFrame, text: str = "text") -> LineIndex:
        """Take back documents that were added before."""
        return self._changed(docs, text, -1)

    def _changed(self, docs: DataFrame, text: str, sign: int) -> LineIndex:
        keys = F.filter(F.transform(lines_of(text), line_key), lambda key: F.length(key) >= self.min_length)
        # distinct as text, which Spark looks up by hash; binary values it compares with each other
        named = F.array_distinct(F.transform(keys, lambda key: F.md5(key.cast("binary"))))
        lines = docs.select(F.explode(named).alias("line")).select(F.unhex("line").alias("line"))
        delta = lines.groupBy("line").agg((F.count("*") * sign).alias("delta"))
        counts = materialize(
            self.counts.withColumn("delta", F.lit(0).cast("long"))
            .unionByName(delta.withColumn("docs", F.lit(0).cast("long")))
            .groupBy("line")
            .agg(F.sum("docs").alias("was"), F.sum(F.col("docs") + F.col("delta")).alias("docs"))
        )
        was, now = F.col("was") >= self.min_docs, F.col("docs") >= self.min_docs
        filters, shards, common = self.filters, self.shards, counts.filter(now).count()
        changed = counts.filter(was != now)
        if common > shards * SHARD_KEYS:  # more filters, filled anew
            filters, shards, changed = filters.limit(0), 2 * common // SHARD_KEYS + 1, counts.filter(now)
        changes = changed.select(_shard(F.col("line"), shards).alias("shard"), "line", now.alias("enters"))
        touched = filters.groupBy("shard").cogroup(changes.groupBy("shard"))
        updated = materialize(
            touched.applyInPandas(_change_filter, "shard int, filter binary")
        )
        return dataclasses.replace(
            self, counts=counts.filter("docs > 0").select("line", "docs"), filters=updated, shards=shards
        )

    def _possible(self, lines: DataFrame) -> DataFrame:
        """Lines that pass the filter of their shard.  The lines of a shard are
        dealt over ``SPREAD`` groups, each with a copy of the filter, as one line
        may stand in very many documents."""
        group = F.pmod(F.xxhash64("id", "version", "at"), F.lit(SPREAD)).cast("int")
        rows = lines.withColumns({"shard": _shard(F.col("line"), self.shards), "group": group})
        copies = self.filters.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
        both = rows.unionByName(copies, allowMissingColumns=True).repartition("shard", "group")
        ordered = both.sortWithinPartitions("shard", "group", F.col("line").isNotNull())
        return ordered.mapInArrow(_passing, lines.schema)

    def common_lines(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """``dropped``, the positions of common lines from 0, for every document
        that has any, by ``id`` and the hash ``version`` of its text."""
        # the hash once for each text, before it becomes many rows
        split = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("version"), lines_of(text).alias("lines"))
        lines = split.select("id", "version", F.posexplode("lines").alias("at", "body")).withColumn("body", line_key(F.col("body")))
        lines = lines.filter(F.length("body") >= self.min_length).select("id", "version", "at", _digest(F.col("body")).alias("line"))
        common = self.counts.filter(F.col("docs") >= self.min_docs)
        found = self._possible(lines).join(common, "line", "left_semi")
        return found.groupBy("id", "version").agg(F.collect_set("at").alias("dropped"))

    def clean(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """All columns of ``docs``, with ``n_lines`` and ``n_dropped``, and the
        text without its common lines as ``kept``.  Input columns of these
        names are replaced."""
        found = self.common_lines(docs, doc_id, text)
        rows = docs.drop("n_lines", "n_dropped", "kept").withColumn("_version", F.xxhash64(text))
        found = found.toDF("_id", "_found", "_dropped")
        same = F.col(doc_id).eqNullSafe(F.col("_id")) & (F.col("_version") == F.col("_found"))
        results = {
            "n_lines": F.size(lines_of(text)).cast("long"),
            "n_dropped": F.coalesce(F.size("_dropped"), F.lit(0)).cast("long"),
            # only texts that lose lines are sent to Python
            "kept": F.coalesce(_without(F.when(F.col("_dropped").isNotNull(), F.col(text)), "_dropped"), text, F.lit("")),
        }
        return rows.join(found, same, "left").withColumns(results).drop("_version", "_id", "_found", "_dropped")
