"""Near-duplicate documents by MinHash with two permutations.

A document is the set of its shingles (runs of words, A-Z read as a-z).  One
permutation scatters the shingles over a ring of 32-bit numbers; a second one,
shifted round the ring by one more place for each coordinate, gives all
coordinates of the signature.  Documents that agree in a band of coordinates are
candidates.

1. Documents with equal sets are one class with its smallest id as its head.
2. Heads that share a band and whose signatures agree well enough are joined
   into families.
3. Within a family the full sets of any two heads are compared, and those with a
   similarity of at least ``least`` percent are linked.
4. Linked heads and their classes form components.

Large classes cost nothing beyond their head.  Large bands and families are dealt
over several tasks, in which any two members still meet; tasks report only which
members hang together, not the pairs.

A text shorter than a shingle is one shingle.  Documents without words have an
empty set, are linked with nothing and stand alone.  Ids are taken as unique;
rows with the same id and text stand or fall together."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from quarry.llm.components import connected, dealt, pieces
from quarry.llm.texts import FOLDED_CODES, map_texts, mix, spans, utf8, words
from quarry.session import materialize

BANDS = 20
BAND_ROWS = 4
COORDINATES = BANDS * BAND_ROWS
# Share of equal coordinates from which signatures can belong to similar sets;
# for a true similarity of 0.8 it lies more than four standard deviations off.
LEAST_AGREEMENT = 0.6
# Signatures, and bytes of text, that are compared in one task at once.
PIECE_SIGNATURES = 50_000
PIECE_BYTES = 8 << 20

SETS = StructType(
    [
        StructField("n_shingles", LongType()),
        StructField("set_a", LongType()),
        StructField("set_b", LongType()),
        StructField("signature", BinaryType()),
    ]
)
LINKS = "a long, b long"


def shingles(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text, and where each text's begin."""
    data, offsets = utf8(column)
    starts, ends, firsts = words(data, offsets)
    codes = spans(FOLDED_CODES[data], starts, ends)
    n = np.diff(firsts)
    runs = np.where(n > 0, np.maximum(n - length + 1, 1), 0)
    owner = np.repeat(np.arange(len(n)), runs)
    begin = np.arange(len(owner)) + np.repeat(firsts[:-1] - np.r_[0, np.cumsum(runs)[:-1]], runs)
    found = spans(codes, begin, np.minimum(begin + length, firsts[owner + 1]))
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.searchsorted(owner[new], np.arange(len(n) + 1))


def _ring(x: np.ndarray) -> np.ndarray:
    """The second permutation, of the ring of 32-bit numbers."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x7FEB352D)
    x = (x ^ (x >> np.uint32(15))) * np.uint32(0x846CA68B)
    return x ^ (x >> np.uint32(16))


def signatures(found: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """A row of coordinates for every non-empty set."""
    place = (mix(found) >> np.uint64(32)).astype(np.uint32)
    heads = firsts[:-1][np.diff(firsts) > 0]
    shifted = [np.minimum.reduceat(_ring(place + np.uint32(k)), heads) for k in range(COORDINATES)] if len(heads) else []
    return np.array(shifted, np.uint32).reshape(COORDINATES, -1).T


def describe_sets(docs: DataFrame, keep: list[str], text: str, length: int) -> DataFrame:
    def score(batch: pa.RecordBatch) -> list:
        found, firsts = shingles(batch.column(text), length)
        n = np.diff(firsts)
        sums = np.zeros((2, len(n)), np.uint64)
        if len(found):
            for row, salt in zip(sums, (0x1F, 0x2E5)):
                row[n > 0] = np.add.reduceat(mix(found ^ np.uint64(salt)), firsts[:-1][n > 0])
        made = iter(np.ascontiguousarray(signatures(found, firsts)))
        coded = [next(made).tobytes() if size else None for size in n]
        return [pa.array(n), *(pa.array(row.view(np.int64)) for row in sums), pa.array(coded, pa.binary())]

    return map_texts(docs, text, keep, SETS, lambda: score)


class Signatures:
    """Signatures that are still to be linked with one of the rows searched."""

    def __init__(self, coded: list[bytes]):
        self.all = self.left = np.frombuffer(b"".join(coded), np.uint32).reshape(-1, COORDINATES)

    def near(self, row: int) -> np.ndarray:
        return (self.left == self.all[row]).sum(1) >= LEAST_AGREEMENT * COORDINATES

    def keep(self, rows: np.ndarray) -> None:
        self.left = self.left[rows]


class ShingleSets:
    """Full sets, in the same way, with the shingles of all in one row."""

    def __init__(self, texts: pa.Array, length: int, least: int):
        found, self.firsts = shingles(texts, length)
        kinds, self.all = np.unique(found, return_inverse=True)
        self.least, self.wanted = least, np.zeros(len(kinds) + 1, bool)
        self.left, self.sizes = self.all, np.diff(self.firsts)

    def near(self, row: int) -> np.ndarray:
        own = self.all[self.firsts[row] : self.firsts[row + 1]]
        self.wanted[own] = True
        sums = np.r_[0, np.cumsum(self.wanted[self.left])]
        self.wanted[own] = False
        ends = np.cumsum(self.sizes)
        shared = sums[ends] - sums[ends - self.sizes]
        return 100 * shared >= self.least * (len(own) + self.sizes - shared)

    def keep(self, rows: np.ndarray) -> None:
        self.left, self.sizes = self.left[np.repeat(rows, self.sizes)], self.sizes[rows]


def hanging_together(ids: np.ndarray, rows: Signatures | ShingleSets) -> pa.Table:
    """Links from every row to the smallest id that it is connected with.  ``ids``
    rise.

    From the smallest id on, all rows near it are taken out, then those near these,
    until no more are found.  What is taken out needs no comparison with the others
    that were, so a large family of copies costs little more than one comparison of
    each with the first, and memory grows with the rows, not with their pairs."""
    left, links = np.arange(len(ids)), []
    while len(left):
        head, searched = left[0], [left[0]]
        rows.keep(left != head)
        left = left[1:]
        while searched and len(left):
            near = rows.near(searched.pop())
            if near.any():
                links.append(np.stack([ids[left[near]], np.full(near.sum(), ids[head])]))
                searched.extend(left[near].tolist())
                rows.keep(~near)
                left = left[~near]
    a, b = np.concatenate(links, 1) if links else np.zeros((2, 0), np.int64)
    return pa.table({"a": a, "b": b}, pa.schema([("a", pa.int64()), ("b", pa.int64())]))


def _agreeing(table: pa.Table) -> pa.Table:
    table = table.sort_by("head")
    return hanging_together(table.column("head").to_numpy(), Signatures(table.column("signature").to_pylist()))


def _similar(table: pa.Table, length: int, least: int) -> pa.Table:
    """Links between sets by their full intersections and unions."""
    table = table.sort_by("head").combine_chunks()
    texts = table.column("text").combine_chunks() if len(table) else pa.array([], pa.string())
    return hanging_together(table.column("head").to_numpy(), ShingleSets(texts, length, least))


def families(heads: DataFrame) -> DataFrame:
    """``node`` and ``component`` of heads whose signatures agree."""
    coded = [F.xxhash64(F.lit(i), F.substring("signature", 4 * BAND_ROWS * i + 1, 4 * BAND_ROWS)) for i in range(BANDS)]
    bands = heads.select("head", F.explode(F.array(*coded)).alias("band"))
    # Bands with the same members are looked at once.  Up to three members are
    # told apart exactly, more of them by 64 bits beside their ends.
    members = [F.min("head").alias("low"), F.max("head").alias("high"), F.bit_xor(F.xxhash64("head")).alias("all")]
    shared = bands.groupBy("band").agg(F.count("*").alias("n"), *members)
    chosen = shared.filter("n > 1").groupBy("n", "low", "high", "all").agg(F.min("band").alias("band")).select("band")
    met = pieces(bands.join(chosen, "band"), "band", "head", F.lit(1), PIECE_SIGNATURES)
    coded = met.join(heads.select("head", "signature"), "head")
    return connected(coded.groupBy("band", "piece").applyInArrow(_agreeing, LINKS))


def find_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 5, least: int = 80
) -> DataFrame:
    """``id``, ``n_shingles`` and ``component``, the smallest id that it is
    linked with in any number of steps, for every row of ``docs``."""
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    sized = texts.withColumn("n_bytes", F.octet_length("text"))
    sets = materialize(describe_sets(sized, ["id", "n_bytes"], "text", length))
    same = ["n_shingles", "set_a", "set_b"]
    chosen = [F.min("id").alias("head"), F.max("n_bytes").alias("n_bytes"), F.first("signature").alias("signature")]
    heads = materialize(sets.filter("n_shingles > 0").groupBy(*same).agg(*chosen))
    family = families(heads)
    members = family.union(family.select("component", "component").distinct()).toDF("head", "family")
    # dealt before the texts are joined, so that these are moved as seldom as can be
    places = dealt(members.join(heads.select("head", "n_bytes"), "head"), "family", "head", F.col("n_bytes"), PIECE_BYTES)
    bodies = texts.join(places, F.col("id") == F.col("head")).select("family", "pieces", "head", "text").dropDuplicates(["head"])
    linked = bodies.withColumn("piece", F.explode("pieces")).groupBy("family", "piece").applyInArrow(
        lambda table: _similar(table.select(["head", "text"]), length, least), LINKS
    )
    component = connected(linked).toDF("head", "component")
    named = heads.select(*same, "head").join(component, "head", "left")
    named = named.select(*same, F.coalesce("component", "head").alias("component"))
    return sets.select("id", *same).join(named, same, "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component")
    )


def drop_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 5, least: int = 80
) -> DataFrame:
    """``docs`` with only the smallest id of each component.  Of rows with equal
    id and text one stays."""
    found = materialize(find_near_duplicates(docs, doc_id, text, length, least))
    others = found.filter("id != component").select(F.col("id").alias(doc_id)).distinct()
    repeated = found.groupBy("id").count().filter("count > 1 and id is not null").select(F.col("id").alias(doc_id))
    left = docs.join(others, doc_id, "left_anti")
    if repeated.isEmpty():
        return left.select(docs.columns)
    once = left.join(repeated, doc_id, "left_anti")
    return once.unionByName(left.join(repeated, doc_id, "left_semi").dropDuplicates([doc_id, text])).select(docs.columns)
