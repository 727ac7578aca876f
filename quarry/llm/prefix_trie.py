"""Trie of conversations that begin alike.

Each distinct sequence of first turns is a node.  It knows how many conversations
begin with it and how many words need not be processed again if every node is
processed once.

A node is named by a 128-bit digest of its turns.  The digest of a turn depends on
its place, and the digests of all turns up to it are combined, so one pass over
every conversation names all its nodes.

Sums over subtrees are made in shards.  A subtree with more than a 512th of all
turns is *heavy*; the others that hang below heavy nodes are dealt over the shards
as a whole.  In a shard every digest gets a slot of its own by a minimal perfect
hash.  Counts lie in flat arrays in the order of the slots, and every node adds
its sums to its parent's slot, deepest nodes first.  Heavy nodes, at most 512 of
each depth, then take up what hangs below them in one pass from the deepest to
the root, which remembers one depth at a time.

Turns are put in order by their number, null first, and equal numbers by role and
text.  A null role or text counts as empty.  A conversation without turns belongs
to the root alone.  An empty table gives an empty trie."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.source_mix import word_count
from quarry.llm.texts import mix
from quarry.session import materialize, small

# A subtree with more than this part of all turns, or more than so many, is heavy.
HEAVY_PART = 1 / 512
MOST_TURNS = 1 << 19
# Conversation ids whose higher bits agree are listed together.
LISTED_BITS = 16

NODE = ["a", "b"]
PARENT = ["up_a", "up_b"]
SUMS = ["n_children", "n_leaves", "saved_tokens"]
SHARD_SCHEMA = (
    "a long, b long, up_a long, up_b long, conv_id long, parent_conv_id long, depth long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, top boolean"
)


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes`` with digest (a, b), smallest member ``conv_id``, ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_tokens``; ``ends`` (a, b, conv_id) with the node at which each
    conversation ends."""

    nodes: DataFrame
    ends: DataFrame


class SlotTable:
    """Minimal perfect hash of distinct pairs of 64-bit numbers.

    On every level the keys that are left are thrown at twice as many places.
    Those that lie alone keep their place; a key's slot is the number of taken
    places before it.  A looked-up key is compared with the one in its slot."""

    def __init__(self, keys: np.ndarray):
        self.levels, self.keys, left, taken = [], np.empty_like(keys), np.arange(len(keys)), 0
        while len(left):
            at = self._places(keys[left], len(self.levels), 2 * len(left))
            alone = np.bincount(at, minlength=2 * len(left)) == 1
            slots = np.cumsum(alone) - 1 + taken
            self.levels.append((alone, slots))
            settled = alone[at]
            self.keys[slots[at[settled]]] = keys[left[settled]]
            left, taken = left[~settled], taken + int(alone.sum())

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys[:, 0] ^ mix(keys[:, 1] + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1 if the table lacks it."""
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (alone, slots) in enumerate(self.levels):
            at = self._places(keys[left], level, len(alone))
            here = alone[at]
            found[left[here]] = slots[at[here]]
            left = left[~here]
        known = found >= 0
        known[known] = (self.keys[found[known]] == keys[known]).all(1)
        return np.where(known, found, -1)


def _pairs(table: pa.Table, names: list[str]) -> np.ndarray:
    return np.stack([pc.fill_null(table.column(c), 0).to_numpy().view(np.uint64) for c in names], 1)


def sum_shard(table: pa.Table) -> pa.Table:
    """Sums over the subtrees of one shard, each of which is there as a whole."""
    keys = _pairs(table, NODE)
    slots = SlotTable(keys)
    row = np.empty(len(keys), np.int64)
    row[slots.find(keys)] = np.arange(len(keys))  # the row behind every slot
    column = {c: table.column(c).to_numpy()[row] for c in ("conv_id", "depth", "n_convs", "words")}
    depth = column["depth"]
    parent = np.where(depth > 0, slots.find(_pairs(table, PARENT)[row]), -1)

    children = np.bincount(parent[parent >= 0], minlength=len(keys))
    leaves = (children == 0).astype(np.int64)
    saved = (column["n_convs"] - 1) * column["words"]
    deepest_first = np.argsort(-depth, kind="stable")
    for same_depth in np.split(deepest_first, np.flatnonzero(np.diff(depth[deepest_first])) + 1):
        below = same_depth[parent[same_depth] >= 0]
        np.add.at(leaves, parent[below], leaves[below])
        np.add.at(saved, parent[below], saved[below])

    top = parent < 0
    above = table.column("parent_conv_id").take(pa.array(row))
    of_parent = pa.array(column["conv_id"][parent], mask=top)
    names = [*NODE, *PARENT]
    return pa.table(
        {c: table.column(c).take(pa.array(row)) for c in names}
        | {"conv_id": column["conv_id"], "parent_conv_id": pc.if_else(pa.array(top), above, of_parent)}
        | {"depth": depth, "n_convs": column["n_convs"], "n_children": children, "n_leaves": leaves}
        | {"saved_tokens": saved, "top": top}
    )


def sum_heavy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of heavy nodes, which come deepest first with what their light
    children have."""
    waiting: dict[tuple, list[int]] = defaultdict(lambda: [0, 0, 0])
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            from_heavy = waiting.pop((row["a"], row["b"]), (0, 0, 0))
            for name, more in zip(SUMS, from_heavy):
                row[name] += more
            row["n_leaves"] = row["n_leaves"] or 1
            if row["depth"]:
                above = waiting[row["up_a"], row["up_b"]]
                for i, more in enumerate((1, row["n_leaves"], row["saved_tokens"])):
                    above[i] += more
        yield pa.RecordBatch.from_pylist(rows, batch.schema)


def numbered_turns(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn") -> DataFrame:
    """(conv_id, position, role, text) with the place of every turn, from 1."""
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("_turn"), "role", "text")
    return conversations.select(
        F.col(conv_id).cast("long").alias("conv_id"),
        F.col(turn).alias("_turn"),
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")],
    ).select("conv_id", F.row_number().over(order).cast("long").alias("position"), "role", "text")


def _steps(turns: DataFrame) -> DataFrame:
    """The nodes that every conversation passes, the root included, with
    ``words`` of the last turn and the number of turns ``left`` from there on."""
    said = turns.filter("position is not null")
    content = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), F.col("role"), F.col("text")).cast("binary"))
    coded = said.select("conv_id", "position", content.alias("content"), word_count("text").alias("words"))
    start = turns.select("conv_id").distinct().select(
        "conv_id", F.lit(0).cast("long").alias("position"), F.lit(None).cast("string").alias("content"), F.lit(0).cast("long").alias("words")
    )
    path = Window.partitionBy("conv_id").orderBy("position")
    so_far = path.rowsBetween(Window.unboundedPreceding, 0)
    depth = (F.row_number().over(path) - 1).cast("long")
    placed = coded.unionByName(start).withColumn("depth", depth)
    for name, salt in zip(NODE, (1, 2)):
        own = F.when(F.col("depth") > 0, F.xxhash64(F.lit(salt), "depth", "content")).otherwise(F.lit(0))
        placed = placed.withColumn(f"_{name}", own).withColumn(name, F.bit_xor(f"_{name}").over(so_far))
    length = F.max("depth").over(Window.partitionBy("conv_id"))
    above = [F.lag(c).over(path).alias(up) for c, up in zip(NODE, PARENT)]
    return placed.select("conv_id", "depth", *NODE, *above, "words", (length - F.col("depth") + 1).alias("left"))


def build_trie(turns: DataFrame) -> PrefixTrie:
    """The trie of ``turns`` (conv_id, position, role, text), with positions in
    rising order and no null role or text.  A row without a position only says that
    there is such a conversation, which may have no turns."""
    steps = materialize(_steps(turns))
    fixed = [F.first(c).alias(c) for c in (*PARENT, "depth", "words")]  # the same for all members
    members = [F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")]
    weighed = steps.groupBy(*NODE).agg(F.sum("left").alias("weight"), *members, *fixed)
    total = steps.filter("depth = 0").agg(F.sum("left")).first()[0] or 0
    limit = min(total * HEAVY_PART, MOST_TURNS)
    heavy = materialize(weighed.filter(F.col("weight") > limit))

    path = Window.partitionBy("conv_id").orderBy("depth")
    known = small(heavy.select(*NODE, F.col("conv_id").alias("heavy_conv")))
    light = F.when(F.col("heavy_conv").isNull(), F.xxhash64(*NODE))
    marked = steps.join(known, NODE, "left").select(
        *steps.columns,
        "heavy_conv",
        F.first(light, ignorenulls=True).over(path.rowsBetween(Window.unboundedPreceding, 0)).alias("subtree"),
        F.lag("heavy_conv").over(path).alias("parent_conv_id"),
    )
    shards = max(1, int(total / max(limit, 1) / 4))
    nodes = marked.filter("heavy_conv is null").groupBy(*NODE).agg(
        *members, *fixed, F.first("parent_conv_id").alias("parent_conv_id"), F.pmod(F.first("subtree"), F.lit(shards)).alias("shard")
    )
    summed = materialize(nodes.groupBy("shard").applyInArrow(sum_shard, SHARD_SCHEMA))

    hanging = summed.filter("top").groupBy(*PARENT).agg(
        F.count("*").alias("n_children"), *[F.sum(c).alias(c) for c in SUMS[1:]]
    )
    above = heavy.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    own = (F.col("n_convs") - 1) * F.col("words")
    trunk = heavy.join(hanging.toDF(*NODE, *SUMS), NODE, "left").join(above, PARENT, "left").select(
        *[c for c in summed.columns if c not in (*SUMS, "top")],
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in SUMS[:2]],
        (F.coalesce("saved_tokens", F.lit(0)) + own).cast("long").alias("saved_tokens"),
    )
    # few rows of each depth, and one depth in memory at a time
    trunk = trunk.repartition(1).sortWithinPartitions(F.desc("depth")).mapInArrow(sum_heavy, trunk.schema)
    ends = steps.filter("left = 1").select(*NODE, "conv_id")
    return PrefixTrie(summed.drop("top").unionByName(trunk).drop(*PARENT), ends)


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])

    def done() -> list[dict]:
        return [] if node is None else [{"a": node[0], "b": node[1], "ends_sha256": digest.hexdigest()}]

    for batch in batches:
        found = []
        for row in batch.to_pylist():
            if node != (row["a"], row["b"]):
                found += done()
                node, digest = (row["a"], row["b"]), hashlib.sha256(row["ids"].encode())
            else:
                digest.update(b"," + row["ids"].encode())
        yield pa.RecordBatch.from_pylist(found, schema)
    yield pa.RecordBatch.from_pylist(done(), schema)


def list_digests(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` of every node at which a conversation ends: the SHA-256 of
    their ids in rising order, joined by commas.

    Ids are joined in stretches first, so that a node at which very many end is
    a few rows by the time it reaches one task."""
    stretch = F.shiftright("conv_id", LISTED_BITS).alias("stretch")
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string"))
    listed = ends.groupBy(*NODE, stretch).agg(F.array_join(ids, ",").alias("ids"))
    return listed.repartition(*NODE).sortWithinPartitions(*NODE, "stretch").mapInArrow(
        _digest_lists, "a long, b long, ends_sha256 string"
    )
