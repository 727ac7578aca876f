"""Sharding on a consistent-hash ring with bounded loads.

Every shard stands at many points of a ring (virtual nodes).  Documents are
hashed by their text into a fixed number of cells, and each cell has a place on
the ring.  A cell goes to the next virtual node clockwise whose shard has room
for it; a full shard is passed over.  No shard gets more than ``1 + slack``
times its even part of all bytes, and since only the overflow of full shards
goes further, most documents keep their shard when shards or documents are
added.

Equal texts share a cell and so a shard.  A text whose copies take up much of a
shard gets a cell of its own.  Only if they are too many for one shard (one text may
fill a third of the table) are they split into parts by document id, which are placed
separately.  All placing works on the table of cells, whose
size does not depend on the data; documents are read once to fill it and then
look up their shard in it.

A null text counts as empty.  Repeated rows go to the same shard unless their
text is split.  On a few documents sizes can only be as even as single documents
allow.  An empty table gives an empty result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

CELLS = 1 << 14
VIRTUAL_NODES = 256
SLACK = 0.001
# A text with more than this part of a shard's bytes or rows gets a cell of its own.
# Its rows are numbered in parts a sixteenth of a shard large.
OWN_CELL_ABOVE = 1 / 8
NUMBERED_PART = 1 / 16
# Bytes that a document takes beside its text.
ROW_BYTES = 8


def document_bytes(text: str) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def _place(*columns: Column) -> Column:
    """A point of the ring."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("ring"), *columns), 1)


def _cell(text: str) -> Column:
    return F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(CELLS)).cast("int")


def _name(text: str) -> Column:
    return F.xxhash64(F.lit("text"), F.coalesce(text, F.lit("")))


def _part(doc_id: str, parts: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit("part"), F.col(doc_id)), parts).cast("int")


def _next_node(cells: DataFrame, nodes: DataFrame) -> DataFrame:
    """``shard`` of the first node clockwise from each cell."""
    onward = Window.orderBy("place", "cell", "part").rowsBetween(0, Window.unboundedFollowing)
    ring = cells.withColumn("node", F.lit(None).cast("int")).unionByName(nodes, allowMissingColumns=True)
    first = F.min(F.when(F.col("node").isNotNull(), F.struct("place", "node"))).over(Window.partitionBy())
    return (
        ring.withColumn("shard", F.coalesce(F.first("node", ignorenulls=True).over(onward), first["node"]))
        .filter(F.col("cell").isNotNull())
        .drop("node")
    )


def place_cells(cells: DataFrame, shards: int, slack: float = SLACK) -> DataFrame:
    """``shard`` for every row of ``cells`` (cell, part, bytes, rows).

    Shards take the largest cells first, so that small ones fill the gaps.  A
    shard that has refused a cell is full and leaves the ring; the cells it
    refused look for the next node among the others."""
    spark = cells.sparkSession
    nodes = spark.range(shards * VIRTUAL_NODES).select(
        F.floor(F.col("id") / VIRTUAL_NODES).cast("int").alias("node"), _place(F.lit("node"), F.col("id")).alias("place")
    )
    waiting = materialize(cells.withColumn("place", _place(F.col("cell"), F.col("part"))))
    even = (waiting.agg(F.sum("bytes")).first()[0] or 0) / shards
    room = {shard: even * (1 + slack) for shard in range(shards)}
    open_shards = set(room)
    placed = None
    filling = Window.partitionBy("shard").orderBy(F.desc("bytes"), "place", "cell", "part")
    # A cell larger than a shard's part gets a shard that is still empty.
    alone = F.row_number().over(filling) == 1
    while True:
        if not open_shards:  # what is left is larger than any gap
            largest, rest = waiting.agg(F.max("bytes"), F.sum("bytes")).first()
            more = max(rest / shards, largest - max(room.values()))
            open_shards, room = set(room), {shard: left + more for shard, left in room.items()}
        left = F.create_map(*[F.lit(x) for shard in sorted(open_shards) for x in (shard, float(room[shard]))])
        offered = _next_node(waiting, nodes.filter(F.col("node").isin(*open_shards)))
        tried = materialize(
            offered.withColumn("taken", (F.sum("bytes").over(filling) <= F.element_at(left, F.col("shard"))) | alone)
        )
        sums = tried.groupBy("shard", "taken").agg(F.sum("bytes").alias("bytes")).collect()
        for shard, taken, size in sums:
            if taken:
                room[shard] -= size
            else:
                open_shards.discard(shard)
        took = tried.filter("taken").drop("taken")
        placed = took if placed is None else placed.unionByName(took)
        if all(taken for _, taken, _ in sums):
            return materialize(placed.drop("place"))
        waiting, alone = tried.filter("not taken").drop("taken", "shard"), F.lit(False)


def assign_shards(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text", slack: float = SLACK) -> DataFrame:
    """All columns of ``docs`` with ``shard`` (0 to ``shards - 1``), and
    ``_cell``, ``_part`` and ``_first_slot`` for :func:`number_slots`.  An input
    column named ``shard`` is replaced."""
    sized = docs.select(F.col(doc_id).alias("id"), _cell(text).alias("cell"), _name(text).alias("name"), document_bytes(text).alias("bytes"))
    sized = materialize(sized)
    sums = [F.sum("bytes").alias("bytes"), F.count("*").alias("rows")]
    by_cell = materialize(sized.groupBy("cell").agg(*sums))
    total = by_cell.agg(F.sum("bytes"), F.sum("rows")).first()
    filled = [F.col(c) / F.lit((n or 1) / shards) for c, n in zip(("bytes", "rows"), total)]
    most = F.greatest(*filled)
    # Few cells can be so full, and few texts.
    full = F.broadcast(by_cell.filter(most > OWN_CELL_ABOVE).select("cell"))
    large = sized.join(full, "cell", "left_semi").groupBy("name").agg(*sums).filter(most > OWN_CELL_ABOVE)
    number = (F.row_number().over(Window.orderBy("name")) + CELLS - 1).cast("int")
    parts = F.ceil(most / NUMBERED_PART).cast("int")
    large = F.broadcast(materialize(large.select("name", number.alias("own"), parts.alias("parts"), (filled[0] > 1).alias("split"))))
    cells = sized.join(large, "name", "left").withColumns(
        {"cell": F.coalesce("own", "cell"), "part": _part("id", F.coalesce("parts", F.lit(1))), "split": F.coalesce("split", F.lit(False))}
    )
    cells = materialize(cells.groupBy("cell", "part", "split").agg(*sums))
    # All parts of a text go to one shard, unless they don't fit.
    together = F.when(F.col("split"), F.col("part")).otherwise(0)
    units = cells.withColumn("unit", together).groupBy("cell", "unit").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))
    placed = place_cells(units.withColumnRenamed("unit", "part"), shards, slack).select("cell", F.col("part").alias("unit"), "shard")
    placed = cells.withColumn("unit", together).join(F.broadcast(placed), ["cell", "unit"])
    before = Window.partitionBy("shard").orderBy("cell", "part").rowsBetween(Window.unboundedPreceding, -1)
    slots = placed.withColumn("first_slot", F.coalesce(F.sum("rows").over(before), F.lit(0)))
    lookup = slots.select(
        F.col("cell").alias("_cell"), F.col("part").alias("_part"), "shard", F.col("first_slot").alias("_first_slot")
    )
    return (
        docs.drop("shard", "_cell", "_part", "_first_slot")
        .withColumn("_name", _name(text))
        .join(large.select(F.col("name").alias("_name"), F.col("own").alias("_own"), F.col("parts").alias("_parts")), "_name", "left")
        .withColumns({"_cell": F.coalesce("_own", _cell(text)), "_part": _part(doc_id, F.coalesce("_parts", F.lit(1)))})
        .join(F.broadcast(lookup), ["_cell", "_part"])
        .drop("_name", "_own", "_parts")
    )


def number_slots(assigned: DataFrame, order: list[str]) -> DataFrame:
    """Add ``slot``, numbering the rows of each shard from 0 without gaps.

    Cells are numbered one by one, so no task sorts a whole shard."""
    within = Window.partitionBy("_cell", "_part").orderBy(*order)
    slot = (F.col("_first_slot") + F.row_number().over(within) - 1).cast("long")
    return assigned.withColumn("slot", slot).drop("_cell", "_part", "_first_slot")
