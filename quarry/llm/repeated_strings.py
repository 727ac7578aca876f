"""Removal of byte strings that occur more than once.

A byte goes if it lies in a string of ``WINDOW`` bytes that also starts anywhere
else, in the same document or another.  All occurrences go.

1. Anchors.  Every window is filed under its anchor, the 24-byte string in it
   with the smallest hash; equal windows have equal anchors.  Adjacent windows
   with one anchor make a passage.  Most passages have an anchor of their own and
   need no further look, and those with a twin are repeated as a whole.
   Passages that differ from all others of their anchor within 88 bytes on both
   sides of it have no window in common with any.
2. Merging.  One copy of each remaining passage goes to a task with all others of
   the same anchor.  There the passages form two shards.  Each shard's suffixes
   are sorted once and give its Burrows-Wheeler transform.  The two transforms
   are merged by refining their interleaving: each round makes it right by up to
   32 more bytes, and the blocks of the merged order hold the suffixes
   with a common prefix of that length.  Blocks of two or more at ``WINDOW``
   bytes are the repeated strings.  No suffixes are sorted again.
3. The covered bytes are cut out.

Passages are compared by 64-bit fingerprints, windows by their bytes.  Long lists
of passages with one anchor are dealt over several tasks, where any two still
meet.  Null texts are empty.  Ids are taken as unique; rows without an id count as
one document."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import pieces
from quarry.llm.repeated_passages import NO_ID, covered
from quarry.llm.texts import BYTE_CODES, slices, spans, utf8
from quarry.session import stored

WINDOW = 200
ANCHOR = 24
# Bytes of passages merged in one task at once.
MERGE_BYTES = 1 << 20
# Spark tasks for merging, at most.
MERGE_TASKS = 2000
# Bytes of passages sorted together, unless one anchor has more.
SORTED_BYTES = 30_000

PASSAGES = "code long, body long, before short, after short, id long, start int, length int"


def passages(batches):
    """Runs of windows with one anchor: ``length`` windows from ``start``."""
    reach = WINDOW - ANCHOR + 1
    for batch in batches:
        for part in slices(batch, "text"):
            data, offsets = utf8(part.column("text"))
            if len(data) < WINDOW:
                continue
            codes = BYTE_CODES[data]
            begin = np.arange(len(data) - ANCHOR + 1)
            place = np.uint64((1 << len(data).bit_length()) - 1)
            # Hash and place in one number; smallest over each window from the
            # smallest up to and from the borders of equal blocks.
            mark = spans(codes, begin, begin + ANCHOR) & ~place | begin.astype(np.uint64)
            rows = np.full(-(-len(mark) // reach) * reach, np.iinfo(np.uint64).max, np.uint64)
            rows[: len(mark)] = mark
            rows = rows.reshape(-1, reach)
            ahead = np.minimum.accumulate(rows, 1).ravel()
            behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
            least = np.minimum(behind[: len(data) - WINDOW + 1], ahead[reach - 1 : len(data) - WINDOW + reach])
            owner = np.repeat(np.arange(len(part)), np.diff(offsets))
            start = np.flatnonzero(np.arange(len(least)) + WINDOW <= offsets[owner[: len(least)] + 1])
            anchor = (least[start] & place).astype(np.int64)
            new = np.ones(len(start), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)
            heads = np.flatnonzero(new)
            length = np.diff(np.r_[heads, len(start)])
            first, anchor = start[heads], anchor[heads]
            end = first + length + WINDOW - 1
            # A window reaches this far from its anchor on one side at least.
            far = (WINDOW - ANCHOR) // 2
            before, after = np.maximum(anchor - far, first), np.minimum(anchor + ANCHOR + far, end)
            begins, stops = np.r_[anchor, first, before, anchor], np.r_[anchor + ANCHOR, end, anchor + ANCHOR, after]
            code, body, left, right = np.split(spans(codes, begins, stops).view(np.int64), 4)
            found = (
                code,
                body,
                pa.array(left.astype(np.int16), mask=anchor - before < far),
                pa.array(right.astype(np.int16), mask=after - anchor - ANCHOR < far),
                part.column("id").to_numpy()[owner[first]],
                (first - offsets[owner[first]]).astype(np.int32),
                length.astype(np.int32),
            )
            columns = [x if isinstance(x, pa.Array) else pa.array(x) for x in found]
            yield pa.RecordBatch.from_arrays(columns, ["code", "body", "before", "after", "id", "start", "length"])


def bodies(batches):
    """The bytes of the passages listed for each text."""
    for batch in batches:
        for text, listed in zip(batch.column("text").cast(pa.binary()), batch.column("runs")):
            text, listed = text.as_py() or b"", listed.as_py()
            cut_out = [text[r["start"] : r["start"] + r["length"] + WINDOW - 1] for r in listed]
            columns = [pa.array([r["code"] for r in listed], pa.int64()), pa.array([r["body"] for r in listed], pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(cut_out, pa.binary())], ["code", "body", "bytes"])


def transform(strings: list[bytes], shard: int) -> tuple[np.ndarray, np.ndarray]:
    """The text of the strings as symbols, and its sorted suffixes.

    The end of a string has the number of its shard as symbol and is smaller
    than any byte; ends are in the order of their strings."""
    text = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8).astype(np.uint64) + np.uint64(2)
    ends = np.cumsum([len(s) + 1 for s in strings]) - 1
    text[ends] = shard
    n = len(text)
    rank = text.astype(np.int64) + len(strings)
    rank[ends] = np.arange(len(strings))
    reach = 1
    while True:
        follows = np.zeros(n, np.int64)
        follows[:-reach] = rank[reach:] + 1
        key = rank * (n + len(strings) + 300) + follows
        order = np.argsort(key)
        new = np.ones(n, bool)
        new[1:] = key[order][1:] != key[order][:-1]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new) - 1
        reach *= 2
        if new.all():
            return text, order


def joined(symbols: list[np.ndarray], ended: list[np.ndarray], count: int, apart: int, bits: int) -> tuple:
    """Number the strings of ``count`` symbols up to each position of both
    shards, in sorted order, with ``apart`` positions from symbol to symbol.

    Nothing counts after the end of a string.  Returns the numbers, where a
    string ended, and how many different ones there are."""
    found, stopped = [], []
    for symbol, end in zip(symbols, ended):
        code, inside = np.zeros(len(symbol), np.uint64), np.ones(len(symbol), bool)
        for back in range((count - 1) * apart, -1, -apart):
            code = code << np.uint64(bits) | np.roll(symbol, back) * inside
            inside &= ~np.roll(end, back)
        found.append(code)
        stopped.append(~inside)
    kinds, number = np.unique(np.concatenate(found), return_inverse=True)
    return np.split(number.astype(np.uint64), [len(symbols[0])]), stopped, len(kinds)


def refinements(texts: list[np.ndarray], depth: int) -> list[tuple]:
    """What each round sorts by: 8 bytes, then 32 a round, or fewer where they
    have too many kinds for 16 bits.  The rounds have ``depth`` bytes in all."""
    last = [np.roll(text, 1) for text in texts]
    # UTF-8 has no byte above 0xF4, so a symbol takes eight bits.
    ends = [symbol < 2 for symbol in last]
    eight = joined(last, ends, 8, 1, 8)
    if eight[2] > 1 << 16:
        return [joined(last, ends, 2, 1, 8)] * (depth // 2)
    many = joined(eight[0], eight[1], 4, 8, 16)
    if many[2] > 1 << 16:
        return [eight] * (depth // 8)
    return [eight] * (depth % 32 // 8) + [many] * (depth // 32)


def merge(shards: list[tuple[np.ndarray, np.ndarray]], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave two transforms by the first ``depth`` symbols, several a round.

    Returns the shard of every suffix in merged order, and its block; suffixes
    of a block have their first ``depth`` symbols in common."""
    orders = [order for _, order in shards]
    from_two = np.repeat([False, True], [len(order) for order in orders])
    block = np.zeros(len(from_two), np.int32)
    symbols = np.empty(len(from_two), np.uint16)
    ended = np.empty(len(from_two), bool)
    for numbers, stopped, _ in refinements([text for text, _ in shards], depth):
        for mine, order, number, stop in zip((~from_two, from_two), orders, numbers, stopped):
            symbols[mine], ended[mine] = number[order], stop[order]
        order = np.argsort(symbols, kind="stable")
        from_two, symbols, block = from_two[order], symbols[order], block[order]
        new = np.ones(len(order) + 1, bool)
        new[1:-1] = (symbols[1:] != symbols[:-1]) | (block[1:] != block[:-1])
        # Suffixes that end here are each for itself.
        new[:-1] |= ended[order]
        new[1:] |= ended[order]
        block = np.cumsum(new[:-1], dtype=np.int32)
    return from_two, block


def repeated(table: pa.Table) -> pa.Table:
    """Runs of windows of each passage that another passage has too.

    Passages with different anchors have no window in common, so a few anchors
    at a time are merged."""
    table = table.sort_by("code")
    code = table.column("code").to_numpy()
    total = np.cumsum(pc.binary_length(table.column("bytes")).to_numpy() + 1)
    borders = np.r_[np.flatnonzero(code[1:] != code[:-1]) + 1, len(code)]
    found, first = [], 0
    while first < len(code):
        limit = (total[first - 1] if first else 0) + SORTED_BYTES
        fitting = borders[(borders > first) & (total[borders - 1] <= limit)]
        last = int(fitting[-1] if len(fitting) else borders[borders > first][0])
        found.append(repeated_in(table.slice(first, last - first)))
        first = last
    return pa.concat_tables(found)


def repeated_in(table: pa.Table) -> pa.Table:
    strings = table.column("bytes").to_pylist()
    half = (len(strings) + 1) // 2
    parts = [strings[:half], strings[half:] or [b""]]
    shards = [transform(part, shard) for shard, part in enumerate(parts)]
    from_two, block = merge(shards, WINDOW)
    many = np.bincount(block)[block] > 1
    size = len(shards[0][0])
    twice = np.zeros(len(block), bool)
    twice[shards[0][1][many[~from_two]]] = True
    twice[size + shards[1][1][many[from_two]]] = True
    first = np.r_[0, np.cumsum([len(s) + 1 for part in parts for s in part])]
    edges = np.flatnonzero(np.diff(np.r_[False, twice, False].astype(np.int8)))
    begin, end = edges[::2], edges[1::2]
    owner = np.searchsorted(first, begin, "right") - 1
    found = {
        "code": table.column("code").to_numpy()[owner],
        "body": table.column("body").to_numpy()[owner],
        "skip": (begin - first[owner]).astype(np.int32),
        "length": (end - begin).astype(np.int32),
    }
    return pa.table(found)


def cut(batches):
    for batch in batches:
        for part in slices(batch, "text"):
            data, offsets = utf8(part.column("text"))
            gone = covered(offsets, part.column("runs"), 0, WINDOW - 1)
            total = np.r_[0, np.cumsum(gone)]
            begins = gone & ~np.r_[False, gone[:-1]]
            begins[offsets[:-1][np.diff(offsets) > 0]] |= gone[offsets[:-1][np.diff(offsets) > 0]]
            runs = np.r_[0, np.cumsum(begins)]
            kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
            columns = [np.diff(offsets), np.diff(total[offsets]), np.diff(runs[offsets])]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), *map(pa.array, columns), pa.array(kept, pa.binary())],
                ["id", "n_bytes", "n_removed", "n_spans", "kept"],
            )


def remove_repeated_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and
    the ``kept`` bytes of every row of ``docs``."""
    texts = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text).alias("text"))
    # The passages are read again at the end; finding them costs more than keeping them.
    filed = stored(texts.mapInArrow(passages, PASSAGES))
    # Any copy will do as the example; single numbers are aggregated by hash.
    example = [F.min("id").alias("id"), F.min_by("start", "id").alias("start")]
    example += [F.min(c).alias(c) for c in ("length", "before", "after")]
    kinds = stored(filed.groupBy("code", "body").agg(F.count("*").alias("n"), *example))
    shared = kinds.groupBy("code").agg(F.count("*").alias("kinds"), F.sum("n").alias("total")).filter("total > 1")
    kinds = stored(kinds.join(shared, "code").drop("total"))

    near = kinds.filter("kinds > 1")
    for side in ("before", "after"):
        near = near.join(near.groupBy("code", side).agg(F.count("*").alias(f"same_{side}")), ["code", side], "left")
    near = near.filter("same_before > 1 or same_after > 1")
    listed = near.groupBy("id").agg(F.collect_list(F.struct("code", "body", "start", "length")).alias("runs"))
    held = texts.join(listed, "id").select("text", "runs").mapInArrow(bodies, "code long, body long, bytes binary")
    dealt = stored(pieces(held, "code", "body", F.octet_length("bytes"), MERGE_BYTES))
    total = dealt.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    tasks = total // MERGE_BYTES + 1
    task = F.pmod(F.xxhash64("code", "piece"), F.lit(tasks)).alias("task")
    # Merging takes long for few bytes, so the tasks are not put together by their size.
    merged = dealt.select("code", "body", "bytes", task).repartition(min(tasks, MERGE_TASKS), "task").groupBy("task")
    partly = merged.applyInArrow(
        lambda table: repeated(table.select(["code", "body", "bytes"])), "code long, body long, skip int, length int"
    )
    whole = kinds.filter("n > 1").select("code", "body", F.lit(0).alias("skip"), "length")
    answers = stored(whole.union(partly.join(kinds.filter("n = 1"), ["code", "body"], "left_semi")))

    runs = filed.select("code", "body", "id", "start").join(answers, ["code", "body"])
    runs = runs.groupBy("id").agg(F.collect_list(F.struct((F.col("start") + F.col("skip")).alias("start"), "length")).alias("runs"))
    none = F.array().cast("array<struct<start:int,length:int>>")
    marked = texts.join(runs, "id", "left").select("id", "text", F.coalesce("runs", none).alias("runs"))
    schema = "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return marked.mapInArrow(cut, schema).withColumn("id", F.nullif("id", F.lit(NO_ID)))
