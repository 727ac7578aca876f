"""Benchmark decontamination: find passages of test items in documents.

Every run of ``WINDOW`` words of a test item (or the whole item, if it is
shorter) is a search pattern.  Patterns are looked up by Wu-Manber search over
words: a shift table keyed by pairs of adjacent words says how far the search
may jump, patterns are kept in buckets by their last pair, and a direct
comparison confirms each occurrence.  Most pairs of words stand in no pattern,
so the search looks at about one position in twelve.

Rows with a null text have no words.  Items without an id still mark words but
are not named in ``items``.  Repeated items, items with equal passages and
repeated documents are all reported in full.  With no items nothing is hit."""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from quarry.llm.texts import map_texts
from quarry.session import materialize

WINDOW = 13
# Test items are searched for in blocks of about this much text, which take half
# a gigabyte in a task.  Each further block takes a further pass over the
# documents, of which only passages found are written.
BLOCK_BYTES = 4 << 20

# A-Z become a-z; every other ASCII character except digits and letters
# separates words; characters beyond ASCII belong to words.
FOLD = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 0x20
    for c in range(256)
)

RESULTS = StructType(
    [
        StructField("n_words", LongType()),
        StructField("spans", ArrayType(ArrayType(LongType()))),
        StructField("items", ArrayType(StringType())),
    ]
)


def split_words(text: bytes) -> list[bytes]:
    return text.translate(FOLD).split()


class WordSearch:
    """Wu-Manber search for patterns of equal length in a list of words."""

    def __init__(self, patterns: dict[tuple[bytes, ...], set[str]]):
        self.length = len(next(iter(patterns)))
        self.block = min(2, self.length)
        self.jump = self.length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], list] = defaultdict(list)
        for pattern, owners in patterns.items():
            for end in range(self.block, self.length + 1):
                pair = pattern[end - self.block : end]
                self.shift[pair] = min(self.shift.get(pair, self.jump), self.length - end)
            self.buckets[pattern[-self.block :]].append((list(pattern), owners))

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        shift, jump, length, block = self.shift.get, self.jump, self.length, self.block
        end, n = length, len(words)
        while end <= n:
            pair = tuple(words[end - block : end])
            step = shift(pair, jump)
            if not step:
                for pattern, owners in self.buckets[pair]:
                    if words[end - length : end] == pattern:
                        yield end - length, owners
                step = 1
            end += step


def searches(items: list[tuple[str | None, str | None]], window: int) -> list[WordSearch]:
    """One search for each pattern length."""
    patterns: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        found = split_words((text or "").encode())
        for start in range(max(1, len(found) - window + 1) if found else 0):
            pattern = tuple(found[start : start + window])
            patterns[len(pattern)][pattern] |= {item} - {None}
    return [WordSearch(dict(same)) for same in patterns.values()]


def joined(marked: list[tuple[int, int]]) -> list[list[int]]:
    """Overlapping and adjacent spans made one."""
    out: list[list[int]] = []
    for start, end in sorted(marked):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


@functools.lru_cache(maxsize=1)
def _prepared(items: Broadcast, window: int) -> list[WordSearch]:
    """Built once in each Python worker, which works on one task after another."""
    return searches(items.value, window)


def _scorer(items: Broadcast, window: int, text: str, again: bool) -> Callable:
    search = _prepared(items, window)

    def score(batch: pa.RecordBatch) -> list:
        counts, spans, owners = [], [], []
        old = batch.column("_found").to_pylist() if again else [None] * len(batch)
        for body, before in zip(batch.column(text).cast(pa.binary()), old):
            found = split_words(body.as_py() or b"")
            marked = [tuple(x) for x in before["spans"]] if before else []
            named = set(before["items"]) if before else set()
            for one in search:
                for start, ids in one.occurrences(found):
                    marked.append((start, start + one.length))
                    named |= ids
            counts.append(len(found))
            spans.append(joined(marked))
            owners.append(sorted(named))
        return [
            pa.array(counts, pa.int64()),
            pa.array(spans, pa.list_(pa.list_(pa.int64()))),
            pa.array(owners, pa.list_(pa.string())),
        ]

    return score


def item_blocks(items: DataFrame, item_id: str, text: str, limit: int) -> Iterator[list]:
    block, size = [], 0
    for item, body in items.select(F.col(item_id).cast("string"), text).toLocalIterator():
        block.append((item, body))
        size += len(body or "")
        if size >= limit:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    keep: list[str],
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Columns ``keep`` of every document, with ``n_words``, ``spans`` (disjoint
    ``[first word, end)`` pairs covered by passages of test items) and ``items``
    (sorted ids, as text, of the items they come from)."""
    blocks = item_blocks(items, item_id, item_text, block_bytes)
    found, pending, earlier = docs, next(blocks, []), []

    def search(rows: DataFrame, block: list, columns: list[str], again: bool) -> DataFrame:
        held = docs.sparkSession.sparkContext.broadcast(block)
        return map_texts(rows, text, columns, RESULTS, functools.partial(_scorer, held, window, text, again))

    for following in blocks:
        hits = search(docs.withColumn("_digest", F.sha2(text, 256)), pending, ["_digest"], False)
        earlier.append(materialize(hits.filter(F.size("spans") > 0).dropDuplicates(["_digest"])))
        pending = following
    if earlier:
        merged = [F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items")]
        hits = functools.reduce(DataFrame.union, earlier).groupBy("_digest").agg(*merged)
        hits = hits.select("_digest", F.struct("spans", "items").alias("_found"))
        found = docs.withColumn("_digest", F.sha2(text, 256)).join(hits, "_digest", "left")
    columns = list(dict.fromkeys([*keep, *(["_found"] if earlier else [])]))
    found = search(found, pending, columns, bool(earlier))
    return found.select(*[c for c in keep if c not in RESULTS.names], *RESULTS.names)


def hit_words(spans: Column | str = "spans") -> Column:
    """Number of words in disjoint spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, x: total + x[1] - x[0])


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least one word in twenty, and at least one, comes from a test item."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
