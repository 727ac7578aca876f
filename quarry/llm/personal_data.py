"""E-mail addresses, IP addresses, card numbers and phone numbers in texts.

Strict rules find what is written in the usual way; what they find always counts.
People also write ``jo [at] example.com`` or leave out the ``+`` of a phone number.
Loose patterns propose such spans, which may overlap and are mostly something else.
Boosted trees judge them by their format and by the words before them, and a span is
added if its score passes the threshold of its kind and nothing better overlaps it.

The trees need no labelled texts.  What the rules find in a sample of the texts is
rewritten in the looser ways and put back into its place; numbers that only look
alike, and whatever else the patterns propose, are the counterexamples.  A third of
the examples is kept for the thresholds: each is the lowest score above which nearly
all proposals are right.  A kind of which the sample has too few gets none, and only
the rules find it.

Positions count characters.  A null text counts as empty.  Whole texts are searched,
in time that grows with their length."""

from __future__ import annotations

import bisect
import math
import random
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from quarry.llm.texts import map_texts

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(len(KINDS))

# Texts in the sample, about, and characters taken from both sides of a find.
SAMPLE = 8000
CONTEXT = 50
# Share of right ones among the proposals above a threshold, and how many it takes.
PRECISION = 0.98
LEAST_EXAMPLES = 30

NAME = r"[A-Za-z0-9-]"
DOMAIN = re.compile(rf"{NAME}+(?:\.{NAME}+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOTTED = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]+)")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
DIALLED = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# What the loose patterns look for.
AT = re.compile(r" ?(?:\[at\]|\(at\)|@|＠) ?| at ")
LOOSE_DOMAIN = re.compile(rf"{NAME}{{1,63}}(?:(?:\.| ?\[dot\] ?| ?\(dot\) ?| dot ){NAME}{{1,63}}){{1,4}}")
LOOSE_DOTTED = re.compile(r"(?<![\w.])[0-9]{1,3}(?:(?:\.| ?\[\.\] ?| ?\(\.\) ?| \. | dot )[0-9]{1,3}){3}(?!\w)")
NUMBERS = re.compile(r"(?<!\w)[+(]?[0-9](?:[ ().,/_-]{0,3}[0-9])+(?!\w)")
WIDE_GAP = re.compile(r"[ ,/]{2,}|, ?")
WORD = re.compile(r"[^\W\d_]+")

Span = tuple[int, int, int]  # start, number of the kind, end
SPANS = "array<struct<start:long,end:long,kind:string,score:double,by_rule:boolean>>"
WINDOWS = "array<struct<kind:int,before:string,body:string,after:string>>"


def passes_luhn(digits: str) -> bool:
    doubled = sum(int("0246813579"[int(d)]) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def only_digits(text: str) -> str:
    return "".join(re.findall("[0-9]+", text))


def _addresses(text: str) -> Iterator[Span]:
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            yield start, EMAIL, last
        at = text.find("@", max(last, at + 1))


def rule_spans(text: str) -> list[Span]:
    """What is certainly personal data, by position and kind.  A match that fails
    its test is dropped, and the search goes on behind it."""
    found = list(_addresses(text))
    for m in DOTTED.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m.groups()):
            found.append((m.start(), IP, m.end()))
    for m in DIGITS.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), CARD, m.end()))
    for m in DIALLED.finditer(text):
        if 9 <= len(only_digits(m[0])) <= 15:
            found.append((m.start(), PHONE, m.end()))
    return sorted(found)


def proposals(text: str) -> Iterator[Span]:
    """What could be personal data; spans may overlap."""
    for m in AT.finditer(text):
        start = m.start()
        while start > max(0, m.start() - 64) and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start() and (domain := LOOSE_DOMAIN.match(text, m.end())):
            yield start, EMAIL, domain.end()
    for m in LOOSE_DOTTED.finditer(text):
        yield m.start(), IP, m.end()
    for m in NUMBERS.finditer(text):
        cuts = [0, *(x for gap in WIDE_GAP.finditer(m[0]) for x in gap.span()), len(m[0])]
        parts = [(0, len(m[0])), *zip(cuts[::2], cuts[1::2])] if len(cuts) > 2 else [(0, len(m[0]))]
        for start, end in parts:
            n = len(only_digits(m[0][start:end])) if end - start <= 60 else 0
            if 12 <= n <= 19:
                yield m.start() + start, CARD, m.start() + end
            if 8 <= n <= 15:
                yield m.start() + start, PHONE, m.start() + end


def _beside(text: str, at: int) -> int:
    """0 for a blank or the text's edge, 1 a letter, 2 a digit, 3 other signs."""
    c = text[at] if 0 <= at < len(text) else " "
    return 0 if c.isspace() else 1 if c.isalpha() else 2 if c.isdigit() else 3


def words_before(text: str, start: int) -> list[str]:
    return [w.lower() for w in WORD.findall(text[max(0, start - 25) : start])[-2:]]


def features(text: str, span: Span, cues: dict[str, float]) -> list[float]:
    start, kind, end = span
    body = text[start:end]
    groups = re.findall("[0-9]+", body)
    digits = "".join(groups)
    sizes = [len(g) for g in groups] or [0]
    return [
        kind, len(body), len(digits), len(groups), max(sizes), min(sizes), sizes[0], sizes[-1],
        *(body.count(c) for c in " -.,/_()["),
        body.startswith("+"), body.startswith("00"), body.startswith("0"),
        bool(digits) and passes_luhn(digits),
        all(len(g) <= 3 and int(g) <= 255 for g in groups),
        len(re.split(r"[^A-Za-z0-9]+", body)[-1]), "dot" in body, " at " in body,
        _beside(text, start - 1), _beside(text, end),
        sum(cues.get(w, 0.0) for w in words_before(text, start)),
    ]


class BoostedTrees:
    """Gradient boosting for two classes.  All nodes of a level of a tree ask the
    same question, so the answers are the number of a leaf."""

    CUTS = 32

    def __init__(self, rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2):
        cuts = np.full((rows.shape[1], self.CUTS), np.inf)
        for cut, column in zip(cuts, rows.T):
            values = np.unique(np.quantile(column, np.linspace(0, 1, self.CUTS), method="lower"))
            cut[: len(values)] = values
        codes = [np.searchsorted(cut, column) for cut, column in zip(cuts, rows.T)]
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        self.start, self.trees = math.log(share / (1 - share)), []
        score = np.full(len(rows), self.start)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-score))
            slope, bend, leaf, questions = labels - p, p * (1 - p), np.zeros(len(rows), np.int64), []
            for _ in range(depth):
                gains = np.array([self._gains(leaf, code, slope, bend) for code in codes])
                feature, at = np.unravel_index(gains.argmax(), gains.shape)
                questions.append((int(feature), cuts[feature, at]))
                leaf = 2 * leaf + (codes[feature] > at)
            values = rate * np.bincount(leaf, slope, 1 << depth) / (np.bincount(leaf, bend, 1 << depth) + 1)
            self.trees.append((questions, values))
            score += values[leaf]

    def _gains(self, leaf: np.ndarray, code: np.ndarray, slope: np.ndarray, bend: np.ndarray) -> np.ndarray:
        """What is gained if all leaves are split behind each of the cuts."""
        width = self.CUTS + 1
        slopes, bends = (
            np.bincount(leaf * width + code, x, (int(leaf.max()) + 1) * width).reshape(-1, width).cumsum(1) for x in (slope, bend)
        )
        left = slopes[:, :-1] ** 2 / (bends[:, :-1] + 1)
        right = (slopes[:, -1:] - slopes[:, :-1]) ** 2 / (bends[:, -1:] - bends[:, :-1] + 1)
        return (left + right).sum(0)

    def score(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.start)
        for questions, values in self.trees:
            leaf = np.zeros(len(rows), np.int64)
            for feature, cut in questions:
                leaf = 2 * leaf + (rows[:, feature] > cut)
            total += values[leaf]
        return 1 / (1 + np.exp(-total))


def rewritten(kind: int, body: str, rng: random.Random) -> str:
    """A find of the rules, written as people also write it."""
    digits = only_digits(body)
    if kind == EMAIL:
        name, domain = body.split("@")
        dot = rng.choice([".", ".", " dot ", "[dot]", " (dot) "])
        return name + rng.choice([" at ", " [at] ", "(at)", "[at]", " @ "]) + domain.replace(".", dot)
    if kind == IP:
        return body.replace(".", rng.choice(["[.]", "(.)", " dot ", " . "]))
    if kind == CARD:
        return rng.choice([".", "_", "/", " - "]).join(digits[i : i + 4] for i in range(0, len(digits), 4))
    area, first, last = digits[-10:-7], digits[-7:-4], digits[-4:]
    before = rng.choice(["00" + digits[:-10] + " " if digits[:-10] else "", ""])
    return before + rng.choice([f"({area}) {first}-{last}", f"{area}-{first}-{last}", f"{area}.{first}.{last}", f"{area} {first} {last}"])


def look_alike(rng: random.Random) -> str:
    """Something with numbers or an "at" that is nobody's data."""
    n = [rng.randint(1, 999) for _ in range(5)]
    year, month, day = rng.randint(1900, 2040), rng.randint(1, 12), rng.randint(1, 28)
    long = str(rng.randrange(10**14, 10**16))
    return rng.choice(
        [
            f"{year}-{month:02}-{day:02} {month:02}:{day:02}:{n[0] % 60:02}", f"{day:02}.{month:02}.{year}", f"{day:02}/{month:02}/{year}",
            f"{year}-{year + 5}, {year + 7}-{year + 9}", f"{n[0]},{n[1]:03},{n[2]:03}.00", f"{n[0]}.{n[1]:03}.{n[2]:03},50",
            f"{n[0]} {n[1]:03} {n[2]:03}", f"{n[0]}, {n[1]}, {n[2]}, {n[3]}", f"0.{long}", f"{n[0]}.{n[1]}.{n[2] + 256}.{n[3]}",
            f"978-{n[0] % 10}-{n[1]:03}-{n[2]:05}-{n[3] % 10}", f"{long[:8]}-{n[4]}", long if not passes_luhn(long) else long[:-1] + str((int(long[-1]) + 1) % 10),
            f"{n[0]}:{n[1]}:{n[2]}:{n[3]}", f"at {n[0] % 24}.{n[1] % 60:02}. Then", "look at home.There", f"page at site.{n[0]}",
        ]
    )


def around(text: str, start: int, end: int) -> dict[str, str]:
    """Whole words on both sides of a place."""
    before, after = text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
    if start > CONTEXT:
        before = before[before.find(" ") + 1 :]
    if end + CONTEXT < len(text):
        after = after[: after.rfind(" ") + 1]
    return {"before": before, "after": after}


def windows(text: str) -> list[dict]:
    """The first find of every kind with the text around it, and a piece of text
    without a find as a place for what only looks alike."""
    found, out = rule_spans(text), []
    for kind in range(len(KINDS)):
        for start, _, end in [s for s in found if s[1] == kind and s[2] - s[0] < 80][:1]:
            out.append({"kind": kind, "body": text[start:end], **around(text, start, end)})
    free = text[: found[0][0]] if found else text
    middle = free.find(" ", len(free) // 2) + 1
    return [*out, {"kind": -1, "body": "", **around(free, middle, middle)}]


class Model:
    """Trees, the weight of words before a span, and a threshold for each kind."""

    def __init__(self, sample: list[tuple]):
        rng = random.Random(0)
        texts = []  # text, the right span or None
        for kind, before, body, after in sorted(sample):
            if kind < 0:
                texts.append((f"{before} {look_alike(rng)} {after}", None))
                texts.append((f"{before}{after}", None))
                continue
            for written in (body, rewritten(kind, body, rng)):
                texts.append((before + written + after, (len(before), kind, len(before) + len(written))))
        self.cues = self._weigh_words(texts)
        rows, labels, kinds, kept = [], [], [], []
        for number, (text, right) in enumerate(texts):
            start, _, end = right or (0, 0, 0)
            beside = [(a, b) for a, _, b in rule_spans(text) if b <= start or a >= end]
            for span in proposals(text):
                if _overlaps(beside, span):  # personal data too, so no counterexample
                    continue
                rows.append(features(text, span, self.cues))
                labels.append(span == right)
                kinds.append(span[1])
                kept.append(number // 2 % 3 == 0)
        self.thresholds, self.trees = np.full(len(KINDS), np.inf), None
        rows, labels, kinds, kept = np.array(rows, float), np.array(labels, float), np.array(kinds), np.array(kept, bool)
        if labels.sum() < LEAST_EXAMPLES:
            return
        self.trees = BoostedTrees(rows[~kept], labels[~kept])
        for kind in range(len(KINDS)):
            here = kept & (kinds == kind)
            self.thresholds[kind] = self._threshold(self.trees.score(rows[here]), labels[here])

    @staticmethod
    def _weigh_words(texts: list[tuple]) -> dict[str, float]:
        counts: dict[bool, Counter] = {True: Counter(), False: Counter()}
        for text, right in texts:
            for start in [right[0]] if right else [s[0] for s in proposals(text)]:
                counts[bool(right)].update(set(words_before(text, start)))
        often = {w for c in counts.values() for w, n in c.items() if n >= 5}
        sums = {right: sum(c.values()) + 1 for right, c in counts.items()}
        return {w: math.log((counts[True][w] + 1) / sums[True]) - math.log((counts[False][w] + 1) / sums[False]) for w in often}

    @staticmethod
    def _threshold(scores: np.ndarray, labels: np.ndarray) -> float:
        """The lowest score at and above which proposals are right often enough."""
        order = np.argsort(-scores, kind="stable")
        right, n = np.cumsum(labels[order]), np.arange(1, len(order) + 1)
        last = np.r_[np.diff(scores[order]) != 0, True][: len(order)]  # of equal scores
        good = np.flatnonzero(last & (right >= PRECISION * n) & (right >= LEAST_EXAMPLES))
        return max(0.5, float(scores[order][good[-1]])) if len(good) else np.inf

    def find(self, texts: list[str]) -> list[list[dict]]:
        """The finds of the rules in each text, and what the trees add."""
        ruled, asked, rows = [rule_spans(text) for text in texts], [], []
        if self.trees:
            for number, text in enumerate(texts):
                taken = sorted((start, end) for start, _, end in ruled[number])
                for span in set(proposals(text)):
                    if math.isfinite(self.thresholds[span[1]]) and not _overlaps(taken, span):
                        asked.append((number, span))
                        rows.append(features(text, span, self.cues))
        added: list[list[tuple]] = [[] for _ in texts]
        if asked:
            scores = self.trees.score(np.array(rows, float))
            passed = scores >= self.thresholds[[span[1] for _, span in asked]]
            for (number, span), score in zip([a for a, p in zip(asked, passed) if p], scores[passed].tolist()):
                added[number].append((score, span))
        return [_in_order(rules, _best(more)) for rules, more in zip(ruled, added)]


def _overlaps(taken: list[tuple[int, int]], span: Span) -> bool:
    """Whether the span overlaps one of the sorted ranges."""
    at = bisect.bisect_left(taken, (span[2],))
    # finds of different kinds can overlap, so a few before may reach further
    return any(end > span[0] for _, end in taken[max(0, at - len(KINDS)) : at])


def _best(scored: list[tuple[float, Span]]) -> list[tuple[float, Span]]:
    """Of overlapping spans the one with the highest score, the longer on ties."""
    kept: list[tuple[int, int]] = []
    out = []
    for score, span in sorted(scored, key=lambda s: (-s[0], s[1][0] - s[1][2], s[1])):
        if not _overlaps(kept, span):
            bisect.insort(kept, (span[0], span[2]))
            out.append((score, span))
    return out


def _in_order(rules: list[Span], added: list[tuple[float, Span]]) -> list[dict]:
    every = [(span, 1.0, True) for span in rules] + [(span, score, False) for score, span in added]
    return [
        {"start": start, "end": end, "kind": KINDS[kind], "score": score, "by_rule": by_rule}
        for (start, kind, end), score, by_rule in sorted(every)
    ]


def redacted(text: str, found: list[dict]) -> str:
    """The text with a mark in place of every span; of overlapping ones the first
    names the kind."""
    out, at = [], 0
    for span in found:
        if span["end"] > at:
            if span["start"] >= at:
                out += [text[at : span["start"]], f"<{span['kind']}>"]
            at = span["end"]
    return "".join([*out, text[at:]])


def train(docs: DataFrame, text: str = "text", sample: int = SAMPLE) -> Model:
    """A model for texts like those of ``docs``, from about ``sample`` of them that
    hold a digit or an ``@``."""
    telling = docs.select(text).filter(F.col(text).rlike("[0-9@]"))
    share = min(1.0, sample / max(telling.count(), 1))
    place = F.pmod(F.xxhash64(F.lit("personal"), text), F.lit(1 << 30)) / float(1 << 30)
    results = StructType.fromDDL(f"found {WINDOWS}")
    arrow = to_arrow_type(results["found"].dataType)

    def cut_out(batch: pa.RecordBatch) -> list:
        return [pa.array([windows(x) for x in batch.column(text).to_pylist()], arrow)]

    taken = map_texts(telling.filter(place < share), text, [], results, lambda: cut_out)
    # a few hundred characters of each text
    return Model([tuple(w) for row in taken.collect() for w in row.found])


def _finder(held: Broadcast, text: str, results: StructType) -> Callable:
    arrow = [to_arrow_type(f.dataType) for f in results]

    def find(batch: pa.RecordBatch) -> list:
        texts = [x or "" for x in batch.column(text).to_pylist()]
        found = held.value.find(texts)
        made = [found, [redacted(*x) for x in zip(texts, found)] if len(arrow) > 1 else None]
        return [pa.array(x, kind) for x, kind in zip(made, arrow)]

    return lambda: find


def find_personal_data(docs: DataFrame, keep: list[str], text: str = "text", model: Model | None = None, redact: bool = False) -> DataFrame:
    """Columns ``keep`` of every document with ``personal``, its spans (start, end,
    kind, score, by_rule) in order, and with ``redact`` also the text without them
    as ``redacted``.  Input columns of these names are replaced.  ``model`` is
    trained on ``docs`` if none is given."""
    held = docs.sparkSession.sparkContext.broadcast(model or train(docs, text))
    results = StructType.fromDDL(f"personal {SPANS}" + ", redacted string" * redact)
    return map_texts(docs, text, keep, results, _finder(held, text, results))
