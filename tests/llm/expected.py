"""Plain versions of the text jobs, straight from what they promise.  They hold
everything in memory and compare everything with everything."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

BLANKS = "\x20\x09\x0a\x0b\x0c\x0d"


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def fold(text):
    return re.sub("[A-Z]", lambda m: chr(ord(m[0]) + 32), text or "")


def blank_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def benchmark_passages(docs, items, window=13):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text))

    owners = defaultdict(set)
    for item, text in items:
        found = words(text)
        for at in range(max(1, len(found) - window + 1) if found else 0):
            owners[tuple(found[at : at + window])].add(item)
    out = {}
    for doc, text in docs:
        found, hit, names = words(text), set(), set()
        for length in {len(x) for x in owners}:
            for at in range(len(found) - length + 1):
                if (run := tuple(found[at : at + length])) in owners:
                    hit |= set(range(at, at + length))
                    names |= {str(x) for x in owners[run] if x is not None}
        out[doc] = (len(found), len(hit), len(names), sha(",".join(sorted(names))), len(hit) > 0 and 20 * len(hit) >= len(found))
    return out


def common_line_removal(docs, min_docs=10):
    def key(line):
        return fold(line.strip(BLANKS))

    held = Counter(k for _, text in docs for k in {key(line) for line in (text or "").split("\n")} if k)
    out = {}
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [line for line in lines if held[key(line)] < min_docs]
        out[doc] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    return out


def crc(text):
    return zlib.crc32((text or "").encode())


def targets(sizes, weights=(5, 2, 1), most=3):
    """Target of each source: shares by weight, the excess over ``most`` times a
    source's size shared again until there is none."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    out, free, left = {}, set(names), float(sum(sizes.values()))
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > most * sizes[s]}
        if not full:
            return out | {s: level * weight[s] for s in free}
        for s in full:
            out[s] = float(most * sizes[s])
            left -= out[s]
        free -= full
    return out


def repeated_words(docs, window=50):
    first = {}
    texts = [(doc, blank_words(text)) for doc, text in docs]
    for doc, found in texts:
        for at in range(len(found) - window + 1):
            run = tuple(found[at : at + window])
            first[run] = min(doc, first.get(run, doc))
    out = {}
    for doc, found in texts:
        gone = set()
        for at in range(len(found) - window + 1):
            if first[tuple(found[at : at + window])] < doc:
                gone |= set(range(at, at + window))
        out[doc] = (len(found), len(gone), sha(" ".join(w for i, w in enumerate(found) if i not in gone)))
    return out


def repeated_bytes(docs, window=200):
    seen, texts = Counter(), [(doc, (text or "").encode()) for doc, text in docs]
    for _, body in texts:
        seen.update(body[at : at + window] for at in range(len(body) - window + 1))
    out = {}
    for doc, body in texts:
        gone = bytearray(len(body))
        for at in range(len(body) - window + 1):
            if seen[body[at : at + window]] > 1:
                gone[at : at + window] = b"\1" * window
        spans = len(re.findall(rb"\x01+", bytes(gone)))
        out[doc] = (len(body), sum(gone), spans, sha(bytes(b for b, g in zip(body, gone) if not g)))
    return out


def near_duplicates(docs, length=4, least=80):
    sets = {}
    for doc, text in docs:
        found = blank_words(fold(text))
        sets[doc] = {tuple(found[at : at + length]) for at in range(max(1, len(found) - length + 1))} if found else set()
    component = {doc: doc for doc in sets}

    def root(x):
        while component[x] != x:
            x = component[x]
        return x

    holders = defaultdict(list)
    for doc in sorted(sets):
        for other, shared in Counter(o for x in sets[doc] for o in holders[x]).items():
            if 100 * shared >= least * (len(sets[doc]) + len(sets[other]) - shared):
                a, b = sorted((root(doc), root(other)))
                component[b] = a
        for x in sets[doc]:
            holders[x].append(doc)
    return {doc: (len(sets[doc]), root(doc), root(doc) == doc) for doc in sets}


def conversation_nodes(conversations):
    """One tuple for each distinct beginning of ``conversations``, which maps ids
    to lists of (role, text)."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(blank_words(node[-1][1])) if node else 0
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[x] for x in children[node])
    return sorted(
        (
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]), leaves[node],
            saved[node], sha(",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))),
        )
        for node, convs in members.items()
    )


def clusters(vectors, k=40, rounds=5, dims=64):
    """Cluster and squared distance of every usable vector of ``vectors`` (id,
    components), and the final centroids."""
    points = {i: [math.floor(256 * x) for x in v] for i, v in vectors if v and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)}
    centroids = [points[i] for i in sorted(points, key=lambda i: sha(f"2:{i}"))[:k]]

    def assign():
        apart = {i: [sum((a - b) ** 2 for a, b in zip(p, c)) for c in centroids] for i, p in points.items()}
        return {i: (d.index(min(d)), min(d)) for i, d in apart.items()}

    for _ in range(rounds):
        found = assign()
        for number in range(len(centroids)):
            own = [points[i] for i, (c, _) in found.items() if c == number]
            if own:
                centroids[number] = [sum(x) // len(own) for x in zip(*own)]
    return assign(), centroids


def personal_data(text):
    """(kind, start, end) of what the patterns match and the tests let pass."""
    found = []

    def luhn(digits):
        total = 0
        for at, d in enumerate(map(int, reversed(digits))):
            total += d if at % 2 == 0 else 2 * d - 9 * (d > 4)
        return total % 10 == 0

    for number, (kind, pattern, right) in enumerate([
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(re.sub("[ -]", "", m)) <= 19 and luhn(re.sub("[ -]", "", m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    ]):
        found += [(m.start(), number, m.end(), kind) for m in re.finditer(pattern, text or "") if right(m[0])]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]
