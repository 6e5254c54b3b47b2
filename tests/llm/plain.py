"""Plain, slow versions of the corpus operators, which the tests compare with."""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def repeated_bytes(texts: list[bytes], window: int = 100) -> list[bytearray]:
    """For each text, 1 at every byte of a window that also starts earlier, in this text or one before."""
    seen: set[int] = set()
    marks = []
    for text in texts:
        gone = bytearray(len(text))
        for k in range(len(text) - window + 1):
            key = hash(text[k : k + window])
            if key in seen:
                gone[k : k + window] = b"\1" * window
            seen.add(key)
        marks.append(gone)
    return marks


def kept_bytes(text: bytes, gone: bytearray) -> tuple[int, int, bytes]:
    """Removed bytes, maximal removed runs and what remains."""
    return sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(b for b, g in zip(text, gone, strict=True) if not g)


def counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words in repeated three-word windows."""
    text = text or ""
    words = WORD.findall(text)
    lines = Counter(line for line in text.split("\n") if WORD.search(line))
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(repeated)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def similar_groups(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Size of the shingle set and smallest linked id of each document."""
    sets = {d: shingles(t) for d, t in texts.items()}
    root = {d: d for d in sets}

    def find(d: int) -> int:
        while root[d] != d:
            d = root[d]
        return d

    having = defaultdict(list)
    for d in sorted(sets):
        common = Counter(other for s in sets[d] for other in having[s])
        for other, n in common.items():
            if 100 * n >= 75 * (len(sets[d]) + len(sets[other]) - n):
                a, b = sorted((find(d), find(other)))
                root[b] = a
        for s in sets[d]:
            having[s].append(d)
    return {d: (len(sets[d]), find(d)) for d in sets}


def phrase_places(text: str | None) -> tuple[int, list[tuple[int, str]]]:
    """Number of words, and first word and label of each licence phrase."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    return len(words), sorted((k, label) for p, label in phrases.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split())


TURN_ORDER = re.compile("(s?(ua)+)?")


def turn_faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn ``(role, text)``."""
    seen, faults = set(), []
    for role, text in turns:
        words = WORD.findall(text)
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1][-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def cheapest_repair(turns: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Cost, initials and turns of the cheapest repair, found by trying repairs in order of cost and initials."""
    faults = turn_faults(turns)
    queue: list[tuple[int, str, int, tuple[str, ...]]] = [(0, "", 0, ())]
    while True:
        cost, edits, k, done = heapq.heappop(queue)
        roles = "".join(turn[0] for turn in done)
        if k == len(turns) and TURN_ORDER.fullmatch(roles):
            return cost, edits, list(done)
        if not any(TURN_ORDER.fullmatch(roles + rest) for rest in ("", "a", "ua")):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, edits + "I", k, (*done, f"{role}:")))
        if k < len(turns):
            heapq.heappush(queue, (cost + 2, edits + "D", k + 1, done))
            if faults[k] in ("", "truncated"):
                own, text = turns[k]
                more = cost + 5 * (faults[k] == "truncated")
                heapq.heappush(queue, (more, edits + "K", k + 1, (*done, f"{own}:{text}")))
                for role in ("user", "assistant"):
                    heapq.heappush(queue, (more + 1, edits + "R", k + 1, (*done, f"{role}:{text}")))


def near_words(words: list[str]) -> dict[str, set[str]]:
    """Words that differ by one letter more, less or changed."""

    def one_edit(a: str, b: str) -> bool:
        a, b = sorted((a, b), key=len)
        k = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
        return a != b and (a[k:] == b[k + 1 :] if len(a) < len(b) else a[k + 1 :] == b[k + 1 :])

    return {w: {v for v in words if abs(len(v) - len(w)) < 2 and one_edit(w, v)} for w in words}


def mixture_scores(learned: list[list], deleted: list[list], scored: list[list], order: int, buckets: int, least_gain: float) -> list[float]:
    """Natural log probabilities of token lists by deleted interpolation, with weights learned from ``deleted``."""

    def counts(texts: list[list]) -> Counter:
        return Counter(tuple(t[i : i + k]) for t in texts for k in range(order + 1) for i in range(len(t) - k + 1) if k or i < len(t))

    words = len({w for t in learned + deleted for w in t})

    def parts(n: Counter, t: list, i: int, weights: dict) -> list[tuple[float, tuple | None]]:
        left, found = 1.0, []
        for k in range(min(order, i + 1), 0, -1):
            context = n[tuple(t[i - k + 1 : i])]
            if context:
                bucket = (k, min(int(math.log2(context)) + 1, buckets - 1))
                found.append((left * weights[bucket] * n[tuple(t[i - k + 1 : i + 1])] / context, bucket))
                left *= 1 - weights[bucket]
        return [*found, (left / (words + 1), None)]

    kept, weights, before = counts(learned), defaultdict(lambda: 0.5), -math.inf
    while deleted:
        own, upto, gain, tokens = Counter(), Counter(), 0.0, 0
        for t in deleted:
            for i in range(len(t)):
                found = parts(kept, t, i, weights)
                total = sum(p for p, _ in found)
                gain, tokens = gain + math.log(total), tokens + 1
                for j, (p, bucket) in enumerate(found[:-1]):
                    own[bucket] += p / total
                    upto[bucket] += sum(q for q, _ in found[j:]) / total
        for bucket, n in upto.items():
            weights[bucket] = (own[bucket] + 0.5) / (n + 1)
        if gain / tokens - before < least_gain:
            break
        before = gain / tokens
    every = counts(learned + deleted)
    return [sum(math.log(sum(p for p, _ in parts(every, t, i, weights))) for i in range(len(t))) for t in scored]
