"""Plain Python versions of the corpus operators, for comparison on small tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(k): chr(k + 32) for k in range(65, 91)})


def digest(text: str | bytes) -> str:
    return sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def windows(words: list, width: int) -> list[tuple]:
    return [tuple(words[k : k + width]) for k in range(len(words) - width + 1)]


def covering(hits: list[int], width: int, size: int) -> list[bool]:
    inside = [False] * size
    for at in hits:
        inside[at : at + width] = [True] * width
    return inside


def quality_counts(text: str | None) -> tuple:
    """Words, their characters, symbols, repeated lines, words in repeated 5-word windows, and the verdict."""
    text = text or ""
    words = SPACED.findall(text)
    found = windows(words, 5)
    counts = Counter(found)
    repeated = sum(covering([k for k, w in enumerate(found) if counts[w] > 1], 5, len(words)))
    lines = [x for x in text.split("\n") if SPACED.search(x)]
    failed = len(words) < 10 or 100 * repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def repeated_words_removed(texts: list[str | None], width: int = 35) -> list[tuple[int, int, str]]:
    """Words, removed words and the digest of what is left, for each text."""
    words = [SPACED.findall(t or "") for t in texts]
    counts = Counter(w for row in words for w in windows(row, width))
    out = []
    for row in words:
        gone = covering([k for k, w in enumerate(windows(row, width)) if counts[w] > 1], width, len(row))
        kept = [w for w, g in zip(row, gone, strict=True) if not g]
        out.append((len(row), sum(gone), digest(" ".join(kept))))
    return out


def repeated_bytes_removed(texts: list[str | None], width: int = 200) -> list[tuple[int, int, int, str]]:
    """Bytes, removed bytes, removed runs and the digest of what is left, for each text."""
    rows = [(t or "").encode() for t in texts]
    counts = Counter(r[k : k + width] for r in rows for k in range(len(r) - width + 1))
    out = []
    for r in rows:
        gone = covering([k for k in range(len(r) - width + 1) if counts[r[k : k + width]] > 1], width, len(r))
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((len(r), sum(gone), runs, digest(bytes(b for b, g in zip(r, gone, strict=True) if not g))))
    return out


def shingles(text: str | None) -> frozenset:
    words = SPACED.findall((text or "").translate(LOWER))
    return frozenset(windows(words, 5) or ([tuple(words)] if words else []))


def components(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    """Set size and smallest linked ``doc_id`` of each document, by comparing every pair that shares a shingle."""
    sets = {i: shingles(t) for i, t in rows}
    holders = defaultdict(list)
    for i, s in sets.items():
        for x in s:
            holders[x].append(i)
    root = {i: i for i in sets}

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, s in sets.items():
        for j, both in Counter(j for x in s for j in holders[x] if j < i).items():
            if 100 * both >= 80 * (len(s) + len(sets[j]) - both):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: (len(s), top(i)) for i, s in sets.items()}


def benchmark_found(texts: list[str | None], items: list[tuple[int, str | None]], width: int = 10) -> list[tuple]:
    """Words, hit words, items found, their digest and the verdict, for each text."""
    passages = defaultdict(set)
    for item, text in items:
        words = ALPHANUMERIC.findall((text or "").translate(LOWER))
        for w in windows(words, width) or ([tuple(words)] if words else []):
            passages[w].add(item)
    widths = sorted({len(w) for w in passages})
    out = []
    for text in texts:
        words = ALPHANUMERIC.findall((text or "").translate(LOWER))
        hit, found = [False] * len(words), set()
        for size in widths:
            for at, w in enumerate(windows(words, size)):
                if w in passages:
                    hit[at : at + size] = [True] * size
                    found |= passages[w]
        names = ",".join(sorted(map(str, found)))
        out.append((len(words), sum(hit), len(found), digest(names), any(hit)))
    return out
