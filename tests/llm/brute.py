"""Plain one-machine versions of the corpus operators, written for clarity, to compare results with."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import xxhash

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def quality_counts(text: str | None) -> tuple:
    text = text or ""
    words = WORDS.findall(text)
    places = defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i : i + 8])].append(i)
    repeated = {k for at in places.values() if len(at) > 1 for i in at for k in range(i, i + 8)}
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def fingerprint(text: str | None) -> int:
    words = WORDS.findall((text or "").translate(FOLD))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(fingerprints: dict[int, int], max_bits: int) -> dict[int, int]:
    """The smallest id that each id reaches over fingerprints that are close."""
    found = {i: i for i in fingerprints}
    changed = True
    while changed:
        changed = False
        for a, x in fingerprints.items():
            for b, y in fingerprints.items():
                if (x ^ y).bit_count() <= max_bits and found[a] < found[b]:
                    found[b], changed = found[a], True
    return found


def benchmark_hits(text: str | None, items: list[tuple], width: int = 10) -> tuple:
    words = ALNUM.findall((text or "").translate(FOLD))
    hit, found = set(), set()
    for item, passage in items:
        other = ALNUM.findall((passage or "").translate(FOLD))
        n = min(width, len(other))
        windows = {tuple(other[i : i + n]) for i in range(len(other) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(item)
    return len(words), len(hit), found


def without_repeated_words(docs: list[tuple], width: int) -> dict:
    earliest: dict = {}
    words = {i: WORDS.findall(text or "") for i, text in docs}
    for i in sorted(words):
        for at in range(len(words[i]) - width + 1):
            earliest.setdefault(tuple(words[i][at : at + width]), (i, at))
    kept = {}
    for i, own in words.items():
        later = [at for at in range(len(own) - width + 1) if earliest[tuple(own[at : at + width])] != (i, at)]
        gone = {k for at in later for k in range(at, at + width)}
        kept[i] = " ".join(w for k, w in enumerate(own) if k not in gone)
    return kept


def without_repeated_bytes(texts: list[str | None], width: int) -> list[bytes]:
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + width] for d in data for i in range(len(d) - width + 1))
    kept = []
    for d in data:
        gone = {k for i in range(len(d) - width + 1) if counts[d[i : i + width]] > 1 for k in range(i, i + width)}
        kept.append(bytes(b for k, b in enumerate(d) if k not in gone))
    return kept
