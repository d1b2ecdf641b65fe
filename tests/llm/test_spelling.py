"""Spelling variants against a plain comparison of all words, on made-up texts."""

import random
import zlib
from collections import Counter

import pytest

from aerobook.llm import spelling


def made_up_words(n: int = 120, seed: int = 1) -> list[str]:
    """Invented words that crowd together: few letters, equal neighbours, and copies with one or two errors."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abé", k=draw.randint(7, 10))) for _ in range(n)]
    for word in words[:n]:
        at = draw.randrange(len(word) + 1)
        words += [word[:at] + draw.choice("abz") + word[at:], word[:at] + word[at + 1 :], word[:at] + "ÿ" + word[at + 1 :]]
    return [w for w in dict.fromkeys([*words, "a" * 7, "a" * 8, "a" * 9, "a" * 300, "a" * 301]) if len(w) >= 7]


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize(("shard_words", "group_words"), [(50_000, 50_000), (40, 50_000), (100, 10), (100, 1)])
def test_near_words(spark, shard_words, group_words):
    words = made_up_words()
    table = spark.createDataFrame([(w, i + 2) for i, w in enumerate(words)], "word string, n long")
    found = [tuple(r) for r in spelling.near_words(table, shard_words, group_words).collect()]
    assert sorted(found) == sorted((a, b, i + 2) for a in words for i, b in enumerate(words) if near(a, b))


def plain_variants(docs: list[tuple]) -> dict:
    counts: Counter = Counter()
    for doc_id, text in docs:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for run in "".join(c if "a" <= c <= "z" or "À" <= c <= "ÿ" else " " for c in lowered).split():
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            counts[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 31 == 0 else run] += 1
    words = {w: n for w, n in counts.items() if n > 1 and len(w) >= 7}
    found = {}
    for word, n in words.items():
        around = [(-m, w) for w, m in words.items() if near(w, word)]
        form = min(around)[1] if around and -min(around)[0] >= 10 * n else None
        found[word] = n, len(around), form, words.get(form)
    root = {}
    for word in words:
        at = word
        while found[at][2]:
            at = found[at][2]
        root[word] = at
    return {w: (*found[w], root[w]) for w in words}


def test_variants_of_texts(spark):
    draw = random.Random(4)
    common, rare, rarest = "Überraschung", "Überaschung", "Überasching"
    docs = [(i, " ".join([common] * 12 + draw.choices(made_up_words(40), k=30))) for i in range(60)]
    docs += [(70, f"{rare} " * 30), (71, f"{rarest}.{rarest}"), (72, None), (73, ""), (None, f"{rare},{rare}"), docs[5], docs[5], (74, "pièce×÷ " * 3 + "x" * 5000 + " " + "x" * 5000)]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, word string, n int").repartition(3)
    want = plain_variants(docs)
    found = spelling.variants(table)
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found.collect()} == want
    assert want["Überasching"][2:] == ("Überaschung", want["Überaschung"][0], "Überraschung")
    assert spelling.variants(table.where("false")).count() == 0
