"""Removing benchmark passages from training text with suffix arrays.

Each batch of documents is a shard with a suffix array of its words. Every
suffix of every benchmark text is looked up in it by binary search, which
gives its longest verbatim match in the shard and all places of its passages.

A shard's suffix array leaves out words that cannot matter: a match consists
of words that occur in the benchmark, so only runs of such words that are long
enough to hold a passage are sorted. This loses no match and makes the array
a small part of the shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from aerobook.llm.texts import folded_words, map_texts

#: Benchmark text that one pass hands to every task; more is taken in several passes.
BLOCK_BYTES = 16_000_000


class Benchmark:
    """The suffixes of some benchmark texts, ready to be searched for."""

    def __init__(self, items: list[tuple[int | None, bytes]], window: int):
        texts = [(i, w) for i, w in ((i, folded_words(t)) for i, t in items) if w]
        self.names = [i for i, _ in texts]
        self.window = window
        self.ids = {w: n for n, w in enumerate(dict.fromkeys(x for _, words in texts for x in words), 1)}
        self.lengths = np.array([len(w) for _, w in texts], dtype=np.int64)
        self.items = np.repeat(np.arange(len(texts)), self.lengths)
        #: Words of all texts; -1 ends each text and equals nothing in a shard.
        self.words = np.array([n for _, words in texts for n in [*map(self.ids.__getitem__, words), -1]], dtype=np.int64)
        ends = np.cumsum(self.lengths + 1) - 1
        self.starts = np.flatnonzero(self.words != -1)
        left = np.repeat(ends, self.lengths) - self.starts
        whole = np.repeat(np.minimum(self.lengths, window), self.lengths)
        #: Words of the passage that begins at each suffix; 0 where too few are left.
        self.passage = np.where(left >= whole, whole, 0)
        self.left = left
        self.shortest = int(min(self.lengths.min(), window)) if len(texts) else 0


def suffix_array(words: np.ndarray) -> np.ndarray:
    """The starts of the suffixes in order, by doubling the length that is compared."""
    ranks = np.unique(words, return_inverse=True)[1].astype(np.int64)
    span = 1
    while True:
        following = np.zeros_like(ranks)
        following[:-span] = ranks[span:] + 1
        key = ranks * (len(ranks) + 2) + following
        order = np.argsort(key, kind="stable")
        steps = np.r_[0, np.cumsum(key[order][1:] != key[order][:-1])]
        ranks = np.empty_like(steps)
        ranks[order] = steps
        span *= 2
        if steps[-1] == len(words) - 1 or span >= len(words):
            return order


def _compare(shard: np.ndarray, at: np.ndarray, words: np.ndarray, starts: np.ndarray, limits: np.ndarray) -> tuple:
    """Of each shard suffix and benchmark suffix, up to ``limits`` words: the common length, and -1, 0 or 1 as the first is less, equal or more."""
    common = np.zeros(len(at), dtype=np.int64)
    sign = np.zeros(len(at), dtype=np.int64)
    open_ = np.flatnonzero(limits > 0)
    while len(open_):
        place = at[open_] + common[open_]
        mine = np.where(place < len(shard), shard[np.minimum(place, len(shard) - 1)], 0)
        theirs = words[starts[open_] + common[open_]]
        same = mine == theirs
        sign[open_[~same]] = np.where(mine < theirs, -1, 1)[~same]
        open_ = open_[same]
        common[open_] += 1
        open_ = open_[common[open_] < limits[open_]]
    return common, sign


def search(shard: np.ndarray, order: np.ndarray, bench: Benchmark, limits: np.ndarray, after: bool) -> np.ndarray:
    """For each benchmark suffix, cut to ``limits`` words, how many shard suffixes come before it (``after``: or begin with it)."""
    low = np.zeros(len(limits), dtype=np.int64)
    high = np.full(len(limits), len(order), dtype=np.int64)
    for _ in range(len(order).bit_length()):
        middle = (low + high) // 2
        inside = low < high
        _, sign = _compare(shard, order[np.minimum(middle, len(order) - 1)], bench.words, bench.starts, limits)
        up = inside & ((sign < 0) | ((sign == 0) & after))
        low = np.where(up, middle + 1, low)
        high = np.where(inside & ~up, middle, high)
    return low


def _joined(hits: list[tuple[int, int, int]], names: list) -> list[dict]:
    """Passages of one item that overlap or touch in a text become one."""
    spans: list[list[int]] = []
    for item, word, length in sorted(hits):
        if spans and spans[-1][0] == item and word <= spans[-1][2]:
            spans[-1][2] = max(spans[-1][2], word + length)
        else:
            spans.append([item, word, word + length])
    return [{"item": names[i], "word": a, "length": b - a} for i, a, b in spans]


def _match_shard(texts: list[bytes], bench: Benchmark) -> tuple:
    """Per text its number of words, its benchmark passages, and the longest matches found in it."""
    known = bench.ids.get
    counts, parts = [], []
    for text in texts:
        words = folded_words(text)
        counts.append(len(words))
        parts.append(np.fromiter((known(w, 0) for w in words), dtype=np.int64, count=len(words)))
        parts.append(np.zeros(1, dtype=np.int64))
    counts = np.array(counts, dtype=np.int64)
    hits: list[list] = [[] for _ in texts]
    longest: list[list] = [[] for _ in texts]
    if not bench.shortest or not counts.sum():
        return counts, hits, longest
    whole = np.concatenate(parts)
    edges = np.flatnonzero(np.diff(np.r_[0, whole > 0, 0].astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    enough = ends - starts >= bench.shortest
    starts, lengths = starts[enough], (ends - starts)[enough]
    if not len(starts):
        return counts, hits, longest
    #: The kept runs, each followed by a 0, and where they stood in the shard.
    offsets = np.cumsum(lengths + 1) - lengths - 1
    place = np.arange((lengths + 1).sum()) - np.repeat(offsets, lengths + 1) + np.repeat(starts, lengths + 1)
    shard = whole[place]
    order = suffix_array(shard)
    first_words = np.cumsum(counts + 1) - counts - 1

    def locate(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        doc = np.searchsorted(first_words, place[at], side="right") - 1
        return doc, place[at] - first_words[doc]

    low = search(shard, order, bench, bench.passage, after=False)
    high = search(shard, order, bench, bench.passage, after=True)
    found = np.where(bench.passage > 0, high - low, 0)
    at = order[np.repeat(low, found) + np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found)]
    for doc, word, item, length in zip(
        *locate(at), np.repeat(bench.items, found), np.repeat(bench.passage, found), strict=True
    ):
        hits[doc].append((int(item), int(word), int(length)))
    hits = [_joined(h, bench.names) for h in hits]

    spot = search(shard, order, bench, bench.left, after=False)
    best, where = np.zeros(len(spot), dtype=np.int64), np.zeros(len(spot), dtype=np.int64)
    for side in (spot - 1, spot):
        at = order[np.clip(side, 0, len(order) - 1)]
        common, _ = _compare(shard, at, bench.words, bench.starts, bench.left)
        best, where = np.where(common > best, common, best), np.where(common > best, at, where)
    # A suffix whose match only continues that of the suffix before it says nothing new.
    new = np.r_[True, (best[1:] != best[:-1] - 1) | (np.diff(bench.starts) != 1)] & (best >= np.maximum(bench.passage, bench.shortest)) & (bench.passage > 0)
    for doc, word, item, length in zip(*locate(where[new]), bench.items[new], best[new], strict=True):
        longest[doc].append({"item": bench.names[item], "word": int(word), "length": int(length)})
    return counts, hits, longest


def _matcher(items: list, window: int) -> Callable:
    def make():
        bench = Benchmark([(i, bytes(t)) for i, t in items], window)
        return lambda texts: _match_shard(texts, bench)

    return make


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: list[str],
    text: str = "text",
    window: int = 10,
    item: str = "item_id",
    item_text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Where benchmark text stands in each document.

    Words are runs of letters and digits, with A-Z folded. A passage is any
    ``window`` consecutive words of an item, or a whole item that has fewer.
    Returns ``row`` (the columns ``keep``), ``n_words``, ``passages`` (item,
    first word, number of words; passages of an item that overlap are joined)
    and ``longest`` (the longest matches that a shard of documents has for the
    suffixes of an item, at one place each).

    Null texts have no words. Items without words are left out; an item
    without an id is reported as null. Repeated items are reported once per
    distinct id by whoever counts ids. A benchmark of more than
    ``block_bytes`` is searched for in several passes.
    """
    items = benchmark.select(
        F.col(item).cast("long").alias("item"), F.coalesce(F.col(item_text), F.lit("")).cast("binary").alias("text")
    ).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    found = StructType([StructField(c, LongType()) for c in ("item", "word", "length")])
    fields = [StructField("n_words", LongType(), False)] + [StructField(c, ArrayType(found), False) for c in ("passages", "longest")]
    none = F.array().cast(ArrayType(found))
    rows = docs.select(
        F.struct(*[F.col(c) for c in keep]).alias("row"), F.col(text).alias("text"), none.alias("passages"), none.alias("longest")
    )
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        held = ["row", "passages", "longest"] + ["text"] * (block < blocks - 1)
        rows = map_texts(rows, "text", held, fields, _matcher([tuple(r) for r in part], window)).select(
            "made.n_words",
            *[F.concat(F.col("row")[c], F.col("made")[c]).alias(c) for c in ("passages", "longest")],
            *[F.col("row")[c].alias(c) for c in held if c in ("row", "text")],
        )
    return rows.select("row", "n_words", "passages", "longest")


def words_hit(passages):
    """How many words of a document lie in at least one of its passages."""
    spans = F.array_sort(F.transform(passages, lambda p: F.struct(p["word"].alias("a"), (p["word"] + p["length"]).alias("b"))))
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans,
        F.struct(zero.alias("end"), zero.alias("n")),
        lambda t, s: F.struct(
            F.greatest(t["end"], s["b"]).alias("end"),
            (t["n"] + F.greatest(zero, s["b"] - F.greatest(t["end"], s["a"]))).alias("n"),
        ),
        lambda t: t["n"],
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents without any benchmark passage, with all their columns unchanged."""
    return find_passages(docs, benchmark, docs.columns, **options).where(F.size("passages") == 0).select("row.*")
