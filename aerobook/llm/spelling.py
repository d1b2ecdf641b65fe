"""Grouping the spelling variants of words.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. One error leaves either half of a word untouched. So words meet by
an untouched half, and an FM-index over the words that met finds the near
ones: it matches that half exactly and extends across the other, allowing one
error. Halves at the end of a word are searched in an index of the words,
halves at its start in an index of the reversed words.

Words are separated by delimiters in the indexed text and stand there in
sorted order. The suffix rank of "delimiter, word, delimiter" is therefore the
number of the word.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerobook.llm.storage import stored
from aerobook.llm.suffix_dedup import suffix_array
from aerobook.llm.texts import LOWER, prefer_small_batches

#: Letters of words, all of them below U+0100: A-Z are lower-cased before.
RUNS = re.compile(r"[a-zÀ-ÿ]{7,}")
SHORTEST = 7
#: One in so many (document, word) pairs loses a letter, chosen by a checksum.
SLIP = 31
#: Words of an index, on average.
SHARD_WORDS = 50_000
#: Words that may share one untouched part; beyond it, a further part must be untouched too.
GROUP_WORDS = 50_000
#: A form occurs at least so many times as often as its variant.
FORM_FACTOR = 10
#: Distinct words that a task counts before it passes them on.
COUNTED_AT_ONCE = 500_000
DELIMITER = 10


def _words(doc_id: int | None, text: str) -> Iterator[tuple[str, int]]:
    """The words of a text with their number, each with the letter taken out that its checksum says."""
    prefix = zlib.crc32(b"%d:" % doc_id if doc_id is not None else b":")
    for run, n in Counter(RUNS.findall(text)).items():
        checksum = zlib.crc32(run.encode(), prefix)
        if checksum % SLIP == 0:
            at = checksum % len(run)
            run = run[:at] + run[at + 1 :]
            if len(run) < SHORTEST:
                continue
        yield run, n


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"]
        )

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            for word, n in _words(doc_id, text.as_py().translate(LOWER).decode()):
                counts[word] += n
            if len(counts) > COUNTED_AT_ONCE:
                yield counted()
                counts.clear()
    yield counted()


def vocabulary(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``word`` and ``n`` for every word of seven letters or more that occurs at least twice."""
    prefer_small_batches(docs.sparkSession)
    texts = docs.select(F.col(id).cast("long"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")))
    counted = texts.mapInArrow(_count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")


class FmIndex:
    """Backward search over sorted distinct words."""

    def __init__(self, words: list[bytes]):
        text = b"\n" + b"\n".join(words) + b"\n"
        self.data = np.frombuffer(text, dtype=np.uint8)
        self.size = len(text)
        self.lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        self.ends = np.cumsum(self.lengths + 1)
        self.before = self.data[suffix_array(self.data, int(self.lengths.max()) + 2) - 1]
        rows = np.argsort(self.before, kind="stable")
        self.places = self.before[rows].astype(np.int64) * self.size + rows

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix ranks of what was matched with ``letter`` put before it."""
        base = letter.astype(np.int64) * self.size
        return np.searchsorted(self.places, base + low), np.searchsorted(self.places, base + high)

    def letter(self, word: np.ndarray, matched: np.ndarray) -> np.ndarray:
        """The letter of each word before its last ``matched`` ones; the delimiter before the first."""
        return self.data[self.ends[word] - 1 - matched]

    def finish(self, word: np.ndarray, matched: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Matches the rest of each word exactly; pairs of the word and the indexed word that was reached."""
        found = [(word[:0], word[:0])]
        while len(word):
            low, high = self.extend(self.letter(word, matched), low, high)
            ended = matched == self.lengths[word]
            hit = ended & (high > low)
            found.append((word[hit], low[hit] - 1))
            more = ~ended & (high > low)
            word, matched, low, high = word[more], matched[more] + 1, low[more], high[more]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each interval (number) the letters that stand before it, with their intervals."""
        nodes, at = np.unique(low, return_index=True)
        held = (high - low)[at]
        node = np.repeat(np.arange(len(nodes)), held)
        rows = np.arange(held.sum()) - np.repeat(np.cumsum(held) - held, held) + nodes[node]
        pair = np.unique(node * 256 + self.before[rows])
        node, letter = pair >> 8, pair & 255
        node, letter = node[letter != DELIMITER], letter[letter != DELIMITER]
        new_low, new_high = self.extend(letter, nodes[node], nodes[node] + held[node])
        first = np.searchsorted(node, np.arange(len(nodes) + 1))
        own = np.searchsorted(nodes, low)
        times = np.diff(first)[own]
        query = np.repeat(np.arange(len(low)), times)
        child = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + first[own][query]
        return query, letter[child], new_low[child], new_high[child]


def near_in_index(index: FmIndex, word: np.ndarray, first: np.ndarray, last: np.ndarray, reverse: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a word and an indexed word that has one letter replaced or one more.

    The error lies at the letters ``first`` to ``last`` (excluded) of the word,
    counted in reading direction; ``reverse`` tells that the index has the
    words reversed. A letter inserted beside an equal one could stand on either
    side of it; it counts as standing after it, so each pair is found once.
    """
    found = [(word[:0], word[:0])]
    low, high = np.zeros(len(word), np.int64), np.full(len(word), len(index.lengths) + 1)
    matched = 0
    while len(word):
        length = index.lengths[word]
        following = index.letter(word, np.full(len(word), matched))
        replaced = np.full(len(word), matched) if reverse else length - matched - 1
        inserted = np.full(len(word), matched) if reverse else length - matched
        may_replace = (first <= replaced) & (replaced < last) & (matched < length)
        may_insert = (first <= inserted) & (inserted < last)
        some = np.flatnonzero(may_replace | may_insert)
        if len(some):
            query, letter, new_low, new_high = index.branches(low[some], high[some])
            query = some[query]
            beside = following if reverse else index.letter(word, np.full(len(word), max(matched - 1, 0)))
            for may, differs, more in ((may_replace, following, 1), (may_insert, beside if matched or reverse else None, 0)):
                go = may[query]
                if differs is not None:
                    go &= letter != differs[query]
                found.append(index.finish(word[query[go]], np.full(int(go.sum()), matched + more), new_low[go], new_high[go]))
        low, high = index.extend(following, low, high)
        # A word that is alone with what it has matched is near none.
        more = (matched < length) & (high - low > 1)
        word, first, last, low, high = word[more], first[more], last[more], low[more], high[more]
        matched += 1
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _near(table: pa.Table) -> pa.Table:
    """The near words among those that met in one shard; all rows have the same side."""
    reverse = table.column("reverse")[0].as_py()
    group, size, first, last = (table.column(c).to_numpy() for c in ("part", "size", "first", "last"))
    _, inverse, times = np.unique(group, return_inverse=True, return_counts=True)
    met = np.flatnonzero(times[inverse] > 1)
    texts = [w.encode("latin-1")[:: -1 if reverse else 1] for w in table.column("word").take(pa.array(met)).to_pylist()]
    words = sorted(set(texts))
    pairs = [np.empty(0, np.int64)] * 2
    n = np.zeros(len(words), np.int64)
    if words:
        number = dict(zip(words, range(len(words)), strict=True))
        word = np.fromiter(map(number.__getitem__, texts), dtype=np.int64, count=len(texts))
        n[word] = table.column("n").to_numpy()[met]
        index = FmIndex(words)
        asks = index.lengths[word] == size[met]
        a, b = near_in_index(index, word[asks], first[met][asks], last[met][asks], reverse)
        longer = index.lengths[b] > index.lengths[a]
        pairs = [np.r_[a, b[longer]], np.r_[b, a[longer]]]
    names = pa.array([w[:: -1 if reverse else 1].decode("latin-1") for w in words], pa.string())
    return pa.table([names.take(pa.array(pairs[0])), names.take(pa.array(pairs[1])), pa.array(n[pairs[1]])], names=["word", "near", "near_n"])


def near_words(words: DataFrame, shard_words: int = SHARD_WORDS, group_words: int = GROUP_WORDS) -> DataFrame:
    """``word``, ``near``, ``near_n``: every ordered pair of near words of ``words`` (``word``, ``n``; distinct).

    Each word is put beside words of its own length and of one letter less. If
    too many words share a half, the other half is cut in two and one of its
    parts must be untouched too, until the groups are small or a single
    position is left: then the alphabet bounds them.
    """
    span = lambda first, last: F.struct(first.cast("int").alias("first"), last.cast("int").alias("last"))
    size, first, last = F.col("size"), F.col("range.first"), F.col("range.last")
    half, middle = F.floor(size / 2), F.floor((first + last) / 2)

    def met(entries: DataFrame, ranges: list[Column]) -> DataFrame:
        """Each word once for every range of letters that may hold the error; ``part`` stands for all other letters."""
        ranged = entries.select("word", "n", "size", F.explode(F.array(*ranges)).alias("range"))
        untouched = F.left("word", first), F.right("word", F.greatest(size - last, F.lit(0)))
        return ranged.withColumn("part", F.xxhash64("size", "range", *untouched))

    length = F.length("word")
    sized = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size")).where(size >= SHORTEST)
    waiting = met(sized, [span(F.lit(0), half), span(half, size + 1)])
    entries = waiting.limit(0)
    while True:
        sizes = waiting.where(last - first > 1).groupBy("part").agg(F.count(F.lit(1)).alias("held"))
        crowded = stored(sizes.where(F.col("held") > group_words).select("part"), "crowded")
        if crowded.isEmpty():
            entries = entries.unionByName(waiting)
            break
        entries = entries.unionByName(waiting.join(crowded, "part", "left_anti"))
        waiting = met(waiting.join(crowded, "part", "left_semi"), [span(first, middle), span(middle, last)])
    shards = max(1, -(-words.count() * 4 // shard_words))
    dealt = entries.select(
        "word", "n", "size", "range.first", "range.last", "part",
        (F.col("range.first") >= half).alias("reverse"),
        F.pmod("part", F.lit(shards)).alias("shard"),
    )
    return dealt.groupBy("reverse", "shard").applyInArrow(_near, "word string, near string, near_n long")


def variants(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every word with its more common spelling.

    Returns ``word``, ``n``, ``n_near`` (its near words), ``form`` (the near
    word that occurs most, the first in code-point order on ties, if at least
    ten times as often; else null), ``form_n`` and ``root`` (where following
    the forms ends; the word itself if it has none). Null texts have no words;
    repeated rows count each time; a null id is an empty one.
    """
    words = stored(vocabulary(docs, id, text), "words")
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    )
    joined = words.join(near, "word", "left")
    common = -F.col("best.n") >= FORM_FACTOR * F.col("n")
    found = stored(
        joined.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.n")).alias("form_n"),
        ),
        "forms",
    )
    # Each form is ten times as common as the word before it, which bounds the steps; each join doubles them.
    most = found.agg(F.max("form_n")).first()[0] or 0
    roots, steps = found.where("form IS NOT NULL").select("word", F.col("form").alias("root")), 1
    while 2 * FORM_FACTOR**steps <= most:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
        steps *= 2
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
