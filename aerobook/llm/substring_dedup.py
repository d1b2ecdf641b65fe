"""Removing passages of words that already stand earlier in the corpus.

Every window of ``width`` words is judged: if its words also begin earlier, in
a document with a smaller id or earlier in the same document, all its words
are removed. The first place of a passage stays.

Windows travel in runs that share a minimiser (see ``repeats``). In each
bucket the windows are sorted, so equal ones stand together and the earliest
is known. Equal hashes are only candidates: the words themselves are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from aerobook.llm import repeats
from aerobook.llm.repeats import Strings

#: Words in a gram, of which the smallest hash in a window is its minimiser.
GRAM = 3
WORDS_AT_ONCE = 200_000
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def _words(texts: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Texts whose words are separated by single spaces, joined; and where each word begins and ends."""
    joined = b" ".join(t for t in texts if t)
    data = np.frombuffer(joined, dtype=np.uint8)
    spaces = np.flatnonzero(data == 32)
    if not len(data):
        return joined, spaces, spaces
    return joined, np.r_[0, spaces + 1], np.r_[spaces, len(data)]


def _grams(joined: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the gram that begins at each word."""
    hashes = repeats.word_hashes(np.frombuffer(joined, dtype=np.uint8), starts, ends)
    n = max(len(hashes) - GRAM + 1, 0)
    return repeats.mixed(sum(hashes[i : i + n] * MULTIPLIERS[i] for i in range(GRAM)))


def _grams_of(texts: list[bytes]) -> np.ndarray:
    return _grams(*_words([b" ".join(t.split()) for t in texts]))


def _cut(width: int):
    """Packs texts into strings of consecutive windows."""

    def cut(texts: list[bytes], ranking: Callable = lambda grams: grams) -> tuple:
        words = [t.split() for t in texts]
        counts = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        joined, starts, ends = _words([b" ".join(w) for w in words])
        long = np.flatnonzero(counts >= width)
        if not len(long):
            none = np.empty(0, np.int64)
            return [], none, none.astype(np.uint64), none, none, none
        grams = ranking(_grams(joined, starts, ends))
        first_words = np.cumsum(counts) - counts
        bounds = np.stack([first_words[long], first_words[long] + counts[long] - width + 1], axis=1)
        first, count, minimisers, anchors = repeats.minimiser_runs(grams, width - GRAM + 1, bounds)
        strings = [joined[a:b] for a, b in zip(starts[first].tolist(), ends[first + count + width - 2].tolist(), strict=True)]
        doc = long[np.searchsorted(first_words[long], first, side="right") - 1]
        return strings, doc, minimisers, first - first_words[doc], count + width - 1, anchors

    return cut


def _earliest_stays(strings: Strings) -> Strings:
    """Marks the strings that also occur earlier in the batch.

    Only the earliest copy of a string is sent with its words. All other copies
    are repeated as a whole, so their words need not travel.
    """
    order = np.lexsort((strings.starts, strings.ids))
    earliest: dict[bytes, int] = {}
    for i in order.tolist():
        known = earliest.setdefault(strings.texts[i], i)
        if (strings.ids[known], strings.starts[known]) != (strings.ids[i], strings.starts[i]):
            strings.repeated[i] = True
    for i in np.flatnonzero(strings.repeated).tolist():
        strings.texts[i] = b""
    strings.anchored = False
    return strings


def _windows(strings: Strings, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of packed strings: the string of each, its first word in that string, and among all words."""
    held = strings.units - width + 1
    string = np.repeat(np.arange(len(held)), held)
    offset = np.arange(held.sum()) - np.repeat(np.cumsum(held) - held, held)
    return string, offset, offset + (np.cumsum(strings.units) - strings.units)[string]


def _classes(joined: bytes, starts: np.ndarray, ends: np.ndarray, word: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that may be repeated, and a number that equal ones share."""
    data, hashes = np.frombuffer(joined, np.uint8), []
    for begin in range(0, len(starts), WORDS_AT_ONCE):
        some = slice(begin, begin + WORDS_AT_ONCE)
        a, b = starts[some][0], ends[some][-1]
        hashes.append(repeats.word_hashes(data[a:b], starts[some] - a, ends[some] - a))
    hashes = np.concatenate(hashes)
    total = np.zeros(len(word), dtype=np.uint64)
    powers = np.cumprod(np.full(width, 0x9E3779B97F4A7C15, np.uint64))
    for i in range(width):
        total += hashes[word + i] * powers[i]
    total = repeats.mixed(total)
    ordered = np.sort(total)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    seen = np.zeros(1 << 22, dtype=bool)
    seen[again >> np.uint64(42)] = True
    maybe = np.flatnonzero(seen[total >> np.uint64(42)])
    return maybe, total[maybe]


def _later_windows(width: int):
    """Finds the windows of a bucket that also begin earlier, and returns them as spans of words."""

    def judge(strings: Strings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        marked = np.flatnonzero(strings.repeated)
        spans = [(marked, strings.starts[marked], strings.starts[marked] + strings.units[marked])]
        sent = np.flatnonzero(~strings.repeated)
        if len(sent):
            rest = strings.take(sent)
            joined, starts, ends = _words(rest.texts)
            string, offset, word = _windows(rest, width)
            place = rest.starts[string] + offset
            maybe, value = _classes(joined, starts, ends, word, width)
            ids, at = rest.ids[string[maybe]], place[maybe]
            order = np.lexsort((at, ids, value))
            maybe, value, ids, at = maybe[order], value[order], ids[order], at[order]
            new = np.r_[True, value[1:] != value[:-1]][: len(value)]
            leader = np.flatnonzero(new)[np.cumsum(new) - 1] if len(value) else np.empty(0, np.int64)
            later = (ids != ids[leader]) | (at != at[leader])
            window, first = maybe[later], maybe[leader[later]]
            order = np.argsort(window)
            window, first = window[order], first[order]
            # Neighbouring windows whose earliest copies are neighbours too are compared as one passage.
            edge = np.r_[True, (np.diff(window) != 1) | (np.diff(first) != 1) | (np.diff(string[window]) != 0) | (np.diff(string[first]) != 0)][: len(window)]
            begin = np.flatnonzero(edge)
            stop = np.r_[begin[1:], len(window)][: len(begin)] - 1
            same = [
                joined[a:b] == joined[c:d]
                for a, b, c, d in zip(
                    starts[word[window[begin]]].tolist(), ends[word[window[stop]] + width - 1].tolist(),
                    starts[word[first[begin]]].tolist(), ends[word[first[stop]] + width - 1].tolist(), strict=True,
                )
            ]
            if not all(same):
                window = _later_exactly(joined, starts, ends, word, rest.ids[string], place, width)
                begin = stop = np.arange(len(window))
            owner = string[window[begin]]
            spans.append((sent[owner], place[window[begin]], place[window[stop]] + width))
        return tuple(np.concatenate(x) for x in zip(*spans, strict=True))

    return judge


def _later_exactly(joined, starts, ends, word, ids, place, width: int) -> np.ndarray:
    """The same windows by comparing all words, for a bucket in which different windows have one hash."""
    earliest: dict[bytes, tuple] = {}
    later = []
    for i in np.lexsort((place, ids)).tolist():
        here = (ids[i], place[i])
        if earliest.setdefault(joined[starts[word[i]] : ends[word[i] + width - 1]], here) != here:
            later.append(i)
    return np.array(sorted(later), dtype=np.int64)


def _remove(tidy: bool) -> Callable:
    """Takes the repeated spans out of the texts; ``tidy`` joins the words of the others by single spaces too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in repeats.in_parts(batches):
            counts, removed, kept = [], [], []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                words = text.split()
                counts.append(len(words))
                for start, end in reversed(repeats.joined_spans(spans or [])):
                    del words[start:end]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words) if tidy or removed[-1] else text)
            made = pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["n_words", "n_removed", "text"],
            )
            yield pa.RecordBatch.from_arrays([batch.column(0), made], names=["row", "made"])

    return run


def remove_repeated_words(
    docs: DataFrame, keep: list[str], id: str = "doc_id", text: str = "text", width: int = 20, tidy: bool = True
) -> DataFrame:
    """``row`` (the columns ``keep``) and ``made``: ``n_words``, ``n_removed`` and the ``text`` that is left.

    Words end at ASCII white space and are compared unchanged. All windows are
    judged on the input. The text that is left has its words joined by single
    spaces; without ``tidy``, a text that loses nothing stays as it is. Null texts have no words; a null id comes before all others. Rows
    that repeat an id are ordered as if they were one document, so identical
    rows leave each other alone.
    """
    rows = repeats.keyed(docs, id, text)
    spans = repeats.repeated_spans(rows, _grams_of, _cut(width), _earliest_stays, _later_windows(width))
    kept = F.struct(*[F.col("row")[c].alias(c) for c in keep]).alias("row")
    found = rows.select("id", "text_hash", "text", kept).join(spans, ["id", "text_hash"], "left").select("row", "text", "spans")
    made = StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("text", StringType())])
    return found.mapInArrow(_remove(tidy), StructType([found.schema["row"], StructField("made", made, False)]))
