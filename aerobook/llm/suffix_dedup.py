"""Removing byte passages that stand anywhere else in the corpus, with suffix arrays.

Every string of ``width`` bytes that begins at two or more places is removed
at all of them. Windows travel in runs that share a minimiser (see
``repeats``), so all copies of a string meet in one bucket. There the runs
that can have a partner are put into shards. Each shard is sorted into a
suffix array by Larsson and Sadakane's refinement, and Kasai's rule gives the
common prefixes of neighbours: windows with a common prefix of ``width`` bytes
are equal. If the runs of one minimiser fill several shards, those are merged
by looking up each other's windows with binary search.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from aerobook.llm import repeats
from aerobook.llm.repeats import Strings

#: Bytes in a gram, of which the smallest hash in a window is its minimiser; a multiple of 8.
GRAM = 32
#: Bytes of a shard at most (a single run may be longer). Two ranks and a position then fit into one 64-bit sort key.
SHARD_BYTES = 1 << 20
#: Bytes that the first sort compares.
FIRST = 5


def _grams(joined: bytes) -> np.ndarray:
    """A hash of the gram that begins at each byte."""
    n = len(joined) - GRAM + 1
    if n < 1:
        return np.empty(0, np.uint64)
    multipliers = np.cumprod(np.full(GRAM // 8, 0x9E3779B97F4A7C15, np.uint64))
    eights = np.ndarray(len(joined) - 7, dtype="<u8", buffer=joined, strides=(1,))
    return repeats.mixed(sum(repeats.mixed(eights[8 * i : 8 * i + n] * m) * m for i, m in enumerate(multipliers)))


def _grams_of(texts: list[bytes]) -> np.ndarray:
    return _grams(b"".join(texts))


def _cut(width: int):
    """Packs texts into strings of consecutive byte windows."""

    def cut(texts: list[bytes], ranking: Callable = lambda grams: grams) -> tuple:
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        long = np.flatnonzero(lengths >= width)
        if not len(long):
            none = np.empty(0, np.int64)
            return [], none, none.astype(np.uint64), none, none, none
        joined = b"".join(texts)
        grams = ranking(_grams(joined))
        begins = np.cumsum(lengths) - lengths
        bounds = np.stack([begins[long], begins[long] + lengths[long] - width + 1], axis=1)
        first, count, minimisers, anchors = repeats.minimiser_runs(grams, width - GRAM + 1, bounds)
        units = count + width - 1
        strings = [joined[a:b] for a, b in zip(first.tolist(), (first + units).tolist(), strict=True)]
        doc = long[np.searchsorted(begins[long], first, side="right") - 1]
        return strings, doc, minimisers, first - begins[doc], units, anchors

    return cut


def _one_of_each(strings: Strings) -> Strings:
    """Marks strings that occur more than once in the batch; only one of them keeps its text."""
    first: dict[bytes, int] = {}
    for i, text in enumerate(strings.texts):
        known = first.setdefault(text, i)
        if known != i:
            strings.repeated[[known, i]] = True
            strings.texts[i] = b""
    return strings


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """The positions of ``data`` sorted by the ``depth`` or more bytes that follow them.

    Positions that are alone with their prefix are in place and left out of
    later rounds; each round doubles the length by which the others are sorted.
    """
    n = len(data)
    bits = max(n.bit_length(), 1)
    if bits > 21:
        return _long_suffix_array(data, depth)
    shift, mask = np.uint64(bits), np.uint64((1 << bits) - 1)
    padded = np.r_[data, np.zeros(FIRST, np.uint8)].astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(FIRST):
        key = (key << np.uint64(8)) | padded[i : i + n]
    key = np.sort((key << shift) | np.arange(n, dtype=np.uint64))
    order = (key & mask).astype(np.int64)
    slots = np.arange(n)
    rank = np.zeros(n + 1, np.int64)
    compared = FIRST
    new = np.r_[True, (key[1:] >> shift) != (key[:-1] >> shift)]
    while True:
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        alone = new & np.r_[new[1:], True]
        slots = slots[~alone]
        if compared >= depth or not len(slots):
            return order
        at = order[slots]
        following = np.where(at + compared < n, rank[np.minimum(at + compared, n)] + 1, 0)
        key = (((rank[at].astype(np.uint64) << np.uint64(bits)) | following.astype(np.uint64)) << shift) | at.astype(np.uint64)
        key.sort()
        order[slots] = (key & mask).astype(np.int64)
        new = np.r_[True, (key[1:] >> shift) != (key[:-1] >> shift)]
        compared *= 2


def _long_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """The same for data too long for packed keys: a single run of more than two million bytes."""
    rank, compared = data.astype(np.int64) + 1, 1
    while True:
        following = np.r_[rank[compared:], np.zeros(min(compared, len(rank)), np.int64)]
        order = np.lexsort((following, rank))
        new = np.r_[True, (np.diff(rank[order]) != 0) | (np.diff(following[order]) != 0)]
        rank = np.empty(len(data), np.int64)
        rank[order] = np.cumsum(new)
        compared *= 2
        if compared >= depth or new.all():
            return order


def common_prefixes(data: np.ndarray, order: np.ndarray, enough: int) -> np.ndarray:
    """For each place in ``order`` the common prefix with the one before; exact up to ``enough`` bytes.

    Kasai's rule: if two neighbours share L bytes and the positions after them
    are neighbours too, those share L - 1. Only the other pairs are compared.
    """
    n = len(data)
    # Not -1: position 0 would seem to continue from it.
    before = np.full(n, -2, dtype=np.int64)
    before[order[1:]] = order[:-1]
    leads = np.r_[True, before[1:] != before[:-1] + 1] | (before < 0)
    lead = np.flatnonzero(leads)
    length = np.zeros(len(lead), dtype=np.int64)
    needed = np.diff(np.r_[lead, n]) + enough
    padded = np.r_[data, np.zeros(8, np.uint8)].tobytes()
    eights = np.ndarray(n + 1, dtype="<u8", buffer=padded, strides=(1,))
    open_ = np.flatnonzero(before[lead] >= 0)
    while len(open_):
        a, b = lead[open_] + length[open_], before[lead[open_]] + length[open_]
        apart = eights[np.minimum(a, n)] ^ eights[np.minimum(b, n)]
        lowest = apart & (~apart + np.uint64(1))
        same = np.where(apart == 0, 8, np.bitwise_count(lowest - np.uint64(1)) // 8).astype(np.int64)
        length[open_] += same
        open_ = open_[(same == 8) & (length[open_] < needed[open_]) & (np.maximum(a, b) + 8 < n)]
    run = np.cumsum(leads) - 1
    return np.maximum(length[run] - (np.arange(n) - lead[run]), 0)[order]


class Shard:
    """Distinct strings with their suffix array."""

    def __init__(self, texts: list[bytes], width: int):
        self.texts, self.width = texts, width
        self.joined = b"".join(texts)
        self.lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(self.joined, dtype=np.uint8)
        self.left = np.repeat(self.begins + self.lengths, self.lengths) - np.arange(len(self.data))
        self.order = suffix_array(self.data, width)

    def repeated_windows(self) -> np.ndarray:
        """Positions of whole windows that the shard holds more than once."""
        common = common_prefixes(self.data, self.order, self.width)
        group = np.cumsum(common < self.width)
        # Windows that run into the next string keep equal ones together, but do not count.
        whole = self.left[self.order] >= self.width
        return self.order[whole & (np.bincount(group[whole], minlength=group[-1] + 1)[group] > 1)]

    def owners(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        string = np.searchsorted(self.begins, positions, side="right") - 1
        return string, positions - self.begins[string]

    def windows_in(self, other: Shard) -> list[tuple[int, int, int]]:
        """Strings of this shard with their first and last window of each stretch that ``other`` also holds.

        From the last window to the first: a window that is found takes along
        those before it that match too, one that is not rules out all windows
        with its first differing byte.
        """
        width, text = self.width, other.joined
        every, whole = other.order.tolist(), other.order[other.left[other.order] >= width].tolist()
        found = []
        for number, mine in enumerate(self.texts):
            at = len(mine) - width
            while at >= 0:
                window = mine[at : at + width]
                i = bisect_left(whole, window, key=lambda p: text[p : p + width])
                if i < len(whole) and text[whole[i] : whole[i] + width] == window:
                    place = whole[i]
                    begin = int(other.begins[np.searchsorted(other.begins, place, side="right") - 1])
                    more = _common(mine[:at][::-1], text[begin:place][::-1])
                    found.append((number, at - more, at))
                    at -= more + 1
                else:
                    i = bisect_left(every, window, key=lambda p: text[p : p + width])
                    longest = max(_common(window, text[p : p + width]) for p in every[max(i - 1, 0) : i + 1])
                    at -= max(width - longest, 1)
        return found


def _common(a: bytes, b: bytes) -> int:
    """The length of the common prefix."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    differ = np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)
    return int(differ.argmax())


def _with_partners(strings: Strings, distinct: np.ndarray, width: int) -> np.ndarray:
    """The distinct strings that can share a window with another one.

    A window holds the minimiser's gram, and so at least half of its other
    bytes lie on one side of it. Strings that share a window agree there.
    """
    half = (width - GRAM) // 2
    sides = []
    for i in distinct.tolist():
        text, anchor, own = strings.texts[i], int(strings.anchors[i]), int(strings.minimisers[i])
        right = text[anchor : anchor + GRAM + half] if len(text) - anchor >= GRAM + half else None
        left = text[anchor - half : anchor + GRAM] if anchor >= half else None
        sides.append((right and (own, 1, right), left and (own, 0, left)))
    counts = Counter(side for pair in sides for side in pair if side)
    return distinct[[any(side and counts[side] > 1 for side in pair) for pair in sides]]


def _shards(strings: Strings, chosen: np.ndarray) -> Iterator[list[np.ndarray]]:
    """Strings in lists of shards; only the shards of one list can have windows in common."""
    chosen = chosen[np.argsort(strings.minimisers[chosen], kind="stable")]
    sizes = strings.units[chosen]
    edges = np.flatnonzero(np.diff(strings.minimisers[chosen].astype(np.int64), prepend=-1, append=-1))
    held: list[np.ndarray] = []
    size = 0
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        own = int(sizes[a:b].sum())
        if own > SHARD_BYTES:
            part = np.cumsum(sizes[a:b]) // SHARD_BYTES
            yield np.split(chosen[a:b], np.flatnonzero(np.diff(part)) + 1)
            continue
        if size + own > SHARD_BYTES:
            yield [np.concatenate(held)]
            held, size = [], 0
        held.append(chosen[a:b])
        size += own
    if held:
        yield [np.concatenate(held)]


def _repeated_windows(width: int):
    """Finds the windows of a bucket that begin at more than one place, as spans of bytes."""

    def judge(strings: Strings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        first: dict[bytes, int] = {}
        for i, text in enumerate(strings.texts):
            if text:
                known = first.setdefault(text, i)
                if known != i:
                    strings.repeated[[known, i]] = True
        marked = np.flatnonzero(strings.repeated)
        spans = [(marked, strings.starts[marked], strings.starts[marked] + strings.units[marked])]

        def add(string: np.ndarray, begin: np.ndarray, last: np.ndarray) -> None:
            new = ~strings.repeated[string]
            at = strings.starts[string]
            spans.append((string[new], (at + begin)[new], (at + last + width)[new]))

        distinct = np.fromiter(first.values(), dtype=np.int64, count=len(first))
        for group in _shards(strings, _with_partners(strings, distinct, width)):
            shards = [Shard([strings.texts[i] for i in part.tolist()], width) for part in group]
            for part, shard in zip(group, shards, strict=True):
                window = np.sort(shard.repeated_windows())
                edge = np.diff(window, prepend=-2) != 1
                begin = np.flatnonzero(edge)
                stop = np.r_[begin[1:], len(window)][: len(begin)] - 1
                string, offset = shard.owners(window[begin])
                add(part[string], offset, offset + window[stop] - window[begin])
                for other in shards:
                    if other is not shard and (found := np.array(shard.windows_in(other), dtype=np.int64)).size:
                        add(part[found[:, 0]], found[:, 1], found[:, 2])
        return tuple(np.concatenate(x) for x in zip(*spans, strict=True))

    return judge


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in repeats.in_parts(batches):
        sizes, removed, counts, kept = [], [], [], []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            joined = repeats.joined_spans(spans or [])
            edges = [0, *(x for span in joined for x in span), len(text)]
            rest = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            sizes.append(len(text))
            removed.append(len(text) - len(rest))
            counts.append(len(joined))
            kept.append(rest)
        arrays = [pa.array(x, pa.int64()) for x in (sizes, removed, counts)] + [pa.array(kept, pa.binary())]
        made = pa.StructArray.from_arrays(arrays, names=["n_bytes", "n_removed", "n_spans", "bytes"])
        yield pa.RecordBatch.from_arrays([batch.column(0), made], names=["row", "made"])


def remove_repeated_bytes(
    docs: DataFrame, keep: list[str], id: str = "doc_id", text: str = "text", width: int = 400
) -> DataFrame:
    """``row`` (the columns ``keep``) and ``made``: ``n_bytes``, ``n_removed``, ``n_spans`` and the ``bytes`` that are left.

    A string of ``width`` bytes that begins at two or more places, overlapping
    ones included, is removed everywhere. Matches stay within one text and are
    judged on the input. A cut can fall inside a character, so the rest is
    given as bytes. Null texts count as empty; repeated rows are copies of
    each other like any others.
    """
    if width < 2 * GRAM:
        raise ValueError(f"width must be at least {2 * GRAM} bytes")
    rows = repeats.keyed(docs, id, text)
    spans = repeats.repeated_spans(rows, _grams_of, _cut(width), _one_of_each, _repeated_windows(width))
    kept = F.struct(*[F.col("row")[c].alias(c) for c in keep]).alias("row")
    found = rows.select("id", "text_hash", "text", kept).join(spans, ["id", "text_hash"], "left").select("row", "text", "spans")
    fields = [StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans")] + [StructField("bytes", BinaryType())]
    return found.mapInArrow(_remove, StructType([found.schema["row"], StructField("made", StructType(fields), False)]))
