"""Bringing equal passages of different documents together.

A passage is a window of ``width`` consecutive units (words or bytes). Each
window has a minimiser: the smallest hash among the short grams it holds, the
leftmost on ties. Neighbouring windows mostly share theirs, so a run of them
travels as one packed string to the bucket that the minimiser names. Equal
windows have equal minimisers and so always meet.

Grams that stand at very many places, such as those of a line that a third of
all documents hold, would bring too many different windows into one bucket.
They rank behind all other grams, the more common ones last, so a window goes
where its rarer words lead it. Which grams are common is estimated from some
pieces of the corpus. That only decides where windows meet: equal windows meet
with any ranking, and all windows are compared.

A batch of documents sends one compressed parcel to each bucket. The number of
buckets follows the size of the corpus, so a bucket has a steady size.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerobook.llm.texts import parts_of, prefer_small_batches

#: Text that gives one bucket; its packed strings take about three times as much.
BUCKET_BYTES = 4_000_000
#: Text that is packed at a time.
PART_BYTES = 4_000_000
#: Text that is hashed at a time.
HASHED_BYTES = 1_000_000
#: Common grams are counted in one of so many pieces of text, and a piece has so many bytes at most.
PIECES = 256
PIECE_BYTES = 16_384
#: Places at which a gram stands before it is common: the strings around them come near to filling a bucket.
COMMON_PLACES = 20_000
#: Common grams that are ranked at most, the most common ones first, since every task holds them.
MAX_COMMON = 1_000_000
ORDER = np.uint64(32)
SPANS = "id long, text_hash long, start long, end long"


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit hashes evenly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word ``data[start:end]``; words must be separated by single bytes and fill ``data``."""
    if not len(starts):
        return np.empty(0, np.uint64)
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.r_[starts, len(data)]))
    powers = np.cumprod(np.full(int(place.max()) + 1, 0x100000001B3, np.uint64))
    terms = (data.astype(np.uint64) + np.uint64(1)) * powers[place]
    terms[ends[ends < len(data)]] = 0
    return mixed(np.add.reduceat(terms, starts) + (ends - starts).astype(np.uint64))


class Ranking:
    """Puts common grams behind all others; ``common`` has their hashes from the rarest to the most common."""

    def __init__(self, common: np.ndarray):
        self.ranks = np.argsort(common)
        self.common = common[self.ranks]
        self.seen = np.zeros(1 << 20, dtype=bool)
        self.seen[common >> np.uint64(44)] = True

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        if not len(self.common):
            return grams
        ranked = grams >> np.uint64(1)
        maybe = np.flatnonzero(self.seen[grams >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.common, grams[maybe]), len(self.common) - 1)
        held = self.common[at] == grams[maybe]
        ranked[maybe[held]] = np.uint64(1 << 63) | (self.ranks[at[held]].astype(np.uint64) << ORDER)
        return ranked


def minimiser_runs(grams: np.ndarray, per_window: int, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with a common minimiser: first window, number of windows, the minimiser and its place in the run.

    ``grams`` has a hash for each gram, a window begins at each gram and holds
    ``per_window`` of them. ``bounds`` (pairs of first and last plus one) names
    the windows that lie within one document.
    """
    least = (grams & ~np.uint64(0xFFFFFFFF)) | np.arange(len(grams), dtype=np.uint64)
    span = 1
    while span < per_window:
        step = min(span, per_window - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    change = np.zeros(len(least) + 1, dtype=bool)
    change[1:-1] = least[1:] != least[:-1]
    inside = np.zeros(len(least) + 1, dtype=np.int8)
    inside[bounds[:, 0]] += 1
    inside[bounds[:, 1]] -= 1
    change |= inside != 0
    change[bounds[:, 0]] = True
    edges = np.flatnonzero(change)
    inside = np.cumsum(inside[:-1])
    edges = np.append(edges, len(least)) if len(edges) and edges[-1] < len(least) else edges
    first, count = edges[:-1], np.diff(edges)
    held = inside[first] > 0
    first, count = first[held], count[held]
    place = (least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64) - first
    return first, count, least[first] >> ORDER, place


@dataclass
class Strings:
    """Packed strings with the place of each: its document, first unit and number of units.

    ``anchors`` tells where in the string its minimiser stands. ``repeated``
    marks strings that are known to be repeated as a whole; they may travel
    without their text. Minimisers and anchors only travel if ``anchored``.
    """

    texts: list[bytes]
    minimisers: np.ndarray
    ids: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    units: np.ndarray
    anchors: np.ndarray
    repeated: np.ndarray
    anchored: bool = True

    def take(self, at: np.ndarray) -> Strings:
        return Strings([self.texts[i] for i in at.tolist()], *(x[at] for x in self._columns()))

    def _columns(self) -> tuple[np.ndarray, ...]:
        return self.minimisers, self.ids, self.hashes, self.starts, self.units, self.anchors, self.repeated

    def pack(self) -> bytes:
        """All strings in one piece, in which the columns hold their bytes by place, so that leading zeros compress to nothing."""
        lengths = np.fromiter(map(len, self.texts), dtype=np.int32, count=len(self.texts))
        columns = [(c.dtype.str, c.view(np.uint8).reshape(len(c), -1).T.tobytes()) for c in (lengths, *self._columns())]
        return pickle.dumps((len(lengths), columns, b"".join(self.texts)), protocol=5)

    @staticmethod
    def unpack(parcels: list[bytes]) -> Strings:
        texts: list[bytes] = []
        columns = []
        for parcel in parcels:
            count, packed, joined = pickle.loads(parcel)
            lengths, *rest = (np.frombuffer(c, np.uint8).reshape(-1, count).T.copy().view(kind).ravel() for kind, c in packed)
            ends = np.cumsum(lengths).tolist()
            texts += [joined[a:b] for a, b in zip([0, *ends], ends, strict=False)]
            columns.append(rest)
        return Strings(texts, *(np.concatenate(c) for c in zip(*columns, strict=True)))


def _counted(grams: Callable) -> Callable:
    """Pieces of text become rows (gram, places)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, places = np.unique(grams(batch.column(0).to_pylist()), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(places, pa.int64())], names=["gram", "places"])

    return run


def common_grams(docs: DataFrame, grams: Callable) -> np.ndarray:
    """The hashes of grams that stand at more than about ``COMMON_PLACES`` places, from the rarest to the most common."""
    numbers = F.sequence(F.lit(0), F.floor(F.octet_length("text") / PIECE_BYTES).cast("int"))
    chosen = F.filter(numbers, lambda i: F.pmod(F.xxhash64("id", "text_hash", i), F.lit(PIECES)) == 0)
    pieces = docs.select("text", F.explode(chosen).alias("number")).select(
        F.substring("text", F.col("number") * PIECE_BYTES + 1, F.lit(PIECE_BYTES)).alias("piece")
    )
    counted = pieces.mapInArrow(_counted(grams), "gram long, places long").groupBy("gram").agg(F.sum("places").alias("places"))
    common = counted.where(F.col("places") * PIECES > COMMON_PLACES).orderBy(F.desc("places"), "gram").limit(MAX_COMMON).toArrow()
    found, places = (common.column(c).to_numpy() for c in ("gram", "places"))
    return found[np.lexsort((found, places))].view(np.uint64)


def _parcels(cut: Callable, merge: Callable, buckets: int, common: np.ndarray) -> Callable:
    """Rows (id, text hash, text) become rows (bucket, parcel)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        ranking = Ranking(common)
        for batch in batches:
            ids, hashes = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            whole = batch.column(2).to_pylist()
            sizes = list(map(len, whole))
            for a, b in parts_of(sizes, PART_BYTES):
                found = []
                for c, d in parts_of(sizes[a:b], HASHED_BYTES):
                    texts, doc, *rest = cut(whole[a + c : a + d], ranking)
                    found.append((texts, doc + (a + c), *rest))
                texts = [t for f in found for t in f[0]]
                doc, minimisers, *places = (np.concatenate([f[i] for f in found]) for i in range(1, 6))
                strings = merge(Strings(texts, minimisers, ids[doc], hashes[doc], *places, np.zeros(len(texts), bool)))
                # Strings without their text are settled and need not meet others, so copies of one passage spread.
                open_ = np.fromiter(map(bool, strings.texts), dtype=bool, count=len(strings.texts))
                key = np.where(open_, strings.minimisers, strings.ids.astype(np.uint64))
                bucket = (mixed(key) % np.uint64(buckets)).astype(np.int64)
                if not strings.anchored:
                    strings.minimisers, strings.anchors = np.zeros_like(strings.minimisers), np.zeros_like(strings.anchors)
                order = np.argsort(bucket, kind="stable")
                edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
                rows = [
                    (int(bucket[order[x]]), packer.compress(strings.take(order[x:y]).pack()))
                    for x, y in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())],
                    names=["bucket", "parcel"],
                )

    return run


def _bucket_spans(judge: Callable) -> Callable:
    """A bucket's parcels become the spans that ``judge`` finds: document and first and last plus one unit."""

    def run(table: pa.Table) -> pa.Table:
        opener = zstandard.ZstdDecompressor()
        strings = Strings.unpack([opener.decompress(p) for p in table.column("parcel").to_pylist()])
        string, start, end = judge(strings)
        columns = [strings.ids[string], strings.hashes[string], start, end]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["id", "text_hash", "start", "end"])

    return run


def keyed(docs: DataFrame, id: str, text: str) -> DataFrame:
    """``id`` (null: the smallest number), ``text_hash``, ``text`` as bytes (null: empty) and the whole ``row``."""
    whole = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    return docs.select(
        F.coalesce(F.col(id).cast("long"), F.lit(-(2**63))).alias("id"),
        F.xxhash64(whole).alias("text_hash"),
        whole.alias("text"),
        F.struct("*").alias("row"),
    )


def repeated_spans(docs: DataFrame, grams: Callable, cut: Callable, merge: Callable, judge: Callable) -> DataFrame:
    """The spans of each document that hold repeated windows: ``id``, ``text_hash`` and ``spans`` (start, end).

    ``docs`` comes from ``keyed``. ``grams`` hashes the grams of texts. ``cut``
    packs texts into strings, given a ranking of grams, and returns them with
    the text number, minimiser, start, units and anchor of each,
    ``merge`` settles what repeats within one batch before anything is sent, ``judge``
    finds the repeated windows of a bucket.
    """
    prefer_small_batches(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-size // BUCKET_BYTES))
    parcels = docs.select("id", "text_hash", "text").mapInArrow(
        _parcels(cut, merge, buckets, common_grams(docs, grams)), "bucket long, parcel binary"
    )
    spans = parcels.groupBy("bucket").applyInArrow(_bucket_spans(judge), SPANS)
    return spans.groupBy("id", "text_hash").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches whose second column, ``text``, has few bytes each, however many a batch of Spark's holds."""
    for batch in batches:
        for start, end in parts_of(pc.binary_length(batch.column(1)).to_pylist(), HASHED_BYTES):
            yield batch.slice(start, end - start)


def joined_spans(spans: list[dict]) -> list[tuple[int, int]]:
    """The spans in order; those that overlap or touch become one."""
    joined: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([start, end])
    return [tuple(s) for s in joined]
