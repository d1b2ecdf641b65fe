"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints that differ in few bits are found without comparing all pairs.
A fingerprint is embedded as the number of ones in each of its 32 two-bit
segments. The Manhattan distance of two embeddings is never larger than the
number of differing bits, so pairs within ``max_bits`` bits are neighbours in
that space. They are found by a range join on grids: the segments are split
into ``max_bits + 3`` groups, and a pair within the range agrees on at least
three whole groups, so it shares a cell in one of the grids made of three
groups. Within a cell the Manhattan distance is checked first, then the bits.

Copies cost nothing: only distinct fingerprints enter the join. A cell with
many fingerprints gives links that connect its near ones, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField
from xxhash import xxh64_intdigest

from aerobook.llm.components import components
from aerobook.llm.storage import stored
from aerobook.llm.texts import LOWER, map_texts

SEED = 42
EVEN_BITS = 0x5555555555555555
SHARED_GROUPS = 3
#: Cells up to this size compare all their fingerprints at once; in larger ones each search drops what it has linked.
SMALL_CELL = 8


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number; 0 without words.

    A-Z are folded, words end at ASCII white space, repeated shingles count
    each time. A text shorter than a shingle is one shingle. A bit is set if it
    is set in more than half of the shingles' XXH64 values.
    """
    words = text.translate(LOWER).split()
    if not words:
        return 0
    if len(words) <= shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*[words[i:] for i in range(shingle)], strict=False))
    hashes = np.array([xxh64_intdigest(s, SEED) for s in shingles], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones.astype(np.int64) > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, keep: list[str], text: str = "text", shingle: int = 3) -> DataFrame:
    """``row`` with the columns ``keep`` and ``made.fingerprint`` for every document; null texts count as empty."""
    fields = [StructField("fingerprint", LongType(), False)]
    return map_texts(docs, text, keep, fields, lambda: lambda texts: ([fingerprint(t, shingle) for t in texts],))


def segment_counts(bits):
    """The ones in each two-bit segment, written as 00, 01 or 11, for a Spark column or a numpy array.

    In this code the number of differing bits is the Manhattan distance of the counts.
    """
    if isinstance(bits, np.ndarray):
        shifted = bits >> np.uint64(1)
        even = np.uint64(EVEN_BITS)
        return ((bits | shifted) & even) | ((bits & shifted & even) << np.uint64(1))
    shifted, even = F.shiftrightunsigned(bits, 1), F.lit(EVEN_BITS)
    either, both = bits.bitwiseOR(shifted).bitwiseAND(even), bits.bitwiseAND(shifted).bitwiseAND(even)
    return either.bitwiseOR(F.shiftleft(both, 1))


def grids(max_bits: int) -> list[int]:
    """For each grid the mask of the segments that make up its cells, as signed 64-bit numbers."""
    groups = max_bits + SHARED_GROUPS
    if groups > 32:
        raise ValueError("max_bits must be 29 or less")
    masks = [sum(3 << (2 * s) for s in range(g, 32, groups)) for g in range(groups)]
    return [m - (1 << 64) if m >> 63 else m for m in map(sum, combinations(masks, SHARED_GROUPS))]


def _near(one, many: np.ndarray, max_bits: int) -> np.ndarray:
    apart = np.bitwise_count(segment_counts(many) ^ segment_counts(np.atleast_1d(one))) <= max_bits
    near = np.flatnonzero(apart)
    one = one if np.ndim(one) == 0 else one[near]
    return near[np.bitwise_count(many[near] ^ one) <= max_bits]


def _link_cell(values: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect the same fingerprints as all near pairs would: each is reached once."""
    links, rest = [], values
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = _near(one, rest, max_bits)
            if len(near):
                links.append((np.full(len(near), one), rest[near]))
                reached.extend(rest[near])
                rest = np.delete(rest, near)
    return links


def _link_cells(max_bits: int):
    """Reads rows (grid, cell, fingerprint) sorted by cell and gives links; a cell may span batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3

        def links(columns) -> pa.RecordBatch:
            grid, cell, value = columns
            value = value.view(np.uint64)
            new = np.flatnonzero((grid[1:] != grid[:-1]) | (cell[1:] != cell[:-1])) + 1
            starts, ends = np.r_[0, new], np.r_[new, len(cell)]
            sizes = ends - starts
            found = []
            group = np.repeat(np.arange(len(sizes)), sizes)
            small = np.flatnonzero((sizes > 1)[group] & (sizes <= SMALL_CELL)[group])
            for step in range(1, SMALL_CELL):
                first = small[small + step < len(cell)]
                first = first[group[first] == group[first + step]]
                near = _near(value[first], value[first + step], max_bits)
                found.append((value[first[near]], value[first[near] + step]))
            for i in np.flatnonzero(sizes > SMALL_CELL):
                found += _link_cell(value[starts[i] : ends[i]], max_bits)
            a, b = (np.concatenate([x[i] for x in found]).view(np.int64) for i in (0, 1))
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            held = [np.r_[h, c.to_numpy(zero_copy_only=False).astype(np.int64)] for h, c in zip(held, batch.columns, strict=True)]
            grid, cell, _ = held
            last = int(np.flatnonzero((grid != grid[-1]) | (cell != cell[-1]))[-1]) + 1 if (grid[0], cell[0]) != (grid[-1], cell[-1]) else 0
            if last:
                yield links([h[:last] for h in held])
                held = [h[last:] for h in held]
        if len(held[0]):
            yield links(held)

    return run


def link_fingerprints(values: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``fingerprint``) that connect all pairs within ``max_bits``."""
    code = segment_counts(F.col("fingerprint"))
    cells = F.array(*[code.bitwiseAND(F.lit(mask)) for mask in grids(max_bits)])
    placed = values.select(F.posexplode(cells).alias("grid", "cell"), "fingerprint")
    return (
        placed.repartition("grid", "cell")
        .sortWithinPartitions("grid", "cell")
        .mapInArrow(_link_cells(max_bits), "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """``id``, ``text_hash``, ``fingerprint`` and ``component`` for every document.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component`` is the smallest id reachable over any number of links,
    the document's own included. Documents without words share fingerprint
    zero and are linked like any others. Null ids take part, but name a
    component only if it has no other id. Repeated rows stay.
    """
    source = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    prints = fingerprints(source, ["id", "text_hash"], "text", shingle).select("row.*", "made.fingerprint")
    prints = stored(prints, "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct-fingerprints")
    linked = components(link_fingerprints(distinct, max_bits))
    members = distinct.join(linked, distinct["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "id", F.coalesce("component", "fingerprint").alias("group")
    )
    names = members.groupBy("group").agg(F.min("id").alias("component"))
    return prints.join(members.select("fingerprint", "group").join(names, "group").drop("group"), "fingerprint").select(
        "id", "text_hash", "fingerprint", "component"
    )


def keep_one_of_each(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that with the smallest id, null ids last.

    Rows that repeat an id are told apart by their text; of identical rows one stays.
    """
    found = near_duplicates(docs, id, text, shingle, max_bits)
    smallest = F.min(F.struct(F.col("id").isNull(), F.struct("id", "text_hash").alias("key")))
    first = found.groupBy("component").agg(smallest.alias("first")).select("first.key")
    rows = docs.select(F.struct(F.col(id).alias("id"), F.xxhash64(text).alias("text_hash")).alias("key"), F.struct("*").alias("row"))
    same = Window.partitionBy("key").orderBy("key")
    return (
        rows.join(first, "key", "left_semi").withColumn("copy", F.row_number().over(same)).where("copy = 1").select("row.*")
    )
