"""How the tokens of two tokenizers lie over each other.

Both tokenizers cut the same bytes, a space and the text. Where tokens of both
end at the same byte, a group of aligned tokens ends. Two tokens are linked if
their bytes overlap, and a pair of ids counts as often as it is linked in the
whole corpus.

Texts are shuffled by their full text first, so each distinct one is tokenised
and aligned once, however many documents share it; its links count for all of
them. Texts that are aligned together keep their pairs in a common list, which
is joined with the corpus counts. The measures then return to the documents.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerobook.llm import bpe, token_counts
from aerobook.llm.storage import stored
from aerobook.llm.texts import parts_of, prefer_small_batches

#: Text that is aligned at a time.
PART_BYTES = 1_000_000
MEASURES = ["n_a", "n_b", "n_groups", "n_links"]
ALIGNED = (
    "content binary, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "list binary, numbers binary, times binary, pairs array<long>, links array<long>"
)
MEASURED = "content binary, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class Pieces:
    """A sentencepiece model with the bytes of its pieces."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.entries = [
            bytes([int(n[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", n) else n.replace("▁", " ").encode() for n in names
        ]

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self.model.encode([t.decode() for t in texts], num_threads=1)]


class Aligner:
    """Aligns the tokens of whole texts."""

    def __init__(self, tokenizer_dir: str):
        self.a = bpe.ByteBpe(os.path.join(tokenizer_dir, bpe.FILE), plain=True)
        self.b = Pieces(os.path.join(tokenizer_dir, token_counts.FILE))
        self.sizes = [np.fromiter(map(len, x.entries), np.int64, len(x.entries)) for x in (self.a, self.b)]
        #: Each id as written in the list of groups: followed by another of its side, and as the last one there.
        self.names = [f"{i}{end}" for x, ends in ((self.a, ",|"), (self.b, ",;")) for i in range(len(x.entries)) for end in ends]

    def tokens(self, texts: list[bytes]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """The texts that both tokenizers give back whole, with their ids."""
        spaced = [b" " + t for t in texts]
        a = [np.frombuffer(ids, np.uint32).astype(np.int64) for ids in self.a.encode(spaced)]
        b = self.b.encode(texts)
        whole = [
            i for i, text in enumerate(spaced) if len(text) > 1
            and all(b"".join(map(x.entries.__getitem__, ids[i].tolist())) == text for x, ids in ((self.a, a), (self.b, b)))
        ]
        return np.array(whole, np.int64), [a[i] for i in whole], [b[i] for i in whole]

    def align(self, texts: list[bytes]) -> dict[str, list]:
        """Numbers of tokens, groups and links of each text, the digest of its groups, and all links (``text``, ``pair``)."""
        whole, a, b = self.tokens(texts)
        found = {c: np.zeros(len(texts), np.int64) for c in MEASURES} | {"groups_sha256": [""] * len(texts)}
        if not len(whole):
            return found | {"text": whole, "pair": whole}
        sides = [np.concatenate(a), np.concatenate(b)]
        ends = [np.cumsum(sizes[ids]) for sizes, ids in zip(self.sizes, sides, strict=True)]
        marks = np.zeros((2, int(ends[0][-1]) + 1), dtype=bool)
        for side in (0, 1):
            marks[side, ends[side]] = True
        at = np.flatnonzero(marks.any(axis=0))
        marks = marks[:, at]
        # Every stretch between two ends lies in one token of each side: a link.
        a_at, b_at = np.cumsum(marks, axis=1) - marks
        together = marks.all(axis=0)
        group = np.cumsum(together) - together
        text_ends = np.cumsum([self.sizes[0][ids].sum() for ids in a])
        text = np.searchsorted(text_ends, at)
        found["n_a"][whole], found["n_b"][whole] = list(map(len, a)), list(map(len, b))
        found["n_links"][whole] = np.bincount(text, minlength=len(whole))
        found["n_groups"][whole] = np.bincount(text[together], minlength=len(whole))

        # Written side by side: the a tokens of a group, then its b tokens.
        group_a, group_b = group[marks[0]], group[marks[1]]
        written = np.empty(len(group_a) + len(group_b), np.int64)
        last_b = np.r_[group_b[1:] != group_b[:-1], True]
        last_a = np.r_[group_a[1:] != group_a[:-1], True]
        written[np.arange(len(group_a)) + np.searchsorted(group_b, group_a)] = 2 * sides[0] + last_a
        written[np.arange(len(group_b)) + np.searchsorted(group_a, group_b, side="right")] = 2 * (sides[1] + len(self.a.entries)) + last_b
        edges = np.r_[0, np.cumsum(found["n_a"][whole] + found["n_b"][whole])].tolist()
        for i, start, end in zip(whole.tolist(), edges[:-1], edges[1:], strict=True):
            groups = "".join(map(self.names.__getitem__, written[start:end].tolist()))
            found["groups_sha256"][i] = hashlib.sha256(groups[:-1].encode()).hexdigest()
        return found | {"text": whole[text], "pair": (sides[0][a_at] << 32) | sides[1][b_at]}


def _align(tokenizer_dir: str | None) -> Callable:
    """Rows (text, copies) become rows of ``ALIGNED``; the first of each part also holds the part's pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(tokenizer_dir or os.environ["TOKENIZER_DIR"])
        for whole in batches:
            for start, end in parts_of(pc.binary_length(whole.column(0)).to_pylist(), PART_BYTES):
                texts, copies = (whole.column(i).slice(start, end - start) for i in (0, 1))
                texts = texts.to_pylist()
                found = aligner.align(texts)
                pairs, number = np.unique(found["pair"], return_inverse=True)
                links = np.bincount(number, copies.to_numpy()[found["text"]], len(pairs)).astype(np.int64)
                held, times = np.unique((found["text"] << 32) | number, return_counts=True)
                edges = np.searchsorted(held, np.arange(len(texts) + 1) << 32).tolist()
                packed = [x.astype(np.int32) for x in (held & 0xFFFFFFFF, times)]
                content = [hashlib.sha256(t).digest() for t in texts]
                rest = [None] * (len(texts) - 1)
                columns = [
                    content, *(found[c] for c in MEASURES), found["groups_sha256"], [content[0]] * len(texts),
                    *([x[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)] for x in packed),
                    [pairs, *rest], [links, *rest],
                ]
                kinds = [pa.binary(), *[pa.int64()] * 4, pa.string(), *[pa.binary()] * 3, *[pa.list_(pa.int64())] * 2]
                names = [c.split()[0] for c in ALIGNED.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    return run


def _measure(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """Adds the corpus counts of a part's pairs up over the links of each of its texts."""
    counts = np.zeros((2, pairs.num_rows), np.int64)
    for row, column in enumerate(("best", "count")):
        counts[row, pairs.column("number").to_numpy()] = pairs.column(column).to_numpy()
    n_best, count_sum = [], []
    for numbers, times in zip(texts.column("numbers").to_pylist(), texts.column("times").to_pylist(), strict=True):
        sums = counts[:, np.frombuffer(numbers, np.int32)] @ np.frombuffer(times, np.int32).astype(np.int64)
        n_best.append(int(sums[0]))
        count_sum.append(int(sums[1]))
    kept = texts.select(["content", *MEASURES])
    return kept.append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64())).append_column(
        "groups_sha256", texts.column("groups_sha256")
    )


def align_tokenizers(docs: DataFrame, id: str = "doc_id", text: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """How well two tokenizers agree on every row of ``docs``.

    Returns ``id``, the numbers of tokens ``n_a`` and ``n_b``, of groups and of
    links, ``n_best`` (links whose pair is the most frequent one of its ``b``
    id in the corpus, ties included), ``count_sum`` (the corpus counts of the
    pairs, over all links) and ``groups_sha256``. Texts that are null, empty or
    not given back whole by both tokenizers have zeros and an empty digest.
    Repeated rows count each time.
    """
    prefer_small_batches(docs.sparkSession)
    whole = F.coalesce(F.col(text), F.lit(""))
    distinct = docs.groupBy(whole.alias("text")).agg(F.count(F.lit(1)).alias("copies"))
    aligned = stored(distinct.select(F.col("text").cast("binary"), "copies").mapInArrow(_align(tokenizer_dir), ALIGNED), "aligned")

    listed = aligned.where("pairs IS NOT NULL").select("list", F.posexplode(F.arrays_zip("pairs", "links")).alias("number", "link"))
    listed = listed.select("list", "number", F.col("link.pairs").alias("pair"), F.col("link.links").alias("links"))
    counts = stored(listed.groupBy("pair").agg(F.sum("links").alias("count")), "pairs")
    b = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).alias("b")
    top = counts.groupBy(b).agg(F.max("count").alias("top"))
    judged = counts.select("pair", "count", b).join(top, "b").select("pair", "count", (F.col("count") == F.col("top")).cast("long").alias("best"))
    known = listed.join(judged, "pair").select(F.col("list").alias("of"), "number", "count", "best")

    measured = aligned.drop("pairs", "links").groupBy("list").cogroup(known.groupBy("of")).applyInArrow(_measure, MEASURED)
    rows = docs.select(F.col(id).alias("id"), F.unhex(F.sha2(whole, 256)).alias("content"))
    return rows.join(stored(measured, "measured"), "content").drop("content")
