"""Byte-level BPE over forced boundaries.

Two neighbouring bytes that never occur together inside any vocabulary entry
can never end up in one token, so the text may be cut between them before it
is encoded. The fragments between such certain cuts are short and repeat all
the time: each distinct one is encoded once per task and its ids are reused.
Concatenating the fragments' ids gives the ids of the whole text.

The tokenizer first splits a text by a pattern that looks at neighbouring
characters. A certain cut is therefore used only where that pattern must
begin a new match whatever follows: before an ASCII character that is not a
letter or digit, after a letter or digit; and before white space, after a
character that is none.
"""

from __future__ import annotations

import json
import os
from array import array

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField

from aerobook.llm.texts import map_texts

FILE = "byte_bpe_50k.json"
#: Fragments kept per task with their ids; when full, the table starts anew.
REMEMBERED = 400_000
#: Fragments handed to the library at a time: its results take many times their size.
LEARNED_AT_ONCE = 2_000
#: Fragments above this length are encoded each time.
LONGEST_REMEMBERED = 64


def byte_letters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encodes and decodes whole texts with a byte-level BPE file of the tokenizers library.

    ``plain`` takes the strings of special tokens as ordinary text.
    """

    def __init__(self, path: str, plain: bool = False):
        # A task has one core, and every further thread its own memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        letters = byte_letters()
        entries = {i: bytes(letters[c] for c in token) for token, i in stored["model"]["vocab"].items()}
        entries |= {t["id"]: t["content"].encode() for t in stored["added_tokens"]}
        self.entries = [entries.get(i, b"") for i in range(max(entries) + 1)]
        self.cuts = self._certain_cuts()
        self.known: dict[bytes, bytes] = {}

    def _certain_cuts(self) -> np.ndarray:
        """For each pair of bytes (first * 256 + second) whether a text is cut between them."""
        joined = np.zeros((256, 256), dtype=bool)
        for entry in self.entries:
            pair = np.frombuffer(entry, dtype=np.uint8)
            joined[pair[:-1], pair[1:]] = True
        byte = np.arange(256)
        white = (byte == 32) | ((byte >= 9) & (byte <= 13))
        word = np.array([b < 128 and chr(b).isalnum() for b in byte])
        visible = (byte > 32) & (byte < 127)
        fresh = (word[:, None] & ((byte < 128) & ~word)[None, :]) | ((visible | (byte >= 128))[:, None] & white[None, :])
        return (fresh & ~joined).ravel()

    def fragments(self, text: bytes) -> list[bytes]:
        data = np.frombuffer(text, dtype=np.uint8)
        at = np.flatnonzero(self.cuts[data[:-1].astype(np.uint16) * np.uint16(256) + data[1:]]) + 1
        wide = data[at - 1] >= 128
        if wide.any():
            # Only two-byte characters from U+00C0 on are surely no white space.
            lead = data[at - 2]
            at = at[~wide | ((lead >= 0xC3) & (lead < 0xE0))]
        ends = at.tolist()
        return [text[a:b] for a, b in zip([0, *ends], [*ends, len(text)], strict=True)]

    def _learn(self, fragments: list[bytes]) -> dict[bytes, bytes]:
        learned = {}
        for start in range(0, len(fragments), LEARNED_AT_ONCE):
            some = fragments[start : start + LEARNED_AT_ONCE]
            found = self.tokenizer.encode_batch_fast([f.decode() for f in some], add_special_tokens=False)
            learned |= {f: array("I", e.ids).tobytes() for f, e in zip(some, found, strict=True)}
        return learned

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text as packed unsigned 32-bit integers."""
        cut = [self.fragments(t) if t else [] for t in texts]
        new = set().union(*cut).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
            new = set().union(*cut)
        self.known |= self._learn(list(new))
        ids = [b"".join(map(self.known.__getitem__, fragments)) for fragments in cut]
        for fragment in new:
            if len(fragment) > LONGEST_REMEMBERED:
                del self.known[fragment]
        return ids

    def decode(self, ids: bytes) -> str:
        """The text of the ids, special tokens included; broken UTF-8 becomes replacement characters."""
        return b"".join(map(self.entries.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode("utf-8", "replace")


def _coder(tokenizer_dir: str | None) -> ByteBpe:
    return ByteBpe(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], FILE))


def encode(docs: DataFrame, keep: list[str], text: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """``row`` with the columns ``keep`` and ``made.ids``, the token ids of the whole text as packed 32-bit integers.

    A null or empty text has no ids. Repeated rows are encoded like any other.
    ``tokenizer_dir`` defaults to ``TOKENIZER_DIR`` on the executors.
    """

    def make():
        coder = _coder(tokenizer_dir)
        return lambda texts: (coder.encode(texts),)

    return map_texts(docs, text, keep, [StructField("ids", BinaryType(), False)], make)


def decode(encoded: DataFrame, keep: list[str], ids: str = "ids", tokenizer_dir: str | None = None) -> DataFrame:
    """``row`` with the columns ``keep`` and ``made.text``, the text that the packed ids stand for; null ids give an empty text."""

    def make():
        coder = _coder(tokenizer_dir)
        return lambda packed: ([coder.decode(i) for i in packed],)

    return map_texts(encoded, ids, keep, [StructField("text", StringType(), False)], make)


def round_trip(docs: DataFrame, keep: list[str], text: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """``encode`` and ``decode`` in one pass: ``row`` with the columns ``keep``, ``made.ids`` and ``made.text``."""

    def make():
        coder = _coder(tokenizer_dir)

        def work(texts: list[bytes]) -> tuple:
            ids = coder.encode(texts)
            return ids, [coder.decode(i) for i in ids]

        return work

    return map_texts(docs, text, keep, [StructField("ids", BinaryType(), False), StructField("text", StringType(), False)], make)
