"""The alignment of two tokenizers against a plain version, on made-up texts."""

import hashlib
import os
from collections import Counter

import pytest

from aerobook.llm import alignment, bpe, token_counts
from tests.llm.test_corpus_operators import TOKENIZERS, made_up_texts, needs_tokenizers


def spans(tokens: list[tuple[int, bytes]]) -> list[tuple[int, int, int]]:
    found, at = [], 0
    for i, data in tokens:
        found.append((i, at, at + len(data)))
        at += len(data)
    return found


def plain_alignment(docs: list[tuple]) -> list[tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(TOKENIZERS, bpe.FILE))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(TOKENIZERS, token_counts.FILE))
    letters = bpe.byte_letters()
    piece = lambda p: bytes([int(p[3:5], 16)]) if p.startswith("<0x") and len(p) == 6 else p.replace("▁", " ").encode()
    aligned = []
    for i, text in docs:
        whole = " " + (text or "")
        a = spans([(x, bytes(letters[c] for c in first.id_to_token(x))) for x in first.encode(whole, add_special_tokens=False).ids])
        b = spans([(x, piece(second.id_to_piece(x))) for x in second.encode(text or "")])
        joined = b"".join(piece(second.id_to_piece(x)) for x, _, _ in b)
        if not text or joined != whole.encode():
            aligned.append((i, [], [], [], []))
            continue
        links = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
        cuts = sorted({e for *_, e in a} & {f for *_, f in b})
        groups = [[[x for x, s, e in side if start <= s and e <= end] for side in (a, b)] for start, end in zip([0, *cuts], cuts, strict=False)]
        aligned.append((i, a, b, groups, links))
    counts = Counter(link for *_, links in aligned for link in links)
    top: dict = {}
    for (_, y), n in counts.items():
        top[y] = max(top.get(y, 0), n)
    found = []
    for i, a, b, groups, links in aligned:
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        digest = hashlib.sha256(written.encode()).hexdigest() if a else ""
        best = sum(counts[link] == top[link[1]] for link in links)
        found.append((i, len(a), len(b), len(groups), len(links), best, sum(counts[link] for link in links), digest))
    return found


@needs_tokenizers
@pytest.mark.parametrize("part_bytes", [2_000_000, 500])
def test_alignment(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(alignment, "PART_BYTES", part_bytes)
    texts = [*made_up_texts(25), "▁ not given back", "<s>", "<0x41>", "tab\tand\x00zero", "🙂🙂 naïveté", "  two", " "]
    docs = [*enumerate(texts), (3, texts[3]), (None, texts[4]), *((1000 + i, texts[0]) for i in range(30))]
    table = spark.createDataFrame([(i, t, b"x") for i, t in docs], "doc_id long, text string, content binary").repartition(3)
    order = lambda row: (row[0] is None, row)
    columns = ["id", *alignment.MEASURES, "n_best", "count_sum", "groups_sha256"]
    found = alignment.align_tokenizers(table).select(columns).collect()
    assert sorted(map(tuple, found), key=order) == sorted(plain_alignment(docs), key=order)
    assert alignment.align_tokenizers(table.where("false")).count() == 0
