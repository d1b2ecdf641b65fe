"""What the corpus jobs return, against plain versions, on made-up tables with odd rows and on empty tables."""

import os
import struct
import tempfile
import zlib

import pytest

from aerobook.llm import jobs, licenses
from tests.llm import brute
from tests.llm.test_corpus_operators import TOKENIZERS, made_up_texts, needs_tokenizers

PAGES = [
    (1, "http://a.example.NET/x"), (2, "https://example.net/en/1"), (3, "http://www.example.com/de?x"),
    (4, "https://b.org/fr/"), (5, "http://example.com/de/a#b"), (6, "no scheme"), (7, None), (8, "http://c.org/it/"),
]
TOKENIZER_JOBS = (jobs.bpe_round_trip, jobs.document_token_counts, jobs.tokenizer_alignment)
OTHER_JOBS = (
    jobs.benchmark_passages, jobs.near_duplicate_groups, jobs.repeated_passages, jobs.repeated_bytes, jobs.license_scan,
    jobs.url_verdicts, jobs.quality_scores, jobs.quality_verdicts, jobs.spelling_variants, jobs.nearest_vectors,
)


@pytest.fixture(scope="module")
def texts():
    """Invented texts; the last ones name licences."""
    return dict(enumerate([*made_up_texts(), "The MIT\nLicense, or the Apache License.", "GNU general-public license; mit license MIT LICENSE"]))


@pytest.fixture(scope="module")
def benchmark(texts):
    return [(10, " ".join(brute.WORDS.findall(texts[0])[4:30])), (9, "one"), (9, texts[3]), (8, None), (7, "!?"), (6, "not to be found")]


def write_tables(spark, folder, texts, benchmark, pages):
    rows = {
        "documents": ([(i, t, "en", "web") for i, t in texts.items()], "doc_id long, text string, lang string, source string"),
        "benchmark": (benchmark, "item_id long, text string"),
        "labels": ([(i, i % 2, 0) for i in texts], "doc_id long, quality int, toxic int"),
        "pages": (pages, "page_id long, url string"),
        "embeddings": ([(i, [float(i % 7), 0.5]) for i in texts], "vec_id long, embedding array<float>"),
    }
    for name, (data, schema) in rows.items():
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def tables(spark, scratch, texts, benchmark):
    return write_tables(spark, tempfile.mkdtemp(prefix="corpus-", dir=scratch), texts, benchmark, PAGES)


@pytest.fixture(scope="module")
def empty_tables(spark, scratch):
    return write_tables(spark, tempfile.mkdtemp(prefix="empty-", dir=scratch), {}, [], [])


def found(job, spark, tables, columns):
    rows = job(spark, tables).select(*columns.split()).collect()
    by_id = {r[0]: tuple(r[1:]) for r in rows}
    assert len(by_id) == len(rows)
    return by_id


def test_benchmark_passages(spark, tables, texts, benchmark):
    want = {}
    for i, text in texts.items():
        n_words, n_hit, items = brute.benchmark_hits(text, benchmark)
        want[i] = (n_words, n_hit, len(items), brute.sha(",".join(sorted(map(str, items)))), n_hit > 0)
    assert found(jobs.benchmark_passages, spark, tables, "doc_id n_words n_hit n_items items_sha256 contaminated") == want


def test_near_duplicate_groups(spark, tables, texts):
    prints = {i: brute.fingerprint(t) for i, t in texts.items()}
    groups = brute.groups(prints, 3)
    want = {i: (f"{prints[i]:016x}", groups[i]) for i in texts}
    assert found(jobs.near_duplicate_groups, spark, tables, "doc_id fingerprint component_id") == want


def test_repeated_passages(spark, tables, texts):
    kept = brute.without_repeated_words(list(texts.items()), 20)
    count = lambda text: len(brute.WORDS.findall(text or ""))
    want = {i: (count(t), count(t) - count(kept[i]), brute.sha(kept[i])) for i, t in texts.items()}
    assert any(removed for _, removed, _ in want.values())
    assert found(jobs.repeated_passages, spark, tables, "doc_id n_words n_removed kept_sha256") == want


def test_repeated_bytes(spark, tables, texts):
    kept = brute.without_repeated_bytes(list(texts.values()), 400)
    size = lambda text: len((text or "").encode())
    want = {i: (size(t), size(t) - len(k), brute.sha(k)) for (i, t), k in zip(texts.items(), kept, strict=True)}
    assert any(removed for _, removed, _ in want.values())
    assert found(jobs.repeated_bytes, spark, tables, "doc_id n_bytes n_removed kept_sha256") == want


def test_license_scan(spark, tables, texts):
    want = {}
    for i, text in texts.items():
        words = brute.ALNUM.findall((text or "").translate(brute.FOLD))
        places = [
            (at, label) for phrase, label in licenses.PHRASES.items() for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.split()
        ]
        starts = [at for at, _ in places]
        want[i] = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))
    assert want[max(texts)][1:] == (3, 1, 6, "gpl,mit")
    assert found(jobs.license_scan, spark, tables, "doc_id n_words n_base first_word last_word base_labels") == want
    labels = found(jobs.license_scan, spark, tables, "doc_id base_labels labels score")
    assert all(set(base.split(",")) - {""} <= set(every.split(",")) and 0 <= score <= 1 for base, every, score in labels.values())


def test_url_verdicts(spark, tables):
    judged = found(jobs.url_verdicts, spark, tables, "page_id host path rule verdict")
    assert {i: row[:3] for i, row in judged.items()} == {
        1: ("a.example.net", "/x", "net/"),
        2: ("example.net", "/en/1", "example.net/en/"),
        3: ("www.example.com", "/de", None),
        4: ("b.org", "/fr/", "org/fr/"),
        5: ("example.com", "/de/a", "example.com/de/"),
        6: ("", "", None),
        7: ("", "", None),
        8: ("c.org", "/it/", None),
    }
    assert [judged[i][3] for i in (1, 2, 4, 5)] == ["block", "allow", "allow", "block"]
    assert {row[3] for row in judged.values()} <= {"allow", "block"}


def test_quality_scores_and_verdicts(spark, tables, texts):
    scores = found(jobs.quality_scores, spark, tables, "doc_id held_out score predicted")
    assert {i: held for i, (held, _, _) in scores.items()} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in texts}
    assert all(0 <= score <= 1 and predicted == (score >= 0.5) for _, score, predicted in scores.values())
    verdicts = found(jobs.quality_verdicts, spark, tables, "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept")
    for i, text in texts.items():
        counts = brute.quality_counts(text)
        failed = counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
        assert verdicts[i][:6] == (*counts, failed)
        assert not (failed and verdicts[i][6])


@needs_tokenizers
def test_tokens(spark, tables, texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    coder = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    coder.no_truncation()
    coder.no_padding()
    want = {}
    for i, text in texts.items():
        ids = coder.encode(text or "", add_special_tokens=False).ids
        want[i] = (len(ids), brute.sha(struct.pack(f"<{len(ids)}I", *ids)), brute.sha(coder.decode(ids, skip_special_tokens=False)))
    assert found(jobs.bpe_round_trip, spark, tables, "doc_id n_tokens ids_sha256 decoded_sha256") == want

    pieces = SentencePieceProcessor(model_file=os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    counts = {i: (len((t or "").encode()), len(pieces.encode(t or "")), False) for i, t in texts.items()}
    assert found(jobs.document_token_counts, spark, tables, "doc_id n_bytes n_tokens over_limit") == counts


@pytest.mark.parametrize("job", [*OTHER_JOBS, *[pytest.param(j, marks=needs_tokenizers) for j in TOKENIZER_JOBS]], ids=lambda j: j.__name__)
def test_empty_tables_give_no_rows(spark, empty_tables, tables, job):
    nothing = job(spark, empty_tables)
    assert nothing.collect() == []
    assert nothing.dtypes == job(spark, tables).dtypes
