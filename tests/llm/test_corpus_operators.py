"""The corpus operators against plain versions of themselves, on small made-up texts with odd rows."""

import os
import random

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from aerobook.llm import (
    bpe, decontamination, licenses, quality_model, quality_rules, repeats, simhash, substring_dedup, suffix_dedup, token_counts, url_filter,
)
from aerobook.llm.components import components
from aerobook.llm.storage import new_location
from tests.llm import brute

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizer files")


def made_up_texts(n: int = 60, seed: int = 3) -> list:
    """Invented prose with copies, near copies, shared passages, repetition, odd characters, nulls and empty texts."""
    draw = random.Random(seed)
    vocabulary = ["the", "of", "Über", "naïve", "日本", "don't", "a", "x1", "Is", "end.", "so,", "***", "MIT", "license"]
    vocabulary += ["".join(draw.choices("abcdefgh", k=5)) for _ in range(60)]
    passage = " ".join(draw.choices(vocabulary, k=70))
    texts = []
    for i in range(n):
        words = draw.choices(vocabulary, k=draw.choice([1, 3, 15, 60, 150]))
        if i % 3 == 0:
            words[len(words) // 2 : len(words) // 2] = passage.split()
        texts.append(draw.choice([" ", "\n", "  ", "\t"]).join(words))
    texts += [texts[3], texts[3] + " more", texts[5], None, None, "", " \n ", "one", "ab " * 400, "z" * 900, "<|endoftext|> a  b\u00a0 c\x85", passage]
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operators also use inside."""
    rows = [(i, t, "en" if i % 2 else None, i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, row long, made string").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def test_quality_counts(docs, texts):
    found = quality_rules.signals(docs, ["doc_id"]).select("row.doc_id", "made.*").collect()
    assert {r.doc_id: tuple(r[c] for c in quality_rules.COUNTS) for r in found} == {
        i: brute.quality_counts(t) for i, t in enumerate(texts)
    }


def test_quality_cutoffs_reject_junk_and_keep_good_documents(spark):
    draw = random.Random(1)
    words = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 9))) for _ in range(500)]
    rows = [(i, " ".join(w + "***" * (i % 10 == 0) for w in draw.choices(words, k=60)), "en", int(i % 10 != 0)) for i in range(2500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    judged = quality_rules.judge(docs, docs.select("doc_id", "quality"), ["doc_id", "quality"]).select("row.quality", "kept")
    kept = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[0] == 0
    assert kept[1] > 0.98


def test_quality_cutoffs_reject_junk_of_rare_languages(spark):
    """Invented texts: every tenth one is junk; the rarest language has longer words than the others."""
    draw = random.Random(6)
    word = lambda lang: "".join(draw.choices("abcdefghij", k=draw.randint(2, 9) + 30 * (lang == "rarest")))
    langs = ["en"] * 2500 + ["de"] * 450 + ["fr"] * 120 + ["rarest"] * 60
    rows = [(i, " ".join(word(lang) + "***" * (i % 10 == 0) for _ in range(60)), lang, int(i % 10 != 0)) for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    judged = quality_rules.judge(docs, docs.select("doc_id", "quality"), ["lang", "quality"]).select("row.*", "kept")
    kept = {(r.lang, r.quality): r.kept for r in judged.groupBy("lang", "quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert {lang: kept[lang, 0] for lang in set(langs)} == dict.fromkeys(langs, 0)
    assert all(kept[lang, 1] > 0.98 for lang in set(langs))


def test_small_strata_are_tested_together():
    sizes = {"a": 5000, "b": 400, "c": 40, "d": 3}
    assert quality_rules.tested_strata(sizes, 0.02, 0.05) == (["a", "b"], ["c", "d", "b"], 0.05 / 3)
    many = sizes | {f"rare{i}": 1 for i in range(500)}
    alone, together, each = quality_rules.tested_strata(many, 0.02, 0.05)
    assert (alone, len(together), each) == (["a", "b"], 502, 0.05 / 3)


def test_quality_rules_keep_all_columns_and_need_labels_to_reject(spark, docs, nothing):
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 0)], "doc_id long, quality int")
    kept = quality_rules.keep_good(docs, labels)
    assert kept.columns == docs.columns
    made = quality_rules.signals(docs, ["doc_id"])
    assert kept.count() == made.where(~quality_rules.base_failed(F.col("made"))).count()
    assert quality_rules.keep_good(nothing, labels).count() == 0


def test_binomial_tail_is_exact():
    assert quality_rules.binomial_tail(1, 3, 0.5) == pytest.approx(0.5)
    assert quality_rules.binomial_tail(0, 100, 0.02) == pytest.approx(0.98**100)
    assert quality_rules.binomial_tail(5, 5, 0.1) == 1.0


def test_fingerprints_and_groups(docs, texts):
    found = {r.id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: brute.fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint % 2**64 for i, r in found.items()} == prints
    assert {i: r.component for i, r in found.items()} == brute.groups(prints, 3)


def test_near_fingerprints_are_linked_in_crowded_cells(spark):
    draw = random.Random(5)
    center = draw.getrandbits(64)
    values = {center ^ sum(1 << b for b in draw.sample(range(20), k=draw.randint(0, 4))) for _ in range(300)}
    values |= {draw.getrandbits(64) for _ in range(200)} | {0, 7, 2**64 - 1}
    signed = [v - 2**64 if v >> 63 else v for v in values]
    found = components(simhash.link_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 3))
    got = {r.node: r.component for r in found.collect()}
    want = brute.groups({v: v % 2**64 for v in signed}, 3)
    assert {v: got.get(v, v) for v in signed} == want


def test_one_of_each_near_duplicate_stays(docs, nothing):
    kept = simhash.keep_one_of_each(docs.unionByName(docs))
    groups = {r.component for r in simhash.near_duplicates(docs).collect()}
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(groups)
    assert simhash.keep_one_of_each(nothing).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 90)] + [(3, 3)]
    found = components(spark.createDataFrame(links, "a long, b long"))
    want = {i: 100 for i in range(100, 161)} | {i: 5 for i in range(5, 90)}
    assert {r.node: r.component for r in found.collect()} == want


@pytest.mark.parametrize("block_bytes", [10_000_000, 300])
def test_benchmark_passages(spark, docs, texts, block_bytes):
    items = [(1, texts[-1]), (2, texts[-1].swapcase()), (10, "don't the"), (11, None), (12, "..."), (13, " ".join(texts[9].split()[:12]))]
    benchmark = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = decontamination.find_passages(docs, benchmark, ["doc_id"], block_bytes=block_bytes)
    got = found.select("row.doc_id", "n_words", decontamination.words_hit(F.col("passages")).alias("hit"), "passages.item").collect()
    assert {r.doc_id: (r.n_words, r.hit, set(r.item)) for r in got} == {i: brute.benchmark_hits(t, items) for i, t in enumerate(texts)}
    clean = decontamination.remove_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {r.doc_id for r in got if not r.hit}


def test_longest_benchmark_match(spark):
    words = [f"w{i}" for i in range(60)]
    docs = spark.createDataFrame([(1, " ".join(["x", *words[5:45], "y"]))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    found = decontamination.find_passages(docs, benchmark, ["doc_id"]).first()
    assert [tuple(m) for m in found.longest] == [(7, 1, 40)]
    none = decontamination.find_passages(docs, benchmark.where("false"), ["doc_id"]).first()
    assert (none.n_words, none.passages, none.longest) == (42, [], [])


def test_repeated_words_are_removed(docs, texts, nothing):
    found = substring_dedup.remove_repeated_words(docs, ["doc_id"]).select("row.doc_id", "made.*").collect()
    want = brute.without_repeated_words(list(enumerate(texts)), 20)
    assert {r.doc_id: r.text for r in found} == want
    assert all(r.n_words - r.n_removed == len(r.text.split(" ")) - (r.text == "") for r in found)
    assert substring_dedup.remove_repeated_words(nothing, ["doc_id"]).count() == 0


def test_places_of_strings_travel_in_few_bytes():
    n = 1000
    number = np.arange(n, dtype=np.int64)
    draws = np.random.default_rng(0).integers(0, 2**32, n)
    packed = repeats.Strings([b"%d" % i for i in range(n)], draws.astype(np.uint64), number * 50, draws, number % 400, number % 9 + 20, number % 9, number % 2 == 0)
    back = repeats.Strings.unpack([packed.pack(), packed.pack()])
    assert back.texts == packed.texts * 2
    assert all((a == np.r_[b, b]).all() and a.dtype == b.dtype for a, b in zip(back._columns(), packed._columns(), strict=True))
    packed.texts = [b""] * n
    assert len(zstandard.compress(packed.pack(), 3)) < 14 * n


def test_repeated_words_with_equal_hashes_are_compared(docs, texts, monkeypatch):
    """With one hash for all windows, only the comparison of words tells them apart."""
    strings, *rest = substring_dedup._cut(20)([(t or "").encode() for t in texts])
    doc, minimisers, *places = rest
    packed = repeats.Strings(strings, minimisers, doc, doc, *places, np.zeros(len(doc), bool))
    monkeypatch.setattr(repeats, "word_hashes", lambda data, starts, ends: np.zeros(len(starts), np.uint64))
    string, start, end = substring_dedup._later_windows(20)(packed)
    gone = {(int(doc[s]), k) for s, a, b in zip(string, start, end, strict=True) for k in range(a, b)}
    want = brute.without_repeated_words(list(enumerate(texts)), 20)
    assert len(gone) == sum(len(brute.WORDS.findall(t or "")) - len(want[i].split()) for i, t in enumerate(texts))


def test_repeated_bytes_are_removed_everywhere(docs, texts, nothing):
    found = suffix_dedup.remove_repeated_bytes(docs, ["doc_id"]).select("row.doc_id", "made.*").collect()
    want = brute.without_repeated_bytes(texts, 400)
    assert {r.doc_id: bytes(r.bytes) for r in found} == dict(enumerate(want))
    assert all(r.n_bytes - r.n_removed == len(r.bytes) for r in found)
    assert suffix_dedup.remove_repeated_bytes(nothing, ["doc_id"]).count() == 0


@pytest.mark.parametrize("shard_bytes", [1 << 20, 3000])
def test_groups_larger_than_a_shard_are_merged(monkeypatch, shard_bytes):
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", shard_bytes)
    draw = random.Random(2)
    base = "".join(draw.choices("abcdef ", k=900))
    texts = []
    for _ in range(40):
        text = list(base[draw.randint(0, 100) : draw.randint(600, 900)])
        for _ in range(draw.randint(0, 2)):
            text[draw.randrange(len(text))] = "x"
        texts.append("".join(text))
    strings, doc, minimisers, *places = suffix_dedup._cut(400)([t.encode() for t in texts])
    packed = suffix_dedup._one_of_each(repeats.Strings(strings, minimisers, doc, doc, *places, np.zeros(len(doc), bool)))
    string, start, end = suffix_dedup._repeated_windows(400)(packed)
    gone = {(int(doc[s]), k) for s, a, b in zip(string, start, end, strict=True) for k in range(a, b)}
    want = brute.without_repeated_bytes(texts, 400)
    assert len(gone) == sum(len(t) - len(w) for t, w in zip(texts, want, strict=True))


@pytest.fixture
def all_repeated_grams_are_common(monkeypatch):
    monkeypatch.setattr(repeats, "PIECES", 1)
    monkeypatch.setattr(repeats, "COMMON_PLACES", 1)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 2000)


def test_repeats_are_found_by_their_common_grams(docs, texts, all_repeated_grams_are_common):
    found = substring_dedup.remove_repeated_words(docs, ["doc_id"]).select("row.doc_id", "made.text").collect()
    assert {r.doc_id: r.text for r in found} == brute.without_repeated_words(list(enumerate(texts)), 20)
    found = suffix_dedup.remove_repeated_bytes(docs, ["doc_id"]).select("row.doc_id", "made.bytes").collect()
    assert {r.doc_id: bytes(r.bytes) for r in found} == dict(enumerate(brute.without_repeated_bytes(texts, 400)))


@pytest.mark.parametrize("remove, length", [(substring_dedup.remove_repeated_words, 10), (suffix_dedup.remove_repeated_bytes, 45)])
def test_different_texts_around_a_common_line_spread_over_buckets(spark, monkeypatch, all_repeated_grams_are_common, remove, length):
    """Invented texts that share one line only; each bucket reports how many strings it was given."""
    draw = random.Random(8)
    words = lambda n: " ".join("".join(draw.choices("abcdefghij", k=7)) for _ in range(n))
    line = words(length)
    docs = spark.createDataFrame([(i, f"{words(60)} {line} {words(60)}") for i in range(600)], "doc_id long, text string")

    def size(strings):
        n = len(strings.texts)
        return np.arange(n), np.zeros(n, np.int64), np.full(n, n)

    sizes = []
    real = repeats.repeated_spans

    def measured(rows, *functions):
        spans = real(rows, *functions[:-1], size)
        sizes.extend(r.end for r in spans.select(F.explode("spans.end").alias("end")).distinct().collect())
        return real(rows, *functions)

    monkeypatch.setattr(repeats, "repeated_spans", measured)
    remove(docs, ["doc_id"])
    assert max(sizes) < 250


def test_suffix_array_sorts_suffixes():
    data = np.frombuffer(b"banana bandana " * 20, dtype=np.uint8)
    order = suffix_dedup.suffix_array(data, 1000)
    assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:].tobytes())
    assert suffix_dedup._long_suffix_array(data, 1000).tolist() == order.tolist()


def test_common_prefix_with_the_first_position_after_the_smallest_suffix():
    data = np.frombuffer(b"bc\0bcd", dtype=np.uint8)
    order = suffix_dedup.suffix_array(data, 10)
    assert order.tolist() == [2, 0, 3, 1, 4, 5]
    assert suffix_dedup.common_prefixes(data, order, 10).tolist() == [0, 0, 2, 0, 1, 0]


@needs_tokenizers
def test_bpe_equals_the_library_and_decodes_back(docs, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(TOKENIZERS, bpe.FILE))
    encoded = bpe.encode(docs, ["doc_id"]).select("row.doc_id", "made.ids")
    found = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in encoded.collect()}
    assert found == {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    decoded = bpe.decode(encoded, ["doc_id"]).select("row.doc_id", "made.text").collect()
    assert {r.doc_id: r.text for r in decoded} == {i: t or "" for i, t in enumerate(texts)}


@needs_tokenizers
def test_bpe_on_random_characters():
    """Invented character soup around the places where texts are cut."""
    coder = bpe.ByteBpe(os.path.join(TOKENIZERS, bpe.FILE))
    draw = random.Random(9)
    for _ in range(3000):
        text = "".join(draw.choices("aA1é  \n\t'’s.,!?\u00a0\u2003\u3000\x85日🙂<|>½\u0301", k=draw.randint(1, 14)))
        want = coder.tokenizer.encode(text, add_special_tokens=False).ids
        (ids,) = coder.encode([text.encode()])
        assert np.frombuffer(ids, "<u4").tolist() == want, repr(text)
        assert coder.decode(ids) == text


@needs_tokenizers
def test_token_counts_are_cached(spark, docs, texts):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=os.path.join(TOKENIZERS, token_counts.FILE))
    cache = new_location(spark, "counts-test")
    some = docs.where("doc_id < 20")
    token_counts.count_tokens(some, cache).collect()
    first = spark.read.parquet(cache).count()
    found = token_counts.count_tokens(docs, cache).collect()
    assert {r.id: (r.n_bytes, r.n_tokens) for r in found} == {
        i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t in enumerate(texts)
    }
    assert first == len(set(texts[:20]))
    assert spark.read.parquet(cache).count() == len({t or "" for t in texts})


def test_license_places_and_labels(spark):
    rows = [
        (1, "Released under the MIT License. (mit, license) summit license"),
        (2, "GNU General Public License, version 3"),
        (3, "Licensed under CC BY-NC 4.0."),
        (4, None),
        (5, "Übermit license; apache  LICENSE apache license"),
        (6, "limit licenses"),
    ]
    found = licenses.scan(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"]).collect()
    phrases = {r.row.doc_id: sorted(d.first for d in r.found if d.phrase) for r in found}
    assert phrases == {1: [3, 5], 2: [1], 3: [], 4: [], 5: [2, 4], 6: []}
    labels = {r.row.doc_id: {d.label for d in r.licenses} for r in found}
    assert labels == {1: {"mit"}, 2: {"gpl-3.0"}, 3: {"cc-by-nc-4.0"}, 4: set(), 5: {"apache"}, 6: set()}
    assert {r.row.doc_id: r.n_words for r in found} == {1: 9, 2: 6, 3: 7, 4: 0, 5: 6, 6: 2}


def test_every_license_keyword_is_part_of_its_pattern():
    """The keyword stands in the pattern's text, or in each of its alternatives when written out."""
    import re

    for rule in licenses.rules():
        plain = re.sub(r"\([^()]*\)\??|\[[^]]*\]|\?", " ", rule.pattern)
        words = set(re.findall(r"[a-z0-9]+", rule.pattern))
        assert rule.keyword in plain or set(re.findall(r"[a-z0-9]+", rule.keyword)) <= words | {w[:-1] for w in words} | {"gpl", "licen"}, rule


def test_url_rules(spark, nothing):
    rules = [url_filter.Rule("net/", "block"), url_filter.Rule("example.net/en/", "allow")]
    rows = [
        (1, "http://A.Example.NET/en/x?q=1", "a.example.net", "/en/x", "example.net/en/"),
        (2, "http://example.net/fr", "example.net", "/fr", "net/"),
        (3, "http://example.net", "example.net", "", None),
        (4, None, "", "", None),
        (5, "no scheme", "", "", None),
        (6, "http://notnet/en/", "notnet", "/en/", None),
        (7, "x://h.net#/a://b", "h.net", "", None),
    ]
    pages = spark.createDataFrame([r[:2] for r in rows] * 3, "page_id long, url string")
    found = url_filter.judge(pages, rules).collect()
    assert {(r.id, r.host, r.path, r.rule) for r in found} == {(r[0], *r[2:]) for r in rows}
    assert len(found) == 3 * len(rows)
    assert {r.verdict for r in found if r.id == 1} == {"allow"}
    assert {r.verdict for r in found if r.id == 2} == {"block"}
    assert {r.verdict for r in found} == {"allow", "block"}


def test_url_trees_learn_from_labelled_urls(spark):
    """Invented hosts: long numeric URLs with many parameters are labelled as blocked."""
    good = [(i, f"http://site{i % 7}.org/news/{'abc'[i % 3]}", False) for i in range(300)]
    bad = [(i, f"http://s{i}.example.biz/{i * 7919}/{i * 104729}?a={i}&b={i}&c=1", True) for i in range(300, 600)]
    rows = spark.createDataFrame(good + bad, "page_id long, url string, blocked boolean")
    found = url_filter.judge(rows.where("page_id % 2 = 0"), [], rows.where("page_id % 2 = 1")).collect()
    right = sum((r.verdict == "block") == (r.id >= 300) for r in found)
    assert right / len(found) > 0.95


def test_each_domain_has_its_own_share(spark):
    """Invented domains, more than a small table of hashes could tell apart; every other one is blocked."""
    site = F.concat(F.lit("site"), F.col("id"), F.lit(".org"))
    marks = spark.range(9000).select(F.concat(F.lit("http://www."), site).alias("url"), F.concat(F.lit("www."), site).alias("host"), F.lit("").alias("path"), (F.col("id") % 2 == 1).alias("blocked"))
    found = url_filter.train(marks).features(marks, ["blocked"], "url", "host", "path")
    shares = found.groupBy("blocked", "feature_domain_share", "feature_top_share").count().collect()
    assert sorted(map(tuple, shares)) == [(False, 0.4762, 0.5, 4500), (True, 0.5238, 0.5, 4500)]


def test_quality_model_on_held_out_documents(spark):
    """Invented texts: bad ones shout in one part only."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(200)]
    rows = []
    for i in range(500):
        text = draw.choices(words, k=draw.choice([30, 250]))
        if i % 3 == 0:
            at = draw.randrange(len(text) - 20)
            text[at : at + 20] = [w.upper() + "!!" for w in text[at : at + 20]]
        rows.append((i, " ".join(text), int(i % 3 != 0)))
    rows += [(1000, None, None), (1001, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_model.train(docs, docs.where("doc_id < 350").select("doc_id", "quality"))
    found = quality_model.score(docs, model, ["doc_id", "quality"]).select("row.*", "made.score").where("doc_id >= 350").collect()
    assert len(found) == 152
    assert all(0 <= r.score <= 1 for r in found)
    tested = [r for r in found if r.quality is not None]
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in tested) / len(tested) > 0.9


def test_model_gradients():
    draw = np.random.default_rng(0)
    rows, starts, labels = draw.standard_normal((7, quality_model.FEATURES)), np.array([0, 3, 4]), np.array([1.0, 0.0, 1.0])
    model = quality_model.Attention.new(np.zeros(quality_model.FEATURES), np.ones(quality_model.FEATURES), 1)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}

    def loss():
        score = model.forward(rows, starts)["score"]
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    made = model.gradients(model.forward(rows, starts), labels, starts)
    for name, gradient in made.items():
        weight = model.weights[name].reshape(-1)
        before = loss()
        weight[0] += 1e-5
        assert (loss() - before) / 1e-5 == pytest.approx(gradient.reshape(-1)[0], abs=1e-4), name
        weight[0] -= 1e-5
