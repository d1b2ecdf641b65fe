"""Corpus jobs: each reads its tables from a folder and returns one digest row per document or page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerobook.llm import (
    alignment, bpe, decontamination, inner_products, licenses, quality_model, quality_rules, simhash, spelling, substring_dedup, suffix_dedup,
    token_counts, url_filter,
)
from aerobook.llm.storage import new_location, stored

TOKEN_LIMIT = 4096
SITE_RULES = [
    url_filter.Rule("net/", "block"),
    url_filter.Rule("example.net/en/", "allow"),
    url_filter.Rule("example.com/de/", "block"),
    url_filter.Rule("org/fr/", "allow"),
]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and a digest of the items it comes from."""
    docs, benchmark = table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")
    found = decontamination.find_passages(docs, benchmark, ["doc_id"])
    items = F.array_distinct("passages.item")
    return found.select(
        "row.doc_id",
        "n_words",
        decontamination.words_hit(F.col("passages")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items.cast("array<string>")), ","), 256).alias("items_sha256"),
        (F.size("passages") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id in its group of near duplicates."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's token ids and the text decoded from them, as digests."""
    coded = bpe.round_trip(table(spark, tables_dir, "documents"), ["doc_id"])
    return coded.select(
        "row.doc_id",
        (F.octet_length("made.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("made.ids", 256).alias("ids_sha256"),
        F.sha2("made.text", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's size in bytes and tokens, counted into a table of counts that this run starts."""
    counted = token_counts.count_tokens(table(spark, tables_dir, "documents"), new_location(spark, "token-counts"))
    return counted.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's counts, whether it fails the fixed rules, and whether it is kept."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    judged = quality_rules.judge(docs, labels, ["doc_id"], storage=lambda df: stored(df, "signals"))
    return judged.select("row.doc_id", *[F.col("made")[c].alias(c) for c in quality_rules.COUNTS], "base_failed", "kept")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand earlier in the corpus, and a digest of the rest."""
    made = substring_dedup.remove_repeated_words(table(spark, tables_dir, "documents"), ["doc_id"])
    return made.select("row.doc_id", "made.n_words", "made.n_removed", F.sha2("made.text", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of each document stand anywhere else in the corpus, and a digest of the rest."""
    made = suffix_dedup.remove_repeated_bytes(table(spark, tables_dir, "documents"), ["doc_id"])
    return made.select(
        "row.doc_id", "made.n_bytes", "made.n_removed", "made.n_spans", F.sha2("made.bytes", 256).alias("kept_sha256")
    )


def _listed(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names, and all places of the three plain phrases."""
    found = licenses.scan(table(spark, tables_dir, "documents"), ["doc_id"])
    phrases = F.filter("found", lambda d: d["phrase"])
    listed = found.select("row.doc_id", "n_words", phrases.alias("phrases"), "licenses")
    return listed.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first").cast("long").alias("first_word"),
        F.array_max("phrases.first").cast("long").alias("last_word"),
        _listed(F.col("phrases.label")).alias("base_labels"),
        _listed(F.concat("phrases.label", "licenses.label")).alias("labels"),
        licenses.confidence(F.col("licenses")).alias("score"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule; trees trained on the ruled URLs decide the others."""
    judged = url_filter.judge(table(spark, tables_dir, "pages"), SITE_RULES)
    return judged.withColumnRenamed("id", "page_id")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality score by a model that never sees the labels of a third of the documents."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = quality_model.train(docs, labels.where(~held_out))
    scored = quality_model.score(docs, model, ["doc_id"]).select("row.doc_id", "made.score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every longer word of the documents with its more common spelling, if it has one."""
    return spelling.variants(table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth embedding the five others with the largest inner product."""
    return inner_products.largest_inner_products(table(spark, tables_dir, "embeddings"), lambda i: i % 50 == 0)


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the tokens of two tokenizers agree on each document."""
    return alignment.align_tokenizers(table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")
