"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage is a function of ``(spark, docs, sf_dir)``. ``docs`` has the columns
doc_id, text, lang, source and n_chars; ``sf_dir`` holds the other tables. All
stages but the last return the same columns, and each works on what the one
before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerobook.llm import bpe, decontamination, quality_rules, simhash, substring_dedup
from aerobook.llm.jobs import table
from aerobook.llm.storage import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject, null and empty texts among them. Repeated rows are judged alike."""
    return quality_rules.keep_good(docs, table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, that with the smallest id.

    Of repeated rows one stays; all null and empty texts are one group.
    """
    return simhash.keep_one_of_each(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes passages that stand earlier in the corpus; documents without a change keep their text as it is.

    A null text becomes an empty one.
    """
    others = [c for c in docs.columns if c != "text"]
    made = substring_dedup.remove_repeated_words(docs, others, tidy=False)
    changed = F.when(F.col("made.n_removed") > 0, F.length("made.text").cast("long")).otherwise(F.col("row.n_chars"))
    new = {"text": F.col("made.text"), "n_chars": changed}
    return made.select(*[new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns])


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark; null and empty texts hold none and stay."""
    return decontamination.remove_contaminated(docs, table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each remaining document's token ids, as packed 32-bit integers, and their number; null and empty texts have none."""
    encoded = bpe.encode(docs, ["doc_id", "lang", "source"])
    return encoded.select("row.*", "made.ids", (F.octet_length("made.ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark text", drop_benchmark_text),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's result is stored before the next one reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
