"""Token counts that are computed once per text and tokenizer, ever.

Counts are kept in a table by the SHA-256 of the text and of the tokenizer
file. A run joins its documents with that table, encodes one copy of each text
that has no count yet, and appends the new counts.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField
from pyspark.sql.utils import AnalysisException

from aerobook.llm.storage import stored
from aerobook.llm.texts import map_texts

FILE = "piece_bpe_32k.model"
CACHE = "content binary, tokenizer string, n_tokens long"


def tokenizer_digest(path: str) -> str:
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def read_cache(spark: SparkSession, location: str) -> DataFrame:
    """The stored counts; none if nothing has been stored at ``location`` yet."""
    try:
        return spark.read.schema(CACHE).parquet(location)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], CACHE)


def _counter(path: str):
    def make():
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=path)
        return lambda texts: ([len(x) for x in pieces.encode([t.decode() for t in texts], num_threads=1)],)

    return make


def count_tokens(
    docs: DataFrame, cache: str, id: str = "doc_id", text: str = "text", tokenizer_dir: str | None = None
) -> DataFrame:
    """``id``, ``n_bytes`` and ``n_tokens`` for every row of ``docs``; null texts count as empty.

    ``cache`` is the folder with the stored counts, which all executors must
    reach. Of the texts that it lacks, the row with the smallest id is encoded.
    A text is normalised only by turning null into the empty text: the
    tokenizer itself changes nothing else, so any other change could alter the
    count. Runs that append at the same time may store a count twice; readers
    take one of them.
    """
    spark = docs.sparkSession
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], FILE)
    version = tokenizer_digest(path)
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(id).alias("id"), whole.alias("text"), F.unhex(F.sha2(whole, 256)).alias("content"))
    sized = rows.select("id", "content", F.octet_length("text").cast("long").alias("n_bytes"))
    known = read_cache(spark, cache).where(F.col("tokenizer") == version)

    distinct = stored(sized.groupBy("content").agg(F.min("id").alias("id")), "contents")
    missing = distinct.join(known, "content", "left_anti")
    chosen = F.struct("content", "id")
    texts = rows.withColumn("key", chosen).join(missing.select(chosen.alias("key")), "key", "left_semi")
    counted = map_texts(texts, "text", ["content"], [StructField("n_tokens", LongType(), False)], _counter(path))
    counted.select("row.content", F.lit(version).alias("tokenizer"), "made.n_tokens").write.mode("append").parquet(cache)

    counts = read_cache(spark, cache).where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    # Spark splits the rows of a text that very many documents share only if both sides are read as they are.
    counts = stored(counts.join(distinct.select("content"), "content"), "counts")
    return sized.join(counts, "content").select("id", "n_bytes", "n_tokens")
