"""The order in which rows of a file stream arrive, and which of them are new.

Rows arrive file by file, older files first, and in each file as they are
stored. A key that arrives again is a redelivery. Spark's state store keeps
the first arrival of every key, so no micro-batch reads what earlier ones
handled. For feeds with very many keys, let the session use the RocksDB store
(``spark.sql.streaming.stateStore.providerClass``), which need not fit memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one file at most.
FILE_ROWS = 1 << 40


def first_arrivals(stream: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` that a micro-batch holds; to be written in update mode and read with ``new_arrivals``.

    ``stream`` comes directly from Parquet files. The time of a micro-batch is
    part of its log, so a batch that is run again tells the same rows from redeliveries.
    """
    batch = F.current_timestamp().alias("batch")
    file = F.struct("_metadata.file_modification_time", "_metadata.file_path").alias("file")
    row = F.struct(*[F.col(c) for c in stream.columns]).alias("row")
    place = F.struct(batch, file, F.col("_metadata.row_index").alias("number"), row)
    arrived = stream.select(F.col(key).alias("key"), place.alias("arrival"))
    return arrived.groupBy("key").agg(F.min("arrival").alias("first"), F.max("arrival.batch").alias("last"))


def new_arrivals(batch: DataFrame) -> DataFrame:
    """The rows whose key no earlier micro-batch had, with their order as the whole number ``arrival``."""
    new = batch.where(F.col("first.batch") == F.col("last")).select("first.file", "first.number", "first.row.*")
    # One row per file of the micro-batch.
    files = new.select("file").distinct().withColumn("place", F.row_number().over(Window.orderBy("file")).cast("long"))
    arrival = (F.col("place") * FILE_ROWS + F.col("number")).alias("arrival")
    return new.join(files, "file").select(*new.columns[2:], arrival)
