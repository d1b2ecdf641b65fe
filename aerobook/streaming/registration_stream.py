"""Registering passengers as they arrive, one for each email.

Registrations are decided one at a time in the order of arrival, however the
stream is cut into batches. A valid one whose email is free becomes a
passenger and holds that email from then on; an invalid one holds nothing. The
registered passengers are stored in the order of their emails, with Bloom
filters, so a lookup by email skips nearly all of the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerobook.functions.rows import too_long
from aerobook.schema import SCHEMAS, relaxed
from aerobook.streaming import state
from aerobook.streaming.arrivals import first_arrivals, new_arrivals

LIMITS = {"first_name": 50, "last_name": 50, "email": 100}
DECISIONS_SCHEMA = "id bigint, status string, holder_id bigint"
PASSENGERS_SCHEMA = relaxed(SCHEMAS["passengers"])
BY_EMAIL = {"parquet.bloom.filter.enabled#email": "true"}


def registered(spark: SparkSession, out: str, upto: int | None = None) -> DataFrame:
    """The passengers registered so far."""
    return state.read_committed(spark, out, "passengers", PASSENGERS_SCHEMA, upto)


def decisions(spark: SparkSession, out: str) -> DataFrame:
    """``id``, ``status`` and ``holder_id``, the passenger who holds the email, of every registration."""
    return state.read_committed(spark, out, "decisions", DECISIONS_SCHEMA)


def register_batch(spark: SparkSession, out: str, batch: DataFrame, batch_id: int) -> None:
    arrived = state.stored_batch(new_arrivals(batch), out, "arrivals", batch_id)
    valid = F.lit(True)
    for column, limit in LIMITS.items():
        valid = valid & F.col(column).isNotNull() & ~too_long(column, limit)
    first = arrived.where(valid).groupBy("email").agg(F.min_by("id", "arrival").alias("first_id"))
    held = registered(spark, out, upto=batch_id).select("email", F.col("id").alias("held_id"))
    holders = first.join(held, "email", "left").select("email", F.coalesce("held_id", "first_id").alias("holder"))
    holder = F.when(valid, F.col("holder"))
    status = F.when(~valid, "invalid").when(holder == F.col("id"), "registered").otherwise("email_taken")
    decided = arrived.join(holders, "email", "left").select(*PASSENGERS_SCHEMA.names, status.alias("status"), holder.alias("holder_id"))
    stored = state.stored_batch(decided, out, "decisions", batch_id)
    new = stored.where("status = 'registered'").select(*PASSENGERS_SCHEMA.names)
    state.write_batch(new.repartitionByRange("email").sortWithinPartitions("email"), out, "passengers", batch_id, **BY_EMAIL)
    state.commit(spark, out, batch_id, {"batch": batch_id}, "batch bigint")


def start_registration_stream(
    spark: SparkSession, passengers: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream; its tables live under ``out`` and its progress under ``checkpoint``."""
    writer = first_arrivals(passengers, "id").writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda df, b: register_batch(spark, out, df, b))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
