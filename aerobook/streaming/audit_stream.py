"""Keep the airports snapshot and the audit log current as airport changes stream in.

Each micro-batch applies its changes with the batch operator, starting from
the snapshot the previous committed batch wrote, and numbers its audit rows
after the ones already logged. The airport ids that flights use (which may
not be deleted) are computed once, at the first batch. A seq that an earlier
batch handled is a redelivery and is skipped. A change that arrives late is
applied when it arrives, to the airports as they are then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aerobook.operators import audit
from aerobook.schema import SCHEMAS, relaxed
from aerobook.sources.tables import Tables
from aerobook.streaming import state
from aerobook.streaming.arrivals import first_arrivals, new_arrivals

PROGRESS_SCHEMA = "audit_count bigint"
AUDIT_SCHEMA = relaxed(SCHEMAS["audit_log"])
AIRPORTS_SCHEMA = relaxed(SCHEMAS["airports"])


def apply_batch(spark: SparkSession, db: Tables, out: str, batch: DataFrame, batch_id: int) -> None:
    prev, progress = state.read_progress(spark, out, batch_id)
    if prev is None:
        audit.airports_in_use(db.flights).write.mode("overwrite").parquet(f"{out}/base/in_use")
        snapshot, logged = db.airports, 0
    else:
        snapshot = spark.read.parquet(state.batch_path(out, "snapshot", prev))
        logged = progress["audit_count"]
    changes = state.stored_batch(new_arrivals(batch).drop("arrival"), out, "handled", batch_id)
    new_snapshot, log, rejected = audit.apply_changes(
        db.with_table("airports", snapshot),
        changes,
        audit_start=logged + 1,
        in_use=spark.read.parquet(f"{out}/base/in_use"),
    )
    written = state.stored_batch(log, out, "audit", batch_id).count()
    state.write_batch(rejected, out, "rejected", batch_id)
    state.write_batch(new_snapshot, out, "snapshot", batch_id)
    state.commit(spark, out, batch_id, {"audit_count": logged + written}, PROGRESS_SCHEMA)


def start_airport_audit_stream(
    db: Tables, changes: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream; its tables live under ``out`` and its progress under ``checkpoint``."""
    spark = db.spark
    writer = first_arrivals(changes, "seq").writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda df, b: apply_batch(spark, db, out, df, b))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def audit_log(spark: SparkSession, out: str) -> DataFrame:
    """The audit rows of every committed batch."""
    return state.read_committed(spark, out, "audit", AUDIT_SCHEMA)


def current_snapshot(spark: SparkSession, db: Tables, out: str) -> DataFrame:
    """The airports snapshot after the last committed batch."""
    done = state.committed_batches(spark, out)
    if not done:
        return db.airports
    return spark.read.schema(AIRPORTS_SCHEMA).parquet(state.batch_path(out, "snapshot", done[-1]))
