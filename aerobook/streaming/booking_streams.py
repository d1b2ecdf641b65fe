"""Seat reservation and web booking over a stream of booking requests.

Both streams decide each micro-batch with the batch operator. The state a
batch needs from earlier ones is the tickets they created, which each batch
appends to its own folder, and the next ticket id in a progress row. A request
whose id arrived before is a redelivery and is skipped (see ``arrivals``): a
decision, once written, never changes.

Reservations are decided one at a time in the order of arrival, whatever their
ids, so a late request comes after those that were there first. How the stream
is cut into batches makes no difference: flights only fill up, so anything an
earlier batch refused as full stays full, and every seat it accepted is among
the tickets the next batch sees. Where requests arrive in request_id order,
the outcome is that of the batch job. The stored
tickets are summarized once (sold per flight, held seats) at the first
batch; later batches add only the tickets the stream itself created.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerobook.operators import booking
from aerobook.schema import SCHEMAS, relaxed
from aerobook.sources.tables import Tables
from aerobook.streaming import state
from aerobook.streaming.arrivals import first_arrivals, new_arrivals

PROGRESS_SCHEMA = "next_ticket_id bigint"
TICKETS_SCHEMA = relaxed(SCHEMAS["tickets"])
DECISIONS_SCHEMA = (
    "request_id bigint, status string, ticket_id bigint, message string, flight_id bigint, "
    "passenger_id bigint, seat_number string, price decimal(10,2)"
)
BOOKINGS_SCHEMA = (
    "request_id bigint, status string, ticket_id bigint, seat_number string, price decimal(10,2), "
    "flight_id bigint, passenger_id bigint"
)


def _next_ticket_id(spark: SparkSession, db: Tables, out: str, batch_id: int) -> int:
    prev, progress = state.read_progress(spark, out, batch_id)
    if prev is None:
        return int(db.tickets.agg(F.coalesce(F.max("id"), F.lit(0)) + 1).first()[0])
    return progress["next_ticket_id"]


def _base_summary(spark: SparkSession, db: Tables, out: str, first_batch: bool) -> booking.TicketSummary:
    """The stored tickets summarized once, at the stream's first batch, and kept under ``out/base``."""
    if first_batch:
        stored = booking.summarize_tickets(db.tickets)
        stored.sold.write.mode("overwrite").parquet(f"{out}/base/sold")
        stored.held.write.mode("overwrite").parquet(f"{out}/base/held")
    return booking.TicketSummary(
        spark.read.parquet(f"{out}/base/sold"), spark.read.parquet(f"{out}/base/held"), 0
    )


def _finish(spark: SparkSession, out: str, batch_id: int, decided: DataFrame, table: str, next_id: int) -> None:
    """Stores what a batch decided and the tickets it created, and commits it."""
    stored = state.stored_batch(decided, out, table, batch_id)
    state.write_batch(booking.accepted_tickets(stored), out, "tickets", batch_id)
    top = stored.agg(F.max("ticket_id")).first()[0]
    state.commit(spark, out, batch_id, {"next_ticket_id": next_id if top is None else top + 1}, PROGRESS_SCHEMA)


def reserve_batch(spark: SparkSession, db: Tables, out: str, batch: DataFrame, batch_id: int) -> None:
    prev, _ = state.read_progress(spark, out, batch_id)
    next_id = _next_ticket_id(spark, db, out, batch_id)
    requests = state.stored_batch(new_arrivals(batch), out, "requests", batch_id)
    earlier = state.read_committed(spark, out, "tickets", TICKETS_SCHEMA, upto=batch_id)
    summary = booking.add_tickets(_base_summary(spark, db, out, prev is None), earlier, next_id)
    decisions, _ = booking.reserve_seats(db, requests, summary=summary, order="arrival")
    _finish(spark, out, batch_id, decisions, "decisions", next_id)


def book_batch(spark: SparkSession, db: Tables, out: str, batch: DataFrame, batch_id: int, seed: int) -> None:
    next_id = _next_ticket_id(spark, db, out, batch_id)
    requests = state.stored_batch(new_arrivals(batch), out, "requests", batch_id)
    bookings, _ = booking.book_tickets(db, requests, seed=seed, start=next_id)
    _finish(spark, out, batch_id, bookings, "bookings", next_id)


def _start(requests: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    arrivals = first_arrivals(requests, "request_id")
    writer = arrivals.writeStream.outputMode("update").foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_reservation_stream(db: Tables, requests: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    spark = db.spark
    return _start(requests, lambda df, b: reserve_batch(spark, db, out, df, b), checkpoint, available_now)


def start_booking_stream(
    db: Tables, requests: DataFrame, out: str, checkpoint: str, seed: int = 0, available_now: bool = True
):
    spark = db.spark
    return _start(requests, lambda df, b: book_batch(spark, db, out, df, b, seed), checkpoint, available_now)


def decisions(spark: SparkSession, out: str) -> DataFrame:
    return state.read_committed(spark, out, "decisions", DECISIONS_SCHEMA)


def bookings(spark: SparkSession, out: str) -> DataFrame:
    return state.read_committed(spark, out, "bookings", BOOKINGS_SCHEMA)


def appended_tickets(spark: SparkSession, out: str) -> DataFrame:
    return state.read_committed(spark, out, "tickets", TICKETS_SCHEMA)
