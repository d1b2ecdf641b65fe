"""The occupied-seat count as a function callable from SQL.

``occupied_capacity(flight_id)`` is a SQL function whose body is a
correlated scalar subquery; Catalyst decorrelates it into one aggregate
over tickets joined to the caller's rows, so applying it to a column is a
join, not a lookup per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerobook.sources.tables import Tables

TICKETS_VIEW = "aerobook_tickets"


def register_occupied_capacity(spark: SparkSession, tickets: DataFrame, name: str = "occupied_capacity") -> str:
    """Register ``name(flight_id BIGINT) -> INT`` over ``tickets``: distinct ticket ids on the flight, 0 if none."""
    tickets.createOrReplaceTempView(TICKETS_VIEW)
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(fid BIGINT) RETURNS INT
        RETURN (SELECT CAST(count(DISTINCT id) AS INT) FROM {TICKETS_VIEW} WHERE flight_id = fid)
        """
    )
    return name


def occupied_capacity_of_requests(db: Tables) -> DataFrame:
    """The function applied to each distinct flight id of the booking requests, NULL included."""
    spark = db.spark
    register_occupied_capacity(spark, db.tickets)
    db.booking_requests.createOrReplaceTempView("aerobook_booking_requests")
    return spark.sql(
        """
        SELECT flight_id, occupied_capacity(flight_id) AS occupied_seats
        FROM (SELECT DISTINCT flight_id FROM aerobook_booking_requests)
        """
    )


OCCUPIED_CAPACITY_OF_REQUESTS_SQL = """
SELECT r.flight_id, CAST((SELECT count(DISTINCT t.id) FROM tickets t WHERE t.flight_id = r.flight_id) AS INTEGER) AS occupied_seats
FROM (SELECT DISTINCT flight_id FROM booking_requests) r
"""
