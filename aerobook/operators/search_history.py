"""What searches showed at their time, and which of them led to a booking.

Both questions look back in time per flight or per passenger. Times are cut
into buckets (``plans.ordered``), so a popular flight or a group-booking desk
is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerobook.functions.rows import microseconds
from aerobook.operators.reports import tickets_per_flight
from aerobook.operators.search import (
    FIND_FLIGHTS_SQL,
    SOUGHT,
    availability_label,
    by_route_and_number,
    flight_details_keyed,
    matching_flights,
    sought_flights,
)
from aerobook.plans.materialize import materialize
from aerobook.plans.ordered import at_or_below, balanced_buckets, halving_steps, latest_before
from aerobook.sources.tables import Tables

SALES_PER_PIECE = 4096
# The ends of the time line.
FIRST, LAST = -(1 << 63), (1 << 63) - 1


def _turn(time: str, second: int) -> Column:
    """A place on the time line; of two rows at one time, ``second`` says which comes after."""
    return (2 * microseconds(F.col(time)) + second).alias("turn")


def _sales_by_time(sales: DataFrame, per_piece: int = SALES_PER_PIECE) -> DataFrame:
    """The sale times of each flight in ascending order, a busy flight's in several pieces.

    A piece holds for the times from ``since`` to before ``until``; ``earlier`` sales came before its own.
    """
    sales = materialize(sales.select("flight_id", F.coalesce(microseconds(F.col("requested_at")), F.lit(FIRST)).alias("at")))
    shares = balanced_buckets(sales, "at", per_piece)
    pieces = sales.groupBy("flight_id").agg(F.ceil(F.count(F.lit(1)) / per_piece).alias("pieces"))
    piece = F.floor(shares.of(F.col("at")) * F.col("pieces") / (len(shares.cuts) + 1)).alias("piece")
    times = sales.join(pieces, "flight_id").groupBy("flight_id", piece).agg(F.sort_array(F.collect_list("at")).alias("times"))
    in_order = Window.partitionBy("flight_id").orderBy("piece")
    begins = F.element_at("times", 1)
    return times.select(
        "flight_id",
        "times",
        F.when(F.row_number().over(in_order) > 1, begins).alias("since"),
        F.lead(begins).over(in_order).alias("until"),
        F.sum(F.size("times")).over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
    )


def availability_when_searched(db: Tables) -> DataFrame:
    """Each search's flights with the tickets sold by then: the stored ones, and a web booking for each earlier request.

    A request sells a ticket if its flight and passenger are known; capacity and seats are not checked.
    Every flight brings its sale times along, so that the matches, by far the most rows, are counted where they arise.
    """
    flights, passengers = db.flights.select(F.col("id").alias("flight_id")), db.passengers.select(F.col("id").alias("passenger_id"))
    requests = db.booking_requests.select("request_id", "flight_id", "passenger_id", "requested_at").distinct()
    sales = requests.join(flights, "flight_id", "left_semi").join(passengers, "passenger_id", "left_semi")
    offered = (
        flight_details_keyed(db)
        .withColumnRenamed("id", "flight_id")
        .join(tickets_per_flight(db.tickets), "flight_id", "left")
        .join(_sales_by_time(sales), "flight_id", "left")
        .withColumn("before", F.coalesce("tickets_sold", F.lit(0)) + F.coalesce("earlier", F.lit(0)))
        .withColumn("since", F.coalesce("since", F.lit(FIRST)))
        .withColumn("until", F.coalesce("until", F.lit(LAST)))
        .withColumn("steps", halving_steps(F.coalesce(F.size("times"), F.lit(0))))
    )
    searches = db.flight_searches.withColumn("at", F.coalesce(microseconds(F.col("searched_at")), F.lit(FIRST)))
    seen = matching_flights(db, searches, offered, keep=("search_id", "at"))
    counted = seen.where((F.col("since") <= F.col("at")) & (F.col("at") < F.col("until"))).select(
        "search_id",
        "flight_id",
        "plane_capacity",
        (F.col("before") + at_or_below(F.col("times"), F.col("at"), F.col("steps"))).cast("bigint").alias("tickets_sold"),
    )
    return counted.select(
        "search_id", "flight_id", "tickets_sold", availability_label(F.col("tickets_sold"), F.col("plane_capacity")).alias("availability")
    )


AVAILABILITY_WHEN_SEARCHED_SQL = f"""
WITH hits AS ({FIND_FLIGHTS_SQL}),
sales AS (
  SELECT DISTINCT request_id, flight_id, requested_at FROM booking_requests
  WHERE flight_id IN (SELECT id FROM flights) AND passenger_id IN (SELECT id FROM passengers)
),
stored AS (SELECT flight_id, count(DISTINCT id) AS n FROM tickets GROUP BY flight_id),
counted AS (
  SELECT h.search_id, h.id AS flight_id, any_value(h.plane_capacity) AS capacity,
         coalesce(any_value(t.n), 0) + count(r.request_id) AS tickets_sold
  FROM hits h JOIN flight_searches s ON h.search_id = s.search_id
  LEFT JOIN stored t ON t.flight_id = h.id
  LEFT JOIN sales r ON r.flight_id = h.id AND r.requested_at <= s.searched_at
  GROUP BY h.search_id, h.id
)
SELECT search_id, flight_id, tickets_sold,
       CASE WHEN capacity IS NULL THEN NULL WHEN tickets_sold < capacity THEN 'Available' ELSE 'Full' END AS availability
FROM counted
"""


def search_behind_booking(db: Tables) -> DataFrame:
    """For every booking request the last search, not after it, that showed its passenger its flight; NULL if none did.

    Of several searches at one time the highest id counts. Redelivered requests count once.
    A flight is found by its route or by its number. So each request looks for its passenger's
    last search for the one and for the other, and no search is joined with the flights it finds.
    """
    requests = db.booking_requests.select("request_id", "passenger_id", "flight_id", "requested_at").distinct()
    known = requests.where(F.col("passenger_id").isNotNull())
    flights = by_route_and_number(flight_details_keyed(db)).select(F.col("id").alias("flight_id"), *SOUGHT).distinct()
    asked = known.join(flights, "flight_id").select("passenger_id", *SOUGHT, _turn("requested_at", 1), F.struct(*requests.columns).alias("request"))
    searches = db.flight_searches.where(F.col("passenger_id").isNotNull())
    made = sought_flights(db, searches, ("search_id", "passenger_id", "searched_at")).select(
        "passenger_id", *SOUGHT, _turn("searched_at", 0), "search_id"
    )
    events = materialize(asked.unionByName(made, allowMissingColumns=True))
    search = F.when(F.col("search_id").isNotNull(), F.struct("turn", "search_id"))
    found = latest_before(events, ["passenger_id", *SOUGHT], "turn", search, "last", balanced_buckets(events, "turn"))
    found = found.where(F.col("request").isNotNull()).select("request.*", "last")
    # Requests for unknown flights or by nobody found nothing, but count.
    every = found.unionByName(requests, allowMissingColumns=True)
    return every.groupBy(*requests.columns).agg(F.max("last").alias("last")).select("request_id", F.col("last.search_id").alias("search_id"))


SEARCH_BEHIND_BOOKING_SQL = f"""
WITH hits AS ({FIND_FLIGHTS_SQL}),
shown AS (
  SELECT s.passenger_id, h.id AS flight_id, s.searched_at, s.search_id
  FROM hits h JOIN flight_searches s ON h.search_id = s.search_id
)
SELECT r.request_id, max_by(s.search_id, (s.searched_at, s.search_id)) AS search_id
FROM (SELECT DISTINCT request_id, passenger_id, flight_id, requested_at FROM booking_requests) r
LEFT JOIN shown s ON r.passenger_id = s.passenger_id AND r.flight_id = s.flight_id AND s.searched_at <= r.requested_at
GROUP BY r.request_id
"""
