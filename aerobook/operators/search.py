"""Flight search, lookups and the passenger itinerary.

The search form's per-flight loop (count the tickets, draw a price, label
availability) becomes one plan: the ticket counts are one aggregate joined
to the resolved flights, and searches are answered as a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerobook.functions.draws import draw_int, draw_int_sql
from aerobook.operators.reports import tickets_per_flight
from aerobook.plans.spread import parts_for
from aerobook.sources.tables import Tables

DETAIL_COLUMNS = (
    "id",
    "plane_id",
    "flight_number",
    "airline_id",
    "plane_capacity",
    "plane_name",
    "airline_name",
    "departure_airport",
    "departure_city",
    "arrival_airport",
    "arrival_city",
)


class AmbiguousAirportName(ValueError):
    """An airport name given to a search matches more than one airport."""


def airport_role(db: Tables, role: str = "departure") -> DataFrame:
    """Airports relabelled as the departure or the arrival side of a flight."""
    if role == "departure":
        names = ("dep_airport_id", "departure_airport", "departure_city")
    elif role == "arrival":
        names = ("arr_airport_id", "arrival_airport", "arrival_city")
    else:
        raise ValueError(f"role must be 'departure' or 'arrival', not {role!r}")
    return db.airports.select(*[F.col(c).alias(n) for c, n in zip(("id", "name", "city"), names)])


def flight_details_keyed(db: Tables) -> DataFrame:
    """flight_details plus the two airport ids (dep_airport_id, arr_airport_id)."""
    f = db.flights.select(
        "id",
        "plane_id",
        "flight_number",
        "airline_id",
        F.col("departure_airport").alias("_dep"),
        F.col("arrival_airport").alias("_arr"),
    )
    planes = db.planes.select(
        F.col("id").alias("plane_id"), F.col("capacity").alias("plane_capacity"), F.col("model").alias("plane_name")
    )
    airlines = db.airlines.select(F.col("id").alias("airline_id"), F.col("name").alias("airline_name"))
    dep = airport_role(db, "departure")
    arr = airport_role(db, "arrival")
    return (
        f.join(airlines, "airline_id")
        .join(dep, F.col("_dep") == F.col("dep_airport_id"))
        .join(arr, F.col("_arr") == F.col("arr_airport_id"))
        .join(planes, "plane_id")
        .select(*DETAIL_COLUMNS, "dep_airport_id", "arr_airport_id")
    )


def flight_details(db: Tables) -> DataFrame:
    """Flights with plane, airline and both airports found, as used by flight search."""
    return flight_details_keyed(db).select(*DETAIL_COLUMNS)


FLIGHT_DETAILS_SQL = """
SELECT f.id, f.plane_id, f.flight_number, f.airline_id, p.capacity AS plane_capacity,
       p.model AS plane_name, al.name AS airline_name,
       d.name AS departure_airport, d.city AS departure_city,
       a.name AS arrival_airport, a.city AS arrival_city
FROM flights f
JOIN airlines al ON f.airline_id = al.id
JOIN airports d ON f.departure_airport = d.id
JOIN airports a ON f.arrival_airport = a.id
JOIN planes p ON f.plane_id = p.id
"""


def search_by_number(db: Tables, flight_number: str | None) -> DataFrame:
    """flight_details rows with exactly this flight number; none for NULL or ''."""
    details = flight_details(db)
    if not flight_number:
        return details.where(F.lit(False))
    return details.where(F.col("flight_number") == F.lit(flight_number))


def airport_id_by_name(db: Tables, name: str | None) -> int | None:
    """The id of the one airport with exactly this name; None if there is none.

    Raises AmbiguousAirportName when two or more airports share the name.
    At most two ids reach the driver.
    """
    if name is None:
        return None
    ids = [r["id"] for r in db.airports.where(F.col("name") == F.lit(name)).select("id").limit(2).collect()]
    if len(ids) > 1:
        raise AmbiguousAirportName(f"airport name {name!r} matches several airports")
    return ids[0] if ids else None


def search_by_route(db: Tables, departure: str | None, arrival: str | None) -> DataFrame:
    """Direct flights from the airport named ``departure`` to the one named ``arrival``."""
    dep_id = airport_id_by_name(db, departure)
    arr_id = airport_id_by_name(db, arrival)
    keyed = flight_details_keyed(db)
    if dep_id is None or arr_id is None:
        return keyed.where(F.lit(False)).select(*DETAIL_COLUMNS)
    return keyed.where((F.col("dep_airport_id") == F.lit(dep_id)) & (F.col("arr_airport_id") == F.lit(arr_id))).select(
        *DETAIL_COLUMNS
    )


def airport_name_matches(db: Tables) -> DataFrame:
    """(name, matches, airport_id): airports per exact name, the id when it is unique."""
    return db.airports.groupBy("name").agg(
        F.count(F.lit(1)).alias("matches"),
        F.when(F.count(F.lit(1)) == 1, F.min("id")).alias("airport_id"),
    )


def resolve_search_names(db: Tables, searches: DataFrame) -> DataFrame:
    """Every distinct name typed into the search form with its airport id and match count."""
    names = (
        searches.select(F.col("departure_name").alias("name"))
        .union(searches.select(F.col("arrival_name").alias("name")))
        .where(F.col("name").isNotNull())
        .distinct()
    )
    return names.join(airport_name_matches(db), "name", "left").select(
        "name", "airport_id", F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches")
    )


AIRPORT_ID_BY_NAME_SQL = """
WITH names AS (
  SELECT departure_name AS name FROM flight_searches WHERE departure_name IS NOT NULL
  UNION SELECT arrival_name FROM flight_searches WHERE arrival_name IS NOT NULL
), m AS (SELECT name, count(*) AS matches, min(id) AS only_id FROM airports GROUP BY name)
SELECT n.name, CASE WHEN m.matches = 1 THEN m.only_id END AS airport_id, coalesce(m.matches, 0) AS matches
FROM names n LEFT JOIN m ON n.name = m.name
"""


def passenger_by_id(db: Tables, passenger_id: int = 1) -> DataFrame:
    return db.passengers.where(F.col("id") == F.lit(passenger_id))


def passenger_by_email(db: Tables, email: str | None) -> DataFrame:
    """Passengers whose email equals ``email`` byte for byte; the filter reaches the scan."""
    if email is None:
        return db.passengers.where(F.lit(False))
    return db.passengers.where(F.col("email") == F.lit(email))


def flight_by_id(db: Tables, flight_id: int) -> DataFrame:
    return db.flights.where(F.col("id") == F.lit(flight_id)).limit(1)


def flight_capacity(db: Tables) -> DataFrame:
    """Capacity of the plane on each flight with a known plane."""
    planes = db.planes.select(F.col("id").alias("plane_id"), F.col("capacity").alias("plane_capacity"))
    return db.flights.select(F.col("id").alias("flight_id"), "plane_id").join(planes, "plane_id").select(
        "flight_id", "plane_capacity"
    )


FLIGHT_CAPACITY_SQL = """
SELECT f.id AS flight_id, p.capacity AS plane_capacity FROM flights f JOIN planes p ON f.plane_id = p.id
"""


def availability_label(sold, capacity):
    return F.when(capacity.isNull(), F.lit(None).cast("string")).when(sold < capacity, F.lit("Available")).otherwise(
        F.lit("Full")
    )


def flight_availability(db: Tables, sold: DataFrame | None = None) -> DataFrame:
    """Tickets sold against plane capacity per flight with a known plane: Available or Full."""
    sold = tickets_per_flight(db.tickets) if sold is None else sold
    return (
        flight_capacity(db)
        .join(sold, "flight_id", "left")
        .select(
            "flight_id",
            F.coalesce("tickets_sold", F.lit(0)).cast("bigint").alias("tickets_sold"),
            "plane_capacity",
        )
        .withColumn("availability", availability_label(F.col("tickets_sold"), F.col("plane_capacity")))
    )


FLIGHT_AVAILABILITY_SQL = """
SELECT f.id AS flight_id, count(DISTINCT t.id) AS tickets_sold, p.capacity AS plane_capacity,
       CASE WHEN p.capacity IS NULL THEN NULL
            WHEN count(DISTINCT t.id) < p.capacity THEN 'Available' ELSE 'Full' END AS availability
FROM flights f JOIN planes p ON f.plane_id = p.id
LEFT JOIN tickets t ON t.flight_id = f.id
GROUP BY f.id, p.capacity
"""


def quote_prices(db: Tables, seed: int = 0) -> DataFrame:
    """A shown-never-stored price quote, a whole number 100..1000, per searchable flight."""
    return flight_details(db).select(
        F.col("id").alias("flight_id"), draw_int(seed, "quote", 100, 1000, "id").cast("int").alias("price")
    )


QUOTE_PRICES_SQL = f"""
SELECT f.id AS flight_id, CAST({draw_int_sql(0, 'quote', 100, 1000, 'f.id')} AS INTEGER) AS price
FROM flights f
JOIN airlines al ON f.airline_id = al.id
JOIN airports d ON f.departure_airport = d.id
JOIN airports a ON f.arrival_airport = a.id
JOIN planes p ON f.plane_id = p.id
"""


def _usable(c: str):
    return F.col(c).isNotNull() & (F.col(c) != F.lit(""))


def by_route_and_number(flights: DataFrame) -> DataFrame:
    """Each flight twice: under its route and under its number. A route has no number, and a number no route."""
    by_route = F.col("_by_route")
    twice = flights.withColumn("_by_route", F.explode(F.array(F.lit(True), F.lit(False))))
    return twice.where(by_route | _usable("flight_number")).select(
        *flights.columns,
        F.when(by_route, F.col("dep_airport_id")).otherwise(F.lit(0)).alias("_from"),
        F.when(by_route, F.col("arr_airport_id")).otherwise(F.lit(0)).alias("_to"),
        F.when(by_route, F.lit("")).otherwise(F.col("flight_number")).alias("_number"),
    )


SOUGHT = ("_from", "_to", "_number")


def sought_flights(db: Tables, searches: DataFrame, keep: tuple[str, ...] = ("search_id",)) -> DataFrame:
    """``keep`` of every search that can find flights, with the route or the flight number that it looks for.

    A usable route whose two names each match one airport wins over the
    number; a route name matching several airports makes the search fail.
    """
    matches = airport_name_matches(db)
    dep_m = matches.select(F.col("name").alias("_dn"), F.col("matches").alias("dep_matches"), F.col("airport_id").alias("dep_id"))
    arr_m = matches.select(F.col("name").alias("_an"), F.col("matches").alias("arr_matches"), F.col("airport_id").alias("arr_id"))
    s = (
        searches.select(*keep, F.col("flight_number").alias("_searched"), "departure_name", "arrival_name")
        .join(dep_m, F.col("departure_name") == F.col("_dn"), "left")
        .join(arr_m, F.col("arrival_name") == F.col("_an"), "left")
    )
    route_ok = _usable("departure_name") & _usable("arrival_name")
    ambiguous = route_ok & ((F.coalesce("dep_matches", F.lit(0)) >= 2) | (F.coalesce("arr_matches", F.lit(0)) >= 2))
    by_route = F.coalesce(route_ok & (F.col("dep_matches") == 1) & (F.col("arr_matches") == 1), F.lit(False))
    return s.where(~ambiguous & (by_route | _usable("_searched"))).select(
        *keep,
        F.when(by_route, F.col("dep_id")).otherwise(F.lit(0)).alias("_from"),
        F.when(by_route, F.col("arr_id")).otherwise(F.lit(0)).alias("_to"),
        F.when(by_route, F.lit("")).otherwise(F.col("_searched")).alias("_number"),
    )


def matching_flights(
    db: Tables, searches: DataFrame | None = None, flights: DataFrame | None = None, keep: tuple[str, ...] = ("search_id",)
) -> DataFrame:
    """``keep`` of each search with each flight that it finds: by a named route, else by flight number.

    The matches are far more than searches and flights together, and grow with
    their product. So whatever is to be known of a flight is joined to
    ``flights`` (see ``flight_details_keyed``) before, and the matches
    themselves are never shuffled. The merge join lists all searches of one
    flight after the other, so that its details repeat and take hardly any room
    in files.
    """
    searches = db.flight_searches if searches is None else searches
    flights = flight_details_keyed(db) if flights is None else flights
    sought = sought_flights(db, searches, keep)
    return by_route_and_number(flights).join(sought.hint("merge"), list(SOUGHT)).drop(*SOUGHT)


def find_flights(db: Tables, searches: DataFrame | None = None, seed: int = 0, sold: DataFrame | None = None) -> DataFrame:
    """Answer every flight search (see ``matching_flights``).

    Each match gets a price quote drawn per (search, flight) and the flight's availability.
    ``sold`` (flight_id, tickets_sold) spares the count of all tickets.
    """
    sold = tickets_per_flight(db.tickets) if sold is None else sold
    label = availability_label(F.coalesce("tickets_sold", F.lit(0)), F.col("plane_capacity"))
    flights = flight_details_keyed(db).join(sold.withColumnRenamed("flight_id", "id"), "id", "left")
    # As one column, so that the code of the join stays small enough for the JVM to compile.
    shown = F.struct(*[c for c in DETAIL_COLUMNS if c != "id"], label.alias("availability")).alias("shown")
    found = matching_flights(db, searches, flights.select("id", "flight_number", "dep_airport_id", "arr_airport_id", shown))
    return found.select(
        "search_id",
        "id",
        *[F.col("shown")[c].alias(c) for c in DETAIL_COLUMNS if c != "id"],
        draw_int(seed, "quote", 100, 1000, "search_id", "id").cast("int").alias("price"),
        F.col("shown.availability").alias("availability"),
    )


FIND_FLIGHTS_SQL = f"""
WITH m AS (SELECT name, count(*) AS matches, min(id) AS only_id FROM airports GROUP BY name),
s AS (
  SELECT q.search_id, q.flight_number,
         q.departure_name IS NOT NULL AND q.departure_name <> '' AND q.arrival_name IS NOT NULL AND q.arrival_name <> '' AS route_ok,
         coalesce(dm.matches, 0) AS dm, coalesce(am.matches, 0) AS am, dm.only_id AS dep_id, am.only_id AS arr_id
  FROM flight_searches q
  LEFT JOIN m dm ON q.departure_name = dm.name
  LEFT JOIN m am ON q.arrival_name = am.name
),
modes AS (
  SELECT *, CASE WHEN route_ok AND (dm >= 2 OR am >= 2) THEN 'none'
                 WHEN route_ok AND dm = 1 AND am = 1 THEN 'route'
                 WHEN flight_number IS NOT NULL AND flight_number <> '' THEN 'number'
                 ELSE 'none' END AS mode
  FROM s
),
d AS (
  SELECT f.id, f.plane_id, f.flight_number, f.airline_id, p.capacity AS plane_capacity,
         p.model AS plane_name, al.name AS airline_name,
         da.name AS departure_airport, da.city AS departure_city,
         aa.name AS arrival_airport, aa.city AS arrival_city,
         f.departure_airport AS dep_airport_id, f.arrival_airport AS arr_airport_id,
         (SELECT count(DISTINCT t.id) FROM tickets t WHERE t.flight_id = f.id) AS sold
  FROM flights f
  JOIN airlines al ON f.airline_id = al.id
  JOIN airports da ON f.departure_airport = da.id
  JOIN airports aa ON f.arrival_airport = aa.id
  JOIN planes p ON f.plane_id = p.id
),
hits AS (
  SELECT m.search_id, d.* FROM modes m JOIN d ON m.mode = 'route' AND d.dep_airport_id = m.dep_id AND d.arr_airport_id = m.arr_id
  UNION ALL
  SELECT m.search_id, d.* FROM modes m JOIN d ON m.mode = 'number' AND d.flight_number = m.flight_number
)
SELECT search_id, id, plane_id, flight_number, airline_id, plane_capacity, plane_name, airline_name,
       departure_airport, departure_city, arrival_airport, arrival_city,
       CAST({draw_int_sql(0, 'quote', 100, 1000, 'search_id', 'id')} AS INTEGER) AS price,
       CASE WHEN plane_capacity IS NULL THEN NULL WHEN sold < plane_capacity THEN 'Available' ELSE 'Full' END AS availability
FROM hits
"""


def seat_is_reserved(db: Tables, probes: DataFrame | None = None) -> DataFrame:
    """For each distinct requested (flight_id, seat_number): does a ticket hold that seat?"""
    probes = db.booking_requests if probes is None else probes
    keys = ["flight_id", "seat_number"]
    asked = probes.where(F.col("flight_id").isNotNull() & F.col("seat_number").isNotNull()).select(*keys).distinct()
    held = db.tickets.where(F.col("flight_id").isNotNull() & F.col("seat_number").isNotNull()).select(*keys).distinct()
    return asked.join(held.withColumn("seat_reserved", F.lit(True)), keys, "left").select(
        *keys, F.coalesce("seat_reserved", F.lit(False)).alias("seat_reserved")
    )


SEAT_IS_RESERVED_SQL = """
SELECT DISTINCT r.flight_id, r.seat_number,
       EXISTS (SELECT 1 FROM tickets t WHERE t.flight_id = r.flight_id AND t.seat_number = r.seat_number) AS seat_reserved
FROM booking_requests r WHERE r.flight_id IS NOT NULL AND r.seat_number IS NOT NULL
"""


ITINERARY_COLUMNS = (
    "passenger_id",
    "ticket_id",
    "seat_number",
    "price",
    "flight_number",
    "plane_name",
    "airline_name",
    "departure_airport",
    "departure_city",
    "arrival_airport",
    "arrival_city",
)


def passenger_itinerary(db: Tables, passenger_id: int | None = None) -> DataFrame:
    """Tickets with flight number, plane, airline and both airports, one row per ticket id.

    With ``passenger_id`` the filter is pushed to the tickets scan. Repeated
    ticket rows (exact copies) are removed before the join, so nothing after
    it needs a flight's tickets together and Spark may split a popular flight.
    The join sorts its parts in memory, so their number follows the tickets too.
    """
    t = db.tickets.where(F.col("passenger_id").isNotNull())
    if passenger_id is not None:
        t = t.where(F.col("passenger_id") == F.lit(passenger_id))
    t = t.select("passenger_id", F.col("id").alias("ticket_id"), "seat_number", "price", "flight_id")
    f = flight_details(db).select(
        F.col("id").alias("flight_id"),
        "flight_number",
        "plane_name",
        "airline_name",
        "departure_airport",
        "departure_city",
        "arrival_airport",
        "arrival_city",
    )
    parts = parts_for(t)
    tickets = t.repartition(parts, "ticket_id").distinct().repartition(parts, "flight_id")
    return tickets.join(f, "flight_id").select(*ITINERARY_COLUMNS)


PASSENGER_ITINERARY_SQL = """
SELECT DISTINCT t.passenger_id, t.id AS ticket_id, t.seat_number, t.price, f.flight_number,
       p.model AS plane_name, al.name AS airline_name,
       d.name AS departure_airport, d.city AS departure_city,
       a.name AS arrival_airport, a.city AS arrival_city
FROM tickets t
JOIN flights f ON t.flight_id = f.id
JOIN airlines al ON f.airline_id = al.id
JOIN airports d ON f.departure_airport = d.id
JOIN airports a ON f.arrival_airport = a.id
JOIN planes p ON f.plane_id = p.id
WHERE t.passenger_id IS NOT NULL
"""
