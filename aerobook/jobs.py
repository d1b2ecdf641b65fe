"""Runnable jobs: each binds an operator to a folder of booking tables.

Every function takes ``(spark, tables_dir)``, reads the tables it needs
from ``tables_dir`` (``<tables_dir>/<name>.parquet``) and returns the
result as a DataFrame. Jobs that change data write their tables to a fresh
run folder under ``spark.aerobook.outputDir`` (or the warehouse) and return
the result read back from there; the input tables are never modified.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerobook.operators import audit, booking, database, integrity, journeys, load, passengers, rebooking, reports, search, search_history, small_copy
from aerobook.session import new_run_location, output_root
from aerobook.plans.ordered import equal_shares
from aerobook.sources import catalog, csv
from aerobook.sources.tables import Tables, load_tables, read_table, register_tables, table_path

AUDIT_LOG = "audit_log"


def _db(spark: SparkSession, tables_dir: str) -> Tables:
    return load_tables(spark, tables_dir)


# Reports -----------------------------------------------------------------


def flight_summary(spark, tables_dir):
    """Flight number with departure, arrival and airline names (the summary view)."""
    view = reports.flight_summary(_db(spark, tables_dir))
    view.createOrReplaceTempView("flight_summary")
    return view


def connecting_flights(spark, tables_dir):
    return reports.connecting_flights(_db(spark, tables_dir))


def connection_counts_by_airport(spark, tables_dir):
    return reports.connection_counts_by_airport(_db(spark, tables_dir))


def airport_reachability(spark, tables_dir):
    return reports.airport_reachability(_db(spark, tables_dir), max_legs=3)


def busiest_departure_airport(spark, tables_dir):
    return reports.busiest_departure_airport(_db(spark, tables_dir))


def airline_flight_counts(spark, tables_dir):
    return reports.airline_flight_counts(_db(spark, tables_dir), more_than=5)


def avg_rows_exact(spark, tables_dir):
    return reports.avg_rows_exact(_db(spark, tables_dir))


def avg_rows_from_stats(spark, tables_dir):
    """The statistics are collected on the first call for a folder, and again if a stored table has none.

    ``reports.collect_statistics`` renews them.
    """
    statistics = f"aerobook_stats_{hashlib.md5(tables_dir.encode()).hexdigest()}"
    db = _db(spark, tables_dir)
    if not reports.has_statistics(spark, db, statistics):
        reports.collect_statistics(spark, db, statistics)
    return reports.avg_rows_from_stats(spark, statistics)


def saved_flight_summary(spark, tables_dir):
    """Save the flight summary as a view, apply all airport changes, and read the view in a new session."""
    out = new_run_location(spark, "saved_flight_summary")
    catalog_name = f"aerobook_summary_{out.rsplit('/', 1)[1]}"
    db = _db(spark, tables_dir)
    db.airports.select("id", "name", "city", "country").write.parquet(table_path(out, "airports"))
    register_tables(spark, db, catalog_name, ("flights", "airlines"))
    register_tables(spark, load_tables(spark, out), catalog_name, ("airports",))
    view = reports.save_flight_summary(spark, catalog_name)
    airports, _, _ = audit.apply_changes(db)
    airports.write.insertInto(f"{catalog_name}.airports", overwrite=True)
    spark.newSession().table(view).write.parquet(f"{out}/summary.parquet")
    return spark.read.parquet(f"{out}/summary.parquet")


def table_row_counts(spark, tables_dir):
    return reports.table_row_counts(_db(spark, tables_dir))


def occupied_capacity(spark, tables_dir):
    return reports.occupied_capacity(_db(spark, tables_dir))


def occupied_capacity_sql(spark, tables_dir):
    """The occupied-seat SQL function applied to every flight id named in the booking requests."""
    from aerobook.operators.sqlfunc import occupied_capacity_of_requests

    return occupied_capacity_of_requests(_db(spark, tables_dir))


def departure_airport_names(spark, tables_dir):
    return reports.departure_airport_names(_db(spark, tables_dir))


def arrival_airport_names(spark, tables_dir):
    return reports.arrival_airport_names(_db(spark, tables_dir))


def served_airports(spark, tables_dir):
    return reports.served_airports(_db(spark, tables_dir))


def next_ticket_id(spark, tables_dir):
    return reports.next_ticket_id(_db(spark, tables_dir))


# Search and lookups --------------------------------------------------------


def flight_details(spark, tables_dir):
    return search.flight_details(_db(spark, tables_dir))


def flight_capacity(spark, tables_dir):
    return search.flight_capacity(_db(spark, tables_dir))


def flight_availability(spark, tables_dir):
    return search.flight_availability(_db(spark, tables_dir))


def earliest_journeys(spark, tables_dir):
    return journeys.earliest_journeys(_db(spark, tables_dir))


def quote_prices(spark, tables_dir):
    return search.quote_prices(_db(spark, tables_dir), seed=0)


def find_flights(spark, tables_dir):
    return search.find_flights(_db(spark, tables_dir), seed=0)


def seat_is_reserved(spark, tables_dir):
    return search.seat_is_reserved(_db(spark, tables_dir))


def passenger_itinerary(spark, tables_dir):
    return search.passenger_itinerary(_db(spark, tables_dir))


def airport_id_by_name(spark, tables_dir):
    db = _db(spark, tables_dir)
    return search.resolve_search_names(db, db.flight_searches)


def airport_role(spark, tables_dir):
    return search.airport_role(_db(spark, tables_dir), "departure")


def passenger_by_id(spark, tables_dir):
    return search.passenger_by_id(_db(spark, tables_dir), 1)


def passenger_by_email(spark, tables_dir):
    """Lookup of the email held by passenger 1 (the group-booking desk)."""
    db = _db(spark, tables_dir)
    row = db.passengers.where(F.col("id") == 1).select("email").first()
    return search.passenger_by_email(db, row["email"] if row else None)


def flight_by_id(spark, tables_dir):
    """Lookup of the lowest flight id, as before booking it."""
    db = _db(spark, tables_dir)
    first = db.flights.agg(F.min("id")).first()[0]
    return search.flight_by_id(db, first if first is not None else 0)


def search_by_number(spark, tables_dir):
    """Flight details for the most common flight number."""
    db = _db(spark, tables_dir)
    top = db.flights.groupBy("flight_number").count().orderBy(F.desc("count"), "flight_number").first()
    return search.search_by_number(db, top["flight_number"] if top else None)


def search_by_route(spark, tables_dir):
    """Direct flights on the busiest route whose two airport names are unambiguous."""
    db = _db(spark, tables_dir)
    unique = search.airport_name_matches(db).where(F.col("matches") == 1)
    dep = unique.select(F.col("airport_id").alias("departure_airport"), F.col("name").alias("dep_name"))
    arr = unique.select(F.col("airport_id").alias("arrival_airport"), F.col("name").alias("arr_name"))
    top = (
        db.flights.groupBy("departure_airport", "arrival_airport")
        .count()
        .join(dep, "departure_airport")
        .join(arr, "arrival_airport")
        .orderBy(F.desc("count"), "departure_airport", "arrival_airport")
        .first()
    )
    return search.search_by_route(db, top["dep_name"] if top else None, top["arr_name"] if top else None)


# Integrity -----------------------------------------------------------------


def check_not_null(spark, tables_dir):
    return integrity.check_not_null(_db(spark, tables_dir))


def check_primary_key(spark, tables_dir):
    return integrity.check_primary_key(_db(spark, tables_dir))


def check_unique_email(spark, tables_dir):
    return integrity.check_unique_email(_db(spark, tables_dir))


def check_foreign_keys(spark, tables_dir):
    return integrity.check_foreign_keys(_db(spark, tables_dir))


def check_type_limits(spark, tables_dir):
    return integrity.check_type_limits(_db(spark, tables_dir))


def load_airline_tables(spark, tables_dir):
    """Validated load into a new run folder; returns the quarantine."""
    out = new_run_location(spark, "load_airline_tables")
    return load.load_airline_tables(_db(spark, tables_dir), out)


def quarantine_summary(spark, tables_dir):
    """How many rows the validated load rejects per table and rule; each load's counts are added to a lasting history."""
    db = _db(spark, tables_dir)
    out = new_run_location(spark, "quarantine_summary")
    quarantine = load.load_airline_tables(db, out)
    counts = load.quarantine_summary(quarantine, db, accepted=load_tables(spark, out))
    counts.write.parquet(f"{out}/summary.parquet")
    stored = spark.read.parquet(f"{out}/summary.parquet")
    marked = stored.withColumn("load", F.lit(out)).withColumn("loaded_at", F.current_timestamp())
    marked.write.mode("append").parquet(table_path(output_root(spark), "quarantine_history"))
    return stored


def create_tables(spark, tables_dir):
    """Create those of the nine tables that the given folder lacks, in a new location, and report all declared schemas."""
    return catalog.create_tables(spark, new_run_location(spark, "create_tables"), given=tables_dir)


# Ids ---------------------------------------------------------------------


def assign_ids(spark, tables_dir):
    """Consecutive new ids from 1 for the distinct booking request ids, in request_id order."""
    from aerobook.plans.ordered import consecutive_ids

    ids = _db(spark, tables_dir).booking_requests.select("request_id").distinct()
    return consecutive_ids(ids, "request_id", "new_id", start=1)


# Booking -------------------------------------------------------------------


def reserve_seats(spark, tables_dir):
    """Decide every booking request; accepted tickets are kept as rows appended to tickets (see ``load_tables``)."""
    db = _db(spark, tables_dir)
    decisions, _ = booking.reserve_seats(db)
    out = new_run_location(spark, "reserve_seats")
    decisions.write.parquet(f"{out}/decisions.parquet")
    stored = spark.read.parquet(f"{out}/decisions.parquet")
    catalog.write_appended(booking.accepted_tickets(stored), out, "tickets")
    return stored.select("request_id", "status", "ticket_id")


def availability_after_reservations(spark, tables_dir):
    db = _db(spark, tables_dir)
    _, new_tickets = booking.reserve_seats(db)
    out = new_run_location(spark, "availability_after_reservations")
    new_tickets.write.parquet(table_path(out, "new_tickets"))
    return booking.availability_after_reservations(db, spark.read.parquet(table_path(out, "new_tickets")))


def _book(spark, tables_dir, job):
    bookings, _ = booking.book_tickets(_db(spark, tables_dir), seed=0)
    out = new_run_location(spark, job)
    bookings.write.parquet(f"{out}/bookings.parquet")
    stored = spark.read.parquet(f"{out}/bookings.parquet")
    catalog.write_appended(booking.accepted_tickets(stored), out, "tickets")
    return out, stored


def book_tickets(spark, tables_dir):
    """Web booking of every request; booked tickets are kept as rows appended to tickets (see ``load_tables``)."""
    _, stored = _book(spark, tables_dir, "book_tickets")
    return stored.select("request_id", "status", "ticket_id", "seat_number", "price")


def itinerary_after_bookings(spark, tables_dir):
    """Book every web request, then list all passengers' tickets, stored and new."""
    out, _ = _book(spark, tables_dir, "itinerary_after_bookings")
    return search.passenger_itinerary(load_tables(spark, tables_dir, appended=(out,)))


def generate_discounts(spark, tables_dir):
    db = _db(spark, tables_dir)
    out = new_run_location(spark, "generate_discounts")
    booking.generate_discounts(db, runs=1, seed=0).write.parquet(table_path(out, "discounts"))
    return read_table(spark, out, "discounts")


def append_rows(spark, tables_dir):
    """The tickets table with those accepted by seat reservation appended, constraints enforced."""
    db = _db(spark, tables_dir)
    _, new_tickets = booking.reserve_seats(db)
    out = new_run_location(spark, "append_rows")
    new_tickets.write.parquet(f"{out}/staged.parquet")
    rows = catalog.append_rows(db, "tickets", spark.read.parquet(f"{out}/staged.parquet"))
    catalog.write_appended(rows, out, "tickets")
    return load_tables(spark, tables_dir, appended=(out,)).tickets


def availability_when_searched(spark, tables_dir):
    return search_history.availability_when_searched(_db(spark, tables_dir))


def search_behind_booking(spark, tables_dir):
    return search_history.search_behind_booking(_db(spark, tables_dir))


def rebook_overbooked_passengers(spark, tables_dir):
    """Move tickets off overbooked flights and write all tickets with their new flights; return the moves."""
    db = _db(spark, tables_dir)
    out = new_run_location(spark, "rebook_overbooked_passengers")
    rebooking.rebook(db).write.parquet(table_path(out, "moves"))
    moves = read_table(spark, out, "moves")
    rebooking.moved_tickets(db, moves).write.parquet(table_path(out, "tickets"))
    return moves


def small_test_copy(spark, tables_dir):
    """Write a small copy of the seven loaded tables; return the ids that it holds."""
    out = new_run_location(spark, "small_test_copy")
    found = []
    for name, rows in small_copy.small_copy(_db(spark, tables_dir)).items():
        rows.write.parquet(table_path(out, name))
        found.append(read_table(spark, out, name).select(F.lit(name).alias("table_name"), "id").distinct())
    return reduce(DataFrame.unionByName, found)


# Airport changes -----------------------------------------------------------


def _apply(spark, tables_dir, job):
    db = _db(spark, tables_dir)
    snapshot, log, rejected = audit.apply_changes(db)
    out = new_run_location(spark, job)
    snapshot.write.parquet(table_path(out, "airports"))
    log.write.parquet(table_path(out, AUDIT_LOG))
    rejected.write.parquet(table_path(out, "rejected_changes"))
    return out


def apply_airport_changes(spark, tables_dir):
    out = _apply(spark, tables_dir, "apply_airport_changes")
    return read_table(spark, out, AUDIT_LOG)


def airport_snapshot_merge(spark, tables_dir):
    out = _apply(spark, tables_dir, "airport_snapshot_merge")
    return read_table(spark, out, "airports")


def airport_history(spark, tables_dir):
    """Every version of every airport with the changes that began and ended it."""
    return audit.airport_history(_db(spark, tables_dir))


def audit_insert(spark, tables_dir):
    _, log, _ = audit.apply_changes(_db(spark, tables_dir))
    return audit.audit_of(log, "INSERT")


def audit_update(spark, tables_dir):
    _, log, _ = audit.apply_changes(_db(spark, tables_dir))
    return audit.audit_of(log, "UPDATE")


def audit_delete(spark, tables_dir):
    _, log, _ = audit.apply_changes(_db(spark, tables_dir))
    return audit.audit_of(log, "DELETE")


# Passengers and the whole database ---------------------------------------------


def merge_duplicate_passengers(spark, tables_dir):
    """Merge passengers with one email; stores the merged passengers, their tickets and the id that each id became."""
    out = new_run_location(spark, "merge_duplicate_passengers")
    merged, tickets, kept = passengers.merge_duplicates(_db(spark, tables_dir))
    merged.write.parquet(table_path(out, "passengers"))
    tickets.write.parquet(table_path(out, "tickets"))
    kept.write.parquet(table_path(out, "kept_ids"))
    return read_table(spark, out, "passengers")


def operate_booking_database(spark, tables_dir, runs=2):
    """Load a database, then work off both feeds in ``runs`` runs; returns the size of each table."""
    db = _db(spark, tables_dir)
    out = new_run_location(spark, "operate_booking_database")
    database.create(db, out)
    changes, requests = db.airport_changes, db.booking_requests
    change_run = equal_shares(changes, "seq", runs).of(F.col("seq"))
    request_run = equal_shares(requests, "request_id", runs).of(F.col("request_id"))
    for run in range(runs):
        database.change_airports(spark, out, changes.where(change_run == run))
        database.reserve_seats(spark, out, requests.where(request_run == run))
        database.add_discounts(spark, out, run)
    return database.table_sizes(spark, out)


def find_flights_after_reservations(spark, tables_dir):
    """Count the tickets once, reserve all requested seats, then answer every search from the counts and the new tickets."""
    db = _db(spark, tables_dir)
    out = new_run_location(spark, "find_flights_after_reservations")
    database.store_counts(spark, out, db)
    database.reserve_seats(spark, out, db.booking_requests, db)
    return database.find_flights(spark, out, db.flight_searches, db)


# Files -----------------------------------------------------------------------


def write_csv(spark, tables_dir):
    """Write passengers as CSV (twice, the second overwriting) and read the folder back as text."""
    db = _db(spark, tables_dir)
    out = new_run_location(spark, "write_csv") + "/passengers_csv"
    columns = ["id", "first_name", "last_name", "email"]
    csv.write_csv(db.passengers, out, columns=columns)
    csv.write_csv(db.passengers, out, columns=columns)
    return csv.load_csv(spark, "passengers", out, schema=csv.text_schema(columns))


def rewrite_passenger_emails(spark, tables_dir):
    """Prefix every email with two random letters and write the passengers as a new CSV file."""
    db = _db(spark, tables_dir)
    out = new_run_location(spark, "rewrite_passenger_emails") + "/updated_passengers_csv"
    rewritten = booking.prefix_emails(db.passengers, seed=0)
    csv.write_csv(rewritten, out, columns=["id", "first_name", "last_name", "email"])
    return csv.load_csv(spark, "passengers", out)


def scan_table(spark, tables_dir):
    return _db(spark, tables_dir).passengers


# Streams -------------------------------------------------------------------


def _stream_input(spark, tables_dir, name):
    from aerobook.schema import FEED_SCHEMAS, relaxed
    from aerobook.streaming.sources import table_stream

    return table_stream(spark, tables_dir, name, relaxed(FEED_SCHEMAS[name]))


def airport_audit_stream(spark, tables_dir):
    """Run the airport change stream over everything available; return the audit log it kept."""
    from aerobook.streaming import audit_stream

    db = _db(spark, tables_dir)
    run = new_run_location(spark, "airport_audit_stream")
    query = audit_stream.start_airport_audit_stream(
        db, _stream_input(spark, tables_dir, "airport_changes"), f"{run}/tables", f"{run}/checkpoint"
    )
    query.awaitTermination()
    return audit_stream.audit_log(spark, f"{run}/tables")


def reservation_stream(spark, tables_dir):
    """Run seat reservation over the request stream; return the decisions it wrote."""
    from aerobook.streaming import booking_streams

    db = _db(spark, tables_dir)
    run = new_run_location(spark, "reservation_stream")
    query = booking_streams.start_reservation_stream(
        db, _stream_input(spark, tables_dir, "booking_requests"), f"{run}/tables", f"{run}/checkpoint"
    )
    query.awaitTermination()
    return booking_streams.decisions(spark, f"{run}/tables").select("request_id", "status", "ticket_id")


def register_passengers(spark, tables_dir):
    """Register the passengers in stored order, one for each email; return what was decided."""
    from aerobook.schema import SCHEMAS, relaxed
    from aerobook.streaming import registration_stream
    from aerobook.streaming.sources import table_stream

    run = new_run_location(spark, "register_passengers")
    arriving = table_stream(spark, tables_dir, "passengers", relaxed(SCHEMAS["passengers"]))
    registration_stream.start_registration_stream(spark, arriving, f"{run}/tables", f"{run}/checkpoint").awaitTermination()
    return registration_stream.decisions(spark, f"{run}/tables")


def booking_stream(spark, tables_dir):
    """Run web booking over the request stream; return the bookings it wrote."""
    from aerobook.streaming import booking_streams

    db = _db(spark, tables_dir)
    run = new_run_location(spark, "booking_stream")
    query = booking_streams.start_booking_stream(
        db, _stream_input(spark, tables_dir, "booking_requests"), f"{run}/tables", f"{run}/checkpoint"
    )
    query.awaitTermination()
    return booking_streams.bookings(spark, f"{run}/tables").select("request_id", "status", "ticket_id", "seat_number", "price")


def find_flights_stream(spark, tables_dir):
    """Answer the search stream into a Parquet table; return what it wrote."""
    from aerobook.streaming import search_stream

    db = _db(spark, tables_dir)
    run = new_run_location(spark, "find_flights_stream")
    reports.tickets_per_flight(db.tickets).write.parquet(f"{run}/sold")
    query = search_stream.start_find_flights_stream(
        db,
        _stream_input(spark, tables_dir, "flight_searches"),
        f"{run}/answers",
        f"{run}/checkpoint",
        sold=spark.read.parquet(f"{run}/sold"),
    )
    query.awaitTermination()
    return spark.read.parquet(f"{run}/answers")


# Synthetic data --------------------------------------------------------------


def _columns_of(spark, tables_dir, name):
    return _db(spark, tables_dir).table(name).columns


def gen_airports(spark, tables_dir):
    from aerobook.operators import generate

    return generate.gen_airports(spark, 25, seed=0).select(*_columns_of(spark, tables_dir, "airports"))


def gen_airlines(spark, tables_dir):
    from aerobook.operators import generate

    return generate.gen_airlines(spark, 10, seed=0).select(*_columns_of(spark, tables_dir, "airlines"))


def gen_planes(spark, tables_dir):
    from aerobook.operators import generate

    return generate.gen_planes(spark, 30, seed=0).select(*_columns_of(spark, tables_dir, "planes"))


def gen_passengers(spark, tables_dir):
    from aerobook.operators import generate

    return generate.gen_passengers(spark, 5000, seed=0).select(*_columns_of(spark, tables_dir, "passengers"))


def gen_flights(spark, tables_dir):
    """1,000 flights over the given airports, airlines and planes."""
    from aerobook.operators import generate

    return generate.gen_flights(_db(spark, tables_dir), 1000, 2024, seed=0)


def gen_tickets(spark, tables_dir):
    """Tickets for the given flights and passengers."""
    from aerobook.operators import generate

    return generate.gen_tickets(_db(spark, tables_dir), seed=0)


def gen_baggage(spark, tables_dir):
    """Bags on 70% of the given distinct ticket ids."""
    from aerobook.operators import generate

    return generate.gen_baggage(_db(spark, tables_dir), None, seed=0)


def generate_airline_data(spark, tables_dir):
    """A complete default-size data set written as CSV files to a new run folder."""
    from aerobook.operators import generate

    columns = {name: _columns_of(spark, tables_dir, name) for name in generate.GENERATED_TABLES}
    out = new_run_location(spark, "generate_airline_data")
    return generate.generate_airline_data(spark, out, seed=0, columns=columns)


def overbooked_flights(spark, tables_dir):
    return reports.overbooked_flights(_db(spark, tables_dir))


def seat_conflicts(spark, tables_dir):
    return reports.seat_conflicts(_db(spark, tables_dir))
