"""Seeded synthetic booking data, generated as Spark jobs.

Sizes are parameters (the defaults are a small airline: 25 airports, 10
airlines, 30 planes, 1,000 flights, 5,000 passengers). Every value is a
hash draw of the seed, a tag and the row's key, so a seed gives the same
rows whatever the partitioning. Names are built from short invented word
lists.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerobook.functions.draws import draw, draw_int, shuffled
from aerobook.plans.ordered import consecutive_ids
from aerobook.plans.sample import lowest_draws
from aerobook.sources.tables import Tables

# Invented syllables for place names: a place is a head plus a tail.
PLACE_HEADS = ["Ar", "Bel", "Cor", "Dun", "El", "Fen", "Gal", "Hol", "Ist", "Jor", "Kel", "Lor", "Mar", "Nor", "Os", "Pel"]
PLACE_TAILS = ["ava", "brook", "cliff", "dale", "ford", "gate", "haven", "mere", "mont", "port", "ridge", "stad", "ton", "vale", "wick", "worth"]
# Invented country names.
COUNTRIES = ["Aldoria", "Brevania", "Castelle", "Dravonia", "Estmark", "Fjordlund", "Galvia", "Hesperin", "Ilvania", "Jorvik", "Kestria", "Lunmark"]
# Invented company-name parts; a company is "<word> <word> <suffix>".
COMPANY_WORDS = ["Azure", "Bright", "Crest", "Delta", "Ember", "Falcon", "Granite", "Harbor", "Iron", "Juniper", "Keystone", "Lumen"]
COMPANY_SUFFIXES = ["Air", "Airways", "Aviation", "Group", "Holdings, Inc.", "Partners", "Systems", "Aero, Ltd."]
# Invented first and last names.
FIRST_NAMES = ["Ada", "Bram", "Cleo", "Dario", "Edda", "Finn", "Greta", "Hugo", "Iris", "Jonas", "Kira", "Leon", "Mila", "Nils", "Orla", "Pavel"]
LAST_NAMES = ["Ashby", "Brenner", "Castell", "Dorsey", "Ellery", "Farrow", "Gunther", "Hale", "Ingram", "Jessup", "Kettle", "Lowry", "Marsh", "Norwood", "Oakes", "Pryce"]
SEAT_LETTERS = "ABCDEF"


def _pick(words: list[str], seed: int, tag: str, key: str = "id") -> Column:
    return F.element_at(F.array(*[F.lit(w) for w in words]), (draw(seed, tag, key) % len(words) + 1).cast("int"))


def _ids(spark: SparkSession, n: int) -> DataFrame:
    return spark.range(1, n + 1).select(F.col("id").cast("bigint").alias("id"))


def _place(seed: int, tag: str) -> Column:
    return F.concat(_pick(PLACE_HEADS, seed, f"{tag}_head"), _pick(PLACE_TAILS, seed, f"{tag}_tail"))


def _company(seed: int, tag: str) -> Column:
    return F.concat_ws(
        " ",
        _pick(COMPANY_WORDS, seed, f"{tag}_w1"),
        _pick(COMPANY_WORDS, seed, f"{tag}_w2"),
        _pick(COMPANY_SUFFIXES, seed, f"{tag}_suffix"),
    )


def gen_airports(spark: SparkSession, n: int = 25, seed: int = 0) -> DataFrame:
    return _ids(spark, n).select(
        "id",
        _place(seed, "airport").alias("name"),
        _place(seed, "city").alias("city"),
        _pick(COUNTRIES, seed, "country").alias("country"),
    )


def gen_airlines(spark: SparkSession, n: int = 10, seed: int = 0) -> DataFrame:
    return _ids(spark, n).select("id", _company(seed, "airline").alias("name"))


def gen_planes(spark: SparkSession, n: int = 30, seed: int = 0) -> DataFrame:
    return _ids(spark, n).select(
        "id",
        F.concat(F.lit("Model-"), F.col("id").cast("string")).alias("model"),
        _company(seed, "maker").alias("manufacturer"),
        draw_int(seed, "capacity", 100, 300, "id").cast("int").alias("capacity"),
        draw_int(seed, "range", 2000, 15000, "id").cast("int").alias("range_km"),
    )


def gen_passengers(spark: SparkSession, n: int = 5000, seed: int = 0) -> DataFrame:
    first = _pick(FIRST_NAMES, seed, "first")
    last = _pick(LAST_NAMES, seed, "last")
    email = F.concat(F.lower(first), F.lit("."), F.lower(last), F.lit("."), F.col("id").cast("string"), F.lit("@example.org"))
    return _ids(spark, n).select("id", first.alias("first_name"), last.alias("last_name"), email.alias("email"))


def _ranked_ids(df: DataFrame, col: str = "id") -> DataFrame:
    """(rank, id): the distinct ids numbered 0.. in ascending order."""
    return consecutive_ids(df.select(F.col(col).alias("id")).distinct(), "id", "rank", start=0)


def gen_flights(db: Tables, n: int = 1000, year: int = 2024, seed: int = 0) -> DataFrame:
    """Flights between two different airports, each ordered pair equally likely."""
    spark = db.spark
    airports = _ranked_ids(db.airports)
    airlines = _ranked_ids(db.airlines)
    planes = _ranked_ids(db.planes)
    n_airports = airports.select(F.count(F.lit(1))).scalar()
    n_airlines = airlines.select(F.count(F.lit(1))).scalar()
    n_planes = planes.select(F.count(F.lit(1))).scalar()
    start = dt.datetime(year, 1, 1)
    seconds = int((dt.datetime(year + 1, 1, 1) - start).total_seconds())
    dep_rank = draw(seed, "dep", "id") % n_airports
    arr_rank = (dep_rank + 1 + draw(seed, "arr", "id") % (n_airports - 1)) % n_airports
    base = _ids(spark, n).select(
        "id",
        dep_rank.alias("dep_rank"),
        arr_rank.alias("arr_rank"),
        (draw(seed, "plane", "id") % n_planes).alias("plane_rank"),
        (draw(seed, "airline", "id") % n_airlines).alias("airline_rank"),
        F.timestamp_add("SECOND", draw(seed, "time", "id") % seconds, F.lit(start).cast("timestamp_ntz")).alias("departure_time"),
        draw_int(seed, "hours", 1, 12, "id").alias("hours"),
    )
    lookup = {"dep_rank": "departure_airport", "arr_rank": "arrival_airport"}
    for rank_col, out in lookup.items():
        base = base.join(airports.select(F.col("rank").alias(rank_col), F.col("id").alias(out)), rank_col)
    base = base.join(planes.select(F.col("rank").alias("plane_rank"), F.col("id").alias("plane_id")), "plane_rank")
    base = base.join(airlines.select(F.col("rank").alias("airline_rank"), F.col("id").alias("airline_id")), "airline_rank")
    return base.select(
        "plane_id",
        "id",
        F.format_string("FL-%04d", F.col("id")).alias("flight_number"),
        "airline_id",
        "departure_airport",
        "arrival_airport",
        "departure_time",
        F.timestamp_add("HOUR", F.col("hours"), F.col("departure_time")).alias("arrival_time"),
    )


def gen_tickets(db: Tables, seed: int = 0) -> DataFrame:
    """119 to 179 tickets per flight; passengers from a shuffled pool that refills when empty.

    Ticket t (0-based, lower flight ids first) takes position t mod P of
    round t div P, where each round is its own seeded shuffle of the P
    passenger ids, so every passenger is used once before any repeats. The
    shuffle is computed per ticket; the pool is never built.
    """
    flights = db.flights.select(F.col("id").alias("flight_id")).distinct()
    per_flight = flights.withColumn("k", draw_int(seed, "tickets", 119, 179, "flight_id"))
    slots = per_flight.withColumn("slot", F.explode(F.sequence(F.lit(1), F.col("k")))).drop("k")
    tickets = consecutive_ids(slots, "flight_id", "id", start=1, tie_cols=("slot",))
    passengers = _ranked_ids(db.passengers).select(F.col("rank").alias("_rank"), F.col("id").alias("passenger_id"))
    n_passengers = db.passengers.select(F.countDistinct("id")).scalar()
    taken = F.col("id") - 1
    in_pool = shuffled(taken % F.col("_pool"), F.col("_pool"), seed, "pool", F.floor(taken / F.col("_pool")))
    seat = F.concat(draw_int(seed, "row", 1, 30, "id").cast("string"), F.substring(F.lit(SEAT_LETTERS), (draw(seed, "col", "id") % 6 + 1).cast("int"), 1))
    price = (draw_int(seed, "price", 5000, 50000, "id") / 100).cast("decimal(10,2)")
    return (
        tickets.withColumn("_pool", n_passengers)
        # Never null, or the join would compute it once more to drop nulls.
        .withColumn("_rank", F.coalesce(in_pool, F.lit(-1)))
        # Spark takes the tickets for as few as the flights, and would broadcast them.
        .join(passengers.hint("merge"), "_rank")
        .select("id", "flight_id", "passenger_id", seat.alias("seat_number"), price.alias("price"))
    )


def gen_baggage(db: Tables, n: int | None = None, seed: int = 0) -> DataFrame:
    """One bag on each of ``n`` distinct tickets, a seeded uniform sample; weight 5.00 to 30.00."""
    tickets = db.tickets.select(F.col("id").alias("ticket_id")).distinct()
    total = tickets.count()
    n = total * 7 // 10 if n is None else n
    if n > total:
        raise ValueError(f"cannot put {n} bags on {total} tickets")
    chosen = lowest_draws(tickets.withColumn("_key", draw(seed, "bag", "ticket_id")), "_key", n, "ticket_id")
    bags = consecutive_ids(chosen, "_key", "id", start=1, tie_cols=("ticket_id",))
    weight = (draw_int(seed, "weight", 500, 3000, "ticket_id") / 100).cast("decimal(5,2)")
    return bags.select("id", "ticket_id", weight.alias("weight"))


GENERATED_TABLES = ("airports", "airlines", "planes", "flights", "passengers", "tickets", "baggage")


def generate_airline_data(
    spark: SparkSession,
    location: str,
    n_airports: int = 25,
    n_airlines: int = 10,
    n_planes: int = 30,
    n_flights: int = 1000,
    n_passengers: int = 5000,
    seed: int = 0,
    columns: dict[str, list[str]] | None = None,
    staged: str | None = None,
) -> DataFrame:
    """Generate the seven tables parents first and write each as CSV under ``location``, overwriting.

    ``columns`` gives the column order of a table's file. Each table is also
    staged as Parquet in the new folder ``staged`` (default: one of this run),
    so its children read the written rows, not a recomputation. Returns (table_name, row_count).
    """
    from aerobook.session import new_run_location
    from aerobook.sources.csv import write_csv
    from aerobook.sources.tables import read_table, table_path

    staged = staged or new_run_location(spark, "generated_tables")
    db = Tables(spark, staged)
    makers = {
        "airports": lambda: gen_airports(spark, n_airports, seed),
        "airlines": lambda: gen_airlines(spark, n_airlines, seed),
        "planes": lambda: gen_planes(spark, n_planes, seed),
        "flights": lambda: gen_flights(db, n_flights, seed=seed),
        "passengers": lambda: gen_passengers(spark, n_passengers, seed),
        "tickets": lambda: gen_tickets(db, seed),
        "baggage": lambda: gen_baggage(db, 105 * n_flights, seed),
    }
    counts = []
    for name in GENERATED_TABLES:
        makers[name]().write.parquet(table_path(staged, name))
        table = read_table(spark, staged, name)
        db = Tables(spark, staged)
        write_csv(table, f"{location.rstrip('/')}/{name}.csv", columns=(columns or {}).get(name))
        counts.append((name, table.count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
