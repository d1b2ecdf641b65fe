from pyspark.sql import functions as F

from aerobook.functions.draws import shuffled
from aerobook.operators import generate, integrity
from aerobook.sources.tables import Tables, load_tables


def test_small_tables_ranges_and_partition_independence(spark):
    airports = generate.gen_airports(spark, 25, seed=4)
    assert [r["id"] for r in airports.orderBy("id").collect()] == list(range(1, 26))
    assert all(r["name"] and r["city"] and r["country"] for r in airports.collect())
    planes = generate.gen_planes(spark, 300, seed=4).collect()
    assert all(r["model"] == f"Model-{r['id']}" and 100 <= r["capacity"] <= 300 and 2000 <= r["range_km"] <= 15000 for r in planes)
    assert {r["capacity"] for r in planes} >= {100, 300} or len({r["capacity"] for r in planes}) > 100
    p1 = sorted(map(tuple, generate.gen_passengers(spark, 500, seed=4).collect()))
    p2 = sorted(map(tuple, generate.gen_passengers(spark, 500, seed=4).repartition(7).collect()))
    assert p1 == p2
    emails = [r[3] for r in p1]
    assert len(set(emails)) == len(emails) and all(e.count("@") == 1 and len(e) <= 100 for e in emails)


def test_flights_tickets_baggage(spark, sf001):
    db = load_tables(spark, sf001)
    flights = generate.gen_flights(db, 300, 2024, seed=2).cache()
    rows = flights.collect()
    assert sorted(r["id"] for r in rows) == list(range(1, 301))
    assert all(r["departure_airport"] != r["arrival_airport"] for r in rows)
    assert all(r["departure_time"].year == 2024 for r in rows)
    hours = {(r["arrival_time"] - r["departure_time"]).total_seconds() / 3600 for r in rows}
    assert hours <= set(range(1, 13))
    assert rows[0]["flight_number"].startswith("FL-") and len(rows[0]["flight_number"]) >= 7
    known = {r["id"] for r in db.airports.collect()}
    assert all(r["departure_airport"] in known and r["arrival_airport"] in known for r in rows)

    gdb = Tables(spark, None, {"flights": flights, "passengers": db.passengers})
    tickets = generate.gen_tickets(gdb, seed=2).cache()
    t = tickets.collect()
    assert sorted(r["id"] for r in t) == list(range(1, len(t) + 1))
    per_flight = {}
    for r in t:
        per_flight[r["flight_id"]] = per_flight.get(r["flight_id"], 0) + 1
    assert set(per_flight) == set(range(1, 301)) and all(119 <= k <= 179 for k in per_flight.values())
    ordered = sorted(t, key=lambda r: r["id"])
    assert [r["flight_id"] for r in ordered] == sorted(r["flight_id"] for r in ordered)
    n_pass = db.passengers.count()
    first_round = [r["passenger_id"] for r in ordered[:n_pass]]
    assert len(set(first_round)) == n_pass
    assert all(50 <= r["price"] <= 500 and 1 <= int(r["seat_number"][:-1]) <= 30 and r["seat_number"][-1] in "ABCDEF" for r in t)

    bdb = Tables(spark, None, {"tickets": tickets})
    bags = generate.gen_baggage(bdb, 1000, seed=2).collect()
    assert sorted(r["id"] for r in bags) == list(range(1, 1001))
    assert len({r["ticket_id"] for r in bags}) == 1000
    assert all(5 <= r["weight"] <= 30 for r in bags)
    again = generate.gen_baggage(Tables(spark, None, {"tickets": tickets.repartition(5)}), 1000, seed=2).collect()
    assert sorted(map(tuple, bags)) == sorted(map(tuple, again))


def test_shuffle_is_a_permutation_of_its_own_for_each_key(spark):
    for size in (1, 2, 7, 1000):
        places = spark.range(3 * size).select((F.col("id") % size).alias("at"), F.expr(f"id div {size}").alias("key"))
        found = places.select("key", "at", shuffled(F.col("at"), size, 5, "test", F.col("key")).alias("to")).collect()
        orders = [[r.to for r in sorted(found) if r.key == key] for key in range(3)]
        assert all(sorted(order) == list(range(size)) for order in orders)
    assert len(set(map(tuple, orders))) == 3
    # About one position stays in place, and neighbours are about a third of the range apart.
    assert all(sum(at == to for at, to in enumerate(order)) < 8 for order in orders)
    apart = [sum(abs(a - b) for a, b in zip(order, order[1:])) / size**2 for order in orders]
    assert all(0.29 < a < 0.38 for a in apart)


def test_every_passenger_flies_before_any_flies_again(spark):
    flights = spark.createDataFrame([(i,) for i in (3, 5, 9)], "id long")
    passengers = spark.createDataFrame([(7 * i,) for i in range(100)], "id long")
    db = Tables(spark, None, {"flights": flights, "passengers": passengers.union(passengers.limit(5))})
    flown = [r.passenger_id for r in generate.gen_tickets(db, seed=1).orderBy("id").collect()]
    rounds = [flown[at : at + 100] for at in range(0, len(flown), 100)]
    assert all(len(set(taken)) == len(taken) for taken in rounds)
    assert set(rounds[0]) == set(rounds[1]) and rounds[0] != rounds[1]


def test_generated_set_passes_every_check(spark, scratch):
    import tempfile

    out = tempfile.mkdtemp(prefix="gen-", dir=scratch)
    counts = {r["table_name"]: r["row_count"] for r in generate.generate_airline_data(spark, out, 6, 4, 5, 20, 300, seed=9, staged=f"{out}/staged").collect()}
    assert counts["airports"] == 6 and counts["flights"] == 20 and counts["passengers"] == 300
    assert 119 * 20 <= counts["tickets"] <= 179 * 20 and counts["baggage"] == int(0.7 * 150 * 20)
    db = Tables(spark, f"{out}/staged")
    for check in (integrity.check_not_null, integrity.check_primary_key, integrity.check_unique_email, integrity.check_foreign_keys, integrity.check_type_limits):
        assert check(db).count() == 0, check.__name__
    header = spark.read.text(f"{out}/flights.csv").first()[0]
    assert header == "plane_id,id,flight_number,airline_id,departure_airport,arrival_airport,departure_time,arrival_time"
    assert db.tickets.agg(F.countDistinct("id")).first()[0] == counts["tickets"]


def test_generated_tickets_are_never_broadcast(spark, sf001):
    """They are far more than the flights by whose size Spark judges them."""
    plan = generate.gen_tickets(load_tables(spark, sf001))._jdf.queryExecution().executedPlan().toString().splitlines()
    assert "SortMergeJoin" in next(line for line in plan if "Join" in line)
