"""Small tables with the expected rows written out."""

import pytest

from aerobook.operators import generate, search
from aerobook.schema import SCHEMAS, relaxed
from aerobook.sources.tables import Tables, load_tables

ROWS = {
    "airports": [(1, "North", "Nordby", "X"), (2, "South", "Sydby", "X")],
    "airlines": [(1, "Blue")],
    "planes": [(1, "M1", "Maker", 2, 900)],
    "flights": [(1, 10, "BL0001", 1, 1, 2, None, None), (1, 11, "BL0002", 1, 2, 1, None, None), (1, 12, "BL0001", None, 1, 2, None, None)],
    "passengers": [(5, "Ann", "Lee", "ann@example.org"), (6, "Bo", "Ek", None), (7, "Ann", "Lee", "ANN@example.org")],
    "tickets": [(1, 10, 5, "1A", 9), (2, 10, 6, "1B", 9), (2, 10, 6, "1B", 9), (3, 11, 5, "1A", 9)],
}


@pytest.fixture(scope="module")
def db(spark):
    frames = {}
    for name, rows in ROWS.items():
        if name == "tickets":
            frames[name] = spark.createDataFrame(rows, "id long, flight_id long, passenger_id long, seat_number string, price int")
        else:
            frames[name] = spark.createDataFrame(rows, relaxed(SCHEMAS[name]))
    return Tables(spark, None, frames)


def test_passenger_and_flight_lookups(db):
    assert [r.email for r in search.passenger_by_id(db, 5).collect()] == ["ann@example.org"]
    assert search.passenger_by_id(db, 99).collect() == []
    assert [r.id for r in search.passenger_by_email(db, "ann@example.org").collect()] == [5]
    assert [r.flight_number for r in search.flight_by_id(db, 11).collect()] == ["BL0002"]


def test_search_by_number_needs_a_known_airline(db):
    found = search.search_by_number(db, "BL0001").collect()
    assert [(r.id, r.departure_airport, r.arrival_airport) for r in found] == [(10, "North", "South")]


def test_bags_are_seven_tenths_of_the_tickets(spark):
    tickets = spark.range(90)
    assert generate.gen_baggage(Tables(spark, None, {"tickets": tickets})).count() == 63


def test_a_wrong_location_is_an_error(spark, tmp_path):
    db = load_tables(spark, str(tmp_path))
    assert db.discounts.count() == 0
    with pytest.raises(KeyError, match="flights"):
        db.flights.count()
