"""Hand-built cases for search precedence, availability and the SQL occupancy function."""

from decimal import Decimal

import pytest

from aerobook.operators import search, sqlfunc
from aerobook.schema import FEED_SCHEMAS, SCHEMAS, relaxed
from aerobook.sources.tables import Tables


def _db(spark, **tables):
    frames = {}
    for name, rows in tables.items():
        schema = SCHEMAS.get(name) or FEED_SCHEMAS[name]
        frames[name] = spark.createDataFrame(rows, relaxed(schema))
    return Tables(spark, None, frames)


AIRPORTS = [
    (1, "Alpha", "Acity", "X"),
    (2, "Beta", "Bcity", "X"),
    (3, "Twin", "T1", "X"),
    (4, "Twin", "T2", "X"),
    (5, "alpha", "lower", "X"),
]
FLIGHTS = [
    (1, 10, "AB0001", 1, 1, 2, None, None),  # Alpha -> Beta
    (1, 11, "AB0002", 1, 2, 1, None, None),  # Beta -> Alpha
    (1, 12, "AB0001", 1, 2, 1, None, None),  # same number, other direction
    (None, 13, "AB0003", 1, 1, 2, None, None),  # no plane: not searchable
    (2, 14, "AB0004", 1, 3, 1, None, None),  # from an ambiguous name
]
PLANES = [(1, "M-1", "Maker", 1, 1000), (2, "M-2", "Maker", None, 1000)]
AIRLINES = [(1, "Line")]
TICKETS = [(1, 10, 1, "1A", Decimal("5.00")), (1, 10, 1, "1A", Decimal("5.00"))]


def _search(search_id, number=None, dep=None, arr=None):
    return (search_id, 1, number, dep, arr, None)


def test_find_flights_precedence(spark):
    db = _db(
        spark,
        airports=AIRPORTS,
        flights=FLIGHTS,
        planes=PLANES,
        airlines=AIRLINES,
        tickets=TICKETS,
        flight_searches=[
            _search(1, number="AB0001"),  # both flights with the number
            _search(2, number="AB0001", dep="Alpha", arr="Beta"),  # the route wins over the number
            _search(3, number="AB0001", dep="Acity", arr="Beta"),  # a city matches no airport: number stands
            _search(4, number="AB0004", dep="Twin", arr="Alpha"),  # ambiguous name: no rows at all
            _search(5, number="", dep="", arr="Beta"),  # nothing usable
            _search(6, dep="alpha", arr="Beta"),  # case matters: no route, no number
            _search(7, number="ab0001"),  # case matters for numbers too
        ],
    )
    rows = search.find_flights(db).collect()
    got = sorted((r["search_id"], r["id"]) for r in rows)
    assert got == [(1, 10), (1, 12), (2, 10), (3, 10), (3, 12)]
    by_flight = {r["id"]: r["availability"] for r in rows}
    # flight 10 has one distinct ticket and capacity 1: sold equals capacity, so Full
    assert by_flight[10] == "Full" and by_flight[12] == "Available"
    assert all(100 <= r["price"] <= 1000 for r in rows)


def test_route_lookup_raises_on_ambiguous_name(spark):
    db = _db(spark, airports=AIRPORTS, flights=FLIGHTS, planes=PLANES, airlines=AIRLINES)
    with pytest.raises(search.AmbiguousAirportName):
        search.search_by_route(db, "Twin", "Alpha").collect()
    assert [r["id"] for r in search.search_by_route(db, "Alpha", "Beta").collect()] == [10]
    assert search.search_by_route(db, "Acity", "Beta").count() == 0
    assert search.search_by_number(db, "").count() == 0


def test_availability_null_capacity_and_sold_out(spark):
    db = _db(spark, flights=FLIGHTS, planes=PLANES, tickets=TICKETS)
    out = {r["flight_id"]: (r["tickets_sold"], r["plane_capacity"], r["availability"]) for r in search.flight_availability(db).collect()}
    assert out[10] == (1, 1, "Full")
    assert out[11] == (0, 1, "Available")
    assert out[14] == (0, None, None)
    assert 13 not in out


def test_sql_occupancy_function_handles_null_and_unknown(spark):
    db = _db(
        spark,
        tickets=TICKETS + [(2, 99, 1, "2B", Decimal("5.00"))],
        booking_requests=[(1, 10, 1, "1A", Decimal("1.00"), None), (2, None, 1, "1A", Decimal("1.00"), None), (3, 77, 1, "1A", Decimal("1.00"), None), (4, 99, 1, "x", None, None)],
    )
    got = {r["flight_id"]: r["occupied_seats"] for r in sqlfunc.occupied_capacity_of_requests(db).collect()}
    # a ticket stored twice counts once; unknown and NULL flights give 0; a ticket on a flight not in flights still counts
    assert got == {10: 1, None: 0, 77: 0, 99: 1}


def test_airport_name_resolution_flags_none_and_several(spark):
    db = _db(
        spark,
        airports=AIRPORTS,
        flight_searches=[_search(1, dep="Twin", arr="Alpha"), _search(2, dep="", arr=None), _search(3, dep="Acity", arr="alpha")],
    )
    got = {r["name"]: (r["airport_id"], r["matches"]) for r in search.resolve_search_names(db, db.flight_searches).collect()}
    # NULL names are left out; '' and a city name match nothing; names compare exactly
    assert got == {"Twin": (None, 2), "Alpha": (1, 1), "": (None, 0), "Acity": (None, 0), "alpha": (5, 1)}


def test_airport_role_relabels(spark):
    db = _db(spark, airports=AIRPORTS)
    dep = search.airport_role(db, "departure")
    arr = search.airport_role(db, "arrival")
    assert dep.columns == ["dep_airport_id", "departure_airport", "departure_city"]
    assert arr.columns == ["arr_airport_id", "arrival_airport", "arrival_city"]
    assert sorted(map(tuple, dep.collect())) == sorted((a[0], a[1], a[2]) for a in AIRPORTS)
    with pytest.raises(ValueError):
        search.airport_role(db, "transit")
