import glob
import os
import tempfile

import pytest

from aerobook import jobs
from aerobook.operators import search
from aerobook.sources.tables import load_tables
from tests.oracle import assert_same

SQL_CASES = [
    ("flight_details", search.flight_details, search.FLIGHT_DETAILS_SQL),
    ("flight_capacity", search.flight_capacity, search.FLIGHT_CAPACITY_SQL),
    ("flight_availability", search.flight_availability, search.FLIGHT_AVAILABILITY_SQL),
    ("quote_prices", search.quote_prices, search.QUOTE_PRICES_SQL),
    ("find_flights", search.find_flights, search.FIND_FLIGHTS_SQL),
    ("seat_is_reserved", search.seat_is_reserved, search.SEAT_IS_RESERVED_SQL),
    ("passenger_itinerary", search.passenger_itinerary, search.PASSENGER_ITINERARY_SQL),
]


@pytest.mark.parametrize("name,op,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_reference_sql(spark, sf01, name, op, sql):
    assert_same(op(load_tables(spark, sf01)), sf01, sql)


def test_airport_id_by_name_matches_sql(spark, sf01):
    db = load_tables(spark, sf01)
    assert_same(search.resolve_search_names(db, db.flight_searches), sf01, search.AIRPORT_ID_BY_NAME_SQL)


def _db(spark, flights=None, airports=None, airlines=None):
    from aerobook.schema import SCHEMAS, relaxed
    from aerobook.sources.tables import Tables

    frames = {}
    if flights is not None:
        frames["flights"] = spark.createDataFrame(flights, relaxed(SCHEMAS["flights"]))
    if airports is not None:
        frames["airports"] = spark.createDataFrame(airports, relaxed(SCHEMAS["airports"]))
    if airlines is not None:
        frames["airlines"] = spark.createDataFrame(airlines, relaxed(SCHEMAS["airlines"]))
    return Tables(spark, None, frames)


def _flight(fid, airline=None, dep=None, arr=None, plane=None, number=None):
    return (plane, fid, number or f"FL-{fid:04d}", airline, dep, arr, None, None)


def test_statistics_are_completed_after_a_collection_that_broke_off(spark, sf001, scratch, monkeypatch):
    folder = tempfile.mkdtemp(prefix="broken-off-", dir=scratch)
    for name in ("airports", "flights"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    real = type(spark).sql

    def broken(self, query, *args, **options):
        if query.startswith("ANALYZE") and ".flights" in query:
            raise RuntimeError("stopped")
        return real(self, query, *args, **options)

    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "sql", broken)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.avg_rows_from_stats(spark, folder)
    exact = sum(spark.read.parquet(f"{folder}/{name}.parquet").count() for name in ("airports", "flights")) / 9
    assert jobs.avg_rows_from_stats(spark, folder).first()[0] == pytest.approx(exact)
